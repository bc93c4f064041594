"""User dimension: the attribute join, orphan detection, cohorts and table checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriopulse.functions.bands import age_band
from barriopulse.operators.dedup import DEDUP_EVENTS_SQL as _DEDUP
from barriopulse.operators.joins import skew_safe_left_join
from barriopulse.schemas import USER_ATTRIBUTES, USER_COLUMNS
from barriopulse.settings import AGE_BAND_LIMITS, PipelineSettings

# Customer tiers as the export is meant to spell them (precomposed accents).
KNOWN_TIERS = ("Premium", "Estándar", "Básico")

# Plausible recorded ages.
AGE_RANGE = (18, 75)


def join_users(events: DataFrame, users: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Left join on the exact ``user_id``: k matching user rows give k rows, none gives nulls.

    A user export within the broadcast budget is broadcast; a larger one is
    shuffle-joined (see ``barriopulse.operators.joins``).
    """
    return skew_safe_left_join(
        events, users.select(*USER_COLUMNS), "user_id", settings.max_broadcast_rows
    )


def tier_name(recorded: Column) -> Column:
    """The customer tier by its proper name if it differs only in case, outer spaces or decomposed accents, else as recorded."""
    folded = F.replace(F.lower(F.trim(recorded)), F.lit("a\u0301"), F.lit("á"))
    known = F.lit(None).cast("string")
    for tier in KNOWN_TIERS:
        known = F.when(folded == tier.lower(), tier).otherwise(known)
    return F.coalesce(known, recorded)


def resolve_users(users: DataFrame, limits: tuple[int, int] = AGE_BAND_LIMITS) -> DataFrame:
    """One clean record per user id, with ``n_records``, how many the export has.

    The record with the greatest age is kept whole, since later exports show higher ages; ties go to
    the smallest of the other columns in order, nulls first. Then the name loses outer spaces, the tier gets
    its proper name and the age band follows the age. Joining the result multiplies no event.
    """
    others = [c for c in USER_COLUMNS if c not in ("user_id", "edad")]
    order = F.struct(F.col("edad").isNull().alias("unknown"), (-F.col("edad")).alias("age"), *others)
    kept = users.groupBy("user_id").agg(F.min(order).alias("r"), F.count("*").alias("n_records"))
    age = -F.col("r.age")
    clean = {"nombre": F.trim("r.nombre"), "edad": age, "rango_etario": age_band(age, limits), "segmento": tier_name(F.col("r.segmento"))}
    return kept.select("user_id", *(clean.get(c, F.col(f"r.{c}")).alias(c) for c in USER_COLUMNS if c != "user_id"), "n_records")


def orphan_events(events: DataFrame, users: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Events whose user id is on no user row; detected by key, not by a null attribute."""
    known = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    joined = skew_safe_left_join(events, known, "user_id", settings.max_broadcast_rows)
    return joined.filter(F.col("_known").isNull()).drop("_known")


def with_age_band(users: DataFrame, limits=AGE_BAND_LIMITS, out: str = "age_band") -> DataFrame:
    return users.withColumn(out, age_band("edad", limits))


def user_cohorts(users: DataFrame) -> DataFrame:
    """Distinct (cohort, user_id) for the Premium tier and the recorded young band, matched exactly."""
    premium = users.filter(F.col("segmento") == "Premium").select(F.lit("Premium").alias("cohort"), "user_id")
    young = users.filter(F.col("rango_etario") == "Joven").select(F.lit("Joven").alias("cohort"), "user_id")
    return premium.unionByName(young).distinct()


def user_key_conflicts(users: DataFrame) -> DataFrame:
    """User ids on two or more rows, with their row count and number of distinct versions."""
    versions = users.groupBy(*USER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("user_id")
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_rows") >= 2)
        .select("user_id", F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"))
    )


def user_table_validation(users: DataFrame, limits=AGE_BAND_LIMITS, age_range=AGE_RANGE) -> DataFrame:
    """Row counts per data-quality issue; a row may count under several issues."""
    repeats = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    flagged = users.join(repeats, on="user_id", how="left")
    band = age_band("edad", limits)
    edad = F.col("edad")
    issues = {
        "null_edad": edad.isNull(),
        "edad_out_of_range": edad.isNotNull() & ~edad.between(*age_range),
        "band_mismatch": edad.isNotNull() & ~F.col("rango_etario").eqNullSafe(band),
        "unknown_segmento": F.col("segmento").isNotNull() & ~F.col("segmento").isin(*KNOWN_TIERS),
        "null_segmento": F.col("segmento").isNull(),
        "repeated_user_id": F.col("_n") > 1,
    }
    counts = flagged.agg(*[F.count_if(p).alias(name) for name, p in issues.items()])
    stacked = ", ".join(f"'{name}', {name}" for name in issues)
    return counts.selectExpr(f"stack({len(issues)}, {stacked}) as (issue, n_rows)").select(
        "issue", F.col("n_rows").cast("bigint")
    )


def attribute_columns() -> tuple[str, ...]:
    return USER_ATTRIBUTES


# Reference SQL (DuckDB dialect, over a view named app_users) stating what the queries above return.
AGE_BAND_SQL = """
SELECT user_id, edad,
       CASE WHEN edad IS NULL THEN NULL WHEN edad <= 30 THEN 'Joven' WHEN edad <= 55 THEN 'Adulto' ELSE 'Senior' END
         AS age_band
FROM app_users
"""

USER_COHORTS_SQL = """
SELECT DISTINCT 'Premium' AS cohort, user_id FROM app_users WHERE segmento = 'Premium'
UNION
SELECT DISTINCT 'Joven' AS cohort, user_id FROM app_users WHERE rango_etario = 'Joven'
"""

USER_KEY_CONFLICTS_SQL = """
WITH versions AS (
  SELECT user_id, nombre, edad, rango_etario, genero, segmento, fecha_alta, provincia, count(*) AS copies
  FROM app_users
  GROUP BY ALL
)
SELECT user_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM versions
GROUP BY user_id
HAVING sum(copies) >= 2
"""

USER_TABLE_VALIDATION_SQL = """
WITH flagged AS (
  SELECT u.*,
         CASE WHEN edad IS NULL THEN NULL WHEN edad <= 30 THEN 'Joven' WHEN edad <= 55 THEN 'Adulto' ELSE 'Senior' END AS band,
         count(*) OVER (PARTITION BY user_id) AS n_same_id
  FROM app_users u
)
SELECT 'null_edad' AS issue, CAST(count(*) FILTER (WHERE edad IS NULL) AS BIGINT) AS n_rows FROM flagged
UNION ALL SELECT 'edad_out_of_range', CAST(count(*) FILTER (WHERE edad NOT BETWEEN 18 AND 75) AS BIGINT) FROM flagged
UNION ALL SELECT 'band_mismatch', CAST(count(*) FILTER (WHERE edad IS NOT NULL AND rango_etario IS DISTINCT FROM band) AS BIGINT) FROM flagged
UNION ALL SELECT 'unknown_segmento', CAST(count(*) FILTER (WHERE segmento NOT IN ('Premium', 'Estándar', 'Básico')) AS BIGINT) FROM flagged
UNION ALL SELECT 'null_segmento', CAST(count(*) FILTER (WHERE segmento IS NULL) AS BIGINT) FROM flagged
UNION ALL SELECT 'repeated_user_id', CAST(count(*) FILTER (WHERE n_same_id > 1) AS BIGINT) FROM flagged
"""

JOIN_USERS_SQL = f"""
SELECT e.event_id, e.user_id, u.nombre, u.edad, u.rango_etario, u.genero, u.segmento, u.fecha_alta, u.provincia
FROM ({_DEDUP}) e LEFT JOIN app_users u ON e.user_id = u.user_id
"""

ORPHAN_EVENTS_SQL = f"""
SELECT e.event_id, e.user_id FROM ({_DEDUP}) e
WHERE NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = e.user_id)
"""

RESOLVE_USERS_SQL = """
SELECT user_id, trim(nombre, ' ') AS nombre, edad,
       CASE WHEN edad IS NULL THEN NULL WHEN edad <= 30 THEN 'Joven' WHEN edad <= 55 THEN 'Adulto' ELSE 'Senior' END AS rango_etario,
       genero,
       CASE nfc_normalize(lower(trim(segmento, ' ')))
         WHEN 'premium' THEN 'Premium' WHEN 'estándar' THEN 'Estándar' WHEN 'básico' THEN 'Básico' ELSE segmento END AS segmento,
       fecha_alta, provincia, n_records
FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY user_id) AS BIGINT) AS n_records, row_number() OVER (
    PARTITION BY user_id
    ORDER BY edad DESC NULLS LAST, nombre NULLS FIRST, rango_etario NULLS FIRST, genero NULLS FIRST,
             segmento NULLS FIRST, fecha_alta NULLS FIRST, provincia NULLS FIRST
  ) AS place
  FROM app_users
)
WHERE place = 1
"""
