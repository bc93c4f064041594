"""Layer outputs over the real tables, compared with the brute-force model."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from compare import assert_same_bag, bag_diff, spark_rows
from barriopulse.jobs import audience, inputs, quality, steps
from barriopulse.operators import sketches


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def ref_bronze(folder):
    return bf.bronze(folder, keep_offsets=True)


@pytest.fixture(scope="module")
def ref_silver(folder):
    return bf.silver(folder)


def test_bronze_matches(spark, folder, ref_bronze):
    got = inputs.bronze(spark, folder, keep=("partition", "offset"))
    assert_same_bag(got, ref_bronze, ["partition", "offset"] + bf.BRONZE)


def test_nan_latitude_is_kept_as_nan(spark, folder):
    df = steps.decode_events(spark, folder)
    n_nan = df.filter(F.isnan("latitude") | F.isnan("longitude")).count()
    assert n_nan > 0
    assert steps.split_bbox(spark, folder).filter(F.isnan("latitude") & F.col("inside")).count() == 0


def test_dedup_matches(spark, folder, ref_bronze):
    ref = bf.dedup(ref_bronze[bf.status(ref_bronze) == "inside"])
    assert_same_bag(steps.dedup_events(spark, folder), ref, bf.BRONZE)


def test_silver_matches(spark, folder, ref_silver):
    assert_same_bag(inputs.silver(spark, folder), ref_silver, bf.SILVER)


def _located(ref_silver):
    return ref_silver[ref_silver["barrio"].notna()]


def test_metrics_by_barrio(spark, folder, ref_silver):
    loc = _located(ref_silver)
    exp = loc.groupby(["fecha", "barrio", "comuna"], dropna=False).agg(
        total_eventos=("event_id", "size"), usuarios_unicos=("user_id", "nunique")
    ).reset_index()
    assert_same_bag(audience.metrics_by_barrio(spark, folder), exp)


def test_segment_hour_and_rules(spark, folder, ref_silver):
    loc = _located(ref_silver)
    seg = loc.groupby(["segmento", "hora_del_dia", "barrio"], dropna=False).size().rename("total_eventos").reset_index()
    assert_same_bag(audience.metrics_by_segment_hour(spark, folder), seg)
    night = seg[(seg["segmento"] == "Premium") & seg["hora_del_dia"].isin([22, 23, 0, 1, 2, 3, 4, 5])]
    exp = pd.DataFrame({"barrio": night["barrio"], "franja_horaria": night["hora_del_dia"].astype(int).astype(str)})
    assert_same_bag(audience.rule_premium_night(spark, folder), exp, ["barrio", "franja_horaria"])


def test_age_weekday_and_rules(spark, folder, ref_silver):
    loc = _located(ref_silver)
    age = loc.groupby(["rango_etario", "dia_semana", "barrio"], dropna=False).size().rename("total_eventos").reset_index()
    assert_same_bag(audience.metrics_by_age_weekday(spark, folder), age)
    wk = age[(age["rango_etario"] == "Joven") & age["dia_semana"].isin(["Saturday", "Sunday"])]
    exp = pd.DataFrame({"barrio": wk["barrio"], "franja_horaria": wk["dia_semana"]})
    assert_same_bag(audience.rule_young_weekend(spark, folder), exp, ["barrio", "franja_horaria"])


def test_threshold_sweep_is_nested(spark, folder):
    sweep = spark_rows(audience.rule_threshold_sweep(spark, folder))
    keys = ["barrio", "segmento_objetivo", "franja_horaria"]
    by_t = {t: set(map(tuple, g[keys].values)) for t, g in sweep.groupby("threshold")}
    ts = sorted(by_t)
    assert ts[0] == 1
    for lo, hi in zip(ts, ts[1:]):
        assert by_t[hi] <= by_t[lo]
    assert (sweep["total_eventos"] >= sweep["threshold"]).all()


def test_quality_funnel_laws(spark, folder, ref_bronze, ref_silver):
    row = quality.quality_funnel(spark, folder).first()
    st = bf.status(ref_bronze)
    assert row["rows_read"] == len(ref_bronze)
    assert row["invalid"] == (st == "invalid").sum() and row["outside"] == (st == "outside").sum()
    assert row["rows_read"] == row["invalid"] + row["outside"] + row["duplicates_removed"] + row["deduplicated"]
    assert row["valid"] == row["inside"] + row["outside"]
    assert row["silver_rows"] == len(ref_silver)
    assert row["unlocated"] == ref_silver["barrio"].isna().sum()


def test_reject_reasons_sum_to_rejects(spark, folder, ref_bronze):
    got = {r["reason"]: r["n_rows"] for r in quality.reject_reasons(spark, folder).collect()}
    st = bf.status(ref_bronze)
    assert sum(got.values()) == int((st != "inside").sum())
    assert got.get("unreadable_payload", 0) == int(ref_bronze[bf.PAYLOAD].isna().all(axis=1).sum())


def test_quality_by_hour_law(spark, folder):
    rows = quality.quality_by_hour(spark, folder).collect()
    for r in rows:
        assert r["rows_read"] == r["invalid"] + r["outside"] + r["duplicate"] + r["kept"]
    assert sum(r["kept"] for r in rows) == steps.dedup_events(spark, folder).count()


def test_zone_distribution_sums_to_silver(spark, folder, ref_silver):
    rows = audience.zone_distribution(spark, folder).collect()
    assert sum(r["count"] for r in rows) == len(ref_silver)


def test_orphans_by_key(spark, folder, ref_bronze):
    users = set(bf.load(folder, "app_users")["user_id"])
    kept = bf.dedup(ref_bronze[bf.status(ref_bronze) == "inside"])
    exp = kept[~kept["user_id"].isin(users)][["event_id", "user_id"]]
    assert_same_bag(steps.orphan_events(spark, folder), exp)


def test_user_key_conflicts(spark, folder):
    users = bf.load(folder, "app_users")
    n = users.groupby("user_id").size()
    versions = users.astype(str).drop_duplicates().groupby("user_id").size()
    rep = n[n >= 2].index
    exp = pd.DataFrame({"user_id": rep, "n_rows": n[rep].values, "n_versions": versions[rep].values})
    assert_same_bag(steps.user_key_conflicts(spark, folder), exp)


def test_late_and_future(spark, folder, ref_bronze):
    kept = bf.dedup(ref_bronze[bf.status(ref_bronze) == "inside"])
    lag = (kept["kafka_timestamp"] - kept["event_ts"]).dt.total_seconds()
    assert steps.late_arrivals(spark, folder).count() == int((lag > 3600).sum())
    assert steps.future_events(spark, folder).count() == int((lag < -3600).sum())


def test_heavy_users_exact_set(spark, folder, ref_bronze):
    kept = bf.dedup(ref_bronze[bf.status(ref_bronze) == "inside"])
    counts = kept.groupby("user_id").size()
    want = set(counts[counts >= 0.01 * len(kept)].index)
    got = {r["user_id"]: r["events_est"] for r in audience.approx_heavy_users(spark, folder).collect()}
    assert set(got) == want
    for u, est in got.items():
        assert abs(est - counts[u]) <= 0.01 * counts[u]


def test_heavy_users_among_many_light_ones(spark):
    n = F.col("id") % 50
    user = F.when(n < 2, F.concat(F.lit("heavy"), n)).otherwise(F.col("id").cast("string"))
    events = spark.range(1_000_000).select(user.alias("user_id"))
    found = {r["user_id"]: r["events_est"] for r in sketches.heavy_users(events).collect()}
    assert found.keys() == {"heavy0", "heavy1"}
    assert all(abs(n - 20_000) <= 200 for n in found.values())
    assert sketches.heavy_users(events.limit(0)).count() == 0


def test_lag_quantiles_within_rank_error(spark, folder, ref_bronze):
    kept = bf.dedup(ref_bronze[bf.status(ref_bronze) == "inside"])
    kept = kept[kept["event_ts"].notna()]
    lags = sorted((kept["kafka_timestamp"] - kept["event_ts"]).dt.total_seconds())
    row = audience.approx_arrival_lag_quantiles(spark, folder).first()
    n = len(lags)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        lo = lags[max(0, int((q - 0.01) * n) - 1)]
        hi = lags[min(n - 1, int((q + 0.01) * n))]
        assert lo <= row[name] <= hi


def test_unique_user_sketch_error(spark, folder):
    exact = {(r["fecha"], r["barrio"]): r["usuarios_unicos"] for r in audience.metrics_by_barrio(spark, folder).collect()}
    for r in audience.approx_unique_users_by_barrio_day(spark, folder).collect():
        want = exact[(r["fecha"], r["barrio"])]
        assert abs(r["usuarios_est"] - want) <= 0.1 * want


def test_sample_is_reproducible_sub_bag(spark, folder):
    a = spark_rows(audience.sample_events(spark, folder))
    b = spark_rows(audience.sample_events(spark, folder))
    assert a.sort_values(["event_id", "user_id"]).reset_index(drop=True).equals(
        b.sort_values(["event_id", "user_id"]).reset_index(drop=True)
    )
    silver = spark_rows(inputs.silver(spark, folder))
    total = len(silver)
    sd = (total * 0.01 * 0.99) ** 0.5
    assert abs(len(a) - 0.01 * total) <= 5 * sd
    diff = bag_diff(a, silver, list(silver.columns))
    assert (diff["got"] <= diff["expected"]).all()


def test_calendar_example_from_text(spark):
    row = spark.createDataFrame([("2026-08-08T22:30:00-03:00",)], "timestamp string")
    from barriopulse.operators.bronze import with_event_time
    from barriopulse.operators.silver import with_calendar

    got = with_calendar(with_event_time(row)).first()
    assert (got["fecha"], got["hora_del_dia"], got["dia_semana"]) == (dt.date(2026, 8, 9), 1, "Sunday")


def test_weekly_sketch_rollup_close_to_exact(spark, folder):
    silver = inputs.silver(spark, folder).filter(F.col("barrio").isNotNull())
    monday = F.date_sub(F.col("fecha"), F.pmod(F.dayofweek("fecha") + 5, F.lit(7)).cast("int"))
    exact = {
        (r["week_start"], r["comuna"]): (r["n"], r["u"])
        for r in silver.groupBy(monday.alias("week_start"), "comuna")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"))
        .collect()
    }
    rows = audience.approx_unique_users_by_comuna_week(spark, folder).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, u = exact[(r["week_start"], r["comuna"])]
        assert r["total_eventos"] == n
        assert abs(r["usuarios_est"] - u) <= 0.1 * u
