"""Approximate answers with bounded memory: distinct-user sketches, heavy users, lag quantiles, samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's bucket count: about 1.6% relative standard error.
HLL_LG_K = 12


def unique_user_sketches(located: DataFrame, keys=("fecha", "barrio", "comuna"), lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact event counts and a mergeable HLL sketch of user ids per group.

    Store the sketches to combine any set of dates or zones later with
    ``hll_union_agg`` instead of recounting raw events.
    """
    return located.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_eventos"),
        F.hll_sketch_agg(F.col("user_id"), lg_k).alias("users_sketch"),
    )


def estimate_users(sketches: DataFrame, keys=("fecha", "barrio", "comuna")) -> DataFrame:
    return sketches.select(
        *keys, "total_eventos", F.hll_sketch_estimate("users_sketch").cast("double").alias("usuarios_est")
    )


def merge_sketches(sketches: DataFrame, keys) -> DataFrame:
    """Roll sketches up to coarser ``keys`` (e.g. a whole week or district) without the raw rows."""
    return sketches.groupBy(*keys).agg(
        F.sum("total_eventos").alias("total_eventos"),
        F.hll_union_agg("users_sketch", True).alias("users_sketch"),
    )


def heavy_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users with at least ``share`` of all rows, and their estimated numbers of rows.

    One pass with one sketch per task, whose size depends on ``share`` alone and not on
    the number of users. It tracks enough of them for every estimate to be within 1 %
    of the exact count; ``share`` must be at least 0.0004 for that.
    """
    top = F.call_function("approx_top_k", "user_id", F.lit(math.ceil(2 / share)), F.lit(math.ceil(400 / share)))
    counts = events.agg(F.count(F.lit(1)).alias("total"), top.alias("top")).select("total", F.inline("top"))
    return counts.where(F.col("count") >= F.col("total") * F.lit(share)).select(
        F.col("item").alias("user_id"), F.col("count").cast("double").alias("events_est")
    )


def lag_quantiles(events: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of arrival lag (broker time minus device time), in seconds."""
    lag = (F.unix_micros("kafka_timestamp") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    q = events.filter(F.col("event_ts").isNotNull()).agg(
        F.percentile_approx(lag, list(probs), accuracy).alias("q")
    )
    names = [f"p{int(round(p * 100))}" for p in probs]
    return q.select(*[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def hashed_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows kept when a seeded hash of the whole row falls below ``fraction``.

    The choice depends only on the row's values and the seed, never on how the
    data is partitioned or ordered, so a rerun returns the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.filter(unit < F.lit(fraction))
