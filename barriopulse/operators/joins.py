"""A left equi-join with a dimension table of any size, for batches and streams.

A dimension that fits the broadcast budget (checked by counting at most
``max_broadcast_rows + 1`` of its rows) is broadcast and no shuffle happens.
A larger one is joined by a shuffle. In a batch, adaptive execution measures the
shuffled partitions and splits one that a hot key makes too large, so the rows are
neither counted nor computed beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def skew_safe_left_join(left: DataFrame, right: DataFrame, key: str, max_broadcast_rows: int = 500_000) -> DataFrame:
    """``left.join(right, key, "left")`` with a broadcast or a shuffle that adaptive execution can split."""
    if fits_broadcast(right, max_broadcast_rows):
        right = F.broadcast(right)
    return left.join(right, key, "left")
