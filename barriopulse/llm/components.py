"""Connected components of a graph held in a DataFrame, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriopulse.llm.frames import stored


def _point_to_least(edges: DataFrame, above_only: bool) -> DataFrame:
    """Link every neighbour of a node (only larger ones, or the node with its smaller ones) to the least of them all."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    linked = edges.join(least, "u")
    if above_only:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("least").alias("v")).unionAll(
        least.select("u", F.col("least").alias("v"))
    )


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from every linked node: node, root. ``links`` has two long columns, a and b.

    Nodes without a link to another one are left out. Every round replaces the
    links by stars around smaller nodes and stores them; the number of rounds grows with
    the logarithm of the largest component.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = stored(edges, "components")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _point_to_least(both, above_only=True)
        small = _point_to_least(large.where("u != v"), above_only=False)
        edges = stored(small.where("u != v").distinct(), "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = state
