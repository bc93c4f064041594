"""Sharding by fixed virtual slots: records hash to slots, and a small versioned map sends slots to shards."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barriopulse.workspace import new_run_folder

#: Slots never change; only the map from slots to shards is edited.
N_SLOTS = 8192
MAP_SCHEMA = "virtual_slot int, shard int, n_bytes long, n_rows long, first_place long"


def slot_of(*key: Column, n_slots: int = N_SLOTS) -> Column:
    """The virtual slot of a record, from its key alone."""
    return F.pmod(F.xxhash64(*key), F.lit(n_slots)).cast("int")


def slot_sizes(records: DataFrame) -> list[tuple[int, int, int]]:
    """(slot, bytes, rows) of every slot in use; at most as many rows as there are slots."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
    return sorted((r["virtual_slot"], r["b"], r["n"]) for r in sums.collect())


def balanced_map(sizes: Iterable[tuple[int, int, int]], n_shards: int) -> dict[int, int]:
    """A first map: slots from large to small, each to the shard with the fewest bytes so far."""
    loads = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for slot, n_bytes, _ in sorted(sizes, key=lambda s: (-s[1], s[0])):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + n_bytes, shard))
    return placed


def rebalanced_map(
    current: dict[int, int], sizes: Iterable[tuple[int, int, int]], n_shards: int, tolerance: float = 0.02
) -> dict[int, int]:
    """Edit a map for new sizes or more shards: move slots only from overfull shards to the emptiest one.

    Slots that the map lacks, or whose shard no longer exists, are placed first.
    """
    weight = {slot: n_bytes for slot, n_bytes, _ in sizes}
    placed = {slot: shard for slot, shard in current.items() if slot in weight and shard < n_shards}
    loads = [0] * n_shards
    members: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    for slot, shard in placed.items():
        loads[shard] += weight[slot]
        members[shard].append((weight[slot], slot))
    fair = sum(weight.values()) / n_shards
    loose = [(n_bytes, slot) for slot, n_bytes in weight.items() if slot not in placed]
    overfull = [shard for shard in range(n_shards) if loads[shard] > fair * (1 + tolerance)]
    for shard in overfull:
        for n_bytes, slot in sorted(members[shard], reverse=True):
            if loads[shard] - n_bytes >= fair * (1 - tolerance / 2):
                loads[shard] -= n_bytes
                loose.append((n_bytes, slot))
    for n_bytes, slot in sorted(loose, key=lambda s: (-s[0], s[1])):
        shard = min(range(n_shards), key=lambda s: (loads[s], s))
        placed[slot] = shard
        loads[shard] += n_bytes
    return placed


def save_map(
    spark: SparkSession, placed: dict[int, int], sizes: Iterable[tuple[int, int, int]], folder: str, version: int
) -> DataFrame:
    """Store a version of the map under ``folder``; earlier versions stay readable.

    Beside the shard, each slot gets the place in the shard at which its records start.
    """
    next_place: dict[int, int] = {}
    rows = []
    for slot, n_bytes, n_rows in sorted(sizes):
        shard = placed[slot]
        rows.append((slot, shard, n_bytes, n_rows, next_place.get(shard, 0)))
        next_place[shard] = next_place.get(shard, 0) + n_rows
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/version={version}")
    return load_map(spark, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def latest_version(spark: SparkSession, folder: str) -> int:
    """The newest version of the map under ``folder``; 0 if there is none."""
    try:
        return spark.read.schema(f"{MAP_SCHEMA}, version int").parquet(folder).agg(F.max("version")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def next_map(spark: SparkSession, sizes: list[tuple[int, int, int]], n_shards: int, folder: str) -> DataFrame:
    """Edit the latest map under ``folder`` for these sizes and shards, or balance a first one, and store it as a new version."""
    version = latest_version(spark, folder)
    if version:
        current = {row["virtual_slot"]: row["shard"] for row in load_map(spark, folder, version).collect()}  # at most N_SLOTS
        placed = rebalanced_map(current, sizes, n_shards)
    else:
        placed = balanced_map(sizes, n_shards)
    return save_map(spark, placed, sizes, folder, version + 1)


def sized(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, size in bytes (text plus 8 for the key), CRC-32 of the text and virtual slot of every document."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(key), (F.octet_length(whole) + 8).cast("long").alias("size"), F.crc32(whole).alias("text_crc32")
    ).withColumn("virtual_slot", slot_of(F.col(key), F.when(F.col(key).isNull(), F.col("text_crc32"))))


def assign_shards(
    docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text", map_folder: str | None = None
) -> DataFrame:
    """Every document's shard: key, size, text_crc32, virtual_slot, shard and place.

    Shards have nearly equal bytes. ``place`` numbers the documents of a shard
    from 0 without gaps: slots follow each other, and within one the key, then
    the checksum, decides. Null and empty texts count 8 bytes. Documents without a
    key spread by their text. Others keep their slot when their text is edited.

    ``map_folder`` keeps the versions of the slot map (default: a fresh run folder). Where it has one, the
    latest is edited rather than made anew, so that few documents move as the corpus or the number of shards grows.
    """
    records = sized(docs, key, text)
    sizes = slot_sizes(records)
    folder = map_folder or new_run_folder(docs.sparkSession, "slot-map")
    slots = next_map(docs.sparkSession, sizes, n_shards, folder)
    within = Window.partitionBy("virtual_slot").orderBy(key, "text_crc32")
    # The map has at most N_SLOTS rows, so it always fits a broadcast.
    return (
        records.withColumn("_rank", F.row_number().over(within) - 1)
        .join(F.broadcast(slots.select("virtual_slot", "shard", "first_place")), "virtual_slot")
        .select(key, "size", "text_crc32", "virtual_slot", "shard", (F.col("first_place") + F.col("_rank")).alias("place"))
    )
