"""Exact similarity join of documents on word n-grams, with prefix trees.

1. Hashes order all n-grams; very frequent ones are moved to the end. Two similar
   sets then share several of their first n-grams (their prefixes).
2. Documents that share enough prefix n-grams with others, directly or through others, form a
   group. Most documents are alone and need no further work. Equal sets count as one.
3. The sets of a group are stored in a prefix tree and compared in one walk over it.
   Large groups are cut into cells, so that no task holds more than ``CELL`` n-grams.
4. The links found give the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriopulse.llm.components import components
from barriopulse.llm.frames import broadcast_if_few, stored
from barriopulse.llm.prefixtree import PrefixTree
from barriopulse.llm.shingles import Shingler, mixed

#: N-grams moved to the end of the order. Any order gives the same links; this bounds what every task is sent.
FREQUENT = 100_000
#: N-grams that one task compares at a time.
CELL = 2_000_000
CELL_KEY = ("root", "band", "low", "high")


def prefix_length(n: int, percent: int) -> int:
    """How many first n-grams of a set to list.

    A similar set lacks at most (100 - ``percent``) % of them. Half as many more are
    listed, so that similar sets share that many and not just one: see ``_least_shared``.
    """
    differing = (100 - percent) * n // 100
    return min(n, differing + max(1, (differing + 1) // 2))


def _least_shared(n: Column, percent: int) -> Column:
    """How many listed n-grams a set of ``n`` shares at least with a similar one, which may be smaller."""
    smallest = F.ceil(n * percent / 100)
    return F.greatest(F.lit(1), F.floor((F.floor(smallest * (100 - percent) / 100) + 1) / 2)).cast("int")


def as_long(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def frequent_ngrams(docs: DataFrame, text: str, words: int, percent: int) -> np.ndarray:
    """Very frequent n-grams, least frequent first.

    Every batch of documents reports those that it holds at least three times, so
    one that is on more than a few of ten thousand documents is found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            found = [s[: prefix_length(len(s), percent)] for s in shingler.sets(batch.column(0))]
            if found:
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(as_long(grams[n > 2])), pa.array(n[n > 2])], ["gram", "n"])

    counts = docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "gram").limit(FREQUENT).collect()
    return np.array([row["gram"] for row in reversed(top)], np.int64).view(np.uint64)


def prefixes(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Every document's number of n-grams, an id of its set (equal for equal sets) and its prefix.

    A task lists the prefix of equal sets once, so that a text copied many times costs little.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(docs, text, words, percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        last = frequent.value
        order = np.argsort(last)
        ordered = last[order]
        seen = {set_id(np.empty(0, np.uint64))}
        for batch in batches:
            sizes, ids, firsts = [], [], [np.empty(0, np.int64)]
            for grams in shingler.sets(batch.column(1)):
                sizes.append(len(grams))
                ids.append(set_id(grams))
                if ids[-1] in seen:
                    firsts.append(firsts[0])
                    continue
                seen.add(ids[-1])
                if len(ordered):
                    at = np.minimum(np.searchsorted(ordered, grams), len(ordered) - 1)
                    late = ordered[at] == grams
                    grams = np.concatenate([grams[~late], last[np.sort(order[at[late]])]])
                firsts.append(as_long(grams[: prefix_length(len(grams), percent)]))
            starts = np.cumsum([len(first) for first in firsts], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(firsts)))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "prefix"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_id long, prefix array<long>")


def set_id(grams: np.ndarray) -> int:
    """One number for a whole set."""
    return int(as_long(mixed(mixed(grams) + np.uint64(len(grams))).sum(dtype=np.uint64, keepdims=True))[0])


def candidate_groups(table: DataFrame, percent: int) -> DataFrame:
    """Sets that share enough prefix n-grams with others, directly or through others: node (a set's id), root.

    A similar set shares at least ``need`` of the listed n-grams. Each set leaves out the
    ``need`` - 1 that most others list, in an order common to all sets: the least common one that two
    similar sets share then remains in both. So passages quoted by many documents don't join them.
    """
    need = _least_shared(F.col("n_shingles"), percent)
    grams = table.select("set_id", need.alias("need"), F.explode("prefix").alias("gram"))
    holders = Window.partitionBy("gram")
    least, most = F.min("set_id").over(holders), F.max("set_id").over(holders)
    shared = grams.withColumns({"least": least, "most": most, "holders": F.count("*").over(holders)}).where("least != most")
    # Equal sets may be listed by several tasks; the rank counts each of their n-grams once.
    place = F.dense_rank().over(Window.partitionBy("set_id").orderBy(F.desc("holders"), "gram"))
    rare = shared.select("set_id", "need", "gram", "holders").withColumn("place", place).where("place >= need")
    links = rare.select("set_id", "gram").withColumn("least", least).where("set_id != least")
    return components(links.select("set_id", "least").distinct())


def _cells(sets: DataFrame, percent: int) -> DataFrame:
    """Deal the sets of every group to cells such that any two that may be similar meet in one.

    ``sets``: root, node, n (the set's size) and member (a document that has it). A small group is one cell. A large one is cut
    into bands of two neighbouring size classes, since similar sets differ little in size. A
    band that is still too large is dealt into parts, and every pair of parts is a cell.
    """
    totals = sets.groupBy("root").agg(F.sum("n").alias("total"))
    # Slightly wider classes than the similarity asks for, so that rounding can't part two sets.
    size_class = F.floor(F.log(F.col("n").cast("double")) / (-1.001 * math.log(percent / 100)))
    bands = F.when(F.col("total") <= CELL, F.array(F.lit(-2).cast("long"))).otherwise(F.array(size_class - 1, size_class))
    banded = sets.join(totals, "root").withColumn("band", F.explode(bands))
    parts = banded.groupBy("root", "band").agg(F.ceil(2 * F.sum("n") / CELL).alias("parts"))
    parts = parts.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    return (
        banded.join(parts, ["root", "band"])
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("root", "band", F.least("part", "other").cast("long").alias("low"), F.greatest("part", "other").cast("long").alias("high"), "member")
    )


def whole_sets(docs: DataFrame, cells: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """The whole n-gram sets of the documents named in ``cells``, beside their cells: node (the set's id), grams."""
    read = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    read = read.join(broadcast_if_few(cells), F.col("doc_id").eqNullSafe(F.col("member"))).select(*CELL_KEY, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = list(shingler.sets(part.column(len(CELL_KEY))))
                grams = pa.array([as_long(s) for s in sets], pa.list_(pa.int64()))
                columns = [*part.columns[: len(CELL_KEY)], pa.array(map(set_id, sets), pa.int64()), grams]
                yield pa.RecordBatch.from_arrays(columns, [*CELL_KEY, "node", "grams"])

    return read.mapInArrow(run, ", ".join(f"{name} long" for name in [*CELL_KEY, "node"]) + ", grams array<long>")


def similar_sets(docs: DataFrame, table: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Links between different sets, enough to connect all that are similar: a, b (ids of sets)."""
    sets = table.join(candidate_groups(table, percent), F.col("set_id") == F.col("node"))
    sets = sets.groupBy("root", "node").agg(F.first("n_shingles").alias("n"), F.min("doc_id").alias("member"))
    cells = stored(_cells(stored(sets, "ngram-groups"), percent), "ngram-cells")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        nodes = cell["node"].to_numpy()
        tree = PrefixTree([np.asarray(grams).view(np.uint64) for grams in cell["grams"]])
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in tree.links(percent)], columns=["a", "b"], dtype="int64")

    return whole_sets(docs, cells, key, text, words).groupBy(*CELL_KEY).applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` %. ``component_id`` is the smallest
    doc_id that links reach, the document's own included. A text with fewer words
    is one shingle; null and empty texts have none and are linked with nothing.
    Repeated rows are all returned. ``key`` must hold whole numbers.
    """
    table = stored(prefixes(docs, key, text, words, percent), "ngram-prefixes")
    links = stored(similar_sets(docs, table, key, text, words, percent), "ngram-links")
    linked = components(links)
    sets = table.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    rooted = sets.join(linked, sets["set_id"] == linked["node"], "left").withColumn("root", F.coalesce("root", "set_id"))
    rooted = stored(rooted.select("set_id", "root", "least"), "ngram-roots")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("set_id", "component_id")
    return table.join(named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near-duplicates: of every component, the document with the smallest key stays.

    Documents without words stay, too, and so do rows that repeat the smallest key.
    """
    found = near_duplicates(docs, key, text, words, percent)
    others = found.where("doc_id != component_id").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, docs[key] == F.col("_other"), "left_anti")
