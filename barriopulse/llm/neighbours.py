"""Approximate nearest neighbours by largest inner product, with an adaptive dimension scan.

Vectors get one more coordinate that makes them equally long, so that the largest inner
product is the smallest distance. They are rotated at random, which spreads a
distance evenly over the dimensions, and dealt to lists around centres. A query scans the
nearest lists in blocks of columns. After each block, the distance so far is an
estimate of the whole one, and a hypothesis test abandons candidates that are
almost surely too far. What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriopulse.llm.frames import stored

#: Vectors that the index is fitted on: drawn by hash from the whole table.
SAMPLE = 4096
#: Vectors of a list, or queries of it, that one task compares.
PART = 16_384
COLUMNS = 16
#: How many standard deviations an estimated distance may exceed the limit before its candidate is abandoned.
CERTAINTY = 2.1


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products row by row, in an order that is the same for equal rows."""
    return (left.astype(np.float64) * right).sum(1)


@dataclass(frozen=True)
class Index:
    """What is fitted on the sample; a few megabytes whatever the size of the table."""

    ids: np.ndarray
    vectors: np.ndarray
    homes: np.ndarray  # the list of each sampled vector
    longest: float
    rotation: np.ndarray
    centres: np.ndarray
    n_probes: int

    def rotated(self, vectors: np.ndarray, as_query: bool = False) -> np.ndarray:
        """Vectors of equal length, rotated. A query's added coordinate is 0."""
        missing = np.maximum(self.longest**2 - (vectors.astype(np.float64) ** 2).sum(1), 0)
        added = np.zeros(len(vectors)) if as_query else np.sqrt(missing)
        return (np.column_stack([vectors, added]) @ self.rotation).astype(np.float32)

    def nearest_lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        distances = (self.centres**2).sum(1) - 2 * rotated @ self.centres.T
        return np.argsort(distances, axis=1, kind="stable")[:, :n]


def _centres(points: np.ndarray, n: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    centres = points[rng.choice(len(points), n, replace=False)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=n)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres).astype(np.float32)
    return centres


def fit(vectors: DataFrame, k: int, recall: float, max_lists: int, seed: int = 7) -> Index | None:
    """Fit rotation, centres and the number of lists to probe. ``vectors``: vec_id, embedding. None without rows.

    The number of probes is the smallest that finds ``recall`` of the sample's own neighbours.
    """
    sizes = vectors.agg(F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("m")).first()
    if not sizes["n"]:
        return None
    rows = vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(SAMPLE).toPandas()
    ids, sample = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy())
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1] + 1,) * 2))[0]
    index = Index(ids, sample, np.empty(0), float(np.sqrt(sizes["m"])), rotation, np.empty((0, 0)), 0)
    points = index.rotated(sample)
    centres = _centres(points, int(np.clip(sizes["n"] // 1000, 1, min(max_lists, len(points)))), rng)
    index = replace(index, centres=centres)
    home = index.nearest_lists(points, 1)[:, 0]
    tried = sample[: min(256, len(sample))]
    products = tried @ sample.T
    products[np.arange(len(tried)), np.arange(len(tried))] = -np.inf
    wanted = np.argsort(-products, axis=1)[:, :k]
    place = np.argsort(index.nearest_lists(index.rotated(tried, as_query=True), len(centres)), axis=1)
    needed = np.sort(np.take_along_axis(place, home[wanted], axis=1).ravel()) + 1
    n_probes = int(needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1])
    return replace(index, homes=home, n_probes=n_probes)


def best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of every row, ties to smaller ids, in that order."""
    order = np.lexsort((ids, -scores, rows))
    ordered = rows[order]
    first = np.searchsorted(ordered, ordered, side="left")
    return order[np.arange(len(order)) - first < k]


def scan(index: Index, queries: pd.DataFrame, candidates: pd.DataFrame, k: int, step: int = 2048) -> pd.DataFrame:
    """The best candidates of a list for each of its queries: query_id, vec_id, score.

    ``queries`` has query_id, embedding and ``least``, a score that the k-th neighbour is known to reach.
    """
    query_ids, asked = queries["query_id"].to_numpy(), np.stack(queries["embedding"].to_numpy())
    ids, vectors = candidates["vec_id"].to_numpy(), np.stack(candidates["embedding"].to_numpy())
    turned, points = index.rotated(asked, as_query=True), index.rotated(vectors)
    least = queries["least"].to_numpy().copy()
    constant = (asked.astype(np.float64) ** 2).sum(1) + index.longest**2
    width = points.shape[1]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for q in range(0, len(asked), 512):
        block = slice(q, q + 512)
        kept = found[0]
        for c in range(0, len(points), step):
            some = points[c : c + step]
            limit = np.maximum(constant[block] - 2 * least[block], 0) * (1 + 1e-5) + 1e-5
            row, column, distance = None, None, None
            for begin in range(0, width, COLUMNS):
                end = min(begin + COLUMNS, width)
                a, b = turned[block, begin:end], some[:, begin:end]
                if row is None:
                    part = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
                    distance = part if distance is None else distance + part
                else:
                    distance = distance + ((a[row] - b[column]) ** 2).sum(1)
                # The rest of the dimensions is known less well the fewer have been seen; at the end nothing is left to guess.
                spread = CERTAINTY * np.sqrt((width - end) / max(width - 1, 1) / end)
                bound = limit * (1 + spread) ** 2 * end / width
                alive = distance <= (bound[:, None] if row is None else bound[row])
                if row is not None:
                    row, column, distance = row[alive], column[alive], distance[alive]
                elif end == width or alive.mean() < 0.3:
                    row, column = np.nonzero(alive)
                    distance = distance[row, column]
            other = query_ids[q + row] != ids[c + column]
            row, column = q + row[other], c + column[other]
            rows = np.concatenate([kept[0], row])
            places = np.concatenate([kept[1], column])
            scores = np.concatenate([kept[2], _scores(asked[row], vectors[column])])
            top = best(rows, ids[places], scores, k)
            kept = rows[top], places[top], scores[top]
            full = np.flatnonzero(np.bincount(kept[0], minlength=1) >= k)
            worst = np.full(len(asked), np.inf)
            np.minimum.at(worst, kept[0], kept[2])
            least[full] = np.maximum(least[full], worst[full])
        found.append(kept)
    rows, places, scores = (np.concatenate(part) for part in zip(*found))
    return pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids[places], "score": scores})


ROUTED = "query_id long, embedding array<float>, least double, lists array<int>, seeds array<struct<vec_id:long,score:double>>"
FOUND = "query_id long, seeds array<struct<vec_id:long,score:double>>"


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int = 20, recall: float = 0.97, max_lists: int = 1024
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding. A query never finds its own vec_id. Ties
    go to the smaller vec_id; scores are double precision, on the original
    vectors. Vectors that are null, zero or hold null or non-finite components take no part, nor do
    those whose length differs from the most common one. Repeated ids count once.
    With fewer candidates than ``k``, all are returned. ``recall`` is the share
    of neighbours that the probed lists are to hold. Only a query for which these
    lists give fewer than ``k`` is filled up from the fitted sample.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(usable(F.col("embedding")))
    width = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = width["n"] if width else 0
    vectors = vectors.where(F.size("embedding") == width).dropDuplicates(["vec_id"])
    queries = queries.select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<float>"))
    queries = queries.where(usable(F.col("embedding")) & (F.size("embedding") == width)).dropDuplicates(["query_id"])
    index = fit(vectors, k, recall, max_lists)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast(index)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Choose each query's lists. The sampled vectors in them tell a score that its k-th neighbour reaches."""
        index = shared.value
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                asked = np.stack(part["embedding"].to_numpy())
                lists = index.nearest_lists(index.rotated(asked, as_query=True), index.n_probes)
                seeds, least = [], []
                for query_id, vector, probed in zip(part["query_id"], asked, lists):
                    others = np.flatnonzero(index.ids != query_id)
                    scores = _scores(index.vectors[others], vector)
                    top = _highest(scores, index.ids[others], k)
                    seeds.append([{"vec_id": int(index.ids[others[i]]), "score": float(scores[i])} for i in top])
                    inside = scores[np.isin(index.homes[others], probed)]
                    least.append(np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else -np.inf)
                yield part.assign(least=least, lists=list(lists.astype(np.int32)), seeds=seeds)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            if len(batch):
                points = index.rotated(np.stack(batch["embedding"].to_numpy()))
                yield batch.assign(list=index.nearest_lists(points, 1)[:, 0].astype(np.int32))

    routed = stored(queries.mapInPandas(route, ROUTED), "routed-queries")
    dealt = stored(vectors.mapInPandas(deal, "vec_id long, embedding array<float>, list int"), "vector-lists")
    asking = routed.select("query_id", "embedding", "least", F.explode("lists").alias("list"))
    # One row per list: how many parts its vectors and its queries are cut into.
    parts = (
        dealt.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("v_parts"))
        .join(asking.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("q_parts")), "list")
    )
    parts = F.broadcast(parts)  # at most max_lists rows

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    left = asking.join(parts, "list").withColumn("q", F.pmod(F.xxhash64("query_id"), F.col("q_parts")).cast("int"))
    left = left.withColumn("v", every("v_parts")).select("list", "q", "v", "query_id", "embedding", "least")
    right = dealt.join(parts, "list").withColumn("v", F.pmod(F.xxhash64("vec_id"), F.col("v_parts")).cast("int"))
    right = right.withColumn("q", every("q_parts")).select("list", "q", "v", "vec_id", "embedding")

    def search(asked: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "seeds": []})
        found = scan(shared.value, asked, candidates, k)
        pairs = [{"vec_id": v, "score": s} for v, s in zip(found["vec_id"], found["score"])]
        grouped = pd.Series(pairs, index=found["query_id"], dtype=object).groupby(level=0).agg(list)
        return pd.DataFrame({"query_id": grouped.index, "seeds": grouped.to_numpy()})

    scanned = left.groupBy("list", "q", "v").cogroup(right.groupBy("list", "q", "v")).applyInPandas(search, FOUND)
    spare = routed.select("query_id", F.lit(True).alias("spare"), "seeds")
    merged = (
        spare.unionAll(scanned.select("query_id", F.lit(False).alias("spare"), "seeds"))
        .groupBy("query_id")
        .agg(*(F.flatten(F.collect_list(F.when(rows, F.col("seeds")))).alias(name) for name, rows in (("hits", ~F.col("spare")), ("seeds", F.col("spare")))))
        .withColumn("all", F.when(F.size("hits") >= k, F.col("hits")).otherwise(F.array_distinct(F.concat("hits", "seeds"))))
    )
    ranked = F.array_sort(F.transform("all", lambda x: F.struct((-x["score"]).alias("s"), x["vec_id"].alias("vec_id"))))
    top = merged.select("query_id", F.posexplode(F.slice(ranked, 1, k)).alias("rank", "hit"))
    return top.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.s")).alias("score"))


def _highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))
