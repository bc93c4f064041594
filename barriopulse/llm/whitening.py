"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never multiplied into a covariance matrix. From a random direction v,
products Xv and Xᵀu alternate and build two orthogonal bases in which X is bidiagonal.
Both products of a step come from one pass over the stored rows, in which every task adds up a few
numbers. The singular values of the small bidiagonal matrix are those of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriopulse.llm.frames import stored

#: Bytes of rows that a task multiplies at a time.
BLOCK = 1 << 22
#: Share of the largest singular value below which a direction counts as empty or a result as final.
NOTHING = 1e-13


def fixed_point(vector: Column, steps: int = 1024, offset: int = 100_000) -> Column:
    """Components as whole numbers of 1/``steps``, from ``offset`` on, so that sums are exact in any order.

    Null if the vector is null or holds null or non-finite components.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(steps * c.cast("double")) + offset))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """The rows packed into blocks of doubles, which every pass reads without unpacking lists."""
    n = max(1, BLOCK // (8 * width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), n):
                rows = _matrix(batch.column(0).slice(start, n), width).astype("<f8")
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["rows"])

    return stored(vectors.mapInArrow(pack, "rows binary"), "vector-blocks")


def _total(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over all blocks. Tasks add up their own blocks, Spark the tasks' sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + measure(np.frombuffer(block.as_buffer(), "<f8").reshape(-1, width))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "part"])

    sums = blocks.mapInArrow(run, f"place int, part {kind}").groupBy("place").agg(F.sum("part").alias("part")).collect()
    return np.array([row["part"] for row in sorted(sums, key=lambda row: row["place"])])


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def bidiagonal_svd(product: Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]], width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values of X and their right singular vectors, as rows.

    ``product(w, makers)`` gives, for p = Xw and the columns U of X ``makers``: p·p, Uᵀp and Xᵀp. Each left
    vector is kept as the w of ``width`` numbers that makes it, since it is as long as the table.
    Both bases are fully reorthogonalised. The search ends when the wanted values are final, after ``width`` steps at most.
    """
    rng = np.random.default_rng(0)
    right, makers, images, diagonal, above = [], np.empty((width, 0)), np.empty((width, 0)), [], []
    v, largest = rng.standard_normal(width), 0.0
    v /= np.linalg.norm(v)
    while True:
        right.append(v)
        w = v
        while True:
            squares, overlaps, image = product(w, makers)
            left = squares - overlaps @ overlaps
            w, image = w - makers @ overlaps, image - images @ overlaps
            largest = max(largest, np.sqrt(max(squares, 0.0)))
            # What little is left after much has been taken away is inexact, so it is measured again.
            if left > squares / 100 or squares <= (1e-7 * largest) ** 2:
                break
        alpha = float(np.sqrt(left)) if left > 0 and squares > (1e-7 * largest) ** 2 else 0.0
        diagonal.append(alpha)
        rest = np.zeros(width)
        if alpha:
            makers, images = np.column_stack([makers, w / alpha]), np.column_stack([images, image / alpha])
            rest = _orthogonal(image / alpha - alpha * v, right)
        beta = float(np.linalg.norm(rest))
        left_vectors, values, right_vectors = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        last = np.abs(left_vectors[-1, :k])
        if len(right) == width or (len(right) >= k and beta > 1e-7 * largest and (beta * last <= NOTHING * largest).all()):
            return values[:k], right_vectors[:k] @ np.array(right)
        if beta <= 1e-10 * largest:
            # These directions are closed in themselves; go on from a new one.
            beta, rest = 0.0, _orthogonal(rng.standard_normal(width), right)
        above.append(beta)
        v = rest / np.linalg.norm(rest)


@dataclass(frozen=True)
class Whitening:
    """What the fit yields; its size depends on the width of the vectors alone."""

    n: int
    sums: list[int]
    components: np.ndarray  # one per row, unit length
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def scaled(self) -> np.ndarray:
        return (self.components / np.sqrt(self.variances)[:, None]).T


def fit(vectors: DataFrame, width: int, k: int) -> Whitening:
    """Fit up to ``k`` components to ``vectors``, one column of whole-number arrays of ``width``."""
    blocks = _blocks(vectors, width)
    counted = _total(blocks, width, lambda rows: np.append(rows.astype(np.int64).sum(0), len(rows)), "long")
    n, sums = int(counted[-1]), [int(s) for s in counted[:-1]]
    mean = np.array([s / n for s in sums])

    def product(w: np.ndarray, makers: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def measure(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            p = centred @ w
            return np.concatenate([[p @ p], (centred @ makers).T @ p, centred.T @ p])

        found = _total(blocks, width, measure)
        return float(found[0]), found[1:-width], found[-width:]

    values, components = bidiagonal_svd(product, width, min(k, width))
    spread = float(_total(blocks, width, lambda rows: np.array([((rows - mean) ** 2).sum()]))[0]) / n
    variances = values**2 / n
    some = variances > max(1e-12 * spread, 0.0)
    variances, components = variances[some], components[some]
    components = components * np.sign(np.take_along_axis(components, np.abs(components).argmax(1)[:, None], 1))
    fitted = Whitening(n, sums, components, variances, variances / (spread or 1.0), 0.0)
    if not len(variances):
        return fitted

    def moments(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ fitted.scaled
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    found = _total(blocks, width, moments) / n
    centre, squares = found[: len(variances)], found[len(variances) :].reshape(len(variances), -1)
    error = float(np.abs(squares - np.outer(centre, centre) - np.eye(len(variances))).max())
    return Whitening(n, sums, components, variances, fitted.explained, error)


WHITENED = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", k: int = 8) -> DataFrame:
    """Every vector's first ``k`` principal components, scaled to variance 1 and uncorrelated.

    ``vector`` holds arrays of whole numbers; see ``fixed_point``. One row per vector
    and component (from 1, by falling variance): ``whitened``, the component's share of all variance
    (``explained``), the number ``n`` of vectors, ``deviation`` (n² times the vector's
    squared distance from the mean, exact) and ``identity_error`` (how far the covariance of
    all whitened values is from the identity). The largest entry of a component is positive.

    Null vectors take no part, nor do those whose length differs from the most common one.
    Repeated rows count each time. Directions without variance give no component, so
    equal vectors, a single one or an empty table give no rows. Other columns are ignored.
    """
    table = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector")).where("vector is not null")
    common = table.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if not common or not common["width"]:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    width = common["width"]
    table = table.where(F.size("vector") == width)
    fitted = fit(table.select("vector"), width, k)
    # Sums of squares are put together from parts that fit into 64 bits each.
    n, sums = fitted.n, np.array(fitted.sums, np.int64)
    high, low = sums >> 24, sums & 0xFFFFFF
    constant, mean, scaled = sum(s * s for s in fitted.sums), np.array([s / n for s in fitted.sums]), fitted.scaled
    m = len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            squares = (rows * rows).sum(1).tolist()
            products = zip((rows @ high).tolist(), (rows @ low).tolist())
            exact = [Decimal(n * n * s - 2 * n * ((a << 24) + b) + constant) for s, (a, b) in zip(squares, products)]
            each = np.repeat(np.arange(len(rows)), m)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), n)),
                pa.array(exact, pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(((rows - mean) @ scaled).ravel()),
                pa.array(np.tile(fitted.explained, len(rows))),
                pa.array(np.full(len(each), fitted.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in WHITENED.split(", ")])

    return table.mapInArrow(run, WHITENED)
