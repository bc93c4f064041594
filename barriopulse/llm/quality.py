"""Quality rules with host verdicts: text statistics per document, failure rates per host."""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barriopulse.llm.frames import ASCII_SPACE, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """How many words lie in a window of ``size`` words that occurs at least twice."""
    starts = len(words) - size + 1
    if starts < 2:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = each[:starts].copy()
    for k in range(1, size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[k : k + starts]
    order = np.argsort(mixed)
    twins = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    if not len(twins):
        return 0
    # Equal hashes only nominate windows; the words themselves, numbered, decide.
    nominated = np.unique(np.concatenate([order[twins], order[twins + 1]]))
    numbers = {word: i for i, word in enumerate(words)}
    numbered = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    nominated = nominated[np.lexsort([numbered[nominated + k] for k in range(size)])]
    equal = np.ones(len(nominated) - 1, bool)
    for k in range(size):
        equal &= numbered[nominated[1:] + k] == numbered[nominated[:-1] + k]
    repeated = nominated[np.append(equal, False) | np.append(False, equal)]
    edges = np.bincount(repeated, minlength=len(words) + 1) - np.bincount(repeated + size, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of ``STATISTICS`` for one text; zeros for null."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(ASCII_SPACE):
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines,
        repeated_words(words),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(text) for text in texts], columns=list(STATISTICS), dtype="int64")


def measure(docs: DataFrame, text: str = "text", min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """``docs`` with the text statistics and ``base_failed``: too short, or too much of it repeated."""
    named = docs.drop(*STATISTICS, "base_failed", "_statistics").withColumn("_statistics", _statistics(F.col(text)))
    failed = (F.col("_statistics.n_words") < min_words) | (
        100 * F.col("_statistics.n_repeat_words") > max_repeat_percent * F.col("_statistics.n_words")
    )
    return named.select(*[c for c in named.columns if c != "_statistics"], "_statistics.*", failed.alias("base_failed"))


def host_verdicts(measured: DataFrame, host: str = "source", max_failure_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and ``host_kept``.

    The prior is a beta distribution fitted to the hosts' own rates by the
    method of moments. A host with few documents is judged close to the average
    host, one with many documents by its own record.
    """
    hosts = stored(
        measured.groupBy(F.col(host).alias("host")).agg(
            F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
        ),
        "host-failures",
    )
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean, spread = moments["mean"] or 0.0, moments["spread"] or 0.0
    widest = mean * (1 - mean)
    # At most a million pseudo-documents, for hosts that all fail alike; at least one.
    strength = min(max(widest / spread - 1, 1.0), 1e6) if spread > widest / 1e6 else 1e6 if widest else 1.0
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", F.col("failure_rate") <= max_failure_rate)


def judge(docs: DataFrame, host: str = "source", text: str = "text", max_failure_rate: float = 0.5) -> DataFrame:
    """``docs`` with the statistics, ``base_failed``, the host's ``failure_rate`` and ``kept``.

    A document is kept when it passes the rules and its host does: the host's
    shrunk failure rate is at most ``max_failure_rate``. Documents without a host
    are judged together as one host; a null or empty text fails. Input columns
    with the names of added ones are replaced.
    """
    verdicts = stored(host_verdicts(measure(docs.select(host, text), text), host, max_failure_rate), "host-verdicts")
    measured = measure(docs.drop("failure_rate", "kept"), text).alias("d")
    kept: Column = ~F.col("d.base_failed") & F.coalesce("v.host_kept", F.lit(True))
    joined = measured.join(verdicts.alias("v"), F.col(f"d.{host}").eqNullSafe(F.col("v.host")), "left")
    return joined.select("d.*", "v.failure_rate", kept.alias("kept"))
