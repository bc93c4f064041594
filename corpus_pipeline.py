"""A training corpus from raw documents: filter, clean, deduplicate, mix and encode.

Each stage reads the documents that the one before it kept, and writes a table of its own::

    from corpus_pipeline import run
    tokens = run(spark, "s3a://lake/crawl")     # reads documents.parquet in that folder
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriopulse.llm import bpe, linededup, mixing, ngramjoin, quality
from barriopulse.llm.frames import stored, unused_name, word_count
from barriopulse.llm.queries import tokenizer_file

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def passing_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source does. Null and empty texts go."""
    return quality.judge(docs).where("kept").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that most of their source's pages share; ``n_chars`` follows the text."""
    cleaned = linededup.drop_boilerplate(docs)
    if "n_chars" in docs.columns:
        length = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group that is at least 80 % similar in five-word shingles."""
    return ngramjoin.keep_first(docs, words=5, percent=80).select(docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents left out, kept or repeated up to three times, so that sources come near their target shares."""
    size = unused_name(docs, "words")
    return mixing.take_copies(mixing.mix(docs.withColumn(size, word_count(F.col("text"))), size=size)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, ready for training: doc_id, source, n_tokens, tokens."""
    found = bpe.encode(docs.select("doc_id", "source", "text"), tokenizer_file())
    return found.select("doc_id", "source", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", passing_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed_to_weights),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
