"""The operators of this package applied to a folder of tables: each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barriopulse.llm import bpe, chat, linededup, mixing, neighbours, ngramjoin, pii, quality, secrets, sharding, webpages, whitening
from barriopulse.llm.frames import stored, word_count


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that recur on more than a tenth of their source's pages."""
    return linededup.drop_boilerplate(_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def rotated_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once from each participant's side, with loss masks."""
    return chat.rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to 24 shards of nearly equal bytes, with their place in the shard."""
    placed = sharding.assign_shards(_documents(spark, data_dir), n_shards=24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them.

    The tokens are stored in between, so that no task runs an encoder and a decoder at once.
    """
    encoded = bpe.encode(_documents(spark, data_dir).select("doc_id", "text"), tokenizer_file()).drop("text")
    return bpe.decode(stored(encoded, "tokens"), tokenizer_file()).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it and its source pass the quality rules."""
    return quality.judge(_documents(spark, data_dir).select("doc_id", "source", "text")).select(
        "doc_id", *quality.STATISTICS, "base_failed", "kept", "source", "failure_rate"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    text = F.col("main_text")
    return webpages.extract_main_text(pages).select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of e-mail addresses, IP addresses, card and phone numbers in every document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    field = pii.train(pii.labelled_lines(docs))
    found = pii.find_personal_data(docs, field).drop("text")
    exact = F.filter("personal_data", lambda span: span["exact"])

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, pii.PATTERN_KINDS)
    return found.select("doc_id", *counts, F.sha2(joined(exact), 256).alias("base_sha256"), joined("personal_data").alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every document is taken so that sources come near their target shares of all words."""
    sized = _documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are at least 85 % similar."""
    return ngramjoin.near_duplicates(_documents(spark, data_dir), words=4, percent=85)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document: by pattern, and by the names that literals are assigned to."""
    found = secrets.find_secrets(_documents(spark, data_dir).select("doc_id", "text")).drop("text")

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("secrets", lambda span: span["kind"] != "literal")
    return found.select("doc_id", *map(count, secrets.KINDS[:3]), F.sha2(joined(patterns), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight principal components of every embedding, scaled to variance 1.

    ``deviation`` is null where it does not fit into a long.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", whitening.fixed_point(F.col("embedding")).alias("vector"))
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
