"""Site-relative line deduplication: drop lines that recur on a large share of their host's pages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barriopulse.llm.frames import stored
from barriopulse.llm.shingles import Shingler

#: Lowest hashes of three-word passages that stand for a page when its text is compared.
SKETCH = 32
#: A page with at least this share of common passages is taken for a near copy.
COPIED = 0.8
#: Versions of one article never make up so many of a host's pages; lines that do are its menu, however little text is besides.
MENU = 0.5


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _fingerprint(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\x0c")))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _sketch(texts: pa.Array) -> pa.Array:
    lowest = [grams[:SKETCH].view(np.int64) for grams in map(np.sort, Shingler(3).sets(texts))]
    return pa.array(lowest, pa.list_(pa.int64()))


def _frequent(items: DataFrame, totals: DataFrame, share: float, least: float) -> DataFrame:
    """Per host, the items on more than ``share`` of its pages and at least ``least``: host, items.

    ``items`` has host, item and n, ``totals`` host and n_pages. A host has at most
    (items per page) / ``share`` of them.
    """
    return (
        items.where(F.col("n") >= least)
        .alias("c")
        .join(totals.alias("t"), F.col("c.host").eqNullSafe(F.col("t.host")))
        .where(F.col("n") > share * F.col("n_pages"))
        .groupBy("c.host")
        .agg(F.collect_list("item").alias("items"))
    )


def _without(text: Column, dropped: Column) -> Column:
    """The lines of a text but for those whose fingerprints are in ``dropped``, which may be null."""
    return F.when(dropped.isNull(), _lines(text)).otherwise(
        F.filter(_lines(text), lambda line: ~F.array_contains(dropped, _fingerprint(line)))
    )


def _with_copies_marked(pages: DataFrame, contents: DataFrame, menus: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """``contents`` with ``copied``: whether nearly all of a page's text outside ``menus`` is on many other pages of its host."""
    totals = contents.groupBy("host").agg(F.count("*").alias("n_pages"))
    own = pages.alias("p").join(menus.alias("m"), F.col("p.host").eqNullSafe(F.col("m.host")), "left")
    own = own.select("p.host", "p.content", _sketch(F.array_join(_without(F.col("p.text"), F.col("m.items")), "\n")).alias("sketch"))
    sketches = stored(own.groupBy("host", "content").agg(F.first("sketch").alias("sketch")), "page-sketches")
    passages = sketches.select("host", F.explode("sketch").alias("item")).groupBy("host", "item").agg(F.count("*").alias("n"))
    # A passage that near copies share is missing from the sketches of some, so fewer pages suffice than for a line.
    common = stored(_frequent(passages, totals, max_share / 4, min_pages / 2), "common-passages")
    share = F.size(F.array_intersect("sketch", "items")) / F.size("sketch")
    copied = F.when(F.col("items").isNotNull() & (F.size("sketch") > 0), share >= COPIED).otherwise(False)
    marked = sketches.alias("s").join(common.alias("c"), F.col("s.host").eqNullSafe(F.col("c.host")), "left")
    copies = marked.where(copied).select("s.host", "s.content").alias("k")
    same = F.col("l.host").eqNullSafe(F.col("k.host")) & (F.col("l.content") == F.col("k.content"))
    joined = contents.alias("l").join(copies, same, "left")
    return joined.select("l.host", "l.lines", F.col("k.content").isNotNull().alias("copied"))


def boilerplate_lines(pages: DataFrame, host: str, text: str, max_share: float, min_pages: int) -> DataFrame:
    """Per host, the fingerprints of lines on more than ``max_share`` of its pages: host, items.

    Identical copies of a page count as one page, and so do all near copies in a
    host together, so a page that was crawled many times, or an article in many
    versions, is not taken for boilerplate. Lines on more than ``MENU`` of the pages are
    boilerplate in any case.
    """
    pages = pages.where(F.col(text).isNotNull())
    pages = pages.select(F.col(host).alias("host"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    fingerprints = F.array_distinct(F.transform(_lines(F.col("text")), _fingerprint))
    contents = pages.select("host", "content", fingerprints.alias("lines")).groupBy("host", "content").agg(F.first("lines").alias("lines"))
    contents = stored(contents, "page-lines")
    blank = F.xxhash64(F.lit(""))
    totals = contents.groupBy("host").agg(F.count("*").alias("n_pages"))
    lines = contents.select("host", F.explode("lines").alias("item")).where(F.col("item") != blank)
    menus = stored(_frequent(lines.groupBy("host", "item").agg(F.count("*").alias("n")), totals, MENU, min_pages), "menus")
    contents = _with_copies_marked(pages, contents, menus, max_share, min_pages)
    n_different = F.count_if(~F.col("copied")) + F.max(F.col("copied").cast("int"))
    totals = contents.groupBy("host").agg(n_different.alias("n_pages"))
    counts = contents.select("host", "copied", F.explode("lines").alias("item")).groupBy("host", "item").agg(n_different.alias("n"))
    found = _frequent(counts.where(F.col("item") != blank), totals, max_share, min_pages).unionAll(menus)
    return found.groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))


def drop_boilerplate(
    pages: DataFrame, host: str = "source", text: str = "text", max_share: float = 0.1, min_pages: int = 5
) -> DataFrame:
    """``pages`` with boilerplate lines cut out of ``text``, and ``dropped_lines``, how many were cut.

    A line is boilerplate when it is on at least ``min_pages`` pages of its host
    and on more than ``max_share`` of them, where copies and near copies count once. Lines are compared without leading
    and trailing blanks; blank lines always stay. Pages without a host form one
    host. A null text stays null with 0 dropped lines; a text of boilerplate
    alone becomes empty. Texts of any length are read whole. An input column called ``dropped_lines`` is replaced.
    """
    found = stored(boilerplate_lines(pages, host, text, max_share, min_pages), "boilerplate").alias("b")
    pages = pages.drop("dropped_lines")
    whole = F.col(f"p.{text}")
    kept = _without(whole, F.col("b.items"))
    dropped = F.coalesce(F.size(_lines(whole)) - F.size(kept), F.lit(0))
    return pages.alias("p").join(found, F.col(f"p.{host}").eqNullSafe(F.col("b.host")), "left").select(
        *(F.array_join(kept, "\n").alias(c) if c == text else F.col(f"p.{c}") for c in pages.columns),
        F.when(whole.isNull(), 0).otherwise(dropped).cast("long").alias("dropped_lines"),
    )
