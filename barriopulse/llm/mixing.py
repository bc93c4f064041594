"""Mixing sources to target weights: fractional copy counts, rounded in dependent pairs.

Every document of a source should be taken target / source size times. The whole
part is fixed; the fraction is a probability. Rounding each document alone would
miss the target by a random amount, so documents are rounded in pairs: words move from
one to the other until one of the two probabilities is 0 or 1. The
expected words of a source never change, and only its last open document is
rounded alone. Pairs are settled within small groups; the one open document of each
group goes on to the next level of a reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barriopulse.llm.frames import broadcast_if_few, stored, uniform

#: Documents that one group of the reduction tree settles.
GROUP = 64
OPEN = "struct<unit:bigint,w:double,p:double>"


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, 1, ... for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def source_targets(sources: DataFrame, max_copies: float = 3.0) -> DataFrame:
    """Add ``target``: each source's share of all words by ``weight``.

    No target exceeds ``max_copies`` times the source's size; what a full source
    cannot take is shared among the others by weight. ``sources`` has one row per source.

    With sources sorted by the level at which they fill up, the level that uses up
    all words is the largest one found by taking the sources before each as full.
    """
    full_at = max_copies * F.col("source_size") / F.col("weight")
    by_level = Window.orderBy(full_at, F.col("source").asc_nulls_last())
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_copies
    level = (F.sum("source_size").over(everything) - spent) / F.sum("weight").over(onward)
    return (
        sources.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(max_copies * F.col("source_size"), F.col("_level") * F.col("weight")))
        .drop("_level")
    )


def _settle(state: Column, other: Column, seed: int) -> Column:
    """Move words between the open document and another one until one of them is settled."""
    up = F.least((1 - state["open"]["p"]) * state["open"]["w"], other["p"] * other["w"])
    down = F.least(state["open"]["p"] * state["open"]["w"], (1 - other["p"]) * other["w"])
    move = F.struct(
        up.alias("up"),
        down.alias("down"),
        (uniform(F.lit(seed), state["open"]["unit"], other["unit"]) * (up + down) < down).alias("rises"),
    )

    def settled(unit: Column, taken: int, left: Column, p: Column) -> Column:
        still = F.struct(left["unit"].alias("unit"), left["w"].alias("w"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)).alias("p"))
        done = F.struct(unit.alias("unit"), F.lit(taken).alias("extra"))
        return F.struct(still.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

    def outcome(m: Column) -> Column:
        a = state["open"]
        return (
            F.when(m["rises"] & ((1 - a["p"]) * a["w"] <= other["p"] * other["w"]), settled(a["unit"], 1, other, other["p"] - m["up"] / other["w"]))
            .when(m["rises"], settled(other["unit"], 0, a, a["p"] + m["up"] / a["w"]))
            .when(a["p"] * a["w"] <= (1 - other["p"]) * other["w"], settled(a["unit"], 0, other, other["p"] + m["down"] / other["w"]))
            .otherwise(settled(other["unit"], 1, a, a["p"] - m["down"] / a["w"]))
        )

    return F.element_at(F.transform(F.array(move), outcome), 1)


def _settled_groups(rows: DataFrame, seed: int) -> DataFrame:
    """One row per source and group: the settled documents, and the one that is still open."""
    grouped = rows.groupBy("source", "bucket").agg(F.array_sort(F.collect_list(F.struct("unit", "w", "p"))).alias("docs"))
    start = F.struct(
        F.element_at("docs", 1).cast(OPEN).alias("open"),
        F.array().cast("array<struct<unit:bigint,extra:int>>").alias("done"),
    )
    folded = F.aggregate(F.slice("docs", 2, F.size("docs")), start, lambda state, other: _settle(state, other, seed))
    return grouped.select("source", "bucket", folded.alias("f")).select("source", "bucket", "f.done", F.col("f.open").alias("left"))


def round_fractions(units: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Settle every probability in ``units`` (source, unit, w: words, p) as 0 or 1.

    Returns the decisions (unit, extra) and, per source, the words that its last
    open document took beyond its share (source, surplus). Up to that surplus, the
    taken words of a source equal the sum of w * p. The result depends on the rows
    and the seed alone.
    """
    sizes = units.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("buckets"))
    most = sizes.agg(F.max("buckets")).first()[0] or 0
    level = (
        units.alias("u")
        .join(sizes.alias("s"), F.col("u.source").eqNullSafe(F.col("s.source")))
        .select("u.source", F.pmod(F.xxhash64("unit", F.lit(seed)), F.col("buckets")).alias("bucket"), "unit", "w", "p")
    )
    settled = None
    while True:
        groups = stored(_settled_groups(level, seed), "mix-level")
        done = groups.select(F.explode("done").alias("d")).select("d.unit", "d.extra")
        settled = done if settled is None else settled.unionAll(done)
        left = groups.select("source", F.floor(F.col("bucket") / GROUP).alias("bucket"), "left.*")
        if most <= 1:
            last = left.withColumn("extra", (uniform(F.lit(seed), F.col("unit")) < F.col("p")).cast("int"))
            surplus = last.select("source", (F.col("w") * (F.col("extra") - F.col("p"))).alias("surplus"))
            return settled.unionAll(last.select("unit", "extra")), surplus
        level, most = left, -(-most // GROUP)


def round_by_size(units: DataFrame, seed: int, cuts: tuple[float, ...] = (1.0, 0.125, 0.0)) -> DataFrame:
    """``round_fractions`` over large documents first, so that only a small one can miss the target.

    ``cuts`` are the lower bounds of the size classes, as multiples of the source's
    mean size. The surplus of a class is taken off the probabilities of the next.
    """
    means = units.groupBy("source").agg(F.avg("w").alias("mean"))
    classes = (
        units.alias("u")
        .join(means.alias("m"), F.col("u.source").eqNullSafe(F.col("m.source")))
        .select("u.*", sum((F.col("w") <= cut * F.col("mean")).cast("int") for cut in cuts).alias("class"))
    )
    decisions, surplus = None, None
    for k in range(len(cuts)):
        members = classes.where(F.col("class") == k).drop("class")
        if surplus is not None:
            room = members.groupBy("source").agg(F.sum("w").alias("words"), F.sum(F.col("w") * F.col("p")).alias("share"))
            change = (
                surplus.alias("c")
                .join(room.alias("r"), F.col("c.source").eqNullSafe(F.col("r.source")), "left")
                .withColumn("less", F.greatest(F.least("surplus", "share"), F.col("share") - F.col("words")))
                .select("c.source", "surplus", F.coalesce("less", F.lit(0.0)).alias("less"), (F.col("less") / F.col("words")).alias("shift"))
            )
            change = stored(change, "mix-surplus")
            members = (
                members.alias("u")
                .join(change.alias("c"), F.col("u.source").eqNullSafe(F.col("c.source")), "left")
                .select("u.source", "unit", "w", (F.col("p") - F.coalesce("shift", F.lit(0.0))).alias("p"))
                .withColumn("p", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "p")))
            )
        done, beyond = round_fractions(members, seed + k)
        decisions = done if decisions is None else decisions.unionAll(done)
        if surplus is not None:
            beyond = beyond.unionAll(change.select("source", F.col("surplus") - F.col("less")))
        surplus = beyond.groupBy("source").agg(F.sum("surplus").alias("surplus"))
    return decisions


def mix(docs: DataFrame, source: str = "source", size: str = "size", key: str = "doc_id", max_copies: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` with source_size, target (words its source should give) and ``copies`` (0 to ``max_copies``).

    Sources weigh 1, 2, 3, repeating, in code point order, null last (see
    ``cyclic_weights``). ``size`` holds each document's words, which must not be null.
    Documents without words get the whole part of their source's rate. Rows that are
    equal in key, source and size are taken together or not at all. Input columns
    with the names of added ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies").alias("d")
    unit = F.xxhash64(*(F.col(f"d.{name}") for name in (key, source, size)))
    units = stored(
        docs.groupBy(F.col(source).alias("source"), unit.alias("unit")).agg(F.sum(size).cast("double").alias("w")),
        "mix-units",
    )
    sources = units.groupBy("source").agg(F.sum("w").cast("long").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = stored(
        source_targets(cyclic_weights(sources), float(max_copies))
        .withColumn("rate", F.least(F.lit(float(max_copies)), rate))
        .withColumn("whole", F.floor("rate").cast("int")),
        "mix-rates",
    )
    fraction = F.col("rate") - F.col("whole")
    open_units = (
        units.alias("u")
        .join(rates.alias("r"), F.col("u.source").eqNullSafe(F.col("r.source")))
        .where((fraction > 0) & (F.col("w") > 0))
        .select("u.source", "unit", "w", fraction.alias("p"))
    )
    extra = broadcast_if_few(round_by_size(open_units, seed).where("extra = 1")).alias("e")
    copies = F.col("r.whole") + F.coalesce("e.extra", F.lit(0))
    return (
        docs.join(rates.alias("r"), F.col(f"d.{source}").eqNullSafe(F.col("r.source")))
        .join(extra, unit == F.col("e.unit"), "left")
        .select("d.*", "r.source_size", "r.target", copies.alias("copies"))
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as ``copies`` says."""
    return mixed.where("copies > 0").select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select(
        *(mixed[c] for c in mixed.columns)
    )
