"""Spelling variants in a vocabulary, by composing its acceptor with a one-edit transducer and itself.

Two words that differ by one edit share at least half of their other letters at the start, or at the end.
So each word goes to the group of its first half and to that of its last half. Words
of a group leave the vocabulary's acceptor from one state; what follows is compiled into a minimal
acyclic acceptor, and the composition lists all pairs that it accepts. Groups that
are too large are halved again, so no task holds more than a bounded part of the vocabulary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barriopulse.llm.frames import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that one task composes at a time.
GROUP = 50_000


class State:
    """A state of an acceptor: what may follow, and how many words do."""

    __slots__ = ("final", "arcs", "words")

    def __init__(self) -> None:
        self.final = False
        #: Target and number of words before it in order, by letter.
        self.arcs: dict[str, tuple[State, int]] = {}
        self.words = 0


def acceptor(words: list[str]) -> State:
    """The minimal acyclic acceptor of distinct words in code-point order. Equal endings share their states."""
    known: dict[tuple, State] = {}
    path = [State()]
    previous = ""

    def close(depth: int) -> None:
        while len(path) > depth:
            state = path.pop()
            signature = state.final, tuple((letter, id(target)) for letter, (target, _) in state.arcs.items())
            state = known.setdefault(signature, state)
            if path:
                above = path[-1]
                above.arcs[previous[len(path) - 1]] = state, above.words
                above.words += state.words

    root = path[0]
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        close(shared + 1)
        path.extend(State() for _ in range(len(word) - shared))
        path[-1].final = True
        path[-1].words = 1
        previous = word
    close(1)
    return root


def one_edit_pairs(root: State) -> Iterator[tuple[int, int]]:
    """Places, in order, of all words that differ by one inserted, deleted or replaced letter; each pair once.

    Both acceptors read the same letters up to the edit, so that they are in one
    state until then; after it, they must read the same letters again.
    """
    before = [(root, 0)]
    after: list[tuple[State, State, int, int]] = []
    while before:
        state, place = before.pop()
        if state.words < 2:
            continue
        arcs = [(letter, target, place + skipped) for letter, (target, skipped) in state.arcs.items()]
        for i, (letter, target, first) in enumerate(arcs):
            before.append((target, first))
            after.extend((target, other, first, second) for _, other, second in arcs[:i])
            # One letter more in the first word. Of a run of equal letters, only the last counts as added.
            if target.final and state.final:
                yield first, place
            for following, (longer, skipped) in target.arcs.items():
                if following != letter and following in state.arcs:
                    shorter, passed = state.arcs[following]
                    after.append((longer, shorter, first + skipped, place + passed))
        while after:
            one, two, first, second = after.pop()
            if one.final and two.final:
                yield first, second
            if len(one.arcs) > len(two.arcs):
                one, two, first, second = two, one, second, first
            for letter, (target, skipped) in one.arcs.items():
                if letter in two.arcs:
                    other, passed = two.arcs[letter]
                    after.append((target, other, first + skipped, second + passed))


def vocabulary(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Words of Latin letters with their counts over all texts: word, n. A-Z count as a-z; null texts have none."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"([a-zÀ-ÿ]{{{min_length},}})"), F.lit(1))
    words = docs.select(F.explode(runs).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _halved(rows: DataFrame) -> DataFrame:
    """Put every word into two smaller groups: one shares more letters at the start, the other at the end.

    ``shorter`` is the length of the shorter word of the pairs sought, ``head`` and ``tail`` how
    many letters a group shares so far. At most one of the letters between is edited, so half of the rest agrees on one side.
    """
    more = F.floor((F.col("shorter") - F.col("head") - F.col("tail")) / 2).cast("int")
    sides = F.array_distinct(
        F.array(
            F.struct((F.col("head") + more).alias("head"), F.col("tail").alias("tail")),
            F.struct(F.col("head").alias("head"), (F.col("tail") + more).alias("tail")),
        )
    )
    split = rows.select("word", "n", "shorter", F.explode(sides).alias("side")).select("word", "n", "shorter", "side.head", "side.tail")
    shared = F.left("word", F.col("head")), F.right("word", F.col("tail"))
    return split.withColumn("group", F.xxhash64("shorter", "head", "tail", *shared))


def _groups(words: DataFrame) -> DataFrame:
    """The words of every group, each of which one task can hold: word, n, shorter, head, tail, group."""
    length = F.length("word")
    least = words.agg(F.min(length)).first()[0] or 1
    lengths = F.filter(F.array(length - 1, length), lambda n: n >= least)
    rows = words.select("word", "n", F.explode(lengths).alias("shorter"), F.lit(0).alias("head"), F.lit(0).alias("tail"))
    small: list[DataFrame] = []
    while True:
        rows = stored(_halved(rows), "spelling-groups")
        # With one letter open, a group has no more words than the alphabet has letters, squared.
        large = rows.where("shorter - head - tail > 1").groupBy("group").count().where(F.col("count") > GROUP)
        large = stored(large.select("group"), "spelling-large")
        if large.isEmpty():
            break
        small.append(rows.join(large, "group", "left_anti").select(rows.columns))
        rows = rows.join(large, "group", "left_semi").select(rows.columns)
    for other in small:
        rows = rows.unionAll(other)
    return rows


def _near_in_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of near words within the groups of a bucket, listed for both words: word, near, near_n."""
    groups: dict[tuple, list[tuple[str, int]]] = defaultdict(list)
    for word, n, shorter, head, tail in zip(*(rows[c].tolist() for c in ("word", "n", "shorter", "head", "tail"))):
        groups[shorter, head, tail, word[:head], word[len(word) - tail :]].append((word, n))
    found = []
    for (shorter, head, tail, _, _), members in groups.items():
        if len(members) > 1:
            middles = sorted((word[head : len(word) - tail], word, n) for word, n in members)
            for i, j in one_edit_pairs(acceptor([middle for middle, _, _ in middles])):
                (_, a, a_n), (_, b, b_n) = middles[i], middles[j]
                if min(len(a), len(b)) == shorter:
                    found += [(a, b, b_n), (b, a, a_n)]
    return pd.DataFrame(found, columns=["word", "near", "near_n"]).astype({"near_n": "int64"})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words at one edit from each other, in both directions: word, near, near_n."""
    groups = _groups(words)
    n_buckets = max(1, groups.count() // GROUP)
    buckets = groups.withColumn("bucket", F.pmod("group", F.lit(n_buckets)))
    found = buckets.groupBy("bucket").applyInPandas(_near_in_groups, "word string, near string, near_n long")
    # A pair that agrees in both halves is found twice.
    return found.groupBy("word", "near").agg(F.first("near_n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of every word's chain of forms: word, root. Counts grow along a chain, so it is short and has no loops."""
    links = stored(forms, "spelling-forms")
    reached = links.select("word", F.col("form").alias("root"))
    following = links.select(F.col("word").alias("root"), F.col("form").alias("next"))
    while True:
        further = reached.join(following, "root", "left")
        reached = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Link every word to the common word that it is probably a misspelling of.

    ``words`` has distinct words (word) and their counts (n). Two words are near if they differ by one inserted,
    deleted or replaced code point. A word's ``form`` is its most frequent near word (ties: the
    first in code-point order) if that is at least ``times`` as frequent, else null; ``root``
    is where following forms ends, the word itself without a form. ``n_near`` counts
    near words, ``form_n`` is the form's count. Words that are null or empty are left out, other columns ignored.
    """
    words = stored(words.where("word != ''").select("word", F.col("n").cast("long").alias("n")), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left")
    is_form = -F.col("best.order") >= times * F.col("n")
    linked = stored(
        joined.select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.order")).alias("form_n"),
        ),
        "spelling-links",
    )
    roots = _roots(linked.where("form is not null").select("word", "form"))
    rooted = linked.join(roots, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
