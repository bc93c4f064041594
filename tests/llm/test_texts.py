"""Line dedup, quality rules, chats, shards and mixing on small made-up rows, odd ones included."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barriopulse.llm import chat, linededup, mixing, quality, sharding
from barriopulse.llm.frames import word_count

DOCS = "doc_id long, text string, source string"


def test_line_dedup_drops_only_lines_shared_by_the_host(spark):
    rows = [(i, f"Menu\nown line {i}\n\nlast {i}", "a") for i in range(20)]
    rows += [(100 + i, f"Menu\nother {i}", "b" if i else None) for i in range(3)]
    rows += [(200 + i, "copied page\nwith two lines", "a") for i in range(30)] + [(300, None, "a"), (301, "", "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("dropped_lines", F.lit("clash"))
    got = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in linededup.drop_boilerplate(docs).collect()}
    assert len(got) == len(rows)
    assert got[3] == ("own line 3\n\nlast 3", 1)
    assert got[101] == ("Menu\nother 1", 0) and got[100] == ("Menu\nother 0", 0)
    assert got[205] == ("copied page\nwith two lines", 0), "copies of one page are no boilerplate"
    assert got[300] == (None, 0) and got[301] == ("", 0)


def test_near_copies_of_an_article_keep_their_lines(spark):
    # Made-up pages: a third are versions of one article, each with a word of its own in one line.
    article = [" ".join(f"w{n}x{k}" for k in range(20)) for n in range(10)]
    rows = []
    for i in range(90):
        lines = list(article) if i % 3 == 0 else [" ".join(f"p{i}n{n}x{k}" for k in range(9)) for n in range(4)]
        if i % 3 == 0:
            lines[i // 3 % 10] = lines[i // 3 % 10].replace("x7 ", f"x7v{i} ")
        rows.append((i, "\n".join(["Menu of the whole site", *lines]), "a"))
    got = {r["doc_id"]: r["text"] for r in linededup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: text.split("\n", 1)[1] for i, text, _ in rows}


@pytest.mark.parametrize("own", [1, 3, 10])
def test_pages_that_are_mostly_menu_lose_it(spark, own):
    menu = [f"Menu entry {k} of the site" for k in range(40)]
    lines = {i: [f"own line {k} of page {i}" for k in range(own)] for i in range(200)}
    docs = spark.createDataFrame([(i, "\n".join(menu + text), "a") for i, text in lines.items()], DOCS).withColumn("host", F.lit("clash"))
    got = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in linededup.drop_boilerplate(docs).collect()}
    assert got == {i: ("\n".join(text), 40) for i, text in lines.items()}


def test_columns_with_the_names_of_inner_ones_survive(spark):
    docs = spark.createDataFrame([(i, "some words here", "a") for i in range(9)], DOCS).withColumn("size", F.lit(3))
    names = ["_host", "host", "extra", "whole", "unit", "items", "path", "_words", "copy"]
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in names})
    results = [linededup.drop_boilerplate(docs), mixing.take_copies(mixing.mix(docs)), quality.judge(docs)]
    for rows in (result.collect() for result in results):
        assert rows and all(row[name] == f"own {name}" for row in rows for name in names)


def test_repeated_words_agree_with_a_plain_count():
    words = [b"%d" % (i % 11) for i in range(40)] + [b"x%d" % i for i in range(50)] + [b"1", b"2"] * 9
    times = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if times[tuple(words[i : i + 8])] > 1 for k in range(8)}
    assert quality.repeated_words(words) == len(covered) > 0
    assert quality.repeated_words(words[:8]) == 0
    assert quality.repeated_words([b"one"] * 300_000) == 300_000


def test_hosts_that_mostly_fail_lose_their_good_documents(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good, "good") for i in range(50)] + [(100 + i, "short", "bad") for i in range(49)] + [(199, good, "bad")]
    rows += [(200, None, None), (201, good, None), (202, good, "new")]
    got = {r["doc_id"]: r for r in quality.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0]["kept"] and got[202]["kept"]
    assert not got[199]["base_failed"] and not got[199]["kept"]
    assert got[200]["base_failed"] and got[200]["n_words"] == 0


def test_every_participant_becomes_the_assistant_once(spark):
    # Made-up turns for this test.
    turns = [(1, 1, "ann", "Hi"), (1, 2, "bob", "Hello\nAnn"), (1, 0, "system", "Be kind"), (1, 3, "ann", None), (2, 5, "system", "x")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["conv_id"], r["speaker"]) for r in rows} == {(1, "ann"), (1, "bob")}
    bob = next(r for r in rows if r["speaker"] == "bob")
    assert bob["text"] == "<|system|>\nBe kind\n<|user name=ann|>\nHi\n<|assistant|>\nHello\nAnn\n<|user name=ann|>\n\n"
    assert [(bob["text"][s["start"] : s["end"]], s["learn"]) for s in bob["spans"]] == [
        ("Be kind", False), ("Hi", False), ("Hello\nAnn", True), ("", False),
    ]


def test_long_dialogues_are_cut_into_parts(spark):
    turns = spark.range(600).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit("t").alias("text"))
    whole = chat.rotate_perspectives(turns).collect()
    assert [(r["part"], r["n_turns"], r["speaker"], len(r["spans"])) for r in whole] == [(0, 600, "unknown", 600)]
    rows = chat.rotate_perspectives(turns, turns_per_part=256).collect()
    assert sorted((r["part"], r["n_turns"], r["speaker"]) for r in rows) == [(0, 256, "unknown"), (1, 256, "unknown"), (2, 88, "unknown")]


def test_parts_repeat_the_context_and_skip_silent_speakers(spark):
    # A made-up dialogue with timestamps for turn numbers.
    rows = [(1, 0, "system", "Be kind"), *((1, 1000 * i, "ann" if i < 200 else "bob", f"t{i}") for i in range(1, 300)), (1, None, "bob", "end")]
    rendered = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), turns_per_part=256).collect()
    got = {(r["part"], r["speaker"]): r for r in rendered}
    assert {key: r["n_turns"] for key, r in got.items()} == {(0, "ann"): 256, (0, "bob"): 256, (1, "bob"): 46}
    assert got[1, "bob"]["text"].startswith("<|system|>\nBe kind\n<|assistant|>\nt256\n")
    assert got[1, "bob"]["text"].endswith("t299\n<|assistant|>\nend\n")


def test_shards_are_balanced_and_numbered_without_gaps(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    rows = sharding.assign_shards(docs.unionByName(docs.limit(1).select(F.lit(None).alias("doc_id"), F.lit(None).alias("text"))), 7).collect()
    assert len(rows) == 3001
    shards = {s: [r for r in rows if r["shard"] == s] for s in range(7)}
    assert all(sorted(r["place"] for r in part) == list(range(len(part))) for part in shards.values())
    sizes = [sum(r["size"] for r in part) for part in shards.values()]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 7


def test_later_runs_edit_the_latest_map(spark, tmp_path):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    folder = str(tmp_path / "map")
    runs = [(docs.where("doc_id < 18000"), 8), (docs.withColumn("text", F.lit("an edited text")), 8), (docs, 9)]
    placed = [{r["doc_id"]: r["shard"] for r in sharding.assign_shards(d, n, map_folder=folder).collect()} for d, n in runs]
    assert sharding.latest_version(spark, folder) == 3 and sharding.load_map(spark, folder, 1).count() > 7000
    moved = [sum(after[doc] != shard for doc, shard in before.items()) for before, after in zip(placed, placed[1:])]
    assert moved[0] < 0.05 * 20_000 and moved[1] < 0.15 * 20_000
    assert max(Counter(placed[2].values()).values()) < 1.05 * 20_000 / 9


def test_rebalancing_moves_few_slots():
    sizes = [(slot, 100 + slot % 7, 1) for slot in range(1000)]
    before = sharding.balanced_map(sizes, 10)
    after = sharding.rebalanced_map(before, sizes, 11)
    moved = [slot for slot in before if before[slot] != after[slot]]
    loads = Counter({shard: 0 for shard in range(11)})
    for slot, n_bytes, _ in sizes:
        loads[after[slot]] += n_bytes
    assert sum(after[slot] == 10 for slot in moved) > 80 and len(moved) < 110
    assert max(loads.values()) < 1.05 * min(loads.values())


def test_the_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i * 37 % 300), "abcde"[i % 5]) for i in range(1000)] + [(2000, "one", "small"), (2001, None, None), (2002, "", "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", word_count(F.col("text"))).withColumn("target", F.lit("clash"))
    mixed = mixing.mix(docs).select("doc_id", "source", "size", "source_size", "target", "copies")
    got = mixed.collect()
    assert len(got) == len(rows) and all(0 <= r["copies"] <= 3 for r in got)
    total = sum(r["size"] for r in got)
    targets = {r["source"]: r["target"] for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    assert targets["small"] == 3 and targets["b"] == pytest.approx(2 * targets["a"])
    for source in "abcde":
        taken = sum(r["copies"] * r["size"] for r in got if r["source"] == source)
        assert taken == pytest.approx(targets[source], rel=0.005)
    assert sorted(got, key=str) == sorted(mixing.mix(docs.repartition(7)).select(mixed.columns).collect(), key=str)


@pytest.mark.parametrize("operator", [linededup.drop_boilerplate, quality.judge, lambda d: sharding.assign_shards(d, 3)])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_empty_mix(spark):
    assert mixing.mix(spark.createDataFrame([], DOCS).withColumn("size", F.lit(1))).count() == 0


def test_word_count_takes_ascii_space_only(spark):
    texts = ["a b c\td", " \n ", None, "x"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count(F.col("text")).alias("n")).collect()
    assert [r["n"] for r in got] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
