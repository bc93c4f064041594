"""BPE, similarity join, neighbours, web pages and personal data against plain models of the same work."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barriopulse.llm import bpe, neighbours, ngramjoin, pii, webpages
from barriopulse.llm.components import components
from barriopulse.llm.lexicon import Lexicon, compile_lexicon
from barriopulse.llm.prefixtree import PrefixTree
from barriopulse.llm.shingles import Shingler


def roots(n, links):
    parent = list(range(n))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        parent[max(top(a), top(b))] = min(top(a), top(b))
    return [top(i) for i in range(n)]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_lexicon_returns_the_ids_of_its_words_alone():
    words = {b"": [9], b"a": [1], b"ab": [2, 3], b"cab": [4], b"cb": [], b"dab": [7]}
    packed = {word: np.array(ids, "<u4").tobytes() for word, ids in words.items()}
    lexicon = Lexicon.mapped(compile_lexicon(packed.items()))
    assert lexicon.ids(list(packed)) == list(packed.values())
    assert lexicon.ids([b"c", b"abc", b"z"]) == [None] * 3
    assert Lexicon(compile_lexicon([])).ids([b"a"]) == [None]


def test_latin_texts_are_cut_like_all_others():
    draw = random.Random(5)
    latin = "".join(map(chr, range(0x250)))
    texts = [latin, *("".join(draw.choices(latin + " '' '", k=60)) for _ in range(3000)), "it's we're I'm you'll he'd I've  't 's"]
    assert all(bpe.LATIN_WORD.findall(text) == bpe.WORD.findall(text) for text in texts)


def test_words_merged_together_equal_words_merged_alone(tokenizer):
    draw = random.Random(6)
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    words = ["".join(draw.choices("aaabethinors é", k=draw.randint(0, 45))).encode() for _ in range(3000)]
    alone = [np.array(vocabulary.merge(word), "<u4").tobytes() for word in words]
    assert bpe.Merger(vocabulary).merge(words) == alone


def test_an_encoder_keeps_only_words_of_its_lexicon(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    merge = bpe.Merger(vocabulary).merge
    encoder = bpe.Encoder(vocabulary, Lexicon(compile_lexicon([(b"the", *merge([b"the"]))])))
    assert list(encoder.encode(["the quokka", "quokka"])) == [b"".join(merge([b"the", b" quokka"])), *merge([b"quokka"])]
    assert set(encoder.known) == {"the"}


def test_bpe_equals_the_reference_tokenizer(spark, tokenizer):
    from tokenizers import Tokenizer

    draw = random.Random(3)
    letters = "ab'sdtrel  \n\t\r.,!09é中\x1c\x85👍🏽"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 80))) for _ in range(300)]
    texts += [None, "", "a<|endoftext|> b<|endoftext|>", "word " * 5000, "ab" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("tokens", F.lit(1))
    rows = bpe.decode(bpe.encode(docs, tokenizer, n_words=50), tokenizer).collect()
    expected = Tokenizer.from_file(tokenizer)
    for row in rows:
        ids = expected.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["tokens"], "<u4").tolist() == ids
        assert row["decoded"] == (row["text"] or "")
    assert len(rows) == len(texts)


def test_prefix_tree_finds_the_components_of_all_pairs():
    rng = np.random.default_rng(0)
    for _ in range(60):
        base = rng.choice(400, 50, replace=False)
        sets = [np.union1d(base[rng.random(50) > rng.random() / 4], rng.integers(0, 400, 3)).astype(np.uint64) for _ in range(25)]
        close = [(i, j) for i in range(25) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]
        assert roots(25, PrefixTree(sets).links(85)) == roots(25, close)


def test_shingles_count_like_word_tuples():
    texts = ["A b  c\td E", "a B c d", "", None, "x", "Äb c d e\n", "a b c d e " * 3, "y " * 9]
    for text, found in zip(texts, Shingler(4).sets(pa.array(texts))):
        words = (text or "").encode().lower().split()
        assert len(found) == len({tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))})


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 120)] + [(7, 7), (300, 300)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 120)}


@pytest.mark.parametrize("cell", [4_000_000, 300])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(ngramjoin, "CELL", cell)
    draw = random.Random(5)
    texts = []
    for _ in range(12):
        words = [f"w{draw.randint(0, 500)}" for _ in range(draw.randint(3, 90))]
        for _ in range(6):
            texts.append(" ".join(w if draw.random() > 0.01 else "changed" for w in words))
    texts += [None, "", " \n", "one", "One", "one two"]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))} for w in ((t or "").lower().split() for t in texts)]
    close = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngramjoin.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), root) for i, root in enumerate(roots(len(texts), close))}
    kept = {r["doc_id"] for r in ngramjoin.keep_first(docs).collect()}
    assert kept == set(roots(len(texts), close))


def test_a_passage_in_all_documents_joins_no_groups(spark, monkeypatch):
    monkeypatch.setattr(ngramjoin, "FREQUENT", 0)
    passage = [f"quoted{k}" for k in range(12)]
    bodies = [[f"d{i}w{k}" for k in range(75)] for i in range(30)]
    texts = [" ".join(body[:cut] + passage + body[cut:]) for body in bodies for cut in (30, 31)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = ngramjoin.prefixes(docs, "doc_id", "text", 5, 80).cache()
    ids = [row["set_id"] for row in table.orderBy("doc_id").collect()]
    found = {row["node"]: row["root"] for row in ngramjoin.candidate_groups(table, 80).collect()}
    assert found == {node: min(pair) for pair in zip(ids[::2], ids[1::2]) for node in pair}


def test_neighbours_reach_the_recall_of_their_index(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6000, 16)).astype(np.float32) * rng.uniform(0.5, 2, (6000, 1)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table.where("vec_id % 100 = 0"), table, k=10).collect()
    hits = 0
    for query in range(0, 6000, 100):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        expected = np.lexsort((np.arange(6000), -scores.round(9)))[:10].tolist()
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert all(score == pytest.approx(scores[i]) for _, i, score in own)
        hits += len(set(expected) & {i for _, i, _ in own})
    assert len(found) == 600 and hits >= 0.9 * 600
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_come_from_the_lists_and_not_from_the_sample(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SAMPLE", 400)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 24)) * 2
    vectors = (centres[rng.integers(0, 40, 12_000)] + rng.standard_normal((12_000, 24))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table.where("vec_id % 100 = 0"), table, k=20).collect()
    hits = 0
    for query in range(0, 12_000, 100):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {r["vec_id"] for r in found if r["query_id"] == query})
    assert len(found) == 20 * 120 and hits >= 0.9 * 20 * 120


def test_pages_follow_their_hosts_consensus(spark):
    body = "A long paragraph of the article, with words enough to win. " * 3
    page = '<body><nav><a href="/">Home</a></nav><div class="post-{0}"><h1>T{0}</h1><p>{1}<br>x &amp; y<p>end</div><div class="comments"><p>{2}</div><script>"</p>"</script><footer>f</footer>'
    rows = [(i, "https://User@Site.org:80/a", page.format(i, body, "me too")) for i in range(5)]
    rows += [(9, "http://site.org/b", page.format(9, "", "a very long comment " * 90)), (10, None, None), (11, "x", "<p>plain"), (12, "", "<nav>menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["main_text"] for r in webpages.extract_main_text(pages).collect()}
    assert found[1] == f"T1 {body.strip()} x & y end"
    assert found[9] == "T9 x & y end"
    assert (found[10], found[11], found[12]) == ("", "plain", "")


def test_articles_of_several_containers_stay_whole(spark):
    # Made-up articles.
    parts = '<section class="intro">{0}</section><section class="body">{1}</section><section class="end">{0}</section>'
    parts = parts.format("lead " * 50, "body " * 200)
    beside = f'<div class="page"><h1>Title</h1><div class="content">{"text " * 300}</div></div><div class="legal">(c)</div>'
    single = f'<article class="w-1/2"><section class="body">{"only " * 90}</section></article>'
    rows = [(1, "//parts.org", f'<article class="w-1/2">{parts}</article>'), (2, "//plain.org", f'<div class="post">{parts}</div>')]
    rows += [(3, "//beside.org", beside), *((i, "//parts.org", single) for i in range(4, 9))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["main_text"].split() for r in webpages.extract_main_text(pages).collect()}
    assert found[1] == found[2] == ["lead"] * 50 + ["body"] * 200 + ["lead"] * 50
    assert found[3] == ["Title"] + ["text"] * 300


@pytest.mark.parametrize("layout", ["site-content has-sidebar", "main no-sidebar", "post with-comments", "right-sidebar", "widget Blog"])
def test_layout_classes_do_not_hide_the_article(layout):
    # A made-up page.
    block = '<div class="elementor-widget-container"><p>{}</p></div>'
    noise = '<div class="{}"><p>noise of the page</p></div>'
    blocks = "".join(block.format(f"part {i} of the text") for i in range(5))
    around = "".join(map(noise.format, ("comments-area", "sidebar", "site-footer", "widget widget_text")))
    page = f'<body><div class="{layout}"><h1>Title</h1>{blocks}{around}</div></body>'
    expected = " ".join(["Title", *(f"part {i} of the text" for i in range(5))])
    assert webpages.main_text(page, webpages.best_container(page)) == expected


@pytest.mark.parametrize("tag", ['p data-title="The hidden valley"', 'p class="hidden md:block"', 'p class="a""', "p data-a=it's", 'p title="a > b"'])
def test_attributes_are_read_like_browsers_do(tag):
    # A made-up page.
    page = f'<article><{tag}>the whole text</p><p hidden>no</p><p style="color:red; display: none">no</p></article>'
    assert webpages.main_text(page, webpages.best_container(page)) == "the whole text"


@pytest.mark.parametrize("name", ["newsletter-signup", "related-articles", "promo-rail", "cookie-bar"])
def test_blocks_named_after_other_content_stay_out(name):
    # A made-up page.
    page = f'<article class="has-related-articles"><p>{"text " * 40}</p><div class="{name}"><p>see this too</p></div></article>'
    assert webpages.main_text(page, webpages.best_container(page)).split() == ["text"] * 40


def test_comments_longer_than_the_article_stay_out():
    # A made-up page.
    page = f'<div class="post"><h1>T</h1><p>short</p></div><div id="comments"><p>{"me too " * 99}</p></div>'
    assert webpages.main_text(page, webpages.best_container(page)) == "T short"


def test_patterns_find_personal_data():
    # Made-up addresses and numbers.
    text = "é a@b.c_x@y.org, 10.0.0.256, 10.0.0.1; 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999 @ +1 2"
    passed, _ = pii.pattern_spans(text)
    assert [(pii.KINDS[k], text[a:b]) for k, a, b in passed] == [
        ("email", "a@b.c"), ("email", "_x@y.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]


def test_the_field_learns_the_patterns_and_generalises(spark):
    # Made-up numbers and addresses in made-up sentences.
    draw = random.Random(1)

    def line(country="+1 "):
        filler = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(12)]
        number = f"{country}({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
        datum = draw.choice([number, f"{filler[0]}.{draw.randint(10, 99)}@mail.example.com", str(draw.randint(1, 99))])
        return " ".join([*filler[:6], datum, *filler[6:]])

    docs = spark.createDataFrame([(i, line()) for i in range(600)], "doc_id long, text string")
    table = pii.labelled_lines(docs)
    field = pii.train(table[:400])
    right = total = 0
    for words, labels in table[400:]:
        coded = np.array([field.features(word) for word in words])
        right += int((pii.decode(field, coded, np.array([0])) == labels).sum())
        total += len(words)
    assert right / total > 0.98
    rows = [(1, "please call (312) 555-1234 today"), (2, None), (3, "nothing here at all"), (4, "call +1 (312) 555-1234 now")]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), field).collect()
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["exact"]) for s in r["personal_data"]] for r in found}
    assert spans[1] == [("phone", 12, 26, False)], "no country code, so no pattern matches"
    assert spans[2] == spans[3] == [] and spans[4] == [("phone", 5, 22, True)]


def test_the_field_finds_secrets_that_only_the_training_labels_know(spark):
    # Made-up credentials in made-up sentences.
    draw = random.Random(2)

    def secret():
        return "".join(draw.choices("0123456789abcdef", k=40))

    def line(i):
        filler = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(8)]
        datum = [f'token = "{secret()}"', f"room {draw.randint(1, 99)}", f"in {draw.randint(1900, 2030)}"][i % 3]
        return " ".join([*filler[:4], datum, *filler[4:]])

    field = pii.train(pii.labelled_lines(spark.createDataFrame([(i, line(i)) for i in range(900)], "doc_id long, text string")))
    token = secret()
    rows = [(1, f'set token = "{token}" here'), (2, "in 1999 there were 12 rooms"), (3, "字" * 100 + "1")]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), field).collect()
    spans = {r["doc_id"]: [(s["kind"], rows[r["doc_id"] - 1][1][s["start"] : s["end"]]) for s in r["personal_data"]] for r in found}
    assert [kind for kind, _ in spans[1]] == ["secret"] and token in spans[1][0][1]
    assert spans[2] == spans[3] == []
    assert pii.shape("字" * 100 + "1")[1] == "1 digits"
