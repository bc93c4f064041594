"""Spelling variants, secrets and whitening against plain models of the same work."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barriopulse.llm import secrets, spelling, whitening


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_composition_lists_every_pair_once():
    draw = random.Random(4)
    for letters in ("ab", "abcdé"):
        words = sorted({"".join(draw.choices(letters, k=draw.randint(0, 7))) for _ in range(150)})
        found = [tuple(sorted(pair)) for pair in spelling.one_edit_pairs(spelling.acceptor(words))]
        assert len(found) == len(set(found))
        assert set(found) == {(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])}


def test_equal_endings_share_their_states():
    root = spelling.acceptor(["baking", "making", "waking"])
    assert len({id(target) for target, _ in root.arcs.values()}) == 1 and root.words == 3


@pytest.mark.parametrize("group", [50_000, 12])
def test_variants_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(spelling, "GROUP", group)
    draw = random.Random(8)
    counts = Counter()
    for _ in range(25):
        base = "".join(draw.choices("abcdeéñ", k=draw.randint(7, 12)))
        counts[base] += draw.choice([5, 40, 400, 4000])
        for _ in range(8):
            i = draw.randrange(len(base))
            counts[base[:i] + draw.choice(["", "x", base[i] + "y"]) + base[i + 1 :]] += draw.choice([2, 2, 30])
    counts["z" * 3000] = counts["z" * 3001] = 2
    counts |= {"chainword": 4000, "chainwrd": 100, "chinwrd": 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame([*counts.items(), (None, 3), ("", 2)], "word string, n long").withColumn("near", F.lit("clash"))
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(table).collect()}
    assert found == {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert any(form[form[w]] for w in counts if form[w]), "some chain of forms has two steps"


def test_vocabulary_counts_latin_words_of_all_texts(spark):
    docs = [(1, "Zürichsee zürichsee ZÜRICHSEE short"), (2, "zürichsee1zürichsee onlyonce"), (3, None), (4, "")]
    found = spelling.vocabulary(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [("zürichsee", 4)], "only A-Z are lowered"
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_patterns_find_secrets_without_a_second_try():
    # Made-up credentials.
    text = 'é API_key": "abc.12" token: secret: abcdefgh AKIA' + "Z9" * 8 + " AKIA12 " + "0a" * 12 + "g " + "0a" * 11
    spans = [(secrets.KINDS[k], text[a:b]) for a, k, b, _ in secrets.find_spans(text) if k != 3]
    assert spans == [("assign", 'API_key": "abc.12'), ("assign", "token: secret"), ("access", "AKIA" + "Z9" * 8), ("hex", "0a" * 12)]


@pytest.mark.parametrize(
    ("text", "literals"),
    [
        # Made-up credentials.
        ('DB = "tr0ub4dor&3"\nalias = DB\npassword = alias', [("tr0ub4dor&3", "password")]),
        ("auth_token: ${LATER}\nLATER=abc123def456ghi789jkl", [("abc123def456ghi789jkl", "auth_token")]),
        ("K = 'first1!pw'\npwd = K\nK = 'second2!x'", [("first1!pw", "pwd")]),
        ('const apiKey: string = "Zx81-aB3dE" + "5fG7h"', [("Zx81-aB3dE", "apiKey"), ("5fG7h", "apiKey")]),
        ('cfg["smtp_password"] = "q!w2e#r4"; user = "a1b2c3d4"', [("q!w2e#r4", "smtp_password")]),
        ("<password>s3cr3tValue</password>", [("s3cr3tValue", "password")]),
        ("--password=s3cr3tValue", [("s3cr3tValue", "password")]),
        ('password = "changeme"\nthe password: please enter it\nif password == "s3cr3tValue"', []),
        ("a = b\nb = a\npassword = a\nkey: value", []),
        ("monkey = 'x9y8z7w6v5u4t3s2r1q0'", []),
    ],
)
def test_literals_count_by_the_names_they_reach(text, literals):
    assert [(text[a:b], name) for a, b, name in sorted(secrets.secret_literals(text))] == literals


def test_secrets_of_odd_texts(spark):
    # Made-up texts, one of them of a million characters without a break.
    rows = [(1, None), (2, ""), (3, "token" + "x" * 1_000_000), (4, "pass-" * 200_000), (5, "token = '0a1b2c3d4e5f6a7b8c9d0e1f'")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("secrets", F.lit(1))
    found = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {1: [], 2: [], 3: [], 4: [], 5: ["assign", "hex", "literal"]}
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def expected_whitening(x, k):
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return values, np.abs(centred @ vectors / np.sqrt(values))


def test_whitening_equals_the_covariance_eigenvectors(spark):
    rng = np.random.default_rng(1)
    raw = (rng.standard_normal((700, 12)) @ rng.standard_normal((12, 12)) + 3).astype(np.float32)
    raw[5] = raw[6]
    rows = [(i, v.tolist()) for i, v in enumerate(raw)]
    odd = [(900, None), (901, [1.0, None] * 6), (902, [float("inf")] * 12), (903, [float("nan")] * 12), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    fixed = table.select("vec_id", whitening.fixed_point(F.col("embedding")).alias("vector"), F.lit(1).alias("component"))
    found = sorted(whitening.whiten(fixed).collect(), key=lambda r: (r["vec_id"], r["component"]))
    x = np.floor(raw.astype(float) * 1024).astype(np.int64) + 100_000
    values, expected = expected_whitening(x, 8)
    assert [(r["vec_id"], r["component"]) for r in found] == [(i, c) for i in range(700) for c in range(1, 9)]
    assert np.abs([r["whitened"] for r in found]) == pytest.approx(expected.ravel(), abs=1e-9)
    total = np.trace(np.cov(x.T, bias=True))
    assert [r["explained"] for r in found[:8]] == pytest.approx(values / total)
    assert [int(r["deviation"]) for r in found[::8]] == ((700 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert all(r["identity_error"] < 1e-9 and r["n"] == 700 for r in found)


def test_whitening_of_tied_and_missing_directions(spark):
    def whitened(rows):
        return whitening.whiten(spark.createDataFrame(list(enumerate(rows)), "vec_id long, vector array<long>")).collect()

    corners = [[1000 * (i == j) for j in range(5)] for i in range(5)]
    found = whitened(corners)
    assert len(found) == 5 * 4, "five corners span four equal directions"
    assert {round(r["explained"], 9) for r in found} == {0.25} and found[0]["identity_error"] < 1e-9
    assert whitened([[1, 2]] * 3) == whitened([[7, 7]]) == whitened([]) == []
    assert len(whitened([[1, 2], [2, 4], [5, 10]])) == 3


def test_bidiagonalisation_stops_when_the_wanted_values_are_final():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 90)) * 0.5 ** np.minimum(np.arange(90), 20)
    steps = []

    def product(w, makers):
        steps.append(1)
        p = x @ w
        return float(p @ p), (x @ makers).T @ p, x.T @ p

    values, vectors = whitening.bidiagonal_svd(product, 90, 4)
    expected = np.linalg.svd(x)
    assert values == pytest.approx(expected[1][:4]) and len(steps) < 60
    assert np.abs(np.diag(vectors @ expected[2][:4].T)) == pytest.approx(np.ones(4))
