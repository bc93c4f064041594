"""Personal data in texts: exact patterns, and a linear-chain conditional random field over word shapes.

The patterns label a small sample of lines, and so do those for secrets. A field trained on them reads every
line of the corpus and adds what looks like personal data in its context but misses the
patterns, such as a phone number without a country code, or a person's access token.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barriopulse.llm import secrets
from barriopulse.llm.frames import ASCII_SPACE, WORD_PATTERN

#: Secrets have no pattern here: the trained field alone finds them.
KINDS = ("email", "ip", "card", "phone", "secret")
PATTERN_KINDS = KINDS[:4]
LABELS = ("none", *KINDS)
Span = tuple[int, int, int]  # index in KINDS, start, end

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _luhn(digits: str) -> bool:
    doubled = (d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that match a pattern: those that pass its check, and those that fail it. By kind, then start."""
    passed: list[Span] = [(0, *span) for span in _emails(text)]
    failed: list[Span] = []
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        for found in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", found[0])
            if kind == 1:
                good = all(len(part) < 4 and int(part) <= 255 for part in re.sub(r"(?<![0-9])0+(?=[0-9])", "", found[0]).split("."))
            elif kind == 2:
                good = 16 <= len(digits) <= 19 and _luhn(digits)
            else:
                good = 8 <= len(digits) <= 15
            if good:
                passed.append((kind, *found.span()))
            elif kind != 2 or len(digits) > 11:  # any two digits match the card pattern, but few are meant as a card
                failed.append((kind, *found.span()))
    return passed, failed


def shape(word: str) -> tuple[str, str]:
    """Word shape: letters and digits by class with runs and mixtures shortened; and how many digits there are."""
    classes = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "0", word))
    classes = re.sub(r"a?(?:0a){2,}0?|a?(?:0a)+0", "x", classes)
    return classes.rstrip(".,;:!?\"')")[:80], f"{min(sum(map(str.isdigit, word)), 20)} digits"


@dataclass(frozen=True)
class Field:
    """A trained field: feature numbers, their weights by role (own shape, digits, previous, next), transitions."""

    shapes: dict[str, int]
    weights: np.ndarray  # role, feature, label
    moves: np.ndarray  # from label, to label

    def features(self, word: str) -> int:
        """Both feature numbers of a word in one integer; 0 stands for what training never saw."""
        form, digits = shape(word)
        return self.shapes.get(form, 0) << 32 | self.shapes.get(digits, 0)


def _emissions(weights: np.ndarray, forms: np.ndarray, digits: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Label scores of every word from its own features and its neighbours' shapes within the line."""
    before, after = np.roll(forms, 1), np.roll(forms, -1)
    before[firsts] = 0
    after[firsts - 1] = 0
    return weights[0, forms] + weights[1, digits] + weights[2, before] + weights[3, after]


def train(lines: Iterable[tuple[list[str], list[int]]], steps: int = 120, rate: float = 0.1, decay: float = 0.1) -> Field:
    """Fit a field to labelled lines (words, labels) by gradient ascent on their likelihood."""
    lines = [line for line in lines if line[0]]
    shapes: dict[str, int] = {}
    coded = [[[shapes.setdefault(f, len(shapes) + 1) for f in shape(word)] for word in words] for words, _ in lines]
    n, k = len(shapes) + 1, len(LABELS)
    weights, moves = np.zeros((4, n, k)), np.zeros((k, k))
    if not lines:
        weights[1, :, 0] = 1.0
        return Field(shapes, weights, moves)
    forms, digits = np.array([pair for line in coded for pair in line]).T
    labels = np.concatenate([np.asarray(each) for _, each in lines])
    lengths = np.array([len(words) for words, _ in lines])
    order = np.argsort(-lengths, kind="stable")
    starts, firsts = (np.cumsum(lengths) - lengths)[order], np.cumsum(lengths) - lengths
    active = [int(np.sum(lengths > t)) for t in range(lengths.max())]
    before, after = np.roll(forms, 1), np.roll(forms, -1)
    before[firsts], after[firsts - 1] = 0, 0
    inner = np.setdiff1d(np.arange(len(labels)), firsts)
    true_moves = np.zeros((k, k))
    np.add.at(true_moves, (labels[inner - 1], labels[inner]), 1)
    truth = np.eye(k)[labels]
    sums = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        scores = _emissions(weights, forms, digits, firsts)
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[starts] = scores[starts]
        for t in range(1, len(active)):
            at = starts[: active[t]] + t
            ahead[at] = np.logaddexp.reduce(ahead[at - 1][:, :, None] + moves, axis=1) + scores[at]
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            back[at - 1] = np.logaddexp.reduce(moves + (scores[at] + back[at])[:, None, :], axis=2)
        total = np.repeat(np.logaddexp.reduce(back[firsts] + ahead[firsts], axis=1), lengths)
        surplus = truth - np.exp(ahead + back - total[:, None])
        pairs = ahead[inner - 1][:, :, None] + moves + (scores[inner] + back[inner])[:, None, :] - total[inner, None, None]
        slopes = [np.empty_like(weights), true_moves - np.exp(pairs).sum(0)]
        for role, which in enumerate((forms, digits, before, after)):
            for label in range(k):
                slopes[0][role, :, label] = np.bincount(which, surplus[:, label], n)
        for value, slope, seen in zip((weights, moves), slopes, sums):
            slope -= decay * value
            seen += slope**2
            value += rate * slope / np.sqrt(seen + 1e-9)
        weights[:, 0] = 0
    return Field(shapes, weights, moves)


def decode(field: Field, coded: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Most likely labels of many lines at once (Viterbi). ``firsts``: where each line starts in ``coded``.

    A line is left unlabelled without a search when no word in it can make up, by
    its own score and two transitions, for departing from "none".
    """
    labels = np.zeros(len(coded), np.int8)
    scores = _emissions(field.weights, coded >> 32, coded & 0xFFFFFFFF, firsts).astype(np.float32)
    gain = 2 * max(float((field.moves - field.moves[0, 0]).max()), 0.0)
    open_ = np.flatnonzero(np.minimum.reduceat(scores[:, 0] - scores[:, 1:].max(1), firsts) <= gain)
    if not len(open_):
        return labels
    lengths = np.diff(np.append(firsts, len(coded)))[open_]
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = firsts[open_][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    came = np.zeros((len(coded), len(LABELS)), np.int8)
    best = scores[starts]
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        paths = best[: active[t], :, None] + field.moves
        came[at] = paths.argmax(1)
        best[: active[t]] = paths.max(1) + scores[at]
    labels[starts + lengths - 1] = best.argmax(1)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        labels[at - 1] = came[at, labels[at]]
    return labels


#: What the lines of each stratum of the training table contain; the first that fits counts.
STRATA = ("@", r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]", r"\+[0-9]", r"[0-9]{4}[ -]?[0-9]{4}", "[0-9]")


def labelled_lines(
    docs: DataFrame, text: str = "text", n_lines: int = 2000, max_words: int = 40, max_chars: int = 2000
) -> list[tuple[list[str], list[int]]]:
    """The training table: up to ``n_lines`` lines with digits or an @, labelled by the patterns.

    An equal number is drawn by hash for each of ``STRATA`` over the whole corpus, so that rare kinds are
    learned too. Of each line, up to ``max_words`` words around the first digit or @ are
    used; lines for which these have more than ``max_chars`` characters are not drawn.
    """
    lines = docs.select(F.explode(F.split(text, "\n", -1)).alias("line")).where(F.col("line").rlike("[0-9@]"))
    words = lines.select(F.regexp_extract_all("line", F.lit(f"({WORD_PATTERN})")).alias("words"))
    first = F.array_position(F.transform("words", lambda word: word.rlike("[0-9@]")), True)
    around = F.array_join(F.slice("words", F.greatest(first - max_words // 2, F.lit(1)), max_words), " ")
    stratum = F.coalesce(*(F.when(F.col("line").rlike(pattern), i) for i, pattern in enumerate(STRATA)))
    drawn = words.select(around.alias("line")).where(F.length("line") <= max_chars)
    drawn = drawn.select("line", stratum.alias("stratum"), F.xxhash64("line").alias("h"))
    # The rank is limited within every task first, and only the drawn lines reach the driver.
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("h", "line"))
    drawn = drawn.withColumn("rank", rank).where(F.col("rank") <= max(n_lines // len(STRATA), 1))
    return [labelled(row["line"]) for row in drawn.orderBy("h", "line").collect()]


def labelled(line: str) -> tuple[list[str], list[int]]:
    """The words of a line and what the patterns say about each; personal data goes before secrets."""
    words = [(m[0], *m.span()) for m in WORD.finditer(line)]
    labels = [0] * len(words)
    hidden = [(KINDS.index("secret"), start, end) for start, kind, end, _ in secrets.find_spans(line) if secrets.KINDS[kind] != "literal"]
    for kind, start, end in hidden + pattern_spans(line)[0]:
        for i, (_, left, right) in enumerate(words):
            if left < end and start < right:
                labels[i] = kind + 1
    return [word for word, _, _ in words], labels


class Finder:
    """Finds spans in batches of texts with the patterns and a trained field."""

    def __init__(self, field: Field, batch_words: int = 300_000) -> None:
        self.field, self.batch_words = field, batch_words
        self.known: dict[bytes, int] = {}

    def _code(self, words: list[bytes]) -> np.ndarray:
        known, features = self.known, self.field.features
        if len(known) > 500_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = features(word.decode("utf-8", "surrogatepass"))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def _learned(self, texts: list[str]) -> Iterator[list[Span]]:
        """What the field finds in each text, alone."""
        lines = [(i, line) for i, text in enumerate(texts) for line in text.split("\n")]
        words = [line.encode("utf-8", "surrogatepass").split() for _, line in lines]
        counts = np.array([len(each) for each in words])
        found: list[list[Span]] = [[] for _ in texts]
        if counts.sum():
            flat = [word for each in words for word in each]
            some = np.flatnonzero(counts)
            firsts = (np.cumsum(counts) - counts)[some]
            labels = decode(self.field, self._code(flat), firsts)
            offsets = np.zeros(len(lines), np.int64)
            for k, ((i, line), (j, _)) in enumerate(pairwise(lines)):
                offsets[k + 1] = offsets[k] + len(line) + 1 if i == j else 0
            marked = np.unique(np.searchsorted(firsts, np.flatnonzero(labels), side="right") - 1)
            for m in marked:
                k = some[m]
                i, line = lines[k]
                found[i] += _runs(line, labels[firsts[m] : firsts[m] + counts[k]], int(offsets[k]))
        yield from found

    def find(self, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        """Pattern spans and added spans of every text. Added ones never touch a pattern's match, good or bad."""
        begin, size = 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text) // 5
            if size < self.batch_words and end < len(texts):
                continue
            for whole, learned in zip(texts[begin:end], self._learned(texts[begin:end])):
                passed, failed = pattern_spans(whole)
                taken = passed + failed if learned else []
                yield passed, [s for s in learned if not any(s[1] < t[2] and t[1] < s[2] for t in taken)]
            begin, size = end, 0


def _runs(line: str, labels: np.ndarray, offset: int) -> list[Span]:
    """Neighbouring words with one label as spans, without the punctuation around them."""
    spans: list[Span] = []
    last = 0
    for label, word in zip(labels.tolist(), WORD.finditer(line)):
        if label and label == last:
            spans[-1] = (label - 1, spans[-1][1], offset + word.end())
        elif label:
            spans.append((label - 1, offset + word.start(), offset + word.end()))
        last = label
    trimmed = []
    for kind, start, end in spans:
        inside = line[start - offset : end - offset]
        start += len(inside) - len(inside.lstrip(".,;:!?\"'"))
        end -= len(inside) - len(inside.rstrip(".,;:!?\"'" + ASCII_SPACE))
        if start < end:
            trimmed.append((kind, start, end))
    return trimmed


FOUND = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("exact", T.BooleanType()),
        ]
    )
)


def find_personal_data(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: kind, start, end (code points, end exclusive) and ``exact`` of every span.

    ``exact`` spans match a pattern and pass its check; the others come from the
    trained field. They are sorted by kind (email, ip, card, phone, secret), then start. A null
    text has none. An input column called ``personal_data`` is replaced.
    """
    docs = docs.drop("personal_data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(field)
        for batch in batches:
            texts = [value or "" for value in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            rows = []
            for exact, added in finder.find(texts):
                spans = sorted([(*s, True) for s in exact] + [(*s, False) for s in added])
                rows.append([{"kind": KINDS[kind], "start": a, "end": b, "exact": e} for kind, a, b, e in spans])
            kind = pa.list_(
                pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, "personal_data"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("personal_data", FOUND)]))
