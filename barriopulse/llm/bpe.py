"""Byte-level BPE encoding and decoding with a lexicon of frequent words.

The corpus's most frequent words are merged once and compiled into a
transducer; every task maps it into memory and merges only the words that it lacks. The
ids are exactly those of the tokenizer file; the lexicon only saves time.
"""

from __future__ import annotations

import heapq
import json
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barriopulse.llm.lexicon import Lexicon, compile_lexicon

#: How byte-level tokenizers cut a text before merging.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same for texts without characters from U+0250 on, with the classes written out: this takes half the time.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_WORD = re.compile(
    rf" ?[{LETTERS}]+| ?[{NUMBERS}]+|'(?:[stmd]|re|ve|ll)| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
BEYOND_LATIN = re.compile("[^\0-ɏ]")
#: Distinct words that a task counts at a time.
MEMORY_WORDS = 300_000
#: Characters of text that are encoded together.
BLOCK = 500_000
#: Rows that are sent on together, so that results of a whole batch never pile up.
ROWS = 1000
#: Words of up to so many bytes are merged together with others of their length.
SHORT = 32


def cut_words(text: str) -> list[str]:
    return (WORD if BEYOND_LATIN.search(text) else LATIN_WORD).findall(text)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, others from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    letters = {chr(b): b for b in printable}
    others = [b for b in range(256) if b not in set(printable)]
    return letters | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merges, tokens and added tokens of a byte-level BPE tokenizer file."""

    def __init__(self, content: str) -> None:
        data = json.loads(content)
        letters = byte_letters()
        names = data["model"]["vocab"]
        self.byte_ids = {b: names[letter] for letter, b in letters.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        #: Rank of every pair that can be joined, and the token that each rank makes.
        self.ranks = {(names[a], names[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = [names[a + b] for a, b in pairs]
        self.added = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.tokens = [b""] * (max([*names.values(), *self.added.values()]) + 1)
        for name, i in names.items():
            self.tokens[i] = bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode()
        for name, i in self.added.items():
            self.tokens[i] = name.encode()
        by_length = sorted(map(regex.escape, self.added), key=len, reverse=True)
        self.added_pattern = regex.compile(f"({'|'.join(by_length)})") if self.added else None

    def merge(self, word: bytes) -> list[int]:
        """Join the pair of lowest rank, leftmost first, until no pair is left to join."""
        ids = [self.byte_ids[b] for b in word]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(self.ranks[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if ids[i] != pair[0] or j >= end or ids[j] != pair[1]:
                continue
            ids[i], ids[j], after[i] = self.made[rank], -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < end and (pair := (ids[left], ids[right])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], left, pair))
        return [i for i in ids if i >= 0]

    def pieces(self, text: str) -> list[str]:
        """The text between added tokens, and these tokens, in turn."""
        if not self.added_pattern or not any(name in text for name in self.added):
            return [text]
        return self.added_pattern.split(text)


class Merger:
    """Merges many words at a time: those of one length take every step together."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        #: Stands behind every word; no pair has it.
        self.end = len(vocabulary.tokens)
        pairs = np.array([*vocabulary.ranks, (self.end, self.end)], np.int64)
        pairs = pairs[:, 0] * (self.end + 1) + pairs[:, 1]
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], np.append(list(vocabulary.ranks.values()), len(vocabulary.made))[order]
        self.made = np.array(vocabulary.made, np.int64)
        self.letters = np.array([vocabulary.byte_ids[b] for b in range(256)], np.int64)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Every word's ids as little-endian 32-bit integers."""
        merged = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths).tolist():
            same = np.flatnonzero(lengths == length).tolist()
            if length > SHORT:
                found = [np.array(self.vocabulary.merge(words[i]), "<u4").tobytes() for i in same]
            else:
                found = self._merge_same_length(b"".join(words[i] for i in same), len(same))
            for i, ids in zip(same, found):
                merged[i] = ids
        return merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * (self.end + 1) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], len(self.made))

    def _merge_same_length(self, joined: bytes, n: int) -> list[bytes]:
        letters = self.letters[np.frombuffer(joined, np.uint8)].reshape(n, -1)
        width = letters.shape[1] + 1
        ids = np.full((n, width), self.end)
        ids[:, :-1] = letters
        ids = ids.ravel()
        # Places of the tokens before and after each one; before a word is the end of another.
        before, after = np.arange(-1, len(ids) - 1), np.arange(1, len(ids) + 1)
        ranks = self._ranks(ids, np.append(ids[1:], self.end)).reshape(n, width)
        flat, going = ranks.ravel(), np.arange(n)
        while len(going):
            place = ranks[going].argmin(1) + going * width
            lowest = flat[place]
            joins = lowest < len(self.made)
            going, left = going[joins], place[joins]
            right = after[left]
            beyond, previous = after[right], before[left]
            ids[left], ids[right], flat[right] = self.made[lowest[joins]], -1, len(self.made)
            after[left], before[beyond] = beyond, left
            flat[left] = self._ranks(ids[left], ids[beyond])
            flat[previous] = self._ranks(ids[previous], ids[left])
        kept = (ids >= 0) & (ids < self.end)
        stops = (4 * np.cumsum(kept.reshape(n, width).sum(1))).tolist()
        packed = ids[kept].astype("<u4").tobytes()
        return [packed[start:stop] for start, stop in zip([0, *stops], stops)]


class Encoder:
    """Ids of texts, from the words' ids in the lexicon or merged on demand.

    Between blocks of text, only words of the lexicon stay in memory, so that rare words don't pile up there.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon) -> None:
        self.vocabulary, self.lexicon, self.merger = vocabulary, lexicon, Merger(vocabulary)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> list[str]:
        """Add the words' ids to ``known``; returns those that the lexicon lacks."""
        new = list(words.difference(self.known))
        plain = [word.encode("utf-8") for word in new]
        ids = self.lexicon.ids(plain)
        unseen = [i for i, each in enumerate(ids) if each is None]
        for i, merged in zip(unseen, self.merger.merge([plain[i] for i in unseen])):
            ids[i] = merged
        self.known.update(zip(new, ids))
        return [new[i] for i in unseen]

    def _encode_block(self, texts: list[str]) -> Iterator[bytes]:
        pieces = [self.vocabulary.pieces(text) for text in texts]
        words = [[cut_words(piece) for piece in each[::2]] for each in pieces]
        rare = self._learn({word for each in words for piece in each for word in piece})
        for each, found in zip(pieces, words):
            encoded = [b"".join(map(self.known.__getitem__, piece)) for piece in found]
            for k, name in enumerate(each[1::2]):
                encoded[k] += self.vocabulary.added[name].to_bytes(4, "little")
            yield b"".join(encoded)
        for word in rare:
            del self.known[word]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Every text's ids as little-endian 32-bit integers."""
        block, n_chars = [], 0
        for text in texts:
            block.append(text)
            n_chars += len(text)
            if n_chars > BLOCK:
                yield from self._encode_block(block)
                block, n_chars = [], 0
        yield from self._encode_block(block)


#: The encoder of the run that this worker process last took part in, with the words it has met.
_LATEST: dict[str, Encoder] = {}


def _worker_encoder(run: str, shared: Broadcast) -> Encoder:
    if run not in _LATEST:
        _LATEST.clear()
        vocabulary, block = shared.value
        _LATEST[run] = Encoder(Vocabulary(vocabulary), Lexicon.mapped(block))
    return _LATEST[run]


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The tokenizer file's content; a path with a scheme is read through Spark."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    return Path(path).read_text(encoding="utf-8")


def frequent_words(docs: DataFrame, text: str, n_words: int) -> list[str]:
    """The ``n_words`` most frequent words of all texts.

    Tasks count first and report what they met more than once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            common = {word: n for word, n in counts.items() if n > 1}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(common.keys(), pa.string()), pa.array(common.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(cut_words(value.as_py()))
                if len(counts) > MEMORY_WORDS:
                    yield flush()
        yield flush()

    counted = docs.select(text).where(F.col(text).isNotNull()).mapInArrow(count, "word string, n long")
    # Words that a lexicon would not speed up are left to merging: they would fill it with long junk.
    totals = counted.where(F.length("word") <= 64).groupBy("word").agg(F.sum("n").alias("n"))
    return [row["word"] for row in totals.orderBy(F.desc("n"), "word").limit(n_words).collect()]


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", n_words: int = 100_000) -> bytes:
    """Compile the corpus's ``n_words`` most frequent words; a few megabytes at most."""
    words = [word.encode() for word in frequent_words(docs, text, n_words)]
    return compile_lexicon(zip(words, Merger(vocabulary).merge(words)))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``ROWS`` rows at a time.

    Arrow would keep the memory of earlier rows, and a worker process lives on after its task, so unused memory is released.
    """
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)
            pa.default_memory_pool().release_unused()


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", n_words: int = 100_000) -> DataFrame:
    """``docs`` with ``tokens``: the text's ids as little-endian unsigned 32-bit integers, one after the other.

    Ids equal those of the tokenizer file without added special tokens; a special
    token's name within a text gives its id. A null text is encoded as an empty
    one. An input column called ``tokens`` is replaced.
    """
    spark = docs.sparkSession
    content = read_vocabulary(spark, tokenizer_file)
    # Both are bounded: one tokenizer file, and the lexicon of n_words words.
    shared = spark.sparkContext.broadcast((content, build_lexicon(docs, Vocabulary(content), text, n_words)))
    docs, name = docs.drop("tokens"), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(name, shared)
        for batch in _slices(batches):
            texts = batch.column(batch.schema.get_field_index(text))
            tokens = pa.array(encoder.encode(value.as_py() or "" for value in texts), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], [*batch.schema.names, "tokens"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("tokens", T.BinaryType())]))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the text that ``tokens`` stands for, special tokens included.

    Bytes that form no character become U+FFFD. Null tokens give an empty text. An
    input column called ``decoded`` is replaced.
    """
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast(Vocabulary(read_vocabulary(spark, tokenizer_file)).tokens)
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in _slices(batches):
            column = batch.column(batch.schema.get_field_index("tokens"))
            texts = [
                b"".join(map(token, np.frombuffer(ids.as_py() or b"", "<u4").tolist())).decode("utf-8", "replace") for ids in column
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
