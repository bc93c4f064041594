"""A minimal acyclic transducer from words to token ids, in one block of bytes that can be memory-mapped.

Words share prefixes and suffixes in the automaton. Arcs carry numbers that add
up to the word's rank among all words, which leads to its ids.
"""

from __future__ import annotations

import mmap
import struct
import tempfile
from collections.abc import Iterable

import numpy as np

#: Lengths of the five sections of 64-bit integers that follow the header; the ids of all words come last.
HEADER = struct.Struct("<5Q")
#: Ends the list of arcs, so that a search always stops at one.
NO_ARC = 1 << 62


class _State:
    __slots__ = ("arcs", "final", "words", "place")

    def __init__(self) -> None:
        self.arcs: dict[int, _State] = {}
        self.final = False
        self.words = 0
        self.place = -1

    def signature(self) -> tuple:
        return self.final, tuple((label, id(target)) for label, target in self.arcs.items())


def compile_lexicon(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Build the automaton for words with their ids, packed as 32-bit integers; the order of the entries does not matter."""
    ordered = sorted(dict(entries).items())
    known: dict[tuple, _State] = {}
    root = _State()
    #: The path of the last word: states that may still get new arcs.
    path = [root]

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            path[-1].arcs[word[len(path) - 1]] = known.setdefault(state.signature(), state)

    previous = b""
    for word, _ in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(previous, word)) if a != b), min(len(previous), len(word)))
        close(shared, previous)
        for label in word[shared:]:
            state = _State()
            path[-1].arcs[label] = state
            path.append(state)
        path[-1].final = True
        previous = word
    close(0, previous)

    states: list[_State] = []

    def number(state: _State) -> None:
        """Count the words below every state, children first."""
        stack = [(state, False)]
        while stack:
            top, ready = stack.pop()
            if ready:
                top.words = top.final + sum(target.words for target in top.arcs.values())
            elif top.place < 0:
                top.place = len(states)
                states.append(top)
                stack.append((top, True))
                stack.extend((target, False) for target in top.arcs.values())

    number(root)
    arcs, targets, skipped = [], [], []
    for state in states:
        before = int(state.final)
        for label, target in sorted(state.arcs.items()):
            arcs.append(state.place << 8 | label)
            targets.append(target.place)
            skipped.append(before)
            before += target.words
    final = [state.final for state in states]
    starts = np.cumsum([0, *(len(ids) // 4 for _, ids in ordered)])
    sections = [np.asarray(x, "<i8") for x in (final, [*arcs, NO_ARC], [*targets, 0], [*skipped, 0], starts)]
    header = HEADER.pack(*map(len, sections))
    return header + b"".join(x.tobytes() for x in sections) + b"".join(ids for _, ids in ordered)


class Lexicon:
    """Look words up in a compiled automaton, without unpacking it."""

    def __init__(self, block: mmap.mmap | bytes) -> None:
        at, parts = HEADER.size, []
        for n in HEADER.unpack_from(block):
            parts.append(np.frombuffer(block, "<i8", n, at))
            at += 8 * n
        self._final, self._arcs, self._targets, self._skipped, self._starts = parts
        self._block, self._ids = block, at

    @classmethod
    def mapped(cls, block: bytes) -> Lexicon:
        """Map the block from an unnamed file, which vanishes with the process that uses it."""
        with tempfile.TemporaryFile() as file:
            file.write(block)
            file.flush()
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    def ids(self, words: list[bytes]) -> list[bytes | None]:
        """Every word's ids as little-endian 32-bit integers, or None for a word that is not listed.

        All words walk through the automaton together, one letter at a time.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters, begins = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
        found: list[bytes | None] = [None] * len(words)
        walking = np.arange(len(words))
        state, rank, depth = np.zeros_like(walking), np.zeros_like(walking), 0
        while len(walking):
            ended = lengths[walking] == depth
            listed = ended & (self._final[state] == 1)
            starts, stops = self._ids + 4 * self._starts[rank[listed]], self._ids + 4 * self._starts[rank[listed] + 1]
            for word, start, stop in zip(walking[listed].tolist(), starts.tolist(), stops.tolist()):
                found[word] = self._block[start:stop]
            walking, state, rank = walking[~ended], state[~ended], rank[~ended]
            wanted = state << 8 | letters[begins[walking] + depth]
            arc = np.searchsorted(self._arcs, wanted)
            known = self._arcs[arc] == wanted
            walking, state, rank = walking[known], self._targets[arc[known]], rank[known] + self._skipped[arc[known]]
            depth += 1
        return found
