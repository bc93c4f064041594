"""Sets of word n-grams as sorted 64-bit hashes, computed for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
#: BASE times this is 1, modulo 2**64.
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Bytes of text hashed together.
BLOCK = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Shingler:
    """Turns texts into sets of ``size``-word shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text
    of fewer words gives one shingle, the whole sequence; one without words, none.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self._up, self._down = _powers(BASE, BLOCK), _powers(INVERSE, BLOCK)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        texts = pc.fill_null(texts, "")
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)
        begin = 0
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + BLOCK, side="right")) - 1)
            yield from self._block(data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
            begin = end

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        if len(data) > len(self._up):
            self._up, self._down = _powers(BASE, len(data)), _powers(INVERSE, len(data))
        space = np.append((data == 32) | ((data >= 9) & (data <= 13)), True)
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        starts = np.flatnonzero(~space & (cut | np.append(True, space[:-1])))
        ends = np.flatnonzero(~space[:-1] & (cut[1:] | space[1:])) + 1
        letters = data.astype(np.uint64)
        letters += np.where((data >= 65) & (data <= 90), np.uint64(33), np.uint64(1))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters * self._up[: len(data)], out=sums[1:])
        words = mixed((sums[ends] - sums[starts]) * self._down[starts])
        bounds = np.searchsorted(starts, offsets)
        grams = self._grams(words, self.size)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= self.size:
                yield np.unique(grams[first : last - self.size + 1])
            else:
                yield self._grams(words[first:last], last - first)

    @staticmethod
    def _grams(words: np.ndarray, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` words."""
        n = len(words) - size + 1
        if size == 0 or n < 1:
            return np.empty(0, np.uint64)
        grams = np.full(n, size, np.uint64)
        for k in range(size):
            grams = mixed(grams + words[k : k + n] * BASE)
        return grams
