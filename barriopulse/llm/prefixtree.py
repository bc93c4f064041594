"""A prefix tree of n-gram sets that finds all similar ones in one walk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of the table that says which n-gram is in which of the sets compared at a time.
TABLE = 1 << 25


class PrefixTree:
    """Sets of hashes as paths over a common order, with shared beginnings stored once."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        """``sets`` hold distinct hashes, at least one each."""
        self.sizes = np.array([len(s) for s in sets])
        grams, index, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Common n-grams come first, so that similar sets share a long path from the root. Those of
        # one set alone never overlap: they count towards its size and are left out of its path.
        rank = np.empty(len(grams), np.int64)
        rank[np.argsort(-times, kind="stable")] = np.arange(len(grams))
        self.n_grams = int((times > 1).sum())
        paths = np.split(rank[index], np.cumsum(self.sizes)[:-1])
        paths = [np.sort(path[path < self.n_grams]) for path in paths]
        self.order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.sizes = self.sizes[self.order]
        self.paths = [paths[i] for i in self.order]
        #: For each path, how far it runs with the one before it.
        self.shared = [0, *(_common(a, b) for a, b in zip(self.paths, self.paths[1:]))]
        self.forks = self._forks()

    def _forks(self) -> list[list[tuple[int, int, int]]]:
        """For each path, the forks that it is the first to reach: depth, longest path and smallest set beyond it."""
        forks: list[list[tuple[int, int, int]]] = [[] for _ in self.paths]
        open_: list[tuple[int, int, int, int]] = []
        for last, depth in enumerate([*self.shared[1:], 0]):
            first, longest, smallest = last, len(self.paths[last]), int(self.sizes[last])
            while open_ and open_[-1][0] >= depth:
                fork, first, long, small = open_.pop()
                longest, smallest = max(longest, long), min(smallest, small)
                if fork > depth:
                    forks[first].insert(0, (fork, longest, smallest))
            if depth:
                open_.append((depth, first, longest, smallest))
        return forks

    def links(self, percent: int) -> Iterator[tuple[int, int]]:
        """Pairs of positions in ``sets`` that connect all sets with a Jaccard similarity of ``percent`` % or more."""
        parent = list(range(len(self.paths)))

        def top(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        block = max(16, min(1024, TABLE // max(self.n_grams, 1)))
        for start in range(0, len(self.paths), block):
            for i, j in self._walk(start, min(start + block, len(self.paths)), percent):
                a, b = top(i), top(j)
                if a != b:
                    parent[a] = b
                    yield self.order[i], self.order[j]

    def _walk(self, start: int, stop: int, percent: int) -> Iterator[tuple[int, int]]:
        """Compare the sets from ``start`` to ``stop`` with all from ``start`` on.

        The overlaps with a beginning that many paths share are counted once. A set leaves
        the race at a fork when even the longest path beyond it could not make up a
        sufficient overlap.
        """
        inside = np.zeros((self.n_grams, stop - start), np.uint8)
        for column, path in enumerate(self.paths[start:stop]):
            inside[path, column] = 1
        sizes = self.sizes[start:stop]
        lengths = np.array([len(path) for path in self.paths[start:stop]])

        def overlaps(part: np.ndarray, racing: np.ndarray) -> np.ndarray:
            rows = inside[part] if len(racing) == stop - start else inside[part[:, None], racing]
            return rows.sum(0, dtype=np.int64)

        def may_reach(racing: np.ndarray, overlap: np.ndarray, rest: int, size: int) -> np.ndarray:
            most = overlap + np.minimum(rest, lengths[racing] - overlap)
            return (100 + percent) * most >= percent * (sizes[racing] + size)

        above = [(0, np.arange(stop - start), np.zeros(stop - start, np.int64))]
        for i, path in enumerate(self.paths):
            while above[-1][0] > self.shared[i]:
                above.pop()
            depth, racing, overlap = above[-1]
            for fork, longest, smallest in self.forks[i]:
                if len(racing):
                    overlap = overlap + overlaps(path[depth:fork], racing)
                    alive = may_reach(racing, overlap, longest - fork, smallest)
                    racing, overlap = racing[alive], overlap[alive]
                depth = fork
                above.append((depth, racing, overlap))
            alive = may_reach(racing, overlap, len(path) - depth, self.sizes[i]) & (racing + start < i)
            racing, overlap = racing[alive], overlap[alive]
            if len(racing):
                overlap = overlap + overlaps(path[depth:], racing)
                similar = 100 * overlap >= percent * (sizes[racing] + self.sizes[i] - overlap)
                yield from ((i, start + int(other)) for other in racing[similar])


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two paths."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n
