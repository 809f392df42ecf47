"""Misra-Gries summaries of keyed counts that can be merged."""

from __future__ import annotations

import numpy as np


class FrequentKeys:
    """At most ``capacity`` keys with counters that lag behind the true counts by ``cut``.

    Whenever merging leaves too many keys, all counters fall by the largest one
    that has to go.  Each such step takes its amount from more than ``capacity``
    keys at once, so ``cut`` stays below the total of all counts divided by
    ``capacity``: every key with at least that count survives.
    """

    def __init__(self, capacity: int):
        self.capacity, self.cut, self._held = capacity, 0, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge counts; keys may repeat.  Small arrays are gathered first."""
        self._waiting.append((keys, counts))
        self._held += len(keys)
        if self._held > self.capacity:
            self._merge()

    def _merge(self) -> None:
        keys, counts = map(np.concatenate, zip((self.keys, self.counts), *self._waiting))
        self._waiting, self._held = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(self.keys) > self.capacity:
            least = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            left = self.counts > least
            self.keys, self.counts, self.cut = self.keys[left], self.counts[left] - least, self.cut + int(least)

    def at_least(self, threshold: int) -> np.ndarray:
        """Keys whose true count may reach ``threshold``; none that does is missing
        as long as the capacity exceeds the total count divided by it."""
        self._merge()
        return self.keys[self.counts + self.cut >= threshold]
