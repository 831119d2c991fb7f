"""A family of suffix arrays that grows by batches, for finding repeated strings of a fixed length.

Each new batch gets a suffix array of its own, is merge-scanned against the levels that exist, and
becomes a level. Levels of about equal size are merged, so n suffixes lie in at most log n levels and
each is moved log n times.
"""

from __future__ import annotations

import numpy as np


class SuffixLevels:
    """Sorted suffixes, cut at `length` bytes: all that a match of that length needs."""

    def __init__(self, length: int):
        self.length = length
        self.levels: list[np.ndarray] = []

    def add(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        """Add the suffixes of `text` at `starts`; tells which repeat an earlier one.

        Earlier are those of former batches and those before it in `starts`. Every start must have
        `length` bytes from there on.
        """
        if not len(starts):
            return np.zeros(0, bool)
        every = np.ndarray((len(text) - self.length + 1,), f"S{self.length}", text, 0, (1,))
        suffixes = every[starts]
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        repeated = np.concatenate([[False], ranked[1:] == ranked[:-1]])
        for level in self.levels:
            at = np.searchsorted(level, ranked)
            repeated |= level[np.minimum(at, len(level) - 1)] == ranked
        self._put(ranked[~repeated])
        found = np.zeros(len(starts), bool)
        found[order] = repeated
        return found

    def _put(self, level: np.ndarray) -> None:
        if not len(level):
            return
        while self.levels and len(self.levels[-1]) < 2 * len(level):
            # A stable sort finds the two sorted runs and merges them.
            level = np.sort(np.concatenate([self.levels.pop(), level]), kind="stable")
        self.levels.append(level)
