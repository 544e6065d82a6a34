"""A compressed full-text index over words: Burrows-Wheeler transform in a wavelet matrix, searched backwards."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` words."""
    n = len(text)
    rank, step = text.astype(np.int64), 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (n + len(text) + 2) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.r_[0, key[1:] != key[:-1]])
        rank, step = new, 2 * step
        if step >= min(depth, n) or rank[order[-1]] == n - 1:
            return order


class WordIndex:
    """Counts how often sequences of words occur in ``text`` (numbers from 0, none over its length; 0 only separates).

    Every position has a weight, so that equal texts need to be held only once.
    The transformed text is kept as one packed bit row per binary digit of the words.
    """

    def __init__(self, text: np.ndarray, weight: np.ndarray, depth: int):
        order = suffix_order(text, depth)
        self.weights = np.r_[0, np.cumsum(weight[order])]
        symbols = int(text.max()) + 1
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        row = text[order - 1]
        self.rows = []
        for digit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (row >> digit & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(64 + -len(ones) % 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]].astype(np.int32)
            self.rows.append((digit, packed, before, int(len(row) - ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        every = np.arange(symbols)
        self.starts = self._follow(every, np.zeros(symbols, np.int64))

    def _follow(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, packed, before, zeros in self.rows:
            block = at >> 6
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(word >> digit & 1, zeros + ones, at - ones)
        return at

    def longest_repeats(self, text: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
        """Matching statistics: for each end, how many words before it (``most`` at most) occur at least twice as a sequence."""
        length = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.weights) - 1)
        for step in range(1, most + 1):
            word = text[ends[active] - step]
            shift = self.smaller[word] - self.starts[word]
            low, high = shift + self._follow(word, low), shift + self._follow(word, high)
            twice = self.weights[high] - self.weights[low] >= 2
            active, low, high = active[twice], low[twice], high[twice]
            if not len(active):
                break
            length[active] = step
        return length
