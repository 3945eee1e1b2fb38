"""A compact trie of word pairs with quantised probabilities.

The successors of all contexts form one rising sequence, kept in Elias-Fano
form: the high bits, in unary, point to where each stretch of keys begins, and
the low bits tell the keys of a stretch apart. All levels are flat arrays.
"""

from __future__ import annotations

import numpy as np


class EliasFano:
    """A strictly rising sequence of integers below ``universe`` that can be searched."""

    def __init__(self, values: np.ndarray, universe: int):
        self.length = len(values)
        self.low_bits = max(0, int(np.log2(max(1, universe) / max(1, self.length))))
        high = values >> self.low_bits
        unary = np.zeros(self.length + (universe >> self.low_bits) + 1, np.uint8)
        unary[high + np.arange(self.length)] = 1
        self.unary = np.packbits(unary)
        width = np.uint8 if self.low_bits <= 8 else np.uint16 if self.low_bits <= 16 else np.uint32
        self.low = (values & ((1 << self.low_bits) - 1)).astype(width)
        self._starts: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_starts": None}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key in the sequence, or -1."""
        if self._starts is None:
            # The h-th zero is preceded by as many ones as there are values with smaller high bits.
            zeros = np.flatnonzero(np.unpackbits(self.unary) == 0)
            self._starts = np.concatenate([[0], zeros - np.arange(len(zeros))]).astype(np.int32)
        high, low = keys >> self.low_bits, keys & ((1 << self.low_bits) - 1)
        first, last = self._starts[high].astype(np.int64), self._starts[high + 1].astype(np.int64)
        end = last.copy()
        while (open_ := first < last).any():
            middle = np.where(open_, (first + last) // 2, 0)
            below = open_ & (self.low[middle] < low)
            first = np.where(below, middle + 1, first)
            last = np.where(open_ & ~below, middle, last)
        found = first < end
        found[found] = self.low[first[found]] == low[found]
        return np.where(found, first, -1)


class PairTrie:
    """Log10 probabilities of a word after a context, for words numbered below ``words``."""

    def __init__(self, words: int, context: np.ndarray, word: np.ndarray, log_p: np.ndarray, backoff: np.ndarray):
        self.words, self.backoff = words, backoff.astype(np.float32)
        order = np.lexsort([word, context])
        self.successors = EliasFano((context[order] * words + word[order]).astype(np.int64), words * (words + 1))
        # 255 levels at equal steps of rank, each standing for the mean of what falls to it.
        bounds = np.unique(np.quantile(log_p, np.linspace(0, 1, 256)[1:-1])) if len(log_p) else np.empty(0)
        self.codes = np.searchsorted(bounds, log_p[order]).astype(np.uint8)
        totals = np.bincount(self.codes, log_p[order], len(bounds) + 1)
        self.levels = (totals / np.maximum(1, np.bincount(self.codes, minlength=len(bounds) + 1))).astype(np.float32)

    def log_p(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The log-probability of each pair that the trie holds, else NaN."""
        at = self.successors.find(context * self.words + word)
        out = np.full(len(at), np.nan)
        out[at >= 0] = self.levels[self.codes[at[at >= 0]]]
        return out
