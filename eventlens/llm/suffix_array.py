"""Suffix arrays by the difference-cover method, on NumPy arrays."""

from __future__ import annotations

import numpy as np

#: Longest text: three names of this size still fit into one 64-bit sort key.
LONGEST = (1 << 21) - 4


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (positive integers up to ``LONGEST``) in lexical order.

    Suffixes that start at two of every three places are sorted first: by their
    first three symbols, and where these repeat, by recursion on the triples'
    names. With the ranks of their successors, the remaining suffixes are sorted
    and merged by one comparison each.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    s = np.append(text, (0, 0, 0)).astype(np.int64)
    ones = np.arange(1, n + (n % 3 == 1), 3)  # with the end of the text, where it must part the two halves
    sample = np.append(ones, np.arange(2, n, 3))
    base = int(s.max()) + 1
    triples = (s[sample] * base + s[sample + 1]) * base + s[sample + 2]
    order = np.argsort(triples, kind="stable")
    in_order = triples[order]
    names = np.empty(len(sample), np.int64)
    names[order] = np.append(1, 1 + np.cumsum(in_order[1:] != in_order[:-1]))
    if names[order[-1]] < len(sample):
        order = suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)

    sampled, top = sample[order], len(sample) + 1
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)

    def after_one(at: np.ndarray) -> np.ndarray:
        return s[at] * top + rank[at + 1]

    def after_two(at: np.ndarray) -> np.ndarray:
        return (s[at] * base + s[at + 1]) * top + rank[at + 2]

    rest = rest[np.argsort(after_one(rest), kind="stable")]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    place = (np.arange(len(rest)) + np.searchsorted(after_one(first), after_one(rest))
             + np.searchsorted(after_two(second), after_two(rest)))
    out, is_rest = np.empty(n, np.int64), np.zeros(n, bool)
    is_rest[place] = True
    out[is_rest], out[~is_rest] = rest, sampled
    return out


def equal_neighbours(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether each start but the first begins the same ``length`` bytes (8 or more) as the one before it."""
    words = text.astype(np.uint64)
    for width in (1, 2, 4):
        words = words[:-width] << np.uint64(8 * width) | words[width:]
    same = np.ones(max(0, len(starts) - 1), bool)
    for at in (*range(0, length - 8, 8), length - 8):
        same &= words[starts[1:] + at] == words[starts[:-1] + at]
    return same
