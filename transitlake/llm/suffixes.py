"""Suffix arrays by difference cover, in numpy.

Two of every three positions are sampled and named by their sorted triples. The names form a string
two thirds as long, whose suffixes are sorted the same way if names repeat. The remaining suffixes
are sorted by their first symbol and the sampled suffix behind it, and merged in.
"""

from __future__ import annotations

import numpy as np


MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64)


def _key(*columns: np.ndarray) -> np.ndarray:
    """One number for each row that orders rows as their columns do, from left to right."""
    key = columns[0]
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= (1 << 63) // width - 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * width + column
    return key


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of numbers above 0, in order."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda k: symbols[k:].tolist()), np.int64)
    text = np.concatenate([symbols, np.zeros(4, np.int64)])
    # With n = 1 modulo 3, an empty suffix ends the first part of the shorter string.
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    rank = np.unique(_key(text[sampled], text[sampled + 1], text[sampled + 2]), return_inverse=True)[1] + 1
    if rank.max() < len(rank):
        order = suffix_order(rank)
        rank[order] = np.arange(1, len(sampled) + 1)
    place = np.zeros(n + 4, np.int64)
    place[sampled] = rank
    covered = np.empty(len(sampled), np.int64)
    covered[rank - 1] = sampled
    covered = covered[covered < n]
    one, two, rest = covered[covered % 3 == 1], covered[covered % 3 == 2], np.arange(0, n, 3)
    rest = rest[np.argsort(_key(text[rest], place[rest + 1]))]
    split = len(rest)
    # How many sampled suffixes come before each remaining one, by what both have to compare.
    both = np.concatenate([rest, one])
    key = _key(text[both], place[both + 1])
    before = np.searchsorted(key[split:], key[:split])
    both = np.concatenate([rest, two])
    key = _key(text[both], text[both + 1], place[both + 2])
    before += np.searchsorted(key[split:], key[:split])
    order, at = np.empty(n, np.int64), np.arange(len(rest)) + before
    sampled_at = np.ones(n, bool)
    sampled_at[at] = False
    order[at], order[sampled_at] = rest, covered
    return order


def prefix_fingerprints(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of the ``length`` bytes from each position that has as many."""
    powers = np.cumprod(np.full(len(text), MULTIPLIER, np.uint64))
    back = np.cumprod(np.full(len(text) - length + 1, pow(MULTIPLIER, -1, 1 << 64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[text] * powers)])
    return (total[length:] - total[:-length]) * back


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of the sorted positions ``starts``, if its ``length`` bytes occur at another of them.

    Equal strings are neighbours among the sorted suffixes, so only adjacent prefixes are compared.
    """
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_order(text.astype(np.int64) + 1)
    order = order[wanted[order]]
    prefix = prefix_fingerprints(text, length)[order]
    same = np.flatnonzero(prefix[1:] == prefix[:-1])
    found = np.zeros(len(text), bool)
    found[order[same]] = found[order[same + 1]] = True
    return found[starts]
