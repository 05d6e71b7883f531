"""An FM-index over a sequence of word numbers: counts and locates many patterns at once.

Number 0 is a break that no pattern holds. Suffixes are ordered by what they hold up to the next
break, ties by position, which keeps the last-to-first mapping exact for every other number.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def _suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix positions in order, by doubling the length that is compared until nothing changes."""
    n = len(text)
    breaks = np.flatnonzero(text == 0)
    ahead = np.append(breaks, n)[np.searchsorted(breaks, np.arange(n))] - np.arange(n)  # words before the break
    rank, step, known = text.astype(np.int64), 1, 0
    while True:
        after = np.zeros(n, np.int64)
        rest = max(n - step, 0)  # a repetitive text needs a last round with a step beyond its end
        after[:rest] = np.where(ahead[:rest] > step, rank[step:], 0)
        key = rank * (int(rank.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        changed = np.r_[0, (key[order][1:] != key[order][:-1]).astype(np.int64)]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(changed) + 1
        rank[text == 0] = 0
        if changed.sum() == known:
            return order
        known, step = int(changed.sum()), 2 * step


class WaveletRanks:
    """For a sequence, how often a number occurs before a position: one level for each bit."""

    def __init__(self, sequence: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (sequence >> bit) & 1
            self.levels.append((bit, np.append(0, np.cumsum(ones, dtype=np.int32)), len(ones) - int(ones.sum())))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])

    def rank(self, number: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, ones, zeros in self.levels:
            one = (number >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            position = np.where(one, zeros + ones[position], position - ones[position])
        return position - start


class FmIndex:
    def __init__(self, text: np.ndarray, numbers: int) -> None:
        suffixes = _suffixes(text)
        before = np.append(0, text)[suffixes]
        self.before = before
        self.ranks = WaveletRanks(before, max(1, int(numbers).bit_length()))
        self.first = np.searchsorted(text[suffixes], np.arange(numbers + 2))
        # A position after a break is always sampled: the mapping isn't followed across breaks.
        sampled = (suffixes % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled, self.sample = sampled, suffixes[sampled]
        self.sample_at = np.cumsum(sampled) - 1

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, position) of every occurrence; rows of ``patterns`` are padded with 0 in front."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.before), np.int64)
        for column in patterns.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            number = column[live]
            low[live] = self.first[number] + self.ranks.rank(number, low[live])
            high[live] = self.first[number] + self.ranks.rank(number, high[live])
        many = np.maximum(high - low, 0)
        pattern = np.repeat(np.arange(len(patterns)), many)
        row = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        steps = np.zeros(len(row), np.int64)
        walk = np.flatnonzero(~self.sampled[row])
        while len(walk):
            number = self.before[row[walk]]
            row[walk] = self.first[number] + self.ranks.rank(number, row[walk])
            steps[walk] += 1
            walk = walk[~self.sampled[row[walk]]]
        return pattern, self.sample[self.sample_at[row]] + steps
