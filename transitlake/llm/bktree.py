"""BK-trees over 64-bit fingerprints, searched for all their own members at once.

Each child hangs on its parent by the integer number of differing bits, so a search within a
radius follows only the edges whose number lies within that radius of the distance just measured.
A forest holds one tree for every bucket; trees are grown and searched level by level in numpy.
"""

from __future__ import annotations

import numpy as np

FIRST_BLOCK = 256
MAX_BLOCK = 8192
EDGES = 65  # distances between 64-bit values: 0 to 64


class Forest:
    """One BK-tree for every run of equal values in ``bucket``; ``values`` are distinct in a run."""

    def __init__(self, values: np.ndarray, bucket: np.ndarray) -> None:
        self.values = values
        n = len(values)
        first = np.r_[True, bucket[1:] != bucket[:-1]] if n else np.zeros(0, bool)
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1] if n else np.zeros(0, np.int64)
        slot = np.full(n, -1, np.int64)  # parent and edge, as one number
        self.levels = []
        todo = np.flatnonzero(~first)
        at = self.root[todo]
        while len(todo):
            key = at * EDGES + np.bitwise_count(values[todo] ^ values[at])
            keys, chosen, back = np.unique(key, return_index=True, return_inverse=True)
            slot[todo[chosen]] = keys
            self.levels.append(todo[chosen])
            at = todo[chosen][back]
            rest = at != todo
            todo, at = todo[rest], at[rest]
        self.children = np.flatnonzero(slot >= 0)
        self.children = self.children[np.argsort(slot[self.children], kind="stable")]
        self.slots = slot[self.children]
        self.parent = slot // EDGES

    def components(self, radius: int) -> np.ndarray:
        """For each member, one member of its component of links within ``radius``.

        Members are searched in growing blocks. Subtrees whose members all belong to the searching
        member's component already are skipped, so a dense group costs little after its first block.
        """
        n = len(self.values)
        label = np.arange(n)
        start, size = 0, FIRST_BLOCK
        while start < n:
            low, high = label.copy(), label.copy()
            for level in reversed(self.levels):
                np.minimum.at(low, self.parent[level], low[level])
                np.maximum.at(high, self.parent[level], high[level])
            query = np.arange(start, min(n, start + size))
            node = self.root[query]
            joined = []
            while len(query):
                open_ = (low[node] != label[query]) | (high[node] != label[query])
                query, node = query[open_], node[open_]
                away = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
                near = away <= radius
                joined.append(np.unique(np.stack([label[query[near]], label[node[near]]]), axis=1))
                left = np.searchsorted(self.slots, node * EDGES + np.maximum(away - radius, 0))
                right = np.searchsorted(self.slots, node * EDGES + np.minimum(away + radius, EDGES - 1), side="right")
                many = right - left
                offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                query, node = np.repeat(query, many), self.children[np.repeat(left, many) + offset]
            label = _merged(label, np.concatenate(joined, axis=1)) if joined else label
            start, size = start + size, min(2 * size, MAX_BLOCK)
        return label


def _merged(label: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Labels after the linked ones have been merged into the least of each group."""
    target = np.arange(len(label))
    pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
    while pairs.shape[1]:
        pairs = np.sort(pairs, axis=0)
        np.minimum.at(target, pairs[1], pairs[0])
        while (target[target] != target).any():
            target = target[target]
        pairs = np.unique(target[pairs], axis=1)
        pairs = pairs[:, pairs[0] != pairs[1]]
    return target[label]
