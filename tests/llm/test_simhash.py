"""Fingerprints and near-duplicate groups against brute force over small made-up texts."""

import random

import numpy as np
import pytest
import xxhash

from transitlake.llm import simhash
from transitlake.llm.bktree import Forest


def _slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _slow_groups(values, ids, radius):
    root = list(range(len(values)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= radius:
                root[top(a)] = top(b)
    return [min(i for k, i in enumerate(ids) if top(k) == top(a)) for a in range(len(values))]


def _texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(3))
    base = [" ".join(word() for _ in range(rng.choice([1, 2, 3, 40, 300]))) for _ in range(25)]
    near = [t.replace(t.split()[0], "X", 1) for t in base] + [t + " end" for t in base]
    return base + near + base[:5] + [None, "", " \n", "a", "A\x0bb", "x " * 5000, " "]


@pytest.mark.parametrize("tree_size", [3, 500_000])
def test_groups_match_brute_force(spark, tree_size):
    texts = _texts()
    df = spark.createDataFrame([(k * 7 % 101, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(df, tree_size=tree_size).collect()}
    ids = [k * 7 % 101 for k in range(len(texts))]
    values = [_slow_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint % 2**64 for i in ids] == values
    assert [rows[i].component_id for i in ids] == _slow_groups(values, ids, 3)
    kept = {r.doc_id for r in simhash.one_of_each_group(df).collect()}
    assert kept == {r.component_id for r in rows.values()}


def test_forest_connects_what_is_within_the_radius():
    rng = random.Random(1)
    values, bucket = [], []
    for b in range(6):
        seeds = [rng.getrandbits(64) for _ in range(4)]
        near = {s ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1) for s in seeds for _ in range(150)}
        values += near
        bucket += [b] * len(near)
    got = Forest(np.array(values, np.uint64), np.array(bucket)).components(3)
    for b in range(6):
        at = [k for k, x in enumerate(bucket) if x == b]
        assert [min(j for j in at if got[j] == got[k]) for k in at] == _slow_groups([values[k] for k in at], at, 3)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(df).count() == 0
