"""Resharding: least cost against all flows of small cases, and the laws of the new layout."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from transitlake.llm import resharding


def _least(supply, room, cost):
    if not any(supply):
        return 0
    a = next(k for k, u in enumerate(supply) if u)
    rest = [u - (k == a) for k, u in enumerate(supply)]
    options = [b for b in range(len(room)) if room[b] and (a, b) in cost]
    return min((cost[a, b] + _least(rest, [u - (k == b) for k, u in enumerate(room)], cost) for b in options), default=10**9)


def test_flow_costs_least():
    rng = random.Random(6)
    for _ in range(60):
        supply = [rng.randrange(3) for _ in range(3)]
        room = [rng.randrange(2, 4) for _ in range(3)]
        cost = {p: rng.randrange(5) for p in itertools.product(range(3), range(3))}
        flow = resharding.cheapest_flow(supply, room, cost)
        assert [sum(u for (a, _), u in flow.items() if a == k) for k in range(3)] == supply
        assert all(sum(u for (_, b), u in flow.items() if b == k) <= room[k] for k in range(3))
        assert sum(cost[p] * u for p, u in flow.items()) == _least(supply, room, cost)


def test_shards_are_even_and_few_bytes_move(spark, scratch):
    rng = random.Random(9)
    rows = [(k, "x" * rng.randrange(900), 3) for k in range(6000)] + [(k, "copy" * 20, 1) for k in range(6000, 8000)]
    rows += [(-1, None, 1), (-2, "", 1), (-2, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    old = F.when(F.col("doc_id") % 3 == 0, 0).otherwise(F.pmod("doc_id", F.lit(4)))
    placed = resharding.reshard(df, old, 4, 6)
    after = resharding.rewrite_changed(placed, f"{scratch}/shards").withColumn("size", resharding.size_of()).collect()
    assert sorted((r.doc_id, r.text or "") for r in after) == sorted((k, t or "") for k, t, _ in rows)
    size, before, slots = [0] * 6, [0] * 6, [[] for _ in range(6)]
    for r in after:
        size[r._shard] += r["size"]
        before[r._old] += r["size"]
        slots[r._shard].append(r._slot)
    mean = sum(size) / 6
    assert max(size) - min(size) < 0.01 * mean
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    moved = sum(r["size"] for r in after if r._old != r._shard)
    assert moved < sum(max(0, b - mean) for b in before) + 0.01 * mean
    assert resharding.reshard(df.limit(0), old, 4, 6).count() == 0


@pytest.mark.parametrize("n", [300, 6000])
def test_equal_texts_stay_together_if_they_fit(spark, n):
    """At any size of the table; only the copies of one text that fill several shards are dealt out."""
    texts = [f"text {k % (n // 3)} " * (k % 7 + 1) for k in range(n)] + ["everywhere " * 5] * n
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    old = F.pmod(F.xxhash64("text"), F.lit(4))
    got = resharding.reshard(df, old, 4, 6).groupBy("text").agg(F.countDistinct("_shard").alias("shards")).collect()
    assert {r.text[:4] for r in got if r.shards > 1} == {"ever"}
    sizes = [r.size for r in resharding.reshard(df, old, 4, 6).groupBy("_shard").agg(F.sum(resharding.size_of()).alias("size")).collect()]
    assert len(sizes) == 6 and max(sizes) < 1.02 * min(sizes)
