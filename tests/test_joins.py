"""When a lookup table may be broadcast."""

from pyspark.sql import functions as F

from transitlake.operators import joins


def test_long_texts_are_not_broadcast(spark, monkeypatch):
    lookup = spark.range(3).select("id", F.when(F.col("id") > 0, "é" * 10).alias("a"), F.lit("x").alias("b"))
    assert joins.rows_if_small(lookup, "a", "b") == 3
    assert joins.rows_if_small(lookup.limit(0), "a", "b") == 0
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 42)
    assert joins.rows_if_small(lookup, "a", "b") is None
    assert joins.rows_if_small(lookup, "b") == 3
    plan = joins.lookup_join(spark.range(5), lookup, "id", small_rows=None)
    assert plan.count() == 3


def test_lines_are_grouped_in_tasks_of_bounded_size(spark, monkeypatch):
    from transitlake.operators.quality import dedupe_trip_lines
    from transitlake.schema import RAW_COLUMNS

    monkeypatch.setattr(joins, "GROUPED_ROWS", 20)
    lines = spark.createDataFrame([(k % 1000, *["x"] * 8, None) for k in range(2000)], ", ".join(["delivery_id long", *(f"{c} string" for c in RAW_COLUMNS)]))
    found = dedupe_trip_lines(lines)
    assert found.rdd.getNumPartitions() == 101
    assert {r.n_copies for r in found.collect()} == {2} and found.count() == 1000
