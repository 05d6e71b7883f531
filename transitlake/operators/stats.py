"""Exact and approximate distribution statistics per group.

Exact order statistics use nearest rank: the q-quantile of n values is the ceil(q*n)-th
smallest. Values are first reduced to (group, value, count) rows, so a hot group costs one row
per distinct value, never one task holding all of its rows. The cumulative count then runs as
a window over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_minutes


def nearest_rank_quantiles(df: DataFrame, keys, value: str, percents: dict[str, int]) -> DataFrame:
    """Per group: n and, for each ``name: percent``, the nearest-rank percentile of ``value``.

    NULL values are left out; groups without a value do not appear.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cum = counts.withColumns({"_cum": F.sum("_c").over(running), "_n": F.sum("_c").over(whole)})
    aggs = [F.max("_n").alias("n")]
    for name, percent in percents.items():
        target = F.floor((F.lit(percent) * F.col("_n") + F.lit(99)) / F.lit(100))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(*aggs)


def route_delay_percentiles(df: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 of non-null delays per non-null route."""
    q = nearest_rank_quantiles(
        df.where(F.col("Route").isNotNull()), ["Route"], "Delay", {"p50": 50, "p90": 90, "p99": 99}
    )
    return q.select("Route", "n", "p50", "p90", "p99")


def approx_route_delay_percentiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 per route from mergeable quantile sketches.

    Rank error is at most n/accuracy; every returned value occurs among the route's delays.
    """
    valid = df.where(F.col("Route").isNotNull() & F.col("Delay").isNotNull())
    agg = valid.groupBy("Route").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Delay", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("Route", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_distinct_stations(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct stations per route, departure and arrival texts together.

    One HLL sketch per column is built map-side and the two are unioned per route, so no row
    is duplicated to count the two columns as one set.
    """
    agg = df.where(F.col("Route").isNotNull()).groupBy("Route").agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg("DepartureStation", lg_k).alias("_dep"),
        F.hll_sketch_agg("ArrivalStation", lg_k).alias("_arr"),
    )
    est = F.hll_sketch_estimate(F.hll_union("_dep", "_arr"))
    return agg.select("Route", est.cast("bigint").alias("est_stations"), "trips")


def _duration(df: DataFrame) -> DataFrame:
    return df.withColumn("_duration", clock_minutes("ArrivalTime") - clock_minutes("DepartureTime"))


def duration_profile(df: DataFrame, keys) -> DataFrame:
    """n, min, max, mean, lower median and negative count of trip durations per group.

    One scan reduces the trips to (group, duration, count) rows; every statistic, the median
    included, is then computed from those few rows.
    """
    # Trips without a duration count 0 and go after the grouping, so the clocks are read only once.
    counts = _duration(df).groupBy(*keys, "_duration").agg(F.count("_duration").alias("_c")).where("_c > 0")
    running = Window.partitionBy(*keys).orderBy("_duration").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cum = counts.withColumns({"_cum": F.sum("_c").over(running), "_n": F.sum("_c").over(whole)})
    target = F.floor((F.lit(50) * F.col("_n") + F.lit(99)) / F.lit(100))
    return cum.groupBy(*keys).agg(
        F.max("_n").alias("n"),
        F.min("_duration").alias("min_duration"),
        F.max("_duration").alias("max_duration"),
        (F.sum(F.col("_duration") * F.col("_c")) / F.max("_n")).alias("mean_duration"),
        F.coalesce(F.sum(F.when(F.col("_duration") < 0, F.col("_c"))), F.lit(0)).cast("bigint").alias("n_negative"),
        F.min(F.when(F.col("_cum") >= target, F.col("_duration"))).alias("median_duration"),
    )


def duration_stats_by_type(df: DataFrame) -> DataFrame:
    return duration_profile(df, ["TransportType"]).select(
        "TransportType", "n", "min_duration", "max_duration", "mean_duration", "median_duration", "n_negative"
    )


def od_travel_time_profile(df: DataFrame) -> DataFrame:
    return duration_profile(df, ["DepartureStation", "ArrivalStation"]).select(
        "DepartureStation", "ArrivalStation", "n", "min_duration", "max_duration",
        "median_duration", "mean_duration", "n_negative",
    )
