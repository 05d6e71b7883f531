"""Graphs over distinct pairs: components, hop distances and importance, here of the station network.

All algorithms iterate over distinct pairs (never over trips) until nothing changes and cut the
lineage with a checkpoint to shared storage after every round, so a lost executor costs one
round, not the whole history of the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.plans.workspace import checkpoint_root
from transitlake.sources.sinks import index_within

FOLLOWED = 0.85  # share of travellers who go on from a station along its trips


def station_pairs(trips: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs of rows with both stations present."""
    return (
        trips.where(F.col("DepartureStation").isNotNull() & F.col("ArrivalStation").isNotNull())
        .select(F.col("DepartureStation").alias("src"), F.col("ArrivalStation").alias("dst"))
        .distinct()
    )


def stations(trips: DataFrame) -> DataFrame:
    """Every non-null station text from either column."""
    both = F.explode(F.array("DepartureStation", "ArrivalStation")).alias("station")
    return trips.select(both).where(F.col("station").isNotNull()).distinct()


def _attach_to_least(links: DataFrame, upwards: bool) -> DataFrame:
    """Re-attach nodes to the least node of a neighbourhood: one half of a round.

    ``links`` holds (node, near) pairs. With ``upwards`` every larger neighbour is attached to the
    node's least neighbour; otherwise the node and its smaller neighbours are.
    """
    if upwards:
        around = links.union(links.select("near", "node"))
    else:
        around = links.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    least = around.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("root"))
    joined = around.join(least, "node")
    if upwards:
        moved = joined.where(F.col("near") > F.col("node")).select(F.col("near").alias("node"), F.col("root").alias("near"))
    else:
        moved = joined.select(F.explode(F.array("node", "near")).alias("node"), F.col("root").alias("near"))
    return moved.where(F.col("node") != F.col("near")).distinct()


def least_reachable(pairs: DataFrame) -> DataFrame:
    """For undirected (src, dst) pairs: each node that has a smaller one in reach, with the least.

    Rounds alternate between attaching larger and smaller neighbours to the least node of each
    neighbourhood, so paths shorten geometrically: the number of rounds grows with the logarithm
    of the longest path. Nodes that are the least of their component are not returned. Pairs with
    a null end and self-links connect nothing. Columns: node, root.
    """
    checkpoint_root(pairs.sparkSession)
    links = pairs.select(F.col("src").alias("node"), F.col("dst").alias("near")).where(F.col("node") != F.col("near"))
    state = None
    while True:
        links = _attach_to_least(_attach_to_least(links, upwards=True), upwards=False).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("near").alias("root"))
        state = now


def connected_components(trips: DataFrame) -> DataFrame:
    """Each station with the smallest station text of its undirected component and its size."""
    roots = least_reachable(station_pairs(trips)).withColumnRenamed("node", "station")
    labels = stations(trips).join(roots, "station", "left").select(
        "station", F.coalesce("root", "station").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("station", "component", "size")


def hops_from(trips: DataFrame, origin: str = "Station_1") -> DataFrame:
    """Fewest trips from ``origin`` to every reachable station (directed breadth-first search).

    Each round expands only the newest frontier, drops stations already reached and stores the
    new ones once; the search ends when a round reaches no new station.
    """
    checkpoint_root(trips.sparkSession)
    edges = station_pairs(trips).checkpoint()
    frontier = stations(trips).where(F.col("station") == origin).select("station", F.lit(0).alias("hops")).checkpoint()
    reached = frontier
    while not frontier.isEmpty():
        frontier = (
            edges.join(frontier.select(F.col("station").alias("src"), "hops"), "src")
            .groupBy(F.col("dst").alias("station"))
            .agg((F.max("hops") + 1).alias("hops"))
            .join(reached, "station", "left_anti")
            .checkpoint()
        )
        reached = reached.unionByName(frontier)
    return reached


def station_importance(repaired: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Each station's share of travellers if journeys go on from trip to trip, and its rank.

    From a station, ``FOLLOWED`` of the travellers go on as its passengers do and the others anywhere,
    as all do where no trip leaves. Rounds over the summed flows between stations go on until the
    shares move by less than ``tolerance`` in total.
    """
    checkpoint_root(repaired.sparkSession)
    rides = repaired.dropna(subset=["DepartureStation", "ArrivalStation", "Passengers"]).where("DepartureStation != ArrivalStation")
    flows = rides.groupBy(F.col("DepartureStation").alias("src"), F.col("ArrivalStation").alias("dst")).agg(F.sum("Passengers").alias("flow"))
    flows = flows.select("src", "dst", (F.col("flow") / F.sum("flow").over(Window.partitionBy("src"))).alias("part")).checkpoint()
    known = flows.select(F.explode(F.array("src", "dst")).alias("station")).distinct().checkpoint()
    n = known.count()
    shares, moved = known.withColumn("importance", F.lit(1.0) / F.lit(float(n or 1))), float(n)
    while moved > tolerance:
        came = flows.join(shares, F.col("src") == F.col("station")).groupBy(F.col("dst").alias("station")).agg(
            F.sum(F.col("importance") * F.col("part")).alias("came")
        ).checkpoint()
        # Whoever didn't come along a trip was at a station without any.
        stranded = 1 - (came.agg(F.sum("came")).first()[0] or 0.0)
        anywhere = (1 - FOLLOWED + FOLLOWED * stranded) / n
        new = FOLLOWED * F.coalesce("came", F.lit(0.0)) + anywhere
        step = shares.join(came, "station", "left").select("station", new.alias("importance"), F.abs(new - F.col("importance")).alias("by")).checkpoint()
        moved = step.agg(F.sum("by")).first()[0]
        shares = step.drop("by")
    placed = index_within(shares.select("station", "importance", (-F.col("importance")).alias("_down"), F.lit(0).alias("_all")), "_all", ["_down"], "_at")
    rank = F.min("_at").over(Window.partitionBy("importance")) + 1
    return placed.select("station", "importance", rank.cast("int").alias("rank"))
