"""Journeys: earliest arrivals from a station, connections that delays break, and waiting times.

All take repaired trips: dates, minutes of the service day and one spelling per label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators.joins import spread
from transitlake.operators.repair import DAY
from transitlake.plans.workspace import checkpoint_root, stored


def useful_rides(repaired: DataFrame) -> DataFrame:
    """(Date, src, dst, leaves, arrives) without rides that a later departure beats or equals."""
    rides = repaired.where(F.col("Date").isNotNull() & (F.col("arrival_min") >= F.col("departure_min"))).where(
        "DepartureStation is not null and ArrivalStation is not null"
    ).select("Date", F.col("DepartureStation").alias("src"), F.col("ArrivalStation").alias("dst"), F.col("departure_min").alias("leaves"), "arrival_min")
    # Few rides share a minute, so they are dealt out once, for the grouping and the window alike.
    rides = rides.repartition("Date", "src", "dst").groupBy("Date", "src", "dst", "leaves").agg(F.min("arrival_min").alias("arrives"))
    later = Window.partitionBy("Date", "src", "dst").orderBy(F.desc("leaves")).rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.col("arrives") >= F.min("arrives").over(later)
    return rides.withColumn("beaten", F.coalesce(beaten, F.lit(False))).where("not beaten").drop("beaten")


def earliest_arrivals(repaired: DataFrame, origin: str = "Station_1") -> DataFrame:
    """Per day and station in reach of ``origin``: the earliest arrival and the fewest trips for it.

    A traveller is at the origin from minute 0, changes without loss of time and stays within the
    trips of one service day. Round k finds what k trips reach earlier than fewer trips do, so the
    first round with a station's best arrival also gives its fewest trips. Only stations that
    improved in a round are left from in the next, and the search ends when none did.
    """
    checkpoint_root(repaired.sparkSession)
    rides = stored(useful_rides(repaired), "rides")
    at_origin = F.lower("src") == F.lower(F.lit(origin.strip()))
    newest = rides.where(at_origin).select("Date", F.col("src").alias("station"), F.lit(0).alias("arrival_min"), F.lit(0).alias("trips_taken")).distinct().checkpoint()
    reached = newest
    while not newest.isEmpty():
        left_from = newest.select("Date", F.col("station").alias("src"), "arrival_min", "trips_taken")
        found = (
            rides.join(left_from, ["Date", "src"]).where("leaves >= arrival_min")
            .groupBy("Date", F.col("dst").alias("station"))
            .agg(F.min("arrives").alias("arrival_min"), (F.max("trips_taken") + 1).alias("trips_taken"))
        )
        known = reached.select(F.col("Date").alias("_day"), F.col("station").alias("_station"), F.col("arrival_min").alias("_arrival"))
        no_later = (F.col("Date") == F.col("_day")) & (F.col("station") == F.col("_station")) & (F.col("_arrival") <= F.col("arrival_min"))
        newest = found.join(known, no_later, "left_anti").checkpoint()
        reached = reached.unionByName(newest)
    best = reached.groupBy("Date", "station").agg(F.min(F.struct("arrival_min", "trips_taken")).alias("_")).select("Date", "station", "_.*")
    return best.where("trips_taken > 0")


def _minute(of_day: str) -> Column:
    """Minutes since 1970, so that connections across midnight count."""
    return F.unix_date("Date").cast("bigint") * DAY + F.col(of_day)


def missed_connections(repaired: DataFrame, max_wait: int = 30) -> DataFrame:
    """Per station and arriving route: planned changes to other routes, and how many delays broke.

    A change is a departure of another route from the planned arrival on, up to ``max_wait`` minutes
    later; it is missed if it leaves before the actual arrival. No pairs are made: the departures in
    a span of time are a difference of two running counts. These start anew each day, and a span past
    midnight has a part in each day, so trips are dealt out once, by station and day.
    """
    leaving = repaired.select(F.col("DepartureStation").alias("station"), "Route", _minute("departure_min").alias("before")).dropna()
    arriving = repaired.select(
        F.col("ArrivalStation").alias("station"), "Route", _minute("arrival_min").alias("actual"), (_minute("arrival_min") - F.col("Delay")).alias("planned")
    ).dropna()
    day_of = lambda minute: F.floor(minute / DAY)
    last = F.col("planned") + max_wait
    spans = arriving.select("*", F.explode(F.sequence(day_of(F.col("planned")), day_of(last))).alias("day"))
    # Each part is counted from after ``before`` to ``last``, and what is missed of it to ``missed_to``.
    spans = spans.withColumns({
        "before": F.greatest("planned", F.col("day") * DAY) - 1, "last": F.least(last, F.col("day") * DAY + DAY - 1),
    }).withColumn("missed_to", F.greatest("before", F.least("last", F.col("actual") - 1)))
    events = leaving.withColumn("day", day_of(F.col("before"))).unionByName(
        spans.select("station", "Route", "day", "before", "last", "missed_to"), allowMissingColumns=True
    )
    point = lambda minute, *counts: F.struct(
        F.col(minute).alias("minute"), *(F.lit(n).cast("bigint").alias(c) for c, n in zip(("left", "all", "missed"), counts))
    )
    points = F.when(F.col("last").isNull(), F.array(point("before", 1, 0, 0))).otherwise(
        F.array(point("before", 0, -1, -1), point("last", 0, 1, 0), point("missed_to", 0, 0, 1))
    )
    place = ["station", "day"]
    by_minute = spread(events, place, counted=repaired).select(*place, "Route", F.explode(points).alias("_")).groupBy(
        *place, "Route", "_.minute"
    ).agg(*(F.sum(f"_.{c}").alias(c) for c in ("left", "all", "missed")))
    of_station, of_route = (F.sum("left").over(Window.partitionBy(*by).orderBy("minute")) for by in (place, [*place, "Route"]))
    counted = by_minute.withColumn("others", of_station - of_route).where("all != 0 or missed != 0")
    return counted.groupBy("station", "Route").agg(
        F.sum(F.col("all") * F.col("others")).alias("connections"), F.sum(F.col("missed") * F.col("others")).alias("missed")
    ).where("connections > 0")


def passenger_waiting_times(repaired: DataFrame) -> DataFrame:
    """Per station and route: the gaps between departures, and the wait of passengers who come at random.

    Long gaps catch more passengers than short ones, so the mean wait is the sum of squared gaps over
    twice their sum. Departures in one minute count as one, and gaps don't span days.
    """
    leaving = repaired.select(F.col("DepartureStation").alias("station"), "Route", "Date", "departure_min").dropna()
    # Dealt out once, for finding equal departures and for the window alike.
    leaving = leaving.repartition("station", "Route", "Date").distinct()
    before = F.lag("departure_min").over(Window.partitionBy("station", "Route", "Date").orderBy("departure_min"))
    gaps = leaving.withColumn("gap", F.col("departure_min") - before).where("gap is not null")
    return gaps.groupBy("station", "Route").agg(
        F.count(F.lit(1)).alias("gaps"), F.avg("gap").alias("mean_gap"), F.max("gap").alias("longest_gap"),
        (F.sum(F.col("gap").cast("bigint") * F.col("gap")) / (2 * F.sum("gap"))).alias("mean_wait"),
    )
