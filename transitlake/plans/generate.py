"""Synthetic raw trip tables of any size, generated by Spark.

Slots come from ``spark.range``: a fixed number of trips per day of a date range. Every
attribute is a keyed draw (see ``functions.draw``), so the same seed and arguments give the
same rows under any partitioning. The domains are those of the feeds' trips: four modes, ten
routes, twenty stations, departures 05:00-22:59, rides of 10-120 minutes and delays of 0-15
minutes, plus the planted anomalies (night buses, very short rides) and a few bad-weather days
per month with longer delays and some rerouted trips. Arrivals are not wrapped past midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.clock import format_clock
from transitlake.functions.draw import chance, draw, pick
from transitlake.functions.names import MONTHLY_NAME, covered_month, covered_year
from transitlake.plans.workspace import new_workspace
from transitlake.schema import RAW_COLUMNS
from transitlake.sources.sinks import read_monthly, write_monthly
from transitlake.sources.tables import read_table

# Value domains of generated trips.
TRANSPORT_TYPES = ["Bus", "Train", "Tram", "Metro"]
N_ROUTES = 10
N_STATIONS = 20
FIRST_HOUR, LAST_HOUR = 5, 22
RIDE_MIN, RIDE_MAX = 10, 120
DELAY_MAX = 15
PASSENGERS_MAX = 100
NIGHT_HOUR = 3
SHORT_RIDE_MAX = 5
WEATHER_DELAY_MIN, WEATHER_DELAY_MAX = 10, 60

ATTRIBUTE_COLUMNS = [
    "slot_id", "Date", "TransportType", "Route", "hour", "minute", "ride_min", "Delay", "Passengers",
    "DepartureStation", "ArrivalStation",
]


def default_range(landed: DataFrame) -> tuple[dt.date, dt.date]:
    """First day of the earliest and last day of the latest month named by delivered files."""
    named = landed.where(F.col("file_name").rlike(MONTHLY_NAME)).select(
        F.make_date(covered_year("file_name"), covered_month("file_name", valid_only=True), F.lit(1)).alias("m")
    )
    r = named.agg(F.min("m").alias("a"), F.last_day(F.max("m")).alias("b")).first()
    return r.a, r.b


def trip_slots(spark: SparkSession, start: dt.date, end: dt.date, per_day: int = 32) -> DataFrame:
    """``per_day`` empty trip slots for each day from ``start`` to ``end`` inclusive."""
    days = (end - start).days + 1
    slots = spark.range(0, days * per_day).withColumnRenamed("id", "slot_id")
    offset = F.floor(F.col("slot_id") / F.lit(per_day)).cast("int")
    return slots.select("slot_id", F.date_add(F.lit(start), offset).alias("Date"))


def with_attributes(slots: DataFrame, seed: int = 42) -> DataFrame:
    """Uniform draws of every trip attribute, bounds inclusive."""
    sid = "slot_id"

    def label(prefix: str, purpose: str, n: int) -> F.Column:
        return F.concat(F.lit(prefix), (draw(seed, purpose, sid, n) + 1).cast("string"))

    return slots.select(
        sid,
        "Date",
        pick(TRANSPORT_TYPES, seed, "type", sid).alias("TransportType"),
        label("Route_", "route", N_ROUTES).alias("Route"),
        (draw(seed, "hour", sid, LAST_HOUR - FIRST_HOUR + 1) + FIRST_HOUR).alias("hour"),
        draw(seed, "minute", sid, 60).alias("minute"),
        (draw(seed, "ride", sid, RIDE_MAX - RIDE_MIN + 1) + RIDE_MIN).alias("ride_min"),
        draw(seed, "delay", sid, DELAY_MAX + 1).alias("Delay"),
        (draw(seed, "passengers", sid, PASSENGERS_MAX) + 1).alias("Passengers"),
        label("Station_", "departure", N_STATIONS).alias("DepartureStation"),
        label("Station_", "arrival", N_STATIONS).alias("ArrivalStation"),
    )


def with_anomalies(trips: DataFrame, seed: int = 42, night_bus: float = 0.05, short_trip: float = 0.05) -> DataFrame:
    """Move some bus departures to hour 3 and cut some rides to 1-5 minutes, independently."""
    sid = "slot_id"
    night = (F.col("TransportType") == "Bus") & chance(seed, "night_bus", sid, night_bus)
    short = chance(seed, "short_trip", sid, short_trip)
    return trips.withColumns(
        {
            "hour": F.when(night, F.lit(NIGHT_HOUR)).otherwise(F.col("hour")),
            "ride_min": F.when(short, draw(seed, "short_ride", sid, SHORT_RIDE_MAX) + 1).otherwise(F.col("ride_min")),
        }
    ).select(*ATTRIBUTE_COLUMNS)


def weather_days(trips: DataFrame, seed: int = 42, days: int = 5) -> DataFrame:
    """Exactly ``days`` distinct service days per calendar month (all of them if fewer).

    Ranking runs over the distinct days, at most 31 per month, never over trips.
    """
    dates = trips.select("Date").distinct()
    key = F.xxhash64(F.lit(seed), F.lit("weather"), F.col("Date"))
    w = Window.partitionBy(F.year("Date"), F.month("Date")).orderBy(key, F.col("Date"))
    return dates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= days).select("Date")


def with_weather(trips: DataFrame, seed: int = 42, days: int = 5, reroute: float = 0.10) -> DataFrame:
    """Add 10-60 minutes of delay to every trip on a weather day and reroute some of them.

    The weather-day table has at most ``days`` rows per month of the range, so it is broadcast.
    """
    sid = "slot_id"
    bad = F.broadcast(weather_days(trips, seed, days).withColumn("weather_day", F.lit(True)))
    joined = trips.join(bad, "Date", "left").withColumn("weather_day", F.coalesce("weather_day", F.lit(False)))
    extra = draw(seed, "weather_delay", sid, WEATHER_DELAY_MAX - WEATHER_DELAY_MIN + 1) + WEATHER_DELAY_MIN
    moved = F.col("weather_day") & chance(seed, "reroute", sid, reroute)
    new_route = F.concat(F.lit("Route_"), (draw(seed, "reroute_route", sid, N_ROUTES) + 1).cast("string"))
    return joined.withColumns(
        {
            "Delay": F.when(F.col("weather_day"), F.col("Delay") + extra).otherwise(F.col("Delay")),
            "Route": F.when(moved, new_route).otherwise(F.col("Route")),
        }
    ).select("slot_id", "Date", "weather_day", *ATTRIBUTE_COLUMNS[2:])


def to_raw(trips: DataFrame) -> DataFrame:
    """The raw nine columns: clocks as ``HH:mm``, arrival = departure + ride + delay, unwrapped."""
    total = F.col("minute") + F.col("ride_min") + F.col("Delay")
    arr_hour = F.col("hour") + F.floor(total / 60).cast("int")
    return trips.select(
        "Date",
        "TransportType",
        "Route",
        format_clock(F.col("hour"), F.col("minute")).alias("DepartureTime"),
        format_clock(arr_hour, F.pmod(total, F.lit(60))).alias("ArrivalTime"),
        "Passengers",
        "DepartureStation",
        "ArrivalStation",
        "Delay",
    )


def generate_trips(
    spark: SparkSession, start: dt.date, end: dt.date, per_day: int = 32, seed: int = 42,
    night_bus: float = 0.05, short_trip: float = 0.05, days: int = 5, reroute: float = 0.10,
) -> DataFrame:
    slots = trip_slots(spark, start, end, per_day)
    trips = with_weather(with_anomalies(with_attributes(slots, seed), seed, night_bus, short_trip), seed, days, reroute)
    return to_raw(trips)


# Jobs taking the folder of the delivery listing, whose file names set the default range.


def _range(spark: SparkSession, base: str):
    return default_range(read_table(spark, base, "landed_files"))


def gen_trip_slots(spark: SparkSession, base: str, per_day: int = 32) -> DataFrame:
    return trip_slots(spark, *_range(spark, base), per_day)


def gen_trip_attributes(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return with_attributes(gen_trip_slots(spark, base), seed)


def gen_anomalies(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return with_anomalies(gen_trip_attributes(spark, base, seed), seed)


def gen_weather(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return with_weather(gen_anomalies(spark, base, seed), seed)


def generate_trips_job(spark: SparkSession, base: str, per_day: int = 32, seed: int = 42) -> DataFrame:
    """Generate the raw trip table, store it as one output per month and read it back."""
    trips = generate_trips(spark, *_range(spark, base), per_day=per_day, seed=seed)
    path = f"{new_workspace(spark, 'generated')}/raw_monthly"
    write_monthly(trips, path)
    return read_monthly(spark, path).select(*RAW_COLUMNS)
