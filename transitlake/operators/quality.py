"""Data quality of delivered trip lines: unreadable fields, repeated lines, label variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.calendar import strict_date
from transitlake.functions.clock import clock_hour, clock_minute
from transitlake.functions.names import feed_of
from transitlake.operators.joins import lookup_join, spread
from transitlake.schema import RAW_COLUMNS
from transitlake.sources.tables import TripTables

# White space, the no-break spaces included.
SPACES = "\t\n\x0b\f\r \x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

LABEL_COLUMNS = ["TransportType", "Route", "DepartureStation", "ArrivalStation"]


def clock_parts(df: DataFrame) -> DataFrame:
    """Integer hour and minute of both clocks; NULL for invalid text."""
    return df.select(
        "delivery_id",
        "DepartureTime",
        "ArrivalTime",
        clock_hour("DepartureTime").alias("dep_hour"),
        clock_minute("DepartureTime").alias("dep_minute"),
        clock_hour("ArrivalTime").alias("arr_hour"),
        clock_minute("ArrivalTime").alias("arr_minute"),
    )


def failed_checks() -> Column:
    """Why a line's date or clocks cannot be read, in a fixed order; empty if they can."""
    dep_h = clock_hour("DepartureTime")
    checks = [
        ("bad_date", strict_date("Date").isNull()),
        ("bad_departure", dep_h.isNull() | (dep_h > 23)),
        ("bad_arrival", clock_hour("ArrivalTime").isNull()),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def quarantine_bad_rows(df: DataFrame) -> DataFrame:
    """Lines whose date or clocks cannot be read, with the failed checks."""
    return (
        df.select("delivery_id", "source_file", "Date", "DepartureTime", "ArrivalTime", failed_checks().alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def dedupe_trip_lines(df: DataFrame) -> DataFrame:
    """One row per distinct line within a delivery, with the number of copies.

    Grouping treats NULLs as equal, which is what a repeated line needs.
    """
    line = ["delivery_id", *RAW_COLUMNS]
    return spread(df, line).groupBy(*line).agg(F.count(F.lit(1)).alias("n_copies"))


def feed_quality_report(df: DataFrame) -> DataFrame:
    """Per feed: rows, unreadable dates and clocks, bad loads, missing delays, repeated lines.

    Lines are first reduced per (delivery, line) with their copy counts, so the report needs one
    aggregate over distinct lines and never a second pass over the trips.
    """
    line = ["source_file", "delivery_id", *RAW_COLUMNS]
    lines = spread(df, line).groupBy(*line).agg(F.count(F.lit(1)).alias("_copies"))
    c = F.col("_copies")
    bad_clock = clock_hour("DepartureTime").isNull() | clock_hour("ArrivalTime").isNull()
    bad_pass = F.col("Passengers").isNull() | ~F.col("Passengers").between(1, 100)

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("bigint")

    return lines.groupBy(feed_of("source_file").alias("feed")).agg(
        F.sum(c).cast("bigint").alias("n_rows"),
        weighted(strict_date("Date").isNull()).alias("bad_date"),
        weighted(bad_clock).alias("bad_clock"),
        weighted(bad_pass).alias("bad_passengers"),
        weighted(F.col("Delay").isNull()).alias("null_delay"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("repeated"),
    )


def label_variants(df: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """Labels that differ only by case or surrounding white space.

    The four label columns are unpivoted in one scan and reduced to distinct raw texts with
    their row counts before grouping by canonical form, so only distinct labels are collected.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])
    ).alias("_p")
    raw = (
        df.select(pairs)
        .select("_p.column_name", "_p.raw")
        .where(F.col("raw").isNotNull())
        .groupBy("column_name", "raw")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    canon = F.lower(F.btrim("raw", F.lit(SPACES)))
    grouped = raw.groupBy("column_name", canon.alias("canonical")).agg(
        F.array_sort(F.collect_list("raw")).alias("variants"),
        F.sum("_rows").cast("bigint").alias("rows"),
    )
    return grouped.where(F.size("variants") >= 2)


def checked_deliveries(tables: TripTables, max_bad_percent: int = 5) -> DataFrame:
    """Every delivery's failed checks, and whether it is its file's latest one without any.

    A delivery fails if it has no lines although some were declared, another number of lines than
    declared, or more than ``max_bad_percent`` per cent of lines that can't be read.
    """
    counts = tables.trips.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size(failed_checks()) > 0).alias("bad"))
    rows = lookup_join(tables.landed, counts, "delivery_id", "left", small_rows=tables.n_deliveries).withColumns(
        {"n_rows": F.coalesce("n", F.lit(0)).cast("bigint"), "n_bad": F.coalesce("bad", F.lit(0)).cast("bigint")}
    )
    checks = {
        "no_rows": (F.col("n_rows") == 0) & ~F.col("declared_rows").eqNullSafe(0),
        "row_count": F.col("declared_rows") != F.col("n_rows"),
        "bad_rows": 100 * F.col("n_bad") > max_bad_percent * F.col("n_rows"),
    }
    rows = rows.withColumn("reasons", F.array_compact(F.array(*(F.when(failed, name) for name, failed in checks.items()))))
    passed = rows.where(F.size("reasons") == 0).groupBy("file_name").agg(F.max(F.struct("landed_at", "delivery_id")).getField("delivery_id").alias("_best"))
    return rows.join(passed, "file_name", "left").select(
        "delivery_id", "file_name", "n_rows", "n_bad", "reasons", F.col("_best").eqNullSafe(F.col("delivery_id")).alias("published")
    )
