"""Resolution of redelivered files and the state of the raw zone.

A file may be delivered again under the same name with corrected content; the delivery with
the latest ``landed_at`` (tie: larger ``delivery_id``) replaces all earlier ones. Rows of that
latest delivery are the *current rows* every report is computed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.names import covered_month
from transitlake.operators.joins import lookup_join
from transitlake.sources.tables import TripTables


def latest_delivery_per_file(landed: DataFrame) -> DataFrame:
    """One row per file name: its latest delivery, landing time and number of deliveries.

    A max over ``(landed_at, delivery_id)`` structs is a plain aggregate, so a file delivered
    many times is reduced map-side instead of being sorted in one task.
    """
    latest = landed.groupBy("file_name").agg(
        F.max(F.struct("landed_at", "delivery_id")).alias("_latest"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    return latest.select(
        "file_name",
        F.col("_latest.delivery_id").alias("delivery_id"),
        F.col("_latest.landed_at").alias("landed_at"),
        "n_deliveries",
        covered_month("file_name").alias("month_covered"),
    )


def current_deliveries(landed: DataFrame) -> DataFrame:
    """``delivery_id`` and ``source_file`` of each file name's latest delivery."""
    return latest_delivery_per_file(landed).select("delivery_id", F.col("file_name").alias("source_file"))


def tag_source_file(tables: TripTables, trips: DataFrame | None = None) -> DataFrame:
    """Trip lines of every delivery, tagged with ``source_file``, the delivery's file name."""
    trips = tables.trips if trips is None else trips
    names = tables.landed.select("delivery_id", F.col("file_name").alias("source_file"))
    return lookup_join(trips, names, "delivery_id", small_rows=tables.n_deliveries)


def current_rows(tables: TripTables) -> DataFrame:
    """Trip lines of each file's latest delivery, with ``source_file``; repeated lines kept."""
    return lookup_join(
        tables.trips, current_deliveries(tables.landed), "delivery_id", small_rows=tables.n_deliveries
    )


def archived_deliveries(log: DataFrame) -> DataFrame:
    """Deliveries with an ``archived`` record in the progress log."""
    return log.where(F.col("stage") == "archived").select("delivery_id").distinct()


def pending_deliveries(landed: DataFrame, log: DataFrame) -> DataFrame:
    """Deliveries a restarted run must still process: those never archived.

    This includes deliveries never logged, those whose run stopped after ``written`` and those
    that ``failed``. ``last_stage`` is the latest record's stage (tie: larger ``log_id``) and
    ``superseded`` says whether a later delivery of the same file exists.
    """
    last = log.groupBy("delivery_id").agg(
        F.max(F.struct("logged_at", "log_id", "stage")).alias("_last")
    ).select("delivery_id", F.col("_last.stage").alias("last_stage"))
    latest = latest_delivery_per_file(landed).select(
        "file_name", F.col("delivery_id").alias("_latest_id")
    )
    pending = landed.join(archived_deliveries(log), "delivery_id", "left_anti")
    return (
        pending.join(last, "delivery_id", "left")
        .join(latest, "file_name", "left")
        .select(
            "delivery_id",
            "file_name",
            "landed_at",
            "last_stage",
            (F.col("_latest_id") != F.col("delivery_id")).alias("superseded"),
        )
    )


def previous_delivery(landed: DataFrame) -> DataFrame:
    """For each delivery, the delivery of the same file it replaced (NULL for the first).

    The listing holds one row per delivery, so the window over a file's deliveries is small.
    """
    w = Window.partitionBy("file_name").orderBy("landed_at", "delivery_id")
    return landed.select(
        "delivery_id",
        "file_name",
        "landed_at",
        F.lag("delivery_id").over(w).alias("previous_delivery_id"),
    )


def delivery_row_count_check(tables: TripTables) -> DataFrame:
    """Every delivery's actual line count against the count its sender declared."""
    counts = tables.trips.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_n"))
    actual = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    declared = F.col("declared_rows")
    status = (
        F.when(declared.isNull(), "missing_declaration")
        .when(declared != actual, "mismatch")
        .when(declared == 0, "empty")
        .otherwise("ok")
    )
    return tables.landed.join(counts, "delivery_id", "left").select(
        "delivery_id", "file_name", "declared_rows", actual.alias("actual_rows"), status.alias("status")
    )


def delivery_lateness(landed: DataFrame) -> DataFrame:
    """How many hours after the end of its covered month each monthly file landed.

    Both are NULL where the name gives no real month (such as 13).
    """
    from transitlake.functions.names import MONTHLY_NAME, covered_year, feed_of

    month = covered_month("file_name", valid_only=True)
    month_start = F.make_date(covered_year("file_name"), month, F.lit(1))
    month_end = F.add_months(month_start, 1).cast("timestamp_ntz")
    w = Window.partitionBy("file_name").orderBy("landed_at", "delivery_id")
    # Difference of two wall-clock times without a zone, so no daylight-saving shift applies.
    hours = F.timestamp_diff("MICROSECOND", F.col("month_end"), F.col("landed_at")) / F.lit(3_600_000_000.0)
    return (
        landed.where(F.col("file_name").rlike(MONTHLY_NAME))
        .select(
            "delivery_id",
            feed_of("file_name").alias("feed"),
            "file_name",
            "landed_at",
            month_end.alias("month_end"),
            (F.row_number().over(w) > 1).alias("is_redelivery"),
        )
        .select("delivery_id", "feed", "file_name", "month_end", hours.alias("hours_late"), "is_redelivery")
    )


def run_history(log: DataFrame) -> DataFrame:
    """Per ingestion run: distinct deliveries per stage, stopped deliveries and time span."""
    per_delivery = log.groupBy("run_id", "delivery_id").agg(
        *[F.max((F.col("stage") == s).cast("int")).alias(s) for s in ("started", "written", "archived", "failed")]
    )
    stopped = (F.col("written") == 1) & (F.col("archived") == 0)
    counts = per_delivery.groupBy("run_id").agg(
        F.sum("started").cast("bigint").alias("n_started"),
        F.sum("written").cast("bigint").alias("n_written"),
        F.sum("archived").cast("bigint").alias("n_archived"),
        F.sum("failed").cast("bigint").alias("n_failed"),
        F.sum(stopped.cast("int")).cast("bigint").alias("stopped"),
    )
    span = log.groupBy("run_id").agg(F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))
    return counts.join(span, "run_id")


def redelivery_changes(tables: TripTables) -> DataFrame:
    """Lines whose count differs between a redelivery and the delivery it replaced.

    Both deliveries are reduced to (line, count) multisets first, so the comparison shuffles
    distinct lines, not copies.
    """
    from transitlake.schema import RAW_COLUMNS

    pairs = previous_delivery(tables.landed).where(F.col("previous_delivery_id").isNotNull())
    # Only redelivered files take part: their lines are reduced before the wide aggregate.
    involved = pairs.select("delivery_id").union(pairs.select(F.col("previous_delivery_id").alias("delivery_id")))
    lines = lookup_join(tables.trips, involved.distinct(), "delivery_id", "left_semi", small_rows=tables.n_deliveries)
    counts = lines.groupBy("delivery_id", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    after = lookup_join(
        counts, pairs.select("delivery_id", "previous_delivery_id"), "delivery_id", small_rows=tables.n_deliveries
    ).withColumnRenamed("n", "n_after")
    replaced = pairs.select(F.col("delivery_id").alias("_new"), F.col("previous_delivery_id").alias("delivery_id"))
    before = lookup_join(counts, replaced, "delivery_id", small_rows=tables.n_deliveries).select(
        F.col("_new").alias("delivery_id"),
        F.col("delivery_id").alias("previous_delivery_id"),
        *RAW_COLUMNS,
        F.col("n").alias("n_before"),
    )
    keys = ["delivery_id", "previous_delivery_id"] + RAW_COLUMNS
    a, b = after.alias("a"), before.alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    joined = a.join(b, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
        F.coalesce(F.col("b.n_before"), F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce(F.col("a.n_after"), F.lit(0)).cast("bigint").alias("n_after"),
    )
    return out.where(F.col("n_before") != F.col("n_after"))


SAME_TRIP = ["Date", "TransportType", "Route", "DepartureTime", "DepartureStation", "ArrivalStation"]
CORRECTED = ["ArrivalTime", "Passengers", "Delay"]


def correction_pairs(tables: TripTables) -> DataFrame:
    """Each line that a redelivery changed beside the line of the delivery before that it corrects.

    Lines are distinct, and those in both deliveries are left out. An old and a new line can pair if
    they agree in ``SAME_TRIP``; where several do, both sides are ordered and paired one by one, so
    every line has at most one partner. Lines without a partner were removed or added. All comes from
    grouping, in which nulls are equal, so no line meets more than its own few alternatives.
    """
    pairs = previous_delivery(tables.landed).where(F.col("previous_delivery_id").isNotNull())
    pair = ["delivery_id", "previous_delivery_id"]
    sides = pairs.select(*pair, F.explode(F.array(
        F.struct(F.col("previous_delivery_id").alias("lines_of"), F.lit("old").alias("side")), F.struct(F.col("delivery_id").alias("lines_of"), F.lit("new").alias("side"))
    )).alias("_")).select(*pair, "_.*")
    trips = tables.trips.withColumnRenamed("delivery_id", "lines_of")
    lines = lookup_join(trips, sides, "lines_of", small_rows=2 * tables.n_deliveries)
    changed = lines.groupBy(*pair, *SAME_TRIP, *CORRECTED).agg(F.min("side").alias("side"), F.max("side").alias("_other")).where("side = _other")
    place = F.row_number().over(Window.partitionBy(*pair, *SAME_TRIP, "side").orderBy("Delay", "Passengers", "ArrivalTime"))
    values = F.struct(*CORRECTED)
    matched = changed.withColumn("place", place).groupBy(*pair, *SAME_TRIP, "place").agg(
        F.max(F.when(F.col("side") == "old", values)).alias("old"), F.max(F.when(F.col("side") == "new", values)).alias("new")
    )
    status = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("corrected")
    return matched.select(
        *pair, status.alias("status"), *SAME_TRIP, *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in CORRECTED for side in ("old", "new"))
    )
