"""Jobs that build the processed zone from the trip tables and read it back.

Deliveries replace each other per file, so after any number of them a file's output is that of its
latest delivery. A run therefore writes each file once, whatever was delivered before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from transitlake.functions.names import MONTHLY_NAME, covered_month, covered_year
from transitlake.operators import deliveries, duties, graph, journeys, quality, repair, reports, trends
from transitlake.operators.enrich import enrich
from transitlake.operators.joins import lookup_join
from transitlake.plans.workspace import checkpoint_root, new_workspace
from transitlake.schema import ENRICHED_SCHEMA, PROCESSED_COLUMNS, RAW_COLUMNS
from transitlake.sources.files import CSV_OPTIONS
from transitlake.sources.sinks import INDEX_ORDER, read_monthly, write_enriched, write_monthly
from transitlake.sources.files import read_enriched
from transitlake.sources.tables import TripTables, load_trip_tables


def upsert_by_file(spark: SparkSession, tables: TripTables, processed: str, files: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Bring the processed zone to the state after all deliveries (or those of ``files``) landed.

    Returns the zone's rows for these files, read back, with the ``delivery_id`` whose output each
    file now holds. Other files' outputs stay as they are. The names of files that lost all their
    lines reach the driver, nothing else.
    """
    checkpoint_root(spark)
    landed = tables.landed
    if files is not None:
        landed = landed.join(files.select("file_name"), "file_name", "left_semi")
    owners = deliveries.current_deliveries(landed).checkpoint()
    bound = tables.n_deliveries
    trips = lookup_join(tables.trips, owners, "delivery_id", small_rows=bound)
    with_lines = trips.select("delivery_id").distinct()
    emptied = [r.source_file for r in owners.join(with_lines, "delivery_id", "left_anti").collect()]
    write_enriched(enrich(trips, n_groups=bound), processed, fmt, emptied=emptied)
    stored = read_enriched(spark, processed, fmt)
    return lookup_join(stored, owners, "source_file", small_rows=bound).select(*PROCESSED_COLUMNS, "delivery_id")


def upsert_processed_by_file(spark: SparkSession, base: str) -> DataFrame:
    tables = load_trip_tables(spark, base)
    return upsert_by_file(spark, tables, f"{new_workspace(spark, 'upsert')}/processed")


def publish_checked(spark: SparkSession, tables: TripTables, zone: str, max_bad_percent: int = 5) -> DataFrame:
    """Publish each file's latest delivery that passes its checks; returns every delivery's checks.

    The checks are stored before anything is published. A redelivery that fails leaves the good one
    before it in place, and a file without a good delivery has no output.
    """
    checkpoint_root(spark)
    checked = quality.checked_deliveries(tables, max_bad_percent).checkpoint()
    chosen = checked.where("published").select("delivery_id", F.col("file_name").alias("source_file"))
    emptied = checked.groupBy("file_name").agg(F.max(F.when(F.col("published"), F.col("n_rows"))).alias("n")).where("coalesce(n, 0) = 0")
    trips = lookup_join(tables.trips, chosen, "delivery_id", small_rows=tables.n_deliveries)
    write_enriched(enrich(trips, n_groups=tables.n_deliveries), zone, emptied=[r.file_name for r in emptied.select("file_name").collect()])
    return checked


def publish_checked_files(spark: SparkSession, base: str) -> DataFrame:
    return publish_checked(spark, load_trip_tables(spark, base), f"{new_workspace(spark, 'published')}/published")


def csv_sink_per_file(spark: SparkSession, base: str) -> DataFrame:
    tables = load_trip_tables(spark, base)
    return upsert_by_file(spark, tables, f"{new_workspace(spark, 'per-file')}/processed", fmt="csv").select(*PROCESSED_COLUMNS)


def processed_scan(spark: SparkSession, base: str) -> DataFrame:
    tables = load_trip_tables(spark, base)
    processed = f"{new_workspace(spark, 'processed-scan')}/processed"
    upsert_by_file(spark, tables, processed)
    return read_enriched(spark, processed)


def processed_zone_report(spark: SparkSession, base: str) -> DataFrame:
    """Store the processed zone, then report per transport type and month from what is stored."""
    return reports.processed_by_type(processed_scan(spark, base))


def repaired_trip_table(spark: SparkSession, base: str) -> DataFrame:
    """Repair the current rows, store them as one clean trip table, and read that."""
    path = f"{new_workspace(spark, 'repaired')}/trips"
    repair.repaired_trips(deliveries.current_rows(load_trip_tables(spark, base))).write.parquet(path)
    return spark.read.parquet(path)


def vehicles_in_service(spark: SparkSession, base: str) -> DataFrame:
    return repair.vehicles_in_service(repaired_trip_table(spark, base))


def vehicle_blocks(spark: SparkSession, base: str) -> DataFrame:
    return duties.vehicle_blocks(repaired_trip_table(spark, base))


def earliest_arrivals(spark: SparkSession, base: str, origin: str = "Station_1") -> DataFrame:
    return journeys.earliest_arrivals(repaired_trip_table(spark, base), origin)


def missed_connections(spark: SparkSession, base: str, max_wait: int = 30) -> DataFrame:
    return journeys.missed_connections(repaired_trip_table(spark, base), max_wait)


def passenger_waiting_times(spark: SparkSession, base: str) -> DataFrame:
    return journeys.passenger_waiting_times(repaired_trip_table(spark, base))


def station_importance(spark: SparkSession, base: str) -> DataFrame:
    return graph.station_importance(repaired_trip_table(spark, base))


def delay_change_points(spark: SparkSession, base: str, min_days: int = 14, penalty: float = 200.0) -> DataFrame:
    return trends.delay_change_points(repaired_trip_table(spark, base), min_days, penalty)


def ridership_cube(spark: SparkSession, base: str) -> DataFrame:
    return trends.ridership_cube(repaired_trip_table(spark, base))


def csv_sink_indexed(spark: SparkSession, base: str) -> DataFrame:
    """Enriched current rows written per file with a 0-based ``row_index``, read back."""
    tables = load_trip_tables(spark, base)
    rows = enrich(deliveries.current_rows(tables), n_groups=tables.n_deliveries)
    path = f"{new_workspace(spark, 'indexed')}/processed"
    write_enriched(rows, path, fmt="csv", index_by=INDEX_ORDER)
    schema = StructType([StructField("row_index", LongType())] + ENRICHED_SCHEMA.fields)
    back = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return back.select("source_file", "row_index", *[f.name for f in ENRICHED_SCHEMA.fields])


def csv_sink_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Raw trips written as one folder per service month, read back."""
    trips = load_trip_tables(spark, base).trips.select(*RAW_COLUMNS)
    path = f"{new_workspace(spark, 'monthly')}/monthly"
    write_monthly(trips, path)
    return read_monthly(spark, path)


def files_of_month(landed: DataFrame, month: int, year: int) -> DataFrame:
    """Distinct file names whose name says they cover ``month``/``year``."""
    named = landed.where(F.col("file_name").rlike(MONTHLY_NAME))
    return (
        named.where((covered_month("file_name") == month) & (covered_year("file_name") == year))
        .select("file_name")
        .distinct()
    )


def reprocess_month(spark: SparkSession, base: str, month: int = 1, year: int = 2023) -> DataFrame:
    """Backfill one month: re-enrich the current delivery of each file covering it and replace
    only those outputs. The zone is first built for all files, then the month is redone."""
    tables = load_trip_tables(spark, base)
    processed = f"{new_workspace(spark, 'reprocess')}/processed"
    upsert_by_file(spark, tables, processed)
    selected = files_of_month(tables.landed, month, year)
    current = deliveries.latest_delivery_per_file(tables.landed).join(selected, "file_name", "left_semi")
    redo = tables.landed.join(current.select("delivery_id"), "delivery_id", "left_semi")
    rows = upsert_by_file(spark, TripTables(tables.trips, redo), processed)
    return rows


def interactive_route_report(spark: SparkSession, zones_raw: DataFrame, export_path: str) -> DataFrame:
    """Route report of one enriched file; the file's enriched rows are exported with a
    0-based ``row_index`` (in delivered-line order of the sort key) beside the report."""
    enriched = enrich(zones_raw, n_groups=1)
    write_enriched(enriched, export_path, fmt="csv", index_by=INDEX_ORDER)
    return reports.route_analysis(zones_raw)
