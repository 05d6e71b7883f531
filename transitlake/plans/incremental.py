"""The route report kept current by merging deliveries instead of recomputing from history.

One small table is all the state. For every delivery merged it holds, per route touched, what the
delivery itself contributes (``own_`` columns) and the route's totals after it (``all_`` columns). A
redelivery takes back what its file contributed before; a header-only one only takes back. The
report after any delivery is each route's newest row up to it.

A run works out all new deliveries' steps at once: contributions become additions at their own
delivery and subtractions at the file's next one, and running sums in landing order give the totals.
Contributions, totals and progress are stored by one write, so a run that stops is redone as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.operators.joins import lookup_join
from transitlake.plans.workspace import new_workspace
from transitlake.sources.tables import TripTables, load_trip_tables

TOTALS = ["trips", "delay_sum", "delay_n", "passengers_sum", "passengers_n"]
STEP = ["landed_at", "delivery_id"]  # landing order


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def contributions(trips: DataFrame) -> DataFrame:
    """Per delivery and route: trips, and sums and counts of non-null delays and loads."""
    values = [F.count(F.lit(1)), F.sum("Delay"), F.count("Delay"), F.sum("Passengers"), F.count("Passengers")]
    return trips.groupBy("delivery_id", "Route").agg(*(F.coalesce(v, F.lit(0)).alias(c) for v, c in zip(values, TOTALS, strict=True)))


def report_from_steps(steps: DataFrame, until: Column | None = None) -> DataFrame:
    """The route report after the last step, or after those for which ``until`` holds.

    Means are truncated toward zero; routes left without trips have no row.
    """
    newest = F.max_by(F.struct(*(F.col(f"all_{c}").alias(c) for c in TOTALS)), F.struct(*STEP))
    now = (steps if until is None else steps.where(until)).groupBy("Route").agg(newest.alias("_")).select("Route", "_.*")
    mean = lambda name: F.when(F.col(f"{name}_n") > 0, (F.col(f"{name}_sum") / F.col(f"{name}_n")).cast("int"))
    return now.where("trips > 0").select(
        "Route", mean("delay").alias("MeanDelay"), mean("passengers").alias("MeanPassengers"), F.col("trips").cast("int").alias("TotalTrips")
    )


def _next_steps(tables: TripTables, landed: DataFrame, done: DataFrame | None) -> DataFrame:
    """The state's rows for the deliveries in ``landed``, none of which is in ``done``."""
    files = landed.select(*STEP, F.col("file_name").alias("source_file"))
    own = contributions(lookup_join(tables.trips, files.select("delivery_id"), "delivery_id", small_rows=tables.n_deliveries))
    totals_before = None
    if done is not None:
        # Each file's newest delivery still counts, until one of the new ones replaces it.
        last = done.groupBy("source_file").agg(F.max(F.struct(*STEP)).alias("_")).select("_.*", "source_file")
        files = files.unionByName(last)
        counted = done.join(last.select("delivery_id"), "delivery_id", "left_semi")
        own = own.unionByName(counted.select("delivery_id", "Route", *(F.col(f"own_{c}").alias(c) for c in TOTALS)))
        totals_before = counted.groupBy("Route").agg(*(F.sum(f"own_{c}").alias(c) for c in TOTALS))
    following = F.lead(F.struct(*STEP)).over(Window.partitionBy("source_file").orderBy(*STEP))
    ordered = files.withColumn("next", following)
    placed = lookup_join(own, ordered, "delivery_id", small_rows=tables.n_deliveries)
    zero = [F.lit(0).cast("bigint").alias(f"own_{c}") for c in TOTALS]
    added = placed.select(*STEP, "source_file", "Route", *(F.col(c).alias(f"own_{c}") for c in TOTALS), *TOTALS)
    taken = placed.where("next is not null").select("next.*", "source_file", "Route", *zero, *((-F.col(c)).alias(c) for c in TOTALS))
    # A delivery without lines leaves a row of zeros too, which marks it as merged.
    marked = files.select(*STEP, "source_file", F.lit(None).cast("string").alias("Route"), *zero, *(F.lit(0).cast("bigint").alias(c) for c in TOTALS))
    changes = added.unionByName(taken).unionByName(marked).join(landed.select("delivery_id"), "delivery_id", "left_semi")
    if totals_before is not None:
        start = [F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in [*STEP, "source_file"]]
        changes = changes.unionByName(totals_before.select(*start, "Route", *zero, *TOTALS))
    changes = changes.groupBy(*STEP, "source_file", "Route").agg(*(F.sum(c).alias(c) for c in changes.columns if c not in (*STEP, "source_file", "Route")))
    so_far = Window.partitionBy("Route").orderBy(*STEP)  # totals before come first, as they have no time
    return changes.select(
        *STEP, "source_file", "Route", *(f"own_{c}" for c in TOTALS), *(F.sum(c).over(so_far).alias(f"all_{c}") for c in TOTALS)
    ).where("delivery_id is not null")


def merge_deliveries(spark: SparkSession, tables: TripTables, state: str) -> DataFrame:
    """Merge every delivery not yet merged, one after the other in landing order, into ``state``.

    Returns the stored steps; ``report_from_steps`` gives the report after any of them. Deliveries of
    a later run must have landed after those of the runs before.
    """
    steps = f"{state}/steps"
    done = spark.read.parquet(steps) if _exists(spark, steps) else None
    landed = tables.landed
    if done is not None:
        landed = landed.join(done.select("delivery_id"), "delivery_id", "left_anti")
        if landed.isEmpty():
            return done
    _next_steps(tables, landed, done).write.mode("append").parquet(steps)
    return spark.read.parquet(steps)


def incremental_route_report(spark: SparkSession, base: str) -> DataFrame:
    """The route report after merging all deliveries."""
    return report_from_steps(merge_deliveries(spark, load_trip_tables(spark, base), new_workspace(spark, "route-report")))
