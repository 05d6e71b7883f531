"""Writers of the processed zone and of monthly raw outputs.

Outputs are partitioned folders written by the executors. Replacing one source file's output
uses dynamic partition overwrite, so a write touches only the partitions it carries and other
files' outputs stay as they are.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.functions.calendar import strict_date
from transitlake.schema import ENRICHED_COLUMNS, RAW_COLUMNS
from transitlake.sources.files import CSV_OPTIONS

# Order that numbers the rows of one file when an index is asked for.
INDEX_ORDER = ["Date", "DepartureTime", "ArrivalTime", "Route", "TransportType", "Passengers", "DepartureStation", "ArrivalStation", "Delay"]


def _writer(df: DataFrame, fmt: str):
    w = df.write.format(fmt).option("partitionOverwriteMode", "dynamic").mode("overwrite")
    if fmt == "csv":
        # As plain text, the output would be the largest part of what a write puts on disk.
        w = w.options(**CSV_OPTIONS).option("compression", "gzip")
    return w


def index_within(df: DataFrame, group: str, order_by, name: str = "row_index") -> DataFrame:
    """Number the rows of each ``group`` 0, 1, 2, ... in ``order_by`` order (NULLs first).

    A range-partitioned sort splits even a huge group over many tasks. Each task numbers its
    own rows; the number of rows of each group in earlier tasks (a table of one row per task
    and group) gives the offset. No group is ever gathered into one task.
    """
    from transitlake.operators.joins import lookup_join
    from transitlake.plans.workspace import stored

    # Positions come from task ids, so the numbered sort is stored once and reused as stored.
    keys = [F.col(group)] + [F.col(c).asc_nulls_first() for c in order_by]
    ordered = stored(
        df.orderBy(*keys).withColumns({"_task": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}), "ordered"
    )
    per_task = ordered.groupBy("_task", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # A sorted task holds a run of consecutive groups: the table has at most tasks + groups rows.
    offsets = stored(offsets.select("_task", group, "_offset", "_first"), "offsets")
    joined = lookup_join(ordered, offsets, ["_task", group], small_rows=offsets.count())
    index = (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint")
    return joined.withColumn(name, index).drop("_task", "_pos", "_offset", "_first")


def write_enriched(df: DataFrame, path: str, fmt: str = "parquet", index_by=None, emptied: list[str] | None = None) -> None:
    """Write enriched trips as one output folder per ``source_file``.

    A rewrite of a file replaces only that file's folder. Rows are clustered by file, and adaptive
    execution spreads a large file over several tasks, so the number of part files follows the data.
    Parquet keeps every value as it is; CSV can't tell empty text from NULL. With ``index_by`` a
    leading 0-based ``row_index`` numbers the rows of each file in that order. ``emptied`` names files
    that now have no lines, whose earlier output is replaced as well.
    """
    cols = ENRICHED_COLUMNS
    if index_by is not None:
        df = index_within(df, "source_file", index_by)
        cols = ["row_index"] + cols
    out = _with_emptied(df.select(*cols, "source_file"), path, emptied or []).hint("rebalance", F.col("source_file"))
    _writer(out, fmt).partitionBy("source_file").save(path)


def _partition_dirs(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Existing ``column=value`` folders under ``path``, keyed by their decoded value."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return {}
    found = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(column + "="):
            found[unquote(name[len(column) + 1 :])] = status.getPath().toString()
    return found


def _with_emptied(df: DataFrame, path: str, source_files: list[str]) -> DataFrame:
    """``df`` and a row without values for each of ``source_files`` that has an output already.

    An overwrite replaces only folders that it writes to. A file that now has no lines gets such a
    row, so one write replaces any number of outputs; readers of the zone leave these rows out.
    """
    existing = _partition_dirs(df.sparkSession, path, "source_file") if source_files else {}
    names = [(name,) for name in source_files if name in existing]
    return df.unionByName(df.sparkSession.createDataFrame(names, "source_file string"), allowMissingColumns=True) if names else df


def write_monthly(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write raw trips as one output folder per ``period`` (``MM_yyyy`` of the service date).

    Rows whose date does not parse go to the NULL period folder. Adaptive execution spreads a large
    month over several tasks.
    """
    date = F.col("Date") if dict(df.dtypes)["Date"] == "date" else strict_date("Date")
    out = df.select(F.date_format(date, "MM_yyyy").alias("period"), date.alias("Date"), *RAW_COLUMNS[1:])
    _writer(out.hint("rebalance", F.col("period")), fmt).partitionBy("period").save(path)


def read_monthly(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read monthly raw outputs back, ``period`` as text."""
    from pyspark.sql.types import StringType, StructField, StructType

    from transitlake.schema import RAW_SCHEMA

    schema = StructType(RAW_SCHEMA.fields + [StructField("period", StringType())])
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.format(fmt).load(path).select("period", *RAW_COLUMNS)


QUARANTINE_SCHEMA = "delivery_id bigint, Date string, DepartureTime string, ArrivalTime string, reasons array<string>, source_file string"


def write_quarantine(df: DataFrame, path: str, rerun: list[str] | None = None) -> None:
    """Store quarantined lines apart from the processed output, one folder per source file.

    A rerun of a file replaces that file's quarantined lines only, also if it has none any more;
    ``rerun`` names such files.
    """
    (_with_emptied(df, path, rerun or []).write.format("parquet").option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("source_file").save(path))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined lines as stored, with the columns in their usual order."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).where("reasons is not null").select("delivery_id", "source_file", "Date", "DepartureTime", "ArrivalTime", "reasons")
