"""Delivered CSV files and the zones they move through.

A delivery lands in the raw zone as ``<raw>/<delivery_id>/<file_name>``: each drop gets its own
folder, so two deliveries of one file name can wait side by side. The file's modification time
is the moment it landed. ``file_name`` may itself contain folders (``feed_00017/...csv``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.calendar import strict_date
from transitlake.schema import PROCESSED_SCHEMA, RAW_COLUMNS, RAW_TEXT_SCHEMA

# Text is kept exactly as delivered: no trimming on either side of a value.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


@dataclass(frozen=True)
class Zones:
    """The folders of one ingestion pipeline."""

    raw: str
    processed: str
    archive: str
    log: str
    quarantine: str | None = None

    @classmethod
    def under(cls, root: str) -> "Zones":
        root = root.rstrip("/")
        return cls(f"{root}/raw", f"{root}/processed", f"{root}/archive", f"{root}/log", f"{root}/quarantine")


def read_trips(spark: SparkSession, path, sep: str = ",", infer: bool = False) -> DataFrame:
    """Read delivered trip CSV with the declared raw schema (Date typed, clocks as text).

    ``infer=True`` asks Spark to infer types instead; clocks may then come back as timestamps,
    which is why the declared schema is the default.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("sep", sep)
    if infer:
        return reader.option("inferSchema", "true").csv(path)
    df = reader.schema(RAW_TEXT_SCHEMA).csv(path)
    return df.withColumn("Date", strict_date("Date")).select(*RAW_COLUMNS)


def relative_path(path_col, root: str):
    """Path of a file relative to ``root``, whatever scheme prefix the listing carries."""
    marker = root.rstrip("/").split(":", 1)[-1] + "/"
    if marker.startswith("//"):
        marker = marker[2:]
    return F.substring_index(path_col, marker, -1)


def plain_path(column: str):
    """The path as it is written on storage; a scan's metadata gives it URL-encoded."""
    return F.url_decode(F.replace(F.col(column), F.lit("+"), F.lit("%2B")))


def list_zone(spark: SparkSession, raw: str) -> DataFrame:
    """One row per file waiting in the raw zone: delivery_id, file_name, landed_at, path.

    The listing is a distributed scan of file metadata; file contents are not read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(raw)
        .select("path", "modificationTime", "length")
    )
    rel = relative_path(F.col("path"), raw)
    return files.select(
        F.substring_index(rel, "/", 1).cast("bigint").alias("delivery_id"),
        F.regexp_extract(rel, r"^[^/]+/(.*)$", 1).alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        "path",
        "length",
    )


def read_zone(spark: SparkSession, raw: str, paths: list[str] | None = None) -> DataFrame:
    """Read every file in the raw zone (or exactly ``paths``) in one pass.

    Each row carries ``delivery_id`` and ``source_file`` taken from the file's path.
    """
    reader = spark.read.options(**CSV_OPTIONS).schema(RAW_TEXT_SCHEMA)
    df = reader.csv(paths) if paths is not None else reader.option("recursiveFileLookup", "true").csv(raw)
    rel = relative_path(plain_path("_metadata.file_path"), raw)
    return df.select(
        strict_date("Date").alias("Date"),
        *RAW_COLUMNS[1:],
        F.regexp_extract(rel, r"^[^/]+/(.*)$", 1).alias("source_file"),
        F.substring_index(rel, "/", 1).cast("bigint").alias("delivery_id"),
    )


def read_zone_text(spark: SparkSession, raw: str, paths: list[str] | None = None) -> DataFrame:
    """Like :func:`read_zone` but with ``Date`` left as delivered text, for enrichment."""
    reader = spark.read.options(**CSV_OPTIONS).schema(RAW_TEXT_SCHEMA)
    df = reader.csv(paths) if paths is not None else reader.option("recursiveFileLookup", "true").csv(raw)
    rel = relative_path(plain_path("_metadata.file_path"), raw)
    return df.select(
        *RAW_COLUMNS,
        F.regexp_extract(rel, r"^[^/]+/(.*)$", 1).alias("source_file"),
        F.substring_index(rel, "/", 1).cast("bigint").alias("delivery_id"),
    )


def read_enriched(spark: SparkSession, processed: str, fmt: str = "parquet") -> DataFrame:
    """Read the processed zone back with its declared 16-column schema plus ``source_file``.

    Every trip has a ``PeakHour``; a row without one only marks a file that has no lines any more.
    """
    reader = spark.read.schema(PROCESSED_SCHEMA).option("basePath", processed)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    df = reader.format(fmt).load(processed).where("PeakHour is not null")
    return df.select(*[f.name for f in PROCESSED_SCHEMA.fields])
