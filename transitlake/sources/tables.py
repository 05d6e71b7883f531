"""The three input tables of the ingestion workload, stored as Parquet under one folder.

``trip_records`` holds the data lines of every delivered file, ``landed_files`` lists the
deliveries and ``ingest_log`` is the progress log of earlier ingestion runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from transitlake.schema import RAW_COLUMNS


@dataclass
class TripTables:
    """Trip lines, the delivery listing and the progress log, read lazily."""

    trips: DataFrame
    landed: DataFrame
    log: DataFrame | None = None
    _n_deliveries: int | None = field(default=None, repr=False)

    @property
    def n_deliveries(self) -> int:
        """Number of deliveries: the size bound of every per-delivery or per-file lookup table.

        The listing is one row per delivered file, so counting it is cheap next to the trips.
        """
        if self._n_deliveries is None:
            self._n_deliveries = self.landed.count()
        return self._n_deliveries


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def load_trip_tables(spark: SparkSession, base: str, with_log: bool = False) -> TripTables:
    """Open ``trip_records`` and ``landed_files`` (and ``ingest_log``) under ``base``."""
    trips = read_table(spark, base, "trip_records").select("delivery_id", *RAW_COLUMNS)
    landed = read_table(spark, base, "landed_files").select(
        "delivery_id", "file_name", "landed_at", "declared_rows"
    )
    log = read_table(spark, base, "ingest_log") if with_log else None
    return TripTables(trips, landed, log)
