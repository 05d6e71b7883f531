"""Joins against small lookup tables with a checked size, and even tasks for grouping whole lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task. A per-delivery or per-file
# lookup holds a key and a few numbers per row, so this stays well under the broadcast limit.
BROADCAST_MAX_ROWS = 2_000_000
# Free text in a lookup table can be long, so its bytes are bounded too.
BROADCAST_MAX_BYTES = 64 << 20
# Rows whose whole lines one task compares: grouping by many text columns needs about 1 KB a row.
GROUPED_ROWS = 500_000


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "inner", small_rows: int | None = None):
    """Join ``big`` with a lookup table whose row count is bounded by ``small_rows``.

    Within the bound the lookup is broadcast, so the big side is never shuffled (and a hot key
    cannot pile up in one task). Beyond it, or when no bound is known, Spark chooses the join and
    adaptive execution may still turn it into a broadcast at run time.
    """
    if small_rows is not None and small_rows <= BROADCAST_MAX_ROWS:
        small = F.broadcast(small)
    return big.join(small, on, how)


def rows_if_small(lookup: DataFrame, *texts: str) -> int | None:
    """The number of rows of a lookup table, or None if its text columns are too long to broadcast it."""
    size = F.sum(sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(0)).cast("bigint"))
    found = lookup.agg(F.count(F.lit(1)).alias("rows"), size.alias("bytes")).first()
    return found["rows"] if (found["bytes"] or 0) <= BROADCAST_MAX_BYTES else None


def spread(rows: DataFrame, columns: list[str], counted: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt out by ``columns`` into as many tasks as their number needs.

    Where nearly all rows differ, grouping them before the shuffle only fills memory. After this,
    grouping by ``columns`` needs no other shuffle, and a task's memory doesn't grow with the table.
    ``counted`` may name a table with as many rows that is cheaper to count.
    """
    tasks = max((rows if counted is None else counted).count() // GROUPED_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *columns)
