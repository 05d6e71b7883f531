"""The trip enrichment: raw lines in, the 16-column processed table out.

Order matters: the duration is taken on the unwrapped arrival before the arrival is wrapped,
so 22:50 to 24:10 lasts 80 minutes. Enriched data must never be enriched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from transitlake.functions.calendar import calendar_parts, strict_date
from transitlake.functions.clock import clock_minutes, format_clock
from transitlake.functions.delay import delay_category
from transitlake.operators.joins import lookup_join
from transitlake.schema import ENRICHED_COLUMNS

PEAK = "Peak"
OFF_PEAK = "Off-Peak"


def with_duration(df: DataFrame, name: str = "Duration_min") -> DataFrame:
    """Arrival minus departure in minutes on the unwrapped arrival; NULL if a clock is invalid."""
    return df.withColumn(name, clock_minutes("ArrivalTime") - clock_minutes("DepartureTime"))


def wrap_arrival(df: DataFrame, mode: str = "zero") -> DataFrame:
    """Replace ``ArrivalTime`` with its clock brought back into the day (see ``wrap_clock``)."""
    from transitlake.functions.clock import wrap_clock

    return df.withColumn("ArrivalTime", wrap_clock("ArrivalTime", mode))


def with_calendar(df: DataFrame, date: str = "Date") -> DataFrame:
    """Parse ``Date`` strictly (text input) and add Year, Month, DayOfMonth and DayOfWeek."""
    if isinstance(df.schema[date].dataType, StringType):
        df = df.withColumn(date, strict_date(date))
    return df.withColumns(calendar_parts(F.col(date)))


def with_delay_category(df: DataFrame, bounds=(0, 10, 20)) -> DataFrame:
    return df.withColumn("DelayCategory", delay_category("Delay", bounds))


def passenger_means(df: DataFrame, by) -> DataFrame:
    """Unrounded mean of non-null Passengers per group: partial sums only cross the shuffle."""
    return df.groupBy(*by).agg(F.avg("Passengers").alias("_mean_passengers"))


def with_peak_flag(df: DataFrame, by=None, n_groups: int | None = None, means: DataFrame | None = None) -> DataFrame:
    """``Peak`` when Passengers is strictly above the mean load, else ``Off-Peak``.

    With ``by=None`` the mean is over the whole table (a scalar subquery). With ``by``
    (the batch job uses ``['delivery_id']``) each group has its own mean, so files read
    together never share one; ``n_groups`` bounds the number of groups for the broadcast.
    Equal or NULL passengers are Off-Peak; the hour of day plays no part. ``means`` may carry
    the per-group means (column ``_mean_passengers``) when they were computed already.
    """
    if means is not None:
        joined = lookup_join(df, means.select(*by, "_mean_passengers"), list(by), small_rows=n_groups)
    elif by is None:
        # A scalar subquery: the mean is computed once and read as a constant by every task.
        mean = df.agg(F.avg("Passengers")).scalar()
        joined = df.withColumn("_mean_passengers", mean)
    else:
        joined = lookup_join(df, passenger_means(df, by), list(by), small_rows=n_groups)
    flag = F.when(F.col("Passengers") > F.col("_mean_passengers"), F.lit(PEAK)).otherwise(F.lit(OFF_PEAK))
    return joined.withColumn("PeakHour", flag).drop("_mean_passengers")


def enrich(
    df: DataFrame,
    by=("delivery_id",),
    n_groups: int | None = None,
    wrap_mode: str = "zero",
    bounds=(0, 10, 20),
    keep=("source_file", "delivery_id"),
    means: DataFrame | None = None,
) -> DataFrame:
    """The whole 9 to 16 column enrichment; never adds or drops a row.

    Clocks are validated and rendered as zero-padded text, the date is parsed strictly, and
    the peak flag compares each trip with the mean load of its own group (one delivered file
    by default). Columns listed in ``keep`` that exist are carried after the sixteen.
    """
    # Each clock is parsed once, into minutes; every derived column is reckoned from those.
    keep_cols = [c for c in df.columns if c not in ("DepartureTime", "ArrivalTime", "Date")]
    date = strict_date("Date") if isinstance(df.schema["Date"].dataType, StringType) else F.col("Date")
    parts = df.select(
        *keep_cols,
        clock_minutes("DepartureTime").alias("_departure"),
        clock_minutes("ArrivalTime").alias("_arrival"),
        date.alias("Date"),
    )
    departure, arrival = F.col("_departure"), F.col("_arrival")
    dh, dm, ah, am = (part for m in (departure, arrival) for part in (((m - m % 60) / 60).cast("int"), m % 60))
    wrapped = F.when(ah > 23, F.lit(0)).otherwise(ah) if wrap_mode == "zero" else F.pmod(ah, F.lit(24))
    if wrap_mode not in ("zero", "modulo"):
        raise ValueError(f"unknown wrap mode {wrap_mode!r}; use 'zero' or 'modulo'")
    base = parts.select(
        *keep_cols,
        (arrival - departure).alias("Duration_min"),
        F.when(dh < 24, format_clock(dh, dm)).alias("DepartureTime"),
        format_clock(wrapped, am).alias("ArrivalTime"),
        "Date",
    )
    base = base.withColumns(calendar_parts(F.col("Date"))).withColumn(
        "DelayCategory", delay_category("Delay", bounds)
    )
    flagged = with_peak_flag(base, list(by) if by else None, n_groups, means)
    extra = [c for c in keep if c in df.columns]
    return flagged.select(*ENRICHED_COLUMNS, *extra)
