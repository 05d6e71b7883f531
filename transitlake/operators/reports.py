"""Route, delay and ridership reports over trip lines.

Every report is a grouped aggregate: Spark runs it as a partial aggregate before the shuffle,
so a hot route or station only sends one partial row per task across the network.
Inputs are raw trip lines (clocks and dates as delivered) unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.calendar import strict_date
from transitlake.functions.clock import clock_hour, clock_minutes, format_clock, clock_minute
from transitlake.functions.delay import DELAY_LABELS, delay_category
from transitlake.operators.joins import lookup_join

VIEW_NAME = "TransportPublic"


def _trunc_int(c: Column) -> Column:
    """Narrow a mean toward zero, as a cast to int does (13.67 gives 13, -0.5 gives 0)."""
    return c.cast("int")


def route_analysis(df: DataFrame, by=("Route",)) -> DataFrame:
    """Per route: truncated mean delay, truncated mean passengers, number of trips."""
    return df.groupBy(*by).agg(
        _trunc_int(F.avg("Delay")).alias("MeanDelay"),
        _trunc_int(F.avg("Passengers")).alias("MeanPassengers"),
        F.count(F.lit(1)).cast("int").alias("TotalTrips"),
    )


def route_analysis_by_month(df: DataFrame) -> DataFrame:
    """Route analysis per service year and month; undated rows left out."""
    d = strict_date("Date")
    dated = df.where(d.isNotNull()).withColumns({"Year": F.year(d), "Month": F.month(d)})
    return route_analysis(dated, by=("Route", "Year", "Month")).select(
        "Route", "Year", "Month", "MeanDelay", "MeanPassengers", "TotalTrips"
    )


def mean_passengers(df: DataFrame) -> DataFrame:
    """One row: mean of non-null Passengers, outliers included."""
    return df.agg(F.avg("Passengers").alias("mean_passengers"))


def delay_counts(df: DataFrame, bounds=(0, 10, 20)) -> DataFrame:
    """Trips per delay class; empty classes do not appear."""
    return df.groupBy(delay_category("Delay", bounds).alias("DelayCategory")).agg(
        F.count(F.lit(1)).alias("Count")
    )


def passengers_by_type(df: DataFrame) -> DataFrame:
    """Mean passengers per transport type, rounded half away from zero, kept as a double."""
    return df.groupBy("TransportType").agg(F.round(F.avg("Passengers")).alias("AvgPassengers"))


def trips_on(enriched: DataFrame, day: str = "2023-01-01") -> DataFrame:
    """All enriched trips of one service day; the literal is folded to a date and pushed down."""
    return enriched.where(F.col("Date") == F.lit(day).cast("date"))


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """Any ``n`` rows (a limit, pushed into the scan), or the first ``n`` in ``order_by`` order
    (planned as a top-k, each task keeping only its own first ``n``)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def register(df: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Expose ``df`` to Spark SQL as a session view and return ``SELECT *`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(f"SELECT * FROM {name}")


def _share(n: Column, window_keys) -> Column:
    return n / F.sum(n).over(Window.partitionBy(*window_keys))


def delay_category_by_route(df: DataFrame, bounds=(0, 10, 20)) -> DataFrame:
    """Share of each delay class on each route. The window runs over the aggregated
    (route, class) rows, at most five per route, never over trips."""
    counts = df.groupBy("Route", delay_category("Delay", bounds).alias("DelayCategory")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    return counts.withColumn("share", _share(F.col("n_trips"), ["Route"]))


def weekday_delay_profile(df: DataFrame, bounds=(0, 10, 20)) -> DataFrame:
    """Delay classes per day of week (1 Sunday to 7 Saturday); undated rows left out."""
    d = strict_date("Date")
    counts = (
        df.where(d.isNotNull())
        .groupBy(F.dayofweek(d).alias("DayOfWeek"), delay_category("Delay", bounds).alias("DelayCategory"))
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    return counts.withColumn("share", _share(F.col("n_trips"), ["DayOfWeek"]))


def daily_ridership_by_type(df: DataFrame) -> DataFrame:
    """Passengers carried and trips run per service day and transport type."""
    d = strict_date("Date")
    return (
        df.where(d.isNotNull())
        .groupBy(d.alias("Date"), "TransportType")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("Passengers").cast("bigint").alias("passengers"))
        .select("Date", "TransportType", F.dayofweek("Date").alias("day_of_week"), "trips", "passengers")
    )


def origin_destination_counts(df: DataFrame) -> DataFrame:
    """Trips, passengers and mean delay per (departure, arrival) station pair."""
    return df.groupBy("DepartureStation", "ArrivalStation").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("Passengers").cast("bigint").alias("passengers"),
        F.avg("Delay").alias("mean_delay"),
    )


def peak_share_by_file(df: DataFrame, n_deliveries: int | None = None) -> DataFrame:
    """Per delivery: mean load, rows, rows marked Peak against that mean, NULL loads.

    Mean and counts come from one aggregate per delivery plus a second pass that counts rows
    above the mean; the per-delivery means are joined back as a small lookup.
    """
    means = df.groupBy("delivery_id", "source_file").agg(
        F.avg("Passengers").alias("mean_passengers"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Passengers").isNull()).alias("n_null"),
    )
    above = (
        lookup_join(
            df.select("delivery_id", "Passengers"),
            means.select("delivery_id", "mean_passengers"),
            "delivery_id",
            small_rows=n_deliveries,
        )
        .groupBy("delivery_id")
        .agg(F.count_if(F.col("Passengers") > F.col("mean_passengers")).alias("n_peak"))
    )
    return means.join(above, "delivery_id").select(
        "delivery_id", "source_file", "mean_passengers", "n_rows", "n_peak", "n_null"
    )


def route_monthly_delay_trend(df: DataFrame) -> DataFrame:
    """Mean delay per route and month with the change against the previous calendar month.

    The previous month is found by joining the monthly table to itself shifted by one month,
    so a gap month gives NULL instead of comparing with an older month.
    """
    d = strict_date("Date")
    monthly = (
        df.where(d.isNotNull())
        .groupBy("Route", F.year(d).alias("Year"), F.month(d).alias("Month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("Delay").alias("mean_delay"))
    )
    month_index = F.col("Year") * 12 + F.col("Month") - 1
    cur = monthly.withColumn("_m", month_index)
    prev = monthly.select(
        F.col("Route").alias("_r"), (month_index + 1).alias("_pm"), F.col("mean_delay").alias("prev_mean_delay")
    )
    joined = cur.join(prev, cur["Route"].eqNullSafe(prev["_r"]) & (cur["_m"] == prev["_pm"]), "left")
    return joined.select(
        "Route", "Year", "Month", "trips", "mean_delay", "prev_mean_delay",
        (F.col("mean_delay") - F.col("prev_mean_delay")).alias("change"),
    )


def top_routes_per_month(df: DataFrame, k: int = 3) -> DataFrame:
    """The k routes with the most passengers in each service month, ties at the boundary kept.

    Ranking runs over the (month, route) aggregate, one row per route and month.
    """
    d = strict_date("Date")
    monthly = (
        df.where(d.isNotNull() & F.col("Route").isNotNull())
        .groupBy(F.year(d).alias("Year"), F.month(d).alias("Month"), "Route")
        .agg(F.sum("Passengers").cast("bigint").alias("passengers"), F.count(F.lit(1)).alias("trips"))
        .where(F.col("passengers").isNotNull())
    )
    w = Window.partitionBy("Year", "Month").orderBy(F.col("passengers").desc())
    return (
        monthly.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("Year", "Month", "rank", "Route", "passengers", "trips")
    )


def top_routes_by_mean_delay(df: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the highest mean delay; ties by route text ascending."""
    per_route = (
        df.where(F.col("Route").isNotNull())
        .groupBy("Route")
        .agg(F.avg("Delay").alias("mean_delay"), F.count(F.lit(1)).alias("trips"))
        .where(F.col("mean_delay").isNotNull())
    )
    order = [F.col("mean_delay").desc(), F.col("Route").asc()]
    # Ordering then limiting is planned as a top-k: each task keeps its own k best routes. The
    # rank is then numbered over those k rows only.
    top = per_route.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "Route", "mean_delay", "trips")


def busiest_departure_stations(df: DataFrame, k: int = 20) -> DataFrame:
    """The k stations where most passengers board; loads outside 1-100 are sensor faults."""
    valid = F.when(F.col("Passengers").between(1, 100), F.col("Passengers"))
    per_station = (
        df.where(F.col("DepartureStation").isNotNull())
        .groupBy("DepartureStation")
        .agg(F.coalesce(F.sum(valid), F.lit(0)).cast("bigint").alias("passengers"), F.count(F.lit(1)).alias("trips"))
    )
    order = [F.col("passengers").desc(), F.col("DepartureStation").asc()]
    # A top-k, then ranks numbered over its k rows only.
    top = per_station.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "DepartureStation", "passengers", "trips")


def overnight_arrivals(df: DataFrame) -> DataFrame:
    """Trips arriving at hour 24 or later, with the zero-hour and the true arrival clocks."""
    h = clock_hour("ArrivalTime")
    m = clock_minute("ArrivalTime")
    return df.where(h >= 24).select(
        "source_file",
        "Route",
        "DepartureTime",
        "ArrivalTime",
        format_clock(F.lit(0), m).alias("arrival_zero"),
        format_clock(F.pmod(h, F.lit(24)), m).alias("arrival_modulo"),
        (clock_minutes("ArrivalTime") - clock_minutes("DepartureTime")).alias("duration_min"),
    )


def night_bus_departures(df: DataFrame, first_hour: int = 0, last_hour: int = 4) -> DataFrame:
    """Departures in hours 0-4 per route and mode, against all valid departures of the pair."""
    h = clock_hour("DepartureTime")
    per_pair = (
        df.where(h.isNotNull())
        .groupBy("Route", "TransportType")
        .agg(F.count_if(h.between(first_hour, last_hour)).alias("night_trips"), F.count(F.lit(1)).alias("all_trips"))
        .where(F.col("night_trips") > 0)
    )
    return per_pair.withColumn("share", F.col("night_trips") / F.col("all_trips"))


def short_turnarounds(df: DataFrame, max_ride: int = 5) -> DataFrame:
    """Trips whose ride time without delay is at most ``max_ride`` minutes (negatives included)."""
    duration = clock_minutes("ArrivalTime") - clock_minutes("DepartureTime")
    out = df.select(
        "source_file", "Route", "TransportType", "DepartureTime", "ArrivalTime", "Delay",
        duration.alias("duration_min"),
    ).withColumn("ride_min", F.col("duration_min") - F.col("Delay"))
    return out.where(F.col("ride_min") <= max_ride)


def weather_disruption_days(df: DataFrame, min_trips: int = 20, threshold: float = 20.0) -> DataFrame:
    """Feed days with at least ``min_trips`` delayed-known trips and a mean delay of at least
    ``threshold`` minutes."""
    from transitlake.functions.names import feed_of

    d = strict_date("Date")
    per_day = (
        df.where(d.isNotNull() & F.col("Delay").isNotNull())
        .groupBy(feed_of("source_file").alias("feed"), d.alias("Date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("Delay").alias("mean_delay"))
    )
    return per_day.where((F.col("trips") >= min_trips) & (F.col("mean_delay") >= threshold))


def hourly_departure_profile(enriched_raw: DataFrame) -> DataFrame:
    """Trips, mean load, mean delay and Peak trips by departure hour (0-23) and mode.

    Takes raw lines that already carry ``PeakHour`` from the per-file peak flag.
    """
    h = clock_hour("DepartureTime")
    return (
        enriched_raw.where(h.between(0, 23))
        .groupBy(h.alias("hour"), "TransportType")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("Passengers").alias("mean_passengers"),
            F.avg("Delay").alias("mean_delay"),
            F.count_if(F.col("PeakHour") == "Peak").alias("peak_trips"),
        )
    )


def late_rows_by_file(df: DataFrame) -> DataFrame:
    """Per source file, rows dated before, after or outside the month its name covers.

    A name without a real month covers none, so none of its rows count as before or after.
    """
    from transitlake.functions.names import covered_month, covered_year

    d = strict_date("Date")
    start = F.make_date(covered_year("source_file"), covered_month("source_file", valid_only=True), F.lit(1))
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(d < start).alias("n_before"),
        F.count_if(d >= F.add_months(start, 1)).alias("n_after"),
        F.count_if(d.isNull()).alias("n_unparsed"),
        F.min(d).alias("earliest_date"),
    )


def feed_month_coverage(df: DataFrame, latest_files: DataFrame) -> DataFrame:
    """Per monthly file: service days of its month that have trips, and the first that has none.

    ``latest_files`` lists every current file (header-only ones too). Present days are reduced
    to distinct (file, day) pairs; the first missing day is found among the month's days
    generated per file, so nothing larger than a month of days is expanded per file.
    """
    from transitlake.functions.names import MONTHLY_NAME, covered_month, covered_year, feed_of

    files = latest_files.where(
        F.col("source_file").rlike(MONTHLY_NAME) & covered_month("source_file", valid_only=True).isNotNull()
    ).select(
        "source_file",
        F.make_date(covered_year("source_file"), covered_month("source_file"), F.lit(1)).alias("month_start"),
    )
    d = strict_date("Date")
    present = df.select("source_file", d.alias("day")).where(F.col("day").isNotNull()).distinct()
    days = files.select(
        "source_file",
        "month_start",
        F.explode(F.sequence("month_start", F.last_day("month_start"))).alias("day"),
    )
    flagged = days.join(present.withColumn("_p", F.lit(True)), ["source_file", "day"], "left")
    summary = flagged.groupBy("source_file", "month_start").agg(
        F.count(F.lit(1)).cast("int").alias("days_in_month"),
        F.count_if(F.col("_p")).cast("int").alias("days_present"),
        F.min(F.when(F.col("_p").isNull(), F.col("day"))).alias("first_missing"),
    )
    return summary.select(
        F.col("source_file").alias("file_name"),
        feed_of("source_file").alias("feed"),
        "month_start",
        "days_in_month",
        "days_present",
        (F.col("days_in_month") - F.col("days_present")).alias("days_missing"),
        "first_missing",
    )



def feed_day_completeness(df: DataFrame, latest_files: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per feed and service day of the months it delivered: trips against its usual weekday count.

    Days without a single trip are there with 0, while late rows of months that the feed sent no
    file for are not judged. The usual count is the median over the feed's same weekdays (lower
    middle value). A day below ``threshold`` times that is flagged as a likely partial drop.
    """
    from transitlake.functions.names import covered_month, covered_year, feed_of
    from transitlake.operators.stats import nearest_rank_quantiles

    start = F.make_date(covered_year("source_file"), covered_month("source_file", valid_only=True), F.lit(1))
    delivered = (
        latest_files.select(feed_of("source_file").alias("feed"), start.alias("start"))
        .where(F.col("start").isNotNull())
        .distinct()
        .select("feed", F.explode(F.sequence("start", F.last_day("start"))).alias("Date"))
    )
    counted = df.groupBy(feed_of("source_file").alias("feed"), strict_date("Date").alias("Date")).agg(F.count(F.lit(1)).alias("_n"))
    daily = delivered.join(counted, ["feed", "Date"], "left").select(
        "feed", "Date", F.dayofweek("Date").alias("day_of_week"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("trips")
    )
    usual = nearest_rank_quantiles(daily, ["feed", "day_of_week"], "trips", {"usual_trips": 50}).select(
        "feed", "day_of_week", "usual_trips"
    )
    return daily.join(usual, ["feed", "day_of_week"]).select(
        "feed", "Date", "day_of_week", "trips", "usual_trips",
        F.try_divide("trips", "usual_trips").alias("ratio"),
        (F.col("trips") < F.lit(threshold) * F.col("usual_trips")).alias("partial"),
    )


def processed_by_type(processed: DataFrame) -> DataFrame:
    """Load, delay classes and durations per transport type and month, from enriched trips.

    Durations are the stored ones: arrivals in the processed zone are wrapped at midnight already.
    """
    classes = zip(("on_time", "short_delay", "medium_delay", "long_delay", "unknown_delay"), DELAY_LABELS, strict=True)
    return processed.groupBy("TransportType", "Year", "Month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.round(F.avg("Passengers")).alias("AvgPassengers"),
        *(F.count_if(F.col("DelayCategory") == label).alias(name) for name, label in classes),
        F.count_if(F.col("PeakHour") == "Peak").alias("peak_trips"),
        F.avg("Duration_min").alias("mean_duration"),
    )
