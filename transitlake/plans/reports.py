"""Report jobs over the current rows: each file name's latest delivery, repeated lines kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import deliveries, enrich, quality, reports, stats, trends
from transitlake.operators.joins import lookup_join
from transitlake.plans.workspace import checkpoint_root
from transitlake.sources.tables import load_trip_tables
from transitlake.schema import PROCESSED_COLUMNS


def _current(spark: SparkSession, base: str):
    tables = load_trip_tables(spark, base)
    return tables, deliveries.current_rows(tables)


def enriched_current(spark: SparkSession, base: str) -> DataFrame:
    """The processed table: current rows enriched, PeakHour against each delivery's own mean."""
    tables, cur = _current(spark, base)
    return enrich.enrich(cur, n_groups=tables.n_deliveries)


def _enriched_with_own_means(tables, rows: DataFrame) -> DataFrame:
    """Enrich a few current rows, averaging the load of no other deliveries than theirs."""
    ids = rows.select("delivery_id").distinct()
    whole = lookup_join(tables.trips, ids, "delivery_id", "left_semi", small_rows=tables.n_deliveries)
    return enrich.enrich(rows, n_groups=tables.n_deliveries, means=enrich.passenger_means(whole, ["delivery_id"]))


def route_analysis(spark: SparkSession, base: str) -> DataFrame:
    return reports.route_analysis(_current(spark, base)[1])


def route_analysis_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.route_analysis_by_month(_current(spark, base)[1])


def delay_category_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.delay_counts(_current(spark, base)[1])


def avg_passengers_by_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.passengers_by_type(_current(spark, base)[1])


def trips_on_date(spark: SparkSession, base: str, day: str = "2023-01-01") -> DataFrame:
    """Enriched trips of one day.

    A date is read only if it is written as ``yyyy-MM-dd``, so the day is compared as text: the
    scan skips other days before anything is parsed. Mean loads are taken of the files found only.
    """
    tables, current = _current(spark, base)
    found = current.where(F.col("Date") == str(day))
    return _enriched_with_own_means(tables, found).select(*PROCESSED_COLUMNS)


def preview_limit(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Any ``n`` enriched trips: the rows are taken first, then the mean loads of their files."""
    tables, current = _current(spark, base)
    checkpoint_root(spark)
    taken = reports.preview(current, n).checkpoint()  # used twice, and a limit may choose other rows
    return _enriched_with_own_means(tables, taken).select(*PROCESSED_COLUMNS)


def sql_view(spark: SparkSession, base: str) -> DataFrame:
    return reports.register(enriched_current(spark, base).select(*PROCESSED_COLUMNS))


def delay_category_by_route(spark: SparkSession, base: str) -> DataFrame:
    return reports.delay_category_by_route(_current(spark, base)[1])


def weekday_delay_profile(spark: SparkSession, base: str) -> DataFrame:
    return reports.weekday_delay_profile(_current(spark, base)[1])


def daily_ridership_by_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_ridership_by_type(_current(spark, base)[1])


def origin_destination_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.origin_destination_counts(_current(spark, base)[1])


def route_monthly_delay_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.route_monthly_delay_trend(_current(spark, base)[1])


def top_routes_per_month(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return reports.top_routes_per_month(_current(spark, base)[1], k)


def top_routes_by_mean_delay(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_routes_by_mean_delay(_current(spark, base)[1], k)


def busiest_departure_stations(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return reports.busiest_departure_stations(_current(spark, base)[1], k)


def overnight_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return reports.overnight_arrivals(_current(spark, base)[1])


def night_bus_departures(spark: SparkSession, base: str) -> DataFrame:
    return reports.night_bus_departures(_current(spark, base)[1])


def short_turnarounds(spark: SparkSession, base: str, max_ride: int = 5) -> DataFrame:
    return reports.short_turnarounds(_current(spark, base)[1], max_ride)


def weather_disruption_days(spark: SparkSession, base: str, min_trips: int = 20, threshold: float = 20.0) -> DataFrame:
    return reports.weather_disruption_days(_current(spark, base)[1], min_trips, threshold)


def hourly_departure_profile(spark: SparkSession, base: str) -> DataFrame:
    tables, cur = _current(spark, base)
    flagged = enrich.with_peak_flag(cur, ["delivery_id"], tables.n_deliveries)
    return reports.hourly_departure_profile(flagged)


def late_rows_by_file(spark: SparkSession, base: str) -> DataFrame:
    return reports.late_rows_by_file(_current(spark, base)[1])


def feed_month_coverage(spark: SparkSession, base: str) -> DataFrame:
    tables, cur = _current(spark, base)
    return reports.feed_month_coverage(cur, deliveries.current_deliveries(tables.landed))


def route_delay_percentiles_exact(spark: SparkSession, base: str) -> DataFrame:
    return stats.route_delay_percentiles(_current(spark, base)[1])


def approx_delay_quantiles_by_route(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_route_delay_percentiles(_current(spark, base)[1])


def duration_stats_by_type(spark: SparkSession, base: str) -> DataFrame:
    return stats.duration_stats_by_type(_current(spark, base)[1])


def od_travel_time_profile(spark: SparkSession, base: str) -> DataFrame:
    return stats.od_travel_time_profile(_current(spark, base)[1])


def feed_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.feed_quality_report(_current(spark, base)[1])


# Jobs over every delivered line, superseded deliveries included.


def approx_distinct_stations_per_route(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_distinct_stations(_current(spark, base)[1])


def label_variants(spark: SparkSession, base: str) -> DataFrame:
    return quality.label_variants(load_trip_tables(spark, base).trips)


def dedupe_trip_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.dedupe_trip_lines(load_trip_tables(spark, base).trips)


def quarantine_bad_rows(spark: SparkSession, base: str) -> DataFrame:
    """Unreadable lines of every delivery, stored in a quarantine folder and read back."""
    from transitlake.plans.workspace import new_workspace
    from transitlake.sources.sinks import read_quarantine, write_quarantine

    tables = load_trip_tables(spark, base)
    path = f"{new_workspace(spark, 'quarantine')}/quarantine"
    write_quarantine(quality.quarantine_bad_rows(deliveries.tag_source_file(tables)), path)
    return read_quarantine(spark, path)


def peak_share_by_file(spark: SparkSession, base: str) -> DataFrame:
    tables = load_trip_tables(spark, base)
    return reports.peak_share_by_file(deliveries.tag_source_file(tables), tables.n_deliveries)


def mean_passengers(spark: SparkSession, base: str) -> DataFrame:
    return reports.mean_passengers(load_trip_tables(spark, base).trips)


def peak_flag(spark: SparkSession, base: str) -> DataFrame:
    trips = load_trip_tables(spark, base).trips
    return enrich.with_peak_flag(trips).select("delivery_id", "Passengers", "PeakHour")


def peak_flag_per_file(spark: SparkSession, base: str) -> DataFrame:
    tables = load_trip_tables(spark, base)
    tagged = deliveries.tag_source_file(tables)
    return enrich.with_peak_flag(tagged, ["delivery_id"], tables.n_deliveries).select(
        "delivery_id", "source_file", "Passengers", "PeakHour"
    )


def enrich_trips(spark: SparkSession, base: str) -> DataFrame:
    tables = load_trip_tables(spark, base)
    return enrich.enrich(deliveries.tag_source_file(tables), n_groups=tables.n_deliveries)


def clock_parts(spark: SparkSession, base: str) -> DataFrame:
    return quality.clock_parts(load_trip_tables(spark, base).trips)


def normalize_clock(spark: SparkSession, base: str) -> DataFrame:
    from transitlake.functions.clock import normalize_clock as norm

    trips = load_trip_tables(spark, base).trips
    return trips.select("delivery_id", "DepartureTime", norm("DepartureTime").alias("DepartureTime_clean"))


def trip_duration(spark: SparkSession, base: str) -> DataFrame:
    trips = load_trip_tables(spark, base).trips
    return enrich.with_duration(trips, "duration_min").select("delivery_id", "DepartureTime", "ArrivalTime", "duration_min")


def wrap_arrival(spark: SparkSession, base: str, mode: str = "zero") -> DataFrame:
    from transitlake.functions.clock import wrap_clock

    trips = load_trip_tables(spark, base).trips
    return trips.select("delivery_id", "ArrivalTime", wrap_clock("ArrivalTime", mode).alias("ArrivalTime_wrapped"))


def calendar_parts(spark: SparkSession, base: str) -> DataFrame:
    from transitlake.functions.calendar import calendar_parts as parts, strict_date

    trips = load_trip_tables(spark, base).trips.select("delivery_id", "Date")
    d = strict_date("Date")
    return trips.select("delivery_id", "Date", d.alias("Date_parsed")).withColumns(parts(F.col("Date_parsed")))


def delay_category(spark: SparkSession, base: str) -> DataFrame:
    from transitlake.functions.delay import delay_category as classify

    trips = load_trip_tables(spark, base).trips
    return trips.select("delivery_id", "Delay", classify("Delay").alias("DelayCategory"))


# Jobs over the delivery listing and the progress log.


def latest_delivery_per_file(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.latest_delivery_per_file(load_trip_tables(spark, base).landed)


def pending_deliveries(spark: SparkSession, base: str) -> DataFrame:
    tables = load_trip_tables(spark, base, with_log=True)
    return deliveries.pending_deliveries(tables.landed, tables.log)


def delivery_row_count_check(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.delivery_row_count_check(load_trip_tables(spark, base))


def delivery_lateness(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.delivery_lateness(load_trip_tables(spark, base).landed)


def run_history(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.run_history(load_trip_tables(spark, base, with_log=True).log)


def redelivery_changes(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.redelivery_changes(load_trip_tables(spark, base))


def correction_pairs(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.correction_pairs(load_trip_tables(spark, base))


def restated_month_figures(spark: SparkSession, base: str, days: int = 5) -> DataFrame:
    return trends.restated_month_figures(load_trip_tables(spark, base), days)


# Station network and learned models.


def station_network_components(spark: SparkSession, base: str) -> DataFrame:
    from transitlake.operators.graph import connected_components

    return connected_components(load_trip_tables(spark, base).trips)


def station_hops_from(spark: SparkSession, base: str, origin: str = "Station_1") -> DataFrame:
    from transitlake.operators.graph import hops_from

    return hops_from(load_trip_tables(spark, base).trips, origin)


def route_profile_clusters(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    from transitlake.operators.learn import route_clusters

    return route_clusters(_current(spark, base)[1], k)


def delay_class_classifier(spark: SparkSession, base: str) -> DataFrame:
    from transitlake.operators.learn import delay_class_predictions

    return delay_class_predictions(_current(spark, base)[1])


def daily_ridership_forecast(spark: SparkSession, base: str) -> DataFrame:
    from transitlake.operators.learn import ridership_forecast

    return ridership_forecast(_current(spark, base)[1])


def feed_day_completeness(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    tables, current = _current(spark, base)
    return reports.feed_day_completeness(current, deliveries.current_deliveries(tables.landed), threshold)
