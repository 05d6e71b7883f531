"""The enrichment and the reports on hand-worked lines."""

import golden

from transitlake.operators import reports
from transitlake.operators.enrich import enrich, with_peak_flag
from transitlake.sources.files import read_zone_text


def _lines(spark, scratch):
    raw = f"{scratch}/raw"
    golden.write_delivery(raw, 1, "feed_a/rawTransportDataOf_01_2023.csv", golden.JAN)
    golden.write_delivery(raw, 2, "feed_a/rawTransportDataOf_02_2023.csv", golden.FEB)
    return read_zone_text(spark, raw)


def test_enrichment_matches_hand_worked_rows(spark, scratch):
    rows = _lines(spark, scratch)
    out = {r.DepartureStation: r for r in enrich(rows).collect()}
    modulo = {r.DepartureStation: r.ArrivalTime for r in enrich(rows, wrap_mode="modulo").collect()}
    both = {r.DepartureStation: r.PeakHour for r in with_peak_flag(rows).collect()}
    assert set(out) == set(golden.EXPECTED)
    for station, (dur, arr, arr_mod, dow, cat, peak_file, peak_all) in golden.EXPECTED.items():
        r = out[station]
        assert (r.Duration_min, r.ArrivalTime, r.DayOfWeek, r.DelayCategory, r.PeakHour) == (dur, arr, dow, cat, peak_file), station
        assert modulo[station] == arr_mod
        assert both[station] == peak_all
    assert list(enrich(rows).columns)[:16] == [
        "Date", "TransportType", "Route", "DepartureTime", "ArrivalTime", "Passengers", "DepartureStation",
        "ArrivalStation", "Delay", "Duration_min", "Year", "Month", "DayOfMonth", "DayOfWeek", "DelayCategory", "PeakHour",
    ]


def test_reports_on_hand_worked_rows(spark, scratch):
    rows = _lines(spark, scratch)
    assert {tuple(r) for r in reports.route_analysis(rows).collect()} == golden.ROUTE_REPORT
    assert {tuple(r) for r in reports.delay_counts(rows).collect()} == golden.DELAY_COUNTS
    assert {tuple(r) for r in reports.passengers_by_type(rows).collect()} == golden.TYPE_REPORT
    day = reports.trips_on(enrich(rows), "2023-01-01").collect()
    assert sorted(r.DepartureStation for r in day) == ["Station_1", "Station_2"]
    assert reports.preview(enrich(rows), 4).count() == 4
    assert reports.mean_passengers(rows).first()[0] == 40.625


def test_sql_view_resolves_names_without_case(spark, scratch):
    rows = enrich(_lines(spark, scratch))
    reports.register(rows)
    got = spark.sql("SELECT round(avg(passengers)) AS a, TransportType FROM TransportPublic GROUP BY TransportType")
    assert {(r.TransportType, r.a) for r in got.collect()} == golden.TYPE_REPORT


def test_wrap_arrival_and_ordered_preview(spark, scratch):
    from transitlake.operators.enrich import wrap_arrival

    rows = _lines(spark, scratch)
    got = {r.DepartureStation: r.ArrivalTime for r in wrap_arrival(rows, "modulo").collect()}
    assert got["Station_3"] == "02:14" and got["Station_9"] is None
    first = reports.preview(rows, 2, order_by=["Passengers"]).collect()
    assert [r.Passengers for r in first] == [None, 5]


def test_day_completeness_judges_delivered_months_only(spark):
    from transitlake.operators.reports import feed_day_completeness

    name = "a/rawTransportDataOf_02_2023.csv"
    days = [f"2023-02-{d:02d}" for d in range(1, 29) for _ in range(4)]
    days = [d for k, d in enumerate(days) if d != "2023-02-14" and (d != "2023-02-08" or k % 4 == 0)]
    rows = [(d, name) for d in [*days, "2023-01-31", "n/a"]]  # one stray late row, one unreadable date
    files = spark.createDataFrame([(name,), ("a/rawTransportDataOf_13_2023.csv",), ("a/other.csv",)], "source_file string")
    got = feed_day_completeness(spark.createDataFrame(rows, "Date string, source_file string"), files).collect()
    assert len(got) == 28
    assert {(str(r.Date), r.trips, r.usual_trips) for r in got if r.partial} == {("2023-02-08", 1, 4), ("2023-02-14", 0, 4)}


def test_month_13_in_a_file_name_stops_nothing(spark):
    import datetime as dt

    from transitlake.operators.deliveries import delivery_lateness
    from transitlake.operators.reports import late_rows_by_file
    from transitlake.plans.generate import default_range

    names = ["a/rawTransportDataOf_13_2023.csv", "a/rawTransportDataOf_02_2023.csv"]
    trips = spark.createDataFrame([("2023-01-31", n) for n in names], "Date string, source_file string")
    assert {r.source_file[-11:-9]: r.n_before for r in late_rows_by_file(trips).collect()} == {"13": 0, "02": 1}
    landed = spark.createDataFrame([(k, n, dt.datetime(2023, 3, 2)) for k, n in enumerate(names)], "delivery_id long, file_name string, landed_at timestamp_ntz")
    assert {r.delivery_id: r.hours_late for r in delivery_lateness(landed).collect()} == {0: None, 1: 24.0}
    assert default_range(landed) == (dt.date(2023, 2, 1), dt.date(2023, 2, 28))
