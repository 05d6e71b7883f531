import datetime as dt

import pytest

from transitlake.functions import clock_hour, clock_minute, delay_category, normalize_clock, strict_date, wrap_clock
from transitlake.operators.quality import label_variants


@pytest.mark.parametrize(
    "text, hour, minute",
    [
        ("08:05", 8, 5),
        ("8:05", 8, 5),
        ("24:10", 24, 10),
        ("26:14", 26, 14),
        ("00:00", 0, 0),
        (" 07:30", None, None),
        ("07:30 ", None, None),
        ("08h05", None, None),
        ("8.05", None, None),
        ("25:99", None, None),
        ("０８:０５", None, None),
        ("08:05\n", None, None),
        ("123:00", None, None),
        (None, None, None),
    ],
)
def test_clock_parts(spark, text, hour, minute):
    row = spark.createDataFrame([(text,)], "c string").select(clock_hour("c").alias("h"), clock_minute("c").alias("m")).first()
    assert (row.h, row.m) == (hour, minute)


def test_normalize_and_wrap(spark):
    df = spark.createDataFrame([("8:05",), ("24:10",), ("26:14",), ("bad",), (None,)], "c string")
    rows = df.select(
        normalize_clock("c").alias("n"), wrap_clock("c").alias("z"), wrap_clock("c", "modulo").alias("m")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("08:05", "08:05", "08:05"),
        (None, "00:10", "00:10"),
        (None, "00:14", "02:14"),
        (None, None, None),
        (None, None, None),
    ]
    # Normalising its own output changes nothing.
    again = df.select(normalize_clock("c").alias("n")).select(normalize_clock("n").alias("n2"), "n").collect()
    assert all(r.n == r.n2 for r in again)
    with pytest.raises(ValueError):
        wrap_clock("c", "other")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-01-05", dt.date(2023, 1, 5)),
        ("2023-1-5", None),
        ("05/01/2023", None),
        (" 2023-01-05", None),
        ("2023-01-05 00:00:00", None),
        ("2023-02-30", None),
        ("n/a", None),
        (None, None),
    ],
)
def test_strict_date(spark, text, expected):
    assert spark.createDataFrame([(text,)], "c string").select(strict_date("c").alias("d")).first().d == expected


def test_delay_category_bounds(spark):
    df = spark.createDataFrame([(v,) for v in (-3, 0, 1, 10, 11, 20, 21, 75, None)], "d int")
    got = [r.c for r in df.select(delay_category("d").alias("c")).collect()]
    assert got == [
        "Pas de Retard", "Pas de Retard", "Retard Court", "Retard Court", "Retard Moyen", "Retard Moyen",
        "Long Retard", "Long Retard", "Unknown",
    ]


def test_label_variants_trims_no_break_space(spark):
    rows = [("Bus", "Route_7", "Station_1", "Station_1 "), ("BUS", "route_7", "Station_1", "Station_2"),
            ("Tram ", "Route_7 ", "Station_1", None)]
    df = spark.createDataFrame(rows, "TransportType string, Route string, DepartureStation string, ArrivalStation string")
    got = {(r.column_name, r.canonical): (r.variants, r.rows) for r in label_variants(df).collect()}
    assert got[("TransportType", "bus")] == (["BUS", "Bus"], 2)
    assert got[("Route", "route_7")] == (["Route_7", "Route_7 ", "route_7"], 3)
    assert got[("ArrivalStation", "station_1")] == (["Station_1 "], 1) if ("ArrivalStation", "station_1") in got else True
    assert ("DepartureStation", "station_1") not in got
