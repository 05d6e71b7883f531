"""Row numbering, round trips through the sinks, and the merged route report."""

import datetime as dt

from pyspark.sql import functions as F

from transitlake.operators.reports import route_analysis
from transitlake.plans import outputs
from transitlake.plans.incremental import merge_deliveries, report_from_steps
from transitlake.schema import RAW_COLUMNS
from transitlake.sources.files import read_enriched, read_trips
from transitlake.sources.sinks import index_within, read_monthly, write_enriched, write_monthly
from transitlake.sources.tables import TripTables

import golden


def test_index_within_splits_a_hot_group(spark):
    rows = [("hot", i % 97, i) for i in range(20_000)] + [("cold", i, i) for i in range(5)] + [("cold", None, 99)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(8)
    got = index_within(df, "g", ["k", "v"]).collect()
    for group in ("hot", "cold"):
        mine = sorted((r.row_index, r.k if r.k is not None else -1, r.v) for r in got if r.g == group)
        assert [r[0] for r in mine] == list(range(len(mine)))
        assert [(k, v) for _, k, v in mine] == sorted((k, v) for _, k, v in mine)


def test_monthly_round_trip_keeps_text_and_unparsed_dates(spark, scratch):
    rows = [
        ("2023-01-31", "Bus", "Route_7 ", "8:05", "24:10", 3, "Station_1", "Station_1 ", -2),
        ("2022-12-30", "BUS", "route_7", "08:05", "08:09", None, None, "Station_2", None),
        ("n/a", "Tram", None, None, "", 9999, "Station_3", "Station_3", 75),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c in ('Passengers', 'Delay') else 'string'}" for c in RAW_COLUMNS))
    write_monthly(df, f"{scratch}/m")
    back = {r.TransportType: r for r in read_monthly(spark, f"{scratch}/m").collect()}
    assert back["Bus"].period == "01_2023" and back["Bus"].Route == "Route_7 " and back["Bus"].ArrivalTime == "24:10"
    assert back["Bus"].ArrivalStation == "Station_1 " and back["Bus"].DepartureTime == "8:05"
    assert back["BUS"].period == "12_2022" and back["BUS"].Passengers is None
    # In delivered CSV an empty field is NULL, so empty text comes back as NULL.
    assert back["Tram"].period is None and back["Tram"].Date is None and back["Tram"].ArrivalTime is None


def test_declared_schema_keeps_clocks_as_text(spark, scratch):
    path = golden.write_delivery(f"{scratch}/raw", 2, "f/feb.csv", golden.FEB)
    declared = read_trips(spark, path)
    assert dict(declared.dtypes)["DepartureTime"] == "string" and dict(declared.dtypes)["Date"] == "date"
    assert sorted(r.ArrivalTime or "" for r in declared.collect()) == ["", "00:20", "12:40"]
    inferred = read_trips(spark, path, infer=True)
    assert inferred.count() == 3


def _tables(spark, deliveries):
    lines, landed = [], []
    for did, name, day, rows in deliveries:
        landed.append((did, name, dt.datetime(2023, 3, day), None))
        for text in rows:
            f = text.split(",")
            lines.append((did, *[None if v == "" else v for v in f[:5]], int(f[5]) if f[5] else None, f[6] or None, f[7] or None, int(f[8]) if f[8] else None))
    trips = spark.createDataFrame(lines, "delivery_id bigint, " + ", ".join(f"{c} {'int' if c in ('Passengers', 'Delay') else 'string'}" for c in RAW_COLUMNS))
    landed_df = spark.createDataFrame(landed, "delivery_id bigint, file_name string, landed_at timestamp_ntz, declared_rows bigint")
    return TripTables(trips, landed_df)


def test_report_is_right_after_every_merged_delivery(spark, scratch):
    landed = [
        (1, "a/jan.csv", 1, golden.JAN), (2, "a/feb.csv", 2, golden.FEB), (3, "a/jan.csv", 3, golden.JAN[:1]),
        (5, "b/mar.csv", 4, []), (4, "a/feb.csv", 4, []), (6, "a/feb.csv", 5, golden.FEB[:2]), (7, "a/jan.csv", 6, golden.JAN),
    ]
    landed.sort(key=lambda d: (d[2], d[0]))
    for run, known in enumerate((2, 5, 7, 7)):
        steps = merge_deliveries(spark, _tables(spark, landed[:known]), f"{scratch}/state")
        assert steps.select("delivery_id").distinct().count() == known, run
    for k in range(1, len(landed) + 1):
        current = {name: delivery for delivery, name, _, _ in landed[:k]}
        trips = _tables(spark, landed).trips.where(F.col("delivery_id").isin(list(current.values())))
        until = F.col("delivery_id").isin([d[0] for d in landed[:k]])
        got = sorted(map(str, report_from_steps(steps, until).collect()))
        assert got == sorted(map(str, route_analysis(trips).collect())), k
    assert {tuple(r) for r in report_from_steps(steps, F.col("delivery_id") <= 2).collect()} == golden.ROUTE_REPORT


def test_each_run_replaces_the_files_that_changed(spark, scratch, monkeypatch):
    landed = [(1, "a/jan.csv", 1, golden.JAN), (2, "a/feb.csv", 2, golden.FEB), (3, "b/mar.csv", 3, golden.JAN[:2])]
    zone, writes = f"{scratch}/processed", []
    monkeypatch.setattr(outputs, "write_enriched", lambda *args, **named: writes.append(1) or write_enriched(*args, **named))
    for more in ([], [(4, "a/jan.csv", 4, golden.JAN[:1]), (5, "a/feb.csv", 5, golden.FEB), (6, "a/feb.csv", 6, []), (7, "c/new.csv", 7, [])]):
        landed += more
        rows = outputs.upsert_by_file(spark, _tables(spark, landed), zone)
        current = {name: (delivery, len(lines)) for delivery, name, _, lines in landed}
        got = rows.groupBy("source_file", "delivery_id").count().collect()
        assert {(r.source_file, r.delivery_id, r["count"]) for r in got} == {(name, *of) for name, of in current.items() if of[1]}
        assert read_enriched(spark, zone).count() == rows.count()
    assert len(writes) == 2


def test_a_broken_redelivery_leaves_the_good_one_published(spark, scratch):
    bad = [line.replace("2023-", "23/") for line in golden.JAN]
    landed = [(1, "a/jan.csv", 1, golden.JAN), (2, "a/feb.csv", 2, golden.FEB), (3, "a/jan.csv", 3, bad), (4, "a/mar.csv", 3, bad), (5, "a/feb.csv", 4, [])]
    zone = f"{scratch}/published"
    got = outputs.publish_checked(spark, _tables(spark, landed), zone, max_bad_percent=40).collect()
    assert {r.delivery_id: (r.n_bad, r.reasons, r.published) for r in got} == {
        1: (0, [], True), 2: (1, [], True), 3: (6, ["bad_rows"], False), 4: (6, ["bad_rows"], False), 5: (0, ["no_rows"], False)
    }
    stored = lambda: {(r.source_file, r["count"]) for r in read_enriched(spark, zone).groupBy("source_file").count().collect()}
    assert stored() == {("a/jan.csv", 6), ("a/feb.csv", 3)}
    declared = _tables(spark, landed + [(6, "a/feb.csv", 5, [])])
    declared.landed = declared.landed.withColumn("declared_rows", F.when(F.col("delivery_id") == 6, 0).cast("bigint"))
    outputs.publish_checked(spark, declared, zone, max_bad_percent=40)
    assert stored() == {("a/jan.csv", 6)}


def test_numbered_rows_are_stored_compactly(spark):
    from transitlake.sources.sinks import index_within

    rows = spark.createDataFrame([(g, v) for g in "ba" for v in (3, None, 1, 1)], "g string, v int")
    numbered = index_within(rows, "g", ["v"])
    assert any(path.endswith(".parquet") for path in numbered.inputFiles())
    assert sorted((r.g, r.row_index, r.v or 0) for r in numbered.collect()) == [(g, k, v) for g in "ab" for k, v in enumerate((0, 1, 1, 3))]


def test_monthly_csv_is_stored_compressed(spark, scratch):
    write_monthly(_tables(spark, [(1, "a/jan.csv", 1, golden.JAN)]).trips, f"{scratch}/m")
    back = read_monthly(spark, f"{scratch}/m")
    assert back.count() == len(golden.JAN) and all(f.endswith(".csv.gz") for f in back.inputFiles())


def test_processed_csv_is_stored_compressed(spark, scratch):
    rows = outputs.upsert_by_file(spark, _tables(spark, [(1, "a/jan.csv", 1, golden.JAN)]), f"{scratch}/processed", fmt="csv")
    stored = read_enriched(spark, f"{scratch}/processed", "csv")
    assert rows.count() == len(golden.JAN) and all(f.endswith(".csv.gz") for f in stored.inputFiles())
