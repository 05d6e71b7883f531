import datetime as dt

from pyspark.sql import functions as F

from transitlake.plans import generate as G

START, END = dt.date(2023, 1, 1), dt.date(2023, 5, 31)


def test_slots_per_day_and_month(spark):
    slots = G.trip_slots(spark, START, END)
    assert slots.count() == 4832
    per_month = {r[0]: r[1] for r in slots.groupBy(F.month("Date")).count().collect()}
    assert per_month == {1: 992, 2: 896, 3: 992, 4: 960, 5: 992}
    assert slots.agg(F.min("slot_id"), F.max("slot_id")).first() == (0, 4831)
    december = G.trip_slots(spark, dt.date(2022, 12, 1), dt.date(2023, 1, 31), per_day=2)
    assert december.count() == 124


def test_generated_trips_properties(spark):
    trips = G.with_weather(G.with_anomalies(G.with_attributes(G.trip_slots(spark, START, END), 42), 42), 42).cache()
    raw = G.to_raw(trips)
    assert raw.count() == 4832
    assert raw.where(" OR ".join(f"{c} IS NULL" for c in raw.columns)).count() == 0
    weather = trips.where("weather_day").select("Date").distinct().groupBy(F.month("Date")).count().collect()
    assert sorted(r[1] for r in weather) == [5] * 5
    normal = trips.where("NOT weather_day").agg(F.min("Delay"), F.max("Delay")).first()
    bad = trips.where("weather_day").agg(F.min("Delay"), F.max("Delay")).first()
    assert 0 <= normal[0] and normal[1] <= 15 and 10 <= bad[0] and bad[1] <= 75
    assert trips.where("TransportType <> 'Bus' AND hour = 3").count() == 0
    buses = trips.where("TransportType = 'Bus'")
    share = buses.where("hour = 3").count() / buses.count()
    assert abs(share - 0.05) <= 0.02
    short = trips.where("ride_min <= 5").count() / trips.count()
    assert abs(short - 0.05) <= 0.02
    types = {r[0]: r[1] / 4832 for r in trips.groupBy("TransportType").count().collect()}
    assert set(types) == {"Bus", "Train", "Tram", "Metro"} and all(abs(v - 0.25) <= 0.03 for v in types.values())
    assert raw.agg(F.max("ArrivalTime")).first()[0] <= "26:14"


def test_same_rows_under_any_partitioning(spark):
    a = G.generate_trips(spark, START, dt.date(2023, 1, 31), per_day=32, seed=7)
    b = G.generate_trips(spark, START, dt.date(2023, 1, 31), per_day=32, seed=7).repartition(13)
    c = G.generate_trips(spark, START, dt.date(2023, 1, 31), per_day=32, seed=8)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))
