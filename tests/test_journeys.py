"""Earliest arrivals and missed connections, against brute force over small made-up timetables."""

import datetime as dt
import random
from collections import Counter

import pytest

from transitlake.operators.journeys import earliest_arrivals, missed_connections, passenger_waiting_times, useful_rides

TRIP = "Date date, Route string, departure_min int, arrival_min int, DepartureStation string, ArrivalStation string, Delay int"
DAYS = [dt.date(2023, 1, 5), dt.date(2023, 1, 6)]


def timetable(seed: int, n: int = 250, minutes: int = 1440):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        leaves = rng.choice([None, *[rng.randrange(minutes)] * 20])
        arrives = rng.choice([None, *[(leaves or 0) + rng.randrange(-5, 200)] * 20])
        stations = [rng.choice([None, *"ABCDEFGHIJ"]) for _ in range(2)]
        rows.append((rng.choice([None, *DAYS * 5]), rng.choice([None, "r1", "r2", "r3"]), leaves, arrives, *stations, rng.choice([None, -3, 0, 4, 25, 60])))
    return rows + rows[:10]


def by_rounds(rows, origin):
    """Best arrivals with at most k trips, for k = 1, 2, ... over all trips each time."""
    found = {}
    for day in DAYS:
        trips = [r[2:6] for r in rows if r[0] == day and None not in r[2:6] and r[3] >= r[2]]
        best = {origin: 0}
        for k in range(1, 20):
            after = dict(best)
            for leaves, arrives, src, dst in trips:
                if best.get(src, 10**6) <= leaves and arrives < after.get(dst, 10**6):
                    after[dst] = arrives
                    found[day, dst] = (arrives, k)
            best = after
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_earliest_arrivals(spark, seed):
    rows = timetable(seed, 60 * seed)
    got = earliest_arrivals(spark.createDataFrame(rows, TRIP), " a ").collect()
    assert {(r.Date, r.station): (r.arrival_min, r.trips_taken) for r in got} == by_rounds(rows, "A")
    assert len({(r.Date, r.station) for r in got}) == len(got)


def test_fewest_trips_may_reach_a_station_on_the_way_later(spark):
    # B is reached at 20 by two trips and at 30 by one; the trip on to D leaves at 40 either way.
    trips = [(0, 10, "A", "C"), (10, 20, "C", "B"), (0, 30, "A", "B"), (40, 50, "B", "D")]
    df = spark.createDataFrame([(DAYS[0], "r", a, b, s, t, 0) for a, b, s, t in trips], TRIP)
    got = {r.station: (r.arrival_min, r.trips_taken) for r in earliest_arrivals(df, "A").collect()}
    assert got == {"B": (20, 2), "C": (10, 1), "D": (50, 2)}
    assert earliest_arrivals(df, "nowhere").count() == 0


@pytest.mark.parametrize("max_wait", [0, 30, 3000])
def test_missed_connections(spark, max_wait):
    rows = timetable(7, 600)
    minute = lambda day, of_day: day.toordinal() * 1440 + of_day
    pairs, missed = Counter(), Counter()
    for day, route, _, arrives, _, station, delay in rows:
        if None in (day, route, arrives, station, delay):
            continue
        for day2, route2, leaves, _, station2, _, _ in rows:
            if None in (day2, route2, leaves, station2) or station2 != station or route2 == route:
                continue
            wait = minute(day2, leaves) - minute(day, arrives) + delay
            if 0 <= wait <= max_wait:
                pairs[station, route] += 1
                missed[station, route] += wait < delay
    got = missed_connections(spark.createDataFrame(rows, TRIP), max_wait).collect()
    assert {(r.station, r.Route): (r.connections, r.missed) for r in got} == {k: (n, missed[k]) for k, n in pairs.items()}
    assert any(missed.values()) or max_wait == 0


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_rides_are_dealt_out_once(spark):
    assert _shuffles(useful_rides(spark.createDataFrame(timetable(1, 9), TRIP))) == 1


def test_departures_are_dealt_out_once_before_they_are_summed(spark):
    assert _shuffles(passenger_waiting_times(spark.createDataFrame(timetable(1, 9), TRIP))) == 2


def test_connections_are_counted_after_trips_are_dealt_out_once(spark):
    assert _shuffles(missed_connections(spark.createDataFrame(timetable(1, 9), TRIP))) == 2
