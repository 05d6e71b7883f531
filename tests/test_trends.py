"""Shifts, subtotals, importance and waiting times against plain versions over made-up trips."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from transitlake.operators import trends
from transitlake.operators.graph import station_importance
from transitlake.operators.journeys import passenger_waiting_times

TRIP = "Date date, TransportType string, Route string, departure_min int, Passengers int, DepartureStation string, ArrivalStation string, Delay int"
DAYS = [dt.date(2023, 1, 29) + dt.timedelta(days=k) for k in range(6)]


def _trips(seed, n=400):
    rng = random.Random(seed)
    some = lambda *values: rng.choice([None, *values * 6])
    rows = [(some(*DAYS), some("Bus", "Tram"), some("r1", "r2"), some(5, 9, 60, 61, 900), some(1, 7, 90), some(*"ABCDE"), some(*"ABCDEF"), some(0, 5, 40)) for _ in range(n)]
    return rows + rows[:9]


def _best_cut(values, min_days, penalty):
    n, found = len(values), []
    for k in range(max(1, n // min_days)):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if k == 0 or min(b - a for a, b in zip(edges, edges[1:])) >= min_days:
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                found.append((round(sum(((p - p.mean()) ** 2).sum() + penalty for p in parts), 6), len(parts), edges[:-1]))
    return min(found)[2]


@pytest.mark.parametrize("min_days", [1, 2, 3])
def test_series_are_cut_where_it_costs_least(min_days):
    rng = random.Random(min_days)
    for _ in range(300):
        values = np.array([rng.choice([0.0, 1.0, 1.0, 5.0]) for _ in range(rng.randrange(1, 10))])
        penalty = rng.choice([0.5, 1.0, 4.0])
        assert trends.stretches(values, min_days, penalty) == _best_cut(values, min_days, penalty)


def test_change_points_of_routes(spark):
    rows = [(dt.date(2023, 1, 1) + dt.timedelta(days=k), None, route, 1, 1, "A", "B", delay + more)
            for k in range(60) for route, delay in (("r1", 0 if k < 20 else 30), ("r2", 4)) for more in (-1, 1)]
    rows += [(None, None, "r1", 1, 1, "A", "B", 99), (DAYS[0], None, None, 1, 1, "A", "B", 99)]
    got = {(r.Route, str(r.from_date)): (str(r.to_date), r.days, r.mean_delay, r.change) for r in trends.delay_change_points(spark.createDataFrame(rows, TRIP)).collect()}
    assert got == {("r1", "2023-01-01"): ("2023-01-20", 20, 0, None), ("r1", "2023-01-21"): ("2023-03-01", 40, 30, 30), ("r2", "2023-01-01"): ("2023-03-01", 60, 4, None)}


def test_subtotals(spark):
    rows = _trips(1)
    groups = defaultdict(list)
    for r in rows:
        if r[0]:
            own = (r[1], r[0].replace(day=1), r[0].isoweekday() % 7 + 1)
            for over in product([False, True], repeat=3):
                groups[(*(None if o else v for v, o in zip(own, over)), *over)].append(r)
    expected = {
        key: (len(g), len({r[0] for r in g}), len({r[2] for r in g} - {None}), sum(r[4] or 0 for r in g) if any(r[4] for r in g) else None) for key, g in groups.items()
    }
    got = trends.ridership_cube(spark.createDataFrame(rows, TRIP)).collect()
    assert {tuple(r[:6]): tuple(r[6:]) for r in got} == expected and len(got) == len(expected)


def test_importance(spark):
    rows = _trips(2)
    flow = np.zeros((6, 6))
    for r in rows:
        if None not in (r[4], r[5], r[6]) and r[5] != r[6]:
            flow["ABCDEF".index(r[5]), "ABCDEF".index(r[6])] += r[4]
    out = flow.sum(1, keepdims=True)
    follow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / 6)  # nothing leaves F
    expected = np.linalg.solve(np.eye(6) - 0.85 * follow.T, np.full(6, 0.15 / 6))
    got = {r.station: r for r in station_importance(spark.createDataFrame(rows, TRIP)).collect()}
    assert np.allclose([got[s].importance for s in "ABCDEF"], expected, atol=1e-8)
    assert [got[s].rank for s in "ABCDEF"] == [1 + sum(expected > e) for e in expected]
    assert station_importance(spark.createDataFrame([], TRIP)).count() == 0


def test_waiting_times(spark):
    rows = _trips(3)
    minutes = defaultdict(set)
    for r in rows:
        if None not in (r[0], r[2], r[3], r[5]):
            minutes[r[5], r[2], r[0]].add(r[3])
    gaps = defaultdict(list)
    for (station, route, _), found in minutes.items():
        ordered = sorted(found)
        gaps[station, route] += [b - a for a, b in zip(ordered, ordered[1:])]
    expected = {k: (len(g), sum(g) / len(g), max(g), sum(x * x for x in g) / (2 * sum(g))) for k, g in gaps.items() if g}
    got = {(r.station, r.Route): tuple(r[2:]) for r in passenger_waiting_times(spark.createDataFrame(rows, TRIP)).collect()}
    assert got.keys() == expected.keys() and all(np.allclose(got[k], expected[k]) for k in got)
