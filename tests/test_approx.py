"""Sketch-based answers stay within their stated error of the exact ones."""

import os
from collections import defaultdict

from transitlake.operators.deliveries import current_rows
from transitlake.plans import reports
from transitlake.sources.tables import load_trip_tables


def test_delay_quantiles_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    approx = {r.Route: r for r in reports.approx_delay_quantiles_by_route(spark, base).collect()}
    delays = defaultdict(list)
    for r in current_rows(load_trip_tables(spark, base)).select("Route", "Delay").collect():
        if r.Route is not None and r.Delay is not None:
            delays[r.Route].append(r.Delay)
    assert set(approx) == set(delays)
    for route, values in delays.items():
        values.sort()
        n = len(values)
        row = approx[route]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n, (route, q, v)


def test_distinct_stations_estimate(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    est = {r.Route: (r.est_stations, r.trips) for r in reports.approx_distinct_stations_per_route(spark, base).collect()}
    exact = defaultdict(set)
    trips = defaultdict(int)
    for r in current_rows(load_trip_tables(spark, base)).select("Route", "DepartureStation", "ArrivalStation").collect():
        if r.Route is None:
            continue
        trips[r.Route] += 1
        exact[r.Route].update(s for s in (r.DepartureStation, r.ArrivalStation) if s is not None)
    assert set(est) == set(trips)
    for route, stations in exact.items():
        e, t = est[route]
        assert t == trips[route]
        k = len(stations)
        assert abs(e - k) <= (0.05 * k if k >= 100 else 2), (route, e, k)
