"""Corrections of redelivered lines, over made-up deliveries with many lines of the same trip."""

import datetime as dt
import random
from collections import defaultdict

from transitlake.operators.deliveries import correction_pairs
from transitlake.sources.tables import TripTables

LINE = "delivery_id long, Date string, TransportType string, Route string, DepartureTime string, ArrivalTime string, Passengers int, DepartureStation string, ArrivalStation string, Delay int"


def test_every_changed_line_appears_once(spark):
    rng = random.Random(6)
    files = {1: "a", 2: "a", 3: "b", 4: "a", 5: "b"}  # 5 holds no lines
    line = lambda: (rng.choice(["2023-01-05", None]), "Bus", rng.choice(["r1", None]), "08:00", rng.choice(["09:00", "9:1", None]), rng.choice([1, 2, None]), "A", None, rng.choice([0, 7, None]))
    lines = {d: [line() for _ in range(60 if d < 5 else 0)] for d in files}
    landed = spark.createDataFrame([(d, f, dt.datetime(2023, 2, d), None) for d, f in files.items()], "delivery_id long, file_name string, landed_at timestamp_ntz, declared_rows long")
    trips = spark.createDataFrame([(d, *x) for d, own in lines.items() for x in own * 2], LINE)
    got = correction_pairs(TripTables(trips, landed)).collect()
    expected = set()
    for new, old in ((2, 1), (4, 2), (5, 3)):
        trip, first = lambda x: (*x[:4], *x[6:8]), lambda x: tuple((v is not None, v or 0) for v in (x[8], x[5])) + ((x[4] is not None, x[4] or ""),)
        groups = defaultdict(lambda: ([], []))
        for side, (a, b) in enumerate(((old, new), (new, old))):
            for x in sorted(set(lines[a]) - set(lines[b]), key=first):
                groups[trip(x)][side].append((x[4], x[5], x[8]))
        for key, (before, after) in groups.items():
            for k in range(max(len(before), len(after))):
                a, b = (side[k] if k < len(side) else None for side in (before, after))
                status = "corrected" if a and b else "removed" if a else "added"
                expected.add((new, old, status, *key, *(v for x, y in zip(a or [None] * 3, b or [None] * 3) for v in (x, y))))
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert {r.status for r in got} == {"corrected", "removed", "added"}
