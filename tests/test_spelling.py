"""Misspelt labels against comparing every label with every other. All labels are made up."""

import random
import re

from transitlake.operators import spelling


def _errors(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(labels):
    found = {}
    for a, n in labels.items():
        fits = []
        for b, m in labels.items():
            e = _errors(a.lower(), b.lower())
            allowed = 2 if min(len(a), len(b)) >= 8 else 1
            if min(len(a), len(b)) >= 4 and m >= 10 * n and 1 <= e <= allowed and re.findall("[0-9]+", a) == re.findall("[0-9]+", b):
                fits.append((e, -m, b))
        if fits:
            e, m, b = min(fits)
            found[a] = (n, b, -m, e)
    return found


def _broken(rng, label):
    at = rng.randrange(len(label))
    return rng.choice([label[:at] + label[at + 1 :], label[:at] + rng.choice("aé_x1") + label[at:], label[:at] + "q" + label[at + 1 :]])


def test_equals_comparing_all_labels(spark):
    rng = random.Random(8)
    right = [f"{name}_{k}" for name in ("Station", "Halt", "Abbey", "aaaaaaa", "Été") for k in range(12)] + ["Quay", "Quays", "abc", "word " * 300]
    labels = {label: rng.choice([500, 900]) for label in right}
    for _ in range(250):
        label = _broken(rng, rng.choice(right))
        if rng.random() < 0.4 and label:
            label = _broken(rng, label)
        labels.setdefault(label, rng.choice([1, 3, 60]))
    got = spelling.misspelt_labels(spark.createDataFrame(list(labels.items()), "label string, uses long")).collect()
    assert {r.label: tuple(r)[1:] for r in got} == _plain(labels)
    assert len(got) > 100


def test_meant_labels_take_their_place(spark):
    trips = [("Station_1", "Station_2", 1)] * 20 + [("Station_1", None, 2), ("Statoin_1", "Station_2", 2)]
    df = spark.createDataFrame(trips, "a string, b string, n_copies int")
    uses = spelling.label_uses(df, ["a", "b"], "n_copies")
    assert {tuple(r) for r in uses.collect()} == {("Station_1", 22), ("Station_2", 22), ("Statoin_1", 2)}
    got = spelling.with_meant_labels(df, spelling.misspelt_labels(uses), ["a", "b"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("Station_1", "Station_2", 1)] * 20 + [("Station_1", None, 2), ("Station_1", "Station_2", 2)], key=str)
    assert spelling.misspelt_labels(uses.limit(0)).count() == 0
