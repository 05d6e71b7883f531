"""Station graph jobs against a brute-force search on a small made-up network."""

from collections import deque

from transitlake.operators.graph import connected_components, hops_from

PAIRS = [
    ("A", "B"), ("B", "C"), ("C", "D"), ("D", "E"), ("E", "F"), ("F", "G"),  # a long chain
    ("X", "Y"), ("Y", "X"), ("Z", "Z"),  # a two-node cycle and a self-link
    ("M", None), (None, "N"), (None, None),
    ("B", "A"), ("G", "A"),
]


def _df(spark):
    return spark.createDataFrame(PAIRS, "DepartureStation string, ArrivalStation string")


def test_components_match_brute_force(spark):
    nodes = {s for p in PAIRS for s in p if s is not None}
    adj = {n: set() for n in nodes}
    for a, b in PAIRS:
        if a and b:
            adj[a].add(b)
            adj[b].add(a)
    expected = {}
    for n in nodes:
        seen, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        expected[n] = (min(seen), len(seen))
    got = {r.station: (r.component, r.size) for r in connected_components(_df(spark)).collect()}
    assert got == expected


def test_hops_match_breadth_first_search(spark):
    adj = {}
    for a, b in PAIRS:
        if a and b:
            adj.setdefault(a, set()).add(b)
    dist, todo = {"C": 0}, deque(["C"])
    while todo:
        n = todo.popleft()
        for m in adj.get(n, ()):
            if m not in dist:
                dist[m] = dist[n] + 1
                todo.append(m)
    got = {r.station: r.hops for r in hops_from(_df(spark), "C").collect()}
    assert got == dist
    assert hops_from(_df(spark), "nowhere").count() == 0


def test_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    # The two least names sit at opposite ends of the chain.
    names = ["a", *(f"m{k:04d}" for k in range(1498)), "b"]
    df = spark.createDataFrame(list(zip(names, names[1:])), "DepartureStation string, ArrivalStation string")
    rounds = []
    frame = type(df)
    stored = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: rounds.append(1) or stored(self, *a))
    got = connected_components(df).collect()
    assert {(r.component, r.size) for r in got} == {("a", 1500)}
    assert len(got) == 1500 and len(rounds) < 30
