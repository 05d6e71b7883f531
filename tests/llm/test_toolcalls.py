"""Linking of tool calls in made-up chats."""

import json
import random

from pyspark.sql import functions as F

from transitlake.llm import toolcalls

SCHEMA = {"type": "object", "required": ["q"], "additionalProperties": False,
          "properties": {"q": {"type": "string", "enum": ["a", "é"]}, "n": {"type": ["integer", "null"]}, "l": {"type": "array", "items": {"type": "number"}}}}


def test_calls_are_linked_ordered_and_validated(spark):
    calls = [
        (1, 1, "a", "f", '{"q": "é", "n": null}'), (1, 5, "a", "f", "later"), (1, 1, "b", "f", '{"q": "$a"}'), (1, 1, "c", "f", '{"l":["$b", 1.5, true],"q":"$a"}'),
        (1, 4, "d", "f", '{"q": "$e"}'), (1, 4, "e", "f", '{"q": "$d"}'), (1, 4, "g", "f", '{"q": "$e"}'), (2, 1, "a", "f", '{"n": 1.5, "x": 1}'),
        (1, 3, "h", "f", '{"q": "$a"}'), (1, 3, "i", "f", '{"q": "$d"}'), (2, 1, "b", "other", "{}"), (2, 1, "c", "f", None), (2, 1, "d", "f", '{"q": "$zz"}'), (None, 1, "a", "f", "{}"), (2, 1, None, "f", "{}"),
    ]
    results = [(1, 9, i, f"r{i}") for i in "abcdeghi"] + [(1, 8, "a", None), (2, 2, "a", "x"), (2, 2, "b", "x"), (2, 2, "c", "x"), (2, 2, "unasked", "x")]
    df = spark.createDataFrame(calls, "chat long, turn int, id string, name string, arguments string")
    back = spark.createDataFrame(results, "chat long, turn int, id string, content string")
    rows = toolcalls.link(df, back, {"f": SCHEMA}).collect()
    got = {(r.chat, r.id): (r.step, r.problems) for r in rows}
    assert len(rows) == len(got) == 12
    assert got == {
        (1, "a"): (0, []), (1, "b"): (1, []), (1, "c"): (2, ["arguments.l[2] is not number"]),
        (1, "h"): (0, []), (1, "i"): (None, ["a needed result comes later", "the call waits for itself"]),
        **{(1, i): (None, ["the call waits for itself"]) for i in "deg"},
        (2, "a"): (0, ["arguments.q is missing", "arguments.x is unknown", "arguments.n is not integer or null"]),
        (2, "b"): (0, ["the tool is unknown"]), (2, "c"): (0, ["arguments are not JSON"]), (2, "d"): (0, ["there is no result"]),
    }
    message = next(r.message for r in rows if (r.chat, r.id) == (1, "a"))
    assert message == '{"call":{"arguments":{"n":null,"q":"é"},"id":"a","name":"f"},"result":null}'
    assert json.loads(message)["call"]["name"] == "f"
    assert toolcalls.link(df.limit(0), back, {"f": SCHEMA}).count() == 0


def _slow(calls):
    """{id: (step, problems)} of one chat's {id: (turn, needs)}, by taking away what can run."""
    circling = set(calls)
    while free := {i for i in circling if not circling & set(calls[i][1])}:
        circling -= free

    def step(i):
        return max((step(n) + 1 for n in calls[i][1] if calls[n][0] == calls[i][0]), default=0)

    late = {i for i, (turn, needs) in calls.items() if any(calls[n][0] > turn for n in needs)}
    return {
        i: (None if i in circling else step(i), ["a needed result comes later"] * (i in late) + ["the call waits for itself"] * (i in circling))
        for i in calls
    }


def test_circles_block_all_calls_behind_them(spark):
    rng = random.Random(3)
    chats = [{"a": (1, ["b"]), "b": (3, ["a"]), "c": (4, ["b"]), "d": (5, ["c"]), "e": (5, ["d"]), "f": (5, [])}]
    chats.append({f"c{k}": (k, [f"c{k - 1}"] if k else ["z"]) for k in range(50)} | {"z": (60, [])})
    for _ in range(80):
        ids = "abcdefg"[: rng.randrange(2, 8)]
        chats.append({i: (rng.randrange(4), rng.sample(ids, rng.choice([0, 0, 1, 1, 2]))) for i in ids})
    rows = [(k, turn, i, "f", json.dumps({"l": [f"${n}" for n in needs]})) for k, chat in enumerate(chats) for i, (turn, needs) in chat.items()]
    df = spark.createDataFrame(rows, "chat long, turn int, id string, name string, arguments string")
    got = toolcalls.link(df, df.select("chat", "turn", "id", F.lit("r").alias("content")), {"f": {}}).collect()
    assert len(got) == len(rows)
    assert {(r.chat, r.id): (r.step, r.problems) for r in got} == {(k, i): v for k, chat in enumerate(chats) for i, v in _slow(chat).items()}
