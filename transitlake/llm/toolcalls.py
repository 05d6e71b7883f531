"""Formats tool calls of chats for training: each call with its result, in an order that can run.

Calls and results are hash-joined by identifier. An argument "$id" stands for the result of another
call, so calls are ordered topologically, by turn and step: a call can only use results of earlier
turns, and within one turn its step is one after the last call that it needs.
Arguments are validated against the tool's schema, and call and result are written as canonical JSON
(sorted keys, no spaces). A chat is never gathered into one row, so a huge one is just more rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.texts import map_texts
from transitlake.plans.workspace import checkpoint_root

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
CALL = ["chat", "id"]


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def problems(value: object, schema: dict, at: str = "arguments") -> list[str]:
    """What is wrong with a value by ``type``, ``enum``, ``required``, ``properties`` and ``items``.

    A string that refers to another call's result fits every type. With ``additionalProperties``
    false, unknown properties are wrong too.
    """
    if at != "arguments" and isinstance(value, str) and value.startswith("$"):
        return []
    kinds = schema.get("type", list(TYPES))
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return [f"{at} is not {' or '.join(kinds)}"]
    found = [] if "enum" not in schema or value in schema["enum"] else [f"{at} is not an allowed value"]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{name} is missing" for name in schema.get("required", []) if name not in value]
        if schema.get("additionalProperties") is False:
            found += [f"{at}.{name} is unknown" for name in sorted(value) if name not in known]
        for name in sorted(known.keys() & value.keys()):
            found += problems(value[name], known[name], f"{at}.{name}")
    if isinstance(value, list) and "items" in schema:
        for k, item in enumerate(value):
            found += problems(item, schema["items"], f"{at}[{k}]")
    return found


def _circling(needs: DataFrame) -> DataFrame:
    """(chat, id) of the calls in or behind a circle, from (chat, id, need).

    Each round drops needs for calls that wait for nothing. A need for a call that waits for just one
    other is passed on to that one, so a long chain takes few rounds.
    """
    left, before = needs.count(), None
    while left != before:
        waits = needs.groupBy("chat", F.col("id").alias("need")).agg(F.count(F.lit(1)).alias("n"), F.min("need").alias("next"))
        further = F.when(F.col("n") == 1, F.col("next")).otherwise(F.col("need")).alias("need")
        needs = needs.join(waits, ["chat", "need"]).select(*CALL, further).distinct().checkpoint()
        left, before = needs.count(), left
    return needs.select(*CALL).distinct()


def _steps(calls: DataFrame) -> DataFrame:
    """(chat, id, step, late): the place of each call within its turn, and if it needs a later turn.

    Calls in or behind a circle, of one turn or several, have no step. Rounds of ordering are only as
    many as calls of one turn that wait for each other in a row.
    """
    needs = F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"'), F.lit(1)))
    ids = calls.select("chat", F.col("id").alias("need"), F.col("turn").alias("need_turn"))
    wanted = calls.select(*CALL, "turn", F.explode(needs).alias("need")).join(ids, ["chat", "need"]).checkpoint()
    late = wanted.where("need_turn > turn").select(*CALL).distinct().withColumn("late", F.lit(True))
    waiting = wanted.where("need_turn = turn").select(*CALL, "need")
    blocked = waiting.select(*CALL).distinct().checkpoint()
    placed = calls.select(*CALL).join(blocked, CALL, "left_anti").withColumn("step", F.lit(0)).checkpoint()
    while not blocked.isEmpty():
        needed = waiting.join(placed.select("chat", F.col("id").alias("need"), "step"), ["chat", "need"], "left")
        ready = needed.groupBy(*CALL).agg(F.max("step").alias("step"), F.count("step").alias("met"), F.count(F.lit(1)).alias("all"))
        ready = ready.where("met = all").select(*CALL, (F.col("step") + 1).alias("step")).join(blocked, CALL, "left_semi").checkpoint()
        if ready.isEmpty():
            break
        placed = placed.unionByName(ready).checkpoint()
        blocked = blocked.join(ready, CALL, "left_anti").checkpoint()
    # Needs of earlier turns alone can't close a circle: only chats with others that are unmet may have one.
    suspects = late.select("chat").union(blocked.select("chat")).distinct()
    circling = _circling(wanted.join(suspects, "chat", "left_semi").select(*CALL, "need").checkpoint())
    return placed.join(circling, CALL, "left_anti").join(late, CALL, "full")


def link(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: chat, turn, id, step, ``valid``, ``problems`` and ``message`` (canonical JSON).

    ``calls`` has chat, turn, id, name and arguments (JSON text), ``results`` chat, turn, id and
    content. Of calls or results that repeat an id within a chat, the earliest counts. A result without
    a call, and rows without chat or id, are left out. A call is invalid if its tool is unknown, its
    arguments are no JSON or break the schema, it has no result, needs one of a later turn, or waits
    for itself; ``step`` is null in the last case. Empty tables give no rows.
    """
    checkpoint_root(calls.sparkSession)

    def earliest(rows: DataFrame, *columns: str) -> DataFrame:
        known = rows.where(F.col("chat").isNotNull() & F.col("id").isNotNull())
        return known.groupBy(*CALL).agg(F.min(F.struct("turn", *columns)).alias("_")).select(*CALL, "_.turn", *(f"_.{c}" for c in columns))

    first = earliest(calls, "name", "arguments").checkpoint()
    answered = earliest(results, "content").drop("turn").withColumn("answered", F.lit(True))
    rows = first.join(answered, CALL, "left").join(_steps(first), CALL, "left")
    packed = F.to_json(F.struct("id", "name", "arguments", "content", "answered", "step", "late"))

    def make():
        def write(data: bytes) -> tuple[list[str], str]:
            row = json.loads(data)
            name, arguments, found = row.get("name"), row.get("arguments"), []
            try:
                arguments = json.loads(arguments or "")
                canonical(arguments)
            except ValueError:
                found.append("arguments are not JSON")
            if name not in schemas:
                found.append("the tool is unknown")
            elif not found:
                found += problems(arguments, schemas[name])
            if not row.get("answered"):
                found.append("there is no result")
            if row.get("late"):
                found.append("a needed result comes later")
            if "step" not in row:
                found.append("the call waits for itself")
            return found, canonical({"call": {"id": row["id"], "name": name, "arguments": arguments}, "result": row.get("content")})

        return write

    done = map_texts(rows.select("chat", "turn", "id", "step", packed.alias("_row")), make, "problems array<string>, message string", ("chat", "turn", "id", "step"), "_row")
    return done.select("chat", "turn", "id", "step", (F.size("problems") == 0).alias("valid"), "problems", "message")
