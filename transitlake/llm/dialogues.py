"""Repairs the structure of conversations with the fewest edits, and says which.

A sound conversation may open with a system turn, then alternates between user and assistant and
ends with the assistant. Blank and repeated turns have to go. The cheapest edits are found turn by
turn: for each role that the repaired text may have reached, the cheapest edits so far are kept as a
shared sequence, with the hash of the text they lead to. Turns stream through their conversation's
task in order and are not held, so a very long conversation costs memory for its edits alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from transitlake.llm.edits import Edit, sorts_before
from transitlake.llm.texts import ROWS_AT_ONCE

SPACE = b" \t\n\v\f\r"
SENTENCE_ENDS = b".!?"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1  # of each truncated turn that stays
# After each role's initial, the one that may follow; "" stands for the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": b"user", "a": b"assistant"}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
FIELDS = ", ".join(f"{c} long" for c in COUNTS) + ", audit string, opens_with_system boolean, repaired_sha256 string"


class Conversation:
    """The faults of the turns seen so far, and the cheapest edits up to each role."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.illegal, self.initial = 0, None
        self.turns, self.first, self.last = 0, None, None
        self.seen: set[bytes] = set()
        # For each last role's initial: cost, edits, whether a system turn opens, hash of the repaired text.
        self.best = {"": (0, Edit(), False, sha256())}
        self._settle(self.best)

    def _fault(self, role: bytes, text: bytes) -> str | None:
        said = text.rstrip(SPACE)
        if not said:
            return "blank"
        known = len(self.seen)
        self.seen.add(blake2b(b"%d:%b%b" % (len(role), role, text), digest_size=16).digest())
        if len(self.seen) == known:
            return "duplicate"
        return None if said[-1] in SENTENCE_ENDS else "truncated"

    def add(self, number: int | None, role: bytes, text: bytes) -> None:
        """Take the next turn into account."""
        initial = role.decode()[:1]
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if number is not None and number != self.last:
            self.turns, self.last = self.turns + 1, number
            self.first = number if self.first is None else self.first
        fault = self._fault(role, text)
        if fault:
            self.faults[fault] += 1
        late = TRUNCATED_COST if fault == "truncated" else 0
        found: dict[str, tuple] = {}
        for state, kept in self.best.items():
            self._offer(found, state, kept, DELETE, 0, ())
            if fault in ("blank", "duplicate"):
                continue
            if initial and initial in FOLLOWS[state]:
                self._offer(found, initial, kept, KEEP, late, (role, b":", text), state)
            to = FOLLOWS[state][-1]
            self._offer(found, to, kept, REROLE, late, (ROLES[to], b":", text), state)
        self._settle(found)
        self.best = found

    @staticmethod
    def _offer(found: dict, to: str, kept: tuple, letter: str, extra: int, line: tuple, after: str = "") -> bool:
        """Take an edit if it leads to a role at less cost, or at equal cost with earlier letters."""
        cost, known = kept[0] + COSTS[letter] + extra, found.get(to)
        if known and cost > known[0]:
            return False
        edits = Edit(kept[1], letter)
        if known and cost == known[0] and not sorts_before(edits, known[1]):
            return False
        hashed = kept[3]
        if line:
            hashed = hashed.copy()
            for part in ((b"\n", *line) if after else line):
                hashed.update(part)
        found[to] = (cost, edits, kept[2] or (letter == KEEP and to == "s"), hashed)
        return True

    def _settle(self, found: dict) -> None:
        """Insert turns wherever that reaches a role better."""
        changed = True
        while changed:
            changed = False
            for state in list(found):
                to = FOLLOWS[state][-1]
                changed |= self._offer(found, to, found[state], INSERT, 0, (ROLES[to], b":"), state)

    def result(self) -> tuple:
        ends = [self.best[state] for state in ENDS if state in self.best]
        chosen = ends[0]
        for other in ends[1:]:
            if other[0] < chosen[0] or (other[0] == chosen[0] and sorts_before(other[1], chosen[1])):
                chosen = other
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, chosen[0], chosen[1].spelled(), chosen[2], chosen[3].hexdigest())


def _ordered(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    return turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), said[0].alias("role"), said[1].alias("text"))


ORDER = ["turn", "role", "text"]


def audit(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and the hash of the repaired text.

    ``audit`` has a letter for each edit in order: K keeps the next turn, R gives it the role that is
    due, D deletes it, I inserts an empty turn of the role that is due. Of edits at equal ``cost`` the
    first in the order of letters are chosen. ``repaired_sha256`` is of the ``role:text`` lines,
    joined by line breaks. Turns go by number, nulls first, then by role and text; null roles and
    texts count as empty; repeated rows are duplicates; rows without a key form one conversation;
    other columns play no part, and an empty table gives no rows.
    """
    rows = _ordered(turns, key, turn, role, text).repartition("key").sortWithinPartitions("key", *ORDER)
    schema = T.StructType([T.StructField(key, turns.schema[key].dataType), *T.StructType.fromDDL(FIELDS).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, chat = None, None
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            for of, number, who, said in zip(*(c.to_pylist() for c in batch.columns)):
                if chat is None or of != current:
                    if chat:
                        done.append((current, *chat.result()))
                    current, chat = of, Conversation()
                chat.add(number, who, said)
            if len(done) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*done), arrow)], schema=arrow)
                done = []
        if chat:
            done.append((current, *chat.result()))
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*done), arrow)], schema=arrow)

    return rows.withColumns({c: F.col(c).cast("binary") for c in ("role", "text")}).mapInArrow(run, schema)


def repaired(turns: DataFrame, audits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations, one row per turn: key, ``place`` from 1, ``turn``, ``role``, ``text``, ``edit``.

    ``audits`` is what ``audit`` found for the same turns. Inserted turns have no ``turn`` number.
    """
    by_place = Window.partitionBy("key").orderBy("at")
    letters = audits.select(F.col(key).alias("key"), "opens_with_system", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit != ''")
    letters = letters.withColumns({
        "row": F.when(F.col("edit") != INSERT, F.sum((F.col("edit") != INSERT).cast("long")).over(by_place)),
        "place": F.sum((F.col("edit") != DELETE).cast("long")).over(by_place),
    }).where(F.col("edit") != DELETE)
    rows = _ordered(turns, key, turn, role, text).withColumn("_row", F.row_number().over(Window.partitionBy("key").orderBy(*ORDER)).cast("long"))
    rows = rows.withColumnRenamed("key", "_key")
    due = F.when((F.col("place") - F.col("opens_with_system").cast("int")) % 2 == 1, ROLES["u"].decode()).otherwise(ROLES["a"].decode())
    return letters.join(rows, F.col("key").eqNullSafe(F.col("_key")) & (F.col("row") == F.col("_row")), "left").select(
        F.col("key").alias(key), "place", "turn", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(due).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit",
    )
