"""Cheapest repairs against trying all edits. All turns are made up, many of them broken on purpose."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from transitlake.llm import dialogues, edits

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit int, key string"


def _outcome(rows, letters):
    """Cost and repaired lines of some edits, or None if they don't fit."""
    cost, lines, initials, left, seen = 0, [], "", list(rows), set()
    for letter in letters:
        role, text = "", ""
        if letter != "I":
            _, role, text = left.pop(0)
            bad = not text.strip(" \t\n\v\f\r") or (role, text) in seen
            seen.add((role, text))
            if bad and letter != "D":
                return None
            if letter != "D" and text.rstrip(" \t\n\v\f\r")[-1] not in ".!?":
                cost += 1
        cost += {"D": 3, "I": 2, "K": 0, "R": 2}[letter]
        if letter == "D":
            continue
        if letter != "K":
            role = "user" if initials in ("", "s") or initials[-1] == "a" else "assistant"
        initials += role[:1] or " "
        lines.append(f"{role}:{text}")
    return (cost, letters, "\n".join(lines)) if SOUND.fullmatch(initials) else None


def _cheapest(rows):
    gaps = ["", "I", "II"]
    found = []
    for chosen in product(*(["D", "K", "R"] for _ in rows)):
        for inserted in product(gaps, repeat=len(rows) + 1):
            letters = inserted[0] + "".join(a + b for a, b in zip(chosen, inserted[1:]))
            found.append(_outcome(rows, letters))
    return min(f for f in found if f)


def _rows(seed, chats=60):
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", None], ["Yes.", "No!", "cut off", " \n", "é? ", "Yes.", None, ""]
    return [(c, rng.choice([None, t, t, t * 2]), rng.choice(roles), rng.choice(texts), 1, "x") for c in range(chats) for t in range(rng.randrange(1, 5))]


@pytest.mark.parametrize("modulus", [edits.MODULUS, 1, 5])
def test_edits_sort_as_their_letters(monkeypatch, modulus):
    """Also where many different sequences have equal hashes."""
    monkeypatch.setattr(edits, "MODULUS", modulus)
    rng = random.Random(1)
    known = [edits.Edit()]
    for _ in range(300):
        known.append(edits.Edit(rng.choice(known[-9:]), rng.choice("DK")))
    for a, b in ((rng.choice(known), rng.choice(known)) for _ in range(3000)):
        assert edits.sorts_before(a, b) == (a.spelled() < b.spelled())


def test_repairs_are_the_cheapest(spark):
    rows = _rows(3) + [(None, 1, "user", "Who?", 1, "x"), (None, 2, "assistant", "Me.", 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = dialogues.audit(df)
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in found.collect()}
    chats = {}
    for c, turn, role, text, *_ in rows:
        chats.setdefault(c, []).append((turn, role or "", text or ""))
    ordered = {c: sorted(chat, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode())) for c, chat in chats.items()}
    best = {c: _cheapest(chat) for c, chat in ordered.items()}
    assert got == {c: (cost, letters, sha256(text.encode()).hexdigest()) for c, (cost, letters, text) in best.items()}
    lines = {}
    for r in sorted(dialogues.repaired(df, found).collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {c: "\n".join(text) for c, text in lines.items()} == {c: text for c, (*_, text) in best.items() if text}


def test_faults_are_counted(spark):
    rows = [(7, None, "user", "Hi."), (7, 1, "user", "Hi."), (7, 4, "assistant", "I am"), (7, 4, "assistant", "  "), (7, 9, "tool", "ok?")]
    r = dialogues.audit(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).first()
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (6, 1, 1, 1, 3)


def test_a_long_chat_and_an_empty_table(spark):
    rows = [(1, k, ["user", "assistant"][k % 2], f"Turn {k}.", 1, "x") for k in range(20_000)] + [(2, 0, "user", "word " * 200_000, 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: (r.cost, r.audit) for r in dialogues.audit(df).collect()}
    assert got == {1: (0, "K" * 20_000), 2: (3, "D")}
    empty = df.limit(0)
    assert dialogues.repaired(empty, dialogues.audit(empty)).count() == 0
