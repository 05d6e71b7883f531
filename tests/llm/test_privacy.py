"""Personal data against a plain search, and terms that give it away. All of it is made up."""

import random
import re

from transitlake.llm import privacy

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _luhn(digits):
    values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def _plain(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = "".join(c for c in m[0] if c in "0123456789")
            fits = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True, 16 <= len(digits) <= 19 and _luhn(digits), 8 <= len(digits) <= 15]
            if fits[kind]:
                found.append((kind, *m.span()))
    return found


def test_personal_data_equals_a_plain_search():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@x.example", ".", "-", "_", "1", "23", "255", "256", "10.0.0.1", " ", "+", "+1 (017) 555-7713", "4111 1111 1111 1111",
             "4111111111111111", "(", ")", "é", "\n", "0000000000000000", "%", "m@x.y_z@q.r"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert privacy.personal_data(text) == _plain(text), text


def test_very_long_runs_are_read_once():
    runs = {"a": 0, "1": 0, "1 ": 0, "a@": 0, "1.": 125_000, "+1": 0}
    assert {run: len(privacy.personal_data(run * 500_000)) for run in runs} == runs


def _texts():
    """Zorro and 4711 stand by one address nearly always, Quirin in two of three texts, town and mail everywhere."""
    rng = random.Random(5)
    filler = lambda: " ".join(f"w{rng.randrange(10_000)}" for _ in range(5))
    texts = [f"{filler()} town Zorro 4711 mail jan@x.example {filler()}" for _ in range(8)]
    texts += [f"{filler()} QUIRIN mail eva@x.example {filler()}" for _ in range(6)]
    texts += [f"{filler()} Quirin town mail {filler()}" for _ in range(3)] + [f"{filler()} town mail {filler()}" for _ in range(60)]
    return texts + [f"only zorro {filler()}", None, "", "copy +1 (017) 555-7713 unique"] + ["copy +1 (017) 555-7713 unique"] * 5


def test_terms_that_leave_no_doubt_are_found_everywhere(spark):
    texts = _texts()
    df = spark.createDataFrame([(k if k % 9 else None, t, 0, "x") for k, t in enumerate(texts)], "doc_id int, text string, n_chars int, spans string")
    got = sorted((r.doc_id or 0, r.spans) for r in privacy.find(df).select("doc_id", privacy.listed("spans").alias("spans")).collect())
    marks = {"zorro": "term", "4711": "term", "quirin": "general"}
    expected = []
    for k, t in enumerate(texts):
        spans = [f"{privacy.KINDS[s[0]]}:{s[1]}:{s[2]}" for s in _plain(t or "")]
        more = sorted((marks[m[0].lower()] != "term", m.start(), f"{marks[m[0].lower()]}:{m.start()}:{m.end()}") for m in re.finditer(r"\w+", t or "") if m[0].lower() in marks)
        expected.append((k if k % 9 else 0, ",".join(spans + [m[2] for m in more])))
    assert got == sorted(expected)
    clean = {r.text for r in privacy.sanitise(df).collect()}
    assert clean & {None, ""} == {None, ""} and "copy [phone] unique" in clean
    joined = " ".join(t or "" for t in clean)
    assert not re.search("zorro|4711|quirin|@", joined, re.I) and "[name]" in joined and "town [term] [term] mail [email]" in joined


def test_an_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a@b.example")] * 3 + [(1, None)], "doc_id int, text string")
    assert sorted(len(r.spans) for r in privacy.find(df).collect()) == [0, 1, 1, 1]
    assert privacy.find(df.limit(0)).count() == 0 and privacy.sanitise(df.limit(0)).count() == 0
    assert sorted(r.text or "" for r in privacy.sanitise(df).collect()) == ["", "[email]", "[email]", "[email]"]
