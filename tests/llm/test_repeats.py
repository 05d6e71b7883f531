"""Repeated passages against a brute-force search over made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from transitlake.llm import repeats
from transitlake.llm.suffixes import suffix_order


def _slow(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for _ in range(2000):
        s = np.array([rng.randrange(1, rng.choice([2, 3, 6, 1 << 40])) for _ in range(rng.randrange(40))], np.int64)
        assert suffix_order(s).tolist() == sorted(range(len(s)), key=lambda k: s[k:].tolist())


@pytest.mark.parametrize("length, array", [(60, 1_000_000), (400, 1_000_000), (60, 100), (60, 5000)])
def test_cuts_match_brute_force(spark, length, array, monkeypatch):
    monkeypatch.setattr(repeats, "ARRAY_BYTES", array)
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    texts = [text(rng.choice([5, 300, 1500])) for _ in range(20)]
    for _ in range(60):  # passages of about the least length, within other text
        source, size = rng.choice(texts), rng.choice([length - 2, length, length + 1, length + 40, 3 * length])
        at = rng.randrange(max(1, len(source) - size))
        texts.append(text(rng.randrange(90)) + source[at : at + size] + text(rng.randrange(90)))
    texts += [texts[3], texts[3], None, "", "x" * 2000, "ab" * 700, "ab" * 900, text(length), "abc" * 300 + text(50)]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, name string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.cut_repeats(df, length=length).collect()}
    for k, want in enumerate(_slow(texts, length)):
        assert got[k] == want, (k, texts[k])
    assert repeats.cut_repeats(df.limit(0), length=length).count() == 0


def test_repeated_rows_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 1 << 20)
    rng = random.Random(3)
    long = "".join(rng.choice("abcdefgh") for _ in range(1_300_000))
    rows = [(1, "a" + long), (1, long[1_048_000:1_049_500]), (None, "copy " * 100), (None, "copy " * 100)]
    got = sorted((r.n_bytes, r.n_removed, r.n_spans) for r in repeats.cut_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect())
    assert got == [(500, 500, 1), (500, 500, 1), (1500, 1500, 1), (1_300_001, 1500, 1)]


def test_a_passage_with_many_variants_is_dealt_out(spark, monkeypatch):
    """No task compares all of them, and nothing is lost."""
    monkeypatch.setattr(repeats, "ARRAY_BYTES", 20_000)
    rng, largest = random.Random(5), []
    passage = "".join(rng.choice("abcdefgh ") for _ in range(900))
    texts = []
    for _ in range(250):
        changed = list(passage)
        for _ in range(rng.randrange(4)):
            changed[rng.randrange(900)] = rng.choice("xyz")
        texts.append("".join(changed[rng.randrange(250) : 900 - rng.randrange(250)]))
    compare = repeats._compare

    def watched(slices, length):
        largest.append(slices.groupBy("name").count().agg({"count": "max"}).first()[0])
        return compare(slices, length)

    monkeypatch.setattr(repeats, "_compare", watched)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.cut_repeats(df).collect()}
    assert got == dict(enumerate(_slow(texts, 400)))
    assert largest[0] < 125
