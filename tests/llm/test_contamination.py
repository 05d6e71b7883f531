"""Benchmark passages against a brute-force search over small made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlake.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _slow(text, items):
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        own = _words(item)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[k : k + size]:
                    hit.update(range(at, at + size))
                    names.add(name)
    return len(words), sorted(hit), sorted(str(n) for n in names if n is not None)


@pytest.mark.parametrize("pass_bytes", [300, 4_000_000])
def test_hits_match_brute_force(spark, pass_bytes, monkeypatch):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["the", "Of", "a-b", "é", "7", "x"]) for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate([3, 4, 9, 10, 11, 30, 30, 80])]
    items += [(3, items[5][1]), (None, text(25)), (20, None), (21, ""), (22, "?!"), (23, items[6][1])]
    docs = [text(rng.choice([0, 5, 40, 400])) for _ in range(60)]
    docs += ["new " + items[5][1].upper() + ", end", items[7][1][20:90], None, "", items[9][1], items[4][1], items[4][1]]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(docs)], "doc_id long, text string, hits string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.find(df, bench, pass_bytes=pass_bytes).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.n_words, r.hits, r["items"]) == _slow(docs[r.doc_id], items), docs[r.doc_id]


def test_a_text_longer_than_one_index_is_searched_whole(monkeypatch):
    monkeypatch.setattr(contamination, "SHARD_WORDS", 7)
    for seed in range(5, 20):
        rng = random.Random(seed)
        items = [(None, " ".join(rng.choice("abcd") for _ in range(n)).encode()) for n in (2, 3, 3, 9)]
        windows = contamination.Windows(items, 3)
        words = [rng.choice([0, 1, 1, 2, 2, 3, 3, 4, 4]) for _ in range(60)] + [0]
        found = {(int(k), int(at)) for k, at in zip(*windows.search(np.array(words, np.int32)), strict=True)}
        patterns = [[int(w) for w in row if w] for row in windows.table]
        assert found == {(k, at) for k, p in enumerate(patterns) for at in range(len(words)) if words[at : at + len(p)] == p}


def test_texts_of_one_repeated_word_are_searched():
    for period in (1, 2, 3):
        windows = contamination.Windows([(None, " ".join("abc"[k % period] for k in range(4)).encode())], 4)
        pattern = windows.table[0].tolist()
        for n in range(4, 40):
            words = [k % period + 1 for k in range(n)] + [0]
            _, at = windows.search(np.array(words, np.int32))
            assert sorted(at.tolist()) == [k for k in range(n) if words[k : k + 4] == pattern]


def test_a_table_of_one_repetitive_document(spark):
    docs = spark.createDataFrame([(1, "la " * 20)], "doc_id long, text string")
    found = contamination.find(docs, spark.createDataFrame([("song", "La, " * 12)], "item_id string, text string")).first()
    assert (found.n_words, found.hits, found["items"]) == (20, list(range(20)), ["song"])


def test_passages_are_cut_out(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"Before, {passage.title()}! After.", 0), (2, "clean text", 10), (3, passage, 5), (4, None, None)],
        "doc_id long, text string, n_chars long",
    ).withColumn("hits", F.lit("own"))
    bench = spark.createDataFrame([("q", passage)], "item_id string, text string")
    got = {r.doc_id: (r.text, r.n_chars) for r in contamination.cut_out(docs, bench).collect()}
    assert got == {1: ("Before, ! After.", 16), 2: ("clean text", 10), 4: (None, None)}
    assert {r.hits for r in contamination.cut_out(docs, bench).collect()} == {"own"}
    assert contamination.cut_out(docs.limit(0), bench).count() == 0
    assert contamination.cut_out(docs, bench.limit(0)).count() == 4
