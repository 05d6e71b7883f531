"""Text statistics against a plain count, and rules learned from made-up labels."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from transitlake.llm import rules


def _slow(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    many = Counter(grams)
    covered = {k + j for k, g in enumerate(grams) if many[g] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(covered)


def test_statistics_match_a_plain_count(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "b", "é", "😀", "#", " ", " ", "\n", "\x0b", "\xa0"]) for _ in range(rng.choice([0, 2, 9, 90]))) for _ in range(200)]
    texts += [None, "", "\n\n", "x " * 20_000, "a b c a b c", "a a a a", "a b c d a b c"]
    df = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for r in rules.statistics(df).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _slow(texts[r.doc_id]), texts[r.doc_id]
    assert rules.statistics(df.limit(0)).count() == 0


def test_rules_separate_labelled_statistics(spark):
    rng = random.Random(1)
    names = "n_words word_chars n_symbols n_marks n_capitals n_dup_lines n_lines n_repeat_words n_distinct_words".split()
    rows = []
    for k in range(3000):
        n, symbols, dup = rng.randrange(50, 900), rng.random() * 0.5, rng.randrange(10)
        bad = int(symbols > 0.4 or dup >= 8 and n < 400)
        rows.append((n, 5 * n, int(symbols * n), 3, 9, dup, 10, 0, n // 2, bad))
    df = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in names) + ", bad int")
    found = rules.learn(df)
    right = df.where((rules.verdict(found).isNotNull()).cast("int") == F.col("bad")).count()
    assert found and right > 0.97 * len(rows), found
    assert rules.learn(df.where("bad = 0")) == [] and rules.learn(df.limit(0)) == []
