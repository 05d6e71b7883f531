"""Proofs of rows against plain trees."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from transitlake.llm import merkle


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves):
    """The top of a plain tree, and the siblings of each leaf on the way there."""
    level, siblings, above = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for leaf, at in enumerate(above):
            run = range(at - at % 2, min(at - at % 2 + 2, len(level)))
            siblings[leaf] += [level[k] for k in run if k != at]
        above = [at // 2 for at in above]
        level = [_h(*level[k : k + 2]) for k in range(0, len(level), 2)]
    return level[0], siblings


def _expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, _leaf(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, upper = _tree([trees[g][0] for g in names])
    return sorted(
        (key if known else -1, leaf, trees[g][0], root, _h(*own, *upper[at]))
        for at, g in enumerate(names) for (known, key, leaf), own in zip(sorted(groups[g]), trees[g][1])
    )


def _leaves(spark, rows):
    df = spark.createDataFrame(rows, "id long, lang string, text string, root int, lo string")
    return df.withColumn("digest", merkle.leaf_digest(*(F.col(c) for c in df.columns)))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 33, None: 1}, {"en": 1100, "é": 64, "z": 3, "": 32, None: 5}])
def test_proofs_equal_those_of_plain_trees(spark, sizes):
    rows = [(k * 7 % n, lang, None if k % 5 == 0 else "é" * (k % 11), 1, "x") for lang, n in sizes.items() for k in range(n)]
    rows += [(None, "en", "", None, None), (3, "en", "again", 2, "x"), (3, "en", "again", 2, "x"), (4, "en", "long " * 50_000, 2, "x")]
    proven = merkle.prove(_leaves(spark, rows), "lang", "id")
    folded = merkle.folded(F.col("digest"), F.col("steps"))
    got = proven.select(F.coalesce("id", F.lit(-1)), "digest", "subroot", "root", merkle.proof_digest(F.col("steps")), folded).collect()
    assert sorted(tuple(r)[:5] for r in got) == _expected(rows)
    assert all(r[5] == r[3] for r in got)


def test_a_changed_row_no_longer_fits(spark):
    proven = merkle.prove(_leaves(spark, [(k, "en", "t", 1, "x") for k in range(40)]), "lang", "id")
    wrong = merkle.leaf_digest(F.col("id"), F.col("lang"), F.lit("changed"))
    assert proven.where(merkle.folded(wrong, F.col("steps")) == F.col("root")).count() == 0


def test_an_empty_table_has_no_proofs(spark):
    assert merkle.prove(_leaves(spark, []), "lang", "id").count() == 0
