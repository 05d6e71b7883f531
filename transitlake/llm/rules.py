"""Quality filtering by a learned decision list over text statistics.

The list is an ordered set of rules such as "symbols per word > 0.4 and words < 80: reject". It is
learned by sequential covering: a rule grows by the threshold that best separates what is left of
the rejected from the kept texts, is pruned on rows that it didn't grow on, and what it covers is
set aside before the next one. Every step is one small aggregation over the labelled statistics, of
which only counts by feature and bin reach the driver. Statistics, learning and verdicts use
built-in Spark functions alone.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.plans.workspace import checkpoint_root

BINS = 32
MAX_CONDITIONS = 3
LEAST_COVERED = 5  # rejected texts that a rule must cover on the rows it grows on
LEAST_PRECISION = 0.9  # share of rejected texts among those that a rule covers when it is pruned
SPACE = r"[\x20\x09-\x0D]"

# What rules may test, by name, as SQL over the columns of ``statistics``.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_per_word": "n_capitals / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
}
Condition = tuple[str, str, float]  # feature, ">" or "<=", threshold


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more in the text."""
    hashed = F.slice(F.transform(words, lambda w, k: F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2))), 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        again = _let(ordered, lambda o: F.filter(o, lambda x, k: F.coalesce(
            (k > 0) & (x["h"] == F.get(o, k - 1)["h"]), F.lit(False)) | F.coalesce(x["h"] == F.get(o, k + 1)["h"], F.lit(False))))
        starts = F.sort_array(F.transform(again, lambda x: x["k"]))
        steps = _let(starts, lambda s: F.transform(s, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - at, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    return _let(hashed, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, statistics of type bigint) of every row, over its whole text.

    Words are what ASCII white space separates. Null and empty texts count 0 everywhere, repeated
    rows are counted each, and an empty table gives no rows.
    """
    value = F.coalesce(F.col("_text"), F.lit(""))
    words = F.filter(F.split(value, SPACE + "+", -1), lambda w: w != "")
    lines = F.filter(F.split(value, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_word = _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.aggregate(w, F.lit(0), lambda total, x: total + F.length(x)).alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).alias("n_distinct_words"),
    ))
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counts = docs.select(key, F.col(text).alias("_text")).select(
        key,
        by_word.alias("_words"),
        by_line.alias("_lines"),
        F.regexp_count(value, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(value, F.lit(r"[!?:;=/\\^~]")).alias("n_marks"),
        F.regexp_count(value, F.lit("[A-Z]")).alias("n_capitals"),
    ).select(key, "_words.*", "_lines.*", "n_symbols", "n_marks", "n_capitals")
    return counts.select(key, *(F.col(c).cast("bigint") for c in counts.columns if c != key))


def _holds(conditions: list[Condition]) -> Column:
    """All conditions of a rule, as one column."""
    held = F.lit(True)
    for feature, side, threshold in conditions:
        value = F.expr(FEATURES[feature])
        held = held & (value > threshold if side == ">" else value <= threshold)
    return held


def _gain(bad: float, good: float, all_bad: float, all_good: float) -> float:
    """How much surer a condition makes that a text is bad, times the bad texts it keeps."""
    return bad * (log2(bad / (bad + good)) - log2(all_bad / (all_bad + all_good))) if bad else 0.0


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> list[Condition]:
    """Add the best threshold again and again, until no kept text is covered or nothing is gained."""
    rule: list[Condition] = []
    bins = F.explode(F.array(*(
        F.struct(F.lit(name).alias("feature"), sum((F.expr(FEATURES[name]) > c).cast("int") for c in cuts[name]).alias("bin")) for name in cuts if cuts[name]
    ))).alias("_")
    while len(rule) < MAX_CONDITIONS:
        counted = rows.where(_holds(rule)).select("bad", bins).groupBy("_.feature", "_.bin").agg(
            F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")
        ).collect()
        best, chosen = 0.0, None
        for name in cuts:
            own = [r for r in counted if r.feature == name]
            total = [sum(r[side] for r in own) for side in ("bad", "good")]
            for k, cut in enumerate(cuts[name]):
                above = [sum(r[side] for r in own if r.bin > k) for side in ("bad", "good")]
                for side, (bad, good) in ((">", above), ("<=", [total[0] - above[0], total[1] - above[1]])):
                    gain = _gain(bad, good, *total) if bad >= LEAST_COVERED else 0.0
                    if gain > best + 1e-9:
                        best, chosen = gain, (name, side, cut)
        if not chosen:
            break
        rule.append(chosen)
    return rule


def _prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], float]:
    """The beginning of a rule that does best on rows it didn't grow on, and its precision there."""
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    sums = [F.sum(F.when(_holds(start), side)) for start in starts for side in (F.col("bad"), 1 - F.col("bad"))]
    found = [x or 0 for x in rows.agg(*sums).first()]
    scored = [((bad - good) / (bad + good + 1), bad / (bad + good or 1), start) for bad, good, start in zip(found[::2], found[1::2], starts)]
    _, precision, start = max(scored, key=lambda x: (x[0], -len(x[2])))
    return start, precision


def learn(labelled: DataFrame) -> list[list[Condition]]:
    """An ordered list of rules that reject texts, from rows of ``statistics`` with ``bad`` (0 or 1).

    Without rows of both kinds there are no rules, and every text is kept.
    """
    rows = labelled.where(F.col("bad").isin(0, 1))
    shares = [k / BINS for k in range(1, BINS)]
    points = rows.agg(*(F.percentile_approx(F.expr(v), shares, 10_000).alias(n) for n, v in FEATURES.items())).first()
    cuts = {name: sorted(set(points[name] or [])) for name in FEATURES}
    fold = F.pmod(F.xxhash64(*labelled.columns), F.lit(3))
    growing, pruning = rows.where(fold > 0), rows.where(fold == 0)
    rules: list[list[Condition]] = []
    while any(cuts.values()) and (rule := _grow(growing, cuts)):
        rule, precision = _prune(pruning, rule)
        if precision < LEAST_PRECISION:
            break
        rules.append(rule)
        growing, pruning = growing.where(~_holds(rule)), pruning.where(~_holds(rule))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The list as one conditional expression: the number of the first rule that holds, else null."""
    found = F.lit(None).cast("int")
    for at, rule in reversed(list(enumerate(rules))):
        found = F.when(_holds(rule), at).otherwise(found)
    return found


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, the basic checks, and whether these and the learned rules keep it."""
    checkpoint_root(spark)
    counted = statistics(spark.read.parquet(f"{folder}/documents.parquet")).checkpoint()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("bad"))
    labelled = counted.join(labels, "doc_id").drop("doc_id").checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rule = verdict(learn(labelled))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rule.isNull()).alias("kept"), rule.alias("rejected_by"),
    )
