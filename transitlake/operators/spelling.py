"""Labels that are typing errors of others, found without comparing every label with every other.

Two labels within a few typing errors of each other share nearly all of their two-letter pieces, so
they share one of the few rarest pieces of each. Only labels that do are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHORT, LONG = 4, 8  # characters that a label needs for one typing error, and for two
PIECE = 2
# Each error changes at most PIECE pieces, so labels within two errors share one of this many.
RAREST = 2 * PIECE + 1
TIMES_AS_FREQUENT = 10  # how much more frequent the right spelling has to be


def _pieces(label: Column) -> Column:
    framed = F.concat(F.lit("^"), label, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(label) + 1), lambda at: F.substr(framed, at, F.lit(PIECE)))


def label_uses(trips: DataFrame, columns: list[str], n_copies: str | None = None) -> DataFrame:
    """(label, uses): how often each label stands in one of the columns."""
    uses = F.sum(F.col(n_copies) if n_copies else F.lit(1)).cast("bigint")
    labels = trips.select(F.explode(F.array(*columns)).alias("label"), *([n_copies] if n_copies else []))
    return labels.where("label is not null").groupBy("label").agg(uses.alias("uses"))


def misspelt_labels(labels: DataFrame) -> DataFrame:
    """(label, uses, meant, meant_uses, errors) for each label that is probably a typing error.

    ``meant`` is at most two errors away (one below ``LONG`` characters), where an error is a missing,
    added or wrong character, and at least ``TIMES_AS_FREQUENT`` times as frequent. The fewest errors
    decide, then the larger number of uses, then binary order. Numbers tell labels apart and have to
    agree; case plays no part. Labels shorter than ``SHORT`` characters are left alone.
    """
    known = labels.where(F.length("label") >= SHORT).select(
        "label", "uses", F.lower("label").alias("lower"), F.trim(F.regexp_replace("label", "[^0-9]+", " ")).alias("numbers")
    )
    each = Window.partitionBy("label", "piece").orderBy("piece")
    pieces = known.select("*", F.explode(_pieces(F.col("lower"))).alias("piece")).withColumn("copy", F.row_number().over(each))
    frequency = pieces.groupBy("piece", "copy").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("n", "piece", "copy"))
    rare = pieces.join(frequency, ["piece", "copy"]).withColumn("rank", rank).where(F.col("rank") <= RAREST).drop("n", "rank")
    right = rare.select("numbers", "piece", "copy", *(F.col(c).alias(f"meant_{c}") for c in ("label", "uses", "lower")))
    pairs = rare.join(right, ["numbers", "piece", "copy"]).where(F.col("meant_uses") >= TIMES_AS_FREQUENT * F.col("uses"))
    allowed = F.when(F.least(F.length("lower"), F.length("meant_lower")) >= LONG, 2).otherwise(1)
    errors = F.levenshtein("lower", "meant_lower", 2)
    found = pairs.select("label", "uses", "meant_label", "meant_uses", errors.alias("errors"), allowed.alias("allowed")).where(
        "errors between 1 and allowed"
    )
    best = F.min(F.struct("errors", (-F.col("meant_uses")).alias("order"), "meant_label"))
    return found.groupBy("label", "uses").agg(best.alias("_")).select(
        "label", "uses", F.col("_.meant_label").alias("meant"), (-F.col("_.order")).alias("meant_uses"), "_.errors"
    )


def with_meant_labels(trips: DataFrame, misspelt: DataFrame, columns: list[str]) -> DataFrame:
    """``trips`` with the labels that were meant in place of misspelt ones."""
    for column in columns:
        meant = misspelt.select(F.col("label").alias("_label"), F.col("meant").alias("_meant"))
        trips = trips.join(meant, F.col(column) == F.col("_label"), "left").withColumn(column, F.coalesce("_meant", column)).drop("_label", "_meant")
    return trips
