"""Finds credentials in texts, also those that only their neighbours give away.

Assignments, access identifiers and long hexadecimal strings are reported wherever they stand. Two
weaker kinds are too common for that: bare 40-character keys and endpoint addresses. They are
reported only where a part that completes them lies in scope, that is, at most ``SCOPE`` code
points away. All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCOPE = 500
LEAST_VALUE = 6
# In order of report. Each kind's matches are the leftmost that don't overlap.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "key": r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"(?<![A-Za-z])(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\x00-\x20\"'<>]+",
}
KINDS = list(PATTERNS)
BASE = KINDS[:3]
# What has to be in scope of a weak part for it to be reported.
COMPLETED_BY = {"key": ["access"], "endpoint": ["assign", "access"]}


def _matches(text: Column, kind: str) -> Column:
    """Every match of a kind with the length of the text between it and the one before."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    long_enough = (lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= LEAST_VALUE) if kind == "assign" else lambda m: F.lit(True)
    measured = F.zip_with(found, gaps, lambda m, gap: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.length(gap).alias("gap"), F.length(m).alias("size"), long_enough(m).alias("valid")))
    # The text after the last match has no match of its own.
    return F.when(F.size(found) > 0, F.filter(measured, lambda x: x["size"].isNotNull()))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per input row: key, ``text_hash`` and ``spans``, an array of (start, kind, end).

    Positions count code points and ends are exclusive; spans are in order of start, then kind, and
    a kind is given by its place in ``KINDS``. Null and empty texts, and texts without credentials,
    have an empty array; repeated rows are searched each; an empty table gives no rows.
    """
    parts = F.flatten(F.array(*(F.coalesce(_matches(F.col("_text"), k), F.array()) for k in KINDS)))
    rows = docs.select(
        F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"), F.monotonically_increasing_id().alias("_row")
    ).select(key, "_row", F.xxhash64("_text").alias("text_hash"), F.posexplode_outer(parts).alias("_at", "_part"))
    rows = rows.select(key, "_row", "text_hash", "_at", "_part.*").repartition("_row")
    covered = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("_row", "kind").orderBy("_at"))
    rows = rows.select(key, "_row", "text_hash", "kind", (covered - F.col("size")).alias("start"), covered.alias("end"), "valid")
    # Both sides of the interval join lie in one sorted sequence: each part looks at the nearest
    # completing part before and after it, so no pairs are made.
    before = Window.partitionBy("_row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("_row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, 0)
    in_scope = F.lit(False)
    for weak, others in COMPLETED_BY.items():
        completes = F.col("valid") & F.col("kind").isin([KINDS.index(k) for k in others])
        near = (F.col("start") - F.max(F.when(completes, F.col("end"))).over(before) <= scope) | (
            F.min(F.when(completes, F.col("start"))).over(after) - F.col("end") <= scope
        )
        in_scope = in_scope | ((F.col("kind") == KINDS.index(weak)) & F.coalesce(near, F.lit(False)))
    reported = F.col("valid") & ((F.col("kind") < len(BASE)) | in_scope)
    span = F.when(reported, F.struct("start", "kind", "end"))
    return rows.withColumn("_span", span).groupBy("_row").agg(
        F.first(key).alias(key), F.first("text_hash").alias("text_hash"), F.array_sort(F.collect_list("_span")).alias("spans")
    ).drop("_row")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[removed]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mark``; other rows stay as they are.

    ``n_chars``, if there is such a column, follows the new text.
    """
    found = find(docs.select(key, text), key, text).where(F.size("spans") > 0).select(
        F.col(key).alias("_key"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")
    ).dropDuplicates(["_key", "_hash"])
    own_hash = F.xxhash64(F.coalesce(docs[text], F.lit("")))
    joined = docs.join(found, docs[key].eqNullSafe(F.col("_key")) & (own_hash == F.col("_hash")), "left")
    # Each span gives the clean text since the furthest end before it, so overlaps are cut once.
    furthest = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(
        "_spans",
        furthest,
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] < done["at"], done["text"]).otherwise(F.concat(
                done["text"], F.substring(docs[text], (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit(mark)
            )).alias("text"),
        ),
        lambda done: F.concat(done["text"], F.substring(docs[text], (done["at"] + 1).cast("int"), F.length(docs[text]))),
    )
    changed = F.col("_spans").isNotNull()
    new = {text: F.when(changed, clean).otherwise(docs[text])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(clean).cast(docs.schema["n_chars"].dataType)).otherwise(docs["n_chars"])
    return joined.select(*(new[c].alias(c) if c in new else docs[c] for c in docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the credentials in every document."""
    found = find(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(BASE))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
