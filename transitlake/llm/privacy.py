"""Finds personal data in texts, and the terms that give it away.

Addresses, cards and phone numbers are found by their form. Each distinct one is an entity to be
protected. A term near an entity reveals it if reading the term leaves almost no doubt about it: over
the whole corpus, nearly all texts with the term hold the entity beside it. That is measured in bits:
what a term tells about an entity is log2(p(both) / (p(term) p(entity))), and what it leaves open is
-log2(p(entity | term)). Terms that leave little open are removed wherever they stand, those that
leave somewhat more are generalised.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.texts import map_texts
from transitlake.operators.joins import lookup_join, rows_if_small
from transitlake.plans.workspace import checkpoint_root

KINDS = ["email", "ip", "card", "phone", "term", "general"]
BASE = KINDS[:4]
NEAR = 100  # code points on either side of an entity in which terms are looked for
LEAST_TEXTS = 3  # different surroundings in which a term has to stand by an entity
TOLD = 2.0  # bits that a term has to tell about an entity
LEFT_OPEN = {"term": 0.25, "general": 1.0}  # bits that a term of each kind leaves open at most

# Possessive, so that each pattern reads a text once however long its runs are.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPANS = T.ArrayType(T.StructType([T.StructField(c, T.IntegerType()) for c in ("kind", "start", "end")]))
Span = tuple[int, int, int]


def _emails(text: str) -> Iterable[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = at + 1
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def personal_data(text: str) -> list[Span]:
    """(kind, start, end) of everything that has the form of personal data, by kind, then start."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if _is_ip(m[0])]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _without(text: str, spans: Iterable[Span]) -> str:
    """The text with blanks in place of spans."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if end > at:
            parts += [text[at : max(at, start)], " " * (end - max(at, start))]
            at = end
    return "".join(parts) + text[at:]


def _with_surroundings() -> Callable[[bytes], tuple]:
    """For each text its personal data, and for each entity a digest and the words around it."""

    def found(raw: bytes) -> tuple:
        text = raw.decode()
        spans = personal_data(text)
        if not spans:
            return [], []
        other, near = _without(text, spans), {}
        for kind, start, end in spans:
            value = text[start:end].lower() if kind < 2 else _digits(text[start:end])
            before, after = other[max(0, start - NEAR) : start], other[end : end + NEAR]
            # Words cut at the outer ends aren't words of the text.
            before = before if start <= NEAR else before.partition(" ")[2]
            after = after if end + NEAR >= len(text) else after.rpartition(" ")[0]
            near.setdefault(blake2b(f"{kind}{value}".encode(), digest_size=16).digest(), []).extend((before, after))
        return [dict(zip(("kind", "start", "end"), s)) for s in spans], [{"entity": e, "text": " ".join(t)} for e, t in near.items()]

    return found


def _words(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(text, BETWEEN_WORDS, -1)), lambda w: w != "")


def revealing_terms(near: DataFrame, texts: DataFrame) -> DataFrame:
    """(term, kind) of the terms that give an entity away, in lower case; kind is a place in ``KINDS``.

    ``near`` has an ``entity`` and the ``near`` text around it for every text that holds it, ``texts``
    every ``text``. Counts are of texts, all of them. Where most texts around an entity are copies of
    each other, they are one surrounding.
    """
    near = near.select("entity", _words(F.lower("near")).alias("words"))
    around = near.select("entity", F.xxhash64(F.array_sort("words")).alias("surrounding"), F.explode("words").alias("term"))
    together = around.groupBy("entity", "term", "surrounding").agg(F.count(F.lit(1)).alias("n")).groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("surroundings"), F.sum("n").alias("n_both")
    ).where(F.col("surroundings") >= LEAST_TEXTS)
    entities = near.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    # Words are counted before they meet the terms, so a frequent one is a row per task.
    counted = texts.select(F.explode(_words(F.lower("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    both = together.join(entities, "entity").join(counted, "term")
    n_all = texts.agg(F.count(F.lit(1))).scalar()
    told = F.log2(F.col("n_both") * n_all / (F.col("n_entity") * F.col("n_term")))
    left_open = F.log2(F.col("n_term") / F.col("n_both"))
    kind = F.lit(None).cast("int")
    for name, most in reversed(LEFT_OPEN.items()):
        kind = F.when(left_open <= most, KINDS.index(name)).otherwise(kind)
    return both.where(told >= TOLD).select("term", kind.alias("kind")).where("kind is not null").groupBy("term").agg(F.min("kind").alias("kind"))


@F.udf(returnType=SPANS, useArrow=True)
def _places(text: str, spans: list, terms: list) -> list:
    """Where the terms stand outside of personal data."""
    kinds = {t["word"]: t["kind"] for t in terms}
    left = _without(text, [(s["kind"], s["start"], s["end"]) for s in spans])
    return sorted((kinds[m[0]], *m.span()) for m in WORD.finditer(left) if m[0] in kinds)


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: key, ``text_hash`` and ``spans``, an array of (kind, start, end).

    Positions count code points and ends are exclusive; spans are in order of kind, which is a place
    in ``KINDS``, then start. Null and empty texts have an empty array; repeated rows are searched
    each; other columns play no part, and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    base = map_texts(rows, _with_surroundings, f"spans {SPANS.simpleString()}, near array<struct<entity:binary,text:string>>", ("key", "text_hash")).checkpoint()
    near = base.select(F.explode("near").alias("_")).select("_.entity", F.col("_.text").alias("near"))
    terms = revealing_terms(near, rows).checkpoint()
    held = rows.select("key", "text_hash", F.explode(_words(F.col("text"))).alias("word"))
    n_terms = rows_if_small(terms, "term")
    held = lookup_join(held, terms, F.lower("word") == F.col("term"), small_rows=n_terms)
    same_row = ["_key", "_hash"]
    holding = held.groupBy(F.col("key").alias("_key"), F.col("text_hash").alias("_hash")).agg(F.collect_set(F.struct("word", "kind")).alias("_terms")).checkpoint()
    n_holding = rows_if_small(holding.select(F.array_join("_terms.word", "").alias("words")), "words")
    matches = F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash"))
    # Texts are read again only where they hold such terms.
    spans = base.select("key", "text_hash", F.col("spans").alias("_base"))
    known = lookup_join(spans, holding, matches, small_rows=n_holding).dropDuplicates(same_row).select(*same_row, "_base", "_terms").checkpoint()
    placed = lookup_join(rows, known, matches, small_rows=n_holding).select(*same_row, _places("text", "_base", "_terms").alias("_more")).dropDuplicates(same_row)
    return spans.join(placed, matches, "left").select(
        F.col("key").alias(key), "text_hash", F.concat("_base", F.coalesce("_more", F.array().cast(SPANS))).alias("spans")
    )


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


@F.udf(returnType=T.StringType(), useArrow=True)
def _rewritten(text: str, spans: list) -> str:
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            word = text[s["start"] : s["end"]]
            parts += [text[at : s["start"]], generalised(word) if KINDS[s["kind"]] == "general" else f"[{KINDS[s['kind']]}]"]
        at = max(at, s["end"])
    return "".join(parts) + text[at:]


def generalised(word: str) -> str:
    """A broader form: numbers keep the first half of their digits, other words only say what they are."""
    if word.isdigit():
        return word[: len(word) // 2] + "x" * (len(word) - len(word) // 2)
    return "[name]" if word[:1].isupper() else "[word]"


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing terms replaced by their kind or generalised.

    Other rows stay as they are, null texts included; ``n_chars``, if there is such a column, follows
    the new text.
    """
    found = find(docs, key, text).where(F.size("spans") > 0).select(F.col(key).alias("_key"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    found = found.dropDuplicates(["_key", "_hash"])
    whole = F.struct(*docs.columns).alias("_row")
    rows = docs.select(whole, F.col(key).alias("_own_key"), F.col(text).alias("_text"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_own_hash"))
    joined = rows.join(found, F.col("_own_key").eqNullSafe(F.col("_key")) & (F.col("_own_hash") == F.col("_hash")), "left").select("_row", "_text", "_spans").checkpoint()
    clean = joined.where("_spans is null").select("_row.*")
    changed = joined.where("_spans is not null").select("_row", _rewritten("_text", "_spans").alias("_text"))
    new = {text: F.col("_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType)
    return clean.unionByName(changed.select(*(new.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns)))


def document_privacy(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data and the revealing terms in every document."""
    found = find(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == BASE.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(BASE))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
