"""Finds passages of benchmark items in training documents, and cuts them out.

Items are cut into windows of consecutive words. Each task holds a shard of the documents, indexes
the words that benchmark items use too (all others are breaks that no window spans) and searches
the windows backwards through an FM-index. Occurrences are merged word by word.

Only benchmark items are sent to the tasks: up to ``PASS_BYTES`` of text at once, and a larger
benchmark in several passes over the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from transitlake.llm.fmindex import FmIndex
from transitlake.llm.texts import WORD_BYTES

WINDOW = 10
PASS_BYTES = 4_000_000
SHARD_WORDS = 400_000  # words of whole documents that are searched together, and one index's size
FOUND = "n_words bigint, hits array<int>, items array<string>"
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Windows:
    """The distinct windows of some items, as word numbers padded with 0 in front, and their owners."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        self.number: dict[bytes, int] = {}
        rows, owner = [], []
        for at, (_, text) in enumerate(items):
            words = [self.number.setdefault(w, len(self.number) + 1) for w in text.translate(WORD_BYTES).split()]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                rows.append([0] * (window - size) + words[start : start + size])
                owner.append(at)
        table = np.array(rows, np.int64).reshape(-1, window)
        self.table, back = np.unique(table, axis=0, return_inverse=True)
        self.size = np.count_nonzero(self.table, axis=1)
        self.names = [name for name, _ in items]
        pairs = np.unique(np.stack([back.ravel(), np.array(owner, np.int64)]), axis=1)
        self.owner, self.owned_from = pairs[1], np.searchsorted(pairs[0], np.arange(len(self.table) + 1))

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, position) of every occurrence in word numbers that end with a break."""
        if not len(self.table):
            return np.zeros((2, 0), np.int64)
        # A stretch between breaks that is shorter than every window can't hold one.
        length = np.diff(np.flatnonzero(words == 0), prepend=-1)
        place = np.flatnonzero(np.repeat(length > self.size.min(), length))
        found = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(place), SHARD_WORDS):
            part = place[start : start + SHARD_WORDS + self.table.shape[1] - 1]
            # A part may end within a text; the index needs a break there too.
            window, at = FmIndex(np.append(words[part], 0), len(self.number)).find(self.table)
            found.append(np.stack([window, part[at]]))
        return np.concatenate(found, axis=1)


def _search_pass(rows: DataFrame, windows: Windows, text: str, cut: bool) -> DataFrame:
    """Add what one pass's windows hit to the ``hits`` and ``items`` found before.

    With ``cut``, texts are returned without all that was hit.
    """
    sent = rows.sparkSession.sparkContext.broadcast(windows)
    arrow = to_arrow_schema(rows.schema)
    text_at, hits_at = rows.columns.index(text), len(rows.columns) - 2

    def shard(batch: pa.RecordBatch, words: list[np.ndarray]) -> pa.RecordBatch:
        own = sent.value
        end = np.cumsum([len(w) for w in words])  # each document's numbers end with a break
        start = np.append(0, end[:-1])
        window, at = own.search(np.concatenate(words))
        change = np.zeros(end[-1] + 1, np.int32)
        np.add.at(change, at, 1)
        np.add.at(change, at + own.size[window], -1)
        hit = np.cumsum(change) > 0
        doc = np.searchsorted(end, at, side="right")
        pairs = np.unique(np.stack([doc, window]), axis=1)
        items: list[set] = [set(v or ()) for v in batch.column(hits_at + 1).to_pylist()]
        for d, w in pairs.T.tolist():
            items[d].update(own.owner[own.owned_from[w] : own.owned_from[w + 1]].tolist())
        before = batch.column(hits_at)
        for d in np.flatnonzero(before.value_lengths().fill_null(0).to_numpy()):
            hit[start[d] + np.array(before[d].as_py())] = True
        flat = np.flatnonzero(hit)
        bounds = np.append(np.searchsorted(flat, start), len(flat)).astype(np.int32)
        numbers = (flat - np.repeat(start, np.diff(bounds))).astype(np.int32)
        names = [sorted({own.names[i] if isinstance(i, int) else i for i in v} - {None}) for v in items]
        columns = batch.columns[: hits_at - 1]
        if cut and len(flat):
            texts = columns[text_at].to_pylist()
            for d in np.flatnonzero(np.diff(bounds)):
                texts[d] = without_words(texts[d], numbers[bounds[d] : bounds[d + 1]].tolist())
            columns[text_at] = pa.array(texts, pa.string())
        columns += [
            pa.array(end - start - 1, pa.int64()),
            pa.ListArray.from_arrays(pa.array(bounds), pa.array(numbers)),
            pa.array(names, pa.list_(pa.string())),
        ]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.number.get
        for batch in batches:
            words, held, first = [], 0, 0
            for k in range(batch.num_rows):
                found = (batch.column(text_at)[k].as_py() or "").encode().translate(WORD_BYTES).split()
                words.append(np.array([number(w, 0) for w in found] + [0], np.int32))
                held += len(found) + 1
                if held >= SHARD_WORDS or k + 1 == batch.num_rows:
                    yield shard(batch.slice(first, k + 1 - first), words)
                    words, held, first = [], 0, k + 1

    return rows.mapInArrow(run, rows.schema)


def find(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    item_key: str = "item_id",
    text: str = "text",
    pass_bytes: int = PASS_BYTES,
    cut: bool = False,
) -> DataFrame:
    """The rows of ``docs`` with three more columns about the benchmark passages in their text.

    ``n_words`` counts words (letters, digits and non-ASCII characters, A-Z lower-cased), ``hits``
    numbers those inside a window of any item, from 0, and ``items`` names the items found. An item
    shorter than a window is one window; null and empty texts, of documents and items, hold no
    words. Items without an id count as hits but aren't named; repeated ids are named once. Columns
    of ``docs`` that bear one of the three names are replaced. With ``cut``, texts come back without
    the words hit.
    """
    items = benchmark.select(F.col(item_key).cast("string").alias("name"), F.col("text").cast("binary").alias("text"))
    items = items.where(F.octet_length("text") > 0)
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes + 1
    schema = T.StructType.fromDDL(FOUND)
    rows = docs.drop(*schema.names).withColumns({f.name: F.lit(None).cast(f.dataType) for f in schema})
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == k)
        rows = _search_pass(rows, Windows([(r.name, bytes(r.text)) for r in part.collect()], window), text, cut and k == passes - 1)
    return rows


def without_words(value: str, hits: Sequence[int]) -> str:
    """The text without the numbered words; what lies between two of them in a row goes too."""
    words = [m.span() for m in WORD.finditer(value)]
    kept, at = [], 0
    spans: list[list[int]] = []
    for k in hits:
        if spans and spans[-1][1] == k:
            spans[-1][1] = k + 1
        else:
            spans.append([k, k + 1])
    for first, last in spans:
        kept.append(value[at : words[first][0]])
        at = words[last - 1][1]
    return "".join(kept) + value[at:]


def cut_out(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every benchmark passage removed from the texts; clean rows stay as they are.

    A document that holds nothing but passages is left out. ``n_chars``, if there is such a column,
    follows the new text.
    """
    own = docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns})
    found = find(own, benchmark, text=f"_own_{text}", cut=True, **options)
    hit = F.size("hits") > 0
    new = {c: F.col(f"_own_{c}") for c in docs.columns}
    if "n_chars" in new:
        length = F.length(new[text]).cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(hit, length).otherwise(new["n_chars"])
    return found.where(~hit | (F.size("hits") < F.col("n_words"))).select(*(v.alias(c) for c, v in new.items()))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies inside 10-word windows of benchmark items, and which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
