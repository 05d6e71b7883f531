"""Removes long passages that occur more than once in a corpus, byte for byte.

A byte goes if a string of ``length`` bytes around it starts anywhere else too. Equal strings are
neighbours in a suffix array. One array of a whole corpus would have to be sorted across the cluster
many times over, so strings are first dealt out such that equal ones meet, and each task builds
suffix arrays of its own by the difference-cover method.

1. A string belongs to the position within it whose next bytes hash lowest; equal strings have it at
   the same place. Strings in a row with the same such position form a stretch, named by these bytes.
2. A name that occurs once has no repeated strings. A stretch whose bytes all occur twice is repeated
   as a whole. Of the other names, near the ends of repeated passages, one stretch of each kind goes
   on.
   Where these are too many for one task, they are dealt out further by place and content.
3. Tasks sort the suffixes of these and compare adjacent prefixes.
4. What is repeated is joined to the texts again and cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.suffixes import prefix_fingerprints, repeated_starts
from transitlake.llm.texts import map_texts
from transitlake.plans.workspace import checkpoint_root

LENGTH = 400
ARRAY_BYTES = 1_000_000  # text of one suffix array; one name may take it to twice that
GRAM = 32  # bytes that name a sampled position
RANGES = 8  # into which the strings of a frequent name are dealt by the sampled position's place in them
CHUNK = 1 << 20  # strings of one text that are sampled at once
PLACE = CHUNK * 2 - 1
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def stretches(text: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(first string, number of strings, sampled position, its name, digest of all bytes) in order."""
    window = length - GRAM + 1
    for base in range(0, len(text) - length + 1, CHUNK):
        part = text[base : base + CHUNK + length - 1]
        eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(part, np.uint8), 8)
        eight = np.ascontiguousarray(eight).view(np.uint64).ravel()
        grams = len(part) - GRAM + 1
        name = np.zeros(grams, np.uint64)
        for k in range(4):
            name = (name ^ eight[8 * k : 8 * k + grams]) * MIX[k]
            name ^= name >> np.uint64(29)
        # The lowest hash, at its first place: the place is kept in the low bits.
        order = (name & ~np.uint64(PLACE)) | np.arange(grams, dtype=np.uint64)
        blocks = np.full(-(-grams // window) * window, np.iinfo(np.uint64).max, np.uint64)
        blocks[:grams] = order
        blocks = blocks.reshape(-1, window)
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        strings = grams - window + 1
        sampled = (np.minimum(after[:strings], before[window - 1 : window - 1 + strings]) & np.uint64(PLACE)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, sampled[1:] != sampled[:-1]])
        count = np.diff(np.append(first, strings))
        for at, n, place, gram in zip(first.tolist(), count.tolist(), sampled[first].tolist(), name[sampled[first]].view(np.int64).tolist()):
            yield base + at, n, base + place, gram, xxhash.xxh3_128_digest(part[at : at + n + length - 1])


def _packed(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _sample(texts: DataFrame, length: int) -> DataFrame:
    """One row for every stretch of every text."""
    names = ["_row", "start", "n", "place", "name", "all"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for found in stretches(text.as_py(), length):
                    held.append((row, *found))
                if len(held) > 20_000:
                    yield _packed(held, types, names)
                    held = []
        yield _packed(held, types, names)

    return texts.where(F.octet_length("_text") >= length).mapInArrow(run, "_row bigint, start bigint, n int, place bigint, name bigint, all binary")


def _dealt(length: int) -> Column:
    """The parts of a stretch that may be compared apart: each part's strings, and bytes that all of these hold.

    Equal strings have the sampled position at the same place. Strings with it in one range of places
    overlap in most of their bytes, so equal ones also agree in ``shared`` bytes from ``common`` on.
    """
    wide = -(-(length - GRAM + 1) // RANGES)

    def part(k: Column) -> Column:
        last = F.col("place") - k * wide
        low, high = F.greatest("start", last - wide + 1), F.least(F.col("start") + F.col("n") - 1, last)
        return F.struct(low.alias("start"), (high - low + 1).cast("int").alias("n"), last.alias("common"), F.lit(length - wide + 1).alias("shared"))

    return F.filter(F.transform(F.sequence(F.lit(0), F.lit(RANGES - 1)), part), lambda p: p["n"] > 0)


def _compare(slices: DataFrame, length: int) -> DataFrame:
    """Strings that occur twice among slices of one name, as (_row, start, n).

    Names are taken together until they fill a suffix array. A part of a frequent name that would still
    need a far larger one is compared by the fingerprints of its strings alone, which take less memory.
    """
    names, types = ["_row", "start", "n"], [pa.int64(), pa.int64(), pa.int32()]

    def repeated(group: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
        count = np.array([len(data) - length + 1 for _, _, data in group])
        if sum(len(data) for _, _, data in group) <= 2 * ARRAY_BYTES:
            text = np.frombuffer(b"".join(data for _, _, data in group), np.uint8)
            first = np.cumsum(count + length - 1) - (count + length - 1)
            starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            twice = repeated_starts(text, starts, length)
        else:
            prefixes = np.concatenate([prefix_fingerprints(np.frombuffer(data, np.uint8), length) for _, _, data in group])
            _, back, copies = np.unique(prefixes, return_inverse=True, return_counts=True)
            twice = copies[back] > 1
        for (row, start, _), end, n in zip(group, np.cumsum(count).tolist(), count.tolist(), strict=True):
            own = np.flatnonzero(np.diff(np.r_[False, twice[end - n : end], False].astype(np.int8)))
            for low, high in zip(own[::2].tolist(), own[1::2].tolist()):
                yield row, start + low, high - low

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size, last = [], 0, None
        for batch in batches:
            for name, row, start, data in zip(*(batch.column(k) for k in range(4))):
                if name != last and size > ARRAY_BYTES:
                    yield _packed(list(repeated(group)), types, names)
                    group, size = [], 0
                last = name
                group.append((row.as_py(), start.as_py(), data.as_py()))
                size += len(group[-1][2])
        if group:
            yield _packed(list(repeated(group)), types, names)

    return slices.repartition("name").sortWithinPartitions("name").mapInArrow(run, "_row bigint, start bigint, n int")


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, _row, _text): rows that equal in key and text have the same ``_row`` and the same repeats."""
    value = F.coalesce(F.col(text), F.lit(""))
    return docs.select(key, F.xxhash64(F.col(key).cast("string"), value).alias("_row"), value.cast("binary").alias("_text"))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(_row, start, n) of repeated strings: ``n`` strings in a row from byte ``start`` of a text."""
    texts = _texts(docs, key, text)
    sampled = _sample(texts.drop(key), length).checkpoint()
    # Most names occur once; all further steps leave those out. Names are stored before they are
    # joined, as Spark splits a frequent one only if both sides come straight from a shuffle.
    again = sampled.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("name").checkpoint()
    sampled = sampled.join(again, "name").checkpoint()
    kinds = sampled.groupBy("name", "all").agg(
        F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("_row", "start", "n", "place"))
    )
    whole = sampled.join(kinds.where("copies > 1").select("all"), "all", "left_semi").select("_row", "start", "n")
    # A stretch of its own may still share strings with others of its name: one of each kind is compared.
    partly = kinds.groupBy("name").agg(
        F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least"), (F.sum(F.col("n") + length - 1) > ARRAY_BYTES).alias("frequent")
    )
    unsure = kinds.join(partly.where("kinds > 1 and least = 1").select("name", "frequent").checkpoint(), "name")
    alone = F.array(F.struct("start", "n", F.lit(0).cast("bigint").alias("common"), F.lit(0).alias("shared")))
    parts = unsure.select("_row", "name", F.explode(F.when(F.col("frequent"), _dealt(length)).otherwise(alone)).alias("_")).select("_row", "name", "_.*")
    wanted = parts.groupBy("_row").agg(F.collect_list(F.struct("name", "start", "n", "common", "shared")).alias("wanted"))
    # The key isn't needed here, but with it this shuffle of the texts equals that of ``cut_repeats``,
    # and Spark does it once.
    agreed = F.xxhash64("o.name", F.expr("substring(_text, int(o.common) + 1, o.shared)"))
    slices = texts.join(wanted, "_row").select(key, "_row", "_text", F.explode("wanted").alias("o")).select(
        F.when(F.col("o.shared") > 0, agreed).otherwise(F.col("o.name")).alias("name"), "_row", "o.start", F.expr(f"substring(_text, int(o.start) + 1, o.n + {length - 1})").alias("data"), key
    )
    return whole.unionByName(_compare(slices, length))


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per input row: key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    ``kept`` is the text in UTF-8 without every byte that lies in a string of ``length`` bytes
    which starts anywhere else too, the same text included. Spans are maximal removed runs. Null and
    shorter texts lose nothing; of repeated rows long enough, none is kept, as each repeats the
    other. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    found = find(docs, key, text, length).groupBy("_row").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    packed = F.array_join(F.transform(F.array_sort("repeats"), lambda r: F.concat_ws(":", r["start"], r["n"])), ",")
    joined = _texts(docs, key, text).join(found.select("_row", packed.alias("_repeats")), "_row", "left")
    both = F.concat(F.coalesce(F.col("_repeats"), F.lit("")).cast("binary"), F.lit(b"\n"), F.col("_text"))

    def make():
        def cut(data: bytes) -> tuple[int, int, int, bytes]:
            listed, _, body = data.partition(b"\n")
            kept, done, spans = [], 0, 0
            end = -1
            for start, n in (map(int, r.split(b":")) for r in listed.split(b",") if r):
                if start > end:
                    kept.append(body[done:start])
                    spans += 1
                end = done = max(end, start + n + length - 1)
            kept.append(body[done:])
            left = b"".join(kept)
            return len(body), len(body) - len(left), spans, left

        return cut

    return map_texts(joined.select(key, both.alias("_both")), make, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", (key,), "_both")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere too."""
    found = cut_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
