"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint has a bit set where over half of the hashed word shingles have it, so texts that
share most shingles differ in few bits. Documents whose fingerprints differ in at most ``radius``
bits are linked, and every document gets the least id it can reach over such links.

Work is done on distinct fingerprints. Two of them within 3 bits agree on one of four 16-bit
blocks, and the other 48 bits on one of their four 12-bit blocks, so each fingerprint is dealt
into 16 buckets and every link lies within one of them. Each bucket gets its own BK-tree, which
reports one link per member that isn't the first of its component: enough to connect everything,
never all pairs. A bucket of more than ``tree_size`` members is cut into parts, and a tree is made
for every two parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.bktree import Forest
from transitlake.llm.texts import ASCII_LOWER, map_texts
from transitlake.operators.graph import least_reachable

SEED = 42
MAX_RADIUS = 3
TREE_SIZE = 500_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The text's SimHash as a signed 64-bit number; a text without words has 0.

    A-Z are lower-cased and words are what ASCII white space separates. A text of fewer words than
    a shingle has is one shingle.
    """
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint bigint) of every row; null and empty texts have fingerprint 0."""
    return map_texts(docs, lambda: lambda t: (fingerprint(t, shingle_words),), "fingerprint bigint", (key,), text)


def _bits(value: Column, start: int, count: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << count) - 1))


def _buckets(value: Column) -> Column:
    """The 16 buckets of a fingerprint, each as which blocks (4 bits) and what they hold (28 bits)."""
    found = []
    for block in range(4):
        at = 16 * block
        above = F.shiftleft(F.shiftrightunsigned(F.shiftrightunsigned(value, at), 16), at)
        rest = above.bitwiseOR(_bits(value, 0, at))
        for part in range(4):
            held = F.shiftleft(_bits(value, at, 16), 12).bitwiseOR(_bits(rest, 12 * part, 12))
            found.append(held.bitwiseOR(F.lit((4 * block + part) << 28)))
    return F.array(*found)


def links(values: DataFrame, radius: int = MAX_RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """(src, dst) pairs that connect all distinct fingerprints within ``radius`` bits of each other."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"buckets find links of 0 to {MAX_RADIUS} bits")
    dealt = values.select("fingerprint", F.explode(_buckets(F.col("fingerprint"))).alias("bucket"))
    large = dealt.groupBy("bucket").count().where(F.col("count") > tree_size).select(
        "bucket", F.ceil(2 * F.col("count") / tree_size).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other),
    )
    spread = dealt.join(large, "bucket", "left").select(
        "fingerprint", "bucket", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("int")))).alias("tree")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                # Whole trees only: what may go on in the next batch waits for it.
                if sum(b.num_rows for b in held) >= 200_000:
                    table = pa.Table.from_batches(held).combine_chunks()
                    run = _runs(table)
                    cut = int(np.searchsorted(run, run[-1]))
                    if cut:
                        yield _linked(table.slice(0, cut), run[:cut])
                        held = table.slice(cut).to_batches()
        if held:
            table = pa.Table.from_batches(held)
            yield _linked(table, _runs(table))

    def _runs(table: pa.Table) -> np.ndarray:
        bucket, tree = (table.column(k).to_numpy() for k in ("bucket", "tree"))
        return np.cumsum(np.r_[False, (bucket[1:] != bucket[:-1]) | (tree[1:] != tree[:-1])])

    def _linked(table: pa.Table, run: np.ndarray) -> pa.RecordBatch:
        value = table.column("fingerprint").to_numpy()
        size = np.bincount(run)
        shared = size[run] > 1
        value, run = value[shared], run[shared]
        root = Forest(value.view(np.uint64), run).components(radius)
        child = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(value[child]), pa.array(value[root[child]])], ["src", "dst"])

    sorted_ = spread.repartition("bucket", "tree").sortWithinPartitions("bucket", "tree")
    return sorted_.mapInArrow(search, "src bigint, dst bigint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = MAX_RADIUS,
    tree_size: int = TREE_SIZE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every row's key, fingerprint and ``component_id``, the least key reachable over links.

    Rows with equal fingerprints, repeated rows and texts without words (fingerprint 0) included,
    are linked. A null key is never a component's id unless all its rows have one. An empty table
    gives no rows. Fingerprints are stored once under the checkpoint folder, so texts are read once.
    """
    marked = fingerprints(docs, shingle_words, key, text).checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min(key).alias("least")).checkpoint()
    roots = least_reachable(links(groups.select("fingerprint"), radius, tree_size))
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rooted.join(least, "root").select(F.col("fingerprint").alias("_fingerprint"), "component_id")
    return marked.join(found, F.col("fingerprint") == F.col("_fingerprint")).select(key, "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` but for those whose group of near-duplicates has a smaller key.

    Rows that repeat a key are one document and stay or go together; rows without a key stay.
    """
    found = near_duplicates(docs.select(key, options.get("text", "text")), key=key, **options)
    later = found.where(F.col(key) > F.col("component_id")).select(F.col(key).alias("_later"))
    return docs.join(later, docs[key] == F.col("_later"), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document under ``folder``."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
