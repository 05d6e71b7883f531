"""Filters a document table for training and encodes what is left.

Each stage takes (session, documents, table folder) and returns the documents it keeps, with all
their columns; its result is stored as Parquet and read again as the next stage's input. The last
stage returns token ids and what they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.llm import bpe, contamination, credentials, simhash, toxicity
from transitlake.plans.workspace import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted to the folder's labels doesn't find toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints lie within 3 bits, over 3-word shingles."""
    return simhash.one_of_each_group(docs, shingle_words=3, radius=3)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 10 words or more that benchmark items hold too."""
    return contamination.cut_out(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with credentials replaced by a mark."""
    return credentials.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, decoded): the token ids of each document, and the text that they stand for."""
    vocabulary = bpe.read_vocabulary()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmarks),
    ("secrets", redact_secrets),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    workspace = new_workspace(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{workspace}/{at}")
        docs = spark.read.parquet(f"{workspace}/{at}")
    return docs
