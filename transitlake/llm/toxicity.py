"""Toxicity scores from a convolutional text classifier that is trained here, in numpy.

A word's embedding is the sum of two learned rows, one found by the hash of the word and one by
the hash of its first letters, so inflected forms share what is learned. Filters one, two and three
words wide run over the text, each keeps its highest response, and these give one logit.

The classifier is fitted on the driver to a bounded sample: at most ``SAMPLE_ROWS`` labelled texts
of each class, each of at most ``SAMPLE_BYTES`` bytes. Scoring covers every whole text. What counts
as toxic differs between languages, so the logit's threshold is set for each language. The logits for
that come from networks that didn't see the texts: the sample is cut into ``PARTS``, and each part is
judged by a network fitted to the others. The language is judged from the text's function words alone.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.texts import WORD_BYTES, map_texts

SAMPLE_ROWS = 3000
SAMPLE_BYTES = 20_000
LEAST_TEXTS = 3  # a word or stem in fewer sampled texts gets no row of its own
STEM_BYTES = 5
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
CACHED_WORDS = 50_000
EPOCHS, RATE = 5, 0.05
PARTS = 3
MISSED_COST = 2  # of a toxic text under the threshold, next to a clean one above it
TRUST = 20  # toxic rows at which a language's own threshold counts as much as the common one

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    1: "the of and to is was that with for this from are",
    2: "der die und das nicht ist mit auf dem ein im zu",
    3: "le les des et est une dans du pour sur avec pas",
    4: "el los las que y del por con una se su como",
}
LANGUAGE = {word.encode(): code for code, words in FUNCTION_WORDS.items() for word in words.split()}


def hashes(text: bytes) -> tuple[np.ndarray, int]:
    """(words, 2) hashes of each word and its stem, and the language code, 0 if there is no hint."""
    words = text.translate(WORD_BYTES).split()
    found = np.array([(crc32(w), crc32(w[:STEM_BYTES], 1)) for w in words], np.int64).reshape(-1, 2)
    return found, _language(Counter(LANGUAGE[w] for w in words if w in LANGUAGE))


def _language(hints: Counter) -> int:
    return min(hints, key=lambda code: (-hints[code], code)) if hints else 0


@dataclass
class Classifier:
    """The fitted network; the kth of the sorted ``hashes`` has row k + 1 of the embedding, others have row 0."""

    hashes: np.ndarray
    embedding: np.ndarray
    filters: dict[int, np.ndarray]  # by width: (width, SIZE, FILTERS)
    bias: np.ndarray
    weight: np.ndarray
    offset: float
    threshold: dict[int, float]

    def numbered(self, text: np.ndarray) -> np.ndarray:
        """The embedding rows of a hashed text."""
        at = np.minimum(np.searchsorted(self.hashes, text), len(self.hashes) - 1)
        return np.where(self.hashes[at] == text, at + 1, 0).astype(np.int32)

    def respond(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embedded words, the place of each filter's highest response, and these responses."""
        n = max(1, len(ids))
        embedded = np.zeros((n + max(WIDTHS) - 1, SIZE), np.float32)
        embedded[: len(ids)] = self.embedding[ids].sum(axis=1)
        places, highest = [], []
        for width in WIDTHS:
            response = sum(embedded[k : k + n] @ self.filters[width][k] for k in range(width))
            places.append(response.argmax(axis=0))
            highest.append(response.max(axis=0))
        return embedded, np.array(places), np.maximum(np.concatenate(highest) + self.bias, 0)

    def logit(self, ids: np.ndarray) -> float:
        return float(self.respond(ids)[2] @ self.weight + self.offset)

    def scorer(self):
        """A function from a text's bytes to its score from 0 to 1; 0.5 is the language's threshold."""

        known: dict[bytes, tuple[int, int]] = {}

        def score(text: bytes) -> tuple[float]:
            words = text.translate(WORD_BYTES).split()
            if len(known) > CACHED_WORDS:
                known.clear()
            if new := list(set(words).difference(known)):
                found = np.array([(crc32(w), crc32(w[:STEM_BYTES], 1)) for w in new], np.uint32)
                known.update(zip(new, map(tuple, self.numbered(found).tolist())))
            ids = np.array([known[w] for w in words], np.int32).reshape(-1, 2)
            language = _language(Counter(filter(None, map(LANGUAGE.get, words))))
            above = self.logit(ids) - self.threshold.get(language, self.threshold[-1])
            return (float(1 / (1 + np.exp(-np.clip(above, -30, 30)))),)

        return score


def fit(texts: list[np.ndarray], labels: np.ndarray, languages: np.ndarray, weights: np.ndarray, seed: int = 7) -> Classifier:
    """Train on hashed texts and set the thresholds, for which texts are counted by ``weights``."""
    part = np.random.default_rng(seed).permutation(len(texts)) % PARTS
    logits = np.zeros(len(texts))
    for k in range(PARTS):
        others = _trained([t for t, p in zip(texts, part) if p != k], labels[part != k], seed)
        logits[part == k] = [others.logit(others.numbered(t)) for t, p in zip(texts, part) if p == k]
    net = _trained(texts, labels, seed)
    weights = weights * np.where(labels == 1, MISSED_COST, 1)
    net.threshold[-1] = _threshold(logits, labels, weights, 0.0)
    for language in np.unique(languages):
        of = languages == language
        own = _threshold(logits[of], labels[of], weights[of], net.threshold[-1])
        # Few toxic rows say little about where a language's cut lies, so they move it little.
        trust = np.sum(labels[of]) / (np.sum(labels[of]) + TRUST)
        net.threshold[int(language)] = float(trust * own + (1 - trust) * net.threshold[-1])
    return net


def _trained(texts: list[np.ndarray], labels: np.ndarray, seed: int) -> Classifier:
    """A network fitted to all of the texts, without thresholds."""
    rng = np.random.default_rng(seed)
    seen = {y: Counter(h for t, label in zip(texts, labels) if label == y for h in np.unique(t).tolist()) for y in (0, 1)}
    common = sorted(h for h in seen[0] | seen[1] if seen[0][h] + seen[1][h] >= LEAST_TEXTS)
    embedding = rng.normal(0, 0.05, (len(common) + 1, SIZE)).astype(np.float32)
    embedding[0] = 0
    # The first dimension starts at the word's log-odds, and each filter by reading that.
    share = [sum(labels == y) + 1 for y in (0, 1)]
    embedding[1:, 0] = [np.log((seen[1][h] + 0.5) / share[1] * share[0] / (seen[0][h] + 0.5)) / 2 for h in common]
    filters = {w: rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0] += 1 / w
    count = len(WIDTHS) * FILTERS
    known = np.array(common or [0], np.uint32)
    net = Classifier(known, embedding if common else np.zeros((2, SIZE), np.float32), filters, np.full(count, -1, np.float32), np.full(count, 1 / count, np.float32), -1.0, {})
    ids = [net.numbered(t) for t in texts]
    for epoch in range(EPOCHS):
        rate = RATE / (1 + epoch)
        for k in rng.permutation(len(texts)):
            _step(net, ids[k], labels[k], rate)
    return net


def _step(net: Classifier, ids: np.ndarray, label: int, rate: float) -> None:
    """One step of gradient descent; only the words that gave the highest responses are changed."""
    embedded, places, highest = net.respond(ids)
    error = 1 / (1 + np.exp(-np.clip(highest @ net.weight + net.offset, -30, 30))) - label
    back = error * net.weight * (highest > 0)
    net.weight -= rate * error * highest
    net.offset -= rate * error
    net.bias -= rate * back
    for at, width in enumerate(WIDTHS):
        part = back[at * FILTERS : (at + 1) * FILTERS, None]
        for k in range(width):
            place = places[at] + k
            change = rate * part * net.filters[width][k].T
            net.filters[width][k] -= rate * (part * embedded[place]).T
            real = place < len(ids)
            for column in (0, 1):
                np.subtract.at(net.embedding, ids[place[real], column], change[real])
    net.embedding[0] = 0


def _threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray, otherwise: float) -> float:
    """The middle of the gap at which a cut errs least; ``otherwise`` with under five rows of a class."""
    if min(np.sum(labels == 0), np.sum(labels == 1)) < 5:
        return otherwise
    order = np.argsort(logits)
    logits, labels, weights = logits[order], labels[order], weights[order]
    missed = np.r_[0, np.cumsum(weights * (labels == 1))]
    wrong = np.sum(weights * (labels == 0)) - np.r_[0, np.cumsum(weights * (labels == 0))]
    errors = missed + wrong
    best = np.flatnonzero(errors == errors.min())
    cuts = np.r_[logits[0] - 1, (logits[1:] + logits[:-1]) / 2, logits[-1] + 1]
    return float(cuts[best[len(best) // 2]])


def is_held_out(key: str = "doc_id") -> Column:
    """Rows that no label is learned from: a fifth, by the checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Classifier | None:
    """Fit a classifier to the ``toxic`` column (0 or 1) of ``labels``; None without both classes.

    The sample takes the rows of least hash of each class, so it doesn't depend on partitioning.
    """
    known = labels.where(~is_held_out(key) & F.col("toxic").isin(0, 1)).select(key, "toxic").dropDuplicates([key])
    totals = dict(known.groupBy("toxic").count().collect())
    if len(totals) < 2:
        return None
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS) for y in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]).withColumnRenamed("toxic", "_toxic"))
    texts = docs.select(key, text).where(F.octet_length(text) <= SAMPLE_BYTES).join(sample, key)

    def make():
        def hashed(value: bytes) -> tuple[bytes, int]:
            found, language = hashes(value)
            return found.astype("<u4").tobytes(), language

        return hashed

    rows = map_texts(texts, make, "hashes binary, language int", (key, "_toxic"), text).collect()
    rows.sort(key=lambda r: (str(r[0]), r.hashes))
    y = np.array([r["_toxic"] for r in rows])
    if len(set(y.tolist())) < 2:
        return None
    weights = np.array([totals[k] / np.sum(y == k) for k in y])
    words = [np.frombuffer(r.hashes, "<u4").reshape(-1, 2) for r in rows]
    return fit(words, y, np.array([r.language for r in rows]), weights)


def score(docs: DataFrame, classifier: Classifier | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score double) of every row, judged from its whole text; null and empty texts included.

    Without a classifier, that is, where no labels could be learned from, every score is 0.
    """
    if classifier is None:
        return docs.select(key, F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(classifier)
    return map_texts(docs, lambda: sent.value.scorer(), "score double", (key,), text)


def without_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that score under 0.5; rows without a key stay."""
    toxic = score(docs, train(docs, labels, key), key).where(F.col("score") >= 0.5).select(F.col(key).alias("_toxic_key"))
    return docs.join(toxic.distinct(), docs[key] == F.col("_toxic_key"), "left_anti")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its label was kept from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score(docs, train(docs, labels)).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
