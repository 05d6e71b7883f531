"""Byte-level BPE encoding in linear time, and decoding.

The encoding that merging byte pairs by rank gives is the only split of a piece into tokens in
which every two neighbours are compatible, that is, merging just their bytes gives the two back.
So a piece is split by taking the longest token at each position that is compatible with the one
before, stepping back where none is; a position that failed once is not tried again. An
Aho-Corasick automaton, which works on text, finds the tokens in bytes read as Latin-1.
"""

from __future__ import annotations

import base64
import os
from array import array
from copy import copy
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.texts import map_texts

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the vocabulary, with white space as Unicode defines it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(
    r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
CACHED_PIECES = 100_000  # of each of two generations
PAIR_SLOTS = 524_287  # a prime, so that pairs spread over all slots


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings and their ranks, which are the ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.found = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.found.add_word(token.decode("latin-1"), (len(token), rank))
        self.found.make_automaton()
        self.shorter = [self._longest_start(token) for token in self.tokens]
        self.split = regex.compile(PATTERN).findall
        self.pairs = array("Q", bytes(8 * PAIR_SLOTS))
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def without_pieces(self) -> ByteBpe:
        """An encoder with the same tables that remembers its own encoded pieces, from none."""
        own = copy(self)
        own.pieces, own.older = {}, {}
        return own

    def _longest_start(self, token: bytes) -> int:
        """The longest token that ``token`` starts with, itself excluded; -1 if there is none."""
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), -1)

    def _merged(self, data: bytes) -> list[bytes]:
        """The plain method, for the few bytes of two tokens: merge the pair of least rank first."""
        rank_of, none = self.ranks.get, len(self.tokens)
        parts = [data[k : k + 1] for k in range(len(data))]
        ranks = [rank_of(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < none:
            at = ranks.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for k in (at - 1, at):
                if 0 <= k < len(ranks):
                    ranks[k] = rank_of(parts[k] + parts[k + 1], none)
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart; each slot remembers the last pair that fell into it."""
        pair = left * len(self.tokens) + right + 1
        known = self.pairs[pair % PAIR_SLOTS]
        if known >> 1 != pair:
            a, b = self.tokens[left], self.tokens[right]
            known = self.pairs[pair % PAIR_SLOTS] = pair << 1 | (self._merged(a + b) == [a, b])
        return known & 1 == 1

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split; a piece that is a token itself stays whole."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        # Matches come by where they end, so the longest at each start overwrites the others.
        longest = {end + 1 - size: token for end, (size, token) in self.found.iter(piece.decode("latin-1"))}
        failed: set[int] = set()
        path: list[int] = []
        at, token = 0, longest.get(0, -1)
        while at < len(piece):
            while token >= 0:
                end = at + len(self.tokens[token])
                if end not in failed and (not path or self.compatible(path[-1], token)):
                    break
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                at, token = end, longest.get(end, -1)
            elif path:
                failed.add(at)
                at -= len(self.tokens[path[-1]])
                token = self.shorter[path.pop()]
            else:
                raise ValueError("the vocabulary lacks a single byte of the text")
        return path

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
        pieces = self.split(text.decode())
        if len(self.pieces) > CACHED_PIECES:
            self.pieces, self.older = {}, self.pieces  # what comes up again moves over
        for piece in set(pieces).difference(self.pieces):
            ids = self.older.get(piece)
            self.pieces[piece] = ids or np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return joined(self.tokens, ids)


def joined(tokens: list[bytes] | dict[int, bytes], ids: bytes) -> bytes:
    """The bytes that ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Tokens and ranks from the lines of a rank file: a token in base64, a space and its rank."""
    pairs = (line.split() for line in vocabulary.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def load(vocabulary: bytes) -> ByteBpe:
    """An encoder for a rank file; it stays in memory with all that it remembers."""
    return ByteBpe(read_ranks(vocabulary))


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A rank file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids binary) of every row: token ids as little-endian unsigned 32-bit numbers.

    Null and empty texts have no ids; repeated rows are encoded each; an empty table gives none.
    The vocabulary, a file of about a megabyte, is broadcast.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        # Most of an encoder's memory are pieces, which end with the task: a worker may go on with other work.
        bpe = load(sent.value).without_pieces()
        return lambda t: (bpe.encode(t),)

    return map_texts(docs, make, "ids binary", (key,), text)


def decode(encoded: DataFrame, vocabulary: bytes, key: str = "doc_id") -> DataFrame:
    """(key, ids, decoded binary): the bytes that ids of ``encode`` stand for."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        tokens = {rank: token for token, rank in read_ranks(sent.value).items()}
        return lambda ids: (joined(tokens, ids),)

    return map_texts(encoded, make, "decoded binary", (key, "ids"), "ids")


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    vocabulary = read_vocabulary(tokenizers)
    decoded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
