"""Byte-level BPE against the tiktoken library, and exact round trips."""

import random

import numpy as np
import pytest
import tiktoken

from transitlake.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def both():
    own = bpe.load(bpe.read_vocabulary())
    return own, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def _texts():
    rng = random.Random(7)
    yield from ["", " ", "a", "I'll've it's", "x" * 3000, "ab" * 2000, "  \n\n \t x  ", "\x1c\x1d a\x85b 　c", "<|endoftext|>"]
    for letters in ("abcdeorst ", "aeéèñöß' \n", "日本語テキスト、 ", "0123 .,-", "".join(map(chr, range(0, 700))), "😀👩‍👧 \U0010ffff"):
        for n in (3, 20, 400):
            yield from ("".join(rng.choice(letters) for _ in range(n)) for _ in range(60))


def test_ids_equal_the_library(both):
    own, library = both
    for text in _texts():
        ids = own.encode(text.encode())
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert own.decode(ids) == text.encode()


def test_table(spark, both):
    rows = [(1, None, "x"), (2, "", "y"), (2, "Hello there", None), (3, "héllo " * 500, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    vocabulary = bpe.read_vocabulary()
    got = bpe.decode(bpe.encode(df, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id, r.decoded.decode()) for r in got) == sorted((i, t or "") for i, t, _ in rows)
    assert bpe.encode(df.limit(0), vocabulary).count() == 0


def test_pieces_are_remembered_for_one_task_only():
    vocabulary = bpe.read_vocabulary()
    encoder = bpe.load(vocabulary).without_pieces()
    ids = encoder.encode(b"unheardofword")
    assert encoder.pieces and encoder.decode(ids) == b"unheardofword"
    assert "unheardofword" not in bpe.load(vocabulary).pieces
