"""Token ids equal those of the tokenizer library on the uncut text, and decode to the same bytes."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chartwise.llm import bpe

# Made up for the tests: odd spacing, contractions, scripts and marks next to each other.
TEXTS = [
    None, "", " ", "It's the dog's 42nd  bone,\n\n\tisn't it?  ", "é漢字かな🙂 x y　z", "a" * 3000,
    "word " * 30_000, "<|endoftext|>", "x" + " " * 20_000 + "y", "\n \t" * 4000, "don't" * 500,
]


@pytest.fixture(scope="module")
def library():
    ranks = bpe.read_ranks(bpe.default_rank_file())
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_bytes_match_the_library(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumnRenamed("x", "ids")
    tokens = bpe.encode_texts(docs, bpe.default_rank_file())
    rows = {r["doc_id"]: r for r in bpe.decode_ids(tokens, bpe.default_rank_file()).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(rows[i]["decoded"]) == (text or "").encode()


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab1'’s .,\n\t   é漢", max_size=200), st.integers(1, 40))
def test_cuts_change_no_id(library, text, piece_chars):
    pieces = list(bpe.cut_text(text, piece_chars))
    assert "".join(piece for piece, _ in pieces) == text
    joined = [i for piece, _ in pieces for i in library.encode_ordinary(piece)]
    assert joined == library.encode_ordinary(text)


def test_repeated_rows_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, ids string")
    rows = bpe.encode_texts(docs, bpe.default_rank_file()).collect()
    assert sorted((r["doc_id"] or 0, len(r["ids"])) for r in rows) == [(0, 0), (1, 8), (1, 8)]
    assert bpe.encode_texts(docs.limit(0), bpe.default_rank_file()).count() == 0
