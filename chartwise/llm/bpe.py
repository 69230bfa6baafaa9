"""Byte-level BPE: whole texts to token ids and back to the very same bytes.

The merge ranks come from a local rank file and the encoding is done by the
tiktoken library inside Spark tasks.  Long texts are first cut where the split
pattern cuts in any case, so no text is ever handed to the regular-expression
engine whole, and the ids are those of the uncut text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.tables import id_and_text, map_batches, read_table

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Texts over this many characters are cut before they are encoded.
PIECE_CHARS = 50_000
# White-space runs over this length are one token piece, encoded without the pattern.
LONG_RUN = 5_000

# The pattern's \s, spelled out: Python's own \s holds four more characters.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITE = regex.compile(f"[{_WHITE}]{{{LONG_RUN},}}")
# No match of the pattern holds a visible character followed by white space.
_SAFE_CUT = regex.compile(r"(?<=[^\s\x1c-\x1f])(?=[\t\n\r ])")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, one base64 token and number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut_text(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[tuple[str, bool]]:
    """Pieces of a text whose ids joined are the text's ids.  True marks a long
    run of white space that the pattern would match as one piece."""
    start = 0
    for run in _LONG_WHITE.finditer(text) if len(text) >= LONG_RUN else ():
        # Before a visible character the run gives up its last character.
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from _cut_words(text, start, run.start(), piece_chars)
        yield text[run.start() : end], True
        start = end
    yield from _cut_words(text, start, len(text), piece_chars)


def _cut_words(text: str, start: int, end: int, piece_chars: int) -> Iterator[tuple[str, bool]]:
    while end - start > piece_chars:
        cut = _SAFE_CUT.search(text, start + piece_chars, end)
        if cut is None or cut.start() >= end:
            break
        yield text[start : cut.start()], False
        start = cut.start()
    if start < end:
        yield text[start:end], False


class Codec:
    """Encodes texts to packed ids (little-endian unsigned 32-bit) and decodes them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token

    def encode(self, text: str) -> bytes:
        return b"".join(
            (self._whole if whole else self._split)
            .encode_to_numpy(piece, disallowed_special=())
            .astype("<u4", copy=False)
            .tobytes()
            for piece, whole in cut_text(text)
        )

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, memoryview(packed).cast("I")))


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: (id_col, ids), no special tokens.

    ids is binary, four little-endian bytes a token, the layout in which training
    shards are stored.  A null or empty text has no ids; other columns are left
    out; repeated rows are each encoded.  The driver reads the rank file and sends
    it along, so executors need no copy of it."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def make():
        codec = Codec(ranks.value)

        def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [codec.encode(text) for text in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], [id_col, "ids"])

        return encode

    rows = id_and_text(docs, id_col, text_col)
    return map_batches(rows, make, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids binary")


def decode_ids(tokens: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """The bytes behind packed ids: (id_col, ids, decoded).  They are raw bytes,
    because a token may end inside a character."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def make():
        codec = Codec(ranks.value)

        def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [codec.decode(packed or b"") for packed in batch.column(1).to_pylist()]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, [id_col, "ids", "decoded"])

        return decode

    rows = tokens.select(id_col, "ids")
    return map_batches(rows, make, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids binary, decoded binary")


def default_rank_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; count its tokens and fingerprint its ids
    and its decoded bytes, to compare token shards across runs."""
    rank_file = default_rank_file()
    tokens = encode_texts(read_table(spark, tables_dir, "documents"), rank_file)
    return decode_ids(tokens, rank_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
