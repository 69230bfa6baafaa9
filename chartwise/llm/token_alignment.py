"""How the tokens of two tokenizers overlap in the same texts, and which pairs go together.

A byte-level BPE vocabulary (A) and a sentence-piece vocabulary (B) cut the same bytes at
different places.  Both cut before a single space between two words, so every distinct
word of a batch is encoded and aligned once.  Most words are one group of one token each
that hold the same bytes; those pairs are known beforehand from the vocabularies and are
counted in one vector per task.  Only other pairs are sent through a shuffle.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chartwise.llm.bpe import LONG_RUN, SPLIT_PATTERN, Codec
from chartwise.llm.tables import id_and_text, map_batches, read_table
from chartwise.operators.joins import sized_broadcast
from chartwise.session import materialize

BATCH_BYTES = 6_000_000
# A single space between two visible characters: neither tokenizer joins across it.
_BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")


def byte_level_tokens(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary file, without special tokens.

    The file writes every byte as one printable character: printable Latin-1 stands for
    itself, the other bytes follow from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as lines:
        content = json.load(lines)
    special = {t["content"] for t in content["added_tokens"] if t["special"]}
    vocabulary = content["model"]["vocab"].items()
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary if token not in special}


def _piece_bytes(pieces: SentencePieceProcessor, i: int) -> bytes:
    piece = pieces.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def _per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of values between neighbouring edges; a text without values has 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[edges[1:]] - total[edges[:-1]]


class Aligner:
    """Encodes texts with both vocabularies and lines their tokens up by byte offsets.

    A pair of ids is one number: A's id times the size of B, plus B's id."""

    def __init__(self, tokens: dict[bytes, int], model: bytes):
        self._codec = Codec(tokens)
        self._split = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self._pieces = SentencePieceProcessor(model_proto=model)
        self._a = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self._a[i] = token
        self.size_a, self.size_b = len(self._a), self._pieces.get_piece_size()
        self._b = [_piece_bytes(self._pieces, i) for i in range(self.size_b)]
        self._len_a = np.array([len(t) for t in self._a])
        self._len_b = np.array([len(t) for t in self._b])
        by_bytes = {token: i for i, token in enumerate(self._b)}
        # For every id of A, the id of B that holds the same bytes, or -1.
        self.same = np.array([by_bytes.get(token, -1) for token in self._a])
        joins = any(re.search("[^▁]▁", self._pieces.id_to_piece(i)) for i in range(self.size_b))
        self._cut = re.compile(r"(?!)") if joins else _BETWEEN_WORDS
        numbers_a, numbers_b = range(self.size_a), range(self.size_b)
        self._written = [f"{i}," for i in numbers_a] + [f"{i}|" for i in numbers_a]
        self._written += [f"{i}," for i in numbers_b] + [f"{i};" for i in numbers_b]

    def _ids(self, word: str) -> list[int]:
        if len(word) < LONG_RUN:
            return self._split.encode_ordinary(" " + word)
        return list(memoryview(self._codec.encode(" " + word)).cast("I"))

    def _encode(self, words: list[str]):
        """Ids and counts of every word by both vocabularies.  A word that B does not give
        back byte by byte has no tokens; A holds every byte and gives back any text."""
        ids, pieces = [self._ids(word) for word in words], self._pieces.encode(words, num_threads=1)
        whole = np.ones(len(words), bool)
        if b"".join(map(self._b.__getitem__, chain.from_iterable(pieces))) != "".join(" " + w for w in words).encode():
            for i, word in enumerate(words):
                if b"".join(map(self._b.__getitem__, pieces[i])) != b" " + word.encode():
                    ids[i], pieces[i], whole[i] = [], [], False
        counts = [np.fromiter(map(len, x), np.int64, len(words)) for x in (ids, pieces)]
        a, b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in zip((ids, pieces), counts, strict=True))
        return a, counts[0], b, counts[1], whole

    def _align(self, words: list[str]):
        """Per word: tokens of A and B, groups, their text, and all linked pairs."""
        a, count_a, b, count_b, whole = self._encode(words)
        end_a, end_b = np.cumsum(self._len_a[a]), np.cumsum(self._len_b[b])
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        edge_a, edge_b = (np.concatenate([[0], np.cumsum(x)]) for x in (count_a, count_b))
        groups = np.diff(np.concatenate([[0], np.cumsum(in_a)]).searchsorted(edge_a))
        # Ids in the order in which a group is written: those of A, then those of B.
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.isin(end_a, cuts, assume_unique=True), np.isin(end_b, cuts, assume_unique=True)
        order[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a + self.size_a * last_a
        order[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = 2 * self.size_a + b + self.size_b * last_b
        codes, edges = order.tolist(), (edge_a + edge_b).tolist()
        texts = ["".join(map(self._written.__getitem__, codes[s:e])) for s, e in zip(edges, edges[1:])]
        # One token against one token is one link; other groups are searched for overlaps.
        links, first = np.ones(len(a), np.int64), (np.cumsum(in_b) - in_b)[group_a]
        mixed = (in_a[group_a] > 1) | (in_b[group_a] > 1)
        start_a, start_b = end_a - self._len_a[a], end_b - self._len_b[b]
        first[mixed] = np.searchsorted(end_b, start_a[mixed], "right")
        links[mixed] = np.searchsorted(start_b, end_a[mixed], "left") - first[mixed]
        pairs = np.repeat(a, links) * self.size_b + b[_spread(first, links)]
        return count_a, count_b, groups, texts, _per_text(links, edge_a), pairs, whole

    def align(self, texts: list[str | None]) -> dict[str, object]:
        """Columns for a list of texts: n_a, n_b, n_groups, n_links, groups (the written
        groups), and per text its distinct pairs and how often each is linked."""
        seen: dict[str, int] = {}
        split = [[seen.setdefault(w, len(seen)) for w in self._cut.split(text)] if text else [] for text in texts]
        count_a, count_b, groups, written, links, pairs, whole = self._align(list(seen))
        words = np.fromiter(chain.from_iterable(split), np.int64, sum(map(len, split)))
        edges = np.concatenate([[0], np.cumsum([len(text) for text in split])]).astype(np.int64)
        broken = _per_text(~whole[words], edges) > 0
        of_text = np.repeat(np.arange(len(texts)), np.diff(edges))
        kept = ~broken[of_text]
        words, of_text = words[kept], of_text[kept]
        edges = np.searchsorted(of_text, np.arange(len(texts) + 1))
        found = {"n_a": count_a, "n_b": count_b, "n_groups": groups, "n_links": links}
        columns: dict[str, object] = {name: _per_text(values[words], edges) for name, values in found.items()}
        columns["groups"] = ["" if gone else "".join(map(written.__getitem__, text))[:-1] for text, gone in zip(split, broken, strict=True)]
        keys = pairs[_spread((np.cumsum(links) - links)[words], links[words])]
        each = np.repeat(of_text, links[words]) * (self.size_a * self.size_b) + keys
        distinct, times = np.unique(each, return_counts=True)
        owner, keys = np.divmod(distinct, self.size_a * self.size_b)
        offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
        return columns | {"offsets": offsets, "pairs": keys, "times": times}


def align_texts(docs: DataFrame, tokens_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Line up the tokens of every whole text: (id_col, n_a, n_b, n_groups, n_links,
    groups_sha256, pairs, times).

    A byte offset at which tokens of both vocabularies end closes a group; tokens that
    share bytes are linked.  pairs are the distinct linked pairs of the text and times
    how often each is linked.  A text that is null or empty, or that a vocabulary does
    not give back byte by byte, has no tokens.  Repeated rows are each aligned, other
    columns are left out.  The driver reads both vocabulary files and sends them along."""
    with open(model_file, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((byte_level_tokens(tokens_file), model.read()))

    def make():
        aligner = Aligner(*files.value)

        def align(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = aligner.align(batch.column(1).to_pylist())
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in found["groups"]]
            offsets = pa.array(found["offsets"], pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(found[c], t)) for c, t in (("pairs", pa.int64()), ("times", pa.int32()))]
            counts = [pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
            return pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(digests, pa.string()), *lists], names)

        return align

    names = [id_col, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    rows = id_and_text(docs, id_col, text_col)
    schema = (f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
              "groups_sha256 string, pairs array<long>, times array<int>")
    return map_batches(rows, make, schema, BATCH_BYTES)


def count_pairs(aligned: DataFrame, tokens_file: str, model_file: str) -> DataFrame:
    """(pair, n): in how many texts each pair of ids is linked.

    Pairs of the same bytes are counted in one vector of the vocabulary's length per
    task, other pairs once per batch; the partial counts are then added up."""
    with open(model_file, "rb") as model:
        aligner = Aligner(byte_level_tokens(tokens_file), model.read())
    size_b, same = aligner.size_b, aligner.same

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(same), np.int64)
        for batch in batches:
            pairs = batch.column(0).flatten().to_numpy()
            a = pairs // size_b
            alike = pairs - a * size_b == same[a]
            vector += np.bincount(a[alike], minlength=len(same))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(pairs[~alike], return_counts=True)], ["pair", "n"])
        a = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays([pa.array(a * size_b + same[a]), pa.array(vector[a])], ["pair", "n"])

    partial = aligned.select("pairs").mapInArrow(count, "pair long, n long")
    return partial.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.expr(f"pair div {size_b}"))


def link_counts(docs: DataFrame, tokens_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Aligned texts and how common their links are: (id_col, n_a, n_b, n_groups, n_links,
    n_best, count_sum, groups_sha256).

    The count of a pair is the number of rows whose text holds it linked.  n_best is the
    number of links that are their A token's most common pair, ties included; count_sum
    adds up the counts of all links.  Texts without tokens have zeros."""
    aligned = align_texts(docs, tokens_file, model_file, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    aligned = materialize(aligned, "aligned-tokens")
    counts = materialize(count_pairs(aligned, tokens_file, model_file), "token-pairs")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    known = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("is_best"))
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = links.join(sized_broadcast(known), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("times")).alias("count_sum"),
    )
    none = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        id_col, "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the 50k byte-level and the 32k sentence-piece vocabulary of the folder that
    TOKENIZER_DIR names on every document, to carry token statistics from one to the other."""
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return link_counts(read_table(spark, tables_dir, "documents"), *files)
