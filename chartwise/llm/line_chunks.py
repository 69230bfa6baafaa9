"""Remove runs of lines that many documents share, such as menus, notices and footers.

A run of lines that stands earlier too consists of overlapping pairs of neighbouring
lines that stand earlier too.  So every pair is compared, byte for byte, and the union
of the repeated pairs is removed: no run of two or more lines is missed, wherever it
stands and whatever surrounds it.  The first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.tables import id_and_text, map_batches, read_table
from chartwise.operators.joins import sized_broadcast
from chartwise.session import materialize


def line_chunks(lines: list[bytes]) -> list[tuple[int, int]]:
    """The chunks that are compared: first line and number of lines.

    These are all pairs of neighbouring lines but those of two blank ones, and, where
    more than two blank lines lie between two others, the whole stretch with both."""
    chunks, last = [], None
    filled = [bool(line.strip()) for line in lines]
    for place, full in enumerate(filled):
        if place and (full or filled[place - 1]):
            chunks.append((place - 1, 2))
        if full:
            if last is not None and place - last > 3:
                chunks.append((last, place + 1 - last))
            last = place
    return chunks


def _binary(column: pa.Array) -> list[bytes]:
    return column.cast(pa.binary()).to_pylist()


def find_chunks(texts: DataFrame) -> DataFrame:
    """(key, first, n, digest) of every chunk in (key, text)."""

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), _binary(batch.column(1)), strict=True):
                lines = text.split(b"\n")
                for first, n in line_chunks(lines):
                    rows.append((key, first, n, xxhash.xxh3_64_intdigest(b"\n".join(lines[first : first + n])) - 2**63))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "first", "n", "digest"])

        return work

    return map_batches(texts, make, "key long, first int, n int, digest long")


def read_chunks(places: DataFrame) -> DataFrame:
    """(id, key, digest, first, content) of the chunks listed in (id, key, text, found)."""

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for row, (text, found) in enumerate(zip(_binary(batch.column(2)), batch.column(3).to_pylist(), strict=True)):
                lines = text.split(b"\n")
                for chunk in found:
                    first = chunk["first"]
                    rows.append((row, chunk["digest"], first, b"\n".join(lines[first : first + chunk["n"]])))
            row, digest, first, content = list(zip(*rows, strict=True)) or [()] * 4
            row = pa.array(row, pa.int64())
            columns = [
                batch.column(0).take(row), batch.column(1).take(row),
                pa.array(digest, pa.int64()), pa.array(first, pa.int32()), pa.array(content, pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["id", "key", "digest", "first", "content"])

        return work

    kind = places.schema["id"].dataType.simpleString()
    return map_batches(places, make, f"id {kind}, key long, digest long, first int, content binary")


def repeated_chunks(texts: DataFrame) -> DataFrame:
    """(key, cuts): for every text, the chunks that stand earlier too, by first line and length.

    texts has id, key and text.  Digests are counted first; then the bytes of those that
    repeat are compared, by the smallest and the largest text of each digest.  Digests
    whose texts differ are left alone, and so is a chunk that overlaps the occurrence
    that stays."""
    chunks = materialize(find_chunks(texts.select("key", "text")).distinct(), "line-chunks")
    often = materialize(chunks.groupBy("digest").count().filter("count > 1").select("digest"), "repeated-digests")
    held = materialize(chunks.join(often, "digest"), "held-chunks")
    by_text = materialize(held.groupBy("key").agg(F.collect_list(F.struct("digest", "first", "n")).alias("found")), "chunks-by-text")
    places = read_chunks(texts.join(sized_broadcast(by_text), "key").select("id", "key", "text", "found"))
    place = F.struct(F.col("id").isNull().alias("none"), "id", "key", "first")
    checked = places.select("digest", place.alias("place"), "content").groupBy("digest").agg(
        F.min("content").alias("low"), F.max("content").alias("high"), F.min("place").alias("kept")
    )
    same = materialize(checked.filter(F.col("low") == F.col("high")).select("digest", "kept"), "equal-chunks")
    later = held.join(same, "digest").filter((F.col("key") != F.col("kept.key")) | (F.col("first") >= F.col("kept.first") + F.col("n")))
    return later.groupBy("key").agg(F.collect_list(F.struct("first", "n")).alias("cuts"))


def cut_texts(rows: DataFrame) -> DataFrame:
    """(id, n_lines, n_removed, text) of (id, text, cuts), without the lines in any cut."""

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            n_lines, n_removed, texts = [], [], []
            for text, cuts in zip(_binary(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                n_lines.append(text.count(b"\n") + 1)
                gone = {place for cut in cuts or () for place in range(cut["first"], cut["first"] + cut["n"])}
                n_removed.append(len(gone))
                if gone:
                    text = b"\n".join([line for place, line in enumerate(text.split(b"\n")) if place not in gone])
                texts.append(text)
            columns = [batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary()).view(pa.string())]
            return pa.RecordBatch.from_arrays(columns, ["id", "n_lines", "n_removed", "text"])

        return work

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, make, f"id {kind}, n_lines long, n_removed long, text string")


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_lines, n_removed, text): every text without runs of lines that stand earlier.

    A run has two lines or more, and not only blank ones.  Documents are read in the
    order of their identifiers, null last, and each from top to bottom.  A null text is
    an empty one, which is one empty line.  Rows that repeat an identifier and its text
    count as one document and are cut alike.  A text may lose all its lines.  Other
    columns are ignored."""
    rows = id_and_text(docs, id_col, text_col).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    cuts = materialize(repeated_chunks(rows), "line-cuts")
    found = cut_texts(rows.join(sized_broadcast(cuts), "key", "left").select("id", "text", "cuts"))
    return found.select(F.col("id").alias(id_col), "n_lines", "n_removed", F.col("text").alias(text_col))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds too."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents"))
