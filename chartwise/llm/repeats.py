"""Remove long strings that occur more than once, wherever they stand.

Ranking every position of every text would shuffle many times the text itself.  Here
neighbouring positions, which share most of what follows them, are ranked together.  Every
window of threshold length is led back to its smallest seed, a short string chosen by
hash; equal windows have the same seed at the same place.  Windows with one seed form a
block, which has a core, the part that all of them share, and a whole, all that they
cover.  A unique core clears the block; a repeated whole condemns it; what is left is
cut into smaller blocks with longer cores, down to single windows.  The result is that
of comparing all windows with each other.

A rank is a 64-bit hash of the string that it stands for.  Strings of several lengths
must agree before a byte is removed, so one chance collision removes nothing.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm.shingles import mix, text_bytes
from chartwise.llm.tables import id_and_text, map_batches, read_table
from chartwise.operators.joins import sized_broadcast
from chartwise.session import materialize

SEED_BYTES = 16
# The low bits hold a seed's place, the high bits its hash.
_PLACE_BITS = np.uint64(30)
_BYTE_VALUE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95
RUN_BYTES = 1_000_000


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(count, _BASE, np.uint64), np.full(count, pow(_BASE, -1, 2**64), np.uint64)
    for values in steps:
        values[0] = 1
        np.multiply.accumulate(values, out=values)
    return steps


class Strings:
    """Ranks of any substrings of a run of bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        powers, self._inverses = _powers(1 << (len(data) + 1).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * powers[: len(data)], out=self._sums[1:])

    def rank(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self._sums[start + length] - self._sums[start]) * self._inverses[start])

    def seeds(self, window: int) -> np.ndarray:
        """For every window, the place of its smallest seed, the first of equal ones."""
        n = len(self._sums) - SEED_BYTES
        value = (self._sums[SEED_BYTES:] - self._sums[:n]) * self._inverses[:n]
        value *= np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        least = (value >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
        reach, wanted = 1, window - SEED_BYTES + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        return (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def block_levels(window: int) -> list[int]:
    """Window starts in a block, level by level: a third of a window, then ever fewer.
    The first core is two thirds of a window long, the last is the window itself."""
    return sorted({max(1, window // 3), max(1, window // 25), 1}, reverse=True)


def find_blocks(data: np.ndarray, bounds: np.ndarray, ranges: list | None, window: int, starts: int) -> dict[str, np.ndarray]:
    """Blocks of at most `starts` neighbouring windows within texts.

    ranges limits each text to some window starts (pairs of first and last); None takes
    all.  Gives text (its number), first and last start, the ranks of the two halves of
    the core, and the rank of the whole."""
    wanted = np.zeros(len(data) + 1, np.int8)
    for text, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if end - begin >= window:
            for first, last in [(0, end - begin - window)] if ranges is None else ranges[text]:
                wanted[begin + first] += 1
                wanted[begin + last + 1] -= 1
    at = np.flatnonzero(np.cumsum(wanted[:-1], dtype=np.int32))
    if not len(at):
        return {name: np.empty(0, np.int64) for name in ("text", "first", "last", "half", "rest", "whole")}
    strings = Strings(data)
    seed = strings.seeds(window)[at]
    part = (seed - at) // starts
    edge = np.flatnonzero((np.diff(at) != 1) | (np.diff(seed) != 0) | (np.diff(part) != 0)) + 1
    head, tail = np.append(0, edge), np.append(edge, len(at)) - 1
    first, last = at[head], at[tail]
    core, length = seed[head] - part[head] * starts, window - starts + 1
    text = np.searchsorted(bounds, first, side="right") - 1
    # A whole repeats only with the same seed at the same place.
    whole = strings.rank(first, last - first + window) + mix((seed[head] - first).astype(np.uint64))
    return {
        "text": text, "first": first - bounds[text], "last": last - bounds[text],
        "half": strings.rank(core, length // 2).view(np.int64),
        "rest": strings.rank(core + length // 2, length - length // 2).view(np.int64), "whole": whole.view(np.int64),
    }


def rank_blocks(texts: DataFrame, window: int, starts: int) -> DataFrame:
    """find_blocks for (key, text) or, with some ranges only, (key, text, ranges)."""
    limited = "ranges" in texts.columns
    kinds = {"key": pa.int64(), "first": pa.int32(), "last": pa.int32(), "half": pa.int64(), "rest": pa.int64(), "whole": pa.int64()}

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            data, bounds = text_bytes(batch.column(1))
            ranges = None
            if limited:
                ranges = [[(r["first"], r["last"]) for r in row] for row in batch.column(2).to_pylist()]
            found = find_blocks(data, bounds, ranges, window, starts)
            found["key"] = batch.column(0).to_numpy()[found.pop("text").astype(np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(found[n]).cast(kind) for n, kind in kinds.items()], list(kinds))

        return work

    return map_batches(texts, make, "key long, first int, last int, half long, rest long, whole long", RUN_BYTES)


def repeated(blocks: DataFrame, rank: str) -> DataFrame:
    """The blocks whose rank occurs more than once.  The ranks are written first, so
    that Spark can split the blocks of a very common one over several tasks."""
    ranks = materialize(blocks.groupBy(rank).count().filter("count > 1").select(rank), "repeated-ranks")
    return blocks.join(ranks, rank, "left_semi")


def judge_blocks(blocks: DataFrame) -> DataFrame:
    """(key, first, last, done, again) of the blocks whose core is repeated.

    done marks blocks whose whole is repeated too.  again marks what the next level has
    to read: the other blocks, and of equal done blocks one that may share windows with
    them.  The first rank covers half of the core; the second is the rank of the pair of
    that rank and the rank of what follows at this offset, which is past the core."""
    blocks = materialize(blocks, "window-blocks")
    alive = materialize(repeated(blocks, "half").withColumn("rank", F.xxhash64("half", "rest")), "half-cores")
    alive = materialize(repeated(alive, "rank").select("rank", "key", "first", "last", "whole"), "full-cores")
    wholes = alive.groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("one"))
    wholes = materialize(wholes.filter("n > 1").select("whole", "one"), "repeated-wholes")
    judged = alive.join(wholes, "whole", "left").select(
        "rank", "key", "first", "last", F.col("one").isNotNull().alias("done"),
        F.coalesce(F.col("one") == F.struct("key", "first"), F.lit(True)).alias("again"),
    )
    judged = materialize(judged.distinct(), "judged-blocks")
    unsure = materialize(judged.filter("not done").select("rank", F.lit(True).alias("unsure")).distinct(), "unsure-ranks")
    return judged.join(unsure, "rank", "left").select(
        "key", "first", "last", "done", (F.col("again") & F.coalesce("unsure", F.lit(False))).alias("again")
    )


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """(key, spans) for the texts that hold repeated windows: the maximal runs of bytes
    (begin, end) that such windows cover, in order."""
    largest, *smaller = block_levels(window)
    found = materialize(judge_blocks(rank_blocks(texts, window, largest)), "judged-windows")
    repeats, open_ranges = found.filter("done"), found.filter("again")
    # The texts that later levels read are set aside once.
    keys = sized_broadcast(open_ranges.select("key").distinct())
    texts = materialize(texts.join(keys, "key", "left_semi"), "open-texts")
    for starts in smaller:
        ranges = open_ranges.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
        found = judge_blocks(rank_blocks(texts.join(ranges, "key").select("key", "text", "ranges"), window, starts))
        found = materialize(found, "judged-windows")
        repeats, open_ranges = repeats.unionByName(found.filter("done")), found.filter("again")
    earlier = Window.partitionBy("key").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("key").orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    return (
        repeats.select("key", "first", (F.col("last") + window).alias("end"))
        .groupBy("key", "first").agg(F.max("end").alias("end"))
        .withColumn("new", F.coalesce(F.col("first") > F.max("end").over(earlier), F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(upto))
        .groupBy("key", "run").agg(F.min("first").alias("begin"), F.max("end").alias("end"))
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    )


def remove_repeats(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of `window` bytes occurring more than once.

    Texts are judged as they come in, as UTF-8 bytes: (id_col, text, spans, kept), where
    spans are the removed runs and kept the remaining bytes.  Occurrences may overlap and
    may lie in one document; none crosses documents.  A null text is an empty one; shorter
    texts than the window stay whole; repeated rows count as documents, so a long text
    that comes twice loses all its bytes.  Other columns are ignored.  A window has at
    least twice the length of a seed, 32 bytes."""
    if window < 2 * SEED_BYTES:
        raise ValueError(f"window must be at least {2 * SEED_BYTES} bytes")
    rows = id_and_text(docs, id_col, text_col).withColumnRenamed(text_col, "text")
    rows = rows.withColumn("key", F.xxhash64(id_col, "text"))
    spans = materialize(repeated_spans(rows.select("key", "text"), window), "repeated-spans")
    data = F.col("text").cast("binary")
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), F.col("spans")["end"]),
        F.concat(F.col("spans")["begin"], F.array(F.octet_length("text"))),
        lambda begin, end: F.struct(begin.alias("begin"), end.alias("end")),
    )
    rest = F.aggregate(
        gaps, F.lit(b"").cast("binary"),
        lambda kept, gap: F.concat(kept, F.substring(data, gap["begin"] + 1, gap["end"] - gap["begin"])),
    )
    return rows.join(sized_broadcast(spans), "key", "left").select(
        id_col, "text", "spans", F.when(F.col("spans").isNull(), data).otherwise(rest).alias("kept")
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur twice are cut."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    n_bytes = F.octet_length("text").cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
