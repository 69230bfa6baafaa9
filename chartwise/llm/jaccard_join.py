"""Join documents whose sets of word n-grams overlap, with signature trees.

Every document is reduced to its set of shingles.  Equal sets become one node; nodes
that may be similar meet in buckets; in each bucket a signature tree finds the pairs
that can still reach the threshold; those pairs are checked on their full sets.

The tree's nodes hold OR-combined bitmaps of their shingles and the range of set sizes.
A dual traversal compares tree nodes pairwise and drops a pair of nodes, with all
documents below, when even the largest overlap its bitmaps allow is too small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.components import connected_components
from chartwise.llm.shingles import mix, shingle_sets
from chartwise.llm.tables import id_and_text, map_batches, read_table, unused_prefix
from chartwise.operators.joins import sized_broadcast
from chartwise.session import materialize

# Two sets with a similarity of 0.8 agree on one smallest shingle with probability 0.8,
# on a band of two with 0.64, and so share none of 24 bands once in 4 * 10**10 pairs.
BANDS = 24
BAND_WIDTH = 2
BITMAP_BITS = 1024
_WORDS = BITMAP_BITS // 64
_DRAWS = mix(np.arange(1, BANDS * BAND_WIDTH + 1, dtype=np.uint64)) | np.uint64(1)
# Documents in a leaf, children of an inner node, and the most documents in one tree.
LEAF = 64
FAN_OUT = 8
TREE_SIZE = 2048


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band: the smallest shingles under two seeded orders."""
    if len(shingles) * len(_DRAWS) <= 1_000_000:
        least = (shingles[None, :] * _DRAWS[:, None]).min(axis=1)
    else:
        least = np.array([(shingles * draw).min() for draw in _DRAWS])
    bands = least.reshape(BANDS, BAND_WIDTH)
    return mix(bands[:, 0] * np.uint64(3) + bands[:, 1] + np.arange(BANDS, dtype=np.uint64))


def bitmap_of(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP_BITS, bool)
    bits[(shingles % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
    return np.packbits(bits)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketch(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, digest of the set, band keys, bitmap) of every whole text."""

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(batch.column(1), width)
            keys = [band_keys(s).view(np.int64).tolist() if len(s) else [] for s in sets]
            columns = [
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) for s in sets], pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                pa.array([bitmap_of(s).tobytes() for s in sets], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "keys", "bitmap"])

        return work

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema[0].dataType.simpleString()
    return map_batches(rows, make, f"id {kind}, n_shingles long, digest binary, keys array<long>, bitmap binary")


class SignatureTree:
    """A tree over documents given by set sizes and bitmaps, sorted by size."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray, roots: np.ndarray):
        self.order = np.lexsort((roots, sizes))
        sizes, bitmaps, roots = sizes[self.order], bitmaps[self.order], roots[self.order]
        # Shingles that share a bit with another one of their document.
        hidden = sizes - np.bitwise_count(bitmaps).sum(1)
        # Per level, from the documents up: bitmaps, sizes from and to, most hidden, roots from and to.
        self.levels = [(bitmaps, sizes, sizes, hidden, roots, roots)]
        step = LEAF
        while len(self.levels[-1][0]) > 1:
            bits, low, high, most, first, last = self.levels[-1]
            at = np.arange(0, len(bits), step)
            self.levels.append((
                np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                np.maximum.reduceat(most, at), np.minimum.reduceat(first, at), np.maximum.reduceat(last, at),
            ))
            step = FAN_OUT

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Which node pairs may hold a link, and the largest overlap of each."""
        bits, low, high, most, first, last = self.levels[level]
        overlap = np.bitwise_count(bits[a] & bits[b]).sum(1) + np.minimum(most[a], most[b])
        overlap = np.minimum(overlap, np.minimum(high[a], high[b]))
        enough = (100 + percent) * overlap >= percent * (low[a] + low[b])
        near = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        # Documents below a common root are linked already.
        apart = (first[a] != last[a]) | (first[b] != last[b]) | (first[a] != first[b])
        return enough & near & apart, overlap

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of documents that may reach the threshold, and their largest overlap."""
        work = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while work:
            level, a, b = work.pop()
            if level == 0:
                fine, overlap = self._possible(0, a, b, percent)
                yield self.order[a[fine]], self.order[b[fine]], overlap[fine]
                continue
            fine, _ = self._possible(level, a, b, percent)
            below, fan = len(self.levels[level - 1][0]), LEAF if level == 1 else FAN_OUT
            for i, j in zip(a[fine].tolist(), b[fine].tolist(), strict=True):
                left = np.arange(i * fan, min(below, i * fan + fan))
                right = np.arange(j * fan, min(below, j * fan + fan))
                x, y = np.repeat(left, len(right)), np.tile(right, len(left))
                wanted = x < y if level == 1 else x <= y
                work.append((level - 1, x[wanted], y[wanted]))


def spanning_pairs(a: np.ndarray, b: np.ndarray, likeness: np.ndarray, n: int) -> np.ndarray:
    """Places of the pairs that join n documents with the most alike pairs, as a forest."""
    parent, kept = list(range(n)), []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for place in np.argsort(-likeness, kind="stable").tolist():
        x, y = top(int(a[place])), top(int(b[place]))
        if x != y:
            parent[x] = y
            kept.append(place)
            if len(kept) == n - 1:
                break
    return np.array(kept, np.int64)


def bucket_pairs(node: np.ndarray, size: np.ndarray, bitmap: np.ndarray, root: np.ndarray,
                 percent: int, forest: bool) -> np.ndarray:
    """Candidate pairs (two columns of nodes) of one bucket."""
    found = list(SignatureTree(size, bitmap, root).pairs(percent))
    a, b, overlap = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3
    if forest and len(a) > 1:
        kept = spanning_pairs(a, b, overlap / (size[a] + size[b] - overlap), len(node))
        a, b = a[kept], b[kept]
    return np.stack([np.minimum(node[a], node[b]), np.maximum(node[a], node[b])], axis=1)


def candidate_pairs(members: DataFrame, percent: int, forest: bool) -> DataFrame:
    """Pairs (a, b) of nodes that share a bucket and may reach the threshold.

    members has key, node, n_shingles, bitmap and root.  A bucket larger than one tree
    is cut into parts, and every two parts meet in a tree of their own, so no task
    holds a whole large bucket.  With forest, a tree gives only the most alike pairs
    that connect its documents; without, all pairs that are not linked yet."""
    parts = members.groupBy("key").agg(
        F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")
    ).filter("n > 1 and low != high").select("key", F.ceil(F.col("n") / (TREE_SIZE // 2)).cast("int").alias("parts"))
    # Written first, so that Spark can split the rows of a very common key over several tasks.
    parts = materialize(parts, "tree-parts")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("parts") - F.lit(1))))
    rows = members.join(parts, "key").withColumn("own", own).withColumn("other", other)
    # Two parts meet once; a part alone meets itself where no other part is.
    rows = rows.filter((F.col("own") != F.col("other")) | (F.col("parts") == 1)).select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("tree"),
        "node", "n_shingles", "bitmap", "root",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest is not None else table
            trees = rest["tree"].to_numpy()
            end = int(np.searchsorted(trees, trees[-1]))
            if end:
                yield _search_trees(rest.slice(0, end), percent, forest)
                rest = rest.slice(end)
        if rest is not None and len(rest):
            yield _search_trees(rest, percent, forest)

    found = rows.repartition("tree").sortWithinPartitions("tree").mapInArrow(search, "a long, b long")
    return found.distinct()


def _search_trees(rows: pa.Table, percent: int, forest: bool) -> pa.RecordBatch:
    """All candidate pairs of rows sorted by tree."""
    rows = rows.combine_chunks()
    tree, node, size, root = (rows[c].to_numpy() for c in ("tree", "node", "n_shingles", "root"))
    bitmap = np.frombuffer(b"".join(rows["bitmap"].to_pylist()), np.uint64).reshape(-1, _WORDS)
    starts = np.flatnonzero(np.append(True, tree[1:] != tree[:-1]))
    ends = np.append(starts[1:], len(tree))
    pairs = [np.empty((0, 2), np.int64)]
    # Buckets of two, nearly all of them, are compared at once.
    two = starts[ends - starts == 2]
    if len(two):
        overlap = np.bitwise_count(bitmap[two] & bitmap[two + 1]).sum(1)
        hidden = size - np.bitwise_count(bitmap).sum(1)
        overlap = np.minimum(overlap + np.minimum(hidden[two], hidden[two + 1]), np.minimum(size[two], size[two + 1]))
        fine = ((100 + percent) * overlap >= percent * (size[two] + size[two + 1])) & (root[two] != root[two + 1])
        both = np.stack([node[two[fine]], node[two[fine] + 1]], axis=1)
        pairs.append(np.sort(both, axis=1))
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        if end - start > 2:
            here = slice(start, end)
            pairs.append(bucket_pairs(node[here], size[here], bitmap[here], root[here], percent, forest))
    found = np.unique(np.concatenate(pairs), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def full_sets(docs: DataFrame, nodes: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """(node, shingles) for the given nodes, from the texts that stand for them."""

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(batch.column(1), width)
            arrays = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array([_digest(s) for s in sets], pa.binary()), arrays], ["digest", "shingles"])

        return work

    rows = id_and_text(docs, id_col, text_col)
    ids = sized_broadcast(nodes.select(F.col("id").alias("_wanted")).distinct())
    rows = rows.join(ids, F.col(id_col).eqNullSafe(F.col("_wanted")), "left_semi")
    sets = map_batches(rows, make, "digest binary, shingles array<long>")
    return sets.join(nodes, "digest").dropDuplicates(["node"]).select("node", "shingles")


def check_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(left, "a").join(right, "b").filter(100 * common >= percent * union).select("a", "b")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Adds root, the smallest node of the component; a node without links is its own."""
    found = nodes.join(roots.withColumnRenamed("root", "_root"), "node", "left")
    return found.withColumn("root", F.coalesce("_root", "node")).drop("_root")


def similar_groups(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of similar documents: (id_col, n_shingles, component_id), one row per document.

    Documents are linked when their shared shingles are at least percent of all their
    shingles; component_id is the smallest identifier that links reach.  A text with
    fewer than `width` words has its whole sequence as one shingle.  A text without
    words, or a null text, is linked with nothing.  Equal texts are linked at any size;
    a null identifier counts as the largest.  Other columns are ignored.

    Links are searched twice.  First each tree gives only the pairs that would connect
    its documents, which settles groups of very many copies with few pairs.  Then all
    remaining pairs between different components are checked, so no link is lost."""
    sketches = materialize(sketch(docs, width, id_col, text_col), "shingle-sketches")
    nodes = (
        sketches.filter("n_shingles > 0").groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"), F.first("bitmap").alias("bitmap"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = materialize(nodes, "shingle-sets")
    keys = nodes.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    keys = materialize(keys.join(shared, "key"), "shared-buckets")
    paired = materialize(nodes.join(keys.select("node").distinct(), "node").select("node", "digest", "id"), "paired-sets")
    sets = materialize(full_sets(docs, paired, width, id_col, text_col), "full-sets")

    def search(roots: DataFrame | None, forest: bool) -> DataFrame:
        members = nodes.select("node", "n_shingles", "bitmap", F.col("node").alias("root"))
        if roots is not None:
            members = _with_roots(members.drop("root"), roots)
        pairs = materialize(candidate_pairs(keys.join(members, "node"), percent, forest), "candidate-pairs")
        return materialize(check_pairs(pairs, sets, percent), "similar-pairs")

    links = search(None, forest=True)
    more = search(connected_components(links), forest=False)
    roots = connected_components(links.unionByName(more))
    homes = _with_roots(nodes.select("node", "digest", "id"), roots)
    smallest = homes.groupBy("root").agg(F.min("id").alias("component_id"))
    homes = homes.join(smallest, "root").select("digest", "component_id")
    return sketches.select("id", "n_shingles", "digest").join(homes, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", _own_or(F.col("component_id"), F.col("n_shingles"), F.col("id")).alias("component_id")
    )


def _own_or(component: Column, n_shingles: Column, own: Column) -> Column:
    return F.when(n_shingles > 0, component).otherwise(own)


def drop_similar(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of similar ones, with all their columns.

    The one with the smallest identifier stays, null counting as the largest; rows that
    repeat its identifier and text stay too.  Documents are told apart by identifier and
    text together, since several may have none or share one."""
    own, text = F.col(f"`{id_col}`"), F.md5(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    key = F.struct(own.isNull().alias("none"), own.alias("id"), text.alias("text"))
    groups = similar_groups(docs.select(key.alias("key"), F.col(f"`{text_col}`").alias("text")), percent, width, "key", "text")
    dropped_id, dropped_text = (unused_prefix(docs) + name for name in ("id", "text"))
    dropped = groups.filter(F.col("key") != F.col("component_id")).select(
        F.col("key.id").alias(dropped_id), F.col("key.text").alias(dropped_text)
    ).distinct()
    return docs.join(dropped, own.eqNullSafe(F.col(dropped_id)) & (text == F.col(dropped_text)), "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), percent=85, width=4)
