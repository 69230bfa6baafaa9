"""Near-duplicate embeddings: a small-world graph of pivots leads every vector to the cells that can hold its neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.components import connected_components
from chartwise.operators.joins import sized_broadcast
from chartwise.llm.hnsw import SmallWorld
from chartwise.llm.tables import read_table
from chartwise.session import materialize

# A vector lies in the cell of its nearest pivot.  Pivots are vectors of the table, one for
# so many, and every task holds their graph.
CELL_VECTORS = 4096
MOST_PIVOTS = 4096
# A cell with more vectors, such as a large group of close ones, is compared in parts.
PART_VECTORS = 16_384
LEAST_TASKS = 8
# Vectors that the number of cells to ask is measured with, and the share of their
# neighbours that those cells must hold.
AUDITED = 4096
RECALL = 0.995
# Comparisons are in single precision; what comes this near to the threshold is compared again in double.
MARGIN = 1e-4
# Queries compared together, and doubtful pairs compared again together.
QUERIES_AT_ONCE = 256
PAIRS_AT_ONCE = 200_000


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column(batch.schema.get_field_index("vector")).flatten().to_numpy(zero_copy_only=False)
    rows = values.astype(np.float64).reshape(batch.num_rows, -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class _Groups:
    """Which of a part's vectors belong together so far, by the place of the first."""

    def __init__(self, size: int):
        self.group = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unite the groups of each pair.  Returns one pair of places for every two groups that
        became one, so all calls together return fewer pairs than the part has vectors."""
        ends, heads = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while True:
            a, b = self.group[left], self.group[right]
            apart = a != b
            if not apart.any():
                return np.concatenate(ends), np.concatenate(heads)
            parent = np.arange(len(self.group))
            np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            moved = np.flatnonzero(parent != np.arange(len(parent)))
            ends.append(moved)
            heads.append(parent[moved])
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.group = parent[self.group]


class Cells:
    """The pivots' graph, and how many cells a vector asks to find its neighbours."""

    def __init__(self, pivots: np.ndarray, audited: np.ndarray, least: float, seed: int = 1):
        """Both have unit rows.  Of pivots that are linked, one is kept: a group of close
        vectors lies in one cell, however many pivots were drawn from it."""
        close = pivots @ pivots.T >= least
        kept = np.ones(len(pivots), bool)
        for i in range(len(pivots)):
            if kept[i]:
                kept[i + 1 :] &= ~close[i, i + 1 :]
        self.graph = SmallWorld(pivots[kept])
        self.beam, self.asked = self._audit(audited, least + 0.1 * (1 - least), np.random.default_rng(seed))

    def _audit(self, picked: np.ndarray, near: float, draw: np.random.Generator) -> tuple[int, int]:
        """Move vectors away until their cosine is just above the threshold.  Returns the beam
        and the number of cells that it takes to find the places they came from."""
        aside = draw.normal(size=picked.shape)
        aside -= (aside * picked).sum(1, keepdims=True) * picked
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
        moved, every, beam = near * picked + np.sqrt(1 - near**2) * aside, len(self.graph.vectors), 32
        while True:
            beam = min(beam, every)
            home, asked = (self.graph.nearest(v.astype(np.float32), beam) for v in (picked, moved))
            found = np.cumsum((asked == home[:, :1]).mean(0))
            if found[-1] >= RECALL:
                return beam, int(np.argmax(found >= RECALL)) + 1
            if beam == every:
                return every, every
            beam *= 2

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cells that each vector asks, its own first; -1 where the graph found fewer."""
        return self.graph.nearest(vectors.astype(np.float32), self.beam)[:, : self.asked]


def _cells(nodes: DataFrame, least: float) -> dict[int, Cells]:
    """Cells for vectors of each length, from a sample of bounded size.  A length that the
    sample misses has few vectors; they share one cell."""
    pivots = min(MOST_PIVOTS, -(-nodes.count() // CELL_VECTORS))
    if pivots < 2:
        return {}
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(pivots + AUDITED).select("vector").toArrow()
    lengths = np.array([len(v) for v in sample["vector"]])
    found = {}
    for length in np.unique(lengths).tolist():
        same = _unit(sample.filter(pa.array(lengths == length)).combine_chunks().to_batches()[0])
        drawn = max(1, round(pivots * len(same) / len(lengths)))
        if len(same) > drawn > 1:
            found[length] = Cells(same[:drawn], same[drawn:], least)
    return found


def _place(cells: dict[int, Cells]):
    """Adds each vector's length and the cells that it asks."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch["vector"]], np.int32)
            for length in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == length))
                asked = cells[length].of(_unit(rows)) if length in cells else np.zeros((rows.num_rows, 1), int)
                ends = np.concatenate([[0], np.cumsum((asked >= 0).sum(1))]).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(asked[asked >= 0].astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [rows["node"], rows["vector"], rows["copies"], pa.array(np.full(rows.num_rows, length, np.int32)), listed],
                    ["node", "vector", "copies", "length", "asked"])

    return place


def _compare_cells(least: float):
    """Rows come by part of a cell, its own vectors first and then the queries."""

    def near_pairs(asked: np.ndarray, stored: np.ndarray, single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        likeness = asked.astype(np.float32) @ single.T
        query, hit = np.nonzero(likeness >= least - MARGIN)
        fine = likeness[query, hit] >= least + MARGIN
        doubtful = np.flatnonzero(~fine)
        for start in range(0, len(doubtful), PAIRS_AT_ONCE):
            part = doubtful[start : start + PAIRS_AT_ONCE]
            fine[part] = np.einsum("kd,kd->k", asked[query[part]], stored[hit[part]]) >= least
        return query[fine], hit[fine]

    def ask(groups: _Groups, stored: np.ndarray, single: np.ndarray, ids: np.ndarray, copies: np.ndarray,
            asked: np.ndarray, by: np.ndarray) -> pa.RecordBatch:
        query, hit = near_pairs(asked, stored, single)
        other = by[query] != ids[hit]
        query, hit = query[other], hit[other]
        linked = np.bincount(query, copies[hit], len(by)).astype(np.int64)
        one = np.zeros(len(by), np.int64)
        one[query] = hit
        ends, heads = groups.join(one[query], hit)
        has = linked > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([by[has], ids[ends]])), pa.array(np.concatenate([ids[one[has]], ids[heads]])),
             pa.array(np.concatenate([linked[has], np.zeros(len(ends), np.int64)]))], ["node", "near", "linked"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, names, counts, groups = None, [], [], [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "cell", "part", "is_query")], 1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if start == end:
                    continue
                rows, (*at, is_query) = batch.slice(start, end - start), keys[start].tolist()
                if at != place:
                    place, parts, names, counts, groups = at, [], [], [], None
                vectors, node = _unit(rows), rows["node"].to_numpy()
                if not is_query:
                    parts.append(vectors)
                    names.append(node)
                    counts.append(rows["copies"].to_numpy())
                elif parts:
                    if groups is None:
                        stored, ids, copies = np.concatenate(parts), np.concatenate(names), np.concatenate(counts)
                        single, groups = stored.astype(np.float32), _Groups(len(stored))
                    for first in range(0, len(node), QUERIES_AT_ONCE):
                        some = slice(first, first + QUERIES_AT_ONCE)
                        yield ask(groups, stored, single, ids, copies, vectors[some], node[some])

    return compare


def link_nodes(nodes: DataFrame, least: float) -> DataFrame:
    """Links of every node, counted where they are found: (node, near, linked).

    nodes has node, vector and copies; two nodes are linked if their vectors have one length
    and at least that cosine, checked in double precision.  A node's links are the sum of
    linked, which counts each neighbour's copies.  The pairs (node, near) connect exactly
    the nodes that links connect.  Every vector is stored in one cell and asks the few
    that can hold its neighbours, so work grows little faster than the table.  There are
    at most two rows per node and part of a cell asked, however many vectors lie close together."""
    cells = _cells(nodes, least)
    placed = nodes.select("node", "vector", "copies").mapInArrow(
        _place(cells), f"node long, vector {nodes.schema['vector'].dataType.simpleString()}, copies long, length int, asked array<int>")
    placed = materialize(placed, "placed-vectors")
    home = F.get("asked", F.lit(0)).alias("cell")
    sizes = placed.groupBy("length", home).agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts"))
    sizes = sized_broadcast(materialize(sizes, "cell-sizes"))
    columns = ["node", "vector", "copies"]
    stored = placed.select("length", home, *columns).join(sizes, ["length", "cell"]).select(
        "length", "cell", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), F.lit(False).alias("is_query"), *columns)
    asked = placed.select("length", F.explode("asked").alias("cell"), *columns).join(sizes, ["length", "cell"]).select(
        "length", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("is_query"), *columns)
    tasks = max(LEAST_TASKS, sum(len(c.graph.vectors) for c in cells.values()))
    dealt = stored.unionByName(asked).repartition(tasks, "length", "cell", "part")
    return dealt.sortWithinPartitions("length", "cell", "part", "is_query").mapInArrow(_compare_cells(least), "node long, near long, linked long")


def near_duplicates(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: (id_col, n_links, component_id, kept).

    Vectors are linked when their cosine is at least `least`.  n_links counts the other
    rows linked directly, equal vectors among them; component_id is the smallest
    identifier that links reach; kept marks the row that has it.  A vector that is null,
    empty or zero, or holds a null or non-finite component, is linked with nothing.
    Equal vectors are searched once, however many there are."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = rows.filter(is_usable(F.col("vector")))
    nodes = usable.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    links = materialize(link_nodes(nodes, least), "vector-links")
    others = links.groupBy("node").agg(F.sum("linked").alias("others"))
    homes = nodes.join(connected_components(links.select("node", "near")), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = homes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = homes.join(smallest, "root").join(others, "node", "left").select(
        F.col("vector").alias("_vector"), "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component_id", "id")
    return rows.join(found, F.col("vector") == F.col("_vector"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.9."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
