"""Links equal those of comparing all pairs; the graph's recall holds on hard data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwise.operators.components import connected_components
from chartwise.llm import near_vectors
from chartwise.llm.hnsw import SmallWorld
from chartwise.llm.near_vectors import near_duplicates


def clustered(seed, n, d=24):
    """Unit vectors: some alone, some in small groups, a third around one common vector."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(n, d))
    home = np.where(draw.random(n) < 0.33, 0, draw.integers(0, n, n))
    rows = centres[home] + 0.25 * draw.random((n, 1)) * draw.normal(size=(n, d))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@pytest.mark.parametrize("n", [1, 2, 63, 3000])
def test_graph_finds_near_vectors(n):
    rows = clustered(n, n)
    graph = SmallWorld(rows)
    query, hit = graph.within(rows.astype(np.float32), 0.9, graph.audited_beam(0.9))
    true = int((rows @ rows.T >= 0.9).sum())
    assert len(set(zip(query.tolist(), hit.tolist(), strict=True))) >= 0.99 * true


def test_audit_counts_lone_vectors_like_large_groups(monkeypatch):
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(2000, 24))
    rows[:1000] = rows[0] + 0.01 * draw.normal(size=(1000, 24))
    graph = SmallWorld(rows / np.linalg.norm(rows, axis=1, keepdims=True))

    def group_only(queries, least, beam):
        query, hit = np.nonzero(queries @ graph.vectors.T >= least)
        crowded = np.bincount(query, minlength=len(queries))[query] > 100
        return (query, hit) if beam > graph.beam else (query[crowded], hit[crowded])

    monkeypatch.setattr(graph, "within", group_only)
    assert graph.audited_beam(0.9) == 2 * graph.beam


def plain_groups(vectors, least):
    """Links and smallest linked identifier of every row, by comparing all pairs."""
    usable = [i for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)]
    rows = {i: np.array(v, float) / np.linalg.norm(v) for i, v in vectors if i in usable}
    links = {i: [j for j in usable if j != i and len(rows[i]) == len(rows[j]) and rows[i] @ rows[j] >= least] for i in usable}
    found = {}
    for i, _ in vectors:
        reached, todo = {i}, [i]
        while todo:
            more = set(links.get(todo.pop(), [])) - reached
            reached |= more
            todo += more
        found[i] = (len(links.get(i, [])), min(reached), min(reached) == i)
    return found


def test_groups_equal_all_pairs(spark):
    rows = clustered(5, 400).round(6).tolist()
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 0.0], [2.0, 0.0], rows[7], rows[7], [3 * x for x in rows[9]]]
    vectors = list(enumerate(rows + odd))
    table = spark.createDataFrame([(i, v, i % 3) for i, v in vectors], "vec_id long, embedding array<double>, node int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicates(table).collect()}
    assert found == plain_groups(vectors, 0.9)


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (None, None)], "vec_id long, embedding array<float>")
    found = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0) for r in near_duplicates(table).collect())
    assert found == [(0, 0, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1)]
    assert near_duplicates(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    draw = np.random.default_rng(1)
    chain = draw.permutation(40) + 100
    links = [*zip(chain[:-1].tolist(), chain[1:].tolist(), strict=True), *((7, i) for i in range(8, 60)), (5, 5), (61, 60), (60, 61)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == dict.fromkeys(range(100, 140), 100) | dict.fromkeys(range(7, 60), 7) | {60: 60, 61: 60}


def test_vectors_ask_few_cells_and_find_their_neighbours(spark, monkeypatch):
    """Made-up vectors, every tenth with a neighbour just above the threshold."""
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 64)
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(6000, 48))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = draw.normal(size=(600, 48)) / np.sqrt(48)
    rows[1::10] = 0.92 * rows[::10] + np.sqrt(1 - 0.92**2) * aside
    rows[-500:] = rows[-1] + 0.01 * draw.normal(size=(500, 48))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    nodes = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows.tolist())], "node long, vector array<double>, copies long")
    cells = near_vectors._cells(nodes, 0.9)[48]
    assert len(cells.graph.vectors) > 60 and cells.asked < 0.5 * len(cells.graph.vectors)
    found = {r["node"]: r["n"] for r in near_vectors.link_nodes(nodes, 0.9).groupBy("node").agg(F.sum("linked").alias("n")).collect()}
    true = (rows @ rows.T >= 0.9).sum(1) - 1
    assert all(n <= true[i] for i, n in found.items())
    assert np.mean([found.get(i, 0) == true[i] for i in np.flatnonzero(true)]) >= 0.99
