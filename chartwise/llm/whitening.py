"""Whitened embeddings: leading principal components, each scaled to variance one.

Vectors are put on a grid of whole numbers, so their sums and means are exact whatever the
partitioning.  Tasks reduce their centred rows block by block to one triangular factor (QR);
the factors are merged in two steps, and only the last one, as wide as a vector, reaches the
driver, where its singular values and directions are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.bidiagonal import leading_directions
from chartwise.llm.tables import read_table

# Entries outside the grid, after scaling, would make exact sums too large.
GRID_END = 2**35
# Directions with less spread than this, relative to the widest, hold rounding only.
LEAST_SPREAD = 1e-10
# Triangular factors left after the first merge.
MERGED_FACTORS = 16


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: n vectors, their sums S by dimension, the directions (one per
    row), their variances, and the variance of all dimensions together."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, in whole numbers."""
        return self.n * grid - self.sums

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) / self.n @ self.directions.T / np.sqrt(self.variances)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("grid"))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def on_grid(vector: Column, scale: int, offset: int) -> Column:
    """floor(scale * entry) + offset for every entry; null if an entry is null, not finite
    or beyond the grid."""
    wide = F.transform(vector, lambda x: F.floor(F.when(F.abs(x.cast("double")) < GRID_END / scale, x.cast("double")) * scale) + offset)
    return F.when(F.forall(wide, lambda x: x.isNotNull()), wide)


def _sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors there are and their exact sums by dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                n, sums = n + batch.num_rows, _rows(batch).sum(axis=0) + (sums if n else 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(np.full(len(sums), n)), pa.array(sums)], ["at", "n", "s"])

    found = rows.mapInArrow(add, "at long, n long, s long").groupBy("at").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("at").collect()
    return (found[0]["n"] if found else 0), np.array([r["s"] for r in found], np.int64)


def _factor(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor R of all centred rows; R'R / n is their covariance."""
    size = len(sums)

    def merge(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        factor = None
        for block in blocks:
            factor = np.linalg.qr(block if factor is None else np.vstack([factor, block]), mode="r")
        if factor is not None:
            yield pa.RecordBatch.from_arrays([pa.array([factor.ravel()], pa.list_(pa.float64()))], ["factor"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge((n * _rows(batch) - sums) / n for batch in batches if batch.num_rows)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge(batch.column(0).flatten().to_numpy().reshape(-1, size) for batch in batches if batch.num_rows)

    factors = rows.mapInArrow(first, "factor array<double>")
    for parts in (MERGED_FACTORS, 1):
        factors = factors.repartition(parts).mapInArrow(again, "factor array<double>")
    found = np.array(factors.first()["factor"]).reshape(-1, size)
    # Fewer vectors than dimensions leave a flat factor.
    return np.vstack([found, np.zeros((size - len(found), size))])


def fit_whitening(rows: DataFrame, components: int) -> Whitening | None:
    """Fit the leading components on all rows of a column `grid`, arrays of whole numbers of
    one length.  Directions without spread are left out; None if there are no rows."""
    n, sums = _sums(rows)
    if n == 0:
        return None
    factor = _factor(rows, n, sums)
    squares, directions = leading_directions(factor, min(components, len(sums)))
    wide = squares > LEAST_SPREAD**2 * squares.max(initial=0)
    return Whitening(n, sums, directions[wide], squares[wide] / n, float((factor**2).sum()) / n)


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at most.  The
    centred rows add up to exactly zero, so their products need no further centring."""
    size = len(fitted.variances)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            white = fitted.apply(_rows(batch)) if batch.num_rows else np.zeros((0, size))
            products += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(products.ravel())], ["at", "product"])

    found = rows.mapInArrow(multiply, "at long, product double").groupBy("at").agg(F.sum("product").alias("product")).orderBy("at").collect()
    covariance = np.array([r["product"] for r in found]).reshape(size, size) / fitted.n
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def _deviations(fitted: Whitening, grid: np.ndarray) -> list[int | None]:
    """Squared distances from the mean times n squared, exact; null beyond a long."""
    apart = fitted.centred(grid)
    if len(apart) and int(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2**63:
        exact = (apart.astype(object) ** 2).sum(axis=1)
        return [int(x) if x < 2**63 else None for x in exact]
    return (apart**2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 0, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: (id_col, component, n, deviation, whitened,
    explained, identity_error).

    The transform is fitted on all vectors, repeated ones as often as they occur, after
    putting each entry x on the grid floor(scale * x) + offset.  whitened is the centred
    vector along the component over its standard deviation, and explained the component's
    share of all variance.  deviation, the squared distance from the mean times n squared,
    is exact and finds outliers; it is null beyond a long.  Components are numbered from 1
    by falling variance; those without spread have no rows.  Left out are vectors that are
    null or empty, hold a null, non-finite or huge entry (2**35 / scale), or are not of the
    most frequent length (ties: the longer)."""
    rows = vectors.select(F.col(id_col), on_grid(F.col(vector_col), scale, offset).alias("grid")).filter(F.size("grid") > 0)
    length = rows.groupBy(F.size("grid").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.filter(F.size("grid") == (length["length"] if length else 0))
    fitted = fit_whitening(rows.select("grid"), components)
    kind = rows.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, size = identity_error(rows.select("grid"), fitted), len(fitted.variances)
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            grid, row = _rows(batch), np.repeat(np.arange(batch.num_rows), size)
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(grid))),
                pa.array(np.full(len(row), fitted.n)),
                pa.array(_deviations(fitted, grid), pa.int64()).take(pa.array(row)),
                pa.array(fitted.apply(grid).ravel()),
                pa.array(np.tile(fitted.variances / fitted.total_variance, len(grid))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings"), components=8, scale=1024, offset=100_000)
