"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the identifier and the whole text, a null text counting as empty."""
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))


def unused_prefix(df: DataFrame) -> str:
    """A prefix that no column has, for helper columns beside a caller's own."""
    prefix = "_"
    while any(c.lower().startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def small_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows of about max_bytes, one row at least,
    so that what a task holds beside its input does not depend on text length."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str,
                max_bytes: int = 8_000_000) -> DataFrame:
    """Apply a function to the small Arrow batches of every partition.

    make() runs once in each task and returns the function, so tables and models
    are set up once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in small_batches(batches, max_bytes):
            yield work(batch)

    return df.mapInArrow(run, schema)
