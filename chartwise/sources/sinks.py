"""Writers for tables, text reports and shard files.  All replace earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> None:
    """Write a parquet table, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def write_text(df: DataFrame, path: str, order_col: str | None = None, line_col: str = "line") -> None:
    """Write one text line per row.  With order_col, the rows are globally
    sorted first (range partitioning), so part files read in name order give
    the lines in order."""
    if order_col is not None:
        df = df.orderBy(order_col)
    df.select(F.col(line_col).alias("value")).write.mode("overwrite").text(path)


def _chunk(order_col: str, rows_per_file: int):
    """Zero-padded chunk number: folder names sort in line order.  Negative
    positions (a header placed before line 0) belong to the first chunk."""
    pos = F.greatest(F.col(order_col), F.lit(0))
    return F.lpad(F.floor(pos / F.lit(rows_per_file)).cast("string"), 10, "0")


def write_ordered_lines(df: DataFrame, path: str, order_col: str = "row_index",
                        value_col: str = "value", rows_per_file: int = 250_000) -> None:
    """Write lines in `order_col` order (a dense 0-based index) as text.

    Lines are cut into chunks of rows_per_file consecutive positions and each
    chunk is written to its own folder path/chunk=<10 digits>, sorted inside;
    reading the folders in name order gives the lines in order.  Because the
    chunk number is computed, not sampled, the input is read once (a range
    partitioning would first run it to sample boundaries)."""
    (
        df.withColumn("chunk", _chunk(order_col, rows_per_file))
        .repartition("chunk")
        .sortWithinPartitions("chunk", order_col)
        .select("chunk", F.col(value_col).alias("value"))
        .write.mode("overwrite")
        .partitionBy("chunk")
        .text(path)
    )


def write_shards(df: DataFrame, path: str, n_shards: int = 4, keep_empty: bool = False,
                 rows_per_file: int = 250_000, present=None) -> None:
    """Write each shard's lines below its own folder path/shard=<k>, in
    row_index order, no header added.

    Inside a shard, lines are cut into chunks of rows_per_file consecutive
    positions, each written (sorted) to path/shard=<k>/chunk=<10 digits>, so a
    shard's folders read in name order give its lines in order, the write
    spreads over many tasks, and the input is read once.  With keep_empty,
    shards that received no lines still get an empty folder.
    """
    spark = df.sparkSession
    (
        df.withColumn("chunk", _chunk("row_index", rows_per_file))
        .repartition("shard", "chunk")
        .sortWithinPartitions("shard", "chunk", "row_index")
        .select("shard", "chunk", "value")
        .write.mode("overwrite")
        .partitionBy("shard", "chunk")
        .text(path)
    )
    if keep_empty:
        if present is None:
            present = [r["shard"] for r in df.select("shard").distinct().collect()]
        present = set(present)
        empty = spark.createDataFrame([], "value string")
        for k in range(1, n_shards + 1):
            if k not in present:
                empty.write.mode("overwrite").text(f"{path}/shard={k}")
