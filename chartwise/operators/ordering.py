"""A global 0-based row index in (file_name, line_no) order, without ever
funnelling data rows through one task.

Fast path: when every file's line numbers are gapless (count equals
max - min + 1; (file_name, line_no) is unique), a line's position is its
file's offset plus line_no - min.  The offsets come from a per-file table
(one row per file), so the lines are joined to a small table and nothing is
shuffled or sorted.

General path (gaps, e.g. after removing header copies): line numbers are
cut into wide buckets; a per-(file, bucket) count table, far smaller than the
data, gives each bucket's offset, and a row_number window partitioned by
(file, bucket) numbers the lines inside it.  A bucket spans a bounded range
of line numbers, so no window group is larger than the bucket width, and the
buckets spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators.joins import broadcast_if


def union_lines(*inputs: DataFrame) -> DataFrame:
    """UNION ALL that keeps input order: each input is tagged with its
    position (source 0, 1, ...), so ordering by (source, file, line) puts all
    of the first input before the second.  Duplicates and headers stay."""
    tagged = [df.withColumn("source", F.lit(i).cast("int")) for i, df in enumerate(inputs)]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def _file_stats(lines: DataFrame, file_col, line_col: str) -> DataFrame:
    return lines.groupBy(*file_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(line_col).alias("_lo"),
        F.max(line_col).alias("_hi"),
    )


def with_row_index(
    lines: DataFrame, file_col="file_name", line_col: str = "line_no"
) -> tuple[DataFrame, int]:
    """(lines with row_index, number of rows).  Triggers one small job.

    `file_col` may be a list of columns identifying a file in order, e.g.
    ["source", "file_name"] for the output of union_lines."""
    file_col = [file_col] if isinstance(file_col, str) else list(file_col)
    stats = _file_stats(lines, file_col, line_col)
    summary = stats.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n"),
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.bool_and(F.col("_hi") - F.col("_lo") + 1 == F.col("_n")), F.lit(True)).alias(
            "dense"
        ),
    ).first()
    n_rows, dense, n_files = int(summary["n"]), bool(summary["dense"]), int(summary["files"])
    if dense:
        earlier = Window.orderBy(*file_col).rowsBetween(Window.unboundedPreceding, -1)
        offsets = stats.select(
            *file_col, "_lo", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
        )
        indexed = lines.join(broadcast_if(offsets, n_files), file_col).select(
            *lines.columns,
            (F.col("_offset") + F.col(line_col) - F.col("_lo")).alias("row_index"),
        )
        return indexed, n_rows
    span = stats.agg(F.coalesce(F.sum(F.col("_hi") - F.col("_lo") + 1), F.lit(0))).first()[0]
    width = max(1 << 16, int(span) // (1 << 20) + 1)
    # At most files + span / width buckets, so the bucket table stays small.
    n_buckets = n_files + int(span) // width + 1
    return _indexed_by_buckets(lines, file_col, line_col, width, n_buckets), n_rows


def _indexed_by_buckets(lines: DataFrame, file_col, line_col: str, width: int,
                        n_buckets: int) -> DataFrame:
    keyed = lines.withColumn("_b", F.floor(F.col(line_col) / F.lit(width)))
    counts = keyed.groupBy(*file_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(*file_col, "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*file_col, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*file_col, "_b").orderBy(line_col)
    return keyed.join(broadcast_if(offsets, n_buckets), [*file_col, "_b"]).select(
        *lines.columns,
        (F.col("_offset") + F.row_number().over(inside) - F.lit(1)).alias("row_index"),
    )
