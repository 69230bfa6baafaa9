"""Merging export files and cutting them into consecutive shards.

Input order is (file_name, line_no).  The global row index comes from a
per-file offset table (see operators.ordering), and shard numbers from
literals, so assigning shards is a narrow projection.  Only writing the
shards in order needs a shuffle, by chunks of consecutive positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.text import drop_final_cr
from chartwise.operators.aggregates import group_means
from chartwise.operators.lines import classify_lines, first_line, first_row, good_lines, header_matches
from chartwise.operators.ordering import with_row_index
from chartwise.operators.sharding import assign_shards, shards_present
from chartwise.session import materialize
from chartwise.sources.tables import load_table

SHARD_COLUMNS = ("shard", "row_index", "file_name", "line_no", "value")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "chart_lines").select("file_name", "line_no", "value")


def shard_lines(lines: DataFrame, n: int = 4, remainder: str = "last") -> tuple[DataFrame, int]:
    indexed, n_rows = with_row_index(lines)
    return assign_shards(indexed, n_rows, n, remainder).select(*SHARD_COLUMNS), n_rows


def merge_and_shard(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Every line, in order, cut into n shards; the remainder joins the last."""
    return shard_lines(_lines(spark, tables_dir), n, "last")[0]


def merge_and_shard_drop_remainder(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """n shards of exactly N div n lines; the last N mod n lines are left out."""
    return shard_lines(_lines(spark, tables_dir), n, "drop")[0]


def run_merge_and_shard(spark: SparkSession, tables_dir: str, out_path: str, n: int = 4,
                        remainder: str = "last") -> DataFrame:
    """Write each shard to out_path/shard=<k>, lines in order, no header."""
    from chartwise.sources.sinks import write_shards

    shards, n_rows = shard_lines(_lines(spark, tables_dir), n, remainder)
    write_shards(shards, out_path, n, keep_empty=(remainder == "drop"),
                 present=shards_present(n_rows, n, remainder))
    return shards


def without_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(~header_matches(F.col("value"), first_line(lines)))


def clean_merge_and_shard(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Header copies removed, then the remaining lines cut into n shards."""
    return shard_lines(without_headers(_lines(spark, tables_dir)), n, "last")[0]


def run_clean_merge_and_shard(spark: SparkSession, tables_dir: str, out_path: str, n: int = 4) -> DataFrame:
    """Write each shard as text starting with the header line."""
    from chartwise.sources.sinks import write_shards

    lines = _lines(spark, tables_dir)
    header = first_line(lines)
    shards, n_rows = shard_lines(lines.filter(~header_matches(F.col("value"), header)), n, "last")
    # The header goes first in every shard: row_index -1 sorts before line 0.
    heads = spark.createDataFrame(
        [(k, -1, None, None, header) for k in shards_present(n_rows, n, "last")],
        "shard int, row_index bigint, file_name string, line_no bigint, value string",
    )
    write_shards(shards.unionByName(heads), out_path, n)
    return shards


def shard_manifest(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Per non-empty shard: line count, row bounds, first and last line.

    Positions are dense, so the bounds follow from the number of lines; only the
    lines at the bounds are looked up."""
    shards, n_rows = shard_lines(_lines(spark, tables_dir), n, "last")
    size = n_rows // n
    starts = [size * k for k in range(n)] if size else [0]
    ends = sorted({*starts, *(start - 1 for start in starts[1:]), n_rows - 1})
    edge = F.struct("row_index", "file_name", "line_no")
    return shards.filter(F.col("row_index").isin(ends)).groupBy("shard").agg(
        F.min(edge).alias("_first"), F.max(edge).alias("_last")
    ).select(
        "shard",
        (F.col("_last.row_index") - F.col("_first.row_index") + 1).alias("n_lines"),
        F.col("_first.row_index").alias("first_row"),
        F.col("_last.row_index").alias("last_row"),
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
        F.col("_last.file_name").alias("last_file"),
        F.col("_last.line_no").alias("last_line_no"),
    )


def country_profile_per_shard(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """The line-by-line profile of each shard, one header for all files."""
    lines = _lines(spark, tables_dir)
    header = first_line(lines)
    shards, _ = shard_lines(lines, n, "last")
    good = good_lines(classify_lines(shards, header))
    return group_means(good, ["shard", "country"], with_count=True)


def merged_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header line at row_index 0, then every non-header line in order."""
    lines = _lines(spark, tables_dir)
    first = first_row(lines)
    body = lines.filter(~header_matches(F.col("value"), first and first["value"]))
    return _with_header_row(first, body)


def _with_header_row(first, body: DataFrame) -> DataFrame:
    """The header at row_index 0, then body in order; nothing without a header."""
    indexed, _ = with_row_index(body)
    shifted = indexed.select((F.col("row_index") + 1).alias("row_index"), "file_name", "line_no", "value")
    heads = [] if first is None else [(0, first["file_name"], first["line_no"], first["value"])]
    spark = body.sparkSession
    return spark.createDataFrame(heads, "row_index bigint, file_name string, line_no bigint, value string").unionByName(shifted)


def _clean_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """The lines the profiles can use, without a final CR."""
    good = good_lines(classify_lines(lines, header))
    return good.select("file_name", "line_no", drop_final_cr(F.col("value")).alias("value"))


def clean_merged_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header, then only the lines the profiles can use (final CR
    removed), in order; the rest is what run_merged_export quarantines.

    Numbering the lines reads them more than once, so they are parsed once into a work
    table first."""
    lines = _lines(spark, tables_dir)
    first = first_row(lines)
    good = _clean_lines(lines, first and first["value"])
    if first is not None:
        first = {**first.asDict(), "value": first["value"].removesuffix("\r")}
    return _with_header_row(first, materialize(good, "good-lines"))


def run_merged_export(spark: SparkSession, tables_dir: str, out_path: str, clean: bool = False,
                      quarantine_path: str | None = None) -> DataFrame:
    """Write the merged export as text in row_index order."""
    from chartwise.plans.line_profiles import quarantine_of
    from chartwise.sources.sinks import write_ordered_lines, write_table

    merged = clean_merged_export(spark, tables_dir) if clean else merged_export(spark, tables_dir)
    write_ordered_lines(merged, out_path)
    if clean and quarantine_path:
        lines = _lines(spark, tables_dir)
        write_table(quarantine_of(lines, first_line(lines)), quarantine_path)
    return merged


# --- reference SQL (DuckDB) --------------------------------------------------

def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


_FIRST_LINE_SQL = "(SELECT value FROM chart_lines ORDER BY file_name, line_no LIMIT 1)"


def _shards_sql(source: str, remainder: str) -> str:
    numbered = (
        "SELECT file_name, line_no, value, "
        "row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_index, count(*) OVER () AS n "
        f"FROM ({source}) AS s"
    )
    if remainder == "drop":
        return (
            "SELECT CAST(row_index // (n // 4) + 1 AS INTEGER) AS shard, row_index, file_name, line_no, value "
            f"FROM ({numbered}) AS o WHERE n >= 4 AND row_index < 4 * (n // 4)"
        )
    return (
        "SELECT CAST(CASE WHEN n // 4 = 0 THEN 4 ELSE least(row_index // (n // 4), 3) + 1 END AS INTEGER) "
        f"AS shard, row_index, file_name, line_no, value FROM ({numbered}) AS o"
    )


_NOT_HEADER_SQL = (
    f"SELECT file_name, line_no, value FROM chart_lines "
    f"WHERE {_trim_sql('value')} IS DISTINCT FROM {_trim_sql(_FIRST_LINE_SQL)}"
)

MERGE_AND_SHARD_SQL = _shards_sql("SELECT file_name, line_no, value FROM chart_lines", "last")
MERGE_AND_SHARD_DROP_REMAINDER_SQL = _shards_sql("SELECT file_name, line_no, value FROM chart_lines", "drop")
CLEAN_MERGE_AND_SHARD_SQL = _shards_sql(_NOT_HEADER_SQL, "last")

SHARD_MANIFEST_SQL = (
    "SELECT shard, count(*) AS n_lines, min(row_index) AS first_row, max(row_index) AS last_row, "
    "arg_min(file_name, row_index) AS first_file, arg_min(line_no, row_index) AS first_line_no, "
    "arg_max(file_name, row_index) AS last_file, arg_max(line_no, row_index) AS last_line_no "
    f"FROM ({MERGE_AND_SHARD_SQL}) AS m GROUP BY shard"
)

MERGED_EXPORT_SQL = (
    "SELECT 0::BIGINT AS row_index, file_name, line_no, value FROM "
    "(SELECT * FROM chart_lines ORDER BY file_name, line_no LIMIT 1) AS h "
    "UNION ALL SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_index, file_name, line_no, value "
    f"FROM ({_NOT_HEADER_SQL}) AS b"
)
