"""Queries that read export files from a folder, as their users run them.

`folder` holds the export files (one CSV file per export).  Text and CSV scans both
split large files across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.text import drop_final_cr
from chartwise.operators.aggregates import group_means
from chartwise.operators.lines import bad_lines, classify_lines, first_line, good_lines
from chartwise.functions.numbers import require_number
from chartwise.operators.ordering import union_lines, with_row_index
from chartwise.operators.records import kept_records, key_is_usable, project_positions, quarantined_records
from chartwise.operators.sharding import assign_shards
from chartwise.plans.profiles import profile_records
from chartwise.schema import COUNTRY_FIELD, MEASURE_FIELDS, MEASURES
from chartwise.session import materialize
from chartwise.sources.csv_files import scan_csv, scan_quoted_csv
from chartwise.sources.text_files import first_file, first_file_line, number_rows, scan_lines, text_scan


def scan_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no, value: one row per physical line."""
    return scan_lines(spark, folder)


def scan_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, record_no and the 25 text fields of each CSV record."""
    return scan_csv(spark, folder)


def folder_header(spark: SparkSession, folder: str) -> str | None:
    """The first line of the first file by name, read from that file alone."""
    path = first_file(spark, folder)
    if path is None:
        return None
    rows = first_file_line(spark, path).collect()
    return rows[0]["value"] if rows else None


def country_profile_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Line-by-line profile of the export files in a folder.  The profile
    needs no line numbers: the header comes from the first file's first
    line, and every other line is parsed where it is read."""
    lines = scan_lines(spark, folder, numbered=False)
    return group_means(good_lines(classify_lines(lines, folder_header(spark, folder))), ["country"])


def run_country_profile_text_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the profile and a quarantine of bad lines."""
    from chartwise.sources.sinks import write_table

    lines = scan_lines(spark, folder)
    classified = classify_lines(lines, first_line(lines))
    write_table(group_means(good_lines(classified), ["country"]), f"{out_dir}/profile")
    write_table(bad_lines(classified).select("file_name", "line_no", "value", "reason"),
                f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/profile")


def country_profile_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship profile of the CSV records of the export files in a folder."""
    return profile_records(scan_csv(spark, folder, numbered=False))


def country_profile_csv_files_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of quoted CSV files as a validation gate: a record with a usable key
    and a measure that is not a number fails the job before there is a result.

    Quotes inside a field may be doubled or follow a backslash, mixed within a file."""
    recs = project_positions(scan_quoted_csv(spark, folder).drop("file_name", "record_no"),
                             {"country": COUNTRY_FIELD, **{m: i for m, i in MEASURE_FIELDS.items()}})
    kept = recs.filter(key_is_usable(F.col("country"))).select(
        "country", *[require_number(F.col(m), what=m).alias(m) for m in MEASURES]
    )
    # Writing the small result first runs every check before anything is returned.
    return materialize(group_means(kept, ["country"]), "strict-profile").orderBy("country")


def run_country_profile_csv_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the profile and a quarantine of records with a bad measure."""
    from chartwise.sources.sinks import write_table

    recs = scan_csv(spark, folder)
    write_table(group_means(kept_records(recs), ["country"]), f"{out_dir}/profile")
    write_table(quarantined_records(recs), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/profile")


def merge_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of the given files, one file after the other in the order given:
    source (the file's place in the list), file_name, line_no, value.

    A line ends at a line feed only, so a carriage return stays; headers and blank
    lines count, and a file named twice comes twice."""
    joined = union_lines(*[text_scan(spark, path) for path in paths])
    return number_rows(joined, [F.col("value")], "line_no", extra=["source"]).drop("file_path")


def merge_and_shard_files(spark: SparkSession, paths: list[str], out_path: str, n: int = 4) -> DataFrame:
    """Merge files in the order given, cut their lines into n consecutive shards and
    write each to out_path/shard=<k>, replacing earlier output.

    Returns shard, row_index, file_name, line_no and value of every line."""
    from chartwise.sources.sinks import write_shards

    indexed, n_rows = with_row_index(merge_files(spark, paths), ["source", "file_name"])
    shards = assign_shards(indexed, n_rows, n, "last").select("shard", "row_index", "file_name", "line_no", "value")
    write_shards(shards, out_path, n)
    return shards


def shard_roundtrip(spark: SparkSession, lines: DataFrame, shard_folder: str) -> DataFrame:
    """Compare shard files read back (shard, then file, then line order)
    with the input lines in (file_name, line_no) order, position by
    position.  One row: n_input, n_read, n_mismatch, ok.  Shards are read in the
    order of their numbers, not of their names.

    Both sides get a global row index from small offset tables, and the
    comparison is one full outer join on that index."""
    expected, n_input = with_row_index(lines.select("file_name", "line_no", "value"))
    read = scan_lines(spark, shard_folder, keep_path=True, recursive=True).select(
        F.regexp_extract("file_path", r"/shard=(\d+)/", 1).cast("int").alias("shard"), "file_path", "line_no", "value"
    )
    got, n_read = with_row_index(read, ["shard", "file_path"])
    a = expected.select("row_index", drop_final_cr(F.col("value")).alias("_a"))
    b = got.select("row_index", drop_final_cr(F.col("value")).alias("_b"))
    diff = a.join(b, "row_index", "full_outer").agg(
        F.count_if(~F.col("_a").eqNullSafe(F.col("_b"))).alias("n_mismatch")
    )
    return diff.select(
        F.lit(n_input).cast("long").alias("n_input"),
        F.lit(n_read).cast("long").alias("n_read"),
        F.col("n_mismatch").cast("long"),
        ((F.col("n_mismatch") == 0) & F.lit(n_input == n_read)).alias("ok"),
    )
