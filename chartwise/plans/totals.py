"""Per-country running totals kept in a stored table, merged batch by batch.

The stored table holds mergeable totals (five sums and a count per trimmed
country).  Merging a batch is a full outer join of the stored totals with the
batch's totals, both one row per key, then a rewrite of that small table as
a new version.  Next to each version stand the names of the files it added.  A file
is merged once: later batches leave out the files that any committed version names,
however the batches are cut.

A version counts only once the ledger lists it.  A job that stops before that leaves
an unlisted version behind, which the next merge replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.lines import first_line
from chartwise.plans.line_profiles import line_totals
from chartwise.schema import MEASURES
from chartwise.session import fresh_folder, path_exists
from chartwise.sources.tables import load_table

TOTAL_COLUMNS = ("country", *[f"{m}_sum" for m in MEASURES], "n")


def latest_version(spark: SparkSession, store: str) -> int | None:
    """The last committed version; None for a store that does not exist yet.  A
    ledger that cannot be read is an error, never an empty store."""
    if not path_exists(spark, f"{store}/ledger"):
        return None
    return spark.read.schema("version bigint").parquet(f"{store}/ledger").agg(F.max("version")).first()[0]


def stored_totals(spark: SparkSession, store: str) -> DataFrame:
    """The latest version of the stored totals (empty if none yet)."""
    version = latest_version(spark, store)
    if version is None:
        return spark.createDataFrame(
            [], "country string, " + ", ".join(f"{m}_sum double" for m in MEASURES) + ", n bigint"
        )
    return spark.read.parquet(f"{store}/totals/v={version}")


def merged_files(spark: SparkSession, store: str) -> DataFrame:
    """The names of all files merged so far."""
    version = latest_version(spark, store)
    if version is None:
        return spark.createDataFrame([], "file_name string")
    return spark.read.parquet(f"{store}/files").filter(F.col("v") <= version).select("file_name")


def merge_batch(spark: SparkSession, store: str, lines: DataFrame, header: str | None) -> bool:
    """Merge the export files of a batch that are not merged yet; False if all are."""
    new_files = lines.select("file_name").distinct().join(merged_files(spark, store), "file_name", "left_anti")
    last = latest_version(spark, store)
    version = 0 if last is None else last + 1
    new_files.write.mode("overwrite").parquet(f"{store}/files/v={version}")
    new_files = spark.read.parquet(f"{store}/files/v={version}")
    if new_files.isEmpty():
        return False
    old = stored_totals(spark, store).alias("o")
    new = line_totals(lines.join(new_files, "file_name", "left_semi"), header).alias("b")
    merged = old.join(new, F.col("o.country") == F.col("b.country"), "full_outer").select(
        F.coalesce("o.country", "b.country").alias("country"),
        *[
            (F.coalesce(f"o.{m}_sum", F.lit(0.0)) + F.coalesce(f"b.{m}_sum", F.lit(0.0))).alias(f"{m}_sum")
            for m in MEASURES
        ],
        (F.coalesce("o.n", F.lit(0)) + F.coalesce("b.n", F.lit(0))).cast("long").alias("n"),
    )
    merged.write.mode("overwrite").parquet(f"{store}/totals/v={version}")
    spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(f"{store}/ledger")
    return True


def country_totals_upsert(spark: SparkSession, tables_dir: str, cutoff=None,
                          store: str | None = None) -> DataFrame:
    """Totals after merging two batches split at `cutoff` (landed_at).

    Batch one is the files landed before the cutoff, batch two the rest.  The
    default cutoff is the median landing time of the files."""
    lines = load_table(spark, tables_dir, "chart_lines")
    header = first_line(lines)
    if cutoff is None:
        files = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
        cutoff = files.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    store = store or fresh_folder(spark, "country-totals")
    early = F.coalesce(F.col("landed_at") < F.lit(cutoff), F.lit(False))
    for batch in (lines.filter(early), lines.filter(~early)):
        merge_batch(spark, store, batch, header)
    return stored_totals(spark, store).select(*TOTAL_COLUMNS)
