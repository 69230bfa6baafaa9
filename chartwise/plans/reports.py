"""Text reports of the profiles: one sentence per country, and per-measure
listings.  Results are one row per country, so the ordered window that
numbers them runs over an aggregated table, never over data rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.functions.formatting import double_text, profile_sentence
from chartwise.schema import MEASURE_TITLES, MEASURES


def report_lines(profile: DataFrame) -> DataFrame:
    """position (1-based, ascending country), country, line."""
    w = Window.orderBy("country")
    sentence = profile_sentence(F.col("country"), {m: F.col(f"avg_{m}") for m in MEASURES})
    return profile.select(
        F.row_number().over(w).cast("long").alias("position"), "country", sentence.alias("line")
    )


def country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report sentences of the flagship profile in ascending country order."""
    from chartwise.plans.profiles import country_profile

    return report_lines(country_profile(spark, tables_dir))


def run_country_report(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the report as text, one line per country, in position order."""
    from chartwise.sources.sinks import write_text

    report = country_report(spark, tables_dir)
    write_text(report, out_path, "position")
    return report


def unordered_report_lines(profile: DataFrame) -> DataFrame:
    sentence = profile_sentence(F.col("country"), {m: F.col(f"avg_{m}") for m in MEASURES})
    return profile.select("country", sentence.alias("line"))


def country_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report sentences of the line-by-line profile, in no set order."""
    from chartwise.plans.line_profiles import country_profile_lines

    return unordered_report_lines(country_profile_lines(spark, tables_dir))


def run_country_report_lines(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    from chartwise.sources.sinks import write_text

    report = country_report_lines(spark, tables_dir)
    write_text(report, out_path)
    return report


def metric_listing_of(profile: DataFrame) -> DataFrame:
    """measure, position, country, value, line: a '<Title>:' row at
    position 0, then '<country>: <value>' per country in country order."""
    w = Window.orderBy("country")
    numbered = profile.select("country", F.row_number().over(w).cast("long").alias("position"),
                              *[f"avg_{m}" for m in MEASURES])
    stacked = numbered.select(
        "country",
        "position",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"avg_{m}").alias("value")) for m in MEASURES])
        ).alias("_mv"),
    ).select(
        F.col("_mv.measure").alias("measure"),
        "position",
        "country",
        F.col("_mv.value").alias("value"),
        F.concat(F.col("country"), F.lit(": "), double_text(F.col("_mv.value"))).alias("line"),
    )
    titles = profile.sparkSession.createDataFrame(
        [(m, 0, None, None, f"{MEASURE_TITLES[m]}:") for m in MEASURES],
        "measure string, position bigint, country string, value double, line string",
    )
    return titles.unionByName(stacked)


def metric_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure, a title line and one 'country: value' line per country of the flagship profile, in country order."""
    from chartwise.plans.profiles import country_profile

    return metric_listing_of(country_profile(spark, tables_dir))


def run_metric_listing(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write one text listing per measure, title first, in position order."""
    from chartwise.sources.sinks import write_text

    listing = metric_listing(spark, tables_dir)
    for m in MEASURES:
        write_text(listing.filter(F.col("measure") == m), f"{out_dir}/{m}", "position")
    return listing
