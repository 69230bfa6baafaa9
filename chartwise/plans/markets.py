"""Queries that match chart records to the markets dimension table.

Records are first reduced to one row per normalized country code (partial +
final aggregate), and only that small table is joined to `markets`, so the
join never touches data rows.  `markets` is a fixed table (one row per chart
market); it is broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.joins import sized_broadcast
from chartwise.operators.records import normalized_key, parsed_all_numbers, with_parsed_measures
from chartwise.plans.sql_rules import all_numbers_sql, number_sql, trim_sql
from chartwise.schema import MEASURES
from chartwise.sources.tables import load_table


def region_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-weighted means of the five measures per market region."""
    rows = load_table(spark, tables_dir, "chart_rows")
    markets = load_table(spark, tables_dir, "markets").select("market_id", "country_code", "region")
    keyed = rows.filter(F.col("country").isNotNull()).withColumn("code", normalized_key(F.col("country")))
    kept = with_parsed_measures(keyed, ["code"]).filter(parsed_all_numbers())
    per_code = kept.groupBy("code").agg(
        *[F.sum(m).alias(f"{m}_sum") for m in MEASURES], F.count(F.lit(1)).alias("n")
    )
    matched = per_code.join(sized_broadcast(markets), per_code.code == markets.country_code)
    return matched.groupBy("region").agg(
        F.sum("n").alias("n"),
        F.count_distinct("market_id").alias("n_markets"),
        *[(F.sum(f"{m}_sum") / F.sum("n")).alias(f"avg_{m}") for m in MEASURES],
    )


def market_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: records, distinct chart days, first and last day."""
    rows = load_table(spark, tables_dir, "chart_rows")
    markets = load_table(spark, tables_dir, "markets").select("market_id", "country_code")
    per_day = (
        rows.filter(F.col("country").isNotNull())
        .groupBy(normalized_key(F.col("country")).alias("code"), "snapshot_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_code = per_day.groupBy("code").agg(
        F.sum("n").alias("n_rows"),
        F.count("snapshot_date").alias("n_days"),
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
    )
    return sized_broadcast(markets).join(per_code, markets.country_code == per_code.code, "left").select(
        "market_id",
        "country_code",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
        "first_day",
        "last_day",
    )


# --- reference SQL (DuckDB) --------------------------------------------------

REGION_PROFILE_SQL = (
    "SELECT m.region, count(*) AS n, count(DISTINCT m.market_id) AS n_markets, "
    + ", ".join(f"avg({m}) AS avg_{m}" for m in MEASURES)
    + " FROM (SELECT upper(" + trim_sql("country") + ") AS code, "
    + ", ".join(
        f"{number_sql(c)} AS {m}"
        for c, m in zip(("duration_ms", "energy", "loudness", "speechiness", "tempo"), MEASURES)
    )
    + f" FROM chart_rows WHERE country IS NOT NULL AND {all_numbers_sql()}) r "
    "JOIN markets m ON r.code = m.country_code GROUP BY m.region"
)

MARKET_COVERAGE_SQL = (
    "SELECT m.market_id, m.country_code, count(r.code) AS n_rows, "
    "count(DISTINCT r.snapshot_date) AS n_days, min(r.snapshot_date) AS first_day, "
    "max(r.snapshot_date) AS last_day FROM markets m LEFT JOIN "
    f"(SELECT upper({trim_sql('country')}) AS code, snapshot_date FROM chart_rows "
    "WHERE country IS NOT NULL) r ON r.code = m.country_code GROUP BY m.market_id, m.country_code"
)
