"""How varied a market's chart is: distinct tracks over any span of days.

Every market and day is summed up once in a small sketch of its tracks.  Sketches of
several days merge into that of the whole span, so spans are answered from the summary
table alone.  A sketch is exact up to SKETCH_TRACKS tracks; beyond, two estimates in three
are within 1.6 percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.operators.records import normalized_key
from chartwise.plans.charts import DAY_SQL, chart_day
from chartwise.plans.sql_rules import trim_sql
from chartwise.session import materialize
from chartwise.sources.tables import load_table

# Base-2 logarithm of the number of tracks that a sketch keeps, and that number.
SKETCH_BITS = 12
SKETCH_TRACKS = 2**SKETCH_BITS


def daily_tracks(rows: DataFrame) -> DataFrame:
    """(market, day, tracks): a sketch of the tracks on each market's chart of each day."""
    rows = rows.filter((F.col("track_id") != "") & F.col("country").isNotNull())
    days = rows.select(normalized_key(F.col("country")).alias("market"), chart_day().alias("day"), "track_id")
    return days.filter("day is not null").groupBy("market", "day").agg(F.theta_sketch_agg("track_id", SKETCH_BITS).alias("tracks"))


def run_daily_tracks(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the daily summaries, replacing earlier output."""
    daily_tracks(load_table(spark, tables_dir, "chart_rows")).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def rolling_tracks(daily: DataFrame, window: int = 28) -> DataFrame:
    """(market, day, approx_tracks): distinct tracks of the window days up to each calendar
    day, from a market's first chart day to its last."""
    days = daily.groupBy("market").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    span = Window.partitionBy("market").orderBy(F.unix_date("day")).rangeBetween(1 - window, 0)
    merged = F.theta_union_agg("tracks", SKETCH_BITS).over(span)
    return days.join(daily, ["market", "day"], "left").select("market", "day", F.theta_sketch_estimate(merged).cast("double").alias("approx_tracks"))


def tracks_between(daily: DataFrame, first, last) -> DataFrame:
    """(market, approx_tracks) for the days from first to last."""
    merged = F.theta_union_agg("tracks", SKETCH_BITS)
    return daily.filter(F.col("day").between(first, last)).groupBy("market").agg(F.theta_sketch_estimate(merged).cast("double").alias("approx_tracks"))


def market_rolling_tracks(spark: SparkSession, tables_dir: str, window: int = 28) -> DataFrame:
    """Distinct tracks of every market's chart over the last 28 days, day by day."""
    return rolling_tracks(materialize(daily_tracks(load_table(spark, tables_dir, "chart_rows")), "daily-tracks"), window)


# --- reference SQL (DuckDB), exact up to a full sketch ----------------------

MARKET_ROLLING_TRACKS_SQL = (
    f"WITH d AS (SELECT DISTINCT upper({trim_sql('country')}) AS market, track_id, {DAY_SQL} AS day FROM chart_rows "
    "WHERE track_id <> '' AND country IS NOT NULL), "
    "c AS (SELECT market, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d WHERE day IS NOT NULL GROUP BY market) "
    "SELECT c.market, c.day, count(DISTINCT d.track_id)::DOUBLE AS approx_tracks FROM c LEFT JOIN d "
    "ON d.market = c.market AND d.day BETWEEN c.day - 27 AND c.day GROUP BY c.market, c.day"
)
