"""Which markets chart songs first, and which markets they lead."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.operators.joins import sized_broadcast
from chartwise.plans.charts import DAY_SQL, counted_days
from chartwise.plans.sql_rules import trim_sql
from chartwise.sources.tables import load_table

# How much of a market's score comes from the markets that follow it; all markets share the rest.
FOLLOWED_SHARE = 0.85


def first_days(rows: DataFrame) -> DataFrame:
    """(track_id, market, first_day): when each track enters each market's chart."""
    return counted_days(rows).groupBy("track_id", "market").agg(F.min("day").alias("first_day"))


def market_entry_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after its first chart day anywhere a track reaches each market."""
    entries = first_days(load_table(spark, tables_dir, "chart_rows"))
    start = F.min("first_day").over(Window.partitionBy("track_id"))
    return entries.withColumn("lag_days", F.datediff("first_day", start))


def lead_counts(entries: DataFrame, markets: DataFrame) -> DataFrame:
    """(leader, follower, n_tracks): how many tracks enter the leader's chart on an earlier day.

    A track's list of entries is no longer than the market table, and its pairs are
    counted within each task before they are shuffled."""
    known = entries.join(sized_broadcast(markets.select("market_id", F.col("country_code").alias("market"))), "market")
    lists = known.groupBy("track_id").agg(F.collect_list(F.struct("first_day", "market_id")).alias("entries"))
    later = lambda one: F.filter("entries", lambda other: other["first_day"] > one["first_day"])
    pairs = F.flatten(F.transform("entries", lambda one: F.transform(
        later(one), lambda other: F.struct(one["market_id"].alias("leader"), other["market_id"].alias("follower"))
    )))
    return lists.select(F.inline(pairs)).groupBy("leader", "follower").agg(F.count(F.lit(1)).alias("n_tracks"))


def lead_scores(led: np.ndarray) -> np.ndarray:
    """Scores that add up to 1, where led[b, a] tracks were in market a before market b.

    Every market passes FOLLOWED_SHARE of its score to the markets that it follows, by
    their share of its tracks; one that follows nobody passes it to all alike."""
    size = len(led)
    followed = led.sum(axis=1, keepdims=True)
    passed = np.where(followed > 0, led / np.maximum(followed, 1), 1 / size)
    return np.linalg.solve(np.eye(size) - FOLLOWED_SHARE * passed.T, np.full(size, (1 - FOLLOWED_SHARE) / size))


def market_lead_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every market with how much it leads: high where tracks chart before they reach
    markets that lead themselves.

    Tracks are counted by Spark; only the counts between markets, whose number does not
    grow with the charts, are solved for in one place."""
    markets = load_table(spark, tables_dir, "markets").select("market_id", "country_code")
    rows = markets.orderBy("market_id").collect()
    if not rows:
        return spark.createDataFrame([], "market_id long, country_code string, n_led long, n_followed long, score double")
    place = {row["market_id"]: i for i, row in enumerate(rows)}
    led = np.zeros((len(rows), len(rows)))
    for leader, follower, n_tracks in lead_counts(first_days(load_table(spark, tables_dir, "chart_rows")), markets).collect():
        led[place[follower], place[leader]] = n_tracks
    found = zip(rows, led.sum(axis=0), led.sum(axis=1), lead_scores(led), strict=True)
    return spark.createDataFrame(
        [(row["market_id"], row["country_code"], int(ahead), int(behind), float(score)) for row, ahead, behind, score in found],
        "market_id long, country_code string, n_led long, n_followed long, score double",
    )


# --- reference SQL (DuckDB) --------------------------------------------------

_ENTRIES_SQL = (
    f"e AS (SELECT track_id, upper({trim_sql('country')}) AS market, min({DAY_SQL}) AS first_day FROM chart_rows "
    f"WHERE track_id <> '' AND country IS NOT NULL AND {DAY_SQL} IS NOT NULL GROUP BY ALL)"
)

MARKET_ENTRY_LAG_SQL = (
    f"WITH {_ENTRIES_SQL} SELECT track_id, market, first_day, "
    "(first_day - min(first_day) OVER (PARTITION BY track_id))::INT AS lag_days FROM e"
)

# The counts between markets, from which the scores follow.
LEAD_COUNTS_SQL = (
    f"WITH {_ENTRIES_SQL}, k AS (SELECT * FROM e JOIN markets ON country_code = market) "
    "SELECT a.market_id AS leader, b.market_id AS follower, count(*) AS n_tracks "
    "FROM k a JOIN k b ON a.track_id = b.track_id AND a.first_day < b.first_day GROUP BY ALL"
)
