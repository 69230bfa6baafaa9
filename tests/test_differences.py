"""Differences between exports, and distinct tracks over spans of days."""

from __future__ import annotations

import datetime
import random

from chartwise.plans import variety
from chartwise.schema import CHART_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in CHART_COLUMNS)


def _plain(value):
    return None if value is None else value.replace('"', "").strip("".join(map(chr, range(33))))


def _found(frame):
    return sorted((r[0], r[1], r[2], r[3], r[4] and tuple(r[4])) for r in frame.collect())


def test_spans_are_answered_from_the_summaries(spark, sf0001, workdir):
    daily = variety.run_daily_tracks(spark, sf0001, f"{workdir}/daily")
    last = {r["market"]: r["approx_tracks"] for r in variety.rolling_tracks(daily, 100_000).groupBy("market").agg({"approx_tracks": "max"}).withColumnRenamed("max(approx_tracks)", "approx_tracks").collect()}
    whole = {r["market"]: r["approx_tracks"] for r in variety.tracks_between(daily, datetime.date(2000, 1, 1), datetime.date(2100, 1, 1)).collect()}
    assert whole == last and len(whole) > 50


def test_large_counts_are_close(spark):
    rows = spark.range(60_000).selectExpr(
        "cast(id % 20000 as string) track_id", "'us' country", "cast(date_add(date'2024-01-01', cast(id % 3 as int)) as string) snapshot_date")
    found = [r["approx_tracks"] for r in variety.rolling_tracks(variety.daily_tracks(rows), 2).orderBy("day").collect()]
    assert len(found) == 3 and all(abs(x / 20_000 - 1) < 0.1 for x in found[1:])
