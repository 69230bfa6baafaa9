"""Queries without reference SQL, checked against plain-Python versions,
their stated error bounds, or laws they must obey."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from chartwise.plans import  reports
from tests import brute
from tests.conftest import assert_same_rows


def table(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def kept_groups(tables_dir, extra=None):
    rows = table(tables_dir, "chart_rows")
    groups = defaultdict(list)
    for r in rows.itertuples(index=False):
        c = r.country
        if c is None or c == "" or c.lower() == "country":
            continue
        vals = [getattr(r, m) for m in brute.MEASURE_COLUMNS]
        if not all(brute.is_number(v) for v in vals):
            continue
        key = c if extra is None else (c, getattr(r, extra))
        groups[key].append([brute.number(v) for v in vals])
    return groups


def _bits(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


def test_exact_means_with_extreme_values(spark):
    # Made-up values: subnormals, huge magnitudes, cancellation, infinities.
    rows = [
        ("A", 1e308, 5e-324, 0.1, -0.0, 1.0),
        ("A", 1e308, 5e-324, 0.2, 0.0, float("inf")),
        ("A", -1e308, 1e-320, 0.3, 0.0, 2.0),
        ("B", 1e-300, 1.0, 1e16, 3.0, float("inf")),
        ("B", 3e-300, 1.0, 1.0, -3.0, float("-inf")),
        ("B", 2e-300, 2.0, -1e16, 1.5, 1.0),
    ]
    df = spark.createDataFrame(rows, "country string, duration double, energy double, loudness double, "
                                     "speechiness double, tempo double")
    from chartwise.operators.aggregates import exact_group_means

    got = {r.country: [_bits(x) for x in list(r)[1:]] for r in exact_group_means(df, ["country"]).collect()}
    for key in ("A", "B"):
        sub = [r[1:] for r in rows if r[0] == key]
        assert got[key] == [_bits(brute.exact_mean([s[i] for s in sub])) for i in range(5)]


def test_report_text_on_golden_rows(spark):
    # Made-up records covering a padded key, a NaN and large/small magnitudes.
    rows = [
        ("US", 150000.0, 0.625, -5.0, 0.1875, 110.0),
        (" IE ", 2.5e7, 0.0005, -2.0, float("nan"), 130.0),
    ]
    prof = spark.createDataFrame(rows, "country string, avg_duration double, avg_energy double, "
                                       "avg_loudness double, avg_speechiness double, avg_tempo double")
    got = [(r.position, r.country, r.line) for r in reports.report_lines(prof).collect()]
    assert sorted(got) == [
        (1, " IE ", "Country:  IE . duration: 2.5E7. Energy: 5.0E-4. Loudness: -2.0. Speechiness: NaN. Tempo: 130.0"),
        (2, "US", "Country: US. duration: 150000.0. Energy: 0.625. Loudness: -5.0. Speechiness: 0.1875. Tempo: 110.0"),
    ]
    listing = reports.metric_listing_of(prof).filter("measure = 'energy'").orderBy("position").collect()
    assert [r.line for r in listing] == ["Energy:", " IE : 5.0E-4", "US: 0.625"]


def test_totals_merge_law(spark, odd):
    from pyspark.sql import functions as F

    from chartwise.operators.aggregates import group_sum_count
    from chartwise.operators.records import kept_records

    rows = spark.read.parquet(os.path.join(odd, "chart_rows.parquet"))
    half = F.xxhash64(*rows.columns) % 2 == 0
    parts = [group_sum_count(kept_records(rows.filter(c)), ["country"]) for c in (half, ~half)]
    merged = parts[0].unionByName(parts[1]).groupBy("country").agg(
        *[F.sum(f"{m}_sum").alias(f"{m}_sum") for m in ("duration", "energy", "loudness", "speechiness", "tempo")],
        F.sum("n").alias("n"),
    )
    whole = group_sum_count(kept_records(rows), ["country"])
    assert_same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in whole.collect()])


def test_exact_means_ignore_partitioning(spark, odd):
    from chartwise.operators.aggregates import exact_group_means
    from chartwise.operators.records import kept_records

    kept = kept_records(spark.read.parquet(os.path.join(odd, "chart_rows.parquet")))
    results = []
    for n in (1, 3, 17):
        df = exact_group_means(kept.repartition(n).orderBy("loudness", ascending=(n % 2 == 1)), ["country"])
        results.append(sorted((r.country, *[repr(x) for x in list(r)[1:]]) for r in df.collect()))
    assert results[0] == results[1] == results[2]
