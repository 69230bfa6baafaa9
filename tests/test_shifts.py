"""Periods equal the cheapest of all ways to cut the days, by direct calculation."""

from __future__ import annotations

import datetime
import itertools
import math
import statistics

import numpy as np
import pytest

from chartwise.plans import shifts
from chartwise.schema import MEASURE_COLUMNS, MEASURES
from chartwise.sources.tables import load_table
from tests.conftest import assert_same_rows

FIRST = datetime.date(2024, 2, 26)


def records(seed: int, n_days: int, scale: float = 1.0) -> list[tuple]:
    """(market, day, measures) whose level jumps now and then; the last measure is constant."""
    rng = np.random.default_rng(seed)
    level, rows = rng.normal(size=4), []
    for day in range(n_days):
        if rng.random() < 0.4:
            level = level + rng.normal(size=4) * 3
        for _ in range(rng.integers(1, 7)):
            rows.append((f"m{seed}", FIRST + datetime.timedelta(2 * day), *((level + rng.normal(size=4)) * scale), 0.1))
    return rows


def cheapest_cut(rows: list[tuple]) -> list[tuple]:
    days = sorted({row[1] for row in rows})
    spread = [statistics.pvariance([row[i] for row in rows]) for i in range(2, 6)]
    options = []
    for size in range(len(days)):
        for cuts in itertools.combinations(range(1, len(days)), size):
            edges = [0, *cuts, len(days)]
            parts = [[r for r in rows if r[1] in days[a:b]] for a, b in itertools.pairwise(edges)]
            cost = (size + 1) * 5 * math.log(len(rows))
            for part, i in itertools.product(parts, range(2, 6)):
                mean = statistics.fmean(r[i] for r in part)
                cost += sum((r[i] - mean) ** 2 for r in part) / spread[i - 2]
            options.append((cost, size, parts))
    best = min(options, key=lambda option: option[:2])[2]
    return [(p[0][0], min(r[1] for r in p), max(r[1] for r in p), len(p), *(statistics.fmean(r[i] for r in p) for i in range(2, 7))) for p in best]


def table(spark, rows):
    texts = [(f" {r[0]}\t", f" {r[1]} ", *map(repr, map(float, r[2:]))) for r in rows]
    return spark.createDataFrame(texts, ["country", "snapshot_date", *(MEASURE_COLUMNS[m] for m in MEASURES)])


def test_periods_are_the_cheapest(spark):
    markets = [records(seed, 2 + seed % 8) for seed in range(14)] + [records(99, 1)]
    found = {}
    for row in sorted(shifts.sound_periods(table(spark, sum(markets, []))).collect()):
        found.setdefault(row["market"], []).append(tuple(row))
    assert any(len(periods) > 2 for periods in found.values())
    for rows in markets:
        expected = cheapest_cut(rows) if len(rows) > 1 else [(rows[0][0], rows[0][1], rows[0][1], 1, *rows[0][2:])]
        actual = found[rows[0][0].upper()]
        assert [p[1:4] for p in actual] == [p[1:4] for p in expected]
        assert np.allclose([p[4:] for p in actual], [p[4:] for p in expected])


def test_scale_changes_no_period(spark):
    small, large = (shifts.sound_periods(table(spark, records(5, 40, scale))).select("first_day", "n").collect() for scale in (1.0, 1e6))
    assert sorted(small) == sorted(large) and len(small) > 2


def test_unusable_records_do_not_count(spark):
    rows = records(3, 4)
    bad = [("m3", "2024-02-30", *["1"] * 5), ("m3", "2024-02-26", "NaN", *["1"] * 4), ("m3", "2024-02-26", *["1"] * 4, "1e999"),
           (None, "2024-02-26", *["1"] * 5), ("m3", None, *["1"] * 5), ("m3", "2024-02-26", None, *["1"] * 4)]
    good = table(spark, rows)
    mixed = good.union(spark.createDataFrame(bad, good.schema))
    assert_same_rows(shifts.sound_periods(mixed).collect(), shifts.sound_periods(good).collect())
    assert shifts.sound_periods(good.limit(0)).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_periods_cover_all_counted_records(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    periods = shifts.market_sound_shifts(spark, tables_dir).toPandas()
    days = shifts.daily_measures(load_table(spark, tables_dir, "chart_rows")).toPandas()
    assert periods.groupby("market")["n"].sum().equals(days.groupby("market")["n"].sum())
    ordered = periods.sort_values(["market", "first_day"])
    assert ((ordered["first_day"] > ordered.groupby("market")["last_day"].shift()) | ~ordered["market"].duplicated()).all()
