"""When the sound of a market's chart changes.

Chart records are summed up by market and day.  A market's days are then cut into the
periods that describe them best: steady measures within a period are cheap, and every
period has a price, so only a lasting change starts a new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators.records import normalized_key, parsed_all_numbers, with_parsed_measures
from chartwise.plans.charts import chart_day
from chartwise.schema import MEASURE_COLUMNS, MEASURES
from chartwise.sources.tables import load_table

# A period costs this many times the logarithm of the market's number of records.
PERIOD_PRICE = 5.0
PERIODS = "market string, first_day date, last_day date, n long, " + ", ".join(f"avg_{m} double" for m in MEASURES)


def daily_measures(rows: DataFrame) -> DataFrame:
    """Per market and day the number of records and each measure's sum, variance and range.

    Records without a country, a real chart day or five finite measures do not count."""
    keys = rows.select(
        normalized_key(F.col("country")).alias("market"), chart_day().alias("day"), *set(MEASURE_COLUMNS.values())
    ).filter("market is not null and day is not null")
    parsed = with_parsed_measures(keys, ["market", "day"]).filter(parsed_all_numbers())
    for m in MEASURES:
        parsed = parsed.filter(F.abs(m) < float("inf"))
    return parsed.groupBy("market", "day").agg(F.count(F.lit(1)).alias("n"), *(
        how(m).alias(f"{name}_{m}") for m in MEASURES for name, how in (("sum", F.sum), ("var", F.var_pop), ("min", F.min), ("max", F.max))
    ))


def cut_periods(counts: np.ndarray, values: np.ndarray, price: float) -> list[int]:
    """Where periods begin, for the cheapest way to cut the days into periods.

    values[day, measure] are daily means in standard deviations from the market's mean.
    A period costs price plus the squared distances of its records from its own mean.
    What records differ within a day is the same for every cut, and so is the sum of
    squares; what a cut saves is (sum of values)^2 / (number of records) per period.
    Equal costs go to fewer periods."""
    days = len(counts)
    n = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values * counts[:, None], axis=0)])
    cost, periods, begins = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for end in range(1, days + 1):
        saved = ((total[end] - total[:end]) ** 2).sum(axis=1) / (n[end] - n[:end])
        costs = cost[:end] + price - saved
        cheapest = np.flatnonzero(costs <= costs.min() + 1e-9 * max(1.0, abs(costs.min())))
        start = cheapest[np.argmin(periods[cheapest])]
        cost[end], periods[end], begins[end] = costs[start], periods[start] + 1, start
    found = [int(begins[days])]
    while found[-1]:
        found.append(int(begins[found[-1]]))
    return found[::-1]


def _market_periods(days: pd.DataFrame) -> pd.DataFrame:
    """The periods of one market from its daily measures: one row per calendar day at most."""
    days = days.sort_values("day", ignore_index=True)
    counts = days["n"].to_numpy()
    values = np.zeros((len(days), len(MEASURES)))
    for i, m in enumerate(MEASURES):
        if days[f"min_{m}"].min() == days[f"max_{m}"].max():
            continue
        means = (days[f"sum_{m}"] / counts).to_numpy()
        means = means - np.average(means, weights=counts)
        values[:, i] = means / np.sqrt(np.average(days[f"var_{m}"] + means**2, weights=counts))
    starts = cut_periods(counts, values, PERIOD_PRICE * np.log(counts.sum()))
    ends = [*starts[1:], len(days)]
    n = np.add.reduceat(counts, starts)
    return pd.DataFrame({
        "market": days["market"].iloc[0], "first_day": days["day"].to_numpy()[starts], "last_day": days["day"].to_numpy()[np.array(ends) - 1],
        "n": n, **{f"avg_{m}": np.add.reduceat(days[f"sum_{m}"].to_numpy(), starts) / n for m in MEASURES},
    })


def sound_periods(rows: DataFrame) -> DataFrame:
    """(market, first_day, last_day, n, avg_...): consecutive periods with steady mean measures.

    Only daily summaries are grouped by market, so a market of any size fits one task."""
    return daily_measures(rows).groupBy("market").applyInPandas(_market_periods, PERIODS)


def market_sound_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between the days on which each market's sound changes."""
    return sound_periods(load_table(spark, tables_dir, "chart_rows"))
