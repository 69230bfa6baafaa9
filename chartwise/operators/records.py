"""Record-level rules for parsed chart records (one row per CSV record)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.functions.numbers import is_number, parse_number
from chartwise.functions.text import trim_control
from chartwise.operators.frames import freeze
from chartwise.schema import CHART_COLUMNS, HEADER_KEY_WORD, MEASURE_COLUMNS, MEASURES

# Whole records that one task holds while it looks for equal ones.
ROWS_PER_TASK = 200_000


def project_positions(df: DataFrame, positions: dict) -> DataFrame:
    """Pick columns by position (from 0) and name them, e.g.
    {"country": 6, "duration": 10}; for CSV data read without a header."""
    cols = df.columns
    return df.select(*[F.col(cols[i]).alias(name) for name, i in positions.items()])


def key_is_usable(country: Column) -> Column:
    """The record rule's key test: not NULL, not empty, not a header word in
    any letter case.  The key is not trimmed, so ' ' passes."""
    return (
        country.isNotNull()
        & (country != F.lit(""))
        & (F.lower(country) != F.lit(HEADER_KEY_WORD))
    )


def normalized_key(country: Column) -> Column:
    """Country code as markets spell it: control characters and spaces
    stripped from both ends, then upper-cased."""
    return F.upper(trim_control(country))


def all_numbers(columns, strip_quotes: bool = False) -> Column:
    """True when every given text column holds a number."""
    return reduce(lambda a, b: a & b, [is_number(F.col(c), strip_quotes) for c in columns])


def measures_are_numbers(strip_quotes: bool = False) -> Column:
    return all_numbers([MEASURE_COLUMNS[m] for m in MEASURES], strip_quotes)


def parsed_measures(strip_quotes: bool = False) -> list[Column]:
    """The five measures as doubles, named by their short names."""
    return [
        parse_number(F.col(MEASURE_COLUMNS[m]), strip_quotes).alias(m) for m in MEASURES
    ]


def dealt_by_content(rows: DataFrame, columns=CHART_COLUMNS) -> DataFrame:
    """Rows dealt out by all their columns, so that equal ones meet in one task and a task
    holds about ROWS_PER_TASK rows, however large the table is.  Grouping by these columns
    then needs no other shuffle."""
    tasks = -(-rows.count() // ROWS_PER_TASK)
    return rows.repartition(max(tasks, 1), *columns)


def keep_numeric_rows(rows: DataFrame, strip_quotes: bool = False) -> DataFrame:
    """Rows whose five measures all parse as numbers, returned unchanged."""
    return rows.filter(measures_are_numbers(strip_quotes))


def with_parsed_measures(rows: DataFrame, keep=(), strip_quotes: bool = False) -> DataFrame:
    """Columns `keep` plus the five measures parsed once each (NULL when not
    a number).  The parse runs inside a generator, so a later filter on the
    parsed values is not pushed below it and the parse is not repeated."""
    return freeze(rows.select(*keep, *parsed_measures(strip_quotes)), list(MEASURES))


def parsed_all_numbers() -> Column:
    return reduce(lambda a, b: a & b, [F.col(m).isNotNull() for m in MEASURES])


def kept_records(rows: DataFrame, extra=()) -> DataFrame:
    """Rows the flagship profile uses: usable raw key and five numeric
    measures.  Returns country, any extra columns, and the parsed measures.
    The key test reaches the parquet scan as a pushed filter."""
    usable = rows.filter(key_is_usable(F.col("country")))
    return with_parsed_measures(usable, ["country", *extra]).filter(parsed_all_numbers())


def quarantined_records(rows: DataFrame) -> DataFrame:
    """Rows with a usable key but a measure that is not a number, raw."""
    return rows.filter(key_is_usable(F.col("country")) & ~measures_are_numbers())
