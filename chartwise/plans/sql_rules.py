"""The record rules written as DuckDB SQL fragments, for reference queries.

These state, in a second engine, what several queries must return, so the
Spark plans can be checked against them.  They are SQL text only.
"""

# Strip U+0000..U+0020 from both ends.
def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


# The number pattern of the record rules (whole-text match).
NUMBER_RE_SQL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|[+-]?(NaN|Infinity)'"


def is_number_sql(x: str, strip_quotes: bool = False) -> str:
    inner = f"replace({x}, '\"', '')" if strip_quotes else x
    return f"coalesce(regexp_full_match({trim_sql(inner)}, {NUMBER_RE_SQL}), false)"


def number_sql(x: str, strip_quotes: bool = False) -> str:
    inner = f"replace({x}, '\"', '')" if strip_quotes else x
    t = trim_sql(inner)
    return (
        f"CASE WHEN {is_number_sql(x, strip_quotes)} THEN "
        f"CASE WHEN {t} LIKE '%NaN' THEN CAST('NaN' AS DOUBLE) "
        f"ELSE CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) END END"
    )


def key_usable_sql(c: str = "country") -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND lower({c}) <> 'country')"


MEASURE_SQL_COLUMNS = ("duration_ms", "energy", "loudness", "speechiness", "tempo")
MEASURE_SQL_NAMES = ("duration", "energy", "loudness", "speechiness", "tempo")


def all_numbers_sql(strip_quotes: bool = False) -> str:
    return " AND ".join(is_number_sql(c, strip_quotes) for c in MEASURE_SQL_COLUMNS)


def kept_records_sql(extra: str = "") -> str:
    """Subquery of the flagship's kept rows: country, [extra,] five doubles."""
    vals = ", ".join(
        f"{number_sql(c)} AS {n}" for c, n in zip(MEASURE_SQL_COLUMNS, MEASURE_SQL_NAMES)
    )
    extra = f"{extra}, " if extra else ""
    return (
        f"SELECT country, {extra}{vals} FROM chart_rows "
        f"WHERE {key_usable_sql()} AND {all_numbers_sql()}"
    )
