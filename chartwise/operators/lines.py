"""Rules for raw export lines, each parsed alone as one CSV record.

A line is a header copy when its trimmed text equals the trimmed header
(case-sensitive).  Any other line is bad, with the first reason that applies:

* ``open_quote``: the line does not parse (a quoted field is left open, or a
  closing quote is followed by something other than a comma);
* ``few_fields``: fewer than 24 fields (a blank line has one);
* ``bad_number``: field 10, 14, 16, 18 or 23, with every '"' removed, is not a
  number.

Good lines are keyed by field 6 trimmed (the empty key is a group and case
matters) and carry their chart day (field 7 trimmed) and the five measures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chartwise.functions.numbers import parse_number
from chartwise.functions.records import raw_fields, split_record, unquote
from chartwise.functions.text import drop_final_cr, trim_control
from chartwise.operators.frames import freeze
from chartwise.schema import COUNTRY_FIELD, DATE_FIELD, MEASURE_FIELDS, MEASURES, MIN_FIELDS


def first_row(lines: DataFrame) -> Row | None:
    """The first line (smallest line_no) of the first file by name: file_name,
    line_no, value.

    Three narrow lookups instead of one pass over every line's text: the
    smallest file name (reads only that column), that file's smallest line
    number, then the one line's value; the equality filters reach the scan."""
    first_file = lines.agg(F.min("file_name")).first()[0]
    if first_file is None:
        return None
    in_file = lines.filter(F.col("file_name") == F.lit(first_file))
    lo = in_file.agg(F.min("line_no")).first()[0]
    return in_file.filter(F.col("line_no") == F.lit(lo)).select("file_name", "line_no", "value").first()


def first_line(lines: DataFrame) -> str | None:
    """The text of the first line, normally the header."""
    row = first_row(lines)
    return None if row is None else row["value"]


def header_matches(value, header: str | None):
    if header is None:
        return F.lit(False)
    return F.coalesce(trim_control(value) == trim_control(F.lit(header)), F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add fields (array<string>, NULL if not ok), n_fields and ok."""
    rec = split_record(drop_final_cr(F.col("value")))
    parsed = lines.select(*lines.columns, rec["fields"].alias("fields"), rec["ok"].alias("ok")).select(
        *lines.columns,
        "fields",
        F.when(F.col("ok"), F.size("fields")).cast("int").alias("n_fields"),
        "ok",
    )
    return freeze(parsed, ["fields", "n_fields", "ok"])


def _field(i: int):
    return unquote(F.get(F.col("_raw"), i))


def classify_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Add is_header, reason (NULL for good and header lines), country,
    snapshot_date, track_id, name, artists and the five measures as doubles
    (these NULL unless the line is good).

    The line is split once and each measure parsed once; the reason and the
    good-line columns are then cheap tests on those results.  The text columns are
    taken from the split fields last, so a caller that drops them does not pay for them."""
    line = drop_final_cr(F.col("value"))
    split = freeze(lines.select(*lines.columns, raw_fields(line).alias("_raw")), ["_raw"])
    values = split.select(
        *lines.columns,
        "_raw",
        (F.concat_ws(",", "_raw") == line).alias("ok"),
        F.when(F.col("_raw").isNotNull(), F.size("_raw")).alias("n_fields"),
        header_matches(F.col("value"), header).alias("is_header"),
        *[parse_number(_field(MEASURE_FIELDS[m]), strip_quotes=True).alias(f"_{m}") for m in MEASURES],
    )
    values = freeze(values, ["ok", "n_fields", "is_header", *[f"_{m}" for m in MEASURES]])
    numbers_ok = reduce(lambda a, b: a & b, [F.col(f"_{m}").isNotNull() for m in MEASURES])
    reason = (
        F.when(F.col("is_header"), F.lit(None).cast("string"))
        .when(~F.col("ok"), F.lit("open_quote"))
        .when(F.col("n_fields") < MIN_FIELDS, F.lit("few_fields"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    good = ~F.col("is_header") & F.col("ok") & (F.col("n_fields") >= MIN_FIELDS) & numbers_ok
    texts = {
        "country": trim_control(_field(COUNTRY_FIELD)),
        "snapshot_date": trim_control(_field(DATE_FIELD)),
        "track_id": _field(0),
        "name": _field(1),
        "artists": _field(2),
    }
    return values.select(
        *lines.columns,
        "is_header",
        reason.alias("reason"),
        *[F.when(good, text).alias(c) for c, text in texts.items()],
        *[F.when(good, F.col(f"_{m}")).alias(m) for m in MEASURES],
    )


def good_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(~F.col("is_header") & F.col("reason").isNull())


def bad_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull())
