"""Number recognition and parsing for measure fields held as text.

A field is a number when, once U+0000..U+0020 are stripped from both ends, it
fully matches a decimal with optional sign, fraction, exponent and a Java
type suffix (d, D, f, F), or a signed NaN / Infinity.  Everything else
(empty text, NULL, 'abc', '0,5', '1_000', hex floats, quoted text) is not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwise.functions.text import remove_quotes, trim_control

# Java regex (ASCII digits only); \z anchors at the true end of the text.
NUMBER_PATTERN = (
    r"^(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?[dDfF]?|[+-]?(?:NaN|Infinity))\z"
)
INTEGER_PATTERN = r"^[+-]?\d+\z"


def _prepared(col: Column, strip_quotes: bool) -> Column:
    return trim_control(remove_quotes(col) if strip_quotes else col)


def is_number(col: Column, strip_quotes: bool = False) -> Column:
    """True when the text is a number (see module doc); False for NULL."""
    return F.coalesce(_prepared(col, strip_quotes).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(col: Column, strip_quotes: bool = False) -> Column:
    """The double the text denotes, or NULL when it is not a number.

    Spark's string-to-double cast follows Java's parser (correct rounding,
    type suffixes, overflow to Infinity), so the regex only has to decide
    which texts count; the cast then gives the exact value.
    """
    text = _prepared(col, strip_quotes)
    return F.when(F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False)), text.try_cast("double"))


def parse_integer(col: Column) -> Column:
    """An int when the trimmed text is an optional sign and digits, else NULL."""
    text = trim_control(col)
    return F.when(F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)), text.try_cast("int"))


def require_number(col: Column, strip_quotes: bool = False, what: str = "value") -> Column:
    """Like parse_number, but the query fails on text that is not a number.

    The check runs inside the tasks (raise_error), so it costs no extra pass;
    Spark evaluates it only for rows that reach the projection using it."""
    return F.coalesce(
        parse_number(col, strip_quotes),
        F.raise_error(F.concat(F.lit(f"not a number in {what}: "), F.coalesce(col, F.lit("NULL")))),
    )
