"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set Java's String.trim strips.  Plain
# F.trim only removes spaces, which would leave tabs and carriage returns.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def trim_control(col: Column) -> Column:
    """Strip U+0000..U+0020 from both ends of a string column.

    A one-character string compares <= ' ' exactly when it is U+0000..U+0020
    (or empty), so the costly set-trim only runs on text that needs it."""
    edge = F.lit(" ")
    needs = (F.substring(col, 1, 1) <= edge) | (F.substring(col, -1, 1) <= edge)
    return F.when(needs, F.btrim(col, F.lit(CONTROL_AND_SPACE))).otherwise(col)


def remove_quotes(col: Column) -> Column:
    """Remove every double-quote character, wherever it stands."""
    return F.replace(col, F.lit('"'), F.lit(""))


def drop_final_cr(col: Column) -> Column:
    """Remove one carriage return at the very end (a CR LF line ending)."""
    return F.when(col.endswith("\r"), F.regexp_replace(col, r"\r\z", "")).otherwise(col)
