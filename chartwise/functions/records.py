"""Split one line of text into the fields of a single CSV record.

Dialect: comma separated; a field that starts with a double quote runs to its
closing quote and may hold commas; '""' inside it is one quote; a quote inside
an unquoted field is kept as text; nothing is trimmed.  The line is valid when
its fields tile it exactly, i.e. every quoted field is closed and followed by a
comma or the end of the line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field and the comma before it; the line is read with a comma in front.
# Possessive quantifiers keep the Java matcher iterative, so fields thousands of
# characters long do not deepen its stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'


def unquote(field: Column) -> Column:
    """Text of one raw field: outer quotes removed and '""' turned into '"'."""
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def raw_fields(line: Column) -> Column:
    """The fields as they stand in the line, quotes kept.  Joined with commas they
    give the line again exactly when it is one valid record.

    A line without quotes needs no pattern: every comma ends a field."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def split_raw(line: Column) -> Column:
    """struct<raw: array<string>, ok: boolean>: the fields as they stand in
    the line (quotes kept), NULL when the line is not one valid record."""
    raw = raw_fields(line)
    ok = F.concat_ws(",", raw) == line
    return F.struct(F.when(ok, raw).alias("raw"), ok.alias("ok"))


def split_record(line: Column) -> Column:
    """struct<fields: array<string>, ok: boolean> for one line.

    fields is NULL when ok is false; an empty line is one empty field.
    """
    parts = split_raw(line)
    return F.struct(F.transform(parts["raw"], unquote).alias("fields"), parts["ok"].alias("ok"))
