"""Text rendering of profile results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwise.schema import MEASURES


def double_text(col: Column) -> Column:
    """A double as Java writes it: shortest round-trip digits, at least one
    digit after the point, E notation below 1e-3 or from 1e7; NaN as NaN.
    Spark's double-to-string cast produces exactly this form."""
    return col.cast("string")


# Labels of the report sentence, one per measure; 'duration' is lower case.
SENTENCE_LABELS = {
    "duration": ". duration: ",
    "energy": ". Energy: ",
    "loudness": ". Loudness: ",
    "speechiness": ". Speechiness: ",
    "tempo": ". Tempo: ",
}


def profile_sentence(country: Column, means: dict) -> Column:
    """'Country: <c>. duration: <d>. Energy: <e>. Loudness: <l>. Speechiness: <s>. Tempo: <t>'."""
    parts = [F.lit("Country: "), F.coalesce(country, F.lit(""))]
    for m in MEASURES:
        parts += [F.lit(SENTENCE_LABELS[m]), double_text(means[m])]
    return F.concat(*parts)
