"""Plan-shaping helpers for DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def freeze(df: DataFrame, cols) -> DataFrame:
    """Pass computed columns through a generator so later filters on them
    stay above it.  Catalyst pushes a filter below a projection by copying
    the projected expressions into it, which would parse every line twice;
    it cannot push a filter below a generator's output.  The columns are
    computed in the projection underneath, where whole-stage codegen shares
    common subexpressions, and the generator only forwards them."""
    cols = list(cols)
    rest = [c for c in df.columns if c not in cols]
    return df.select(*rest, F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))
