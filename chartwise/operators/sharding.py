"""Cut ordered rows into consecutive shards of equal size.

With N rows and size = N div n, row i goes to shard min(i div size, n-1) + 1,
so shards 1..n-1 hold exactly size rows and the last shard also takes the
N mod n remainder (remainder='last'), or the remainder is left out
(remainder='drop', every shard exactly size rows).  When size is 0 every row
is remainder.  Shard numbers are computed from literals, with no join or
window, so assignment is a narrow, per-row projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_shards(indexed: DataFrame, n_rows: int, n: int = 4, remainder: str = "last") -> DataFrame:
    if remainder not in ("last", "drop"):
        raise ValueError("remainder must be 'last' or 'drop'")
    size = n_rows // n
    idx = F.col("row_index")
    if remainder == "drop":
        if size == 0:
            return indexed.filter(F.lit(False)).withColumn("shard", F.lit(1).cast("int"))
        kept = indexed.filter(idx < F.lit(n * size))
        return kept.withColumn("shard", (F.floor(idx / F.lit(size)) + 1).cast("int"))
    if size == 0:
        return indexed.withColumn("shard", F.lit(n).cast("int"))
    shard = F.least(F.floor(idx / F.lit(size)), F.lit(n - 1)) + 1
    return indexed.withColumn("shard", shard.cast("int"))


def shards_present(n_rows: int, n: int = 4, remainder: str = "last") -> list[int]:
    """Shard numbers that receive at least one row, from the row count alone."""
    size = n_rows // n
    if size > 0:
        return list(range(1, n + 1))
    return [n] if (n_rows > 0 and remainder == "last") else []
