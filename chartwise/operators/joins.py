"""Joins of data rows to small side tables, broadcast only under a proven bound.

A side table is broadcast only when it is known to be small: by its row count, for rows
of a few short columns, or by its rows and bytes.  Otherwise it is shuffle-joined and
Spark's adaptive execution splits skewed partitions.  Broadcasting keeps a hot key (one
file or country holding a third of all rows) from landing in a single join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side table broadcast to every executor (rows of a few small columns).
BROADCAST_ROW_LIMIT = 2_000_000
# Most bytes of a side table broadcast after measuring it, written out as JSON text.
BROADCAST_BYTE_LIMIT = 100_000_000


def broadcast_if(df: DataFrame, n_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint when the caller has counted the table below `limit`."""
    return F.broadcast(df) if n_rows <= limit else df


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Measure the table (a small job) and broadcast it only if both its rows and their
    text are within bounds; a long list or name in a row counts with its length."""
    size = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()
    return F.broadcast(df) if size["n"] <= limit and (size["bytes"] or 0) <= byte_limit else df
