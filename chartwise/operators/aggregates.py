"""Per-key aggregations of the five measures.

All of them are single-pass hash aggregations: Spark computes partial
aggregates inside each scan task and shuffles one small row per key and task,
so a key holding a third of all rows costs no more shuffle than any other.
"""

from __future__ import annotations

import sys
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise.operators.frames import freeze

from chartwise.schema import MEASURES


def group_sum_count(df: DataFrame, keys, measures=MEASURES) -> DataFrame:
    """keys, <m>_sum for each measure, n (rows, repeats counted)."""
    return df.groupBy(*keys).agg(
        *[F.sum(m).alias(f"{m}_sum") for m in measures], F.count(F.lit(1)).alias("n")
    )


def group_means(df: DataFrame, keys, measures=MEASURES, with_count: bool = False) -> DataFrame:
    """keys, avg_<m> for each measure (NaN when a value is NaN)[, n]."""
    aggs = [F.avg(m).alias(f"avg_{m}") for m in measures]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    return df.groupBy(*keys).agg(*aggs)


# --- exact means -----------------------------------------------------------
#
# A double is m * 2^(e - 52) with an integer |m| < 2^53.  m is split into
# three limbs, m = a * 2^36 + b * 2^18 + c (a signed, b and c in [0, 2^18)),
# and each limb is summed per key and exponent as a plain long: exact for up
# to 2^45 values per bucket (Spark's ANSI mode raises rather than wraps
# beyond that), order-free, and an ordinary partial + final hash aggregation.  Per key there are at most 2,098
# exponents per measure, so the last step, which adds the few per-exponent
# totals with unbounded integers and rounds sum / n once, works on a small,
# bounded group.


def _two():
    return F.lit(2.0)


def _exponent(x):
    a = F.abs(x)
    guess = F.floor(F.log2(a)).cast("int")
    return (
        F.when(a >= F.pow(_two(), guess + 1), guess + 1)
        .when(a < F.pow(_two(), guess), guess - 1)
        .otherwise(guess)
    )


def _finite_nonzero(x):
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))) & (x != F.lit(0.0))


def _exponent_bounded(x):
    """Binary exponent of a finite non-zero double, at least -1022."""
    return F.greatest(_exponent(x), F.lit(-1022))


def _mantissa(x, e):
    """Integer mantissa m (|m| < 2^53) with x = m * 2^(e - 52), as a long."""
    scale = F.lit(52) - e
    half = F.floor(scale / 2).cast("int")
    # Two multiplications by powers of two are exact and never overflow.
    return (x * F.pow(_two(), half) * F.pow(_two(), scale - half)).cast("long")


def _rounded_mean(parts: pd.DataFrame) -> float:
    n = int(parts["cnt"].sum())
    if n == 0:
        return None
    if parts["n_nan"].sum() > 0 or (parts["n_pinf"].sum() > 0 and parts["n_ninf"].sum() > 0):
        return float("nan")
    if parts["n_pinf"].sum() > 0:
        return float("inf")
    if parts["n_ninf"].sum() > 0:
        return float("-inf")
    finite = parts[parts["e"].notna()]
    if finite.empty:
        return 0.0
    base = int(finite["e"].min())
    total = 0
    for a, b, c, e in zip(finite["sa"], finite["sb"], finite["sc"], finite["e"]):
        s = (int(a) << 36) + (int(b) << 18) + int(c)
        total += s << (int(e) - base)
    # Exact value is total * 2^(base - 52) / n; Fraction -> float rounds once,
    # to nearest with ties to even.
    shift = base - 52
    if shift >= 0:
        return float(Fraction(total << shift, n))
    return float(Fraction(total, n << -shift))


def exact_group_means(df: DataFrame, keys, measures=MEASURES) -> DataFrame:
    """keys, avg_<m>: the exact mean of each group's values, rounded once.

    Bit-for-bit independent of row order and partitioning.  NaN if a value is
    NaN or both infinities occur; otherwise an infinity wins.
    """
    keys = list(keys)
    parts = exponent_parts(df, keys, measures)
    return _round_parts(parts, df, keys, measures)


def exponent_parts(df: DataFrame, keys, measures=MEASURES) -> DataFrame:
    """keys, measure, e, sa/sb/sc (limb sums of the mantissas), cnt, n_nan,
    n_pinf, n_ninf: the mergeable exact totals per key, measure and exponent."""
    keys = list(keys)
    stacked = df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in measures])
        ).alias("_mx"),
    ).select(*keys, "_mx.measure", "_mx.x")
    x = F.col("x")
    finite = _finite_nonzero(x)
    e = _exponent_bounded(x)
    decomposed = stacked.select(
        *keys, "measure", "x", F.when(finite, e).alias("e")
    ).select(
        *keys,
        "measure",
        "e",
        F.when(F.col("e").isNotNull(), _mantissa(x, F.col("e"))).alias("m"),
        F.isnan(x).cast("long").alias("nan"),
        (x == F.lit(float("inf"))).cast("long").alias("pinf"),
        (x == F.lit(float("-inf"))).cast("long").alias("ninf"),
    )
    # Forward the decomposed values through a generator so the aggregate
    # below reads plain columns instead of re-deriving them per limb.
    m = F.col("m")
    parts = (
        freeze(decomposed, ["e", "m", "nan", "pinf", "ninf"])
        .select(
            *keys, "measure", "e",
            F.shiftright(m, 36).alias("ma"),
            F.shiftright(m, 18).bitwiseAND(F.lit(0x3FFFF)).alias("mb"),
            m.bitwiseAND(F.lit(0x3FFFF)).alias("mc"),
            "nan", "pinf", "ninf",
        )
        .groupBy(*keys, "measure", "e")
        .agg(
            F.sum("ma").alias("sa"),
            F.sum("mb").alias("sb"),
            F.sum("mc").alias("sc"),
            F.count(F.lit(1)).alias("cnt"),
            F.sum("nan").alias("n_nan"),
            F.sum("pinf").alias("n_pinf"),
            F.sum("ninf").alias("n_ninf"),
        )
    )
    return parts


def _round_parts(parts: DataFrame, df: DataFrame, keys, measures) -> DataFrame:
    key_fields = [f for f in df.schema.fields if f.name in keys]
    # Means travel back as their shortest round-trip text: Arrow would turn a
    # pandas NaN into NULL, and Spark's cast reads the text back exactly.
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField(f"avg_{m}", T.StringType(), True) for m in measures]
    )

    # Ship this module's helpers with the task, so executors need not have
    # the package installed.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = [f.name for f in out_schema.fields]

    def finish(group: pd.DataFrame) -> dict:
        row = {k: group[k].iloc[0] for k in keys}
        for m in measures:
            mean = _rounded_mean(group[group["measure"] == m])
            row[f"avg_{m}"] = None if mean is None else repr(mean)
        return row

    def combine(batches):
        # Rows arrive sorted by key; a key may straddle two Arrow batches, so
        # the last key of each batch is carried over to the next one.
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = tuple(pdf[k].iloc[-1] for k in keys)
            is_last = pd.Series(True, index=pdf.index)
            for k, v in zip(keys, last):
                is_last &= pdf[k] == v
            carry, done = pdf[is_last], pdf[~is_last]
            if not done.empty:
                yield pd.DataFrame([finish(g) for _, g in done.groupby(keys, sort=False, dropna=False)],
                                   columns=names)
        if carry is not None and not carry.empty:
            yield pd.DataFrame([finish(carry)], columns=names)

    # The parts table is small (bounded by keys x measures x exponents); it is
    # hash-partitioned by key and sorted, so each Python call streams through
    # many keys instead of paying a call per key.
    # Adaptive execution sizes the tasks of this shuffle by the table's bytes.
    ordered = parts.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(combine, out_schema).select(
        *keys, *[F.col(f"avg_{m}").cast("double").alias(f"avg_{m}") for m in measures]
    )


def most_frequent_texts(rows: DataFrame, keys: list[str], columns) -> DataFrame:
    """(keys, attribute, value): each text column's most frequent value per key.

    NULL does not count, ties go to the smallest value, and a column without a value has
    no row.  Equal combinations are counted before they are taken apart, so a key with
    millions of rows costs a few.  The combinations are shuffled once, by the first key;
    everything behind groups within it."""
    versions = rows.groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias("_n")).repartition(keys[0])
    values = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in columns])
    counts = versions.select(*keys, "_n", F.inline(values)).filter("value is not null")
    counts = counts.groupBy(*keys, "attribute", "value").agg((-F.sum("_n")).alias("_less"))
    best = counts.groupBy(*keys, "attribute").agg(F.min(F.struct("_less", "value")).alias("_best"))
    return best.select(*keys, "attribute", F.col("_best.value").alias("value"))
