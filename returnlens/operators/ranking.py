"""Exact, seeded rank cuts within classes without one task per class.

Stratified splits, folds and undersampling all need: order the rows of
each class by a seeded hash and cut that order at exact counts.  A window
partitioned by the class would put a whole class (half the data) on one
task.  Instead the hash's top bits define ordered buckets; bucket counts
(a small aggregate) give each bucket's starting rank, so every row of a
bucket that lies wholly inside one side is assigned by a join on the
bucket table.  Only the few buckets that straddle a cut are ranked row by
row, each in its own window partition of bounded size.

Rows are ordered by two 64-bit hashes of the seed and all their columns;
exact repeats hash alike and are interchangeable, so the multiset of
(row, side) pairs does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SIGN = -9223372036854775808  # flips the sign bit: signed order == unsigned hash order
_ROWS_PER_BUCKET = 1 << 16


def with_seeded_order(df: DataFrame, seed: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``_u`` and ``_h2``: a seeded, partition-independent total order of the rows."""
    cols = list(cols or df.columns)
    # The hash skips NULLs, so a flag says which columns hold one.
    parts = [x for c in cols for x in (F.col(c), F.col(c).isNull())]
    h1 = F.xxhash64(F.lit(int(seed)), *parts)
    h2 = F.xxhash64(F.lit(int(seed) + 0x9E3779B9), *parts)
    return df.withColumn("_u", h1.bitwiseXOR(F.lit(_SIGN))).withColumn("_h2", h2)


def largest_remainder(total: int, counts: Mapping) -> dict:
    """Share ``total`` among classes in proportion to ``counts``; leftovers by largest remainder.

    Equal remainders go to the smaller class value first.
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: Fraction(total * v, n) for k, v in counts.items()}
    base = {k: math.floor(e) for k, e in exact.items()}
    left = total - sum(base.values())
    for k in sorted(counts, key=lambda k: (-(exact[k] - base[k]), k))[:left]:
        base[k] += 1
    return base


def _bits_for(n_max: int) -> int:
    if n_max <= _ROWS_PER_BUCKET:
        return 0
    return math.ceil(math.log2(n_max / _ROWS_PER_BUCKET))


def _side_of(rank: Column, cuts: Column) -> Column:
    """Index of the side whose rank range holds ``rank`` (number of cut ends at or below it)."""
    return F.size(F.filter(cuts, lambda c: c <= rank))


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class value (a tiny aggregate brought to the driver)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def assign_by_rank(df: DataFrame, label: str, seed: int,
                   cuts_for: Callable[[object, int], Sequence[int]],
                   side_col: str = "side", counts: Mapping | None = None,
                   order_cols: Sequence[str] | None = None) -> DataFrame:
    """Give every row the index of its side.

    ``cuts_for(class_value, class_rows)`` returns the cumulative ends of the
    sides in seeded rank order, e.g. ``[q, n]`` puts the first q rows of
    the class in side 0 and the rest in side 1.
    """
    counts = dict(counts) if counts is not None else class_counts(df, label)
    cuts_expr = None
    for value, n in counts.items():
        arr = F.array(*[F.lit(int(c)) for c in cuts_for(value, n)]).cast("array<bigint>")
        cond = F.col(label).isNull() if value is None else (F.col(label) == F.lit(value))
        cuts_expr = F.when(cond, arr) if cuts_expr is None else cuts_expr.when(cond, arr)
    bits = _bits_for(max(counts.values(), default=0))
    ordered = with_seeded_order(df, seed, order_cols)
    bucket = F.shiftright(F.col("_u"), 64 - bits) if bits else F.lit(0).cast("bigint")
    ordered = ordered.withColumn("_b", bucket)

    # Bucket table: at most (classes x 2^bits) rows.
    buckets = ordered.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bc"))
    wb = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_bs", F.coalesce(F.sum("_bc").over(wb), F.lit(0)).cast("bigint"))
    buckets = buckets.withColumn("_cuts", cuts_expr)
    buckets = buckets.withColumns({
        "_lo": _side_of(F.col("_bs"), F.col("_cuts")),
        "_hi": _side_of(F.col("_bs") + F.col("_bc") - 1, F.col("_cuts")),
    }).select(label, "_b", "_bs", "_lo", "_hi", "_cuts")

    rows = ordered.join(buckets, on=[label, "_b"], how="inner")
    whole = rows.where(F.col("_lo") == F.col("_hi")).withColumn(side_col, F.col("_lo"))
    wr = Window.partitionBy(label, "_b").orderBy("_u", "_h2")
    edge = rows.where(F.col("_lo") != F.col("_hi")) \
        .withColumn("_r", F.col("_bs") + F.row_number().over(wr) - 1) \
        .withColumn(side_col, _side_of(F.col("_r"), F.col("_cuts"))).drop("_r")
    drop = ["_u", "_h2", "_b", "_bs", "_lo", "_hi", "_cuts"]
    return whole.unionByName(edge).drop(*drop)


def equal_parts(n: int, k: int) -> list[int]:
    """Cumulative ends of k parts of n rows whose sizes differ by at most one."""
    base, rem = divmod(n, k)
    ends, acc = [], 0
    for i in range(k):
        acc += base + (1 if i < rem else 0)
        ends.append(acc)
    return ends


def seeded_top(df: DataFrame, n: int, seed: int) -> DataFrame:
    """The n rows first in seeded order (a top-k: per-task top n, then one small merge)."""
    return with_seeded_order(df, seed).orderBy("_u", "_h2").limit(n).drop("_u", "_h2")
