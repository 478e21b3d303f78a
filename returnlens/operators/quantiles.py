"""Exact and approximate quantiles per group, without holding a group on one task.

Exact quantiles: a bounded-memory sketch per group (``percentile_approx``)
gives two values around each wanted quantile.  They cut the group into
ranges, whose row counts come from one partially aggregated pass.  Only the
ranges that hold a wanted rank are then ranked value by value, each in its
own window partition; they are narrow whenever the sketch is good.  The
answer is exact: the sketch only decides how the work is cut, never the
result.  Quantiles interpolate linearly at position p x (n - 1), counting
from 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.session import work_dir

# Share of a group's rows on either side of a quantile that its range takes in.
MARGIN = 0.001


def _written(df: DataFrame) -> DataFrame:
    """A small table (a few rows per group) written and read back, so that joins know its size."""
    path = work_dir(df.sparkSession, "quantiles")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float],
                    margin: float = MARGIN) -> DataFrame:
    """One row per group: ``n`` and ``q`` (array of the exact quantiles at ``probs``).

    NULL values are ignored; NULL is a group like any other.  ``df`` is read three times.
    """
    names = list(group_cols)
    group = F.struct(*names) if names else F.struct(F.lit(0).alias("all"))
    rows = df.where(F.col(value).isNotNull()).select(group.alias("_g"), (F.col(value).cast("double") + F.lit(0.0)).alias("_v"))
    fracs = sorted({min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)})
    bounds = _written(rows.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", fracs, 10_000).alias("_bounds")))
    # Even ranges lie between two bounds, odd ones hold the rows equal to one.
    passed = sum(((F.col("_bounds")[i] < F.col("_v")).cast("int") + (F.col("_bounds")[i] <= F.col("_v")).cast("int")
                  for i in range(len(fracs))), F.lit(0))
    ranged = rows.join(bounds.select("_g", "_bounds"), on="_g").select("_g", "_v", passed.alias("_bk"))
    starts = Window.partitionBy("_g").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy("_g", "_bk").agg(F.count(F.lit(1)).alias("_bc")).withColumn(
        "_bs", F.coalesce(F.sum("_bc").over(starts), F.lit(0)).cast("bigint"))

    # Wanted ranks per group: floor and ceil of p x (n - 1) for every p.
    wanted = bounds.select("_g", "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_pi", "_p"))
    wanted = wanted.withColumn("_pos", F.col("_p") * (F.col("_n") - 1))
    wanted = wanted.select("_g", "_n", "_pi", "_pos", F.explode(F.array_distinct(F.array(
        F.floor("_pos").cast("bigint"), F.ceil("_pos").cast("bigint")))).alias("_rank"))
    located = _written(wanted.select("_g", "_rank").distinct().join(per_range, on="_g")
                       .where((F.col("_rank") >= F.col("_bs")) & (F.col("_rank") < F.col("_bs") + F.col("_bc")))
                       .select("_g", "_bk", "_bs", "_rank"))
    hot = located.groupBy("_g").agg(F.collect_set("_bk").alias("_hot"))
    counted = ranged.join(hot, on="_g").where(F.array_contains("_hot", F.col("_bk"))) \
        .groupBy("_g", "_bk", "_v").agg(F.count(F.lit(1)).alias("_c"))
    so_far = Window.partitionBy("_g", "_bk").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_end", F.sum("_c").over(so_far))
    at_rank = located.join(ranked, on=["_g", "_bk"]).withColumn("_in", F.col("_rank") - F.col("_bs")) \
        .where((F.col("_in") >= F.col("_end") - F.col("_c")) & (F.col("_in") < F.col("_end"))) \
        .select("_g", "_rank", "_v")
    vals = wanted.join(at_rank, on=["_g", "_rank"]).groupBy("_g", "_n", "_pi", "_pos") \
        .agg(F.min_by("_v", "_rank").alias("_lo"), F.max_by("_v", "_rank").alias("_hi"))
    between = F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo"))
    q = vals.withColumn("_q", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(between))
    return q.groupBy("_g", "_n").agg(F.sort_array(F.collect_list(F.struct("_pi", "_q"))).alias("_qs")) \
        .select(*[F.col("_g")[name].alias(name) for name in names], F.col("_n").alias("n"), F.col("_qs._q").alias("q"))


def exact_medians(df: DataFrame, columns: Sequence[str], margin: float = 0.002) -> dict[str, float | None]:
    """The exact median of every column's non-NULL values, for many columns at once; None without any.

    Rows stay as they are: two values around each median come from sketches, one
    pass counts the rows on either side of them, and only values between the two
    are shuffled and ranked.  A column whose median lies elsewhere tries again with
    a wider range.
    """
    wide = df.select(*[(F.col(c).cast("double") + F.lit(0.0)).alias(f"v{i}") for i, c in enumerate(columns)])
    medians, left = dict.fromkeys(columns), list(range(len(columns)))
    while left:
        fracs = [max(0.5 - margin, 0.0), min(0.5 + margin, 1.0)]
        sketch = wide.agg(*[x for i in left for x in (F.count(f"v{i}").alias(f"n{i}"), F.percentile_approx(f"v{i}", fracs, 1000).alias(f"b{i}"))]).first()
        left = [i for i in left if sketch[f"n{i}"]]
        if not left:
            break
        ends = {i: sketch[f"b{i}"] if margin < 0.5 else [float("-inf"), float("nan")] for i in left}  # NaN is the greatest value
        passed = wide.agg(*[F.count_if(test).alias(f"c{i}_{k}") for i in left for k, test in enumerate(
            t for end in ends[i] for t in (F.col(f"v{i}") < F.lit(end), F.col(f"v{i}") <= F.lit(end)))]).first()
        found, between = {}, {}
        for i in left:
            below, to_low, to_high, upto = (passed[f"c{i}_{k}"] for k in range(4))
            for rank in {(sketch[f"n{i}"] - 1) // 2, sketch[f"n{i}"] // 2}:
                if below <= rank < to_low or to_high <= rank < upto:
                    found[i, rank] = ends[i][0 if rank < to_low else 1]
                elif to_low <= rank < to_high:
                    between.setdefault(i, []).append(rank - to_low)
        if between:
            inside = F.array(*[F.when((F.col(f"v{i}") > F.lit(ends[i][0])) & (F.col(f"v{i}") < F.lit(ends[i][1])),
                                      F.struct(F.lit(i).alias("i"), F.col(f"v{i}").alias("v"))) for i in between])
            counted = wide.select(F.inline(F.array_compact(inside))).groupBy("i", "v").agg(F.count(F.lit(1)).alias("c"))
            ranked = counted.withColumn("end", F.sum("c").over(Window.partitionBy("i").orderBy("v")))
            wanted = [(F.col("i") == i) & (F.col("end") > r) & (F.col("end") - F.col("c") <= r) for i, ranks in between.items() for r in ranks]
            for row in ranked.where(reduce(or_, wanted)).collect():  # two values per column at most
                for r in between[row.i]:
                    if row.end - row.c <= r < row.end:
                        found[row.i, r + passed[f"c{row.i}_1"]] = row.v
        for i in left:
            n = sketch[f"n{i}"]
            if (i, (n - 1) // 2) in found and (i, n // 2) in found:
                low, high = found[i, (n - 1) // 2], found[i, n // 2]
                medians[columns[i]] = low if low == high else low + 0.5 * (high - low)
        left, margin = [i for i in left if medians[columns[i]] is None], margin * 10
    return medians


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """One row per group: exact ``n`` and GK-sketch quantiles (rank error at most n / accuracy)."""
    g = list(group_cols)
    v = df.where(F.col(value).isNotNull())
    return v.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("q"),
    )


def box_from_quartiles(df: DataFrame, quartiles: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Whiskers and outlier counts of ``value`` from (group, n, q=[q1, median, q3]).

    The fences come from the quartiles; one partially aggregated pass over
    the rows finds the whiskers and counts the outliers.
    """
    g = list(group_cols)
    qt = quartiles.select(*g, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")) \
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    qt = qt.withColumns({"_lf": F.col("q1") - F.lit(1.5) * F.col("iqr"), "_uf": F.col("q3") + F.lit(1.5) * F.col("iqr")})
    rows = df.where(F.col(value).isNotNull()).select(*g, (F.col(value).cast("double") + F.lit(0.0)).alias("_v"))
    wh = rows.join(qt.select(*g, "_lf", "_uf"), on=g, how="inner").groupBy(*g).agg(
        F.min(F.when(F.col("_v") >= F.col("_lf"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_uf"), F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < F.col("_lf")) | (F.col("_v") > F.col("_uf"))).alias("n_outliers"),
    )
    return qt.drop("_lf", "_uf").join(wh, on=g, how="inner")
