"""Training-set preparation: category codes, median imputation, assembly,
stratified splits and folds, standardisation and class weights.

Fitted state (vocabularies, medians, moments, class counts) is a handful
of numbers per feature; it is computed with one distributed aggregation
each, brought to the driver, and applied back as literals, so applying it
never shuffles the rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.operators import ranking
from returnlens.operators.features import MODEL_FEATURES
from returnlens.operators.quantiles import approx_quantiles, exact_medians
from returnlens.operators.scoring import CATEGORICAL, code_of

MISSING_CATEGORY = "nan"
LABEL = "is_rto"
KEY = "sub_order_no"


# ---------------------------------------------------------------- categories
def category_vocabulary(features: DataFrame, columns: Sequence[str] = tuple(CATEGORICAL)) -> DataFrame:
    """(column_name, category, code, rows): codes 0..k-1 in code-point order; NULL is 'nan'.

    The numbering window is partitioned by column and sees one row per
    distinct category, never the order rows themselves.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias("category")) for c in columns])
    counts = features.select(F.inline(pairs)).groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy("category")
    return counts.select("column_name", "category", (F.row_number().over(w) - 1).cast("int").alias("code"), "rows")


def apply_codes(features: DataFrame, vocab) -> DataFrame:
    """Add ``<column>_encoded``; a category missing from the vocabulary gets NULL (an error when scored).

    Codes are looked up with the raw column's NULL read as 'nan'; the raw
    category columns keep their values.
    """
    keyed = features.withColumns({f"_cat_{cat}": F.coalesce(F.col(cat), F.lit(MISSING_CATEGORY)) for cat in CATEGORICAL})
    if isinstance(vocab, DataFrame):
        out = keyed
        for cat, enc in CATEGORICAL.items():
            lookup = vocab.where(F.col("column_name") == cat).select(
                F.col("category").alias(f"_k_{cat}"), F.col("code").alias(enc))
            out = out.join(lookup, F.col(f"_cat_{cat}") == F.col(f"_k_{cat}"), "left").drop(f"_k_{cat}")
    else:
        out = keyed.withColumns({enc: code_of(F.col(f"_cat_{cat}"), vocab.get(cat, {})) for cat, enc in CATEGORICAL.items()})
    return out.drop(*[f"_cat_{cat}" for cat in CATEGORICAL])


# ---------------------------------------------------------------- medians
def _long_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(F.inline(pairs))


def feature_medians(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, exact: bool = True) -> dict[str, float | None]:
    """Median of every feature's non-NULL values (exact, or sketch-based with rank error 1e-4 n)."""
    if exact:
        return exact_medians(df, features)
    got = {r["feature"]: r["q"][0] for r in approx_quantiles(_long_features(df, features), ["feature"], "value", [0.5]).collect()}
    return {f: got.get(f) for f in features}


def impute(df: DataFrame, medians: Mapping[str, float | None], features: Sequence[str] = MODEL_FEATURES,
           keep: Sequence[str] = (KEY, LABEL)) -> DataFrame:
    """The kept columns and every feature as a double, NULLs replaced by the feature's median."""
    cols = []
    for f in features:
        c = F.col(f).cast("double")
        m = medians.get(f)
        cols.append((F.coalesce(c, F.lit(float(m))) if m is not None else c).alias(f))
    return df.select(*keep, *cols)


def assemble(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, keep: Sequence[str] = (KEY, LABEL),
             out: str = "features") -> DataFrame:
    return df.select(*keep, F.array(*[F.col(f).cast("double") for f in features]).alias(out))


# ---------------------------------------------------------------- splits
def split_quotas(counts: Mapping, fractions: Sequence[float]) -> dict:
    """Per class, the rows of each leading side (ceil(f x n) each, shared by largest remainder)."""
    n = sum(counts.values())
    per_side = []
    for frac in fractions:
        total = math.ceil(round(frac * n, 9))
        per_side.append(ranking.largest_remainder(total, counts))
    return {c: [side[c] for side in per_side] for c in counts}


def stratified_sides(df: DataFrame, fractions: Sequence[float], names: Sequence[str], seed: int = 42,
                     label: str = LABEL, side_col: str = "side") -> DataFrame:
    """Assign each row to a side; the leading sides take ``fractions`` of the rows, the last takes the rest.

    Every class is shared among the sides by largest remainder, and the
    seeded order decides which rows, identically under any partitioning.
    """
    counts = ranking.class_counts(df, label)
    quotas = split_quotas(counts, fractions)

    def cuts(value, n):
        ends, acc = [], 0
        for q in quotas[value]:
            acc += q
            ends.append(acc)
        return ends + [n]

    assigned = ranking.assign_by_rank(df, label, seed, cuts, side_col="_side", counts=counts)
    names_arr = F.array(*[F.lit(n) for n in names])
    return assigned.withColumn(side_col, F.element_at(names_arr, F.col("_side") + 1)).drop("_side")


def train_test_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, label: str = LABEL) -> DataFrame:
    return stratified_sides(df, [test_fraction], ["test", "train"], seed, label)


def three_way_split(df: DataFrame, test_fraction: float = 0.2, validation_fraction: float = 0.1, seed: int = 42,
                    label: str = LABEL) -> DataFrame:
    return stratified_sides(df, [test_fraction, validation_fraction], ["test", "validation", "train"], seed, label)


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = LABEL, fold_col: str = "fold",
                     order_cols: Sequence[str] | None = None) -> DataFrame:
    """Fold 0..k-1 per row; each class is dealt into k parts whose sizes differ by at most one.

    ``order_cols`` (default all) decide the fold, so tables that agree in them get the same folds.
    """
    counts = ranking.class_counts(df, label)
    return ranking.assign_by_rank(df, label, seed, lambda v, n: ranking.equal_parts(n, k), side_col=fold_col,
                                  counts=counts, order_cols=order_cols).withColumn(fold_col, F.col(fold_col).cast("int"))


def side_summary(df: DataFrame, side_col: str, label: str = LABEL) -> DataFrame:
    return df.groupBy(side_col).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives")
    ).withColumn("positive_rate", F.col("positives") / F.col("rows"))


def undersample(df: DataFrame, ratio: float = 1.0, seed: int = 42, label: str = LABEL) -> DataFrame:
    """Keep min(M, floor(m / ratio)) seeded rows of the majority class and every minority row."""
    counts = ranking.class_counts(df, label)
    if len(counts) < 2:
        return df
    minority = min(counts, key=lambda c: (counts[c], c))
    keep_major = min(max(counts.values()), math.floor(counts[minority] / ratio))

    def cuts(value, n):
        return [n] if value == minority else [keep_major, n]

    return ranking.assign_by_rank(df, label, seed, cuts, side_col="_keep", counts=counts) \
        .where(F.col("_keep") == 0).drop("_keep")


# ---------------------------------------------------------------- scaling
@dataclass(frozen=True)
class Moments:
    """Per-feature mean and population standard deviation (1 where it is 0)."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def to_rows(self) -> list[tuple[str, int, float, float]]:
        return [(f, i, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]


def fit_moments(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, vector: str | None = None) -> Moments:
    """One aggregation for all means and population standard deviations."""
    if vector:
        cols = [F.col(vector)[i].alias(f) for i, f in enumerate(features)]
        df = df.select(*cols)
    row = df.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                 *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)]).first()
    means = tuple(float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(features)))
    scales = tuple(float(row[f"s{i}"]) if row[f"s{i}"] not in (None, 0.0) else 1.0 for i in range(len(features)))
    return Moments(tuple(features), means, scales)


def scale_vector(df: DataFrame, moments: Moments, vector: str = "features", out: str | None = None) -> DataFrame:
    """(x - mean) / scale, element by element, for an array<double> column."""
    out = out or vector
    scaled = F.array(*[(F.col(vector)[i] - F.lit(m)) / F.lit(s)
                       for i, (m, s) in enumerate(zip(moments.means, moments.scales))])
    return df.withColumn(out, scaled)


# ---------------------------------------------------------------- weights
def balanced_weights(counts: Mapping) -> dict:
    n = sum(counts.values())
    return {c: n / (2.0 * v) for c, v in counts.items() if v}


def with_weights(df: DataFrame, weights: Mapping, label: str = LABEL, out: str = "weight") -> DataFrame:
    w = None
    for c, v in weights.items():
        cond = F.col(label) == F.lit(c)
        w = F.when(cond, F.lit(float(v))) if w is None else w.when(cond, F.lit(float(v)))
    return df.withColumn(out, (w.otherwise(F.lit(1.0)) if w is not None else F.lit(1.0)))


@dataclass
class FittedState:
    """Everything needed to turn a feature row into a model input."""

    vocab: dict = field(default_factory=dict)
    medians: dict = field(default_factory=dict)
    moments: Moments | None = None
