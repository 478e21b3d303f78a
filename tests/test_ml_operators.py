"""Splits, quantiles, running sums, metrics and oversampling on small made-up tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnlens.operators import  prep, ranking
from returnlens.operators.quantiles import box_from_quartiles, exact_medians, exact_quantiles


def labelled_rows(spark, negatives, positives):
    rows = [(f"k{i}", 0, [float(i), float(i % 7)]) for i in range(negatives)]
    rows += [(f"p{i}", 1, [float(i) * 1.5, float(i % 5)]) for i in range(positives)]
    return spark.createDataFrame(rows, "sub_order_no string, is_rto int, features array<double>")


def test_published_split_counts(spark):
    df = labelled_rows(spark, 74, 56)
    out = {r["side"]: (r["rows"], r["positives"]) for r in prep.side_summary(prep.train_test_split(df), "side").collect()}
    assert out == {"train": (104, 45), "test": (26, 11)}


def test_split_ignores_partitioning(spark):
    df = labelled_rows(spark, 300, 170)
    a = prep.train_test_split(df.repartition(7)).where("side = 'test'").select("sub_order_no").collect()
    b = prep.train_test_split(df.coalesce(1)).where("side = 'test'").select("sub_order_no").collect()
    assert sorted(a) == sorted(b)


def test_bucketed_split_is_exact(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_ROWS_PER_BUCKET", 16)
    df = labelled_rows(spark, 700, 301)
    out = {r["side"]: (r["rows"], r["positives"]) for r in prep.side_summary(prep.train_test_split(df), "side").collect()}
    t = math.ceil(0.2 * 1001)
    assert out["test"][0] == t and out["train"][0] == 1001 - t
    assert abs(out["test"][1] - t * 301 / 1001) < 1


def test_folds_are_balanced(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_ROWS_PER_BUCKET", 8)
    df = labelled_rows(spark, 103, 57)
    folds = prep.stratified_folds(df, 5)
    counts = folds.groupBy("fold", "is_rto").count().collect()
    for r in counts:
        c = 103 if r["is_rto"] == 0 else 57
        assert r["count"] in (c // 5, -(-c // 5))
    assert folds.count() == 160


def test_largest_remainder():
    assert ranking.largest_remainder(26, {0: 74, 1: 56}) == {0: 15, 1: 11}
    assert sum(ranking.largest_remainder(7, {0: 1, 1: 1, 2: 1}).values()) == 7


def test_undersample_counts(spark):
    df = labelled_rows(spark, 90, 30)
    counts = ranking.class_counts(prep.undersample(df, 1.0), "is_rto")
    assert counts == {0: 30, 1: 30}


@pytest.mark.parametrize("margin", [0.0, 0.001, 0.2])
def test_exact_quantiles(spark, margin):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 500, 2000).astype(float)
    df = spark.createDataFrame([(int(i % 2), float(v)) for i, v in enumerate(vals)], "g int, v double")
    got = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], margin=margin).collect()}
    for g in (0, 1):
        want = np.quantile(vals[g::2], [0.25, 0.5, 0.75])
        assert np.allclose(got[g], want)


def test_exact_quantiles_of_repeats_and_null_groups(spark):
    rows = [(None, 7.0)] * 500 + [(1, 5.0)] * 300 + [(1, float(i)) for i in range(101)] + [(1, None), (2, None), (None, None)]
    got = {r["g"]: (r["n"], r["q"]) for r in exact_quantiles(spark.createDataFrame(rows, "g int, v double"), ["g"], "v", [0.0, 0.5, 1.0]).collect()}
    assert got == {None: (500, [7.0, 7.0, 7.0]), 1: (401, [0.0, 5.0, 100.0])}


@pytest.mark.parametrize("margin", [1e-9, 0.002, 0.5])
def test_exact_medians_of_many_columns(spark, margin):
    rng = np.random.default_rng(8)
    columns = [rng.normal(size=30_001), rng.integers(0, 2, 30_001), np.where(rng.random(30_001) < 0.4, np.nan, rng.integers(0, 9000, 30_001))]
    rows = [(float(a), int(b), None if np.isnan(c) else float(c), None, float(i) if i < 2 else None) for i, (a, b, c) in enumerate(zip(*columns))]
    df = spark.createDataFrame(rows, "a double, b int, c double, none double, two double")
    found = exact_medians(df, df.columns, margin)
    assert found == {"a": np.median(columns[0]), "b": np.median(columns[1]), "c": np.nanmedian(columns[2]), "none": None, "two": 0.5}
    assert exact_medians(df.limit(0), ["a"]) == {"a": None}


def test_feature_medians_do_not_multiply_the_rows(spark, monkeypatch):
    monkeypatch.setattr(prep, "_long_features", None)
    assert prep.feature_medians(spark.range(4), ["id"]) == {"id": 1.5}


def test_box_statistics(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 3.0), (0, 10.0)], "g int, v double")
    box = box_from_quartiles(df, exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]), ["g"], "v").first()
    assert (box["q1"], box["median"], box["q3"]) == (1.75, 2.5, 4.75)
    assert (box["lower_whisker"], box["upper_whisker"], box["n_outliers"]) == (1.0, 3.0, 1)


def ranking_frame(spark, rows):
    return spark.createDataFrame(rows, "label int, score double").withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))


def test_scaler_moments(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "a double, b double")
    mom = prep.fit_moments(df, ["a", "b"])
    assert mom.means == (4.0, 5.0)
    assert mom.scales[0] == pytest.approx(3.5355339) and mom.scales[1] == 1.0


def test_category_codes(spark):
    df = spark.createDataFrame([("low", "B"), ("high", None), (None, "a"), ("medium", "B")],
                               "price_category string, state_clean string")
    codes = {(r["column_name"], r["category"]): r["code"] for r in prep.category_vocabulary(df).collect()}
    assert [codes[("price_category", c)] for c in ("high", "low", "medium", "nan")] == [0, 1, 2, 3]
    assert [codes[("state_clean", c)] for c in ("B", "a", "nan")] == [0, 1, 2]
