"""Properties that must hold for any input: row counts, split laws, model save and reload."""

import math
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from returnlens.operators import prep, ranking
from returnlens.operators.features import feature_table
from returnlens.operators.labelling import labelled_orders
from returnlens.sources.tables import orders_and_outcomes


def test_feature_table_keeps_every_row(spark, data_root):
    for size in ("sf0.001", "odd"):
        lab = labelled_orders(*orders_and_outcomes(spark, os.path.join(data_root, size)))
        assert feature_table(lab).count() == lab.count()


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=1, max_value=60), st.integers(min_value=0, max_value=60), st.integers(0, 10**6))
def test_split_laws(spark, n0, n1, seed):
    rows = [(f"a{i}", 0, [float(i)]) for i in range(n0)] + [(f"b{i}", 1, [float(-i)]) for i in range(n1)]
    df = spark.createDataFrame(rows, "sub_order_no string, is_rto int, features array<double>")
    out = prep.train_test_split(df, 0.2, seed).collect()
    assert sorted(r["sub_order_no"] for r in out) == sorted(r[0] for r in rows)  # disjoint and complete
    test = [r for r in out if r["side"] == "test"]
    n = n0 + n1
    assert len(test) == math.ceil(round(0.2 * n, 9))
    want = ranking.largest_remainder(len(test), {c: v for c, v in ((0, n0), (1, n1)) if v})
    assert sum(1 for r in test if r["is_rto"] == 1) == want.get(1, 0)
