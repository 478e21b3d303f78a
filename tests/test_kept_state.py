"""What training keeps: folds, runs, the chosen model, and rebalanced rows."""

import os
import random
from collections import Counter

import pytest
from returnlens.operators.prep import FittedState
from returnlens.plans import modeling
from returnlens.plans.common import features, materialise


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_out_of_fold_rates_use_the_kept_folds(spark, folder):
    keys = ("pin_norm", "state_clean", "product_name")
    plain = modeling.split_folds(modeling.prepare(spark, folder).rows)
    carried = modeling.split_folds(modeling.prepare_rows(materialise(features(spark, folder), "f"), keys).rows)
    assert Counter((r.sub_order_no, r.fold) for r in plain.collect()) == Counter((r.sub_order_no, r.fold) for r in carried.collect())
    rows = carried.collect()
    expected = []
    for r in rows:
        values = [r.sub_order_no, r.fold]
        for key in keys:
            others = [o.is_rto for o in rows if r[key] is not None and o[key] == r[key] and o.fold != r.fold]
            values += [sum(others) / len(others) if others else None, None if r[key] is None else len(others)]
        expected.append(tuple(round(v, 9) if isinstance(v, float) else v for v in values))
    found = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in modeling.out_of_fold_rates(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_rebalanced_rows(spark):
    rows = [(f"n{i}", 0, [float(i), 1.0]) for i in range(50)] + [(f"p{i}", 1, [float(i), 2.0]) for i in range(20)]
    train = spark.createDataFrame(rows, "sub_order_no string, is_rto int, features array<double>")
    counts = {}
    for strategy in ("none", "class_weight", "undersample", "smote"):
        found = modeling.rebalanced_rows(train, strategy, 0.75).collect()
        counts[strategy] = Counter((r.is_rto, r.synthetic, r.weight) for r in found)
        real = {(r.sub_order_no, r.is_rto, tuple(r.features)) for r in found if not r.synthetic}
        assert real <= {(a, b, tuple(c)) for a, b, c in rows}
    assert counts == {"none": {(0, False, 1.0): 50, (1, False, 1.0): 20}, "class_weight": {(0, False, 0.7): 50, (1, False, 1.75): 20},
                      "undersample": {(0, False, 1.0): 26, (1, False, 1.0): 20}, "smote": {(0, False, 1.0): 50, (1, False, 1.0): 20, (1, True, 1.0): 18}}
    with pytest.raises(ValueError):
        modeling.rebalanced_rows(train, "other")
