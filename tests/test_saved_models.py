"""Saved models score requests and open orders from their folder alone."""

import math
import os

import pytest
from pyspark.sql import functions as F

from returnlens.operators import scoring
from returnlens.plans import modeling
from returnlens.plans.common import features, table
from returnlens.streaming.outcomes import latest_per_key


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def prepared(spark, folder):
    return modeling.prepare(spark, folder)


def test_missing_center_and_scale(spark):
    """Missing centers count as 0, missing or zero scales as 1."""
    values = {"a": 3.0, "b": 5.0, "c": 2.0}
    model = scoring.LinearModel(("a", "b", "c"), (None, 1.0, 1.0), (2.0, None, 0.0), (1.0, 0.5, -2.0), 0.25)
    row = spark.range(1).select(model.logit({k: F.lit(v) for k, v in values.items()}).alias("z")).first()
    assert math.isclose(row.z, 0.25 + 3.0 / 2 + 0.5 * 4.0 - 2.0 * 1.0)


def test_round_trip(spark, folder):
    row = modeling.model_roundtrip(spark, folder).first()
    assert row.n_scored > 0 and row.max_abs_diff <= 1e-12 and row.same_predictions
