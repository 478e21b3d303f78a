"""Outcomes reported after the cutoff never reach the model."""

import os

from pyspark.sql import functions as F

from returnlens.plans import backtest


def test_later_outcomes_change_only_the_measured_labels(spark, data_root):
    rows = backtest.dated_features(spark, os.path.join(data_root, "sf0.001"))
    found = backtest.backtest(rows).first()
    late = F.col("updated_at") >= F.lit("2023-10-01").cast("timestamp")
    kept = rows.where("order_day < date'2023-10-01'").where(~late).count()
    assert (found.train_rows, found.test_rows) == (kept, rows.where("order_day >= date'2023-10-01'").count())
    assert found.unscored_rows < found.test_rows and 0 <= found.roc_auc <= 1
    turned = backtest.backtest(rows.withColumn("is_rto", F.when(late, 1 - F.col("is_rto")).otherwise(F.col("is_rto")))).first()
    assert abs(turned.roc_auc - (1 - found.roc_auc)) < 1e-9  # the same scores against opposite labels
