"""Honest model quality: learn from what was known at a cutoff, score the orders placed after it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators import metrics, models, prep, scoring
from returnlens.operators.features import row_features
from returnlens.operators.known_rates import DAY_MICROS, attach_known_rates
from returnlens.operators.labelling import label_orders, order_outcome_join
from returnlens.plans.common import materialise, table
from returnlens.plans.modeling import fit_on_own_moments, prepare_rows, save_model
from returnlens.plans.saved_models import score_rows
from returnlens.session import work_dir

CUTOFF = dt.date(2023, 10, 1)


def dated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written feature rows of dated orders, with the return rates that were known on each order's day."""
    joined = order_outcome_join(table(spark, data_dir, "order_exports"), table(spark, data_dir, "forward_reports"), ["updated_at"])
    rows = materialise(row_features(label_orders(joined)).where("order_day is not null"), "dated_rows")
    return materialise(attach_known_rates(rows), "dated_features")


def backtest(rows: DataFrame, cutoff: dt.date = CUTOFF, spec: models.ModelSpec = models.LOGISTIC) -> DataFrame:
    """One row: sizes of both sides and the metrics over the scored test rows.

    Training rows were ordered and reported before the cutoff, test rows
    ordered from it on.  Everything is fitted on the training rows; test rows
    with a category unknown to them stay unscored.
    """
    spark, day = rows.sparkSession, F.lit(cutoff)
    known = F.unix_micros("updated_at") < F.unix_date(day).cast("long") * DAY_MICROS
    train, test = rows.where((F.col("order_day") < day) & known), rows.where(F.col("order_day") >= day)
    path, prepared = work_dir(spark, "backtest_model"), prepare_rows(train)
    save_model(fit_on_own_moments(prepared, spec), prepared.state, spec, path)
    test = test.withColumns({c: F.coalesce(c, F.lit(prep.MISSING_CATEGORY)) for c in scoring.CATEGORICAL})
    scored = materialise(score_rows(spark, path, test, [prep.KEY, prep.LABEL]), "backtest_scores")
    sizes = scored.agg(F.count("*").alias("n"), F.count("error").alias("unscored")).first()
    found = metrics.all_metrics(metrics.predictions(scored.where("error is null"), "rto_probability")).select(*metrics.METRICS).first()
    schema = "train_rows long, test_rows long, unscored_rows long, " + ", ".join(f"{m} double" for m in metrics.METRICS)
    return spark.createDataFrame([(prepared.rows.count(), sizes.n, sizes.unscored, *(found or [None] * len(metrics.METRICS)))], schema)


def backtest_newest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(dated_features(spark, data_dir))
