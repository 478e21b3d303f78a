"""Score new rows with a model that training saved.

A saved model is a folder that ``modeling.save_model`` wrote: the classifier,
linear or tree, with the vocabularies, medians and moments that it was fitted
with, and for open orders also the return rates of the history.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.operators import models, prep, scoring
from returnlens.operators.features import RATE_GROUPS, feature_table
from returnlens.operators.group_rates import group_rate_table
from returnlens.operators.labelling import open_orders
from returnlens.plans.common import features, materialise, table
from returnlens.plans.modeling import fit_on_own_moments, load_model, prepare, prepare_rows, save_model
from returnlens.session import spread, work_dir
from returnlens.streaming.outcomes import latest_per_key


def score_rows(spark: SparkSession, path: str, rows: DataFrame, keep: list[str], errors: Column | None = None) -> DataFrame:
    """Kept columns of rows with rto_probability, rto_prediction, risk_level, confidence and error.

    rows hold the raw model inputs.  Missing numbers take the saved medians.  A
    category that the saved vocabularies lack, or a text in ``errors``, leaves
    the row without a score.
    """
    model, state, _ = load_model(spark, path)
    coded = prep.apply_codes(rows, state.vocab)
    unseen = [F.when(F.col(cat).isNotNull() & F.col(enc).isNull(), F.lit(f"unseen:{cat}")) for cat, enc in scoring.CATEGORICAL.items()]
    given = [] if errors is None else [F.when(errors != "", errors)]
    coded = coded.withColumn("_failed", scoring.joined_errors([*given, *unseen]))
    medians = {feature: median or 0.0 for feature, median in state.medians.items()}
    kept = [*keep, "_failed"]
    inputs = prep.scale_vector(prep.assemble(prep.impute(coded, medians, keep=kept), keep=kept), state.moments)
    valid = F.col("_failed") == ""
    scored = models.with_score(model, inputs).select(*kept, F.when(valid, F.col("score")).alias("rto_probability"))
    return scored.withColumns(scoring.risk_columns(F.col("rto_probability"))).select(
        *keep, *scoring.SCORE_COLUMNS, F.when(~valid, F.col("_failed")).alias("error"))


def score_requests(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """One row per scoring request, with the rules that it fails or its score by the saved model."""
    parsed = scoring.request_fields(scoring.parse_request_body(requests.select("request_id", "received_at", "body")))
    return score_rows(spark, path, parsed, ["request_id", "received_at"], F.col("_err"))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logistic model of all labelled orders, then score every request from its folder alone."""
    path, prepared = work_dir(spark, "saved_model"), prepare(spark, data_dir)
    save_model(fit_on_own_moments(prepared, models.LOGISTIC), prepared.state, models.LOGISTIC, path)
    return score_requests(spark, path, spread(table(spark, data_dir, "score_requests")))


def save_history_model(history: DataFrame, spec: models.ModelSpec, path: str) -> None:
    """Fit and save a model of a written feature table, with the table's return rate of every pin, state and product."""
    prepared = prepare_rows(history)
    save_model(fit_on_own_moments(prepared, spec), prepared.state, spec, path)
    for key, rate, count in RATE_GROUPS:
        group_rate_table(history, key, rate, count).write.parquet(os.path.join(path, "rates", key))


def score_orders_by_history(spark: SparkSession, path: str, orders: DataFrame) -> DataFrame:
    """Score orders (columns as after joining their outcome lines) with what ``save_history_model`` saved.

    A pin, state or product without history has no rate; the median takes its place.
    """
    rates = {key: spark.read.parquet(os.path.join(path, "rates", key)) for key, _, _ in RATE_GROUPS}
    rows = feature_table(orders, rates)
    rows = rows.withColumns({c: F.coalesce(c, F.lit(prep.MISSING_CATEGORY)) for c in scoring.CATEGORICAL})
    return score_rows(spark, path, rows, ["sub_order_no", "order_status"])


def score_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk of every order without a final outcome, by a model of those that have one; the scores are written."""
    path = work_dir(spark, "history_model")
    save_history_model(materialise(features(spark, data_dir), "history"), models.LOGISTIC, path)
    current = latest_per_key(table(spark, data_dir, "forward_reports"))
    return materialise(score_orders_by_history(spark, path, open_orders(table(spark, data_dir, "order_exports"), current)), "open_order_scores")
