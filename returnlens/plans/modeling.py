"""Model preparation, training, evaluation and selection jobs.

The preparation chain follows the workflow's fixed order: category codes,
median imputation, assembly, a seeded stratified split, SMOTE on the
training side, standardisation fitted on the oversampled rows, then the
classifiers.  Intermediate tables are written below the checkpoint root so
later steps reuse one assignment and one lineage.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.functions.money import round_half_even
from returnlens.operators import metrics, models, prep, ranking
from returnlens.operators.features import MODEL_FEATURES, RATE_GROUPS, add_pin, add_state_clean
from returnlens.operators.group_rates import attach_group_rate
from returnlens.operators.scoring import vocabularies_from_codes
from returnlens.operators.smote import smote as _smote
from returnlens.plans.common import features, labelled, materialise, write_table
from returnlens.session import work_dir

SEED = 42
# Independent model fits are submitted as concurrent Spark jobs; the
# cluster's scheduler interleaves their (mostly small) stages.
PARALLEL_FITS = 4


def fit_all(jobs):
    """Run zero-argument fitting callables concurrently; results in the given order."""
    with ThreadPoolExecutor(max_workers=max(1, min(PARALLEL_FITS, len(jobs)))) as pool:
        return list(pool.map(lambda job: job(), jobs))


# ---------------------------------------------------------------- preparation
@dataclass
class Prepared:
    rows: DataFrame           # sub_order_no, is_rto, features (array of 27 doubles)
    state: prep.FittedState


def encoded(spark: SparkSession, data_dir: str):
    """The written feature table with category codes, and the vocabulary."""
    return encode_rows(materialise(features(spark, data_dir), "feature_table"))


def encode_rows(feats: DataFrame):
    vocab = vocabularies_from_codes(prep.category_vocabulary(feats))
    return prep.apply_codes(feats, vocab), vocab


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    return prepare_rows(materialise(features(spark, data_dir), "feature_table"))


def prepare_rows(feats: DataFrame, carry: tuple[str, ...] = ()) -> Prepared:
    """Model inputs of a written feature table, and the vocabularies and medians fitted on it; ``carry`` names columns to keep."""
    coded, vocab = encode_rows(feats)
    medians, keep = prep.feature_medians(coded), (prep.KEY, prep.LABEL, *carry)
    rows = materialise(prep.assemble(prep.impute(coded, medians, keep=keep), keep=keep), "assembled")
    return Prepared(rows, prep.FittedState(vocab=vocab, medians=medians))


@dataclass
class TrainingSet:
    train: DataFrame          # oversampled, scaled
    test: DataFrame           # scaled with the training moments
    unscaled_test: DataFrame
    moments: prep.Moments
    prepared: Prepared


def training_set(spark: SparkSession, data_dir: str, prepared: Prepared | None = None) -> TrainingSet:
    prepared = prepared or prepare(spark, data_dir)
    split = split_sides(prepared.rows)
    over = materialise(_smote(split.where(F.col("side") == "train").drop("side"), seed=SEED).rows, "oversampled")
    moments = prep.fit_moments(over, vector="features")
    train = materialise(prep.scale_vector(over, moments), "train_scaled")
    unscaled = split.where(F.col("side") == "test").drop("side")
    test = materialise(prep.scale_vector(unscaled, moments), "test_scaled")
    prepared.state.moments = moments
    return TrainingSet(train, test, unscaled, moments, prepared)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written vocabulary of both categories."""
    return materialise(prep.category_vocabulary(features(spark, data_dir)), "vocabulary")


def _medians_frame(spark: SparkSession, medians: dict) -> DataFrame:
    return spark.createDataFrame([(f, medians.get(f)) for f in MODEL_FEATURES], "feature string, median double")


def _imputed(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    """Imputed rows, by medians that are written first."""
    coded, _ = encoded(spark, data_dir)
    medians = materialise(_medians_frame(spark, prep.feature_medians(coded, exact=exact)), "medians")
    return prep.impute(coded, {r["feature"]: r["median"] for r in medians.collect()})


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _imputed(spark, data_dir, exact=True)


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _imputed(spark, data_dir, exact=False)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(spark, data_dir).rows


def _summary(df: DataFrame, side_order) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(s) for s in side_order]), F.col("side"))
    return prep.side_summary(df, "side").orderBy(order).select("side", "rows", "positives", "positive_rate")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(split_sides(prepare(spark, data_dir).rows), ["train", "test"])


def split_sides(rows: DataFrame) -> DataFrame:
    """The written assignment of every row to the training or the test side."""
    return materialise(prep.train_test_split(rows, 0.2, SEED), "split")


def split_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    """The written assignment of every row (sub_order_no, is_rto, features, ...) to a fold."""
    return materialise(prep.stratified_folds(rows, k, SEED, order_cols=[prep.KEY, prep.LABEL, "features"]), "folds")


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prepare(spark, data_dir).rows
    return _summary(prep.three_way_split(rows, 0.2, 0.1, SEED), ["train", "validation", "test"])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    folds = split_folds(prepare(spark, data_dir).rows)
    return folds.groupBy("fold", "is_rto").agg(F.count(F.lit(1)).alias("rows")).orderBy("fold", "is_rto")


def _train_side(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_sides(prepare(spark, data_dir).rows)
    return split.where(F.col("side") == "train").drop("side")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    return _smote(_train_side(spark, data_dir), seed=SEED, exact=True).rows


def smote_approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversampled rows; the number of base rows with fewer than 5 candidates is written beside them."""
    result = _smote(_train_side(spark, data_dir), seed=SEED, exact=False)
    folder = work_dir(spark, "smote_approx_neighbours")
    write_table(spark.createDataFrame([(result.short_candidate_rows,)], "base_rows_short_of_candidates long"), os.path.join(folder, "short"))
    return write_table(result.rows, os.path.join(folder, "rows"))


def _moments_frame(spark: SparkSession, moments: prep.Moments) -> DataFrame:
    schema = "feature string, position int, mean double, scale double"
    return spark.createDataFrame(moments.to_rows(), schema)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written mean and scale of every feature."""
    imputed = _imputed(spark, data_dir, exact=True)
    return materialise(_moments_frame(spark, prep.fit_moments(imputed, MODEL_FEATURES)), "moments")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled(spark, data_dir)
    counts = lab.groupBy("is_rto").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())  # over the per-class rows (at most two)
    return counts.select(
        "is_rto", "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col("is_rto") == 1, F.lit(1.3)).otherwise(F.lit(1.0)).alias("fixed_weight")).orderBy("is_rto")


def rebalance(spark: SparkSession, data_dir: str, ratio: float = 1.0) -> DataFrame:
    """Class counts and weights of the training side under each imbalance strategy."""
    train = _train_side(spark, data_dir)
    counts = ranking.class_counts(train, "is_rto")
    minority = min(counts, key=lambda c: (counts[c], c))
    m, big = counts[minority], max(counts.values())
    rows = []
    for c, n in sorted(counts.items()):
        rows.append(("none", c, n, 1.0))
    grown = max(m, math.ceil(round(ratio * big, 9))) if (m >= 6 and m != big) else m
    for c, n in sorted(counts.items()):
        rows.append(("smote", c, grown if c == minority else n, 1.0))
    for c, w in sorted(prep.balanced_weights(counts).items()):
        rows.append(("class_weight", c, counts[c], w))
    under = ranking.class_counts(prep.undersample(train, ratio, SEED), "is_rto")
    for c in sorted(counts):
        rows.append(("undersample", c, under.get(c, 0), 1.0))
    return spark.createDataFrame(rows, "strategy string, is_rto int, rows bigint, weight double")


REBALANCED = "strategy string, sub_order_no string, is_rto int, features array<double>, synthetic boolean, weight double"


def rebalanced_rows(train: DataFrame, strategy: str, ratio: float = 1.0, seed: int = SEED) -> DataFrame:
    """Training rows (sub_order_no, is_rto, features) after one imbalance strategy, with synthetic and weight.

    ``smote`` adds minority rows up to ``ratio`` times the majority,
    ``undersample`` keeps at most minority / ``ratio`` majority rows,
    ``class_weight`` weighs classes by their balanced weight, ``none`` changes nothing.
    """
    rows = train.select(prep.KEY, prep.LABEL, "features", F.lit(False).alias("synthetic"))
    if strategy == "smote":
        rows = _smote(train, seed=seed, ratio=ratio).rows
    elif strategy == "undersample":
        rows = prep.undersample(rows, ratio, seed)
    elif strategy not in ("class_weight", "none"):
        raise ValueError(f"unknown imbalance strategy {strategy!r}")
    weights = prep.balanced_weights(ranking.class_counts(train, prep.LABEL)) if strategy == "class_weight" else {}
    return prep.with_weights(rows, weights).withColumn("strategy", F.lit(strategy)).to(T.StructType.fromDDL(REBALANCED))


def rebalance_training_set(spark: SparkSession, data_dir: str, ratio: float = 0.75) -> DataFrame:
    """The training side after each imbalance strategy."""
    train, out = _train_side(spark, data_dir), None
    for strategy in ("none", "class_weight", "undersample", "smote"):
        rows = rebalanced_rows(train, strategy, ratio)
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- training
def fit_on_own_moments(prepared: Prepared, spec: models.ModelSpec):
    """Fit a model on all prepared rows, scaled by their own moments, which join the fitted state."""
    prepared.state.moments = prep.fit_moments(prepared.rows, vector="features")
    return models.fit(spec, prep.scale_vector(prepared.rows, prepared.state.moments))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the C = 1 balanced logistic model on all rows, scaled with their own moments."""
    model = fit_on_own_moments(prepare(spark, data_dir), models.LOGISTIC)
    coefs = [(f, float(v)) for f, v in models.importances(model, MODEL_FEATURES)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(coefs, "feature string, coefficient double")


def _tree_report(spark: SparkSession, data_dir: str, specs) -> DataFrame:
    ts = training_set(spark, data_dir)
    fitted = fit_all([lambda spec=spec: models.fit(spec, ts.train) for _, spec in specs])
    out = []
    for (preset, _), model in zip(specs, fitted):
        auc = metrics.curve_areas(models.predict(model, ts.test)).first()["roc_auc"]
        out += [(preset, f, v, auc) for f, v in models.importances(model, MODEL_FEATURES)]
    return spark.createDataFrame(out, "preset string, feature string, importance double, test_roc_auc double")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tree_report(spark, data_dir, [("", models.FOREST)]).drop("preset")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tree_report(spark, data_dir, [("", models.BOOSTED)]).drop("preset")


def train_boosted_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    auto = models.ModelSpec("boosted_auto", "boosted", dict(models.BOOSTED.params), "auto")
    return _tree_report(spark, data_dir, [("pos_1_3", models.BOOSTED_WEIGHTED), ("auto", auto)])


def feature_importance(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    coefs = train_logistic(spark, data_dir).where(F.col("feature") != "intercept")
    top = coefs.orderBy(F.desc("coefficient"), F.asc("feature")).limit(k)
    w = Window.orderBy(F.desc("coefficient"), F.asc("feature"))  # over the k kept rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", F.col("coefficient").alias("value"))


# ---------------------------------------------------------------- selection
LEADERBOARD_COLUMNS = ["model", "position", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "chosen"]


def leaderboard(per_model: DataFrame) -> DataFrame:
    """Round the six metrics half to even at 4 decimals; the best rounded F1 wins, earliest position on ties."""
    rounded = per_model.select("model", F.col("position").cast("int").alias("position"),
                               *[round_half_even(F.col(m), 4).alias(m) for m in metrics.METRICS])
    # The ranking window sees one row per model.
    w = Window.orderBy(F.desc("f1"), F.asc("position"))
    return rounded.withColumn("chosen", F.row_number().over(w) == 1).select(*LEADERBOARD_COLUMNS).orderBy("position")


RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    *[T.StructField(m, T.DoubleType()) for m in metrics.METRICS],
    T.StructField("confusion", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("logged_at", T.TimestampType()),
])


def append_runs(spark: SparkSession, runs_path: str, records: list[dict]) -> DataFrame:
    """Append run records to the runs table (never replacing earlier runs)."""
    rows = [(r["run_id"], r["model"], r["params"], *[r[m] for m in metrics.METRICS], r["confusion"], r["logged_at"])
            for r in records]
    spark.createDataFrame(rows, RUN_SCHEMA).write.mode("append").parquet(runs_path)
    return spark.read.schema(RUN_SCHEMA).parquet(runs_path)


def save_model(model, state: prep.FittedState, spec: models.ModelSpec, path: str) -> None:
    """Model, vocabularies, medians, scaler moments and metadata, each as its own table."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(os.path.join(path, "model"))
    if isinstance(state.vocab, DataFrame):
        vocab_table = state.vocab.select("column_name", "category", "code")
    else:
        vocab_rows = [(c, k, int(v)) for c, d in state.vocab.items() for k, v in d.items()]
        vocab_table = spark.createDataFrame(vocab_rows, "column_name string, category string, code int")
    vocab_table.write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
    _medians_frame(spark, state.medians).write.mode("overwrite").parquet(
        os.path.join(path, "medians"))
    _moments_frame(spark, state.moments).write.mode("overwrite").parquet(os.path.join(path, "moments"))
    meta = {"name": spec.name, "kind": spec.kind, "params": spec.param_text(), "features": MODEL_FEATURES}
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").write.mode("overwrite").json(
        os.path.join(path, "metadata"))


def load_model(spark: SparkSession, path: str):
    """Reload what :func:`save_model` wrote: (model, FittedState, metadata)."""
    from pyspark.ml.classification import (GBTClassificationModel, LogisticRegressionModel,
                                           RandomForestClassificationModel)
    meta = json.loads(spark.read.json(os.path.join(path, "metadata")).first()["metadata"])
    loader = {"logistic": LogisticRegressionModel, "forest": RandomForestClassificationModel,
              "boosted": GBTClassificationModel}[meta["kind"]]
    model = loader.load(os.path.join(path, "model"))
    vocab = vocabularies_from_codes(spark.read.parquet(os.path.join(path, "vocabulary")))
    medians = {r["feature"]: r["median"] for r in spark.read.parquet(os.path.join(path, "medians")).collect()}
    mrows = sorted(spark.read.parquet(os.path.join(path, "moments")).collect(), key=lambda r: r["position"])
    moments = prep.Moments(tuple(r["feature"] for r in mrows), tuple(r["mean"] for r in mrows),
                           tuple(r["scale"] for r in mrows))
    return model, prep.FittedState(vocab, medians, moments), meta


def train_and_select(spark: SparkSession, data_dir: str, out_dir: str | None = None, prepared: Prepared | None = None):
    """Train the four candidates, score the test side, choose by F1 and save the winner.

    Returns (leaderboard, runs table, saved model folder).  Runs that share
    ``out_dir`` replace its leaderboard and chosen model, and append to one
    runs table.  ``prepared`` saves preparing the model inputs again.
    """
    out_dir = out_dir or work_dir(spark, "model_selection")
    ts = training_set(spark, data_dir, prepared)
    preds, fitted = [], {}
    trained = fit_all([lambda spec=spec: models.fit(spec, ts.train) for spec in models.CANDIDATES])
    for pos, (spec, model) in enumerate(zip(models.CANDIDATES, trained)):
        fitted[spec.name] = (model, spec)
        preds.append(models.predict(model, ts.test).withColumns({"model": F.lit(spec.name), "position": F.lit(pos)}))
    union = preds[0]
    for p in preds[1:]:
        union = union.unionByName(p)
    union = materialise(union, "test_predictions")  # read several times
    per_model = materialise(metrics.all_metrics(union, ["model", "position"]), "model_metrics")
    board = write_table(leaderboard(per_model), os.path.join(out_dir, "leaderboard"))
    winner = board.where("chosen").first()["model"]
    model, spec = fitted[winner]
    save_model(model, ts.prepared.state, spec, os.path.join(out_dir, "chosen_model"))
    now = dt.datetime.now(dt.timezone.utc)
    records = []
    rounded = {b["model"]: b for b in board.collect()}  # one row per candidate model
    for r in per_model.collect():
        b = rounded[r["model"]]
        records.append({"run_id": uuid.uuid4().hex, "model": r["model"], "params": fitted[r["model"]][1].param_text(),
                        **{m: b[m] for m in metrics.METRICS},
                        "confusion": [[r["tn"], r["fp"]], [r["fn"], r["tp"]]], "logged_at": now})
    runs = append_runs(spark, os.path.join(out_dir, "runs"), records)
    return board, runs, os.path.join(out_dir, "chosen_model")


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_select(spark, data_dir)[0]


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_select(spark, data_dir)[1]


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logistic model with its fitted state, reload it in a new session, and compare scores."""
    ts = training_set(spark, data_dir)
    model = models.fit(models.LOGISTIC, ts.train)
    folder = work_dir(spark, "model_roundtrip")
    path, test_rows = os.path.join(folder, "model"), os.path.join(folder, "test_rows")
    write_table(ts.unscaled_test, test_rows)
    save_model(model, ts.prepared.state, models.LOGISTIC, path)
    other = spark.newSession()
    loaded, state, _ = load_model(other, path)
    test_other = prep.scale_vector(other.read.parquet(test_rows), state.moments)
    a = models.predict(model, ts.test).select("sub_order_no", "score", "prediction")
    b = models.predict(loaded, test_other).select("sub_order_no", F.col("score").alias("score2"),
                                                   F.col("prediction").alias("prediction2"))
    # Both sides score the same rows in the same order of files; pair them by position in a stable order.
    wa = Window.partitionBy("sub_order_no").orderBy("score")
    wb = Window.partitionBy("sub_order_no").orderBy("score2")
    a = a.withColumn("_n", F.row_number().over(wa))
    b = b.withColumn("_n", F.row_number().over(wb))
    j = a.join(b, on=["sub_order_no", "_n"], how="inner")
    return j.agg(F.count(F.lit(1)).alias("n_scored"), F.max(F.abs(F.col("score") - F.col("score2"))).alias("max_abs_diff"),
                 F.coalesce(F.bool_and(F.col("prediction") == F.col("prediction2")), F.lit(True)).alias("same_predictions"))


# ---------------------------------------------------------------- cross-validation
CV_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")


def cross_validate_frame(rows: DataFrame, spec: models.ModelSpec = models.LOGISTIC, k: int = 5) -> DataFrame:
    """(fold, metric, value, rows): refit on each fold's complement, score the held-out fold."""
    folds = split_folds(rows, k)

    def one_fold(f: int) -> DataFrame:
        train = folds.where(F.col("fold") != f)
        held = folds.where(F.col("fold") == f)
        moments = prep.fit_moments(train, vector="features")
        model = models.fit(spec, prep.scale_vector(train, moments))
        return models.predict(model, prep.scale_vector(held, moments)).withColumn("fold", F.lit(f))

    preds = None
    for p in fit_all([lambda f=f: one_fold(f) for f in range(k)]):
        preds = p if preds is None else preds.unionByName(p)
    preds = materialise(preds, "fold_predictions")
    per_fold = metrics.all_metrics(preds, ["fold"])
    sizes = preds.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"))
    long = per_fold.select("fold", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                                      for m in CV_METRICS])))
    return long.join(sizes, on="fold", how="inner").select(F.col("fold").cast("int"), "metric", "value", "rows")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_validate_frame(prepare(spark, data_dir).rows)


def summarise_folds(per_fold: DataFrame, with_values: bool = True) -> DataFrame:
    """Mean, population std, min and max per metric over its non-NULL fold values."""
    aggs = [F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.min("value").alias("min"),
            F.max("value").alias("max")]
    if with_values:
        aggs.append(F.transform(F.sort_array(F.collect_list(F.struct("fold", "value"))), lambda s: s["value"])
                    .alias("fold_values"))
    return per_fold.groupBy("metric").agg(*aggs)


def chosen_spec(spark: SparkSession, model_dir: str) -> models.ModelSpec:
    """The model type and settings recorded with a saved model."""
    meta = json.loads(spark.read.json(os.path.join(model_dir, "metadata")).first()["metadata"])
    for spec in models.CANDIDATES:
        if spec.name == meta["name"]:
            return spec
    params = {k: v for k, v in meta["params"].items() if k != "class_weight"}
    return models.ModelSpec(meta["name"], meta["kind"], params, meta["params"].get("class_weight", "none"))


def validate_chosen_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Five-fold cross-validation of the chosen model's type and settings; the summary is written.

    The choice is read from a saved model's folder.  Without one, training and selection run first.
    """
    prepared = prepare(spark, data_dir)
    spec = chosen_spec(spark, model_dir or train_and_select(spark, data_dir, prepared=prepared)[2])
    return materialise(summarise_folds(cross_validate_frame(prepared.rows, spec)), "validation")


# ---------------------------------------------------------------- stand-in scores
def standin_predictions(spark: SparkSession, data_dir: str, score: str = "product_rto_rate") -> DataFrame:
    lab = labelled(spark, data_dir)
    rated = attach_group_rate(lab, "product_name", "product_rto_rate", "product_order_count")
    return metrics.predictions(rated, score)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion(standin_predictions(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rates_from_confusion(metrics.confusion(standin_predictions(spark, data_dir))) \
        .select("accuracy", "precision", "recall", "f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.curve_areas(standin_predictions(spark, data_dir)).select("roc_auc")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.curve_areas(standin_predictions(spark, data_dir)).select("pr_auc")


STANDIN_MODELS = (("product", "product_rto_rate"), ("pin", "pin_rto_rate"), ("state", "state_rto_rate"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = add_state_clean(add_pin(labelled(spark, data_dir)))
    for key, rate, count in RATE_GROUPS:
        lab = attach_group_rate(lab, key, rate, count)
    union = None
    for pos, (name, col) in enumerate(STANDIN_MODELS):
        p = metrics.predictions(lab.where(F.col(col).isNotNull()), col).select(
            "label", "score", "prediction", F.lit(name).alias("model"), F.lit(pos).alias("position"))
        union = p if union is None else union.unionByName(p)
    return leaderboard(metrics.all_metrics(union, ["model", "position"]))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled(spark, data_dir)
    rated = attach_group_rate(lab, "product_name", "product_rto_rate", "product_order_count")
    folded = prep.stratified_folds(rated, 5, SEED)
    per_fold = metrics.all_metrics(metrics.predictions(folded, "product_rto_rate"), ["fold"])
    long = per_fold.select("fold", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                                      for m in CV_METRICS])))
    return summarise_folds(long, with_values=False)


def out_of_fold_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pin, state and product rates for each row from the other folds' rows only."""
    keys = tuple(key for key, _, _ in RATE_GROUPS)
    folded = split_folds(prepare_rows(materialise(features(spark, data_dir), "feature_table"), keys).rows).drop("features")
    out = folded
    for key, rate, count in RATE_GROUPS:
        per = folded.where(F.col(key).isNotNull()).groupBy(key, "fold").agg(
            F.sum("is_rto").alias("_fs"), F.count(F.lit(1)).alias("_fc"))
        w = Window.partitionBy(key)  # at most k rows per key
        per = per.withColumns({"_ts": F.sum("_fs").over(w), "_tc": F.sum("_fc").over(w)})
        per = per.select(key, "fold", (F.col("_tc") - F.col("_fc")).alias(count),
                         F.when(F.col("_tc") > F.col("_fc"), (F.col("_ts") - F.col("_fs")) / (F.col("_tc") - F.col("_fc")))
                         .alias(rate))
        out = out.join(per, on=[key, "fold"], how="left")
        out = out.withColumn(count, F.when(F.col(key).isNotNull(), F.coalesce(F.col(count), F.lit(0))))
    return out.select("sub_order_no", "fold", "pin_rto_rate", "pin_order_count", "state_rto_rate", "state_order_count",
                      "product_rto_rate", "product_order_count")
