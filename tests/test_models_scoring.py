"""Model fitting, scoring rules, CSV round trips and the outcome merge, on made-up rows."""

import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from returnlens.operators import scoring
from returnlens.operators.features import MODEL_FEATURES
from returnlens.sources import csv_io
from returnlens.sources.tables import FORWARD_REPORTS
from returnlens.streaming import outcomes


def planted(spark, n=600, dims=4, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, (n, dims))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(0, 0.3, n) > 0.3).astype(int)
    rows = [(f"r{i}", int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "sub_order_no string, is_rto int, features array<double>"), x, y


def newton_logistic(x, y, w, c=1.0, iters=50):
    xb = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1]) / c
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + pen @ beta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_risk_bands(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([0.29, 0.3, 0.5, 0.55, 0.6])], "request_id long, rto_probability double")
    out = scoring.risk_bands(df).orderBy("request_id").collect()
    assert [r["risk_level"] for r in out] == ["Low", "Medium", "Medium", "Medium", "High"]
    assert [r["rto_prediction"] for r in out] == [0, 0, 0, 1, 1]
    assert out[0]["confidence"] == pytest.approx(0.42)


def request_body(**overrides):
    body = {f: 1 for f, kind, lo, hi in scoring.REQUEST_FIELDS if kind != "string"}
    body.update({"day_of_month": 5, "month": 6, "price_category": "high", "state_clean": "Delhi"})
    body.update(overrides)
    return json.dumps(body)


def test_batch_scoring_rules(spark):
    model = scoring.LinearModel(tuple(MODEL_FEATURES), tuple([0.0] * 27), tuple([1.0] * 27), tuple([0.0] * 27), 0.0)
    vocab = {"price_category": {"high": 0}, "state_clean": {"Delhi": 4}}
    # Made-up requests: one valid, one out of range, one unseen state, one number as text, one cut off.
    rows = [(1, request_body()), (2, request_body(month=13)), (3, request_body(state_clean="Atlantis")),
            (4, request_body(quantity="2")), (5, '{"day_of_week": 1'), (6, None), (7, request_body(quantity=1.5))]
    df = spark.createDataFrame(rows, "request_id long, body string").withColumn("received_at", F.current_timestamp())
    out = {r["request_id"]: r for r in scoring.batch_score(df, model, vocab).collect()}
    assert out[1]["rto_probability"] == 0.5 and out[1]["error"] is None and out[1]["rto_prediction"] == 0
    assert out[2]["error"] == "range:month" and out[2]["rto_probability"] is None
    assert out[3]["error"] == "unseen:state_clean"
    assert out[4]["error"] is None
    assert out[5]["error"] == "malformed" and out[6]["error"] == "malformed"
    assert out[7]["error"] == "type:quantity"


def test_csv_round_trip_keeps_values(spark, tmp_path):
    # Made-up text with edge spaces, quotes, commas, tabs and non-ASCII letters.
    rows = [(" a, \"b\" ", "", 1), ("\tx\t", None, None), ("नमस्ते , ok ", "  ", 3)]
    df = spark.createDataFrame(rows, "s string, t string, i int")
    path = str(tmp_path / "csv")
    csv_io.write_csv(df, path)
    csv_io.write_csv(df, path)  # a second write replaces the first
    back = csv_io.read_csv(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_csv_type_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "bad")
    csv_io.write_csv(spark.createDataFrame([("x",)], "i string"), path)
    with pytest.raises(Exception):
        csv_io.read_csv(spark, path, spark.createDataFrame([(1,)], "i int").schema).collect()


def outcome_lines(spark):
    import datetime as dt
    t = dt.datetime(2023, 1, 1)
    rows = [("2023-01-01", "a_1", "Shipped", "X", "1", 1.0, 1.0, 0.0, 1.0, t),
            ("2023-01-01", "a_1", "Delivered", "X", "1", 1.0, 1.0, 0.0, 1.0, t + dt.timedelta(days=2)),
            ("2023-01-01", "b_1", "rto", "Y", "2", 1.0, 1.0, 0.0, 1.0, t + dt.timedelta(days=1)),
            ("2023-01-01", "b_1", "Shipped", "Y", "2", 1.0, 1.0, 0.0, 1.0, t)]
    return spark.createDataFrame(rows, FORWARD_REPORTS)


def test_latest_line_wins(spark):
    lines = outcome_lines(spark)
    found = {r.sub_order_num: r.order_status for r in outcomes.latest_per_key(lines).collect()}
    assert found == {"a_1": "Delivered", "b_1": "rto"}


def test_stream_scoring_equals_batch(spark, tmp_path):
    from returnlens.streaming.scoring import start_stream_scoring
    model = scoring.LinearModel(tuple(MODEL_FEATURES), tuple([0.0] * 27), tuple([1.0] * 27), tuple([0.1] * 27), -1.0)
    vocab = {"price_category": {"high": 0}, "state_clean": {"Delhi": 4}}
    rows = [(i, request_body(day_of_week=i % 7)) for i in range(20)] + [(99, "{")]
    df = spark.createDataFrame(rows, "request_id long, body string").withColumn(
        "received_at", F.lit("2023-01-01 00:00:00").cast("timestamp")).select("request_id", "received_at", "body")
    src, sink, ckpt = (str(tmp_path / p) for p in ("src", "sink", "ckpt"))
    df.where("request_id < 10").write.parquet(os.path.join(src, "a"))
    start_stream_scoring(spark, os.path.join(src, "*"), sink, ckpt, model, vocab).awaitTermination()
    df.where("request_id >= 10").write.parquet(os.path.join(src, "b"))
    start_stream_scoring(spark, os.path.join(src, "*"), sink, ckpt, model, vocab).awaitTermination()
    streamed = sorted(map(tuple, spark.read.parquet(sink).collect()), key=repr)
    batch = sorted(map(tuple, scoring.batch_score(df, model, vocab).collect()), key=repr)
    assert streamed == batch


def test_large_vocabularies_are_joined(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    requests = spark.read.parquet(os.path.join(folder, "score_requests.parquet"))
    model = scoring.linear_model_from_params(spark.read.parquet(os.path.join(folder, "model_params.parquet")))
    codes = spark.read.parquet(os.path.join(folder, "category_codes.parquet"))
    as_map = scoring.vocabularies_from_codes(codes)
    as_table = scoring.vocabularies_from_codes(codes, limit=1)
    assert isinstance(as_map, dict) and not isinstance(as_table, dict)
    a = sorted(map(tuple, scoring.batch_score(requests, model, as_map).collect()), key=repr)
    b = sorted(map(tuple, scoring.batch_score(requests, model, as_table).collect()), key=repr)
    assert a == b


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
                                             max_size=12)), min_size=1, max_size=8))
def test_csv_round_trip_of_any_text(spark, tmp_path_factory, values):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "s string, i int")
    path = str(tmp_path_factory.mktemp("anycsv") / "out")
    csv_io.write_csv(df, path)
    back = sorted(map(tuple, csv_io.read_csv(spark, path, df.schema).collect()), key=lambda r: r[1])
    assert back == [(v, i) for i, v in enumerate(values)]
