"""Raw exports with their own headers, and request bodies that only look valid.  All rows are made up."""

import json

import pytest

from returnlens.operators.scoring import REQUEST_FIELDS, validate_requests
from returnlens.sources.catalog import ingest, table_info


def test_raw_headers_are_loaded(spark, tmp_path):
    (tmp_path / "order_exports.csv").write_text('Sub Order No, Order Date ,Quantity,Extra (x.y)\n1_1,2023-01-02,3,"a, b"\n1_2,,,""\n')
    (tmp_path / "notes.csv").write_text("Some Id,Value\n1,2.5\n2,\n")
    (tmp_path / "clash.csv").write_text("a b,A B\n1,2\n")
    source = f"file://{tmp_path}"
    report = ingest(spark, [(f"{source}/order_exports.csv", "order_exports"), (f"{source}/notes.csv", "notes"),
                            (f"{source}/none.csv", "none")], f"{source}/tables").collect()
    assert [tuple(r) for r in report] == [("order_exports", "loaded", 2, 2), ("notes", "loaded", 2, 2), ("none", "missing", 0, None)]
    rows = spark.read.parquet(f"{source}/tables/order_exports").orderBy("sub_order_no").collect()
    assert [(r.sub_order_no, r.order_date, r.quantity, r.sku, r["extra_(x.y)"]) for r in rows] == [
        ("1_1", "2023-01-02", 3, None, "a, b"), ("1_2", None, None, None, "")]
    assert [r.data_type for r in table_info(spark.read.parquet(f"{source}/tables/notes")).collect()] == ["int", "double"]
    with pytest.raises(ValueError, match="normalise"):
        ingest(spark, [(f"{source}/clash.csv", "clash")], f"{source}/tables")


def test_bodies_that_only_look_valid(spark):
    good = {n: "x" if kind == "string" else 1 for n, kind, _, _ in REQUEST_FIELDS}
    text = json.dumps(good)
    cases = {
        text: [], text + " ": [], text + " xyz": ["malformed"], text + text: ["malformed"], f"[{text}]": ["malformed"],
        text + ',"more":1': ["malformed"], text + ',"end":2': ["malformed"], "": ["malformed"], "1": ["malformed"],
        json.dumps(good | {"month": "5"}): [], json.dumps(good | {"month": "5d"}): ["type:month"],
        json.dumps(good | {"list_price": "NaN"}): ["type:list_price"], json.dumps(good | {"month": 1.5}): ["type:month"],
        json.dumps(good | {"product_length": 10**19}): [], json.dumps(good | {"month": 10**19}): ["range:month"],
    }
    requests = spark.createDataFrame([*enumerate(cases), (99, None)], "request_id long, body string")
    found = {r.request_id: r.errors for r in validate_requests(requests).collect()}
    assert found == dict(enumerate(cases.values())) | {99: ["malformed"]}
