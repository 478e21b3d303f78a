"""Declared schemas of the raw exports and reference tables, and their readers.

Raw exports are read with these schemas rather than inferred ones, so a
column that drifts in type fails loudly instead of changing meaning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_EXPORTS = _schema(
    ("reason_for_credit_entry", S), ("sub_order_no", S), ("order_date", S),
    ("customer_state", S), ("product_name", S), ("sku", S), ("size", S),
    ("quantity", I), ("supplier_listed_price", D), ("supplier_discounted_price", D),
)

FORWARD_REPORTS = _schema(
    ("order_date", S), ("sub_order_num", S), ("order_status", S), ("state", S),
    ("pin", S), ("gst_amount", D), ("list_price", D), ("shipping_charges_total", D),
    ("price", D), ("updated_at", TS),
)

COURIER_SHIPMENTS = _schema(
    ("consignment_no", S), ("booked_at", TS), ("delivered_at", TS),
    ("sender_pincode", S), ("receiver_pincode", S), ("receiver_state", S),
    ("receiver_city", S), ("receiver_address", S), ("delivery_status", S),
    ("attempts", I), ("weight_grams", I), ("payment_mode", S), ("declared_value", D),
)

LINEHAUL_SEGMENTS = _schema(
    ("segment_id", L), ("trip_uuid", S), ("route_type", S), ("source_center", S),
    ("source_name", S), ("destination_center", S), ("destination_name", S),
    ("trip_created_at", TS), ("segment_start", TS), ("segment_end", TS),
    ("actual_minutes", D), ("planned_minutes", D), ("actual_km", D), ("planned_km", D),
)

SCORE_REQUESTS = _schema(("request_id", L), ("received_at", TS), ("body", S))

PIN_DIRECTORY = _schema(("pincode", S), ("office_name", S), ("district", S), ("state_name", S))

MODEL_PARAMS = _schema(
    ("feature", S), ("position", I), ("center", D), ("scale", D), ("coefficient", D),
)

CATEGORY_CODES = _schema(("column_name", S), ("category", S), ("code", I))

SCHEMAS: dict[str, T.StructType] = {
    "order_exports": ORDER_EXPORTS,
    "forward_reports": FORWARD_REPORTS,
    "courier_shipments": COURIER_SHIPMENTS,
    "linehaul_segments": LINEHAUL_SEGMENTS,
    "score_requests": SCORE_REQUESTS,
    "pin_directory": PIN_DIRECTORY,
    "model_params": MODEL_PARAMS,
    "category_codes": CATEGORY_CODES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (one Parquet dataset per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def orders_and_outcomes(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The seller's order export and the marketplace outcome report."""
    return read_table(spark, base_dir, "order_exports"), read_table(spark, base_dir, "forward_reports")
