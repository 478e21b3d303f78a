"""Feature derivation for labelled orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.functions import dates, geo, money
from returnlens.functions.text import clean_state
from returnlens.operators.group_rates import attach_group_rate

# The 27 model inputs, in model order.
MODEL_FEATURES = [
    "day_of_week", "day_of_month", "month", "is_weekend", "is_month_start", "is_month_end",
    "is_metro", "pin_rto_rate", "state_rto_rate", "pin_order_count", "state_order_count",
    "quantity", "list_price", "final_price", "shipping_charges_total", "price_per_unit",
    "discount_amount", "discount_pct", "shipping_to_price_ratio", "has_valid_pincode",
    "has_state", "address_quality_score", "product_rto_rate", "product_order_count",
    "product_length", "price_category_encoded", "state_clean_encoded",
]

# Group keys of the three historical rates: (key column, rate column, count column).
RATE_GROUPS = [
    ("pin_norm", "pin_rto_rate", "pin_order_count"),
    ("state_clean", "state_rto_rate", "state_order_count"),
    ("product_name", "product_rto_rate", "product_order_count"),
]


def add_calendar(df: DataFrame, date_col: str = "order_date", fmt: str = "yyyy-MM-dd") -> DataFrame:
    out = df.withColumn("order_day", dates.parse_day(date_col, fmt))
    return out.withColumns(dates.calendar_columns("order_day"))


def add_pin(df: DataFrame, pin_col: str = "pin") -> DataFrame:
    out = df.withColumn("pin_norm", geo.pad_pin(pin_col))
    return out.withColumn("pin_prefix", geo.pin_prefix("pin_norm"))


def add_metro(df: DataFrame) -> DataFrame:
    return df.withColumn("is_metro", geo.metro_flag("pin_prefix"))


def add_state_clean(df: DataFrame, state_col: str = "delivery_state") -> DataFrame:
    return df.withColumn("state_clean", clean_state(state_col))


def add_price(df: DataFrame) -> DataFrame:
    return df.withColumns(money.price_columns())


def add_price_band(df: DataFrame) -> DataFrame:
    return df.withColumn("price_category", money.price_band("final_price"))


def add_address_quality(df: DataFrame, state_col: str = "delivery_state") -> DataFrame:
    out = df.withColumns({
        "has_valid_pincode": geo.valid_pin_flag("pin_norm"),
        "has_state": dates.flag(F.col(state_col).isNotNull()),
    })
    return out.withColumn("address_quality_score", geo.address_quality("has_valid_pincode", "has_state"))


def add_product_length(df: DataFrame) -> DataFrame:
    return df.withColumn("product_length", F.length("product_name").cast("int"))


def add_rates(df: DataFrame, which=("pin_norm", "state_clean", "product_name"), stats: dict | None = None) -> DataFrame:
    out = df
    for key, rate, count in RATE_GROUPS:
        if key in which:
            out = attach_group_rate(out, key, rate, count, stats=(stats or {}).get(key))
    return out


FEATURE_COLUMNS_ORDER = [
    "order_day", "day_of_week", "day_of_month", "month", "is_weekend", "is_month_start",
    "is_month_end", "pin_norm", "pin_prefix", "is_metro", "state_clean", "pin_rto_rate",
    "pin_order_count", "state_rto_rate", "state_order_count", "price_per_unit",
    "discount_amount", "discount_pct", "shipping_to_price_ratio", "price_category",
    "has_valid_pincode", "has_state", "address_quality_score", "product_rto_rate",
    "product_order_count", "product_length",
]


def row_features(labelled: DataFrame) -> DataFrame:
    """Every per-row feature (no group rates): pure projections, one codegen stage."""
    out = add_calendar(labelled)
    out = add_pin(out)
    out = add_metro(out)
    out = add_state_clean(out)
    out = add_price(out)
    out = add_price_band(out)
    out = add_address_quality(out)
    return add_product_length(out)


def feature_table(labelled: DataFrame, rate_stats: dict | None = None) -> DataFrame:
    """Labelled rows with all 26 derived columns; every row kept exactly once."""
    base_cols = labelled.columns
    out = add_rates(row_features(labelled), stats=rate_stats)
    return out.select(*base_cols, *FEATURE_COLUMNS_ORDER)
