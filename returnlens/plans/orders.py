"""Jobs over orders and outcomes: labelling, features and reports.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; jobs that the workflow defines as producing a table
write it to a fresh folder below ``spark.checkpoint.dir`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnlens.operators import features as feat
from returnlens.operators import outcome_checks, quantiles, reports
from returnlens.operators.known_rates import attach_known_rates
from returnlens.operators.labelling import filter_states as _filter_states, label_audit as _label_audit
from returnlens.operators.labelling import label_orders, order_outcome_join as _order_outcome_join
from returnlens.plans.common import features, joined, labelled, materialise, table

# Default dashboard state filter of the filter_states job.
EXAMPLE_STATES = ("Karnataka", "Delhi", "Maharashtra")


def build_labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join, label, drop unknown labels, and write the labelled table."""
    return materialise(labelled(spark, data_dir), "labelled_orders")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive every feature for every labelled row and write the feature table."""
    return materialise(features(spark, data_dir), "feature_table")


def state_return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which delivery states return most: orders, returns, percent, highest first."""
    return reports.state_return_report(labelled(spark, data_dir))


def order_outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined(spark, data_dir)


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _label_audit(joined(spark, data_dir))


def filter_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filter_states(labelled(spark, data_dir), list(EXAMPLE_STATES))


def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = table(spark, data_dir, "order_exports")
    return feat.add_calendar(orders).select("sub_order_no", "order_date", "order_day")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = table(spark, data_dir, "order_exports")
    return feat.add_calendar(orders).select(
        "sub_order_no", "order_day", "day_of_week", "day_of_month", "month",
        "is_weekend", "is_month_start", "is_month_end")


def normalize_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.add_pin(table(spark, data_dir, "forward_reports")).select("sub_order_num", "pin", "pin_norm", "pin_prefix")


def metro_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.add_metro(feat.add_pin(table(spark, data_dir, "forward_reports"))).select("sub_order_num", "pin", "is_metro")


def clean_state(spark: SparkSession, data_dir: str) -> DataFrame:
    out = feat.add_state_clean(table(spark, data_dir, "forward_reports"), "state")
    return out.select("sub_order_num", "state", "state_clean")


def address_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    out = feat.add_address_quality(feat.add_pin(table(spark, data_dir, "forward_reports")), "state")
    return out.select("sub_order_num", "has_valid_pincode", "has_state", "address_quality_score")


def pin_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    out = feat.add_rates(feat.add_pin(labelled(spark, data_dir)), which=("pin_norm",))
    return out.select("sub_order_no", "pin_norm", "is_rto", "pin_rto_rate", "pin_order_count")


def state_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    out = feat.add_rates(feat.add_state_clean(labelled(spark, data_dir)), which=("state_clean",))
    return out.select("sub_order_no", "state_clean", "is_rto", "state_rto_rate", "state_order_count")


def product_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    out = feat.add_rates(labelled(spark, data_dir), which=("product_name",))
    return out.select("sub_order_no", "product_name", "is_rto", "product_rto_rate", "product_order_count")


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.add_price(labelled(spark, data_dir)).select(
        "sub_order_no", "price_per_unit", "discount_amount", "discount_pct", "shipping_to_price_ratio")


def price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.add_price_band(labelled(spark, data_dir)).select("sub_order_no", "final_price", "price_category")


def product_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.add_product_length(labelled(spark, data_dir)).select("sub_order_no", "product_name", "product_length")


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_counts(table(spark, data_dir, "forward_reports"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_balance(labelled(spark, data_dir))


def _calendar_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.add_calendar(labelled(spark, data_dir))


def rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rate_by_weekday(_calendar_labelled(spark, data_dir))


def rate_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rate_by_metro(feat.add_metro(feat.add_pin(labelled(spark, data_dir))))


def weekend_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_risk(_calendar_labelled(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(labelled(spark, data_dir))


def price_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_by_outcome(labelled(spark, data_dir))


BOX_MEASURES = ("final_price", "shipping_charges_total")


def _measure_rows(lab: DataFrame) -> DataFrame:
    """(is_rto, measure, value) rows for the box-plot measures."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in BOX_MEASURES])
    return lab.select("is_rto", F.inline(pairs))


BOX_COLUMNS = ["is_rto", "measure", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers"]


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outliers of price and shipping per label."""
    rows = materialise(_measure_rows(labelled(spark, data_dir)), "measures")
    qs = materialise(quantiles.exact_quantiles(rows, ["is_rto", "measure"], "value", [0.25, 0.5, 0.75]), "quartiles")
    return quantiles.box_from_quartiles(rows, qs, ["is_rto", "measure"], "value").select(*BOX_COLUMNS)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics from sketch quartiles (rank error at most 1e-4 n)."""
    rows = materialise(_measure_rows(labelled(spark, data_dir)), "measures")
    qs = materialise(quantiles.approx_quantiles(rows, ["is_rto", "measure"], "value", [0.25, 0.5, 0.75]), "quartiles")
    return quantiles.box_from_quartiles(rows, qs, ["is_rto", "measure"], "value").select(*BOX_COLUMNS)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missing_profile(labelled(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, outcomes = table(spark, data_dir, "order_exports"), table(spark, data_dir, "forward_reports")
    a = reports.duplicate_rows(orders, "sub_order_no").select(
        F.lit("order_exports").alias("table_name"), F.lit("sub_order_no").alias("key_column"), "duplicate_rows")
    b = reports.duplicate_rows(outcomes, "sub_order_num").select(
        F.lit("forward_reports").alias("table_name"), F.lit("sub_order_num").alias("key_column"), "duplicate_rows")
    return a.unionByName(b)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_counts(labelled(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_counts(labelled(spark, data_dir), table(spark, data_dir, "courier_shipments"))


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_states(labelled(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(labelled(spark, data_dir))


def top_products_min_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_min_orders(labelled(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return reports.top_states(reports.state_return_report(labelled(spark, data_dir)), k)


SAMPLE_COLUMNS = ["sub_order_no", "order_date", "product_name", "final_price", "delivery_state", "order_status", "is_rto"]


def sample_orders(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A seeded sample of n labelled orders (5-20) without replacement."""
    from returnlens.operators.ranking import seeded_top
    if not 5 <= n <= 20:
        raise ValueError("sample size must lie between 5 and 20")
    return seeded_top(labelled(spark, data_dir), n, seed).select(*SAMPLE_COLUMNS)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(table(spark, data_dir, "linehaul_segments"), ["segment_id"])


def eda_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A long-format profile of the labelled orders and the raw exports.

    One row per (section, item, measure): missing values, duplicate keys,
    class balance, weekday and state rates, price by outcome, distinct
    counts, top products, and row counts of the courier exports, all with a
    value; then the first rows of each table, column by column, as text.
    """
    lab = materialise(labelled(spark, data_dir), "labelled_orders")
    parts = []

    def long(df: DataFrame, section: str, item, measures) -> DataFrame:
        item_col = F.lit(item) if isinstance(item, str) and not item.startswith("col:") else F.col(item[4:]).cast("string")
        arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return df.select(F.lit(section).alias("section"), item_col.alias("item"), F.inline(arr), F.lit(None).cast("string").alias("text"))

    def first_rows(df: DataFrame, name: str, order: list[str]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.lit(None).cast("double").alias("value"), F.col(c).cast("string").alias("text"))
                          for c in df.columns])
        number = F.row_number().over(Window.orderBy(*order))  # over the few rows of the preview
        numbered = reports.preview(df, order).select(number.cast("string").alias("item"), cells.alias("cells"))
        return numbered.select(F.lit(f"preview_{name}").alias("section"), "item", F.inline("cells"))

    parts.append(long(reports.missing_profile(lab), "missing_values", "col:column_name", ["null_count", "null_pct"]))
    parts.append(long(duplicate_keys(spark, data_dir), "duplicate_keys", "col:table_name", ["duplicate_rows"]))
    parts.append(long(reports.class_balance(lab), "class_balance", "col:is_rto", ["n", "share", "imbalance_ratio"]))
    parts.append(long(reports.rate_by_weekday(feat.add_calendar(lab)), "rate_by_weekday", "col:day_name",
                      ["orders", "returns", "return_rate"]))
    parts.append(long(reports.state_return_report(lab), "rate_by_state", "col:delivery_state",
                      ["orders", "returns", "return_pct"]))
    parts.append(long(reports.price_by_outcome(lab), "price_by_outcome", "col:is_rto",
                      ["avg_list_price", "avg_final_price", "avg_shipping"]))
    parts.append(long(reports.distinct_counts(lab), "distinct_counts", "labelled", ["n_states", "n_pins"]))
    parts.append(long(reports.top_products_min_orders(lab), "top_products", "col:product_name", ["orders", "return_rate"]))
    for name in ("courier_shipments", "linehaul_segments"):
        counts = table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(long(counts, "table_rows", name, ["rows"]))
    parts.append(first_rows(lab, "labelled_orders", ["sub_order_no", "order_status"]))
    parts.append(first_rows(table(spark, data_dir, "courier_shipments"), "courier_shipments", ["consignment_no", "booked_at"]))
    parts.append(first_rows(table(spark, data_dir, "linehaul_segments"), "linehaul_segments", ["segment_id"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def point_in_time_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pin, state and product return rates from the outcomes that were reported before each order's day."""
    orders, outcomes = table(spark, data_dir, "order_exports"), table(spark, data_dir, "forward_reports")
    rows = feat.add_state_clean(feat.add_pin(feat.add_calendar(label_orders(_order_outcome_join(orders, outcomes, ["updated_at"])))))
    keys = [key for key, _, _ in feat.RATE_GROUPS]
    rows = materialise(rows.select("sub_order_no", "updated_at", "order_day", *keys, "is_rto"), "dated_outcomes")
    return attach_known_rates(rows).drop(*keys, "is_rto")


def outcome_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_checks.outcome_maturity(table(spark, data_dir, "order_exports"), table(spark, data_dir, "forward_reports"))


def reconcile_orders_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_checks.reconcile(table(spark, data_dir, "order_exports"), table(spark, data_dir, "forward_reports"))
