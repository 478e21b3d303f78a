"""Return-rate reports, profiles and top lists over labelled orders.

Each report is one aggregation; results are small (one row per state,
weekday, product, ...) so the final sort or top-k runs on the reduced
data.  Top-k uses ``orderBy().limit()``, which Spark plans as a per-task
top-k followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.money import ratio, round_half_even
from returnlens.operators.labelling import filter_states

WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _returns(label: str = "is_rto"):
    return F.count_if(F.col(label) == 1)


def status_counts(outcomes: DataFrame) -> DataFrame:
    """Lines per raw status, exact text; NULL is a group of its own."""
    return outcomes.groupBy("order_status").agg(F.count(F.lit(1)).alias("n"))


def state_return_report(labelled: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Orders, returns and return percent per raw delivery state, highest first."""
    df = filter_states(labelled, states).where(F.col("delivery_state").isNotNull())
    agg = df.groupBy("delivery_state").agg(F.count(F.lit(1)).alias("orders"), _returns().alias("returns"))
    pct = round_half_even(F.col("returns") * F.lit(100.0) / F.col("orders"), 2)
    return agg.withColumn("return_pct", pct).orderBy(F.desc("return_pct"), F.asc("delivery_state"))


def top_states(report: DataFrame, k: int = 3) -> DataFrame:
    """The k states with the highest return percent, plus the k names joined by ', '."""
    top = report.orderBy(F.desc("return_pct"), F.asc("delivery_state")).limit(k)
    # The window below sees at most k rows.
    w = Window.orderBy(F.desc("return_pct"), F.asc("delivery_state"))
    ranked = top.withColumn("rank", F.row_number().over(w))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ranked.select(
        F.col("rank").cast("int"), "delivery_state", "return_pct",
        F.array_join(F.collect_list("delivery_state").over(whole), ", ").alias("top_list"),
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """Count and share per label, with negatives / positives on every row."""
    agg = labelled.agg(
        F.count_if(F.col("is_rto") == 0).alias("n0"),
        F.count_if(F.col("is_rto") == 1).alias("n1"),
        F.count(F.lit(1)).alias("n"),
    )
    rows = agg.select(
        F.inline(F.array(
            F.struct(F.lit(0).alias("is_rto"), F.col("n0").alias("count")),
            F.struct(F.lit(1).alias("is_rto"), F.col("n1").alias("count")),
        )),
        "n", "n0", "n1",
    )
    return rows.where(F.col("count") > 0).select(
        "is_rto", F.col("count").alias("n"), ratio("count", "n").alias("share"),
        ratio("n0", "n1").alias("imbalance_ratio"),
    )


def rate_by_weekday(features: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    df = filter_states(features, states).where(F.col("day_of_week").isNotNull())
    agg = df.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("orders"), _returns().alias("returns"))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return agg.select(
        "day_of_week", F.element_at(names, F.col("day_of_week") + 1).alias("day_name"),
        "orders", "returns", ratio("returns", "orders").alias("return_rate"),
    ).orderBy("day_of_week")


def rate_by_metro(features: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    df = filter_states(features, states)
    agg = df.groupBy("is_metro").agg(F.count(F.lit(1)).alias("orders"), _returns().alias("returns"))
    return agg.select("is_metro", "orders", "returns", ratio("returns", "orders").alias("return_rate")).orderBy("is_metro")


def weekend_risk(features: DataFrame) -> DataFrame:
    wk = F.col("is_weekend") == 1
    return features.agg(
        F.count_if(wk).alias("weekend_orders"),
        F.avg(F.when(wk, F.col("is_rto").cast("double"))).alias("weekend_rate"),
        F.count_if(~wk).alias("weekday_orders"),
        F.avg(F.when(~wk, F.col("is_rto").cast("double"))).alias("weekday_rate"),
    )


def kpi_summary(labelled: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    df = filter_states(labelled, states)
    return df.agg(
        F.count(F.lit(1)).alias("orders"),
        (F.avg(F.col("is_rto").cast("double")) * F.lit(100.0)).alias("return_pct"),
        F.avg("final_price").alias("avg_order_value"),
    )


def price_by_outcome(labelled: DataFrame,
                     columns: Sequence[tuple[str, str]] = (("list_price", "avg_list_price"),
                                                           ("final_price", "avg_final_price"),
                                                           ("shipping_charges_total", "avg_shipping"))) -> DataFrame:
    return labelled.groupBy("is_rto").agg(*[F.avg(c).alias(a) for c, a in columns]).orderBy("is_rto")


def missing_profile(df: DataFrame) -> DataFrame:
    """NULL count and percent per column, only columns with a NULL, most first.

    One pass over the data computes every column's count at once; the
    result is then unpivoted to one row per column.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
    long = agg.select(F.inline(pairs), "_rows")
    return long.where(F.col("null_count") > 0).select(
        "column_name", "null_count",
        (F.col("null_count") * F.lit(100.0) / F.col("_rows")).alias("null_pct"),
    ).orderBy(F.desc("null_count"), F.asc("column_name"))


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first per key value (NULL keys together), as one number.

    Grouping by the key is a partially aggregated count, so a hot key does
    not land whole on one task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def distinct_counts(labelled: DataFrame) -> DataFrame:
    return labelled.agg(
        F.count_distinct("delivery_state").alias("n_states"),
        F.count_distinct("pin").alias("n_pins"),
    )


def approx_distinct_counts(labelled: DataFrame, courier: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates (relative standard deviation ``rsd``) of the same counts.

    Both inputs feed one aggregation through a union, so each sketch is
    built with partial aggregation and no join is needed.
    """
    none = F.lit(None).cast("string")
    both = labelled.select(F.col("delivery_state").alias("s"), F.col("pin").alias("p"), none.alias("c")) \
        .unionByName(courier.select(none.alias("s"), none.alias("p"), F.col("receiver_pincode").alias("c")))
    return both.agg(
        F.approx_count_distinct("s", rsd).alias("n_states"),
        F.approx_count_distinct("p", rsd).alias("n_pins"),
        F.approx_count_distinct("c", rsd).alias("n_courier_pins"),
    )


def distinct_states(labelled: DataFrame, n_default: int = 5) -> DataFrame:
    """Distinct raw states with the smallest sub-order key seen; the first five are the default filter.

    The five earliest states come from a top-k (per-task top five, one
    small merge) and are brought to the driver as at most five names.
    """
    firsts = labelled.where(F.col("delivery_state").isNotNull()).groupBy("delivery_state") \
        .agg(F.min("sub_order_no").alias("first_key"))
    earliest = [r["delivery_state"] for r in firsts.orderBy("first_key", "delivery_state").limit(n_default).collect()]
    flag = F.col("delivery_state").isin(*earliest) if earliest else F.lit(False)
    return firsts.withColumn("is_default", flag).orderBy("first_key", "delivery_state")


def product_rates(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("is_rto").cast("double")).alias("return_rate"))


def top_products(labelled: DataFrame, k: int = 10) -> DataFrame:
    """Products with the highest rounded return percent; ties by name."""
    rates = product_rates(labelled).withColumn("return_pct", round_half_even(F.col("return_rate") * F.lit(100.0), 2))
    top = rates.orderBy(F.desc("return_pct"), F.asc("product_name")).limit(k)
    w = Window.orderBy(F.desc("return_pct"), F.asc("product_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_name", "orders", "return_pct")


def top_products_min_orders(labelled: DataFrame, k: int = 5, min_orders: int = 2) -> DataFrame:
    rates = product_rates(labelled).where(F.col("orders") >= min_orders)
    top = rates.orderBy(F.desc("return_rate"), F.asc("product_name")).limit(k)
    w = Window.orderBy(F.desc("return_rate"), F.asc("product_name"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_name", "orders", "return_rate")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows in a stated order."""
    return df.orderBy(*order_by).limit(n)
