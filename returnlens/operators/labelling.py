"""Join order exports to outcome lines and label each sub-order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.functions.labels import NEGATIVE_STATUSES, POSITIVE_STATUSES, rto_label
from returnlens.sources.tables import ORDER_EXPORTS

ORDER_COLUMNS = [f.name for f in ORDER_EXPORTS.fields]

# Outcome columns carried into the joined table, with their new names.
OUTCOME_COLUMNS = [
    ("order_status", "order_status"),
    ("pin", "pin"),
    ("state", "delivery_state"),
    ("gst_amount", "gst_amount"),
    ("list_price", "list_price"),
    ("shipping_charges_total", "shipping_charges_total"),
    ("price", "final_price"),
    ("order_date", "forward_order_date"),
]

JOINED_COLUMNS = ORDER_COLUMNS + [new for _, new in OUTCOME_COLUMNS]
LABELLED_COLUMNS = JOINED_COLUMNS + ["is_rto"]


def order_outcome_join(orders: DataFrame, outcomes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Inner equi-join on the sub-order key; every matching pair is a row.

    Outcome lines with a NULL status are dropped before the join, so the
    filter reaches the outcome scan.  Repeated keys multiply rows, as a
    relational join does.  ``carry`` names further outcome columns to keep.
    At scale this is a sort-merge join on the key;
    adaptive execution splits skewed key partitions.
    """
    out = outcomes.where(F.col("order_status").isNotNull()).select(
        F.col("sub_order_num").alias("_key"),
        *[F.col(src).alias(dst) for src, dst in OUTCOME_COLUMNS],
        *carry,
    )
    joined = orders.select(*ORDER_COLUMNS).join(out, F.col("sub_order_no") == F.col("_key"), "inner")
    return joined.select(*JOINED_COLUMNS, *carry)


def with_label(joined: DataFrame, positive: Sequence[str] = POSITIVE_STATUSES,
               negative: Sequence[str] = NEGATIVE_STATUSES) -> DataFrame:
    """Add ``is_rto`` (NULL for unknown statuses) without dropping anything."""
    return joined.withColumn("is_rto", rto_label("order_status", positive, negative))


def label_orders(joined: DataFrame, positive: Sequence[str] = POSITIVE_STATUSES,
                 negative: Sequence[str] = NEGATIVE_STATUSES) -> DataFrame:
    """Label joined rows and drop those whose status is neither a return nor a success."""
    return with_label(joined, positive, negative).where(F.col("is_rto").isNotNull())


def labelled_orders(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Orders joined to their outcome lines, labelled, unknown labels dropped."""
    return label_orders(order_outcome_join(orders, outcomes))


def open_orders(orders: DataFrame, current: DataFrame) -> DataFrame:
    """Every exported order whose current outcome line is missing or says neither return nor success, with that line's columns.

    ``current`` holds one line per sub-order.  Without a line the order's own
    state is the delivery state and the other outcome columns are NULL.
    """
    lines = current.select(F.col("sub_order_num").alias("_key"), *[F.col(src).alias(dst) for src, dst in OUTCOME_COLUMNS])
    joined = orders.select(*ORDER_COLUMNS).join(lines, F.col("sub_order_no") == F.col("_key"), "left").where(
        rto_label("order_status").isNull())
    state = F.when(F.col("_key").isNull(), F.col("customer_state")).otherwise(F.col("delivery_state"))
    return joined.withColumn("delivery_state", state).select(*JOINED_COLUMNS)


def label_audit(joined: DataFrame, positive: Sequence[str] = POSITIVE_STATUSES,
                negative: Sequence[str] = NEGATIVE_STATUSES) -> DataFrame:
    """Label counts before unknown labels are dropped, in one aggregation.

    positive_share divides by the known labels, negative_share by all rows:
    the two shares deliberately use different denominators.
    """
    lab = rto_label("order_status", positive, negative)
    agg = joined.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab == 1).alias("positives"),
        F.count_if(lab == 0).alias("negatives"),
    )
    return agg.select(
        "total", "positives", "negatives",
        (F.col("total") - F.col("positives") - F.col("negatives")).alias("unknowns"),
        F.try_divide(F.col("positives").cast("double"), (F.col("positives") + F.col("negatives")).cast("double")).alias("positive_share"),
        F.try_divide(F.col("negatives").cast("double"), F.col("total").cast("double")).alias("negative_share"),
    )


def filter_states(df: DataFrame, states: Sequence[str] | None, column: str = "delivery_state") -> DataFrame:
    """Keep rows whose raw state equals a listed value exactly; no list keeps every row."""
    if not states:
        return df
    return df.where(F.col(column).isin(*states))
