"""Checks of the outcome report: how soon its labels can be trusted, and whether the order export agrees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.functions.dates import parse_day
from returnlens.functions.labels import rto_label
from returnlens.operators.known_rates import DAY_MICROS

AGES = (7, 14, 21, 30)
DELIVERED_REASONS = ("DELIVERED",)
RETURNED_REASONS = ("RTO_COMPLETE", "RTO_LOCKED", "CANCELLED")


def outcome_maturity(orders: DataFrame, lines: DataFrame, ages: Sequence[int] = AGES) -> DataFrame:
    """(order_month, age_days, orders, labelled, return_rate, settled) at some ages of the orders in days.

    An order's label at an age comes from its newest line reported by then;
    it is settled if its newest line of all gives the same label.  Orders too
    young for an age at the time of the last report are left out there.
    """
    last = lines.agg(F.max(F.unix_micros("updated_at"))).first()[0]
    dated = orders.select("sub_order_no", parse_day("order_date").alias("day")).where("day is not null").groupBy("sub_order_no").agg(F.min("day").alias("day"))
    reported = lines.select("sub_order_num", "order_status", F.unix_micros("updated_at").alias("at"))
    joined = dated.join(reported, F.col("sub_order_no") == F.col("sub_order_num"), "left")

    def limit(age: int):
        return (F.unix_date("day") + age).cast("long") * DAY_MICROS

    newest = [F.max_by("order_status", F.when(F.col("at") < limit(age), F.col("at"))).alias(f"s{age}") for age in ages]
    each = joined.groupBy("sub_order_no", "day").agg(F.max_by("order_status", "at").alias("final"), *newest)
    aged = each.select("day", rto_label("final").alias("final"), F.inline(F.array(*[
        F.struct(F.lit(age).alias("age_days"), limit(age).alias("limit"), rto_label(f"s{age}").alias("label")) for age in ages])))
    return aged.where(F.col("limit") <= F.lit(last)).groupBy(F.trunc("day", "month").alias("order_month"), "age_days").agg(
        F.count("*").alias("orders"), F.count("label").alias("labelled"), F.avg(F.col("label").cast("double")).alias("return_rate"),
        F.count_if(F.col("label") == F.col("final")).alias("settled"))


def reconcile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What the order export and the outcome report say about each sub-order that either of them has.

    The export's outcome is clear if all of its lines agree; the report's is
    that of its newest line.
    """
    reason = F.col("reason_for_credit_entry")
    exported = orders.groupBy(F.col("sub_order_no").alias("key")).agg(
        F.count("*").alias("export_lines"),
        F.when(F.min(reason.isin(*DELIVERED_REASONS)), "delivered").when(F.min(reason.isin(*RETURNED_REASONS)), "returned").otherwise("unclear").alias("export_outcome"))
    label = rto_label(F.max_by("order_status", "updated_at"))
    reported = lines.groupBy(F.col("sub_order_num").alias("key")).agg(
        F.count("*").alias("report_lines"), F.when(label == 1, "returned").when(label == 0, "delivered").otherwise("unclear").alias("report_outcome"))
    both = exported.join(reported, "key", "full").fillna(0, ["export_lines", "report_lines"])
    export, report = F.col("export_outcome"), F.col("report_outcome")
    result = F.when(report.isNull(), "only_export").when(export.isNull(), "only_report").when(
        (export == "unclear") | (report == "unclear"), "unclear").when(export == report, "agree").otherwise("disagree")
    return both.select(F.col("key").alias("sub_order_no"), "export_lines", "report_lines", export, report, result.alias("result"))
