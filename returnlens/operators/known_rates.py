"""Return rates as they were known on a given day.

A rate over all of history tells a model the outcomes that it is to predict.
Here each row sees only outcomes reported before its own day.  Outcomes are
first summed per group and day, so the running totals of a group are as long as
its history in days, however many orders it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.operators.features import RATE_GROUPS

DAY_MICROS = 86_400_000_000


def _utc_day(timestamp: str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(timestamp) / F.lit(DAY_MICROS)).cast("int")


def totals_before(rows: DataFrame, key: str, day: Column, reported: Column, label: str) -> DataFrame:
    """(key, day, returns, orders): what had been reported before each day on which a row asks for it."""
    asked = rows.select(F.col(key), day.alias("day"), F.lit(0).alias("returns"), F.lit(0).alias("orders"), F.lit(True).alias("asked"))
    known = rows.select(F.col(key), reported.alias("day"), F.col(label).alias("returns"), F.lit(1).alias("orders"), F.lit(False).alias("asked"))
    daily = asked.unionByName(known).where(F.col(key).isNotNull() & F.col("day").isNotNull()).groupBy(key, "day").agg(
        F.sum("returns").alias("returns"), F.sum("orders").alias("orders"), F.bool_or("asked").alias("asked"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(key, "day", "asked", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("returns", "orders")]).where(
        "asked").drop("asked")


def attach_known_rates(rows: DataFrame, day: str = "order_day", reported_at: str = "updated_at", label: str = "is_rto",
                       groups: Sequence[tuple[str, str, str]] = tuple(RATE_GROUPS)) -> DataFrame:
    """rows plus, for each group (key, rate, count), the rate and number of its rows reported before 00:00 UTC of this row's day.

    Without such rows the rate is NULL and the count 0.  A NULL key or day
    gives NULL for both.  rows is read several times, so write it first if it
    is costly to derive.
    """
    out = rows.withColumn("_day", F.unix_date(day))
    for key, rate, count in groups:
        totals = totals_before(rows, key, F.unix_date(day), _utc_day(reported_at), label).select(
            F.col(key), F.col("day").alias("_day"), F.try_divide(F.col("returns").cast("double"), "orders").alias(rate), F.col("orders").alias(count))
        out = out.join(totals, [key, "_day"], "left")
    return out.drop("_day").select(*rows.columns, *[c for _, rate, count in groups for c in (rate, count)])
