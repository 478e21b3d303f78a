"""Per-group return rates attached back to every row.

The rate of a group is aggregated first (partial aggregation on the map
side, so a hot key costs no more than a cold one) and then joined back
with a left join.  The aggregate has one row per distinct key; adaptive
execution turns the join into a broadcast join when that side measures
below the broadcast threshold at run time, and otherwise splits skewed
partitions of the row side.  NULL keys form no group and get NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_rate_table(df: DataFrame, key: str, rate: str, count: str, label: str = "is_rto") -> DataFrame:
    """One row per non-NULL key: mean label and row count."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(F.col(label).cast("double")).alias(rate), F.count(F.lit(1)).alias(count))
    )


def attach_group_rate(df: DataFrame, key: str, rate: str, count: str, label: str = "is_rto",
                      stats: DataFrame | None = None) -> DataFrame:
    """Add the in-sample rate and count of each row's group (its own label included).

    ``stats`` may be a rate table fitted elsewhere (for example on training
    rows only); by default it is fitted on ``df`` itself.
    """
    table = stats if stats is not None else group_rate_table(df, key, rate, count, label)
    return df.join(table, on=key, how="left")
