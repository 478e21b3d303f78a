"""The return label of an outcome status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnlens.functions.text import col_of

# Lower-cased statuses that mean the order came back, and those that mean it
# did not.  Anything else (exchange, lost, pending, padded text) is unknown.
POSITIVE_STATUSES = ("return", "rto", "cancelled")
NEGATIVE_STATUSES = ("delivered", "shipped")


def rto_label(status, positive=POSITIVE_STATUSES, negative=NEGATIVE_STATUSES) -> Column:
    """1 for a return, 0 for a success, NULL when unknown; no trimming."""
    s = F.lower(col_of(status))
    return F.when(s.isin(*positive), F.lit(1)).when(s.isin(*negative), F.lit(0)).cast("int")
