"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnlens.functions.text import col_of

# Text shapes accepted for each supported date format (ASCII digits only).
FORMAT_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd-MM-yyyy": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$",
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$",
}


def parse_day(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; text of the wrong shape or naming no real day becomes NULL.

    The shape check makes the format exact (no one-digit months, no edge
    spaces); ``try_to_date`` then rejects days such as 2023-02-30.  Never
    raises, also with ANSI mode on.
    """
    text = col_of(c)
    shape = FORMAT_SHAPES[fmt]
    return F.when((F.length(text) == len(fmt)) & text.rlike(shape), F.try_to_date(text, fmt))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (also when it is NULL)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def calendar_columns(day) -> dict[str, Column]:
    """Weekday (Monday 0), day of month, month, and weekend / month-start / month-end flags.

    A NULL day gives NULL parts but 0 flags.
    """
    d = col_of(day)
    dow = F.weekday(d)
    dom = F.dayofmonth(d)
    return {
        "day_of_week": dow.cast("int"),
        "day_of_month": dom.cast("int"),
        "month": F.month(d).cast("int"),
        "is_weekend": flag(dow.isin(5, 6)),
        "is_month_start": flag(dom <= 5),
        "is_month_end": flag(dom >= 25),
    }
