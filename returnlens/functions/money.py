"""Price arithmetic, price bands and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnlens.functions.text import col_of


def nonzero(c) -> Column:
    """The value, with 0 replaced by 1 so it can divide; NULL stays NULL."""
    x = col_of(c)
    return F.when(x == 0, F.lit(1)).otherwise(x)


def clip_keep_null(c, lo: float, hi: float) -> Column:
    """Clip into [lo, hi]; NULL stays NULL (greatest/least would turn it into a bound)."""
    x = col_of(c)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x < lo, F.lit(float(lo))) \
        .when(x > hi, F.lit(float(hi))).otherwise(x.cast("double"))


def price_columns(quantity="quantity", list_price="list_price", final_price="final_price",
                  shipping="shipping_charges_total") -> dict[str, Column]:
    q, lp, fp, sh = (col_of(c) for c in (quantity, list_price, final_price, shipping))
    discount = (lp - fp).cast("double")
    return {
        "price_per_unit": (fp / nonzero(q)).cast("double"),
        "discount_amount": discount,
        "discount_pct": clip_keep_null(discount / nonzero(lp) * F.lit(100.0), 0.0, 100.0),
        "shipping_to_price_ratio": (sh / nonzero(fp)).cast("double"),
    }


# Upper bounds (inclusive) of the price bands; above the last one is 'premium'.
PRICE_BANDS = (("low", 200.0), ("medium", 500.0), ("high", 1000.0))


def price_band(final_price="final_price") -> Column:
    """Band closed on the right: (0, 200] low, (200, 500] medium, (500, 1000] high, above premium.

    A price of 0 or below, or NULL, has no band.
    """
    fp = col_of(final_price)
    out = F.when(fp <= 0, F.lit(None).cast("string"))
    for name, upper in PRICE_BANDS:
        out = out.when(fp <= upper, F.lit(name))
    return out.when(fp > PRICE_BANDS[-1][1], F.lit("premium"))


def round_half_even(c, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, as NumPy does (scale, rint, unscale)."""
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def ratio(num, den) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den, or 0 when den is 0 (metric convention)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))
