"""Pincode and delivery-address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnlens.functions.dates import flag
from returnlens.functions.text import col_of

# Three-digit pin prefixes of the six metro areas (Delhi, Mumbai, Hyderabad,
# Bengaluru, Chennai, Kolkata).
METRO_PIN_PREFIXES = ("110", "400", "500", "560", "600", "700")

# Weights of the order-level address quality score.
PIN_WEIGHT, STATE_WEIGHT = 0.6, 0.4


def pad_pin(pin) -> Column:
    """Left-pad with '0' to six characters; longer text is kept whole, never cut."""
    p = col_of(pin)
    return F.when(F.length(p) < 6, F.lpad(p, 6, "0")).otherwise(p)


def pin_prefix(pin_norm) -> Column:
    return F.substring(col_of(pin_norm), 1, 3)


def metro_flag(prefix) -> Column:
    return flag(col_of(prefix).isin(*METRO_PIN_PREFIXES))


def valid_pin_flag(pin_norm) -> Column:
    """1 when the padded pin is exactly six ASCII digits."""
    p = col_of(pin_norm)
    return flag((F.length(p) == 6) & p.rlike(r"^[0-9]{6}$"))


def address_quality(has_valid_pincode, has_state) -> Column:
    return (F.lit(PIN_WEIGHT) * col_of(has_valid_pincode) + F.lit(STATE_WEIGHT) * col_of(has_state)).cast("double")
