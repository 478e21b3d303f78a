"""Free-text address component flags and the completeness score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnlens.functions.dates import flag
from returnlens.functions.text import col_of

# Case-insensitive patterns of the address components.
BUILDING_PATTERN = r"(?i)\b[0-9]+([/-][0-9]+)?\b"
PINCODE_PATTERN = r"(?i)\b[0-9]{6}\b"
LANDMARK_PATTERN = r"(?i)(near|opposite|beside)"
ROAD_PATTERN = r"(?i)(road|rd|street|lane)"
AREA_PATTERN = r"(?i)(sector|colony|nagar)"

# Completeness weights, in the order they are summed.
COMPLETENESS_WEIGHTS = (
    ("has_building", 0.25), ("has_pincode", 0.25), ("has_road", 0.15),
    ("has_area", 0.15), ("has_landmark", 0.10), ("has_city", 0.10),
)


def address_flags(address, city) -> dict[str, Column]:
    """Component flags (1/0), length and completeness; all NULL for a NULL address."""
    a, c = col_of(address), col_of(city)

    def present(cond: Column) -> Column:
        return F.when(a.isNotNull(), flag(cond))

    flags = {
        "has_building": present(a.rlike(BUILDING_PATTERN)),
        "has_pincode": present(a.rlike(PINCODE_PATTERN)),
        "has_landmark": present(a.rlike(LANDMARK_PATTERN)),
        "has_road": present(a.rlike(ROAD_PATTERN)),
        "has_area": present(a.rlike(AREA_PATTERN)),
        "has_city": present(F.contains(F.lower(a), F.lower(c))),
        "address_length": F.length(a).cast("int"),
    }
    score = None
    for name, w in COMPLETENESS_WEIGHTS:
        term = F.lit(w) * flags[name]
        score = term if score is None else score + term
    flags["completeness"] = score.cast("double")
    return flags
