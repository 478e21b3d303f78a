"""Edge cases of the row-level expressions, on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from returnlens.functions import dates, geo, money
from returnlens.functions.address import address_flags
from returnlens.functions.labels import rto_label
from returnlens.functions.text import clean_state
from returnlens.sources.catalog import normalize_name, normalized_names


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_header_normalisation():
    assert normalize_name(" Sub Order No ") == "sub_order_no"
    assert normalize_name("A  B") == "a__b"
    assert normalize_name("supplier_listed_price_(incl._gst_+_commission)") == "supplier_listed_price_(incl._gst_+_commission)"
    assert normalize_name(normalize_name(" X Y ")) == normalize_name(" X Y ")


def test_header_collision_fails():
    import pytest
    with pytest.raises(ValueError):
        normalized_names(["a b", "A_B"])


def test_labels_do_not_trim(spark):
    df = one_col(spark, ["RTO", "Cancelled", "Shipped", "Exchange", " rto", "Return ", None])
    got = [r[0] for r in df.select(rto_label("v")).collect()]
    assert got == [1, 1, 0, None, None, None, None]


def test_dates_and_calendar(spark):
    # Made-up date texts, including malformed ones.
    df = one_col(spark, ["2022-08-01", "2022-08-06", "x", "2023-02-30", "2023-6-7", " 2023-06-07", "31-08-2023", ""])
    out = df.withColumn("d", dates.parse_day("v")).withColumns(dates.calendar_columns("d")).collect()
    assert out[0]["d"] == dt.date(2022, 8, 1) and out[0]["day_of_week"] == 0 and out[0]["is_month_start"] == 1
    assert out[1]["day_of_week"] == 5 and out[1]["is_weekend"] == 1
    for r in out[2:]:
        assert r["d"] is None and r["day_of_week"] is None
        assert (r["is_weekend"], r["is_month_start"], r["is_month_end"]) == (0, 0, 0)


def test_month_start_and_end_days(spark):
    df = one_col(spark, ["2023-05-05", "2023-05-06", "2023-05-24", "2023-05-25"])
    out = df.withColumn("d", dates.parse_day("v")).withColumns(dates.calendar_columns("d")).collect()
    assert [(r["is_month_start"], r["is_month_end"]) for r in out] == [(1, 0), (0, 0), (0, 0), (0, 1)]


def test_pins(spark):
    df = one_col(spark, ["1234", "1234567", "12a456", None, "560185.0"])
    out = df.select(geo.pad_pin("v").alias("p")).select("p", geo.pin_prefix("p").alias("x"),
                                                         geo.valid_pin_flag("p").alias("ok")).collect()
    assert [tuple(r) for r in out] == [("001234", "001", 1), ("1234567", "123", 0), ("12a456", "12a", 0),
                                       (None, None, 0), ("560185.0", "560", 0)]


def test_state_title_case(spark):
    df = one_col(spark, ["MAHARASHTRA", " a-b o'neil&co x1y\t", "jammu & kashmir", " Delhi ", "   ", None])
    out = [r[0] for r in df.select(clean_state("v")).collect()]
    assert out == ["Maharashtra", "A-B O'Neil&Co X1Y", "Jammu & Kashmir", "Delhi", "", None]


def test_price_features(spark):
    df = spark.createDataFrame([(0, 100.0, 150.0, 10.0), (1, 200.0, 100.0, 0.0), (1, None, 100.0, 0.0), (1, 0.0, 0.0, 5.0)],
                               "quantity int, list_price double, final_price double, shipping_charges_total double")
    out = df.select(*[c.alias(k) for k, c in money.price_columns().items()]).collect()
    assert out[0]["price_per_unit"] == 150.0 and out[0]["discount_amount"] == -50.0 and out[0]["discount_pct"] == 0.0
    assert out[1]["discount_pct"] == 50.0
    assert out[2]["discount_pct"] is None and out[2]["discount_amount"] is None
    assert out[3]["shipping_to_price_ratio"] == 5.0


def test_price_bands_closed_on_the_right(spark):
    df = one_col(spark, [-1.0, 0.0, 200.0, 200.5, 500.0, 1000.0, 1001.0, None], "double")
    out = [r[0] for r in df.select(money.price_band("v")).collect()]
    assert out == [None, None, "low", "medium", "medium", "high", "premium", None]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(1, 32), (1, 8), (3, 8)], "r long, n long")
    out = [r[0] for r in df.select(money.round_half_even(F.col("r") * F.lit(100.0) / F.col("n"), 2)).collect()]
    assert out == [3.12, 12.5, 37.5]


def test_address_flags(spark):
    # Made-up addresses.
    df = spark.createDataFrame([("Flat 12/3, MG ROAD, Shanti Nagar, near temple, Pune 411001", "pune"),
                                ("no numbers here", "Agra"), (None, "Agra")], "a string, c string")
    out = df.select(*[v.alias(k) for k, v in address_flags("a", "c").items()]).collect()
    assert (out[0]["has_building"], out[0]["has_pincode"], out[0]["has_road"], out[0]["has_area"],
            out[0]["has_landmark"], out[0]["has_city"]) == (1, 1, 1, 1, 1, 1)
    assert out[0]["completeness"] == 1.0
    assert out[1]["completeness"] == 0.0 and out[1]["address_length"] == 15
    assert all(v is None for v in out[2])
