"""Distances between distributions, and column types found from text."""

import random

import pytest
from returnlens.sources import csv_io
from returnlens.sources.undeclared import column_report, column_types, ingest_undeclared


@pytest.mark.parametrize("values,kind", [
    (["1", "-02", None], "bigint"), (["9223372036854775808"], "double"), (["1", "2.5", "-1e3", ".5"], "double"), (["1", ""], "string"),
    (["1", " 2"], "string"), ([None, None], "string"), (["2023-05-01"], "string"), (["+1"], "double"), (["1.", "NaN"], "string"), (["٣"], "string")])
def test_column_types(spark, values, kind):
    text = spark.createDataFrame([(v,) for v in values], "`a.b` string").repartition(2)
    assert column_types(text)[0].dataType.simpleString() == kind


def test_ingest_without_schema(spark, tmp_path):
    rows = [("007", "1.5", 'say "hi"', None), ("8", None, "", "x\ny"), ("7", "2.0", " edge ", None)]
    df = spark.createDataFrame(rows, "`Order No` string, ` Price ` string, Note string, Rest string")
    csv_io.write_csv(df.repartition(3), str(tmp_path / "in"))
    table = ingest_undeclared(spark, str(tmp_path / "in"), str(tmp_path / "table"))
    assert sorted(map(tuple, table.collect()), key=repr) == sorted([(7, 1.5, 'say "hi"', None), (8, None, "", "x\ny"), (7, 2.0, " edge ", None)], key=repr)
    report = {r.column_name: tuple(r)[2:] for r in column_report(table, "t").collect()}
    assert report == {"order_no": (0, "bigint", 3, 0, 2), "price": (1, "double", 3, 1, 2), "note": (2, "string", 3, 0, 3), "rest": (3, "string", 3, 2, 1)}
    csv_io.write_csv(df.toDF("A b", "a_b", "c", "d"), str(tmp_path / "clash"))
    with pytest.raises(ValueError, match="both normalise"):
        ingest_undeclared(spark, str(tmp_path / "clash"), str(tmp_path / "other"))
