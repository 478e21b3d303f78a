"""Load CSV exports that nobody has declared a schema for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.sources import csv_io
from returnlens.sources.catalog import append_table, normalize_headers

_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def column_types(text: DataFrame) -> T.StructType:
    """The type of each text column, decided by all of its non-NULL values in one aggregation.

    bigint if every value is a whole number of 64 bits, leading zeros allowed;
    else double if every value is a decimal number; else string, as for a
    column without values.  Neither the order of rows nor the number of files
    matters.
    """
    counts = []
    for k, name in enumerate(text.columns):
        value = F.col(f"`{name}`")
        counts += [F.count(value).alias(f"n{k}"), F.count_if(value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull()).alias(f"i{k}"),
                   F.count_if(value.rlike(_DECIMAL)).alias(f"d{k}")]
    found = text.agg(*counts).first()

    def kind(k: int) -> T.DataType:
        n = found[f"n{k}"]
        return T.LongType() if n and found[f"i{k}"] == n else T.DoubleType() if n and found[f"d{k}"] == n else T.StringType()

    return T.StructType([T.StructField(name, kind(k)) for k, name in enumerate(text.columns)])


def ingest_undeclared(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Append a headed CSV folder to the table at ``table_path`` and return the whole table.

    Names are normalised first; the load fails if two of them collide.
    """
    text = normalize_headers(csv_io.read_headed_csv(spark, source, infer=False))
    typed = text.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in column_types(text)])
    append_table(typed, table_path)
    return spark.read.parquet(table_path)


def column_report(table: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, position, data_type, n_rows, n_nulls, n_distinct) per column."""
    facts = F.array(*[F.struct(F.lit(k).alias("position"), F.col(f"`{c}`").cast("string").alias("value")) for k, c in enumerate(table.columns)])
    values = table.select(F.inline(facts)).groupBy("position", "value").agg(F.count("*").alias("n"))
    counts = values.groupBy("position").agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_nulls"),
                                            F.count("value").alias("n_distinct"))
    columns = [(table_name, f.name, k, f.dataType.simpleString()) for k, f in enumerate(table.schema)]
    named = table.sparkSession.createDataFrame(columns, "table_name string, column_name string, position int, data_type string")
    return named.join(counts, "position", "left").fillna(0, ["n_rows", "n_nulls", "n_distinct"]).select(
        *named.columns, "n_rows", "n_nulls", "n_distinct")
