"""Headed, double-quoted CSV exports, read and written without altering values.

Spark's CSV writer trims edge whitespace by default and its reader turns
unparseable values into NULL by default; both are switched off here, so a
round trip keeps edge spaces, tabs, quotes and commas, keeps '' apart from
NULL, and fails on a value that does not fit its declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NULL_MARKER = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder; NULL is an empty field, '' is written as ""."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read a headed CSV with a declared schema; a value that does not fit its type fails the job.

    ``multiline`` (the default) keeps quoted values with line breaks whole;
    each file is then read by one task, which suits exports written as many
    part files.  Pass False to split single large files that hold no line
    breaks inside values.
    """
    # The parser hands an unquoted empty field over as ``nullValue`` and a
    # quoted empty one as ``emptyValue``; a sentinel null marker keeps the
    # two apart (with the default, both would become NULL).  Only a field
    # consisting of the single character U+0000 would read as NULL.
    opts = dict(CSV_OPTIONS, nullValue=_NULL_MARKER, emptyValue="", mode="FAILFAST",
                multiLine=str(multiline).lower(), enforceSchema="false")
    return spark.read.options(**opts).schema(schema).csv(path)


def read_headed_csv(spark: SparkSession, path: str, infer: bool) -> DataFrame:
    """Read a CSV by its own header: all columns as text, or with inferred types.

    Spark renames columns that differ in case only; the names are put back as
    the header has them.
    """
    opts = dict(CSV_OPTIONS, nullValue=_NULL_MARKER, emptyValue="", mode="FAILFAST", multiLine="true")
    header = spark.read.options(**dict(opts, header="false")).csv(path).first()
    data = spark.read.options(**opts, inferSchema=str(infer).lower()).csv(path)
    return data.toDF(*header) if header else data
