"""Binary files in any storage that Spark can write, committed like a table.

Spark's text writer stores a string's bytes as they are and ends each row with
a line feed.  Formats written this way must allow for one such byte after each
row.  Files are read back whole, so writers keep each to a bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_byte_files(pieces: DataFrame, folder: str, rows_per_file: int = 0) -> None:
    """The bytes of column ``piece`` in row order, a line feed after each.

    Every partition has a file, or one for each ``rows_per_file`` of its rows if that is given.
    """
    pieces.select(F.col("piece").cast("string").alias("value")).write.option("maxRecordsPerFile", rows_per_file).text(folder)


def read_byte_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, content): the number of the partition that wrote the file, and its bytes; empty files are left out."""
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    return files.select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int").alias("file"), "content")
