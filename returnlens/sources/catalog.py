"""Named tables: header normalisation, appends, ingestion manifests and table facts."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.sources import csv_io
from returnlens.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def normalize_name(name: str) -> str:
    """Strip edge whitespace, lower-case, and turn each space into '_'; other characters stay."""
    return name.strip().lower().replace(" ", "_")


def normalized_names(names: Sequence[str]) -> list[str]:
    out = [normalize_name(n) for n in names]
    seen: dict[str, str] = {}
    for orig, new in zip(names, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {orig!r} both normalise to {new!r}")
        seen[new] = orig
    return out


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*normalized_names(df.columns))


def header_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(position, original, normalized) per column, in schema order."""
    names = df.columns
    rows = list(zip(range(len(names)), names, normalized_names(names)))
    return spark.createDataFrame(rows, "position int, original string, normalized string")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_table(df: DataFrame, path: str, mode: str = "append") -> int:
    """Append (or overwrite) a Parquet table, creating it when absent; returns its row count."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path).count()


def read_source(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """A raw export (Parquet, or a headed CSV) with normalised column names and its declared types.

    The source's own columns are read.  A declared column that it lacks is
    NULL, other columns stay as they are, and a value that doesn't fit its
    declared type fails the job.  Without a declared schema, the types are the
    file's own; those of a CSV are inferred.
    """
    schema = SCHEMAS.get(table_name)
    if source.rstrip("/").endswith(".csv"):
        raw = csv_io.read_headed_csv(spark, source, infer=schema is None)
    else:
        raw = spark.read.parquet(source)
    df = normalize_headers(raw)
    if schema is None:
        return df
    declared = [(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    return df.select(*declared, *[F.col(f"`{c}`") for c in df.columns if c not in schema.names])


def ingest(spark: SparkSession, manifest: Iterable[tuple[str, str]], warehouse: str) -> DataFrame:
    """Load each (source, table) pair into ``warehouse/<table>``.

    One row per pair: status 'loaded' or 'missing' (skipped with a warning),
    rows read, and rows in the target after the append.
    """
    report = []
    for source, table_name in manifest:
        if not path_exists(spark, source):
            log.warning("source %s for table %s does not exist; skipped", source, table_name)
            report.append((table_name, "missing", 0, None))
            continue
        df = read_source(spark, source, table_name)
        loaded = df.count()
        total = append_table(df, f"{warehouse.rstrip('/')}/{table_name}")
        report.append((table_name, "loaded", loaded, total))
    return spark.createDataFrame(report, "table_name string, status string, rows_loaded bigint, rows_total bigint")


def table_info(df: DataFrame) -> DataFrame:
    """Column names, lower-case Spark SQL type names and positions, with the column and row counts."""
    spark = df.sparkSession
    fields = df.schema.fields
    n_rows = df.count()
    rows = [(f.name, f.dataType.simpleString(), i, len(fields), n_rows) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "column_name string, data_type string, position int, n_columns int, n_rows bigint")


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register ``tables`` as temporary views and run caller-supplied Spark SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
