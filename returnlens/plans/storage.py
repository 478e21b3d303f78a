"""Storage jobs: ingestion, table facts, previews, SQL access and CSV export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from returnlens.operators.labelling import LABELLED_COLUMNS
from returnlens.plans.common import labelled, table
from returnlens.session import work_dir
from returnlens.sources import catalog, csv_io
from returnlens.sources.tables import SCHEMAS, table_path

RAW_EXPORTS = ("order_exports", "forward_reports", "courier_shipments", "linehaul_segments")


def ingest_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four raw exports into empty named tables; a fifth, absent source is skipped."""
    manifest = [(table_path(data_dir, t), t) for t in RAW_EXPORTS] + [(os.path.join(data_dir, "absent"), "absent")]
    return catalog.ingest(spark, manifest, work_dir(spark, "warehouse"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.header_report(spark, spark.read.parquet(table_path(data_dir, "linehaul_segments")))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.table_info(spark.read.parquet(table_path(data_dir, "courier_shipments")))


# Default query of the sql_query job: line counts of the four raw exports.
RAW_TABLE_COUNTS_SQL = """
SELECT 'order_exports' AS table_name, count(*) AS n_rows FROM order_exports
UNION ALL SELECT 'forward_reports', count(*) FROM forward_reports
UNION ALL SELECT 'courier_shipments', count(*) FROM courier_shipments
UNION ALL SELECT 'linehaul_segments', count(*) FROM linehaul_segments"""


def sql_query(spark: SparkSession, data_dir: str, sql: str = RAW_TABLE_COUNTS_SQL) -> DataFrame:
    return catalog.run_sql(spark, {t: table(spark, data_dir, t) for t in RAW_EXPORTS}, sql)


def labelled_schema() -> T.StructType:
    fields = {f.name: f for s in SCHEMAS.values() for f in s.fields}
    renamed = {"delivery_state": "state", "final_price": "price", "forward_order_date": "order_date"}
    out = []
    for c in LABELLED_COLUMNS:
        if c == "is_rto":
            out.append(T.StructField(c, T.IntegerType(), True))
        else:
            out.append(T.StructField(c, fields[renamed.get(c, c)].dataType, True))
    return T.StructType(out)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled orders as a headed CSV folder (replacing it) and read it back."""
    target = os.path.join(work_dir(spark, "labelled_csv"), "labelled")
    csv_io.write_csv(labelled(spark, data_dir), target, mode="overwrite")
    return csv_io.read_csv(spark, target, labelled_schema())
