"""Shared steps of the jobs: loading the inputs and writing work tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlens.operators.features import feature_table
from returnlens.operators.labelling import labelled_orders, order_outcome_join
from returnlens.session import work_dir
from returnlens.sources.tables import orders_and_outcomes, read_table


def joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_outcome_join(*orders_and_outcomes(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled orders as a lazy plan over the two exports."""
    return labelled_orders(*orders_and_outcomes(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a lazy plan over the written labelled orders, which the three group rates read again."""
    return feature_table(materialise(labelled(spark, data_dir), "labelled_orders"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (this cuts the lineage)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back."""
    return write_table(df, work_dir(df.sparkSession, label))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
