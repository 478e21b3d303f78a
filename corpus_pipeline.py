"""From raw documents to token files for training, in stages.

Each stage takes what its predecessor kept, written as Parquet and read again.
All but the last return rows with the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlens.llm.decontamination import remove_contamination
from returnlens.llm.mixing import mix_sources
from returnlens.llm.near_duplicates import drop_near_duplicates
from returnlens.llm.token_files import encode_documents
from returnlens.llm.toxicity import drop_toxic
from returnlens.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with benchmark passages cut out of their texts and n_chars counted anew."""
    cleaned = remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return cleaned.selectExpr(*[f"length(text) AS {c}" if c == "n_chars" else f"`{c}`" for c in docs.columns]).to(docs.schema)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix; returns where each document lies in them."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed),
    ("token files", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of sf_dir; stage tables lie in a new folder of the shared work folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
