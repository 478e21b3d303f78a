"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnlens.session import work_dir

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
STRATUM_ROWS = 512
_SEED = 11


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size) plus target: the words that the mix should take of each source.

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, 2, ...  All
    words are shared out by weight; no target exceeds MOST_COPIES times the
    source, and the excess goes to the others by weight.  With the sources in
    order of limit by weight, the level at which all words are given out is
    the highest that any number of sources at their limit leaves to the rest.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS) + 1)
    sizes = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * float(MOST_COPIES))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_limit = F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("most")
    everything = F.sum("source_size").over(Window.partitionBy())
    levels = sizes.withColumn("level", (everything - at_limit) / F.sum("weight").over(rest))
    target = F.least("most", F.max("level").over(Window.partitionBy()) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _mix(docs: DataFrame) -> DataFrame:
    """size, source_size, target and copies of each row of docs, whose own columns are called column 0, column 1, ... here.

    The running sum needs no task per source: documents are dealt into strata
    of about STRATUM_ROWS rows of like size, whose row counts are summed first.
    """
    spark = docs.sparkSession
    own = [f"column {k}" for k in range(len(docs.columns))]
    source, doc_id, text = (F.col(own[[c.lower() for c in docs.columns].index(name)]) for name in ("source", "doc_id", "text"))
    sized = docs.toDF(*own).select(
        *own, source.alias("source"), doc_id.alias("doc_id"), F.xxhash64(doc_id, text).alias("tie"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    sized = sized.withColumn("class", F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int"))
    folder = work_dir(spark, "mix")
    classes = sized.groupBy("source", "class").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")))
    plan = classes.select(F.col("source").alias("of_source"), F.col("class").alias("of_class"), F.ceil(F.col("rows") / STRATUM_ROWS).alias("strata")).join(
        targets.withColumnRenamed("source", "named"), F.col("of_source").eqNullSafe(F.col("named"))).drop("named")
    plan.write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    dealt = sized.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("class") == F.col("of_class"))).withColumn(
        "stratum", F.pmod("tie", "strata")).drop("of_source", "of_class", "strata")
    strata = dealt.groupBy("source", "class", "stratum").agg(F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("source").orderBy("class", "stratum")) - F.col("rows")
    strata = strata.select(F.col("source").alias("of_source"), F.col("class").alias("of_class"), F.col("stratum").alias("part"), earlier.alias("earlier"))
    rank = F.row_number().over(Window.partitionBy("source", "class", "stratum").orderBy("size", "doc_id", "tie"))
    ranked = dealt.withColumn("rank", rank).join(
        strata, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("class") == F.col("of_class")) & (F.col("stratum") == F.col("part")))
    offset = (F.pmod(F.xxhash64("source", F.lit(_SEED)), F.lit(1 << 20)) + 0.5) / float(1 << 20)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("earlier") + F.col("rank")
    copies = F.floor(rate * place + offset) - F.floor(rate * (place - 1) + offset)
    return ranked.select(*own, "size", "source_size", "target", copies.alias("copies"))


def plan_mix(docs: DataFrame) -> DataFrame:
    """docs (doc_id, source, text, ...) plus size, source_size, target and copies (how often the mix takes the document).

    Size counts the words between white space; a missing text has none.  A
    document's expected copies are its source's target by the source's size.
    Within a source, in order of size, the mix takes a document once for each
    integer that the running sum of expected copies, from a random offset on,
    crosses at it.  Input columns with the names of the added ones are
    replaced; rows that are equal throughout may swap their copies.
    """
    names = ["size", "source_size", "target", "copies"]
    docs = docs.select([F.col(f"`{c.replace('`', '``')}`") for c in docs.columns if c.lower() not in names])
    return _mix(docs).toDF(*docs.columns, *names)


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of docs, with all of its columns, as often as the mix takes it."""
    planned = _mix(docs)
    repeated = planned.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return repeated.select(planned.columns[:len(docs.columns)]).toDF(*docs.columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes of each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
