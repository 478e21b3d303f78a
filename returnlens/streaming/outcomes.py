"""The current outcome of every sub-order, and return rates that follow from it.

Outcome lines arrive in batches: late, repeated, or again after a restart.  Each
batch is merged into a table with the latest line per sub-order.  The table is
cut into parts by a hash of the key, and a merge rewrites only the parts that
its lines fall into.  Every row also keeps what the last version said about
status, state and pin, so the same merge can take an order's old contribution
to the rates back before adding the new one.

Nothing is overwritten.  A merge writes new folders, and one row appended to
the ``versions`` table makes them current, outcomes and rates together.  If a
merge fails before that, it never happened; if it is repeated after that, it
finds nothing newer.  One writer at a time may merge into a table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from returnlens.functions.geo import pad_pin
from returnlens.functions.labels import rto_label
from returnlens.functions.text import clean_state
from returnlens.sources.tables import FORWARD_REPORTS

KEY, ORDER = "sub_order_num", "updated_at"
PARTS = 64

_BEFORE = T.StructType([T.StructField(c, T.StringType()) for c in ("order_status", "state", "pin")])
_STORED = T.StructType([*FORWARD_REPORTS.fields, T.StructField("before", _BEFORE), T.StructField("part", T.IntegerType())])
_VERSION = "version long, outcomes string, parts array<int>, rates string"
_RATES = "group_type string, group_key string, orders long, returns long"


def latest_per_key(lines: DataFrame, key: str = KEY, order: str = ORDER) -> DataFrame:
    """One row per key: the line with the greatest ``order`` value.

    ``max_by`` aggregates partially on the map side, so a hot key does not
    gather its lines on one task.  Lines equal in (key, order) are equal,
    so which of them wins does not matter.
    """
    latest = lines.groupBy(key).agg(F.max_by(F.struct(*lines.columns), F.col(order)).alias("_row"))
    return latest.select("_row.*")


def group_counts(lines: DataFrame) -> DataFrame:
    """(group_type, group_key, orders, returns) of labelled lines, per delivery pin and per state."""
    keys = F.inline(F.array(F.struct(F.lit("pin").alias("group_type"), pad_pin("pin").alias("group_key")),
                            F.struct(F.lit("state").alias("group_type"), clean_state("state").alias("group_key"))))
    rows = lines.select(rto_label("order_status").alias("is_rto"), keys).where("is_rto is not null and group_key is not null")
    return rows.groupBy("group_type", "group_key").agg(F.count("*").alias("orders"), F.sum("is_rto").alias("returns"))


class OutcomeTable:
    """The current-outcome table in one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str, parts: int = PARTS):
        """``parts`` is fixed by the first merge; about 1 GB of outcomes each is a good size."""
        self.spark, self.folder, self.parts = spark, folder, parts

    def _versions(self) -> DataFrame:
        """All merges that were completed."""
        try:
            return self.spark.read.schema(_VERSION).parquet(os.path.join(self.folder, "versions"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _VERSION)

    def _stored(self, only: set[int] | None = None) -> DataFrame:
        """The newest version of each part, or of the given parts only."""
        newest = self._versions().select("version", "outcomes", F.explode("parts").alias("part")).groupBy("part").agg(
            F.max_by("outcomes", "version").alias("outcomes"))
        places = [f"{self.folder}/{r.outcomes}/part={r.part}" for r in newest.collect() if only is None or r.part in only]  # at most one per part
        if not places:
            return self.spark.createDataFrame([], _STORED)
        return self.spark.read.schema(T.StructType(_STORED.fields[:-1])).parquet(*places).withColumn("part", self._part()).to(_STORED)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(KEY), F.lit(self.parts)).cast("int")

    def outcomes(self) -> DataFrame:
        """The latest line of every sub-order."""
        return self._stored().select(FORWARD_REPORTS.fieldNames())

    def return_rates(self) -> DataFrame:
        """(group_type, group_key, orders, returns, return_rate) of current, labelled outcomes per pin and state."""
        return self._totals().withColumn("return_rate", F.col("returns") / F.col("orders"))

    def _totals(self) -> DataFrame:
        last = self._versions().orderBy(F.desc("version")).first()
        if last is None:
            return self.spark.createDataFrame([], _RATES)
        return self.spark.read.schema(_RATES).parquet(f"{self.folder}/{last.rates}")

    def merge(self, lines: DataFrame) -> None:
        """Take in a batch of outcome lines; older lines than the stored ones change nothing."""
        lines = latest_per_key(lines.select(FORWARD_REPORTS.fieldNames())).withColumn("part", self._part()).persist()
        touched = sorted(r.part for r in lines.select("part").distinct().collect())
        if not touched:
            lines.unpersist()
            return
        name = uuid.uuid4().hex
        stored = self._stored(set(touched)).drop("before")
        both = stored.withColumn("old", F.lit(True)).unionByName(lines.withColumn("old", F.lit(False)))
        row, before = F.struct(*FORWARD_REPORTS.fieldNames(), "part"), F.struct(*_BEFORE.fieldNames())
        merged = both.groupBy(KEY).agg(F.max_by(row, ORDER).alias("row"), F.any_value(F.when(F.col("old"), before), ignoreNulls=True).alias("before"))
        merged.select("row.*", "before").repartition(len(touched), "part").write.partitionBy("part").parquet(f"{self.folder}/outcomes-{name}")
        lines.unpersist()
        written = self.spark.read.schema(_STORED).parquet(f"{self.folder}/outcomes-{name}")
        changed = written.where(~F.struct(*_BEFORE.fieldNames()).eqNullSafe(F.col("before")))
        taken_back = group_counts(changed.where("before is not null").select("before.*")).select(
            "group_type", "group_key", (-F.col("orders")).alias("orders"), (-F.col("returns")).alias("returns"))
        totals = self._totals().unionByName(group_counts(changed)).unionByName(taken_back).groupBy("group_type", "group_key").agg(
            F.sum("orders").alias("orders"), F.sum("returns").alias("returns"))
        totals.where("orders > 0").write.parquet(f"{self.folder}/rates-{name}")
        version = (self._versions().agg(F.max("version")).first()[0] or 0) + 1
        self.spark.createDataFrame([(version, f"outcomes-{name}", touched, f"rates-{name}")], _VERSION).coalesce(1).write.mode("append").parquet(
            os.path.join(self.folder, "versions"))


def start_outcome_merge(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None, parts: int = PARTS) -> StreamingQuery:
    """Merge outcome-line files arriving in ``source_dir`` into the table at ``table_dir``, batch by batch."""
    reader = spark.readStream.schema(FORWARD_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, _: OutcomeTable(batch.sparkSession, table_dir, parts).merge(batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
