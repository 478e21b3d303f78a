"""Score requests as they arrive.

Scoring is a per-row projection with no state, so the streaming query is
the batch scoring function applied to each micro-batch; the Parquet file
sink and the checkpoint make every input row land exactly once across a
stop and restart.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from returnlens.operators.scoring import LinearModel, batch_score
from returnlens.sources.tables import SCORE_REQUESTS


def start_stream_scoring(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                         model: LinearModel, vocab: dict, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(SCORE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    scored = batch_score(reader.parquet(source_dir), model, vocab)
    writer = scored.writeStream.format("parquet").outputMode("append") \
        .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
