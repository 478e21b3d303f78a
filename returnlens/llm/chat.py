"""Render logged conversations as chat training text, without snapshots of longer ones.

Chat logs often hold a conversation once after every turn.  Such a snapshot
equals a prefix of the longer conversation; rolling hashes of each
conversation's turns find it without comparing texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.words import mix

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn: how many turns it ends, and two hashes of all turns so far."""
    for batch in batches:
        turns = batch.column("turns")
        size = turns.value_lengths().to_numpy(zero_copy_only=False)
        start = np.cumsum(size) - size
        flat = turns.flatten()
        place = np.arange(len(flat)) - np.repeat(start, size)
        columns = [np.repeat(batch.column("conv_id").to_numpy(zero_copy_only=False), size), place + 1,
                   np.repeat(size, size) == place + 1]
        for name in ("first", "second"):
            hashes = flat.field(name).to_numpy(zero_copy_only=False).view(np.uint64)
            sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes + place.astype(np.uint64) * _STEP), dtype=np.uint64)])
            columns.append((sums[1:] - np.repeat(sums[start], size)).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["conv_id", "length", "whole", "first", "second"])


#: Turns of a conversation are sorted by these; the hashes decide between turns with one number.
_ORDER = ("turn", "xxhash64(role, text) AS first", "xxhash64(text, 1, role) AS second")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id of each conversation that no longer one begins with; of equal ones the smallest."""
    lists = turns.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct(*map(F.expr, _ORDER)))).alias("turns"))
    prefixes = lists.mapInArrow(_prefixes, "conv_id long, length long, whole boolean, first long, second long")
    key = ["length", "first", "second"]
    inside = prefixes.where("not whole").select(key).distinct()
    whole = prefixes.where("whole").groupBy(key).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(inside, key, "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, chat) of the maximal conversations in turns (conv_id, turn, role, text).

    Turns are in order of turn; different ones with the same number follow in
    an order that a hash of role and text fixes for all conversations.  Exact
    repeats of a turn count once.  A missing role reads "unknown", a missing
    text is empty, rows without conv_id are left out, other columns are ignored.
    Turn markers inside a text are broken up.  Texts of any length stay whole.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    lists = kept.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct(*map(F.expr, _ORDER), "role", "text"))).alias("turns"))

    def render(turn):
        plain = F.replace(turn["text"], F.lit("<|"), F.lit("< |"))
        return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"), plain, F.lit(CLOSE + "\n"))

    return lists.select("conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", render), "").alias("chat"))


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return render_conversations(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
