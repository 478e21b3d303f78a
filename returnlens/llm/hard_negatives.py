"""Mine hard negatives for contrastive training from labelled embeddings.

Each anchor has a few positives: the most similar vectors of its label.  A hard
negative of a positive has another label and a similarity to the anchor within
a band below the positive's.  Anchors and vectors are dealt into blocks; a task
takes one block of each and passes on only rows that can be among the first.
These are shuffled by anchor and sorted by descending score within partitions,
so that one pass over a partition opens a window at each positive and fills it
with the negatives that follow, holding nothing but the open windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.session import checkpoint_root

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90
BLOCK_ROWS = 8192
_SCORED_AT_ONCE = 1 << 21
_CANDIDATE = "anchor_id long, score long, negative boolean, vec_id long"


def _integers(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """floor(SCALE * x) of every component, as doubles; cut where products would overflow."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(np.clip(flat, -1e100, 1e100) * SCALE).reshape(-1, dimensions)


def _first(wanted: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` wanted places of each row."""
    return wanted & (np.cumsum(wanted, axis=1, dtype=np.int32) <= count)


def _candidates(negatives: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Of a block of vectors, those among an anchor's first positives here, or among the first negatives of a window."""
    def find(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), dtype=np.int64)]
        if len(anchors) and len(vectors):
            dimensions = len(anchors["embedding"][0])
            vectors = vectors.sort_by("vec_id")
            ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            values, step = _integers(vectors["embedding"], dimensions).T, max(_SCORED_AT_ONCE // len(vectors), 1)
            for start in range(0, len(anchors), step):
                part = anchors.slice(start, step)
                own, label = part["vec_id"].to_numpy()[:, None], part["label"].to_numpy()[:, None]
                scores = _integers(part["embedding"], dimensions) @ values
                order = np.argsort(-scores, axis=1, kind="stable")
                scores = np.take_along_axis(scores, order, axis=1)
                if negatives:
                    chosen, other = np.zeros(scores.shape, dtype=bool), labels[order] != label
                    limits = np.array([s + [np.nan] * (POSITIVES - len(s)) for s in part["scores"].to_pylist()], dtype=np.float64)
                    for limit in limits.T[:, :, None]:
                        chosen |= _first(other & (LEAST_PERCENT * limit <= 100 * scores) & (100 * scores <= MOST_PERCENT * limit), NEGATIVES)
                else:
                    chosen = _first((labels[order] == label) & (ids[order] != own), POSITIVES)
                row, place = np.nonzero(chosen)
                found.append(np.stack([own[row, 0], np.clip(scores[row, place], -2.0**62, 2.0**62).astype(np.int64), ids[order[row, place]]]))
        anchor, score, vec_id = np.concatenate(found, axis=1)
        return pa.table({"anchor_id": anchor, "score": score, "negative": np.full(len(anchor), negatives), "vec_id": vec_id})

    return find


def _by_descending_score(candidates: DataFrame) -> DataFrame:
    """All candidates of an anchor behind each other in one partition; at equal scores positives come first, then smaller ids."""
    return candidates.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bool, int]]:
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in ("anchor_id", "score", "negative", "vec_id")))


def _batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names=names)


def _take_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def first() -> Iterator[tuple]:
        current, taken = None, 0
        for row in _rows(batches):
            current, taken = row[0], taken + 1 if row[0] == current else 1
            if taken <= POSITIVES:
                yield row

    yield from _batches(first(), ["anchor_id", "score", "negative", "vec_id"])


def _fill_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def mined() -> Iterator[tuple]:
        current, windows = None, []
        for anchor, score, negative, vec_id in _rows(batches):
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([vec_id, score, 0])
                continue
            windows = [w for w in windows if w[2] < NEGATIVES and LEAST_PERCENT * w[1] <= 100 * score]
            for window in windows:
                if 100 * score <= MOST_PERCENT * window[1]:
                    window[2] += 1
                    yield anchor, window[0], window[2], vec_id, window[1], score

    for batch in _batches(mined(), ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]):
        yield batch.set_column(2, "rank", batch.column("rank").cast(pa.int32()))


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the chosen anchors.

    embeddings holds (vec_id, embedding, label); further columns are ignored.  A
    score is the inner product of two vectors whose components were multiplied
    by SCALE and rounded down, exact up to 2**46.  Higher scores come first, then smaller
    vec_id.  An anchor's positives are its first POSITIVES other rows of the
    same label; a positive's negatives the first NEGATIVES rows of other labels
    whose score lies between LEAST_PERCENT and MOST_PERCENT of its own.

    Rows without vec_id or label and vectors that are NULL, empty or hold NULL
    or non-finite components take no part; vectors of different lengths never
    meet.  Repeated rows count each by itself, but a row with the anchor's own
    vec_id is never its positive, and of anchors with equal vec_id only the one
    with the smallest label and vector counts.
    """
    checkpoint_root(embeddings.sparkSession)
    usable = embeddings.where(is_anchor.isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("anchor")).where(
        "vec_id is not null and label is not null and size(embedding) > 0 and "
        "forall(embedding, x -> x is not null and abs(x) < double('infinity') and not isnan(x))")
    rows, chosen = usable.agg(F.count("*"), F.count_if("anchor")).first()
    stripes, blocks = rows // BLOCK_ROWS + 1, chosen // BLOCK_ROWS + 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """df in ``parts`` parts, with a copy for each part of the other side."""
        df = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn("dimensions", F.size("embedding")).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
        return df.toDF(*df.columns)  # columns of its own, as both sides come from one table

    cell = ["dimensions", "block", "stripe"]
    vectors = dealt(usable.drop("anchor"), "stripe", stripes, "block", blocks).groupBy(cell)
    anchors = usable.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.*")
    near = dealt(anchors, "block", blocks, "stripe", stripes).groupBy(cell).cogroup(vectors).applyInArrow(_candidates(False), _CANDIDATE)
    positives = _by_descending_score(near).mapInArrow(_take_positives, _CANDIDATE).checkpoint()
    windows = anchors.join(positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("scores")), "vec_id")
    hard = dealt(windows, "block", blocks, "stripe", stripes).groupBy(cell).cogroup(vectors).applyInArrow(_candidates(True), _CANDIDATE)
    return _by_descending_score(positives.unionByName(hard)).mapInArrow(
        _fill_windows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
