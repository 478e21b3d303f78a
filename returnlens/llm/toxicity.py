"""Score documents for toxicity from confirmed toxic examples and unlabelled text.

Clean documents are never confirmed, so the classifier learns from positive
and unlabelled examples: the risk of unlabelled text, less the share that
toxic documents (by their prior) add to it, stands for the risk on clean text,
and isn't let fall below zero.  Features are the words that toxic examples
hold significantly more often than unlabelled text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.llm.words import bounds, chunks, find_words, list_column, with_columns
from returnlens.session import checkpoint_root

MOST_TOXIC, MOST_UNLABELLED = 10_000, 20_000
SIGNIFICANT = 4.0
THRESHOLD = 0.3
STEPS, RATE, DECAY = 200, 0.05, 1e-4
_SEED = 17


class Classifier(NamedTuple):
    """Sorted word hashes with their weights, and the score of a text without any of them."""
    words: np.ndarray
    weights: np.ndarray
    bias: float


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by their id, that never serve as examples."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(words: np.ndarray, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Classifier:
    """Train on the places in ``words`` that each example holds, full batch, with Adam."""
    if not len(words) or not toxic or not unlabelled:
        prior = min(max(prior, 1e-3), 0.999)
        return Classifier(np.zeros(0, dtype=np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    column = np.concatenate([*toxic, *unlabelled])
    row = np.repeat(np.arange(len(toxic) + len(unlabelled)), [len(x) for x in (*toxic, *unlabelled)])
    is_toxic = np.arange(len(toxic) + len(unlabelled)) < len(toxic)
    weights = np.append(np.zeros(len(words)), -2.0)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        scores = np.bincount(row, weights[column], minlength=len(is_toxic)) + weights[-1]
        chance = _sigmoid(scores)
        loss_if_clean = np.logaddexp(0, scores)
        clean_risk = loss_if_clean[~is_toxic].mean() - prior * loss_if_clean[is_toxic].mean()
        towards_clean = np.where(is_toxic, -prior * chance / len(toxic), chance / len(unlabelled))
        towards_toxic = np.where(is_toxic, -prior * (1 - chance) / len(toxic), 0)
        # A negative estimate of the clean risk means overfitting: step back from it.
        slope = towards_toxic + towards_clean if clean_risk >= 0 else -towards_clean
        gradient = np.append(np.bincount(column, slope[row], minlength=len(words)) + DECAY * weights[:-1], slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Classifier(words, weights[:-1], float(weights[-1]))


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            words, rows = find_words(chunk), chunk.last - chunk.first
            cuts = bounds(words.row, rows)
            sets = [np.unique(words.hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            starts = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
            yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(chunk.first, rows), list_column(
                np.concatenate(sets).view(np.int64), starts)], names=["toxic", "words"])


def _places(telling: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for words in batch.column("words"):
                own = words.values.to_numpy(zero_copy_only=False).view(np.uint64)
                held.append(np.flatnonzero(np.isin(telling, own, assume_unique=True)).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(held, type=pa.binary())], names=["toxic", "places"])

    return places


def train_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on at most MOST_TOXIC confirmed examples and about MOST_UNLABELLED other documents.

    Both are drawn by a hash of doc_id from documents that aren't held out.
    The prior is the toxic share of labels on such documents.  Without toxic
    examples every text gets the prior as its score.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.where(~held_out()).select("doc_id", F.col("toxic") == 1).toDF("doc_id", "toxic")
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    draw = F.pmod(F.xxhash64("doc_id", F.lit(_SEED)), F.lit(1 << 40)) / float(1 << 40)
    toxic = labels.where("toxic").select("doc_id").distinct().orderBy(draw, "doc_id").limit(MOST_TOXIC)
    share = MOST_UNLABELLED / max(docs.count(), 1)
    chosen = docs.where(~held_out()).select("doc_id", "text").join(
        F.broadcast(toxic.withColumn("toxic", F.lit(True))), "doc_id", "left").where(F.col("toxic") | (draw < share))
    sets = chosen.select(F.coalesce("toxic", F.lit(False)).alias("toxic"), "text").mapInArrow(
        _word_sets, "toxic boolean, words array<long>").checkpoint()
    count = {row.toxic: row["count"] for row in sets.groupBy("toxic").count().collect()}
    n_toxic, n_other = count.get(True, 0), count.get(False, 0)
    words = sets.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("toxic").alias("held"), ((F.count_if(~F.col("toxic")) + 0.5) / (n_other + 1)).alias("share"))
    expected = F.col("share") * n_toxic
    telling = words.where((F.col("held") - expected) / F.sqrt(expected + 1) >= SIGNIFICANT).select("word").collect()
    telling = np.sort(np.array([row.word for row in telling], dtype=np.int64).view(np.uint64))
    examples: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for row in sets.mapInArrow(_places(telling), "toxic boolean, places binary").collect():
        examples[row.toxic].append(np.frombuffer(row.places, dtype="<i4"))
    return fit(telling, examples[True], examples[False], prior)


def _score(model: Classifier) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for chunk in chunks(batch.column("text")):
                words, total = find_words(chunk), np.full(chunk.last - chunk.first, model.bias)
                if len(model.words):
                    place = np.minimum(np.searchsorted(model.words, words.hashes), len(model.words) - 1)
                    known = model.words[place] == words.hashes
                    pairs = np.unique(words.row[known] * len(model.words) + place[known])
                    total += np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], len(total))
                scores.append(_sigmoid(total))
            columns = [batch.column(n) for n in batch.schema.names if n != "score"]
            names = [n for n in batch.schema.names if n != "score"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(scores))], names=[*names, "score"])

    return score


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """docs plus score, 0 to 1; a text without words (NULL, empty) gets the score of one without telling words.

    An input column named score is replaced.
    """
    docs, schema = with_columns(docs, [T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(_score(model), schema)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs without those that a classifier trained on them finds toxic; a column named score is lost."""
    scored = score_toxicity(docs, train_classifier(docs, labels))
    return scored.where(F.col("score") < THRESHOLD).drop("score")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, and the decision at the threshold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, train_classifier(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
