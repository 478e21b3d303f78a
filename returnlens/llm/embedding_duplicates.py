"""Near-duplicate embeddings by Euclidean p-stable hashing.

Normalised vectors are projected onto random Gaussian directions and the
projections cut into intervals of equal width.  Vectors that share the
intervals of all directions of one table meet in a bucket and are compared by
exact cosine.  Unit vectors of cosine 0.98 are 0.2 apart and share one interval
with probability 0.90, a table of six with 0.53, and one of twelve tables with
0.9999; closer vectors do so more often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.components import connected_components
from returnlens.llm.words import list_column, mix
from returnlens.session import checkpoint_root

COSINE = 0.98
TABLES, DIRECTIONS, WIDTH = 12, 6, 1.6
BLOCK_ROWS = 512
_SEED = 23


def bucket_keys(units: np.ndarray) -> np.ndarray:
    """The bucket of each unit vector in each table."""
    rng = np.random.default_rng(_SEED)
    directions = rng.standard_normal((units.shape[1], TABLES * DIRECTIONS))
    cells = np.floor((units @ directions) / WIDTH + rng.random(TABLES * DIRECTIONS)).astype(np.int64).view(np.uint64)
    keys = np.tile(mix(np.arange(1, TABLES + 1, dtype=np.uint64)), (len(units), 1))
    for k in range(DIRECTIONS):
        keys = mix(keys + np.uint64(0x9E3779B97F4A7C15) + cells[:, k::DIRECTIONS])
    return keys


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors only, each with a digest that equal vectors of a label share."""
    for batch in batches:
        by_size: dict[int, list[tuple[int, int, np.ndarray]]] = {}
        for vec_id, label, vector in zip(*(batch.column(n) for n in ("vec_id", "label", "embedding"))):
            vector = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
            if len(vector) and np.isfinite(vector).all() and vector.any():
                by_size.setdefault(len(vector), []).append((vec_id.as_py(), label.as_py(), vector))
        for size, rows in by_size.items():
            vectors = np.stack([v for _, _, v in rows])
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            labels = np.array([label for _, label, _ in rows], dtype=np.int64)
            keys = mix(bucket_keys(units) ^ mix(labels.view(np.uint64) * np.uint64(64_000) + np.uint64(size))[:, None])
            digests = [hashlib.sha256(label.tobytes() + v.tobytes()).digest()[:16] for label, (_, _, v) in zip(labels, rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _, _ in rows], type=pa.int64()), pa.array(digests, type=pa.binary()),
                 list_column(units.ravel(), np.arange(len(rows) + 1) * size),
                 list_column(keys.ravel().view(np.int64), np.arange(len(rows) + 1) * TABLES)],
                names=["vec_id", "digest", "unit", "keys"])


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare a block of a bucket with itself or another block.

    Emits per vector how many vectors it links to, counting a pair only in the
    first table in which it meets, and the smallest vector it reaches here.
    """
    for batch in batches:
        made = [np.zeros((3, 0), dtype=np.int64)]
        for key, low, high, members in zip(*(batch.column(n) for n in ("key", "low", "high", "members"))):
            fields = {n: members.values.field(n) for n in ("node", "copies", "block", "unit", "keys")}
            node, copies, block = (fields[n].to_numpy(zero_copy_only=False) for n in ("node", "copies", "block"))
            unit = fields["unit"].flatten().to_numpy(zero_copy_only=False).reshape(len(node), -1)
            keys = fields["keys"].flatten().to_numpy(zero_copy_only=False).reshape(len(node), TABLES)
            linked = unit @ unit.T >= COSINE
            np.fill_diagonal(linked, False)
            if low.as_py() != high.as_py():
                linked &= block[:, None] != block[None, :]
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            table = np.argmax(keys[0] == key.as_py())
            new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
            links = np.bincount(a[new], copies[b[new]], minlength=len(node)).astype(np.int64)
            reached = node.copy()
            while True:
                nearer = reached.copy()
                np.minimum.at(nearer, a, reached[b])
                if (nearer == reached).all():
                    break
                reached = nearer
            some = linked.any(axis=1)
            made.append(np.stack([node[some], links[some], reached[some]]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(made, axis=1)], names=["node", "links", "reached"])


def link_embeddings(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of embeddings (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least
    COSINE.  Vectors that are NULL, zero or hold NULL or non-finite numbers,
    and those without label or vec_id, link with nothing.  Equal vectors are
    compared once and counted as often as they occur.  A bucket of more than
    BLOCK_ROWS different vectors is cut into blocks, and every pair of blocks
    is a group by itself.
    """
    checkpoint_root(embeddings.sparkSession)
    embeddings = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("long"))
    hashed = embeddings.where("vec_id is not null and label is not null and embedding is not null").mapInArrow(
        _hash, "vec_id long, digest binary, unit array<double>, keys array<long>").checkpoint()
    vectors = hashed.groupBy("digest").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"),
                                           F.any_value("unit").alias("unit"), F.any_value("keys").alias("keys"))
    entries = vectors.select("node", F.explode("keys").alias("key"))
    crowded = entries.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    entries = entries.join(crowded, "key").withColumn("block", F.pmod(F.xxhash64("node", "key"), F.col("blocks")))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    entries = entries.join(vectors, "node").groupBy(
        "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    groups = entries.agg(F.collect_list(F.struct("node", "copies", "block", "unit", "keys")).alias("members"))
    found = groups.mapInArrow(_link, "node long, links long, reached long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select(F.col("node").alias("u"), F.col("reached").alias("v")))
    named = vectors.select("digest", "node", "copies").join(links, "node", "left").join(reached, "node", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = hashed.select("vec_id", "digest").distinct().join(named, "digest").drop("digest")
    linked = linked.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return embeddings.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return link_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
