"""Groups of near-duplicate documents by weighted MinHash.

The weight of a shingle (five consecutive words) is how often a document
holds it.  A BagMinHash signature takes, for each of its slots, the first
point of Poisson processes that belong to a shingle and a range of weights;
two signatures agree in a slot with the probability of the documents' weighted
Jaccard similarity.  Documents that agree in a band of slots meet in a bucket,
where the exact overlap of two shingle multisets decides.  First each document
is compared with its most similar partners there, which joins most of a group;
then with all others whose signatures allow a link and that it isn't joined to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnlens.llm.components import connected_components
from returnlens.llm.words import Chunk, Words, bounds, chunks, find_words, list_column, mix
from returnlens.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 16, 4
PARTNERS = 3
BUCKET_ROWS = 1024

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(2**32 - 1)
_NO_POINT = np.uint64(2**64 - 1)
_SHINGLE = 48
_SLOTS = BANDS * BAND_SLOTS
_LEAST_AGREEING = _SLOTS * SIMILARITY - 3.5 * (_SLOTS * SIMILARITY * (1 - SIMILARITY)) ** 0.5
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD], dtype=np.uint64)


def shingles(words: Words, rows: int, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted (row, shingle hash) with repeats; a text of fewer words, but not none, is one shingle."""
    cuts = bounds(words.row, rows)
    count = np.diff(cuts)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    row = np.repeat(np.arange(rows), np.where(count > 0, np.maximum(count - size + 1, 1), 0))
    made = np.diff(np.searchsorted(row, np.arange(rows + 1)))
    at = np.repeat(cuts[:-1] - np.concatenate([[0], np.cumsum(made)[:-1]]), made) + np.arange(len(row))
    hashes = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        inside = at + k < cuts[row + 1]
        hashes += np.where(inside, padded[at + k] + _STEP, np.uint64(0)) * _ODD[k % len(_ODD)]
        hashes = mix(hashes) if k % len(_ODD) == len(_ODD) - 1 else hashes
    keys = (row.astype(np.uint64) << np.uint64(_SHINGLE)) | (mix(hashes) >> np.uint64(64 - _SHINGLE))
    keys.sort()
    return (keys >> np.uint64(_SHINGLE)).astype(np.int64), keys & np.uint64((1 << _SHINGLE) - 1)


def bag_signatures(row: np.ndarray, shingle: np.ndarray, rows: int, slots: int) -> np.ndarray:
    """A signature of ``slots`` 32-bit values per row; rows without shingles hold zeros.

    Weights are split into the ranges [0,1), [1,2), [2,4), [4,8), ...  Each
    (shingle, range) has a Poisson process with a rate of the range's length.
    A point has a time, a slot and a unit of weight within the range; it counts
    for documents that hold more than this weight.  Only points up to a time by
    which all slots are likely taken are made; rows where one stays open
    go on with twice the time.
    """
    new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(shingle) != 0)])) if len(row) else []
    weight = np.diff(np.concatenate([new, [len(row)]])).astype(np.int64)
    row, shingle = row[new], shingle[new]
    total = np.maximum(np.bincount(row, weights=weight, minlength=rows), 1)
    until = slots * (np.log(slots) + 3) / total
    signature = np.zeros((rows, slots), dtype=np.uint32)
    open_ = np.zeros(rows, dtype=bool)
    open_[row] = True
    while open_.any():
        use = open_[row]
        best = np.full(rows * slots, _NO_POINT)  # time in the upper half, the point's value in the lower
        for level in range(int(weight.max()).bit_length() + 1):
            low = (1 << level) >> 1
            length = max(low, 1)
            part = np.flatnonzero(use & (weight > low)) if level else np.flatnonzero(use)
            last, place, time = until[row[part]], row[part] * slots, np.zeros(len(part))
            state = mix(shingle[part] + _ODD[3] + np.uint64(level))
            while len(part):
                state = mix(state + _STEP)
                time = time - np.log(((state >> np.uint64(32)).astype(np.float64) + 0.5) / 2.0**32) / length
                live = np.flatnonzero(time <= last)
                part, last, place, time, state = part[live], last[live], place[live], time[live], state[live]
                slot = place + (state % np.uint64(slots)).astype(np.int64)
                point = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
                point |= (state & _LOW_HALF) // np.uint64(slots)
                if length > 1:
                    unit = low + (mix(state ^ _ODD[1]) % np.uint64(length)).astype(np.int64)
                    counts = unit < weight[part]
                    slot, point = slot[counts], point[counts]
                np.minimum.at(best, slot, point)
        full = (best.reshape(rows, slots) != _NO_POINT).all(axis=1) & open_
        signature[full] = (best.reshape(rows, slots)[full] & _LOW_HALF).astype(np.uint32)
        open_ &= ~full
        until = until * 2
    return signature


def _sketch_chunk(chunk: Chunk) -> dict[str, pa.Array]:
    words, rows, slots = find_words(chunk), chunk.last - chunk.first, BANDS * BAND_SLOTS
    cuts = bounds(words.row, rows)
    place = np.arange(len(words.row)) - cuts[words.row]
    sums = np.zeros(len(words.row) + 1, dtype=np.uint64)
    np.cumsum(mix(words.hashes + place.astype(np.uint64) * _STEP), out=sums[1:])
    signature = bag_signatures(*shingles(words, rows), rows, slots)
    bands = np.zeros((rows, BANDS), dtype=np.uint64)
    for k in range(BAND_SLOTS):
        bands = mix(bands + signature[:, k::BAND_SLOTS] + _ODD[k % len(_ODD)])
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64) * _STEP)
    empty = cuts[:-1] == cuts[1:]
    raw = np.ascontiguousarray(signature.astype(np.uint8)).tobytes()
    return {"content": pa.array((sums[cuts[1:]] - sums[cuts[:-1]]).view(np.int64), mask=empty),
            "sketch": pa.array([raw[k * slots:(k + 1) * slots] for k in range(rows)], type=pa.binary()),
            "bands": list_column(bands.ravel().view(np.int64), np.arange(rows + 1) * BANDS)}


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            made = _sketch_chunk(chunk)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n).slice(chunk.first, chunk.last - chunk.first) for n in ("doc_id", "node")), *made.values()],
                names=["doc_id", "node", *made])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle multiset of each text as a set: the k-th repeat of a shingle has its own value."""
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            rows = chunk.last - chunk.first
            row, shingle = shingles(find_words(chunk), rows)
            new = np.concatenate([[True], (np.diff(row) != 0) | (np.diff(shingle) != 0)]) if len(row) else row > 0
            repeat = np.arange(len(row)) - np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
            values = (mix(shingle + repeat.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(chunk.first, rows), list_column(values.view(np.int32), bounds(row, rows))],
                names=["node", "parts"])


def _signatures(members: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(b"".join(members.values.field("sketch").to_pylist()), np.uint8).reshape(-1, _SLOTS)


def _centrality(sketch: np.ndarray) -> np.ndarray:
    """How many slots each signature shares with all of them on average."""
    shared = sum(np.bincount(slot, minlength=256)[slot] for slot in sketch.T)
    return shared / len(sketch)


def _central(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most central document of each block."""
    for batch in batches:
        best = []
        for members in batch.column("members"):
            centrality = _centrality(_signatures(members))
            place = int(np.argmax(centrality))
            best.append({"centrality": float(centrality[place]), **members[place].as_py()})
        names = ("centrality", "node", "sketch")
        types = (pa.float64(), pa.int64(), pa.binary())
        columns = [pa.array([row[name] for row in best], type=kind) for name, kind in zip(names, types)]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("blocks"), *columns], names=["key", "blocks", *names])


def _most_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (u > v) of each document in a block with the few most similar ones and the most central one."""
    for batch in batches:
        pairs = []
        for members in batch.column("members"):
            nodes, sketch = members.values.field("node").to_numpy(zero_copy_only=False), _signatures(members)
            central = np.argmax(_centrality(sketch))
            for a in range(0, len(nodes), 256):
                agree = (sketch[a:a + 256, None, :] == sketch[None, :, :]).sum(axis=2)
                agree[np.arange(len(agree)), np.arange(a, a + len(agree))] = -1
                best = np.argsort(-agree, axis=1, kind="stable")[:, :PARTNERS]
                best = np.column_stack([best, np.full(len(best), central)])
                own = np.arange(len(agree))[:, None]
                mine, other = np.nonzero(agree[own, best] >= _LEAST_AGREEING)
                pairs.append(np.stack([nodes[a + mine], nodes[best[mine, other]]]))
        both = np.concatenate([*pairs, np.zeros((2, 0), dtype=np.int64)], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(both.max(axis=0)), pa.array(both.min(axis=0))], names=["u", "v"])


def _similar(own: np.ndarray, others: pa.ListArray) -> np.ndarray:
    """Which of the other shingle sets are similar enough to this one."""
    size = others.value_lengths().to_numpy(zero_copy_only=False)
    common = np.isin(others.flatten().to_numpy(zero_copy_only=False), own)
    common = np.bincount(np.repeat(np.arange(len(size)), size), common, minlength=len(size))
    return common >= SIMILARITY * (len(own) + size - common)


_MEMBER = {"node": pa.int64(), "group": pa.int64(), "block": pa.int64(), "sketch": pa.binary()}


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of a block or two that have a possible partner in another group, whom they don't meet in an earlier band."""
    for batch in batches:
        for key, low, high, members in zip(*(batch.column(n) for n in ("key", "low", "high", "members"))):
            fields = {n: members.values.field(n) for n in (*_MEMBER, "bands")}
            group, block = (fields[n].to_numpy(zero_copy_only=False) for n in ("group", "block"))
            sketch = _signatures(members)
            bands = fields["bands"].flatten().to_numpy(zero_copy_only=False).reshape(-1, BANDS)
            earlier = bands[:, :int(np.argmax(bands[0] == key.as_py()))]
            meeting = np.zeros(len(group), dtype=bool)
            for a in range(len(group) - 1):
                apart = group[a + 1:] != group[a]
                if low.as_py() != high.as_py():
                    apart &= block[a + 1:] != block[a]
                others = a + 1 + np.flatnonzero(apart)
                others = others[(sketch[others] == sketch[a]).sum(axis=1) >= _LEAST_AGREEING]
                others = others[~(earlier[others] == earlier[a]).any(axis=1)]
                meeting[others] = True
                meeting[a] |= len(others) > 0
            places = pa.array(np.flatnonzero(meeting))
            cell = [pa.array(np.full(len(places), x.as_py(), dtype=np.int64)) for x in (key, low, high)]
            yield pa.RecordBatch.from_arrays([*cell, *(fields[n].take(places) for n in _MEMBER)], names=["key", "low", "high", *_MEMBER])


def _links_between_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (u, v) that join groups within a block of a bucket or between two blocks.

    Every pair in different groups is compared.  Groups that a link joins count
    as one from then on, so there are fewer links than texts.
    """
    for batch in batches:
        links = []
        for low, high, members in zip(*(batch.column(n) for n in ("low", "high", "members"))):
            node, group, block = (members.values.field(n).to_numpy(zero_copy_only=False).copy() for n in ("node", "group", "block"))
            sketch, parts = _signatures(members), members.values.field("parts")
            for a in range(len(node) - 1):
                apart = group[a + 1:] != group[a]
                if low.as_py() != high.as_py():
                    apart &= block[a + 1:] != block[a]
                others = a + 1 + np.flatnonzero(apart)
                others = others[(sketch[others] == sketch[a]).sum(axis=1) >= _LEAST_AGREEING]
                if len(others):
                    others = others[_similar(parts[a].values.to_numpy(zero_copy_only=False), parts.take(pa.array(others)))]
                    joined, first = np.unique(group[others], return_index=True)
                    links += [(node[a], node[other]) for other in others[first]]
                    group[np.isin(group, joined)] = group[a]
        u, v = np.array(links, dtype=np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])


def _row_node() -> Column:
    """The node of a row: a hash of its doc_id and text, so that texts with equal or missing doc_id stay apart."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _shared_buckets(docs: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, node, n) for buckets of n > 1 texts, and (node, sketch, bands, parts) of these texts; all later steps read only them."""
    entries = texts.select("node", F.explode("bands").alias("key"))
    crowded = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = entries.join(crowded, "key").select("key", "node", "n").checkpoint()
    nodes = entries.select("node").distinct()
    parts = docs.select("node", "text").join(nodes, "node", "left_semi").mapInArrow(_shingle_sets, "node long, parts array<int>")
    return entries, texts.select("node", "sketch", "bands").join(parts.dropDuplicates(["node"]), "node").checkpoint()


def _first_pairs(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (u, v) that join most of each group, a few for each text and bucket.

    Large buckets are dealt into blocks of about BUCKET_ROWS texts, anew in
    each band.  All blocks of a bucket also hold its most central text, as
    edited copies are often closer to their origin than to each other.
    """
    entries = entries.withColumn("blocks", F.ceil(F.col("n") / BUCKET_ROWS)).withColumn("block", F.pmod(F.xxhash64("node", "key"), F.col("blocks")))
    entries = entries.join(texts.select("node", "sketch"), "node")
    members = F.collect_set(F.struct("node", "sketch")).alias("members")
    central = entries.where("blocks > 1").groupBy("key", "blocks", "block").agg(members).mapInArrow(
        _central, "key long, blocks long, centrality double, node long, sketch binary")
    central = central.groupBy("key", "blocks").agg(F.max(F.struct("centrality", "node", "sketch")).alias("most")).select(
        "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "most.node", "most.sketch")
    blocks = entries.select(central.columns).unionByName(central).groupBy("key", "block").agg(members).where("size(members) > 1")
    return blocks.select("members").mapInArrow(_most_similar, "u long, v long").where("u != v").distinct()


def _linked(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs whose shingle multisets are similar enough."""
    parts = texts.select("node", "parts")
    common = F.size(F.array_intersect("a.parts", "b.parts"))
    links = pairs.join(parts.alias("a"), F.col("u") == F.col("a.node")).join(parts.alias("b"), F.col("v") == F.col("b.node"))
    return links.where(common >= SIMILARITY * (F.size("a.parts") + F.size("b.parts") - common)).select("u", "v")


def _remaining_links(entries: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (u, v) between texts that share a bucket and aren't in one group yet.

    Buckets within one group need no search.  Of others, every pair of blocks
    of about BUCKET_ROWS texts is compared by itself: first by signatures, then,
    for texts that may have a partner there, by their shingles.
    """
    entries = entries.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    mixed = entries.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    entries = entries.join(mixed, "key").withColumn("blocks", F.ceil(F.col("n") / BUCKET_ROWS)).select(
        "key", "node", "group", "blocks", F.pmod(F.xxhash64("node", "key"), F.col("blocks")).alias("block"))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = ["key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    blocks = entries.join(texts.select("node", "sketch", "bands"), "node").groupBy(cell)
    meeting = blocks.agg(F.collect_list(F.struct(*_MEMBER, "bands")).alias("members")).mapInArrow(
        _meeting, "key long, low long, high long, node long, group long, block long, sketch binary")
    blocks = meeting.join(texts.select("node", "parts"), "node").groupBy("key", "low", "high")
    members = blocks.agg(F.collect_list(F.struct(*_MEMBER, "parts")).alias("members"))
    return members.select("low", "high", "members").mapInArrow(_links_between_groups, "u long, v long")


def _grouped_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, node, group_id, kept) for each row of docs."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", _row_node().alias("node"))
    sketches = docs.mapInArrow(_sketch, "doc_id long, node long, content long, sketch binary, bands array<long>").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "node")).alias("first")
    texts = sketches.where("content is not null").groupBy("content", "sketch").agg(
        first, F.any_value("bands").alias("bands")).withColumn("node", F.col("first.node"))
    entries, candidates = _shared_buckets(docs, texts)
    groups = connected_components(_linked(candidates, _first_pairs(entries, candidates)))
    links = _remaining_links(entries, candidates, groups).unionByName(groups.toDF("u", "v"))
    reached = connected_components(links)
    heads = reached.join(texts.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("head"))
    named = texts.select("content", "sketch", "node", "first").join(
        reached.join(heads, "component").select("node", "head"), "node", "left").select(
        "content", "sketch", F.coalesce("head", "first").alias("head"))
    found = sketches.select("doc_id", "node", "content", "sketch").join(named, ["content", "sketch"], "left")
    return found.select("doc_id", "node", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("group_id"),
                        F.coalesce(F.col("node") == F.col("head.node"), F.lit(True)).alias("kept"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id, kept) for each row of docs (doc_id long, text).

    group_id is the smallest doc_id that a chain of near duplicates reaches,
    NULL if none of them has one; kept marks the row with that id.  Texts with
    equal words are exact copies and enter the search once.  A text without
    words is alone in its group.

    Different texts with one doc_id are grouped each by itself, so two groups
    can have the same group_id.  Where several texts of a group have its
    smallest doc_id, or none has a doc_id, one of them is kept.  Rows equal in
    doc_id and text are marked alike.

    The first comparisons deal buckets of more than about 1,024 different texts
    into blocks of that size, anew in each band; the second ones miss no pair
    of a bucket.
    """
    return _grouped_rows(docs).select("doc_id", "group_id", "kept")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs with one row of each group of near duplicates; rows equal in doc_id and text count once."""
    node, number = "node of the row", "row number within the node"
    copies = _grouped_rows(docs).where("not kept").select(F.col("node").alias(node)).distinct()
    kept = docs.withColumn(node, _row_node()).join(copies, node, "left_anti")
    order = F.row_number().over(Window.partitionBy(node).orderBy(node))
    return kept.withColumn(number, order).where(F.col(number) == 1).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
