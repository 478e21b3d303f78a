"""Find and remove benchmark passages in training documents.

Each chunk of training text becomes a shard with its own FM-index over word
numbers.  All benchmark phrases are searched backwards through the ranks of a
wavelet matrix at once, their occurrences are located from sampled suffix
positions, and overlapping occurrences merge into spans.

Words that no phrase holds can't be part of a match.  They, and runs of known
words shorter than the shortest phrase, only separate what is indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.llm.words import Chunk, Words, bounds, chunks, find_words, list_column, with_columns

PHRASE_WORDS = 10
BLOCK_BYTES = 32 << 20
SAMPLE_EVERY = 8


class Phrases(NamedTuple):
    """A block of benchmark items cut into windows of consecutive words.

    vocabulary: sorted word hashes; a word's number is its place plus one.
    symbols: one row per distinct window, padded with 0 in front.
    owners: for each window the items that hold it, from owner_start on.
    """
    vocabulary: np.ndarray
    symbols: np.ndarray
    length: np.ndarray
    owners: np.ndarray
    owner_start: np.ndarray
    items: list[str | None]


def cut_phrases(items: list[tuple[str | None, str | None]], size: int = PHRASE_WORDS) -> Phrases:
    """Windows of ``size`` words of every item; a shorter item is one window, one without words none."""
    windows: dict[bytes, set[int]] = {}
    names = sorted({i for i, _ in items}, key=lambda i: (i is None, i or ""))
    number = {name: k for k, name in enumerate(names)}
    hashes = []
    for chunk in chunks(pa.array([text for _, text in items], type=pa.string())):
        words = find_words(chunk)
        cuts = bounds(words.row, chunk.last - chunk.first)
        hashes += [words.hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, dtype=np.uint64)]))
    for (name, _), own in zip(items, hashes):
        symbols = (np.searchsorted(vocabulary, own) + 1).astype(np.int32)
        for k in range(min(len(own), max(1, len(own) - size + 1))):
            windows.setdefault(symbols[k:k + size].tobytes(), set()).add(number[name])
    symbols = np.zeros((len(windows), size), dtype=np.int32)
    length = np.zeros(len(windows), dtype=np.int64)
    for k, raw in enumerate(windows):
        own = np.frombuffer(raw, dtype=np.int32)
        length[k] = len(own)
        symbols[k, size - len(own):] = own
    counts = [len(x) for x in windows.values()]
    owners = np.array([i for x in windows.values() for i in sorted(x)], dtype=np.int64)
    return Phrases(vocabulary, symbols, length, owners, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64), names)


class WaveletMatrix:
    """Ranks of symbols in a sequence: how often a symbol occurs before a position."""

    def __init__(self, sequence: np.ndarray, most: int):
        self.levels = max(1, int(most).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bits = (sequence >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]))
            self.zeros.append(len(bits) - int(bits.sum()))
            sequence = np.concatenate([sequence[bits == 0], sequence[bits == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        start = np.zeros_like(places)
        for k, level in enumerate(reversed(range(self.levels))):
            ones, zeros, bit = self.ones[k], self.zeros[k], (symbols >> level) & 1 == 1
            at, at_start = ones[places], ones[start]
            places = np.where(bit, zeros + at, places - at)
            start = np.where(bit, zeros + at_start, start - at_start)
        return places - start


def suffix_order(ranks: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling."""
    step = 1
    while True:
        following = np.zeros(len(ranks), dtype=np.int64)
        following[:-step or None] = ranks[step:] + 1
        keys = ranks * (len(ranks) + 1) + following
        order = np.argsort(keys, kind="stable")
        changed = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        ranks = np.empty(len(order), dtype=np.int64)
        ranks[order] = changed
        if changed[-1] == len(order) - 1:
            return order
        step *= 2


class FmIndex:
    """Full-text index of a sequence whose symbol 0 separates runs; 0 comes first and last."""

    def __init__(self, sequence: np.ndarray, most: int, every: int = SAMPLE_EVERY):
        gaps = sequence == 0
        # Every separator ranks by itself, so that no comparison of suffixes goes past one.
        ranks = np.where(gaps, np.cumsum(gaps) - 1, sequence + int(gaps.sum()))
        order = suffix_order(np.unique(ranks, return_inverse=True)[1])
        self.last = sequence[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=most + 1))])
        self.tree = WaveletMatrix(self.last, most)
        self.sampled = (order % every == 0) | (self.last == 0)
        self.samples = order[self.sampled]
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix rows that begin with each phrase (one per row of symbols, 0 in front as padding)."""
        low = np.zeros(len(symbols), dtype=np.int64)
        high = np.full(len(symbols), len(self.last), dtype=np.int64)
        open_ = np.arange(len(symbols))
        for column in reversed(range(symbols.shape[1])):
            open_ = open_[(symbols[open_, column] > 0) & (low[open_] < high[open_])]
            wanted = symbols[open_, column].astype(np.int64)
            low[open_] = self.before[wanted] + self.tree.rank(wanted, low[open_])
            high[open_] = self.before[wanted] + self.tree.rank(wanted, high[open_])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Sequence positions of suffix rows: step back until a sampled one."""
        found, steps = np.zeros(len(rows), dtype=np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            done = self.sampled[rows]
            found[open_[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            rows, open_, steps = rows[~done], open_[~done], steps + 1
            symbols = self.last[rows]
            rows = self.before[symbols] + self.tree.rank(symbols, rows)
        return found


def find_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of phrases in a shard: (index of the first word, phrase)."""
    none = np.zeros(0, dtype=np.int64)
    if not len(words.hashes) or not len(phrases.length):
        return none, none
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    known = np.flatnonzero(phrases.vocabulary[place] == words.hashes)
    if not len(known):
        return none, none
    breaks = np.flatnonzero((np.diff(known) != 1) | (np.diff(words.row[known]) != 0)) + 1
    first = np.concatenate([[0], breaks])
    size = np.diff(np.concatenate([first, [len(known)]]))
    run = np.repeat(np.arange(len(size)), size)
    long_enough = size >= phrases.length.min()
    known, run = known[long_enough[run]], (np.cumsum(long_enough) - 1)[run[long_enough[run]]]
    if not len(known):
        return none, none
    at = np.arange(len(known)) + run + 1  # one separator before each run
    sequence = np.zeros(at[-1] + 2, dtype=np.int64)
    sequence[at] = place[known] + 1
    word_at = np.zeros(len(sequence), dtype=np.int64)
    word_at[at] = known
    index = FmIndex(sequence, len(phrases.vocabulary))
    low, high = index.search(phrases.symbols)
    times = high - low
    phrase = np.repeat(np.arange(len(times)), times)
    rows = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(len(phrase))
    return word_at[index.locate(rows)], phrase


def _spans(covered: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each run of covered words within one text."""
    hit = np.flatnonzero(covered)
    new = np.ones(len(hit), dtype=bool)
    new[1:] = (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)
    first = np.flatnonzero(new)
    return hit[first], hit[np.concatenate([first[1:], [len(hit)]]).astype(np.int64) - 1] if len(hit) else hit


def _scan(phrases: Phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add what one block of phrases hits to what earlier blocks hit."""

    def scan_chunk(chunk: Chunk, earlier: pa.Array) -> tuple[np.ndarray, pa.Array, list[list[str | None]]]:
        words, rows = find_words(chunk), chunk.last - chunk.first
        cuts = bounds(words.row, rows)
        at, phrase = find_phrases(words, phrases)
        change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + phrases.length[phrase], -1)
        old = earlier.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        base = np.repeat(cuts[:-1], earlier.value_lengths().to_numpy(zero_copy_only=False))
        np.add.at(change, old[0::2] + base[0::2], 1)
        np.add.at(change, old[1::2] + base[1::2], -1)
        first, last = _spans(np.cumsum(change[:-1]) > 0, words.row)
        spans = np.stack([first - cuts[words.row[first]], last + 1 - cuts[words.row[first]]], axis=1)
        held = np.diff(phrases.owner_start)[phrase]
        owner = np.repeat(phrases.owner_start[phrase] - np.concatenate([[0], np.cumsum(held)[:-1]]), held)
        owner = phrases.owners[owner + np.arange(len(owner))] if len(owner) else owner
        items: list[list[str | None]] = [[] for _ in range(rows)]
        for r, i in np.unique(np.stack([np.repeat(words.row[at], held), owner], axis=1), axis=0):
            items[r].append(phrases.items[i])
        span_start = np.searchsorted(words.row[first], np.arange(rows + 1)) * 2
        return np.diff(cuts), list_column(pa.array(spans.ravel().astype(np.int32)), span_start), items

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            earlier, held = batch.column("hit_words"), batch.column("hit_items").to_pylist()
            counts, spans, items = [np.zeros(0, dtype=np.int64)], [], []
            for chunk in chunks(batch.column("text")):
                n, s, i = scan_chunk(chunk, earlier.slice(chunk.first, chunk.last - chunk.first))
                counts.append(n)
                spans.append(s)
                items += i
            new = {"n_words": pa.array(np.concatenate(counts)),
                   "hit_words": pa.concat_arrays(spans) if spans else earlier,
                   "hit_items": pa.array([a + [x for x in b if x not in a] for a, b in zip(held, items)],
                                         type=pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names=names)

    return scan


def _blocks(benchmark: DataFrame, most_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(text or "") > most_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """docs plus n_words, hit_words and hit_items.

    hit_words holds merged, non-overlapping word ranges (first, one past the
    last, first, ...) that benchmark windows cover; hit_items the distinct ids,
    as text, of the items they come from.  A NULL or empty text has no words
    and no hits; items without words match nothing; repeated items count once;
    an item without id still hits, as a NULL in hit_items.  Input columns with
    the names of the added ones are replaced.

    The benchmark is the query set: it is read in blocks of bounded size, and
    each block is one more pass over the rows within the same tasks.
    """
    docs, schema = with_columns(docs, [
        T.StructField("n_words", T.LongType()), T.StructField("hit_words", T.ArrayType(T.IntegerType())),
        T.StructField("hit_items", T.ArrayType(T.StringType()))])
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<int>"),
                              "hit_items": F.array().cast("array<string>")})
    for block in _blocks(benchmark, block_bytes):
        found = found.mapInArrow(_scan(cut_phrases(block, phrase_words)), schema)
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the bytes from the first to the last word of each hit range out of the text."""
    for batch in batches:
        texts, hits = batch.column("text").to_pylist(), batch.column("hit_words")
        for k in np.flatnonzero(hits.value_lengths().to_numpy(zero_copy_only=False)):
            chunk = next(chunks(pa.array([texts[k]], type=pa.string())))
            words, ranges, kept, at = find_words(chunk), hits[int(k)].as_py(), [], 0
            for first, end in zip(ranges[0::2], ranges[1::2]):
                kept.append(chunk.data[at:words.start[first]].tobytes())
                at = words.end[end - 1]
            texts[k] = b"".join([*kept, chunk.data[at:].tobytes()]).decode()
        names = [n for n in batch.schema.names if n not in ("n_words", "hit_words", "hit_items")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, type=pa.string()) if n == "text" else batch.column(n) for n in names], names=names)


def remove_contamination(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """docs with every benchmark passage cut out of its text; rows without a hit are unchanged."""
    found = find_contamination(docs, benchmark, phrase_words)
    kept = T.StructType([f for f in found.schema if f.name not in ("n_words", "hit_words", "hit_items")])
    return found.mapInArrow(_cut, kept)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = F.expr("aggregate(sequence(1, size(hit_words) div 2), 0L, "
                 "(n, k) -> n + hit_words[2 * k - 1] - hit_words[2 * k - 2])")
    hit = F.when(F.size("hit_words") > 0, hit).otherwise(F.lit(0).cast("long"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array("hit_items")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
