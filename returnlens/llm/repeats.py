"""Find stretches of text that repeat themselves, and collapse them.

A run is a stretch of consecutive words in which words one period apart are
equal and which can't grow on either side.  For every period p, places 2p apart
are compared with the ones p behind them; a run of at least four periods covers
one of these places with room to spare, and two common-prefix queries from there
give its ends.  The queries are answered by a difference cover: of every 7
places, 3 are sampled so that any two places reach samples after the same few
steps.  Only sampled suffixes are sorted, and the common prefix of two of them
is a range minimum over neighbours in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.llm.words import chunks, with_columns

LEAST_PERIODS, LEAST_WORDS = 4, 6
GRID_PLACES = 1 << 20
_COVER, _CYCLE = (0, 1, 3), 7
_STEPS = np.array([[next(d for d in range(_CYCLE) if (a + d) % _CYCLE in _COVER and (b + d) % _CYCLE in _COVER)
                    for b in range(_CYCLE)] for a in range(_CYCLE)])
_RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def _names(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Numbers from 1 on that order pairs of numbers below 2**31; equal pairs have equal numbers."""
    return np.unique(first.astype(np.int64) << 31 | then, return_inverse=True)[1].astype(np.int64) + 1


class CommonPrefixes:
    """How many words from two places on are equal, for any two places of a sequence of numbers from 0 on."""

    def __init__(self, words: np.ndarray):
        size = len(words)
        self.words = np.concatenate([words.astype(np.int64) + 1, np.zeros(2 * _CYCLE, dtype=np.int64)])
        place = np.arange(size)
        place = place[np.isin(place % _CYCLE, _COVER)]
        rank = self.words[place]
        for k in range(1, _CYCLE):
            rank = _names(rank, self.words[place + k])
        levels, reach = [], _CYCLE  # rank orders suffixes by their first `reach` words
        at = np.zeros(size + _CYCLE, dtype=np.int64)
        while True:
            at[place] = rank
            levels.append((reach, at.copy()))
            if reach >= size or rank.max() == len(place):
                break
            rank = _names(rank, at[np.minimum(place + reach, size)])
            reach *= 2
        order = place[np.argsort(rank)]
        self.position = np.zeros(size + _CYCLE, dtype=np.int64)
        self.position[order] = np.arange(len(order))
        a, b = order[:-1], order[1:]
        common = np.zeros(len(a), dtype=np.int64)
        for reach, at in reversed(levels):
            first = at[np.minimum(a + common, size)]
            common += np.where((first > 0) & (first == at[np.minimum(b + common, size)]), reach, 0)
        common += self._compare(a + common, b + common, np.full(len(a), _CYCLE))
        self.minima = [common]
        while 2 << (len(self.minima) - 1) <= len(common):
            half, last = 1 << (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from a and b on, up to a few."""
        equal, open_ = np.zeros(len(a), dtype=np.int64), np.flatnonzero(most > 0)
        while len(open_):
            step = equal[open_]
            first = self.words[a[open_] + step]
            open_ = open_[(first > 0) & (first == self.words[b[open_] + step])]
            equal[open_] += 1
            open_ = open_[equal[open_] < most[open_]]
        return equal

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places; a place may lie right behind the last word."""
        steps = _STEPS[a % _CYCLE, b % _CYCLE]
        equal = self._compare(a, b, steps)
        far = np.flatnonzero((equal == steps) & (np.maximum(a, b) + steps < len(self.position) - _CYCLE))
        low, high = np.sort([self.position[a[far] + steps[far]], self.position[b[far] + steps[far]]], axis=0)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            own = np.flatnonzero(level == k)
            row = self.minima[k]
            equal[far[own]] += np.minimum(row[low[own]], row[high[own] - (1 << k)])
        return equal


def _grid(first: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place, period) for places two periods apart, in parts of bounded size."""
    periods = np.where(size >= LEAST_WORDS, size // LEAST_PERIODS, 0)
    text = np.repeat(np.arange(len(size)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    count = (size[text] - period - 1) // (2 * period) + 1
    part = np.cumsum(count) // GRID_PLACES
    for k in np.unique(part):
        own = slice(*np.searchsorted(part, [k, k + 1]))
        n, p, t = count[own], period[own], text[own]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        p, t = np.repeat(p, n), np.repeat(t, n)
        yield t, first[t] + 2 * p * step, p


def find_runs(words: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs, in this order, for texts words[cuts[k]:cuts[k + 1]].

    A run is LEAST_PERIODS of its smallest periods long and LEAST_WORDS words at least.
    """
    first, size = cuts[:-1], np.diff(cuts)
    padded = np.concatenate([words, np.full(2, -1)])
    hits = [np.zeros((3, 0), dtype=np.int64)]
    for text, place, period in _grid(first, size):
        # the first of these places within a run has this many equal words behind it
        needed, k = np.maximum(LEAST_PERIODS * period, LEAST_WORDS) - 3 * period + 1, 0
        while len(text) and k < 2 * _CYCLE:
            here = np.minimum(place + k, len(words))
            keep = (k >= needed) | (padded[here] == padded[np.minimum(here + period, len(words) + 1)])
            text, place, period, needed, k = text[keep], place[keep], period[keep], needed[keep], k + 1
        hits.append(np.stack([text, place, period]))
    text, place, period = np.concatenate(hits, axis=1)
    if not len(text):
        return text, place, place, period
    # only texts with hits are sorted, one behind the other
    own = np.unique(text)
    moved = np.zeros(len(size), dtype=np.int64)
    moved[own] = first[own] - (np.cumsum(size[own]) - size[own])
    chosen = np.repeat(first[own] - (np.cumsum(size[own]) - size[own]), size[own]) + np.arange(size[own].sum())
    there, words = place - moved[text], np.unique(words[chosen], return_inverse=True)[1]
    ahead = np.minimum(CommonPrefixes(words).common(there, there + period), first[text] + size[text] - place - period)
    back = CommonPrefixes(words[::-1]).common(len(words) - there, len(words) - there - period)
    back = np.minimum(back, place - first[text])
    start, length = place - back - first[text], back + ahead + period
    found = length >= np.maximum(LEAST_PERIODS * period, LEAST_WORDS)
    text, start, length, period = (x[found] for x in (text, start, length, period))
    order = np.lexsort([period, length, start, text])
    text, start, length, period = (x[order] for x in (text, start, length, period))
    # a multiple of a run's smallest period finds the same stretch
    new = np.concatenate([[True], (np.diff(text) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)])[:len(text)]
    text, start, length, period = (x[new] for x in (text, start, length, period))
    order = np.lexsort([period, start, text])
    return text[order], start[order], length[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    added = ("n_words", "runs", "collapsed")
    for batch in batches:
        names = [n for n in batch.schema.names if n not in added]
        texts = pc.fill_null(batch.column("text"), "")
        for chunk in chunks(texts):
            split = pc.ascii_split_whitespace(texts.slice(chunk.first, chunk.last - chunk.first))
            words, ends = split.flatten(), np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False))
            real = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False) > 0)])
            cuts = real[np.concatenate([[0], ends])].astype(np.int64)
            words = words.filter(pc.greater(pc.binary_length(words), 0))
            text, start, length, period = find_runs(words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64), cuts)
            depth = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(depth, cuts[text] + start + period, 1)
            np.add.at(depth, cuts[text] + start + length, -1)
            kept = np.cumsum(depth)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(kept)])[cuts]
            lists = pa.ListArray.from_arrays(pa.array(left, type=pa.int32()), words.filter(pa.array(kept)))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], fields=[pa.field(n, pa.int64()) for n in _RUN.names])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(cuts))), type=pa.int32()), runs)
            part = batch.slice(chunk.first, chunk.last - chunk.first)
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, names), pa.array(np.diff(cuts)), runs, pc.binary_join(lists, " ")], names=[*names, *added])


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """docs (text, ...) plus n_words, runs and collapsed.

    runs lists (start, length, period) in words from 0 on, by start, then
    period.  collapsed is the text without words that any run holds after its
    first period, the rest joined by single spaces.  Words lie between white
    space and are compared exactly.  A missing or empty text has no words, no
    runs and an empty collapsed text; repeated rows are treated alike; input
    columns with the added names are replaced.  Texts are searched whole, so
    memory grows with the longest one.
    """
    docs, schema = with_columns(docs, [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(_RUN)),
                                       T.StructField("collapsed", T.StringType())])
    return docs.mapInArrow(_collapse, schema)


def summarize_repeats(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text): the number of runs, the longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period; exponent_milli is its length in thousandths of its period.
    """
    found = collapse_repeats(docs.select("doc_id", "text")).withColumn("longest", F.expr(
        "array_max(transform(runs, r -> struct(r.length, -r.start AS place, -r.period AS step)))"))
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.place")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.step")).alias("period"), F.expr("1000 * longest.length div -longest.step").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
