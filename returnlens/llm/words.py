"""Words of many texts at once, as numpy arrays.

Tasks get Arrow batches; these helpers cut a batch into chunks of whole
texts with a bounded number of bytes and find all words of a chunk in a few
array passes.  A word is a run of digits, letters a-z (A-Z count as a-z) and
characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_BYTE_VALUES = np.random.default_rng(20250101).integers(0, 2**64, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15 | 1


class Chunk(NamedTuple):
    """Rows first..last-1 of a column: their bytes, and where each text begins (one more than rows)."""
    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One entry per word: 64-bit hash, row within the chunk, byte range within the chunk."""
    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def chunks(column: pa.Array, most_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Whole texts in row order, NULL as empty; a chunk exceeds most_bytes only when one text does."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), rows, first + 60_000)
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
    pa.default_memory_pool().release_unused()  # workers live on between tasks and stages


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, without regard to the case of A-Z; equal bytes have equal hashes."""
    up, down = _powers(1 << max(CHUNK_BYTES - 1, len(data) - 1).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def find_words(chunk: Chunk) -> Words:
    """Every word of a chunk; equal words have equal hashes in any chunk."""
    size = len(chunk.data)
    inside = _IN_WORD[chunk.data]
    edges = chunk.offsets[:-1][chunk.offsets[:-1] < size]
    before = np.empty(size, dtype=bool)
    before[1:] = inside[:-1]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(size, dtype=bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    if not len(start):
        empty = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), empty, empty, empty)
    row = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(np.searchsorted(start, chunk.offsets)))
    return Words(hash_ranges(chunk.data, start, end), row, start, end)


def bounds(row: np.ndarray, rows: int) -> np.ndarray:
    """Where each row's entries begin in an array sorted by row, with the total at the end."""
    return np.searchsorted(row, np.arange(rows + 1))


def with_columns(df: DataFrame, added: list[T.StructField]) -> tuple[DataFrame, T.StructType]:
    """df without columns that the added ones replace (names compare without case), and the joint schema."""
    taken = {f.name.lower() for f in added}
    df = df.select([df[f"`{c.replace('`', '``')}`"] for c in df.columns if c.lower() not in taken])
    return df, T.StructType([*df.schema.fields, *added])


def list_column(values: pa.Array | np.ndarray, starts: np.ndarray) -> pa.Array:
    """A list column from flat values and the rows' starts."""
    return pa.ListArray.from_arrays(pa.array(starts, type=pa.int32()), values)
