"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern into pre-tokens, which are encoded one by one.  A
minimal perfect hash finds those that are a token as a whole.  The others are
merged from single bytes: a heap holds every pair of neighbours that forms a
token, and the pair of lowest rank is joined first, the leftmost of equal ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.llm.words import mix, with_columns

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 300_000
PART_CHARS = 1 << 19
_BUCKET_KEYS = 2
_BATCH_BYTES = 1 << 20


class PerfectHash:
    """Gives each of n distinct 64-bit keys its own place from 0 to n-1; other keys land anywhere.

    Keys are dealt into small buckets.  From the fullest bucket on, each looks
    for a shift that sends all of its keys to free places; buckets of one key
    take the free places that are left.
    """

    def __init__(self, keys: np.ndarray):
        self.size, self.buckets = len(keys), len(keys) // _BUCKET_KEYS + 1
        self.shift = np.zeros(self.buckets, dtype=np.int64)
        bucket = (keys % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        count, taken = np.diff(cuts), np.zeros(self.size, dtype=bool)
        for b in np.argsort(-count, kind="stable")[:int((count > 1).sum())]:
            own, first, tries = keys[order[cuts[b]:cuts[b + 1]]], 0, 16
            while True:
                places = self._shifted(own[None, :], np.arange(first, first + tries)[:, None])
                ordered = np.sort(places, axis=1)
                fits = ~taken[places].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    break
                first, tries = first + tries, min(tries * 2, 4096)
                if first > 1 << 26:
                    raise ValueError("two keys are equal")
            self.shift[b] = first + int(np.argmax(fits))
            taken[places[np.argmax(fits)]] = True
        self.shift[count == 1] = -1 - np.flatnonzero(~taken)

    def _shifted(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mix(keys + mix(shift.astype(np.uint64) + np.uint64(1))) % np.uint64(self.size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        shift = self.shift[(keys % np.uint64(self.buckets)).astype(np.int64)]
        return np.where(shift < 0, -1 - shift, self._shifted(keys, shift))


def merge_bytes(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of a pre-token that is no token itself."""
    size = len(data)
    after, before = list(range(1, size + 1)), list(range(-1, size))
    heap = [(ranks[data[k:k + 2]], k, k + 2) for k in range(size - 1) if data[k:k + 2] in ranks]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = after[start]
        if middle >= size or middle < 0 or after[middle] != end:
            continue  # one of the two was joined to another neighbour
        after[start], after[middle], before[end] = end, -1, start
        for first, last in ((before[start], end), (start, after[end] if end < size else -1)):
            if first >= 0 and last >= 0 and (rank := ranks.get(data[first:last])) is not None:
                heappush(heap, (rank, first, last))
    tokens, start = [], 0
    while start < size:
        tokens.append(ranks[data[start:after[start]]])
        start = after[start]
    return tokens


class BytePairEncoder:
    """The encoder of a vocabulary of byte strings by rank, which holds every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.cut = regex.compile(r"(?<=\S)(?=\s)").search
        pieces = list(ranks)
        keys = self._keys(pieces)
        self.whole = PerfectHash(keys)
        self.pieces: list[bytes] = [b""] * len(pieces)
        for place, piece in zip(self.whole.places(keys).tolist(), pieces):
            self.pieces[place] = piece
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _keys(pieces: list[bytes]) -> np.ndarray:
        """Python's own hashes, which hold within one process."""
        return np.fromiter(map(hash, pieces), dtype=np.int64, count=len(pieces)).view(np.uint64)

    def _learn(self, new: list[str]) -> None:
        pieces = [piece.encode() for piece in new]
        for text, piece, place in zip(new, pieces, self.whole.places(self._keys(pieces)).tolist()):
            tokens = [self.ranks[piece]] if self.pieces[place] == piece else merge_bytes(piece, self.ranks)
            self.known[text] = np.array(tokens, dtype="<u4").tobytes()

    def _parts(self, text: str) -> Iterator[str]:
        """A long text in parts; no pre-token goes from other characters on into white space."""
        start = 0
        while len(text) - start > PART_CHARS and (place := self.cut(text, start + PART_CHARS)):
            yield text[start:place.start()]
            start = place.start()
        yield text[start:]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        made = []
        for part in self._parts(text):
            pieces = self.split(part)
            if len(self.known) > CACHED_PIECES:
                self.known.clear()
            if new := [p for p in set(pieces) if p not in self.known]:
                self._learn(new)
            made.append(b"".join(map(self.known.__getitem__, pieces)))
        return b"".join(made)


@lru_cache(maxsize=2)
def read_ranks(file: str) -> dict[bytes, int]:
    """Ranks by token: one token per line, as base64 text, and its rank."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


@lru_cache(maxsize=2)
def load_encoder(file: str) -> BytePairEncoder:
    return BytePairEncoder(read_ranks(file))


def _mapped(column: str, added: str, make: Callable[[], Callable[[pa.Scalar], bytes]]
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds a binary column; batches leave in slices of a bounded size, as texts are long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = make()
        for batch in batches:
            names = [n for n in batch.schema.names if n != added]
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(size // _BATCH_BYTES, append=-1))
            for first, last in zip([0, *(cuts[:-1] + 1)], cuts + 1):
                part = batch.slice(first, last - first)
                made = pa.array([value(v) for v in part.column(column)], type=pa.binary())
                yield pa.RecordBatch.from_arrays([*map(part.column, names), made], names=[*names, added])

    return run


def encode_texts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """docs (text, ...) plus token_ids: little-endian 32-bit integers in one binary value.

    A missing or empty text has no ids.  Strings that look like special tokens
    are ordinary text.  Rows are encoded one by one, so repeated ones get equal
    ids; an empty table stays empty.  An input column token_ids is replaced.
    Texts of any length are encoded whole; memory grows with the longest one.
    """
    docs, schema = with_columns(docs, [T.StructField("token_ids", T.BinaryType())])

    def make() -> Callable[[pa.Scalar], bytes]:
        encoder = load_encoder(vocabulary_file)
        return lambda text: encoder.encode(text.as_py() or "")

    return docs.mapInArrow(_mapped("text", "token_ids", make), schema)


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """encoded (token_ids, ...) plus decoded: the bytes that the ids stand for, none for missing ids.

    An id outside the vocabulary fails the job.  An input column decoded is replaced.
    """
    encoded, schema = with_columns(encoded, [T.StructField("decoded", T.BinaryType())])

    def make() -> Callable[[pa.Scalar], bytes]:
        token = {rank: piece for piece, rank in read_ranks(vocabulary_file).items()}.__getitem__
        return lambda ids: b"".join(map(token, np.frombuffer(ids.as_py() or b"", dtype="<u4").tolist()))

    return encoded.mapInArrow(_mapped("token_ids", "decoded", make), schema)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length and checksum of every document's token ids, and the checksum of what they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, file).select("doc_id", "token_ids")
    return decode_ids(encoded, file).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
