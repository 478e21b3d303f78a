"""Token ids of documents in compressed binary files.

A file holds blocks of a fixed number of ids.  Each block is transposed, so
that bytes (or bits) of equal weight lie together, and each such plane is
compressed by itself.  An index at the end of the file says where every plane
ends and how many ids each document has:

    plane, plane, ... , line feed       one row per block
    index, its size (8 bytes), b"IDPLANES", line feed
"""

from __future__ import annotations

import io
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnlens.llm.byte_files import read_byte_files, write_byte_files
from returnlens.llm.words import chunks, list_column
from returnlens.session import work_dir

BLOCK_IDS = 1 << 16
FILE_TEXT_BYTES = 32 << 20
ENCODED_BYTES = 2 << 20
CACHED_WORDS, LEARNED_AT_ONCE = 500_000, 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
_MAGIC = b"IDPLANES"
_BEFORE_SIGN = r"([A-Za-z0-9])([.,!?#$%&*])"


def transpose(ids: np.ndarray, bits: bool = False) -> np.ndarray:
    """The planes of a block of ids, one per row: 4 of bytes or 32 of bits, lowest first."""
    parts = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(parts, axis=1, bitorder="little").T, axis=1) if bits else parts.T


def restore(planes: np.ndarray, count: int) -> np.ndarray:
    """The ids of a block of ``count`` from its planes."""
    if len(planes) == 32:
        planes = np.packbits(np.unpackbits(planes, axis=1, count=count).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class WordEncoder:
    """Encodes texts by their distinct words between white space.

    Holds for tokenizers that drop white space and never join what it parts,
    nor an ASCII letter or digit with a sign behind it; such signs count as
    words of their own.  Other letters stay with their signs, as normalization
    can turn them into a letter and a combining mark, which joins the sign.
    Known words are kept up to a bound, then looked up anew.
    """

    def __init__(self, file: str, end_id: int):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.end_id = Tokenizer.from_file(file), end_id
        self._forget()

    def _forget(self) -> None:
        """Know only the empty word and, as a space, which no word is, the end of a text."""
        self.words = pa.array(["", " "])
        self.ids = pa.array([[], [self.end_id]], type=pa.list_(pa.uint32()))

    def _learn(self, new: pa.StringArray) -> None:
        """Encode new words, a few thousand at a time, as the tokenizer's results take much memory."""
        ids, sizes = [], []
        for start in range(0, len(new), LEARNED_AT_ONCE):
            part = new.slice(start, LEARNED_AT_ONCE).to_pylist()
            made = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, made), dtype=np.int64, count=len(made)))
            ids.append(np.fromiter(chain.from_iterable(made), dtype=np.uint32, count=int(sizes[-1].sum())))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, list_column(np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by the end id, and how many each text has."""
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), _BEFORE_SIGN, r"\1 \2")
        split = pc.ascii_split_whitespace(apart)
        coded = split.flatten().dictionary_encode()
        if len(self.words) > CACHED_WORDS:
            self._forget()
        known = pc.index_in(coded.dictionary, value_set=self.words)
        place = pc.fill_null(known, 0).to_numpy(zero_copy_only=False).copy()
        if known.null_count:
            place[known.is_null().to_numpy(zero_copy_only=False)] = np.arange(known.null_count) + len(self.words)
            self._learn(coded.dictionary.filter(known.is_null()))
        ends = np.cumsum(split.value_lengths().to_numpy())
        found = self.ids.take(pa.array(np.insert(place[coded.indices.to_numpy()], ends, 1)))
        stop = np.cumsum(found.value_lengths().to_numpy(), dtype=np.int64)[ends + np.arange(len(ends))]
        return found.flatten().to_numpy(), np.diff(np.concatenate([[0], stop]))


@lru_cache(maxsize=2)
def load_encoder(file: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks that a worker runs."""
    return WordEncoder(file, end_id)


class FileWriter:
    """Cuts a stream of ids into blocks and remembers the index."""

    def __init__(self, bits: bool, level: int = 3):
        self.bits, self.compress = bits, zstandard.ZstdCompressor(level=level).compress
        self.rest, self.at = np.zeros(0, dtype="<u4"), 0
        self.counts, self.ends, self.documents, self.lengths = [], [], [], []

    def blocks(self, ids: np.ndarray, last: bool = False) -> Iterator[bytes]:
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) if last else len(ids) - len(ids) % BLOCK_IDS
        for first in range(0, whole, BLOCK_IDS):
            block = ids[first:min(first + BLOCK_IDS, whole)]
            planes = [self.compress(p.tobytes()) for p in transpose(block, self.bits)]
            self.ends.append(self.at + np.cumsum([len(p) for p in planes]))
            self.at = int(self.ends[-1][-1]) + 1
            self.counts.append(len(block))
            yield b"".join(planes)
        self.rest = ids[whole:]

    def index(self) -> bytes:
        names = np.concatenate([n.to_numpy(zero_copy_only=False) for n in self.documents])
        out = io.BytesIO()
        np.savez(out, counts=np.array(self.counts), ends=np.array(self.ends), lengths=np.concatenate(self.lengths),
                 documents=np.nan_to_num(names).astype(np.int64) if names.dtype.kind == "f" else names,
                 nameless=np.concatenate([n.is_null().to_numpy(zero_copy_only=False) for n in self.documents]))
        made = self.compress(out.getvalue())
        return made + len(made).to_bytes(8, "little") + _MAGIC


def read_index(content: bytes) -> dict[str, np.ndarray]:
    """The index of a file: ids per block, ends of its planes, ids per document, doc_id, and whether doc_id is missing."""
    if content[-9:-1] != _MAGIC:
        raise ValueError("not a token file")
    size = int.from_bytes(content[-17:-9], "little")
    return dict(np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(content[-17 - size:-17]))))


def read_blocks(content: bytes, index: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
    """The ids of a file, one block at a time."""
    expand, start = zstandard.ZstdDecompressor().decompress, 0
    for count, ends in zip(index["counts"].tolist(), index["ends"].tolist()):
        starts, start = [start, *ends[:-1]], ends[-1] + 1
        yield restore(np.stack([np.frombuffer(expand(content[a:b]), dtype=np.uint8) for a, b in zip(starts, ends)]), count)


def checksums(blocks: Iterator[np.ndarray], lengths: list[int]) -> Iterator[int]:
    """The crc32 of each document's ids; documents may begin and end anywhere in a block."""
    block, at = np.zeros(0, dtype="<u4"), 0
    for missing in lengths:
        total = 0
        while missing:
            if at == len(block):
                block, at = next(blocks), 0
            part = block[at:at + missing]
            total, at, missing = zlib.crc32(part, total), at + len(part), missing - len(part)
        yield total


def _encode(file: str, end_id: int, bits: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = load_encoder(file, end_id), FileWriter(bits)

        def rows(pieces: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
            for piece in pieces:
                yield pa.RecordBatch.from_arrays([pa.array([piece], type=pa.binary())], names=["piece"])

        for batch in batches:
            for chunk in chunks(batch.column("text"), ENCODED_BYTES):
                part = batch.slice(chunk.first, chunk.last - chunk.first)
                ids, lengths = encoder.encode(part.column("text"))
                writer.documents.append(part.column("doc_id"))
                writer.lengths.append(lengths)
                yield from rows(writer.blocks(ids))
        if writer.documents:
            yield from rows(writer.blocks(np.zeros(0, dtype="<u4"), last=True))
            yield from rows(iter([writer.index()]))

    return encode


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                      bits: bool = False) -> None:
    """Encode docs (doc_id, text) into files below folder, in ascending order of doc_id across files.

    A missing text is empty and gives the end id alone; rows without doc_id
    come first; rows with equal doc_id are ordered by a hash of their text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    size = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    files = max(size // FILE_TEXT_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism)
    ordered = docs.repartitionByRange(int(files), "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    write_byte_files(ordered.select("doc_id", "text").mapInArrow(_encode(tokenizer_file, end_id, bits), "piece binary"), folder)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
            content = memoryview(content.as_buffer())
            index = read_index(content)
            lengths = index["lengths"]
            sums = list(checksums(read_blocks(content, index), lengths.tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(lengths), file, dtype=np.int32)), pa.array(index["documents"], mask=index["nameless"]),
                 pa.array(np.cumsum(lengths) - lengths), pa.array(lengths), pa.array(sums, type=pa.int64())],
                names=["file", "doc_id", "start", "n_tokens", "ids_crc32"])


def describe_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files below folder.

    start counts the ids of all documents before it, in all files; the
    checksum is over its ids as little-endian 32-bit integers.
    """
    found = read_byte_files(spark, folder).mapInArrow(
        _describe, "file int, doc_id long, start long, n_tokens long, ids_crc32 long")
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    return found.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write docs to new token files in the shared work folder and describe what the files hold."""
    spark = docs.sparkSession
    folder = f"{work_dir(spark, 'token-files')}/ids"
    write_token_files(docs, folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return describe_token_files(spark, folder)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's ids lie in the corpus' token files, with a checksum."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
