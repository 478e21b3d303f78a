"""Write web pages to WARC archives with a shared compression dictionary, and read them back.

An archive follows the .warc.zst layout: a skippable frame with a Zstandard
dictionary built from the archive's own records comes first, then each record
in a frame of its own.  Rows end in the header of a one-byte skippable frame,
which takes up the line feed that the file writer adds.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnlens.llm.byte_files import read_byte_files, write_byte_files
from returnlens.session import work_dir

LEAST_REVISIT_BYTES = 100
FILE_PIECES = 64
COMMON_SHARE = 0.001
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 4 << 20
PIECE_BYTES = 1 << 20

_DICTIONARY_FRAME, _ONE_BYTE_FRAME = b"\x5D\x2A\x4D\x18", b"\x50\x2A\x4D\x18\x01\x00\x00\x00"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None) -> bytes:
    """One WARC record: a response, or a revisit of page first_id without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first_id is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7F-\x9F  ]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "about:blank")
    fields = [
        ("WARC-Type", "response" if first_id is None else "revisit"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {target}')}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
        ("X-Page-ID", "" if page_id is None else str(page_id)),
    ]
    if first_id is not None:
        fields += [("WARC-Profile", _REVISIT), ("X-Refers-To-Page-ID", str(first_id))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields and the part of its block after the HTTP header."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields | {"HTTP-Length": re.search(rb"Content-Length: (\d+)", http)[1].decode()}, payload


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or where records are too few or too alike to train one, their beginning."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _archive(file_pieces: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the pieces of a partition's archives, file_pieces for each but the last.

    An archive begins with its dictionary; records are held back until there
    are enough to build it from.
    """
    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, held, size, pieces = None, [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal compressor, held, size, pieces
            made = []
            if compressor is None:
                dictionary = build_dictionary([r[:DICTIONARY_BYTES] for r in held])
                raw = dictionary.as_bytes()
                compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
                made.append(_DICTIONARY_FRAME + len(raw).to_bytes(4, "little") + raw)
            made.append(b"".join(map(compressor.compress, held)))
            held, size, pieces = [], 0, pieces + len(made)
            if pieces == file_pieces:
                compressor, pieces = None, 0
            for data in made:
                yield pa.RecordBatch.from_arrays([pa.array([data + _ONE_BYTE_FRAME], type=pa.binary())], names=["piece"])

        for batch in batches:
            columns = [batch.column(n) for n in ("page_id", "url", "html", "digest", "first_id")]
            for page_id, url, html, digest, first_id in zip(*columns):
                held.append(record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), digest.as_py(), first_id.as_py()))
                size += len(held[-1])
                if size >= (SAMPLE_BYTES if compressor is None else PIECE_BYTES):
                    yield from flush()
        if held:
            yield from flush()

    return archive


def _revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, first_id) of pages that repeat the payload of a page with a smaller id.

    Payloads that many pages share would send all of them to one task.  There
    are at most 1 / COMMON_SHARE of these, so they are looked up in every task.
    """
    spark, folder = pages.sparkSession, work_dir(pages.sparkSession, "payloads")
    pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "digest").write.parquet(f"{folder}/pages")
    pages = spark.read.parquet(f"{folder}/pages")
    pages.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/shared")
    shared, least = spark.read.parquet(f"{folder}/shared"), COMMON_SHARE * pages.count()
    common = shared.where(F.col("n") > least).select("digest", F.col("first_id").alias("common_id"))
    marked = pages.join(F.broadcast(common), "digest", "left")
    rare = shared.where(F.col("n") <= least).select("digest", "first_id")
    marked = marked.where("common_id is null").join(rare, "digest").select("page_id", "digest", "first_id").unionByName(
        marked.where("common_id is not null").select("page_id", "digest", F.col("common_id").alias("first_id")))
    return marked.where("page_id > first_id").distinct()


def write_archives(pages: DataFrame, folder: str, file_pieces: int = FILE_PIECES) -> None:
    """Write pages (page_id, url, html) to archives below folder; other columns are ignored.

    Of pages with equal payloads of at least LEAST_REVISIT_BYTES the one with
    the smallest page_id is a response and the others revisit it.  Pages without
    page_id and shorter payloads are responses, and so are rows that repeat
    the smallest page_id.  A missing html is empty, a missing url reads
    about:blank.  Pages of any length are one record.  An archive has
    file_pieces pieces, 2 or more: its dictionary, then about PIECE_BYTES each.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    marked = pages.join(_revisits(pages), ["page_id", "digest"], "left")
    write_byte_files(marked.mapInArrow(_archive(file_pieces), "piece binary"), folder, file_pieces)


def read_archive(content: bytes) -> Iterator[bytes]:
    """The records of an archive."""
    if content[:4] != _DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    at = 8 + int.from_bytes(content[4:8], "little")
    expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:at]))
    view = memoryview(content)
    while at < len(content):
        if content[at:at + 4] == _ONE_BYTE_FRAME[:4]:
            at += 8 + int.from_bytes(content[at + 4:at + 8], "little")
            continue
        frame = expand.decompressobj()
        data = frame.decompress(view[at:at + PIECE_BYTES])
        end = at + PIECE_BYTES
        while not frame.eof:
            data += frame.decompress(view[end:end + PIECE_BYTES])
            end += PIECE_BYTES
        at = min(end, len(content)) - len(frame.unused_data)
        yield data


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for data in read_archive(content.as_py()):
                fields, payload = parse_record(data)
                digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                first = fields.get("X-Refers-To-Page-ID")
                rows.append((int(fields["X-Page-ID"]) if fields["X-Page-ID"] else None, int(fields["HTTP-Length"]), digest, kind,
                             int(first) if first else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), kinds)], names=names)


def describe_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record below folder; digests are verified."""
    return read_byte_files(spark, folder).select("content").mapInArrow(
        _describe, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in the shared work folder and list the records read back."""
    folder = f"{work_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return describe_archives(spark, folder)
