"""Web archives compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary, followed by one frame per
record. Pages with a payload that an earlier page already has become ``revisit`` records,
which name that page and keep only the HTTP header. Archives are written by the executors
straight to the shared folder and read back as a stream, one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.scratch import settle, shared_folder

#: First bytes of the skippable frame that holds the dictionary, and of a dictionary itself.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of records from which an archive's dictionary is trained, and its size.
SAMPLE_BYTES, DICTIONARY_BYTES = 1 << 20, 32 << 10
READ_BYTES = 1 << 20
#: Stands for a missing page id, beyond all 64-bit ids.
NO_PAGE = 1 << 64


class ArchiveError(ValueError):
    """An archive that breaks the format: bad frame, header, length or digest."""


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<{uuid.UUID(int=NO_PAGE if page_id is None else page_id % (1 << 64)).urn}>"


def page_of(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>")).int
    if number == NO_PAGE:
        return None
    return number - (1 << 64) if number >= 1 << 63 else number


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit without the payload itself."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": record_id(page_id),
               "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]+", "%20", url or ""),
               "WARC-Date": "1970-01-01T00:00:00Z",
               "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
               "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        headers |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    headers["Content-Length"] = str(len(block))
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items())]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(out: BinaryIO, records: Iterable[bytes]) -> None:
    """Write records as frames after a dictionary trained on the first of them."""
    records, first, size = iter(records), [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:READ_BYTES] for r in first]).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform: their plain text serves as one
        dictionary = b"".join(first)[:DICTIONARY_BYTES]
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    compressor = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary), write_checksum=True)
    for group in (first, records):
        for record in group:
            out.write(compressor.compress(record))


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    kind = zstandard.DICT_TYPE_FULLDICT if data.startswith(DICTIONARY_MAGIC) else zstandard.DICT_TYPE_RAWCONTENT
    return zstandard.ZstdCompressionDict(data, dict_type=kind)


def _exactly(source: BinaryIO, n: int) -> bytes:
    data = source.read(n)
    if len(data) != n:
        raise ArchiveError("archive ends inside its dictionary")
    return data


def read_archive(source: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order. Only the current record is held in memory."""
    magic, size = struct.unpack("<II", _exactly(source, 8))
    if magic != DICTIONARY_FRAME:
        raise ArchiveError("archive does not start with a dictionary frame")
    dictionary = _exactly(source, size)
    if dictionary.startswith(FRAME_MAGIC):  # a dictionary may itself be compressed
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
    rest = source.read(READ_BYTES)
    while rest:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ArchiveError("archive ends inside a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else source.read(READ_BYTES)
        yield parse_record(b"".join(parts))
        rest = rest or source.read(READ_BYTES)


def parse_record(data: bytes) -> Record:
    """Split one record and check its version line, headers and length."""
    head, gap, body = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ArchiveError(f"not a WARC record: {version[:40]!r}")
    headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
    for name in ("WARC-Type", "WARC-Record-ID", "Content-Length"):
        if name not in headers:
            raise ArchiveError(f"record without {name}")
    length = int(headers["Content-Length"])
    if len(body) != length + 4 or not body.endswith(b"\r\n\r\n"):
        raise ArchiveError(f"{headers['WARC-Record-ID']}: block is not {length} bytes long")
    return Record(headers, body[:length])


def page_row(record: Record) -> dict:
    """What a record says about its page; a response's payload must match its digest."""
    http, _, payload = record.block.partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)\r\ncontent-length: (\d+)", http)[1])
    digest = record.headers["WARC-Payload-Digest"].removeprefix("sha1:")
    kind, refers_to = record.headers["WARC-Type"], record.headers.get("WARC-Refers-To")
    if kind == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ArchiveError(f"{record.headers['WARC-Record-ID']}: payload does not match its digest")
    return {"page_id": page_of(record.headers["WARC-Record-ID"]), "payload_bytes": length,
            "payload_digest": digest, "record_type": kind,
            "refers_to": page_of(refers_to) if refers_to else None,
            "url": record.headers.get("WARC-Target-URI"),
            "html": payload.decode("utf-8") if kind == "response" else None}


PAGE_ROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                      ("html", pa.string())])


def file_system(uri: str) -> tuple[FileSystem, str]:
    """The store and path behind a URI, also in Hadoop's short form ``file:/path``."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives, one per task, and list them.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with the
    smallest id keeps the payload. A null html is an empty payload and a null url an empty
    address. Rows with a repeated id each get a record, as do rows without an id, which always
    keep their payload. Further columns are ignored. A task that runs again replaces its own
    archive as a whole; an empty task writes none.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.col("html").cast("binary")))
    digests = pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    later = digests.join(first.where("n > 1").drop("n"), "digest").where("page_id > refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (page_record(r["page_id"], r["url"], r["html"].encode(), r["refers_to"])
                   for batch in batches for at in range(0, batch.num_rows, 100)
                   for r in batch.slice(at, 100).to_pylist())
        if (one := next(records, None)) is None:
            return
        task = TaskContext.get()
        fs, root = file_system(folder)
        fs.create_dir(root, recursive=True)
        name = f"{root}/pages-{task.partitionId():06d}.warc.zst"
        with fs.open_output_stream(f"{name}.{task.taskAttemptId()}", compression=None) as out:
            write_archive(out, (r for group in ([one], records) for r in group))
        fs.move(f"{name}.{task.taskAttemptId()}", name)
        yield pa.RecordBatch.from_pydict({"archive": [name.rpartition("/")[2]]})

    return settle(pages.join(later, ["page_id", "digest"], "left").drop("digest").mapInArrow(write, "archive string"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read the listed ``archive`` files of a folder: one row per record, in any order.

    A revisit has a null ``html``. A damaged archive stops the job with an `ArchiveError`.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(folder)
        for name in (n for batch in batches for n in batch.column("archive").to_pylist()):
            with fs.open_input_stream(f"{root}/{name}", compression=None) as source:
                rows, size = [], 0
                for record in read_archive(source):
                    rows.append(page_row(record))
                    size += len(record.block)
                    if size >= 4 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, PAGE_ROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, PAGE_ROW)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string"
    # a task for every archive: their names are too small for Spark to spread them by itself
    return archives.repartition(max(1, archives.count())).mapInArrow(read, schema)


def page_archive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all crawled pages with revisit records for copies, then index the archives."""
    folder = shared_folder(spark)
    archives = write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    return read_archives(archives, folder).drop("url", "html")
