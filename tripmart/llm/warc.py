"""WARC archives in seekable Zstandard bundles.

Records are compressed in frames of about a megabyte, each of which can be
decompressed by itself.  A bundle ends with the seek table of the Zstandard
seekable format: the sizes of all frames.  The index maps each record to its
bundle, frame and place in the frame, so one record costs one small read.

A payload that several pages share is stored once, with the smallest page id;
the others are revisit records that name it.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import run_dir, utc_now_iso
from tripmart.llm.tables import read_texts

#: Payloads of fewer bytes are stored each time.
LEAST_SHARED = 100
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28
# Numbers of the Zstandard seekable format.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"


def page_roles(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with payload digest and size and the page to refer to.

    ``refers_to`` is NULL for pages that keep their payload.
    """
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    known = known.withColumns({"digest": F.sha2(F.col("html"), 256), "payload_bytes": F.octet_length("html").cast("long")})
    first = (known.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    joined = known.join(first, "digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).withColumn(
        "html", F.when(F.col("refers_to").isNull(), F.col("html"))).drop("first")


def make_record(page: dict, date: str) -> bytes:
    """The WARC record of one page: a response with its payload, or a revisit without."""
    revisit = page["refers_to"] is not None
    block = HTTP_HEAD + (b"" if revisit else page["html"].encode())
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:x-page:{page['page_id']}>",
            f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha256:{page['digest']}", f"X-Payload-Length: {page['payload_bytes']}"]
    if page["url"]:
        head.append("WARC-Target-URI: " + page["url"].replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Refers-To: <urn:x-page:{page['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes records to new bundles in a folder; ``index`` gets a row for each finished record."""

    def __init__(self, folder: str, prefix: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.folder, recursive=True)
        self.prefix, self.uri, self.out = prefix, folder.rstrip("/"), None
        self.frame, self.waiting, self.frames, self.index = io.BytesIO(), [], [], []

    def add(self, page_id: object, record: bytes) -> None:
        self.waiting.append((page_id, self.frame.tell(), len(record)))
        self.frame.write(record)
        if self.frame.tell() >= FRAME_BYTES:
            self._end_frame()
            if self.at >= BUNDLE_BYTES:
                self.close()

    def _end_frame(self) -> None:
        if self.out is None:
            self.name = f"{self.prefix}-{uuid.uuid4().hex}.warc.zst"
            self.out, self.at = self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None), 0
        packed = zstandard.ZstdCompressor(level=3).compress(self.frame.getvalue())
        self.out.write(packed)
        self.frames.append((len(packed), self.frame.tell()))
        self.index += [(i, f"{self.uri}/{self.name}", self.at, len(packed), start, size) for i, start, size in self.waiting]
        self.at += len(packed)
        self.frame, self.waiting = io.BytesIO(), []

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        if self.out is not None:
            table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
            table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
            self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
            self.out.close()
        self.out, self.frames = None, []


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` below ``folder`` and return the stored index.

    NULL payloads count as empty.  A repeated task writes bundles of new
    names; only those in the index count.
    """
    spark, date = pages.sparkSession, utc_now_iso()[:19] + "Z"
    bundles = f"{folder.rstrip('/')}/bundles"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(bundles, f"part-{TaskContext.get().partitionId():05d}")
        for batch in batches:
            for page in batch.to_pylist():
                writer.add(page["page_id"], make_record(page, date))
        writer.close()
        if writer.index:
            kinds = [pa.int64(), pa.string(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*writer.index, strict=True), kinds, strict=True)],
                                             names=[c.split()[0] for c in INDEX.split(", ")])

    page_roles(pages).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_bytes(uri: str, start: int, size: int) -> bytes:
    files, path = fs.FileSystem.from_uri(uri)
    with files.open_input_file(path) as file:
        return file.read_at(size, start)


def read_seek_table(uri: str) -> list[tuple[int, int]]:
    """Start and compressed size of each frame of a bundle."""
    files, path = fs.FileSystem.from_uri(uri)
    with files.open_input_file(path) as file:
        end = file.size()
        n, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        frames, at = [], 0
        for size, _ in struct.iter_unpack("<II", file.read_at(8 * n, end - 9 - 8 * n)):
            frames.append((at, size))
            at += size
    return frames


def parse_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of a decompressed frame."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        headers = dict(line.split(": ", 1) for line in frame[at:body - 4].decode().split("\r\n")[1:])
        at = body + int(headers["Content-Length"]) + 4
        yield headers, frame[frame.index(b"\r\n\r\n", body) + 4: at - 4]


def read_record(entry: dict) -> tuple[dict[str, str], bytes]:
    """The record of one index row, by one read of its frame."""
    frame = zstandard.decompress(read_bytes(entry["bundle"], entry["frame_start"], entry["frame_bytes"]))
    return next(parse_records(frame[entry["record_start"]: entry["record_start"] + entry["record_bytes"]]))


def read_archives(index: DataFrame) -> DataFrame:
    """Read all bundles of an index by their seek tables, frames in parallel.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.  Stored payloads are measured and
    digested anew and must match their headers.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(uri, *frame) for uri in batch.column("bundle").to_pylist() for frame in read_seek_table(uri)]
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names=["bundle", "start", "size"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                rows = []
                for headers, payload in parse_records(zstandard.decompress(read_bytes(f["bundle"], f["start"], f["size"]))):
                    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload of {headers['WARC-Record-ID']} in {f['bundle']}")
                    ids = [headers.get(h, "<:None>")[1:-1].rpartition(":")[2] for h in ("WARC-Record-ID", "WARC-Refers-To")]
                    page, refers_to = (None if i == "None" else int(i) for i in ids)
                    size = len(payload) if kind == "response" else int(headers["X-Payload-Length"])
                    rows.append((page, size, digest, kind, refers_to))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    bundles = index.select("bundle").distinct()
    parts = bundles.mapInArrow(frames, "bundle string, start long, size long").repartition("bundle", "start")
    return parts.mapInArrow(records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    pages = read_texts(spark, data_dir, "pages", "page_id", "url", "html")
    return read_archives(write_archives(pages, run_dir(spark, "archives")))
