"""Web pages in WARC archives, as seekable Zstandard bundles.

A bundle holds records in independent frames of about ``FRAME_BYTES`` and ends with a seek
table (a skippable frame listing every frame's sizes), so any Zstandard tool reads it whole
and a reader can fetch single frames.  The index maps each record to its bundle, its frame's
place in the file and its place within the unpacked frame.

Pages with the same payload (whole html in UTF-8, null as empty) are stored once: the smallest
page_id is the response, others are revisit records that refer to it.  Rows repeating that
page_id with the same payload are responses too.  A record's id is made of page_id and payload
digest, so only such repeated rows share one.  Bundles get unique names, and only those of
finished tasks enter the index, so retried tasks do no harm.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.llm.storage import stored
from vinlake.session import new_run_dir
from vinlake.sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
READ_BYTES = 16 << 20  # packed bytes that one task reads back
LEVEL = 3
# Seekable format: magic number of the skippable frame, and of the footer that ends it.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = ("page_id long, bundle string, frame_start long, frame_bytes long, "
         "record_start long, record_bytes long")
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system behind ``uri`` (file, s3, gs, hdfs ...) and the path in it."""
    if "://" not in uri and not uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri
    return pyarrow.fs.FileSystem.from_uri(uri)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def one_line(text: str) -> str:
    return "".join(c if c > " " else f"%{ord(c):02X}" for c in text)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of an earlier one."""
    response = refers_to is None
    digest = digest_of(payload)
    block = HTTP_HEAD + payload if response else HTTP_HEAD
    head = {
        "WARC-Type": "response" if response else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": one_line(url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if not response:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}:{digest}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The row of ``RECORDS`` behind one record; a response's digest is checked."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    number = lambda name: int(n) if (n := fields.get(name, "::").split(":")[2]) else None
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
    if fields["WARC-Type"] == "response":
        payload = block[len(HTTP_HEAD):int(fields["Content-Length"])]
        if digest_of(payload) != digest or len(payload) != size:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), size, digest, fields["WARC-Type"], number("WARC-Refers-To"),
            fields["WARC-Target-URI"])


class BundleWriter:
    """Writes records into frames, then the seek table."""

    def __init__(self, folder: str):
        files, path = open_folder(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=LEVEL)
        self.frames: list[tuple[int, int]] = []
        self.held: list[tuple[int | None, bytes]] = []
        self.held_bytes = self.written = 0

    def add(self, page_id: int | None, data: bytes) -> list[tuple]:
        self.held.append((page_id, data))
        self.held_bytes += len(data)
        return self.end_frame() if self.held_bytes >= FRAME_BYTES else []

    def end_frame(self) -> list[tuple]:
        if not self.held:
            return []
        packed = self.packer.compress(b"".join(data for _, data in self.held))
        self.out.write(packed)
        entries, at = [], 0
        for page_id, data in self.held:
            entries.append((page_id, self.name, self.written, len(packed), at, len(data)))
            at += len(data)
        self.frames.append((len(packed), at))
        self.written += len(packed)
        self.held, self.held_bytes = [], 0
        return entries

    def close(self) -> list[tuple]:
        entries = self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return entries


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


INDEX_ARROW = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame_start", pa.int64()),
                         ("frame_bytes", pa.int64()), ("record_start", pa.int64()), ("record_bytes", pa.int64())])
RECORDS_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])


def write_archives(pages: DataFrame, folder: str, fetched_at: dt.datetime | None = None) -> DataFrame:
    """Write all pages (page_id, url, html) under ``folder``; returns the index of records.

    Records are dated ``fetched_at``, a time with its zone, or with the start of this call.
    """
    date = (fetched_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    ids = pages.select("page_id", digest.alias("digest"))
    first = ids.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    copies = first.where("copies > 1").select("digest", "first")
    rows = (pages.select("page_id", "url", "html", digest.alias("digest")).join(copies, "digest", "left")
            .select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
                    .alias("refers_to")))

    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            entries = []
            html = batch.column("html").cast(pa.binary())
            for i, (page_id, url, refers_to) in enumerate(zip(*(
                    batch.column(c).to_pylist() for c in ("page_id", "url", "refers_to")))):
                bundle = bundle or BundleWriter(folder)
                entries += bundle.add(page_id, record(page_id, url, html[i].as_py() or b"", refers_to, date))
                if bundle.written >= BUNDLE_BYTES:
                    entries += bundle.close()
                    bundle = None
            if entries:
                yield batch_of(entries, INDEX_ARROW)
        if bundle and (entries := bundle.close()):
            yield batch_of(entries, INDEX_ARROW)

    return stored(rows.mapInArrow(write, INDEX), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records back, fetching each frame once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            for frame in batch.to_pylist():
                with files.open_input_file(f"{path}/{frame['bundle']}") as bundle:
                    bundle.seek(frame["frame_start"])
                    packed = bundle.read(frame["frame_bytes"])
                data = zstandard.ZstdDecompressor().decompress(packed)
                yield batch_of([parse_record(data[r["record_start"]:r["record_start"] + r["record_bytes"]])
                                for r in frame["records"]], RECORDS_ARROW)

    packed = index.select("bundle", "frame_start", "frame_bytes").distinct().agg(F.sum("frame_bytes")).first()[0]
    tasks = (packed or 0) // READ_BYTES + 1
    frames = index.repartition(tasks, "bundle", "frame_start").groupBy("bundle", "frame_start", "frame_bytes").agg(
        F.collect_list(F.struct("record_start", "record_bytes")).alias("records"))  # one frame's records
    return frames.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    folder = new_run_dir(spark, "warc")
    index = write_archives(read_table(spark, source_dir, "pages"), folder)
    return read_archives(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
