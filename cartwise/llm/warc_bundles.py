"""Web pages in seekable WARC archives.

A bundle is one ``.warc.zst`` file: WARC records, grouped into Zstandard frames
that decompress independently, and a last skippable frame with the seek table
that lists the size of each. Any Zstandard tool unpacks a bundle to a plain WARC
file, and a reader that knows a record's frame and its place inside the frame
unpacks only that frame.

Equal payloads are stored once: the page with the largest id holds the payload in
a ``response`` record, the others point to it from ``revisit`` records. Both keep
the HTTP head, so the length and digest of a payload are known from either.

Tasks write files of their own under new names. Only files named in the index,
which Spark commits as a whole, belong to the archive, so a task that runs twice
leaves at most an unused file behind.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import math
import struct
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import join_groups, staged
from cartwise.session import ship_package

SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ID_PREFIX = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame_start long, frame_size long, record_start long, record_size long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
#: Bytes of archive that one reading task gets.
READ_BYTES = 32 * 2**20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as tasks on any machine reach it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a WARC record; with ``refers_to``, as a revisit of that page without the payload."""
    revisit = refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = b"" if revisit else payload
    name = lambda i: f"<{ID_PREFIX}{'' if i is None else i}>"
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if url is not None:
        # Control characters must not end the header line, so everything outside printable ASCII is percent-encoded.
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if revisit:
        fields += [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", SAME_PAYLOAD)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(head) + len(body))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", head, body, b"\r\n\r\n"])


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """The record at ``start`` and the place after it. A payload that differs from its digest is an error."""
    head_end = data.index(b"\r\n\r\n", start)
    warc = _fields(data[start:head_end])
    block_start, length = head_end + 4, int(warc["Content-Length"])
    http_end = data.index(b"\r\n\r\n", block_start)
    payload = data[http_end + 4:block_start + length]
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda v: int(v) if (v := v.strip("<>").removeprefix(ID_PREFIX)) else None
    revisit = warc["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
    record = {"page_id": number(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"), "payload_digest": digest,
              "payload_bytes": int(_fields(data[block_start:http_end])["Content-Length"]), "record_type": warc["WARC-Type"],
              "refers_to": number(warc["WARC-Refers-To"]) if revisit else None, "payload": None if revisit else payload}
    return record, block_start + length + 4


class _Bundle:
    """A bundle being written: records collect in a frame, frames in the file."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = _open(self.path)
        self.file, self.packer = system.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.size, self.records, self.held, self.raw = 0, [], [], 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.held.append((page_id, self.raw, len(record)))
        self.records.append(record)
        self.raw += len(record)

    def end_frame(self) -> list[tuple]:
        """Write the frame; returns the index rows of its records."""
        packed = self.packer.compress(b"".join(self.records))
        self.file.write(packed)
        rows = [(i, self.path, self.size, len(packed), start, size) for i, start, size in self.held]
        self.frames.append((len(packed), self.raw))
        self.size += len(packed)
        self.records, self.held, self.raw = [], [], 0
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + FOOTER.pack(len(self.frames), 0, SEEK_TABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()


def _write(folder: str, date: str, frame_bytes: int, bundle_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), *[(c, pa.int64()) for c in ("frame_start", "frame_size", "record_start", "record_size")]])
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns):
                bundle = bundle or _Bundle(folder)
                bundle.add(page_id.as_py(), warc_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                if bundle.raw >= frame_bytes:
                    yield batch_of(bundle.end_frame())
                    if bundle.size >= bundle_bytes:
                        bundle.close()
                        bundle = None
        if bundle:
            if bundle.held:
                yield batch_of(bundle.end_frame())
            bundle.close()
    return run


def write_bundles(pages: DataFrame, folder: str, least_shared_bytes: int = 0, captured_at: dt.datetime | None = None,
                  frame_bytes: int = 2**20, bundle_bytes: int = 2**30) -> DataFrame:
    """Archive pages (page_id, url, html) below ``folder``, which all tasks must reach.

    Returns the index: page_id, bundle, frame_start and frame_size in the file,
    record_start and record_size in the unpacked frame. Of equal payloads of at
    least ``least_shared_bytes`` bytes only that of the largest page_id is stored.
    A null html is an empty payload, a null url is left out. Repeated rows become
    repeated records, and all that hold the largest id are responses; a row
    without an id counts as smaller than the others. A frame holds about ``frame_bytes`` before
    compression, or one longer page.
    """
    spark = pages.sparkSession
    ship_package(spark)
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    alike = rows.select("page_id", F.sha2("payload", 256).alias("content"), F.length("payload").alias("bytes")).where(F.col("bytes") >= least_shared_bytes)
    shared = staged(alike.groupBy("content").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies")).where("copies > 1"), "warc-shared")
    placed = join_groups(rows.withColumn("content", F.sha2("payload", 256)), shared, ["content"], "copies", "page_id")
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("kept_id")), F.col("kept_id"))
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return staged(placed.select("page_id", "url", "payload", refers_to.alias("refers_to"))
                  .mapInArrow(_write(folder, date, frame_bytes, bundle_bytes), INDEX), "warc-index")


def seek_table(path: str) -> list[tuple[int, int]]:
    """Start and size of every frame of a bundle, read from its footer."""
    system, name = _open(path)
    with system.open_input_file(name) as file:
        end = file.size()
        count, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        sizes = struct.unpack(f"<{2 * count}I", file.read_at(8 * count, end - FOOTER.size - 8 * count))[::2]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch.column(0).to_pylist():
            starts, sizes = zip(*seek_table(bundle))
            yield pa.RecordBatch.from_arrays([pa.array([bundle] * len(starts)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                                             ["bundle", "frame_start", "frame_size"])


def _unpack(with_payload: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Records of frames: those at the places in ``wanted``, or all where there is no such column."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * with_payload)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                system, name = _open(row["bundle"])
                with system.open_input_file(name) as file:
                    data = unpacker.decompress(file.read_at(row["frame_size"], row["frame_start"]))
                if "wanted" in row:
                    found = [parse_record(data, start)[0] for start in sorted(row["wanted"])]
                else:
                    found, at = [], 0
                    while at < len(data):
                        record, at = parse_record(data, at)
                        found.append(record)
                yield pa.RecordBatch.from_pylist(found, schema)
    return run


def read_bundles(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the bundles that an index names, found through the seek tables of the files."""
    ship_package(index.sparkSession)
    files = index.select("bundle").distinct()
    return _read_frames(staged(files.mapInArrow(_frames, "bundle string, frame_start long, frame_size long"), "warc-frames"), with_payload)


def fetch_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of some index rows; only their frames are read."""
    ship_package(index.sparkSession)
    frames = index.groupBy("bundle", "frame_start", "frame_size").agg(F.collect_set("record_start").alias("wanted"))
    return _read_frames(staged(frames, "warc-frames"), with_payload)


def _read_frames(frames: DataFrame, with_payload: bool) -> DataFrame:
    # Frame rows are tiny, so the tasks are cut by the bytes that they will read.
    size = frames.agg(F.sum("frame_size")).first()[0] or 0
    tasks = max(frames.sparkSession.sparkContext.defaultParallelism, math.ceil(size / READ_BYTES))
    return frames.repartition(tasks, "bundle", "frame_start").mapInArrow(_unpack(with_payload), RECORD + ", payload binary" * with_payload)
