"""Web archives as seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames with some WARC records
each, followed by a seek table in a skippable frame, as the public seekable
format defines it, so that common tools can also read it from start to end. An
index maps every record to its bundle, frame and place within the frame; one
record costs the reading of one frame.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: A frame is closed once it holds this many bytes of records, a bundle once its file has this many.
FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 1 << 28

INDEX = "record_id long, bundle string, frame int, offset long, length long"
RECORDS = "record_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of (compressed, uncompressed) sizes."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries) + len(footer)) + entries + footer


def frame_places(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """(start, compressed size, uncompressed size) of each frame, from the footer."""
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("The file has no seek table")
    file.seek(file.size() - 9 - 8 * count)
    places, start = [], 0
    for packed, size in struct.iter_unpack("<II", file.read(8 * count)):
        places.append((start, packed, size))
        start += packed
    return places


def warc_record(record_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, payload: bytes, date: str) -> bytes:
    """A response with its payload, or a revisit that has only the headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$&'()*+,/:;=?@[]~"))
    if refers_to is None:
        http += payload
    else:
        lines += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    lines.append(f"Content-Length: {len(http)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The fields of RECORDS; a revisit has no payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": number("WARC-Record-ID"),
        "url": unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "refers_to": number("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


class BundleWriter:
    """Writes records to new bundles in a folder and notes where each one is."""

    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.file, self.index = None, []

    def add(self, record_id: int | None, record: bytes) -> None:
        if self.file is None:
            self.name = f"{uuid.uuid4().hex}.warc.zst"
            self.file = self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None)
            self.frames, self.records, self.size, self.written = [], [], 0, 0
        self.index.append((record_id, self.name, len(self.frames), self.size, len(record)))
        self.records.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.end_frame()
            if self.written >= BUNDLE_BYTES:
                self.close()

    def end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.records))
        self.file.write(packed)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.records, self.size = [], 0

    def close(self) -> None:
        if self.file is not None:
            if self.records:
                self.end_frame()
            self.file.write(seek_table(self.frames))
            self.file.close()
            self.file = None

    def indexed(self) -> pa.RecordBatch:
        """The index rows since the last call."""
        columns = list(zip(*self.index, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        names = ["record_id", "bundle", "frame", "offset", "length"]
        self.index = []
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def write_archive(pages: DataFrame, folder: str, date: str, least: int = 0) -> DataFrame:
    """Write a record for each page (page_id, url, html) to bundles in folder, and return their index.

    The payload is the html in UTF-8, null being empty. Of pages whose payloads are equal and have
    at least `least` bytes, the one with the smallest page_id is a response and the others
    are revisits of it; rows that repeat that page_id are responses, too. Other columns are ignored.
    date is the time of the crawl (ISO 8601).

    Bundles get new names and count once the index, written last as
    folder/index, lists them; what a lost task leaves is never read. The folder
    is a URI that all executors reach.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    repeated = pages.where(F.octet_length("payload") >= least).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")
    )
    repeated = stored(repeated.where("pages > 1").select("sha1", "first"), "repeated")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records = pages.join(repeated, "sha1", "left").select("page_id", "url", "payload", "sha1", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(folder)
        for batch in batches:
            for page_id, url, payload, sha1, refers in zip(*batch.columns, strict=True):
                page_id, payload = page_id.as_py(), payload.as_py()
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                writer.add(page_id, warc_record(page_id, url.as_py(), digest, len(payload), refers.as_py(), payload, date))
            if writer.file is None:
                yield writer.indexed()
        writer.close()
        yield writer.indexed()

    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    records.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records (see RECORDS) that rows of a folder's index name; each frame is read once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        unpacker = zstandard.ZstdDecompressor()
        name = at = file = None
        kind = pa.schema(
            [
                ("record_id", pa.int64()),
                ("url", pa.string()),
                ("record_type", pa.string()),
                ("payload_digest", pa.string()),
                ("payload_bytes", pa.int64()),
                ("refers_to", pa.int64()),
                ("payload", pa.binary()),
            ]
        )
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name, at = row["bundle"], None
                    file = files.open_input_file(f"{path}/{name}")
                    places = frame_places(file)
                if row["frame"] != at:
                    at = row["frame"]
                    start, packed, size = places[at]
                    file.seek(start)
                    frame = unpacker.decompress(file.read(packed), max_output_size=size)
                rows.append(read_record(frame[row["offset"] : row["offset"] + row["length"]]))
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, kind)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, kind)

    frames = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return frames.mapInArrow(read, RECORDS)
