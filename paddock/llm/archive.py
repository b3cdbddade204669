"""WARC archives in seekable Zstandard bundles.

A bundle is one file. Its records are grouped into frames of about a megabyte
that decompress on their own, and it ends with a seek table (a skippable frame,
so any Zstandard tool still reads the file as plain WARC). The index maps each
record to its bundle, its frame and the offset within the frame, so a record is
read without decompressing anything else.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import arrow_rows
from paddock.session import scratch_path

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 64 << 20
REVISIT_BYTES = 1000
WARC_DATE = "1970-01-01T00:00:00Z"
#: Values of the public seekable Zstandard format: skippable frame, and the mark that ends a seek table.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int64()), ("offset", pa.int64())])
RECORDS = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def file_at(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared location; Spark writes local ones as file:/path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record with its payload, or a revisit record without it."""
    body = b"" if refers_to is not None else payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": WARC_DATE,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "text/html",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes, offset: int) -> tuple[dict[str, str], bytes]:
    """Header fields and body of the record that starts at the offset."""
    start = data.index(b"\r\n\r\n", offset) + 4
    fields = dict(line.split(": ", 1) for line in data[offset:start].decode().split("\r\n")[1:] if line)
    return fields, data[start : start + int(fields["Content-Length"])]


class BundleWriter:
    """Writes records into one bundle; add returns a record's frame and its offset there."""

    def __init__(self, sink):
        self.sink, self.packer = sink, zstandard.ZstdCompressor(level=3)
        self.frames, self.open, self.size, self.total = [], [], 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self.size >= FRAME_BYTES:
            self.flush()
        place = len(self.frames), self.size
        self.open.append(record)
        self.size += len(record)
        self.total += len(record)
        return place

    def flush(self) -> None:
        if self.open:
            packed = self.packer.compress(b"".join(self.open))
            self.sink.write(packed)
            self.frames.append((len(packed), self.size))
            self.open, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.sink.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.sink.close()


def frame_places(source, size: int) -> list[tuple[int, int]]:
    """Start and packed size of each frame, from the seek table at the end of a bundle."""
    source.seek(size - 9)
    count, _, mark = struct.unpack("<IBI", source.read(9))
    if mark != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    source.seek(size - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", source.read(8 * count))]
    starts = [0]
    for packed in sizes:
        starts.append(starts[-1] + packed)
    return list(zip(starts, sizes))


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as bundles under the folder; returns the index.

    Of pages with the same payload of at least REVISIT_BYTES bytes the one with
    the largest page_id is stored, and the others refer to it. A null html is an
    empty payload. Bundles get fresh names, and only those of finished tasks are
    in the index, so a task that runs again leaves nothing wrong behind.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    digests = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", F.sha1("payload").alias("digest"))
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(stored, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()

    def run(batches):
        system, base = file_at(folder)
        system.create_dir(base, recursive=True)
        writer, rows = None, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                if writer is None:
                    name = f"{base}/{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(system.open_output_stream(name, compression=None))
                rows.append((page_id, name, *writer.add(warc_record(page_id, url, payload, refers_to))))
                if writer.total >= BUNDLE_BYTES:
                    writer.close()
                    yield arrow_rows(INDEX, *zip(*rows))
                    writer, rows = None, []
        if writer is not None:
            writer.close()
            yield arrow_rows(INDEX, *zip(*rows))

    index = pages.join(revisits, "page_id", "left").mapInArrow(run, "page_id long, bundle string, frame long, offset long")
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that the index names, each frame decompressed once; a revisit has an empty payload."""
    own = lambda uri: int(uri.rsplit(":", 1)[1][:-1])

    def records(rows: list[tuple]) -> Iterator[tuple]:
        system, _ = file_at(folder)
        name, frame, source, data = None, None, None, b""
        for _, bundle, number, offset in rows:
            if bundle != name:
                source, name, frame = system.open_input_file(bundle), bundle, None
                places = frame_places(source, source.size())
            if number != frame:
                source.seek(places[number][0])
                data, frame = zstandard.ZstdDecompressor().decompress(source.read(places[number][1])), number
            fields, body = parse_record(data, offset)
            refers_to = fields.get("WARC-Refers-To")
            yield (own(fields["WARC-Record-ID"]), int(fields["WARC-Payload-Length"]), fields["WARC-Payload-Digest"][5:],
                   fields["WARC-Type"], refers_to and own(refers_to), body)

    def run(batches):
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in INDEX.names)))
            for k in range(0, len(rows), 256):
                yield arrow_rows(RECORDS, *zip(*records(rows[k : k + 256])))

    placed = index.select(*INDEX.names).repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return placed.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                  "refers_to long, payload binary")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder and list the records as read back."""
    target = scratch_path(spark, "archive")
    return read_archive(write_archive(spark.read.parquet(f"{folder}/pages.parquet"), target), target).drop("payload")
