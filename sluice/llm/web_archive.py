"""WARC archives in seekable Zstandard bundles.

A bundle holds WARC records in Zstandard frames that each decompress on their
own, followed by a seek table: a skippable frame listing every frame's
compressed and decompressed size, which ordinary Zstandard readers pass over.
The index, a Parquet table, maps each page to its bundle, frame and offset
within the decompressed frame, so one record costs one frame. Bundles are
written under a name of the task attempt's own; only those whose index rows
Spark commits belong to the archive.
"""

from __future__ import annotations

import hashlib
import re
import struct
import time
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import ship_package
from sluice.sources.files import filesystem

FRAME_BYTES = 1 << 20  # a frame ends with the record that reaches this size
LEAST_SHARED = 100  # payloads below so many bytes are always stored
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and of its footer
FOOTER = struct.Struct("<IBI")
INDEX_SCHEMA = "page_id long, file string, frame int, offset long, length long"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with the page, or a revisit that names the response holding it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{uuid.uuid4() if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%~")))
    fields.append(("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's WARC fields, its payload's full length and the payload (empty for a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    length = int(fields["Content-Length"])
    if lines[0] != "WARC/1.1" or rest[length:] != b"\r\n\r\n":
        raise ValueError("not a whole WARC record")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


class BundleWriter:
    """Writes records to one bundle and says where each went."""

    def __init__(self, out):
        import zstandard

        self.out, self.packer = out, zstandard.ZstdCompressor(level=3)
        self.sizes: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.filled = 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self.filled >= FRAME_BYTES:
            self.end_frame()
        place = len(self.sizes), self.filled
        self.open.append(record)
        self.filled += len(record)
        return place

    def end_frame(self) -> None:
        if self.open:
            packed = self.packer.compress(b"".join(self.open))
            self.out.write(packed)
            self.sizes.append((len(packed), self.filled))
            self.open, self.filled = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + FOOTER.pack(len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle; the last one stays at hand for its other records."""

    def __init__(self, source):
        import zstandard

        self.source, self.unpacker = source, zstandard.ZstdDecompressor()
        end = source.size()
        count, _, magic = FOOTER.unpack(source.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("the bundle has no seek table")
        table = source.read_at(8 * count, end - FOOTER.size - 8 * count)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, full))
            at += packed
        self.at_hand = (-1, b"")

    def record(self, frame: int, offset: int, length: int) -> bytes:
        if self.at_hand[0] != frame:
            at, packed, full = self.frames[frame]
            self.at_hand = frame, self.unpacker.decompress(self.source.read_at(packed, at), max_output_size=full)
        return self.at_hand[1][offset:offset + length]


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the index.

    Of rows with equal payloads of at least 100 bytes, the one with the
    smallest page_id is stored as a response and the others as revisits of it;
    rows that repeat that page_id are responses too. A null html is an empty
    payload. Rows without page_id are always responses. ``folder`` is a shared
    folder; bundles go to ``folder/bundles`` and the index to ``folder/index``.
    """
    ship_package(pages.sparkSession)
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    # only digests and ids are compared across rows
    digests = (pages.filter((F.octet_length("html") >= LEAST_SHARED) & F.col("page_id").isNotNull())
               .select(F.col("page_id").cast("long").alias("id"), F.unhex(F.sha2("html", 256)).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last")
    revisits = digests.join(firsts, "digest").filter("id > first").distinct()
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    rows = (rows.join(revisits, (rows.page_id == revisits.id) & (F.unhex(F.sha2("html", 256)) == revisits.digest), "left")
            .select("page_id", "url", "html", F.col("first").alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, writer = f"{folder}/bundles/{uuid.uuid4().hex}.warc.zst", None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                fs, place = filesystem(path)
                fs.create_dir(place.rpartition("/")[0], recursive=True)
                writer = BundleWriter(fs.open_output_stream(place, compression=None))
            found = []
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                record = warc_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                found.append((*writer.add(record), len(record)))
            frames, offsets, lengths = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array([path] * len(found)), pa.array(frames, pa.int32()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], names=["page_id", "file", "frame", "offset", "length"])
        if writer is not None:
            writer.close()  # before the task ends, and so before its index rows are committed

    rows.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` names.

    Returns page_id, payload_bytes, payload_digest (hex SHA-256), record_type,
    refers_to (page_id of the response that a revisit names), url and, unless
    ``with_payload`` is false, payload (null for a revisit). A payload that
    does not match its digest raises ValueError.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file, reader = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["file"] != open_file:
                    fs, place = filesystem(row["file"])
                    open_file, reader = row["file"], BundleReader(fs.open_input_file(place))
                fields, size, payload = parse_record(reader.record(row["frame"], row["offset"], row["length"]))
                kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                    raise ValueError(f"the payload of page {row['page_id']} is damaged")
                to = fields.get("WARC-Refers-To")
                rows.append({"page_id": row["page_id"], "payload_bytes": size, "payload_digest": digest, "record_type": kind,
                             "refers_to": int(to[len("<urn:page:"):-1]) if to else None, "url": fields.get("WARC-Target-URI")}
                            | ({"payload": payload.decode() if kind == "response" else None} if with_payload else {}))
            schema = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("url", pa.string())] + [("payload", pa.string())] * with_payload
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(schema))

    return index.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
                                  + ", payload string" * with_payload)
