"""WARC archives as seekable Zstandard bundles.

Records are packed into independent Zstandard frames; a seek table at the end of each file lists the frames, and
an index maps every record to its frame and its offset there. A reader takes a record out of an archive by
unpacking one frame. Zstandard tools read the files as ordinary .zst, as the table is a skippable frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of records in a frame, before compression; a longer record has a frame of its own.
FRAME_BYTES = 1_000_000
#: Shorter payloads are stored each time, as a reference would save nothing.
LEAST_SHARED = 100

#: Magic numbers of the seekable format: the skippable frame that holds the table, and the table's last bytes.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")


def assign_records(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """(key, url, payload, record_type, refers_to) per page.

    Of equal payloads of LEAST_SHARED bytes or more, the one with the smallest key is a response and the others
    revisit it; rows that share that key are all responses. A null payload is empty.
    """
    own = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                       F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    own = own.withColumn("digest", F.sha2("payload", 256))
    first = own.where(F.length("payload") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    return own.join(first, "digest", "left").select(
        "key", "url", "payload", F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first")).alias("refers_to"))


def _record(key, url: str | None, payload: bytes, kind: str, refers_to, date: str) -> bytes:
    body = payload if kind == "response" else b""
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{key}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Payload-Length": len(payload),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "text/html",
        "Content-Length": len(body),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and body of the record at the start of `data`."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


class BundleWriter:
    """Writes one archive; `add` gives a record's frame and its offset there."""

    def __init__(self, out) -> None:
        self.out, self.open, self.size, self.frames = out, [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        if self.size and self.size + len(record) > FRAME_BYTES:
            self.flush()
        place = len(self.frames), self.size
        self.open.append(record)
        self.size += len(record)
        return place

    def flush(self) -> None:
        if self.open:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.open, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + _FOOTER.pack(len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Random access to an archive; the frame read last stays unpacked."""

    def __init__(self, file) -> None:
        self.file, self.last = file, (-1, b"")
        size = file.size()
        count, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError("the file does not end with a seek table")
        table = file.read_at(8 * count, size - _FOOTER.size - 8 * count)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, full))
            at += packed

    def record(self, frame: int, offset: int, length: int) -> bytes:
        if self.last[0] != frame:
            at, packed, full = self.frames[frame]
            data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)
            self.last = frame, data
        return self.last[1][offset : offset + length]


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the rows of `assign_records` as archives under `folder`, one per task, and return their index.

    `folder` must be one that all executors reach. The index (key, archive, frame, offset, length) is stored there
    too. A task that is run again writes a file of its own; the index names only files of tasks that counted.
    """
    kind = records.schema["key"].dataType.simpleString()
    schema = f"key {kind}, archive string, frame int, offset int, length int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, path = fs.FileSystem.from_uri(folder)
        name, writer = f"{path}/{uuid.uuid4().hex}.warc.zst", None
        for batch in batches:
            keys, places = batch.column("key"), []
            for row in zip(*(batch.column(c) for c in ("key", "url", "payload", "record_type", "refers_to"))):
                if writer is None:
                    place.create_dir(path, recursive=True)
                    writer = BundleWriter(place.open_output_stream(name, compression=None))
                record = _record(*(x.as_py() for x in row), date)
                places.append((*writer.add(record), len(record)))
            columns = [pa.array(c, pa.int32()) for c in zip(*places)] or [pa.array([], pa.int32())] * 3
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([name] * len(keys), pa.string()), *columns], ["key", "archive", "frame", "offset", "length"])
        if writer:
            writer.close()

    index = f"{folder}/index"
    records.mapInArrow(run, schema).write.parquet(index)
    return records.sparkSession.read.schema(schema).parquet(index)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """(key, record_type, refers_to, payload_bytes, payload_digest, payload) of every record in the index.

    The digest and length of a response are those of the bytes read back; a revisit has no payload and states both.
    """
    kind = index.schema["key"].dataType.simpleString()
    schema = (f"key {kind}, record_type string, refers_to string, payload_bytes long, payload_digest string, "
              "payload binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, _ = fs.FileSystem.from_uri(folder)
        name = reader = None
        for batch in batches:
            for start in range(0, len(batch), 500):
                part, rows = batch.slice(start, 500), []
                for archive, *where in zip(*(part.column(c).to_pylist() for c in ("archive", "frame", "offset", "length"))):
                    if archive != name:
                        name, reader = archive, BundleReader(place.open_input_file(archive))
                    fields, body = parse_record(reader.record(*where))
                    refers_to = fields.get("WARC-Refers-To")
                    stored = fields["WARC-Type"] == "response"
                    rows.append((
                        fields["WARC-Type"], refers_to and refers_to.removeprefix("<urn:page:").removesuffix(">"),
                        len(body) if stored else int(fields["Payload-Length"]),
                        hashlib.sha256(body).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                        body if stored else None))
                types = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    ["key", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    return index.mapInArrow(run, schema)
