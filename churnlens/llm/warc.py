"""Web archives (WARC) as a Spark data source, for reading and writing.

    register(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Archives are gzip files with one member per record, and each member states its
own length, as the format's annex on skip lengths describes.  A reader
therefore unpacks a record's headers first, and only goes on to the payload if
the record is wanted: equality and IN filters on header columns are pushed down
to it.  With the option ``payload`` set to ``false`` no payload is unpacked.
Each file is one partition; a writing task starts a new file at ``FILE_BYTES``.

``register`` also tells the format where a path without a scheme lies, as Spark
itself sees it.  Folders may be on any file system that pyarrow can open.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)

from ..sources.tables import read_table
from ..workspace import new_run_dir
from .files import open_store, shared_uri

SCHEMA = ("record_id string, record_type string, url string, payload_digest string, payload_bytes bigint, "
          "refers_to string, payload binary")
#: The WARC header that each column is stored in.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "url": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length", "refers_to": "WARC-Refers-To"}
FILE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
HEAD_BYTES = 4096
LISTING = "_archives"
ENDINGS = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(row: dict) -> bytes:
    """A record's bytes: WARC headers, then an HTTP response for a response record and the bare payload for others."""
    lines = {HEADERS[c]: str(row[c]).replace("\r", "%0D").replace("\n", "%0A") for c in HEADERS if row[c] is not None}
    block, content = row["payload"] or b"", "application/octet-stream"
    if row["record_type"] == "revisit":
        lines["WARC-Profile"] = REVISIT_PROFILE
        block, content = b"", "application/http; msgtype=response"
    elif row["record_type"] == "response":
        block, content = f"HTTP/1.1 200 OK\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block, "application/http; msgtype=response"
    lines |= {"WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": content, "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def _packed(record: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` gives its packed and unpacked length."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, 24 + len(body) + 8, len(record))
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


@dataclass
class Archive(InputPartition):
    path: str


class WarcSource(DataSource):
    """The format ``warc``.  Its option ``path`` is a full address, or lies on the default file system that ``root`` names."""

    root = "file:/"

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self._address(), self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode append")
        return WarcWriter(self._address())

    def _address(self) -> str:
        path = self.options["path"]
        return path if ":/" in path else self.root.rstrip("/") + "/" + path.lstrip("/")


class WarcWriter(DataSourceArrowWriter):
    """Writes a file per task; files count once the job has listed them, so those of failed tasks never do."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = open_store(self.path)
        system.create_dir(folder)
        files, out = [], None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None or out.tell() >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{folder}/{files[-1]}", compression=None)
                out.write(_packed(_record({name: batch.column(name)[i].as_py() for name in batch.schema.names})))
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = open_store(self.path)
        system.create_dir(folder)
        with system.open_output_stream(f"{folder}/{LISTING}-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, EqualTo | In) and len(f.attribute) == 1 else None
            if column in HEADERS and column != "payload_bytes":
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[Archive]:
        """One per archive: those listed by finished writes, or all archives of a folder from elsewhere."""
        system, folder = open_store(self.path)
        names = [f.base_name for f in system.get_file_info(fs.FileSelector(folder))]
        listings = [n for n in names if n.startswith(LISTING)]
        if listings:
            names = []
            for listing in listings:
                with system.open_input_stream(f"{folder}/{listing}") as file:
                    names += json.loads(file.read())
        return [Archive(f"{self.path}/{n}") for n in sorted(names) if n.endswith(ENDINGS)]

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark's way of reading a folder without archives
            return
        system, path = open_store(partition.path)
        schema = pa.schema([*[(c, pa.int64() if c == "payload_bytes" else pa.string()) for c in HEADERS], ("payload", pa.binary())])
        rows, held = [], 0
        with system.open_input_stream(path, compression=None, buffer_size=1 << 20) as file:
            for row in self._records(file):
                rows.append(row)
                held += len(row["payload"] or b"") + HEAD_BYTES // 8
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, file) -> Iterator[dict]:
        for packed in _members(file):
            unpacker = zlib.decompressobj(-15)
            start = unpacker.decompress(packed, HEAD_BYTES)
            while b"\r\n\r\n" not in start and not unpacker.eof:
                start += unpacker.decompress(unpacker.unconsumed_tail, HEAD_BYTES)
            head, _, block = start.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
            row = {column: fields.get(header) for column, header in HEADERS.items()}
            if any(row[column] not in values for column, values in self.wanted.items()):
                continue
            row["payload_bytes"] = None if row["payload_bytes"] is None else int(row["payload_bytes"])
            row["payload"] = None
            if self.payload and row["record_type"] != "revisit":
                block = (block + unpacker.decompress(unpacker.unconsumed_tail))[:int(fields["Content-Length"])]
                # A message has its own headers before the payload; other blocks are the payload.
                message = fields.get("Content-Type", "").startswith("application/http")
                row["payload"] = block.partition(b"\r\n\r\n")[2] if message else block
            yield row


def _members(file) -> Iterator[bytes]:
    """The packed records of an archive; one without stated lengths has to be unpacked to find where it ends."""
    rest = file.read(5)
    if rest == b"WARC/":
        yield from _plain_records(file, rest)
        return
    while True:
        rest += file.read(12 - len(rest)) if len(rest) < 12 else b""
        if len(rest) < 12:
            return
        if not rest.startswith(b"\x1f\x8b\x08"):
            raise ValueError("not a gzip member")
        flags, extra = rest[3], 0
        if flags & 4:
            extra = struct.unpack("<H", rest[10:12])[0]
            rest += file.read(max(0, 12 + extra - len(rest)))
        if flags == 4 and extra == 12 and rest[12:14] == b"sl":
            length = struct.unpack("<I", rest[16:20])[0]
            rest += file.read(max(0, length - len(rest)))
            yield rest[24:length - 8]
            rest = rest[length:]
            continue
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            piece = rest or file.read(1 << 16)
            if not piece:
                raise ValueError("archive ends inside a record")
            parts.append(unpacker.decompress(piece))
            rest = b""
        rest = unpacker.unused_data
        yield _stored(b"".join(parts))


def _stored(record: bytes) -> bytes:
    """A record in the form of a packed one."""
    packer = zlib.compressobj(0, zlib.DEFLATED, -15)
    return packer.compress(record) + packer.flush()


def _plain_records(file, rest: bytes) -> Iterator[bytes]:
    """The records of an archive that is not packed."""
    while True:
        while b"\r\n\r\n" not in rest:
            piece = file.read(HEAD_BYTES)
            if not piece:
                if rest.strip():
                    raise ValueError("archive ends inside a record")
                return
            rest = (rest + piece).lstrip(b"\r\n")  # line breaks end the record before
        head = rest.partition(b"\r\n\r\n")[0]
        length = next(int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        end = len(head) + 4 + length
        rest += file.read(max(0, end - len(rest)))
        yield _stored(rest[:end])
        rest = rest[end:].lstrip(b"\r\n")


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    WarcSource.root = shared_uri(spark, "/")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                 least_bytes: int = 0) -> DataFrame:
    """A record per page, without writing equal payloads twice.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the
    largest key becomes a response and the others revisits that refer to it.
    Shorter ones all become responses, as do all rows with the largest key if
    it repeats, and rows without key.  Null pages have an empty payload.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    last = rows.groupBy("sha1").agg(F.max("key").alias("last"))
    size = F.octet_length("payload").cast("bigint")
    again = F.coalesce((F.col("key") != F.col("last")) & (size >= least_bytes), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))

    @F.pandas_udf("string")
    def base32(digests):
        return digests.map(lambda d: "sha1:" + b32encode(bytes.fromhex(d)).decode())

    last = last.withColumn("payload_digest", base32("sha1"))
    return rows.join(last, "sha1").select(
        name("key").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "url",
        "payload_digest", size.alias("payload_bytes"), F.when(again, name("last")).alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives in the shared folder, read them back, and report each record."""
    register(spark)
    folder = new_run_dir(spark, "archives")
    page_records(read_table(spark, tables, "pages")).write.format("warc").mode("append").save(folder)
    number = lambda c: F.regexp_extract(c, "^<urn:page:(.*)>$", 1).cast("bigint")
    return spark.read.format("warc").load(folder).select(
        number("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
