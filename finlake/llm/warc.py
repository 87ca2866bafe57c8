"""WARC archives as a Spark data source (format ``warc``).

Reading plans partitions over the archive files. Conditions on the type of records and on header
fields are taken over from the query, and records are decided on by their headers alone: the
payload of an unwanted record is skipped, not decoded. Writing makes one or more archives per
task, which appear in the folder only when the whole write has succeeded.

Archives are reached through Arrow's file systems (local, HDFS, S3, GCS), by path or address.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

# Columns and the header fields that hold them. Payload-Length is an extension field with the
# length of the full payload, which a revisit record doesn't have with it.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "Payload-Length",
}
SCHEMA = ", ".join(f"{c} {'long' if c == 'payload_bytes' else 'string'}" for c in FIELDS) + ", payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 256 << 20
STAGING = "_unfinished"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@dataclass
class Archives(InputPartition):
    """Archive files read by one task."""

    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    """Archives that one task has finished."""

    names: list[str]


class WarcReader(DataSourceReader):
    """Options: ``path`` (a folder or an archive), ``payload`` (``false``: headers only)."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column not in FIELDS:
                yield f
            elif isinstance(f, EqualTo):
                self.wanted.append((column, frozenset([f.value])))
            elif isinstance(f, In):
                self.wanted.append((column, frozenset(f.value)))
            else:
                yield f

    def partitions(self) -> list[Archives]:
        """Files in groups of up to ``ARCHIVE_BYTES``; a larger file is read alone."""
        system, path = file_system(self.path)
        found = [system.get_file_info(path)]
        if found[0].type == fs.FileType.Directory:
            found = system.get_file_info(fs.FileSelector(path))
        files = [f for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))]
        groups: list[Archives] = []
        room = 0
        for f in sorted(files, key=lambda f: f.path):
            if f.size > room:
                groups.append(Archives([]))
                room = ARCHIVE_BYTES
            groups[-1].paths.append(f.path)
            room -= f.size
        return groups or [Archives([])]

    def read(self, partition: Archives) -> Iterator[tuple]:
        system, _ = file_system(self.path)
        for path in partition.paths:
            if path.endswith(".gz"):
                with gzip.open(system.open_input_file(path)) as f:
                    yield from self.records(f)
            else:
                with io.BufferedReader(system.open_input_file(path), 1 << 20) as f:
                    yield from self.records(f)

    def records(self, f: io.BufferedIOBase) -> Iterator[tuple]:
        while line := f.readline():
            if not line.startswith(b"WARC/"):
                if line.strip():
                    raise ValueError(f"no WARC record where one should begin: {line[:80]!r}")
                continue
            header = read_header(f)
            length = int(header["content-length"])
            values = {c: header.get(name.lower()) for c, name in FIELDS.items()}
            if values["payload_bytes"] is not None:
                values["payload_bytes"] = int(values["payload_bytes"])
            if values["payload_digest"] is not None:
                values["payload_digest"] = values["payload_digest"].removeprefix("sha256:")
            if all(values[column] in allowed for column, allowed in self.wanted):
                with_payload = self.payload and length
                payload = decode_payload(f.read(length), header) if with_payload else None
                if not with_payload:
                    f.seek(length, 1)
                yield (*values.values(), payload)
            else:
                f.seek(length, 1)


def read_header(f: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    fields = {}
    while line := f.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def decode_payload(block: bytes, header: dict[str, str]) -> bytes:
    """The payload of a record's block: an HTTP message's body, unpacked, or else the block."""
    if not header.get("content-type", "").startswith("application/http"):
        return block
    f = io.BytesIO(block)
    f.readline()
    message = read_header(f)
    body = f.read()
    return gzip.decompress(body) if message.get("content-encoding") == "gzip" else body


def encode_record(row: dict) -> bytes:
    """One record. Only responses carry a payload. Line breaks in fields are escaped."""
    header = [b"WARC/1.1"]
    for column, name in FIELDS.items():
        if row[column] is not None:
            value = str(row[column]).replace("\r", "%0D").replace("\n", "%0A")
            header.append(f"{name}: {'sha256:' if column == 'payload_digest' else ''}{value}".encode())
    block = b""
    if row["record_type"] == "revisit":
        header.append(f"WARC-Profile: {REVISIT_PROFILE}".encode())
    else:
        body = gzip.compress(row["payload"] or b"", 4, mtime=0)
        message = f"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Length: {len(body)}\r\n\r\n"
        block = message.encode() + body
        header.append(b"Content-Type: application/http;msgtype=response")
    header.append(f"Content-Length: {len(block)}".encode())
    return b"\r\n".join(header) + b"\r\n\r\n" + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    """Writes rows with the columns of ``SCHEMA`` to the folder ``path``."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = file_system(self.path)
        system.create_dir(f"{folder}/{STAGING}", recursive=True)
        names: list[str] = []
        out, size = None, 0
        for batch in iterator:
            for at in range(0, batch.num_rows, 200):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc")
                    out, size = system.open_output_stream(f"{folder}/{STAGING}/{names[-1]}"), 0
                data = b"".join(map(encode_record, batch.slice(at, 200).to_pylist()))
                out.write(data)
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = file_system(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.move(f"{folder}/{STAGING}/{name}", f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        system, folder = file_system(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.delete_file(f"{folder}/{STAGING}/{name}")


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` after registration."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark) -> None:
    """Make the format known to a session, and let it take over conditions."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def capture_records(pages: DataFrame, record_id: str, uri: str, body: str, min_bytes: int = 100) -> DataFrame:
    """WARC records of pages, columns as in ``SCHEMA``.

    Of pages with equal bodies of ``min_bytes`` or more, the one with the smallest ``record_id``
    is a response and the others revisit it. All others are responses. A null body is empty. Rows
    that repeat the smallest id are responses as well; a row without an id is one too.
    """
    payload = F.encode(F.coalesce(F.col(body), F.lit("")), "UTF-8")
    rows = pages.select(F.col(record_id).alias("id"), F.col(uri).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.length("payload").cast("long")})
    bodies = rows.where(F.col("payload_bytes") >= min_bytes).select("payload_digest", "id")
    first = bodies.groupBy("payload_digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = bodies.join(first, "payload_digest").where("id > first").select("id", "payload_digest", "first").distinct()
    named = rows.join(again, ["id", "payload_digest"], "left")
    return named.select(
        record_uri("id").alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        "target_uri",
        record_uri("first").alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
    )


def record_uri(column: str) -> Column:
    """Record ids have to be URIs in angle brackets."""
    return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))


def id_of(column: str) -> Column:
    """The id within a record's URI."""
    return F.regexp_extract(column, r"^<urn:page:(.*)>$", 1)
