"""WARC archives as a Spark data source.

``df.write.format("warc").save(folder)`` writes compressed archives and
``spark.read.format("warc").load(folder)`` reads them.  The reader plans one
partition per group of files.  It decodes a record's headers first; records
that the header predicates reject, and payloads that the schema leaves out,
are skipped without being decompressed.

Predicates are pushed down as options, such as
``.option("record_type", "response")``.  Spark can hand filters to Python data
sources by itself, but it then keeps them for later queries on the same
DataFrame, which would lose rows."""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema

from geohazard.llm import text as tx
from geohazard.storage import new_folder

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20


def open_folder(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system that a URI names, and the path in it."""
    if "://" in path or path.startswith("file:"):
        return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return pa.fs.LocalFileSystem(), path


def member(body: bytes) -> bytes:
    """A gzip member with its own compressed and plain size in the extra
    field ``sl``, so that readers can skip it."""
    packer = zlib.compressobj(5, zlib.DEFLATED, -15)
    packed = packer.compress(body) + packer.flush()
    size = 24 + len(packed) + 8
    extra = b"sl" + struct.pack("<HII", 8, size, len(body) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + packed
            + struct.pack("<II", zlib.crc32(body), len(body) & 0xFFFFFFFF))


def _line(value: str) -> str:
    """A header value on one line."""
    return re.sub(r"[\r\n]+", " ", value)


def record(row: dict, date: str) -> bytes:
    """A response record, or a revisit record without the payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    head = [f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{_line(row['record_id'])}>", f"WARC-Date: {date}"]
    if row["target_uri"] is not None:
        head.append(f"WARC-Target-URI: {_line(row['target_uri'])}")
    head.append(f"WARC-Payload-Digest: sha256:{row['payload_digest']}")
    if row["refers_to"] is not None:
        head += [f"WARC-Refers-To: <{_line(row['refers_to'])}>", f"WARC-Profile: {IDENTICAL}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return member(("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + http + payload + b"\r\n\r\n")


def parse_headers(head: bytes) -> dict[str, str]:
    """Header names in lower case with their values."""
    found = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(file, wanted, with_payload: bool):
    """Rows of SCHEMA from an open archive.  ``wanted`` judges the header
    fields; only what it accepts is decoded further."""
    rest = b""
    while True:
        start = rest or file.read(1 << 13)
        if not start:
            return
        while len(start) < 24 and (more := file.read(1 << 13)):
            start += more
        size = struct.unpack_from("<I", start, 16)[0] if start[3] & 4 and start[12:14] == b"sl" else None
        unpack = zlib.decompressobj(31)
        body = unpack.decompress(start, 1 << 12)
        while b"\r\n\r\n" not in body and not unpack.eof:
            chunk = unpack.unconsumed_tail or file.read(1 << 13)
            start += b"" if unpack.unconsumed_tail else chunk
            body += unpack.decompress(chunk, 1 << 12)
        head, _, body = body.partition(b"\r\n\r\n")
        headers = parse_headers(head)
        row = {k: headers.get(h) for k, h in HEADERS.items()}
        row = {k: v[1:-1] if v and v[0] == "<" and v[-1] == ">" else v for k, v in row.items()}
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha256:") or None
        accepted = wanted(row)
        http = headers.get("content-type", "").startswith("application/http")
        whole = accepted and (with_payload or not http)
        parts = [body]
        while not unpack.eof and (whole or size is None or accepted and http and b"\r\n\r\n" not in parts[0]):
            chunk = unpack.unconsumed_tail
            if not chunk:
                chunk = file.read(1 << 16)
                if not chunk:
                    raise EOFError("an archive ends within a record")
                start += chunk
            piece = unpack.decompress(chunk, 1 << 20)
            if whole:
                parts.append(piece)
            elif b"\r\n\r\n" not in parts[0]:
                parts[0] += piece
        # on to the next member
        if size is None:
            rest = unpack.unused_data
        elif size <= len(start):
            rest = start[size:]
        else:
            file.seek(size - len(start), 1)
            rest = b""
        if accepted:
            body = b"".join(parts)
            if http:
                block, _, body = body.partition(b"\r\n\r\n")
                row["payload_bytes"] = int(parse_headers(block).get("content-length") or 0)
            if whole:
                body = body[:-4]
                row["payload_bytes"] = row.get("payload_bytes", len(body))
                row["payload"] = body if row["record_type"] != "revisit" else None
            yield row


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class Reader(DataSourceReader):
    def __init__(self, path: str, schema, options: dict):
        self.path, self.schema = path, schema
        self.files_each = int(options.get("files_each", 1))
        self.equal = {c: options[c] for c in HEADERS if c in options}
        self.prefix = options.get("uri_prefix", "")

    def partitions(self):
        system, path = open_folder(self.path)
        found = sorted(f.path for f in system.get_file_info(pa.fs.FileSelector(path)) if f.path.endswith(".warc.gz"))
        return [Files(found[i:i + self.files_each]) for i in range(0, len(found), self.files_each)] or [Files([])]

    def wanted(self, row: dict) -> bool:
        return all(row[c] == v for c, v in self.equal.items()) and (row["target_uri"] or "").startswith(self.prefix)

    def read(self, partition):
        system, _ = open_folder(self.path)
        schema = to_arrow_schema(self.schema)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for row in read_records(file, self.wanted, "payload" in schema.names):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class Writer(DataSourceArrowWriter):
    """Writes one archive per task.  Tasks write under names of their own;
    the commit renames the archives of successful attempts."""

    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator):
        system, folder = open_folder(self.path)
        system.create_dir(folder)
        path, file = f"{folder}/{uuid.uuid4().hex}.warc.gz.part", None
        for batch in iterator:
            file = file or system.open_output_stream(path, compression=None)
            for row in batch.to_pylist():
                file.write(record(row, self.date))
        if file:
            file.close()
        return Written(path if file else None)

    def commit(self, messages):
        system, _ = open_folder(self.path)
        for m in messages:
            if m and m.path:
                system.move(m.path, m.path.removesuffix(".part"))

    def abort(self, messages):
        system, _ = open_folder(self.path)
        for m in messages:
            if m and m.path:
                system.delete_file(m.path)


class WarcSource(DataSource):
    """Options: path; files_each, the archives of one partition (1); a header
    column's name with the value it must have; uri_prefix, with which
    target_uri must begin; date, the time that written records carry."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> Reader:
        return Reader(self.options["path"], schema, dict(self.options))

    def writer(self, schema, overwrite: bool) -> Writer:
        return Writer(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, smallest: int = 100) -> DataFrame:
    """Archive records of web pages (page_id, url, html).

    Of pages with equal payloads of ``smallest`` bytes or more, that with the
    smallest page_id becomes a response, and the others revisit it without a
    payload of their own.  Null html is an empty payload.  Repeated rows of
    that smallest page_id are responses too.  A page without a page_id is
    recorded as ``urn:page:unknown``, and no other page revisits it."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("target_uri"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    copies = (pages.where(F.col("payload_bytes") >= smallest).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("unknown")))
    return pages.join(copies, "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), name("page_id").alias("record_id"),
        "target_uri", F.when(revisit, name("first")).alias("refers_to"), "payload_digest", "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, folder: str | None = None, payloads: bool = True, **options: str) -> DataFrame:
    """Write pages to archives in ``folder`` (by default a new one under the
    checkpoint folder) and return the archived records, read back with the
    reader's ``options``.  Without ``payloads`` that column is left out, and
    the reader skips the pages' bodies."""
    spark = pages.sparkSession
    register(spark)
    tx.bound_batches(spark)
    folder = folder or new_folder(spark, "archives")
    page_records(pages).write.format("warc").mode("append").save(folder)
    columns = SCHEMA if payloads else SCHEMA.replace(", payload binary", "")
    return spark.read.format("warc").schema(columns).options(**options).load(folder)
