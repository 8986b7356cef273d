"""WARC files as a Spark data source, and web pages archived with it."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader
from typing import BinaryIO
from uuid import uuid4

from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter,
                                    In, InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from ..session import checkpoint_root

# Columns of a record and the WARC header that each is stored in.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ("record_id string, record_type string, target_uri string, date string, "
          "payload_digest string, refers_to string, payload_bytes long, payload binary")
HTTP_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


def record_bytes(row) -> bytes:
    """One WARC/1.1 record whose block is an HTTP response.

    A revisit holds the HTTP header alone; its Content-Length still tells the size
    of the payload that it repeats.  Line breaks in a value are written as in addresses.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    block = http + (b"" if row.record_type == "revisit" else bytes(row.payload or b""))
    lines = [f"{header}: {row[column]}".replace("\r", "%0D").replace("\n", "%0A") for column, header in HEADERS.items()
             if row[column] is not None]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """The next record's headers by lower-case name; None at the end of the file."""
    while (line := stream.readline()) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record where one should start: {line[:40]!r}")
    headers = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def read_records(stream: BinaryIO, columns: list[str], wanted: dict[str, set]) -> Iterator[tuple]:
    """Rows of the records whose header columns have one of the ``wanted`` values.

    Headers are parsed first.  The block of a record that isn't wanted is passed
    over, and payloads are read only where ``payload`` is among the columns.
    """
    while (headers := read_headers(stream)) is not None:
        length = int(headers["content-length"])
        row = {column: headers.get(header.lower()) for column, header in HEADERS.items()}
        if any(row[column] not in values for column, values in wanted.items()):
            stream.seek(length, 1)
            continue
        end = stream.tell() + length
        if "http" in headers.get("content-type", ""):
            http = b""
            while stream.tell() < end and (line := stream.readline()).strip():
                http += line
            stated = HTTP_LENGTH.search(http)
            row["payload_bytes"] = int(stated[1]) if stated else end - stream.tell()
        else:
            row["payload_bytes"] = length
        if "payload" in columns:
            row["payload"] = stream.read(end - stream.tell()) if row["record_type"] != "revisit" else None
        stream.seek(end - stream.tell(), 1)
        yield tuple(row[column] for column in columns)


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class WrittenFile(WriterCommitMessage):
    path: str


class WarcReader(DataSourceReader):
    """A partition per file; header predicates are applied before payloads are read."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and f.attribute[0] in HEADERS and len(f.attribute) == 1:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, folder = arrow_fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(arrow_fs.FileSelector(folder, recursive=True))
        names = sorted(f.path for f in found if f.path.endswith((".warc", ".warc.gz")))
        return [ArchiveFile(name) for name in names]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        files, _ = arrow_fs.FileSystem.from_uri(self.path)
        with files.open_input_file(partition.path) as raw:
            stream = BufferedReader(raw, 1 << 20)
            if partition.path.endswith(".gz"):
                stream = gzip.GzipFile(fileobj=stream)
            yield from read_records(stream, self.columns, self.wanted)


class WarcWriter(DataSourceWriter):
    """A file per task, each record its own gzip member; files of tasks that failed
    never get their final name."""

    def __init__(self, path: str, level: int):
        self.path, self.level = path, level

    def write(self, rows: Iterator) -> WrittenFile:
        files, folder = arrow_fs.FileSystem.from_uri(self.path)
        files.create_dir(folder)
        name = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid4().hex}.open"
        with files.open_output_stream(name, compression=None) as out:
            for row in rows:
                packer = zlib.compressobj(self.level, wbits=31)
                out.write(packer.compress(record_bytes(row)) + packer.flush())
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        files, _ = arrow_fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            files.move(message.path, message.path.removesuffix("open") + "warc.gz")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        files, _ = arrow_fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            files.delete_file(message.path)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc")``.

    The folder may be in any store that pyarrow opens by its address.  A schema
    with fewer of the columns reads less: without ``payload``, payloads are
    skipped.  Filters on header columns select records by their headers.  Reading
    needs ``spark.sql.python.filterPushdown.enabled``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC files are only added to a folder; use mode append")
        return WarcWriter(self.options["path"], int(self.options.get("level", 4)))


def base32_sha1(data: Column | str) -> Column:
    """SHA-1 of a binary column in base32, as WARC files state digests."""
    digest = F.sha1(data)
    # 5 hexadecimal digits are 4 digits to the base 32.
    parts = (F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _page_uri(page_id: Column | str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))


def _page_id(uri: Column | str) -> Column:
    return F.regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).cast("long")


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (page_id, url, html) as WARC records.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest page_id is a response and the others are revisits that refer to it.
    A null html is an empty payload.  Copies are counted per digest before anything
    is shuffled, so a page with very many copies burdens no single task.  Records
    are dated with the time at which the query starts.
    """
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
            .withColumn("digest", base32_sha1("payload")))
    first = (rows.groupBy(F.col("digest").alias("copied"))
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).filter("copies > 1"))
    size = F.octet_length("payload").cast("long")
    revisit = F.coalesce((F.col("first_id") != F.col("page_id")) & (size >= least_bytes), F.lit(False))
    return rows.join(first, F.col("digest") == F.col("copied"), "left").select(
        _page_uri("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), now.alias("date"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(revisit, _page_uri("first_id")).alias("refers_to"), size.alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, folder: str) -> None:
    """Add a WARC record for every page to the archive files in ``folder``."""
    pages.sparkSession.dataSource.register(WarcDataSource)
    page_records(pages).write.format("warc").mode("append").save(folder)


def read_archive(spark: SparkSession, folder: str, schema: str = SCHEMA) -> DataFrame:
    """Records of all archive files under ``folder``; name only the columns needed.

    Turns filter push-down for Python sources on, which the reader relies on.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(schema).load(folder)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``pages`` written to WARC files and read back from them."""
    folder = f"{checkpoint_root(spark)}/web-archive-{uuid4().hex}"
    archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    records = read_archive(spark, folder)
    # Responses are measured by the payload that was read, revisits by what they state.
    digest = F.when(F.col("record_type") == "response", base32_sha1("payload")).otherwise(
        F.regexp_replace("payload_digest", "^sha1:", ""))
    return records.select(
        _page_id("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type", _page_id("refers_to").alias("refers_to"))
