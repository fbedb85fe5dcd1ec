"""Writing and reading web archives (WARC files), and putting captures together.

A capture is one visit to a page. It leaves three records: the request, the response (or
a *revisit*, if the same content is stored already) and metadata. The last two kinds of
side records name their response as concurrent, by which :func:`captures` joins them.

Archives are ordinary ``.warc.gz`` files with one gzip member for each record. Each task
writes a file of its own and reports it; only reported files are read, so a task that
runs twice leaves no double records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.storage import new_folder, shuffle_partitions, stored

# Shorter payloads are stored again rather than referred to.
LEAST_REVISITED = 1000
# Payload in one archive, in bytes before compression.
ARCHIVE_BYTES = 256 << 20

_FILES = "path string, records bigint"
_RECORDS = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_digest string, payload_bytes bigint, fields map<string,string>, payload binary"
)
_CHUNK = 1 << 16


def _record(kind: str, record_id: str, date: str, block: bytes, content: str, **headers: str | None) -> bytes:
    """One record as a gzip member. Names of headers have ``_`` for ``-``."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in headers.items() if value is not None]
    lines += [f"Content-Type: {content}", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 3, mtime=0)


def response_id(page: int, digest: str) -> str:
    """The identifier of a page's response, which can be named before it is written."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{digest}')}"


def _capture(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> Iterator[bytes]:
    """The records of one page; ``first`` is the page whose response has its payload."""
    # Signs that would end a header are written as in URLs.
    uri = None if url is None else "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    own = response_id(page, digest) if page is not None else f"urn:uuid:{uuid.uuid4()}"
    about = {"WARC_Target_URI": uri, "WARC_Payload_Digest": digest}
    if first is None:
        yield _record("response", own, date, http + payload, "application/http;msgtype=response", **about)
    else:
        about |= {"WARC_Refers_To": f"<{response_id(first, digest)}>", "WARC_Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record("revisit", own, date, http, "application/http;msgtype=response", **about)
    about = {"WARC_Target_URI": uri, "WARC_Concurrent_To": f"<{own}>"}
    asked = f"GET {uri or '/'} HTTP/1.1\r\n\r\n".encode()
    yield _record("request", f"urn:uuid:{uuid.uuid4()}", date, asked, "application/http;msgtype=request", **about)
    fields = "".join(f"{k}: {v}\r\n" for k, v in (("page", page), ("revisits", first)) if v is not None)
    yield _record("metadata", f"urn:uuid:{uuid.uuid4()}", date, fields.encode(), "application/warc-fields", **about)


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _write(folder: str, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _located(folder)
        out, path, size, count = None, "", 0, 0
        for batch in batches:
            for page, url, payload, first in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, size, count = f"{folder}/{name}", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)  # records are compressed already
                payload = payload.as_py() or b""
                for record in _capture(page.as_py(), url.as_py(), payload, first.as_py(), date):
                    out.write(record)
                    count += 1
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return run


def write_archives(
    pages: DataFrame, page: str = "page_id", url: str = "url", html: str = "html", date: str = "2025-01-01T00:00:00Z"
) -> DataFrame:
    """Write every page as a capture; returns ``path`` and ``records`` of each archive.

    Of pages with equal payloads of at least ``LEAST_REVISITED`` bytes, the one with the
    largest id is stored as a response, the others as revisits to it. Null payloads are
    empty; rows that repeat the largest id are responses, as are rows without an id
    whose payload no row with an id has. Rows that repeat both id and payload share one
    identifier. Other columns are not read.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col(page).cast("bigint").alias("page"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).cast("binary").alias("payload")
    )
    marked = pages.withColumn("mark", F.unhex(F.sha1("payload")))
    firsts = (
        marked.where(F.octet_length("payload") >= LEAST_REVISITED)
        .groupBy("mark").agg(F.max("page").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    first = F.when(F.col("page").isNull() | (F.col("page") < F.col("first")), F.col("first"))
    rows = marked.join(firsts, "mark", "left").select("page", "url", "payload", first.alias("first"))
    folder = new_folder(spark, "archives")
    _make_folder(spark, folder)
    return stored(rows.mapInArrow(_write(folder, date), _FILES), "archive-list")


def _make_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


class _Reader:
    """Bytes of a file with one or more gzip members, unpacked as they are asked for."""

    def __init__(self, file):
        self.file, self.raw, self.data, self.unpack = file, b"", bytearray(), zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.unpack.eof:
            self.raw, self.unpack = self.unpack.unused_data, zlib.decompressobj(31)
        if not self.raw:
            self.raw = self.file.read(_CHUNK)
            if not self.raw:
                return False
        self.data += self.unpack.decompress(self.raw)
        self.raw = b""
        return True

    def read(self, size: int) -> bytes:
        while len(self.data) < size:
            if not self._more():
                raise EOFError("the archive ends inside a record")
        found = bytes(self.data[:size])
        del self.data[:size]
        return found

    def head(self) -> dict[str, str] | None:
        """The headers of the next record, with names in small letters."""
        while True:
            while self.data.startswith(b"\r\n"):  # what ends the record before
                del self.data[:2]
            if (end := self.data.find(b"\r\n\r\n")) >= 0:
                break
            if not self._more():
                if self.data.strip():
                    raise EOFError("the archive ends inside a record")
                return None
        lines = self.read(end + 4).decode("utf-8", "replace").strip().split("\r\n")
        return _headers(lines[1:])


def _headers(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def _digest(header: str | None) -> str | None:
    """A labelled digest as bare small hexadecimal digits."""
    if not header:
        return None
    value = header.partition(":")[2] or header
    return base64.b32decode(value).hex() if len(value) == 32 else value.lower()


def _parse(head: dict[str, str], block: bytes, keep: bool) -> tuple:
    """One row of _RECORDS."""

    def named(header: str) -> str | None:
        return head[header].strip("<>") if header in head else None

    kind, fields, payload = head.get("warc-type"), {}, block
    if head.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        fields = _headers(top.decode("utf-8", "replace").split("\r\n")[1:])
    elif head.get("content-type") == "application/warc-fields":
        fields, payload = _headers(block.decode("utf-8", "replace").split("\r\n")), b""
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if kind == "revisit":  # the payload is elsewhere
        size, digest = int(fields.get("content-length", 0)), _digest(head.get("warc-payload-digest"))
    return (
        named("warc-record-id"), kind, named("warc-concurrent-to"), named("warc-refers-to"), named("warc-target-uri"),
        head.get("warc-date"), digest, size, list(fields.items()), payload if keep else None,
    )


def _read(keep: bool) -> Callable:
    kinds = [*[pa.string()] * 7, pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]
    names = [part.split()[0] for part in _RECORDS.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = _located(path)
                rows, size = [], 0
                with store.open_input_stream(place, compression=None) as file:
                    reader = _Reader(file)
                    while (head := reader.head()) is not None:
                        rows.append(_parse(head, reader.read(int(head.get("content-length", 0))), keep))
                        size += rows[-1][7] if keep else 0
                        if len(rows) >= 2000 or size >= 8 << 20:
                            yield packed(rows)
                            rows, size = [], 0
                if rows:
                    yield packed(rows)

    return run


def read_records(files: DataFrame, path: str = "path", keep_payload: bool = True) -> DataFrame:
    """Every record of the archives listed in ``files``. ``fields`` holds the HTTP headers
    or the lines of a metadata record; a revisit has the digest and size of the payload
    that it refers to."""
    return files.select(path).repartition(shuffle_partitions(files.sparkSession)).mapInArrow(_read(keep_payload), _RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit: ``capture`` (the record), ``request`` and
    ``metadata`` (the records that name it as concurrent; null if there are none). Of
    several of a kind, the one with the smallest identifier counts. ``records`` is read
    twice, so it should be a stored table."""

    def side(kind: str) -> Column:
        here = F.col("record_type") == kind
        row = F.struct(*(c for c in records.columns if c not in ("payload", "record_type", "concurrent_to")))
        return F.min_by(F.when(here, row), F.when(here, F.col("record_id")))

    sides = records.where("record_type in ('request', 'metadata') and concurrent_to is not null")
    sides = sides.groupBy(F.col("concurrent_to").alias("named")).agg(side("request").alias("request"), side("metadata").alias("metadata"))
    main = records.where("record_type in ('response', 'revisit')").select("record_id", F.struct(*records.columns).alias("capture"))
    return main.join(sides, main.record_id == sides.named, "left").select("capture", "request", "metadata")
