"""Web archives: write pages as WARC files, give every record a gzip member of its own, read records by offset.

Archives are first written as one gzip stream each, as many crawlers do. Such a
file can only be read from its start. The normaliser inflates it once and writes
every record as its own member, with an index of offsets beside the archive, so
that any record can be read alone.

Files are written by the tasks, under names of their own, into a folder that all
executors share. The returned tables name the files of finished tasks only; a
task that ran twice leaves a file that no table names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.tables import read_corpus
from recspark.llm.uneven import join_classes
from recspark.session import materialize, run_dir

LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
PIECE = 1 << 20
PAGE_URN = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def headers(first: str, fields: dict[str, object]) -> bytes:
    """A header block with the empty line that ends it; fields without a value are left out."""
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """WARC record of one page: a response, or a revisit of page ``refers_to``, which has the same payload.

    A revisit keeps the HTTP headers and the digest of the payload, not the payload.
    """
    http = headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{PAGE_URN}{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    return head + block + b"\r\n\r\n"


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next header block as bytes and as a dictionary with lower-case names; empty at the end of the stream."""
    lines = []
    while (line := stream.readline()) not in (b"\r\n", b""):
        lines.append(line)
    if lines and not line:
        raise ValueError("the archive ends inside a header")
    fields = (x.decode("utf-8", "replace").partition(":") for x in lines[1:])
    return b"".join([*lines, line]), {name.strip().lower(): value.strip() for name, _, value in fields}


def normalise(source: BinaryIO, sink: BinaryIO, level: int = 6) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Copy a gzipped archive, each record as its own member; yields offset, length and header of every member.

    The source is inflated once, in pieces, whatever its members are. An archive
    that ends within a record is an error.
    """
    offset = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while True:
            head, fields = read_header(stream)
            if not head:
                return
            member = zlib.compressobj(level, zlib.DEFLATED, 31)
            length = sink.write(member.compress(head))
            left = int(fields["content-length"]) + 4  # two line ends close a record
            while left:
                piece = stream.read(min(left, PIECE))
                if not piece:
                    raise ValueError("the archive ends inside a record")
                length += sink.write(member.compress(piece))
                left -= len(piece)
            length += sink.write(member.flush())
            yield offset, length, fields
            offset += length


def read_member(data: bytes) -> dict[str, object]:
    """A page record from its gzip member, as a row of ``RECORDS``; a payload that does not fit its digest is an error."""
    record = gzip.decompress(data)
    end = record.index(b"\r\n\r\n") + 4
    fields = {k.lower(): v for k, v in (x.split(": ", 1) for x in record[:end].decode().split("\r\n")[1:-2])}
    block = record[end : end + int(fields["content-length"])]
    http_end = block.index(b"\r\n\r\n") + 4
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    page = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix(PAGE_URN)) else None
    if fields["warc-type"] == "revisit":
        payload, size = None, int(re.search(rb"Content-Length: (\d+)", block)[1])
    else:
        payload = block[http_end:]
        size = len(payload)
        if hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
    return {
        "page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"), "payload_bytes": size, "payload_digest": digest.hex(), "payload": payload,
    }


def _new_file(folder: str) -> str:
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}.warc.gz"


def _create(path: str):
    files, path = fs.FileSystem.from_uri(path)
    return files.open_output_stream(path, compression=None, buffer_size=PIECE)


def _open(path: str):
    files, path = fs.FileSystem.from_uri(path)
    return files.open_input_file(path)


def same_payloads(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """(page_id, content, refers_to) of pages whose payload a page with a larger id has too.

    ``pages`` has page_id and content (a digest), and size. Payloads under ``least_bytes`` are never shared.
    """
    large = materialize(pages.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "content"), "payloads")
    shared = large.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_least"), F.count("*").alias("copies"))
    shared = shared.where("_least < refers_to").drop("_least")
    return join_classes(large, shared, "content").where("page_id < refers_to").select("page_id", "content", "refers_to").distinct()


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write every page into WARC files of one gzip stream each; returns (archive, records) of the files.

    Of pages with equal payloads of 1000 bytes or more the one with the largest
    key is a response and the others revisit it. Null html is an empty payload.
    Rows with a null key are responses without a page number; rows that repeat a
    key and its payload are written alike. A file is closed once it holds
    ``archive_bytes`` before compression.
    """
    content = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), content.alias("payload"))
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    copies = same_payloads(rows.select("page_id", "content", F.octet_length("payload").alias("size")))
    rows = rows.join(copies, ["page_id", "content"], "left").select("page_id", "url", "payload", "refers_to")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        path = None
        for batch in batches:
            for page in zip(*(batch.column(name) for name in ("page_id", "url", "payload", "refers_to")), strict=True):
                if path is None:
                    path, records, size = _new_file(folder), 0, 0
                    sink, stream = _create(path), zlib.compressobj(1, zlib.DEFLATED, 31)
                record = page_record(*(x.as_py() for x in page), date)
                sink.write(stream.compress(record))
                records, size = records + 1, size + len(record)
                if size >= archive_bytes:
                    sink.write(stream.flush())
                    sink.close()
                    yield pa.RecordBatch.from_pydict({"archive": [path], "records": [records]})
                    path = None
        if path is not None:
            sink.write(stream.flush())
            sink.close()
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [records]})

    return materialize(rows.mapInArrow(write, "archive string, records long"), "archives")


def _one_task_each(archives: DataFrame) -> DataFrame:
    return archives.repartition(max(1, archives.count()))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the files in ``archives`` (archive) with one gzip member a record, and an index beside each.

    Returns (archive, index, records). An index has a line per record with its
    offset, length, type and id, separated by tabs.
    """

    def rewrite(batches):
        for batch in batches:
            for old in batch.column("archive").to_pylist():
                path, records = _new_file(folder), 0
                index = path.removesuffix(".warc.gz") + ".idx"
                with _open(old) as source, _create(path) as sink, _create(index) as lines:
                    for offset, length, fields in normalise(source, sink):
                        lines.write(f"{offset}\t{length}\t{fields['warc-type']}\t{fields['warc-record-id']}\n".encode())
                        records += 1
                yield pa.RecordBatch.from_pydict({"archive": [path], "index": [index], "records": [records]})

    return materialize(_one_task_each(archives.select("archive")).mapInArrow(rewrite, "archive string, index string, records long"), "normalised")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Page records of normalised ``archives`` (archive, index), each read by its offset; see ``RECORDS``.

    Sizes and digests are those of the full payload, also for revisits, which
    have no payload of their own. Without ``payloads`` that column is null.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])

    def read(batches):
        for batch in batches:
            for path, index in zip(batch.column("archive").to_pylist(), batch.column("index").to_pylist(), strict=True):
                rows, size = [], 0
                with _open(path) as records, io.BufferedReader(_open(index)) as lines:
                    for line in lines:
                        offset, length, kind, _ = line.split(b"\t")
                        if kind not in (b"response", b"revisit"):
                            continue
                        records.seek(int(offset))
                        row = read_member(records.read(int(length)))
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        size += len(row["payload"] or b"") + 200
                        if size >= PIECE:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return _one_task_each(archives.select("archive", "index")).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and report every record as read back from them."""
    folder = run_dir(spark, "web-archive")
    written = write_archives(read_corpus(spark, data_dir, "pages"), f"{folder}/streams")
    records = read_archives(normalise_archives(written, f"{folder}/records"), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


ARCHIVED_PAGES_SQL = """
SELECT page_id, octet_length(encode(h)) AS payload_bytes, sha1(h) AS payload_digest,
  CASE WHEN octet_length(encode(h)) >= 1000 AND page_id < last THEN 'revisit' ELSE 'response' END AS record_type,
  CASE WHEN octet_length(encode(h)) >= 1000 AND page_id < last THEN last END AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS h, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last FROM pages)
"""
