"""Write web pages as WARC archives and read selected records back by byte ranges.

Each task writes its own archive files, one gzip member per record, and the index comes first in
every later step: it holds each record's file, offset, length, URL and digest. Reading sorts the
selected index rows by file and offset, joins neighbouring ranges into one read, and takes the
records out of it. Pages with equal payloads are stored once; the others are revisit records that
name the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An archive file is closed once it has this many bytes.
ARCHIVE_BYTES = 256 << 20
#: Ranges at most this far apart are read at once, up to READ_BYTES together.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Archives of this size are read by one task, smaller ones by as many as there are cores.
TASK_BYTES = 256 << 20

INDEX = "archive string, offset long, length long, url string, payload_digest string, record_type string, page_id long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_RECORD_ID = "urn:page:"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    columns = zip(*rows) if rows else [[] for _ in _names(schema)]
    return pa.RecordBatch.from_arrays([pa.array(c, types[f.split()[1]]) for c, f in zip(columns, schema.split(", "))], names=_names(schema))


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record as a gzip member; a revisit keeps the HTTP header and drops the body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, block = ("response", http + payload) if refers_to is None else ("revisit", http)
    uri = "".join(c for c in url or "" if c not in "\r\n")
    header = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_RECORD_ID}{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>"]
    header.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple:
    """A row of RECORDS from one gzip member; a revisit has no payload of its own."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))[16:])
    page, refers = (fields.get(k, "")[len(_RECORD_ID) + 1 : -1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged record of page {page}")
    return (int(page) if page else None, fields["WARC-Target-URI"], kind, int(refers) if refers else None, size, digest, payload if kind == "response" else None)


def _write(batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int) -> Iterator[pa.RecordBatch]:
    files, root = _file_system(folder)
    out, name, offset = None, "", 0
    for batch in batches:
        rows = []
        for page_id, url, html, refers_to in zip(*(batch.column(k) for k in range(4))):
            page_id, url, payload, refers_to = page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py()
            if out is None or offset >= archive_bytes:
                if out is not None:
                    out.close()
                # A repeated task writes files of its own; only the index of the one that counts names them.
                name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            record = record_bytes(page_id, url, payload, refers_to)
            out.write(record)
            rows.append((name, offset, len(record), url, payload_digest(payload), "response" if refers_to is None else "revisit", page_id))
            offset += len(record)
        yield _batch(rows, INDEX)
    if out is not None:
        out.close()


def write_archives(
    pages: DataFrame, folder: str, min_shared_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write one record per page below ``folder`` and return the written index.

    ``folder`` is a URI that every executor can write to; the index is stored there as Parquet.
    Of pages with equal payloads of at least ``min_shared_bytes`` bytes, the one with the largest id
    is stored and the others refer to it. A null payload is empty. Pages without an id are always
    stored; rows that repeat an id each get a record.
    """
    spark = pages.sparkSession
    files, root = _file_system(folder)
    files.create_dir(root, recursive=True)
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("html"), F.sha2(payload, 256).alias("key"))
    keyed = rows.filter(F.octet_length("html") >= min_shared_bytes).select("page_id", "key")
    stored = keyed.groupBy("key").agg(F.max("page_id").alias("stored"))
    revisits = keyed.join(stored, "key").filter(F.col("page_id") != F.col("stored")).select("page_id", "key", F.col("stored").alias("refers_to")).distinct()
    ready = rows.join(revisits, ["page_id", "key"], "left").select("page_id", "url", "html", "refers_to")
    ready.mapInArrow(partial(_write, folder=folder, archive_bytes=archive_bytes), INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _read(batches: Iterator[pa.RecordBatch], folder: str, gap: int, most: int) -> Iterator[pa.RecordBatch]:
    files, root = _file_system(folder)
    name, source = None, None
    for batch in batches:
        ranges = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
        k = 0
        while k < len(ranges):
            archive, begin, length = ranges[k]
            end, until = begin + length, k + 1
            while until < len(ranges) and ranges[until][0] == archive and ranges[until][1] <= end + gap and ranges[until][1] + ranges[until][2] - begin <= most:
                end = max(end, ranges[until][1] + ranges[until][2])
                until += 1
            if archive != name:
                name, source = archive, files.open_input_file(f"{root}/{archive}")
            data = source.read_at(end - begin, begin)
            yield _batch([parse_record(data[o - begin : o - begin + n]) for _, o, n in ranges[k:until]], RECORDS)
            k = until


def read_records(index: DataFrame, folder: str, gap: int = GAP_BYTES, most: int = READ_BYTES) -> DataFrame:
    """The records that the rows of ``index`` point to, with their payloads.

    ``index`` may be any selection of the written index. Rows are range-partitioned by file and
    offset into as many tasks as the records' total length needs.
    """
    rows = index.select("archive", "offset", "length")
    total = rows.agg(F.sum("length")).first()[0] or 0
    tasks = max(-(-total // TASK_BYTES), min(-(-total // READ_BYTES), index.sparkSession.sparkContext.defaultParallelism), 1)
    sorted_rows = rows.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return sorted_rows.mapInArrow(partial(_read, folder=folder, gap=gap, most=most), RECORDS)
