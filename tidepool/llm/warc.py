"""Web archives (WARC 1.1) written and read as Spark jobs.

Writing: each task writes one ``.warc.gz`` file of its rows, a gzip member per
record, under a name of its own, and hands the name back as its result row.
Only names that reach the result count, so files of failed or repeated task
attempts are never read.  Equal payloads are stored once: the record with the
smallest id is a ``response``, the others are ``revisit`` records that refer to
it.

Reading: every record becomes one or more rows of a chunk table, (record id,
chunk number).  A task holds one chunk at a time, whatever the record's size,
and each row carries the digest and length of the payload up to its end.

Null payloads are stored as empty ones.  Rows that repeat an id and payload are
written once each and are of the same type.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import utf8_views

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id long, record_type string, refers_to long, chunk_no long, is_last boolean, "
          "payload_bytes long, payload_digest string, data binary")


def plan_revisits(pages: DataFrame, payload: Column, id_col: str = "page_id", url: str = "url",
                  min_bytes: int = 100) -> DataFrame:
    """(record_id, url, payload, digest, refers_to): what to store for every page.

    ``refers_to`` names the smallest id with the same payload, if that is
    another record and the payload has at least ``min_bytes`` bytes.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("record_id"), F.col(url).alias("url"),
                        F.coalesce(payload, F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.where(F.length("payload") >= min_bytes).groupBy("digest")
                .agg(F.min("record_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers = F.when(F.col("record_id") != F.col("first"), F.col("first"))
    return rows.join(materialize(repeated), "digest", "left").select(
        "record_id", "url", "payload", "digest", refers.alias("refers_to"))


def _urn(record_id: int | None) -> str:
    return f"<urn:page:{'none' if record_id is None else record_id}>"


def _head(record_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": size,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(HTTP_HEAD) + (0 if revisit else size),
    }
    if revisit:
        fields |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": REVISIT_PROFILE}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + HTTP_HEAD


def write_archives(records: DataFrame, folder: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Write ``records`` (see ``plan_revisits``) under ``folder``; (path, n_records) of each archive.

    ``folder`` is shared storage that every executor reaches, as a path or URI.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, n, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                store.create_dir(root)
                out = store.open_output_stream(path, compression=None)
            rest = [batch.column(i).to_pylist() for i in (0, 1, 3, 4)]
            for record_id, url, digest, refers_to, payload in zip(*rest, utf8_views(batch.column(2))):
                member = zlib.compressobj(wbits=31)
                out.write(member.compress(_head(record_id, url, digest, len(payload), refers_to, date)))
                for at in range(0, 0 if refers_to is not None else len(payload), chunk_bytes):
                    out.write(member.compress(payload[at:at + chunk_bytes]))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return materialize(records.select("record_id", "url", "payload", "digest", "refers_to")
                       .mapInArrow(run, "path string, n_records long"))


def _fields(stream: BinaryIO) -> dict[str, str]:
    """The header fields up to the next blank line, by lower-case name."""
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page(urn: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(number[1]) if number else None


def chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """The chunk rows of an uncompressed archive stream, at least one per record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not the start of a record: {line[:80]!r}")
            continue
        head = _fields(stream)
        left = int(head["content-length"])
        if head.get("content-type", "").startswith("application/http"):
            while left > 0 and (http := stream.readline()):
                left -= len(http)
                if http in (b"\r\n", b"\n"):
                    break
        record = (_page(head.get("warc-record-id")), head["warc-type"], _page(head.get("warc-refers-to")))
        if head["warc-type"] == "revisit":
            stored = int(head.get("x-payload-length", 0)), head.get("warc-payload-digest", "").partition(":")[2]
            yield (*record, 0, True, *stored, b"")
            continue
        digest, size, number = hashlib.sha256(), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left))
            if left and not data:
                raise EOFError(f"record {record[0]} is cut short")
            left, size = left - len(data), size + len(data)
            digest.update(data)
            yield (*record, number, left == 0, size, digest.copy().hexdigest(), data)
            number += 1
            if not left:
                break


def read_chunks(archives: DataFrame, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives whose paths are in column ``path``.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) cover the payload up to
    the end of the chunk, so the row with ``is_last`` has those of the whole.
    A revisit is one row with its full payload's length and digest and no data.
    ``data`` is null unless ``with_data``.
    """
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(),
                                       pa.string(), pa.binary()])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for row in chunks(stream, chunk_bytes):
                    rows.append(row if with_data else (*row[:-1], None))
                    held += len(row[-1]) if with_data else 0
                    if len(rows) >= 4096 or held >= 8 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)

    return archives.select("path").mapInArrow(run, CHUNKS)
