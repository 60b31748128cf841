"""Repeated passages found by content-defined chunks.

A gear hash rolls over the last 16 bytes of a text, and a chunk ends where it
is small.  Chunk borders so depend on nearby content only: text inserted before
a passage does not move the borders inside it.  Chunks are compared by a 128-bit
digest over all documents; the first place of a chunk (smallest document id,
then position) keeps it, and every other place loses it if it lies in a run of
repeated chunks of at least ``min_run`` bytes.  Shorter runs are left alone, as
unrelated texts share short phrases, unless they are the whole document: copies
of short texts go as well.

Chunks never split a character.  Null texts count as empty.  Rows that repeat
a document id are taken as copies of one document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import map_batches, utf8_views

GEAR = np.array([xxhash.xxh64_intdigest(bytes([b])) & 0xFFFF for b in range(256)], np.uint16)


def chunk_ends(text: bytes | memoryview, mean_bytes: int = 32, least: int = 16, most: int = 4096) -> list[int]:
    """End positions of the text's chunks, the last one its length.

    A chunk has at least ``least`` bytes, but for the last, and at most ``most``, where no end was found before.
    """
    data = np.frombuffer(text, np.uint8)
    if len(data) <= 16:
        return [len(data)] if len(data) else []
    rolled = GEAR[data]
    for step in (1, 2, 4, 8):
        older = rolled[:-step] << np.uint16(step)
        rolled = rolled.copy()
        rolled[step:] += older
    cut = rolled[15:-1] < 65536 // mean_bytes
    cut &= (data[16:] & 0xC0) != 0x80
    ends, last = [], 0
    for end in [*(np.flatnonzero(cut) + 16).tolist(), len(data)]:
        while end - last > most:
            last += most
            while data[last] & 0xC0 == 0x80:
                last -= 1
            ends.append(last)
        if end - last >= least or end == len(data):
            ends.append(end)
            last = end
    return ends


def chunks(docs: DataFrame, id_col: str = "doc_id", text: str = "text", mean_bytes: int = 32) -> DataFrame:
    """(h1, h2, doc_id, chunk_no): the digest of every chunk, as two numbers, and its place."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests, counts = [], []
        for view in utf8_views(batch.column(1)):
            ends = chunk_ends(view, mean_bytes)
            digests += [xxhash.xxh3_128_digest(view[a:b]) for a, b in zip([0, *ends], ends)]
            counts.append(len(ends))
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), counts)
        numbers = np.concatenate([np.arange(n, dtype=np.int32) for n in counts])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(halves[:, i])) for i in (0, 1)] + [pa.array(ids, pa.int64()), pa.array(numbers)],
            ["h1", "h2", "doc_id", "chunk_no"])

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text)), step,
                       "h1 long, h2 long, doc_id long, chunk_no int")


def repeated_chunks(found: DataFrame) -> DataFrame:
    """(doc_id, chunk_nos): for each document, the chunks that occur earlier in the corpus.

    The repeated digests are written out before they are joined back, so that
    adaptive execution can spread a chunk shared by very many documents.
    """
    first = found.groupBy("h1", "h2").agg(
        F.min(F.struct("doc_id", "chunk_no")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = materialize(first.where("n > 1").drop("n"))
    later = found.join(first, ["h1", "h2"]).where(F.struct("doc_id", "chunk_no") != F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set("chunk_no").alias("chunk_nos"))


def repeated_runs(ends: list[int], repeated: list[int], min_run: int) -> list[tuple[int, int]]:
    """(start, end) of the runs of repeated chunks that have at least ``min_run`` bytes or are the whole text."""
    runs: list[list[int]] = []
    for n in sorted(repeated):
        start = ends[n - 1] if n else 0
        if runs and runs[-1][1] == start:
            runs[-1][1] = ends[n]
        else:
            runs.append([start, ends[n]])
    return [(a, b) for a, b in runs if b - a >= min_run or b - a == ends[-1]]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", mean_bytes: int = 32,
                   min_run: int = 64) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept): every document without its repeated runs."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for view, repeated in zip(utf8_views(batch.column(1)), batch.column(2).to_pylist()):
            runs = repeated_runs(chunk_ends(view, mean_bytes), repeated, min_run) if repeated else []
            cuts = [0, *(x for run in runs for x in run), len(view)]
            kept = b"".join(view[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
            rows.append((len(view), len(view) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept.decode()))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c) for c in zip(*rows))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    repeated = repeated_chunks(chunks(rows, mean_bytes=mean_bytes))
    return map_batches(rows.join(repeated, "doc_id", "left").select("doc_id", "text", "chunk_nos"), step,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
