"""Exact removal of repeated byte strings, by suffix arrays of small shards.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier
in the corpus: in a document with a smaller id, or earlier in its own.

Sorting all suffixes of a corpus in one place does not scale, so equal strings
are first brought together.  Of all ``GRAM``-byte pieces of a window the one
with the least hash is its anchor; equal windows have equal anchors.  Anchors
are counted over the corpus, and only around those found more than once is the
text cut out, with all windows the anchor stands for.  Cuttings with the same
anchor meet in one shard.  There a suffix array, refined by doubling as Larsson
and Sadakane do and stopped at ``length`` bytes, puts equal windows next to each
other; their common prefixes, found as Kasai et al. do, tell where one ends and
the next begins.

An anchor in very many places is dealt to several shards.  Each passes on what
it could not match, at most once per distinct window, and these are merged by a
sort over all shards.

Null texts count as empty.  Rows that repeat a document id are taken as copies
of one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .common import map_batches, utf8_views

GRAM = 32
_MIX = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position, by doubling."""
    hashes, power, size = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9), _MIX, 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(power) + hashes[size:]
        power, size = power * power % 2**64, 2 * size
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(29))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def anchor_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the least of some ``width`` neighbours."""
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate((edge, least, edge)), width, np.maximum) == hashes)


def anchor_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, first, last) of each anchor: it is the leftmost least hash of the windows that start there."""
    least, places = _sliding(hashes, width, np.minimum), anchor_places(hashes, width)
    passed = np.zeros(len(hashes) + 1, np.int64)
    passed[places + 1] = 1
    owner, values = np.cumsum(passed)[:len(least)], hashes[places]
    late = np.flatnonzero(values[owner] != least)
    while len(late):
        owner[late] += 1
        late = late[values[owner[late]] != least[late]]
    first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    return places[owner[first]], first, np.append(first[1:], len(least)) - 1


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """(h, doc_id, n): how often each anchor occurs in each document.

    One row per anchor and document keeps text that repeats itself from piling up on one anchor.
    """
    def blocks(texts: list[memoryview]) -> Iterator[tuple[int, int]]:
        start, held = 0, 0
        for i, text in enumerate(texts, 1):
            held += len(text)
            if held >= 1 << 20 or i == len(texts):
                yield start, i
                start, held = i, 0

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, ids, out = utf8_views(batch.column(1)), batch.column(0).to_numpy(zero_copy_only=False), []
        for a, b in blocks(texts):
            sizes = np.fromiter(map(len, texts[a:b]), np.int64, b - a)
            if sizes.sum() < length:
                continue
            hashes = gram_hashes(np.frombuffer(b"".join(texts[a:b]), np.uint8))
            places, ends = anchor_places(hashes, length - GRAM + 1), np.cumsum(sizes)
            doc = np.searchsorted(ends, places, side="right")
            inside = (places + GRAM <= ends[doc]) & (sizes[doc] >= length)
            h, doc = hashes[places[inside]].view(np.int64), doc[inside]
            order = np.lexsort((h, doc))
            h, doc = h[order], doc[order]
            first = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])))[:len(h)])
            out.append((h[first], ids[a:b][doc[first]], np.diff(np.append(first, len(h))).astype(np.int32)))
        if out:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["h", "doc_id", "n"])

    return map_batches(docs.select("doc_id", "text"), step, "h long, doc_id long, n int")


def cuttings(marked: DataFrame, length: int, slice_rows: int) -> DataFrame:
    """(h, part, shared, doc_id, at, first, last, cut) around each repeated anchor.

    ``cut`` holds the windows the anchor stands for, which start at ``first`` to
    ``last``, counted from the document position ``at``.  The anchor is always
    ``length - GRAM`` bytes after that, so equal windows have equal starts.  Of
    equal cuttings in one batch only the earliest has its bytes, the others are
    known to be repeats and have none.
    """
    left = length - GRAM

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch, rows, seen = batch.filter(batch.column(2).is_valid()), [], {}
        order = np.argsort(batch.column(0).to_numpy(zero_copy_only=False), kind="stable").tolist()
        ids, texts, marks = batch.column(0).to_pylist(), utf8_views(batch.column(1)), batch.column(2)
        for i in order:
            text, doc_id = texts[i], ids[i]
            often = dict(zip(*(marks[i].values.field(k).to_pylist() for k in range(2))))
            dealt = xxhash.xxh32_intdigest(doc_id.to_bytes(8, "little", signed=True))
            hashes = gram_hashes(np.frombuffer(text, np.uint8))
            places, starts, ends = anchor_windows(hashes, left + 1)
            for pos, h, start, end in zip(places.tolist(), hashes[places].view(np.int64).tolist(),
                                          starts.tolist(), ends.tolist()):
                if (n := often.get(h)) is None:
                    continue
                at, cut = pos - left, bytes(text[start:end + length])
                known = seen.setdefault((cut, start - at), (doc_id, pos)) != (doc_id, pos)
                rows.append((h, dealt % -(-n // slice_rows), n > slice_rows, doc_id, at, start - at, end - at,
                             None if known else cut))
        if rows:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
                ["h", "part", "shared", "doc_id", "at", "first", "last", "cut"])

    return map_batches(marked, step, "h long, part int, shared boolean, doc_id long, at int, first int, last int, cut binary")


def _refine(old: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, rank, tied) of suffixes by ``key``, which sorts within the groups of equal rank ``old``."""
    order = np.argsort(key, kind="stable")
    old, key, at = old[order], key[order], np.arange(len(key))
    new = np.concatenate(([True], key[1:] != key[:-1]))[:len(key)]
    group = np.concatenate(([True], old[1:] != old[:-1]))[:len(key)]
    rank = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
    return order, rank, ~(new & np.append(new[1:], True)[:len(key)])


def suffix_ranks(rows: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length``-byte window at each start (first axis) of each row (second axis).

    Rows are aligned at their anchors, so only suffixes with the same start are
    sorted together.  They are ordered by 8-byte prefixes first, then the
    compared length doubles; only groups of more than one suffix are sorted
    again.  Ranks are set where a window from ``first`` to ``last`` needs them.
    """
    m, width = rows.shape
    depth, columns = 8, np.ascontiguousarray(rows.T)
    rank, tied, key = np.zeros((width - 7, m), np.int64), [], np.zeros(m, np.uint64)
    for column in columns[:7]:
        key = key << np.uint64(8) | column
    for k in range(width - 7):
        live = np.flatnonzero((first <= k) & (k <= last + length - depth))
        key = key << np.uint64(8) | columns[k + 7]
        order, ranks, more = _refine(np.zeros(len(live), np.int64), key[live])
        rank[k, live[order]] = ranks
        tied.append(live[order][more])
    while depth < length:
        step = min(depth, length - depth)
        depth += step
        for k in range(width - depth + 1):
            live = tied[k][k <= last[tied[k]] + length - depth]
            if len(live):
                old = rank[k, live]
                order, ranks, more = _refine(old, old * m + rank[k + step, live])
                rank[k, live[order]], tied[k] = ranks, live[order][more]
    return rank[:width - length + 1]


def repeated_windows(rows: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """For each row and start, whether an earlier row has the same window there.

    Windows next to each other in suffix order are compared.  If both move on by
    one byte and keep their order, what comes between them shares all but one
    byte of their common prefix, so few bytes are compared again.
    """
    m, width = rows.shape
    rank, repeated = suffix_ranks(rows, first, last, length), np.zeros((m, width - length + 1), bool)
    before, prefix = np.full(m, -1), np.zeros(m, np.int64)
    for k in range(width - length + 1):
        live = np.flatnonzero((first <= k) & (k <= last))
        order = live[np.argsort(rank[k, live], kind="stable")]
        ours, theirs, at = order[1:], order[:-1], np.full(m + 1, m)
        at[order] = np.arange(len(order))
        known = np.where(at[before[ours]] < at[ours], np.maximum(prefix[ours] - 1, 0), 0)
        fresh, open_ = np.flatnonzero(known == 0), np.flatnonzero(known)
        differ = rows[:, k:k + length][ours[fresh]] != rows[:, k:k + length][theirs[fresh]]
        known[fresh] = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
        while len(open_):
            open_ = open_[rows[ours[open_], k + known[open_]] == rows[theirs[open_], k + known[open_]]]
            known[open_] += 1
            open_ = open_[known[open_] < length]
        before[:], prefix[:] = -1, 0
        before[ours], prefix[ours] = theirs, known
        repeated[ours[known == length], k] = True
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of the runs of true values in each row."""
    edges = np.diff(np.pad(flags.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, start = np.nonzero(edges == 1)
    return row, start, np.nonzero(edges == -1)[1]


def match_shard(batch: pa.Table, length: int) -> list[pa.RecordBatch]:
    """(doc_id, start, end, w1, w2): repeated stretches, and windows to compare with other shards.

    The windows have their digest in ``w1`` and ``w2``, which are null for stretches.
    """
    ids, at, first, last = (batch[c].to_numpy().astype(np.int64) for c in ("doc_id", "at", "first", "last"))
    order = np.lexsort((at, ids))
    same = batch["cut"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)
    # Of equal cuttings only the earliest is sorted, the others are repeats of it.
    _, earliest, group = np.unique((same * length + first)[order], return_index=True, return_inverse=True)
    source = np.empty(len(ids), np.int64)
    source[order] = order[earliest][group]
    known = (same < 0) | (ids != ids[source]) | (at != at[source])
    out = [(ids[known], (at + first)[known], (at + last)[known] + length, None)]
    own = order[(~known & (source == np.arange(len(ids))))[order]]
    if len(own):
        width = 2 * length - GRAM
        cuts = batch["cut"].take(pa.array(own)).to_pylist()
        rows = np.frombuffer(b"".join((bytes(f) + c).ljust(width, b"\0") for f, c in zip(first[own].tolist(), cuts)),
                             np.uint8).reshape(-1, width)
        later = repeated_windows(rows, first[own], last[own], length)
        row, start, end = _runs(later)
        out.append((ids[own][row], at[own][row] + start, at[own][row] + end - 1 + length, None))
        places = np.arange(later.shape[1])
        unmatched = (places >= first[own, None]) & (places <= last[own, None]) & ~later
        row, start = np.nonzero(unmatched & batch["shared"].to_numpy()[own, None])
        if len(row):
            digests = b"".join(xxhash.xxh3_128_digest(rows[r, s:s + length]) for r, s in zip(row.tolist(), start.tolist()))
            begin = at[own][row] + start
            out.append((ids[own][row], begin, begin + length, np.frombuffer(digests, np.int64).reshape(-1, 2)))
    return [pa.RecordBatch.from_arrays(
        [pa.array(i, pa.int64()), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)),
         *(pa.nulls(len(i), pa.int64()) if w is None else pa.array(np.ascontiguousarray(w[:, k])) for k in (0, 1))],
        ["doc_id", "start", "end", "w1", "w2"]) for i, a, b, w in out if len(i)]


def match_shards(cut: DataFrame, length: int, shard_rows: int = 20_000) -> DataFrame:
    """``match_shard`` on all cuttings; a task holds about ``shard_rows`` at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            if len(held) < shard_rows:
                continue
            key = np.stack([held["h"].to_numpy(), held["part"].to_numpy()])
            ends = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            if len(ends):
                yield from match_shard(held.slice(0, ends[-1]), length)
                held = held.slice(ends[-1])
        if held is not None and len(held):
            yield from match_shard(held, length)

    dealt = cut.repartition(shuffle_partitions(cut.sparkSession), "h", "part").sortWithinPartitions("h", "part")
    return dealt.mapInArrow(run, "doc_id long, start int, end int, w1 long, w2 long")


def repeated_stretches(docs: DataFrame, dealt: DataFrame, length: int = 100, slice_rows: int = 10_000) -> DataFrame:
    """(doc_id, stretches): the parts of each document to remove; they may overlap.

    ``docs`` has (doc_id, text), ``dealt`` the same rows partitioned by document.  An anchor with more than ``slice_rows`` places
    is dealt to several shards.
    """
    places = anchors(docs, length).withColumn("n", F.sum("n").over(Window.partitionBy("h"))).where("n > 1")
    marks = places.groupBy("doc_id").agg(F.collect_list(F.struct("h", "n")).alias("marks"))
    # All columns of the documents are kept, so that a later join by document can read the same shuffle.
    rest = [c for c in dealt.columns if c not in ("doc_id", "text")]
    marked = dealt.join(marks, "doc_id", "left").select("doc_id", "text", "marks", *rest)
    found = match_shards(cuttings(marked, length, slice_rows), length)
    # Stretches stand alone and are dealt by document, so that they are gathered before they move on;
    # of equal windows from several shards the earliest stays.
    alone = F.col("w1").isNull()
    same = Window.partitionBy(alone, F.coalesce("w1", "doc_id"), F.coalesce("w2", F.lit(0)))
    stretches = found.withColumn("least", F.min(F.struct("doc_id", "start")).over(same)).where(
        alone | (F.struct("doc_id", "start") != F.col("least")))
    return stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 100,
                   slice_rows: int = 10_000) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept, row): every document without its repeated bytes.

    ``kept`` is the remaining text; bytes of a character that was cut apart are
    left out of it.  ``row`` has the document's other columns.
    """
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for view, found in zip(utf8_views(batch.column(1)), batch.column(2).to_pylist()):
            kept, end, spans = [], 0, 0
            for s in sorted((s["start"], s["end"]) for s in found or ()):
                if s[0] > end or not spans:
                    kept.append(view[end:s[0]])
                    spans += 1
                end = max(end, s[1])
            rest = b"".join([*kept, view[end:]])
            rows.append((len(view), len(view) - len(rest), spans, hashlib.sha256(rest).hexdigest(),
                         rest.decode("utf-8", "ignore")))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c) for c in zip(*rows)), batch.column(3)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "row"])

    spark = docs.sparkSession
    rest = [F.col(c) for c in docs.columns if c != text]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"), F.struct(*rest).alias("row"))
    # Both joins by document read this one shuffle.
    dealt = rows.repartition(shuffle_partitions(spark), "doc_id")
    stretches = repeated_stretches(rows, dealt, length, slice_rows)
    return map_batches(dealt.join(stretches, "doc_id", "left").select("doc_id", "text", "stretches", "row"), step,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string, row "
                       + rows.schema["row"].dataType.simpleString())
