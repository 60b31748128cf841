"""Near-duplicate documents by SimHash fingerprints filed under their neighbours.

A fingerprint has one bit per hash bit, set when more than half of the text's
word shingles have it set.  Two documents are linked when their fingerprints
differ in at most ``max_distance`` bits; linked documents, directly or through
others, form one component.

One table files each fingerprint under every value within one bit of it (a
Hamming ball of 65 values), which serves distances of up to two bits.  Two fingerprints that
differ in two bits or fewer always share such a key, and at most 65 distinct
fingerprints can share one, so every table cell is small however many documents
are alike.  A cell's members are linked to its smallest fingerprint once their
complete distance is verified; that keeps components whole without listing all
pairs.  Documents with equal fingerprints are one vertex throughout.

Null and wordless texts have fingerprint zero.  Repeated document ids share a
component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import materialize
from .common import free_name, map_batches, utf8_views

SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the text's ``shingle``-word windows, A-Z lower-cased.

    Windows are counted as often as they occur; a text with fewer words is one window.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-shingle] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist()))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, fp): the signed 64-bit fingerprint of every row."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(bytes(t), shingle) for t in utf8_views(batch.column(1))], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_batches(rows, step, "doc_id long, fp long")


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """(src, dst): links that connect every two of the distinct ``fp`` within ``max_distance`` bits.

    Each link itself is within that distance.  Fingerprints in the same table
    cell are linked through the cell's smallest one.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    keys = distinct.select("fp", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("key"))
    if max_distance == 1:
        linked = keys.where(F.col("key") > F.col("fp")).join(distinct.select(F.col("fp").alias("key")), "key")
        return linked.select(F.col("fp").alias("src"), F.col("key").alias("dst"))
    cell = keys.withColumn("least", F.min("fp").over(Window.partitionBy("key")))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("least"))) <= max_distance
    return cell.where((F.col("fp") != F.col("least")) & near).select(
        F.col("least").alias("src"), F.col("fp").alias("dst"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) per row; the component is named by its smallest document id."""
    prints = materialize(fingerprints(docs, id_col, text, shingle))
    classes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    links = materialize(fingerprint_links(classes.select("fp"), max_distance).distinct())
    groups = connected_components(links).withColumnRenamed("id", "fp")
    named = classes.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = materialize(named.join(smallest, "component").select("fp", "component_id"))
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
               max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id names their component: one document of each group.

    Of rows that repeat an id, all stay or all go.
    """
    found = near_duplicates(docs, id_col, text, shingle, max_distance)
    dropped, key = found.where(F.col("doc_id") != F.col("component_id")), free_name(docs, "dropped_id")
    dropped = dropped.select(F.col("doc_id").alias(key)).distinct()
    return docs.join(dropped, F.col(id_col) == F.col(key), "left_anti")
