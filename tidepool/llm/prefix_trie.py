"""Trie of conversations that start alike.

A node stands for a distinct sequence of first turns; its members are the
conversations that start with it.  Shared beginnings are what a model server can
keep and a training set holds more than once, so each node also sums up its
subtree: how many different endings it has and how many words its copies
repeat.

Turns are reduced to digests where they are read; texts are never moved.  The
digests of a conversation's first d turns, combined with exclusive or, name the
node at depth d.

Subtree sums come from a centroid decomposition of the trie.  It takes a
component's centroid, below which and above which no part holds more than half
of the weight, adds what lies below it to all nodes from there to the
component's top, and goes on with the parts.  So a chain of a million turns
takes about twenty steps, not a million.  To spread the work over tasks the trie
is first cut into connected pieces.  The weight of a node is the number of turns
that its members have from there on; nodes whose weights agree in
``weight // piece`` and that hang together form a piece of at most ``piece``
nodes.  The pieces, seen as nodes, form a tree that is summed up in the same way
and has at most ``4 * total weight / piece`` nodes that are not leaves.

Turns are ordered by number, null first, then by digest.  A null role or text
counts as empty.  Repeated rows are turns of their own.  Rows without a
conversation id are left out.  Without any conversation there is no node, not
even a root.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import number_rows
from ..session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A conversation's turns are combined in runs of this many, so that a very long one is spread over tasks.
RUN = 4096
NODE = ["depth", "h1", "h2"]


def turn_digests(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conv_id, turn, digest, words): a digest of every turn's role and text, and the number of words in its text."""
    said = F.coalesce(F.col(role).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    whole = F.sha2(F.concat(F.length(said[0]).cast("string"), F.lit(" "), *said), 256)
    return turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.unhex(F.substring(whole, 1, 32)).alias("digest"), F.regexp_count(said[1], F.lit(WORD)).alias("words"))


def number_turns(digests: DataFrame) -> DataFrame:
    """``digests`` with ``place``, the turn's position in its conversation, from 1."""
    # Equal turns get different sort keys, so that no task must take them all.
    keyed = digests.withColumn("copy", F.monotonically_increasing_id())
    return number_rows(keyed, ["turn", "digest", "copy"], start=1, name="place", partition_by=["conv_id"]).drop("copy")


def prefixes(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, length, depth, h1, h2, up1, up2, words): each conversation's nodes from the root (0) to its last turn.

    ``h1``, ``h2`` name the node and ``up1``, ``up2`` its parent; ``words`` counts those of its last turn.
    """
    keys = [F.xxhash64(F.lit(i), "place", "digest").alias(f"k{i}") for i in (1, 2)]
    turns = numbered.select("conv_id", F.col("place").alias("depth"), "words", *keys,
                            F.floor((F.col("place") - 1) / RUN).alias("run"))
    runs = turns.groupBy("conv_id", "run").agg(
        F.count(F.lit(1)).alias("n"), *[F.bit_xor(f"k{i}").alias(f"r{i}") for i in (1, 2)])
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("conv_id", "run", F.sum("n").over(whole).alias("length"),
                       *[F.coalesce(F.bit_xor(f"r{i}").over(earlier), F.lit(0)).alias(f"before{i}") for i in (1, 2)])
    so_far = Window.partitionBy("conv_id", "run").orderBy("depth")
    turns = turns.select("*", *[F.bit_xor(f"k{i}").over(so_far).alias(f"p{i}") for i in (1, 2)]).join(
        runs, ["conv_id", "run"])
    for i in (1, 2):
        turns = turns.withColumn(f"h{i}", F.col(f"before{i}").bitwiseXOR(F.col(f"p{i}")))
        turns = turns.withColumn(f"up{i}", F.col(f"h{i}").bitwiseXOR(F.col(f"k{i}")))
    columns = ["conv_id", "length", "depth", "h1", "h2", "up1", "up2", "words"]
    lengths = runs.where(F.col("run") == 0).select("conv_id", "length").union(
        conversations.select("conv_id", F.lit(0).cast("long"))).groupBy("conv_id").agg(F.max("length").alias("length"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    return turns.select(columns).union(lengths.select("conv_id", "length", zero, zero, zero, none, none, F.lit(0)))


def centroid_sums(parent: np.ndarray, size: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Per node of a forest, the sum of ``values`` (a row per node) over its subtree.

    ``parent`` is -1 at the tops.  ``size`` is positive and at every node greater than at its children together.
    """
    parent, size, sums = parent.copy(), size.copy(), np.zeros_like(values)
    live = np.arange(len(parent))

    def find_tops() -> np.ndarray:
        top = np.where(parent < 0, np.arange(len(parent)), parent)
        while not np.array_equal(further := top[top], top):
            top = further
        return top

    top = find_tops()
    while len(live):
        # The nodes that hold over half of their component form a path; its lowest one is the centroid.
        heavy = live[2 * size[live] > size[top[live]]]
        heavy = heavy[np.lexsort((size[heavy], top[heavy]))]
        centre = heavy[np.diff(top[heavy], prepend=-1) != 0]
        number = np.full(len(parent) + 1, -1)
        number[centre] = np.arange(len(centre))
        children = live[number[parent[live]] >= 0]
        owner, above = number[parent[children]], parent[centre]
        parent[children] = parent[centre] = -1
        live, top = live[number[live] < 0], find_tops()
        totals = np.zeros_like(values)
        np.add.at(totals, top[live], values[live])
        below = values[centre]
        np.add.at(below, owner, totals[children])
        sums[centre] += below
        weight = size[centre]
        while (inside := above >= 0).any():
            above, below, weight = above[inside], below[inside], weight[inside]
            sums[above] += below
            size[above] -= weight
            above = parent[above]
    return sums


def sum_up_pieces(nodes: DataFrame, piece: list[str], values: list[str]) -> DataFrame:
    """``nodes`` with ``values`` summed over the part of each node's subtree that lies in its piece.

    ``nodes`` has (a, b) as a node's name, (pa, pb) as its parent's, ``is_top`` where a piece starts, and ``size``.
    """
    def finish(rows: pa.Table) -> pa.RecordBatch:
        of = {c: rows[c].to_numpy() for c in ["a", "b", "is_top", "size", *values]}
        parents = pd.MultiIndex.from_arrays([rows["pa"].fill_null(0).to_numpy(), rows["pb"].fill_null(0).to_numpy()])
        parent = pd.MultiIndex.from_arrays([of["a"], of["b"]]).get_indexer(parents)
        sums = centroid_sums(np.where(of["is_top"], -1, parent), of["size"], np.column_stack([of[v] for v in values]))
        for i, v in enumerate(values):
            rows = rows.set_column(rows.column_names.index(v), v, pa.array(sums[:, i]))
        return rows.combine_chunks().to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            names = np.column_stack([held[c].to_numpy() for c in piece])
            last = int(np.argmax((names == names[-1]).all(axis=1))) if len(names) else 0
            if last:
                yield finish(held.slice(0, last))
                held = held.slice(last)
        if held is not None and held.num_rows:
            yield finish(held)

    return nodes.repartition(*piece).sortWithinPartitions(*piece).mapInArrow(run, nodes.schema)


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str], piece: int) -> DataFrame:
    """``nodes`` with ``values`` summed over each node's whole subtree."""
    bucket = F.expr(f"weight div {piece}")
    heavy = nodes.where(F.col("weight") >= piece).select(*NODE, bucket.alias("bucket"))
    tops = paths.join(heavy, NODE, "left").groupBy("conv_id", F.coalesce("bucket", F.lit(0)).alias("bucket")).agg(
        F.min(F.struct(*NODE)).alias("top"))
    cut = materialize(nodes.withColumn("bucket", bucket).join(tops, ["conv_id", "bucket"]).select(
        "*", F.col("top.h1").alias("t1"), F.col("top.h2").alias("t2"), (F.col("top.depth") == F.col("depth")).alias("is_top"))
        .drop("top"))
    # Pieces as nodes: what a piece holds, and the node in another piece from which it hangs.
    held = cut.groupBy("t1", "t2").agg(*[F.sum(v).alias(v) for v in values])
    pieces = materialize(cut.where("is_top").drop(*values).join(held, ["t1", "t2"]))
    light, stems = pieces.where(F.col("bucket") == 0), pieces.where(F.col("bucket") > 0)
    owner = cut.where(F.col("bucket") > 0).select(F.col("h1").alias("up1"), F.col("h2").alias("up2"),
                                                  F.col("t1").alias("o1"), F.col("t2").alias("o2"))
    to_stem = light.join(owner, ["up1", "up2"]).groupBy(F.col("o1").alias("t1"), F.col("o2").alias("t2")).agg(
        *[F.sum(v).alias("more_" + v) for v in values])
    with_light = stems.join(owner, ["up1", "up2"], "left").join(to_stem, ["t1", "t2"], "left")
    more = [(F.col(v) + F.coalesce("more_" + v, F.lit(0))).alias(v) for v in values]
    tree = with_light.select(F.lit(0).alias("all"), F.col("t1").alias("a"), F.col("t2").alias("b"), F.col("o1").alias("pa"),
                             F.col("o2").alias("pb"), F.col("o1").isNull().alias("is_top"), F.col("weight").alias("size"),
                             *more)
    summed = sum_up_pieces(tree, ["all"], values).select(F.col("a").alias("t1"), F.col("b").alias("t2"), *values)
    hanging = stems.drop(*values).join(summed, ["t1", "t2"]).select("up1", "up2", *values).union(
        light.select("up1", "up2", *values))
    hanging = hanging.where(F.col("up1").isNotNull()).groupBy(F.col("up1").alias("h1"), F.col("up2").alias("h2")).agg(
        *[F.sum(v).alias("more_" + v) for v in values])
    in_piece = F.col("weight") - F.col("bucket") * piece + (F.col("bucket") > 0).cast("long")
    # Only heavy nodes carry whole pieces; light ones are complete as they are.
    laden = cut.where(F.col("bucket") > 0).join(hanging, ["h1", "h2"], "left")
    rest = cut.where(F.col("bucket") == 0)
    kept = [c for c in nodes.columns if c not in (*values, "h1", "h2", "up1", "up2")]
    names = [F.col("h1").alias("a"), F.col("h2").alias("b"), F.col("up1").alias("pa"), F.col("up2").alias("pb")]
    ready = laden.select(*kept, *names, "t1", "t2", "is_top", in_piece.alias("size"), *more).union(
        rest.select(*kept, *names, "t1", "t2", "is_top", in_piece.alias("size"), *values))
    return sum_up_pieces(ready, ["t1", "t2"], values).withColumnsRenamed({"a": "h1", "b": "h2"}).drop(
        "pa", "pb", "t1", "t2", "is_top", "size")


def ends_digests(paths: DataFrame) -> DataFrame:
    """(h1, h2, ends_sha256): SHA-256 of the ids of the conversations that end at a node, ascending, with commas.

    Ids are joined to texts in ranges of 65,536, so no list grows without bound; the texts of a node then pass
    through its digest one after the other.
    """
    ends = paths.where(F.col("depth") == F.col("length")).groupBy(
        "h1", "h2", F.floor(F.col("conv_id") / 65536).alias("range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    texts = ends.select("h1", "h2", "range", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, found = None, None, []
        for batch in batches:
            for h1, h2, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (h1, h2) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = (h1, h2), hashlib.sha256(ids.encode())
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["h1", "h2", "ends_sha256"])
                found = []
        if node:
            found.append((*node, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["h1", "h2", "ends_sha256"])

    return texts.repartition("h1", "h2").sortWithinPartitions("h1", "h2", "range").mapInArrow(
        run, "h1 long, h2 long, ends_sha256 string")


def conversation_trie(digests: DataFrame, conversations: DataFrame | None = None, piece: int | None = None) -> DataFrame:
    """One row per node: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256).

    ``conv_id`` is the smallest member; together with ``depth`` it names the node.  ``saved_tokens`` sums, over the
    subtree, the words of each node's last turn for every member but one.  ``digests`` comes from ``turn_digests``;
    ``conversations`` (conv_id) adds conversations without turns.  ``piece`` bounds the nodes that one task sums up
    at a time (by default 65,536, or more where the tree of pieces would else outgrow that).
    """
    everyone = conversations if conversations is not None else digests.select("conv_id")
    paths = materialize(prefixes(number_turns(digests), everyone))
    nodes = materialize(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("up1").alias("up1"),
        F.min("up2").alias("up2"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"), F.max("words").alias("words")))
    parents = nodes.select(F.col("h1").alias("up1"), F.col("h2").alias("up2"), F.col("conv_id").alias("parent_conv_id"))
    counts = nodes.groupBy(F.col("up1").alias("h1"), F.col("up2").alias("h2")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = nodes.join(parents, ["up1", "up2"], "left").join(counts, ["h1", "h2"], "left")
    tree = materialize(tree.withColumn("n_children", F.coalesce("n_children", F.lit(0))).select(
        *NODE, "up1", "up2", "conv_id", "parent_conv_id", "n_convs", "weight", "n_children",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")))
    total = tree.agg(F.max("weight")).first()[0] or 0
    summed = subtree_sums(tree, paths, ["n_leaves", "saved_tokens"], piece or max(1 << 16, 2 * math.isqrt(total)))
    nothing = hashlib.sha256().hexdigest()
    return summed.join(ends_digests(paths), ["h1", "h2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
