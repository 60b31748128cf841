"""Hard negatives: for an anchor and a row of its own class, the rows of other
classes that are nearly as similar to the anchor, but not more so.

Similarity is the inner product of whole-number vectors, so scores are exact
and ties are real.  Candidates are searched with cover trees, one per Arrow
batch of rows.  Each vector gets one more component that brings it to the
length of the longest; then near vectors have near inner products with any
query.  Every level of a tree halves the covering radius.  A node whose centre
has the inner product s with a query q holds only rows between s - |q| r and
s + |q| r for its covering radius r.  The search opens the most promising node
first and leaves out those that lie outside of a query's window or below its
best rows so far.  Rows of the remaining leaves are scored exactly.

Queries are sent to the tasks in blocks of ``block`` rows, and a task scores them
in slices, which bounds its memory; each block meets all candidates where they lie.

Rows with a null id or label, a null vector or a null or non-finite component take
no part, nor do vectors whose squared length exceeds a 64-bit integer.  A shorter
vector counts as filled up with zeros.  Of anchors that repeat an id, the one
with the smallest label and vector is used; repeated candidates count each.
"""

from __future__ import annotations

import functools
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .common import map_batches, utf8_views

#: Below every score.
NONE = -(1 << 63)
#: Sums of products below this are exact in double precision.
EXACT = 1 << 53


def whole_vectors(rows: DataFrame, scale: int = 256, id_col: str = "vec_id", vector: str = "embedding",
                  label: str = "label") -> DataFrame:
    """(v, label, x): usable rows with each component times ``scale``, rounded down, as bytes of 64-bit integers."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, found = [], []
        for i, values in enumerate(batch.column(2).to_pylist()):
            if values is None or None in values:
                continue
            x = np.floor(np.array(values, np.float64) * scale)
            if np.isfinite(x).all() and x @ x < 1 << 62:
                kept.append(i)
                found.append(x.astype(np.int64).tobytes())
        chosen = batch.take(pa.array(kept, pa.int64()))
        return pa.RecordBatch.from_arrays([chosen.column(0), chosen.column(1), pa.array(found, pa.binary())],
                                          ["v", "label", "x"])

    usable = rows.select(F.col(id_col).cast("long").alias("v"), F.col(label).cast("long").alias("label"), F.col(vector))
    return map_batches(usable.dropna(), step, "v long, label long, x binary")


def matrix(values: pa.Array, width: int = 0) -> np.ndarray:
    """The vectors as rows, filled up with zeros to ``width`` or the longest."""
    views = utf8_views(values)
    width = max([width * 8, *map(len, views)])
    return np.frombuffer(b"".join(bytes(v).ljust(width, b"\0") for v in views), np.int64).reshape(len(views), width // 8)


def products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of the rows of two matrices, none greater than ``largest``."""
    if largest < EXACT:
        return a.astype(np.float64) @ b.astype(np.float64).T
    return a @ b.T


class CoverTree:
    """Rows in nested balls, whose radii halve from level to level.

    A node is (centre, radius, rows, children); ``rows`` are those that lie in no child's ball.  At each level up to
    ``width`` rows become centres, each farther from the others than the radius.  Rows without near neighbours stay
    in the node itself, where one matrix product scores them all.
    """

    def __init__(self, x: np.ndarray, width: int = 32, leaf: int = 64):
        self.x, self.width, self.leaf = x, width, leaf
        real = x.astype(np.float64)
        squares = np.einsum("nd,nd->n", real, real)
        self.longest = float(np.sqrt(squares.max()))
        self.lifted = np.column_stack([real, np.sqrt(np.maximum(squares.max() - squares, 0))])
        self.root = self.node(0, np.arange(len(x)), None)

    def distances(self, centre: int, rows: np.ndarray) -> np.ndarray:
        gap = self.lifted[rows] - self.lifted[centre]
        return np.sqrt(np.einsum("nd,nd->n", gap, gap))

    def node(self, centre: int, rows: np.ndarray, away: np.ndarray | None) -> tuple:
        """The ball around ``centre`` that holds ``rows``, which are ``away`` from it."""
        away = self.distances(centre, rows) if away is None else away
        radius, children, loose = float(away.max()), [], []
        if len(rows) > self.leaf and radius > 0:
            for _ in range(self.width):
                if len(rows) <= self.leaf:
                    break
                middle = rows[len(rows) // 2]
                away = self.distances(middle, rows)
                near = away <= radius / 2
                if near.sum() > self.leaf // 4:
                    children.append(self.node(middle, rows[near], away[near]))
                else:
                    loose.append(rows[near])
                rows = rows[~near]
        return centre, radius, np.concatenate([*loose, rows]), children


def best_matches(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, queries: dict[str, np.ndarray],
                 same_label: bool, k: int, cells: int = 1_000_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, row id, score) of each query's ``k`` best rows whose score lies in its window.

    At most about ``cells`` scores are held at once, however many queries meet in a node.
    """
    q, low, high = queries["x"], queries["low"], queries["high"]
    real = q.astype(np.float64)
    lengths = np.sqrt(np.einsum("nd,nd->n", real, real))
    largest = float(lengths.max()) * tree.longest
    slack = 1 + 1e-9 * largest
    scores, found = np.full((len(q), k), NONE), np.zeros((len(q), k), np.int64)

    def entry(node: tuple, who: np.ndarray) -> tuple | None:
        """A heap entry for ``node`` with the queries among ``who`` that may find rows in it."""
        centre, reach = real[who] @ tree.x[node[0]].astype(np.float64), lengths[who] * node[1] + slack
        top = centre + reach
        open_ = (top >= np.maximum(low[who], scores[who, -1])) & (centre - reach <= high[who])
        return (-float(top[open_].max()), next(order), node, who[open_], top[open_]) if open_.any() else None

    order = iter(range(1 << 62))
    heap = [e for e in [entry(tree.root, np.arange(len(q)))] if e]
    while heap:
        _, _, (_, _, rows, children), who, top = heapq.heappop(heap)
        who = who[top >= scores[who, -1]]
        if not len(who):
            continue
        for child in children:
            if e := entry(child, who):
                heapq.heappush(heap, e)
        for some in np.array_split(who, -(-len(who) * len(rows) // cells)) if len(rows) else []:
            got = products(q[some], tree.x[rows], largest)
            fits = (labels[rows] == queries["label"][some, None]) == same_label
            fits &= (ids[rows] != queries["anchor"][some, None]) & (got >= low[some, None]) & (got <= high[some, None])
            got = np.where(fits, got, NONE)
            least = np.partition(got, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(some), NONE)
            at, row = np.nonzero((got > NONE) & (got >= np.maximum(least, scores[some, -1])[:, None]))
            # The rows found here compete with the best so far; smaller ids win ties.
            at_all = np.concatenate([at, np.repeat(np.arange(len(some)), k)])
            score = np.concatenate([got[at, row].astype(np.int64), scores[some].ravel()])
            name = np.concatenate([ids[rows[row]], found[some].ravel()])
            ranked = np.lexsort((name, -1 - score, at_all))
            first = np.searchsorted(at_all[ranked], np.arange(len(some)))
            best = ranked[first[:, None] + np.arange(k)]
            scores[some], found[some] = score[best], name[best]
    query, place = np.nonzero(scores > NONE)
    return query, found[query, place], scores[query, place]


def search(points: DataFrame, queries: DataFrame, same_label: bool, k: int, block: int) -> DataFrame:
    """(anchor, positive, v, score, rank): the ``k`` best rows for every query.

    ``queries`` has (anchor, positive, label, x, low, high), at most one row per anchor and positive.
    """
    spark = points.sparkSession
    queries = materialize(queries)
    parts = max(1, -(-queries.count() // block))
    numbered = queries.withColumn("part", F.pmod(F.xxhash64("anchor", "positive"), F.lit(parts)))
    by_query = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "v")
    results = []
    for part in range(parts):
        sent = spark.sparkContext.broadcast(numbered.where(F.col("part") == part).drop("part").toArrow())

        def step(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            asked = sent.value
            if not asked.num_rows or not batch.num_rows:
                return None
            x = matrix(batch.column(2))
            q = matrix(asked["x"], x.shape[1])
            x = np.pad(x, ((0, 0), (0, q.shape[1] - x.shape[1])))
            arrays = {c: asked[c].to_numpy() for c in ("anchor", "label", "low", "high")} | {"x": q}
            query, ids, scores = best_matches(CoverTree(x), batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                                              arrays, same_label, k)
            taken = asked.select(["anchor", "positive"]).take(pa.array(query)).combine_chunks()
            return pa.RecordBatch.from_arrays(
                [*(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in taken.columns),
                 pa.array(ids), pa.array(scores)], ["anchor", "positive", "v", "score"])

        found = map_batches(points, step, "anchor long, positive long, v long, score long")
        results.append(materialize(found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)))
        sent.unpersist()
    return functools.reduce(DataFrame.union, results)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   block: int = 50_000, **columns) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` most similar other rows of its label.  For each of them come the
    ``negatives`` most similar rows of other labels that score at least ``least_percent`` percent of the positive's
    score and at most that score.  ``is_anchor`` is a condition on the column ``v``, the row's id.
    """
    points = materialize(whole_vectors(rows, **columns))
    anchors = points.where(is_anchor).groupBy(F.col("v").alias("anchor")).agg(F.min(F.struct("label", "x")).alias("p"))
    anchors = materialize(anchors.select("anchor", "p.*"))
    near = search(points, anchors.select("anchor", F.col("anchor").alias("positive"), "label", "x",
                                         F.lit(NONE + 1).alias("low"), F.lit((1 << 63) - 1).alias("high")),
                  True, positives, block)
    # A positive that repeats an id leads to the same negatives; it is kept once, with its best score.
    near = near.groupBy("anchor", F.col("v").alias("positive")).agg(F.max("score").alias("high"))
    # high * least_percent / 100, rounded up, without leaving 64 bits
    rest = F.pmod("high", F.lit(100))
    low = F.expr("(high - pmod(high, 100)) div 100") * least_percent + F.ceil(rest * least_percent / 100)
    windows = near.withColumn("low", low.cast("long")).where(F.col("low") <= F.col("high")).join(anchors, "anchor")
    found = search(points, windows.select("anchor", "positive", "label", "x", "low", "high"), False, negatives, block)
    return found.join(near, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("v").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
