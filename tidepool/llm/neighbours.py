"""Near-duplicate vectors by NN-descent on a neighbour graph.

Every vector keeps a short list of the most similar vectors found so far.  The
lists start from random groups of vectors that lie on the same side of random
planes.  Then each vector's neighbours, in both directions, are compared with
one another, since neighbours of neighbours are likely to be close.  A fixed
sample of vectors is compared with all others to audit the lists, those of
vectors with few links also on their own; while they miss true links, another round follows with new random planes.

Links, pairs with a cosine of ``threshold`` or more, join vectors to
components.  Besides the lists, every group that is compared passes on a
spanning forest of its links, so that a single link between two dense groups
counts although both its ends have closer neighbours.  A list full of links is saturated: there may be more of them than
it holds.  Such lists are enlarged to the whole component, whose members are
compared with each other block by block; only the number of links is kept, not
the pairs.

Groups that grow too large, such as one of a frequent vector, are split at
random, and each round splits them anew.  Vectors that are null, all zero or
have null or non-finite components link with nothing.  Rows that repeat an id
count as different vectors of one id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import materialize
from .common import map_batches, utf8_views


def unit_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(v, x): vectors that have a direction, scaled to length one, as bytes of doubles."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, found = [], []
        for v, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not values or None in values:
                continue
            x = np.array(values, np.float64)
            top = np.abs(x).max()
            if np.isfinite(top) and top > 0:
                x = x / top
                ids.append(v)
                found.append((x / np.sqrt(x @ x)).tobytes())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["v", "x"])

    return map_batches(vectors.select(F.col(id_col).cast("long"), F.col(vector)), step, "v long, x binary")


def _matrix(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(utf8_views(values)), np.float64).reshape(len(values), -1)


def sides(units: DataFrame, planes: np.ndarray) -> DataFrame:
    """(g, v): for each set of random planes, a number for the sides on which a vector lies."""
    sent = units.sparkSession.sparkContext.broadcast(planes)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        x, (sets, bits, _) = _matrix(batch.column(1)), sent.value.shape
        code = (np.einsum("nd,sbd->nsb", x, sent.value) > 0) @ (1 << np.arange(bits)) + (np.arange(sets) << bits)
        return pa.RecordBatch.from_arrays(
            [pa.array(code.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), sets))], ["g", "v"])

    return map_batches(units, step, "g long, v long")


def deal(groups: DataFrame, size: int, seed: int) -> DataFrame:
    """``groups`` (g, v) with a column ``part`` that splits groups to about ``size`` members."""
    large = materialize(groups.groupBy("g").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size))
    return groups.join(large, "g", "left").select("g", "v", F.pmod(
        F.xxhash64("v", F.lit(seed)), F.coalesce(F.ceil(F.col("n") / size), F.lit(1))).alias("part"))


def spanning_forest(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Pairs of ``linked`` (square, symmetric) that connect all it connects, at most one per member."""
    fresh, ends, others = linked.any(axis=1), [], []
    while fresh.any():
        reached = [int(fresh.argmax())]
        fresh[reached[0]] = False
        while reached and fresh.any():
            a = reached.pop()
            new = np.flatnonzero(linked[a] & fresh).tolist()
            fresh[new] = False
            reached += new
            ends += [a] * len(new)
            others += new
    return ends, others


def compare_groups(groups: DataFrame, units: DataFrame, keep: int, threshold: float) -> DataFrame:
    """(v, other, cosine): each member's ``keep`` most similar in its group, and links that connect all linked members.

    ``groups`` has (g, part, v); ``units`` has (v, x, worst), and only cosines above ``worst`` are of use to v.
    """
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for members in batch.column(0):
            ids, x = members.values.field("v").to_numpy(), _matrix(members.values.field("x"))
            if len(ids) < 2:
                continue
            order = np.argsort(ids, kind="stable")
            ids, x = ids[order], x[order]
            worst = members.values.field("worst").to_numpy()[order]
            cosine = np.clip(x @ x.T, -1, 1)
            cosine[ids[:, None] == ids] = -2
            top = np.argpartition(-cosine, min(keep, len(ids) - 1) - 1, axis=1)[:, :keep]
            useful = np.zeros(cosine.shape, bool)
            np.put_along_axis(useful, top, True, axis=1)
            useful &= cosine > worst[:, None]
            useful[spanning_forest(cosine >= threshold)] = True
            a, b = np.nonzero(useful)
            out.append((ids[a], ids[b], cosine[a, b]))
        if out:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["v", "other", "cosine"])

    members = groups.join(units, "v").groupBy("g", "part").agg(F.collect_list(F.struct("v", "x", "worst")).alias("m"))
    return map_batches(members.select("m"), step, "v long, other long, cosine double")


def best(found: DataFrame, keep: int) -> DataFrame:
    """(v, list): the ``keep`` most similar others of each v, best first."""
    pairs = found.groupBy("v", "other").agg(F.max("cosine").alias("cosine"))
    ranked = F.sort_array(F.collect_list(F.struct("cosine", "other")), asc=False)
    return pairs.groupBy("v").agg(F.slice(ranked, 1, keep).alias("list"))


def true_links(units: DataFrame, sample: int, threshold: float, block: int = 1024) -> DataFrame:
    """(v, n): number of links of those of up to ``sample`` vectors that have any, each compared with all others."""
    rows = units.orderBy(F.xxhash64("v")).limit(sample).toArrow()
    sent = units.sparkSession.sparkContext.broadcast((rows["v"].to_numpy(), _matrix(rows["x"].combine_chunks())))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, x = sent.value
        others, y = batch.column(0).to_numpy(), _matrix(batch.column(1)).T
        n = np.concatenate([((x[a:a + block] @ y >= threshold) & (ids[a:a + block, None] != others)).sum(axis=1)
                            for a in range(0, len(ids), block)])
        return pa.RecordBatch.from_arrays([pa.array(ids[n > 0]), pa.array(n[n > 0])], ["v", "n"])

    return map_batches(units, step, "v long, n long").groupBy("v").agg(F.sum("n").alias("n"))


def audit(units: DataFrame, n: int, threshold: float, keep: int, sample: int, most: int,
          rare: int) -> tuple[DataFrame, bool]:
    """(``true_links`` of a sample, whether it tells enough about vectors with few links).

    From ``sample`` vectors the sample grows up to ``most``, until ``rare`` of
    them have links, but no more than ``keep``, or until it holds all ``n``.
    """
    while True:
        truth = materialize(true_links(units, sample, threshold))
        enough = sample >= n or truth.where(F.col("n") <= keep).count() >= rare
        if enough or sample >= most:
            return truth, enough
        sample = min(4 * sample, most)


def recall_of(lists: DataFrame, truth: DataFrame, keep: int) -> float:
    """Mean share of a sampled vector's links that its list holds, as far as it has room.

    Taken over all vectors of ``truth`` and over those with at most ``keep`` links; the smaller one counts.
    """
    room = F.least(F.col("n"), F.lit(keep))
    share = F.least(F.coalesce("held", F.lit(0)), room) / room
    found = truth.join(lists.select("v", "held"), "v", "left").agg(
        F.avg(share), F.avg(F.when(F.col("n") <= keep, share))).first()
    return min((f for f in found if f is not None), default=1.0)


def plane_sets(bits: int, threshold: float, recall: float) -> int:
    """Sets of ``bits`` planes with which two rounds bring a share ``recall`` of the weakest links together."""
    together = (1 - np.arccos(threshold) / np.pi) ** bits
    return int(np.ceil(np.log(1 - recall) / 2 / np.log1p(-together)))


def count_links(units: DataFrame, groups: DataFrame, threshold: float, block: int = 512) -> DataFrame:
    """(v, n_links) within the components ``groups`` (id, component), compared block by block."""
    sizes = materialize(groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")))
    rows = groups.withColumnRenamed("id", "v").join(sizes, "component").join(units.select("v", "x"), "v")
    own = F.pmod(F.xxhash64("v"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def side(a: Column, b: Column, left: bool) -> DataFrame:
        return rows.withColumn("mine", own).withColumn("each", every).select(
            "component", a.alias("a"), b.alias("b"), F.struct("v", "x", F.lit(left).alias("left")).alias("m"))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = [], []
        for members in batch.column(0):
            v, x = members.values.field("v").to_numpy(), _matrix(members.values.field("x"))
            left = members.values.field("left").to_numpy(zero_copy_only=False)
            near = (x[left] @ x[~left].T >= threshold) & (v[left][:, None] != v[~left])
            ids.append(v[left])
            counts.append(near.sum(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(counts))], ["v", "n"])

    both = side(F.col("mine"), F.col("each"), True).unionByName(side(F.col("each"), F.col("mine"), False))
    blocks = both.groupBy("component", "a", "b").agg(F.collect_list("m").alias("m")).select("m")
    return map_batches(blocks, step, "v long, n long").groupBy("v").agg(F.sum("n").alias("n_links"))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
                    keep: int = 8, sets: int = 8, group_size: int = 64, sample: int = 1024, recall: float = 0.99,
                    max_sample: int = 16_384, rare: int = 100,
                    report: Callable[[float], None] | None = None) -> DataFrame:
    """(vec_id, n_links, component_id) of every row.

    ``component_id`` is the smallest id that links lead to.  ``recall`` is what
    the lists must reach by ``recall_of`` on the sample of ``audit``; ``report``
    is called with it after each round.  If even ``max_sample`` vectors hold
    fewer than ``rare`` with few links, the search also goes on until a round
    adds hardly any links to lists that have room.  ``sets`` is the least
    number of plane sets; longer codes get more of them.
    """
    units = materialize(unit_vectors(vectors, id_col, vector))
    n = units.count()
    ids = vectors.select(F.col(id_col).cast("long").alias("vec_id"))
    if n < 2:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    width = len(units.first().x) // 8
    bits = max(1, int(np.log2(n / group_size)) + 1)
    sets = max(sets, plane_sets(bits, threshold, recall))
    truth, enough = audit(units, n, threshold, keep, sample, max_sample, rare)
    rng, lists, links, seed, known = np.random.default_rng(7), None, None, 0, 0
    while True:
        state = units.withColumn("worst", F.lit(-1.0))
        groups = sides(units, rng.standard_normal((sets, bits, width)))
        if lists is not None:
            full = F.when(F.size("list") >= keep, F.element_at("list", -1).cosine)
            state = units.join(lists, "v", "left").select("v", "x", F.coalesce(full, F.lit(-1.0)).alias("worst"))
            edges = lists.select("v", F.explode("list.other").alias("other"))
            near = edges.select(F.col("v").alias("g"), F.col("other").alias("v")).unionByName(
                edges.select(F.col("other").alias("g"), "v")).unionByName(lists.select(F.col("v").alias("g"), "v"))
            groups = groups.withColumn("g", -1 - F.col("g")).unionByName(near.distinct())
        found = materialize(compare_groups(deal(groups, group_size, seed), state, keep, threshold))
        strong = found.where(F.col("cosine") >= threshold).select(F.col("v").alias("src"), F.col("other").alias("dst"))
        links = strong if links is None else links.unionByName(strong)
        if lists is not None:
            found = found.unionByName(lists.select("v", F.explode("list").alias("l")).select("v", "l.other", "l.cosine"))
        lists, seed = materialize(best(found, keep)), seed + 1
        counted = lists.withColumn("held", F.size(F.filter("list", lambda e: e.cosine >= threshold)))
        reached = recall_of(counted, truth, keep)
        before, known = known, 0 if enough else counted.where(F.col("held") < keep).agg(F.sum("held")).first()[0] or 0
        if report:
            report(reached)
        if seed > 1 and reached >= recall and known * recall <= before:
            break
    groups = materialize(connected_components(links))
    counted = count_links(units, groups, threshold).join(groups.withColumnRenamed("id", "v"), "v")
    return ids.join(counted.withColumnRenamed("v", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
