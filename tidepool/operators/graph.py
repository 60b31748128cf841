"""Graph operators over edge tables ``(src bigint, dst bigint)``.

Rank propagation splits the edges by source degree once, up front:

* ordinary sources: edges in a table bucketed by ``src``, so the per-round join
  with the ranks (which arrive hash-partitioned by vertex from the previous
  round's aggregation) moves no edge data;
* hot sources (more than ``total_edges / (hot_factor * partitions)`` out-links,
  so at most ``hot_factor * partitions`` of them): their edges stay spread
  evenly and meet their ranks through a broadcast whose size is bounded by
  that count.

Received sums use partial aggregation, so a vertex that receives a large
share of all links is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bucketed, materialize, shuffle_partitions
from .skew import lookup

RESET = 0.15
DAMPING = 0.85


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct (src, dst); self-loops kept."""
    return edges.select("src", "dst").distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """(id, out_degree) for every vertex in src or dst; parallel edges count."""
    marks = edges.select(F.col("src").alias("id"), F.lit(1).alias("o")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(0).alias("o")))
    return marks.groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """(src, neighbors): the distinct out-neighbours of each source, ascending."""
    return (distinct_edges(edges).groupBy("src")
            .agg(F.array_sort(F.collect_list("dst")).alias("neighbors")))


def rank_contributions(edges: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """(src, dst, contribution): each source's rank split evenly over its distinct
    out-links.  Without ``ranks`` every source has rank 1.0.  Links of very large
    sources stay where they are (``skew.lookup``)."""
    e = distinct_edges(edges)
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    if ranks is not None:
        deg = deg.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
    share = deg.select("src", ((F.col("rank") if ranks is not None else F.lit(1.0)) / F.col("d")).alias("contribution"))
    return lookup(e, share, "src").where(F.col("contribution").isNotNull()).select("src", "dst", "contribution")


class _SplitEdges:
    """Weighted edges (src, dst, w) laid out once for repeated rank propagation.  A context manager: the stored
    edges can be read inside it."""

    def __init__(self, weighted: DataFrame, hot_factor: int = 4, min_hot: int = 100_000,
                 partitions: int | None = None):
        self.partitions = partitions or shuffle_partitions(weighted.sparkSession)
        deg = materialize(weighted.groupBy("src").agg(F.count(F.lit(1)).alias("d")))
        stats = deg.agg(F.sum("d").alias("total"), F.max("d").alias("top")).first()
        threshold = max(min_hot, (stats["total"] or 0) // max(1, hot_factor * self.partitions))
        self.hot = None
        if (stats["top"] or 0) > threshold:
            self.hot_ids = materialize(deg.where(F.col("d") > threshold).select(F.col("src").alias("id")))
            tagged = weighted.join(F.broadcast(self.hot_ids.withColumnRenamed("id", "src")
                                               .withColumn("_hot", F.lit(True))), "src", "left")
            self.hot = materialize(tagged.where(F.col("_hot")).drop("_hot").repartition(self.partitions, "src", "dst"))
            weighted = tagged.where(F.col("_hot").isNull()).drop("_hot")
        self._store = bucketed(weighted, "src", self.partitions)
        self.sources = deg.select(F.col("src").alias("id"))

    def __enter__(self) -> _SplitEdges:
        self.cold = self._store.__enter__()
        return self

    def __exit__(self, *error) -> None:
        self._store.__exit__(*error)

    def received(self, ranks: DataFrame) -> DataFrame:
        """(id, received): sum of rank(src) * w over edges, per destination."""
        r = ranks.select(F.col("id").alias("src"), "rank")
        flows = self.cold.join(r, "src").select("dst", (F.col("rank") * F.col("w")).alias("c"))
        if self.hot is not None:
            hot_r = r.join(F.broadcast(self.hot_ids.withColumnRenamed("id", "src")), "src")
            flows = flows.unionByName(
                self.hot.join(F.broadcast(hot_r), "src").select("dst", (F.col("rank") * F.col("w")).alias("c")))
        return flows.groupBy(F.col("dst").alias("id")).agg(F.sum("c").alias("received"))


def pagerank(edges: DataFrame, rounds: int = 10, reset: float = RESET, damping: float = DAMPING,
             checkpoint_every: int = 4, partitions: int | None = None) -> DataFrame:
    """Unnormalized PageRank on distinct edges, without dangling redistribution.

    Every source starts at 1.0.  Each round a ranked vertex sends rank/d along
    each distinct out-link; the new rank is ``reset + damping * received``.  A
    vertex receiving nothing leaves the ranking and sends nothing afterwards.
    Returns (id, rank) for the vertices ranked after the last round.

    Lineage is cut with a reliable checkpoint every ``checkpoint_every``
    rounds; the rounds in between run as stages of one job.  ``partitions``
    sets how many partitions the edges are laid out in (default: the
    session's shuffle partitions); any value gives the same ranks.
    """
    e = distinct_edges(edges)
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    weighted = e.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("d")).alias("w"))
    with _SplitEdges(weighted, partitions=partitions) as split:
        ranks = split.sources.withColumn("rank", F.lit(1.0))
        for i in range(rounds):
            ranks = split.received(ranks).select(
                "id", (F.lit(reset) + F.lit(damping) * F.col("received")).alias("rank"))
            if (i + 1) % checkpoint_every == 0 or i + 1 == rounds:
                ranks = materialize(ranks)
    return ranks


def pagerank_active(edges: DataFrame, rounds: int = 20, reset: float = RESET,
                    damping: float = DAMPING, checkpoint_every: int = 4) -> DataFrame:
    """Vertex-program PageRank on the link multigraph.

    All vertices start at ``reset``.  In round 1 every vertex with links sends
    rank/d (d counts its link lines, repeats included) along each line; later
    only vertices that received in the previous round send.  A receiver takes
    ``reset + damping * received``; others keep their rank.  Stops early when
    no vertex is active.  Returns (id, rank) for every vertex.

    Each round reads the state once: the state is left-joined to the
    (ordinary-source) edges, and every joined row carries both the message
    to its destination and the sender's own row, which are then merged per
    vertex.  Hot sources' messages come through the bounded broadcast of
    their states.
    """
    lines = edges.select("src", "dst")
    deg = lines.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    multi = lines.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    weighted = multi.join(deg, "src").select("src", "dst", (F.col("m") / F.col("d")).alias("w"))
    with _SplitEdges(weighted) as split:
        return _active_rounds(split, lines, rounds, reset, damping, checkpoint_every)


def _active_rounds(split: _SplitEdges, lines: DataFrame, rounds: int, reset: float, damping: float,
                   checkpoint_every: int) -> DataFrame:
    """The rounds of ``pagerank_active`` over stored edges."""
    vertices = lines.select(F.col("src").alias("id")).union(lines.select(F.col("dst").alias("id"))).distinct()
    state = materialize(vertices.select("id", F.lit(reset).alias("rank"), F.lit(True).alias("active"))
                        .repartition(split.partitions, "id"))
    msg_t = "struct<key:bigint,c:double,own:double>"
    every = checkpoint_every if split.hot is None else 1
    for i in range(rounds):
        joined = state.join(split.cold.withColumnRenamed("src", "id"), "id", "left")
        send = F.when(F.col("active") & F.col("dst").isNotNull(), F.col("rank") * F.col("w"))
        parts = F.array(
            F.struct(F.col("dst").alias("key"), send.alias("c"), F.lit(None).cast("double").alias("own")),
            F.struct(F.col("id").alias("key"), F.lit(None).cast("double").alias("c"), F.col("rank").alias("own"))
        ).cast(f"array<{msg_t}>")
        rows = joined.select(F.explode(parts).alias("m")).select("m.*").where(F.col("key").isNotNull())
        if split.hot is not None:
            hot_r = state.where("active").select(F.col("id").alias("src"), "rank").join(
                F.broadcast(split.hot_ids.withColumnRenamed("id", "src")), "src")
            rows = rows.unionByName(split.hot.join(F.broadcast(hot_r), "src").select(
                F.col("dst").alias("key"), (F.col("rank") * F.col("w")).alias("c"),
                F.lit(None).cast("double").alias("own")))
        merged = rows.groupBy(F.col("key").alias("id")).agg(
            F.sum("c").alias("received"), F.max("own").alias("own"))
        state = merged.select(
            "id",
            F.when(F.col("received").isNull(), F.col("own"))
             .otherwise(F.lit(reset) + F.lit(damping) * F.col("received")).alias("rank"),
            F.col("received").isNotNull().alias("active"))
        if (i + 1) % every == 0 or i + 1 == rounds:
            state = materialize(state)
            if state.where("active").limit(1).count() == 0:
                break
    return state.select("id", "rank")


def triplets(vertices: DataFrame, edges: DataFrame, attr: str) -> DataFrame:
    """(src, dst, src_attr, dst_attr): each edge with both endpoints' ``attr``."""
    v = vertices.select("id", attr)
    return (edges.select("src", "dst")
            .join(v.select(F.col("id").alias("src"), F.col(attr).alias("src_attr")), "src")
            .join(v.select(F.col("id").alias("dst"), F.col(attr).alias("dst_attr")), "dst")
            .select("src", "dst", "src_attr", "dst_attr"))


def aggregate_neighbors(vertices: DataFrame, edges: DataFrame, attr: str, aggs: dict, to: str = "src") -> DataFrame:
    """(id, <agg names>): per vertex, aggregates over its edges' endpoint values.

    ``aggs`` maps output names to functions of the triplet columns
    (src_attr, dst_attr), e.g. ``{"avg_words": lambda t: F.avg(t["dst_attr"])}``.
    Only vertices with at least one edge on the ``to`` side appear.  The
    aggregation is partial before the shuffle, so a vertex with a very large
    neighbourhood is combined map-side.
    """
    t = triplets(vertices, edges, attr)
    cols = {"src_attr": F.col("src_attr"), "dst_attr": F.col("dst_attr")}
    return t.groupBy(F.col(to).alias("id")).agg(*[fn(cols).alias(name) for name, fn in aggs.items()])


def _fingerprint(e: DataFrame):
    row = e.agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return (row["n"], row["h"])


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """(id, component): weakly connected components labelled by their smallest id.

    Alternates the large-star and small-star edge rewrites (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", SoCC 2014) until the edge
    set stops changing; then every component is a star around its minimum.
    Only per-vertex minima are aggregated, so no neighbour list is ever
    collected.  ``vertices`` (column ``id``) adds vertices without edges.

    The minima are written out before they are joined back: adaptive execution
    splits a skewed join only when no side is an aggregate, and late rounds
    hang a whole component's edges on one hub.
    """
    e = (edges.where(F.col("src") != F.col("dst"))
              .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
              .distinct())
    e = materialize(e)
    before, now = None, _fingerprint(e)
    while now != before:
        both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
            e.select(F.col("v").alias("x"), F.col("u").alias("y")))
        mins = materialize(both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m")))
        large = materialize(both.where(F.col("y") > F.col("x")).join(mins, "x")
                            .select(F.col("m").alias("u"), F.col("y").alias("v")).distinct())
        smin = materialize(large.groupBy("v").agg(F.min("u").alias("m")))
        small = large.join(smin, "v")
        e = materialize(small.select(F.col("m").alias("u"), F.col("v").alias("v"))
                        .unionByName(small.where(F.col("u") != F.col("m"))
                                     .select(F.col("m").alias("u"), F.col("u").alias("v")))
                        .distinct())
        before, now = now, _fingerprint(e)
    labels = e.groupBy(F.col("v").alias("id")).agg(F.min("u").alias("component"))
    centers = e.select(F.col("u").alias("id"), F.col("u").alias("component"))
    lab = labels.unionByName(centers).groupBy("id").agg(F.min("component").alias("component"))
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id"))
    ids = ids.distinct()
    return (ids.join(lab, "id", "left")
               .select("id", F.coalesce("component", "id").alias("component")))
