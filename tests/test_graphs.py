"""Link graphs, word-bag graphs and ordering on small hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from tidepool.operators import graph
from tidepool.operators.ordering import number_rows, running_max_before
from tidepool.sources.links import parse_link_lines

EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 2), (3, 4)]


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def as_map(df, key="id", value="rank"):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("rounds,want", [(1, {2: 1.0, 3: 1.425, 4: 0.575}),
                                         (2, {2: 0.755625, 3: 1.0, 4: 0.755625})])
def test_pagerank_drops_unreached_vertices(spark, rounds, want):
    got = as_map(graph.pagerank(edges(spark, EDGES), rounds=rounds))
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


@pytest.mark.parametrize("rounds,want", [(1, {1: 0.15, 2: 0.29875, 3: 0.32, 4: 0.21375}),
                                         (2, {1: 0.15, 2: 0.286, 3: 0.4039375, 4: 0.286})])
def test_pagerank_active_keeps_all_vertices(spark, rounds, want):
    got = as_map(graph.pagerank_active(edges(spark, EDGES), rounds=rounds))
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_pagerank_hot_source_path_gives_same_ranks(spark):
    # one source owns most links, so it is routed through the broadcast path
    pairs = [(0, d) for d in range(1, 400)] + [(d, (d * 7) % 400) for d in range(1, 400)]
    plain = as_map(graph.pagerank(edges(spark, pairs), rounds=3))
    weighted = graph.distinct_edges(edges(spark, pairs))
    deg = weighted.groupBy("src").agg(F.count("*").alias("d"))
    w = weighted.join(deg, "src").select("src", "dst", (1.0 / F.col("d")).alias("w"))
    with graph._SplitEdges(w, hot_factor=1, min_hot=10) as hot:
        assert hot.hot_ids.count() >= 1
        ranks = deg.select(F.col("src").alias("id"), F.lit(1.0).alias("rank"))
        for _ in range(3):
            ranks = hot.received(ranks).select("id", (0.15 + 0.85 * F.col("received")).alias("rank"))
        got = as_map(ranks)
    assert got.keys() == plain.keys()
    for k in got:
        assert got[k] == pytest.approx(plain[k])


def test_rounds_leave_the_stored_edges_where_they_are(spark):
    weighted = edges(spark, EDGES).distinct().withColumn("w", F.lit(0.5))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with graph._SplitEdges(weighted) as split:
            ranks = split.received(split.sources.withColumn("rank", F.lit(1.0))).withColumnRenamed("received", "rank")
            plan = split.received(ranks)._jdf.queryExecution().sparkPlan().toString()
            final = split.received(ranks)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan
    # One exchange gives the first round's ranks, one sums up each round; none lies between a join and the edges.
    for scan in final.split("FileScan parquet")[:-1]:
        above = scan.splitlines()[::-1]
        node = next(line for line in above[1:] if "Join" in line or "Exchange" in line)
        assert "Join" in node, final


def test_components_on_a_long_chain_and_isolated_vertices(spark):
    chain = [(i, i + 1) for i in range(50, 0, -1)] + [(100, 101), (101, 101), (7, 7)]
    verts = spark.createDataFrame([(200,)], "id bigint")
    got = as_map(graph.connected_components(edges(spark, chain), vertices=verts), value="component")
    assert all(got[i] == 1 for i in range(1, 52))
    assert got[100] == got[101] == 100
    assert got[200] == 200


def test_degrees_adjacency_and_contributions(spark):
    e = edges(spark, EDGES)
    assert as_map(graph.out_degrees(e), value="out_degree") == {1: 3, 2: 1, 3: 2, 4: 0}
    assert {r.src: r.neighbors for r in graph.adjacency_lists(e).collect()} == {1: [2, 3], 2: [3], 3: [2, 4]}
    contrib = {(r.src, r.dst): r.contribution for r in graph.rank_contributions(e).collect()}
    assert contrib == {(1, 2): 0.5, (1, 3): 0.5, (2, 3): 1.0, (3, 2): 0.5, (3, 4): 0.5}


def test_link_line_parsing(spark):
    # link lines made up for the test, malformed ones on purpose
    lines = spark.createDataFrame(list(enumerate([
        "# comment", "", "   ", "1\t2", "3 4 extra", "5  6", "\t7 8 ", "9", "a 2", "-1 2",
        "99999999999999999999 1", "9223372036854775807 0", "#5 6", "1.5 2"])), "line_no bigint, line string")
    ok, bad = parse_link_lines(lines)
    assert sorted((r.src, r.dst) for r in ok.collect()) == [(1, 2), (3, 4), (5, 6), (7, 8),
                                                            (9223372036854775807, 0)]
    assert sorted(r.line_no for r in bad.collect()) == [7, 8, 9, 10, 13]


BAGS = [["a", "b", "c"], ["b", "d"], ["c", "d", "e", "f"], ["d"], ["x", "y"], ["y", "z"], ["q"]]


@pytest.fixture()
def bags(spark):
    return spark.createDataFrame(list(enumerate(BAGS)), "id bigint, words array<string>")


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_number_rows_is_gap_free_for_any_layout(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000 * 3).alias("k"))
    got = number_rows(df, ["k"], partitions=parts).orderBy("k").collect()
    assert [r.row_no for r in got] == list(range(1000))


def test_number_rows_within_groups(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).alias("g"), (F.col("id") * 37 % 500).alias("k"))
    got = number_rows(df, ["k"], partitions=7, partition_by=["g"]).collect()
    for g in range(3):
        rows = sorted((r.k, r.row_no) for r in got if r.g == g)
        assert [n for _, n in rows] == list(range(len(rows)))


def test_running_max_before_matches_brute_force(spark):
    import random
    rnd = random.Random(5)
    data = [(i, rnd.randint(0, 3), rnd.choice([None] + list(range(100)))) for i in range(300)]
    df = spark.createDataFrame(data, "a bigint, b bigint, v bigint")
    got = {r.a: r.max_before for r in running_max_before(df, ["b", "a"], "v", partitions=5).collect()}
    order = sorted(data, key=lambda t: (t[1], t[0]))
    best = None
    for a, _, v in order:
        assert got[a] == best
        if v is not None:
            best = v if best is None else max(best, v)


@pytest.mark.parametrize("limit", [5, 1500])
def test_first_rows_small_and_large_limits(spark, limit):
    from tidepool.operators.ordering import first_rows
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3000).alias("k"), F.col("id"))
    got = sorted(r.k for r in first_rows(df, ["k"], limit, top_k_max=100).collect())
    assert got == list(range(limit))


@pytest.mark.parametrize("parts,every", [(1, 1), (3, 2), (11, 10)])
def test_pagerank_ignores_layout_and_checkpoint_interval(spark, parts, every):
    import random
    rnd = random.Random(4)
    pairs = [(rnd.randint(0, 60), rnd.randint(0, 60)) for _ in range(300)]
    want = as_map(graph.pagerank(edges(spark, pairs), rounds=5))
    got = as_map(graph.pagerank(edges(spark, pairs), rounds=5, partitions=parts, checkpoint_every=every))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_orderings_stay_exact_when_ranges_are_merged(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        df = spark.range(0, 700).select((F.col("id") * 31 % 700).alias("k"), (F.col("id") % 97).alias("v"))
        got = number_rows(df, ["k"]).orderBy("k").collect()
        assert [r.row_no for r in got] == list(range(700))
        best, prev = {}, None
        for r in sorted(df.collect(), key=lambda r: r.k):
            best[r.k] = prev
            prev = r.v if prev is None else max(prev, r.v)
        got = {r.k: r.max_before for r in running_max_before(df, ["k"], "v").collect()}
        assert got == best
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def brute_force_components(pairs, extra=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for v in extra:
        find(v)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    import random
    rnd = random.Random(seed)
    pairs = [(rnd.randint(0, 200), rnd.randint(0, 200)) for _ in range(150)]
    got = as_map(graph.connected_components(edges(spark, pairs)), value="component")
    assert got == brute_force_components(pairs)


def test_pagerank_active_matches_brute_force(spark):
    import random
    rnd = random.Random(6)
    pairs = [(rnd.randint(0, 30), rnd.randint(0, 30)) for _ in range(120)]
    deg = {}
    for a, _ in pairs:
        deg[a] = deg.get(a, 0) + 1
    rank = {v: 0.15 for p in pairs for v in p}
    active = set(rank)
    for _ in range(6):
        got = {}
        for a, b in pairs:
            if a in active:
                got[b] = got.get(b, 0.0) + rank[a] / deg[a]
        rank = {v: (0.15 + 0.85 * got[v]) if v in got else r for v, r in rank.items()}
        active = set(got)
    result = as_map(graph.pagerank_active(edges(spark, pairs), rounds=6))
    assert result.keys() == rank.keys()
    for v in rank:
        assert result[v] == pytest.approx(rank[v])
