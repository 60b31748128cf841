"""Matrices, counters and sparse logistic regression, checked against small
worked cases and brute-force Python versions."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators import counters, linalg
from tidepool.plans.learn import train_from_weights


def cells(spark, mats):
    rows = [(m, len(a), i, j, float(v)) for m, a in mats.items()
            for i, row in enumerate(a) for j, v in enumerate(row) if v is not None]
    return spark.createDataFrame(rows, "matrix_id bigint, n int, i bigint, j bigint, v double")


def test_matrix_small_case(spark):
    a = cells(spark, {1: [[1, 2], [3, 4]], 2: [[None, 5], [None, None]]})
    sq = {(r.matrix_id, r.i, r.j): r.v for r in linalg.matmul(a, a).collect()}
    assert sq == {(1, 0, 0): 7, (1, 0, 1): 10, (1, 1, 0): 15, (1, 1, 1): 22}
    assert linalg.trace_sum(a).first()["trace"] == 5
    assert {r.matrix_id: r.trace for r in linalg.trace_of_square(a).collect()} == {1: 29, 2: 0}


def test_random_matrix_is_independent_of_layout(spark):
    a = linalg.random_matrix(spark, [(1, 40), (2, 7)], seed=42, cells_per_partition=100)
    b = linalg.random_matrix(spark, [(1, 40), (2, 7)], seed=42, cells_per_partition=10_000).repartition(5)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 40 * 40 + 49
    c = linalg.random_matrix(spark, [(1, 40)], seed=43)
    assert sorted(r.v for r in c.collect()) != sorted(r.v for r in a.where("matrix_id = 1").collect())


def test_thousands_of_small_random_matrices(spark):
    dims = spark.range(2000).select(F.col("id").alias("matrix_id"), (F.col("id") % 4).alias("n"))
    got = linalg.random_matrix(spark, dims, run=2)
    per = {r.matrix_id: (r.n, r.cells) for r in got.groupBy("matrix_id").agg(
        F.count("v").alias("n"), F.countDistinct("i", "j").alias("cells")).collect()}
    assert per == {m: ((m % 4) ** 2,) * 2 for m in range(2000) if m % 4}


@pytest.mark.parametrize("dist,mean,var", [("normal", 0.0, 1.0), ("uniform", 0.5, 1 / 12)])
def test_random_matrix_moments(spark, dist, mean, var):
    m = linalg.random_matrix(spark, [(3, 1000)], seed=42, distribution=dist)
    r = m.agg(F.avg("v").alias("m"), F.var_pop("v").alias("v")).first()
    assert abs(r.m - mean) < 0.01 and abs(r.v - var) < 0.01


def test_trace_of_random_square_matches_coordinate_form(spark):
    a = linalg.random_matrix(spark, [(3, 60)], seed=7)
    want = linalg.trace_of_square(a).first()["trace"]
    got = linalg.random_trace_of_square(spark, 3, 60, seed=7, rows_per_partition=7).first()["trace"]
    assert got == pytest.approx(want)


def test_counter_deltas(spark):
    rows = [(1, "h1", "net_rx_bytes", 1, 10), (1, "h1", "net_rx_bytes", 9, 25), (1, "h1", "net_rx_bytes", 9, 25),
            (1, "h2", "net_rx_bytes", 2, 100), (1, "h2", "net_rx_bytes", 5, None), (1, "h2", "net_rx_bytes", 8, 130),
            (2, "h1", "disk_read_sectors", 3, 7)]
    df = spark.createDataFrame(rows, "run_id bigint, host string, metric string, read_at bigint, reading bigint") \
        .withColumn("read_at", F.timestamp_seconds("read_at"))
    got = {(r.run_id, r.metric): r.delta for r in counters.counter_deltas(df).collect()}
    assert got == {(1, "net_rx_bytes"): 45, (2, "disk_read_sectors"): 0}


def examples_df(spark, data):
    return spark.createDataFrame(
        [(i, s, y, [f for f, _ in e], [float(x) for _, x in e]) for i, s, y, e in data],
        "example_id bigint, shard int, label int, indices array<bigint>, vals array<double>")


def _h(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def brute_force_training(data, rounds, local_steps, batch, lr, seed=42, start=None):
    """Straight transcription of the training rule with Python dicts."""
    train = [d for d in data if d[1] != 22]
    by_worker = {}
    for d in train:
        by_worker.setdefault(min(d[1] // 5, 4), []).append(d)
    seqs = {}
    need = rounds * local_steps
    for wk, rows in by_worker.items():
        seq, epoch = [], 0
        while len(seq) < need:
            order = sorted(rows, key=lambda d: (_h(f"{seed}:{epoch}:{d[0]}"), d[0]))
            seq += [order[i:i + batch] for i in range(0, len(order), batch)]
            epoch += 1
        seqs[wk] = seq[:need]
    w = dict(start or {})
    used = set()
    for r in range(rounds):
        total = {}
        for wk, seq in seqs.items():
            local = dict(w)
            for k in range(local_steps):
                grad = {}
                for ex_id, _, y, ent in seq[r * local_steps + k]:
                    m = sum(local.get(f, 0.0) * x for f, x in ent)
                    c = y * (1 / (1 + math.exp(-y * m)) - 1)
                    for f, x in ent:
                        grad[f] = grad.get(f, 0.0) + c * x
                        used.add(f)
                for f, g in grad.items():
                    local[f] = local.get(f, 0.0) - lr * g
            for f in set(local) | set(w):
                total[f] = total.get(f, 0.0) + local.get(f, 0.0) - w.get(f, 0.0)
        for f, d in total.items():
            w[f] = w.get(f, 0.0) + d
    return {f: w.get(f, 0.0) for f in used}


def synthetic(n=160, seed=1):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        k = rnd.randint(0, 5)
        ent = [(rnd.randint(0, 12), round(rnd.uniform(-2, 2), 3)) for _ in range(k)]
        if k and i % 9 == 0:
            ent.append(ent[0])  # a repeated index
        data.append((1000 + i, i % 23, 1 if rnd.random() < 0.3 else -1, ent))
    return data


def test_training_from_seeded_weights(spark, tmp_path):
    data = synthetic()
    examples_df(spark, data).withColumnsRenamed({"indices": "index", "vals": "value"}).write.parquet(
        f"{tmp_path}/examples.parquet")
    got = train_from_weights(spark, str(tmp_path), rounds=2, local_steps=2, batch_size=3)
    start = {f: _h(f"42:{f}") / 2**32 for f in range(13)}
    want = brute_force_training(data, 2, 2, 3, 0.01, start=start)
    assert {r.feature: r.weight for r in got.collect()} == pytest.approx(want, abs=1e-9)


def test_transposed_random_cells_are_uncorrelated(spark):
    m = linalg.random_matrix(spark, [(5, 300)], seed=11)
    a = m.where("i < j").select("i", "j", F.col("v").alias("a"))
    b = m.where("i > j").select(F.col("j").alias("i"), F.col("i").alias("j"), F.col("v").alias("b"))
    r = a.join(b, ["i", "j"]).agg(F.corr("a", "b").alias("c"), F.count("*").alias("n")).first()
    assert r.n == 300 * 299 // 2 and abs(r.c) < 0.02


def test_error_curve_scores_every_snapshot(spark):
    from tidepool.plans.learn import score_snapshots
    ex = examples_df(spark, [(1, 22, 1, [(0, 1.0)]), (2, 22, -1, [(0, 1.0)]), (3, 22, 1, [])])
    snaps = spark.createDataFrame([(0, 0, 0.0), (0, 10, 2.0), (0, 20, -1.0)], "feature bigint, step int, weight double") \
        .select("feature", "weight", "step")
    got = {r.step: (r.errors, r.total) for r in score_snapshots(ex, snaps, [0, 10, 20, 30]).collect()}
    assert got == {0: (3, 3), 10: (2, 3), 20: (2, 3), 30: (3, 3)}
    none = score_snapshots(ex.where("shard < 0"), snaps, [0, 10]).collect()
    assert sorted((r.step, r.errors, r.total, r.error_rate) for r in none) == [(0, 0, 0, None), (10, 0, 0, None)]
