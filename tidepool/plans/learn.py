"""Sparse logistic-regression jobs over the ``examples`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import seeded_hash
from ..operators import learn as ops
from ..session import fresh_dir, table
from ..sources.examples import parse_examples


def valid_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sparse examples (example_id, shard, label, indices, vals)."""
    return parse_examples(table(spark, tables_dir, "examples"))[0]


def sparse_example_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the sharded examples (shards are read in parallel as file
    splits), write typed examples and a quarantine with reasons."""
    out = output_dir or fresh_dir(spark, "examples")
    raw = table(spark, tables_dir, "examples").persist()
    ok, bad = parse_examples(raw)
    ok.write.parquet(f"{out}/examples")
    bad.write.parquet(f"{out}/quarantine")
    raw.unpersist()
    return spark.read.parquet(f"{out}/examples")


def example_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(example_id, shard, reason) of every invalid example."""
    return parse_examples(table(spark, tables_dir, "examples"))[1]


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(example_id, shard, split, worker): five training workers by shard, the last shard held out."""
    return ops.holdout_split(valid_examples(spark, tables_dir))


def minibatches(spark: SparkSession, tables_dir: str, batch_size: int = 100, seed: int = 42,
                epoch: int = 0) -> DataFrame:
    """(example_id, worker, step): each worker's examples in seeded order, cut into batches."""
    split = ops.holdout_split(valid_examples(spark, tables_dir))
    return ops.minibatches(split.where(F.col("split") == "train"), batch_size, seed, epoch)


def vector_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(example_id, total, squared_norm) of every stored example's values."""
    return ops.vector_stats(table(spark, tables_dir, "examples"), "value")


def densify_examples(spark: SparkSession, tables_dir: str, dim: int = 13) -> DataFrame:
    """(example_id, dense): the first ``dim`` features of each valid example as a dense array."""
    return ops.densify_examples(valid_examples(spark, tables_dir), dim)


def _train(spark, tables_dir, rounds, local_steps, batch_size, lr, seed, **kw):
    ex = valid_examples(spark, tables_dir)
    return ops.train_rounds(ex, ops.holdout_split(ex), rounds, local_steps, batch_size, lr, seed, **kw)


def train_minibatch_sgd(spark: SparkSession, tables_dir: str, batch_size: int = 100, steps: int | None = None,
                        lr: float = 0.01, seed: int = 42, save_every: int = 10,
                        output_dir: str | None = None) -> DataFrame:
    """Synchronous minibatch SGD; the weights after every ``save_every`` steps are
    written to ``<output_dir>/weights/step=<s>``."""
    s = steps if steps is not None else 20_000 // batch_size
    out = output_dir or fresh_dir(spark, "minibatch-sgd")

    def save(snaps):
        snaps.write.mode("append").partitionBy("step").parquet(f"{out}/weights")

    return _train(spark, tables_dir, s, 1, batch_size, lr, seed, snapshot_every=save_every, on_snapshots=save)


def train_sync_sgd(spark: SparkSession, tables_dir: str, steps: int = 20_000, lr: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """Synchronous SGD with one example per worker per step."""
    return _train(spark, tables_dir, steps, 1, 1, lr, seed)


def train_local_minibatch_sgd(spark: SparkSession, tables_dir: str, rounds: int = 20, local_steps: int = 10,
                              batch_size: int = 100, lr: float = 0.01, seed: int = 42) -> DataFrame:
    """Local-step minibatch SGD: each worker takes several steps from a shared snapshot per round."""
    return _train(spark, tables_dir, rounds, local_steps, batch_size, lr, seed)


def train_local_sgd(spark: SparkSession, tables_dir: str, rounds: int = 100, local_steps: int = 100,
                    lr: float = 0.01, seed: int = 42) -> DataFrame:
    """Local-step single-example SGD with the workers' changes summed every round."""
    return _train(spark, tables_dir, rounds, local_steps, 1, lr, seed)


def train_from_weights(spark: SparkSession, tables_dir: str, start: DataFrame | None = None, rounds: int = 20,
                       local_steps: int = 10, batch_size: int = 100, lr: float = 0.01, seed: int = 42) -> DataFrame:
    """``train_local_minibatch_sgd`` from the weights ``start`` (feature, weight), such as a saved model.

    Features it lacks start at 0.  Without a table every feature starts at a
    value in [0, 1) that depends on ``seed`` and the feature alone.
    """
    initial = seeded_hash(F.lit(seed), F.col("feature")) / F.lit(2.0**32) if start is None else None
    return _train(spark, tables_dir, rounds, local_steps, batch_size, lr, seed, weights=start, initial=initial)


def error_curve(spark: SparkSession, tables_dir: str, every: int = 10, batch_size: int = 100,
                steps: int | None = None, lr: float = 0.01, seed: int = 42,
                output_dir: str | None = None) -> DataFrame:
    """Held-out errors of synchronous minibatch SGD after 0, E, 2E, ... steps.

    Training saves the weights at those steps; the test shard is then scored
    against all saved snapshots in one distributed join.
    """
    s = steps if steps is not None else 20_000 // batch_size
    out = output_dir or fresh_dir(spark, "error-curve")
    ex = valid_examples(spark, tables_dir)
    split = ops.holdout_split(ex)

    def save(snaps):
        snaps.write.mode("append").partitionBy("step").parquet(f"{out}/weights")

    ops.train_rounds(ex, split, s, 1, batch_size, lr, seed, snapshot_every=every, on_snapshots=save)
    snaps = spark.read.schema("feature bigint, weight double, step int").parquet(f"{out}/weights") \
        if _exists(spark, f"{out}/weights") else spark.createDataFrame([], "feature bigint, weight double, step int")
    test = ex.join(split.where(F.col("split") == "test").select("example_id"), "example_id")
    return score_snapshots(test, snaps, list(range(0, s + 1, every)))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def score_snapshots(test: DataFrame, snapshots: DataFrame, steps: list[int]) -> DataFrame:
    """(step, errors, total, error_rate) of ``test`` against weight snapshots
    (feature, weight, step), one row per requested step.  Each test example
    is paired with each step (a parameter-sized list), then margins are one
    join and one aggregation."""
    spark = test.sparkSession
    ent = ops.entries(test).select("example_id", "feature", "x")
    dots = (ent.join(snapshots.select("step", "feature", "weight"), "feature")
               .groupBy("step", "example_id").agg(F.sum(F.col("weight") * F.col("x")).alias("_m")))
    pairs = test.select("example_id", "label", F.explode(F.array(*[F.lit(x) for x in steps])).alias("step"))
    scored = pairs.join(dots, ["step", "example_id"], "left").select(
        "step", "label", F.signum(F.coalesce("_m", F.lit(0.0))).cast("int").alias("prediction"))
    counted = ops.error_counts(scored)
    all_steps = spark.createDataFrame([(int(x),) for x in steps], "step int")
    return (all_steps.join(counted, "step", "left")
            .select(F.col("step").cast("bigint").alias("step"),
                    F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total"), "error_rate"))


# DuckDB statements of the same results.

VALID_EXAMPLES_SQL = """
SELECT example_id, shard::INTEGER AS shard, label::INTEGER AS label, index AS indices,
       list_transform(value, lambda v: v::DOUBLE) AS vals
FROM examples
WHERE label IN (1, -1) AND len(index) = len(value)
  AND coalesce(list_bool_and(list_transform(index, lambda i: i IS NOT NULL AND i >= 0 AND i < 33762578)), true)
"""

SPARSE_EXAMPLE_INGEST_SQL = VALID_EXAMPLES_SQL

EXAMPLE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT example_id, shard, CASE
      WHEN label IS NULL OR label NOT IN (1, -1) THEN 'label is not 1 or -1'
      WHEN index IS NULL OR value IS NULL THEN 'missing index or value array'
      WHEN len(index) <> len(value) THEN 'index and value lengths differ'
      WHEN NOT coalesce(list_bool_and(list_transform(index, lambda i: i IS NOT NULL AND i >= 0
                                                     AND i < 33762578)), true)
        THEN 'index outside the feature range'
    END AS reason
  FROM examples)
WHERE reason IS NOT NULL
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT example_id, shard, CASE WHEN shard = 22 THEN 'test' ELSE 'train' END AS split,
       CASE WHEN shard = 22 THEN NULL ELSE least(shard // 5, 4)::INTEGER END AS worker
FROM ({VALID_EXAMPLES_SQL})
"""

MINIBATCHES_SQL = f"""
SELECT example_id, worker, ((row_number() OVER (PARTITION BY worker ORDER BY
        ('0x' || substr(md5('42:0:' || example_id), 1, 8))::BIGINT, example_id) - 1) // 100)::BIGINT AS step
FROM ({HOLDOUT_SPLIT_SQL}) WHERE split = 'train'
"""

VECTOR_STATS_SQL = """
SELECT example_id, coalesce(list_sum(list_transform(value, lambda v: v::DOUBLE)), 0.0) AS total,
       coalesce(list_sum(list_transform(value, lambda v: v::DOUBLE * v::DOUBLE)), 0.0) AS squared_norm
FROM examples
"""

DENSIFY_EXAMPLES_SQL = f"""
SELECT example_id, list_transform(range(13), lambda f:
         coalesce(list_sum(list_transform(list_filter(list_zip(indices, vals), lambda p: p[1] = f),
                                          lambda p: p[2])), 0.0)) AS dense
FROM ({VALID_EXAMPLES_SQL})
"""
