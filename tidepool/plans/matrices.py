"""Matrix jobs over the ``matrix_entries`` table and counter jobs over
``counter_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import counters, linalg
from ..session import table


def _entries(spark, tables_dir):
    return table(spark, tables_dir, "matrix_entries").select("matrix_id", "n", "i", "j", "v")


def random_matrix(spark: SparkSession, tables_dir: str, seed: int = 42, distribution: str = "normal",
                  n: int | None = None) -> DataFrame:
    """A seeded random stand-in for every stored matrix, of its dimension (or ``n``)."""
    dims = linalg.matrix_dims(_entries(spark, tables_dir))
    if n is not None:
        dims = dims.withColumn("n", F.lit(n).cast("bigint"))
    return linalg.random_matrix(spark, dims, seed, distribution)


def matmul(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(matrix_id, i, j, v): the square of every stored sparse matrix."""
    e = _entries(spark, tables_dir)
    return linalg.matmul(e, e)


def trace_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(trace): sum of the traces of all stored matrices."""
    return linalg.trace_sum(_entries(spark, tables_dir))


def trace_of_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(matrix_id, trace): tr(A*A) of every stored matrix, without forming the product."""
    return linalg.trace_of_square(_entries(spark, tables_dir))


def big_matrix_trace_of_square(spark: SparkSession, tables_dir: str, n: int = 100_000, seed: int = 42,
                               distribution: str = "normal") -> DataFrame:
    """tr(A*A) of the n-by-n random stand-in for the first stored matrix id
    (0 when the table is empty)."""
    first = _entries(spark, tables_dir).agg(F.min("matrix_id")).first()[0]
    return linalg.random_trace_of_square(spark, int(first or 0), n, seed, distribution)


def counter_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_id, metric, delta): growth of cumulative host counters per run, summed over hosts."""
    return counters.counter_deltas(table(spark, tables_dir, "counter_readings"))


# DuckDB statements of the same results.

MATMUL_SQL = """
SELECT a.matrix_id, a.i, b.j, sum(a.v * b.v) AS v
FROM matrix_entries a JOIN matrix_entries b ON a.matrix_id = b.matrix_id AND a.j = b.i
GROUP BY a.matrix_id, a.i, b.j
"""

TRACE_SUM_SQL = "SELECT coalesce(sum(v), 0)::DOUBLE AS trace FROM matrix_entries WHERE i = j"

TRACE_OF_SQUARE_SQL = """
SELECT m.matrix_id, coalesce(t.trace, 0.0) AS trace
FROM (SELECT DISTINCT matrix_id FROM matrix_entries) m
LEFT JOIN (SELECT a.matrix_id, sum(a.v * b.v) AS trace
           FROM matrix_entries a JOIN matrix_entries b
             ON a.matrix_id = b.matrix_id AND a.i = b.j AND a.j = b.i
           GROUP BY a.matrix_id) t USING (matrix_id)
"""

COUNTER_DELTAS_SQL = """
SELECT run_id, metric, sum(d)::BIGINT AS delta FROM (
  SELECT run_id, host, metric, arg_max(reading, read_at) - arg_min(reading, read_at) AS d
  FROM counter_readings WHERE reading IS NOT NULL GROUP BY run_id, host, metric)
GROUP BY run_id, metric
"""
