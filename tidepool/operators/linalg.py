"""Matrices in coordinate form ``(matrix_id, i, j, v)``; absent cells are 0.

Random stand-ins are a pure function of (seed, matrix_id, i, j) built from
Spark's 64-bit xxHash, so they come out the same however the cells are
partitioned or blocked, and they are generated on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .skew import salted_join

_TWO_M53 = 2.0 ** -53


def _unit(seed: int, matrix_id, i, j, stream: int) -> F.Column:
    """Uniform double in [0, 1) from the top 53 bits of a seeded hash."""
    h = F.xxhash64(F.lit(seed), matrix_id, i, j, F.lit(stream))
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(_TWO_M53)


def _polar(seed: int, matrix_id, i, j):
    """Box-Muller radius and angle shared by cells (i, j) and (j, i): one hash of
    the unordered position gives two independent 32-bit uniforms."""
    h = F.xxhash64(F.lit(seed), matrix_id, F.least(i, j), F.greatest(i, j))
    u1 = (F.shiftrightunsigned(h, 32).cast("double") + F.lit(1.0)) * F.lit(2.0 ** -32)  # (0, 1]
    u2 = F.pmod(h, F.lit(2 ** 32)).cast("double") * F.lit(2.0 ** -32)  # [0, 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)), F.lit(2 * math.pi) * u2


def cell_value(seed: int, matrix_id, i, j, distribution: str = "normal") -> F.Column:
    """Deterministic random value of one cell.

    normal: Box-Muller on the unordered position; the cell on or above the
    diagonal takes the cosine branch and its transposed cell the sine branch,
    so the two are independent standard normals from one hash.
    uniform: on [0, 1) from a hash of the ordered position.
    """
    if distribution == "uniform":
        return _unit(seed, matrix_id, i, j, 1)
    if distribution != "normal":
        raise ValueError("distribution must be 'normal' or 'uniform'")
    r, theta = _polar(seed, matrix_id, i, j)
    return r * F.when(i <= j, F.cos(theta)).otherwise(F.sin(theta))


def matrix_dims(entries: DataFrame) -> DataFrame:
    """(matrix_id, n): the largest dimension given for each matrix."""
    return entries.groupBy("matrix_id").agg(F.max("n").cast("bigint").alias("n"))


def random_matrix(spark: SparkSession, dims: DataFrame | list[tuple[int, int]], seed: int = 42,
                  distribution: str = "normal", cells_per_partition: int = 4_000_000, run: int = 1 << 18) -> DataFrame:
    """All n*n cells of a random stand-in for each (matrix_id, n) in ``dims``.

    The matrices' rows, cut into runs of at most ``run`` cells, are dealt out evenly and filled in where they arrive,
    so one huge matrix and thousands of small ones are both spread over all tasks.
    """
    if isinstance(dims, list):
        dims = spark.createDataFrame(dims, "matrix_id bigint, n bigint")
    dims = dims.where(F.col("n") > 0)
    total = dims.agg(F.sum(F.col("n").cast("double") * F.col("n"))).first()[0] or 0
    last = F.col("n") - 1
    runs = dims.select("matrix_id", "n", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("i")).select(
        "matrix_id", "n", "i", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(run).cast("bigint"))).alias("j0"))
    dealt = runs.repartition(int(total // cells_per_partition) + 1, "matrix_id", "i", "j0")
    cells = dealt.select("matrix_id", "i", F.explode(F.sequence("j0", F.least(F.col("j0") + (run - 1), last))).alias("j"))
    return cells.withColumn("v", cell_value(seed, F.col("matrix_id"), F.col("i"), F.col("j"), distribution))


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sparse product per matrix_id: cells (i, j) with some k present on both
    sides; partially aggregated per output cell before the shuffle.  An inner
    index k with very many cells is split into slices by row
    (``skew.salted_join``)."""
    left = a.select("matrix_id", "i", F.col("j").alias("k"), F.col("v").alias("av"))
    right = b.select("matrix_id", F.col("i").alias("k"), "j", F.col("v").alias("bv"))
    return (salted_join(left, right, ["matrix_id", "k"], "i")
                .groupBy("matrix_id", "i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("v")))


def trace_sum(entries: DataFrame) -> DataFrame:
    """(trace): sum of all diagonal cells of all matrices; 0 when there are none."""
    return entries.where(F.col("i") == F.col("j")).agg(
        F.coalesce(F.sum("v"), F.lit(0.0)).cast("double").alias("trace"))


def trace_of_square(entries: DataFrame) -> DataFrame:
    """(matrix_id, trace) with trace = tr(A*A) = sum of A[i,j] * A[j,i].

    Cells are grouped by their unordered position {i, j}: a diagonal cell
    contributes its square and a pair of transposed cells twice their
    product.  One partially aggregated shuffle, no product and no join.
    """
    lo, hi = F.least("i", "j"), F.greatest("i", "j")
    pairs = entries.groupBy("matrix_id", lo.alias("lo"), hi.alias("hi")).agg(
        F.count(F.lit(1)).alias("c"), F.product("v").alias("p"))
    contrib = (F.when(F.col("lo") == F.col("hi"), F.col("p") * F.col("p"))
                .when(F.col("c") == 2, F.lit(2.0) * F.col("p")).otherwise(F.lit(0.0)))
    return pairs.groupBy("matrix_id").agg(F.sum(contrib).alias("trace"))


def random_trace_of_square(spark: SparkSession, matrix_id: int, n: int, seed: int = 42,
                           distribution: str = "normal", rows_per_partition: int = 200) -> DataFrame:
    """(matrix_id, n, trace) of tr(A*A) for the random stand-in ``random_matrix``
    would build for (matrix_id, n), without materializing A or its square.

    Each row i visits j >= i and evaluates both A[i,j] and A[j,i], so every
    cell is generated once and the product never exists.  Row i is generated
    together with row n-1-i, so every task gets the same amount of work.
    """
    half = (n + 1) // 2
    parts = max(1, half // max(1, rows_per_partition // 2))
    pairs_of_rows = spark.range(0, half, numPartitions=parts)
    rows = pairs_of_rows.select(F.explode(F.array_distinct(F.array(
        F.col("id"), F.lit(n - 1) - F.col("id")))).alias("i"))
    cells = rows.select("i", F.explode(F.sequence(F.col("i"), F.lit(n - 1))).alias("j"))
    mid = F.lit(matrix_id).cast("bigint")
    i, j = F.col("i"), F.col("j")
    if distribution == "normal":
        # both cells of the pair come from one radius and angle
        r, theta = _polar(seed, mid, i, j)
        c = F.cos(theta)
        contrib = F.when(i == j, r * r * c * c).otherwise(F.lit(2.0) * r * r * c * F.sin(theta))
    else:
        a = cell_value(seed, mid, i, j, distribution)
        at = cell_value(seed, mid, j, i, distribution)
        contrib = F.when(i == j, a * a).otherwise(F.lit(2.0) * a * at)
    return cells.agg(F.sum(contrib).alias("trace")).select(
        mid.alias("matrix_id"), F.lit(n).cast("bigint").alias("n"), "trace")
