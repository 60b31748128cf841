"""Global orderings computed without funnelling all rows through one task.

Both helpers range-partition the rows on the ordering (Spark samples the key
to pick balanced bounds), materialize that layout once, summarize every
partition (one row each), and carry the summaries forward as small per-partition
offsets.  Only the per-partition summary table, whose size is the number of
partitions, ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

_PID = "_tp_pid"
_MID = "_tp_mid"


def _ranged(df: DataFrame, order_by: Sequence, partitions: int | None) -> DataFrame:
    # Without an explicit count, adaptive execution may merge neighbouring
    # small ranges; merged ranges stay in order, so partition ids still follow
    # the global order.
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    return (ranged
              .sortWithinPartitions(*order_by)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))


def number_rows(df: DataFrame, order_by: Sequence, start: int = 0, name: str = "row_no",
                partitions: int | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append a gap-free row number following ``order_by`` (within each group of
    ``partition_by`` when given).  Give a unique ordering for a deterministic
    result.

    Rows are range-partitioned on (groups, order) and sorted, so a group may
    span several partitions but each partition holds contiguous runs.  The
    position inside a run is the distance of ``monotonically_increasing_id``
    (taken right after the sort) from the run's first id; the run's offset is
    the size of the group's runs in earlier partitions.
    """
    keys = list(partition_by) + list(order_by)
    ranged = materialize(_ranged(df, keys, partitions))
    runs = ranged.groupBy(_PID, *partition_by).agg(F.count(F.lit(1)).alias("_tp_n"),
                                                   F.min(_MID).alias("_tp_m0"))
    earlier = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(_PID, *partition_by, "_tp_m0",
                          (F.coalesce(F.sum("_tp_n").over(earlier), F.lit(0)) + F.lit(start)).alias("_tp_off"))
    # One row per (partition, group run): at most partitions + groups rows;
    # without groups that is one row per partition, a bounded broadcast.
    joined = ranged.join(F.broadcast(offsets) if not partition_by else offsets, [_PID, *partition_by])
    return (joined.withColumn(name, (F.col("_tp_off") + F.col(_MID) - F.col("_tp_m0")).cast("bigint"))
                  .drop(_PID, _MID, "_tp_off", "_tp_m0"))


def first_rows(df: DataFrame, order_by: Sequence, limit: int, top_k_max: int = 1000,
               coarse: Column | None = None) -> DataFrame:
    """The first ``limit`` rows in ``order_by`` order (give a unique ordering).

    Small limits use Spark's top-k (each partition keeps ``limit`` rows and
    one task merges them).  Larger limits would make that merge hold
    ``limit`` rows per partition, so they number the rows in a distributed
    range-partitioned pass instead and keep the first ``limit``.

    ``coarse`` is a rounded form of the first ordering column with few values,
    such as the minute of a time.  Rows are then counted by it first, and only
    those up to the value that holds the last row wanted are ordered.
    """
    if limit <= top_k_max:
        return df.orderBy(*order_by).limit(limit)
    if coarse is not None:
        so_far = Window.orderBy(F.asc_nulls_first("_tp_c")).rowsBetween(Window.unboundedPreceding, -1)
        counts = df.groupBy(coarse.alias("_tp_c")).agg(F.count(F.lit(1)).alias("_tp_n"))
        cut = counts.withColumn("_tp_b", F.coalesce(F.sum("_tp_n").over(so_far), F.lit(0))).where(
            F.col("_tp_b") < limit).agg(F.max("_tp_c")).first()[0]
        df = df.where(coarse.isNull() | (coarse <= F.lit(cut)))
    numbered = number_rows(df, order_by, name="_tp_rank")
    return numbered.where(F.col("_tp_rank") < limit).drop("_tp_rank")


def running_max_before(df: DataFrame, order_by: Sequence, value: str,
                       name: str = "max_before", partitions: int | None = None) -> DataFrame:
    """Append, for every row, the greatest ``value`` (a bigint column) among all
    rows strictly earlier in the global order ``order_by``; null for the first row.

    Within a partition the running maximum is a vectorized NumPy scan over the
    partition's Arrow batches in sorted order; the maximum of all earlier
    partitions comes from the per-partition summary.
    """
    spark = df.sparkSession
    ranged = materialize(_ranged(df, order_by, partitions))
    summary = ranged.groupBy(_PID).agg(F.max(value).alias("_tp_m"))
    prefix = summary.select(
        _PID, F.max("_tp_m").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)).alias("_tp_p"))
    carried = {int(r[0]): (None if r[1] is None else int(r[1])) for r in prefix.collect()}

    out_schema = T.StructType(ranged.schema.fields + [T.StructField(name, T.LongType(), True)])

    floor = np.iinfo(np.int64).min

    def scan(batches):
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            if state is None:
                state = carried.get(int(pdf[_PID].iloc[0]))
                state = floor if state is None else state
            vals = pdf[value].astype("Int64").fillna(floor).to_numpy(dtype=np.int64)
            cum = np.maximum.accumulate(vals)
            before = np.empty_like(cum)
            before[0] = floor
            before[1:] = cum[:-1]
            before = np.maximum(before, state)
            state = max(state, int(cum[-1]))
            out = pd.array(before, dtype="Int64")
            out[before == floor] = pd.NA
            pdf[name] = out
            yield pdf

    return ranged.mapInPandas(scan, out_schema).drop(_PID, _MID)
