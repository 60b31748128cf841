"""Cumulative host counters read around benchmark runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counter_deltas(readings: DataFrame) -> DataFrame:
    """(run_id, metric, delta): per host the reading at the latest read_at minus
    the one at the earliest (0 with a single reading), summed over hosts.
    Null readings are ignored; repeated rows change nothing."""
    per_host = (readings.where(F.col("reading").isNotNull())
                .groupBy("run_id", "host", "metric")
                .agg((F.max_by("reading", "read_at") - F.min_by("reading", "read_at")).alias("d")))
    return per_host.groupBy("run_id", "metric").agg(F.sum("d").cast("bigint").alias("delta"))
