"""The space-separated activity log: ``user_a user_b epoch_seconds kind``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INT = "^[+-]?[0-9]+\\z"
# Largest epoch second a Spark timestamp can hold (microseconds in a signed 64-bit value).
_MAX_EPOCH_S = 9_223_372_036_854


def read_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream log files landing in ``folder``: (file_name, arrived_at, line),
    arrived_at being the file's landing (modification) time."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_name").alias("file_name"),
                                      F.col("_metadata.file_modification_time").alias("arrived_at"),
                                      F.col("value").alias("line"))


def parse_activity_log(log: DataFrame, keep=("entry_id", "arrived_at")) -> tuple[DataFrame, DataFrame]:
    """``(entry_id, arrived_at, line)`` -> typed rows and a quarantine.

    The line is split at every single space with trailing empty fields
    dropped, so double spaces, tabs, decimals and stray letters make a
    numeric field invalid.  Fields 1-2 must be signed 32-bit integers, field 3
    a signed 64-bit integer (epoch seconds, UTC), field 4 is the kind as
    written; further fields are ignored.

    Returns ``(rows(<keep>, user_a, user_b, ts, kind),
    quarantine(<keep>, line, reason))`` where ``keep`` names the columns that
    identify a line (entry_id and arrived_at for the landed log table).
    """
    def read_numbers(f: Column) -> Column:
        number = lambda i, kind: F.when(F.get(f, F.lit(i)).rlike(_INT), F.get(f, F.lit(i)).try_cast(kind))
        return F.struct(F.size(f).alias("n"), number(0, "int").alias("user_a"), number(1, "int").alias("user_b"),
                        number(2, "bigint").alias("s"), F.get(f, F.lit(3)).alias("kind"))

    def judge(v: Column) -> Column:
        reason = (F.when(v["n"] < 4, "fewer than four fields")
                   .when(v["user_a"].isNull(), "user_a is not a 32-bit integer")
                   .when(v["user_b"].isNull(), "user_b is not a 32-bit integer")
                   .when(v["s"].isNull(), "time is not a 64-bit integer")
                   .when(~v["s"].between(-_MAX_EPOCH_S, _MAX_EPOCH_S), "time is outside the timestamp range"))
        return F.struct(v.alias("v"), reason.alias("reason"))

    # Each step is a function over a one-element array: filters are pushed down with the whole expression in place of
    # a column's name, and plain columns would so be worked out again wherever a condition names them.
    fields = F.array(F.split(F.rtrim("line"), " ", -1))
    keep = list(keep)
    typed = log.select(*keep, "line", F.get(F.transform(F.transform(fields, read_numbers), judge), F.lit(0)).alias("p"))
    # Later conditions on the time may be checked before this one, so times out of range must not fail.
    time = F.timestamp_micros(F.try_multiply("p.v.s", F.lit(1_000_000)))
    rows = typed.where(F.col("p.reason").isNull()).select(
        *keep, "p.v.user_a", "p.v.user_b", time.alias("ts"), "p.v.kind")
    bad = typed.where(F.col("p.reason").isNotNull()).select(*keep, "line", "p.reason")
    return rows, bad
