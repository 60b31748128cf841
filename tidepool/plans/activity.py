"""Jobs over the ``activity_log`` table: typed ingest and burst detection.

The log is read as a stream.  Lateness is decided exactly from the arrival order
(arrived_at, entry_id), and every window closes at the end of input: tumbling
windows through per-bucket minima of the arrival key over the landed rows (no
ordering of the rows at all), sliding windows while the log is read, through a
running maximum of event time.  ``late_tolerant_bursts_stream`` uses Spark's
event-time watermark instead, whose drops depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import bursts
from ..session import fresh_dir, materialize, table
from ..sources.activity import parse_activity_log
from ..streaming import live_bursts
from ..streaming.runner import (append_to_parquet, is_folder, read_batches, run, start_with_partitions, table_partitions,
                                table_stream, write_split_batches)

ROW_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("user_a", T.IntegerType()), T.StructField("user_b", T.IntegerType()),
    T.StructField("ts", T.TimestampType()), T.StructField("kind", T.StringType())])


def ingest_log_stream(log_stream: DataFrame, output_dir: str, every: str | None = None,
                      keep=("entry_id", "arrived_at")):
    """Parse a stream of log lines into ``rows`` and ``quarantine`` tables
    (per-batch folders, replay-safe); malformed lines never stop the stream.
    ``keep`` names the columns identifying a line."""
    return write_split_batches(log_stream, lambda batch: parse_activity_log(batch, keep), output_dir,
                               ("rows", "quarantine"), every)


def activity_log_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed activity rows, streamed from the landed log; malformed lines go to a quarantine with a reason."""
    out = output_dir or fresh_dir(spark, "activity-ingest")
    run(ingest_log_stream(table_stream(spark, tables_dir, "activity_log"), out))
    if is_folder(spark, f"{out}/rows"):
        return read_batches(spark, f"{out}/rows", ROW_SCHEMA)
    return spark.createDataFrame([], ROW_SCHEMA)


def activity_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(entry_id, arrived_at, line, reason) of every malformed log line."""
    return parse_activity_log(table(spark, tables_dir, "activity_log"))[1]


def _tumbling(spark, tables_dir, delay_s: int, min_count: int) -> DataFrame:
    """Tumbling bursts over the rows that the log stream has landed."""
    return materialize(bursts.tumbling_burst_windows(activity_log_ingest(spark, tables_dir), 60, delay_s, min_count))


def _write_report(spark, found: DataFrame, output_dir: str | None, label: str) -> DataFrame:
    out = output_dir or fresh_dir(spark, label)
    bursts.report_lines(found).write.text(out)
    return found


def tumbling_bursts(spark: SparkSession, tables_dir: str, min_count: int = 100,
                    output_dir: str | None = None) -> DataFrame:
    """One-minute windows per kind with at least ``min_count`` in-order rows."""
    return _write_report(spark, _tumbling(spark, tables_dir, 0, min_count), output_dir, "tumbling-bursts")


def sliding_bursts(spark: SparkSession, tables_dir: str, min_count: int = 100,
                   output_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One-minute windows sliding every second, from the log read as a stream.

    Run again with the same ``output_dir`` it takes up what has been logged since.
    """
    out = output_dir or fresh_dir(spark, "sliding-bursts")
    run(live_bursts.start_bursts(table_stream(spark, tables_dir, "activity_log", max_files_per_trigger), out,
                                 min_count=min_count))
    live_bursts.close_bursts(spark, out, min_count=min_count)
    return read_batches(spark, f"{out}/bursts", "window_start timestamp, window_end timestamp, kind string, n bigint")


def late_tolerant_bursts(spark: SparkSession, tables_dir: str, min_count: int = 100, delay_s: int = 100,
                         output_dir: str | None = None) -> DataFrame:
    """One-minute tumbling windows accepting rows up to ``delay_s`` behind the
    greatest event time that arrived before them."""
    return _write_report(spark, _tumbling(spark, tables_dir, delay_s, min_count), output_dir, "late-bursts")


def burst_report_lines(spark: SparkSession, tables_dir: str, min_count: int = 100,
                       output_dir: str | None = None) -> DataFrame:
    """One fixed-format text line per one-minute burst, written as text files."""
    lines = bursts.report_lines(_tumbling(spark, tables_dir, 0, min_count))
    lines.write.text(output_dir or fresh_dir(spark, "burst-lines"))
    return lines


def burst_drivers(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """How many users caused each one-minute burst, and who was the most active, to tell a crowd from a bot."""
    return bursts.burst_drivers(activity_log_ingest(spark, tables_dir), min_count=min_count)


def watermark_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many log rows each possible watermark delay would lose, to choose the delay of the burst jobs."""
    return bursts.delay_report(activity_log_ingest(spark, tables_dir))


def late_tolerant_bursts_stream(spark: SparkSession, tables_dir: str, min_count: int = 100,
                                delay: str = "100 seconds", output_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                state_partitions: int | None = None) -> DataFrame:
    """Bursts over the log read as a live stream with a 100-second watermark;
    windows are appended to a Parquet sink once the watermark passes them.
    Windows still open when the input ends are not emitted."""
    out = output_dir or fresh_dir(spark, "stream-bursts")
    log = table_stream(spark, tables_dir, "activity_log", max_files=max_files_per_trigger)
    rows, _ = parse_activity_log(log)
    found = bursts.watermarked_bursts(rows, "1 minute", delay, min_count)
    parts = state_partitions or table_partitions(spark, tables_dir, "activity_log")
    run(start_with_partitions(spark, parts, lambda: append_to_parquet(found, f"{out}/bursts", f"{out}/_checkpoint")))
    return spark.read.schema("window_start timestamp, window_end timestamp, kind string, n bigint") \
        .parquet(f"{out}/bursts")


# DuckDB statements of the same results.

ACTIVITY_ROWS_SQL = r"""
SELECT entry_id, arrived_at, TRY_CAST(f[1] AS INTEGER) AS user_a, TRY_CAST(f[2] AS INTEGER) AS user_b,
       TRY_CAST(f[3] AS BIGINT) AS s, f[4] AS kind
FROM (SELECT entry_id, arrived_at, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM activity_log)
WHERE len(f) >= 4
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
  AND abs(TRY_CAST(f[3] AS BIGINT)) <= 9223372036854
"""

ACTIVITY_LOG_QUARANTINE_SQL = r"""
WITH p AS (SELECT entry_id, arrived_at, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS f
           FROM activity_log),
c AS (SELECT *, CASE
        WHEN len(f) < 4 THEN 'fewer than four fields'
        WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL
          THEN 'user_a is not a 32-bit integer'
        WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL
          THEN 'user_b is not a 32-bit integer'
        WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL
          THEN 'time is not a 64-bit integer'
        WHEN abs(TRY_CAST(f[3] AS BIGINT)) > 9223372036854 THEN 'time is outside the timestamp range'
      END AS reason FROM p)
SELECT entry_id, arrived_at, line, reason FROM c WHERE reason IS NOT NULL
"""

ACTIVITY_LOG_INGEST_SQL = f"""
SELECT entry_id, arrived_at, user_a, user_b, to_timestamp(s) AS ts, kind FROM ({ACTIVITY_ROWS_SQL})
"""


def bursts_sql(size: int, slide: int, delay: int, min_count: int) -> str:
    """DuckDB statement of ``bursts.burst_windows`` using a running-max window."""
    return f"""
WITH v AS ({ACTIVITY_ROWS_SQL}),
r AS (SELECT s, kind, max(s) OVER (ORDER BY arrived_at, entry_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w FROM v),
x AS (SELECT kind, w, unnest(range(s - ((s % {slide}) + {slide}) % {slide} - {size - slide},
                                   s - ((s % {slide}) + {slide}) % {slide} + 1, {slide})) AS st FROM r)
SELECT to_timestamp(st) AS window_start, to_timestamp(st + {size}) AS window_end, kind, count(*)::BIGINT AS n
FROM x WHERE w IS NULL OR st + {size} > w - {delay}
GROUP BY st, kind HAVING count(*) >= {min_count}
"""


TUMBLING_BURSTS_SQL = bursts_sql(60, 60, 0, 100)
SLIDING_BURSTS_SQL = bursts_sql(60, 1, 0, 100)
LATE_TOLERANT_BURSTS_SQL = bursts_sql(60, 60, 100, 100)
BURST_REPORT_LINES_SQL = f"""
SELECT printf('TimeWindow{{start=%d, end=%d}} Count: %d Type: %s',
              epoch_ms(window_start), epoch_ms(window_end), n, kind) AS line
FROM ({TUMBLING_BURSTS_SQL})
"""

_WAITED_SQL = f"""
SELECT kind, user_a, s - ((s % 60) + 60) % 60 AS st, max(s) OVER (
  ORDER BY arrived_at, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w FROM ({ACTIVITY_ROWS_SQL})
"""

BURST_DRIVERS_SQL = f"""
WITH u AS (SELECT st, kind, user_a, count(*) AS m FROM ({_WAITED_SQL}) WHERE w IS NULL OR st + 60 > w GROUP BY ALL)
SELECT to_timestamp(st) AS window_start, kind, sum(m)::BIGINT AS n, count(*)::BIGINT AS users,
       first(user_a ORDER BY m DESC, user_a) AS top_user, max(m)::BIGINT AS top_n
FROM u GROUP BY st, kind HAVING sum(m) >= 100
"""

WATERMARK_DELAY_REPORT_SQL = f"""
WITH d AS (SELECT CASE WHEN w IS NULL OR st + 60 > w THEN 0 ELSE w - st - 59 END AS delay_s, count(*) AS n
           FROM ({_WAITED_SQL}) GROUP BY 1)
SELECT delay_s, n, coalesce(sum(n) OVER (ORDER BY delay_s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT
  AS n_lost FROM d
"""
