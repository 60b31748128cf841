"""Bursts reported while the activity log is still being written.

Each micro-batch carries on two things: the greatest event time so far, and
counts of rows per kind and run of windows that are still open.  A window closes
once an event at or after its end has arrived; its burst is then reported, and
later rows cannot change it.  Within a batch rows are taken in arrival order, so
the counts are those of a log read line by line, however it is cut into batches.

Sinks, one folder per micro-batch each: ``bursts`` (window_start, window_end,
kind, n) and ``report``, one line of text per burst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import bursts
from ..sources.activity import parse_activity_log
from . import carry

SPANS = "kind string, c bigint, hi bigint, m bigint"
LOG = "entry_id bigint, arrived_at timestamp, line string"


def burst_step(size_s: int = 60, slide_s: int = 1, delay_s: int = 0, min_count: int = 100,
               arrival=("arrived_at", "entry_id")) -> carry.Step:
    """The work on one micro-batch of log lines."""
    def step(batch: DataFrame, turn: carry.Turn) -> None:
        clock = turn.carried("clock", "seen_us bigint").first()
        before = clock.seen_us if clock else None
        first_open = lambda seen: None if seen is None else seen // 1_000_000 - delay_s - size_s + 1
        spans = turn.carried("spans", SPANS)
        if (start := first_open(before)) is not None:
            # What the last batch left includes windows that it reported.
            start += -start % slide_s
            spans = spans.where(F.col("hi") >= start).withColumn("c", F.greatest("c", F.lit(start)))
        seen = before
        if not turn.closing:
            rows = parse_activity_log(batch, arrival)[0].persist()
            latest = rows.agg(F.max(F.unix_micros("ts"))).first()[0]
            seen = max((t for t in (before, latest) if t is not None), default=None)
            turn.carry("clock", turn.spark.createDataFrame([(seen,)], "seen_us bigint"))
            fresh = bursts.window_spans(rows, size_s, slide_s, delay_s, arrival, before)
            spans = turn.carry("spans", spans.unionByName(fresh).groupBy("kind", "c", "hi").agg(F.sum("m").alias("m")))
            rows.unpersist()
        end = None if turn.closing else first_open(seen)
        if end is None and not turn.closing:
            spans = spans.limit(0)
        found = bursts.bursts_of_spans(spans, size_s, slide_s, min_count, end).persist()
        turn.emit("bursts", found)
        turn.emit("report", bursts.report_lines(found), "text")
        found.unpersist()

    return step


def start_bursts(log: DataFrame, folder: str, every: str | None = None, **options) -> StreamingQuery:
    """Start (or resume) burst detection over a stream of log lines; ``options`` go to ``burst_step``."""
    return carry.start(log, folder, burst_step(**options), every)


def close_bursts(spark: SparkSession, folder: str, **options) -> None:
    """Report the windows still open; more input may follow later."""
    carry.close(spark, folder, burst_step(**options), spark.createDataFrame([], LOG))
