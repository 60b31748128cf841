"""Burst detection: event-time windows per kind whose count reaches a threshold,
with late rows decided by arrival order.

A row is late for a window when the window's end is at or before W - delay,
W being the greatest event time among rows that arrived before it.  W is a
running maximum over the global arrival order, computed by
``ordering.running_max_before`` (range-partitioned scan, no single task).

Counting avoids replicating every row into all its windows: since a row
counts in exactly the windows whose start is at least some first start c,
rows are first reduced to counts per (kind, c, last start), and only those
counts are spread over their windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import running_max_before


def on_time_rows(rows: DataFrame, size_s: int = 60, delay_s: int = 0, arrival=("arrived_at", "entry_id"),
                 keep: Sequence[str] = ()) -> DataFrame:
    """(_b, kind, *keep): the rows that are not late for their tumbling window, number ``_b``, without any
    global ordering.

    A row of window [ws, ws + size) is late exactly when some earlier-arrived
    row has an event time >= E = ws + size + delay, i.e. when its arrival key
    is not below A(E), the smallest arrival key among rows with time >= E.
    A(E) only needs, per window bucket, the smallest arrival key of all its
    rows and of its rows at or after the bucket offset of E; a suffix
    minimum over the bucket table (one row per bucket present, so bounded by
    the time span, not the row count; one ordered scan) gives A for every
    window.  The rows are then compared with that table in one pass.
    """
    us = 1_000_000
    size_us, q, off_us = size_s * us, delay_s // size_s, (delay_s % size_s) * us
    t = F.unix_micros("ts")
    key = F.struct(*[F.col(c) for c in arrival])
    keyed = rows.select("kind", *keep, t.alias("_t"), key.alias("_a")).withColumn(
        "_b", F.expr(f"_t div {size_us} - int(_t < 0 and _t % {size_us} != 0)"))
    buckets = keyed.groupBy("_b").agg(
        F.min("_a").alias("_full"),
        F.min(F.when(F.pmod(F.col("_t"), F.lit(size_us)) >= off_us, F.col("_a"))).alias("_tail"))
    # A suffix minimum of the full-bucket minima, read at b + q + 2
    # for every window number b: bucket rows and lookup rows are ordered together by
    # position (descending, buckets first on ties) and scanned once.
    marks = buckets.select(F.col("_b").alias("_pos"), F.lit(0).alias("_q"), F.lit(None).cast("bigint").alias("_w"),
                           "_full")
    looks = buckets.select((F.col("_b") + F.lit(q + 2)).alias("_pos"), F.lit(1).alias("_q"),
                           F.col("_b").alias("_w"), F.lit(None).cast(marks.schema["_full"].dataType).alias("_full"))
    scan = Window.orderBy(F.desc("_pos"), F.asc("_q")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = (marks.unionByName(looks).select("_q", "_w", F.min("_full").over(scan).alias("_after"))
                  .where(F.col("_q") == 1).select(F.col("_w").alias("_b"), "_after"))
    # the partial bucket holding E itself, joined by position
    tail = buckets.select((F.col("_b") - F.lit(q + 1)).alias("_b"), F.col("_tail").alias("_at"))
    first_late = (buckets.select("_b").join(after, "_b", "left").join(tail, "_b", "left")
                         .select("_b", F.least("_at", "_after").alias("_late")))
    return (keyed.join(first_late, "_b")
                 .where(F.col("_late").isNull() | (F.col("_a") < F.col("_late")))
                 .select("_b", "kind", *keep))


def _bounds(size_s: int) -> list[Column]:
    """Start and end of tumbling window ``_b``; null beyond what a timestamp can hold."""
    size_us = F.lit(size_s * 1_000_000)
    start = F.try_multiply("_b", size_us)
    return [F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(F.try_add(start, size_us)).alias("window_end")]


def tumbling_burst_windows(rows: DataFrame, size_s: int = 60, delay_s: int = 0, min_count: int = 100,
                           arrival=("arrived_at", "entry_id")) -> DataFrame:
    """Tumbling-window form of ``burst_windows``, counted in one partially aggregated pass over ``on_time_rows``."""
    counted = on_time_rows(rows, size_s, delay_s, arrival).groupBy("_b", "kind").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count).select(*_bounds(size_s), "kind", "n")


def burst_drivers(rows: DataFrame, size_s: int = 60, delay_s: int = 0, min_count: int = 100,
                  arrival=("arrived_at", "entry_id"), user: str = "user_a") -> DataFrame:
    """(window_start, kind, n, users, top_user, top_n): who caused each tumbling burst.

    Rows are first counted per user, so a window is then aggregated from one row per user, also partially.
    Ties go to the smallest user.
    """
    per_user = on_time_rows(rows, size_s, delay_s, arrival, [user]).groupBy("_b", "kind", user).agg(
        F.count(F.lit(1)).alias("m"))
    most = F.min(F.struct((-F.col("m")).alias("m"), F.col(user).alias("user")))
    found = per_user.groupBy("_b", "kind").agg(F.sum("m").alias("n"), F.count(F.lit(1)).alias("users"), most.alias("top"))
    return found.where(F.col("n") >= min_count).select(
        _bounds(size_s)[0], "kind", "n", "users", F.col("top.user").alias("top_user"), (-F.col("top.m")).alias("top_n"))


def delay_report(rows: DataFrame, size_s: int = 60, arrival=("arrived_at", "entry_id")) -> DataFrame:
    """(delay_s, n, n_lost): how many rows need exactly that watermark delay to count in their tumbling window, and
    how many need a longer one."""
    timed = rows.select(*arrival, F.unix_seconds("ts").alias("_s"))
    marked = running_max_before(timed, list(arrival), "_s", name="_w")
    short = F.col("_w") - (_floor(F.col("_s"), size_s) + size_s)
    need = F.when(F.coalesce(short, F.lit(-1)) < 0, 0).otherwise(short + 1)
    # Longer delays are summed up within spans of 4096 seconds and over these spans, so no task orders them all.
    counts = marked.groupBy(need.cast("bigint").alias("delay_s")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "_span", F.floor(F.col("delay_s") / 4096))
    later = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.groupBy("_span").agg(F.sum("n").alias("_m")).select(
        "_span", F.coalesce(F.sum("_m").over(later(Window.orderBy(F.desc("_span")))), F.lit(0)).alias("_longer"))
    inside = F.coalesce(F.sum("n").over(later(Window.partitionBy("_span").orderBy(F.desc("delay_s")))), F.lit(0))
    return counts.withColumn("_inside", inside).join(spans, "_span").select(
        "delay_s", "n", (F.col("_inside") + F.col("_longer")).alias("n_lost"))


def _floor(x, step: int):
    return x - F.pmod(x, F.lit(step))


def window_spans(rows: DataFrame, size_s: int = 60, slide_s: int | None = None, delay_s: int = 0,
                 arrival=("arrived_at", "entry_id"), seen_us: int | None = None) -> DataFrame:
    """(kind, c, hi, m): numbers of rows that count in the windows starting from ``c`` to ``hi`` (epoch seconds).

    ``seen_us`` is the greatest event time, in microseconds, that arrived before all ``rows``.
    """
    slide = slide_s or size_s
    if size_s % slide:
        raise ValueError("window size must be a multiple of the slide")
    timed = rows.select(*arrival, "kind", F.unix_micros("ts").alias("_us"))
    marked = running_max_before(timed, list(arrival), "_us", name="_w_us").withColumn(
        "_w_us", F.greatest("_w_us", F.lit(seen_us).cast("bigint")))
    t = F.floor(F.col("_us") / 1_000_000).cast("bigint")
    last_start = _floor(t, slide)
    first_start = last_start - F.lit(size_s - slide)
    # Windows count the row while end > W - delay, i.e. start > W - delay - size.
    w = F.floor(F.col("_w_us") / 1_000_000).cast("bigint")
    not_before = _floor(w - F.lit(delay_s + size_s), slide) + F.lit(slide)
    c = F.when(F.col("_w_us").isNull(), first_start).otherwise(F.greatest(first_start, not_before))
    return (marked.select("kind", c.alias("c"), last_start.alias("hi"))
                  .where(F.col("c") <= F.col("hi"))
                  .groupBy("kind", "c", "hi").agg(F.count(F.lit(1)).alias("m")))


def bursts_of_spans(spans: DataFrame, size_s: int = 60, slide_s: int | None = None, min_count: int = 100,
                    before_s: int | None = None) -> DataFrame:
    """(window_start, window_end, kind, n) with n >= min_count, from ``window_spans``.

    With ``before_s``, only windows that start before that second.
    """
    slide = slide_s or size_s
    if before_s is not None:
        end = before_s - 1 - (before_s - 1) % slide
        spans = spans.where(F.col("c") <= end).withColumn("hi", F.least("hi", F.lit(end)))
    if slide < size_s:
        spans = _near_bursts(spans, size_s, min_count)
    per_window = (spans.select("kind", "m", F.explode(F.sequence("c", "hi", F.lit(slide))).alias("s"))
                       .groupBy("s", "kind").agg(F.sum("m").cast("bigint").alias("n"))
                       .where(F.col("n") >= min_count))
    return per_window.select(F.timestamp_seconds("s").alias("window_start"),
                             F.timestamp_seconds(F.col("s") + F.lit(size_s)).alias("window_end"),
                             "kind", "n")


def burst_windows(rows: DataFrame, size_s: int = 60, slide_s: int | None = None, delay_s: int = 0,
                  min_count: int = 100, arrival=("arrived_at", "entry_id")) -> DataFrame:
    """(window_start, window_end, kind, n) with n >= min_count.

    ``rows`` needs ``ts`` (timestamp), ``kind`` and the arrival-order columns.
    Windows are epoch-aligned, ``size_s`` long, starting every ``slide_s``
    seconds (tumbling by default); ``size_s`` must be a multiple of ``slide_s``.
    """
    return bursts_of_spans(window_spans(rows, size_s, slide_s, delay_s, arrival), size_s, slide_s, min_count)


def _near_bursts(spans: DataFrame, size_s: int, min_count: int) -> DataFrame:
    """Keep only spans that can feed a window reaching ``min_count``.

    A window starting in bucket b (buckets are ``size_s`` long) lies inside
    buckets b and b+1, so it can only reach the threshold when the counted
    rows of those two buckets do; lateness only lowers counts, so this test
    never drops a burst.  Every span feeding a window of a candidate bucket
    has that bucket among its (at most two) start buckets, so such windows
    keep all their spans.
    """
    row_bucket = F.floor(F.col("hi") / size_s)
    per_bucket = spans.groupBy("kind", row_bucket.alias("b")).agg(F.sum("m").alias("cnt"))
    following = per_bucket.select("kind", (F.col("b") - 1).alias("b"), F.col("cnt").alias("cnt_next"))
    cand = (per_bucket.join(following, ["kind", "b"], "full")
            .where(F.coalesce("cnt", F.lit(0)) + F.coalesce("cnt_next", F.lit(0)) >= min_count)
            .select("kind", "b"))
    keyed = spans.select("*", F.array_distinct(F.array(F.floor(F.col("c") / size_s),
                                                        F.floor(F.col("hi") / size_s))).alias("_bs"))
    hits = (keyed.select("kind", "c", "hi", F.explode("_bs").alias("b"))
                 .join(cand, ["kind", "b"], "left_semi").select("kind", "c", "hi").distinct())
    return spans.join(hits, ["kind", "c", "hi"], "left_semi")


def report_lines(bursts: DataFrame) -> DataFrame:
    """(line): 'TimeWindow{start=S, end=E} Count: N Type: K' with epoch milliseconds."""
    return bursts.select(F.format_string(
        "TimeWindow{start=%d, end=%d} Count: %d Type: %s",
        F.unix_millis("window_start"), F.unix_millis("window_end"), "n", "kind").alias("line"))


def watermarked_bursts(stream: DataFrame, size: str = "1 minute", delay: str = "100 seconds",
                       min_count: int = 100) -> DataFrame:
    """Streaming form: Spark's event-time watermark (greatest event time seen
    minus ``delay``) drops late rows; each window is emitted once in append mode
    after the watermark passes its end."""
    return (stream.withWatermark("ts", delay)
                  .groupBy(F.window("ts", size).alias("w"), "kind")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= min_count)
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "kind", "n"))
