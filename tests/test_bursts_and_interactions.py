"""Activity-log parsing, burst windows with arrival-order lateness, and the
interaction operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.operators import bursts
from tidepool.sources.activity import parse_activity_log

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def log(spark, lines):
    rows = [(i, T0 + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "entry_id bigint, arrived_at timestamp, line string")


def test_activity_line_rules(spark):
    # log lines made up for the test, most of them malformed on purpose
    lines = ["+5 -3 100 RT", "1 2 1.5 RT", "1  2 3 RT", "1 2 3", "1 2 3 RT extra", "1 2 3 RT  ",
             "2147483648 1 1 MT", "\t1 2 3 MT", "", "userA userB ts kind", "1 2 9223372036854775807 RT"]
    ok, bad = parse_activity_log(log(spark, lines))
    got = sorted((r.entry_id, r.user_a, r.user_b, r.kind) for r in ok.collect())
    assert got == [(0, 5, -3, "RT"), (4, 1, 2, "RT"), (5, 1, 2, "RT")]
    assert sorted(r.entry_id for r in bad.collect()) == [1, 2, 3, 6, 7, 8, 9, 10]


def rows_at(spark, seconds, kind="RT"):
    """One row per event second, arriving in list order."""
    data = [(i, T0 + dt.timedelta(microseconds=i), dt.datetime.fromtimestamp(s, UTC), kind)
            for i, s in enumerate(seconds)]
    return spark.createDataFrame(data, "entry_id bigint, arrived_at timestamp, ts timestamp, kind string")


def counts(df):
    return {int(r.window_start.replace(tzinfo=UTC).timestamp()): r.n for r in df.collect()}


@pytest.mark.parametrize("n,tumbling,sliding", [(100, 1, 60), (99, 0, 0)])
def test_threshold_is_inclusive(spark, n, tumbling, sliding):
    r = rows_at(spark, [1_000_020] * n)
    assert bursts.burst_windows(r, 60, 60, 0, 100).count() == tumbling
    assert bursts.burst_windows(r, 60, 1, 0, 100).count() == sliding


def test_late_rows_follow_arrival_order(spark):
    r = rows_at(spark, [10, 70, 200, 20, 30, 80, 1000])
    assert counts(bursts.burst_windows(r, 60, 60, 100, 1)) == {0: 1, 60: 2, 180: 1, 960: 1}
    # with no delay only rows not behind the greatest earlier time count
    assert counts(bursts.burst_windows(r, 60, 60, 0, 1)) == {0: 1, 60: 1, 180: 1, 960: 1}


def test_sliding_windows_drop_only_closed_windows(spark):
    # the row at 30 arrives after 70, so only its windows ending after 70 count it
    r = rows_at(spark, [70, 30])
    got = counts(bursts.burst_windows(r, 60, 1, 0, 1))
    assert got == {**{s: 2 for s in range(11, 31)}, **{s: 1 for s in range(31, 71)}}


def test_report_line_format(spark):
    r = rows_at(spark, [120] * 3, kind="MT")
    lines = [x.line for x in bursts.report_lines(bursts.burst_windows(r, 60, 60, 0, 3)).collect()]
    assert lines == ["TimeWindow{start=120000, end=180000} Count: 3 Type: MT"]


def raw_interactions(spark, rows):
    data = [("f1", T0, a, b, t, k) for a, b, t, k in rows]
    return spark.createDataFrame(data, "file_name string, landed_at timestamp, user_a string, user_b string, "
                                       "ts string, kind string")


@pytest.mark.parametrize("delay", [0, 100, 30, 250])
def test_tumbling_form_equals_running_maximum_form(spark, delay):
    import random
    rnd = random.Random(delay)
    secs = [rnd.randint(0, 900) for _ in range(400)] + [rnd.randint(400, 500)] * 30
    rnd.shuffle(secs)
    r = rows_at(spark, secs).withColumn("kind", F.when(F.col("entry_id") % 3 == 0, "MT").otherwise("RT"))
    a = counts_by_kind(bursts.burst_windows(r, 60, 60, delay, 2))
    b = counts_by_kind(bursts.tumbling_burst_windows(r, 60, delay, 2))
    assert a == b and a


def counts_by_kind(df):
    return {(int(r.window_start.replace(tzinfo=UTC).timestamp()), r.kind): r.n for r in df.collect()}


def brute_force_bursts(secs, kinds, size, slide, delay, min_count):
    """Direct transcription of the late-row rule, one row at a time."""
    counts, greatest = {}, None
    for t, k in zip(secs, kinds):
        first = t - (t % slide) - (size - slide)
        for s in range(first, t - (t % slide) + 1, slide):
            if greatest is None or s + size > greatest - delay:
                counts[(s, k)] = counts.get((s, k), 0) + 1
        greatest = t if greatest is None else max(greatest, t)
    return {key: n for key, n in counts.items() if n >= min_count}


@pytest.mark.parametrize("size,slide,delay", [(30, 10, 0), (30, 10, 15), (60, 60, 45), (20, 1, 5)])
def test_bursts_match_a_brute_force_transcription(spark, size, slide, delay):
    import random
    rnd = random.Random(size * 100 + slide + delay)
    secs = [rnd.randint(0, 300) for _ in range(250)]
    kinds = [rnd.choice(["RT", "MT"]) for _ in secs]
    data = [(i, T0 + dt.timedelta(microseconds=i), dt.datetime.fromtimestamp(s, UTC), k)
            for i, (s, k) in enumerate(zip(secs, kinds))]
    r = spark.createDataFrame(data, "entry_id bigint, arrived_at timestamp, ts timestamp, kind string")
    got = counts_by_kind(bursts.burst_windows(r, size, slide, delay, 3))
    assert got == brute_force_bursts(secs, kinds, size, slide, delay, 3)
    if slide == size:
        assert counts_by_kind(bursts.tumbling_burst_windows(r, size, delay, 3)) == got
