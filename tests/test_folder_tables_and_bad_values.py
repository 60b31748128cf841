"""Tables stored as folders of part files, and values that must not stop a job.

The malformed values are made up for these tests.
"""

import datetime as dt
import os
import tempfile

import pytest

from tests.helpers import data_dir, spark_rows
from tidepool.functions.text import digit_id, is_alphabetic
from tidepool.operators.bursts import tumbling_burst_windows
from tidepool.plans import activity, posts
from tidepool.sources.activity import parse_activity_log
from tidepool.sources.links import parse_link_lines


@pytest.fixture(scope="module")
def folders(spark):
    """The streamed tables, each rewritten as a folder with several part files."""
    root = tempfile.mkdtemp(prefix="tidepool-folders-")
    for name in ("interactions", "watchlist", "activity_log", "posts"):
        table = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    
    activity.activity_log_ingest, posts.post_stream_ingest])
def test_streams_read_folders_like_single_files(spark, folders, job):
    whole = spark_rows(job(spark, data_dir("sf0.001")))
    assert whole and spark_rows(job(spark, folders)) == whole


def test_line_ends_are_not_part_of_numbers_or_words(spark):
    rows = spark.createDataFrame([("17",), ("17\n",), ("17\r",), ("17\u0085",), ("17 ",)], "v string")
    assert [r[0] for r in rows.select(digit_id("v")).collect()] == [17, None, None, None, None]
    words = spark.createDataFrame([("tea",), ("tea ",), ("tea\n",)], "v string")
    assert [r[0] for r in words.select(is_alphabetic("v")).collect()] == [True, False, False]
    good, bad = parse_link_lines(spark.createDataFrame([(1, "5\t6"), (2, "5\t6\r")], "line_no long, line string"))
    assert [r.line_no for r in good.collect()] == [1] and [r.line_no for r in bad.collect()] == [2]


def test_extreme_times_are_set_aside_or_counted(spark):
    at = dt.datetime(2026, 3, 2)
    lines = ["1 2 -9223372036854775808 RT", "1 2 9223372036854 RT", "1 2 -9223372036854 RT", "1 2 60 RT"]
    log = spark.createDataFrame([(i, at, x) for i, x in enumerate(lines)], "entry_id long, arrived_at timestamp, line string")
    rows, bad = parse_activity_log(log)
    assert [r.entry_id for r in bad.collect()] == [0]
    found = tumbling_burst_windows(rows, min_count=1)
    seconds = found.selectExpr("unix_seconds(window_start) s", "unix_seconds(window_end) e", "n").collect()
    assert sorted(seconds, key=str) == [(9223372036800, None, 1)]
