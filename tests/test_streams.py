"""Streams over landed files: multi-batch runs, restarts from the checkpoint,
and equality with the batch form."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from tidepool.plans.posts import ingest_post_stream
from tidepool.sources.posts import POST_SCHEMA, earliest_delivery, flatten_posts, read_landed_json
from tidepool.streaming.runner import (append_to_parquet, read_batches,
                                       run)

# Interaction files, made up for the test: valid rows, a bad time, a lower-case
# kind and an exact repeat.
FILES = [
    ["1,2,2026-03-02 10:00:00,RT", "1,2,2026-03-02 10:00:00,RT", "3,1,2026-03-02 10:01:00,MT"],
    ["5,3,2026-02-30 10:00:00,RE", "5,3,2026-03-02 11:00:00,mt", "17,5,2026-03-02 11:00:00,MT"],
    ["17,9,2026-03-02 12:00:00,RE", ",9,2026-03-02 12:00:00,MT"],
]


def land(folder, idx, lines, ext="csv"):
    path = os.path.join(folder, f"part-{idx:03d}.{ext}")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    t = 1_700_000_000 + idx * 10
    os.utime(path, (t, t))
    return path


def post(pid, ingest_s, text="x", tags=("Tea",)):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return json.dumps({"post_id": pid, "created_at": base.isoformat(),
                       "ingested_at": (base + dt.timedelta(seconds=ingest_s)).isoformat(),
                       "lang": "en", "text": text, "hashtags": [{"text": t} for t in tags],
                       "user": {"user_id": 7, "screen_name": "u", "friends_count": 3}})


def test_post_stream_drops_repeat_deliveries_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="tidepool-stream-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    os.makedirs(landing)
    land(landing, 0, [post(1, 5), post(2, 6), post(1, 7, "late copy")], "json")
    land(landing, 1, [post(3, 20), post(2, 30, "late copy")], "json")
    run(ingest_post_stream(read_landed_json(spark, landing, 1), out))
    land(landing, 2, [post(1, 90, "much later"), post(4, 91)], "json")
    run(ingest_post_stream(read_landed_json(spark, landing, 1), out))
    got = read_batches(spark, f"{out}/posts")
    want = earliest_delivery(flatten_posts(spark.read.schema(POST_SCHEMA).json(landing)))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    assert got.count() == 4 and got.where(F.col("text") != "x").count() == 0


def test_stream_collection_stops_at_the_limit_across_restarts(spark):
    from tidepool.streaming.runner import collect_until

    base = tempfile.mkdtemp(prefix="tidepool-stream-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    os.makedirs(landing)
    land(landing, 0, [post(i, i) for i in range(1, 4)], "json")
    land(landing, 1, [post(i, i) for i in range(4, 6)], "json")
    def src():
        return read_landed_json(spark, landing, 1).select("post_id", "text")

    run(collect_until(src(), f"{out}/rows", f"{out}/ck", limit=4))
    land(landing, 2, [post(i, i) for i in range(6, 9)], "json")
    run(collect_until(src(), f"{out}/rows", f"{out}/ck", limit=4))
    assert spark.read.schema("post_id bigint, text string").csv(f"{out}/rows").count() == 4


def test_log_stream_ingest_equals_batch(spark):
    from tidepool.plans.activity import ingest_log_stream
    from tidepool.sources.activity import parse_activity_log, read_log_stream

    base = tempfile.mkdtemp(prefix="tidepool-stream-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    os.makedirs(landing)
    # log lines made up for the test, two malformed on purpose
    land(landing, 0, ["1 2 1772409664 RT", "userA userB ts kind", "3 4 1772409665 MT"], "log")
    run(ingest_log_stream(read_log_stream(spark, landing, 1), out, keep=("file_name", "arrived_at")))
    land(landing, 1, ["5 6 1772409666 RE", "7  8 1772409667 RT"], "log")
    run(ingest_log_stream(read_log_stream(spark, landing, 1), out, keep=("file_name", "arrived_at")))
    got = read_batches(spark, f"{out}/rows")
    batch = spark.read.text(landing).select(F.col("_metadata.file_name").alias("file_name"),
                                            F.col("_metadata.file_modification_time").alias("arrived_at"),
                                            F.col("value").alias("line"))
    want, bad = parse_activity_log(batch, keep=("file_name", "arrived_at"))
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() == 3
    assert read_batches(spark, f"{out}/quarantine").count() == bad.count() == 2


def test_text_lines_keep_file_order_across_small_splits(spark):
    from tidepool.sources.lines import read_lines

    folder = tempfile.mkdtemp(prefix="tidepool-lines-")
    words = [f"w{i:05d}" for i in range(3000)]
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("\n".join(words[:2000]) + "\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("\n".join(words[2000:]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, folder).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.line for r in got] == words
    assert [r.line_no for r in got] == list(range(3000))


def test_text_sink_keeps_global_order(spark):
    from tidepool.sources.lines import read_lines, write_text

    out = os.path.join(tempfile.mkdtemp(prefix="tidepool-text-"), "lines")
    df = spark.range(0, 500, numPartitions=7).select(F.format_string("%03d", (F.col("id") * 37) % 500).alias("line"))
    write_text(df, out, order_by=["line"])
    assert [r.line for r in read_lines(spark, out).orderBy("line_no").collect()] == [f"{i:03d}" for i in range(500)]


def test_delimited_files_quote_embedded_newlines(spark):
    from tidepool.plans.posts import _write_delimited

    out = os.path.join(tempfile.mkdtemp(prefix="tidepool-csv-"), "rows")
    # texts made up for the test: newlines, commas and quotes inside fields
    rows = [(1, "line one\nline two"), (2, 'say "hi", then go'), (3, "")]
    _write_delimited(spark.createDataFrame(rows, "post_id bigint, text string"), out, rows_per_file=2)
    back = spark.read.schema("post_id bigint, text string").option("multiLine", "true").csv(out)
    got = {r.post_id: r.text for r in back.collect()}
    assert got[1] == "line one\nline two" and got[2] == 'say "hi", then go'
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) >= 2


def test_watermarked_bursts_emit_each_closed_window_once(spark):
    from tidepool.operators.bursts import watermarked_bursts
    from tidepool.sources.activity import parse_activity_log, read_log_stream
    from tidepool.streaming.runner import append_to_parquet

    base = tempfile.mkdtemp(prefix="tidepool-stream-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    os.makedirs(landing)
    t0 = 1_772_409_600
    # activity lines made up for the test: a burst, a late straggler, and a far-future line
    land(landing, 0, [f"1 2 {t0 + 5} RT"] * 4 + [f"1 2 {t0 + 70} MT"] * 3, "log")
    land(landing, 1, [f"1 2 {t0 + 400} RT"], "log")
    land(landing, 2, [f"1 2 {t0 + 410} RT"], "log")
    land(landing, 3, [f"1 2 {t0 + 10} RT"], "log")
    land(landing, 4, [f"1 2 {t0 + 100_000} RT"], "log")
    rows, _ = parse_activity_log(read_log_stream(spark, landing, 1), keep=("file_name", "arrived_at"))
    run(append_to_parquet(watermarked_bursts(rows, "1 minute", "100 seconds", 3), f"{out}/b", f"{out}/ck"))
    got = sorted((int(r.window_start.timestamp()) - t0, r.kind, r.n) for r in spark.read.parquet(f"{out}/b").collect())
    # the straggler at +10 s lands two batches after +400 s moved the watermark
    # past its window (the watermark a batch filters with trails by a batch)
    assert got == [(0, "RT", 4), (60, "MT", 3)]


def test_interval_word_count_stream_equals_batch_on_closed_intervals(spark):
    from tidepool.operators import posts as pops
    from tidepool.streaming.trending import start_interval_word_counts

    base = tempfile.mkdtemp(prefix="tidepool-stream-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    os.makedirs(landing)
    # posts made up for the test; the last one, far in the future, closes the intervals
    land(landing, 0, [post(1, 3, "Green tea, green TEA"), post(2, 20, "tea time")], "json")
    land(landing, 1, [post(3, 35, "the tea"), post(2, 50, "tea time")], "json")
    land(landing, 2, [post(9, 100_000, "end")], "json")
    stop = spark.createDataFrame([("the",)], "word string")
    run(start_interval_word_counts(read_landed_json(spark, landing, 1), stop, out, delay="1 minute"))
    got = spark.read.parquet(f"{out}/counts")
    flat = earliest_delivery(flatten_posts(spark.read.schema(POST_SCHEMA).json(landing)))
    want = pops.interval_word_counts(pops.drop_stopwords(pops.tokenize(flat, "ingested_at"), stop))
    t_end = dt.datetime(2026, 3, 2, 1, tzinfo=dt.timezone.utc)
    assert sorted(got.collect()) == sorted(want.where(F.col("window_start") < F.lit(t_end)).collect())


def test_running_collection_stops_itself_at_the_limit(spark):
    from tidepool.streaming.runner import collect_until

    base = tempfile.mkdtemp(prefix="tidepool-stream-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    os.makedirs(landing)
    land(landing, 0, [post(i, i) for i in range(1, 6)], "json")
    q = collect_until(read_landed_json(spark, landing).select("post_id", "text"), f"{out}/rows", f"{out}/ck",
                      limit=3, every="1 second", poll_s=0.5)
    assert not q.isActive
    assert spark.read.schema("post_id bigint, text string").csv(f"{out}/rows").count() == 3
