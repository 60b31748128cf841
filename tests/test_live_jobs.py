"""Stream jobs that carry state: rules that change while posts arrive, and
bursts in a growing log.  Both are stopped, given more input and started again.

All posts, rules and log lines are made up for these tests.
"""

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_streams import land, post
from tidepool.operators import bursts
from tidepool.operators import posts as ops
from tidepool.plans import posts as plans
from tidepool.sources.activity import parse_activity_log
from tidepool.sources.posts import POST_SCHEMA, earliest_delivery, flatten_posts, read_landed_json
from tidepool.streaming import live_bursts, live_posts
from tidepool.streaming.runner import batch_ids, read_batches, run

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
TOP = "window_start timestamp, word string, n bigint, rank int"


def rule(number, second, tags=None, limit=None):
    return json.dumps({"update_id": number, "stream": "tags" if limit is None else "max_friends",
                       "emitted_at": (T0 + dt.timedelta(seconds=second)).isoformat(), "tags": tags, "max_friends": limit})


class Filter:
    """A live filter over two landing folders."""

    def __init__(self, spark):
        base = tempfile.mkdtemp(prefix="tidepool-live-")
        self.spark, self.out = spark, f"{base}/out"
        self.posts, self.rules = f"{base}/posts", f"{base}/rules"
        os.makedirs(self.posts)
        os.makedirs(self.rules)
        self.stopwords = spark.createDataFrame([("the",)], "word string")

    def start(self, **options):
        updates = self.spark.readStream.schema(live_posts.RULE).option("maxFilesPerTrigger", 1).json(self.rules)
        return live_posts.start_filter(read_landed_json(self.spark, self.posts, 1), updates, self.out,
                                       stopwords=self.stopwords, **options)

    def close(self):
        live_posts.close_filter(self.spark, self.out, stopwords=self.stopwords)

    def matched(self):
        rows = self.spark.read.schema("post_id bigint, text string").csv(f"{self.out}/matched/batch=*")
        return sorted(map(tuple, rows.collect()))

    def check_against_whole_tables(self):
        posts = earliest_delivery(flatten_posts(self.spark.read.schema(POST_SCHEMA).json(self.posts)))
        updates = self.spark.read.schema(live_posts.RULE).json(self.rules)
        judged = ops.posts_with_rules(posts, updates)
        hits = ops.matching_tags(judged)
        assert self.matched() == sorted(map(tuple, hits.select("post_id", "text").collect()))
        words = ops.drop_stopwords(ops.tokenize(hits.select("post_id", "text", "ingested_at"), "ingested_at"), self.stopwords)
        assert sorted(read_batches(self.spark, f"{self.out}/top_words", TOP).collect()) == \
            sorted(ops.top_half(ops.interval_word_counts(words)).collect())
        counts = read_batches(self.spark, f"{self.out}/effects").groupBy("update_id").agg(F.sum("judged"), F.sum("passed"))
        assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, ops.rule_effects(judged).collect()))


def test_a_rule_that_lands_later_judges_later_posts(spark):
    job = Filter(spark)
    land(job.rules, 0, [rule(1, 0, ["tea"]), rule(2, 0, limit=10), rule(3, 60, ["tea"]), rule(4, 60, limit=10)], "json")
    land(job.posts, 0, [post(1, 5, "green tea", ["tea"]), post(2, 6, "a cake", ["cake"]), post(1, 7, "green tea", ["tea"])],
         "json")
    run(job.start())
    assert job.matched() == [(1, "green tea")]
    # The new list is in force from second 90 on; the post of second 95 was there before it.
    land(job.posts, 1, [post(3, 80, "old tea", ["tea"]), post(4, 95, "new cake", ["cake"]), post(5, 96, "new tea", ["tea"])],
         "json")
    run(job.start())
    assert job.matched() == [(1, "green tea")]
    land(job.rules, 1, [rule(5, 90, ["cake"]), rule(6, 200, ["cake"]), rule(7, 200, limit=10)], "json")
    run(job.start())
    assert job.matched() == [(1, "green tea"), (3, "old tea"), (4, "new cake")]
    job.close()
    job.check_against_whole_tables()


@pytest.mark.parametrize("seed", [1, 2])
def test_every_row_is_there_once_after_restarts(spark, seed):
    rnd, job = random.Random(seed), Filter(spark)
    number, second = 0, 0
    for part in range(3):
        posts, rules = [], []
        for _ in range(40):
            second += rnd.randint(0, 6)
            text = " ".join(rnd.choice(["tea", "Cake", "the", "#pie", "x1"]) for _ in range(5))
            posts.append(post(rnd.randint(part * 25, part * 25 + 40), second, text, rnd.choices(["Tea", "cake", "pie"], k=2)))
            if rnd.random() < 0.3 and second > 9:
                number += 1
                rules.append(rule(number, second, rnd.choice([["tea"], ["cake", "pie"], None]))
                             if number % 2 else rule(number, second, limit=rnd.choice([1, 3, 4, 9])))
        # The same post always has the same text; repeat deliveries may come in another part.
        first = {}
        posts = [json.dumps(first.setdefault(p["post_id"], p) | {"ingested_at": p["ingested_at"]}) for p in map(json.loads, posts)]
        land(job.posts, 2 * part, posts[:15], "json")
        land(job.posts, 2 * part + 1, posts[15:], "json")
        land(job.rules, part, rules or [rule(900 + part, second, ["tea"])], "json")
        run(job.start())
        job.close()
        job.close()
        job.check_against_whole_tables()
    counts = read_batches(spark, f"{job.out}/effects").agg(F.sum("judged")).first()[0]
    assert counts and len(batch_ids(spark, f"{job.out}/matched")) >= 4
    top = read_batches(spark, f"{job.out}/top_words", TOP)
    assert top.count() == top.select("window_start", "word").distinct().count()
    stored = spark.read.parquet(f"{job.out}/carried/posts").select("post_id").distinct().count()
    assert stored == spark.read.schema(POST_SCHEMA).json(job.posts).select("post_id").distinct().count()


def test_restarted_trending_job_takes_up_new_posts(spark, tmp_path):
    tables = str(tmp_path)
    updates = spark.read.schema(live_posts.RULE).json(spark.sparkContext.parallelize(
        [rule(1, 0, ["tea"]), rule(2, 0, limit=10)] + [rule(i, 30 * i, ["tea"]) for i in range(3, 9)]))
    updates.write.parquet(f"{tables}/rule_updates.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tables}/stopwords.parquet")
    add = lambda lines: spark.read.schema(POST_SCHEMA).json(spark.sparkContext.parallelize(lines)).coalesce(1).write.mode(
        "append").parquet(f"{tables}/posts.parquet")
    add([post(1, 5, "green tea the", ["tea"]), post(2, 31, "hot tea", ["tea"])])
    first = {(r.word, r.n) for r in plans.trending_words(spark, tables, f"{tables}/out").collect()}
    add([post(2, 40, "hot tea", ["tea"]), post(3, 41, "hot pot tea", ["tea"])])
    again = plans.trending_words(spark, tables, f"{tables}/out")
    assert first == {("green", 1), ("hot", 1)}
    assert sorted(again.collect()) == sorted(plans.trending_words(spark, tables).collect())
    assert {(r.word, r.n) for r in again.collect()} == {("green", 1), ("hot", 2)}


def log_lines(seed, n=400):
    """(second of arrival, line) of a log with bursts and late rows."""
    rnd, now, rows = random.Random(seed), 1_772_409_600, []
    for i in range(n):
        now += rnd.choice([0, 0, 0, 1, 1, 5, 40])
        rows.append(f"{i} 2 {now - rnd.choice([0, 0, 0, 2, 70, 300])} {rnd.choice(['RT', 'MT'])}")
    return rows


@pytest.mark.parametrize("slide,delay", [(1, 0), (60, 0), (20, 45)])
def test_bursts_do_not_depend_on_how_the_log_is_cut(spark, slide, delay):
    base = tempfile.mkdtemp(prefix="tidepool-live-")
    lines = log_lines(slide)
    parts = [lines[:130], lines[130:150], ["no log line"], lines[150:]]
    rows = spark.createDataFrame([(i, T0, line) for i, line in enumerate(lines)], live_bursts.LOG)
    want = sorted(bursts.burst_windows(parse_activity_log(rows)[0], 60, slide, delay, 8).collect())
    options, at, seen = {"slide_s": slide, "delay_s": delay, "min_count": 8}, 0, []
    for part in parts:
        spark.createDataFrame([(at + i, T0, line) for i, line in enumerate(part)], live_bursts.LOG).coalesce(1).write.mode(
            "append").parquet(f"{base}/log")
        at += len(part)
        run(live_bursts.start_bursts(spark.readStream.schema(live_bursts.LOG).parquet(f"{base}/log"), f"{base}/out", **options))
        seen.append(read_batches(spark, f"{base}/out/bursts").count())
    # Bursts are reported while the log grows, and the last ones once it has ended.
    assert 0 < seen[0] < seen[-1] <= len(want)
    live_bursts.close_bursts(spark, f"{base}/out", **options)
    assert sorted(read_batches(spark, f"{base}/out/bursts").collect()) == want
    assert spark.read.text(f"{base}/out/report/batch=*").count() == len(want)
