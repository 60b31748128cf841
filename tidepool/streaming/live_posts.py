"""Posts filtered live by rules that change while the job runs.

Two streams are read by one query: landed posts, and updates of the tag list and
of the friend limit.  Updates are added to a history.  A post is judged by the
updates in force when it landed, as soon as both kinds of updates have moved
``slack_s`` seconds past that moment; until then it waits.  So a rule that lands
while the job runs judges all posts from its time on, however the two inputs are
interleaved, and the results are those of the whole tables.

Posts from before the first tag list are judged against every tag that is ever
named, which is known only at the end; they wait until the job is closed.

Sinks, one folder per micro-batch each:

* ``matched``: (post_id, text) of every hashtag occurrence let through, as
  delimited text;
* ``effects``: (update_id, judged, passed) counts of posts per update, to be
  summed over batches;
* ``top_words``, if stop words are given: the most frequent half of the matched
  texts' words in each interval, once posts and rules have moved past it.  Words
  of a post that lands after that are not counted.

Repeat deliveries are recognized by comparing a batch with the stored posts that
were created in the same span of time, so its cost does not grow with the number
of posts stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import posts as ops
from ..sources.posts import earliest_delivery, flatten_posts
from . import carry

POST = ("post_id bigint, created_at timestamp, ingested_at timestamp, text string, hashtags array<string>, "
        "friends_count int")
RULE = "update_id bigint, stream string, emitted_at timestamp, tags array<string>, max_friends int"
COUNT = "window_start timestamp, word string, n bigint"
#: Microseconds: the first tag list, up to where posts are judged, and the last post's landing.
CLOCK = "first_tags bigint, judged_to bigint, landed bigint"
SECOND = 1_000_000


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def merge_streams(landed: DataFrame, updates: DataFrame) -> DataFrame:
    """(post, rule): both inputs as one stream, one of the two columns null in each row."""
    posts = flatten_posts(landed).select(F.struct(*_columns(POST)).cast(f"struct<{_typed(POST)}>").alias("post"))
    rules = updates.select(F.struct(*_columns(RULE)).cast(f"struct<{_typed(RULE)}>").alias("rule"))
    return posts.withColumn("rule", F.lit(None).cast(f"struct<{_typed(RULE)}>")).unionByName(
        rules.withColumn("post", F.lit(None).cast(f"struct<{_typed(POST)}>")))


def _typed(schema: str) -> str:
    return ", ".join("{}: {}".format(*c.split(" ", 1)) for c in schema.split(", "))


def _at(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _within(column: str, first: int | None, end: int | None) -> Column:
    """Whether a time lies in [first, end); nothing does if either is unknown."""
    return F.coalesce((F.col(column) >= _at(first)) & (F.col(column) < _at(end)), F.lit(False))


def filter_step(stopwords: DataFrame | None = None, slack_s: int = 10, size_s: int = 30) -> carry.Step:
    """The work on one micro-batch of ``merge_streams``."""
    def shut(clock) -> Column:
        """Whether no more posts can come for an interval."""
        known = [t for t in (clock.judged_to, clock.landed and clock.landed - slack_s * SECOND) if t is not None]
        end = min(known) - size_s * SECOND + 1 if len(known) == 2 else None
        return _within("window_start", clock.first_tags, end)

    def step(batch: DataFrame, turn: carry.Turn) -> None:
        before = turn.carried("clock", CLOCK).first() or turn.spark.createDataFrame([(None,) * 3], CLOCK).first()
        fresh_rules = turn.carry("rules", batch.where("rule is not null").select("rule.*"))
        rules = turn.earlier("rules", RULE).unionByName(fresh_rules)
        posts = batch.where("post is not null").select("post.*")
        span = posts.agg(*[f(F.unix_micros(c)) for f, c in (
            (F.min, "created_at"), (F.max, "created_at"), (F.max, "ingested_at"))]).first()
        emitted = F.unix_micros("emitted_at")
        tags, limits = (F.when(F.col("stream") == s, emitted) for s in ("tags", "max_friends"))
        first, *last = rules.agg(F.min(tags), F.max(tags), F.max(limits)).first()
        judged_to = min(last) - slack_s * SECOND if None not in last else None
        landed = max((t for t in (before.landed, span[2]) if t is not None), default=None)
        clock = turn.carry("clock", turn.spark.createDataFrame([(first, judged_to, landed)], CLOCK)).first()

        fresh = earliest_delivery(posts)
        if span[0] is not None and turn.number:
            stored = turn.earlier("posts", POST).where(F.col("created_at").between(_at(span[0]), _at(span[1])))
            fresh = fresh.join(stored.select("post_id"), "post_id", "left_anti").select(fresh.columns)
        waiting = turn.carried("posts", POST).where(~_within("ingested_at", before.first_tags, before.judged_to))
        held = turn.carry("posts", fresh.unionByName(waiting))
        ready = held if turn.closing else held.where(_within("ingested_at", clock.first_tags, clock.judged_to))

        # Only a closing job judges posts from before the first tag list, which need all tags.
        judged = ops.posts_with_rules(ready, rules, all_tags=None if turn.closing else [], last=last).persist()
        hits = ops.matching_tags(judged)
        turn.emit("effects", ops.rule_effects(judged))
        turn.emit("matched", hits.select("post_id", "text"), "csv", maxRecordsPerFile=100_000)
        if stopwords is not None:
            words = ops.drop_stopwords(ops.tokenize(hits.select("post_id", "text", "ingested_at"), "ingested_at"), stopwords)
            counts = ops.interval_word_counts(words, size=f"{size_s} seconds").unionByName(turn.carried("counts", COUNT))
            counts = turn.carry("counts", counts.where(~shut(before)).groupBy("window_start", "word").agg(
                F.sum("n").alias("n")))
            turn.emit("top_words", ops.top_half(counts if turn.closing else counts.where(shut(clock))))
        judged.unpersist()

    return step


def start_filter(landed: DataFrame, updates: DataFrame, folder: str, every: str | None = None, **options) -> StreamingQuery:
    """Start (or resume) the filter over streams of landed posts and rule updates; ``options`` go to ``filter_step``."""
    return carry.start(merge_streams(landed, updates), folder, filter_step(**options), every)


def close_filter(spark: SparkSession, folder: str, **options) -> None:
    """Judge the posts that still wait and report open intervals; more input may follow later."""
    empty = spark.createDataFrame([], f"post struct<{_typed(POST)}>, rule struct<{_typed(RULE)}>")
    carry.close(spark, folder, filter_step(**options), empty)
