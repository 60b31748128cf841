"""Post filtering, tokenizing and trending-word operators.

Inputs are flat posts (``sources.posts.flatten_posts``), usually one per
post_id (``sources.posts.earliest_delivery``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ASCII_WS, is_alphabetic, seeded_hash, strip_one_hash
from .ordering import first_rows, number_rows

TWO32 = 2 ** 32


def _lower_list(values: Sequence[str]) -> F.Column:
    return F.array(*[F.lower(F.lit(v)) for v in values]) if values else F.array().cast("array<string>")


# ---------------------------------------------------------------- selection

def keyword_match(text: F.Column, keywords: Sequence[str]) -> F.Column:
    """Some token (split at ASCII whitespace runs, lower-cased, one leading '#'
    removed) equals a lower-cased keyword.  Null text never matches."""
    tokens = F.transform(F.split(text, ASCII_WS + "+"), lambda t: strip_one_hash(F.lower(t)))
    return text.isNotNull() & F.coalesce(F.arrays_overlap(tokens, _lower_list(keywords)), F.lit(False))


def track_keywords(posts: DataFrame, keywords: Sequence[str], lang: str | None = "en") -> DataFrame:
    """Posts in ``lang`` (exact; None for any) containing a tracked keyword."""
    cond = keyword_match(F.col("text"), keywords)
    if lang is not None:
        cond = cond & (F.col("lang") == lang)
    return posts.where(cond)


def sample_posts(posts: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Posts whose hash of 'seed:post_id' is below fraction * 2^32: stable under
    replay, re-execution and repartitioning."""
    return posts.where(seeded_hash(F.lit(seed), F.col("post_id")) < F.lit(fraction * TWO32))


def first_posts(posts: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` posts by (created_at, post_id).  Posts are counted per minute first, so those beyond the
    limit are neither sorted nor written."""
    minute = F.unix_seconds("created_at") - F.pmod(F.unix_seconds("created_at"), F.lit(60))
    return first_rows(posts, ["created_at", "post_id"], limit, coarse=minute)


# ---------------------------------------------------------------- hashtags

def _entries(posts: DataFrame, *keep: str) -> DataFrame:
    return posts.select("post_id", *keep, F.posexplode("hashtags").alias("position", "_t")).select(
        "post_id", F.col("position").cast("int").alias("position"), F.lower("_t").alias("tag"), *keep)


def filter_tagged_posts(posts: DataFrame, tags: Sequence[str], max_friends: int) -> DataFrame:
    """(post_id, position, tag, text): one row per hashtags entry whose
    lower-cased text is in ``tags``, for authors with a known friend count
    strictly below ``max_friends``."""
    ok = posts.where(F.col("friends_count").isNotNull() & (F.col("friends_count") < max_friends))
    return _entries(ok, "text").where(F.col("tag").isin(list(tags))).select("post_id", "position", "tag", "text")


def rule_versions(updates: DataFrame, stream: str, value: str) -> DataFrame:
    """(valid_from, valid_to, value) of one control stream: each update holds
    until the next (same-instant updates: the larger update_id wins).

    Control streams are small fixed-rate tables (an update about every 30 s),
    so the ordered pass per stream is cheap.
    """
    u = updates.where(F.col("stream") == stream).select("stream", "update_id", "emitted_at",
                                                         F.col(value).alias("value"))
    nxt = Window.partitionBy("stream").orderBy("emitted_at", "update_id")
    return (u.withColumn("valid_to", F.lead("emitted_at").over(nxt))
             .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("emitted_at")))
             .select(F.col("emitted_at").alias("valid_from"), "valid_to", "value"))


def attach_asof(rows: DataFrame, versions: DataFrame, t: str, name: str, bucket_s: int = 60,
                last: int | None = None) -> DataFrame:
    """Left-join the version in force at ``rows[t]`` as column ``name`` (null
    before the first version).  Works on batch and streaming ``rows``.

    Versions are copied into the fixed-size time buckets they overlap, so the
    lookup is an equi-join on the bucket plus a range check; exactly one
    version covers an instant.  The open-ended last version is kept only in
    its start bucket, and rows later than that bucket look there, so no
    bound on future times is needed.  ``last`` is the last version's start in
    microseconds; if not given, it is read from the (small) version table.
    """
    us = bucket_s * 1_000_000
    if last is None:
        last = versions.agg(F.max(F.unix_micros("valid_from"))).first()[0]
    last_bucket = (last // us) if last is not None else 0
    b_from = F.floor(F.unix_micros("valid_from") / us)
    b_to = F.coalesce(F.floor((F.unix_micros("valid_to") - 1) / us), b_from)
    spread = versions.select(F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"),
                             F.col("value").alias(name),
                             F.explode(F.sequence(b_from, F.greatest(b_from, b_to))).alias("_vb"))
    keyed = rows.withColumn("_rb", F.least(F.floor(F.unix_micros(t) / us), F.lit(last_bucket)))
    cond = ((F.col("_rb") == F.col("_vb")) & (F.col("_vf") <= F.col(t)) &
            (F.col("_vt").isNull() | (F.col(t) < F.col("_vt"))))
    return keyed.join(spread, cond, "left").drop("_rb", "_vb", "_vf", "_vt")


def control_tags(updates: DataFrame) -> list[str]:
    """Every distinct tag named in the tag control stream, sorted.  The control
    stream's vocabulary is a short list, so it is brought to the driver."""
    rows = (updates.where(F.col("tags").isNotNull()).select(F.explode("tags").alias("t"))
                   .where(F.col("t").isNotNull()).distinct().collect())
    return sorted(r["t"] for r in rows)


def posts_with_rules(posts: DataFrame, updates: DataFrame, bucket_s: int = 60, all_tags: Sequence[str] | None = None,
                     last: Sequence[int | None] = (None, None)) -> DataFrame:
    """Attach ``tags`` and ``max_friends`` in force at each post's ingested_at, and the updates that set them
    (``tags_update``, ``limit_update``).

    Before the first tags update the list is every tag in the updates; before
    the first limit update the limit is 1.  A null list or limit that an update
    sets stays null.  A caller that knows ``all_tags``, or the ``last`` update of
    each kind in microseconds, saves a pass over the updates for each.
    """
    all_tags = control_tags(updates) if all_tags is None else all_tags
    for stream, rule, end in (("tags", "_tags", last[0]), ("max_friends", "_limit", last[1])):
        set_by = updates.withColumn("_set", F.struct("update_id", F.col(stream).alias("value")))
        posts = attach_asof(posts, rule_versions(set_by, stream, "_set"), "ingested_at", rule, bucket_s, end)
    all_lit = F.array(*[F.lit(t) for t in all_tags]) if all_tags else F.array().cast("array<string>")
    return posts.select(
        *[c for c in posts.columns if c not in ("_tags", "_limit")],
        F.when(F.col("_tags").isNull(), all_lit).otherwise(F.col("_tags.value")).alias("tags"),
        F.when(F.col("_limit").isNull(), 1).otherwise(F.col("_limit.value")).cast("int").alias("max_friends"),
        F.col("_tags.update_id").alias("tags_update"), F.col("_limit.update_id").alias("limit_update"))


def matching_tags(judged: DataFrame) -> DataFrame:
    """(post_id, position, tag, text, max_friends, ingested_at): the hashtag occurrences of posts from
    ``posts_with_rules`` that their rules let through."""
    ok = judged.where(F.col("friends_count").isNotNull() & (F.col("friends_count") < F.col("max_friends")))
    occ = _entries(ok, "text", "tags", "max_friends", "ingested_at")
    return (occ.where(F.array_contains("tags", F.col("tag")))
               .select("post_id", "position", "tag", "text", "max_friends", "ingested_at"))


def filter_posts_asof(posts: DataFrame, updates: DataFrame, bucket_s: int = 60) -> DataFrame:
    """(post_id, position, tag, text, max_friends, ingested_at) judged by the
    rules in force when each post arrived."""
    return matching_tags(posts_with_rules(posts, updates, bucket_s))


def rule_effects(judged: DataFrame) -> DataFrame:
    """(update_id, judged, passed): how many posts from ``posts_with_rules`` each update judged and let through."""
    listed = F.exists(F.col("hashtags"), lambda h: F.array_contains(F.col("tags"), F.lower(h)))
    passed = F.coalesce((F.col("friends_count") < F.col("max_friends")) & listed, F.lit(False))
    by = judged.select(passed.cast("bigint").alias("passed"),
                       F.explode(F.array("tags_update", "limit_update")).alias("update_id"))
    return by.where(F.col("update_id").isNotNull()).groupBy("update_id").agg(
        F.count(F.lit(1)).alias("judged"), F.sum("passed").alias("passed"))


def hashtag_bursts(posts: DataFrame, min_count: int = 20, size: str = "1 minute") -> DataFrame:
    """(window_start, window_end, tag, n): tags occurring at least ``min_count``
    times in a tumbling window of created_at."""
    occ = posts.select("created_at", F.explode("hashtags").alias("_t")).select(
        "created_at", F.lower("_t").alias("tag"))
    return (occ.groupBy(F.window("created_at", size).alias("w"), "tag").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= min_count)
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n"))


def frequent_hashtags(posts: DataFrame, share: float = 0.01) -> DataFrame:
    """(tag, n_est): tags holding at least ``share`` of all hashtag occurrences.

    Counts are exact (map-side combined, so only distinct tags per partition
    are shuffled), which satisfies any heavy-hitter error bound; the total is
    one scalar aggregate.
    """
    counts = (posts.select(F.explode("hashtags").alias("_t")).select(F.lower("_t").alias("tag"))
                   .groupBy("tag").agg(F.count(F.lit(1)).alias("n")))
    total = posts.agg(F.sum(F.coalesce(F.array_size("hashtags"), F.lit(0)))).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select("tag", F.col("n").cast("double").alias("n_est"))


# ---------------------------------------------------------------- words

def tokenize(rows: DataFrame, *keep: str) -> DataFrame:
    """(post_id, position, word, *keep): text split at runs of ASCII whitespace,
    each piece lower-cased with one leading '#' removed, empty pieces dropped;
    position counts the remaining tokens."""
    pieces = F.transform(F.split("text", ASCII_WS + "+"), lambda t: strip_one_hash(F.lower(t)))
    tokens = F.filter(pieces, lambda t: t != F.lit(""))
    return rows.select("post_id", *keep, F.posexplode(tokens).alias("position", "word")).select(
        "post_id", F.col("position").cast("int").alias("position"), "word", *keep)


def stop_list(stopwords: DataFrame) -> DataFrame:
    """(word): stop words trimmed of spaces and lower-cased; blanks removed."""
    w = F.lower(F.trim(F.col("word")))
    return stopwords.select(w.alias("word")).where(F.col("word") != "").distinct()


def drop_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Keep purely alphabetic tokens that are not stop words (positions kept)."""
    return tokens.where(is_alphabetic("word")).join(stop_list(stopwords), "word", "left_anti")


def interval_word_counts(words: DataFrame, t: str = "ingested_at", size: str = "30 seconds") -> DataFrame:
    """(window_start, word, n) per tumbling interval of ``t``."""
    return (words.groupBy(F.window(t, size).alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
                 .select(F.col("w.start").alias("window_start"), "word", "n"))


def top_half(counts: DataFrame, by: str = "window_start") -> DataFrame:
    """Keep ranks 1..floor(d/2) per ``by`` (d = distinct words), ranked by n
    descending then word.  A large interval is ranked by several tasks."""
    ranked = number_rows(counts, [F.desc("n"), F.asc("word")], start=1, name="rank", partition_by=[by])
    sizes = ranked.groupBy(by).agg(F.max("rank").alias("_d"))
    return (ranked.join(sizes, by).where(F.col("rank") <= F.floor(F.col("_d") / 2))
                  .select(by, "word", "n", F.col("rank").cast("int").alias("rank")))


def interval_bags(top: DataFrame) -> DataFrame:
    """(window_start, words): each interval's kept words in rank order."""
    return top.groupBy("window_start").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"]).alias("words"))


# ---------------------------------------------------------------- rule sampling

def intervals(posts: DataFrame, t: str = "ingested_at", size_s: int = 30) -> DataFrame:
    """(s): epoch second of every ``size_s`` interval from the one holding the
    smallest ``t`` to the one holding the largest, generated on the executors."""
    b = posts.agg(F.min(F.unix_seconds(t)).alias("lo"), F.max(F.unix_seconds(t)).alias("hi")).first()
    if b["lo"] is None:
        return posts.sparkSession.range(0).select(F.col("id").alias("s"))
    lo = b["lo"] - b["lo"] % size_s
    hi = b["hi"] - b["hi"] % size_s
    return posts.sparkSession.range(lo, hi + 1, size_s).select(F.col("id").alias("s"))


def sample_limit_rules(starts: DataFrame, limits: Sequence[int] = (50, 100, 150), seed: int = 42) -> DataFrame:
    """(valid_from, max_friends): limits[H('seed:s') mod len(limits)] per interval."""
    h = seeded_hash(F.lit(seed), F.col("s"))
    pick = F.element_at(F.array(*[F.lit(int(x)) for x in limits]), (F.pmod(h, F.lit(len(limits))) + 1).cast("int"))
    return starts.select(F.timestamp_seconds("s").alias("valid_from"), pick.cast("int").alias("max_friends"))


def sample_tag_rules(starts: DataFrame, tags: Sequence[str], seed: int = 42) -> DataFrame:
    """(valid_from, tags): per interval, k = max(1, H('seed:s') mod m) tags with the
    smallest H('seed:s:tag') (ties by tag), sorted; never all of them when m > 1."""
    m = len(tags)
    k = F.greatest(F.lit(1), F.pmod(seeded_hash(F.lit(seed), F.col("s")), F.lit(m))).cast("int")
    scored = F.array_sort(F.transform(F.array(*[F.lit(t) for t in tags]),
                                      lambda tg: F.struct(seeded_hash(F.lit(seed), F.col("s"), tg).alias("h"),
                                                          tg.alias("tag"))))
    chosen = F.array_sort(F.transform(F.slice(scored, 1, k), lambda x: x["tag"]))
    return starts.select(F.timestamp_seconds("s").alias("valid_from"), chosen.alias("tags"))
