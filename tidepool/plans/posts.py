"""Post jobs over the ``posts``, ``rule_updates`` and ``stopwords`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import posts as ops
from ..operators import wordgraph as wg
from ..operators.ordering import number_rows
from ..session import fresh_dir, materialize, table
from ..sources.posts import FLAT_COLUMNS, earliest_delivery, flatten_posts, posts as read_posts
from ..streaming import live_posts
from ..streaming.runner import is_folder, read_batches, run, table_stream, write_batch, write_batches

DEFAULT_MAX_FRIENDS = 500
_TAGGED = ["text", "hashtags", "friends_count"]


def _updates(spark, tables_dir):
    return table(spark, tables_dir, "rule_updates")


def _default_tags(spark, tables_dir) -> list[str]:
    return ops.control_tags(_updates(spark, tables_dir))


# ---------------------------------------------------------------- ingest

def ingest_post_stream(landed: DataFrame, output_dir: str, every: str | None = None):
    """Flatten a stream of landed posts into ``<output_dir>/posts``, keeping each
    post's earliest delivery and dropping repeats, also across restarts.

    Each micro-batch is reduced to the earliest delivery per post_id and then
    anti-joined with the published posts that were created in the same span of
    time, so a repeat delivery in a later batch (or after a restart) is dropped,
    and a batch's cost does not grow with the published table: file statistics
    rule out the rest of it.  Batches are written to per-batch folders, so a
    replayed batch replaces its own output.
    """
    out = f"{output_dir}/posts"

    def handler(batch: DataFrame, batch_id: int) -> None:
        fresh = earliest_delivery(flatten_posts(batch))
        if is_folder(batch.sparkSession, out):
            span = batch.agg(F.min("created_at"), F.max("created_at"))
            seen = _published_ids(batch.sparkSession, out, batch_id, *span.first())
            fresh = fresh.join(seen, "post_id", "left_anti")
        write_batch(fresh.select(*FLAT_COLUMNS), out, batch_id)

    return write_batches(landed, f"{output_dir}/_checkpoint", handler, every=every)


def _published_ids(spark, path, batch_id, first, last):
    df = spark.read.option("basePath", path).parquet(f"{path}/batch=*")
    return df.where((F.col("batch") < batch_id) & F.col("created_at").between(F.lit(first), F.lit(last))).select("post_id")


def post_stream_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flat posts, streamed from the landed table; repeat deliveries dropped across restarts."""
    out = output_dir or fresh_dir(spark, "post-ingest")
    run(ingest_post_stream(table_stream(spark, tables_dir, "posts"), out))
    if is_folder(spark, f"{out}/posts"):
        return read_batches(spark, f"{out}/posts")
    return earliest_delivery(flatten_posts(table(spark, tables_dir, "posts"))).limit(0)


# ---------------------------------------------------------------- collections

def _write_delimited(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Rolling delimited files: a new file every ``rows_per_file`` rows; fields
    holding newlines, quotes or delimiters are quoted."""
    df.write.option("maxRecordsPerFile", rows_per_file).option("header", "false").csv(path)


def collect_keyword_posts(spark: SparkSession, tables_dir: str, keywords: Sequence[str] | None = None,
                          limit: int = 200_000, output_dir: str | None = None) -> DataFrame:
    """First ``limit`` English posts holding a tracked keyword, written to
    delimited files.  Keywords default to the tags named in the control stream."""
    kw = list(keywords) if keywords is not None else _default_tags(spark, tables_dir)
    found = ops.first_posts(ops.track_keywords(read_posts(spark, tables_dir, ["created_at", "lang", "text"]), kw),
                            limit)
    found = materialize(found.select("post_id", "created_at", "text"))
    _write_delimited(found, output_dir or fresh_dir(spark, "keyword-posts"))
    return found


def sample_posts(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded, replay-stable sample of the posts in any language."""
    return ops.sample_posts(read_posts(spark, tables_dir, ["created_at", "lang", "text"]), fraction, seed).select(
        "post_id", "created_at", "lang", "text")


def collect_sampled_posts(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42,
                          limit: int = 200_000, output_dir: str | None = None) -> DataFrame:
    """First ``limit`` posts of a seeded sample, written to rolling delimited files."""
    found = ops.first_posts(ops.sample_posts(read_posts(spark, tables_dir, ["created_at", "lang", "text"]),
                                             fraction, seed), limit)
    found = materialize(found.select("post_id", "created_at", "lang", "text"))
    _write_delimited(found, output_dir or fresh_dir(spark, "sampled-posts"))
    return found


# ---------------------------------------------------------------- filtering

def filter_tagged_posts(spark: SparkSession, tables_dir: str, tags: Sequence[str] | None = None,
                        max_friends: int = DEFAULT_MAX_FRIENDS) -> DataFrame:
    """(post_id, position, tag, text): one row per listed hashtag of authors below
    a friend limit.  Tags default to the tags named in the control stream."""
    t = list(tags) if tags is not None else _default_tags(spark, tables_dir)
    return ops.filter_tagged_posts(read_posts(spark, tables_dir, _TAGGED), [x.lower() for x in t], max_friends)


def filter_posts_asof(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Posts filtered by the rules in force when they arrived; matched texts are
    written to a delimited sink."""
    found = materialize(ops.filter_posts_asof(read_posts(spark, tables_dir, _TAGGED), _updates(spark, tables_dir))
                        .select("post_id", "position", "tag", "text", "max_friends"))
    _write_delimited(found.select("post_id", "text"), output_dir or fresh_dir(spark, "matched-posts"))
    return found


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, position, word): lower-cased tokens of every post, one leading '#' removed."""
    return ops.tokenize(read_posts(spark, tables_dir, ["text"]))


def drop_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post tokens that are purely alphabetic and not stop words."""
    return ops.drop_stopwords(ops.tokenize(read_posts(spark, tables_dir, ["text"])),
                              table(spark, tables_dir, "stopwords")) \
              .select("post_id", "position", "word")


def interval_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(window_start, word, n): filtered post words per 30-second ingestion interval."""
    words = ops.drop_stopwords(ops.tokenize(read_posts(spark, tables_dir, ["text"]), "ingested_at"),
                               table(spark, tables_dir, "stopwords"))
    return ops.interval_word_counts(words)


def top_half_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent half of each interval's distinct words, ranked."""
    return ops.top_half(interval_word_counts(spark, tables_dir))


def trending_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(matched posts, top words of each interval) of the trending-words chain."""
    matched = ops.filter_posts_asof(read_posts(spark, tables_dir, _TAGGED), _updates(spark, tables_dir))
    words = ops.drop_stopwords(ops.tokenize(matched.select("post_id", "text", "ingested_at"), "ingested_at"),
                               table(spark, tables_dir, "stopwords"))
    return matched, ops.top_half(ops.interval_word_counts(words))


def _run_filter(spark: SparkSession, tables_dir: str, out: str, **options) -> None:
    """Stream the posts and rule updates that are there through the live filter, then close it."""
    landed, updates = (table_stream(spark, tables_dir, name) for name in ("posts", "rule_updates"))
    run(live_posts.start_filter(landed, updates, out, **options))
    live_posts.close_filter(spark, out, **options)


def trending_words(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole trending-words job: matched post texts to one delimited sink, each
    interval's top half of words to a second.

    Posts and rules are read as streams.  Run again with the same ``output_dir``
    it takes up what has landed since, and both sinks hold every row once.
    """
    out = output_dir or fresh_dir(spark, "trending")
    _run_filter(spark, tables_dir, out, stopwords=table(spark, tables_dir, "stopwords"))
    return read_batches(spark, f"{out}/top_words", "window_start timestamp, word string, n bigint, rank int")


def rule_update_effects(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """(update_id, stream, emitted_at, judged, passed): how many posts every tag-list or friend-limit update judged
    and let through, from the live filter."""
    out = output_dir or fresh_dir(spark, "rule-effects")
    _run_filter(spark, tables_dir, out)
    counts = read_batches(spark, f"{out}/effects", "update_id bigint, judged bigint, passed bigint").groupBy(
        "update_id").agg(F.sum("judged").alias("judged"), F.sum("passed").alias("passed"))
    updates = _updates(spark, tables_dir).where(F.col("stream").isin("tags", "max_friends"))
    return updates.join(counts, "update_id", "left").select(
        "update_id", "stream", "emitted_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("judged", "passed")])


def interval_word_bags(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each interval's trending words as one numbered bag; written as
    comma-separated lines in id order."""
    _, top = trending_rows(spark, tables_dir)
    bags = number_rows(ops.interval_bags(top), ["window_start"], name="id").select("id", "window_start", "words")
    out = output_dir or fresh_dir(spark, "word-bags")
    bags.orderBy("id").select(F.array_join("words", ",").alias("line")).write.text(out)
    return bags


def trending_word_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trending-word bags linked by shared words: (id, window_start, words,
    degree, component)."""
    _, top = trending_rows(spark, tables_dir)
    bags = materialize(number_rows(ops.interval_bags(top), ["window_start"], name="id"))
    comps = wg.bag_components(bags)
    deg = wg.degrees(wg.shared_word_edges(bags, counted=True))
    return (bags.join(comps, "id").join(deg, "id", "left")
                .select("id", "window_start", "words", F.coalesce("degree", F.lit(0)).alias("degree"),
                        "component"))


def sample_limit_rules(spark: SparkSession, tables_dir: str, limits: Sequence[int] = (50, 100, 150),
                       seed: int = 42) -> DataFrame:
    """(valid_from, max_friends): one seeded friend limit per 30-second interval."""
    return ops.sample_limit_rules(ops.intervals(read_posts(spark, tables_dir, [])), limits, seed)


def sample_tag_rules(spark: SparkSession, tables_dir: str, tags: Sequence[str] | None = None,
                     seed: int = 42) -> DataFrame:
    """(valid_from, tags): a seeded subset of the tags per 30-second interval,
    never all of them.  Tags default to the tags named in the control stream."""
    t = list(tags) if tags is not None else _default_tags(spark, tables_dir)
    return ops.sample_tag_rules(ops.intervals(read_posts(spark, tables_dir, [])), t, seed)


def hashtag_bursts(spark: SparkSession, tables_dir: str, min_count: int = 20) -> DataFrame:
    """(window_start, window_end, tag, n): hashtags with at least ``min_count`` uses in a minute."""
    return ops.hashtag_bursts(read_posts(spark, tables_dir, ["created_at", "hashtags"]), min_count)


def frequent_hashtags(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """(tag, n_est): hashtags holding at least ``share`` of all hashtag occurrences."""
    return ops.frequent_hashtags(read_posts(spark, tables_dir, ["hashtags"]), share)


# DuckDB statements of the same results.

def _h(text_sql: str) -> str:
    return f"('0x' || substr(md5({text_sql}), 1, 8))::BIGINT"


POSTS_SQL = """
SELECT post_id, created_at, ingested_at, lang, text,
       CASE WHEN hashtags IS NULL THEN NULL ELSE list_transform(hashtags, lambda h: h.text) END AS hashtags,
       "user".user_id AS user_id, "user".friends_count AS friends_count
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at) AS rn FROM posts)
WHERE rn = 1
"""

POST_STREAM_INGEST_SQL = POSTS_SQL

_CONTROL_TAGS_SQL = "(SELECT list_sort(list(DISTINCT t)) FROM (SELECT unnest(tags) AS t FROM rule_updates) WHERE t IS NOT NULL)"

_TOKENS = r"list_transform(string_split_regex(text, '[ \t\n\x0B\f\r]+'), lambda t: regexp_replace(lower(t), '^#', ''))"

COLLECT_KEYWORD_POSTS_SQL = f"""
SELECT post_id, created_at, text FROM ({POSTS_SQL})
WHERE lang = 'en' AND text IS NOT NULL
  AND list_has_any({_TOKENS}, list_transform({_CONTROL_TAGS_SQL}, lambda k: lower(k)))
ORDER BY created_at, post_id LIMIT 200000
"""

SAMPLE_POSTS_SQL = f"""
SELECT post_id, created_at, lang, text FROM ({POSTS_SQL})
WHERE {_h("'42:' || post_id")} < 0.1 * 4294967296
"""

COLLECT_SAMPLED_POSTS_SQL = f"{SAMPLE_POSTS_SQL} ORDER BY created_at, post_id LIMIT 200000"

_ENTRIES_SQL = f"""
SELECT p.*, (generate_subscripts(p.hashtags, 1) - 1)::INTEGER AS position, lower(unnest(p.hashtags)) AS tag
FROM ({POSTS_SQL}) p
"""

FILTER_TAGGED_POSTS_SQL = f"""
SELECT post_id, position, tag, text FROM ({_ENTRIES_SQL})
WHERE friends_count IS NOT NULL AND friends_count < {DEFAULT_MAX_FRIENDS}
  AND list_contains({_CONTROL_TAGS_SQL}, tag)
"""

_JUDGED_SQL = f"""
SELECT p.*, t.update_id AS tags_update, l.update_id AS limit_update,
       CASE WHEN t.update_id IS NULL THEN {_CONTROL_TAGS_SQL} ELSE t.tags END AS rule_tags,
       CASE WHEN l.update_id IS NULL THEN 1 ELSE l.max_friends END AS max_friends
FROM ({POSTS_SQL}) p
ASOF LEFT JOIN (SELECT * FROM rule_updates WHERE stream = 'tags'
                QUALIFY row_number() OVER (PARTITION BY emitted_at ORDER BY update_id DESC) = 1) t
  ON p.ingested_at >= t.emitted_at
ASOF LEFT JOIN (SELECT * FROM rule_updates WHERE stream = 'max_friends'
                QUALIFY row_number() OVER (PARTITION BY emitted_at ORDER BY update_id DESC) = 1) l
  ON p.ingested_at >= l.emitted_at
"""

_ASOF_SQL = f"""
SELECT post_id, position, tag, text, max_friends::INTEGER AS max_friends, ingested_at
FROM (SELECT *, (generate_subscripts(hashtags, 1) - 1)::INTEGER AS position, lower(unnest(hashtags)) AS tag
      FROM ({_JUDGED_SQL}))
WHERE friends_count < max_friends AND list_contains(rule_tags, tag)
"""

RULE_UPDATE_EFFECTS_SQL = f"""
WITH j AS MATERIALIZED ({_JUDGED_SQL}),
c AS (SELECT unnest([tags_update, limit_update]) AS update_id, post_id IN (SELECT post_id FROM ({_ASOF_SQL})) AS passed FROM j)
SELECT u.update_id, u.stream, u.emitted_at, count(c.update_id)::BIGINT AS judged,
       (count(*) FILTER (WHERE c.passed))::BIGINT AS passed
FROM rule_updates u LEFT JOIN c USING (update_id)
WHERE u.stream IN ('tags', 'max_friends') GROUP BY ALL
"""

FILTER_POSTS_ASOF_SQL = f"SELECT post_id, position, tag, text, max_friends FROM ({_ASOF_SQL})"


def _tokens_sql(rows_sql: str, keep: str = "") -> str:
    return f"""
SELECT post_id, (generate_subscripts(tok, 1) - 1)::INTEGER AS position, unnest(tok) AS word{keep}
FROM (SELECT *, list_filter({_TOKENS}, lambda t: t <> '') AS tok FROM ({rows_sql}))
"""


def _words_sql(rows_sql: str) -> str:
    return f"""
SELECT * FROM ({_tokens_sql(rows_sql, ', ingested_at')})
WHERE regexp_full_match(word, '\\pL+')
  AND word NOT IN (SELECT lower(trim(word, ' ')) FROM stopwords WHERE trim(word, ' ') <> '')
"""


def _counts_sql(rows_sql: str) -> str:
    return f"""
SELECT to_timestamp((epoch_us(ingested_at) // 30000000) * 30) AS window_start, word, count(*)::BIGINT AS n
FROM ({_words_sql(rows_sql)}) GROUP BY 1, 2
"""


def _top_sql(counts_sql: str) -> str:
    return f"""
SELECT window_start, word, n, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rank,
         count(*) OVER (PARTITION BY window_start) AS d FROM ({counts_sql}))
WHERE rank <= d // 2
"""


TOKENIZE_POSTS_SQL = _tokens_sql(POSTS_SQL)
DROP_STOPWORDS_SQL = f"SELECT post_id, position, word FROM ({_words_sql(POSTS_SQL)})"
INTERVAL_WORD_COUNTS_SQL = _counts_sql(POSTS_SQL)
TOP_HALF_WORDS_SQL = _top_sql(INTERVAL_WORD_COUNTS_SQL)
TRENDING_WORDS_SQL = _top_sql(_counts_sql(_ASOF_SQL))
INTERVAL_WORD_BAGS_SQL = f"""
SELECT (row_number() OVER (ORDER BY window_start) - 1)::BIGINT AS id, window_start, words
FROM (SELECT window_start, list(word ORDER BY rank) AS words FROM ({TRENDING_WORDS_SQL}) GROUP BY window_start)
"""

_INTERVALS_SQL = """
SELECT unnest(range(lo - lo % 30, hi - hi % 30 + 1, 30)) AS s
FROM (SELECT epoch_us(min(ingested_at)) // 1000000 AS lo, epoch_us(max(ingested_at)) // 1000000 AS hi FROM posts)
"""

SAMPLE_LIMIT_RULES_SQL = f"""
SELECT to_timestamp(s) AS valid_from, ([50, 100, 150])[({_h("'42:' || s")} % 3) + 1]::INTEGER AS max_friends
FROM ({_INTERVALS_SQL})
"""

SAMPLE_TAG_RULES_SQL = f"""
WITH iv AS ({_INTERVALS_SQL}),
tg AS (SELECT unnest({_CONTROL_TAGS_SQL}) AS t),
m AS (SELECT count(*) AS m FROM tg),
sc AS (SELECT s, t, row_number() OVER (PARTITION BY s ORDER BY {_h("'42:' || s || ':' || t")}, t) AS rn
       FROM iv, tg)
SELECT to_timestamp(s) AS valid_from, list_sort(list(t)) AS tags
FROM sc, m WHERE rn <= greatest(1, {_h("'42:' || s")} % m.m) GROUP BY s
"""

HASHTAG_BURSTS_SQL = f"""
SELECT to_timestamp(m * 60) AS window_start, to_timestamp(m * 60 + 60) AS window_end, tag, count(*)::BIGINT AS n
FROM (SELECT epoch_us(created_at) // 60000000 AS m, lower(unnest(hashtags)) AS tag FROM ({POSTS_SQL}))
GROUP BY m, tag HAVING count(*) >= 20
"""

FREQUENT_HASHTAGS_SQL = f"""
WITH o AS (SELECT lower(unnest(hashtags)) AS tag FROM ({POSTS_SQL}))
SELECT tag, count(*)::DOUBLE AS n_est FROM o GROUP BY tag
HAVING count(*) >= 0.01 * (SELECT count(*) FROM o)
"""
