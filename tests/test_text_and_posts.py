"""Anagrams, tokenizing, stop words, tag filters, rule sampling and seeded samples."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.operators import anagrams, posts
from tidepool.sources.posts import earliest_delivery, flatten_posts, POST_SCHEMA

UTC = dt.timezone.utc


def lines(spark, words):
    return spark.createDataFrame(list(enumerate(words)), "line_no bigint, line string")


def test_anagram_groups_and_ranking(spark):
    # word lines made up for the test
    keys = anagrams.anagram_keys(lines(spark, ["stop", "pots", "stop", "on", "no", "Stop"]))
    groups = anagrams.anagram_groups(keys)
    got = {r.signature: (r.n, r.members) for r in groups.collect()}
    assert got == {"opst": (3, ["pots", "stop", "stop"]), "no": (2, ["no", "on"]), "Sopt": (1, ["Stop"])}
    ranked = [(r.rank, r.n, r.line) for r in anagrams.ranked_anagram_groups(groups).orderBy("rank").collect()]
    assert ranked == [(1, 3, "pots stop stop "), (2, 2, "no on "), (3, 1, "Stop ")]


def test_anagram_signature_keeps_code_points(spark):
    # emoji outside the basic plane, a decomposed accent, a tab and an empty line
    words = ["a\U0001F600b", "éx", " \tb", ""]
    got = {r.word: r.signature for r in anagrams.anagram_keys(lines(spark, words)).collect()}
    assert got == {"a\U0001F600b": "ab\U0001F600", "éx": "ex́", " \tb": "\t b", "": ""}


def post_rows(spark, rows):
    """rows: (post_id, ingested_at second, text, [tags], friends) -- made up for the test."""
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    data = [(pid, base, base + dt.timedelta(seconds=sec), "en", text,
             None if tags is None else [{"text": t} for t in tags], {"user_id": 1, "screen_name": "x",
                                                                      "friends_count": fr})
            for pid, sec, text, tags, fr in rows]
    return flatten_posts(spark.createDataFrame(data, POST_SCHEMA))


def test_filter_tagged_posts_repeats_and_strict_limit(spark):
    p = post_rows(spark, [(1, 0, "t", ["Tea", "cake"], 9), (2, 0, "t", ["Tea", "cake"], 10),
                          (3, 0, "t", None, 1), (4, 0, "t", ["tea"], None)])
    got = sorted((r.post_id, r.position, r.tag) for r in posts.filter_tagged_posts(p, ["tea", "cake"], 10).collect())
    assert got == [(1, 0, "tea"), (1, 1, "cake")]


def test_tokenize_and_stop_words(spark):
    p = post_rows(spark, [(1, 0, "The #Tea tea, ##tea café 4u #", [], 1), (2, 0, None, [], 1),
                          (3, 0, "  \t", [], 1)])
    toks = posts.tokenize(p)
    assert [(r.position, r.word) for r in toks.orderBy("position").collect()] == [
        (0, "the"), (1, "tea"), (2, "tea,"), (3, "#tea"), (4, "café"), (5, "4u")]
    stop = spark.createDataFrame([(" The ",), ("",), ("THE",)], "word string")
    kept = posts.drop_stopwords(toks, stop)
    assert sorted((r.position, r.word) for r in kept.collect()) == [(1, "tea"), (4, "café")]


def test_top_half_keeps_half_the_vocabulary(spark):
    t = dt.datetime(2026, 3, 2, tzinfo=UTC)
    counts = spark.createDataFrame(
        [(t, w, n) for w, n in [("a", 5), ("b", 3), ("c", 3), ("d", 1), ("e", 1)]] +
        [(t + dt.timedelta(seconds=30), "solo", 9)], "window_start timestamp, word string, n bigint")
    got = sorted((r.word, r.rank) for r in posts.top_half(counts).collect())
    assert got == [("a", 1), ("b", 2)]


def test_earliest_delivery_wins(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    user = {"user_id": 1, "screen_name": "x", "friends_count": 3}
    data = [(1, base, base + dt.timedelta(seconds=50), "en", "late copy", None, user),
            (1, base, base + dt.timedelta(seconds=5), "en", "first", None, user),
            (2, base, base, None, None, [], None)]
    got = {r.post_id: (r.ingested_at, r.text) for r in
           earliest_delivery(flatten_posts(spark.createDataFrame(data, POST_SCHEMA))).collect()}
    assert got[1][1] == "first"
    assert got[1][0].replace(tzinfo=None) == (base + dt.timedelta(seconds=5)).replace(tzinfo=None)
    assert got[2][1] is None


def test_keyword_match_rules(spark):
    p = post_rows(spark, [(1, 0, "I like #TEA", [], 1), (2, 0, "tea, please", [], 1), (3, 0, None, [], 1),
                          (4, 0, "TEA", [], 1)])
    got = sorted(r.post_id for r in posts.track_keywords(p, ["Tea"]).collect())
    assert got == [1, 4]


def test_sample_is_stable_under_repartitioning(spark):
    p = spark.range(0, 2000).select(F.col("id").alias("post_id"))
    a = {r.post_id for r in posts.sample_posts(p, 0.1, 42).collect()}
    b = {r.post_id for r in posts.sample_posts(p.repartition(13), 0.1, 42).collect()}
    assert a == b and 120 < len(a) < 280


def test_rule_sampling_never_takes_all_tags(spark):
    starts = spark.range(0, 3000, 30).select(F.col("id").alias("s"))
    tags = ["a", "b", "c", "d"]
    rules = posts.sample_tag_rules(starts, tags, 42).collect()
    assert len(rules) == 100
    assert all(1 <= len(r.tags) < len(tags) and r.tags == sorted(r.tags) for r in rules)
    limits = {r.max_friends for r in posts.sample_limit_rules(starts, [50, 100, 150], 42).collect()}
    assert limits <= {50, 100, 150} and len(limits) > 1


def test_asof_rules_follow_the_latest_update(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    p = post_rows(spark, [(1, 5, "x", ["tea"], 40), (2, 40, "x", ["tea"], 40), (3, 100, "x", ["cake"], 40),
                          (4, 100, "x", ["tea"], 40), (5, 400, "x", ["cake", "Cake"], 140)])
    updates = spark.createDataFrame([
        (1, "tags", base + dt.timedelta(seconds=30), ["tea"], None),
        (2, "max_friends", base + dt.timedelta(seconds=30), None, 50),
        (3, "tags", base + dt.timedelta(seconds=90), ["cake"], None),
        (4, "tags", base + dt.timedelta(seconds=90), ["cake", "tea"], None),
        (5, "max_friends", base + dt.timedelta(seconds=300), None, 150)],
        "update_id bigint, stream string, emitted_at timestamp, tags array<string>, max_friends int")
    got = sorted((r.post_id, r.position, r.max_friends) for r in posts.filter_posts_asof(p, updates).collect())
    # post 1 arrives before any rule (limit 1); post 2 under tea/50; 3 and 4 under the tie
    # winner (update 4: cake, tea); post 5 under limit 150
    assert got == [(2, 0, 50), (3, 0, 50), (4, 0, 50), (5, 0, 150), (5, 1, 150)]


def test_signature_keeps_length_and_characters(spark):
    import random
    rnd = random.Random(12)
    # random strings made up for the test, across planes, with combining marks and spaces
    pool = ["a", "B", "é", "é", " ", "\t", "\U0001F600", "ß", "字", ",", "#", "0"]
    words = ["".join(rnd.choice(pool) for _ in range(rnd.randint(0, 8))) for _ in range(300)]
    got = anagrams.anagram_keys(lines(spark, words)).collect()
    for r in got:
        assert sorted(r.word) == list(r.signature) and len(r.signature) == len(r.word)
        assert list(r.signature) == sorted(r.signature)
