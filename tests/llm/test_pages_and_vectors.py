"""Archives, page text and vector groups on small made-up rows."""

import gzip
import hashlib
import io
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import html_text, neighbours, warc
from tidepool.session import fresh_dir

PAGES = [(3, "http://a/ b", "<p>" + "x" * 120), (1, None, "<p>" + "x" * 120), (2, "http://c", "short"),
         (4, "http://d", "short"), (5, "", None), (6, "http://e", ""), (7, "http://f", "é\r\n\r\nWARC/1.1\r\n" * 900),
         (None, "http://g", "n")]


def test_archives_round_trip_in_chunks(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(warc.plan_revisits(pages, F.encode("html", "UTF-8")), fresh_dir(spark, "test"), 100)
    assert archives.agg(F.sum("n_records")).first()[0] == len(PAGES)
    rows = warc.read_chunks(archives, chunk_bytes=1000).collect()
    want = {i: (h or "").encode() for i, _, h in PAGES}
    for i, payload in want.items():
        parts = sorted((r for r in rows if r.record_id == i), key=lambda r: r.chunk_no)
        assert [r.chunk_no for r in parts] == list(range(len(parts))) and [r.is_last for r in parts].count(True) == 1
        assert (parts[-1].payload_bytes, parts[-1].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = i == 3
        assert (parts[0].record_type, parts[0].refers_to) == (("revisit", 1) if revisit else ("response", None))
        data = b"".join(r.data for r in parts)
        assert data == (b"" if revisit else payload) and all(len(r.data) <= 1000 for r in parts)
    path = archives.first().path
    with gzip.open(io.BytesIO(open(path.removeprefix("file:"), "rb").read())) as stream:
        assert stream.readline() == b"WARC/1.1\r\n"


ARTICLE = ("<article class=post><h1>A &amp; B</h1><p>First <b>bold</b>text\n here.<aside>see also this</aside>"
           "<p>Second&nbsp;line.<br>Third.<form>name <input></form><script>if (a < b) x()</script>"
           "<div class='comments'><p>Nice post</p></div></article>")
PAGE = ("<html><head><title>Site</title></head><body><nav><ul><li>Home<li>News</ul></nav><div class=\"ad\">Buy ten of "
        "these now</div>{}<footer>All rights</footer>")


def test_main_text_is_the_article_without_its_asides(spark):
    other = PAGE.format("<div><p>Plain words without article markup, quite a few of them.</p></div>")
    rows = [(1, "u", PAGE.format(ARTICLE)), (2, None, None), (3, "u", ""), (4, "u", "just words"), (5, "u", other),
            (6, "u", "<p>" + "<b>x</b> " * 20_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in html_text.extract(pages, html_text.fit_tag_weights(pages)).collect()}
    assert found[1].text == "A & B\nFirst boldtext here.\nSecond line. Third."
    assert [found[i].text for i in (2, 3, 4)] == ["", "", "just words"] and found[2].n_chars == 0
    assert found[5].text == "Plain words without article markup, quite a few of them."
    assert found[6].text.split() == ["x"] * 20_000


def test_main_text_survives_labels_bare_signs_and_commenters():
    def text(page):
        return html_text.main_text(page, {"p": -0.1, "div": -0.1, "article": -0.1, "form": -0.1})

    for label in ("entry-content with-sidebar", "post has-comments", "no-ads"):
        assert text(f"<div class='{label}'><p>All of the text.</p></div>") == "All of the text."
    assert text("<p>If a < b then b > a.</p>") == "If a < b then b > a."
    post, reply = "<article><p>The post itself.</p></article>", "<article><p>A reader's long reply to it.</p></article>"
    for label in ("comments", "wide cookie-notice"):
        assert text(f"{post}<div class='{label}'><div>{reply}</div>{reply}</div>") == "The post itself."
    assert text(f"<div class=ad>Buy this{post}") == text(f"<form><p>Search</p>{post}</form>") == "The post itself."


@pytest.mark.parametrize("page,text", [
    ("<article><h1>Title</h1><p>See <a>this</a>.</p><section><h2>Part</h2><p>Yes.</p></section>"
     "<ul><li>alpha</li><li>beta</li></ul></article>", "Title\nSee this.\nPart\nYes.\nalpha\nbeta"),
    ("<header><h1>My Great Site</h1>For all of us</header><article><header><h1>Own</h1></header><p>Some text.</p></article>",
     "Own\nSome text."),
    ("<div>Far away</div><div><p>One two three four five.</p><table><tr><td>a</td><td>b</td></tr></table><p>End.</p></div>",
     "One two three four five.\na\nb\nEnd."),
])
def test_main_text_is_kept_whole(page, text):
    """The pages are made up; their closing parts have more tags than words."""
    assert html_text.main_text(page, {"p": -0.1, "article": -1.1}) == text


@pytest.mark.parametrize("part", ['<a "', "<script ", "<!", "</", "<div></td>", "<nav><b></i>", "<article></main>"])
def test_broken_pages_take_no_longer_than_others(part):
    """The pages are deliberately broken: a tag that is never closed, over and over."""
    began = time.process_time()
    html_text.main_text(part * (200_000 // len(part)), {})
    assert time.process_time() - began < 10


def test_page_weights_do_not_depend_on_partitions(spark):
    pages = [(i, f"<article><p>{'word ' * i}</p></article><p>{'x ' * (i % 7)}</p><i>y</i>") for i in range(200)]
    df = spark.createDataFrame(pages, "page_id long, html string")
    assert html_text.fit_tag_weights(df.repartition(7), max_pages=20) == \
        html_text.fit_tag_weights(df.coalesce(1), max_pages=20)


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((6, 16))
    rows = [c + 0.08 * rng.standard_normal(16) for c, n in zip(centers, (40, 25, 3, 2, 2, 1)) for _ in range(n)]
    rows += [rng.standard_normal(16) for _ in range(150)] + [rows[0], rows[0] * 7]
    values = [(i, r.tolist()) for i, r in enumerate(rows)]
    random.Random(1).shuffle(values)
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [])]
    vectors = spark.createDataFrame(values + odd, "vec_id long, embedding array<double>")
    x = np.array([r / np.linalg.norm(r) for r in rows])
    near = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    group = np.arange(len(x))
    for _ in range(len(x)):
        new = np.minimum(group, np.where(near, group, len(x)).min(axis=1))
        if (new == group).all():
            break
        group = new
    reached = []
    found = {r.vec_id: (r.n_links, r.component_id) for r in
             neighbours.near_duplicates(vectors, keep=4, group_size=16, report=reached.append).collect()}
    assert found == {i: (int(near[i].sum()), int(group[i])) for i in range(len(x))} | {i: (0, i) for i, _ in odd}
    assert reached[-1] >= 0.99
    assert neighbours.near_duplicates(vectors.limit(0)).count() == 0


def test_one_link_joins_two_dense_groups(spark):
    angles = np.concatenate([np.linspace(0, 0.2, 24), np.linspace(0.645, 0.845, 24)])  # linked up to 0.451
    order = np.arange(48).reshape(2, 24).T.ravel()  # ids alternate between the groups
    rows = [(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles[order])]
    x = np.array([r[1] for r in rows])
    near = (x @ x.T >= 0.9) & ~np.eye(48, dtype=bool)
    assert near[::2, 1::2].sum() == 1
    units = neighbours.unit_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    one = units.select(F.lit(0).alias("g"), F.lit(0).alias("part"), "v")
    found = neighbours.compare_groups(one, units.withColumn("worst", F.lit(-1.0)), 8, 0.9).collect()
    strong = [(r.v, r.other) for r in found if r.cosine >= 0.9]
    assert sum((a + b) % 2 for a, b in strong) == 1 and all(near[a, b] for a, b in strong)


def test_audit_sees_missing_links_of_rare_pairs(spark):
    rng = np.random.default_rng(8)
    hot, pairs = np.eye(32)[0] + 0.01 * rng.standard_normal((300, 32)), rng.standard_normal((20, 32))
    rows = enumerate([*hot, *pairs, *pairs, *rng.standard_normal((200, 32))])
    units = neighbours.unit_vectors(spark.createDataFrame([(i, x.tolist()) for i, x in rows],
                                                          "vec_id long, embedding array<double>"))
    truth, enough = neighbours.audit(units, 540, 0.9, 8, sample=16, most=256, rare=10)
    few = {r.v for r in truth.where("n <= 8").collect()}
    assert enough and len(few) >= 10 and few <= set(range(300, 340))
    lists = spark.createDataFrame([(i, 8) for i in range(300)], "v long, held int")
    assert neighbours.recall_of(lists, truth, 8) == 0


def test_longer_codes_get_more_plane_sets():
    for bits in (1, 8, 18):
        apart = 1 - (1 - np.arccos(0.9) / np.pi) ** bits
        assert apart ** (2 * neighbours.plane_sets(bits, 0.9, 0.99)) <= 0.01
