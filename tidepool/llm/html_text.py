"""Main text of web pages: the best-scoring contiguous run of a page's tokens.

A page is read as a sequence of words and tags.  Words score +1, tags score
below zero, and one linear scan finds the run with the greatest sum.  A tag's
weight comes from labelled pages, those that mark their content with an
``article`` element: the rarer a tag is inside content, the closer its weight
is to the longest stretch of words found outside content, so that no menu,
notice or advert can pay for the tags between it and the content.

Elements that are never main text (menus, forms, scripts and the like, or
elements whose class or id says advert, comments, cookie notice, ...) are left
out before the scan, also inside the content.  A class or id says so only as a
whole: ``cookie-notice`` does, ``with-sidebar`` does not.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_batches

#: Attributes end at the next tag if their own is never closed.
ATTRS = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*+"""
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b{ATTRS}>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>{ATTRS})>
    | <[!?/][^<>]*>
    | [^<]+ | <""", re.S | re.I | re.X)
LABEL = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements that end the line of text before them and start a new one.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead title tr ul""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a whole text, and those that do so if none of the former is around.
WHOLE, PART = frozenset(("article", "main")), frozenset(("div", "section", "td"))
#: Elements that never hold main text.
ASIDE = frozenset("head nav aside footer form button select dialog menu".split())
#: Words in a class, id or role that mark an element as something else than main text.
ASIDE_LABELS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies consent disqus footer menu nav navbar navigation newsletter notice
    popup promo promoted related share sharing sidebar social sponsor sponsored subscribe widget""".split())


def _is_aside(tag: str, attrs: str) -> bool:
    if tag in ASIDE:
        return True
    if tag in ("html", "body", "article", "main") or "=" not in attrs:
        return False
    names = " ".join(v.strip("\"'") for v in LABEL.findall(attrs)).lower().split()
    return any(ASIDE_LABELS.issuperset(re.split(r"[-_]+", name.strip("-_"))) for name in names)


def _closed(found: list[re.Match]) -> set[int]:
    """Positions of the start tags that have an end tag of their own."""
    opened: defaultdict[str, list[int]] = defaultdict(list)
    closed = set()
    for i, token in enumerate(found):
        if token["tag"]:
            places = opened[token["tag"].lower()]
            if not token["close"]:
                places.append(i)
            elif places:
                closed.add(places.pop())
    return closed


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """(tag, "") or ("", text) for what is left of the page without its asides.

    A skipped element ends at its own end tag; an unclosed one ends where an
    element around it does, or where an article starts.  Forms may be wrapped
    around whole pages, so an article ends them as well.  Closing tags have a
    leading slash.
    """
    skipped: list[str] = []  # the skipped element and what is open inside it
    within: Counter[str] = Counter()  # how often each tag is in that list
    opened: Counter[str] = Counter()
    whole = False  # whether articles inside the skipped element belong to it
    matches = list(TOKEN.finditer(page))
    closed = _closed(matches)
    for i, found in enumerate(matches):
        tag = (found["tag"] or "").lower()
        if not tag:
            text = found[0]
            if not skipped and (text[0] != "<" or text == "<"):
                yield "", text
            continue
        if found["close"]:
            if skipped:
                if within[tag]:
                    last = ""
                    while last != tag:
                        last = skipped.pop()
                        within[last] -= 1
                    continue
                if not opened[tag]:
                    continue
                skipped.clear()
                within.clear()
            opened[tag] -= opened[tag] > 0
            yield "/" + tag, ""
        elif skipped:
            if tag in ("main", "body") or tag == "article" and not whole:
                skipped.clear()
                within.clear()
                opened[tag] += 1
                yield tag, ""
            elif tag not in VOID and not found["attrs"].endswith("/"):
                skipped.append(tag)
                within[tag] += 1
        elif _is_aside(tag, found["attrs"]) or tag == "header" and not (opened["article"] or opened["main"]):
            if tag not in VOID:
                skipped.append(tag)
                within[tag] += 1
                whole = i in closed and tag != "form"
        else:
            opened[tag] += 1
            yield tag, ""


def _around(found: list[tuple[str, str]], start: int, end: int) -> tuple[int, int]:
    """The run from ``start`` to ``end``, extended to the element that holds it.

    That is the outermost article or main part around it, or else the innermost division.
    """
    opened: list[tuple[str, int]] = []
    names: Counter[str] = Counter()
    holders: list[tuple[str, int, int]] = []  # tag, start and end of the elements around the run, innermost first
    for i, (tag, _) in enumerate(found):
        if tag in WHOLE or tag in PART:
            opened.append((tag, i))
            names[tag] += 1
        elif names[tag[1:]] and tag[0] == "/":
            name, first = "", 0
            while name != tag[1:]:
                name, first = opened.pop()
                names[name] -= 1
            if first <= start and i + 1 >= end:
                holders.append((name, first, i + 1))
    holders += [(tag, i, len(found)) for tag, i in reversed(opened) if i <= start]
    whole = [h for h in holders if h[0] in WHOLE]
    _, *span = whole[-1] if whole else holders[0] if holders else ("", start, end)
    return tuple(span)


def main_text(page: str | None, weights: dict[str, float], unseen: float = -3.0) -> str:
    """The text blocks of the best run, one per line; empty if the page has no words."""
    found = list(tokens(page or ""))
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for i, (tag, text) in enumerate(found):
        total += weights.get(tag.lstrip("/"), unseen) if tag else len(text.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, best_run = total, (start, i + 1)
    parts: list[str | None] = []  # None ends a block
    for tag, text in found[slice(*_around(found, *best_run))] if best else ():
        if not tag:
            parts.append(text)
        elif tag.lstrip("/") in BLOCKS:
            parts.append(None)
        elif tag == "br":
            parts.append(" ")
    blocks = (" ".join(html.unescape(b).split()) for b in _split_blocks(parts))
    return "\n".join(b for b in blocks if b)


def _split_blocks(parts: list[str | None]) -> Iterator[str]:
    block: list[str] = []
    for part in parts:
        if part is None:
            yield "".join(block)
            block = []
        else:
            block.append(part)
    yield "".join(block)


def _tag_counts(page: str) -> tuple[Counter, Counter, int]:
    """Tags inside and outside the page's ``article`` elements, and the longest run of words outside."""
    inside, outside, depth, longest = Counter(), Counter(), 0, 0
    for tag, text in tokens(page):
        if not tag:
            longest = longest if depth else max(longest, len(text.split()))
        elif tag == "/article":
            depth = max(depth - 1, 0)
            outside["article"] += 1
        elif tag == "article":
            outside["article"] += 1
            depth += 1
        else:
            (inside if depth else outside)[tag.lstrip("/")] += 1
    return inside, outside, longest


def fit_tag_weights(pages: DataFrame, text: str = "html", max_pages: int = 2000) -> dict[str, float]:
    """Tag weights from about ``max_pages`` pages that mark their content with ``article``.

    Pages are chosen by a hash of their text, so the weights do not depend on how the table is stored.  Without any
    labelled page every tag gets the weight of an unseen one.
    """
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for page in batch.column(0).to_pylist():
            inside, outside, longest = _tag_counts(page)
            rows += [(t, inside[t], outside[t], longest) for t in inside | outside]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["tag", "inside", "outside", "longest"])

    labelled = pages.select(text).where(F.lower(text).contains("<article"))
    share = max_pages / max(labelled.count(), max_pages)
    labelled = labelled.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = map_batches(labelled, step, "tag string, inside long, outside long, longest long").groupBy("tag").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside"), F.max("longest").alias("longest")).collect()
    longest = max((r.longest for r in counts), default=0)
    return {r.tag: -0.1 - (longest + 1) * r.outside / (r.inside + r.outside) for r in counts}


def extract(pages: DataFrame, weights: dict[str, float], id_col: str = "page_id", url: str = "url",
            page: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) of every page; a null page has empty text."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(p, weights) for p in batch.column(2).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).cast("long"), F.col(url).cast("string"), F.col(page).cast("string"))
    return map_batches(rows, step, "page_id long, url string, text string, n_chars long")
