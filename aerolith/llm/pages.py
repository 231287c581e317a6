"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block of text becomes a line. Menus, page headers and
footers, side columns, forms and other furniture leave blank lines instead. If the page
marks its article, all lines of it are kept. Otherwise the text lengths are summed over a
sliding window of lines: where the sum surges a stretch of text begins, where it dives to
nothing the stretch ends. The stretch with most text outside links is the article. Lists
of links and furniture may interrupt it, so the other stretches in its container belong to
it too, and all text between its two ends is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import text as tx

WINDOW_LINES = 3
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|[^<]+|<", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
BREAKS = {"nav", "header", "footer", "aside", "dialog"}
FURNITURE = BREAKS | {"form", "button", "select", "option", "label", "fieldset", "svg", "canvas", "template", "object", "audio", "video", "menu", "head"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "nobr", "q",
    "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
CONTAINERS = {"div", "td"}
ARTICLE = re.compile(r"<(?:article|main)[\s/>]")
ROOTS = {"html", "body", "article", "main"}
ENDED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th"}
# Names of classes, ids and roles that mark what is not the article.
NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner", "cookie", "cookies", "consent", "gdpr", "notice", "notices",
    "notification", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "subscription", "signup", "login", "social", "share", "sharing", "comment", "comments",
    "disqus", "replies", "sidebar", "complementary", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "masthead", "header", "footer", "contentinfo",
    "copyright", "disclaimer", "related", "recommended", "widget", "toolbar", "search", "pagination", "pager",
}
HEADERS = {"header", "masthead", "banner"}
REPLIES = {"comment", "comments", "replies", "disqus"}
# First parts of class names that say what a page has or lacks, not what the element is.
STATES = {"no", "not", "has", "with", "without", "is", "hide", "show"}


class Line(NamedTuple):
    """A block's text, its length outside links, whether an article or main element holds it, and its container."""

    text: str
    free: int
    inside: bool
    place: int


def attributes(source: str) -> dict[str, str]:
    """The attributes of a tag by their names, all in lower case."""
    return {name.lower(): value.strip("\"'").lower() for name, value in reversed(ATTRIBUTE.findall(source))}


def labels(given: dict[str, str]) -> set[str]:
    """The names in ``NAMES`` that an element's class, id and role begin or end with."""
    found = set()
    for name in f"{given.get('class', '')} {given.get('id', '')} {given.get('role', '')}".split():
        parts = [x for x in re.split(r"[^a-z]+", name) if x]
        if parts and parts[0] not in STATES:
            found |= {name, parts[0], parts[-1]}
    return found & NAMES


def is_furniture(tag: str, given: dict[str, str], inside: bool) -> bool:
    """Whether an element is no part of the article; within the article a header holds its title."""
    if tag in FURNITURE:
        return not (inside and tag == "header")
    if tag in ROOTS or not given:
        return False
    if "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", ""):
        return True
    return bool(labels(given) - (HEADERS if inside else set()))


def lines(html: str) -> tuple[list[Line], list[int]]:
    """The page's lines, and for each container the one around it.

    Container 0 is the page. Neighbours of the same class are one container, as texts are
    often cut into such parts.
    """
    out: list[Line] = []
    around, places, opened, unclosed = [0], {}, [("", 0)], Counter()
    parts: list[str] = []
    free = links = inside = at = 0
    lower = html.lower()
    articles = [m.start() for m in ARTICLE.finditer(lower)] or [-1]

    def close(blank: int = 0) -> None:
        nonlocal parts, free
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append(Line(text, min(free, len(text)), inside > 0, opened[-1][1]))
        parts, free = [], 0
        out.extend([Line("", 0, inside > 0, opened[-1][1])] * blank)

    while m := TOKEN.match(html, at):
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            if m[0][:2] not in ("<!", "<?"):
                parts.append(m[0])
                free += 0 if links else len(m[0].strip())
            continue
        if m[1]:
            links -= tag == "a" and links > 0
            if tag not in INLINE:
                close()
            inside -= tag in ("article", "main") and inside > 0
            while unclosed[tag]:
                last = opened.pop()[0]
                unclosed[last] -= 1
                if last == tag:
                    break
            continue
        given = attributes(m[3]) if m[3] and not m[3].isspace() else {}
        if tag in RAW:
            end = lower.find(f"</{tag}", at)
            at = len(html) if end < 0 else html.find(">", end) + 1 or len(html)
            continue
        if tag not in EMPTY and is_furniture(tag, given, inside > 0):
            end = after(html, lower, tag, at)
            whole = at <= articles[0] and articles[-1] < end  # a page cut into parts named after what stands beside the article
            if not whole or labels(given) & REPLIES:
                close(WINDOW_LINES if tag in BREAKS and not inside else 0)
                at = end
                continue
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            links += 1
        elif tag not in INLINE:
            links = 0
            close()
            inside += tag in ("article", "main")
            if tag in CONTAINERS:
                place = places.setdefault((opened[-1][1], tag, given.get("class")), len(around))
                if place == len(around):
                    around.append(opened[-1][1])
                opened.append((tag, place))
                unclosed[tag] += 1
    close()
    return out, around


def after(html: str, lower: str, tag: str, at: int) -> int:
    """Where an element that began before ``at`` ends; if it is never closed, at the next article or the page's end."""
    depth, end = 1, re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])", re.I)
    start = at
    for m in end.finditer(html, at):
        if not m[1] and tag in ENDED_BY_NEXT:
            return m.start()
        depth += -1 if m[1] else 1
        if not depth:
            return html.find(">", m.end()) + 1 or len(html)
    opened = [x for x in (lower.find("<article", start), lower.find("<main", start)) if x >= 0]
    return min(opened, default=len(html))


def stretches(found: list[Line]) -> list[tuple[int, int]]:
    """Start and end of each run of lines without a window that has no text outside links."""
    out, start = [], None
    for i in range(len(found) + 1):
        window = any(x.free for x in found[i : i + WINDOW_LINES])
        if window and start is None:
            start = i
        elif not window and start is not None:
            out.append((start, i))
            start = None
    return out


def within(article: list[Line], found: list[Line], around: list[int]) -> list[bool]:
    """For each container whether it belongs to the article.

    These are the containers of the article's own text, those around them that hold text of
    their own, and all that lie in one of these. The page itself only counts for text that
    lies directly in it.
    """
    direct = {x.place for x in found if x.free}
    holds, ours = [False] * len(around), [False] * len(around)
    for x in article:
        holds[x.place] |= x.free > 0
    for k in range(len(around) - 1, 0, -1):
        ours[k] = holds[k] and k in direct
        holds[around[k]] |= holds[k] and around[k] > 0
    ours[0] = holds[0]
    for k in range(1, len(around)):
        ours[k] |= around[k] > 0 and ours[around[k]]
    return ours


def main_text(html: str | None) -> str:
    """The article's blocks in page order, with an empty line between them; empty if the page has none."""
    found, around = lines(html or "")
    article = [x for x in found if x.inside and x.text]
    if not article and (runs := stretches(found)):
        start, end = max(runs, key=lambda run: sum(x.free for x in found[slice(*run)]))
        ours = within(found[start:end], found, around)
        parts = [run for run in runs if run == (start, end) or any(x.free and ours[x.place] for x in found[slice(*run)])]
        article = [x for x in found[parts[0][0] : parts[-1][1]] if x.text]
    return "\n\n".join(x.text for x in article)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row; null and empty pages have an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "html"):
            texts = [main_text(x) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return pages.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{root}/pages.parquet"))
