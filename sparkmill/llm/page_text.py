"""Main text of web pages, found by comparing each page with its neighbours on the same host.

Pages of a host are put in order of their URL path, so that neighbours have most
of it in common.  The lines of two neighbours are aligned by their longest common
subsequence, and lines that both have are template: they are deleted.

Two things that comparison gets wrong are settled by markup.  Menus, notices and
adverts may differ on every page: elements that say they are such are deleted as
well.  Copies of an article share all their lines: what stands in an ``article``
or ``main`` element stays, as do the lines of two pages that would leave one of
them empty.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.operators.ordering import following_values, global_order
from sparkmill.operators.relational import checked_broadcast
from sparkmill.sources.tables import materialize, read_table

TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>   # a tag with its attributes
                     |!--.*?(?:-->|\Z)|[a-zA-Z/!?][^>]*(?:>|\Z))""", re.S | re.X)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

# Elements whose content is never text of the page.
HIDDEN = {"canvas", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
# Elements that begin and end a line.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
          "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "tr", "ul"}
# Elements around the article.
FURNITURE = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
# Words in class, id and role that say the same.
FURNITURE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                   "consent", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter",
                   "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
                   "subscribe", "toolbar", "widget"}
# Readers' comments and teasers are often articles of their own.
OTHER_ARTICLES = {"comment", "comments", "disqus", "related"}

ARTICLE, OPEN, DROPPED = range(3)
# Bits of alignment table held at once; longer pages are aligned in halves.
MOST_BITS = 1 << 27


def place_of(name: str, attributes: str, around: int, strict: bool) -> tuple[int, bool]:
    """Where the lines of an element belong, and whether that holds for articles inside it too."""
    labels = " ".join(x[1].strip("\"'") for x in LABELS.finditer(attributes)).lower() if attributes else ""
    words = set(re.findall("[a-z]+", labels)) if labels else set()
    if name in ("article", "main") and not strict and not words & OTHER_ARTICLES:
        return ARTICLE, False
    if name in FURNITURE and not (name == "header" and around == ARTICLE):
        return DROPPED, True
    if words & FURNITURE_WORDS and name not in ("html", "body"):
        return DROPPED, strict or bool(words & OTHER_ARTICLES)
    return around, strict


def page_lines(html: str) -> list[tuple[int, str]]:
    """The lines of text of a page in order, each with its place: in an article, open, or dropped."""
    lines: list[tuple[int, str]] = []
    words: list[str] = []
    stack = [("", OPEN, False)]
    depth: Counter[str] = Counter()
    at = 0
    while at >= 0:
        tag = TAG.search(html, at)
        words.append(html[at:tag.start() if tag else len(html)])
        at = tag.end() if tag else -1
        name = (tag[2] or "").lower() if tag else "html"
        if name in HIDDEN and not tag[1]:
            end = re.compile(f"</{name}(?![a-z0-9])", re.I).search(html, at)
            at = end.start() if end else len(html)
        elif name == "br":
            words.append("\n")
        if name not in BLOCKS:
            continue
        text = " ".join(unescape("".join(words)).split())
        words = []
        if text:
            lines.append((stack[-1][1], text))
        if tag and tag[1]:
            while depth[name]:
                closed = stack.pop()[0]
                depth[closed] -= 1
                if closed == name:
                    break
        elif tag and name != "hr":
            if stack[-1][0] == "p":  # a paragraph ends where the next block begins
                stack.pop()
                depth["p"] -= 1
            stack.append((name, *place_of(name, tag[3], *stack[-1][1:])))
            depth[name] += 1
    return lines


def growth(a: list[int], b: list[int]) -> list[int]:
    """For each prefix of ``b``, bits that are clear where the common subsequence with ``a`` grows by one more line of ``a``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    rows, row = [], full
    for x in b:
        match = row & where.get(x, 0)
        row = ((row + match) | (row - match)) & full
        rows.append(row)
    return rows


def common_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``b`` and each prefix of ``a``."""
    row = growth(a, b)[-1]
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(a)]
    return np.cumsum(np.append(0, 1 - bits.astype(np.int64)))


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions of a longest common subsequence in both lists."""
    both = set(a) & set(b)
    at_a, at_b = ([i for i, x in enumerate(xs) if x in both] for xs in (a, b))
    return [(at_a[i], at_b[j]) for i, j in _aligned([a[i] for i in at_a], [b[j] for j in at_b])]


def _aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    if not a or not b:
        return []
    if len(a) * len(b) > MOST_BITS and len(b) > 1:
        half = len(b) // 2
        cut = int((common_lengths(a, b[:half]) + common_lengths(a[::-1], b[:half - 1:-1])[::-1]).argmax())
        return _aligned(a[:cut], b[:half]) + [(i + cut, j + half) for i, j in _aligned(a[cut:], b[half:])]
    rows, i, j, found = growth(a, b), len(a), len(b), []
    while i and j:
        if rows[j - 1] >> (i - 1) & 1:
            i -= 1
        elif j > 1 and not rows[j - 2] >> (i - 1) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append((i, j))
    return found[::-1]


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page a fingerprint of each line outside articles, odd for open lines, and whether it has an article."""
    for batch in batches:
        prints, articles = [], []
        for html in batch["html"].to_pylist():
            lines = page_lines(html)
            articles.append(any(place == ARTICLE for place, _ in lines))
            prints.append([int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)
                           >> 1 << 1 | (place == OPEN) for place, text in lines if place != ARTICLE])
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("key", "host", "path")), pa.array(articles), pa.array(prints, pa.list_(pa.int64()))],
            ["key", "host", "path", "article", "lines"])


def _template(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of the open lines that both pages of a pair have, for each of the two."""
    for batch in batches:
        keys, gone = [], []
        for pair in batch.to_pylist():
            sides = [(pair["key" + s], pair["article" + s], pair["lines" + s]) for s in ("", "_next1")]
            shared = list(zip(*aligned(sides[0][2], sides[1][2]))) or [(), ()]
            shared = [[k for k in at if lines[k] & 1] for at, (_, _, lines) in zip(shared, sides)]
            if any(at and not article and len(at) == sum(x & 1 for x in lines) for at, (_, article, lines) in zip(shared, sides)):
                continue
            for at, (key, _, _) in zip(shared, sides):
                if at:
                    keys.append(key)
                    gone.append(at)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(gone, pa.list_(pa.int32()))], ["key", "gone"])


def template_lines(pages: DataFrame) -> DataFrame:
    """From ``key``, ``url`` and ``html``: the numbers (``gone``) of each page's lines, outside articles, that a neighbour has too."""
    host = F.lower(F.regexp_extract("url", "^[^:/?#]+://([^/?#]*)", 1))
    path = F.regexp_extract("url", "^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    found = pages.select("key", host.alias("host"), path.alias("path"), "html").where("host <> '' AND html IS NOT NULL")
    kinds = "key string, host string, path string, article boolean, lines array<bigint>"
    found = found.mapInArrow(_prints, kinds).dropDuplicates(["key"])
    placed = global_order(found, [F.col(c) for c in ("host", "path", "key")])
    pairs = following_values(placed, [], "position", ["key", "host", "article", "lines"], 1)
    pairs = pairs.where("host = host_next1").select(*(c + s for s in ("", "_next1") for c in ("key", "article", "lines")))
    gone = pairs.mapInArrow(_template, "key string, gone array<int>")
    return gone.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone"))


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The rows of ``pages`` with the page's main text as ``text`` in place of its html, a line per block.

    Character references are decoded and white space inside a line is one space.  A null or empty page, or one
    without an article's text, has the empty text.  Pages with a null or relative url have no neighbours, and only
    their markup counts.  Ids and urls may repeat; an old column ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    key = F.md5(F.concat_ws("\n", f"`{url}`", f"`{html}`"))
    gone = template_lines(pages.select(key.alias("key"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html")))
    rows = pages.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.col(f"`{html}`").alias("html"))
    rows = rows.join(checked_broadcast(materialize(gone, "template_lines")), "key", "left").drop("key")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, shared in zip(batch["html"].to_pylist(), batch["gone"].to_pylist()):
                lines, shared, outside = [], set(shared or ()), 0
                for place, text in page_lines(page or ""):
                    if place == ARTICLE or place == OPEN and outside not in shared:
                        lines.append(text)
                    outside += place != ARTICLE
                texts.append("\n".join(lines))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType())])
    return rows.mapInArrow(work, schema).select("row.*", "text")


def text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page and its length."""
    found = main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
