"""Extract the main text of web pages from their share of text and tags.

A streaming parser turns a page into lines, one for each block of text.  The ratio of text to tags in
each line is smoothed over its neighbours with a Gaussian and split into two clusters.  Regions of
the page in which dense lines lie are content; menus, notices and the like are left out by their markup,
unless an article or most of the page's text lies in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linkrank.llm.tables import read_table

_UNSEEN = {"script", "style", "noscript", "template", "head", "title", "svg", "math", "iframe", "object", "canvas", "audio", "video"}
_APART = {"nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog", "header"}
_BLOCKS = {
    "address", "article", "blockquote", "body", "br", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | _APART
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_REGIONS = {"article", "main"}
# Names in class, id and role that mark parts which aren't the article: every word of the name says so, or only
# describes a layout.  "related-posts" is one; "binary-search" and "with-sidebar" are not.
_MARK = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav\w*|newsletter|notice"
    r"|popup|promo\w*|related|replies|reply|share|sharing|sidebar|social|sponsor\w*|subscribe|widget|complementary|search)"
)
_LAYOUT = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|content|form|global|group|icons?|inner|items?|left|links?|list|main|media"
    r"|outer|page|panel|posts?|primary|right|secondary|section|site|slot|title|top|unit|wrap|wrapper|\d+)"
)
_MARKS = re.compile(rf"(?<!\S)(?:{_LAYOUT}[_-]+)*{_MARK}(?:[_-]+(?:{_MARK}|{_LAYOUT}))*(?!\S)", re.IGNORECASE)
# A marked part or form is content if it has this many characters and this share of the text around and in it.
_LARGE = 500
_MOST = 0.8
_SPACE = re.compile(r"\s+")

_KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)


@dataclass
class _Part:
    """A part of a page that may not be content, such as a menu or a form; the first one is the page itself."""

    parent: int
    firm: bool  # only an article in it makes it content
    outside: bool = True  # it doesn't lie in an article
    size: int = 0
    tags: int = 0
    articles: int = 0  # characters of articles in it


class PageLines(HTMLParser):
    """The lines of a page: (text, tags in it, region); region 0 is outside any article."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self._found: list[tuple[list[tuple[int, str]], int, int]] = []  # pieces of text with their parts, tags, region
        self._open: list[tuple[str, bool, int, int]] = []  # tag, and what held before it: unseen, region, part
        self._pieces: list[tuple[int, str]] = []
        self._tags = 0
        self._regions = 0
        self._parts = [_Part(0, False)]
        self._hidden, self._region, self._part = False, 0, 0
        self.feed(html)
        self.close()
        self._end_line()
        shown = self._content()
        self.lines: list[tuple[str, int, int]] = []
        for pieces, tags, region in self._found:
            text = _SPACE.sub(" ", "".join(x for part, x in pieces if shown[part])).strip()
            if text:
                self.lines.append((text, tags, region))

    def _content(self) -> list[bool]:
        """Which parts are content."""
        parts = self._parts
        for pieces, _, region in self._found:
            for part, text in pieces:
                size = len(text.strip())
                parts[part].size += size
                parts[part].articles += size if region else 0
        free = parts[0].articles
        for part in reversed(parts[1:]):
            above = parts[part.parent]
            above.size, above.tags, above.articles = above.size + part.size, above.tags + part.tags, above.articles + part.articles
        shown = [True]
        for part in parts[1:]:
            above = parts[part.parent]
            holds = part.outside and part.articles > free
            dense = part.size * above.tags >= above.size * part.tags
            large = not part.firm and part.size >= _LARGE and part.size >= _MOST * above.size and dense
            shown.append(shown[part.parent] and (holds or large))
        return shown

    def _end_line(self) -> None:
        if self._pieces:
            self._found.append((self._pieces, self._tags, self._region))
        self._pieces, self._tags = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCKS:
            self._end_line()
        self._tags += 1
        self._parts[self._part].tags += 1
        if tag in _VOID:
            return
        if tag in _BLOCKS and self._open and self._open[-1][0] == "p":
            self._close(len(self._open) - 1)  # a block ends an open paragraph
        inside = self._region > 0
        hidden = tag in _UNSEEN
        apart = tag in _APART and not (tag == "header" and inside)
        marked = False
        for name, value in attrs:
            if name in ("class", "id", "role") and value and tag not in ("html", "body", *_REGIONS) and _MARKS.search(value):
                marked = True
            elif name == "hidden" or (name == "aria-hidden" and value == "true"):
                hidden = True
        region, part = self._region, self._part
        if tag in _REGIONS and not inside:
            self._regions += 1
            region = self._regions
        if apart or marked:
            self._parts.append(_Part(part, apart and tag != "form", outside=not inside))
            part = len(self._parts) - 1
        if hidden or apart or marked or tag in _BLOCKS:
            self._open.append((tag, self._hidden, self._region, self._part))
            self._hidden, self._region, self._part = self._hidden or hidden, region, part

    def _close(self, at: int) -> None:
        _, self._hidden, self._region, self._part = self._open[at]
        del self._open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
        self._tags += 1
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._close(at)
                break
            if self._open[at][0] in _REGIONS and tag not in ("body", "html", "main", "article"):
                break  # a stray end tag doesn't reach out of an article

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._pieces.append((self._part, data))


def dense_lines(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Which lines belong to the cluster with more text for each tag."""
    ratio = np.array([len(text) / max(1, tags) for text, tags, _ in lines], float)
    weight = np.convolve(np.ones(len(ratio)), _KERNEL, "full")[2:-2]
    smooth = np.convolve(ratio, _KERNEL, "full")[2:-2] / weight
    middle = smooth.mean()
    for _ in range(20):
        upper = smooth >= middle
        if upper.all():
            break
        middle, before = (smooth[upper].mean() + smooth[~upper].mean()) / 2, middle
        if middle == before:
            break
    return smooth >= middle


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space; empty if there is none."""
    if not html:
        return ""
    lines = PageLines(html).lines
    if not lines:
        return ""
    dense, regions = dense_lines(lines), np.array([r for _, _, r in lines])
    chosen = set(regions[dense & (regions > 0)].tolist())
    if chosen:
        keep = [r in chosen for r in regions]
    elif (regions > 0).any():
        keep = regions > 0
    else:
        begin, end = np.flatnonzero(dense)[[0, -1]]
        keep = [begin <= i <= end for i in range(len(lines))]
    return " ".join(text for (text, _, _), k in zip(lines, keep) if k)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column text, the main text of each row's html.

    A null or empty page, or one without text, gives an empty text.  An existing column text is
    replaced and other columns stay.
    """
    pages = pages.drop("text")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return pages.mapInArrow(compute, StructType([*pages.schema.fields, StructField("text", StringType())]))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
