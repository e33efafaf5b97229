"""The main text of web pages: lines with much text and few tags, found by their smoothed text-to-tag ratio.

A page is read once as a stream of parser events. Every block of text is a line with its number of characters and
tags. The ratios of both are smoothed over neighbouring lines, so that a short paragraph amid long ones counts as
they do, and lines above one standard deviation form the clusters of content. The text is that of the article or of
the regions which hold these clusters.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tables import read_table

SMOOTHING = 1.0
REACH = 2
# A line is a list of links, not text, if over this share of its characters are in links.
MOST_LINKED = 0.6

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody
    tfoot thead tr td th ul caption""".split())
SPACES = frozenset({"br", "img"})
REGIONS = frozenset({"html", "body", "main", "article", "section", "div", "td", "th", "center", "blockquote", "header"})
SKIPPED = frozenset("""head script style noscript template nav aside footer form button select textarea menu dialog
    iframe object svg canvas audio video search""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that may stay open ends where one of these starts.
ENDS_AT = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
           "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "a": {"a"}, "head": {"body"}}

# Words in an element's class names, id or role that tell what isn't part of the article.
OTHER_PARTS = re.compile(r"""(?x)
    (?!(?:has|no|with|without|is|hide|show)[-_])(?:[a-z0-9]+[-_]+)*
    (?:ads?|adverts?|advertisements?|adsense|adslot|sponsor(?:ed|s)?|promos?|promoted|promotion|banners?
    |nav|navbar|navigation|menus?|breadcrumbs?|pagination|pager|toolbar|masthead|topbar
    |footer|contentinfo|copyright|colophon|sidebars?|complementary|widgets?|related|recommended|recommendations
    |cookies?|consent|gdpr|notices?|alerts?|popups?|modal|overlay|newsletter|subscribe|subscription|signup|login|paywall
    |comments?|commentlist|disqus|respond|replies|reply|share|sharing|social|search|searchbox|form)
    (?:[-_]+(?:[a-z0-9]+))*""")
TAG_START = re.compile(r"<[A-Za-z/!?]")
SITE_HEADER = re.compile(r"(?:site|page|top|main|global)[-_]?header|header")


class Line(NamedTuple):
    """A block's text, its characters in links, the tags since the last line, and where it stands.

    ``region`` is the innermost section or division around it, ``article`` the outermost element marked as an article
    (0: none).
    """

    text: str
    linked: int
    tags: int
    tag: str
    region: int
    article: int


class _Element(NamedTuple):
    tag: str
    skipped: bool
    region: int
    article: int


def _is_other_part(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element holds something beside the article: a menu, an advert, comments, hidden text."""
    if tag in SKIPPED or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if tag in ("html", "body", "main") or attributes.get("role") in ("main", "article"):
        return False
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role")))).lower().split()
    if not in_article and (tag == "header" or any(map(SITE_HEADER.fullmatch, names))):
        return True
    return any(map(OTHER_PARTS.fullmatch, names))


class PageLines(HTMLParser):
    """Collects the ``lines`` of a page from the parser's events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_Element("", False, 0, 0)]
        self._count: Counter[str] = Counter()
        self._skipping = 0
        self._links = 0
        self._parts: list[str] = []
        self._linked = 0
        self._tags = 0
        self._tag = ""
        self._n_regions = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            around = self._open[-1]
            self.lines.append(Line(text, self._linked, self._tags, self._tag, around.region, around.article))
            self._tags = 0
        self._parts, self._linked, self._tag = [], 0, ""

    def _close(self) -> None:
        element = self._open.pop()
        self._count[element.tag] -= 1
        self._skipping -= element.skipped
        self._links -= element.tag == "a"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self._end_line()
            self._tag = tag
        elif tag in SPACES:
            self._parts.append(" ")
        if tag in VOID:
            return
        while tag in ENDS_AT.get(self._open[-1].tag, ()):
            self._close()
        around = self._open[-1]
        skipped = _is_other_part(tag, dict(attrs), bool(self._count["article"] or self._count["main"]))
        if tag not in BLOCKS and tag != "a" and not skipped:
            return
        region, article = around.region, around.article
        if tag in REGIONS:
            self._n_regions += 1
            region = self._n_regions
        if tag == "article" and not self._count["article"] or tag == "main" and not article:
            article = region
        self._open.append(_Element(tag, skipped, region, article))
        self._count[tag] += 1
        self._skipping += skipped
        self._links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self._end_line()
        if not self._count[tag]:
            return
        # The end of a block closes all that is left open in it; that of an inline element reaches no further than
        # the block around it.
        depth = len(self._open) - 1
        while self._open[depth].tag != tag:
            if tag not in BLOCKS and self._open[depth].tag in BLOCKS:
                return
            depth -= 1
        while len(self._open) > depth:
            self._close()

    def handle_data(self, data: str) -> None:
        if not self._skipping:
            self._parts.append(data)
            if self._links:
                self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def text_to_tag_ratios(lines: list[Line]) -> np.ndarray:
    """Characters outside links for each tag of a line."""
    return np.array([max(0, len(line.text) - line.linked) / max(1, line.tags) for line in lines])


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Each ratio averaged with its neighbours', which weigh less the farther away they are (a Gaussian)."""
    kernel = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / SMOOTHING) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)[REACH:-REACH]
    return np.convolve(ratios, kernel)[REACH:-REACH] / weights


def main_lines(lines: list[Line]) -> list[Line]:
    """The lines of the content.

    On a page with marked articles, these are all lines of the one that holds most of the clusters. Elsewhere they are
    the clusters' lines, with shorter ones between them or in the same region.
    """
    if not lines:
        return []
    ratios = text_to_tag_ratios(lines)
    smooth = smoothed(ratios)
    content = smooth >= smooth.std()
    weight: Counter[int] = Counter()
    for line, inside in zip(lines, content):
        if line.article:
            weight[line.article] += len(line.text) * int(inside)
    if weight:
        best = max(weight, key=weight.__getitem__)
        return [line for line in lines if line.article == best]
    strong = np.flatnonzero(content & (ratios >= smooth.std()))
    if not len(strong):
        strong = np.flatnonzero(content)
    held = {lines[i].region for i in strong}
    return [line for i, line in enumerate(lines) if line.linked <= MOST_LINKED * len(line.text)
            and (line.region in held or line.tag == "h1" or content[i] and strong[0] < i < strong[-1])]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks on lines of their own; empty if there is none.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments. Character
    references are decoded and white space inside a block is one blank. Broken markup is read as far as it goes.
    """
    html, page = html or "", PageLines()
    # A tag or comment that the page's end cuts off isn't text. The parser would try it again from each of its "<".
    cut_off = TAG_START.search(html, html.rfind(">") + 1)
    page.feed(html[:cut_off.start()] if cut_off else html)
    page.close()
    return "\n".join(line.text for line in main_lines(page.lines))


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """The rows of ``pages`` with the main text of their ``html``; a column called ``name`` is replaced.

    A null or empty page has an empty text; repeated rows get equal texts; an empty table gives an empty one.
    """
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return pages.withColumn(name, extract("html"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
