"""Main text of web pages.

A page is read as a stream of parser events. Each block element's text forms a line, with
the number of tags inside it. Prose has many characters a tag, menus and link lists few.
The ratios are smoothed along the page with a Gaussian, and a threshold between the two
clusters of ratios marks the content; where the clusters are not clearly apart, all is content.
Lines that are prose by their own ratio count too, however long others are. The text is
all that the smallest element around the marked lines holds, so that short paragraphs stay;
only parts of it that are mere lists of links are left out.

Elements that never hold the article (menus, headers and footers of the page, sidebars,
notices, adverts, forms, scripts, styles, reader comments) are skipped by their tag, role or
class. If the page names its article or main part, only lines in it are considered, and every
article with a marked line is kept whole.

Odd input: a NULL or empty page has empty text, as has a page without any text. Unclosed and
stray tags are tolerated. Text is never cut.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import read_table

# Tags whose text starts and ends a line of its own.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol "
    "optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
SKIPPED_TAGS = frozenset(
    "script style noscript template head title nav aside footer form button select textarea "
    "iframe svg canvas object audio video dialog menu search".split())
SKIPPED_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu menubar "
    "form toolbar".split())
# Words of class and id names that mark other parts than the article.
SKIPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promoted promotion "
    "banner cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe "
    "subscription signup login nav navbar navigation menu breadcrumb breadcrumbs sidebar sidebars "
    "footer header masthead comment comments disqus respond replies reply related recommended "
    "share sharing social toolbar pagination pager widget skip".split())
# Words that may stand beside these in a name, as in `ad-slot`. Any other, as in `social-history`,
# tells that the name means a part of the text.
STRUCTURE_NAMES = frozenset(
    "area bar block bottom box button buttons container content form grid group holder inner item "
    "items left link links list main message outer page panel post posts right row section site "
    "slot space text thread title top unit user users wrap wrapper".split())
_COMMENT_NAMES = frozenset(["comment", "comments", "reply"])
ARTICLE_TAGS = frozenset(["article", "main"])
# An open tag of the first kind ends where one of the second begins.
CLOSED_BY = {
    "p": BLOCK_TAGS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]), "option": frozenset(["option", "optgroup"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"])}
# Elements that hold a part of the page; lists and tables belong to the part around them.
REGION_TAGS = frozenset(["body", "div", "section", "details"])
SMOOTHING = 1.0
# Clusters of log ratios are clearly apart when their means differ by a factor of four.
APART = float(np.log(4))
# Characters a tag from which a line without many links is prose.
PROSE = 30

_WHITE_SPACE = re.compile(r"\s+")
_NAME_PARTS = re.compile(r"[a-z]+")
# `with-sidebar` names what is beside an element, not the element.
_BESIDE = frozenset(["has", "with", "no", "without"])


@dataclass
class Line:
    """A block's text, the tags inside it, and the elements around it."""

    parts: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0
    region: int = 0
    article: bool = False


@dataclass
class _Open:
    """An open element: ``block`` is the innermost block's tag, ``region`` the part of the page it
    is in, and ``place`` the article or else the part that its lines belong to."""

    tag: str
    skipped: bool
    article: bool
    region: int
    link: bool
    block: str
    place: int


class LineReader(HTMLParser):
    """Collects the lines of one page from parser events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.stack = [_Open("", False, False, 0, False, "", 0)]
        self.open_tags: Counter[str] = Counter()
        # The part of the page around each part; a part has a higher number than those around it.
        self.around = {0: 0}
        self.count = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        while tag in CLOSED_BY.get(self.stack[-1].block, ()):
            self._close(self.stack[-1].block)
        top = self.stack[-1]
        if tag in VOID_TAGS:
            if tag == "br" or tag in BLOCK_TAGS:
                self.handle_data(" ")
            self.fresh |= tag in BLOCK_TAGS
            return
        self.count += 1
        article = top.article or tag in ARTICLE_TAGS
        skipped = top.skipped or _is_skipped(tag, attrs, top.article)
        region = self.count if tag in REGION_TAGS else top.region
        if region == self.count:
            self.around[region] = top.region
        place = top.place
        if tag in ARTICLE_TAGS:
            place = self.count
        elif tag in BLOCK_TAGS and not top.article:
            place = top.region if tag in REGION_TAGS else region
        self.stack.append(_Open(tag, skipped, article, region, top.link or tag == "a",
                                tag if tag in BLOCK_TAGS else top.block, place))
        self.open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self.fresh = True
        elif self.lines and not self.fresh:
            self.lines[-1].tags += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        top = self.stack[-1]
        if top.skipped:
            return
        if self.fresh:
            if not data.strip():
                return
            self.lines.append(Line(region=top.place, article=top.article))
            self.fresh = False
        self.lines[-1].parts.append(data)
        if top.link:
            self.lines[-1].linked += len(data.strip())

    def _close(self, tag: str) -> None:
        while True:
            closed = self.stack.pop()
            self.open_tags[closed.tag] -= 1
            self.fresh |= closed.tag in BLOCK_TAGS
            if closed.tag == tag:
                return


def _is_skipped(tag: str, attrs: list, in_article: bool) -> bool:
    if tag in SKIPPED_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main"):
        return False
    given = {k: (v or "").lower() for k, v in attrs}
    if "hidden" in given or given.get("aria-hidden") == "true" or given.get("role") in SKIPPED_ROLES:
        return True
    marks = _COMMENT_NAMES if tag == "article" and not in_article else SKIPPED_NAMES
    names = f"{given.get('class', '')} {given.get('id', '')}".split()
    parts = (_NAME_PARTS.findall(n) for n in names)
    return any(p[:1] and p[0] not in _BESIDE and not marks.isdisjoint(p)
               and STRUCTURE_NAMES.union(SKIPPED_NAMES).issuperset(p) for p in parts)


def smooth(values: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian smoothing; the ends repeat their value."""
    reach = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), "valid")


def split_threshold(values: np.ndarray, steps: int = 20) -> float:
    """The middle between the means of the lower and the higher values (two-means)."""
    cut = float(values.mean())
    for _ in range(steps):
        low, high = values[values <= cut], values[values > cut]
        if not len(high):
            return cut
        cut, before = (low.mean() + high.mean()) / 2, cut
        if abs(cut - before) < 1e-9:
            break
    return float(cut)


def _content(lines: list[Line], sizes: np.ndarray, ratio: np.ndarray,
             around: dict[int, int]) -> set[int]:
    """The regions of a page without a named article that hold its text."""
    linked = np.array([x.linked for x in lines]) > sizes / 2
    cut = split_threshold(ratio)
    dense = ratio >= cut
    if dense.all() or ratio[dense].mean() - ratio[~dense].mean() < APART:
        dense[:] = True
    dense |= sizes / np.array([x.tags for x in lines]) >= PROSE
    if not linked.all():
        dense &= ~linked
    region = np.array([x.region for x in lines])
    first, last = int(region[dense].min(initial=region.max())), int(region[dense].max(initial=0))
    while first != last:
        first, last = min(first, last), around[max(first, last)]
    inside = {first}
    for part in sorted(around):
        if around[part] in inside:
            inside.add(part)
    return inside & set(region[dense | ~linked].tolist())


def main_text(html: str | None) -> str:
    """The article's text: one line for each block, white space inside it as one blank."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    lines = reader.lines
    if any(x.article for x in lines):
        lines = [x for x in lines if x.article]
    texts = [_WHITE_SPACE.sub(" ", "".join(x.parts)).strip() for x in lines]
    kept = [(x, t) for x, t in zip(lines, texts) if t]
    if not kept:
        return ""
    ratio = np.log1p(smooth(np.array([len(t) / x.tags for x, t in kept], float)))
    if kept[0][0].article:
        # Articles that are not dense are teasers if they hold lines of links, else short texts.
        dense = ratio >= split_threshold(ratio)
        teasers = {x.region for x, t in kept if x.linked > len(t) / 2}
        regions = {x.region for (x, _), d in zip(kept, dense) if d or x.region not in teasers}
    else:
        regions = _content([x for x, _ in kept], np.array([len(t) for _, t in kept]), ratio,
                           reader.around)
    return "\n".join(t for x, t in kept if x.region in regions)


def page_text(html: Column | str) -> Column:
    """The main text of each page of a column."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return texts(F.col(html) if isinstance(html, str) else html)


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = read_table(spark, source_dir, "pages")
    found = pages.select("page_id", "url", page_text("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
