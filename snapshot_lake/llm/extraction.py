"""Main text of web pages by text-to-tag ratios.

A page is read once as a stream of parser events and cut into lines, one for
each block of text. A line's ratio is its length over the tags in it. Ratios
are smoothed along the page with a Gaussian, and a threshold splits the lines
into a content and a clutter cluster. The content lines choose the part of the
page that hold the article, and every line of those parts is returned, so short
paragraphs between long ones are kept. Parts that the page marks as an article
are taken if they hold most of the content.

Lines inside elements that name themselves as clutter (menus, footers, forms,
adverts, comments and the like) never count. Null or empty pages, and pages
without text, give an empty string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that can hold an article.
REGIONS = frozenset("article body div html main section table td".split())
# Elements whose text is never part of an article.
CLUTTER = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object option script select style svg "
    "template textarea title video audio".split()
)
# Elements that can stand in a head; any other one ends a head left open.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# Words in class, id or role that mark an element as clutter.
CLUTTER_NAMES = frozenset(
    "ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pagination popup promo promotion recommended related replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a new one of the same group closes when left open.
CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Clusters whose ratios differ by less than this factor are both content.
ONE_CLUSTER = 3

_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[a-z]+")


class _Lines(HTMLParser):
    """Collects (text, tags in it, numbers of the enclosing regions, whether it is a heading)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...], bool]] = []
        self.articles: set[int] = set()
        self.pages: set[int] = {0}  # regions that hold the whole page
        self._open: list[tuple[str, bool, tuple[int, ...], bool]] = [("", False, (0,), False)]
        self._text: list[str] = []
        self._tags = 0
        self._regions = 0

    def flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            self.lines.append((text, self._tags, self._open[-1][2], any(t in HEADINGS for t, *_ in self._open[-4:])))
        self._text, self._tags = [], 0

    def _is_clutter(self, tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
        if tag in CLUTTER or tag == "header" and not in_article:
            return True
        if tag in ("html", "body", "main", "article") or tag in HEADINGS:
            return False
        for name, value in attrs:
            if name == "hidden":
                return True
            if name in ("class", "id", "role") and value:
                for one in value.lower().split():
                    words = _NAME.findall(one)
                    if CLUTTER_NAMES.intersection(words) and not {"has", "with", "no", "without"}.intersection(words):
                        return True
        return False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Passes over ``<![...]>``, whatever it names; one that never ends is text."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self._open[-1][0] == "head" and tag not in IN_HEAD:
            self._close("head")
        if tag in BLOCKS:
            self.flush()
            if self._open[-1][0] == "p" or any(t == "p" for t, *_ in self._open[-4:]):
                self._close("p", BLOCKS - {"p"})
            for sibling in CLOSED_BY_SIBLING.get(tag, ()):
                self._close(sibling, {"ul", "ol", "dl", "table", "tr"} - {sibling})
        self._tags += 1
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
            return
        _, clutter, regions, in_article = self._open[-1]
        clutter = clutter or self._is_clutter(tag, attrs, in_article)
        if tag in REGIONS:
            self._regions += 1
            regions = (*regions, self._regions)
            if tag in ("html", "body"):
                self.pages.add(self._regions)
            if tag in ("article", "main") and not clutter:
                in_article = True
                self.articles.add(self._regions)
        self._open.append((tag, clutter, regions, in_article))

    def _close(self, tag: str, within: frozenset[str] | set[str] = frozenset()) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                return
            if self._open[k][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self._tags += 1
        if tag not in VOID:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and data.strip():
            self._close("head")
        if not self._open[-1][1]:
            self._text.append(data)


def content_lines(lengths: np.ndarray, tags: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to the content cluster of the smoothed ratios."""
    ratios = np.log1p(lengths / np.maximum(tags, 1))
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth, weight = (np.convolve(x, kernel, "full")[reach : reach + len(ratios)] for x in (ratios, np.ones(len(ratios))))
    smooth /= weight
    cut = smooth.mean()
    for _ in range(20):  # the threshold half-way between the two clusters' means
        high = smooth >= cut
        if high.all() or not high.any():
            break
        means = smooth[high].mean(), smooth[~high].mean()
        if means[0] - means[1] < np.log(ONE_CLUSTER):
            return np.ones(len(ratios), bool)
        if sum(means) / 2 == cut:
            break
        cut = sum(means) / 2
    return smooth >= min(cut, smooth.max())


def unmarked_lines(regions: list[tuple[int, ...]], headings: list[bool], chosen: np.ndarray, pages: set[int]) -> np.ndarray:
    """Which lines belong to the article of a page that marks none.

    ``chosen`` are the numbers of the content lines. The innermost region that
    holds them all is returned whole. If that is the page itself, the regions in
    it before the first and after the last one with content lines are left out,
    but for headings right before the first."""
    around = regions[chosen[0]]
    for k in chosen:
        around = tuple(a for a, b in zip(around, regions[k]) if a == b)
    depth = len(around)
    taken = np.array([r[:depth] == around for r in regions])
    if around[-1] in pages:
        parts = [r[depth] if len(r) > depth else 0 for r in regions]
        first, last = int(chosen[0]), int(chosen[-1])
        while first and parts[first] and taken[first - 1] and parts[first - 1] == parts[first]:
            first -= 1
        while last + 1 < len(parts) and parts[last] and taken[last + 1] and parts[last + 1] == parts[last]:
            last += 1
        while first and headings[first - 1]:
            first -= 1
        place = np.arange(len(parts))
        taken &= (place >= first) & (place <= last) | (np.array(parts) == 0)
    return taken


def main_text(html: str | None) -> str:
    """The article of a page, one line for each of its blocks.

    It is made of the elements that the page marks as an article and that hold
    content lines. If they hold less than half of the text in content lines, or
    the page has no such marks, it is made of all regions with content lines."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    if not parser.lines:
        return ""
    texts, tags, regions, headings = map(list, zip(*parser.lines))
    lengths = np.array([len(t) for t in texts])
    chosen = np.flatnonzero(content_lines(lengths, np.array(tags)))
    marked = [parser.articles.intersection(regions[k]) for k in chosen]
    if 2 * sum(lengths[k] for k, m in zip(chosen, marked) if m) >= lengths[chosen].sum():
        articles = set().union(*marked)
        taken = [bool(articles.intersection(r)) for r in regions]
    else:
        taken = unmarked_lines(regions, headings, chosen, parser.pages)
    return "\n".join(text for text, t in zip(texts, taken) if t)


def _texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text)


def main_text_column(html: Column) -> Column:
    """The main text of a column of pages."""
    return F.pandas_udf(_texts, "string")(html)
