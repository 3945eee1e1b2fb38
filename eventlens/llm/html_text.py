"""Main text of web pages from parser events and text density.

A page is read as a stream of parser events into lines of text. Lines dense in
text and poor in tags, after smoothing over their neighbours, mark the content
region. An element whose name sounds like page furniture is left out, unless it
holds that region. The article is the ``article`` or ``main`` element around the
region; without one, it is all of the page except furniture and menus.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html li main nav ol p pre section summary table tr ul".split())
#: Elements that can hold other lines; they are the candidates for the content region.
CONTAINERS = frozenset("article aside body div footer form header main nav section table ul ol dl".split())
#: Elements that never hold article text.
SKIPPED = frozenset(
    "aside button footer head iframe nav noscript object script select style svg template textarea".split())
#: Words in class, id or role that name page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer discussion disqus footer gdpr menu modal nav navbar navigation newsletter "
    "notice notification popup promo promotion related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that may stand in a page's head; any other one ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements whose inside neither closes nor sees what is open around them.
SCOPES = frozenset("button caption html object table td template th".split())
_ITEM_SCOPES = (BLOCKS | SCOPES) - frozenset("address dd div dt li p".split())
_TABLE = frozenset(["table"])
#: For start tags: the open elements that they end, and the elements beyond which they do not reach.
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), _ITEM_SCOPES),
    **dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), _ITEM_SCOPES)),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), _TABLE)),
    "tr": (frozenset(["tr"]), _TABLE),
    **dict.fromkeys(("tbody", "tfoot", "thead"), (frozenset(["tbody", "tfoot", "thead"]), _TABLE)),
}


class Line(NamedTuple):
    """A line of text, its tags, its number of links if it has no other words (else 0), and the element around it."""

    text: str
    tags: int
    links: int
    element: int


class _Lines(HTMLParser):
    """Collects the lines of a page and the elements that can hold them.

    Elements are numbered as they open, after the one around them (``parents``;
    0 is the page). ``furniture`` tells which ones are named like page furniture.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.names, self.parents, self.furniture = [""], [0], [False]
        self.titled: set[int] = set()  # articles with a heading of the first level
        self._open: list[tuple[str, int]] = []  # with the innermost numbered element
        self._counts: dict[str, int] = {}
        self._skipped: int | None = None  # how many elements are open around the one being skipped
        self._text: list[str] = []
        self._tags = self._links = 0
        self._has_words = False  # outside of links

    @property
    def _element(self) -> int:
        return self._open[-1][1] if self._open else 0

    def _push(self, tag: str, element: int) -> None:
        self._open.append((tag, element))
        self._counts[tag] = self._counts.get(tag, 0) + 1

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(Line(text, self._tags, 0 if self._has_words else self._links, self._element))
        self._text, self._tags, self._links, self._has_words = [], 0, 0, False

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag == "form":
            return True
        names = {word for key, value in attrs if key in ("class", "id", "role") and value
                 for word in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower())}
        if tag in ("html", "body", "main") or (tag == "article" and "comment" not in names):
            return False
        in_article = self._counts.get("article") or self._counts.get("main")
        return bool(names & FURNITURE) or (not in_article and (tag == "header" or "header" in names))

    def _close(self, names: frozenset[str], scopes: frozenset[str]) -> None:
        """End the innermost open element of these names, with all in it, unless one of ``scopes`` is in between."""
        for name in names:
            if self._counts.get(name):
                break
        else:
            return
        for depth in reversed(range(len(self._open))):
            tag = self._open[depth][0]
            if tag in names:
                if self._open[-1][1] != (self._open[depth - 1][1] if depth else 0):
                    self._end_line()
                for name, _ in self._open[depth:]:
                    self._counts[name] -= 1
                del self._open[depth:]
                if self._skipped is not None and depth <= self._skipped:
                    self._skipped = None
                return
            if tag in scopes:
                return

    def _close_implied(self, tag: str) -> None:
        """End what HTML ends at this start tag without an end tag."""
        if tag == "body" or (tag not in HEAD and self._open and self._open[-1][0] == "head"):
            self._close(frozenset(["head"]), frozenset())
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self._close(frozenset(["p"]), SCOPES)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped is None and tag in BLOCKS:
            self._end_line()
        self._close_implied(tag)
        if self._skipped is not None:
            if tag not in VOID:
                self._push(tag, self._element)
            return
        if tag == "br" or tag in ("td", "th"):
            self._text.append(" ")
        self._tags += 1
        self._links += tag == "a"
        if tag == "h1":
            element = self._element
            while element:
                self.titled.add(element)
                element = self.parents[element]
        if tag in VOID:
            return
        furniture = tag not in SKIPPED and self._is_furniture(tag, attrs)
        if tag in SKIPPED or furniture:
            self._end_line()
        if tag in SKIPPED:
            self._skipped = len(self._open)
        elif furniture or tag in CONTAINERS:
            self.names.append(tag)
            self.parents.append(self._element)
            self.furniture.append(furniture)
            self._push(tag, len(self.names) - 1)
            return
        self._push(tag, self._element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and self._skipped is None:
            self._end_line()
        if tag not in ("body", "html"):  # what follows these still belongs to the body
            # An inline element's end tag does not reach out of a block.
            self._close(frozenset([tag]), SCOPES if tag in BLOCKS or tag in SCOPES else BLOCKS | SCOPES)

    def handle_data(self, data: str) -> None:
        if self._skipped is None:
            self._text.append(data)
            if not self._has_words and not self._counts.get("a"):
                self._has_words = any(map(str.isalnum, data))

    def close(self) -> None:
        super().close()
        self._end_line()


def dense_lines(lengths: list[int], tags: list[int]) -> np.ndarray:
    """Which lines belong to the dense cluster of smoothed text-to-tag ratios."""
    ratio = np.log1p(np.array(lengths) / np.maximum(1, tags))
    kernel = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    padded = np.pad(ratio, 2, mode="edge")
    smooth = np.convolve(padded, kernel / kernel.sum(), mode="valid")
    threshold = (smooth.min() + smooth.max()) / 2
    for _ in range(20):  # two means in one dimension settle within a few steps
        low, high = smooth[smooth < threshold], smooth[smooth >= threshold]
        if not len(low) or not len(high):
            break
        threshold = (low.sum() / len(low) + high.sum() / len(high)) / 2
    return smooth >= threshold


def _menu_lines(lines: list[Line]) -> list[bool]:
    """Which lines belong to a stretch of lines with two or more links and no other words."""
    out: list[bool] = []
    for linked, stretch in groupby(lines, lambda line: line.links > 0):
        counts = [line.links for line in stretch]
        out += [linked and sum(counts) >= 2] * len(counts)
    return out


def _sums(elements: list[int], values: list[int], parents: list[int]) -> list[int]:
    """The sum of the values within each element; those of the whole page at 0."""
    held = [0] * len(parents)
    for element, value in zip(elements, values):
        held[element] += value
    for element in range(len(parents) - 1, 0, -1):
        held[parents[element]] += held[element]
    return held


def _dense_text(lines: list[Line], parents: list[int]) -> list[int]:
    """The characters of dense lines within each element."""
    sizes = [len(x.text) for x in lines]
    dense = dense_lines(sizes, [x.tags for x in lines])
    return _sums([x.element for x in lines], [n * d for n, d in zip(sizes, dense.tolist())], parents)


def _inside(marked: list[bool], parents: list[int]) -> list[bool]:
    """Which elements are marked themselves or lie in one that is."""
    out = list(marked)
    for element in range(1, len(parents)):
        out[element] |= out[parents[element]]
    return out


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none.

    The content region is the innermost element with nine tenths of the dense
    text. Elements named like page furniture are left out. Where no ``article`` or
    ``main`` remains, one with several lines that holds nine tenths of the dense
    text itself stays: it wraps the content. The outermost
    ``article`` or ``main`` element around the region is the article, with the
    lines right before it if they have its title. Where there is none, a title,
    lead or last paragraph may stand beside the region, so that every line counts
    except menus outside of the region.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines, parents = parser.lines, parser.parents
    if not lines:
        return ""
    left_out = _inside(parser.furniture, parents)
    in_article = _inside([name in ("article", "main") for name in parser.names], parents)
    if not any(in_article[x.element] and not left_out[x.element] for x in lines):
        held, counts = _dense_text(lines, parents), _sums([x.element for x in lines], [1] * len(lines), parents)
        left_out = _inside([f and (10 * n < 9 * held[0] or counts[e] < 2)
                            for e, (f, n) in enumerate(zip(parser.furniture, held))], parents)
    lines = [line for line in lines if not left_out[line.element]]
    if not lines:
        return ""
    held = _dense_text(lines, parents)
    region = max(e for e, n in enumerate(held) if 10 * n >= 9 * held[0])
    article, element = None, region
    while element:
        article = element if parser.names[element] in ("article", "main") else article
        element = parents[element]
    menus = _menu_lines(lines)
    within = _inside([e == (region if article is None else article) for e in range(len(parents))], parents)
    if article is None:
        return "\n".join(x.text for x, menu in zip(lines, menus) if within[x.element] or not menu)
    first = next(i for i, x in enumerate(lines) if within[x.element])
    before = first
    if article not in parser.titled:
        while before and lines[before - 1].element == parents[article] and not menus[before - 1]:
            before -= 1
    return "\n".join(x.text for i, x in enumerate(lines) if within[x.element] or before <= i < first)


@F.pandas_udf(T.StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages (page_id, url, html, ...)``.

    A null or empty page has an empty text; broken markup is read as far as it goes.
    """
    return (pages.select("page_id", "url", _main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
