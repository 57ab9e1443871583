"""Main text of web pages from parser events and text-to-tag ratios.

The parser streams a page into blocks (paragraphs, headings, list items and the like). A block's ratio is
its text length over its number of tags; ratios are smoothed with a Gaussian window and split into content
and clutter by a threshold. The innermost element that holds nearly all content blocks is the
content region. An article or main element is never divided, and a list, quotation or figure is no region by itself,
so the text beside a long part stays. Where the region is a plain div, so do the paragraphs and headings that stand
beside it in the divs around it. The text is returned whole, short paragraphs included, except for parts
that the markup itself declares to be menus, adverts, comments and so on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INVISIBLE = {"head", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "math", "select", "textarea", "button"}
CLUTTER = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
REGIONS = {"html", "body", "main", "article", "section", "div", "td", "table", "ul", "ol", "dl", "blockquote", "figure"} | CLUTTER
BLOCKS = REGIONS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "tr", "th", "caption", "figcaption", "hr", "address", "details", "summary", "fieldset"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Parts of a text that are no content region by themselves.
INNER = {"ul", "ol", "dl", "blockquote", "figure"}
#: Names in a class, id or role that declare an element to be clutter.
CLUTTER_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "promoted", "related", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Words that may stand beside them in one name, as in ``ad-box``; any other word gives the name another meaning.
PART_NAMES = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form", "frame", "group", "icons", "inner", "item",
    "items", "left", "link", "links", "list", "main", "outer", "page", "panel", "post", "posts", "primary", "reader", "right", "secondary", "section",
    "site", "slot", "text", "top", "unit", "user", "wrap", "wrapper",
}
#: Elements that a new one ends when their own end tags are missing.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "th": ("th",), "tr": ("th", "tr")}
#: Share of the content blocks' text that the content region must hold.
REGION_SHARE = 0.9


def declares_clutter(attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether a class, id or role as a whole names clutter: ``ad-box`` does, ``notice-period`` does not."""
    known = CLUTTER_NAMES - {"header"} if in_article else CLUTTER_NAMES
    for attribute, value in attrs:
        if attribute in ("class", "id", "role"):
            for name in (value or "").split():
                words = {w.lower() for w in re.findall(r"[^\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name))}
                if words & known and words <= known | PART_NAMES:
                    return True
    return False


class Element(NamedTuple):
    """An open element. Inline ones and paragraphs are only kept while they hide their text."""

    key: str | tuple[int, str]
    container: str
    depth: int
    region: int
    hidden: bool
    in_article: bool


class BlockParser(HTMLParser):
    """Collects blocks of (text parts, tags, region) and the tree of regions; the whole page is region 0."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", "", 0, 0, False, False)]
        self.held: Counter[str | tuple[int, str]] = Counter()
        self.parents, self.tags = [0], [""]
        self.blocks: list[tuple[list[str], list[int], int]] = []
        self._new_block()

    def _new_block(self) -> None:
        self.blocks.append(([], [0], self.open[-1].region))

    def _close(self, key: str | tuple[int, str]) -> None:
        """End the last open element of this key and all inside it; nothing if there is none."""
        while self.held[key]:
            last = self.open.pop()
            self.held[last.key] -= 1
            if last.key == key:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.blocks[-1][1][0] += 1
        if tag == "br":
            self.handle_data(" ")
        if tag == "body" or (tag in BLOCKS and self.open[-1].key == "head"):
            self._close("head")
        if tag in BLOCKS:
            self._close((self.open[-1].depth, "p"))
        for sibling in ENDED_BY.get(tag, ()):
            self._close((self.open[-1].depth, sibling))
        if tag in ("td", "th", "tr") and self.open[-1].container == "td":
            self._close("td")
        if tag not in VOID:
            self._open(tag, attrs)
        if tag in BLOCKS or tag in INVISIBLE:
            self._new_block()

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        _, container, depth, region, hidden, in_article = self.open[-1]
        if not hidden:
            hidden = tag in INVISIBLE or (tag in CLUTTER and not (tag == "header" and in_article))
            hidden = hidden or (tag not in ("html", "body", "article", "main") and declares_clutter(attrs, in_article))
        if tag in REGIONS or tag in INVISIBLE:
            if not in_article and tag in REGIONS - INNER:
                self.parents.append(region)
                self.tags.append(tag)
                region = len(self.parents) - 1
            element = Element(tag, tag, depth + 1, region, hidden, in_article or tag in ("article", "main"))
        elif hidden:
            element = Element((depth, tag), container, depth, region, hidden, in_article)
        else:
            return
        self.open.append(element)
        self.held[element.key] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in INVISIBLE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag if tag in REGIONS or tag in INVISIBLE else (self.open[-1].depth, tag))
        if tag in BLOCKS or tag in INVISIBLE:
            self._new_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.blocks[-1][0].append(data)


def content_blocks(sizes: np.ndarray, tags: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which blocks are content: their smoothed text-to-tag ratio reaches the ratios' deviation."""
    ratios = sizes / np.maximum(tags, 1)
    window = np.exp(-0.5 * (np.arange(-3, 4) / sigma) ** 2)
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), window / window.sum(), "valid")
    content = smooth >= min(smooth.std(), smooth.max())
    return content if content.any() else np.ones(len(sizes), bool)


def main_text(html: str) -> str:
    """The main text of a page: its blocks in order, joined by one space."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    blocks = [(" ".join("".join(parts).split()), tags[0], region) for parts, tags, region in parser.blocks]
    blocks = [b for b in blocks if b[0]]
    if not blocks:
        return ""
    sizes = np.array([len(text) for text, _, _ in blocks])
    content = content_blocks(sizes, np.array([tags for _, tags, _ in blocks]))
    chosen = content_regions(parser, np.bincount([r for _, _, r in blocks], sizes * content, len(parser.parents)).tolist())
    return " ".join(text for text, _, region in blocks if chosen[region])


def content_regions(page: BlockParser, held: list[float]) -> list[bool]:
    """Which regions' own blocks belong to the main text, from the content text that each region itself holds."""
    parents = page.parents
    # Regions are numbered as they open, so parents come before their children.
    for r in range(len(parents) - 1, 0, -1):
        held[parents[r]] += held[r]
    region = max(r for r, size in enumerate(held) if size >= REGION_SHARE * held[0])
    chosen = [r == region for r in range(len(parents))]
    for r in range(region + 1, len(parents)):
        chosen[r] = chosen[parents[r]]
    while page.tags[region] in ("div", "section") and page.tags[parents[region]] in ("div", "section"):
        region = parents[region]
        chosen[region] = True
    return chosen


def extract_main_text(html: Column) -> Column:
    """The main text of a column of whole pages; empty for null, empty and textless pages."""

    @F.pandas_udf("string")
    def main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(page or "") for page in batch], dtype=object)

    return main_texts(html)
