"""Main text of web pages from flat text blocks.

A page becomes a list of text blocks. A small decision tree, trained on a labelled
table of typical blocks, tells article text from the rest by the words and link
density of a block and its neighbours and by the part of the page it stands in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, tags and declarations. What is never closed reaches to the end, so no part of a page is read twice.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
_HINT = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Elements without readable text, inline elements, elements without an end tag, and parts of a page.
_SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button", "title", "math"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head"}
_MAIN = {"article", "main"}
_ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
                "cookies", "consent", "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation",
                "newsletter", "notice", "popup", "promo", "related", "replies", "respond", "share", "sharing", "sidebar",
                "signup", "social", "sponsor", "sponsored", "subscribe", "widget", "contentinfo", "complementary", "search"}
# Words that say where or how a part stands, not what it is.
_PLACE_NAMES = {"area", "bar", "block", "bottom", "box", "buttons", "container", "form", "inner", "item", "left", "links", "list", "main",
                "outer", "primary", "right", "secondary", "section", "slot", "top", "unit", "wrap", "wrapper"}


class Block(NamedTuple):
    text: str
    words: int
    links: float  # share of the characters inside links
    part: int  # 1 in an article, -1 in a menu, footer, advert or the like, 0 elsewhere


def _named_aside(attributes: str) -> bool:
    """Whether a whole name says so: ``cookie-notice`` and ``sidebar-left`` do, ``share-price`` and ``notice-of-intent`` don't."""
    for m in _HINT.finditer(attributes):
        for name in m[1].strip("\"'").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _PLACE_NAMES:
                return True
    return False


def _part_of(tag: str, attributes: str, around: int) -> int:
    if attributes and tag not in ("html", "body") and _named_aside(attributes):
        return -1 if tag != "header" or around < 1 else around
    if tag in _MAIN:
        return 1
    if tag in _ASIDE and not (tag == "header" and around == 1):
        return -1
    return around


def blocks(html: str) -> list[Block]:
    """Text blocks in page order; white space inside a block is one space."""
    found: list[Block] = []
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    text: list[str] = []
    linked = at = 0
    in_link, silent = False, ""

    def close() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            part = stack[-1][1] if stack else 0
            found.append(Block(joined, joined.count(" ") + 1, min(1.0, linked / len(joined)), part))
        text.clear()
        linked = 0

    for m in _MARKUP.finditer(html):
        if m.start() < at:
            continue
        if m.start() > at:
            piece = html[at:m.start()]
            text.append(piece)
            linked += len(piece) * in_link
        at = m.end()
        if not m[2]:
            continue
        tag, ends = m[2].lower(), bool(m[1])
        if tag in _SILENT:
            if not ends and not m[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag == "a":
            in_link = not ends
        elif tag == "br":
            text.append(" ")
        elif tag not in _INLINE or (_HINT.search(m[3]) and tag == "span" and _part_of(tag, m[3], 0) < 0):
            close()
            in_link = in_link and tag in _VOID
            if ends:
                while opened[tag]:  # what stands open inside ends too
                    inner = stack.pop()[0]
                    opened[inner] -= 1
                    if inner == tag:
                        break
            elif tag not in _VOID:
                if tag == "body":
                    stack.clear()
                    opened.clear()
                if stack and stack[-1][0] == "p":  # a paragraph ends where the next block begins
                    opened[stack.pop()[0]] -= 1
                if tag == "li" and stack and stack[-1][0] == "li":
                    opened[stack.pop()[0]] -= 1
                stack.append((tag, _part_of(tag, m[3], stack[-1][1] if stack else 0)))
                opened[tag] += 1
    text.append(html[at:])
    close()
    return found


# Labelled blocks: words, link density, words before and after, link density before and after, part of the page; 1 is article.
LABELLED = [
    (1, 1.0, 0, 1, 0.0, 1.0, -1, 0), (1, 1.0, 1, 1, 1.0, 1.0, -1, 0), (2, 1.0, 1, 9, 1.0, 0.0, -1, 0),
    (8, 0.0, 1, 10, 1.0, 0.0, -1, 0), (14, 0.0, 1, 12, 1.0, 0.0, -1, 0), (9, 0.1, 60, 0, 0.0, 0.0, -1, 0),
    (45, 0.0, 80, 30, 0.0, 0.0, -1, 0), (120, 0.0, 45, 0, 0.0, 0.0, -1, 0), (30, 0.3, 12, 20, 0.2, 0.5, -1, 0),
    (8, 0.0, 1, 60, 1.0, 0.0, -1, 0), (20, 0.0, 3, 150, 0.0, 0.0, -1, 0), (5, 0.0, 90, 110, 0.0, 0.0, -1, 0),
    (60, 0.0, 40, 70, 0.0, 0.0, -1, 0), (150, 0.0, 200, 40, 0.0, 0.0, -1, 0), (3, 1.0, 1, 45, 1.0, 0.0, -1, 0),
    (10, 0.0, 8, 40, 0.0, 0.0, 1, 1), (1, 0.0, 60, 50, 0.0, 0.0, 1, 1), (3, 0.0, 10, 80, 0.0, 0.0, 1, 1),
    (70, 0.0, 10, 90, 0.0, 0.0, 1, 1), (250, 0.02, 70, 9, 0.0, 0.1, 1, 1), (25, 0.4, 70, 60, 0.0, 0.0, 1, 1),
    (6, 1.0, 40, 30, 0.0, 0.0, 1, 1), (15, 0.0, 1, 0, 1.0, 0.0, 1, 1), (2, 0.0, 0, 0, 0.0, 0.0, 1, 1),
    (40, 0.0, 50, 12, 0.0, 0.9, 1, 1), (60, 0.0, 1, 3, 1.0, 1.0, 1, 1), (12, 0.5, 40, 5, 0.0, 1.0, 1, 1),
    (4, 1.0, 3, 3, 1.0, 1.0, 1, 1), (90, 0.0, 2, 2, 0.8, 0.8, 1, 1), (9, 0.9, 8, 4, 0.9, 1.0, 1, 1),
]
# Whole pages without named parts, block by block: words, link density; 1 is article.
LABELLED_PAGES = [
    [(1, 1.0, 0), (2, 1.0, 0), (1, 1.0, 0), (9, 0.0, 0), (7, 0.0, 1), (60, 0.0, 1), (3, 0.0, 1), (35, 0.0, 1), (12, 0.0, 1), (80, 0.1, 1), (9, 0.0, 0)],
    [(2, 1.0, 0), (1, 1.0, 0), (11, 0.0, 0), (4, 0.0, 1), (15, 0.0, 1), (2, 0.0, 1), (1, 0.0, 1), (120, 0.0, 1), (5, 0.0, 1), (13, 0.0, 0)],
    [(1, 1.0, 0), (1, 1.0, 0), (6, 0.0, 0), (12, 0.0, 1), (9, 0.0, 1), (45, 0.3, 1), (20, 0.0, 1), (4, 0.0, 0)],
    [(3, 1.0, 0), (2, 1.0, 0), (8, 0.0, 0), (10, 0.0, 1), (150, 0.0, 1), (8, 0.2, 1), (14, 0.0, 1), (11, 0.0, 0)],
    [(40, 0.0, 1), (25, 0.0, 1), (70, 0.05, 1)],
    [(6, 0.0, 1), (90, 0.0, 1), (30, 0.0, 1), (3, 1.0, 0), (6, 1.0, 0), (5, 0.9, 0), (2, 1.0, 0)],
    [(2, 1.0, 0), (4, 1.0, 0), (3, 0.9, 0), (5, 1.0, 0), (25, 0.8, 0), (10, 0.0, 0)],
]


def labelled_blocks() -> np.ndarray:
    """One row per labelled block, with what stands before and after it."""
    rows = list(LABELLED)
    for page in LABELLED_PAGES:
        for before, (words, links, label), after in zip([(0, 0.0, 0), *page], page, [*page[1:], (0, 0.0, 0)], strict=False):
            rows.append((words, links, before[0], after[0], before[1], after[1], 0, label))
    return np.array(rows, float)


class DecisionTree:
    """Binary splits by Gini impurity; ``tree`` is a label or (feature, limit, below, above)."""

    def __init__(self, rows: np.ndarray, depth: int = 7):
        self.tree = self._grow(rows[:, :-1], rows[:, -1], depth)

    def _grow(self, x: np.ndarray, y: np.ndarray, depth: int):
        if not depth or y.min() == y.max():
            return int(y.mean() >= 0.5)
        best = None
        for feature in reversed(range(x.shape[1])):
            values = np.unique(x[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                below = x[:, feature] < limit
                impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (y[below], y[~below]))
                if best is None or impurity < best[0] - 1e-12:
                    best = impurity, feature, limit, below
        if best is None:
            return int(y.mean() >= 0.5)
        _, feature, limit, below = best
        return feature, limit, self._grow(x[below], y[below], depth - 1), self._grow(x[~below], y[~below], depth - 1)

    def label(self, row: tuple) -> int:
        node = self.tree
        while isinstance(node, tuple):
            feature, limit, below, above = node
            node = below if row[feature] < limit else above
        return node


def main_text(html: str | None, tree: DecisionTree) -> str:
    found = blocks(html or "")
    edge = Block("", 0, 0.0, 0)
    kept = []
    for before, block, after in zip([edge, *found], found, [*found[1:], edge], strict=False):
        row = (block.words, block.links, before.words, after.words, before.links, after.links, block.part)
        if tree.label(row):
            kept.append(block.text)
    return "\n".join(kept)


def extracted(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has page_id, url and html; other columns are ignored. Returns one row per
    page row: page_id, url and text, the kept blocks joined by line feeds. Null or
    empty html, and pages without article text, give an empty text.
    """
    tree = DecisionTree(labelled_blocks())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), tree) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string")
