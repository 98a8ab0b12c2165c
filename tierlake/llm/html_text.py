"""Main text of web pages: flat text blocks judged by a small decision tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from tierlake.llm.rows import map_rows

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code del dfn em font i img ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head iframe noscript object script style svg template title".split())
FURNITURE = frozenset("aside button dialog fieldset footer form header menu nav select textarea".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in an element's class, id or role that name page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies discussion disqus footer form login masthead menu modal nav navbar "
    "navigation newsletter notice notification pagination popup promo promotion related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: First and last words of names that tell an element's state or subject, as in has-sidebar,
#: category-advertising and comments-open.
STATE_STARTS = frozenset("category has hide no show tag with without".split())
STATE_ENDS = frozenset("closed disabled enabled open".split())

PLAIN, ARTICLE, FURNISHED = 0, 1, 2


@dataclass(eq=False)
class Element:
    """An element with the text and the articles inside it."""

    tag: str
    parent: Element | None
    named: bool         # its class, id or role names page furniture
    unclosed: bool      # inside a menu or page header
    words: int = 0
    articles: int = 0
    place: int = PLAIN


@dataclass
class Block:
    """A run of text without a block-level tag inside."""

    text: str
    place: int          # PLAIN, or inside an ARTICLE or page furniture
    heading: bool
    words: int
    link_words: int


class BlockParser(HTMLParser):
    """Splits a page into blocks; tags left open end with the element around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[Block, Element | None]] = []
        self.elements: list[Element] = []
        self.open: list[Element] = []
        self.counts: Counter[str] = Counter()    # open elements by tag
        self.hidden = 0
        self.parts: list[str] = []
        self.link_words = 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        named = tag not in ("html", "body") and names_furniture(attributes)
        element = Element(tag, self.open[-1] if self.open else None, named,
                          bool(self.counts["nav"] or self.counts["header"]))
        element.articles = int(tag in ("article", "main") and not named)
        self.open.append(element)
        self.elements.append(element)
        self.counts[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.counts[tag]:
            return
        while True:
            name = self.open.pop().tag
            self.counts[name] -= 1
            self.hidden -= name in HIDDEN
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.counts["a"]:
                self.link_words += len(data.split())

    def end_block(self) -> None:
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                heading = any(self.counts[tag] for tag in HEADINGS)
                block = Block(" ".join(words), PLAIN, heading, len(words), self.link_words)
                self.blocks.append((block, self.open[-1] if self.open else None))
            self.parts, self.link_words = [], 0


def names_furniture(attributes: list[tuple[str, str | None]]) -> bool:
    for attribute, value in attributes:
        if value and attribute in ("class", "id", "role"):
            for name in value.split():
                parts = [part.lower() for part in NAME_PARTS.findall(name)]
                if not FURNITURE_NAMES.isdisjoint(parts) and \
                        (len(parts) == 1 or parts[0] not in STATE_STARTS and parts[-1] not in STATE_ENDS):
                    return True
    return False


def place_elements(elements: list[Element], words: int) -> None:
    """Set each element's place; ``elements`` are in page order and the page has ``words`` words."""
    for element in reversed(elements):
        if element.parent:
            element.parent.words += element.words
            element.parent.articles += element.articles
    articles = sum(element.articles for element in elements if not element.parent)
    for element in elements:
        around = element.parent.place if element.parent else PLAIN
        element.place = place_of(element, around, wraps_page(element, words, articles))


def wraps_page(element: Element, words: int, articles: int) -> bool:
    """Whether the page's main text must be inside: furniture marks then say nothing about it.

    Such an element has most of the words and all articles, or nearly all words
    of a page without articles.
    """
    if element.tag in ("nav", "header") or element.articles < articles:
        return False
    return 2 * element.words > words if articles else 10 * element.words >= 9 * words


def place_of(element: Element, around: int, wrapper: bool) -> int:
    if element.named and not wrapper:
        return FURNISHED
    if element.tag in ("article", "main"):
        # A menu or page header holds no article: its end tag is missing.
        return ARTICLE if around != FURNISHED or element.unclosed else FURNISHED
    if element.tag in FURNITURE and not wrapper and not (element.tag == "header" and around == ARTICLE):
        return FURNISHED
    return around


def blocks_of(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    for block, element in parser.blocks:
        if element:
            element.words += block.words
    place_elements(parser.elements, sum(block.words for block, _ in parser.blocks))
    for block, element in parser.blocks:
        block.place = element.place if element else PLAIN
    return [block for block, _ in parser.blocks]


FEATURES = ("in article", "place", "heading", "words", "link density", "words before", "link density before",
            "words after", "link density after")


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """The block's own measures with those of its neighbours (0 at either end of the page)."""
    own = [(block.words, min(1.0, block.link_words / block.words)) for block in blocks]
    padded = [(0, 0.0), *own, (0, 0.0)]
    return [(block.place == ARTICLE, block.place, block.heading, *padded[i + 1], *padded[i], *padded[i + 2])
            for i, block in enumerate(blocks)]


#: Labelled blocks of made-up pages, in page order:
#: (is main text, place, heading, words, words in links).
LABELLED_PAGES = [
    [(0, 2, 0, 6, 6), (0, 2, 0, 9, 0), (1, 1, 1, 8, 0), (1, 1, 0, 64, 0), (1, 1, 0, 3, 0), (1, 1, 0, 41, 2),
     (0, 2, 0, 12, 1)],
    [(0, 2, 0, 1, 1), (0, 2, 0, 1, 1), (1, 1, 1, 4, 0), (1, 1, 0, 1, 0), (1, 1, 0, 120, 6), (0, 2, 0, 35, 0),
     (1, 1, 0, 18, 0), (1, 1, 0, 2, 2), (0, 2, 0, 60, 3), (0, 2, 0, 7, 2)],
    [(0, 0, 0, 5, 5), (0, 0, 0, 2, 2), (0, 0, 0, 3, 3), (1, 0, 1, 7, 0), (1, 0, 0, 52, 0), (1, 0, 0, 33, 3),
     (1, 0, 0, 9, 0), (1, 0, 0, 71, 1), (0, 0, 0, 4, 4), (0, 0, 0, 6, 3)],
    [(0, 0, 0, 3, 0), (0, 0, 0, 8, 8), (1, 0, 1, 5, 0), (1, 0, 0, 28, 0), (1, 0, 0, 6, 0), (1, 0, 0, 45, 2),
     (0, 0, 1, 2, 0), (0, 0, 0, 9, 9), (0, 0, 0, 11, 11), (0, 0, 0, 5, 0)],
    [(0, 2, 1, 3, 0), (0, 2, 0, 90, 0), (1, 1, 1, 11, 0), (1, 1, 0, 7, 0), (1, 1, 0, 15, 15), (1, 1, 0, 230, 4),
     (0, 2, 1, 2, 0), (0, 2, 0, 25, 1), (0, 2, 0, 44, 0)],
    [(0, 0, 0, 14, 12), (0, 0, 0, 2, 0), (0, 0, 0, 6, 6), (1, 0, 1, 9, 0), (1, 0, 0, 18, 1), (1, 0, 0, 22, 0),
     (1, 0, 0, 12, 0), (1, 0, 0, 31, 0), (0, 0, 0, 10, 7), (0, 0, 0, 3, 1)],
    [(1, 0, 0, 16, 0)],
    [(1, 0, 1, 3, 0), (1, 0, 0, 24, 0)],
    [(0, 0, 0, 4, 4), (0, 0, 0, 5, 5)],
    [(0, 2, 0, 200, 2), (0, 2, 0, 30, 0), (1, 1, 0, 5, 0), (0, 2, 0, 3, 0)],
    # An article with a short last paragraph, and one with headings before lists of links.
    [(1, 1, 1, 6, 0), (1, 1, 0, 48, 1), (1, 1, 0, 3, 0)],
    [(0, 2, 0, 4, 4), (1, 1, 0, 70, 2), (1, 1, 1, 2, 0), (1, 1, 0, 8, 8), (1, 1, 0, 9, 9), (1, 1, 1, 2, 0),
     (1, 1, 0, 5, 5), (0, 2, 0, 6, 0)],
]


def labelled_table() -> list[tuple[tuple[float, ...], bool]]:
    return [(row, bool(label[0])) for page in LABELLED_PAGES
            for row, label in zip(features([Block("", *block[1:]) for block in page]), page, strict=True)]


def grow_tree(rows: list[tuple[tuple[float, ...], bool]], depth: int = 6):
    """A decision tree as (feature, limit, tree up to the limit, tree above it); leaves are bools.

    Each split is the one with the least Gini impurity; the first of equals wins.
    """
    positive = sum(label for _, label in rows)
    if depth == 0 or positive in (0, len(rows)):
        return 2 * positive >= len(rows)
    best = None
    for feature in range(len(rows[0][0])):
        values = sorted({row[feature] for row, _ in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            below = [label for row, label in rows if row[feature] <= limit]
            above = positive - sum(below)
            impurity = sum(yes * (n - yes) / n for yes, n in
                           ((sum(below), len(below)), (above, len(rows) - len(below))))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit
    if best is None:
        return 2 * positive >= len(rows)
    _, feature, limit = best
    return (feature, limit, grow_tree([r for r in rows if r[0][feature] <= limit], depth - 1),
            grow_tree([r for r in rows if r[0][feature] > limit], depth - 1))


def decide(tree, row: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, limit, below, above = tree
        tree = below if row[feature] <= limit else above
    return tree


def main_text(html: str, tree) -> str:
    blocks = blocks_of(html)
    return "\n".join(block.text for block, row in zip(blocks, features(blocks), strict=True)
                     if decide(tree, row))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length for each page.

    Character references are decoded, white space inside a block becomes one
    space, and the blocks judged to be main text are joined by line breaks in
    page order.  A NULL or empty page, or one without main text, gives an empty
    text; repeated rows give a row each; further columns are ignored.
    """
    tree = grow_tree(labelled_table())

    def start():
        def extract(page_id: int | None, url: str | None, html: str | None) -> tuple:
            text = main_text(html or "", tree)
            return page_id, url, text, len(text)
        return extract

    return map_rows(pages, ["page_id", "url", "html"], start,
                    "page_id long, url string, text string, n_chars long")
