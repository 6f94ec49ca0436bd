"""The main text of web pages, found by tag-path ratios.

A page's text nodes are grouped by their path of tags from the root.  For each path the text
length and the punctuation per node are smoothed over neighbouring paths and multiplied: article
paragraphs are long and punctuated, menus and notices are neither.  Paths over the threshold are
content; the article is the marked article element with most of the content's text or, on pages
without one, the smallest section that holds all of it.  Parts whose tag says that they are
something else (menus, forms and so on) never count.  Parts that only their names mark so (adverts,
reader comments) do not either, unless they hold an article or most of the content: names such as
"with-sidebar" are given to whole pages too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that can hold an article with all its parts.
SECTIONS = frozenset("html body main article section div td".split())
#: Elements that never hold article text.
APART = frozenset(
    "head script style noscript template iframe object svg canvas nav footer aside form button select textarea "
    "dialog menu audio video".split()
)
#: Elements that can stand in the head of a page; any other begins its body.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Words of class, id and role that mark parts beside the article.
APART_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead comment comments disqus reply replies cookie cookies consent notice "
    "notices popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "widget toolbar pagination pager search contentinfo complementary".split()
)
#: Names of reader comments, which can be longer than the article.
REPLIES = frozenset("comment comments reply replies disqus".split())
#: Elements that a new element of the same line ends.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
WORDS, PUNCTUATION = re.compile(r"[a-z]+"), re.compile(r"[.,;:!?。，、]")


class _Element:
    __slots__ = ("tag", "parent", "path", "apart", "names", "named", "section", "marked", "in_article", "in_main", "article", "main", "held")

    def __init__(self, tag: str, parent: _Element | None, path: int, apart: bool = False, names: str = ""):
        self.tag, self.parent, self.path, self.apart, self.names = tag, parent, path, apart, names
        #: The innermost element around this one, or itself, whose names mark it as no part of the article.
        self.named: _Element | None = self if names else parent and parent.named
        #: The innermost section and the outermost article or main element around this one, or itself.
        self.section: _Element = self if tag in SECTIONS or not parent else parent.section
        self.marked: _Element | None = parent and parent.marked or (self if tag in ("article", "main") else None)
        self.in_article: bool = tag == "article" or bool(parent and parent.in_article)
        self.in_main: bool = tag == "main" or bool(parent and parent.in_main)
        #: Whether it holds an article or main element, or a main element, and how much of the content's text.
        self.article, self.main, self.held = False, False, 0


class _Page(HTMLParser):
    """Collects the text blocks of a page as pieces, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("html", None, 0)
        #: All elements, outer ones before those inside them, and how many of each tag are open.
        self.elements, self.open = [self.root], Counter()
        #: The number of each path of tags, by the number of the path around it and the last tag.
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[list[tuple[_Element, str]]] = []
        self.parts: list[tuple[_Element, str]] = []

    def end_block(self) -> None:
        if self.parts:
            self.blocks.append(self.parts)
        self.parts = []

    def enter(self, tag: str, apart: bool = False, names: str = "") -> None:
        path = self.paths.setdefault((self.at.path, tag), len(self.paths) + 1)
        self.at = _Element(tag, self.at, path, apart, names)
        self.elements.append(self.at)
        self.open[tag] += 1

    def leave(self, element: _Element) -> None:
        """Leave an open element and all that is open inside it."""
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.at.tag == "head" and tag not in HEAD:
            self.leave(self.at)
        if tag not in INLINE:
            self.end_block()
            if tag in ("html", "body"):
                if tag == "body":
                    self.at = self.root
                    self.open.clear()
                    self.enter("body")
                return
            self._close(CLOSED_BY.get(tag, {"p"}), stop=SECTIONS | {"ul", "ol", "dl", "table", "tbody"})
        elif tag == "br":
            self.parts.append((self.at, " "))
        if tag not in VOID:
            apart = self.at.apart or self._is_apart(tag)
            self.enter(tag, apart, "" if apart or tag in ("main", "article", "header") else _beside_names(attrs))
            if tag in ("main", "article") and not apart:
                holder = self.at
                while holder and not (holder.main if tag == "main" else holder.article):
                    holder.article, holder.main, holder = True, holder.main or tag == "main", holder.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self._close({tag}, stop=SECTIONS | {"td", "li"} if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():  # text, too, begins the body
            self.leave(self.at)
        if not self.at.apart:
            self.parts.append((self.at, data))

    def _close(self, tags: set[str], stop: frozenset[str]) -> None:
        """Leave the innermost open element of one of the tags, if no element of ``stop`` is in between."""
        if not any(self.open[tag] for tag in tags):
            return
        element = self.at
        while element.parent and element.tag not in tags:
            if element.tag in stop:
                return
            element = element.parent
        if element.parent:
            self.leave(element)

    def _is_apart(self, tag: str) -> bool:
        # An article's own header holds its title.
        return tag in APART or tag == "header" and not self.at.in_article


def _beside_names(attrs: list[tuple[str, str | None]]) -> str:
    """The class, id and role of an element if they mark it as no part of the article."""
    names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
    return "" if APART_WORDS.isdisjoint(WORDS.findall(names)) else names


def _joined(blocks: list[list[tuple[_Element, str]]]) -> list[tuple[_Element, str]]:
    """Each block's holder and text, without blocks that have none."""
    texts = ((parts, " ".join("".join(t for _, t in parts).split())) for parts in blocks if parts)
    return [(parts[0][0], text) for parts, text in texts if text]


def _without_named(page: _Page) -> list[list[tuple[_Element, str]]]:
    """The blocks without elements that are no part of the article by their names and by what they hold."""
    named = [element for element in page.elements if element.names]
    if not named:
        return page.blocks

    def without(blocks: list, beside: Callable[[_Element], bool]) -> list[list[tuple[_Element, str]]]:
        gone: set[int] = set()
        for element in named:  # outer ones first
            around = element.parent and element.parent.named
            if around and id(around) in gone or beside(element):
                gone.add(id(element))
        return [[(e, t) for e, t in parts if id(e.named) not in gone] for parts in blocks]

    # Reader comments first: beside long ones no other text would be most of the content.
    blocks = without(page.blocks, lambda element: not element.main and not REPLIES.isdisjoint(element.names.split()))
    if not (joined := _joined(blocks)):
        blocks = page.blocks
        if not (joined := _joined(blocks)):
            return []
    paths, total = content_paths(joined), 0
    for parts in blocks:
        if parts and parts[0][0].path in paths:
            for element, text in parts:
                total += len(text.strip())
                if element.named:
                    element.named.held += len(text.strip())
    for element in reversed(named):
        if element.parent and element.parent.named:
            element.parent.named.held += element.held

    def beside(element: _Element) -> bool:
        # An advert can be longer than a short article, so a plain "ad" needs nearly all of the text and no article beside it.
        most = 0.5
        if not APART_WORDS.isdisjoint(element.names.split()):
            most = 0.9 if not page.root.article or element.in_article or element.in_main else 1
        return not element.article and element.held <= most * total

    return without(blocks, beside)


def content_paths(blocks: list[tuple[_Element, str]]) -> set[int]:
    """The tag paths whose smoothed and fused ratios reach the threshold."""
    sums: dict[int, list[int]] = {}
    for element, text in blocks:
        row = sums.setdefault(element.path, [0, 0, 0])
        row[0] += len(text)
        row[1] += len(PUNCTUATION.findall(text))
        row[2] += 1
    length, marks, nodes = np.array(list(sums.values()), dtype=float).T
    ratios = np.stack([length / nodes, (1 + marks) / nodes])
    padded = np.pad(ratios, ((0, 0), (1, 1)), mode="edge")
    smooth = 0.25 * padded[:, :-2] + 0.5 * padded[:, 1:-1] + 0.25 * padded[:, 2:]
    fused = smooth[0] * smooth[1]
    least = min(fused.std(), fused.max())
    return {path for path, f in zip(sums, fused) if f >= least}


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty for a null page or one without text.

    White space inside a block, line breaks included, becomes one space.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = _joined(_without_named(page))
    if not blocks:
        return ""
    paths = content_paths(blocks)
    content = [(element, len(text)) for element, text in blocks if element.path in paths]
    article, inside = _marked_article(content) or _common_section(page, content), set()
    for element in page.elements:  # outer ones first
        if element is article or element.parent and id(element.parent) in inside:
            inside.add(id(element))
    return "\n".join(text for element, text in blocks if id(element) in inside)


def _marked_article(content: list[tuple[_Element, int]]) -> _Element | None:
    """The outermost ``article`` or ``main`` element with over half of the content's text."""
    held: dict[_Element | None, int] = {}
    for element, length in content:
        held[element.marked] = held.get(element.marked, 0) + length
    largest = max(held, key=held.__getitem__)
    return largest if 2 * held[largest] > sum(held.values()) else None


def _common_section(page: _Page, content: list[tuple[_Element, int]]) -> _Element:
    """The innermost section around all content."""
    held = Counter(id(element.section) for element, _ in content)
    for element in reversed(page.elements):
        if held[id(element)] == len(content):
            return element
        if element.section is element and element.parent:
            held[id(element.parent.section)] += held[id(element)]
    return page.root


def extracted(html: Column | str) -> Column:
    """``main_text`` as a column."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p if isinstance(p, str) else None) for p in pages], dtype=object)

    return F.pandas_udf(texts, "string")(html)
