"""Parses a web page into text blocks and a tree of their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that structure body text, as opposed to defining a region of the page.
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)

# Inline elements and void (content-less) elements.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark math nobr noscript "
    "picture q rp rt ruby s samp script select small span strike strong style sub sup svg time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements and ARIA roles whose content is never part of the article.
_SKIPPED_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label legend menu nav noscript object script select style svg "
    "template textarea title video".split()
)
_SKIPPED_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Words in a class or id that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disclaimer disqus foot footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply respond share sharebar sharing "
    "sidebar signup social sponsor sponsored subscribe topbar widget".split()
)

# Maximum length of a byline, i.e. the author and date above a user comment.
MAX_BYLINE_CHARS = 48

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"[-_][0-9]{3,}\b")
_MODIFIER_NAME = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class TagPath:
    """A group of elements with the same tags and signatures from the root down, with totals for their direct text.

    `looks_like_furniture` flags likely boilerplate. `n_signed` counts the elements that start with a byline.
    """

    parent: TagPath | None
    tag: str
    looks_like_furniture: bool = False
    n_elements: int = 0
    n_signed: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_punctuation: int = 0


class Page(NamedTuple):
    """A parsed page: its tag paths, with parents before children, and its text blocks in document order."""

    paths: list[TagPath]
    blocks: list[tuple[TagPath, str]]


@dataclass(eq=False)
class _BlockElement:
    """A block-level element that contains the page's text blocks in the index range [`start`, `end`)."""

    parent: _BlockElement | None
    tag: str
    given: dict[str, str]
    start: int = 0
    end: int = 0
    has_headline: bool = False


class _TextBlock(NamedTuple):
    box: _BlockElement
    text: str
    n_link_chars: int


class _Element(NamedTuple):
    tag: str
    box: _BlockElement
    block_depth: int
    is_unread: bool
    is_link: bool


def parse_page(html: str) -> Page:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones."""
    parser = _PageParser()
    # HTMLParser can fail on unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()

    paths: dict[tuple, TagPath] = {}
    path_by_element: dict[_BlockElement | None, TagPath | None] = {None: None}
    for element in parser.boxes:
        signature, looks_like_boilerplate = _classify_element(element)
        path_args = path_by_element[element.parent], element.tag, looks_like_boilerplate
        path = path_by_element[element] = paths.setdefault(
            (path_args, signature), TagPath(*path_args)
        )
        path.n_elements += 1
        path.n_signed += element.end - element.start > 1 and _is_byline(
            *parser.blocks[element.start : element.start + 2]
        )
    for element, text, n_link_chars in parser.blocks:
        path = path_by_element[element]
        path.n_blocks += 1
        path.n_chars += len(text)
        path.n_link_chars += n_link_chars
        path.n_punctuation += len(_PUNCTUATION.findall(text))
    return Page(
        list(paths.values()),
        [(path_by_element[block.box], block.text) for block in parser.blocks],
    )


def _classify_element(element: _BlockElement) -> tuple[tuple, bool]:
    """Return a signature that distinguishes an element from same-tag siblings, and whether it looks like boilerplate.

    Serial numbers and the ids of sections and paragraphs are ignored, as they only enumerate parts of the
    same content. Regions with no class to distinguish them are told apart by whether they contain the headline.
    """
    classes, element_id = (
        _MODIFIER_NAME.sub("", element.given.get(name, "")) for name in ("class", "id")
    )
    words = {word.lower() for word in _NAME_WORD.findall(f"{classes} {element_id}")}
    has_boilerplate_name = element.tag not in (
        "html",
        "body",
        "main",
    ) and not words.isdisjoint(_BOILERPLATE_WORDS)
    is_section_or_text = element.tag == "section" or element.tag in TEXT_TAGS
    groups_with_siblings = element.tag != "article" and (
        classes or (is_section_or_text and not element_id)
    )
    signature = (
        frozenset(_SERIAL_NUMBER.sub("", classes).split()),
        () if is_section_or_text else tuple(_NAME_WORD.findall(element_id)),
        element.has_headline and not groups_with_siblings,
    )
    return signature, has_boilerplate_name or element.tag in ("form", "header")


def _is_byline(block: _TextBlock, next_block: _TextBlock) -> bool:
    """Return whether a block is a short non-heading line whose tag or class differs from the next block's."""
    markup, next_markup = (
        (b.box.tag, b.box.given.get("class")) for b in (block, next_block)
    )
    return (
        len(block.text) <= MAX_BYLINE_CHARS
        and block.box.tag not in HEADINGS
        and markup != next_markup
    )


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.boxes = [_BlockElement(None, "", {})]
        self.blocks: list[_TextBlock] = []
        self._open = [_Element("", self.boxes[0], 0, False, False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        # Block elements inside a skipped inline element (e.g. a button or SVG) must not split the surrounding text.
        is_inline = tag in _INLINE_TAGS or (
            self._open[-1].is_unread and not self._innermost_block().is_unread
        )
        if not is_inline:
            self._end_block()
            while self._innermost_block().tag in {
                "p",
                "head",
                *HEADINGS,
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self._close_to(self._open[-1].block_depth)
        parent = self._open[-1]
        self._n_open[tag] += 1
        self._open.append(
            _Element(
                tag,
                parent.box if is_inline else self._enter(parent.box, tag, attributes),
                parent.block_depth if is_inline else len(self._open),
                parent.is_unread or _should_skip(tag, attributes),
                parent.is_link or (tag == "a" and "href" in attributes),
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            depth = next(
                depth
                for depth in reversed(range(len(self._open)))
                if self._open[depth].tag == tag
            )
            self._close_to(depth)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._parts.append(data)
            self._n_link_chars += len(" ".join(data.split())) if element.is_link else 0

    def close(self) -> None:
        super().close()
        self._end_block()
        self._close_to(1)

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        element = self._open[-1].box
        if text:
            self.blocks.append(_TextBlock(element, text, self._n_link_chars))
            element.has_headline |= element.tag == "h1"
        self._parts, self._n_link_chars = [], 0

    def _innermost_block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _close_to(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth:
            self._end_block()
        while len(self._open) > depth:
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            closed.box.end = len(self.blocks)
            self._open[-1].box.has_headline |= closed.box.has_headline

    def _enter(
        self, parent: _BlockElement, tag: str, attributes: dict[str, str]
    ) -> _BlockElement:
        self.boxes.append(
            _BlockElement(parent, tag, attributes, start=len(self.blocks))
        )
        return self.boxes[-1]


def _should_skip(tag: str, attributes: dict[str, str]) -> bool:
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return (
        tag in _SKIPPED_TAGS
        or attributes.get("role") in _SKIPPED_ROLES
        or bool(is_hidden)
    )
