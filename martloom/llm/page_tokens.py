"""Tokenize a web page into the sequence of words and tags scored by main-text extraction.

Each token has a kind and a zone, and each (zone, kind) pair has its own weight. An element whose name or labels mark
it as boilerplate, such as a menu or an advert, is collapsed into a single tag token.
"""

from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

import numpy as np

from martloom.llm.furniture import (
    MIN_ARTICLE_WORDS,
    find_boilerplate_elements,
    is_article,
    is_main,
    is_menu,
)
from martloom.llm.markup import BLOCKS, CELLS, CONTAINERS, Element, Event, Text


class TokenKind(IntEnum):
    """Token categories: words classified by their enclosing element, then tags classified by function."""

    PROSE = 0
    HEADLINE = 1
    BARE = 2
    LINKED = 3
    INLINE = 4
    LINK = 5
    PARAGRAPH = 6
    CONTAINER = 7
    FURNITURE = 8


class PageZone(IntEnum):
    """The page region that contains a token.

    ``ARTICLE`` is inside the marked article, ``BESIDE`` is outside the article or main content, ``FRAMED`` is inside
    the main content or between labelled boilerplate, and ``PLAIN`` is anything else.

    The main content is the element marked as such, or else the smallest with a headline and substantial text.
    """

    ARTICLE = 0
    BESIDE = 1
    FRAMED = 2
    PLAIN = 3


class MarkupView(IntEnum):
    """How much semantic markup to use. Training masks some of it to generalize to pages with less markup."""

    NOTHING = 0
    HEADLINE = 1
    FURNITURE = 2
    EVERYTHING = 3


class Tokens(NamedTuple):
    """Per-token features (zone and kind encoded as one integer), word counts (1 for a tag) and block indices.

    ``texts`` holds the text of each block, and ``article`` the first and last block index of the marked article.
    """

    features: np.ndarray
    counts: np.ndarray
    blocks: np.ndarray
    texts: list[str]
    article: tuple[int, int] | None


@dataclass(slots=True)
class _Span:
    """An element's token range from ``start`` to ``stop``, with its counts of non-link words and headlines."""

    element: Element
    tag: TokenKind
    word: TokenKind
    start: int
    stop: int = 0
    words: int = 0
    headlines: int = 0


def _find_implicit_paragraphs(elements: list[Element]) -> set[Element]:
    """Find short cells and consecutive sibling containers with the same name and labels, all without nested blocks."""
    paragraphs, last_container_by_parent = set(), {}
    for element in elements[1:]:
        if (
            element.name in CELLS
            and not element.inside
            and element.words < MIN_ARTICLE_WORDS
        ):
            paragraphs.add(element)
        elif element.name in CONTAINERS and element.parent is not elements[0]:
            sibling, last_container_by_parent[element.parent] = (
                last_container_by_parent.get(element.parent),
                element,
            )
            matches_sibling = sibling and (sibling.name, sibling.labels) == (
                element.name,
                element.labels,
            )
            if matches_sibling and not (element.inside or sibling.inside):
                paragraphs |= {sibling, element}
    return paragraphs


def _get_token_kinds(
    element: Element, inherited_kind: TokenKind, is_paragraph: bool
) -> tuple[TokenKind, TokenKind]:
    """Return an element's (tag kind, word kind), where ``inherited_kind`` is its parent's word kind."""
    if element.name == "a":
        return TokenKind.LINK, (
            inherited_kind if inherited_kind == TokenKind.HEADLINE else TokenKind.LINKED
        )
    if element.name not in BLOCKS:
        return TokenKind.INLINE, inherited_kind
    is_container = not is_paragraph and (
        element.name in CONTAINERS or element.name in CELLS
    )
    tag_kind, word_kind = (
        (TokenKind.CONTAINER, TokenKind.BARE)
        if is_container
        else (TokenKind.PARAGRAPH, TokenKind.PROSE)
    )
    return tag_kind, (
        TokenKind.HEADLINE
        if element.name == "h1"
        else inherited_kind if inherited_kind == TokenKind.LINKED else word_kind
    )


def _assign_zones(
    spans: list[_Span], view: MarkupView, has_boilerplate: bool
) -> tuple[np.ndarray, _Span | None]:
    """Return each token's zone, and the marked article if there is exactly one. Spans must be sorted by their end."""
    page = spans[-1]
    text_spans = [
        span for span in spans[:-1] if span.words and view >= MarkupView.HEADLINE
    ]
    marked_articles = (
        [span for span in text_spans if is_article(span.element)]
        if view == MarkupView.EVERYTHING
        else []
    )
    articles = [span for span in marked_articles if span.headlines] or marked_articles
    main_spans = [
        span
        for span in text_spans
        if view == MarkupView.EVERYTHING and is_main(span.element)
    ]
    word_threshold = min(MIN_ARTICLE_WORDS, page.words / 2)
    headline_spans = [
        span
        for span in text_spans
        if span.headlines
        and span.words > word_threshold
        and span.element.name != "section"
    ]

    zone = (
        PageZone.ARTICLE
        if articles
        else (
            PageZone.FRAMED
            if main_spans or headline_spans or has_boilerplate
            else PageZone.PLAIN
        )
    )
    zones = np.full(page.stop, PageZone.BESIDE)
    outermost = []
    for span in reversed(articles or (main_spans or headline_spans or [page])[:1]):
        if not outermost or span.start < outermost[-1].start:
            zones[span.start + 1 : span.stop - 1] = zone
            outermost.append(span)
    return zones, outermost[0] if articles and len(outermost) == 1 else None


def _find_article_start(
    article: _Span, spans: list[_Span], kinds: np.ndarray, counts: np.ndarray
) -> int:
    """Return the index of the article's first token, extended to include a nearby preceding headline.

    Many pages mark only the article body and put the headline just before it, under the same parent.
    """
    parent_span = next(
        (span for span in spans[:-1] if span.element is article.element.parent), None
    )
    if not parent_span or article.headlines or article.element.title:
        return article.start
    headline_indices = parent_span.start + np.flatnonzero(
        kinds[parent_span.start : article.start] == TokenKind.HEADLINE
    )
    has_nearby_headline = (
        len(headline_indices)
        and counts[headline_indices[0] : article.start].sum() <= MIN_ARTICLE_WORDS
    )
    return int(headline_indices[0]) - 1 if has_nearby_headline else article.start


def tokenize(events: list[Event], view: MarkupView = MarkupView.EVERYTHING) -> Tokens:
    """Tokenize the events returned by ``parse_html``. Whitespace within a block is collapsed to single spaces."""
    elements = [event for event in events if isinstance(event, Element)]
    boilerplate = (
        find_boilerplate_elements(elements) if view >= MarkupView.FURNITURE else set()
    )
    paragraphs = _find_implicit_paragraphs(elements)
    tokens = [(TokenKind.CONTAINER, 1, 0)]
    blocks = [[]]
    closed_spans = []
    open_spans = [_Span(elements[0], TokenKind.CONTAINER, TokenKind.BARE, 0)]
    event_index = 0

    def add_tag(element: Element, kind: TokenKind) -> None:
        if element.name in BLOCKS:
            blocks.append([])
        tokens.append((kind, 1, len(blocks) - 1))

    while open_spans:
        event, span = events[event_index := event_index + 1], open_spans[-1]
        if isinstance(event, Text):
            blocks[-1].append(event.content)
            if event.words:
                tokens.append((span.word, event.words, len(blocks) - 1))
                span.words += event.words * (span.word != TokenKind.LINKED)
                span.headlines += span.word == TokenKind.HEADLINE
        elif event is None:
            add_tag(open_spans.pop().element, span.tag)
            span.stop = len(tokens)
            if span.tag == TokenKind.CONTAINER:
                closed_spans.append(span)
            if open_spans:
                open_spans[-1].words += span.words
                open_spans[-1].headlines += span.headlines
        elif (
            event.hidden
            or event in boilerplate
            or view >= MarkupView.FURNITURE
            and is_menu(event)
        ):
            add_tag(event, TokenKind.FURNITURE)
            event_index = event.end
        else:
            open_spans.append(
                _Span(
                    event,
                    *_get_token_kinds(event, span.word, event in paragraphs),
                    len(tokens),
                )
            )
            add_tag(event, open_spans[-1].tag)

    kinds, counts, block_indices = np.array(tokens, np.int64).T
    zones, article = _assign_zones(closed_spans, view, bool(boilerplate))
    texts = [" ".join("".join(fragments).split()) for fragments in blocks]
    article_range = None
    if article:
        start = _find_article_start(article, closed_spans, kinds, counts)
        zones[start + 1 : article.stop - 1] = PageZone.ARTICLE
        article_range = (
            int(block_indices[start]),
            int(block_indices[article.stop - 1]) - 1,
        )
    return Tokens(
        zones * len(TokenKind) + kinds, counts, block_indices, texts, article_range
    )
