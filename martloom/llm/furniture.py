"""Markup heuristics that separate a page's main content from boilerplate such as menus and ads.

Element labels are only hints. A layout wrapper is often named after its sidebar, and a section after its heading, so
a boilerplate name is ignored when the element clearly contains the main content.
"""

import re
from collections.abc import Iterator

from martloom.llm.markup import BLOCKS, HEADINGS, Element

MIN_ARTICLE_WORDS = 50

# Tag names and label keywords that indicate boilerplate.
BOILERPLATE_ELEMENTS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adsense adv advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer
    gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager pagination
    popup promo recommended related replies reply respond share sharing sidebar signup social sponsor sponsored
    submenu subnav subscribe toolbar topbar widget""".split()
)
# Boilerplate keywords that may also appear in the name of a whole-page layout wrapper.
_LAYOUT_WORDS = frozenset(
    "footer header menu nav navbar navigation sidebar widget".split()
)
# Prefixes and suffixes that attach to a keyword, with or without a separator, and do not change its meaning.
_POSITION_PREFIXES = (
    "bottom global left main page post reader right side site top user".split()
)
_CONTAINER_SUFFIXES = "area bar block box container form links list section slot unit wrap wrapper".split()
_FILLER_WORDS = frozenset(
    [
        *_POSITION_PREFIXES,
        *_CONTAINER_SUFFIXES,
        *"a article articles content leave our posts stories this to".split(),
    ]
)
# Exact labels that hide an element, unless a responsive display class shows it on wider screens.
_HIDDEN_CLASSES = frozenset(
    "aria-hidden d-none hidden screen-reader-text skip-link sr-only visually-hidden".split()
)
_RESPONSIVE_DISPLAY_PATTERN = re.compile(
    r"(?:\w++:|d-(?:sm|md|lg|xl)-)(?:block|flex|grid|inline|table)"
)

_COMPOUND_LABEL_PATTERN = re.compile(
    f"(?:{'|'.join(_POSITION_PREFIXES)})?({'|'.join(sorted(BOILERPLATE_WORDS))})(?:{'|'.join(_CONTAINER_SUFFIXES)})?"
)
# Modifiers such as "has-sidebar" describe an element rather than identify it. Articles also carry metadata labels.
_MODIFIER_LABEL_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|is|no|with|without|tag|category)[-_].*", re.IGNORECASE
)
_ARTICLE_METADATA_PATTERN = re.compile(
    r"(?:author|format|status|topic|type)-.*|.*-(?:closed|disabled|enabled|open)"
)
_ARTICLE_LABEL_PATTERN = re.compile(
    r"(article|entry|post|story)([-_]*(body|content|text))?", re.IGNORECASE
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]++(?:[0-9]++[a-z]++)*+|[A-Z]+(?![a-z])")
_MIN_MENU_LINKS = 3
_RESIDUAL_WORD_THRESHOLD = 10


def is_article(element: Element) -> bool:
    return element.name == "article" or any(
        map(_ARTICLE_LABEL_PATTERN.fullmatch, element.labels)
    )


def is_main(element: Element) -> bool:
    return element.name == "main" or "main" in element.labels and "h1" in element.inside


def is_menu(element: Element) -> bool:
    """Return whether the element is a block of several links with at most a separator between adjacent ones."""
    is_link_dense = (
        element.links >= _MIN_MENU_LINKS
        and _count_unlinked_words(element) < element.links
    )
    return (
        is_link_dense
        and element.name in BLOCKS
        and element.inside <= {"br", "li", "ol", "ul"}
    )


def _count_unlinked_words(element: Element) -> int:
    return element.words - element.linked_words


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _tokenize_label(label: str) -> list[str]:
    """Split a label into lowercase words, normalizing compounds like "commentlist" to their boilerplate keyword."""
    words = map(str.lower, _LABEL_WORD_PATTERN.findall(label))
    return [
        match[1] if (match := _COMPOUND_LABEL_PATTERN.fullmatch(word)) else word
        for word in words
    ]


def _get_boilerplate_names(element: Element) -> set[str]:
    names = {element.name} & BOILERPLATE_ELEMENTS
    if not (element.labels or element.title):
        return names
    if not any(map(_RESPONSIVE_DISPLAY_PATTERN.match, element.labels)):
        names |= _HIDDEN_CLASSES.intersection(element.labels)
    if element.name in HEADINGS or element.parent.name in ("code", "pre"):
        return names
    title_words = _tokenize_label(element.title)
    has_topic_words = bool(set(title_words) - BOILERPLATE_WORDS - _FILLER_WORDS)
    if not has_topic_words and element.inside & {"article", "form"}:
        names |= BOILERPLATE_WORDS.intersection(title_words)
    for label in element.labels:
        label_words = _tokenize_label(_MODIFIER_LABEL_PATTERN.sub("", label))
        is_anchor = has_topic_words and label_words == title_words
        if not is_anchor and not (
            element.name == "article" and _ARTICLE_METADATA_PATTERN.fullmatch(label)
        ):
            names |= BOILERPLATE_WORDS.intersection(label_words)
    return names


def _find_article_wrappers(
    elements: list[Element], boilerplate: dict[Element, set[str]]
) -> set[Element]:
    """Return the flagged layout elements that wrap an article, if removing boilerplate would leave almost no text."""
    excluded = set()
    remaining_words = _count_unlinked_words(elements[0])
    for element in elements[1:]:
        if element.parent in excluded:
            excluded.add(element)
        elif element in boilerplate:
            excluded.add(element)
            remaining_words -= _count_unlinked_words(element)
        elif element.name == "article" and element.words:
            return set()
    if remaining_words > _RESIDUAL_WORD_THRESHOLD:
        return set()
    word_threshold = max(MIN_ARTICLE_WORDS, _count_unlinked_words(elements[0]) / 2)
    candidates = (
        element
        for element in elements
        if _count_unlinked_words(element) > word_threshold and element.inside & HEADINGS
    )
    article = next(
        (
            element
            for element in candidates
            if is_article(element) or "content" in element.labels
        ),
        None,
    )
    wrappers = boilerplate.keys() & set(_iter_self_and_ancestors(article))
    is_layout = all(
        boilerplate[wrapper] <= _LAYOUT_WORDS
        and wrapper.name not in BOILERPLATE_ELEMENTS
        for wrapper in wrappers
    )
    return wrappers if is_layout else set()


def find_boilerplate_elements(elements: list[Element]) -> set[Element]:
    """Return the elements whose markup indicates boilerplate, excluding those that clearly wrap the main content."""
    wrappers = set()
    content_elements = set()
    boilerplate = {}
    for element in elements[1:]:
        is_content_root = is_main(element) or is_article(element)
        if is_content_root or element.parent in content_elements:
            content_elements.add(element)
        if is_content_root and (element.name == "main" or "h1" in element.inside):
            while element and element not in wrappers:
                wrappers.add(element)
                element = element.parent
    for element in elements[1:]:
        if (names := _get_boilerplate_names(element)) and element not in wrappers:
            has_body_text = (
                "article" in element.inside or element.words > 2 * MIN_ARTICLE_WORDS
            )
            has_content = (
                "h1" in element.inside
                or has_body_text
                and element.name in ("fieldset", "form")
            )
            is_content_wrapper = (
                has_content
                and 2 * element.words > elements[0].words
                and "header" not in names
            )
            is_content_header = (
                names == {"header"}
                and element in content_elements
                and element.inside & HEADINGS
            )
            if not is_content_wrapper and not is_content_header:
                boilerplate[element] = names
    return boilerplate.keys() - _find_article_wrappers(elements, boilerplate)
