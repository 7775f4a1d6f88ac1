"""Parse HTML into elements and text nodes in linear time, with browser-like recovery from malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# HTML elements grouped by how they are parsed and rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset("td th".split())
PARAGRAPHS = HEADINGS | frozenset(
    """blockquote br caption dd details dl dt figcaption figure hgroup hr li ol p pre summary table tbody tfoot thead tr
    ul""".split()
)
CONTAINERS = frozenset(
    "address article aside center dialog div fieldset footer form header main menu nav search section".split()
)
BLOCKS = CELLS | PARAGRAPHS | CONTAINERS
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING = frozenset("b big em font i nobr s small strike strong tt u".split())
_CONTROLS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT = "iframe noembed noframes noscript script style textarea title".split()
# Open elements that each start tag implicitly closes. Any block start tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": CELLS,
    "th": CELLS,
    "tr": CELLS | {"tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys([*HEADINGS, "p"], HEADINGS)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT
}
_SCRIPT_MARK = re.compile(
    r"<!(?=--)|-->|</?script(?![^\s/>])", re.IGNORECASE | re.ASCII
)
# Truncate numeric character references: Python rejects integers with thousands of digits, and eight digits already
# exceed the largest code point.
_LONG_REFERENCE = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")
_CHARACTERS_PER_WORD = 12


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its ``labels`` (classes, id, role, etc.) and the word and link counts of its subtree.

    ``end`` is the index of its close event in the page's events. ``inside`` holds the tag names of its descendant
    blocks, and ``title`` is the first text of its leading heading, if any.
    """

    name: str
    labels: tuple[str, ...] = ()
    hidden: bool = False
    parent: "Element | None" = None
    end: int = 0
    words: int = 0
    linked_words: int = 0
    links: int = 0
    title: str = ""
    inside: set[str] = field(default_factory=set)


@dataclass(slots=True)
class Text:
    """Decoded text between two tags. For languages written without spaces, every 12 characters count as one word."""

    content: str
    words: int


# A parse event is an opening element, a text node, or None, which closes the innermost open element.
Event = Element | Text | None


def _parse_attributes(written: str) -> tuple[tuple[str, ...], bool]:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(written)
    }
    labels = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    # An aria-label of one or two words names the element; a longer one describes its content.
    if 1 <= len(aria_words := attrs.get("aria-label", "").split()) <= 2:
        labels.append("-".join(aria_words))
    if attrs.get("aria-hidden") == "true":
        labels.append("aria-hidden")
    labels += (name for name in attrs if f"{name}-".startswith("data-ad-"))
    hidden = attrs.get("hidden", "until-found") != "until-found"
    return tuple(labels), hidden or bool(_INVISIBLE.search(attrs.get("style", "")))


def _find_raw_text_end(html: str, name: str, start: int) -> int:
    """Return the end offset of a raw text element, skipping scripts nested in an HTML comment within a script."""
    end = _RAW_TEXT_END[name].search(html, start).end()
    if name != "script" or html.find("<!--", start, end) < 0:
        return end
    in_comment = in_nested_script = False
    for marker in _SCRIPT_MARK.finditer(html, start):
        match marker[0].lower():
            case "<!":
                in_comment = True
            case "-->":
                in_comment = in_nested_script = False
            case "<script":
                in_nested_script = in_comment
            case _ if in_nested_script:
                in_nested_script = False
            case _:
                return _RAW_TEXT_END[name].search(html, marker.start()).end()
    return len(html)


class _TreeBuilder:
    """Accumulate parse events and track the stack of open elements."""

    def __init__(self) -> None:
        root = Element("body")
        self.events: list[Event] = [root]
        self.open = [root]
        self.blocks = [root]
        self.open_names = defaultdict(int)

    def add_text(self, written: str) -> None:
        content = unescape(
            _LONG_REFERENCE.sub(r"\1", written) if "&#" in written else written
        )
        words = content.split()
        text = Text(
            content, max(len(words), sum(map(len, words)) // _CHARACTERS_PER_WORD)
        )
        self.events.append(text)
        if (
            words
            and self.blocks[-1].name in HEADINGS
            and not (self.blocks[-2].words or self.blocks[-2].title)
        ):
            self.blocks[-2].title = content
        self.open[-1].words += text.words

    def start(
        self, name: str, labels: tuple[str, ...] = (), hidden: bool = False
    ) -> None:
        while name in BLOCKS and (
            self.blocks[-1].name == "p"
            or self.blocks[-1].name in _IMPLIED_END_TAGS.get(name, ())
        ):
            self.end(self.blocks[-1].name)
        if name == "a" == self.open[-1].name:
            self.end(name)
        element = Element(name, labels, hidden or name in _CONTROLS, self.open[-1])
        self.events.append(element)
        self.open.append(element)
        self.open_names[name] += 1
        if name in BLOCKS:
            self.blocks.append(element)

    def end(self, name: str) -> None:
        """Close the innermost element with this name and its descendants. An unmatched block end tag adds a break."""
        if self.open_names[name]:
            while self.close().name != name:
                pass
        elif name in BLOCKS:
            self.add_break()

    def add_break(self) -> None:
        self.events += (
            Element("br", parent=self.open[-1], end=len(self.events) + 1),
            None,
        )
        self.open[-1].inside.add("br")

    def close(self) -> Element:
        element = self.open.pop()
        element.end = len(self.events)
        self.events.append(None)
        self.open_names[element.name] -= 1
        if element.name == "a":
            element.linked_words, element.links = element.words, 1
        if parent := element.parent:
            if element.name in BLOCKS:
                parent.inside.add(self.blocks.pop().name)
            parent.inside |= element.inside
            parent.words += element.words
            parent.linked_words += element.linked_words
            parent.links += element.links
        return element


def parse_html(html: str) -> list[Event]:
    """Parse HTML into well-nested events, starting with the root. Drop comments, scripts, styles and the title."""
    builder = _TreeBuilder()
    position = 0
    parse_attrs_cached = lru_cache(_parse_attributes)
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    while tag_match := _MARKUP.search(html, position):
        if tag_match.start() > position:
            builder.add_text(html[position : tag_match.start()])
        position, (closing_slash, name, raw_attrs) = tag_match.end(), tag_match.groups(
            ""
        )
        if (name := name.lower()) in ("", "html", "head", "body"):
            continue
        if name == "br":
            builder.add_break()
        elif closing_slash:
            builder.end(name)
        elif name in _RAW_TEXT_END and not _SELF_CLOSING.search(raw_attrs):
            position = _find_raw_text_end(html, name, position)
        else:
            labels, hidden = parse_attrs_cached(raw_attrs) if raw_attrs else ((), False)
            builder.start(name, labels, hidden)
            # Plain formatting tags are often unclosed or misnested, so close them immediately like void elements.
            if (
                name in _VOID_ELEMENTS
                or name in _FORMATTING
                and not (labels or hidden)
                or _SELF_CLOSING.search(raw_attrs)
            ):
                builder.close()
    builder.add_text(html[position:])
    while builder.open:
        builder.close()
    return builder.events
