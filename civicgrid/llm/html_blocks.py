"""Parse a web page into leaf blocks: spans of visible text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from civicgrid.llm.page_parts import get_parts_for_names
from civicgrid.session import register_module_by_value

register_module_by_value(__name__)

# HTML tags grouped by their role in the text flow.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
# Maps a start tag to (open tags it implicitly closes, ancestor tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Inside these elements, inline tags are part of the surrounding text regardless of their names.
TEXT_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# A longer ``aria-label`` describes an element's content rather than its role.
MAX_LABEL_WORDS = 2

_HIDDEN_STYLE_REGEX = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element that spans the page's ``blocks[first:stop]``.

    ``parts`` are the page parts inferred from its ``names``.
    """

    tag: str
    names: str
    parent: "Element | None" = field(repr=False)
    first: int
    stop: int = 0
    open_link: bool = False
    parts: frozenset[str] = frozenset()


@dataclass(slots=True)
class TextBlock:
    """Whitespace-normalised text with its innermost element and link character count."""

    text: str
    element: Element
    link_chars: int


def parse_page(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return text blocks and block-level elements in document order. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.blocks, parser.elements


def _get_element_names(tag: str, attributes: dict[str, str | None]) -> str:
    """Join an element's naming attributes, custom tag name and short ``aria-label``.

    Names on ``html`` and ``body`` are ignored because they do not identify a part of the page.
    """
    if tag in ("html", "body"):
        return ""
    names = [*map(attributes.get, NAMING_ATTRIBUTES), tag if "-" in tag else None]
    label = attributes.get("aria-label")
    if label and len(label.split()) <= MAX_LABEL_WORDS:
        names.append(label)
    return " ".join(filter(None, names))


class _BlockParser(HTMLParser):
    """HTML parser that tracks only block-level elements, so unclosed inline tags are harmless.

    An inline or custom element is treated as block-level if it appears between blocks and has a
    boilerplate name such as "ad".
    """

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.elements = [Element("document", "", None, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        # Stack of open tags in the current hidden or non-content subtree, root first.
        self._unshown: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self._ends_unshown(tag):
            self._unshown.clear()
        attributes = dict(attrs)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_REGEX.search(
            attributes.get("style") or ""
        )
        if (
            self._unshown
            or tag in NON_CONTENT_TAGS
            or hidden
            and tag not in ("html", "body")
        ):
            if tag not in VOID_TAGS:
                self._unshown.append(tag)
        elif tag == "a":
            self._current.open_link = "href" in attributes
        elif tag == "br":
            self._pieces.append(" ")
        else:
            names = _get_element_names(tag, attributes)
            if tag in BLOCK_TAGS or self._open[tag] or self._stands_apart(names):
                self._start_block(tag, names)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unshown:
            while self._unshown.pop() != tag:
                pass
        elif self._open[tag]:
            self._unshown.clear()
            self._close(tag)
        elif tag == "a" and not self._unshown:
            self._current.open_link = False
        elif tag == "p" and not self._unshown:
            self._flush()

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._pieces.append(data)
            if self._current.open_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the inherited method can raise."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._flush()
        while self._current:
            self._current.stop, self._current = len(self.blocks), self._current.parent

    def _ends_unshown(self, tag: str) -> bool:
        if len(self._unshown) != 1:
            return False
        (open_tag,) = self._unshown
        return (
            tag in BLOCK_TAGS
            if open_tag == "p"
            else tag == open_tag and tag in IMPLIED_END_TAGS
        )

    def _stands_apart(self, names: str) -> bool:
        if self._current.tag in TEXT_TAGS or not get_parts_for_names(names) - {
            "content"
        }:
            return False
        return all(map(str.isspace, reversed(self._pieces)))

    def _start_block(self, tag: str, names: str) -> None:
        self._flush()
        if self._current.tag == "p":
            self._close("p")
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open[name] for name in tags_to_close):
            element = self._current
            while element.tag not in tags_to_close and element.tag not in scope_tags:
                element = element.parent
            if element.tag in tags_to_close:
                self._close(element.tag)
        if tag not in VOID_TAGS:
            parent = self._current
            parts = get_parts_for_names(names)
            self._current = Element(
                tag,
                names,
                parent,
                len(self.blocks),
                open_link=parent.open_link,
                parts=parts,
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        self._flush()
        while True:
            element, self._current = self._current, self._current.parent
            element.stop = len(self.blocks)
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _flush(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(text, self._current, min(self._link_chars, len(text)))
            )
        self._pieces.clear()
        self._link_chars = 0
