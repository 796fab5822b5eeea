"""Parse possibly malformed HTML into visible text blocks and their enclosing elements."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Tags grouped by how browsers render them: text blocks, block containers, void elements, and
# elements that contribute no visible page text.
TEXT_TAGS = _tag_set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary"
)
_CONTAINER_TAGS = _tag_set(
    """article aside body center details dialog div dl fieldset figure footer form header hgroup
    html legend main menu nav ol search section table tbody td tfoot th thead tr ul"""
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _tag_set(
    """audio button canvas datalist iframe noframes noscript object script select style svg
    template textarea title video"""
)
_BLOCK_TAGS = TEXT_TAGS | _CONTAINER_TAGS

# The open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_WHITESPACE_PATTERN = re.compile(r"[\t-\r ]{2,}|[\t-\r]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """A DOM element. ``box`` is its nearest block-level ancestor, or itself if block-level."""

    __slots__ = ("tag", "attributes", "parent", "depth", "box", "is_hidden", "is_link")

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.box = parent.box if parent and tag not in _BLOCK_TAGS else self
        self.is_link = bool(parent) and (
            parent.is_link or tag == "a" and "href" in attributes
        )
        self.is_hidden = bool(parent) and (
            parent.is_hidden
            or tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between line-breaking tags, with the innermost element that encloses it."""

    text: str
    element: Element
    link_share: float


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Parse elements and blocks in document order, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html", {}, None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._parts = []
        self._linked = 0
        self._around = None
        # The outermost element visited since the block's first text node.
        self._outermost = self._current

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in _BLOCK_TAGS or tag in ("br", "hr")) and not self._current.is_hidden:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if (
            tag in _BLOCK_TAGS
            and self._current.is_hidden == self._current.box.is_hidden
        ):
            for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.box.tag == end_tag:
                    self._close(self._current.box)
        self._current = Element(
            tag, {name: value or "" for name, value in attrs}, self._current
        )
        self._open[tag].append(self._current)
        self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if (tag in _BLOCK_TAGS or tag == "br") and not self._current.is_hidden:
            self.end_block()
        if self._open[tag]:
            element = self._open[tag][-1]
            # An inline formatting end tag does not close the block elements opened inside it.
            if (
                element.box in (element, self._current.box)
                or element.is_hidden
                or tag == "a"
            ):
                self._close(element)

    def handle_data(self, data: str) -> None:
        if self._current.is_hidden:
            return
        self._parts.append(data)
        if data.strip():
            self._around = self._outermost = (
                self._outermost if self._around else self._current
            )
            self._linked += len(data.strip()) * self._current.is_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a bogus comment, as browsers do; the base class may reject it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._around:
            text = _WHITESPACE_PATTERN.sub(" ", "".join(self._parts)).strip(" ")
            self.blocks.append(
                Block(text, self._around, min(1.0, self._linked / len(text)))
            )
        self._parts, self._linked, self._around = [], 0, None

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent
        if self._current.depth < self._outermost.depth:
            self._outermost = self._current
