"""Parse HTML into leaf blocks: the runs of visible text between block-level tags, each with its ancestors."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they are displayed and closed.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_IMPLIED_TAGS = frozenset({"html", "head", "body"})
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element. `names` joins its class, id, role and itemprop attributes."""

    tag: str
    names: str
    parent: "Element | None"


@dataclass
class Block:
    """A text block (entities decoded, whitespace collapsed) with its link character count and enclosing element."""

    text: str
    link_chars: int
    element: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order. Unclosed and unmatched tags are repaired much as in a browser."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._element = Element("body", "", None)
        self._open: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._hidden_depth = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag == "hr":
            self.end_block()
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        attributes = dict(attrs)
        if _is_block(tag):
            if (
                not self._hidden_depth
                or self._open[self._hidden_depth - 1] == self._element.tag
            ):
                while (
                    self._element.tag == "p"
                    or self._element.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ())
                ):
                    self.handle_endtag(self._element.tag)
            self.end_block()
            names = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
            )
            self._element = Element(tag, names, self._element)
        self._open.append(tag)
        self._open_counts[tag] += 1
        if not self._hidden_depth and (
            tag in _NON_TEXT_TAGS or attributes and _is_hidden(attributes)
        ):
            self._hidden_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag] or (
            tag in _INLINE_TAGS and _is_block(self._open[-1])
        ):
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if _is_block(closed_tag):
                self.end_block()
                self._element = self._element.parent
        if len(self._open) < self._hidden_depth:
            self._hidden_depth = 0

    def handle_data(self, data: str) -> None:
        if not self._hidden_depth:
            self._parts.append(data)
            if self._open_counts["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        # Browsers parse `<![...>` as a comment, while the base class may raise an error.
        return self.parse_bogus_comment(position, report)

    def end_block(self) -> None:
        if self._parts and not self._hidden_depth:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(text, self._link_chars, self._element))
            self._parts, self._link_chars = [], 0


def _is_block(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
