"""CRF features for a block, derived from its DOM ancestors, its text and its position in the page."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from tillstream.llm.extraction.blocks import Block, Element

# Consecutive blocks are either in different containers (0) or in the same container (1).
NUM_LINK_TYPES = 2

# Common keywords in class, id and role attributes, grouped by the page section they indicate.
NAME_HINTS = {
    "content": "article articlebody content entry main post story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toc topnav",
    "header": "header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer imprint legal",
    "side": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comment": "comment commentlist comments discussion feedback replies reply respond responses",
    "extra": "byline meta share sharing social tags toolbar",
}

_HINT_BY_WORD = {
    word: hint for hint, words in NAME_HINTS.items() for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LANDMARK_TAGS = frozenset(
    "article aside dialog footer form header main menu nav".split()
)
# Text-flow and table elements normally share their parent's container. Any other element starts a new one.
_FLOW_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_TABLE_TAGS = frozenset("tbody td tfoot th thead tr".split())


class _Ancestry(NamedTuple):
    marks: frozenset[str]
    nearest: tuple[str, ...]
    container: Element


def page_features(blocks: Sequence[Block]) -> tuple[list[list[str]], list[int]]:
    """Return each block's feature names and the type of its link to the previous block."""
    cache: dict[Element, _Ancestry] = {}
    ancestries = [_resolve_ancestry(block.element, cache) for block in blocks]
    prose_chars: Counter[Element] = Counter()
    for block, ancestry in zip(blocks, ancestries):
        prose_chars[ancestry.container] += max(1, len(block.text) - block.link_chars)
    max_prose_chars = max(prose_chars.values(), default=1)
    h1_containers = {
        ancestry.container
        for block, ancestry in zip(blocks, ancestries)
        if block.element.tag == "h1"
    }
    page_markers = {"in:article", "in:main"}.intersection(
        frozenset().union(*{entry.marks for entry in ancestries})
    )

    features = []
    link_types = []
    prev_container = None
    position = "before_headline" if h1_containers else "no_headline"
    for block, (markers, nearest_markers, container) in zip(blocks, ancestries):
        position = "from_headline" if block.element.tag == "h1" else position
        features.append(
            [
                *markers,
                *nearest_markers,
                *(f"not_{marker}" for marker in page_markers - markers),
                *_text_features(block),
                f"tag:{block.element.tag}",
                f"container_prose:{(16 * prose_chars[container] // max_prose_chars).bit_length()}",
                f"container_headed:{container in h1_containers}",
                position,
            ]
        )
        link_types.append(int(container is prev_container))
        prev_container = container
    return features, link_types


def _text_features(block: Block) -> Iterator[str]:
    text = block.text
    yield f"length:{min(len(text).bit_length(), 10) // 2}"
    yield f"links:{-(-3 * min(block.link_chars, len(text)) // len(text))}"
    if text[-1] in ".!?。":
        yield "sentence"
    if "©" in text[:12]:
        yield "copyright"


def _resolve_ancestry(element: Element, cache: dict[Element, _Ancestry]) -> _Ancestry:
    """Derive an element's ancestry from its parent's, caching results so even deeply nested pages take linear time."""
    path = []
    while element is not None and element not in cache:
        path.append(element)
        element = element.parent
    ancestry = (
        cache[element]
        if element
        else _Ancestry(frozenset(), ("nearest:none",), path[-1])
    )
    for element in reversed(path):
        element_markers = {
            _HINT_BY_WORD.get(word.lower())
            for word in _NAME_WORD.findall(element.names)
        } - {None}
        # Other hints take precedence over "content": "comment-text" is a comment and "main-menu" is a menu.
        element_markers = {
            f"{hint}_name" for hint in element_markers - {"content"} or element_markers
        }
        if element.tag in _LANDMARK_TAGS:
            element_markers.add(
                "inner_article"
                if element.tag == "article" and "in:article" in ancestry.marks
                else element.tag
            )
        shares_container = (
            element.tag in _FLOW_TAGS or element.tag in _TABLE_TAGS
        ) and not element_markers
        if element.tag in _FLOW_TAGS and element.parent.tag == "td":
            # Treat a table cell that contains paragraphs as a layout column.
            ancestry = ancestry._replace(container=element.parent)
        if element_markers:
            markers = ancestry.marks | {f"in:{marker}" for marker in element_markers}
            ancestry = _Ancestry(
                markers,
                tuple(f"nearest:{marker}" for marker in element_markers),
                element,
            )
        elif not shares_container:
            ancestry = ancestry._replace(container=element)
        cache[element] = ancestry
    return ancestry
