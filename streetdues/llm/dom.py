"""Parse real-world HTML into a tree of block elements and the text blocks they contain.

Inline markup is flattened into the text. Scripts, styles and comments are skipped. As in browsers,
optional end tags are implied, unmatched end tags are ignored, and elements nested beyond a fixed
depth become siblings.
"""

from __future__ import annotations

import re
from collections.abc import Container
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

MAX_DEPTH = 120

# Elements that start a new text block, and the void elements among them.
_BLOCK_TAGS = frozenset(
    """address article aside audio blockquote br button canvas caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav object
    ol p pre search section select summary table tbody td tfoot th thead tr ul video""".split()
)
_VOID_TAGS = frozenset(("br", "hr"))

# Maps a start tag to the open elements it implicitly closes, and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Label(NamedTuple):
    """An element's tag, its class, id, role and itemprop names with digits removed, and whether it is hidden."""

    tag: str
    names: tuple[str, ...] = ()
    hidden: bool = False


@dataclass(slots=True, eq=False)
class Node:
    label: Label
    parent: Node | None = None
    children: list[Node] = field(default_factory=list)


class Block(NamedTuple):
    """Text with HTML entities decoded and whitespace collapsed, and the number of its characters inside links."""

    node: Node
    text: str
    link_chars: int


class Page:
    """A parsed HTML page. ``nodes`` lists parents before children, root first. ``blocks`` are in document order."""

    def __init__(self, html: str) -> None:
        self.nodes = [Node(Label("body"))]
        self.blocks: list[Block] = []
        self._open = self.nodes[:]
        self._pieces: list[str] = []
        self._link_chars = 0
        in_link = False
        parts = _MARKUP.split(html)
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._pieces.append(unescape(text))
                self._link_chars += len(self._pieces[-1].strip()) if in_link else 0
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_block()
                if closing_slash:
                    self._close((tag,))
                    in_link = False
                else:
                    self._start(tag, attributes)
            elif tag == "a":
                in_link = not closing_slash and "href" in attributes.lower()
        self._pieces.append(unescape(parts[-1]))
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            return
        if self._open[-1].label.tag == "p" or len(self._open) == MAX_DEPTH:
            self._open.pop()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        node = Node(_build_label(tag, attributes), self._open[-1])
        node.parent.children.append(node)
        self.nodes.append(node)
        self._open.append(node)

    def _close(self, tags: Container[str], boundary_tags: Container[str] = ()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].label.tag
            if tag in tags:
                del self._open[depth:]
            if tag in tags or tag in boundary_tags:
                return

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> Label:
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = (
        "hidden" in values
        or _INVISIBLE_STYLE.search(values.get("style", "")) is not None
    )
    return Label(tag, tuple(re.sub(r"\d+", "", names).split()), is_hidden)
