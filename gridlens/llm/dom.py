"""Parse possibly malformed HTML into a tree of block elements and text nodes."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

ROOT, TEXT, INLINE = "#root", "#text", "#inline"
# Elements that start a new text block. Others are inline and need a hint attribute to get a node.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes a <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Matches, in order: a comment, an element not rendered as page text, a tag, a declaration.
MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<unseen>script|style|title|textarea|select|noscript|template|iframe|svg)"
    r"(?=[\s>])(?![^>]*/>).*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)"
    r"""(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE,
)
HINT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE
)


class Node(NamedTuple):
    """An element, text block or inline span. Parents are listed before their children."""

    parent: int
    depth: int
    tag: str
    attributes: str = ""
    text: str = ""
    link_chars: int = 0
    # For text blocks with inline spans: the text before whitespace normalization.
    untidy_text: str = ""
    # For inline spans: the start and stop offsets in the parent's ``untidy_text``.
    span: tuple[int, int] = (0, 0)


def remove_inline_spans(block: Node, inline_nodes: Iterable[Node]) -> str:
    """Return the block's text with the given inline spans removed."""
    segments, position = [], 0
    for start, stop in sorted(node.span for node in inline_nodes):
        segments.append(block.untidy_text[position:start])
        position = max(position, stop)
    if not position:
        return block.text
    return " ".join("".join([*segments, block.untidy_text[position:]]).split())


def parse(html: str) -> list[Node]:
    """Parse a page into nodes. Accepts any string; unclosed elements end at the end of input."""
    builder, position = _TreeBuilder(), 0
    for markup in MARKUP_PATTERN.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            builder.end(markup["tag"].lower())
        elif markup["tag"]:
            builder.start(markup["tag"].lower(), markup["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, 0, ROOT)]
        self._open, self._open_tags = [0], Counter()
        self._in_link = self._after_break = False
        self._begin_block()

    def add_text(self, raw: str) -> None:
        if raw and (self._pieces or not raw.isspace()):
            self._pieces.append(unescape(raw))
            self._length += len(self._pieces[-1])
            self._link_chars += len(raw) * self._in_link
            self._after_break &= raw.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                top := self.nodes[self._open[-1]].tag
            ) == "p" or top in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
            self.nodes.append(Node(self._open[-1], len(self._open), tag, attributes))
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        else:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            self._open_inline[tag].append((attributes, self._length))

    def end(self, tag: str) -> None:
        if self._open_inline.get(tag):
            attributes, start = self._open_inline[tag].pop()
            if start < self._length and HINT_ATTRIBUTE_PATTERN.search(attributes):
                self._stretches.append((attributes, (start, self._length)))
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self.end_block()
            while self._close() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        raw_text = "".join(self._pieces)
        if text := " ".join(raw_text.split()):
            block_index = len(self.nodes)
            depth = len(self._open)
            link_chars = min(self._link_chars, len(text))
            raw_text = raw_text if self._stretches else ""
            self.nodes.append(
                Node(self._open[-1], depth, TEXT, "", text, link_chars, raw_text)
            )
            for attributes, span in self._stretches:
                self.nodes.append(
                    Node(block_index, depth + 1, INLINE, attributes, span=span)
                )
        self._begin_block()

    def _begin_block(self) -> None:
        """Reset per-block state. Inline elements that are still open produce no span."""
        self._pieces, self._stretches, self._open_inline = [], [], defaultdict(list)
        self._length = self._link_chars = 0

    def _close(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag
