"""A lenient HTML parser that builds a tree of block-level elements with text blocks as leaves."""

import html
import re
from collections import Counter
from dataclasses import dataclass

TEXT_TAG = "#text"

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>])[^>]*+>?(.*?)(?:</\1[^>]*+>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])""",
    re.IGNORECASE,
)

# Tags grouped by layout behaviour. Any tag not listed is treated as block-level.
_INLINE_TAGS = frozenset(
    "a abbr area b base bdi bdo big body cite code col data del dfn em embed font head html i img "
    "input ins kbd label link mark meta nobr picture q rp rt ruby s samp small source span strike "
    "strong sub sup time track tt u var wbr".split()
)
# Inline tags whose text is skipped when they have a ``hidden`` attribute or ``display: none``.
_HIDEABLE_TAGS = frozenset("a b em font i label small span strong sup".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(slots=True)
class Node:
    """An element or text block. ``names`` holds stemmed class, id, role and itemprop tokens."""

    parent: int
    depth: int
    tag: str
    names: tuple[str, ...] = ()
    text: str = ""
    linked_chars: int = 0


class Page:
    """A parsed page with its ``title`` and its ``nodes`` in document order, rooted at index 0.

    Text in scripts, styles, comments, controls and hidden elements is skipped. A single ``<br>``
    is whitespace, and two in a row end a block. Missing end tags are inferred and unmatched ones
    are ignored.
    """

    def __init__(self, markup: str):
        self.nodes, self.title = [Node(-1, 0, "#root")], ""
        self._open, self._open_tags = [0], Counter()
        self._runs: list[str] = []
        self._names: tuple[str, ...] = ()
        self._linked_chars = 0
        self._in_link = False
        self._after_break = False
        # The element whose content is being skipped, and open tag counts for it and its subtree.
        self._muted_by: str | None = None
        self._muted_tags = Counter()
        self._hidden_from: int | None = None

        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            raw_tag, raw_text, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag and self._muted_by:
                self._muted_tags[tag.lower()] += not attributes.endswith("/")
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(html.unescape(raw_text).split())
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if not raw_text or self._muted_by or self._hidden_from:
            return
        if not raw_text.isspace():
            self._runs.append(html.unescape(raw_text))
            self._linked_chars += self._in_link * len(self._runs[-1])
            self._after_break = False
        elif self._runs:
            self._runs.append(" ")

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _NON_TEXT_TAGS or tag in _HIDEABLE_TAGS and _is_hidden(attributes):
            if not attributes.endswith("/"):
                self._muted_by, self._muted_tags = tag, Counter([tag])
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a"
            if not self._runs and tag not in ("html", "body"):
                self._names = _names(attributes) or self._names
        elif tag == "br" and not self._after_break:
            self._add_text(" ")
            self._after_break = True
        else:
            self._end_block()
            if tag not in ("br", "hr"):
                self._open_element(tag, attributes)

    def _open_element(self, tag: str, attributes: str) -> None:
        while self.nodes[self._open[-1]].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close_element()
        self.nodes.append(
            Node(self._open[-1], len(self._open), tag, _names(attributes))
        )
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1
        if not self._hidden_from and _is_hidden(attributes):
            self._hidden_from = self._open[-1]

    def _end_tag(self, tag: str) -> None:
        if self._muted_by and self._muted_tags[tag]:
            self._muted_tags[tag] -= 1
            if not self._muted_tags[self._muted_by]:
                self._muted_by = None
        elif tag == "a":
            self._in_link = False
        elif self._open_tags.get(tag):
            self._muted_by = None
            self._end_block()
            while self._close_element() != tag:
                pass

    def _close_element(self) -> str:
        node_index = self._open.pop()
        if node_index == self._hidden_from:
            self._hidden_from = None
        self._in_link = False
        self._open_tags[self.nodes[node_index].tag] -= 1
        return self.nodes[node_index].tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._runs).split()):
            parent = self._open[-1]
            linked_chars = min(self._linked_chars, len(text))
            self.nodes.append(
                Node(parent, len(self._open), TEXT_TAG, self._names, text, linked_chars)
            )
        self._runs, self._names, self._linked_chars = [], (), 0


def _is_hidden(attributes: str) -> bool:
    lowered = attributes.lower()
    return ("none" in lowered or "hidden" in lowered) and bool(
        _HIDDEN_PATTERN.search(attributes)
    )


def _names(attributes: str) -> tuple[str, ...]:
    tokens = (
        _NAME_WORD_PATTERN.findall(
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
        if attributes
        else ()
    )
    return tuple(sorted({token[:6].lower() for token in tokens}))
