"""Parse HTML into an element tree, tolerating malformed markup and inferring omitted tags."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# Beyond this depth elements become siblings, as in browsers. No text is lost.
MAX_DEPTH = 150

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("thead", "tbody", "tfoot"))
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main menu nav ol p plaintext pre search
    section summary table ul xmp""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_TABLE_CONTAINERS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption"}
_SCOPES = CELLS | {"caption", "table", "template", "object"}
_ITEM_SCOPES = _SCOPES | BLOCKS - {"address", "div", "p"}
# A start tag closes the nearest open element in the first set, unless one in the second is nearer.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPES),
    "dd": ({"dd", "dt"}, _ITEM_SCOPES),
    "dt": ({"dd", "dt"}, _ITEM_SCOPES),
    "a": ({"a"}, _SCOPES | BLOCKS),
    "button": ({"button"}, _SCOPES),
    "option": ({"option"}, _SCOPES | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPES | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPES | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPES | {"ruby"}),
}

# Anything that starts like markup matches without backtracking, so scanning takes linear time.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A tag with its attributes and its children, which are elements and strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def _is_styled(element: Element) -> bool:
    return not element.attributes.keys().isdisjoint(("class", "hidden", "id", "style"))


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text


class _TreeBuilder:
    """Tracks the open-element stack. ``html`` and ``body`` are always open; ``head`` is omitted."""

    def __init__(self) -> None:
        body = Element("body")
        self.open = [Element("html", children=[body]), body]
        self.interrupted: list[Element] = []

    def _find(self, tags: Collection[str], scopes: Collection[str] = ()) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 1, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scopes:
                break
        return 0

    def _close(self, depth: int) -> None:
        if depth:
            closed, *descendants = self.open[depth:]
            del self.open[depth:]
            # Unclosed formatting elements are reopened later. Only styled ones affect the output.
            styled = [
                node
                for node in descendants
                if node.tag in _FORMATTING and _is_styled(node)
            ]
            in_table = closed.tag in _TABLE_PARTS or closed.tag in _SCOPES
            self.interrupted = [] if in_table else (self.interrupted + styled)[-3:]

    def _append(self, node: Element | str) -> None:
        """Add a node to the current element. Misplaced table content goes before the table."""
        if (
            self.open[-1].tag in _TABLE_CONTAINERS
            and getattr(node, "tag", "") not in _TABLE_PARTS
        ):
            self.open[self._find(["table"]) - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _push(self, element: Element) -> None:
        if len(self.open) >= MAX_DEPTH and element.tag not in _TABLE_PARTS:
            del self.open[MAX_DEPTH - 1 :]
            while self.open[-1].tag in _TABLE_CONTAINERS:
                self.open.pop()
        self._append(element)
        if element.tag not in _VOID:
            self.open.append(element)

    def _resume_formatting(self) -> None:
        while self.interrupted:
            element = self.interrupted.pop(0)
            self._push(Element(element.tag, element.attributes))

    def _enter_table(self, tag: str) -> bool:
        """Make a table part's parent the current element, adding a missing ``tbody`` or ``tr``."""
        depth = self._find(["table"], ["template"])
        if not depth:
            return False
        levels = [("tbody", ROW_GROUPS), ("tr", {"tr"})]
        for implied_tag, tags in levels[: 2 if tag in CELLS else int(tag == "tr")]:
            depth += 1
            if depth >= len(self.open) or self.open[depth].tag not in tags:
                del self.open[depth:]
                self._push(Element(implied_tag))
        del self.open[depth + 1 :]
        self.interrupted = []
        return True

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in ("html", "body"):
            root = self.open[tag == "body"]
            root.attributes = attributes | root.attributes
            return
        if (
            tag in ("head", "colgroup")
            or tag in _TABLE_PARTS
            and not self._enter_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(self._find(*_IMPLIED_END_TAGS[tag]))
        if tag == "table":
            self._close(self._find(["table"], _SCOPES))
        if tag in BLOCKS:
            self._close(self._find(["p"], _SCOPES))
            if tag in HEADINGS and self.open[-1].tag in HEADINGS:
                self.open.pop()
        else:
            self._resume_formatting()
        self._push(Element(tag, attributes))
        if self_closing and tag not in _VOID and self._find(["svg", "math"]):
            self.open.pop()

    def end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._find(["p"], _SCOPES):
            self._append(Element(tag))
        elif tag in _TABLE_PARTS or tag in ("table", "template"):
            self._close(
                self._find(
                    [tag], ["template"] if tag == "template" else ["table", "template"]
                )
            )
        elif tag in BLOCKS or tag in ("button", "object"):
            scopes = _SCOPES | {"ol", "ul"} if tag == "li" else _SCOPES
            self._close(self._find(HEADINGS if tag in HEADINGS else [tag], scopes))
        elif any(element.tag == tag for element in self.interrupted):
            self.interrupted = [
                element for element in self.interrupted if element.tag != tag
            ]
        elif depth := self._find([tag], _SCOPES):
            self._end_inline(depth)

    def _end_inline(self, depth: int) -> None:
        """Close an inline element. Open blocks inside it stay open but stop inheriting its style."""
        inline, *descendants = self.open[depth:]
        blocks = [element for element in descendants if element.tag in BLOCKS]
        if blocks and not _is_styled(inline):
            del self.open[depth]
            return
        self._close(depth)
        for block in blocks:
            self._push(Element(block.tag, block.attributes))

    def text(self, text: str) -> None:
        if text and (self.open[-1].tag not in _TABLE_CONTAINERS or not text.isspace()):
            self._resume_formatting()
            self._append(text)


def parse(html: str) -> tuple[Element, list[tuple[str, str]]]:
    """Return a page's root ``html`` element and a ``(media, text)`` pair for each stylesheet."""
    html = re.sub(r"\r\n?", "\n", html.removeprefix("﻿")).replace("\0", "")
    builder, stylesheets, pos = _TreeBuilder(), [], 0
    while match := _MARKUP.search(html, pos):
        builder.text(_decode_entities(html[pos : match.start()]))
        (closing, tag, raw_attributes), pos = match.groups(), match.end()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
            continue
        pairs = reversed(_ATTRIBUTE.findall(raw_attributes))
        attributes = {
            name.lower(): _decode_entities("".join(values)) for name, *values in pairs
        }
        builder.start(tag, attributes, raw_attributes.endswith("/"))
        if (tag in _RAW_TEXT or tag == "plaintext") and builder.open[-1].tag == tag:
            end_pattern = rf"</{tag}[\s/>]|\Z" if tag in _RAW_TEXT else r"\Z"
            end = re.compile(end_pattern, re.IGNORECASE).search(html, pos).start()
            raw_text, pos = html[pos:end], end
            builder.text(
                _decode_entities(raw_text) if tag in ("textarea", "title") else raw_text
            )
            if tag == "style" and all(
                element.tag != "template" for element in builder.open
            ):
                stylesheets.append((attributes.get("media", ""), raw_text))
    builder.text(_decode_entities(html[pos:]))
    return builder.open[0], stylesheets
