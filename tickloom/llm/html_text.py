"""Extract the visible text of web pages, laid out as a text browser would show it.

Blocks start new lines and paragraphs are separated by a blank line. List items get markers and
hanging indents, table cells are aligned in columns, and preformatted text keeps its spacing. All
visible text is included, even menus and footers. Pages are rendered without a shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.batches import map_texts
from tickloom.llm.html_selectors import Ancestry
from tickloom.llm.html_styles import Styles
from tickloom.llm.html_tree import HEADINGS, Element, parse

# Cap padding so that one oversized cell can't inflate the whole table. Text is never truncated.
MAX_PADDING = 120
MAX_ALIGNED_COLUMNS = 100

_GUTTER = 2
_LISTS = frozenset(("dir", "menu", "ol", "ul"))
_TAGS_WITH_MARGINS = (
    HEADINGS | _LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTS = {"blockquote": "    ", "dd": "    "}
_INPUTS_WITHOUT_TEXT = frozenset(
    "checkbox color file hidden image password radio range".split()
)
# Roman numeral templates for the digits 0 to 9. 0, 1 and 2 index a place's one, five and ten.
_ROMAN_DIGITS = ("", "0", "00", "000", "01", "1", "10", "100", "1000", "02")
_COLLAPSIBLE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a fixed-width font."""
    if line.isascii():
        return len(line)
    spacing_chars = (
        char for char in line if unicodedata.category(char) not in ("Mn", "Me", "Cf")
    )
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF") for char in spacing_chars
    )


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _format_list_number(number: int, list_type: str) -> str:
    """Format a list number as letters (``a``, ``A``), Roman numerals (``i``, ``I``) or digits."""
    label = str(number)
    if list_type in ("a", "A") and number > 0:
        prefix, last = divmod(number - 1, 26)
        label = (_format_list_number(prefix, list_type) if prefix else "") + chr(
            ord("a") + last
        )
    elif list_type in ("i", "I") and 0 < number < 4000:
        places = zip(f"{number:04d}", ("m", "cdm", "xlc", "ivx"))
        label = "".join(
            symbols[int(n)]
            for digit, symbols in places
            for n in _ROMAN_DIGITS[int(digit)]
        )
    return label.upper() if list_type.isupper() else label


class _Flow:
    """Accumulates the lines of one layout box, collapsing adjacent spaces and margins."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._space = self._margin = False

    def write(self, text: str, white_space: str = "normal") -> None:
        preserve_spaces = white_space in ("pre", "pre-wrap", "break-spaces")
        lines = (
            text.split("\n") if preserve_spaces or white_space == "pre-line" else [text]
        )
        for index, line in enumerate(lines):
            if index:
                self.break_line()
            if not preserve_spaces:
                line = _COLLAPSIBLE.sub(" ", line)
            content = line if preserve_spaces else line.strip(" ")
            self._space |= line[:1] != content[:1]
            if content:
                self._parts.append(
                    " " + content if self._space and self._parts else content
                )
                self._space = line[-1] != content[-1]

    def break_line(self) -> None:
        self.place(["".join(self._parts).replace("\xa0", " ").rstrip()])
        self._parts = []

    def end_block(self, margin: bool) -> None:
        if self._parts:
            self.break_line()
        self._margin |= margin

    def place(self, lines: list[str]) -> None:
        if lines:
            if self._margin and self._lines and self._lines[-1] and lines[0]:
                self._lines.append("")
            self._lines += lines
            self._margin = False

    def lines(self) -> list[str]:
        self.end_block(False)
        non_empty = [index for index, line in enumerate(self._lines) if line]
        return self._lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []


class _ListMarkers:
    """Generates the bullets or numbers of one list."""

    def __init__(self, list_element: Element, style: dict[str, str]) -> None:
        self.kind = "none" if style.get("list-style") == "none" else list_element.tag
        self.numerals = list_element.attributes.get("type", "1")
        self.step = -1 if "reversed" in list_element.attributes else 1
        n_items = sum(
            getattr(child, "tag", "") == "li" for child in list_element.children
        )
        self.next = _get_int_attribute(
            list_element, "start", 1 if self.step > 0 else n_items
        )

    def take(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.next)
        self.next = number + self.step
        return {
            "ol": f"{_format_list_number(number, self.numerals)}. ",
            "none": "",
        }.get(self.kind, "- ")


class _InheritedStyle(NamedTuple):
    visible: bool = True
    white_space: str = "normal"
    markers: _ListMarkers | None = None
    ancestry: Ancestry = Ancestry()


class _Cell(NamedTuple):
    first: int
    stop: int
    lines: list[str]
    alignment: str


def _align_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield a table's lines, sizing columns to fit their cells. Empty columns have zero width."""
    widths = [0] * (MAX_ALIGNED_COLUMNS + 1)
    non_empty_cells = (cell for row in rows for cell in row if cell.lines)
    for first, stop, lines, _ in sorted(
        non_empty_cells, key=lambda cell: cell.stop - cell.first
    ):
        required_width = min(max(map(_display_width, lines)), MAX_PADDING) + _GUTTER
        widths[stop - 1] += max(required_width - sum(widths[first:stop]), 0)
    offsets = [0, *accumulate(widths)]

    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        parts, line_widths = [[] for _ in range(height)], [0] * height
        for first, stop, lines, alignment in row:
            for index, line in enumerate(lines):
                slack = max(
                    offsets[stop] - offsets[first] - _GUTTER - _display_width(line), 0
                )
                start = offsets[first] + {"right": slack, "center": slack // 2}.get(
                    alignment, 0
                )
                gap = max(
                    start - line_widths[index], _GUTTER if line_widths[index] else 0
                )
                parts[index] += [" " * gap, line]
                line_widths[index] += gap + _display_width(line)
        yield from ("".join(line).rstrip() for line in parts)


class _Renderer:
    def __init__(self, styles: Styles) -> None:
        self.styles = styles

    def _shown(self, parent: Element, inherited: _InheritedStyle) -> Iterator[tuple]:
        """Yield each child that takes part in layout, with its own and its inheritable style."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if is_collapsed and getattr(child, "tag", "") != "summary":
                continue
            if isinstance(child, str):
                yield child, {}, inherited
                continue
            style, ancestry = self.styles.of(child, inherited.ancestry)
            if style.get("display") != "none":
                visibility_map = {"visible": True, "hidden": False, "collapse": False}
                child_inherited = _InheritedStyle(
                    visibility_map.get(style.get("visibility"), inherited.visible),
                    style.get("white-space", inherited.white_space),
                    (
                        _ListMarkers(child, style)
                        if child.tag in _LISTS
                        else inherited.markers
                    ),
                    ancestry,
                )
                yield child, style, child_inherited

    def box(self, element: Element, inherited: _InheritedStyle) -> list[str]:
        flow = _Flow()
        self._fill(flow, element, inherited)
        return flow.lines()

    def _fill(self, flow: _Flow, parent: Element, inherited: _InheritedStyle) -> None:
        for child, style, child_inherited in self._shown(parent, inherited):
            display = style.get("display", "inline")
            if isinstance(child, str):
                flow.write(
                    *(
                        (child, child_inherited.white_space)
                        if child_inherited.visible
                        else " "
                    )
                )
            elif child.tag == "br":
                flow.break_line()
            elif child.tag == "input":
                input_type, value = (
                    child.attributes.get(name, "") for name in ("type", "value")
                )
                if (
                    child_inherited.visible
                    and input_type.lower() not in _INPUTS_WITHOUT_TEXT
                ):
                    flow.write(f" {value} ")
            elif child.tag == "table" or not display.startswith(("inline", "contents")):
                margin = child.tag in _TAGS_WITH_MARGINS and not (
                    child.tag in _LISTS and inherited.markers
                )
                flow.end_block(margin)
                self._block(flow, child, child_inherited)
                flow.end_block(margin)
            else:
                sep = (
                    " "
                    if display.startswith("inline-") or child.tag in ("button", "li")
                    else ""
                )
                flow.write(sep)
                self._fill(flow, child, child_inherited)
                flow.write(sep)

    def _block(self, flow: _Flow, block: Element, inherited: _InheritedStyle) -> None:
        if block.tag == "table":
            flow.place(self._table(block, inherited))
        elif block.tag == "li" or block.tag in _INDENTS:
            prefix = _INDENTS.get(block.tag) or (
                inherited.markers.take(block) if inherited.markers else "- "
            )
            lines = self.box(block, inherited)
            indented_lines = [line and " " * len(prefix) + line for line in lines[1:]]
            flow.place([prefix + line for line in lines[:1]] + indented_lines)
        else:
            self._fill(flow, block, inherited)

    def _table(self, table: Element, inherited: _InheritedStyle) -> list[str]:
        captions = []
        rows = []
        group_order = {"thead": -1, "tfoot": 1}
        groups = sorted(
            self._shown(table, inherited), key=lambda x: group_order.get(x[0].tag, 0)
        )
        for group, _, group_inherited in groups:
            if group.tag == "caption":
                captions += self.box(group, group_inherited)
                continue
            occupied_until = [0] * (MAX_ALIGNED_COLUMNS + 1)
            for row, _, row_inherited in self._shown(group, group_inherited):
                cells, column = [], 0
                for cell, style, cell_inherited in self._shown(row, row_inherited):
                    while column < MAX_ALIGNED_COLUMNS and occupied_until[column] > len(
                        rows
                    ):
                        column += 1
                    stop = min(
                        column + max(_get_int_attribute(cell, "colspan", 1), 1),
                        len(occupied_until),
                    )
                    end_row = len(rows) + (
                        _get_int_attribute(cell, "rowspan", 1) or len(group.children)
                    )
                    occupied_until[column:stop] = [end_row] * (stop - column)
                    alignment = style.get(
                        "text-align", cell.attributes.get("align", "").lower()
                    )
                    cells.append(
                        _Cell(column, stop, self.box(cell, cell_inherited), alignment)
                    )
                    column = min(stop, MAX_ALIGNED_COLUMNS)
                rows.append(cells)
        return [*captions, *_align_table_rows(rows)]


def render(html: str) -> str:
    """Return the visible text of one page."""
    root, stylesheets = parse(html)
    return "\n".join(
        _Renderer(Styles(stylesheets)).box(
            Element("page", children=[root]), _InheritedStyle()
        )
    )


def extract_text(pages: DataFrame, carry: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Return the ``carry`` columns and the visible ``text`` of each page's full ``html``.

    Any string is accepted. Null or empty pages and pages with no visible content yield empty text.
    """

    def render_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[render(html) for html in html_batch.to_pylist()]]

    return map_texts(pages, render_batch, "text string", carry, column="html")
