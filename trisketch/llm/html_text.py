"""Extract the visible text of web pages, rendering blocks, lists and tables as plain text."""

# Defer annotation evaluation so code serialized to executors does not reference this module's type alias.
from __future__ import annotations

import re
import unicodedata
from collections.abc import Generator, Iterable
from dataclasses import dataclass
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column

from trisketch.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
    tag_set,
)
from trisketch.llm.texts import map_texts

# Default browser styles: which elements are hidden, have margins, or preserve whitespace.
_HIDDEN_TAGS = tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video"""
)
_LIST_TAGS = tag_set("dir menu ol ul")
_PREFORMATTED_TAGS = tag_set("listing plaintext pre textarea xmp")
_MARGIN_TAGS = (
    HEADING_TAGS
    | _LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_LINE_BREAKING_TAGS = (
    BLOCK_TAGS | CELL_TAGS | tag_set("caption legend option textarea tr")
)
_INDENTED_TAGS = tag_set("blockquote dd")
_BLOCK_DISPLAYS = tag_set("block flex flow-root grid list-item table table-row")
_VISIBILITIES = {"visible": True, "hidden": False, "collapse": False}
_LABELLED_INPUT_TYPES = tag_set("button email number reset search submit tel text url")

MAX_NESTING_LEVELS = 32

_INDENT = "  "
_COLUMN_GAP = 2
_MAX_COLUMN_WIDTH = 80
# Maximum colspan allowed by the HTML standard.
_MAX_CELL_SPAN = 1000
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]+")

# A generator that yields a child generator per nested element and resumes once ``_run_trampoline`` exhausts it.
type _Steps[Result] = Generator[_Steps[None], None, Result]


def extract_visible_text(
    html: Column | str, max_levels: int = MAX_NESTING_LEVELS
) -> Column:
    """Return a column with the visible text of each HTML page; see ``render_html``.

    Null input yields an empty string. Rows are rendered independently, so duplicate rows produce
    the same text, other columns have no effect, and an empty DataFrame stays empty.
    """

    def render_batch(pages: pa.Array) -> pa.Array:
        decoded_pages = (
            page.decode(errors="replace")
            for page in pages.cast(pa.binary()).to_pylist()
        )
        return pa.array(
            [render_html(page, max_levels) for page in decoded_pages], pa.string()
        )

    return map_texts(html, lambda: render_batch, "string")


def render_html(page: str, max_levels: int = MAX_NESTING_LEVELS) -> str:
    """Render the visible text of a page, including navigation and footers.

    Blocks start on a new line, and blocks with margins, such as paragraphs, are separated by a
    blank line. List items get a dash or number and a hanging indent. Table cells are padded into
    aligned columns. Whitespace collapses outside preformatted text. Scripts, styles, the title and
    content hidden by an attribute or inline style are omitted. Stylesheets are not evaluated.

    Two limits bound the padding without dropping text. Columns are at most 80 characters wide;
    after a wider cell, the row continues on the next line. Lists, quotes and tables nested deeper
    than ``max_levels`` get no further indentation or column alignment.
    """
    layout = _Layout(max_levels)
    _run_trampoline(
        layout.add([parse_html(page)], _Style(visible=True, preformatted=False))
    )
    return "\n".join(layout.finish())


@dataclass(frozen=True)
class _Style:
    """Style properties inherited by an element's children."""

    visible: bool
    preformatted: bool


@dataclass(frozen=True)
class _Cell:
    column: int
    span: int
    lines: list[str]


def _run_trampoline(steps: _Steps[None]) -> None:
    """Run generators depth-first on an explicit stack, since pages can exceed Python's recursion limit."""
    stack = [steps]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()


class _Layout:
    """Accumulates output lines. Line breaks are deferred until text follows, so adjacent margins collapse."""

    def __init__(self, levels_left: int) -> None:
        self._levels_left = levels_left
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._breaks, self._space = 0, False
        self._indent = self._next_indent = ""
        # [next item number, increment] for each open list, or None if the list is unordered.
        self._numbering: list[list[int] | None] = []

    def add(self, nodes: Iterable[Element | str], style: _Style) -> _Steps[None]:
        for node in nodes:
            if not isinstance(node, str):
                yield self._element(node, style)
            elif style.visible:
                self._text(node, style)

    def finish(self) -> list[str]:
        self._end_line()
        return self._lines

    def _element(self, element: Element, parent_style: _Style) -> _Steps[None]:
        tag = element.tag
        display, style = _compute_style(element, parent_style)
        if display == "none":
            return
        if tag == "br":
            self._breaks += 1
            return
        if display == "inline":
            yield from self.add(_get_rendered_children(element), style)
            return
        is_nested_list = tag in _LIST_TAGS and self._numbering
        breaks = 2 if tag in _MARGIN_TAGS and not is_nested_list else 1
        self._breaks = max(self._breaks, breaks)
        if tag == "table" and self._levels_left > 0:
            yield from self._table(element, style)
        elif tag in _LIST_TAGS:
            self._numbering.append(_numbering(element))
            yield from self.add(element.children, style)
            self._numbering.pop()
        elif tag == "li" or tag in _INDENTED_TAGS:
            marker = self._marker(element) if tag == "li" else _INDENT
            yield from self._indented(element, style, marker)
        else:
            yield from self.add(_get_rendered_children(element), style)
        self._breaks = max(self._breaks, breaks)

    def _marker(self, item: Element) -> str:
        if not self._numbering or not (numbering := self._numbering[-1]):
            return "- "
        number = _number(item, "value", numbering[0])
        numbering[0] = number + numbering[1]
        return f"{number}. "

    def _indented(self, element: Element, style: _Style, marker: str) -> _Steps[None]:
        outer_width = len(self._indent)
        self._indent += " " * len(marker) * (self._levels_left > 0)
        self._next_indent = self._next_indent[:outer_width] + marker
        self._levels_left -= 1
        yield from self.add(element.children, style)
        self._levels_left += 1
        self._indent, self._next_indent = (
            " " * outer_width,
            self._next_indent[:outer_width],
        )

    def _table(self, table: Element, style: _Style) -> _Steps[None]:
        rows: list[list[_Cell]] = []
        group_order = {"thead": -1, "tfoot": 1}
        groups = yield from self._parts_of(table, ROW_GROUP_TAGS, style)
        for group, group_style in sorted(
            groups, key=lambda part: group_order.get(part[0].tag, 0)
        ):
            rowspan_ends: dict[int, int] = {}
            group_rows = yield from self._parts_of(group, {"tr"}, group_style)
            for row_index, (row, row_style) in enumerate(group_rows):
                cells = yield from self._parts_of(row, CELL_TAGS, row_style)
                rows.append(
                    (
                        yield from _assign_cell_columns(
                            cells, row_index, rowspan_ends, self._levels_left - 1
                        )
                    )
                )
        self._write_lines(_align_table_rows(rows))

    def _parts_of(
        self, parent: Element, tags: Iterable[str], style: _Style
    ) -> _Steps[list[tuple[Element, _Style]]]:
        """Return displayed children matching ``tags``. Others, such as captions, render before the rows."""
        parts = []
        for child in parent.children:
            if child.tag not in tags:
                yield from self.add([child], style)
            elif (computed_style := _compute_style(child, style))[0] != "none":
                parts.append((child, computed_style[1]))
        return parts

    def _text(self, text: str, style: _Style) -> None:
        if style.preformatted:
            for i, line in enumerate(text.split("\n")):
                self._breaks += i > 0
                self._write(line)
            return
        if "  " in text or "\n" in text or "\t" in text or "\f" in text:
            text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._space |= text.endswith(" ")

    def _write_lines(self, lines: list[str]) -> None:
        """Write complete lines in bulk, since every enclosing table has to write them again."""
        first = next((i for i, line in enumerate(lines) if line), len(lines))
        self._breaks = max(self._breaks, 1) + first
        if first == len(lines):
            return
        self._write(lines[first])
        last = next(i for i in reversed(range(len(lines))) if lines[i])
        if last > first:
            self._end_line()
            remaining = lines[first + 1 : last + 1]
            indent = self._indent
            self._lines += (
                [line and indent + line for line in remaining] if indent else remaining
            )
        self._breaks = len(lines) - last

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks:
            self._end_line()
            self._lines += [""] * (self._breaks - 1 if self._lines else 0)
        if not self._parts:
            self._parts.append(self._next_indent)
            self._next_indent = self._indent
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._space = 0, False

    def _end_line(self) -> None:
        if self._parts:
            self._lines.append("".join(self._parts))
            self._parts = []


def _compute_style(element: Element, parent_style: _Style) -> tuple[str, _Style]:
    """Return an element's display type (``none``, ``block`` or ``inline``) and its content style."""
    tag, attributes = element.tag, element.attributes
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or tag == "dialog"
        and "open" not in attributes
    ):
        return "none", parent_style
    display = "block" if tag in _LINE_BREAKING_TAGS else "inline"
    if "style" not in attributes and tag not in _PREFORMATTED_TAGS:
        return display, parent_style
    inline_css = attributes.get("style", "").lower().replace("!important", "")
    properties = {
        name.strip(): value.strip()
        for name, _, value in (
            declaration.partition(":") for declaration in inline_css.split(";")
        )
    }
    css_display = properties.get("display", "")
    if css_display == "none" or css_display.startswith("inline") and tag != "table":
        display = css_display.partition("-")[0]
    elif css_display in _BLOCK_DISPLAYS:
        display = "block"
    visible = _VISIBILITIES.get(properties.get("visibility"), parent_style.visible)
    white_space = properties.get(
        "white-space", "pre" if tag in _PREFORMATTED_TAGS else None
    )
    preformatted = (
        parent_style.preformatted
        if white_space is None
        else white_space.startswith("pre")
    )
    return display, _Style(visible, preformatted)


def _get_rendered_children(element: Element) -> list[Element | str]:
    """Return an element's children, or the content rendered instead, such as an input's value."""
    tag = element.tag
    attributes = element.attributes
    children = element.children
    if (
        tag == "input"
        and attributes.get("type", "text").lower() in _LABELLED_INPUT_TYPES
    ):
        return [f" {attributes.get('value', '')} "]
    if tag == "details" and "open" not in attributes:
        return [c for c in children if not isinstance(c, str) and c.tag == "summary"][
            :1
        ]
    if tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _numbering(element: Element) -> list[int] | None:
    if element.tag != "ol":
        return None
    if "reversed" not in element.attributes:
        return [_number(element, "start", 1), 1]
    n_items = sum(
        not isinstance(child, str) and child.tag == "li" for child in element.children
    )
    return [_number(element, "start", n_items), -1]


def _number(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r"[+-]?[0-9]{1,9}", element.attributes.get(attribute, "").strip())
    return int(digits[0]) if digits else default


def _assign_cell_columns(
    cells: list[tuple[Element, _Style]],
    row_index: int,
    rowspan_ends: dict[int, int],
    levels_left: int,
) -> _Steps[list[_Cell]]:
    """Assign each cell in a row to the next column not occupied by a rowspan from an earlier row."""
    positioned_cells, column = [], 0
    for cell, style in cells:
        while rowspan_ends.get(column, 0) > row_index:
            column += 1
        colspan = min(max(_number(cell, "colspan", 1), 1), _MAX_CELL_SPAN)
        if (rowspan := _number(cell, "rowspan", 1)) > 1:
            rowspan_ends.update(
                dict.fromkeys(range(column, column + colspan), row_index + rowspan)
            )
        layout = _Layout(levels_left)
        yield from layout.add(cell.children, style)
        positioned_cells.append(_Cell(column, colspan, layout.finish()))
        column += colspan
    return [cell for cell in positioned_cells if cell.lines]


def _align_table_rows(rows: list[list[_Cell]]) -> list[str]:
    cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell.span)
    if not any(cell.column for cell in cells):
        return [line.rstrip(" ") for row in rows for cell in row for line in cell.lines]
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for cell in cells:
        required_width = (
            min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        end = cell.column + cell.span
        widths[end - 1] += max(0, required_width - sum(widths[cell.column : end]))
    column_offsets = list(accumulate(widths, initial=0))
    lines = []
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        parts, line_widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            start = column_offsets[cell.column]
            for i, line in filter(itemgetter(1), enumerate(cell.lines)):
                needs_wrap = parts[i] and line_widths[i] + _COLUMN_GAP > start
                padding = (
                    "\n" + " " * start if needs_wrap else " " * (start - line_widths[i])
                )
                parts[i] += [padding, line]
                line_widths[i] = start + _display_width(line)
        lines += (
            part.rstrip(" ") for line in parts for part in "".join(line).split("\n")
        )
    return lines


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)
