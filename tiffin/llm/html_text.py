"""Extract the visible text from HTML pages, formatted like the output of a text-based browser."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.html_style import Styles
from tiffin.llm.html_tables import Cell, render_table
from tiffin.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    Page,
)
from tiffin.llm.rows import with_struct_fields

BULLET = "* "
INDENT = "  "

# Block elements with a default vertical margin, which is rendered as a blank line.
_MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_WHITE_SPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_NUMBER = re.compile(r"\s*+(-?\d{1,9})")

# CSS white-space values, grouped by the whitespace they preserve.
_PRESERVE_SPACE_MODES = frozenset(("pre", "pre-wrap", "break-spaces"))
_PRESERVE_NEWLINE_MODES = _PRESERVE_SPACE_MODES | {"pre-line"}
_WHITE_SPACE_MODES = _PRESERVE_NEWLINE_MODES | {"normal", "nowrap"}

# A table's caption and header render first and its footer last, regardless of source order.
_TABLE_PART_RANKS = {"caption": -2, "thead": -1, "tfoot": 1}


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from ``html``. This is a projection, with no shuffle.

    Block elements start on a new line and paragraphs are separated by a blank line. List items are bulleted or numbered
    and indented, table cells are aligned, and preformatted text keeps its spacing. Scripts, comments and content hidden
    by attributes or styles are dropped. Menus and footers are visible, so they are kept; ``clean_lines`` removes them.

    Null HTML yields a null title and text. Empty HTML yields empty text, and a page without a title gets a null title.
    Malformed markup is repaired rather than rejected. Each row is rendered independently, without truncation.
    Empty input yields empty output, and existing columns with the output names are overwritten.
    """

    @F.arrow_udf("struct<title: string, text: string>")
    def render_udf(sources: pa.Array) -> pa.Array:
        results = [
            (
                render(html.as_py().decode(errors="replace"))
                if html.is_valid
                else (None, None)
            )
            for html in sources
        ]
        return pa.array(results, pa.struct({"title": pa.string(), "text": pa.string()}))

    return with_struct_fields(pages_df, render_udf(F.col("html").cast("binary")))


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    page = Page(html)
    return page.title, "\n".join(
        _Layout(Styles(page.style_sheets)).lines_of(page.body, _InheritedState())
    )


@dataclass
class _ListMarkers:
    """Generates the bullets or numbers for the items of one list."""

    number: int | None = None
    step: int = 1

    def take(self, item: Element) -> str:
        if self.number is None:
            return BULLET
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. "


class _InheritedState(NamedTuple):
    is_visible: bool = True
    white_space: str = "normal"
    markers: _ListMarkers | None = None


@dataclass
class _TextFlow:
    """Buffers the completed lines and the inline text of the current line. Adjacent margins collapse into one."""

    lines: list[str] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    owes_margin: bool = False

    def write(self, text: str, white_space: str) -> None:
        if white_space in _PRESERVE_NEWLINE_MODES:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self.write(line, white_space)
                self.break_line()
        if white_space not in _PRESERVE_SPACE_MODES:
            text = _WHITE_SPACE.sub(" ", text)
            if not self.pieces or self.pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self.pieces.append(text)

    def break_line(self) -> None:
        line, self.pieces = (
            "".join(self.pieces).replace("\xa0", " ").replace("\xad", "").rstrip(),
            [],
        )
        if line or (self.lines and not self.owes_margin):
            self.add([line])

    def end_block(self, has_margin: bool = False) -> None:
        if self.pieces:
            self.break_line()
        self.owes_margin |= has_margin

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.owes_margin and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            self.owes_margin = False

    def finished(self) -> list[str]:
        self.end_block()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


class _Layout:
    def __init__(self, styles: Styles):
        self._styles = styles

    def lines_of(self, element: Element, state: _InheritedState) -> list[str]:
        flow = _TextFlow()
        self._add_children(element, state, flow)
        return flow.finished()

    def _shown_children(
        self, element: Element, state: _InheritedState
    ) -> Iterator[tuple[Element | str, str, _InheritedState]]:
        """Yield each rendered child with its ``display`` value and the state its descendants inherit."""
        is_collapsed = element.tag == "details" and "open" not in element.attributes
        for child in element.children:
            if isinstance(child, str):
                if not is_collapsed:
                    yield child if state.is_visible else " ", "inline", state
            elif not is_collapsed or child.tag == "summary":
                style, child_state = self._styles.of(child), state
                if style.get("visibility") in ("visible", "hidden", "collapse"):
                    child_state = child_state._replace(
                        is_visible=style["visibility"] == "visible"
                    )
                if style.get("white-space") in _WHITE_SPACE_MODES:
                    child_state = child_state._replace(white_space=style["white-space"])
                if style["display"] != "none":
                    yield child, style["display"], child_state

    def _add_children(
        self, element: Element, state: _InheritedState, flow: _TextFlow
    ) -> None:
        for child, display, child_state in self._shown_children(element, state):
            self._add(child, display, child_state, flow)

    def _add(
        self, node: Element | str, display: str, state: _InheritedState, flow: _TextFlow
    ) -> None:
        if isinstance(node, str):
            flow.write(node, state.white_space)
        elif node.tag == "br":
            flow.break_line()
        elif display.startswith(("inline", "contents")) and node.tag != "table":
            self._add_children(node, state, flow)
        else:
            has_margin = node.tag in _MARGIN_TAGS and not (
                node.tag in LIST_TAGS and state.markers
            )
            flow.end_block(has_margin)
            self._add_block(node, state, flow)
            flow.end_block(has_margin)

    def _add_block(
        self, block: Element, state: _InheritedState, flow: _TextFlow
    ) -> None:
        if block.tag == "table":
            rows = self._table_rows(block, state, flow)
            flow.end_block()
            flow.add(render_table(rows))
        elif block.tag in ("li", "blockquote", "dd"):
            marker = (
                (state.markers or _ListMarkers()).take(block)
                if block.tag == "li"
                else INDENT
            )
            lines = self.lines_of(block, state)
            flow.add(
                [
                    line and (" " * len(marker) if i else marker) + line
                    for i, line in enumerate(lines)
                ]
            )
        elif block.tag in LIST_TAGS:
            self._add_children(
                block, state._replace(markers=_create_list_markers(block)), flow
            )
        else:
            self._add_children(block, state, flow)

    def _table_rows(
        self, element: Element, state: _InheritedState, flow: _TextFlow
    ) -> list[list[Cell]]:
        """Return the rows of a table or table part. Captions and content outside cells are written before the table."""
        rows = [[]] if element.tag == "tr" else []
        children = self._shown_children(element, state)
        for child, display, child_state in sorted(
            children, key=lambda x: _TABLE_PART_RANKS.get(_get_tag(x[0]), 0)
        ):
            tag = _get_tag(child)
            if tag in CELL_TAGS and element.tag == "tr":
                spans = (
                    max(1, _get_int_attribute(child, name, 1))
                    for name in ("colspan", "rowspan")
                )
                rows[0].append(
                    Cell(
                        self.lines_of(child, child_state._replace(markers=None)), *spans
                    )
                )
            elif tag in ROW_GROUP_TAGS or tag == "tr":
                rows += self._table_rows(child, child_state, flow)
            else:
                self._add(child, display, child_state, flow)
        return rows


def _get_tag(node: Element | str) -> str | None:
    return None if isinstance(node, str) else node.tag


def _create_list_markers(block: Element) -> _ListMarkers:
    if block.tag != "ol":
        return _ListMarkers()
    if "reversed" in block.attributes:
        num_items = sum(_get_tag(child) == "li" for child in block.children)
        return _ListMarkers(_get_int_attribute(block, "start", num_items), -1)
    return _ListMarkers(_get_int_attribute(block, "start", 1))


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
