"""Render HTML tables as column-aligned plain text."""

from typing import NamedTuple
from unicodedata import combining, east_asian_width

GUTTER = 2

# Limits on alignment padding. A wider cell overflows its column; a taller cell marks the table as a layout table.
MAX_COLUMNS = 64
MAX_COLUMN_WIDTH = 80
MAX_CELL_LINES = 8


class Cell(NamedTuple):
    """A table cell's rendered lines, column span and row span."""

    lines: list[str]
    columns: int
    rows: int


def render_table(rows: list[list[Cell]]) -> list[str]:
    """Render a table as lines with aligned columns. Layout tables are flattened cell by cell instead."""
    grid = _place_cells(rows)
    if grid is None:
        return [line for row in rows for cell in row for line in cell.lines]
    column_offsets = _compute_column_offsets([entry for row in grid for entry in row])
    lines = []
    for row in grid:
        for line_index in range(max((len(cell.lines) for _, cell in row), default=0)):
            line, line_width = "", 0
            for column, cell in row:
                if line_index < len(cell.lines) and cell.lines[line_index]:
                    padding = max(
                        column_offsets[column] - line_width, GUTTER if line else 0
                    )
                    line += " " * padding + cell.lines[line_index]
                    line_width += padding + display_width(cell.lines[line_index])
            lines.append(line)
    return lines


def display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        2 if east_asian_width(character) in "WF" else 1
        for character in text
        if not combining(character)
    )


def _place_cells(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]] | None:
    """Assign each cell its starting column, skipping columns occupied by row spans. Return None for a layout table."""
    grid, next_free_row = [], {}
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in row:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            if column >= MAX_COLUMNS or len(cell.lines) > MAX_CELL_LINES:
                return None
            cell = cell._replace(columns=min(cell.columns, MAX_COLUMNS - column))
            grid[-1].append((column, cell))
            next_free_row.update(
                dict.fromkeys(
                    range(column, column + cell.columns), row_index + cell.rows
                )
            )
            column += cell.columns
    return grid


def _compute_column_offsets(cells: list[tuple[int, Cell]]) -> list[int]:
    """Compute each column's start offset, placing it to the right of every cell that ends before it."""
    offsets = [0]
    for column, cell in sorted(cells, key=lambda entry: entry[0] + entry[1].columns):
        offsets += offsets[-1:] * (column + cell.columns + 1 - len(offsets))
        width = max(map(display_width, cell.lines), default=0)
        offsets[-1] = max(
            offsets[-1],
            offsets[column] + min(width, MAX_COLUMN_WIDTH) + GUTTER * bool(width),
        )
    return offsets
