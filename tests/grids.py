"""Build small roster grids the way workbooks lay them out."""

from __future__ import annotations

GRID_SCHEMA = ("cell_row_id long, workbook string, sheet string, sheet_no int, row_no long, "
               "cells array<string>")


def sheet_rows(workbook: str, sheet: str, sheet_no: int, data: list[list[str | None]],
               course_title: str = "kurzus neve", start_id: int = 0, extra: dict | None = None):
    """Two title lines, the header on row 3, then ``data``; ``extra`` maps row_no -> cells."""
    lines = {1: ["Résztvevők", None, None, None], 2: ["Lekérdezve", None, None, None],
             3: ["résztvevő neve", course_title, "Születési hely", "Születési idő"]}
    for i, cells in enumerate(data):
        lines[4 + i] = list(cells) + [None] * (4 - len(cells))
    lines.update(extra or {})
    return [(start_id + n, workbook, sheet, sheet_no, n, cells) for n, cells in sorted(lines.items())]
