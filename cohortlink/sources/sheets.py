"""Operators over spreadsheet grids.

A grid holds one row per sheet row: ``workbook, sheet, sheet_no, row_no,
cells`` (an array of cell texts, null for an empty cell) plus an id.
Workbooks put a few title lines above the real header row, so the header
is found by a marker in its first cell rather than by position.

Header problems fail the job lazily, inside the Spark plan (``raise_error``),
so no extra pass over the grid is needed to detect them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlink.session import Cut, keep_plan

# First cell of a participant sheet's header row ("participant name").
MARKER = "résztvevő neve"
# Course column title in the sheets whose filler rows are removed ("course name").
COURSE_HEADER = "kurzus neve"

# Participant sheets in reading order, with the cohort each one feeds.
# Within a cohort the preparatory ("Előkészítő") sheet comes before the
# intensive ("Intenzív") one, which fixes the order of course lists.
ROSTER_SHEETS = (
    ("Előkészítő_2021", "2022/23"),
    ("Intenzív 2022", "2022/23"),
    ("Előkészítő_2022", "2023/24"),
    ("Intenzív 2023", "2023/24"),
    ("Előkészítők_2023", "2024/25"),
    ("INTENZÍV_2024", "2024/25"),
)

# Roster cells by position: name, course, birthplace, birth date.
ROSTER_CELLS = ("name", "course", "birthplace", "birth_date")


def sheets_of(cohorts: Sequence[str], sheets: Sequence[tuple[str, str]] = ROSTER_SHEETS):
    """The ``(sheet, cohort)`` pairs feeding ``cohorts``, in reading order."""
    return tuple((s, c) for s, c in sheets if c in set(cohorts))


def _sheet_lookup(sheets: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Cohort and in-cohort position of the ``sheet`` column."""
    cohort, pos = None, None
    seen: dict[str, int] = {}
    for sheet, c in sheets:
        order = seen.get(c, 0)
        seen[c] = order + 1
        is_sheet = F.col("sheet") == F.lit(sheet)
        cohort = (F.when(is_sheet, F.lit(c)) if cohort is None
                  else cohort.when(is_sheet, F.lit(c)))
        pos = (F.when(is_sheet, F.lit(order)) if pos is None
               else pos.when(is_sheet, F.lit(order)))
    return cohort, pos


def cell(i: int, cells: str = "cells") -> Column:
    """The i-th cell (0-based) of a grid row; null when the row is shorter."""
    return F.get(F.col(cells), i)


def _sheet_label() -> Column:
    return F.concat(F.lit("workbook '"), F.coalesce(F.col("workbook"), F.lit("?")),
                    F.lit("', sheet '"), F.coalesce(F.col("sheet"), F.lit("?")), F.lit("'"))


def header_stats(grid: DataFrame, marker: str = MARKER, first_row: int = 2,
                 fail_on_conflict: bool = True, require_marker: bool = False) -> DataFrame:
    """Per ``(workbook, sheet)``: first marker row, its cells and the marker count.

    A marker row is one whose first cell equals ``marker`` exactly (case and
    white space count) at ``row_no >= first_row``; row 1 is where a sheet
    reader takes its column titles from, so a marker there is not seen.
    Marker rows of one sheet must all be identical.  With
    ``fail_on_conflict`` differing marker rows fail the job, naming the
    sheet; with ``require_marker`` so does a sheet without any.
    """
    is_marker = (cell(0) == F.lit(marker)) & (F.col("row_no") >= F.lit(first_row))
    stats = grid.groupBy("workbook", "sheet").agg(
        F.min(F.when(is_marker, F.col("row_no"))).alias("_first"),
        F.min(F.when(is_marker, F.col("cells"))).alias("_lo"),
        F.max(F.when(is_marker, F.col("cells"))).alias("_hi"),
        F.count_if(is_marker).alias("n_marker_rows"),
        F.min_by("cells", F.when(is_marker, F.col("row_no"))).alias("header"),
    )
    row_no = F.col("_first")
    if fail_on_conflict:
        row_no = F.when(
            F.col("_lo") != F.col("_hi"),
            F.raise_error(F.concat(F.lit("conflicting header rows in "), _sheet_label())),
        ).otherwise(row_no)
    if require_marker:
        row_no = F.when(
            F.col("n_marker_rows") == 0,
            F.raise_error(F.concat(F.lit(f"no header row starting with '{marker}' in "),
                                   _sheet_label())),
        ).otherwise(row_no)
    return stats.select("workbook", "sheet", row_no.cast("long").alias("header_row_no"),
                        "header", "n_marker_rows")


def promote_header(grid: DataFrame, marker: str = MARKER, first_row: int = 2) -> DataFrame:
    """The header row of each sheet that has one; conflicting headers fail."""
    # The row number carries the check, so a filter on it runs the check even for a count.
    return header_stats(grid, marker, first_row).where(F.col("header_row_no").isNotNull())


def skip_through_marker(grid: DataFrame, marker: str = MARKER, first_row: int = 2,
                        headers: DataFrame | None = None) -> DataFrame:
    """Rows below each sheet's first header row; sheets without a marker give nothing.

    The result carries ``header`` (the header cells) for later steps.
    """
    if headers is None:
        headers = header_stats(grid, marker, first_row, fail_on_conflict=False)
    # Sheets without a marker stay in the lookup with a null header row, so
    # the row filter below evaluates (and raises) any header check; a filter
    # on the marker count here would be pushed below those checks.
    headers = headers.select("workbook", "sheet", "header_row_no", "header")
    rows = grid.join(headers, ["workbook", "sheet"], "inner")
    return rows.where(F.col("row_no") > F.col("header_row_no")).drop("header_row_no")


def drop_filler_rows(rows: DataFrame, course_index: int = 1,
                     course_header: str = COURSE_HEADER) -> DataFrame:
    """Drop blank, footer and repeated header rows where the course title is ``course_header``.

    In such sheets a row without a course, or repeating the course title
    exactly, is filler.  Sheets titled differently keep every row.  Needs
    the ``header`` column left by :func:`skip_through_marker`.
    """
    course = cell(course_index)
    titled = F.coalesce(F.get(F.col("header"), course_index) == F.lit(course_header), F.lit(False))
    is_data = course.isNotNull() & (course != F.lit(course_header))
    return rows.where(~titled | is_data)


def roster_rows(grid: DataFrame, sheets: Sequence[tuple[str, str]] = ROSTER_SHEETS,
                marker: str = MARKER, course_header: str = COURSE_HEADER,
                first_row: int = 2, cut: Cut = keep_plan) -> DataFrame:
    """Named roster rows of the participant sheets, tagged with their cohort.

    Keeps rows below the header; in sheets whose course title is
    ``course_header`` it also drops filler rows.  A listed sheet without a
    header row, or with differing header rows, fails the job naming the
    workbook and sheet.  Cell values are unchanged (not stripped).

    Columns: ``cell_row_id, workbook, sheet, row_no, cohort, name, course,
    birthplace, birth_date`` and ``sheet_order``, the sheet's place within its cohort,
    which with ``workbook`` and ``row_no`` gives the reading order.

    ``cut`` is applied to the headers.  Once written they are known to be few,
    and the rows needn't be shuffled to find theirs.
    """
    cohort, order = _sheet_lookup(sheets)
    grid = grid.where(F.col("sheet").isin([s for s, _ in sheets]))
    headers = cut(header_stats(grid, marker, first_row, fail_on_conflict=True, require_marker=True))
    rows = skip_through_marker(grid, marker, first_row, headers=headers)
    rows = drop_filler_rows(rows, 1, course_header)
    return rows.select(
        "cell_row_id", "workbook", "sheet", "row_no",
        cohort.alias("cohort"),
        *[cell(i).alias(n) for i, n in enumerate(ROSTER_CELLS)],
        order.alias("sheet_order"),
    )


def scan_positional(grid: DataFrame, names: Sequence[str] = ROSTER_CELLS,
                    sheet_no: int = 0, first_row: int = 2) -> DataFrame:
    """Rows of each workbook's first sheet from ``first_row`` on, cells named by position.

    Title, blank and footer rows are kept; a missing cell is null.
    """
    rows = grid.where((F.col("sheet_no") == sheet_no) & (F.col("row_no") >= first_row))
    return rows.select("cell_row_id", "workbook", "row_no",
                       *[cell(i).alias(n) for i, n in enumerate(names)])


def column_titles(cells: str = "cells") -> Column:
    """Titles of a sheet's columns from its first row, each of them once.

    A column without a title is named by its position (``column_3``), and a
    repeated one by its count (``date``, ``date.1``, ``date.2``).
    """
    named = F.transform(cells, lambda c, i: F.coalesce(c, F.concat(F.lit("column_"), i + 1)))

    def numbered(seen: Column, title: Column) -> Column:
        earlier = F.size(F.filter(seen["given"], lambda t: t == title))
        # The numbered name may be a title itself; then the next free number is taken.
        free = F.filter(F.sequence(earlier, earlier + F.size(seen["given"])), lambda n: ~F.array_contains(
            F.concat(seen["names"], named), F.concat(title, F.lit("."), n)))
        name = F.when(earlier == 0, title).otherwise(F.concat(title, F.lit("."), F.get(free, F.lit(0))))
        return F.struct(F.array_append(seen["given"], title).alias("given"), F.array_append(seen["names"], name).alias("names"))

    none = F.array().cast("array<string>")
    return F.aggregate(named, F.struct(none.alias("given"), none.alias("names")), numbered, lambda seen: seen["names"])


def scan_sheet(grid: DataFrame, sheet: str, names: Sequence[str] | None = None) -> DataFrame:
    """Rows of one named sheet of each workbook below row 1, which holds the column titles.

    Each workbook's cells go by its own titles, in whatever order it has them;
    a title that it lacks gives nulls, and a column without one is named by its
    position (``column_3``).  Of columns with the same title, the later ones get a
    number (``date.1``).  ``names`` lists the titles to return.
    Without it, all titles of all workbooks are returned, in the order of their
    first position.
    """
    rows = grid.where(F.col("sheet") == F.lit(sheet))
    titles = rows.where(F.col("row_no") == 1).groupBy("workbook").agg(
        F.min(column_titles()).alias("titles"))
    if names is None:
        # One row per column title, not per data row.
        seen = (titles.select(F.posexplode("titles").alias("place", "title"))
                .groupBy("title").agg(F.min("place").alias("place")).orderBy("place", "title").collect())
        names = [r["title"] for r in seen]
    data = rows.where(F.col("row_no") > 1).join(titles, "workbook", "left")
    return data.select("cell_row_id", "workbook", "row_no", *[
        F.get("cells", (F.array_position("titles", F.lit(n)) - 1).cast("int")).alias(n) for n in names])
