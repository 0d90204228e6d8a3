"""Decoding spreadsheet workbooks (XLSX) into a grid table.

Spark reads the workbook files with its ``binaryFile`` source, one row per
file, so files spread over the cluster like any other input.  Each task
decodes the workbooks of its partition with ``mapInPandas``: an XLSX file is
a zip archive of XML parts, and only the parts a grid needs are parsed
(workbook sheet list, shared strings, sheet data).  A workbook is a single
file bounded by the spreadsheet format, so decoding it inside one task never
gathers more than that file.

The result is the grid layout the sheet operators expect: one row per sheet
row with ``workbook, sheet, sheet_no, row_no, cells`` and a ``cell_row_id``
hashed from the row's position, stable across reruns.  Blank rows between
filled ones are kept (with all-null cells), as spreadsheet readers show them.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID_COLUMNS = ("cell_row_id", "workbook", "sheet", "sheet_no", "row_no", "cells")
_DECODED_SCHEMA = "workbook string, sheet string, sheet_no int, row_no long, cells array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# Parts of a number format that are not placeholders: quoted text, colours and escapes.
_NOT_SHOWN = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
# Cells count days from here.
DAY_ZERO = dt.datetime(1899, 12, 30)
# Texts that spreadsheets commonly hold for "no value".
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
           "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
# Characters XML cannot carry are stored as _xHHHH_ (their UTF-16 code).
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _column_index(letters: str) -> int:
    """0-based column of a cell reference's letters (A -> 0, Z -> 25, AA -> 26)."""
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _text_of(node) -> str:
    """All text of a string item, joining rich-text runs; phonetic runs are skipped."""
    parts = []
    for child in node.iter():
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}rPh":
            break
    return _unescape("".join(parts))


def _shared_strings(archive: zipfile.ZipFile, target: str | None) -> list[str]:
    if target is None or target not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read(target))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _part_path(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(posixpath.dirname(base), target))


def _sheet_parts(archive: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None]:
    """``(sheet name, part path)`` in workbook order, and the shared-strings part."""
    book = "xl/workbook.xml"
    rels_path = "xl/_rels/workbook.xml.rels"
    targets, shared = {}, None
    if rels_path in archive.namelist():
        for rel in ElementTree.fromstring(archive.read(rels_path)).iter(f"{_PKG_REL}Relationship"):
            target = _part_path(book, rel.get("Target", ""))
            targets[rel.get("Id")] = target
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared = target
    if shared is None and "xl/sharedStrings.xml" in archive.namelist():
        shared = "xl/sharedStrings.xml"
    sheets = []
    for pos, sheet in enumerate(ElementTree.fromstring(archive.read(book)).iter(f"{_MAIN}sheet")):
        part = targets.get(sheet.get(f"{_REL}id"), f"xl/worksheets/sheet{pos + 1}.xml")
        sheets.append((sheet.get("name"), part))
    return sheets, shared


def _date_styles(archive: zipfile.ZipFile) -> frozenset[str]:
    """Numbers of the cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in archive.namelist():
        return frozenset()
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    # Built-in formats of dates and times, by the numbers that the file format gives them.
    dated = {str(i) for i in (*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59))}
    for fmt in root.iter(f"{_MAIN}numFmt"):
        shown = _NOT_SHOWN.sub("", fmt.get("formatCode", ""))
        if re.search("[ymdhs]", shown, re.IGNORECASE):
            dated.add(fmt.get("numFmtId"))
    styles = root.find(f"{_MAIN}cellXfs")
    return frozenset(str(i) for i, xf in enumerate(styles if styles is not None else ())
                     if xf.get("numFmtId") in dated)


def _as_date(serial: str, first_day: dt.datetime) -> str:
    """A day number as an ISO date, with the time if it has one."""
    moment = first_day + dt.timedelta(seconds=round(float(serial) * 86_400))
    return moment.date().isoformat() if moment.time() == dt.time() else moment.isoformat(" ")


def _cell_value(c, strings: list[str], dates: frozenset[str] = frozenset(),
                first_day: dt.datetime = DAY_ZERO) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return None if node is None else _text_of(node)
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    if kind == "n" and c.get("s") in dates:
        return _as_date(v.text, first_day)
    return v.text


def sheet_rows(data: bytes, strings: list[str], dates: frozenset[str] = frozenset(),
               first_day: dt.datetime = DAY_ZERO) -> list[tuple[int, list[str | None]]]:
    """``(row number, cells)`` of one sheet part, gaps filled with blank rows.

    Every row is padded to the sheet's width (its declared dimension or its
    widest row, whichever is wider), so the cell list has one entry per
    column and an empty cell is ``None``.
    """
    root = ElementTree.fromstring(data)
    width = 0
    dimension = root.find(f"{_MAIN}dimension")
    if dimension is not None:
        last = _CELL_REF.match(dimension.get("ref", "").split(":")[-1])
        width = _column_index(last.group(1)) + 1 if last else 0
    filled: dict[int, dict[int, str | None]] = {}
    next_row = 1
    for row in root.iter(f"{_MAIN}row"):
        row_no = int(row.get("r", next_row))
        next_row = row_no + 1
        cells: dict[int, str | None] = {}
        next_col = 0
        for c in row.iter(f"{_MAIN}c"):
            ref = _CELL_REF.match(c.get("r", ""))
            col = _column_index(ref.group(1)) if ref else next_col
            next_col = col + 1
            value = _cell_value(c, strings, dates, first_day)
            if value is not None:
                cells[col] = value
        filled[row_no] = cells
    if not filled:
        return []
    width = max([width] + [max(c) + 1 for c in filled.values() if c])
    return [(n, [filled.get(n, {}).get(i) for i in range(width)])
            for n in range(1, max(filled) + 1)]


def decode_workbook(name: str, data: bytes) -> Iterator[tuple[str, str, int, int, list]]:
    """Grid rows ``(workbook, sheet, sheet_no, row_no, cells)`` of one XLSX file."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        sheets, shared = _sheet_parts(archive)
        strings, dates = _shared_strings(archive, shared), _date_styles(archive)
        settings = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
        later = settings is not None and settings.get("date1904") in ("1", "true")
        first_day = dt.datetime(1904, 1, 1) if later else DAY_ZERO
        for sheet_no, (sheet, part) in enumerate(sheets):
            if part not in archive.namelist():
                continue
            for row_no, cells in sheet_rows(archive.read(part), strings, dates, first_day):
                yield name, sheet, sheet_no, row_no, cells


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["workbook", "sheet", "sheet_no", "row_no", "cells"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = list(decode_workbook(path, bytes(content)))
            except MemoryError:
                raise
            except Exception:  # a damaged file may break any step of the decoding
                rows = [(path, None, None, None, None)]
            if rows:
                yield pd.DataFrame(rows, columns=columns)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Grid rows of every sheet of every workbook in ``files`` (``path``, ``content``).

    ``files`` has the layout of Spark's ``binaryFile`` source; a workbook is named by
    its path.  Cells that show a date hold it as ISO text.  A file that can't be
    decoded, for whatever reason, gives one row with its name alone.
    """
    decoded = files.select("path", "content").mapInPandas(_decode_batches, _DECODED_SCHEMA)
    return decoded.select(
        F.xxhash64("workbook", "sheet_no", "row_no").alias("cell_row_id"),
        "workbook", "sheet", "sheet_no", "row_no", "cells")


def missing_to_null(grid: DataFrame, tokens: Sequence[str] = MISSING) -> DataFrame:
    """Cells that hold one of ``tokens`` become null."""
    return grid.withColumn("cells", F.transform("cells", lambda c: F.when(~c.isin(*tokens), c)))


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Grid rows of every XLSX workbook below the folder ``path`` (files matching ``glob``).

    Workbooks are named by their path from there, so equal file names stay apart.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    below = F.substring_index("path", f"{path.rstrip('/').rsplit(':', 1)[-1]}/", -1)
    return decode_workbooks(files.withColumn("path", below))
