"""Decoding XLSX workbooks into grid rows.

The workbooks are written by hand as raw XML parts, so each encoding a
spreadsheet program may use (shared strings, inline strings, rich-text runs,
escaped characters, numbers, booleans, missing rows) is exercised on purpose.
All names and courses are made up for the test.
"""

from __future__ import annotations

import io
import zipfile

from cohortlink import jobs
from cohortlink.sources import workbooks

from .conftest import rows_of

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def xlsx(sheets: list[tuple[str, str]], shared: list[str], dimension: dict | None = None) -> bytes:
    """A workbook whose sheets are ``(name, sheetData inner XML)``; parts are listed out of order."""
    dimension = dimension or {}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 7}"/>'
                        for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{names}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 7}" Type="{DOC}/worksheet" '
                       f'Target="worksheets/part_{len(sheets) - i}.xml"/>'
                       for i in range(len(sheets)))
        rels += f'<Relationship Id="rId1" Type="{DOC}/sharedStrings" Target="strings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {PNS}>{rels}</Relationships>")
        sst = "".join(f"<si>{s}</si>" for s in shared)
        z.writestr("xl/strings.xml", f"<sst {NS}>{sst}</sst>")
        for i, (name, data) in enumerate(sheets):
            dim = f'<dimension ref="{dimension[name]}"/>' if name in dimension else ""
            z.writestr(f"xl/worksheets/part_{len(sheets) - i}.xml",
                       f"<worksheet {NS}>{dim}<sheetData>{data}</sheetData></worksheet>")
    return buf.getvalue()


SHARED = ["<t>résztvevő neve</t>", "<t>kurzus neve</t>", '<t xml:space="preserve"> Ada  Lo </t>',
          "<r><t>Dr</t></r><r><t>awing</t></r>", "<t>tab_x0009_here</t>"]

ROSTER = (
    '<row r="1"><c r="A1" t="inlineStr"><is><t>Title line</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3" t="s"><v>3</v></c>'
    '<c r="D3"><v>36526</v></c></row>'
    '<row r="5"><c r="B5" t="s"><v>4</v></c><c r="C5" t="b"><v>1</v></c></row>'
    '<row r="6"><c t="str"><v>no ref</v></c><c><v>2.5</v></c></row>'
)
NOTES = '<row r="1"><c r="A1" t="inlineStr"><is><t>only a note</t></is></c></row>'


def test_decode_workbook_cells_rows_and_sheets():
    data = xlsx([("Előkészítő_2021", ROSTER), ("Megjegyzések", NOTES), ("Üres", "")], SHARED,
                dimension={"Megjegyzések": "A1:C1"})
    rows = list(workbooks.decode_workbook("r.xlsx", data))
    assert rows == [
        ("r.xlsx", "Előkészítő_2021", 0, 1, ["Title line", None, None, None]),
        ("r.xlsx", "Előkészítő_2021", 0, 2, ["résztvevő neve", "kurzus neve", None, None]),
        ("r.xlsx", "Előkészítő_2021", 0, 3, [" Ada  Lo ", "Drawing", None, "36526"]),
        ("r.xlsx", "Előkészítő_2021", 0, 4, [None, None, None, None]),
        ("r.xlsx", "Előkészítő_2021", 0, 5, [None, "tab\there", "TRUE", None]),
        ("r.xlsx", "Előkészítő_2021", 0, 6, ["no ref", "2.5", None, None]),
        ("r.xlsx", "Megjegyzések", 1, 1, ["only a note", None, None]),
    ]


def test_decode_workbooks_spreads_files_and_hashes_row_ids(spark):
    one = xlsx([("Előkészítő_2021", ROSTER)], SHARED)
    two = xlsx([("Megjegyzések", NOTES)], SHARED)
    files = spark.createDataFrame([("file:/data/a/one.xlsx", one), ("file:/data/b/two.xlsx", two)],
                                  "path string, content binary").repartition(2)
    grid = workbooks.decode_workbooks(files)
    assert grid.columns == list(workbooks.GRID_COLUMNS)
    got = rows_of(grid, "workbook", "sheet", "sheet_no", "row_no")
    assert got == sorted([("file:/data/a/one.xlsx", "Előkészítő_2021", 0, n) for n in range(1, 7)]
                         + [("file:/data/b/two.xlsx", "Megjegyzések", 0, 1)])
    ids = [r.cell_row_id for r in grid.collect()]
    assert len(set(ids)) == len(ids)
    again = {r.cell_row_id for r in workbooks.decode_workbooks(files).collect()}
    assert again == set(ids)


def test_read_workbooks_from_a_folder(spark, tmp_path):
    folder = tmp_path / "books"
    (folder / "nested").mkdir(parents=True)
    (folder / "nested" / "one.xlsx").write_bytes(xlsx([("Előkészítő_2021", ROSTER)], SHARED))
    (folder / "readme.txt").write_text("not a workbook")
    grid = workbooks.read_workbooks(spark, str(folder))
    assert grid.count() == 6 and grid.first()["workbook"] == "nested/one.xlsx"
    assert rows_of(grid.where("row_no = 3"), "cells") == [([" Ada  Lo ", "Drawing", None, "36526"],)]


def test_date_cells_become_iso_text_and_damaged_files_are_named(spark):
    styles = (f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\.mm\\.dd\\."/>'
              '<numFmt numFmtId="165" formatCode="0.0 &quot;days&quot;"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
    row = '<row r="1">' + "".join(f'<c s="{i}"><v>44805{".5" if i == 2 else ""}</v></c>' for i in range(4)) + "</row>"
    buf = io.BytesIO(xlsx([("S", row)], []))
    with zipfile.ZipFile(buf, "a") as z:
        z.writestr("xl/styles.xml", styles)
    good = buf.getvalue()
    files = spark.createDataFrame([("a.xlsx", good), ("cut.xlsx", good[:200])], "path string, content binary")
    assert rows_of(workbooks.decode_workbooks(files), "workbook", "sheet", "cells") == [
        ("a.xlsx", "S", ["44805", "2022-09-01", "2022-09-01 12:00:00", "44805"]), ("cut.xlsx", None, None)]
    grid = spark.createDataFrame([(["NA", "x", None, ""],)], "cells array<string>")
    assert workbooks.missing_to_null(grid).first()["cells"] == [None, "x", None, None]


def test_jobs_go_on_past_damaged_files_and_keep_equal_names_apart(spark, tmp_path, data_dir):
    titles = '<row r="1"><c r="A1"><v>1</v></c></row>'
    cells = ("K1", "ADA LO", "7", "2000-01-02", "X", "P", "2022.09.01.")
    row = '<row r="2">' + "".join(f'<c r="{c}2" t="inlineStr"><is><t>{v}</t></is></c>' for c, v in zip("ABCDEFG", cells)) + "</row>"
    # Deliberately damaged: a shared text that doesn't exist.
    broken = xlsx([("S", '<row r="1"><c r="A1" t="s"><v>99</v></c></row>')], [])
    good = xlsx([("S", titles + row)], [])
    spark.createDataFrame([("a/x.xlsx", good), ("b/x.xlsx", good), ("b/bad.xlsx", broken), ("none.xlsx", b"")],
                          "path string, content binary").write.parquet(str(tmp_path / "registry_workbooks.parquet"))
    loaded = rows_of(jobs.load_registry_workbooks(spark, str(tmp_path)), "file", "row_no", "admission_id", "cohort")
    assert loaded == [("a/x.xlsx", 2, 7, "2022/23"), ("b/x.xlsx", 2, 7, "2022/23")]
    named = jobs.scan_workbooks(spark, str(tmp_path)).where("sheet is null")
    assert rows_of(named, "workbook") == [("b/bad.xlsx",), ("none.xlsx",)]
    # An applicant whose birth date differs from the one in both workbooks.
    spark.createDataFrame([(7, "2022/23", "Ada Lo", "P", "A", "2000.01.03.", "HU", "X", None)],
                          "applicant_id long, cohort string, name string, programme string, funding string, birth_date string,"
                          "country string, town string, submitted_at timestamp").write.parquet(str(tmp_path / "applications.parquet"))
    registry = spark.read.parquet(f"{data_dir}/sf0.001/registry.parquet").limit(0)
    registry.write.parquet(str(tmp_path / "registry.parquet"))
    assert rows_of(jobs.registry_birth_date_mismatch(spark, str(tmp_path)), "name") == [("ADA LO",)] * 2
