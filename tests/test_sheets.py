"""Header detection and roster rows on small grids."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from cohortlink.sources import sheets

from .conftest import rows_of
from .grids import GRID_SCHEMA, sheet_rows

HEADER = ["résztvevő neve", "kurzus neve", "Születési hely", "Születési idő"]


def grid(spark, rows):
    return spark.createDataFrame(rows, GRID_SCHEMA)


def test_header_on_row_3_repeated_identically(spark):
    rows = sheet_rows("w.xlsx", "Előkészítő_2021", 0,
                      [["Ada", "Draw", "X", "2000"], HEADER, [None, None, None, None],
                       ["Összesen", None, None, None], ["Bo", " kurzus neve", None, None],
                       ["Cy", " ", None, None]])
    g = grid(spark, rows)
    head = rows_of(sheets.promote_header(g), "sheet", "header_row_no", "n_marker_rows")
    assert head == [("Előkészítő_2021", 3, 2)]
    below = rows_of(sheets.skip_through_marker(g), "row_no")
    assert below == [(4,), (5,), (6,), (7,), (8,), (9,)]
    kept = rows_of(sheets.roster_rows(g), "name", "course")
    # null course and the exact course title drop; a padded title and a blank course stay
    assert kept == [("Ada", "Draw"), ("Bo", " kurzus neve"), ("Cy", " ")]


def test_capitalised_course_title_keeps_filler_rows(spark):
    rows = sheet_rows("w.xlsx", "INTENZÍV_2024", 0,
                      [["Gus", "Draw", "X"], [None, None, None], ["Összesen", None, None]],
                      course_title="Kurzus neve")
    kept = rows_of(sheets.roster_rows(grid(spark, rows)), "cohort", "name", "course")
    assert kept == [("2024/25", None, None), ("2024/25", "Gus", "Draw"), ("2024/25", "Összesen", None)]


def test_marker_on_row_one_is_not_seen(spark):
    rows = [(0, "w.xlsx", "Megjegyzések", 6, 1, HEADER), (1, "w.xlsx", "Megjegyzések", 6, 2, ["a"])]
    assert sheets.promote_header(grid(spark, rows)).count() == 0
    assert sheets.skip_through_marker(grid(spark, rows)).count() == 0


def test_conflicting_headers_fail_naming_the_sheet(spark):
    other = ["résztvevő neve", "Kurzus neve", "Születési hely", "Születési idő"]
    rows = sheet_rows("w.xlsx", "Intenzív 2022", 1, [["Ada", "Draw"], other])
    with pytest.raises((PySparkException, Py4JJavaError), match="Intenzív 2022"):
        sheets.roster_rows(grid(spark, rows)).collect()
    with pytest.raises((PySparkException, Py4JJavaError), match="conflicting header"):
        sheets.promote_header(grid(spark, rows)).collect()


def test_missing_or_padded_marker_fails_for_a_roster_sheet(spark):
    padded = [(0, "w.xlsx", "Intenzív 2023", 3, 1, ["t"]),
              (1, "w.xlsx", "Intenzív 2023", 3, 2, [" résztvevő neve", "kurzus neve"]),
              (2, "w.xlsx", "Intenzív 2023", 3, 3, ["Ada", "Draw"])]
    with pytest.raises((PySparkException, Py4JJavaError), match="no header row"):
        sheets.roster_rows(grid(spark, padded)).collect()
    # sheets that are not roster sheets may lack a header
    notes = [(0, "w.xlsx", "Megjegyzések", 6, 1, ["t"]), (1, "w.xlsx", "Megjegyzések", 6, 2, ["n"])]
    assert sheets.roster_rows(grid(spark, notes)).count() == 0


def test_scan_positional_names_cells_by_place(spark):
    rows = sheet_rows("w.xlsx", "Előkészítő_2021", 0, [["Ada", "Draw", "X", "2000.01.01."]])
    rows += sheet_rows("w.xlsx", "Intenzív 2022", 1, [["Bo"]], start_id=100)
    got = rows_of(sheets.scan_positional(grid(spark, rows)), "row_no", "name", "birth_date")
    assert got == [(2, "Lekérdezve", None), (3, "résztvevő neve", "Születési idő"),
                   (4, "Ada", "2000.01.01.")]


def test_first_header_decides_and_conflicts_fail_a_count(spark):
    rows = [(1, "w", "S", 0, 2, ["résztvevő neve", "kurzus neve"]), (2, "w", "S", 0, 3, ["Ada", None]),
            (3, "w", "S", 0, 4, ["résztvevő neve", "Kurzus neve"]), (4, "w", "S", 0, 5, ["Bo", "Draw"])]
    grid = spark.createDataFrame(
        rows, "cell_row_id long, workbook string, sheet string, sheet_no int, row_no long, cells array<string>")
    kept = sheets.drop_filler_rows(sheets.skip_through_marker(grid))
    assert sorted(r["cell_row_id"] for r in kept.collect()) == [3, 4]
    with pytest.raises(Exception, match="conflicting header rows"):
        sheets.promote_header(grid).count()


def test_repeated_titles_are_numbered(spark):
    grid = spark.createDataFrame([
        (1, "a", "S", 0, 1, ["name", "date", "date", None, "date.1", "date"]), (2, "a", "S", 0, 2, list("123456")),
        (3, "b", "S", 0, 1, ["date", "name"]), (4, "b", "S", 0, 2, ["7", "8"])],
        "cell_row_id long, workbook string, sheet string, sheet_no int, row_no long, cells array<string>")
    found = {r["workbook"]: r.asDict() for r in sheets.scan_sheet(grid, "S").collect()}
    assert list(found["a"].items())[3:] == [("date", "2"), ("name", "1"), ("date.2", "3"), ("column_4", "4"), ("date.1", "5"), ("date.3", "6")]
    assert found["b"]["date"] == "7" and found["b"]["name"] == "8" and found["b"]["date.1"] is None
