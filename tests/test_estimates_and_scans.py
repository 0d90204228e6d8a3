"""Jobs without a SQL statement, checked against brute-force versions.

Grid rows are made up for the test.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from cohortlink import jobs
from cohortlink.functions import ENGLISH_SUFFIX, WHITESPACE
from cohortlink.sources import sheets

from .conftest import rows_of
from .grids import GRID_SCHEMA


def test_approx_applicants_per_programme_is_close_to_exact(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    exact: dict[str, set] = {}
    for table in ("applications", "decisions"):
        t = pq.read_table(os.path.join(folder, f"{table}.parquet"),
                          columns=["applicant_id", "programme"]).to_pylist()
        for r in t:
            if r["programme"] is None:
                continue
            programme = r["programme"].replace(ENGLISH_SUFFIX, "").strip(WHITESPACE)
            ids = exact.setdefault(programme, set())
            if r["applicant_id"] is not None:
                ids.add(r["applicant_id"])
    got = {r.programme: r.n_est for r in
           jobs.approx_applicants_per_programme(spark, folder).collect()}
    assert set(got) == set(exact)
    for programme, ids in exact.items():
        assert abs(got[programme] - len(ids)) <= max(2.0, 0.05 * len(ids)), programme


def test_scan_sheet_takes_titles_from_row_one_and_keeps_every_later_row(spark):
    grid = [
        (1, "a.xlsx", "Intenzív 2022", 1, 1, ["név", "kurzus", None, "dátum"]),
        (2, "a.xlsx", "Intenzív 2022", 1, 2, ["Ada", "Draw", "Pécs", None]),
        (3, "a.xlsx", "Intenzív 2022", 1, 3, [None, None, None, None]),
        (4, "a.xlsx", "Notes", 0, 1, ["x", "y", "z", "w"]),
        (5, "b.xlsx", "Intenzív 2022", 0, 1, ["név", "kurzus", None, "dátum"]),
        (6, "b.xlsx", "Intenzív 2022", 0, 2, ["Bo", None, "Győr", "2001"]),
    ]
    df = spark.createDataFrame(grid, GRID_SCHEMA)
    out = sheets.scan_sheet(df, "Intenzív 2022")
    assert out.columns == ["cell_row_id", "workbook", "row_no", "név", "kurzus", "column_3",
                           "dátum"]
    expected = sorted([(i, w, n, *c) for i, w, s, _, n, c in grid
                       if s == "Intenzív 2022" and n > 1])
    assert rows_of(out) == expected


def test_scan_sheet_follows_each_workbooks_titles(spark):
    grid = spark.createDataFrame(
        [(1, "a.xlsx", "S", 0, 1, ["name", "course"]), (2, "a.xlsx", "S", 0, 2, ["Ada", "Draw"]),
         (3, "b.xlsx", "S", 0, 1, ["course", "name"]), (4, "b.xlsx", "S", 0, 2, ["Paint", "Bo"])], GRID_SCHEMA)
    assert rows_of(sheets.scan_sheet(grid, "S"), "name", "course") == [("Ada", "Draw"), ("Bo", "Paint")]
