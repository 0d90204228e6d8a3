"""A hand-worked study, from raw rows to every report.

All names, programmes and dates are made up for the test.
"""

import datetime as dt

import pytest

from cohortlink import jobs
from cohortlink import operators as op
from cohortlink.plans import audit, decision_path, outcomes, registry_path, reports, study
from cohortlink.session import OUTPUT_DIR_KEY, cut_lineage
from cohortlink.sources.tables import read_table

from .conftest import rows_of
from .grids import GRID_SCHEMA, sheet_rows

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def sources(spark):
    grid = (sheet_rows("r.xlsx", "Előkészítő_2021", 0,
                       [["Ada", "Draw"], [" Ada ", "Clay"], ["Bo", "Draw"], ["Cy", "Draw"]])
            + sheet_rows("r.xlsx", "Előkészítő_2022", 2, [["Bo", "Clay"]], start_id=100)
            + sheet_rows("r.xlsx", "Előkészítők_2023", 4,
                         [["Gus", "Draw", "X"], ["Gus", "Draw", "Y"], ["Hal", "Clay", "X"],
                          ["Ivo", "Clay", "X"]], course_title="Kurzus neve", start_id=200))
    apps = [("2022/23", "Ada", 1, "Design", "A"), ("2022/23", "Ada", 1, "Design (angol nyelven)", "K"),
            ("2022/23", "Ada", 1, "Photo", "A"), ("2022/23", "Bo", 2, "Photo", "K"),
            ("2022/23", "Bo", 2, "Design", "A"), ("2022/23", "Cy", 3, "Design", "A"),
            ("2022/23", "Cy", 4, "Photo", "A"), ("2022/23", "Dee", 5, "Glass", "A"),
            ("2023/24", "Bo", 6, "Photo", "A"), ("2023/24", "Eli", 7, "Design", "K"),
            ("2023/24", "Eli", 7, "Design (angol nyelven)", "K"), ("2023/24", "Fay", 8, "Design", "A")]
    registry = [("S1", "Ada", "Design", "2022.09.01."), ("S2", "Bo", "Photo", "2023.09.01."),
                ("S3", "Fay", "Design", "2021.09.01.")]
    decisions = [("Gus", 9, "Design", "A", "I"), ("Gus", 9, "Design", "A", "I"),
                 ("Gus", 9, "Photo", "A", "N"), ("Hal Jr", 10, "Photo", "A", "N"),
                 ("Hal Jr", 10, "Photo", "K", "I"), ("Jo", 11, "Design", "K", "I"),
                 ("Kim", 12, "Photo", "A", None)]
    return study.Sources(
        roster_grid=spark.createDataFrame(grid, GRID_SCHEMA),
        applications=spark.createDataFrame(
            [(i, c, n, p, f, "2000.01.01.", "HU", "Town", T0) for c, n, i, p, f in apps],
            "applicant_id long, cohort string, name string, programme string, funding string, "
            "birth_date string, country string, town string, submitted_at timestamp"),
        registry=spark.createDataFrame(
            [(code, n, None, "2000-01-01", "Town", p, s) for code, n, p, s in registry],
            "student_code string, print_name string, admission_id long, birth_date string, "
            "birthplace string, programme string, start_text string"),
        decisions=spark.createDataFrame(
            [(i, n, p, f, d, T0, T0) for n, i, p, f, d in decisions],
            "applicant_id long, name string, programme string, funding string, decision string, "
            "decided_at timestamp, loaded_at timestamp"),
        birthplace_fixes=spark.createDataFrame([("Gus", "X")], "name string, birthplace string"),
        name_aliases=spark.createDataFrame([("HAL JR", "HAL")], "name string, new_name string"),
    )


EXPECTED_OUTCOMES = [
    ("2022/23", "ADA", 1, "Design", "admitted", True, 2, "Draw; Clay", 1),
    ("2022/23", "BO", 2, "Design", "rejected", True, 1, "Draw", 2),
    ("2022/23", "BO", 2, "Photo", "rejected", True, 1, "Draw", 2),
    ("2022/23", "CY", None, None, "not_applied", True, 1, "Draw", None),
    ("2022/23", "DEE", 5, "Glass", "rejected", False, None, None, 1),
    ("2023/24", "BO", 6, "Photo", "admitted", True, 1, "Clay", 1),
    ("2023/24", "FAY", 8, "Design", "rejected", False, None, None, 1),
    ("2024/25", "GUS", 9, "Design", "admitted", True, 2, "Draw; Draw", 2),
    ("2024/25", "HAL", 10, "Photo", "rejected", True, 1, "Clay", 1),
    ("2024/25", "IVO", None, None, "not_applied", True, 1, "Clay", None),
    ("2024/25", "JO", 11, "Design", "admitted", False, None, None, 1),
    ("2024/25", "KIM", 12, "Photo", "rejected", False, None, None, 1),
]


@pytest.fixture(scope="module")
def tables(sources):
    out = cut_lineage(study.outcome_table(sources, cut_lineage))
    return out, cut_lineage(outcomes.persons(out))


def test_outcomes(tables):
    assert rows_of(tables[0]) == sorted(EXPECTED_OUTCOMES, key=lambda t: tuple((v is not None, v) for v in t))


def test_persons_drop_second_rejection(tables):
    expected = [r for r in EXPECTED_OUTCOMES if not (r[1] == "BO" and r[0] == "2022/23" and r[3] == "Photo")]
    assert rows_of(tables[1]) == sorted(expected, key=lambda t: tuple((v is not None, v) for v in t))


def _cells(df, dims):
    return {tuple(r[d] for d in dims) + (r.outcome,): (r.n, round(r.pct, 2) if "pct" in r else None)
            for r in df.collect()}


def test_count_reports(tables):
    out, persons = tables
    assert rows_of(reports.counts_by_programme(out)) == [
        ("Design", False, "admitted", 1), ("Design", False, "rejected", 1),
        ("Design", True, "admitted", 2), ("Design", True, "rejected", 1),
        ("Photo", False, "rejected", 1), ("Photo", True, "admitted", 1), ("Photo", True, "rejected", 2)]
    assert rows_of(reports.counts_by_cohort(persons)) == [
        ("2022/23", False, "rejected", 1), ("2022/23", True, "admitted", 1),
        ("2022/23", True, "not_applied", 1), ("2022/23", True, "rejected", 1),
        ("2023/24", False, "rejected", 1), ("2023/24", True, "admitted", 1),
        ("2024/25", False, "admitted", 1), ("2024/25", False, "rejected", 1),
        ("2024/25", True, "admitted", 1), ("2024/25", True, "not_applied", 1),
        ("2024/25", True, "rejected", 1)]
    assert rows_of(reports.counts_by_course_load(persons)) == [
        (1, "admitted", 1), (1, "not_applied", 2), (1, "rejected", 2), (2, "admitted", 2)]
    assert rows_of(reports.counts_by_application_load(persons)) == [
        (1, "admitted", 3), (1, "rejected", 4), (2, "admitted", 1), (2, "rejected", 1)]


def test_share_reports(tables):
    persons = tables[1]
    assert _cells(reports.outcome_share(persons), ["prepared"]) == {
        (True, "admitted"): (3, 42.86), (True, "rejected"): (2, 28.57), (True, "not_applied"): (2, 28.57),
        (False, "admitted"): (1, 25.0), (False, "rejected"): (3, 75.0), (False, "not_applied"): (0, 0.0)}
    assert _cells(reports.admission_rate(persons), ["prepared"]) == {
        (True, "admitted"): (3, 60.0), (True, "rejected"): (2, 40.0),
        (False, "admitted"): (1, 25.0), (False, "rejected"): (3, 75.0)}
    assert _cells(reports.share_by_course_load(persons), ["n_courses"]) == {
        (1, "admitted"): (1, 20.0), (1, "rejected"): (2, 40.0), (1, "not_applied"): (2, 40.0),
        (2, "admitted"): (2, 100.0), (2, "rejected"): (0, 0.0), (2, "not_applied"): (0, 0.0)}
    assert _cells(reports.share_by_application_load(persons), ["n_programmes"]) == {
        (1, "admitted"): (3, 42.86), (1, "rejected"): (4, 57.14),
        (2, "admitted"): (1, 50.0), (2, "rejected"): (1, 50.0)}


def test_study_run_writes_every_table(spark, sources, tmp_path):
    written = {r.table: r.rows for r in study.run_study(spark, sources, str(tmp_path)).collect()}
    assert written["outcomes_all"] == 12 and written["persons"] == 11
    assert written["admission_rate"] == 4 and written["quality_audit"] == 6
    checks = {r.check: r.passed for r in spark.read.parquet(str(tmp_path / "quality_audit")).collect()}
    # Glass is applied to but never enrolled in; participants without applications lack a programme
    assert checks["programme_coverage"] is False and checks["outcomes_keys"] is False
    again = {r.table: r.rows for r in study.run_study(spark, sources, str(tmp_path)).collect()}
    assert again == written


def test_admission_rates_by_cohort_and_programme(tables):
    out, persons = tables
    assert _cells(reports.admission_rate_by_cohort(persons), ["cohort", "prepared"]) == {
        ("2022/23", True, "admitted"): (1, 50.0), ("2022/23", True, "rejected"): (1, 50.0),
        ("2022/23", False, "admitted"): (0, 0.0), ("2022/23", False, "rejected"): (1, 100.0),
        ("2023/24", True, "admitted"): (1, 100.0), ("2023/24", True, "rejected"): (0, 0.0),
        ("2023/24", False, "admitted"): (0, 0.0), ("2023/24", False, "rejected"): (1, 100.0),
        ("2024/25", True, "admitted"): (1, 50.0), ("2024/25", True, "rejected"): (1, 50.0),
        ("2024/25", False, "admitted"): (1, 50.0), ("2024/25", False, "rejected"): (1, 50.0)}
    assert rows_of(reports.programme_admission_rate(out), "programme", "prepared", "n", "n_admitted") == [
        ("Design", False, 2, 1), ("Design", True, 3, 2), ("Glass", False, 1, 0),
        ("Photo", False, 1, 0), ("Photo", True, 3, 1)]
    by_cohort = reports.programme_cohort_admission_rate(out)
    assert rows_of(by_cohort, "programme", "cohort", "prepared", "n", "pct_admitted") == [
        ("Design", "2022/23", True, 2, 50.0), ("Design", "2023/24", False, 1, 0.0),
        ("Design", "2024/25", False, 1, 100.0), ("Design", "2024/25", True, 1, 100.0),
        ("Glass", "2022/23", False, 1, 0.0), ("Photo", "2022/23", True, 1, 0.0),
        ("Photo", "2023/24", True, 1, 100.0), ("Photo", "2024/25", False, 1, 0.0), ("Photo", "2024/25", True, 1, 0.0)]


def test_records_that_cleaning_loses(spark, sources):
    lost = audit.funding_losses(registry_path.normalise_applications(sources.applications),
                                decision_path.normalise_decisions(sources.decisions))
    assert rows_of(lost) == [("applications", "ELI", "Design", "2023/24", 2)]
    enrolled = [("S1", "Ada", "Design", "2022.09.01."), ("S2", " Bo", "Photo", "2023.09.01."),
                ("S3", "Zoe", "Design", None), ("S4", "Fay", "Design", "2021.09.01."), ("S5", None, "Design", "2022.")]
    registry = spark.createDataFrame(enrolled, "student_code string, print_name string, programme string, start_text string")
    assert rows_of(audit.unmatched_registry_rows(registry, registry_path.clean_applications(sources.applications))) == [
        ("S2", " BO", "Photo", "2023/24", True), ("S3", "ZOE", "Design", "2022/23", False),
        ("S5", None, "Design", "2022/23", False)]
    names = [spark.createDataFrame(rows, "name string, cohort string") for rows in (
        [("A", "c"), ("A", "d"), ("B", "c")], [("A", "c"), ("C", "e"), (None, "e"), (None, "e")])]
    assert rows_of(audit.duplicate_link_keys(*names)) == [("A", "c", 2)]


def test_joins_of_rows_and_summaries(spark):
    rows = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None)], "id long, name string")
    counts = spark.createDataFrame([("A", 2), ("C", 1)], "name string, n long")
    assert rows_of(op.attach_summary(counts, rows, ["name"]), "id", "name", "n") == [
        (1, "A", 2), (2, "A", 2), (3, "B", None), (4, None, None)]
    students = spark.createDataFrame([("A", "x"), ("A", "y"), (None, "z")], "student string, code string")
    assert rows_of(op.link_left(rows, students, ["name"], ["student"]), "id", "name", "code") == [
        (1, "A", "x"), (1, "A", "y"), (2, "A", "x"), (2, "A", "y"), (3, "B", None), (4, None, None)]


def test_application_rules_agree_with_one_after_the_other(spark, data_dir):
    apps = read_table(spark, f"{data_dir}/odd", "applications")
    funded = registry_path.prefer_state_funded(registry_path.normalise_applications(apps))
    expected = op.keep_unambiguous(funded, ["name", "cohort"], "applicant_id").select(*apps.columns)
    found = registry_path.clean_applications(apps)
    assert found.count() > 0
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_a_job_leaves_nothing_but_its_result(spark, data_dir, tmp_path):
    before = spark.conf.get(OUTPUT_DIR_KEY)
    spark.conf.set(OUTPUT_DIR_KEY, str(tmp_path))
    try:
        assert jobs.link_registry(spark, f"{data_dir}/odd").count() > 0
        jobs.outcomes_all(spark, f"{data_dir}/odd")
    finally:
        spark.conf.set(OUTPUT_DIR_KEY, before)
    assert len(list((tmp_path / "_lineage").iterdir())) == 1
    assert not list((tmp_path / "_scratch").iterdir())
