"""Participant summaries of the preparatory-course rosters.

A participant's link key is the stripped, upper-cased name.  It is upper
cased *after* summarising, so case variants of one name stay separate
summary rows and later multiply joined rows; the audit reports this.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlink.functions import strip_strings, upper_key
from cohortlink.operators import ordered_concat, override_by_key
from cohortlink.session import keep_plan

# Reading order of roster rows within a cohort; sheet and workbook cut a
# participant's rows into contiguous pieces for the course list.
ROSTER_ORDER = ("sheet_order", "workbook", "row_no")
ROSTER_CHUNK = ("sheet_order", "workbook")
ROSTER_TEXT = ("name", "course", "birthplace")
DECISION_COHORT = "2024/25"


def clean_roster_rows(rows: DataFrame) -> DataFrame:
    """Roster rows with their cell texts stripped at both ends."""
    return strip_strings(rows, list(ROSTER_TEXT))


def course_lists(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``n_courses`` (rows) and ``courses`` (non-null courses in reading order)."""
    return ordered_concat(rows, keys, "course", ROSTER_ORDER, chunk=ROSTER_CHUNK,
                          out="courses", count="n_courses")


def roster_summary(rows: DataFrame) -> DataFrame:
    """Course count and ordered course list per participant and cohort.

    ``rows`` are roster rows of the registry-path cohorts.  One row per
    stripped ``(name, cohort)``; a null name keeps its own row with null
    count and list.  Columns: ``name, cohort, n_courses, courses``.
    """
    rows = clean_roster_rows(rows)
    summary = course_lists(rows.where(F.col("name").isNotNull()), ["name", "cohort"]).select(
        upper_key("name").alias("name"), "cohort", "n_courses", "courses")
    nameless = rows.where(F.col("name").isNull()).select("name", "cohort").distinct()
    return summary.unionByName(nameless, allowMissingColumns=True)


def roster_summary_corrected(rows: DataFrame, fixes: DataFrame, cohort: str = DECISION_COHORT,
                             cut: Callable[[DataFrame], DataFrame] = keep_plan) -> DataFrame:
    """Participant summary of one cohort, one row per participant and birthplace.

    ``rows`` are that cohort's roster rows.  Birthplaces of participants
    listed in ``fixes`` (stripped name, original case) are replaced first.
    The course count and list are per name; each distinct birthplace of
    the name then gives its own row, so two birthplaces double the
    participant's joined rows later.
    Columns: ``name, birthplace, n_courses, courses, cohort``.
    ``cut`` is applied to the corrected rows, which both the course lists
    and the birthplaces read.
    """
    cleaned = cut(override_by_key(clean_roster_rows(rows.drop("birth_date")), fixes, "name", "birthplace"))
    lists = course_lists(cleaned.where(F.col("name").isNotNull()), ["name"])
    places = cleaned.select("name", "birthplace").distinct()
    # A null name matches no course list, so its count and list stay null.
    summary = places.join(lists, "name", "left")
    return summary.select(upper_key("name").alias("name"), "birthplace", "n_courses", "courses",
                          F.lit(cohort).alias("cohort"))
