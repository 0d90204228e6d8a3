"""Outcome tables over all cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlink.functions import REJECTED
from cohortlink.operators import collapse_subset, union_by_name
from cohortlink.plans.registry_path import OUTCOME_COLUMNS

# Which of a rejected person's rows represents them: the first by these.
REJECTED_ORDER = ("applicant_id", "programme", "n_courses", "courses")


def outcomes_all(*outcomes: DataFrame) -> DataFrame:
    """All cohorts' outcome rows stacked by column name, repeats kept."""
    return union_by_name(*outcomes).select(*OUTCOME_COLUMNS)


def persons(outcomes: DataFrame) -> DataFrame:
    """Outcome rows where each rejected person counts once per cohort.

    Rows that are not rejections stay, so a person admitted twice keeps
    both rows.  Rejected rows without a name drop.
    """
    return collapse_subset(outcomes, F.col("outcome") == F.lit(REJECTED),
                           ["name", "cohort"], list(REJECTED_ORDER)).select(*OUTCOME_COLUMNS)
