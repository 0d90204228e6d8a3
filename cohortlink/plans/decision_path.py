"""The cohort whose admission is read from a decision column (2024/25).

Step order differs from the registry path and is part of the definition:
exact repeats are removed before cleaning, the suffix is removed after
stripping, and programmes are counted before unsuccessful applications of
an admitted person are pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlink.functions import (
    ENGLISH_SUFFIX, classify_outcome, presence_flag, remove_literal, strip, strip_strings, upper_key,
)
from cohortlink.operators import remap_key
from cohortlink.plans.registry_path import OUTCOME_COLUMNS, STATE_FUNDED, only_applicant
from cohortlink.session import Cut, keep_plan

DECISION_COHORT = "2024/25"
# Decision code of an admission.
ADMITTED_CODE = "I"
DECISION_COLUMNS = ("name", "applicant_id", "programme", "funding", "decision")


def normalise_decisions(decisions: DataFrame, suffix: str = ENGLISH_SUFFIX,
                        cohort: str = DECISION_COHORT) -> DataFrame:
    """Distinct decision rows, name upper-cased, text stripped, language variants merged."""
    # Brought together by the cleaned name, which serves the distinct rows and the rules by name alike.
    # It is worked out again behind the shuffle, which so carries each name once.
    named = decisions.where(F.col("name").isNotNull() & F.col("programme").isNotNull()).select(*DECISION_COLUMNS)
    cleaned = strip(upper_key("name"))
    df = named.repartition(cleaned).withColumn("_name", cleaned).distinct()
    df = strip_strings(df.select(F.col("_name").alias("name"), *DECISION_COLUMNS[1:]), ["programme", "funding", "decision"])
    return df.withColumns({"programme": remove_literal("programme", suffix), "cohort": F.lit(cohort)})


def prefer_state_funded(df: DataFrame) -> DataFrame:
    """Within a name and programme keep only state-funded rows when there are several.

    This runs before decisions are read: a person refused a funded place
    but admitted to a self-funded one counts as rejected.
    """
    alone = F.count(F.lit(1)).over(Window.partitionBy("name", "programme")) == 1
    return df.withColumn("_alone", alone).where(
        F.col("_alone") | (F.col("funding") == F.lit(STATE_FUNDED))).drop("_alone")


def resolve_decisions(df: DataFrame) -> DataFrame:
    """Count programmes per applicant, then keep an admitted applicant's admissions only.

    Rows without an applicant id drop.
    """
    admitted = F.coalesce(F.col("decision") == F.lit(ADMITTED_CODE), F.lit(False))
    of_applicant = Window.partitionBy("applicant_id")
    counted = df.where(F.col("applicant_id").isNotNull()).withColumns({
        "n_programmes": F.count(F.lit(1)).over(of_applicant), "_admitted": F.max(admitted).over(of_applicant)})
    return counted.where(admitted | ~F.col("_admitted")).drop("_admitted")


def clean_decisions(decisions: DataFrame, aliases: DataFrame,
                    suffix: str = ENGLISH_SUFFIX, cut: Cut = keep_plan) -> DataFrame:
    """Cleaned decisions: funding resolved, programmes counted, namesakes removed, aliases applied.

    Namesakes are told by the name before its alias, so an alias may create a new collision.
    Columns: ``cohort, name, applicant_id, programme, funding, decision, n_programmes``.

    Names and applicants have few rows, so the rules are windows: the rows are shuffled
    by name, by applicant and by name again, then with the alias, as they are linked later.
    ``cut`` is applied before the aliases.
    """
    df = cut(resolve_decisions(prefer_state_funded(normalise_decisions(decisions, suffix))))
    df = remap_key(df.withColumn("_own_name", F.col("name")), aliases, "name")
    # Kept only where an alias replaced it.
    df = df.withColumn("_own_name", F.nullif("_own_name", "name")).repartition("name")
    return only_applicant(df, ["name", "_own_name"]).select("cohort", "name", "applicant_id", "programme", "funding", "decision",
                     "n_programmes")


def outcomes_from_decisions(clean: DataFrame, summary: DataFrame) -> DataFrame:
    """Outcome per person and programme, joining cleaned decisions with the roster summary."""
    right = summary.select("name", "cohort", "n_courses", "courses")
    joined = clean.join(right, ["name", "cohort"], "full")
    return joined.withColumns({
        "outcome": classify_outcome("applicant_id", F.col("decision") == F.lit(ADMITTED_CODE)),
        "prepared": presence_flag("n_courses"),
    }).select(*OUTCOME_COLUMNS)
