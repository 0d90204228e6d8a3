"""Cohorts whose admission is read from the student registry (2022/23, 2023/24).

An application counts as admitted when the same upper-cased name,
programme and cohort is enrolled in the registry; "admitted" therefore
means "enrolled".  Step order is part of the definition: the registry name
is never stripped, so a padded registry name does not match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlink.functions import (
    ENGLISH_SUFFIX, START_TEXT_COHORTS, classify_outcome, label_by_pattern, presence_flag,
    remove_literal, strip_strings, upper_key,
)
from cohortlink.operators import prefer_when_multiple

# Funding code of a state-funded place, preferred when a person applied to
# both funding variants of a programme.
STATE_FUNDED = "A"
# Cohort of a registry row whose start text is missing.
MISSING_START_COHORT = "2022/23"

APPLICATION_KEY = ("name", "programme", "cohort")
PERSON_KEY = ("name", "cohort")
OUTCOME_COLUMNS = ("cohort", "name", "applicant_id", "programme", "outcome", "prepared",
                   "n_courses", "courses", "n_programmes")


def normalise_applications(applications: DataFrame, suffix: str = ENGLISH_SUFFIX) -> DataFrame:
    """Merge language variants, strip every text cell, upper-case the name.

    Rows without a name or programme cannot be linked and drop.
    """
    # Cleaning makes no text null, so these rows drop first and no text is cleaned for the filter.
    df = applications.where(F.col("name").isNotNull() & F.col("programme").isNotNull())
    df = strip_strings(df.withColumn("programme", remove_literal("programme", suffix)))
    return df.withColumn("name", upper_key("name"))


def prefer_state_funded(df: DataFrame, keys=APPLICATION_KEY) -> DataFrame:
    """Where a person applied several times to a programme keep the state-funded rows.

    Known bias: a group with several rows and no state-funded one loses
    all of them, and its person later shows as not applied.
    """
    return prefer_when_multiple(df, list(keys), F.col("funding") == F.lit(STATE_FUNDED))


def clean_applications(applications: DataFrame, suffix: str = ENGLISH_SUFFIX) -> DataFrame:
    """Normalised applications with funding variants resolved and namesakes removed.

    A name carrying two applicant ids within a cohort, after
    :func:`prefer_state_funded`, is ambiguous and both persons drop (their
    roster entries later show as not applied).

    A name has few rows in a cohort.  So the rows are brought together by name and
    cohort, once, and both rules are windows over them.
    """
    df = normalise_applications(applications, suffix).where(F.col("cohort").isNotNull()).repartition(*PERSON_KEY)
    # Led by the person key, so that one sort serves both windows.
    alone = F.count(F.lit(1)).over(Window.partitionBy(*PERSON_KEY, "programme")) == 1
    funded = F.coalesce(F.col("funding") == F.lit(STATE_FUNDED), F.lit(False))
    kept = df.withColumn("_alone", alone).where(F.col("_alone") | funded)
    return only_applicant(kept, PERSON_KEY).select(*df.columns)


def only_applicant(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the names (``keys``) that carry exactly one applicant id."""
    of_name = Window.partitionBy(*keys)
    ids = {"_lo": F.min("applicant_id").over(of_name), "_hi": F.max("applicant_id").over(of_name)}
    return df.withColumns(ids).where("_lo = _hi").drop(*ids)


def registry_cohorts(registry: DataFrame) -> DataFrame:
    """Registry rows with the upper-cased (not stripped) name and the cohort of their start."""
    return registry.withColumns({
        "name": upper_key("print_name"),
        "cohort": label_by_pattern("start_text", START_TEXT_COHORTS, on_null=MISSING_START_COHORT),
    })


def mark_enrolled(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct applications with the start text and birth date of their registry rows, if any.

    Rows without an applicant id drop.
    """
    apps = clean.select("name", "programme", "cohort", "applicant_id", "birth_date").distinct()
    reg = registry_cohorts(registry).select(
        F.col("name").alias("_reg_name"), F.col("programme").alias("_reg_programme"),
        F.col("cohort").alias("_reg_cohort"),
        F.col("birth_date").alias("registry_birth_date"), "start_text")
    # The cleaned applications lie by name and cohort already.  As a range, the programme isn't
    # a key of the join, so they needn't be shuffled again.
    cond = ((apps["name"] == reg["_reg_name"]) & (apps["cohort"] == reg["_reg_cohort"])
            & apps["programme"].between(reg["_reg_programme"], reg["_reg_programme"]))
    return apps.join(reg, cond, "left").where(apps["applicant_id"].isNotNull())


def link_registry(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Mark applications found in the registry; an enrolled applicant keeps only those.

    Columns: ``cohort, name, applicant_id, programme, birth_date,
    registry_birth_date, start_text``.  An applicant has few rows, so the
    enrolled-only rule is a window; rows without an applicant id drop.
    """
    enrolled = F.col("start_text").isNotNull()
    any_enrolled = F.max(enrolled).over(Window.partitionBy("applicant_id"))
    return mark_enrolled(clean, registry).withColumn("_any_enrolled", any_enrolled).where(enrolled | ~F.col("_any_enrolled")).select(
        "cohort", "name", "applicant_id", "programme", "birth_date", "registry_birth_date", "start_text")


def outcomes_from_registry(clean: DataFrame, registry: DataFrame, summary: DataFrame) -> DataFrame:
    """Outcome per person and programme, joining linked applications with roster summaries.

    ``n_programmes`` counts the joined rows of each applicant id, after the
    unsuccessful applications of an enrolled person are pruned.

    The cleaned applications lie by name and cohort, so they meet the registry and the
    summaries there.  One more shuffle, by applicant, then serves :func:`link_registry`'s
    enrolled-only rule and the counts.  Where that rule drops all rows of a name, its
    summary rows have no application; one row of each such name stands in for them.
    """
    of_name = Window.partitionBy(*PERSON_KEY)
    apps = mark_enrolled(clean, registry).select(
        *PERSON_KEY, "programme", "applicant_id", F.col("start_text").isNotNull().alias("_enrolled"))
    apps = apps.withColumn("_stands_in", ~F.max("_enrolled").over(of_name)
                           & (F.row_number().over(of_name.orderBy("programme")) == 1))
    joined = apps.join(summary.select(*PERSON_KEY, "n_courses", "courses"), list(PERSON_KEY), "full")
    # Rows without an applicant need no group; they spread by their name.
    spread = F.when(F.col("applicant_id").isNull(), F.xxhash64(*PERSON_KEY))
    of_applicant = Window.partitionBy("applicant_id", "_spread")
    counted = joined.withColumn("_spread", spread).withColumns({
        "_n": F.count(F.lit(1)).over(of_applicant), "_n_enrolled": F.count_if("_enrolled").over(of_applicant)})
    kept = F.col("applicant_id").isNull() | F.col("_enrolled") | (F.col("_n_enrolled") == 0)
    prepared = presence_flag("n_courses")
    rows = counted.withColumn("_kept", kept).where(F.col("_kept") | (F.col("_stands_in") & prepared))
    rows = rows.withColumns({c: F.when(F.col("_kept"), F.col(c)) for c in ("applicant_id", "programme")})
    return rows.withColumns({
        "outcome": classify_outcome("applicant_id", F.col("_enrolled")),
        "prepared": prepared,
        "n_programmes": F.when(F.col("applicant_id").isNotNull(),
                               F.when(F.col("_n_enrolled") > 0, F.col("_n_enrolled")).otherwise(F.col("_n"))),
    }).select(*OUTCOME_COLUMNS)
