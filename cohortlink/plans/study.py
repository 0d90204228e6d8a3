"""One admission study run: outcome tables, the eight reports and the audit.

Outcomes are computed once and written partitioned by cohort; the person
table and every report then read the written tables, which cuts the
lineage (a lost executor recomputes from those files, not from the raw
sources) and lets all reports share one computation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlink.plans import audit, decision_path, outcomes, registry_path, reports, roster
from cohortlink.plans.registry_path import APPLICATION_KEY, OUTCOME_COLUMNS
from cohortlink.session import cut_lineage
from cohortlink.sources.sheets import roster_rows, sheets_of
from cohortlink.sources.tables import read_written, write_table

OUTCOME_SCHEMA = ("cohort string, name string, applicant_id bigint, programme string, "
                  "outcome string, prepared boolean, n_courses bigint, courses string, "
                  "n_programmes bigint")
REGISTRY_PATH_COHORTS = ("2022/23", "2023/24")
DECISION_PATH_COHORTS = ("2024/25",)


@dataclass(frozen=True)
class Sources:
    """The six source tables of a study."""

    roster_grid: DataFrame
    applications: DataFrame
    registry: DataFrame
    decisions: DataFrame
    birthplace_fixes: DataFrame
    name_aliases: DataFrame


@dataclass(frozen=True)
class CohortTables:
    """Intermediate tables of both cohort paths (lazy DataFrames)."""

    summary: DataFrame
    corrected: DataFrame
    clean_applications: DataFrame
    registry_outcomes: DataFrame
    decision_outcomes: DataFrame


def _keep(df: DataFrame) -> DataFrame:
    return df


def cohort_tables(src: Sources, cut: Callable[[DataFrame], DataFrame] = _keep) -> CohortTables:
    """Plan both cohort paths from the sources.

    ``cut`` is applied to the roster summaries, which several later steps reuse;
    pass :func:`cohortlink.session.cut_lineage` to materialise them once.  The
    outcomes stay lazy: write them before reading them more than once.
    """
    summary = cut(roster.roster_summary(
        roster_rows(src.roster_grid, sheets_of(REGISTRY_PATH_COHORTS), cut=cut)))
    corrected = cut(roster.roster_summary_corrected(
        roster_rows(src.roster_grid, sheets_of(DECISION_PATH_COHORTS), cut=cut), src.birthplace_fixes,
        cut=cut))
    clean_apps = registry_path.clean_applications(src.applications)
    return CohortTables(
        summary=summary, corrected=corrected, clean_applications=clean_apps,
        registry_outcomes=registry_path.outcomes_from_registry(clean_apps, src.registry, summary),
        decision_outcomes=decision_path.outcomes_from_decisions(
            decision_path.clean_decisions(src.decisions, src.name_aliases), corrected),
    )


def outcome_table(src: Sources, cut: Callable[[DataFrame], DataFrame] = _keep) -> DataFrame:
    """The outcome table of all cohorts (intermediates passed through ``cut``)."""
    t = cohort_tables(src, cut)
    return outcomes.outcomes_all(t.registry_outcomes, t.decision_outcomes)


def write_outcomes(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an outcome table partitioned by cohort and return the written table."""
    write_table(df, path, partition_by=["cohort"])
    return read_written(spark, path, OUTCOME_COLUMNS, schema=OUTCOME_SCHEMA)


def write_reports(spark: SparkSession, outcome_rows: DataFrame, person_rows: DataFrame,
                  root: str) -> DataFrame:
    """Write each report to ``root/<report>`` and return ``(report, rows)``."""
    counts = []
    for name, (report, on_persons) in reports.REPORTS.items():
        path = f"{root}/{name}"
        write_table(report(person_rows if on_persons else outcome_rows), path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def run_study(spark: SparkSession, src: Sources, root: str) -> DataFrame:
    """Write outcomes, persons, the eight reports and the audit below ``root``.

    Returns ``(table, rows)`` for every table written.  A rerun replaces the
    earlier output.  The audit is written even when checks fail; a missing
    or conflicting roster header fails the run, naming the sheet.
    """
    t = cohort_tables(src, cut_lineage)
    outcome_rows = write_outcomes(
        spark, outcomes.outcomes_all(t.registry_outcomes, t.decision_outcomes),
        f"{root}/outcomes_all")
    person_rows = write_outcomes(spark, outcomes.persons(outcome_rows), f"{root}/persons")
    report_counts = write_reports(spark, outcome_rows, person_rows, f"{root}/reports")
    audit_path = f"{root}/quality_audit"
    write_table(audit.quality_audit(t.summary, t.corrected, cut_lineage(t.clean_applications.select(*APPLICATION_KEY)),
                                    src.registry, outcome_rows), audit_path)
    written = [("outcomes_all", outcome_rows.count()), ("persons", person_rows.count())]
    written += [(r["report"], r["rows"]) for r in report_counts.collect()]
    written.append(("quality_audit", spark.read.parquet(audit_path).count()))
    return spark.createDataFrame(written, "table string, rows bigint").select(
        "table", F.col("rows").cast("long"))
