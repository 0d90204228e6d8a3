"""Job entry points: each takes a session and the folder of source tables.

Every job reads the Parquet source tables it needs from ``source_dir``
(``<source_dir>/<table>.parquet``) and returns a lazy DataFrame, except
that jobs with intermediate tables or stored results run first, write what
they return (below :func:`cohortlink.session.output_root`) and remove the
intermediate tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlink import functions as fn
from cohortlink import operators as op
from cohortlink.plans import (
    audit, comparisons, decision_path, disclosure, linkage, outcomes, registry_path, reports, roster, study,
)
from cohortlink.session import Scratch, cut_lineage, output_root, tidy
from cohortlink.sources import sheets
from cohortlink.sources.tables import read_table, read_written, table_path, write_table
from cohortlink.sources.workbooks import decode_workbooks, missing_to_null
from cohortlink.streaming import admission_stream, running_reports

REGISTRY_PATH = study.REGISTRY_PATH_COHORTS
DECISION_PATH = study.DECISION_PATH_COHORTS


def sources(spark: SparkSession, source_dir: str) -> study.Sources:
    """The six source tables of a study folder."""
    return study.Sources(*[read_table(spark, source_dir, name) for name in (
        "roster_grid", "applications", "registry", "decisions", "birthplace_fixes",
        "name_aliases")])


def _output(spark, source_dir):
    """Where results of one source folder are written; those of another don't touch it."""
    return f"{output_root(spark)}/{hashlib.sha1(source_dir.rstrip('/').encode()).hexdigest()[:12]}"


def _grid(spark, source_dir):
    return read_table(spark, source_dir, "roster_grid")


def _roster(spark, source_dir, cohorts=REGISTRY_PATH + DECISION_PATH):
    return sheets.roster_rows(_grid(spark, source_dir), sheets.sheets_of(cohorts))


def _summary(spark, source_dir):
    return roster.roster_summary(_roster(spark, source_dir, REGISTRY_PATH))


def _corrected(spark, source_dir):
    return roster.roster_summary_corrected(_roster(spark, source_dir, DECISION_PATH),
                                           read_table(spark, source_dir, "birthplace_fixes"),
                                           cut=cut_lineage)


def _clean_applications(spark, source_dir):
    return registry_path.clean_applications(read_table(spark, source_dir, "applications"))


def _clean_decisions(spark, source_dir):
    return decision_path.clean_decisions(read_table(spark, source_dir, "decisions"),
                                         read_table(spark, source_dir, "name_aliases"))


def _registry_outcomes(spark, source_dir):
    rows = sheets.roster_rows(_grid(spark, source_dir), sheets.sheets_of(REGISTRY_PATH), cut=cut_lineage)
    return registry_path.outcomes_from_registry(
        _clean_applications(spark, source_dir), read_table(spark, source_dir, "registry"), roster.roster_summary(rows))


def _decision_outcomes(spark, source_dir):
    return decision_path.outcomes_from_decisions(_clean_decisions(spark, source_dir), _corrected(spark, source_dir))


def _outcome_table(spark, source_dir):
    return study.outcome_table(sources(spark, source_dir), cut_lineage)


def _outcomes(spark, source_dir):
    return cut_lineage(_outcome_table(spark, source_dir))


def _persons(spark, source_dir):
    return outcomes.persons(_outcomes(spark, source_dir))


def _named_applications(spark, source_dir):
    apps = read_table(spark, source_dir, "applications")
    return apps.withColumn("name", fn.upper_key(fn.strip("name")))


# Grid and roster rows

def promote_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header row of every sheet that has one; conflicting header rows fail the job."""
    return sheets.promote_header(_grid(spark, source_dir))


def skip_through_marker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows below each sheet's first header row."""
    return sheets.skip_through_marker(_grid(spark, source_dir)).select(
        "cell_row_id", "workbook", "sheet", "row_no", "cells")


def drop_filler_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data rows below the header without blank, footer and repeated header rows."""
    rows = sheets.drop_filler_rows(sheets.skip_through_marker(_grid(spark, source_dir)))
    return rows.select("cell_row_id", "workbook", "sheet", "row_no",
                       *[sheets.cell(i).alias(n) for i, n in enumerate(sheets.ROSTER_CELLS[:3])])


def roster_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named roster rows of the six participant sheets, tagged with cohort."""
    return _roster(spark, source_dir).drop("sheet_order", "birth_date")


def roster_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster names that go with several birth dates in one cohort."""
    return audit.roster_name_conflicts(_roster(spark, source_dir))


def scan_positional(spark: SparkSession, source_dir: str) -> DataFrame:
    """First sheet of each workbook below row 1, cells named by position."""
    return sheets.scan_positional(_grid(spark, source_dir))


def scan_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """One named participant sheet of each workbook, column names from its row 1."""
    return sheets.scan_sheet(_grid(spark, source_dir), "Intenzív 2022")


def scan_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cell rows of every sheet of the registry's exported workbooks; unreadable files by name alone."""
    return decode_workbooks(read_table(spark, source_dir, "registry_workbooks"))


def load_registry_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The student registry from its exported workbooks, written as a table.

    Rows below the title row of each workbook's first sheet, with columns by
    position.  Files that can't be opened are listed in a table beside it.
    """
    root = _output(spark, source_dir)
    with Scratch(spark):
        grid = cut_lineage(scan_workbooks(spark, source_dir))
        write_table(grid.where(F.col("sheet").isNull()).select(F.col("workbook").alias("file")),
                    f"{root}/unreadable_workbooks")
        filled = grid.where((F.col("sheet_no") == 0) & (F.col("row_no") > 1)
                            & F.exists("cells", lambda c: c.isNotNull()))
        names = ("student_code", "print_name", "admission_id", "birth_date", "birthplace", "programme", "start_text")
        rows = missing_to_null(filled).select(F.col("workbook").alias("file"), "row_no",
                                              *[sheets.cell(i).alias(n) for i, n in enumerate(names)])
        start = F.col("start_text")
        # Numbers may be stored as 1234, 1234.0 or 1.234E3.
        number = F.expr("coalesce(try_cast(admission_id AS bigint), try_cast(try_cast(admission_id AS double) AS bigint))")
        rows = rows.withColumns({
            "admission_id": number,
            "cohort": F.when(start.isNull() | start.startswith("2022"), "2022/23").when(start.startswith("2023"), "2023/24")})
        write_table(rows, f"{root}/registry_from_workbooks")
    return spark.read.parquet(f"{root}/registry_from_workbooks")


# Roster summaries

def roster_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course count and ordered course list per participant of 2022/23 and 2023/24."""
    return _summary(spark, source_dir)


@tidy
def roster_summary_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """2024/25 participants with corrected birthplaces, one row per name and birthplace."""
    return _corrected(spark, source_dir)


def ordered_concat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each participant's courses in reading order, per stripped name and cohort."""
    rows = _roster(spark, source_dir).withColumn("name", fn.strip("name"))
    rows = rows.where(F.col("name").isNotNull())
    return op.ordered_concat(rows, ["name", "cohort"], "course", roster.ROSTER_ORDER,
                             chunk=roster.ROSTER_CHUNK, out="courses")


@tidy
def attach_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course count of the participant on every 2024/25 roster row."""
    rows = cut_lineage(_roster(spark, source_dir, DECISION_PATH)
                       .withColumn("name", fn.strip("name")).select("cell_row_id", "name", "course"))
    summary = op.count_by(rows, ["name"], "n_courses")
    return op.attach_summary(summary, rows, ["name"]).select(
        "cell_row_id", "name", "course", "n_courses")


def override_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """2024/25 roster rows with the birthplaces of listed persons corrected."""
    rows = _roster(spark, source_dir, DECISION_PATH).withColumn("name", fn.strip("name"))
    fixes = read_table(spark, source_dir, "birthplace_fixes")
    return op.override_by_key(rows, fixes, "name", "birthplace").select(
        "cell_row_id", "name", "birthplace")


def integer_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course counts of the roster summary as whole-number text labels."""
    return _summary(spark, source_dir).select(
        "name", "cohort", "n_courses", fn.integer_label("n_courses").alias("label"))


@tidy
def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit: one 2024/25 roster summary row per link name."""
    return op.check_unique_key(_corrected(spark, source_dir), ["name"], "roster_name_unique")


@tidy
def duplicate_link_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link names occurring in several roster summary rows of one cohort."""
    return audit.duplicate_link_keys(_summary(spark, source_dir), _corrected(spark, source_dir))


# Applications and registry

def strip_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications with every text cell stripped at both ends."""
    return fn.strip_strings(read_table(spark, source_dir, "applications"))


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct programme texts applied to, null included."""
    return op.distinct_values(read_table(spark, source_dir, "applications"), "programme")


def count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct applicant ids per programme and cohort."""
    return op.count_distinct(read_table(spark, source_dir, "applications"),
                             ["programme", "cohort"], "applicant_id", "n_applicants")


def key_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Application rows per (name, programme, cohort) key without null parts."""
    return op.key_frequencies(_named_applications(spark, source_dir),
                              ["name", "programme", "cohort"], "n")


def first_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest submitted application of each applicant id."""
    apps = read_table(spark, source_dir, "applications")
    return op.first_per_group(apps, ["applicant_id"], ["submitted_at", "programme", "funding"])


@tidy
def prefer_when_multiple(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where a person applied several times to a programme, only the state-funded rows."""
    apps = _named_applications(spark, source_dir)
    kept = op.prefer_when_multiple(apps, ["name", "programme", "cohort"],
                                   F.col("funding") == F.lit(registry_path.STATE_FUNDED), cut_lineage)
    return kept.select("applicant_id", "cohort", "name", "programme", "funding", "submitted_at")


@tidy
def keep_unambiguous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications of names carrying exactly one applicant id in their cohort."""
    kept = op.keep_unambiguous(_named_applications(spark, source_dir), ["name", "cohort"],
                               "applicant_id", cut_lineage)
    return kept.select("applicant_id", "cohort", "name", "programme")


@tidy
def clean_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """2022/23 and 2023/24 applications normalised, funding resolved, namesakes removed."""
    return _clean_applications(spark, source_dir).select(
        "applicant_id", "cohort", "name", "programme", "funding", "birth_date", "country",
        "town", "submitted_at")


def upper_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry name in Unicode upper case, the link key."""
    reg = read_table(spark, source_dir, "registry")
    return reg.select("student_code", fn.upper_key("print_name").alias("name"))


def label_by_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry rows labelled with the cohort of their enrolment start."""
    reg = read_table(spark, source_dir, "registry")
    return reg.select("student_code", "start_text", fn.label_by_pattern(
        "start_text", fn.START_TEXT_COHORTS, registry_path.MISSING_START_COHORT).alias("cohort"))


def sentinel_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry with every text cell equal to 'nan' turned into a null."""
    return fn.sentinel_to_null(read_table(spark, source_dir, "registry"))


def check_complete_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit: every registry row has an upper-cased name and a programme."""
    reg = read_table(spark, source_dir, "registry").withColumn("name", F.upper("print_name"))
    return op.check_complete_keys(reg, ["name", "programme"], "registry_keys")


def link_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications left-joined to registry rows on upper-cased name and programme."""
    apps = _named_applications(spark, source_dir).select(
        "applicant_id", "name", "programme", "birth_date")
    reg = read_table(spark, source_dir, "registry").select(
        fn.upper_key("print_name").alias("_reg_name"), F.col("programme").alias("_reg_programme"),
        F.col("birth_date").alias("registry_birth_date"), "student_code", "start_text")
    return op.link_left(apps, reg, ["name", "programme"], ["_reg_name", "_reg_programme"]).select(
        "applicant_id", "name", "programme", "birth_date", "registry_birth_date",
        "student_code", "start_text")


@tidy
def link_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications marked as enrolled; an enrolled applicant keeps only enrolled rows."""
    return registry_path.link_registry(_clean_applications(spark, source_dir),
                                       read_table(spark, source_dir, "registry"))


@tidy
def missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Programmes applied to in 2022/23-2023/24 that the registry never lists."""
    return op.missing_values(_clean_applications(spark, source_dir), "programme",
                             read_table(spark, source_dir, "registry"), "programme")


@tidy
def check_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit: every programme applied to occurs in the registry."""
    return op.check_coverage(_clean_applications(spark, source_dir), "programme",
                             read_table(spark, source_dir, "registry"), "programme",
                             "programme_coverage")


@tidy
def unmatched_registry_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry enrolments no cleaned application matches, with padded names flagged."""
    return audit.unmatched_registry_rows(read_table(spark, source_dir, "registry"),
                                         _clean_applications(spark, source_dir))


@tidy
def registry_birth_date_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications linked to an enrolment, from the registry or its workbooks, with another birth date."""
    columns = ["print_name", "programme", "birth_date", "start_text"]
    registry = read_table(spark, source_dir, "registry").select(*columns).union(
        load_registry_workbooks(spark, source_dir).select(*columns))
    return audit.birth_date_mismatches(
        registry_path.link_registry(_clean_applications(spark, source_dir), registry))


@tidy
def outcomes_from_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome per 2022/23 and 2023/24 person and programme."""
    return _registry_outcomes(spark, source_dir)


@tidy
def presence_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the registry-path outcome table per cohort and preparation flag."""
    rows = _registry_outcomes(spark, source_dir).withColumn(
        "prepared", fn.presence_flag("n_courses"))
    return op.count_by(rows, ["cohort", "prepared"], "n")


# Decisions

def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decision rows without exact repeats."""
    return op.distinct_rows(read_table(spark, source_dir, "decisions"),
                            ["applicant_id", "name", "programme", "funding", "decision"])


def count_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decision rows per programme, funding and decision, null levels left out."""
    return op.count_by(read_table(spark, source_dir, "decisions"), ["programme", "funding", "decision"])


@tidy
def group_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each decision row with the number of rows sharing its applicant id."""
    dec = read_table(spark, source_dir, "decisions").select("applicant_id", "programme", "decided_at")
    return op.group_size(dec, ["applicant_id"], "n_rows", cut_lineage)


@tidy
def prefer_if_any(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per applicant id, only admitted decision rows when there are any."""
    dec = read_table(spark, source_dir, "decisions").select(
        "applicant_id", "name", "programme", "funding", "decision")
    return op.prefer_if_any(dec, ["applicant_id"],
                            F.col("decision") == F.lit(decision_path.ADMITTED_CODE), cut_lineage)


def remove_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decision programmes with the English-language suffix removed."""
    dec = read_table(spark, source_dir, "decisions")
    return dec.select("applicant_id", fn.remove_literal("programme").alias("programme"))


def classify_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each decision row labelled admitted, rejected or not applied."""
    dec = read_table(spark, source_dir, "decisions")
    return dec.select("applicant_id", "programme", "decision", fn.classify_outcome(
        "applicant_id", F.col("decision") == F.lit(decision_path.ADMITTED_CODE)).alias("outcome"))


def remap_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decision link names replaced by their alias (one pass)."""
    dec = read_table(spark, source_dir, "decisions").withColumn(
        "name", fn.upper_key(fn.strip("name")))
    out = op.remap_key(dec, read_table(spark, source_dir, "name_aliases"), "name")
    return out.select("applicant_id", "programme", "name")


def crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decision rows by funding and decision over observed levels, zeros included."""
    return op.crosstab(read_table(spark, source_dir, "decisions"), ["funding"], "decision")


def row_percent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each decision count as a percentage of its programme's total."""
    counts = op.count_by(read_table(spark, source_dir, "decisions"), ["programme", "decision"])
    return op.row_percent(counts, ["programme"])


@tidy
def clean_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """2024/25 decisions cleaned, counted, pruned, namesakes removed, aliases applied."""
    return _clean_decisions(spark, source_dir)


@tidy
def link_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decision names and roster participants of 2024/25, full outer joined on the name."""
    dec = read_table(spark, source_dir, "decisions").select(
        fn.upper_key(fn.strip("name")).alias("name"), "applicant_id").distinct()
    right = cut_lineage(_corrected(spark, source_dir).select("name", "n_courses"))
    return op.link_full(dec, right, ["name"]).select("name", "applicant_id", "n_courses")


@tidy
def outcomes_from_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome per 2024/25 person and programme."""
    return _decision_outcomes(spark, source_dir)


@tidy
def check_counts_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit: 2024/25 outcome rows with an id against rows with a complete key."""
    return op.check_counts_reconcile(_decision_outcomes(spark, source_dir),
                                     ["name", "programme", "cohort"], "applicant_id",
                                     "decision_ids_reconcile")


@tidy
def coalesce_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each link name of the 2024/25 outer join with the side(s) it came from."""
    left = _clean_decisions(spark, source_dir).select("name", F.lit(True).alias("_d"), F.lit(False).alias("_r"))
    right = _corrected(spark, source_dir).select("name", F.lit(False).alias("_d"), F.lit(True).alias("_r"))
    sides = left.union(right).groupBy("name").agg(F.max("_d").alias("_d"), F.max("_r").alias("_r"))
    return sides.select("name", F.when(F.col("_d") & F.col("_r"), F.lit("both"))
                        .when(F.col("_d"), F.lit("decisions")).otherwise(F.lit("roster"))
                        .alias("side"))


def union_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications and 2024/25 decisions stacked as one application table."""
    apps = read_table(spark, source_dir, "applications")
    dec = read_table(spark, source_dir, "decisions").withColumn(
        "cohort", F.lit(decision_path.DECISION_COHORT))
    return op.union_by_name(apps, dec).select(
        "applicant_id", "cohort", "name", "programme", "funding", "decision",
        "submitted_at", "decided_at")


@tidy
def namesake_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names removed as namesakes on both cohort paths."""
    apps = registry_path.prefer_state_funded(
        registry_path.normalise_applications(read_table(spark, source_dir, "applications")))
    dec = decision_path.resolve_decisions(decision_path.prefer_state_funded(
        decision_path.normalise_decisions(read_table(spark, source_dir, "decisions"))))
    return audit.namesake_report(apps, dec)


def funding_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Application groups lost entirely by the state-funding preference."""
    apps = registry_path.normalise_applications(read_table(spark, source_dir, "applications"))
    dec = decision_path.normalise_decisions(read_table(spark, source_dir, "decisions"))
    return audit.funding_losses(apps, dec)


def approx_applicants_per_programme(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct applicant ids per cleaned programme, all cohorts.

    HyperLogLog++ with a 1% relative standard deviation: one pass, fixed
    memory per programme, partial aggregation on every partition.
    """
    ids = op.union_by_name(
        read_table(spark, source_dir, "applications").select("applicant_id", "programme"),
        read_table(spark, source_dir, "decisions").select("applicant_id", "programme"))
    ids = ids.withColumn("programme", fn.strip(fn.remove_literal("programme")))
    return (ids.where(F.col("programme").isNotNull()).groupBy("programme")
            .agg(F.approx_count_distinct("applicant_id", 0.01).cast("double").alias("n_est")))


# Outcomes, persons and reports

def outcomes_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """All cohorts' outcome rows, written partitioned by cohort and read back."""
    with Scratch(spark):
        return study.write_outcomes(spark, _outcome_table(spark, source_dir),
                                    f"{_output(spark, source_dir)}/outcomes_all")


def persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome rows with each rejected person once per cohort, written partitioned by cohort."""
    with Scratch(spark):
        return study.write_outcomes(spark, _persons(spark, source_dir), f"{_output(spark, source_dir)}/persons")


@tidy
def keep_groups_with(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome rows of programmes with at least one prepared person."""
    rows = op.keep_groups_with(_outcomes(spark, source_dir), "programme", F.col("prepared"))
    return rows.select("cohort", "name", "applicant_id", "programme", "outcome", "prepared")


@tidy
def collapse_subset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person rows per cohort and outcome, each rejected person counted once."""
    return op.count_by(_persons(spark, source_dir), ["cohort", "outcome"])


@tidy
def melt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome counts per preparation flag, from wide columns to long rows, zeros kept."""
    rows = _persons(spark, source_dir)
    wide = (rows.where(F.col("prepared").isNotNull()).groupBy("prepared")
            .pivot("outcome", list(fn.OUTCOMES)).count().fillna(0, subset=list(fn.OUTCOMES)))
    long = op.melt(wide, ["prepared"], list(fn.OUTCOMES), "outcome", "value")
    seen = rows.select("outcome").distinct()
    return long.join(seen, "outcome", "left_semi").select(
        "prepared", "outcome", F.col("value").cast("long"))


@tidy
def order_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """People per cohort, preparation and outcome, with the outcome's place in report order."""
    return op.order_categories(reports.counts_by_cohort(_persons(spark, source_dir)), "outcome",
                               list(fn.OUTCOMES))


@tidy
def counts_by_programme(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications per programme, preparation and outcome (programmes with a prepared person)."""
    return reports.counts_by_programme(_outcomes(spark, source_dir))


@tidy
def counts_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """People per cohort, preparation and outcome."""
    return reports.counts_by_cohort(_persons(spark, source_dir))


@tidy
def outcome_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome shares of prepared and unprepared people, not applied included."""
    return reports.outcome_share(_persons(spark, source_dir))


@tidy
def admission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admitted and rejected shares of prepared versus unprepared applicants, cohorts pooled."""
    return reports.admission_rate(_persons(spark, source_dir))


@tidy
def admission_rate_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission shares of prepared and unprepared applicants per cohort."""
    return reports.admission_rate_by_cohort(_persons(spark, source_dir))


@tidy
def programme_admission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission share per programme for prepared and unprepared applications."""
    return reports.programme_admission_rate(_outcomes(spark, source_dir))


@tidy
def programme_cohort_admission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission share per programme and cohort for prepared and unprepared applications."""
    return reports.programme_cohort_admission_rate(_outcomes(spark, source_dir))


@tidy
def adjusted_admission_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effect of preparation among applicants of the same programme and cohort."""
    return reports.adjusted_admission_effect(_outcomes(spark, source_dir))


@tidy
def course_admission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicants and admissions per preparatory course."""
    return reports.course_admission_rate(_persons(spark, source_dir))


@tidy
def roster_repeat_participants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Participants of more than one cohort, with their outcome each time."""
    return reports.repeat_participants(_outcomes(spark, source_dir))


@tidy
def alias_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicant names that may be another form of a participant's who shows as not applied."""
    return audit.alias_candidates(_outcomes(spark, source_dir), cut_lineage)


@tidy
def misspelt_name_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicant names that are one typing error away from a participant's who shows as not applied."""
    return audit.misspelt_name_candidates(_outcomes(spark, source_dir), cut_lineage)


@tidy
def admission_rate_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission rates of prepared and unprepared applicants and their difference, with 95 % intervals."""
    return reports.admission_rate_intervals(_persons(spark, source_dir))


@tidy
def registry_id_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications whose link to the registry by name disagrees with the admission ids."""
    return linkage.registry_id_check(_clean_applications(spark, source_dir), read_table(spark, source_dir, "registry"), cut_lineage)


@tidy
def probable_participant_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Participants and applicants who are probably the same person, though written differently."""
    return linkage.probable_participant_links(_roster(spark, source_dir, REGISTRY_PATH),
                                              read_table(spark, source_dir, "applications"), cut_lineage)


@tidy
def reapplicant_admission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often rejected applicants are admitted a year later, by preparation before and since."""
    return comparisons.reapplicant_admission_rate(_outcomes(spark, source_dir))


@tidy
def matched_admission_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission of prepared applicants against unprepared ones who were as likely to take a course."""
    return comparisons.matched_admission_effect(cut_lineage(_registry_outcomes(spark, source_dir)),
                                                read_table(spark, source_dir, "applications"), cut_lineage)


@tidy
def publishable_programme_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admission counts per programme with totals, small numbers hidden beyond working out."""
    return disclosure.publishable_programme_counts(_outcomes(spark, source_dir))


@tidy
def course_combination_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses often taken together, and how often those applicants were admitted."""
    return comparisons.course_combination_rate(cut_lineage(_persons(spark, source_dir)), cut_lineage)


@tidy
def counts_by_course_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """People per number of course rows and outcome."""
    return reports.counts_by_course_load(_persons(spark, source_dir))


@tidy
def share_by_course_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome shares per number of course rows."""
    return reports.share_by_course_load(_persons(spark, source_dir))


@tidy
def counts_by_application_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicants per number of programmes applied to and outcome."""
    return reports.counts_by_application_load(_persons(spark, source_dir))


@tidy
def share_by_application_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicant outcome shares per number of programmes applied to."""
    return reports.share_by_application_load(_persons(spark, source_dir))


def write_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute outcomes once, write the eight reports, return their row counts."""
    root = _output(spark, source_dir)
    with Scratch(spark):
        outcome_rows = study.write_outcomes(spark, _outcome_table(spark, source_dir), f"{root}/outcomes_all")
    person_rows = study.write_outcomes(spark, outcomes.persons(outcome_rows), f"{root}/persons")
    return study.write_reports(spark, outcome_rows, person_rows, f"{root}/reports")


def quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaning checks of both cohort paths, written as one audit table."""
    src = sources(spark, source_dir)
    path = f"{_output(spark, source_dir)}/quality_audit"
    with Scratch(spark):
        t = study.cohort_tables(src, cut_lineage)
        clean = cut_lineage(t.clean_applications.select(*registry_path.APPLICATION_KEY))
        write_table(audit.quality_audit(t.summary, t.corrected, clean, src.registry,
                                        outcomes.outcomes_all(t.registry_outcomes, t.decision_outcomes)), path)
    return read_written(spark, path, ["check", "expected", "actual", "passed"])


def admission_study_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole study from the raw tables: outcomes, persons, reports and audit, written."""
    with Scratch(spark):
        return study.run_study(spark, sources(spark, source_dir), _output(spark, source_dir))


def _content_key(*tables: DataFrame) -> str:
    """Short text that changes with the rows of ``tables``, whatever their order."""
    sums = [t.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for t in tables]
    return hashlib.sha1(repr([tuple(s) for s in sums]).encode()).hexdigest()[:12]


def admission_rate_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2024/25 admission rate kept current while decision rows stream in.

    The stream checkpoint, the landed rows and the result live together
    below the output folder, in a sub-folder per source folder, so a rerun
    resumes rather than counting rows twice, and the checkpoint can never
    disagree with the rows it records.  A changed roster, correction or alias
    starts afresh from all decisions.  Files that are added to the decisions
    table are picked up; a file rewritten under its old name is not.
    """
    static = [read_table(spark, source_dir, name) for name in ("roster_grid", "birthplace_fixes", "name_aliases")]
    state = f"{_output(spark, source_dir)}/admission_rate_stream/{_content_key(*static)}"
    # Written as a pattern, the path may be a folder or a single file.
    decisions = table_path(source_dir, "{decisions}")
    return admission_stream.run_until_caught_up(
        spark, decisions, "*.parquet", state, f"{state}/checkpoint", *static)


def late_decisions_per_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decisions per week and how many came late, kept current while decision rows stream in."""
    return running_reports.late_decisions_per_week(
        spark, table_path(source_dir, "{decisions}"), "*.parquet", f"{_output(spark, source_dir)}/late_decisions")


def submission_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the applications of each programme came in, updated from new applications alone."""
    return running_reports.submission_times(
        spark, table_path(source_dir, "{applications}"), "*.parquet", f"{_output(spark, source_dir)}/submission_times")
