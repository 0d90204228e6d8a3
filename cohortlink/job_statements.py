"""What each job of :mod:`cohortlink.jobs` returns, stated in SQL (DuckDB dialect).

The statements run over the source tables, registered as views under their own
names.  The jobs don't need them; the tests compare every job with its statement.
"""

from __future__ import annotations

from importlib.resources import files

_STUDY_VIEWS = files("cohortlink.plans").joinpath("study_views.sql").read_text(encoding="utf-8")


def study_sql(select: str) -> str:
    """``select`` preceded by the study's view chain as common table expressions."""
    body = "\n".join(line for line in _STUDY_VIEWS.splitlines() if not line.startswith("--"))
    return f"WITH {body.strip()}\n{select}"


def _share_sql(source: str, dims: str, where: str = "TRUE", pct: bool = True) -> str:
    """Dense outcome counts (and row shares) of ``source`` by ``dims``."""
    names = [d.strip() for d in dims.split(",")]
    rows = (f"(SELECT * FROM {source} WHERE ({where}) AND "
            + " AND ".join(f"{d} IS NOT NULL" for d in names) + " AND outcome IS NOT NULL)")
    on = " AND ".join(f"c.{d} = d.{d}" for d in names)
    cells = (f"SELECT {', '.join('d.' + d for d in names)}, o.outcome, coalesce(c.n, 0)::BIGINT AS n "
             f"FROM (SELECT DISTINCT {dims} FROM {rows}) d "
             f"CROSS JOIN (SELECT DISTINCT outcome FROM {rows}) o "
             f"LEFT JOIN (SELECT {dims}, outcome, count(*) AS n FROM {rows} GROUP BY ALL) c "
             f"ON {on} AND c.outcome = o.outcome")
    if not pct:
        return f"SELECT {dims}, outcome, n AS value FROM ({cells})"
    return f"SELECT *, n / sum(n) OVER (PARTITION BY {dims}) * 100.0 AS pct FROM ({cells})"


def _count_sql(source: str, dims: str, where: str = "TRUE") -> str:
    not_null = " AND ".join(f"{d.strip()} IS NOT NULL" for d in dims.split(","))
    return (f"SELECT {dims}, count(*) AS n FROM {source} "
            f"WHERE ({where}) AND {not_null} GROUP BY ALL")


_STRIP = "trim({}, (SELECT c FROM ws))"

ROSTER_ROWS_SQL = study_sql(
    "SELECT cell_row_id, workbook, sheet, row_no, cohort, name, course, birthplace FROM roster_rows")
PROMOTE_HEADER_SQL = study_sql(
    "SELECT workbook, sheet, header_row_no, header, n_marker_rows FROM headers")
SKIP_THROUGH_MARKER_SQL = study_sql(
    "SELECT cell_row_id, workbook, sheet, row_no, cells FROM below_header")
DROP_FILLER_ROWS_SQL = study_sql(
    "SELECT cell_row_id, workbook, sheet, row_no, cells[1] AS name, cells[2] AS course, "
    "cells[3] AS birthplace FROM without_filler")
SCAN_POSITIONAL_SQL = study_sql(
    "SELECT cell_row_id, workbook, row_no, cells[1] AS name, cells[2] AS course, "
    "cells[3] AS birthplace, cells[4] AS birth_date FROM roster_grid "
    "WHERE sheet_no = 0 AND row_no > 1")
ROSTER_SUMMARY_SQL = study_sql("SELECT name, cohort, n_courses, courses FROM roster_summary")
ROSTER_SUMMARY_CORRECTED_SQL = study_sql(
    "SELECT name, birthplace, n_courses, courses, cohort FROM roster_summary_corrected")
ORDERED_CONCAT_SQL = study_sql(
    "SELECT name, cohort, string_agg(course, '; ' ORDER BY sheet_order, workbook, row_no) AS courses "
    f"FROM (SELECT * REPLACE ({_STRIP.format('name')} AS name) FROM roster_rows) "
    "WHERE name IS NOT NULL GROUP BY name, cohort")
ATTACH_SUMMARY_SQL = study_sql(
    "SELECT r.cell_row_id, r.name, r.course, s.n_courses "
    f"FROM (SELECT cell_row_id, {_STRIP.format('name')} AS name, course FROM roster_rows "
    "      WHERE cohort = '2024/25') r "
    "LEFT JOIN (SELECT name, count(*) AS n_courses FROM "
    f"  (SELECT {_STRIP.format('name')} AS name FROM roster_rows WHERE cohort = '2024/25') "
    "  WHERE name IS NOT NULL GROUP BY name) s ON s.name = r.name")
OVERRIDE_BY_KEY_SQL = study_sql(
    "SELECT r.cell_row_id, r.name, CASE WHEN f.name IS NOT NULL THEN f.birthplace "
    "ELSE r.birthplace END AS birthplace "
    f"FROM (SELECT cell_row_id, {_STRIP.format('name')} AS name, birthplace FROM roster_rows "
    "      WHERE cohort = '2024/25') r LEFT JOIN birthplace_fixes f ON f.name = r.name")
INTEGER_LABEL_SQL = study_sql(
    "SELECT name, cohort, n_courses, CAST(n_courses AS VARCHAR) AS label FROM roster_summary")
CHECK_UNIQUE_KEY_SQL = study_sql(
    "SELECT 'roster_name_unique' AS \"check\", count(*) AS expected, count(DISTINCT name) AS actual, "
    "count(*) = count(DISTINCT name) AS passed FROM roster_summary_corrected")
DUPLICATE_LINK_KEYS_SQL = study_sql(
    "SELECT name, cohort, count(*) AS n_rows FROM "
    "(SELECT name, cohort FROM roster_summary UNION ALL "
    " SELECT name, cohort FROM roster_summary_corrected) "
    "WHERE name IS NOT NULL AND cohort IS NOT NULL GROUP BY name, cohort HAVING count(*) >= 2")
STRIP_STRINGS_SQL = study_sql(
    f"SELECT applicant_id, {_STRIP.format('cohort')} AS cohort, {_STRIP.format('name')} AS name, "
    f"{_STRIP.format('programme')} AS programme, {_STRIP.format('funding')} AS funding, "
    f"{_STRIP.format('birth_date')} AS birth_date, {_STRIP.format('country')} AS country, "
    f"{_STRIP.format('town')} AS town, submitted_at FROM applications")
DISTINCT_VALUES_SQL = study_sql("SELECT DISTINCT programme FROM applications")
COUNT_DISTINCT_SQL = study_sql(
    "SELECT programme, cohort, count(DISTINCT applicant_id) AS n_applicants FROM applications "
    "WHERE programme IS NOT NULL AND cohort IS NOT NULL GROUP BY programme, cohort")
_NAMED_APPLICATIONS = (f"(SELECT * REPLACE (upper({_STRIP.format('name')}) AS name) "
                       "FROM applications)")
KEY_FREQUENCIES_SQL = study_sql(_count_sql(_NAMED_APPLICATIONS, "name, programme, cohort"))
FIRST_PER_GROUP_SQL = study_sql(
    "SELECT applicant_id, cohort, name, programme, funding, birth_date, country, town, submitted_at "
    "FROM (SELECT *, row_number() OVER (PARTITION BY applicant_id ORDER BY submitted_at NULLS FIRST, "
    "  programme NULLS FIRST, funding NULLS FIRST, cohort NULLS FIRST, name NULLS FIRST, "
    "  birth_date NULLS FIRST, country NULLS FIRST, town NULLS FIRST) AS rank_in_group "
    "  FROM applications WHERE applicant_id IS NOT NULL) WHERE rank_in_group = 1")
PREFER_WHEN_MULTIPLE_SQL = study_sql(
    "SELECT applicant_id, cohort, name, programme, funding, submitted_at FROM "
    "(SELECT *, count(*) OVER (PARTITION BY name, programme, cohort) AS group_rows "
    f" FROM {_NAMED_APPLICATIONS} "
    " WHERE name IS NOT NULL AND programme IS NOT NULL AND cohort IS NOT NULL) "
    "WHERE group_rows = 1 OR funding = 'A'")
KEEP_UNAMBIGUOUS_SQL = study_sql(
    "SELECT a.applicant_id, a.cohort, a.name, a.programme "
    f"FROM {_NAMED_APPLICATIONS} a JOIN (SELECT name, cohort FROM {_NAMED_APPLICATIONS} "
    "  WHERE name IS NOT NULL AND cohort IS NOT NULL GROUP BY name, cohort "
    "  HAVING count(DISTINCT applicant_id) = 1) k ON k.name = a.name AND k.cohort = a.cohort")
CLEAN_APPLICATIONS_SQL = study_sql(
    "SELECT applicant_id, cohort, name, programme, funding, birth_date, country, town, "
    "submitted_at FROM clean_applications")
UPPER_KEY_SQL = study_sql("SELECT student_code, upper(print_name) AS name FROM registry")
LABEL_BY_PATTERN_SQL = study_sql(
    "SELECT student_code, start_text, reg_cohort AS cohort FROM registry_cohorts")
SENTINEL_TO_NULL_SQL = study_sql(
    "SELECT nullif(student_code, 'nan') AS student_code, nullif(print_name, 'nan') AS print_name, "
    "admission_id, nullif(birth_date, 'nan') AS birth_date, nullif(birthplace, 'nan') AS birthplace, "
    "nullif(programme, 'nan') AS programme, nullif(start_text, 'nan') AS start_text FROM registry")
CHECK_COMPLETE_KEYS_SQL = study_sql(
    "SELECT 'registry_keys' AS \"check\", count(*) AS expected, "
    "count(*) FILTER (WHERE print_name IS NOT NULL AND programme IS NOT NULL) AS actual, "
    "count(*) = count(*) FILTER (WHERE print_name IS NOT NULL AND programme IS NOT NULL) AS passed "
    "FROM registry")
LINK_LEFT_SQL = study_sql(
    "SELECT a.applicant_id, a.name, a.programme, a.birth_date, r.birth_date AS registry_birth_date, "
    f"r.student_code, r.start_text FROM {_NAMED_APPLICATIONS} a LEFT JOIN registry r "
    "ON upper(r.print_name) = a.name AND r.programme = a.programme")
LINK_REGISTRY_SQL = study_sql(
    "SELECT cohort, name, applicant_id, programme, birth_date, registry_birth_date, start_text "
    "FROM link_registry")
_MISSING_PROGRAMMES = ("(SELECT programme FROM clean_applications "
                       "EXCEPT SELECT programme FROM registry)")
MISSING_VALUES_SQL = study_sql(f"SELECT programme FROM {_MISSING_PROGRAMMES}")
CHECK_COVERAGE_SQL = study_sql(
    "SELECT 'programme_coverage' AS \"check\", 0::BIGINT AS expected, count(*) AS actual, "
    f"count(*) = 0 AS passed FROM {_MISSING_PROGRAMMES}")
UNMATCHED_REGISTRY_ROWS_SQL = study_sql(
    "SELECT r.student_code, r.reg_name AS name, r.programme, r.reg_cohort AS cohort, "
    f"coalesce(r.print_name <> {_STRIP.format('r.print_name')}, false) AS padded "
    "FROM registry_cohorts r WHERE r.reg_cohort IN ('2022/23', '2023/24') AND NOT EXISTS ("
    "  SELECT 1 FROM clean_applications a WHERE a.name = r.reg_name "
    "  AND a.programme = r.programme AND a.cohort = r.reg_cohort)")
OUTCOMES_FROM_REGISTRY_SQL = study_sql("SELECT * FROM outcomes_from_registry")
PRESENCE_FLAG_SQL = study_sql(_count_sql("outcomes_from_registry", "cohort, prepared"))
DISTINCT_ROWS_SQL = study_sql(
    "SELECT DISTINCT applicant_id, name, programme, funding, decision FROM decisions")
COUNT_BY_SQL = study_sql(_count_sql("decisions", "programme, funding, decision"))
GROUP_SIZE_SQL = study_sql(
    "SELECT applicant_id, programme, decided_at, CASE WHEN applicant_id IS NOT NULL "
    "THEN count(*) OVER (PARTITION BY applicant_id) END AS n_rows FROM decisions")
PREFER_IF_ANY_SQL = study_sql(
    "SELECT applicant_id, name, programme, funding, decision FROM "
    "(SELECT *, bool_or(coalesce(decision = 'I', false)) OVER (PARTITION BY applicant_id) AS any_hit "
    " FROM decisions WHERE applicant_id IS NOT NULL) "
    "WHERE coalesce(decision = 'I', false) OR NOT any_hit")
REMOVE_LITERAL_SQL = study_sql(
    "SELECT applicant_id, replace(programme, ' (angol nyelven)', '') AS programme FROM decisions")
CLASSIFY_OUTCOME_SQL = study_sql(
    "SELECT applicant_id, programme, decision, CASE WHEN applicant_id IS NULL THEN 'not_applied' "
    "WHEN decision = 'I' THEN 'admitted' ELSE 'rejected' END AS outcome FROM decisions")
REMAP_KEY_SQL = study_sql(
    "SELECT d.applicant_id, d.programme, CASE WHEN a.name IS NOT NULL THEN a.new_name "
    "ELSE d.name END AS name "
    f"FROM (SELECT applicant_id, programme, upper({_STRIP.format('name')}) AS name FROM decisions) d "
    "LEFT JOIN name_aliases a ON a.name = d.name")
CROSSTAB_SQL = study_sql(
    "SELECT f.funding, d.decision, count(x.funding)::BIGINT AS n "
    "FROM (SELECT DISTINCT funding FROM decisions WHERE funding IS NOT NULL AND decision IS NOT NULL) f "
    "CROSS JOIN (SELECT DISTINCT decision FROM decisions "
    "            WHERE funding IS NOT NULL AND decision IS NOT NULL) d "
    "LEFT JOIN decisions x ON x.funding = f.funding AND x.decision = d.decision "
    "GROUP BY f.funding, d.decision")
ROW_PERCENT_SQL = study_sql(
    "SELECT programme, decision, n, n / sum(n) OVER (PARTITION BY programme) * 100.0 AS pct "
    f"FROM ({_count_sql('decisions', 'programme, decision')})")
CLEAN_DECISIONS_SQL = study_sql(
    "SELECT cohort, name, applicant_id, programme, funding, decision, n_programmes "
    "FROM clean_decisions")
LINK_FULL_SQL = study_sql(
    "SELECT coalesce(d.name, s.name) AS name, d.applicant_id, s.n_courses "
    f"FROM (SELECT DISTINCT upper({_STRIP.format('name')}) AS name, applicant_id FROM decisions) d "
    "FULL OUTER JOIN roster_summary_corrected s ON d.name = s.name")
OUTCOMES_FROM_DECISIONS_SQL = study_sql("SELECT * FROM outcomes_from_decisions")
CHECK_COUNTS_RECONCILE_SQL = study_sql(
    "SELECT 'decision_ids_reconcile' AS \"check\", count(applicant_id) AS expected, "
    "count(*) FILTER (WHERE name IS NOT NULL AND programme IS NOT NULL AND cohort IS NOT NULL) "
    "AS actual, count(applicant_id) = count(*) FILTER (WHERE name IS NOT NULL AND programme IS NOT "
    "NULL AND cohort IS NOT NULL) AS passed FROM outcomes_from_decisions")
COALESCE_KEYS_SQL = study_sql(
    "SELECT name, CASE WHEN bool_or(from_decisions) AND bool_or(from_roster) THEN 'both' "
    "WHEN bool_or(from_decisions) THEN 'decisions' ELSE 'roster' END AS side "
    "FROM decision_full GROUP BY name")
UNION_BY_NAME_SQL = study_sql(
    "SELECT applicant_id, cohort, name, programme, funding, NULL::VARCHAR AS decision, "
    "submitted_at, NULL::TIMESTAMP AS decided_at FROM applications UNION ALL "
    "SELECT applicant_id, '2024/25', name, programme, funding, decision, NULL::TIMESTAMP, "
    "decided_at FROM decisions")
NAMESAKE_REPORT_SQL = study_sql(
    "SELECT name, cohort, count(DISTINCT applicant_id) AS n_ids, count(*) AS n_rows "
    "FROM funded_applications GROUP BY name, cohort HAVING count(DISTINCT applicant_id) <> 1 "
    "UNION ALL SELECT name, cohort, count(DISTINCT applicant_id), count(*) "
    "FROM resolved_decisions GROUP BY name, cohort HAVING count(DISTINCT applicant_id) <> 1")
FUNDING_LOSSES_SQL = study_sql(
    "SELECT 'applications' AS source, name, programme, cohort, count(*) AS n_rows "
    "FROM normalised_applications WHERE name IS NOT NULL AND programme IS NOT NULL "
    "AND cohort IS NOT NULL GROUP BY name, programme, cohort "
    "HAVING count(*) >= 2 AND count(*) FILTER (WHERE funding = 'A') = 0 "
    "UNION ALL SELECT 'decisions', name, programme, cohort, count(*) "
    "FROM normalised_decisions WHERE name IS NOT NULL AND programme IS NOT NULL "
    "GROUP BY name, programme, cohort "
    "HAVING count(*) >= 2 AND count(*) FILTER (WHERE funding = 'A') = 0")
OUTCOMES_ALL_SQL = study_sql("SELECT * FROM outcomes_all")
PERSONS_SQL = study_sql("SELECT * FROM persons")
KEEP_GROUPS_WITH_SQL = study_sql(
    "SELECT cohort, name, applicant_id, programme, outcome, prepared FROM outcomes_all "
    "WHERE programme IN (SELECT programme FROM outcomes_all "
    "                    WHERE prepared AND programme IS NOT NULL)")
COLLAPSE_SUBSET_SQL = study_sql(_count_sql("persons", "cohort, outcome"))
MELT_SQL = study_sql(_share_sql("persons", "prepared", pct=False))
_COUNTS_BY_COHORT = _count_sql("persons", "cohort, prepared, outcome")
ORDER_CATEGORIES_SQL = study_sql(
    "SELECT *, CASE outcome WHEN 'admitted' THEN 1 WHEN 'rejected' THEN 2 "
    f"WHEN 'not_applied' THEN 3 END::INTEGER AS pos FROM ({_COUNTS_BY_COHORT}) "
    "WHERE outcome IN ('admitted', 'rejected', 'not_applied')")
COUNTS_BY_PROGRAMME_SQL = study_sql(_count_sql(
    "outcomes_all", "programme, prepared, outcome",
    "outcome <> 'not_applied' AND programme IN (SELECT programme FROM outcomes_all "
    "WHERE prepared AND programme IS NOT NULL)"))
COUNTS_BY_COHORT_SQL = study_sql(_COUNTS_BY_COHORT)
OUTCOME_SHARE_SQL = study_sql(_share_sql("persons", "prepared"))
ADMISSION_RATE_SQL = study_sql(_share_sql("applicant_persons", "prepared"))
ADMISSION_RATE_BY_COHORT_SQL = study_sql(_share_sql("applicant_persons", "cohort, prepared"))
PROGRAMME_ADMISSION_RATE_SQL = study_sql(
    "SELECT programme, prepared, count(*) AS n, count(*) FILTER (WHERE outcome = 'admitted') "
    "AS n_admitted, count(*) FILTER (WHERE outcome = 'admitted') / count(*) * 100.0 AS pct_admitted "
    "FROM outcomes_all WHERE outcome <> 'not_applied' AND programme IS NOT NULL "
    "AND prepared IS NOT NULL GROUP BY programme, prepared")
PROGRAMME_COHORT_ADMISSION_RATE_SQL = study_sql(
    "SELECT programme, cohort, prepared, count(*) AS n, "
    "count(*) FILTER (WHERE outcome = 'admitted') AS n_admitted, "
    "count(*) FILTER (WHERE outcome = 'admitted') / count(*) * 100.0 AS pct_admitted "
    "FROM outcomes_all WHERE outcome <> 'not_applied' AND programme IS NOT NULL "
    "AND cohort IS NOT NULL AND prepared IS NOT NULL GROUP BY programme, cohort, prepared")
ROSTER_NAME_CONFLICTS_SQL = study_sql(
    "SELECT name, cohort, count(DISTINCT born) AS n_birth_dates, count(*) AS n_rows FROM "
    f"(SELECT upper({_STRIP.format('name')}) AS name, cohort, coalesce("
    f"  try_strptime({_STRIP.format('birth_date')}, '%Y.%m.%d.'), "
    f"  try_strptime({_STRIP.format('birth_date')}, '%Y-%m-%d')) AS born FROM roster_rows) "
    "WHERE name IS NOT NULL GROUP BY name, cohort HAVING count(DISTINCT born) >= 2")
ADJUSTED_ADMISSION_EFFECT_SQL = study_sql(
    "SELECT coalesce(cohort, 'all') AS cohort, count(*) AS n_strata, sum(t)::BIGINT AS n, "
    "sum(a * d / t) / nullif(sum(b * c / t), 0) AS odds_ratio, "
    "100 * sum((a * (c + d) - c * (a + b)) / t) / sum((a + b) * (c + d) / t) AS pct_difference FROM ("
    "  SELECT cohort, programme, count(*) AS t, count(*) FILTER (prepared AND outcome = 'admitted') AS a, "
    "  count(*) FILTER (prepared AND outcome = 'rejected') AS b, "
    "  count(*) FILTER (NOT prepared AND outcome = 'admitted') AS c, "
    "  count(*) FILTER (NOT prepared AND outcome = 'rejected') AS d "
    "  FROM outcomes_all WHERE outcome <> 'not_applied' AND programme IS NOT NULL "
    "  GROUP BY cohort, programme HAVING bool_or(prepared) AND NOT bool_and(prepared)) "
    "GROUP BY GROUPING SETS ((cohort), ()) HAVING count(*) > 0")
COURSE_ADMISSION_RATE_SQL = study_sql(
    "SELECT course, count(*) AS n, count(*) FILTER (outcome = 'admitted') AS n_admitted, "
    "count(*) FILTER (outcome = 'admitted') / count(*) * 100.0 AS pct_admitted FROM ("
    "  SELECT outcome, unnest(list_distinct(string_split(courses, '; '))) AS course "
    "  FROM persons WHERE outcome <> 'not_applied') WHERE course <> '' GROUP BY course")
ROSTER_REPEAT_PARTICIPANTS_SQL = study_sql(
    "SELECT name, cohort, row_number() OVER (PARTITION BY name ORDER BY cohort) AS cohort_no, "
    "count(*) OVER (PARTITION BY name) AS n_cohorts, CASE WHEN admitted THEN 'admitted' "
    "WHEN rejected THEN 'rejected' ELSE 'not_applied' END AS outcome FROM ("
    "  SELECT name, cohort, bool_or(outcome = 'admitted') AS admitted, bool_or(outcome = 'rejected') AS rejected "
    "  FROM outcomes_all WHERE prepared AND name IS NOT NULL GROUP BY name, cohort) "
    "QUALIFY count(*) OVER (PARTITION BY name) > 1")
_NAME_WORDS = ("(SELECT DISTINCT cohort, name, outcome, prepared, list_filter(string_split("
               "translate(name, (SELECT c FROM ws), repeat(' ', 29)), ' '), lambda w: w <> '') AS words "
               "FROM outcomes_all)")
ALIAS_CANDIDATES_SQL = study_sql(
    "SELECT *, count(*) OVER (PARTITION BY cohort, name) AS n_options FROM ("
    "  SELECT DISTINCT a.cohort, a.name, p.name AS new_name "
    f"  FROM {_NAME_WORDS} a JOIN {_NAME_WORDS} p ON a.cohort = p.cohort AND a.words[1] = p.words[1] "
    "  WHERE a.outcome <> 'not_applied' AND NOT a.prepared AND p.outcome = 'not_applied' "
    "  AND len(a.words) >= 2 AND len(p.words) >= 2 "
    "  AND (a.words[:len(p.words)] = p.words OR p.words[:len(a.words)] = a.words))")
COUNTS_BY_COURSE_LOAD_SQL = study_sql(_count_sql("persons", "n_courses, outcome"))
SHARE_BY_COURSE_LOAD_SQL = study_sql(_share_sql("persons", "n_courses"))
COUNTS_BY_APPLICATION_LOAD_SQL = study_sql(_count_sql("applicant_persons", "n_programmes, outcome"))
SHARE_BY_APPLICATION_LOAD_SQL = study_sql(_share_sql("applicant_persons", "n_programmes"))
ADMISSION_RATE_STREAM_SQL = study_sql(
    _share_sql("applicant_persons", "prepared", "cohort = '2024/25'"))


_REPORT_SELECTS = {
    "counts_by_programme": _count_sql(
        "outcomes_all", "programme, prepared, outcome",
        "outcome <> 'not_applied' AND programme IN (SELECT programme FROM outcomes_all "
        "WHERE prepared AND programme IS NOT NULL)"),
    "counts_by_cohort": _COUNTS_BY_COHORT,
    "outcome_share": _share_sql("persons", "prepared"),
    "admission_rate": _share_sql("applicant_persons", "prepared"),
    "counts_by_course_load": _count_sql("persons", "n_courses, outcome"),
    "share_by_course_load": _share_sql("persons", "n_courses"),
    "counts_by_application_load": _count_sql("applicant_persons", "n_programmes, outcome"),
    "share_by_application_load": _share_sql("applicant_persons", "n_programmes"),
}


def _audit_sql(check: str, source: str, expected: str, actual: str) -> str:
    return (f"SELECT '{check}' AS \"check\", ({expected})::BIGINT AS expected, "
            f"({actual})::BIGINT AS actual, ({expected}) = ({actual}) AS passed FROM {source}")


_AUDIT_SELECT = " UNION ALL ".join([
    _audit_sql("roster_summary_names", "roster_summary", "count(*)",
               "count(*) FILTER (WHERE name IS NOT NULL AND cohort IS NOT NULL)"),
    _audit_sql("roster_summary_corrected_unique", "roster_summary_corrected", "count(*)",
               "count(DISTINCT name)"),
    _audit_sql("applications_keys", "clean_applications", "count(*)",
               "count(*) FILTER (WHERE name IS NOT NULL AND programme IS NOT NULL "
               "AND cohort IS NOT NULL)"),
    _audit_sql("registry_keys", "registry", "count(*)",
               "count(*) FILTER (WHERE print_name IS NOT NULL AND programme IS NOT NULL)"),
    _audit_sql("programme_coverage", _MISSING_PROGRAMMES, "0", "count(*)"),
    _audit_sql("outcomes_keys", "outcomes_all", "count(*)",
               "count(*) FILTER (WHERE name IS NOT NULL AND programme IS NOT NULL "
               "AND cohort IS NOT NULL)"),
])
QUALITY_AUDIT_SQL = study_sql(_AUDIT_SELECT)

_REPORT_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS rows FROM ({select})"
    for name, select in _REPORT_SELECTS.items())
WRITE_REPORTS_SQL = study_sql(_REPORT_ROWS)
ADMISSION_STUDY_RUN_SQL = study_sql(
    "SELECT 'outcomes_all' AS \"table\", count(*) AS rows FROM outcomes_all UNION ALL "
    "SELECT 'persons', count(*) FROM persons UNION ALL "
    f"SELECT report, rows FROM ({_REPORT_ROWS}) UNION ALL "
    f"SELECT 'quality_audit', count(*) FROM ({_AUDIT_SELECT})")
LATE_DECISIONS_PER_WEEK_SQL = """
SELECT CAST(date_trunc('week', decided_at) AS DATE) AS week_start, count(*) AS n,
       count(*) FILTER (WHERE loaded_at > decided_at + INTERVAL 168 HOUR) AS n_late, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM decisions) GROUP BY 1"""
