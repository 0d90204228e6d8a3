-- The admission study as a chain of SQL views (DuckDB dialect), over the
-- source tables roster_grid, applications, registry, decisions,
-- birthplace_fixes and name_aliases.  It states what the Spark jobs return
-- and serves as their test oracle: each query is "WITH <these views> SELECT ...".
-- Lists are 1-based here (cells[1] is the first cell).

-- The 29 characters Python's str.strip() removes.
ws(c) AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
      || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
      || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200)
      || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)
),

-- Participant sheets, the cohort each feeds and its place within the cohort.
sheet_map(sheet, cohort, sheet_order) AS (
  VALUES ('Előkészítő_2021', '2022/23', 0), ('Intenzív 2022', '2022/23', 1),
         ('Előkészítő_2022', '2023/24', 0), ('Intenzív 2023', '2023/24', 1),
         ('Előkészítők_2023', '2024/25', 0), ('INTENZÍV_2024', '2024/25', 1)
),

-- First header row of every sheet: first cell exactly 'résztvevő neve', below row 1.
headers AS (
  SELECT workbook, sheet, min(row_no) AS header_row_no, arg_min(cells, row_no) AS header,
         count(*) AS n_marker_rows
  FROM roster_grid
  WHERE cells[1] = 'résztvevő neve' AND row_no > 1
  GROUP BY workbook, sheet
),

below_header AS (
  SELECT g.cell_row_id, g.workbook, g.sheet, g.row_no, g.cells, h.header
  FROM roster_grid g JOIN headers h ON h.workbook = g.workbook AND h.sheet = g.sheet
  WHERE g.row_no > h.header_row_no
),

without_filler AS (
  SELECT * FROM below_header
  WHERE header[2] IS DISTINCT FROM 'kurzus neve'
     OR (cells[2] IS NOT NULL AND cells[2] <> 'kurzus neve')
),

roster_rows AS (
  SELECT w.cell_row_id, w.workbook, w.sheet, w.row_no, m.cohort,
         w.cells[1] AS name, w.cells[2] AS course, w.cells[3] AS birthplace, w.cells[4] AS birth_date,
         m.sheet_order
  FROM without_filler w JOIN sheet_map m ON m.sheet = w.sheet
),

stripped_roster AS (
  SELECT cell_row_id, workbook, sheet, row_no, cohort, sheet_order,
         trim(name, (SELECT c FROM ws)) AS name,
         trim(course, (SELECT c FROM ws)) AS course,
         trim(birthplace, (SELECT c FROM ws)) AS birthplace
  FROM roster_rows
),

roster_summary AS (
  SELECT upper(name) AS name, cohort,
         CASE WHEN name IS NOT NULL THEN count(*) END AS n_courses,
         CASE WHEN name IS NOT NULL
              THEN string_agg(course, '; ' ORDER BY sheet_order, workbook, row_no) END AS courses
  FROM stripped_roster
  WHERE cohort IN ('2022/23', '2023/24')
  GROUP BY name, cohort
),

fixed_roster AS (
  SELECT r.cell_row_id, r.workbook, r.row_no, r.sheet_order, r.name, r.course,
         CASE WHEN f.name IS NOT NULL THEN f.birthplace ELSE r.birthplace END AS birthplace
  FROM stripped_roster r LEFT JOIN birthplace_fixes f ON f.name = r.name
  WHERE r.cohort = '2024/25'
),

corrected_lists AS (
  SELECT name, count(*) AS n_courses,
         string_agg(course, '; ' ORDER BY sheet_order, workbook, row_no) AS courses
  FROM fixed_roster WHERE name IS NOT NULL GROUP BY name
),

roster_summary_corrected AS (
  SELECT upper(p.name) AS name, p.birthplace, l.n_courses, l.courses, '2024/25' AS cohort
  FROM (SELECT DISTINCT name, birthplace FROM fixed_roster) p
  LEFT JOIN corrected_lists l ON l.name = p.name
),

-- Registry path.
normalised_applications AS (
  SELECT applicant_id,
         trim(cohort, (SELECT c FROM ws)) AS cohort,
         upper(trim(name, (SELECT c FROM ws))) AS name,
         trim(replace(programme, ' (angol nyelven)', ''), (SELECT c FROM ws)) AS programme,
         trim(funding, (SELECT c FROM ws)) AS funding,
         trim(birth_date, (SELECT c FROM ws)) AS birth_date,
         trim(country, (SELECT c FROM ws)) AS country,
         trim(town, (SELECT c FROM ws)) AS town,
         submitted_at
  FROM applications
),

funded_applications AS (
  SELECT * EXCLUDE (group_rows) FROM (
    SELECT *, count(*) OVER (PARTITION BY name, programme, cohort) AS group_rows
    FROM normalised_applications
    WHERE name IS NOT NULL AND programme IS NOT NULL AND cohort IS NOT NULL)
  WHERE group_rows = 1 OR funding = 'A'
),

clean_applications AS (
  SELECT a.* FROM funded_applications a
  JOIN (SELECT name, cohort FROM funded_applications GROUP BY name, cohort
        HAVING count(DISTINCT applicant_id) = 1) k
    ON k.name = a.name AND k.cohort = a.cohort
),

registry_cohorts AS (
  SELECT *, upper(print_name) AS reg_name,
         CASE WHEN start_text IS NULL THEN '2022/23'
              WHEN starts_with(start_text, '2022') THEN '2022/23'
              WHEN starts_with(start_text, '2023') THEN '2023/24' END AS reg_cohort
  FROM registry
),

registry_joined AS (
  SELECT a.name, a.programme, a.cohort, a.applicant_id, a.birth_date,
         r.birth_date AS registry_birth_date, r.start_text
  FROM (SELECT DISTINCT name, programme, cohort, applicant_id, birth_date FROM clean_applications) a
  LEFT JOIN registry_cohorts r
    ON r.reg_name = a.name AND r.programme = a.programme AND r.reg_cohort = a.cohort
),

link_registry AS (
  SELECT cohort, name, applicant_id, programme, birth_date, registry_birth_date, start_text
  FROM (SELECT *, bool_or(start_text IS NOT NULL) OVER (PARTITION BY applicant_id) AS any_enrolled
        FROM registry_joined WHERE applicant_id IS NOT NULL)
  WHERE start_text IS NOT NULL OR NOT any_enrolled
),

registry_full AS (
  SELECT coalesce(l.cohort, s.cohort) AS cohort, coalesce(l.name, s.name) AS name,
         l.applicant_id, l.programme, l.start_text, s.n_courses, s.courses
  FROM (SELECT name, cohort, programme, start_text, applicant_id FROM link_registry) l
  FULL OUTER JOIN roster_summary s ON l.name = s.name AND l.cohort = s.cohort
),

outcomes_from_registry AS (
  SELECT cohort, name, applicant_id, programme,
         CASE WHEN applicant_id IS NULL THEN 'not_applied'
              WHEN start_text IS NOT NULL THEN 'admitted' ELSE 'rejected' END AS outcome,
         n_courses IS NOT NULL AS prepared, n_courses, courses,
         CASE WHEN applicant_id IS NOT NULL
              THEN count(*) OVER (PARTITION BY applicant_id) END AS n_programmes
  FROM registry_full
),

-- Decision path.
normalised_decisions AS (
  SELECT trim(upper(name), (SELECT c FROM ws)) AS name, applicant_id,
         replace(trim(programme, (SELECT c FROM ws)), ' (angol nyelven)', '') AS programme,
         trim(funding, (SELECT c FROM ws)) AS funding,
         trim(decision, (SELECT c FROM ws)) AS decision,
         '2024/25' AS cohort
  FROM (SELECT DISTINCT name, applicant_id, programme, funding, decision FROM decisions)
),

funded_decisions AS (
  SELECT * EXCLUDE (group_rows) FROM (
    SELECT *, count(*) OVER (PARTITION BY name, programme) AS group_rows
    FROM normalised_decisions WHERE name IS NOT NULL AND programme IS NOT NULL)
  WHERE group_rows = 1 OR funding = 'A'
),

counted_decisions AS (
  SELECT *, CASE WHEN applicant_id IS NOT NULL
                 THEN count(*) OVER (PARTITION BY applicant_id) END AS n_programmes
  FROM funded_decisions
),

resolved_decisions AS (
  SELECT * EXCLUDE (any_admitted) FROM (
    SELECT *, bool_or(coalesce(decision = 'I', false)) OVER (PARTITION BY applicant_id) AS any_admitted
    FROM counted_decisions WHERE applicant_id IS NOT NULL)
  WHERE coalesce(decision = 'I', false) OR NOT any_admitted
),

unambiguous_decisions AS (
  SELECT d.* FROM resolved_decisions d
  JOIN (SELECT name FROM resolved_decisions GROUP BY name
        HAVING count(DISTINCT applicant_id) = 1) k ON k.name = d.name
),

clean_decisions AS (
  SELECT u.cohort, CASE WHEN a.name IS NOT NULL THEN a.new_name ELSE u.name END AS name,
         u.applicant_id, u.programme, u.funding, u.decision, u.n_programmes
  FROM unambiguous_decisions u LEFT JOIN name_aliases a ON a.name = u.name
),

decision_full AS (
  SELECT coalesce(d.cohort, s.cohort) AS cohort, coalesce(d.name, s.name) AS name,
         d.applicant_id, d.programme, d.decision, d.n_programmes, s.n_courses, s.courses,
         d.cohort IS NOT NULL AS from_decisions, s.cohort IS NOT NULL AS from_roster
  FROM clean_decisions d
  FULL OUTER JOIN roster_summary_corrected s ON d.name = s.name AND d.cohort = s.cohort
),

outcomes_from_decisions AS (
  SELECT cohort, name, applicant_id, programme,
         CASE WHEN applicant_id IS NULL THEN 'not_applied'
              WHEN decision = 'I' THEN 'admitted' ELSE 'rejected' END AS outcome,
         n_courses IS NOT NULL AS prepared, n_courses, courses, n_programmes
  FROM decision_full
),

-- All cohorts.
outcomes_all AS (
  SELECT * FROM outcomes_from_registry
  UNION ALL
  SELECT * FROM outcomes_from_decisions
),

persons AS (
  SELECT * FROM outcomes_all WHERE outcome IS DISTINCT FROM 'rejected'
  UNION ALL
  SELECT cohort, name, applicant_id, programme, outcome, prepared, n_courses, courses, n_programmes
  FROM (SELECT *, row_number() OVER (
          PARTITION BY name, cohort
          ORDER BY applicant_id NULLS FIRST, programme NULLS FIRST, n_courses NULLS FIRST,
                   courses NULLS FIRST) AS rank_in_group
        FROM outcomes_all WHERE outcome = 'rejected' AND name IS NOT NULL)
  WHERE rank_in_group = 1
),

applicant_persons AS (
  SELECT * FROM persons WHERE outcome IS DISTINCT FROM 'not_applied'
)
