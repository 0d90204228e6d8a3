"""Hand-worked rows for the reports that follow up on the study's result.

All names, courses and dates are made up for the test.
"""

import datetime as dt
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlink.functions.text import calendar_date
from cohortlink.operators import groups
from cohortlink.plans import audit, decision_path, registry_path, reports
from cohortlink.session import cut_lineage

from .conftest import physical_plan, rows_of

OUTCOMES = ("cohort string, name string, programme string, outcome string, prepared boolean, courses string")


def outcome_rows(spark, rows):
    return spark.createDataFrame(rows, OUTCOMES)


def test_calendar_dates(spark):
    texts = ["2001.02.03.", " 2001-02-03\xa0", "2001.02.03", "2001-02-30", "2001/02/03", "", None, "0000-01-01"]
    read = spark.createDataFrame([(t,) for t in texts], "t string").select(calendar_date("t")).collect()
    assert [r[0] for r in read] == [dt.date(2001, 2, 3)] * 2 + [None] * 6


def test_effect_within_programmes(spark):
    rows = [("2022/23", None, "P", o, p, None) for o, p, n in [
        ("admitted", True, 3), ("rejected", True, 1), ("admitted", False, 2), ("rejected", False, 4)] for _ in range(n)]
    # Neither a programme with one kind of applicant nor people who didn't apply count.
    rows += [("2022/23", None, "Q", "admitted", True, None), ("2022/23", None, "P", "not_applied", True, None),
             ("2023/24", None, "P", "admitted", True, None), ("2023/24", None, "P", "rejected", False, None)]
    found = {r[0]: tuple(r)[1:] for r in reports.adjusted_admission_effect(outcome_rows(spark, rows)).collect()}
    assert found["2022/23"] == (1, 10, pytest.approx(6), pytest.approx(100 * (3 / 4 - 2 / 6)))
    assert found["2023/24"] == (1, 2, None, pytest.approx(100))
    assert found["all"] == (2, 12, pytest.approx((12 / 10 + 1 / 2) / (2 / 10)), pytest.approx(100 * 1.5 / 2.9))


def test_courses_count_once_a_person(spark):
    rows = [("c", "A", "P", "admitted", True, "Draw; Clay; Draw"), ("c", "B", "P", "rejected", True, "Draw; "),
            ("c", "C", None, "not_applied", True, "Clay"), ("c", "D", "P", "admitted", False, None)]
    assert rows_of(reports.course_admission_rate(outcome_rows(spark, rows))) == [("Clay", 1, 1, 100.0), ("Draw", 2, 1, 50.0)]


def test_repeat_participants_have_their_best_outcome(spark):
    rows = [("2024/25", "A", "P", "rejected", True, "x"), ("2024/25", "A", "Q", "admitted", True, "x"),
            ("2022/23", "A", None, "not_applied", True, "x"), ("2023/24", "A", "P", "admitted", False, None),
            ("2022/23", "B", "P", "admitted", True, "x"), ("2022/23", None, "P", "admitted", True, "x"),
            ("2023/24", None, "P", "admitted", True, "x")]
    assert rows_of(reports.repeat_participants(outcome_rows(spark, rows))) == [
        ("A", "2022/23", 1, 2, "not_applied"), ("A", "2024/25", 2, 2, "admitted")]


def test_alias_candidates(spark):
    applicants = ["KIS ANNA MARIA", "NAGY  BELA", "TOTH", "KIS ANNAMARIA", "VAS EVA"]
    participants = ["KIS ANNA", "NAGY BELA", "NAGY BELA IVAN", "TOTH ADAM", "ANNA MARIA"]
    rows = [("c", n, "P", "rejected", False, None) for n in [*applicants, "NAGY  BELA", None]]
    rows += [("c", n, None, "not_applied", True, "x") for n in [*participants, "KIS ANNA", None]]
    rows += [("d", "VAS EVA", None, "not_applied", True, "x"), ("c", "KIS ANNA MARIA", "P", "admitted", True, "x")]
    assert rows_of(audit.alias_candidates(outcome_rows(spark, rows))) == [
        ("c", "KIS ANNA MARIA", "KIS ANNA", 1), ("c", "NAGY  BELA", "NAGY BELA", 2), ("c", "NAGY  BELA", "NAGY BELA IVAN", 2)]


def test_names_are_told_apart_before_their_beginnings(spark):
    pairs = []
    audit.alias_candidates(outcome_rows(spark, [("c", "KIS ANNA", "P", "rejected", False, None)]), lambda df: pairs.append(df) or df)
    plan = re.sub(r"(?m)^.*(Project|Filter).*\n", "", pairs[0]._jdf.queryExecution().optimizedPlan().toString())
    assert "Generate" in plan
    assert not re.search(r"Aggregate.*\n.*Generate", plan)


def test_linked_applications_are_not_shuffled_by_programme(spark):
    # Made-up applicants: one enrolled, one in another programme, one with two enrolments.
    apps = spark.createDataFrame(
        [("2022/23", n, i, p, "A", "2001.01.01.") for n, i, p in [("ADA", 1, "P"), ("ADA", 1, "Q"), ("BEA", 2, "P"), ("CIL", 3, "P")]],
        "cohort string, name string, applicant_id bigint, programme string, funding string, birth_date string")
    registry = spark.createDataFrame(
        [(n, p, "2002.02.02.", "2022.09.01.") for n, p in [("Ada", "P"), ("Bea", "Q"), ("Cil", "P"), ("Cil", "P"), (None, "P"), ("Bea", None)]],
        "print_name string, programme string, birth_date string, start_text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        linked = registry_path.link_registry(registry_path.clean_applications(apps), registry)
        # Of the applications by name, of the registry, and of the linked rows by applicant.
        assert physical_plan(linked).count("Exchange hashpartitioning") == 3
        assert rows_of(linked, "name", "programme", "start_text") == [
            ("ADA", "P", "2022.09.01."), ("BEA", "P", None), ("CIL", "P", "2022.09.01."), ("CIL", "P", "2022.09.01.")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_outcomes_shuffle_the_applications_twice(spark):
    # Made-up applicants. Number 1 applied under two names and enrolled under one of them.
    apps = spark.createDataFrame(
        [("2022/23", n, i, p, "A", "2001.01.01.") for n, i, p in [
            ("ADA", 1, "P"), ("ADA", 1, "Q"), ("ADA LO", 1, "P"), ("ADA LO", 1, "R"), ("BEA", 2, "P"), ("BEA", 2, "Q")]],
        "cohort string, name string, applicant_id bigint, programme string, funding string, birth_date string")
    registry = spark.createDataFrame([("Ada Lo", "R", None, "2022.09.01.")],
                                     "print_name string, programme string, birth_date string, start_text string")
    summary = spark.createDataFrame(
        [(n, "2022/23", k, c) for n, k, c in [("ADA", 1, "x"), ("ADA", 2, "y; z"), ("BEA", 1, "x"), ("CIL", 1, "x"), (None, None, None)]],
        "name string, cohort string, n_courses bigint, courses string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = registry_path.outcomes_from_registry(registry_path.clean_applications(apps), registry, summary)
        # Of the applications by name, of the registry, of the summaries, and of the joined rows by applicant.
        assert physical_plan(found).count("Exchange hashpartitioning") == 4
        got = found.select("name", "applicant_id", "programme", "outcome", "n_courses", "n_programmes").collect()
        assert sorted(map(tuple, got), key=repr) == sorted([
            ("ADA", None, None, "not_applied", 1, None), ("ADA", None, None, "not_applied", 2, None),
            ("ADA LO", 1, "R", "admitted", None, 1),
            ("BEA", 2, "P", "rejected", 1, 2), ("BEA", 2, "Q", "rejected", 1, 2),
            ("CIL", None, None, "not_applied", 1, None), (None, None, None, "not_applied", None, None)], key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_roster_name_conflicts(spark):
    rows = [("Ada ", "c", "2001.01.01."), ("ADA", "c", "2001-01-01"), ("ada", "c", "2002-01-01"), ("Ada", "c", "?"),
            ("Ada", "d", "2003-01-01"), (None, "c", "2001-01-01"), (None, "c", "2002-01-01")]
    table = spark.createDataFrame(rows, "name string, cohort string, birth_date string")
    assert rows_of(audit.roster_name_conflicts(table)) == [("ADA", "c", 2, 4)]


def test_birth_date_mismatches(spark):
    rows = [("A", "2001.01.01.", "2001-01-01"), ("B", "2001.01.01.", "2001-01-02"), ("C", None, "2001-01-01"),
            ("D", "2001.01.01.", None), ("B", "2001.01.01.", "2001-01-02")]
    linked = spark.createDataFrame(rows, "name string, birth_date string, registry_birth_date string")
    assert rows_of(audit.birth_date_mismatches(linked)) == [("B", dt.date(2001, 1, 1), dt.date(2001, 1, 2))] * 2


def one_error(a, b):
    """Whether two names differ by one character missing, added or replaced, or by two swapped neighbours."""
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
        return len(apart) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_names_one_error_apart_pair_up(spark):
    rng = random.Random(4)
    names = ["".join(rng.choice("AÁB ") for _ in range(rng.randint(1, 6))) for _ in range(150)] + ["ADA  LO\xa0", "AD\U0001f600 LO", None]
    rows = [(c, n, None, o, o == "admitted" and p, None) for n in names for c, o, p in [
        (rng.choice(["x", "y"]), rng.choice(["admitted", "rejected", "not_applied", "not_applied"]), rng.random() < 0.2)]]
    table = outcome_rows(spark, rows + rows[:20])
    written = {(c, n, o, p) for c, n, _, o, p, _ in rows if n is not None}
    pairs = {(c, n, m) for c, n, o, p in written if o != "not_applied" and not p
             for d, m, q, _ in written if d == c and q == "not_applied" and one_error(" ".join(n.split()), " ".join(m.split()))}
    options = Counter((c, n) for c, n, _ in pairs)
    assert len(pairs) > 50
    assert set(map(tuple, audit.misspelt_name_candidates(table).collect())) == {(*p, options[p[:2]]) for p in pairs}


def test_every_error_in_a_long_name_is_found(spark):
    """Names of 10 and more letters, each against itself with every kind of error at every place."""
    rng = random.Random(5)
    pairs = set()
    for length in [*range(10, 20), 27, 28]:
        name = "".join(rng.choice("ABCDÉ") for _ in range(length))
        for i in range(length + 1):
            head, tail = name[:i], name[i:]
            pairs |= {(name, other) for other in (head + "X" + tail, head + tail[1:], head + "X" + tail[1:], head + tail[1::-1] + tail[2:])}
    pairs = {(a, b) for a, b in pairs if one_error(a, b)}
    sides = {("x", *p) for p in pairs} | {("y", b, a) for a, b in pairs}
    table = outcome_rows(spark, [(c, a, None, "rejected", False, None) for c, a, _ in sides]
                         + [(c, b, None, "not_applied", True, None) for c, _, b in sides])
    assert {tuple(r)[:3] for r in audit.misspelt_name_candidates(table).collect()} == sides


def test_long_names_are_looked_up_in_few_ways(spark):
    names = spark.createDataFrame([("x", "ABCDEFGHIJ" * n) for n in (2, 3, 9)], "cohort string, name string")
    assert audit._with_parts_left_out(names, "name").count() <= 3 * 8


def test_intervals_match_drawing_people(spark):
    rng = np.random.default_rng(1)
    rows, people = [], []
    for i in range(300):
        prepared, won = i % 3 == 0, int(rng.integers(0, 3))
        rows += [("2022/23", f"N{i}", None, "admitted", prepared, None)] * won
        rows += [("2022/23", f"N{i}", None, "rejected", prepared, None)] * (won == 0)
        people.append((prepared, won, max(won, 1)))
    rows += [("2023/24", "ONE", None, "admitted", True, None), ("2023/24", "TWO", None, "not_applied", True, None)]
    found = {(r["cohort"], r["measure"]): tuple(r)[2:] for r in reports.admission_rate_intervals(outcome_rows(spark, rows)).collect()}
    people = np.array(people)
    drawn = people[rng.integers(0, 300, size=(4000, 300))]

    def pct(which):
        return 100 * (drawn[..., 1] * which).sum(1) / (drawn[..., 2] * which).sum(1)
    prepared, unprepared = pct(drawn[..., 0] == 1), pct(drawn[..., 0] == 0)
    for measure, values in (("prepared", prepared), ("unprepared", unprepared), ("difference", prepared - unprepared)):
        low, high = np.quantile(values, [0.025, 0.975])
        assert found["2022/23", measure][1:] == pytest.approx((low, high), abs=(high - low) / 10)
    assert found["2023/24", "prepared"] == (100, 100, 100) and ("2023/24", "difference") not in found
    assert len(found) == 7


def test_frequent_key_is_split_in_group_rules(spark):
    """With half of all rows on one key, the join of the rule's aggregate to the rows is split."""
    rows = spark.range(200_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), "id",
                                       F.sha2(F.col("id").cast("string"), 256).alias("text"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for rule in (lambda: groups.prefer_if_any(rows, ["k"], F.col("id") % 3 == 0, cut_lineage),
                     lambda: groups.prefer_when_multiple(rows, ["k"], F.col("id") % 3 == 0, cut_lineage),
                     lambda: groups.keep_unambiguous(rows, ["k"], "k", cut_lineage),
                     lambda: groups.group_size(rows, ["k"], "n", cut_lineage)):
            result = rule()
            result.collect()
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_cleaning_shuffles_the_rows_once_for_each_grouping(spark):
    """Applications are brought together by name alone; decisions by name, by applicant and by name again."""
    texts = ("cohort", "name", "new_name", "programme", "funding", "decision")
    row = spark.range(1).select(F.col("id").alias("applicant_id"), *[F.concat(F.lit(c), "id").alias(c) for c in texts])
    for cleaned, shuffles in ((registry_path.clean_applications(row), 1), (decision_path.clean_decisions(row, row), 3)):
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == shuffles


def test_funding_rule_shuffles_the_rows_once(spark):
    texts = ("cohort", "name", "programme", "funding")
    row = spark.range(1).select(F.col("id").alias("applicant_id"), *[F.concat(F.lit(c), "id").alias(c) for c in texts])
    funded = registry_path.prefer_state_funded(registry_path.normalise_applications(row))
    plan = physical_plan(groups.ambiguous_groups(funded, ["name", "cohort"], "applicant_id"))
    assert "Join" not in plan


def test_shortened_names_never_pass_through_the_driver(spark):
    texts = [c for c in OUTCOMES.replace(" string", "").replace(" boolean", "").split(", ") if c != "prepared"]
    table = spark.range(9).select(*[F.concat(F.lit(c), "id").alias(c) for c in texts], (F.col("id") > 4).alias("prepared"))
    plan = audit.misspelt_name_candidates(table)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "rest#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
