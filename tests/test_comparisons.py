"""Links, comparisons and publishable counts against hand-worked rows and plain counts.

All names, ids, courses and dates are made up for the test.
"""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlink.plans import comparisons, disclosure, linkage, registry_path

from .conftest import physical_plan, rows_of

OUTCOMES = "cohort string, name string, applicant_id bigint, programme string, outcome string, prepared boolean, courses string"


def test_links_by_name_are_checked_against_ids(spark):
    apps = spark.createDataFrame(
        [("2022/23", n, i, "P") for n, i in [("ADA", 1), ("ADA", 1), ("BEA", 2), ("CIL", 3), ("DIA", 4), ("EVA", 5), ("FAN", 6)]],
        "cohort string, name string, applicant_id bigint, programme string")
    start = "2022.09.01."
    registry = spark.createDataFrame(
        [("Ada ", 1, "P", start), ("ADA  X", 1, "P", start), ("Bea", 9, "P", start), ("Bea", 9, "P", start), ("cil", None, "P", start),
         ("Cil", 8, "P", start), ("Dia", 4, "P", start), ("Eva ", 5, "Q", start), ("Eva ", 5, "P", None), (None, 6, "P", start)],
        "print_name string, admission_id bigint, programme string, start_text string")
    assert rows_of(linkage.registry_id_check(apps, registry)) == [
        ("2022/23", "ADA", 1, "P", "missed", "ADA  X"), ("2022/23", "BEA", 2, "P", "doubtful", None),
        ("2022/23", "FAN", 6, "P", "missed", None)]


def test_checked_links_with_missing_and_several_ids(spark):
    """Three people of one name are enrolled; each of them is known, and so is nobody else."""
    apps = spark.createDataFrame([("2022/23", n, i, "P") for n, i in [("ADA", 1), ("ADA", 2), ("ADA", 3), ("ADA", 4), ("ADA", 4), ("ADA", None),
                                                                      ("BEA", None), (None, 7), (None, 8)]],
                                 "cohort string, name string, applicant_id bigint, programme string")
    registry = spark.createDataFrame([("Ada", 1, "P", "2022.09.01."), ("Ada", 2, "P", "2022.09.01."), ("Ada", 5, "P", "2022.09.01."),
                                      ("Ada", 3, "P", "2022.09.01."), (None, 7, "P", "2022.09.01.")],
                                     "print_name string, admission_id bigint, programme string, start_text string")
    assert rows_of(linkage.registry_id_check(apps, registry)) == [
        ("2022/23", None, 7, "P", "missed", None), ("2022/23", "ADA", None, "P", "doubtful", None),
        ("2022/23", "ADA", 4, "P", "doubtful", None)]


def test_cleaned_applications_meet_registry_names_where_they_lie(spark):
    """They are shuffled by name to be cleaned, and then once more, by id."""
    row = spark.range(1).select(F.col("id").alias("applicant_id"), F.col("id").alias("admission_id"), *[
        F.concat(F.lit(c), "id").alias(c) for c in ("cohort", "name", "print_name", "programme", "funding", "start_text")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(linkage.registry_id_check(registry_path.clean_applications(row), row))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 4  # two of them of the registry


def test_match_probabilities_recover_a_known_mixture():
    share, match, other = 0.2, (0.9, 0.95, 0.7), (0.1, 0.02, 0.3)

    def chance(pattern, rates):
        return np.prod([1 if v is None else r if v else 1 - r for v, r in zip(pattern, rates, strict=True)])
    patterns = [*product((1, 0), repeat=3), *[(f, r, None) for f, r in product((1, 0), repeat=2)]]
    truth = {p: (share * chance(p, match), (1 - share) * chance(p, other)) for p in patterns}
    found = linkage.match_probabilities({p: (1e6 if None not in p else 1e5) * sum(both) for p, both in truth.items()})
    for pattern, (a, b) in truth.items():
        assert found[pattern] == pytest.approx(a / (a + b), abs=1e-3)
    assert linkage.match_probabilities({}) == {}


def test_probable_links_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    people = [(f"{rng.choice('ABCDEF')}X {rng.choice('KLMNOP')}Y", f"2001-01-{rng.randint(1, 6):02}", rng.choice(["U", "V", "W", None]))
              for _ in range(120)]
    roster = [(n.lower() if i % 2 else n.replace(" ", "  "), p, d) for i, (n, d, p) in enumerate(people[:70])]
    roster += [(None, "U", "2001-01-01"), (" ", "U", "2001-01-01"), ("AX KY", "U", "?"), roster[0]]
    applied = [(i, n if i % 3 else n[:3] + "ZZ", p, d.replace("-", ".") + ".") for i, (n, d, p) in enumerate(people[30:])]
    found = linkage.probable_participant_links(
        spark.createDataFrame([("c", *r) for r in roster], "cohort string, name string, birthplace string, birth_date string"),
        spark.createDataFrame([("c", *r) for r in applied], "cohort string, applicant_id bigint, name string, town string, birth_date string"))

    left = {(n, d, p) for n, d, p in people[:70]} | {people[0]}
    right = {(i, n if i % 3 else n[:3] + "ZZ", d, p) for i, (n, d, p) in enumerate(people[30:])}
    pairs = {}
    for (n, d, p), (i, m, e, q) in product(left, right):
        if d == e:
            same = [int(a == b) for a, b in zip(n.split(), m.split(), strict=True)]
            pairs[n, d, p, i, m, q] = (*same, int(p == q) if p and q else None)
    chances = linkage.match_probabilities(Counter(pairs.values()))
    best = defaultdict(float)
    for (n, d, _, i, m, _), pattern in pairs.items():
        best[n, d, i, m] = max(best[n, d, i, m], chances[pattern])
    expected = {k: v for k, v in best.items() if v >= 0.5}
    assert expected
    got = {(r["participant"], str(r["birth_date"]), r["applicant_id"], r["applicant"]): r["probability"] for r in found.collect()}
    assert got == pytest.approx(expected, abs=1e-6)


def test_pairs_are_counted_without_repeating_records(spark):
    people = spark.createDataFrame([("c", "2001-01-01", "A", "B", None), ("c", "2001-01-01", "A", "C", "U")],
                                   "cohort string, birth_date string, first_word string, other_words string, place string")
    counted = linkage.agreeing_pairs(people, people)
    found = {linkage.AGREEING[r["place_in_list"]]: (r["pairs"], r["placed_pairs"]) for r in counted.collect()}
    assert found[0, 0, 0] == found[1, 0, 0] == (4, 1)
    assert found[0, 1, 0] == found[1, 1, 1] == (2, 1)
    # An expansion gives each task eight times its records to group at once.
    assert "Expand" not in physical_plan(counted)


def test_reapplicants_by_preparation(spark):
    rows = [("2022/23", "A", "rejected", False), ("2022/23", "A", "rejected", True), ("2023/24", "A", "rejected", False),
            ("2024/25", "A", "admitted", True), ("2022/23", "B", "admitted", False), ("2022/23", "B", "rejected", False),
            ("2023/24", "B", "admitted", False), ("2022/23", "C", "rejected", False), ("2024/25", "C", "admitted", False),
            ("2022/23", "D", "not_applied", True), ("2023/24", "D", "rejected", True), ("2024/25", "D", "rejected", False)]
    table = spark.createDataFrame([(c, n, 1, "P", o, p, None) for c, n, o, p in rows + rows[:3]], OUTCOMES)
    assert rows_of(comparisons.reapplicant_admission_rate(table)) == [
        ("2023/24", True, False, 1, 0, 0.0), ("2024/25", False, True, 1, 1, 100.0), ("2024/25", True, False, 1, 0, 0.0)]


def logistic(features, prepared):
    """Fitted probabilities of an unpenalised model with one effect per value, by Newton's method."""
    columns = [np.ones(len(features))]
    for values in zip(*features, strict=True):
        columns += [np.array([v == level for v in values], float) for level in sorted(set(values))[1:]]
    x, b = np.stack(columns, 1), np.zeros(len(columns))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x, x.T @ (prepared - p), rcond=None)[0]
    return np.round(1 / (1 + np.exp(-x @ b)), 6)


def test_matched_effect_matches_a_search_of_all_rows(spark):
    rng = random.Random(9)
    people = [(i, rng.choice(["2000", "2001", "2002", "?"]), rng.choice([" H", "S", None])) for i in range(150)]
    rows = []
    for _ in range(900):
        i = rng.randrange(150)
        programme, cohort = rng.choice("PQR"), rng.choice(["2022/23", "2023/24"])
        prepared = rng.random() < 0.2 + 0.1 * "PQR".index(programme) + 0.2 * (people[i][1] == "2001")
        rows.append((cohort, f"N{i}", i, programme, "admitted" if rng.random() < 0.3 + 0.2 * prepared else "rejected", prepared, None))
    applications = [(i, f"{year}-05-06", country) for i, year, country in people] + [(1, "1999", "")]
    found = comparisons.matched_admission_effect(
        spark.createDataFrame([*rows, ("2022/23", "N", 1, "P", "not_applied", True, None)], OUTCOMES),
        spark.createDataFrame(applications, "applicant_id bigint, birth_date string, country string")).first()

    place = logistic([(r[0], r[3], people[r[2]][1], people[r[2]][2] or "") for r in rows], np.array([r[5] for r in rows], float))
    admitted, prepared = (np.array([f(r) for r in rows]) for f in (lambda r: r[4] == "admitted", lambda r: r[5]))
    matched = []
    for p, good in zip(place[prepared], admitted[prepared], strict=True):
        gaps = np.round(np.abs(place[~prepared] - p), 6)
        if gaps.min() <= 0.01:
            matched.append((good, admitted[~prepared][gaps == gaps.min()].mean()))
    own, other = 100 * np.mean(matched, axis=0)
    assert tuple(found) == pytest.approx((prepared.sum(), len(matched), own, other, own - other), rel=1e-3)

    alone = spark.createDataFrame([r for r in rows if r[5]][:5], OUTCOMES)
    people_table = spark.createDataFrame(applications, "applicant_id bigint, birth_date string, country string")
    assert tuple(comparisons.matched_admission_effect(alone, people_table).first()) == (5, 0, None, None, None)
    assert tuple(comparisons.matched_admission_effect(alone.limit(0), people_table).first()) == (0, 0, None, None, None)


def determined(hidden):
    """The hidden numbers that follow from the others: those that no solution of the sums can change."""
    hidden = sorted(hidden, key=repr)
    nodes = sorted({("line", e[0]) for e in hidden} | {("column", e[1]) for e in hidden}, key=repr)
    sums = np.zeros((len(nodes), len(hidden)))
    for i, (line, column) in enumerate(hidden):
        # A total is the sum of its line, so it counts against it.
        sign = 1 if (line == disclosure.TOTAL) == (column == disclosure.TOTAL) else -1
        sums[nodes.index(("line", line)), i] = sums[nodes.index(("column", column)), i] = sign
    _, values, directions = np.linalg.svd(sums)
    free = directions[(values > 1e-9).sum():]
    return {e for i, e in enumerate(hidden) if not len(free) or np.abs(free[:, i]).max() < 1e-9}


@pytest.mark.parametrize("seed", range(12))
def test_small_numbers_cannot_be_worked_out(seed):
    rng = random.Random(seed)
    cells = {(f"p{i}", c): rng.choice([0, 0, 1, 3, 5, 9, 40, 70]) for i in range(rng.randint(1, 9)) for c in "abcd"}
    table = Counter()
    for (line, column), n in cells.items():
        for place in ((line, column), (line, disclosure.TOTAL), (disclosure.TOTAL, column), (disclosure.TOTAL, disclosure.TOTAL)):
            table[place] += n
    table = {k: n for k, n in table.items() if n}
    hidden = disclosure.hidden_numbers(table)
    small = {k for k, n in table.items() if n <= 4}
    assert small <= hidden and not small & determined(hidden)
    for extra in hidden - small:
        assert small & determined(hidden - {extra})


def test_published_counts_have_totals(spark):
    rows = [("c", "N", 1, p, o, q, None) for p, o, q, n in [
        ("P", "admitted", True, 9), ("P", "rejected", True, 2), ("P", "rejected", False, 30), ("Q", "admitted", True, 8),
        ("Q", "rejected", True, 7), ("Q", "rejected", False, 6), (None, "admitted", True, 5), ("Q", "not_applied", True, 5)] for _ in range(n)]
    found = {tuple(r)[:4]: r["n"] for r in disclosure.publishable_programme_counts(spark.createDataFrame(rows, OUTCOMES)).collect()}
    assert len(found) == 6 + 2 + 3 + 1
    assert found["c", "P", True, "rejected"] is None and sum(n is None for n in found.values()) == 4
    assert found["c", None, None, None] == 62


def test_course_sets_match_a_count_of_all_subsets(spark):
    rng = random.Random(3)
    rows = [("c", "N", i, "P", rng.choice(["admitted", "rejected"]), True, "; ".join(rng.choices(["Clay", "Draw", "draw", "Ink", "Zinc", ""], k=rng.randint(0, 5))))
            for i in range(200)]
    found = comparisons.course_combination_rate(
        spark.createDataFrame([*rows, ("c", "N", 1, "P", "admitted", False, None), ("c", "N", 1, None, "not_applied", True, "Clay; Ink")], OUTCOMES),
        least=0.05)
    count, good = Counter(), Counter()
    for r in rows:
        titles = sorted(set(r[6].split("; ")) - {""})
        for k in range(2, len(titles) + 1):
            for held in combinations(titles, k):
                count[held] += 1
                good[held] += r[4] == "admitted"
    overall = 100 * sum(r[4] == "admitted" for r in rows) / len(rows)
    expected = {"; ".join(s): (len(s), n, 100 * good[s] / n, 100 * good[s] / n / overall) for s, n in count.items() if n >= 10}
    assert expected and {r[0]: tuple(r)[1:] for r in found.collect()} == {k: pytest.approx(v) for k, v in expected.items()}
    assert comparisons.course_combination_rate(spark.createDataFrame([], OUTCOMES)).count() == 0
