"""Report tables: counts and shares of outcomes by preparation and load.

"Applicants" leaves out people who did not apply.  Count reports return
non-empty cells only; share reports are dense over the observed levels
(an empty cell is 0, an outcome nobody has gets no cell) and carry
``pct``, the cell's share of its row total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlink.functions import ADMITTED, NOT_APPLIED, OUTCOMES, REJECTED
from cohortlink.operators import count_by, keep_groups_with, share_table


def applicants(df: DataFrame) -> DataFrame:
    """Rows of people who applied (outcome is not ``not_applied``)."""
    return df.where(~F.col("outcome").eqNullSafe(F.lit(NOT_APPLIED)))


def counts_by_programme(outcomes: DataFrame) -> DataFrame:
    """Applications per programme, preparation and outcome, for programmes with a prepared person.

    Runs on the uncollapsed outcome rows.
    """
    counts = count_by(outcomes, ["programme", "prepared", "outcome"])
    return applicants(keep_groups_with(counts, "programme", F.col("prepared")))


def counts_by_cohort(persons: DataFrame) -> DataFrame:
    """People per cohort, preparation and outcome."""
    return count_by(persons, ["cohort", "prepared", "outcome"])


def outcome_share(persons: DataFrame) -> DataFrame:
    """Outcome shares of prepared and unprepared people, cohorts pooled, not applied included."""
    return share_table(persons, ["prepared"], "outcome", OUTCOMES)


def admission_rate(persons: DataFrame) -> DataFrame:
    """Admitted and rejected shares of prepared versus unprepared applicants.

    The share of ``admitted`` answers whether preparation helps.
    """
    return share_table(applicants(persons), ["prepared"], "outcome", OUTCOMES)


def admission_rate_by_cohort(persons: DataFrame) -> DataFrame:
    """:func:`admission_rate` per cohort."""
    return share_table(applicants(persons), ["cohort", "prepared"], "outcome", OUTCOMES)


def counts_by_course_load(persons: DataFrame) -> DataFrame:
    """People per number of course rows and outcome; people in no roster drop out."""
    return count_by(persons, ["n_courses", "outcome"])


def share_by_course_load(persons: DataFrame) -> DataFrame:
    """Outcome shares per number of course rows, not applied included."""
    return share_table(persons, ["n_courses"], "outcome", OUTCOMES)


def counts_by_application_load(persons: DataFrame) -> DataFrame:
    """Applicants per number of programmes applied to and outcome.

    The count is taken after pruning on the registry path and before it on
    the decision path, and both are pooled here.
    """
    return count_by(applicants(persons), ["n_programmes", "outcome"])


def share_by_application_load(persons: DataFrame) -> DataFrame:
    """Applicant outcome shares per number of programmes applied to."""
    return share_table(applicants(persons), ["n_programmes"], "outcome", OUTCOMES)


def admission_rate_by(outcomes: DataFrame, dims: list[str]) -> DataFrame:
    """Applications, admissions and admission share per ``dims`` and preparation flag.

    One aggregation with a map-side partial step; rows with a null
    dimension or flag are left out.
    """
    dims = [*dims, "prepared"]
    present = F.lit(True)
    for d in dims:
        present = present & F.col(d).isNotNull()
    rows = applicants(outcomes).where(present)
    return (rows.groupBy(*dims)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("outcome") == F.lit(ADMITTED)).alias("n_admitted"))
            .withColumn("pct_admitted", (F.col("n_admitted") / F.col("n") * F.lit(100.0)).cast("double")))


def programme_admission_rate(outcomes: DataFrame) -> DataFrame:
    """Admission share per programme for prepared and unprepared applications."""
    return admission_rate_by(outcomes, ["programme"])


def programme_cohort_admission_rate(outcomes: DataFrame) -> DataFrame:
    """Admission share per programme and cohort for prepared and unprepared applications.

    Shows whether the preparation effect holds within each programme every
    year, rather than only pooled over programmes and cohorts.
    """
    return admission_rate_by(outcomes, ["programme", "cohort"])


def adjusted_admission_effect(outcomes: DataFrame) -> DataFrame:
    """How much better prepared applicants do than others of the same programme and cohort.

    Each programme of a cohort that has both kinds is a stratum.  ``odds_ratio``
    is the Mantel-Haenszel ratio over the strata, and ``pct_difference`` the
    weighted difference of the admission shares in percentage points.  There is
    a row for each cohort and one for ``all`` of them.
    """
    def cell(prepared: bool, outcome: str):
        return F.count_if((F.col("prepared") == prepared) & (F.col("outcome") == outcome))

    strata = (outcomes.where(F.col("outcome").isin(ADMITTED, REJECTED) & F.col("programme").isNotNull())
              .groupBy("cohort", "programme")
              .agg(cell(True, ADMITTED).alias("a"), cell(True, REJECTED).alias("b"),
                   cell(False, ADMITTED).alias("c"), cell(False, REJECTED).alias("d"))
              .where("a + b > 0 AND c + d > 0").withColumn("t", F.expr("a + b + c + d"))
              .withColumn("cohort", F.explode(F.array("cohort", F.lit("all")))))
    return strata.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_strata"), F.sum("t").alias("n"),
        F.expr("try_divide(sum(a * d / t), sum(b * c / t))").alias("odds_ratio"),
        F.expr("100 * sum((a * (c + d) - c * (a + b)) / t) / sum((a + b) * (c + d) / t)").alias("pct_difference"))


def course_admission_rate(persons: DataFrame) -> DataFrame:
    """Applicants and admissions per preparatory course, cohorts pooled.

    A person counts once under each title of their course list.
    """
    titles = F.explode(F.array_distinct(F.split("courses", "; ")))
    return (applicants(persons).select("outcome", titles.alias("course")).where("course != ''").groupBy("course")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == ADMITTED).alias("n_admitted"))
            .withColumn("pct_admitted", F.col("n_admitted") / F.col("n") * 100))


def repeat_participants(outcomes: DataFrame) -> DataFrame:
    """Participants of more than one cohort, with their best outcome in each.

    ``cohort_no`` numbers a participant's cohorts in time order from 1.
    """
    best = F.min(F.array_position(F.array(*map(F.lit, OUTCOMES)), F.col("outcome")))
    taken = (outcomes.where(F.col("prepared") & F.col("name").isNotNull()).groupBy("name", "cohort")
             .agg(F.element_at(F.array(*map(F.lit, OUTCOMES)), best.cast("int")).alias("outcome")))
    # A name has no more rows here than there are cohorts.
    of_name = Window.partitionBy("name")
    return (taken.withColumns({"cohort_no": F.row_number().over(of_name.orderBy("cohort")).cast("long"),
                               "n_cohorts": F.count(F.lit(1)).over(of_name)})
            .where("n_cohorts > 1").select("name", "cohort", "cohort_no", "n_cohorts", "outcome"))


# Report name -> (function, whether it reads the collapsed person table).
REPORTS = {
    "counts_by_programme": (counts_by_programme, False),
    "counts_by_cohort": (counts_by_cohort, True),
    "outcome_share": (outcome_share, True),
    "admission_rate": (admission_rate, True),
    "counts_by_course_load": (counts_by_course_load, True),
    "share_by_course_load": (share_by_course_load, True),
    "counts_by_application_load": (counts_by_application_load, True),
    "share_by_application_load": (share_by_application_load, True),
}


def _resampled_rates(draws: int, seed: int):
    """Rates and intervals of one cohort, from the number of its people of each kind."""
    def rates(kinds: pd.DataFrame) -> pd.DataFrame:
        columns = ["prepared_rows", "prepared_admitted", "unprepared_rows", "unprepared_admitted"]
        kinds = kinds.groupby(columns, as_index=False)["people"].sum()
        people, rows = kinds["people"].to_numpy(), kinds[columns].to_numpy()
        picked = np.random.default_rng(seed).multinomial(people.sum(), people / people.sum(), size=draws)
        # The first line holds the people as they are.
        sums = np.vstack([people, picked]) @ rows
        with np.errstate(invalid="ignore"):
            prepared, unprepared = (100 * sums[:, i + 1] / sums[:, i] for i in (0, 2))
        found = []
        for measure, pct in (("prepared", prepared), ("unprepared", unprepared), ("difference", prepared - unprepared)):
            if not np.isnan(pct[0]):
                drawn = pct[1:][~np.isnan(pct[1:])]
                low, high = np.quantile(drawn if len(drawn) else pct[:1], [0.025, 0.975], method="inverted_cdf")
                found.append((measure, pct[0], low, high))
        return pd.DataFrame(found, columns=["measure", "pct", "low", "high"])

    def of_cohort(key: tuple, kinds: pd.DataFrame) -> pd.DataFrame:
        found = rates(kinds)
        found.insert(0, "cohort", key[0])
        return found
    return of_cohort


def admission_rate_intervals(persons: DataFrame, draws: int = 4000, seed: int = 0) -> DataFrame:
    """Admission rates of prepared and unprepared applicants and their difference, with 95 % intervals.

    The intervals are percentiles of the rates among as many people drawn at random with
    replacement, ``draws`` times; a person's rows are drawn together.  A row for each cohort and
    measure, and for all cohorts together (``all``); a rate of nobody is left out.

    People with equal numbers of rows and admissions are alike for the rates.  So all draws are made
    from the number of people of each kind, of which there are few, however many people there are.
    """
    admitted = F.col("outcome") == ADMITTED
    people = persons.where(F.col("outcome").isin(ADMITTED, REJECTED)).groupBy("cohort", "name").agg(
        F.count_if("prepared").alias("prepared_rows"), F.count_if(F.col("prepared") & admitted).alias("prepared_admitted"),
        F.count_if(~F.col("prepared")).alias("unprepared_rows"),
        F.count_if(~F.col("prepared") & admitted).alias("unprepared_admitted"))
    kinds = people.groupBy(*[c for c in people.columns if c != "name"]).agg(F.count(F.lit(1)).alias("people"))
    both = kinds.withColumn("cohort", F.explode(F.array("cohort", F.lit("all"))))
    return both.groupBy("cohort").applyInPandas(
        _resampled_rates(draws, seed), "cohort string, measure string, pct double, low double, high double")
