"""Quality audit of the cohort jobs and reports on records the cleaning removes.

The outcome tables carry known biases (namesakes removed, funding groups
lost, duplicate link keys, padded registry names).  These jobs list the
affected records so they can be reviewed instead of silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlink.functions import ADMITTED, NOT_APPLIED, REJECTED, strip, upper_key
from cohortlink.functions.text import calendar_date, words
from cohortlink.operators import (
    ambiguous_groups, check_complete_keys, check_coverage, check_unique_key, count_by,
    group_size, keys_complete, union_by_name,
)
from cohortlink.plans.registry_path import (
    APPLICATION_KEY, PERSON_KEY, STATE_FUNDED, registry_cohorts,
)
from cohortlink.session import Cut, keep_plan

REGISTRY_COHORTS = ("2022/23", "2023/24")


def quality_audit(summary: DataFrame, corrected: DataFrame, clean_apps: DataFrame,
                  registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The cleaning checks of both cohort paths as one audit table."""
    reg = registry.withColumn("name", F.upper("print_name"))
    return union_by_name(
        check_complete_keys(summary, ["name", "cohort"], "roster_summary_names"),
        check_unique_key(corrected, ["name"], "roster_summary_corrected_unique"),
        check_complete_keys(clean_apps, list(APPLICATION_KEY), "applications_keys"),
        check_complete_keys(reg, ["name", "programme"], "registry_keys"),
        check_coverage(clean_apps, "programme", registry, "programme", "programme_coverage"),
        check_complete_keys(outcomes, list(APPLICATION_KEY), "outcomes_keys"),
    )


def namesake_report(applications_before: DataFrame, decisions_before: DataFrame) -> DataFrame:
    """Names removed as namesakes, per cohort, with their distinct ids and removed rows.

    Inputs are the rows just before each path's namesake step.
    """
    reg = ambiguous_groups(applications_before, list(PERSON_KEY), "applicant_id")
    dec = ambiguous_groups(decisions_before, ["name", "cohort"], "applicant_id")
    return union_by_name(reg, dec).select("name", "cohort", "n_ids", "n_rows")


def lost_funding_groups(df: DataFrame, source: str) -> DataFrame:
    """Groups of two or more rows without a state-funded row; the funding rule drops them all."""
    keys = list(APPLICATION_KEY)
    return (df.where(keys_complete(keys)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("funding") == F.lit(STATE_FUNDED)).alias("_funded"))
            .where((F.col("n_rows") >= 2) & (F.col("_funded") == 0))
            .select(F.lit(source).alias("source"), *keys, "n_rows"))


def funding_losses(applications_before: DataFrame, decisions_before: DataFrame) -> DataFrame:
    """Application groups lost entirely by the state-funding preference, on both paths."""
    return union_by_name(lost_funding_groups(applications_before, "applications"),
                         lost_funding_groups(decisions_before, "decisions"))


def duplicate_link_keys(*summaries: DataFrame) -> DataFrame:
    """Link names occurring in two or more summary rows of one cohort."""
    rows = union_by_name(*[s.select("name", "cohort") for s in summaries])
    return count_by(rows, ["name", "cohort"], "n_rows").where(F.col("n_rows") >= 2)


def unmatched_registry_rows(registry: DataFrame, clean_apps: DataFrame,
                            cohorts=REGISTRY_COHORTS) -> DataFrame:
    """Registry enrolments of the registry cohorts that no cleaned application matches.

    ``padded`` flags a printed name with white space at either end, which
    is why such a row cannot match.
    """
    reg = registry_cohorts(registry).where(F.col("cohort").isin(list(cohorts)))
    keys = list(APPLICATION_KEY)
    apps = clean_apps.select(*keys).distinct()
    unmatched = reg.join(apps, keys, "left_anti")
    return unmatched.select(
        "student_code", "name", "programme", "cohort",
        F.coalesce(F.col("print_name") != strip("print_name"), F.lit(False)).alias("padded"))


def roster_name_conflicts(rows: DataFrame) -> DataFrame:
    """Roster names with several birth dates in one cohort: probably different people.

    ``rows`` are roster rows.  ``n_rows`` counts all rows of the name, those
    without a readable date included.
    """
    named = rows.select(upper_key(strip("name")).alias("name"), "cohort", calendar_date("birth_date").alias("born"))
    return (named.where(F.col("name").isNotNull()).groupBy("name", "cohort")
            .agg(F.count_distinct("born").alias("n_birth_dates"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_birth_dates") >= 2))


def birth_date_mismatches(linked: DataFrame) -> DataFrame:
    """Linked applications whose registry row has another birth date.

    Either the name belongs to two people or one of the dates is mistyped.
    Rows where a date is missing or unreadable are left out.
    """
    dates = {c: calendar_date(c) for c in ("birth_date", "registry_birth_date")}
    return linked.withColumns(dates).where(F.col("birth_date") != F.col("registry_birth_date"))


# From this many characters on, names are looked up without a quarter of them; shorter ones without one character.
LONG_NAME = 12


def _with_parts_left_out(names: DataFrame, column: str) -> DataFrame:
    """Each name under the hashes (``rest``) of what is left of it without some part.

    Two names one typing error apart have such a rest in common.  A short name is taken whole
    and without each of its characters in turn.  A long one has too many of them: it is taken without
    each of its quarters, and one character more in case two are swapped where quarters meet.

    Quarters are those of the shorter name's length, rounded down to an even number.  So an even name is also
    cut like one that is a character shorter; one of ``LONG_NAME`` characters also counts as short.
    ``text`` is the name with single spaces, or null if the name is written so: a name comes up
    several times here, so nothing is stored twice.
    """
    length = F.length("text")
    characters = F.transform(F.sequence(F.lit(0), length), lambda i: F.xxhash64("cohort", _without(F.col("text"), i)))
    even = [F.greatest(F.floor(n / 2) * 2, F.lit(LONG_NAME)).cast("int") for n in (length, length - 1)]
    quarters = F.array(*[F.xxhash64("cohort", F.concat(
        F.left("text", F.floor(n * i / 4).cast("int")), F.right("text", n - F.floor(n * (i + 1) / 4).cast("int") - 1)))
        for n in even for i in range(4)])
    none = F.array().cast("array<bigint>")
    rests = F.array_distinct(F.concat(F.when(length <= LONG_NAME, characters).otherwise(none),
                                      F.when(length >= LONG_NAME, quarters).otherwise(none)))
    return (names.select("cohort", F.col("name").alias(column)).distinct()
            .withColumn("text", F.array_join(words(column), " "))
            .select("cohort", column, F.nullif("text", column).alias(f"{column}_text"), rests.alias("rests"))
            # No name is without rests. A plain explode would look for such first and work them all out twice.
            .select("cohort", column, f"{column}_text", F.explode_outer("rests").alias("rest")))


def _without(text: Column, place: Column) -> Column:
    """``text`` without the character at ``place``; whole for place 0."""
    return F.when(place == 0, text).otherwise(
        F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text))))


def _one_error_apart(a: Column, b: Column) -> Column:
    """Whether two texts differ by a character missing, added or replaced, or by two neighbours swapped."""
    edits = F.levenshtein(a, b, 2)
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: b == F.concat(
        F.substring(a, F.lit(1), i - 1), F.reverse(F.substring(a, i, F.lit(2))), F.substring(a, i + 2, F.length(a))))
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & swapped)


def misspelt_name_candidates(outcomes: DataFrame, cut: Cut = keep_plan) -> DataFrame:
    """Applicants whose name is one typing error away from a participant's who is listed as not applied.

    An error is a character missing, added or replaced, or two neighbours swapped;
    white space around and between words doesn't count.  Pairs are of one cohort and
    of unprepared applicants.  ``n_options`` counts the participants that an applicant's
    name pairs with.

    Only names that agree but for one character, or for about a quarter of a long name, are
    compared.  ``cut`` is applied to the pairs, which are read twice.
    """
    named = outcomes.where(F.col("name").isNotNull())
    applicants = named.where(F.col("outcome").isin(ADMITTED, REJECTED) & ~F.col("prepared"))
    participants = named.where(F.col("outcome") == NOT_APPLIED)
    # Spark takes the shortened names for as few as the names and would send them all through its driver.
    # The hash leads the join's keys, as rows are sorted faster by a number than by a text.
    met = _with_parts_left_out(applicants, "name").join(
        _with_parts_left_out(participants, "new_name").hint("merge"), ["rest", "cohort"])
    apart = _one_error_apart(F.coalesce("name_text", "name"), F.coalesce("new_name_text", "new_name"))
    pairs = cut(met.where(apart).select("cohort", "name", "new_name").distinct())
    return group_size(pairs, ["cohort", "name"], "n_options", cut)


def alias_candidates(outcomes: DataFrame, cut: Cut = keep_plan) -> DataFrame:
    """Applicants who may be a participant that is listed as not applied.

    Within a cohort, an unprepared applicant's name and a participant's name
    pair up if the words of one are the first words of the other, or the same
    words.  Both need two words.  ``n_options`` counts the participants that an
    applicant's name pairs with; 1 is an unambiguous proposal.

    Names are looked up by each of their beginnings, so no two names are
    compared unless they share one.  ``cut`` is applied to the pairs, which are
    read twice.
    """
    def distinct_names(rows: DataFrame) -> DataFrame:
        """Each name once, before its beginnings multiply it."""
        return rows.select("cohort", "name").distinct().withColumn("words", words("name")).where(F.size("words") >= 2)

    applicants = distinct_names(outcomes.where(F.col("outcome").isin(ADMITTED, REJECTED) & ~F.col("prepared")))
    participants = distinct_names(outcomes.where(F.col("outcome") == NOT_APPLIED))

    def beginnings(names: DataFrame, column: str, least: Column, left_out: int = 0) -> DataFrame:
        """Each name by its first ``least`` and more words, up to all but ``left_out``.

        ``column`` is null if the beginning is the name as it is written, so that no text is shuffled twice.
        """
        lengths = F.filter(F.sequence(least, F.size("words")), lambda n: n <= F.size("words") - left_out)
        texts = F.transform(lengths, lambda n: F.array_join(F.slice("words", 1, n), " "))
        return names.select("cohort", "name", F.explode(texts).alias("beginning")).select(
            "cohort", "beginning", F.nullif("name", "beginning").alias(column))

    def whole(names: DataFrame, column: str) -> DataFrame:
        return beginnings(names, column, F.size("words"))

    shorter = beginnings(applicants, "name", F.lit(2)).join(whole(participants, "new_name"), ["cohort", "beginning"])
    longer = whole(applicants, "name").join(beginnings(participants, "new_name", F.lit(2), left_out=1), ["cohort", "beginning"])
    written = [F.coalesce(column, "beginning").alias(column) for column in ("name", "new_name")]
    pairs = cut(union_by_name(*[p.select("cohort", *written) for p in (shorter, longer)]))
    return group_size(pairs, ["cohort", "name"], "n_options", cut)
