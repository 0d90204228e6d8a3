"""Links between people's records that the exact name links miss or get wrong."""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlink.functions.text import calendar_date, upper_key, words
from cohortlink.plans.registry_path import PERSON_KEY, registry_cohorts
from cohortlink.session import Cut, keep_plan

# What is compared of two records that share cohort and birth date.
COMPARED = ("first_word", "other_words", "place")


def registry_id_check(clean_apps: DataFrame, registry: DataFrame, cut: Cut = keep_plan) -> DataFrame:
    """Applications whose link to the registry by name disagrees with the admission ids.

    ``missed``: the registry has the applicant's id in that programme and cohort, but
    under another name, ``registry_name``.  So an enrolled applicant counts as rejected.
    ``doubtful``: it has the name, but only with the ids of others.

    Registry rows without a start are left out.

    The cleaned applications lie by name and cohort, so they meet the registry's names there.
    Only those that its names leave open are shuffled to meet its ids.  ``cut`` is applied to
    the ids, so that their join can split a frequent one.
    """
    place = ["cohort", "programme"]
    enrolled = registry_cohorts(registry.where(F.col("start_text").isNotNull()))
    by_id = cut(enrolled.where(F.col("admission_id").isNotNull()).groupBy(*place, F.col("admission_id").alias("applicant_id"))
                .agg(F.min("print_name").alias("registry_name"), F.lit(True).alias("has_id")))
    by_name = (enrolled.where(F.col("name").isNotNull()).repartition(*PERSON_KEY)
               .groupBy(F.col("name").alias("_name"), F.col("cohort").alias("_cohort"), F.col("programme").alias("_programme"))
               .agg(F.every(F.col("admission_id").isNotNull()).alias("all_known"),
                    F.min("admission_id").alias("_lowest"), F.max("admission_id").alias("_highest")))
    # As a range, the programme isn't a key of the join, so neither side is shuffled again.
    same_name = ((F.col("name") == F.col("_name")) & (F.col("cohort") == F.col("_cohort"))
                 & F.col("programme").between(F.col("_programme"), F.col("_programme")))
    own = F.col("applicant_id").eqNullSafe(F.col("_lowest")) | F.col("applicant_id").eqNullSafe(F.col("_highest"))
    unsettled = F.col("all_known").isNull() | (F.col("all_known") & ~own)
    finding = (F.when(F.col("has_id") & F.col("all_known").isNull(), "missed")
               .when(F.col("has_id").isNull() & F.col("all_known"), "doubtful"))
    return (clean_apps.select("cohort", "name", "applicant_id", "programme").join(by_name, same_name, "left").where(unsettled)
            .select("cohort", "name", "applicant_id", "programme", "all_known").join(by_id, [*place, "applicant_id"], "left")
            .withColumn("finding", finding).where(F.col("finding").isNotNull())
            # Repeated applications are few and go last, when hardly any rows are left to compare.
            .select("cohort", "name", "applicant_id", "programme", "finding", "registry_name").distinct())


def _records(people: DataFrame, place: str, *ids: str) -> DataFrame:
    """Distinct people with the parts of their record that are compared."""
    parts = words(upper_key("name"))
    where = F.array_join(words(upper_key(place)), " ")
    records = (people.select("cohort", *ids, F.array_join(parts, " ").alias("name"), calendar_date("birth_date").alias("birth_date"),
                             F.when(where != "", where).alias("place"))
               .where("name != '' AND birth_date IS NOT NULL AND cohort IS NOT NULL").distinct())
    # Taken from the name afterwards, so that they aren't shuffled with it.
    first = F.substring_index("name", " ", 1)
    return records.withColumns({"first_word": first, "other_words": F.substring("name", F.length(first) + 2, F.length("name"))})


# Every choice of parts to agree in: 1 for each part that does.
AGREEING = list(product((1, 0), repeat=len(COMPARED)))


def agreeing_pairs(participants: DataFrame, applicants: DataFrame) -> DataFrame:
    """The number of pairs of one cohort and birth date that agree in some parts, whatever the others do.

    A row for each of ``AGREEING``, by its ``place_in_list``; ``placed_pairs`` are those of which both have a place.

    Pairs are counted, not made: records that agree in some parts form groups, and a
    group's pairs are the product of its numbers of participants and applicants.  Each choice
    is grouped on its own, so a task holds its records once and not once for every choice.
    """
    keys = ["cohort", "birth_date"]
    both = (participants.select(*keys, *COMPARED, F.lit(1).alias("p"), F.lit(0).alias("a"))
            .union(applicants.select(*keys, *COMPARED, F.lit(0), F.lit(1))))
    placed = F.col("place").isNotNull().cast("int")

    def counted(at: int, agreeing: tuple) -> DataFrame:
        parts = [c for c, agrees in zip(COMPARED, agreeing, strict=True) if agrees]
        groups = both.groupBy(*keys, *parts).agg(
            *[F.sum(F.col(c)).cast("double").alias(c) for c in ("p", "a")],
            *[F.sum(F.col(c) * placed).cast("double").alias(f"placed_{c}") for c in ("p", "a")])
        return groups.agg(F.lit(at).alias("place_in_list"), *[
            F.coalesce(F.sum(F.col(f"{kind}p") * F.col(f"{kind}a")), F.lit(0.0)).alias(f"{kind}pairs") for kind in ("", "placed_")])
    return reduce(DataFrame.union, [counted(at, agreeing) for at, agreeing in enumerate(AGREEING)])


def _agreement_counts(participants: DataFrame, applicants: DataFrame) -> dict[tuple, float]:
    """How many pairs of one cohort and birth date agree (1), differ (0) or can't be compared (None) in each part."""
    least = {AGREEING[r["place_in_list"]]: r for r in agreeing_pairs(participants, applicants).collect()}

    def exactly(pattern: tuple, count) -> float:
        """Pairs that agree in these parts alone, by inclusion and exclusion."""
        more = [s for s in AGREEING if all(a >= b for a, b in zip(s, pattern, strict=True))]
        return sum((-1) ** (sum(s) - sum(pattern)) * count(s) for s in more)

    counts = {s: exactly(s, lambda t: least[t]["placed_pairs"]) for s in AGREEING}
    for first, rest in product((1, 0), repeat=2):
        counts[first, rest, None] = sum(
            (-1) ** (f + r - first - rest) * (least[f, r, 0]["pairs"] - least[f, r, 0]["placed_pairs"])
            for f, r in product((1, 0), repeat=2) if f >= first and r >= rest)
    return {pattern: count for pattern, count in counts.items() if count > 0}


def match_probabilities(counts: dict[tuple, float], passes: int = 20_000) -> dict[tuple, float]:
    """The probability that pairs of each agreement pattern are matches.

    Pairs are taken as a mixture of matches and others, within each of which the parts agree
    independently; it is fitted by expectation-maximisation from several starts, of which the
    likeliest fit counts.  Matches are the kind that agrees more often.
    """
    if not counts:
        return {}
    patterns = np.array([[np.nan if v is None else v for v in p] for p in counts], float)
    known, agrees = ~np.isnan(patterns), np.nan_to_num(patterns)
    weight = np.array(list(counts.values())) / sum(counts.values())
    share = np.repeat([0.001, 0.01, 0.1, 0.3, 0.5], 3)
    # For each start and kind (match or not), how often each part agrees.
    rates = np.stack([np.tile([0.95, 0.7, 0.5], 5), np.tile([0.05, 0.01, 0.2], 5)], 1)[:, :, None].repeat(len(COMPARED), 2)

    def joint() -> np.ndarray:
        logs = np.einsum("skc,pc->skp", np.log(rates), agrees * known) + np.einsum(
            "skc,pc->skp", np.log1p(-rates), (1 - agrees) * known)
        return np.exp(logs) * np.stack([share, 1 - share], 1)[:, :, None]

    for _ in range(passes):
        both = joint()
        held = weight * both / both.sum(1, keepdims=True)
        new = np.clip(np.einsum("skp,pc->skc", held, agrees * known)
                      / np.maximum(np.einsum("skp,pc->skc", held, known.astype(float)), 1e-300), 1e-9, 1 - 1e-9)
        moved = max(np.abs(new - rates).max(), np.abs(held[:, 0].sum(1) - share).max())
        rates, share = new, np.clip(held[:, 0].sum(1), 1e-12, 1 - 1e-12)
        if moved < 1e-11:
            break
    both = joint()
    best = (weight * np.log(both.sum(1))).sum(1).argmax()
    match = rates[best].sum(1).argmax()
    return dict(zip(counts, (both[best, match] / both[best].sum(0)).tolist(), strict=True))


def _pairs(participants: DataFrame, applicants: DataFrame, pattern: tuple) -> DataFrame:
    """The pairs of one agreement pattern, joined on all that they agree in."""
    p, a = participants.alias("p"), applicants.alias("a")

    def holds(part: str, agrees: int | None) -> Column:
        left, right = F.col(f"p.{part}"), F.col(f"a.{part}")
        if agrees is None:
            return left.isNull() | right.isNull()
        return left == right if agrees else left != right
    same = (F.col("p.cohort") == F.col("a.cohort")) & (F.col("p.birth_date") == F.col("a.birth_date"))
    for part, agrees in zip(COMPARED, pattern, strict=True):
        same = same & holds(part, agrees)
    return p.join(a, same).select("p.cohort", F.col("p.name").alias("participant"), "p.birth_date", "a.applicant_id",
                                  F.col("a.name").alias("applicant"))


def probable_participant_links(roster: DataFrame, applications: DataFrame, cut: Cut = keep_plan,
                               least: float = 0.5) -> DataFrame:
    """Participants and applicants who are probably the same person, though written differently.

    ``roster`` are roster rows.  Records of one cohort and birth date are compared by the first
    word of the name, its other words and the place (birthplace and town; passed over where one is
    missing).  How telling an agreement is comes from the records themselves
    (:func:`match_probabilities`).  Upper and lower case and white space don't matter; records
    without a name or a readable date are left out.

    Returns the pairs with a probability of at least ``least``; of several places of a person the
    most probable counts.  Only pairs of likely patterns are ever made.  ``cut`` is applied to the
    records of both sides, which are read for each pattern.
    """
    participants = cut(_records(roster, "birthplace"))
    applicants = cut(_records(applications, "town", "applicant_id"))
    likely = {p: q for p, q in match_probabilities(_agreement_counts(participants, applicants)).items() if q >= least}
    found = participants.sparkSession.createDataFrame(
        [], "cohort string, participant string, birth_date date, applicant_id bigint, applicant string, probability double")
    for pattern, probability in likely.items():
        found = found.union(_pairs(participants, applicants, pattern).withColumn("probability", F.lit(probability)))
    return found.groupBy(*found.columns[:-1]).agg(F.max("probability").alias("probability"))
