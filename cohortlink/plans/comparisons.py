"""Comparisons of applicants that tell the effect of courses from that of other differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlink.functions import ADMITTED, REJECTED, strip
from cohortlink.functions.text import calendar_date
from cohortlink.session import Cut, keep_plan

COHORTS = ("2022/23", "2023/24", "2024/25")
# Propensities are compared in steps of a millionth.
STEPS = 1_000_000
FEATURES = ("cohort", "programme", "birth_year", "country")


def reapplicant_admission_rate(outcomes: DataFrame, cohorts: Sequence[str] = COHORTS) -> DataFrame:
    """How often people who weren't admitted are admitted a year later, by preparation before and since.

    ``cohorts`` are in time order.  A person, told by name, is admitted or prepared in a cohort if
    any of their rows there is.  ``cohort`` is the later of the two.
    """
    rows = outcomes.where(F.col("outcome").isin(ADMITTED, REJECTED) & F.col("name").isNotNull())
    # One aggregate holds all years of a person, so the years needn't be joined.
    years = [F.struct(F.max(F.when(F.col("cohort") == c, F.col("outcome") == ADMITTED)).alias("admitted"),
                      F.max(F.when(F.col("cohort") == c, F.col("prepared"))).alias("prepared")) for c in cohorts]
    people = rows.groupBy("name").agg(*[year.alias(f"year_{i}") for i, year in enumerate(years)])
    pairs = F.array(*[F.struct(F.lit(later).alias("cohort"), F.col(f"year_{i}").alias("before"), F.col(f"year_{i + 1}").alias("again"))
                      for i, later in enumerate(cohorts[1:])])
    return (people.select(F.inline(pairs)).where(~F.col("before.admitted") & F.col("again.admitted").isNotNull())
            .groupBy("cohort", F.col("before.prepared").alias("prepared_before"), F.col("again.prepared").alias("prepared_again"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("again.admitted").alias("n_admitted"))
            .withColumn("pct_admitted", F.col("n_admitted") / F.col("n") * 100))


def _propensities(cells: DataFrame) -> DataFrame:
    """``cells`` with ``place``: the fitted probability of being prepared, in millionths."""
    levels = cells.agg(*[F.count_distinct(c).alias(c) for c in FEATURES],
                       F.sum("prepared").alias("prepared"), F.sum("unprepared").alias("unprepared")).first()
    telling = [c for c in FEATURES if levels[c] > 1]
    if not telling or not levels["prepared"] or not levels["unprepared"]:
        return cells.withColumn("place", F.lit(0).cast("long"))  # nothing tells the rows apart
    indexed = [f"{c}_index" for c in telling]
    coded = [f"{c}_code" for c in telling]
    model = Pipeline(stages=[
        StringIndexer(inputCols=telling, outputCols=indexed),
        OneHotEncoder(inputCols=indexed, outputCols=coded),
        VectorAssembler(inputCols=coded, outputCol="features"),
        GeneralizedLinearRegression(family="binomial", link="logit", labelCol="share", weightCol="n", maxIter=100,
                                    tol=1e-10, predictionCol="propensity")])
    shares = cells.withColumn("n", (F.col("prepared") + F.col("unprepared")).cast("double")).withColumn(
        "share", F.col("prepared") / F.col("n"))
    fitted = model.fit(shares).transform(shares)
    return fitted.select(*cells.columns, F.round(F.col("propensity") * STEPS).cast("long").alias("place"))


def matched_admission_effect(outcomes: DataFrame, applications: DataFrame, cut: Cut = keep_plan,
                             within: float = 0.01) -> DataFrame:
    """Admission of prepared applicants against unprepared ones who were as likely to take a course.

    That likelihood comes from a logistic model on cohort, programme, birth year and country.  Each
    prepared row is compared with the unprepared rows nearest to it, if they are at most ``within`` away;
    equally near ones count by their mean.  Returns one row: ``n`` prepared rows, ``n_matched`` with a match,
    the percentages admitted among these and their matches, and the difference.

    Rows that are alike in all features are counted together first, so the model and the matching read
    a row per combination, however many applicants there are.  ``cut`` is applied to these.
    """
    traits = applications.where(F.col("applicant_id").isNotNull()).groupBy("applicant_id").agg(
        F.min(F.year(calendar_date("birth_date"))).cast("string").alias("birth_year"),
        F.min(F.nullif(strip("country"), F.lit(""))).alias("country"))
    rows = outcomes.where(F.col("outcome").isin(ADMITTED, REJECTED)).join(cut(traits), "applicant_id", "left")
    admitted, prepared = F.col("outcome") == ADMITTED, F.col("prepared")
    cells = cut(rows.fillna("missing", list(FEATURES)).groupBy(*FEATURES).agg(
        F.count_if(prepared).alias("prepared"), F.count_if(prepared & admitted).alias("prepared_admitted"),
        F.count_if(~prepared).alias("unprepared"), F.count_if(~prepared & admitted).alias("unprepared_admitted")))
    sums = [F.sum(c).alias(c) for c in cells.columns if c not in FEATURES]
    places = cut(_propensities(cells).groupBy("place").agg(*sums))

    # A match lies in the same stretch of places or in one beside it.
    reach = round(within * STEPS)
    stretch = F.floor(F.col("place") / reach)
    asked = places.where("prepared > 0").select(stretch.alias("stretch"), "place", "prepared", "prepared_admitted",
                                                F.lit(None).cast("struct<place:bigint,n:bigint,admitted:bigint>").alias("match"))
    offered = places.where("unprepared > 0").select(
        F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"), "place", F.lit(0), F.lit(0),
        F.struct("place", F.col("unprepared").alias("n"), F.col("unprepared_admitted").alias("admitted")))
    line = asked.union(offered).groupBy("stretch", "place").agg(
        F.sum("prepared").alias("prepared"), F.sum("prepared_admitted").alias("prepared_admitted"), F.max("match").alias("match"))
    order = Window.partitionBy("stretch").orderBy("place")
    near = line.withColumns({
        "below": F.last("match", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "above": F.first("match", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))}).where("prepared > 0")
    gaps = {side: F.abs(F.col("place") - F.col(f"{side}.place")) for side in ("below", "above")}
    nearest = F.least(*gaps.values())

    def of_nearest(value: str):
        return sum(F.when(gap == nearest, F.col(f"{side}.{value}")).otherwise(0) for side, gap in gaps.items())
    compared = near.select("prepared", "prepared_admitted", F.when(
        nearest <= reach, of_nearest("admitted") / of_nearest("n")).alias("match_share"))
    found = F.col("match_share").isNotNull()
    return compared.agg(
        F.coalesce(F.sum("prepared"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(found, F.col("prepared"))), F.lit(0)).alias("n_matched"),
        F.sum(F.when(found, F.col("prepared_admitted"))).alias("good"),
        F.sum(F.col("prepared") * F.col("match_share")).alias("match_good")).select(
        "n", "n_matched", F.try_divide(F.col("good") * 100.0, "n_matched").alias("pct_prepared"),
        F.try_divide(F.col("match_good") * 100.0, "n_matched").alias("pct_matched")).withColumn(
        "pct_difference", F.col("pct_prepared") - F.col("pct_matched"))


def course_combination_rate(persons: DataFrame, cut: Cut = keep_plan, least: float = 0.001) -> DataFrame:
    """Sets of two or more courses that applicants often took together, and how often those were admitted.

    A set is listed if at least ``least`` of the rows hold all its courses.  ``lift`` compares their admission
    rate with that of all rows that have a course list.

    ``cut`` is applied to the distinct course lists with their numbers and to the sets found.  A list is
    matched with a set only where it holds the set's rarest course.
    """
    rows = persons.where(F.col("outcome").isin(ADMITTED, REJECTED) & F.col("courses").isNotNull())
    titles = F.array_sort(F.array_distinct(F.filter(F.split("courses", "; "), lambda title: title != "")))
    taken = rows.select(titles.alias("titles"), (F.col("outcome") == ADMITTED).alias("admitted"))
    lists = cut(taken.groupBy("titles").agg(F.count(F.lit(1)).alias("n"), F.count_if("admitted").alias("admitted")))
    everyone = lists.agg(F.sum("n").alias("n"), F.sum("admitted").alias("admitted")).first()
    needed = (everyone["n"] or 0) * least
    # Slightly less than needed, since the product of share and rows may be rounded up.
    grown = FPGrowth(itemsCol="titles", minSupport=least * (1 - 1e-9)).fit(taken).freqItemsets
    sets = cut(grown.select(F.array_sort("items").alias("items"), F.col("freq").alias("n")).where(F.col("n") >= needed - 1e-6))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("title"), F.col("n").alias("holders"))
    combined = sets.where(F.size("items") > 1)
    rarest = combined.select("items", F.explode("items").alias("title")).join(single, "title").groupBy("items").agg(
        F.min_by("title", F.struct("holders", "title")).alias("title"))
    holding = (lists.select("titles", "admitted", F.explode("titles").alias("title")).join(cut(rarest), "title")
               .where(F.size(F.array_except("items", "titles")) == 0).groupBy("items").agg(F.sum("admitted").alias("admitted")))
    pct = F.col("admitted") / F.col("n") * 100
    overall = 100 * (everyone["admitted"] or 0) / (everyone["n"] or 1)
    return combined.join(holding, "items").select(
        F.array_join("items", "; ").alias("courses"), F.size("items").cast("long").alias("n_courses"), "n",
        pct.alias("pct_admitted"), F.try_divide(pct, F.lit(float(overall))).alias("lift"))
