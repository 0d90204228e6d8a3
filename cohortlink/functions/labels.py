"""Labelling expressions: cohorts from dates, outcomes, flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enrolment start text (year first) to the admission cohort it belongs to.
START_TEXT_COHORTS = (("^2022", "2022/23"), ("^2023", "2023/24"))

# Outcome labels in report order.
ADMITTED = "admitted"
REJECTED = "rejected"
NOT_APPLIED = "not_applied"
OUTCOMES = (ADMITTED, REJECTED, NOT_APPLIED)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_by_pattern(c: Column | str, rules: Sequence[tuple[str, str]],
                     on_null: str | None = None) -> Column:
    """First matching regular expression wins; no match gives null.

    ``on_null`` is the label of a null input.  The registry path passes
    ``'2022/23'`` there, because a missing start date has always been
    counted in the first cohort.
    """
    col = _col(c)
    expr = F.when(col.isNull(), F.lit(on_null))
    for pattern, label in rules:
        expr = expr.when(col.rlike(pattern), F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def classify_outcome(id_col: Column | str, admitted: Column) -> Column:
    """``not_applied`` without an applicant id, else ``admitted`` or ``rejected``.

    A null ``admitted`` test counts as rejected.
    """
    return (F.when(_col(id_col).isNull(), F.lit(NOT_APPLIED))
            .when(F.coalesce(admitted, F.lit(False)), F.lit(ADMITTED))
            .otherwise(F.lit(REJECTED)))


def presence_flag(c: Column | str) -> Column:
    """True when the value is present (a person with a course count is prepared)."""
    return _col(c).isNotNull()


def coalesce_keys(a: Column | str, b: Column | str) -> Column:
    """Take the key from the first side that has it."""
    return F.coalesce(_col(a), _col(b))
