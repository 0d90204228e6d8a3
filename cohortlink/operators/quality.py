"""Data-quality checks.

Each check returns one row ``(check, expected, actual, passed)``; checks
union into an audit table.  A failing check is a row, never an exception,
so a run always finishes and records what it found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlink.operators.groups import keys_complete
from cohortlink.operators.reshape import missing_values

AUDIT_COLUMNS = ("check", "expected", "actual", "passed")


def audit_row(df: DataFrame, check: str, expected: Column, actual: Column) -> DataFrame:
    """One audit row from two aggregate expressions over ``df``."""
    return (df.agg(expected.cast("long").alias("expected"), actual.cast("long").alias("actual"))
            .select(F.lit(check).alias("check"), "expected", "actual",
                    (F.col("expected") == F.col("actual")).alias("passed")))


def check_complete_keys(df: DataFrame, keys: Sequence[str], check: str) -> DataFrame:
    """All rows against rows whose key is complete.

    It detects null keys, not duplicates: summing key frequencies counts
    every row with a complete key.
    """
    return audit_row(df, check, F.count(F.lit(1)), F.count_if(keys_complete(list(keys))))


def check_unique_key(df: DataFrame, keys: Sequence[str], check: str) -> DataFrame:
    """All rows against distinct non-null keys; fails on duplicates or null keys."""
    return audit_row(df, check, F.count(F.lit(1)), F.count_distinct(*[F.col(k) for k in keys]))


def check_counts_reconcile(df: DataFrame, keys: Sequence[str], id_col: str, check: str) -> DataFrame:
    """Rows with an id against rows with a complete key."""
    return audit_row(df, check, F.count(id_col), F.count_if(keys_complete(list(keys))))


def check_coverage(left: DataFrame, lcol: str, right: DataFrame, rcol: str, check: str) -> DataFrame:
    """Expected 0 against the number of distinct ``left`` values missing on the right."""
    missing = missing_values(left, lcol, right, rcol)
    return (missing.agg(F.count(F.lit(1)).alias("actual"))
            .select(F.lit(check).alias("check"), F.lit(0).cast("long").alias("expected"),
                    F.col("actual"), (F.col("actual") == 0).alias("passed")))
