"""Joins between record sources.

All joins are equi-joins with plain SQL equality, so a null key never
matches.  None of them checks cardinality: repeated keys multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_summary(summary: DataFrame, detail: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Right outer join of a per-key summary onto every detail row."""
    return summary.join(detail, list(keys), "right")


def link_left(left: DataFrame, right: DataFrame,
              left_on: Sequence[str], right_on: Sequence[str]) -> DataFrame:
    """Left outer join on differently named keys; right key columns are kept."""
    cond = [left[a] == right[b] for a, b in zip(left_on, right_on, strict=True)]
    return left.join(right, cond, "left")


def link_full(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys``; the key columns come from whichever side has them.

    Written as a left outer join plus the right rows without a partner
    (an anti join against the distinct left keys).  Unlike a full outer
    sort-merge join, both parts can be split by adaptive skew handling, and
    the distinct keys are aggregated map-side first, so a name that holds a
    large share of the left rows does not land in a single task.
    """
    keys = list(keys)
    matched = left.join(right, keys, "left")
    left_keys = left.select(*keys).distinct()
    unmatched = right.join(left_keys, keys, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def keep_groups_with(df: DataFrame, key: str, predicate) -> DataFrame:
    """Keep rows whose ``key`` equals the key of some row satisfying ``predicate``."""
    hits = df.where(predicate).select(key).distinct()
    return df.join(hits, key, "left_semi")


def override_by_key(df: DataFrame, fixes: DataFrame, key: str, col: str,
                    fix_key: str | None = None, fix_col: str | None = None) -> DataFrame:
    """Overwrite ``col`` with the fix for every row whose ``key`` is listed.

    Keys in ``fixes`` must be unique.  Unlisted rows are unchanged.
    """
    fix_key = fix_key or key
    fix_col = fix_col or col
    lookup = fixes.select(F.col(fix_key).alias("_fix_key"), F.col(fix_col).alias("_fix_val"),
                          F.lit(True).alias("_fixed"))
    out = df.join(lookup, df[key] == lookup["_fix_key"], "left")
    out = out.withColumn(col, F.when(F.col("_fixed"), F.col("_fix_val")).otherwise(F.col(col)))
    return out.drop("_fix_key", "_fix_val", "_fixed")


def remap_key(df: DataFrame, aliases: DataFrame, key: str,
              alias_key: str = "name", alias_new: str = "new_name") -> DataFrame:
    """Replace ``key`` by its alias in a single pass (a new key is not looked up again)."""
    return override_by_key(df, aliases, key, key, fix_key=alias_key, fix_col=alias_new)
