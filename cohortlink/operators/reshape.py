"""Distinct values, counts, crosstabs and reshaping.

Counting functions aggregate with Spark's partial (map-side) aggregation;
the dense crosstab and percentage steps then run on the small aggregated
tables only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlink.operators.groups import keys_complete


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``cols``; nulls compare equal."""
    return df.select(*cols).distinct()


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col``, a null included as one row."""
    return df.select(col).distinct()


def count_distinct(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Exact number of distinct non-null ``col`` values per group of non-null keys."""
    keys = list(keys)
    return df.where(keys_complete(keys)).groupBy(*keys).agg(F.count_distinct(col).alias(out))


def count_by(df: DataFrame, dims: Sequence[str], out: str = "n") -> DataFrame:
    """Rows per combination of ``dims``, leaving out combinations with a null part."""
    dims = list(dims)
    return df.where(keys_complete(dims)).groupBy(*dims).agg(F.count(F.lit(1)).alias(out))


key_frequencies = count_by


def crosstab(df: DataFrame, rows: Sequence[str], col: str,
             levels: Sequence | None = None, n: str = "n") -> DataFrame:
    """Two-way counts over observed levels, zeros included; null levels are dropped.

    Cells exist for each observed combination of ``rows`` times each level
    of ``col`` observed anywhere in the input; empty cells get 0.
    ``levels`` declares the candidate levels (unobserved ones are still left
    out).  One aggregation counts the input; the steps after it run on that
    small table, so there may be any number of levels.
    """
    rows = list(rows)
    if levels is None:
        return fill_cells(count_by(df, [*rows, col], n), rows, col, n)
    base = df.where(keys_complete([*rows, col]))
    per_level = [F.count_if(F.col(col) == F.lit(v)).alias(f"_level{i}")
                 for i, v in enumerate(levels)]
    wide = base.groupBy(*rows).agg(*per_level)
    cells = F.array(*[F.struct(F.lit(v).alias(col), F.col(f"_level{i}").cast("long").alias(n))
                      for i, v in enumerate(levels)])
    long = wide.select(*rows, F.explode(cells).alias("_cell")).select(*rows, "_cell.*")
    seen = F.sum(n).over(Window.partitionBy(col))
    return long.withColumn("_seen", seen).where(F.col("_seen") > 0).drop("_seen")


def fill_cells(counts: DataFrame, rows: Sequence[str], col: str, n: str = "n") -> DataFrame:
    """Add a zero for every pair of an observed row and an observed level that ``counts`` lacks."""
    cells = counts.select(*rows).distinct().crossJoin(counts.select(col).distinct())
    return cells.join(counts, [*rows, col], "left").fillna(0, [n])


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str],
         var: str, value: str) -> DataFrame:
    """Wide to long: one row per id row and value column, zero cells kept."""
    return df.unpivot(list(ids), list(values), var, value)


def row_percent(counts: DataFrame, keys: Sequence[str], n: str = "n", out: str = "pct") -> DataFrame:
    """Each count as a percentage of its group's total (``n / total * 100``).

    Meant for aggregated count tables, whose groups hold a handful of cells.
    """
    w = Window.partitionBy(*keys)
    return counts.withColumn(out, (F.col(n) / F.sum(n).over(w) * F.lit(100.0)).cast("double"))


def share_table(df: DataFrame, rows: Sequence[str], col: str,
                levels: Sequence | None = None, n: str = "n", out: str = "pct") -> DataFrame:
    """Dense crosstab with each cell's percentage of its row total."""
    rows = list(rows)
    return row_percent(crosstab(df, rows, col, levels, n), rows, n, out)


def order_categories(df: DataFrame, col: str, levels: Sequence[str], pos: str = "pos") -> DataFrame:
    """Keep rows whose ``col`` is listed, with ``pos`` its 1-based place in the list."""
    place = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col)).cast("int")
    return df.withColumn(pos, place).where(F.col(pos) > 0)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by column name; a column missing on one side is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def missing_values(left: DataFrame, lcol: str, right: DataFrame, rcol: str,
                   out: str | None = None) -> DataFrame:
    """Distinct ``left.lcol`` values absent from ``right.rcol`` (null-safe set difference)."""
    out = out or lcol
    # Repeats go before the shuffle, so a frequent value is one row per task.
    return left.select(F.col(lcol).alias(out)).distinct().subtract(
        right.select(F.col(rcol).alias(out)).distinct())
