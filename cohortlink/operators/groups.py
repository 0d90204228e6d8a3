"""Group-wise rules that keep or annotate rows.

Each rule is an aggregate joined back to the rows rather than a window.
The aggregate combines map-side, so a key holding a large share of the rows
is reduced before the shuffle; a window would put the whole group in one task.
The join back is split by adaptive skew-join handling if both of its sides are
plain shuffles, which an aggregate isn't.  The rules therefore pass the aggregate
through ``cut``: give :func:`cohortlink.session.cut_lineage` to write it first.

Rows with a null key form no group: they get null annotations, or drop
where the rule keeps or removes whole groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlink.session import Cut, keep_plan

# Number of partitions-worth of salt values that spread null-key rows.
NULL_KEY_SPREAD = 1024


def keys_complete(keys: Sequence[str]) -> Column:
    """True when no key column is null."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def group_size(df: DataFrame, keys: Sequence[str], out: str = "n_rows",
               cut: Cut = keep_plan) -> DataFrame:
    """Put the row count of its group on each row; null when a key is null.

    Rows with a null key can never match, so they join on a salt derived
    from the row's content instead of the single null hash value; a large
    population without a key (such as everyone who never applied) then
    spreads over many partitions instead of meeting in one task.
    """
    keys = list(keys)
    has_key = keys_complete(keys)
    counts = cut(df.where(has_key).groupBy(*keys).agg(F.count(F.lit(1)).alias(out))).withColumn("_salt", F.lit(0))
    salt = F.when(has_key, F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_KEY_SPREAD)) + 1)
    joined = df.withColumn("_salt", salt.cast("int")).join(counts, [*keys, "_salt"], "left")
    return joined.select(*df.columns, out)


def prefer_when_multiple(df: DataFrame, keys: Sequence[str], predicate: Column,
                         cut: Cut = keep_plan) -> DataFrame:
    """A one-row group keeps its row; a larger group keeps only rows where ``predicate`` holds.

    This is not a deduplication: a larger group may keep none or several
    rows, and repeated rows count separately.  Rows with a null key drop.
    """
    keys = list(keys)
    base = df.where(keys_complete(keys))
    if cut is keep_plan:
        # The join of an aggregate that isn't written can't be split; a window shuffles the rows once.
        out = base.withColumn("_group_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    else:
        counts = cut(base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_group_rows")))
        out = base.join(counts, keys, "inner")
    keep = (F.col("_group_rows") == 1) | F.coalesce(predicate, F.lit(False))
    return out.where(keep).select(*df.columns)


def prefer_if_any(df: DataFrame, keys: Sequence[str], predicate: Column, cut: Cut = keep_plan) -> DataFrame:
    """Keep a group's rows where ``predicate`` holds if any does, else all its rows.

    A null predicate counts as false; rows with a null key drop.  Idempotent.
    """
    keys = list(keys)
    flagged = df.where(keys_complete(keys)).withColumn("_hit", F.coalesce(predicate, F.lit(False)))
    any_hit = cut(flagged.groupBy(*keys).agg(F.max("_hit").alias("_any_hit")))
    out = flagged.join(any_hit, keys, "inner")
    return out.where(F.col("_hit") | ~F.col("_any_hit")).select(*df.columns)


def keep_unambiguous(df: DataFrame, keys: Sequence[str], id_col: str, cut: Cut = keep_plan) -> DataFrame:
    """Keep groups carrying exactly one distinct non-null ``id_col``.

    Used on names: two ids under one name are namesakes and both drop, so
    their roster entries later show as not applied.  A group with only null
    ids drops too.  Rows with a null key drop.
    """
    keys = list(keys)
    base = df.where(keys_complete(keys))
    single = cut(base.groupBy(*keys)
                 .agg(F.min(id_col).alias("_lo"), F.max(id_col).alias("_hi"))
                 .where(F.col("_lo") == F.col("_hi"))
                 .select(*keys))
    return base.join(single, keys, "left_semi")


def ambiguous_groups(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """The groups that :func:`keep_unambiguous` removes, with their id and row counts."""
    keys = list(keys)
    return (df.where(keys_complete(keys)).groupBy(*keys)
            .agg(F.count_distinct(id_col).alias("n_ids"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_ids") != 1))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole first row of each group by ``order`` ascending, nulls first.

    Computed as the minimum of a struct led by the order columns, which is an
    ordinary aggregate with a map-side partial step.  On a full tie of the
    order columns the remaining columns decide, so the result is one of the
    tied rows.  Rows with a null key drop.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_first")
    firsts = df.where(keys_complete(keys)).groupBy(*keys).agg(F.min(packed).alias("_first"))
    return firsts.select(*keys, "_first.*").select(*df.columns)


def collapse_subset(df: DataFrame, predicate: Column, keys: Sequence[str],
                    order: Sequence[str]) -> DataFrame:
    """Rows where ``predicate`` holds reduce to one per group; all others stay.

    Matching rows with a null key drop.  A null predicate counts as false.
    """
    hit = F.coalesce(predicate, F.lit(False))
    others = df.where(~hit)
    firsts = first_per_group(df.where(hit), keys, order)
    return others.unionByName(firsts)


def ordered_concat(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                   chunk: Sequence[str] = (), sep: str = "; ", out: str | None = None,
                   count: str | None = None) -> DataFrame:
    """Join each group's non-null ``value`` texts in ``order``, repeats kept.

    Returns one row per group with the joined text (null when the group has
    no non-null value) and, if ``count`` is given, the group's row count.

    ``chunk`` names leading order columns that cut a group into contiguous
    pieces (for a roster: sheet and workbook).  Each piece is joined first,
    then the pieces are joined in order, so the raw rows of a whole group are
    never sorted at once however large it grows.  The rows are shuffled once, by ``keys``.
    """
    keys, order, chunk = list(keys), list(order), list(chunk)
    out = out or value
    inner_order = [c for c in order if c not in chunk]

    def joined(text: str, by: Sequence[str]) -> Column:
        items = F.sort_array(F.collect_list(F.struct(*by, F.col(text).alias("_text"))))
        return F.when(F.count(text) > 0, F.array_join(items["_text"], sep))

    pieces = (df.select(*keys, *order, F.col(value).alias("_v")).repartition(*keys).groupBy(*keys, *chunk)
              .agg(joined("_v", inner_order).alias("_piece"), F.count(F.lit(1)).alias("_n")))
    if not chunk:
        result = pieces.withColumnRenamed("_piece", out)
    else:
        result = pieces.groupBy(*keys).agg(joined("_piece", chunk).alias(out), F.sum("_n").alias("_n"))
    cols = [*keys, out] + ([F.col("_n").alias(count)] if count else [])
    return result.select(*cols)
