"""Running totals over long orders, without a task that holds a whole order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task numbers in sequence.
SLICE_ROWS = 4_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words: runs of characters other than space and ``\\t``-``\\r``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def evenly(hash_value: Column) -> Column:
    """A 64-bit hash as a number from 0 to 1, in the order of the hashes."""
    return hash_value / F.lit(2.0**64) + 0.5


def running_total(rows: DataFrame, groups: list[str], slot: str, order: list[str], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row, within its group.

    ``slot`` numbers consecutive stretches of the order; its values and the
    groups' must not be null.  Sums of whole slots are small and are added up on
    their own; within a slot a window does the rest.  ``order`` orders the rows
    of a slot.
    """
    keys = [*groups, slot]
    before = Window.partitionBy(*groups).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("_sum")).select(
        *keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_within", F.sum(value).over(within)).join(sums, keys)
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within"))


def pick_rows(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``picked`` names, with the other columns of ``picked`` in ``pick``.

    ``picked`` has ``doc_id``, ``text_hash`` (``xxhash64`` of the text) and
    ``copies``, how many equal rows ``docs`` holds.  Of those, one is returned.
    """
    named = picked.select(F.struct(*picked.columns).alias("pick"))
    found = docs.select(F.struct(*docs.columns).alias("doc")).join(
        named, F.col("doc.doc_id").eqNullSafe(F.col("pick.doc_id"))
        & (F.xxhash64("doc.text") == F.col("pick.text_hash")))
    repeated = found.filter("pick.copies > 1").withColumns({"id": F.col("doc.doc_id"), "text": F.col("doc.text")})
    return found.filter("pick.copies = 1").union(
        repeated.dropDuplicates(["id", "text"]).drop("id", "text"))
