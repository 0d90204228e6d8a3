"""Document fingerprints: the smallest hashes of a text's word shingles.

Such bottom-k sketches can be merged, and from them alone one can estimate how
many distinct shingles a text has, how much two texts resemble each other, and how
much of one is contained in the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlink.llm.ordering import WORD

SHINGLE_WORDS = 5
# Hashes in a sketch.  The standard error of a resemblance is below 0.05.
SKETCH_SIZE = 128


def sketch(text: str | Column, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """The ``size`` smallest distinct hashes of the text's shingles, ascending.

    Words are runs of characters other than space and ``\\t``-``\\r``.  A text of
    fewer words than a shingle has one shingle, all its words; a null text and one
    without words have none.  A sketch shorter than ``size`` holds every shingle.
    """
    def smallest(words: Column) -> Column:
        count = F.size(words)
        last = F.greatest(count - shingle_words, F.lit(0))
        # Past the last word there is null, which a hash passes over.
        shingles = F.transform(F.sequence(F.lit(0), last),
                               lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(shingle_words)]))
        return F.when(count > 0, F.slice(F.array_sort(F.array_distinct(shingles)), 1, size)).otherwise(
            F.array().cast("array<long>"))

    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)),
                        lambda word: F.xxhash64(word))
    # As an element of an array, the words are worked out once and not again for each shingle.
    return F.transform(F.array(words), smallest)[0]


def merged(a: str | Column, b: str | Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts, or parts of one, together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def merged_groups(sketches: DataFrame, keys: list[str], column: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each group of rows, in ``column``; groups may be of any size."""
    smallest = Window.partitionBy(*keys).orderBy("hash")
    hashes = sketches.select(*keys, F.explode(column).alias("hash")).distinct()
    return (hashes.withColumn("place", F.row_number().over(smallest)).filter(F.col("place") <= size)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias(column)))


def distinct_shingles(a: str | Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    a = F.col(a) if isinstance(a, str) else a
    share = F.element_at(a, -1) / F.lit(2.0**64) + 0.5
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def resemblance(a: str | Column, b: str | Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of distinct shingles that both have, of all that either has.

    Of the smallest hashes of both together, it counts those that are in each.
    Two texts without shingles are alike (1).
    """
    both = merged(a, b, size)
    return F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def containment(a: str | Column, b: str | Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the distinct shingles of ``a`` that ``b`` has too (1 if ``a`` has none)."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    count = distinct_shingles(a, size)
    return F.when(count == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / count))


def as_text(hashes: str | Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
