"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits, cut into
``d // 2 + 1`` segments, have a segment in which they differ by at most one
bit.  Each segment is therefore indexed whole and with each of its bits struck
out in turn; fingerprints that meet under such a key are candidates, and their
full distance decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlink.llm.components import connected_components
from cohortlink.session import Scratch

BITS = 64
HASH_SEED = 42
# Shingle hashes whose bits are counted at once, which bounds the memory of a long text.
HASH_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer.

    Words are runs of characters other than space and ``\\t``-``\\r``, with A-Z
    in lower case.  A bit is set if more than half of the shingles have it in
    their XXH64 hash, a repeated shingle counting each time.  A text of fewer
    words than a shingle is one shingle; one without words (or null) gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - shingle_words + 1)
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[:n].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, HASH_BLOCK):
        block = hashes[at:at + HASH_BLOCK].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _fingerprint(shingle_words: int):
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return fingerprint


def _variants(prints: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The two sides of the candidate join: ``variant`` keys of every fingerprint.

    A key with a struck-out bit brings together only fingerprints that differ
    in that bit: those without it stand on the left, those with it on the right.
    Whole segments stand on both sides.  So a pair meets once per segment.
    """
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    value = F.col("print")

    def key(tag: int, bits: int):
        signed = bits - (1 << BITS) if bits >> (BITS - 1) else bits
        return F.xxhash64(F.lit(tag), value.bitwiseAND(F.lit(signed).cast("long")))

    whole, without, with_bit = [], [], []
    for low, high in zip(edges, edges[1:], strict=False):
        mask = (1 << high) - (1 << low)
        whole.append(key(BITS + low, mask))
        for bit in range(low, high):
            struck = key(bit, mask & ~(1 << bit))
            is_set = F.getbit(value, F.lit(bit)) == 1
            without.append(F.when(~is_set, struck))
            with_bit.append(F.when(is_set, struck))

    def side(keys: list, name: str) -> DataFrame:
        rows = F.filter(F.array(*whole, *keys), lambda k: k.isNotNull())
        return prints.select(F.explode(rows).alias("variant"), value.alias(name))
    return side(without, "a"), side(with_bit, "b")


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a, b`` of the distinct fingerprints ``print`` within ``max_bits`` bits.

    A pair may come up once per segment and in either order.
    """
    left, right = _variants(prints, max_bits)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes the variants for as small as the fingerprints and would send them all through its driver.
    return left.join(right.hint("merge"), "variant").filter((F.col("a") != F.col("b")) & (near <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that is reachable over links of at
    most ``max_bits`` differing bits, the document itself included.  Copies
    share a fingerprint and are linked through it, so only distinct fingerprints
    are ever compared.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other.  Repeated rows and rows that share a ``doc_id`` are each returned.  A
    null ``doc_id`` names a group only if no row of it has an id.  An empty
    table gives an empty one.  Other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        rows, groups = _grouped(docs.select("doc_id", "text"), shingle_words, max_bits, scratch)
        return scratch.keep(rows.join(groups, "print").select(
            "doc_id", F.lower(F.lpad(F.hex("print"), BITS // 4, "0")).alias("fingerprint"), "component_id"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int,
             scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``print`` in place of the text; of each print, its ``component`` and its ``component_id``."""
    rows = scratch.cut(docs.withColumn("print", _fingerprint(shingle_words)("text")).drop("text"))
    prints = scratch.cut(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(near_links(prints, max_bits), scratch)
    labelled = scratch.cut(prints.join(components, prints["print"] == components["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")))
    # Written first, so that Spark can split the join for a large group.
    first = scratch.cut(labelled.groupBy("component").agg(F.min("first_id").alias("component_id")))
    return rows, labelled.join(first, "component").select("print", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest ``doc_id``.

    Columns stay as they are.  Of rows that share that id, the one whose text
    hashes lowest stays, and one only if they are equal in id and text; rows
    without an id stay only in a group that has no id at all.
    """
    with Scratch(docs.sparkSession) as scratch:
        text_hash = F.xxhash64("text")
        rows, groups = _grouped(docs.select("doc_id", "text", text_hash.alias("hash")),
                                shingle_words, max_bits, scratch)
        same = rows.groupBy("print", "doc_id", "hash").agg(F.count(F.lit(1)).alias("copies"))
        place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "hash", "copies")
        kept = scratch.keep(same.join(groups, "print").groupBy("component")
                            .agg(F.min(place).alias("first"))
                            .select(F.col("first.doc_id").alias("kept_id"),
                                    F.col("first.hash").alias("kept_hash"), "first.copies"))
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (text_hash == kept["kept_hash"]))
    once = found.filter(kept["copies"] == 1).select(docs["*"])
    return once.union(found.filter(kept["copies"] > 1).select(docs["*"]).dropDuplicates(["doc_id", "text"]))
