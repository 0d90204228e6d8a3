"""Group sequences of similar length into training batches with little padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlink.llm.ordering import SLICE_ROWS, WORD, evenly, pick_rows, running_total, word_count
from cohortlink.session import Scratch

# Longest sequence that a model reads.  It also bounds the histogram that the Spark driver
# gets: one count per length.
MAX_LENGTH = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536
# A word with the white space before it, and that behind the last word.
SPACED_WORD = rf"[\x20\x09-\x0D]*{WORD}(?:[\x20\x09-\x0D]+\z)?"
# Equal rows that one step tells apart.
COPIES = 4096


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> tuple[list[int], int]:
    """Upper lengths of the buckets that pad least, and the padding they leave.

    ``lengths`` are distinct and ascending, with the number of sequences of each.
    A bucket pads its sequences to its longest, so its upper length is one that
    occurs.  ``least[j]`` is the least padding of the first ``j`` lengths with the
    buckets so far; one more bucket is added at a time.
    """
    if not len(lengths):
        return [], 0
    lengths, counts = (np.asarray(x, np.int64) for x in (lengths, counts))
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    least = lengths[np.maximum(np.arange(n + 1) - 1, 0)] * rows - tokens
    came_from = [np.zeros(n + 1, np.int64)]
    for _ in range(min(buckets, n) - 1):
        better, start = least.copy(), np.arange(n + 1)
        for j in range(1, n + 1):
            cost = least[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            start[j] = cost.argmin()
            better[j] = cost[start[j]]
        least = better
        came_from.append(start)
    bounds, j = [], n
    for start in reversed(came_from):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = int(start[j])
    return bounds[::-1], int(least[n])


def _copies(rows: DataFrame) -> DataFrame:
    """As many rows as ``copies`` says, numbered in ``copy`` from 0."""
    first, last = F.col("first"), F.col("copies") - 1
    return (rows.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES).cast("long"))))
            .withColumn("copy", F.explode(F.sequence(first, F.least(last, first + COPIES - 1)))).drop("first"))


def pack_batches(docs: DataFrame, length: Column | None = None, max_length: int = MAX_LENGTH,
                 buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, seed: int = 0) -> DataFrame:
    """Assign every document (``doc_id, text``) to a batch whose sequences have nearly its length.

    ``length`` counts a row's tokens; without it, words of ``text`` count.  A
    document longer than ``max_length`` is cut into sequences of that length and
    a last one of what is left.  The histogram of all sequence lengths decides
    the ``buckets`` upper lengths with the least padding in total.  Each bucket's
    sequences are shuffled and fill batches of at most ``batch_tokens`` tokens,
    padding included.  Equal rows are spread evenly over the shuffled order, so they
    meet in one batch only where there are more of them than batches.

    Returns one row per sequence: ``doc_id``, ``start`` (its first token in the
    document), ``n_tokens``, ``bucket_length`` (what it is padded to), ``batch``
    (numbered from 0 in each bucket), ``slot`` (its place in the batch), ``text_hash``
    (``xxhash64`` of the whole text) and ``copies``, the number of equal rows.  A
    document without tokens, or with a null text or length, has one row with
    ``n_tokens`` 0 that is in no batch.  Repeated rows are separate sequences.  An
    empty table gives an empty one.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must have room for the longest sequence")
    n_tokens = F.coalesce(word_count("text") if length is None else length, F.lit(0)).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length).cast("long"))
    row = ["doc_id", "text_hash", "copies"]
    with Scratch(docs.sparkSession) as scratch:
        grouped = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), n_tokens.alias("total"))
                   .groupBy("doc_id", "text_hash", "total").agg(F.count(F.lit(1)).alias("copies")))
        pieces = scratch.cut(
            _copies(grouped).select(*row, "copy", "total", F.explode(starts).alias("start"))
            .select(*row, "copy", "start", F.least(F.col("total") - F.col("start"), F.lit(max_length)).alias("n_tokens")))
        histogram = pieces.filter("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").collect()
        bounds, _ = best_buckets([r[0] for r in histogram], [r[1] for r in histogram], buckets)
        sizes = [sum(r[1] for r in histogram if low < r[0] <= high)
                 for low, high in zip([0, *bounds], bounds, strict=False)]
        bucket, slots = F.lit(None), F.lit(None)
        for bound, size in zip(reversed(bounds), reversed(sizes), strict=True):
            fits = F.col("n_tokens") <= bound
            bucket = F.when(fits, bound).otherwise(bucket)
            slots = F.when(fits, -(-size // SLICE_ROWS)).otherwise(slots)
        turn = evenly(F.xxhash64(F.lit(seed), "doc_id", "text_hash", "start")) + F.col("copy") / F.col("copies")
        batched = (pieces.filter("n_tokens > 0")
                   .withColumns({"bucket_length": bucket.cast("long"), "one": F.lit(1), "turn": turn - F.floor(turn)})
                   .withColumn("slot", F.floor(F.col("turn") * slots)))
        order = ["turn", "doc_id", "text_hash", "start", "copy"]
        placed = running_total(batched, ["bucket_length"], "slot", order, "one", "place")
        per_batch = F.floor(F.lit(batch_tokens) / F.col("bucket_length"))
        found = placed.select("doc_id", "start", "n_tokens", "bucket_length",
                              F.floor((F.col("place") - 1) / per_batch).alias("batch"),
                              F.pmod(F.col("place") - 1, per_batch).cast("int").alias("slot"), "text_hash", "copies")
        empty = pieces.filter("n_tokens = 0").select("doc_id", "start", "n_tokens", *[
            F.lit(None).cast(t).alias(c) for c, t in found.dtypes[3:6]], "text_hash", "copies")
        return scratch.keep(found.union(empty))


def packed_texts(docs: DataFrame, max_length: int = MAX_LENGTH, **options) -> DataFrame:
    """The sequences of :func:`pack_batches`, counted in words, each with its ``text``.

    Columns: ``doc_id, start, n_tokens, bucket_length, batch, slot, text``.  A document's
    sequences, joined in the order of ``start``, give its whole text.
    """
    plan = pack_batches(docs, max_length=max_length, **options)
    texts = pick_rows(docs.select("doc_id", "text"), plan.select("doc_id", "text_hash", "copies").distinct())
    same = plan["doc_id"].eqNullSafe(F.col("doc.doc_id")) & (plan["text_hash"] == F.col("pick.text_hash"))
    whole = (plan["start"] == 0) & (plan["n_tokens"] < max_length)
    words = F.slice(F.regexp_extract_all("doc.text", F.lit(SPACED_WORD), F.lit(0)),
                    (plan["start"] + 1).cast("int"), F.greatest(plan["n_tokens"], F.lit(1)).cast("int"))
    return plan.join(texts, same).select(
        *[plan[c] for c in ("doc_id", "start", "n_tokens", "bucket_length", "batch", "slot")],
        F.when(whole, F.col("doc.text")).otherwise(F.array_join(words, "")).alias("text"))
