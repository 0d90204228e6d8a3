"""Find and cut byte strings of a given length that occur more than once in a corpus.

The work of a suffix array, without sorting whole suffixes: suffixes are ordered
only through their first ``length`` bytes, in passes over ever smaller parts of
them, and a group that has one member left is done.  What is still equal after
the last pass is exactly a repeated string.

The most significant digit is an *anchor*: of all strings of a third of ``length``
inside a window of ``length`` bytes, the one with the smallest hash.  Equal
windows have equal anchors at equal places, and neighbouring windows mostly share
theirs, so the first pass handles runs of windows instead of single bytes.  Later
passes split the runs that are still undecided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortlink.session import Scratch

# Windows of undecided runs that the second pass takes together; the third takes them singly.
BLOCK_WINDOWS = 16
# Bytes whose hashes a task holds at once (about ten 8-byte numbers for each).
CHUNK_BYTES = 1 << 20

# Texts are told apart by hash and length.  Copies of a text have the same repeated windows.
TEXT = ["text_key", "n_bytes"]
RUN_SCHEMA = "core long, whole long, text_key long, n_bytes int, anchor int, low int, high int"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _RollingHash:
    """Polynomial hashes, modulo 2**64, of any part of a buffer of up to ``size`` bytes."""

    def __init__(self, seed: int, size: int) -> None:
        rng = np.random.default_rng(seed)
        self.codes = rng.integers(0, 2**64, 256, dtype=np.uint64)
        base = int(rng.integers(0, 2**60)) * 8 + 5
        self.powers, self.inverses = (self._powers(b, size) for b in (base, pow(base, -1, 2**64)))

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        factors = np.full(size + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(self.codes[data] * self.powers[:len(data)], dtype=np.uint64)])

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((sums[end] - sums[start]) * self.inverses[start])


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value (the leftmost of equal ones) in every stretch of ``width``."""
    place = np.uint64((1 << 22) - 1)
    least = (values & ~place) | np.arange(len(values), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & place).astype(np.int64)


def _runs(data: np.ndarray, ends: np.ndarray, length: int, anchors: _RollingHash,
          wholes: _RollingHash) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, in texts that lie end to end in ``data``.

    Returns each run's first window, number of windows and anchor position, the
    hash of the anchor, and the hash of all that the run covers.
    """
    sums, size = anchors.sums(data), -(-length // 3)
    at = np.arange(len(data) - size + 1)
    values = anchors.of(sums, at, at + size)
    anchor = _sliding_argmin(values, length - size + 1)
    inside = np.ones(len(anchor), bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1):end] = False
    windows = np.flatnonzero(inside)
    starts = np.ones(len(windows), bool)
    starts[1:] = (anchor[windows[1:]] != anchor[windows[:-1]]) | (windows[1:] != windows[:-1] + 1)
    first = np.flatnonzero(starts)
    count = np.diff(np.append(first, len(windows)))
    begin = windows[first]
    anchor = anchor[begin]
    whole = wholes.of(wholes.sums(data), begin, begin + count - 1 + length)
    return begin, count, anchor, values[anchor], _mix(whole + _mix((anchor - begin).astype(np.uint64)))


def _run_rows(length: int):
    """Map batches of ``text_key, n_bytes, bytes`` to the runs of all their windows."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        room = max(CHUNK_BYTES, 4 * length)
        anchors, wholes = _RollingHash(1, room), _RollingHash(2, room)

        def hashed(pieces: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
            ends = np.cumsum([len(p[3]) for p in pieces])
            data = np.frombuffer(b"".join(p[3] for p in pieces), np.uint8)
            begin, count, anchor, core, whole = _runs(data, ends, length, anchors, wholes)
            piece = np.searchsorted(ends, begin, side="right")
            key, size, offset = (np.array([p[i] for p in pieces])[piece] for i in range(3))
            shift = offset - np.concatenate([[0], ends[:-1]])[piece]
            return pd.DataFrame({"core": core.view(np.int64), "whole": whole.view(np.int64), "text_key": key,
                                 "n_bytes": size, "anchor": anchor + shift,
                                 "low": anchor - begin - count + 1, "high": anchor - begin})

        for batch in batches:
            waiting, size = [], 0
            for key, n_bytes, text in zip(batch["text_key"], batch["n_bytes"], batch["bytes"], strict=True):
                # A long text goes in pieces that overlap, so that each window lies whole in one of them.
                for at in range(0, n_bytes - length + 1, room - length + 1):
                    piece = text[at:at + room]
                    if size + len(piece) > room:
                        yield hashed(waiting)
                        waiting, size = [], 0
                    waiting.append((key, n_bytes, at, piece))
                    size += len(piece)
            if waiting:
                yield hashed(waiting)
    return rows


def _settle(runs: DataFrame, length: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """One pass: the spans of repeated runs, and the runs that are still undecided.

    ``core`` hashes bytes that every window of a run contains, so a run whose
    core is nowhere else has no repeated window.  ``whole`` hashes all that the
    run covers, so runs that share it are repeated from end to end.  If a core
    comes with several wholes, one run of each goes on to the next pass, where
    its windows meet those of the others.
    """
    # Aggregates are written first: Spark splits a frequent key only in a join of two plain shuffles.
    cores = scratch.cut(runs.groupBy("core").agg(
        F.count(F.lit(1)).alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
        .filter("n > 1").select("core", (F.col("a") == F.col("b")).alias("alike")))
    shared = scratch.cut(runs.join(cores, "core"))
    place = F.struct(*TEXT, "anchor", "low", "high")
    kinds = scratch.cut(shared.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.first("alike").alias("alike"), F.min(place).alias("place")))
    repeated = shared.join(kinds.filter("n > 1").select("core", "whole"), ["core", "whole"])
    spans = repeated.select(*TEXT, (F.col("anchor") - F.col("high")).alias("start"),
                            (F.col("anchor") - F.col("low") + length).alias("end"))
    return spans, kinds.filter("not alike").select(F.col("core").alias("parent"), "place.*")


def _split(runs: DataFrame, windows: int, length: int) -> DataFrame:
    """Cut runs (with the ``bytes`` they cover) into blocks of ``windows`` windows.

    Blocks are counted from the anchor, so that equal windows fall into equal blocks.
    """
    def part(start: Column, size: Column) -> Column:
        return F.substr("bytes", (start + 1).cast("int"), size.cast("int"))

    width = F.lit(windows)
    block = F.explode(F.sequence(F.floor(F.col("low") / width), F.floor(F.col("high") / width)))
    cut = runs.withColumn("block", block).withColumns({
        "from": F.greatest("low", F.col("block") * width),
        "to": F.least("high", F.col("block") * width + width - 1)})
    return cut.select(
        F.xxhash64("parent", "block", part(F.col("high") - F.col("block") * width,
                                           F.lit(length - windows + 1))).alias("core"),
        F.xxhash64("from", "to", part(F.col("high") - F.col("to"),
                                      F.col("to") - F.col("from") + length)).alias("whole"),
        *TEXT, "anchor", F.col("from").cast("int").alias("low"), F.col("to").cast("int").alias("high"))


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"text_key": F.xxhash64(text), "n_bytes": F.octet_length(text),
                             "bytes": text.cast("binary")})


def repeated_spans(docs: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Where ``length``-byte strings lie that start anywhere else too.

    Returns ``text_key, n_bytes, start, end``: spans of bytes in every text with
    that hash and size.  Spans of a text may overlap.
    """
    texts = _texts(docs.select("text")).select(*TEXT, "bytes").filter(F.col("n_bytes") >= length)
    first = scratch.cut(texts.mapInPandas(_run_rows(length), RUN_SCHEMA))
    found, undecided = _settle(first, length, scratch)

    covered = F.substr("bytes", F.col("anchor") - F.col("high") + 1, F.col("high") - F.col("low") + length)
    context = scratch.cut(texts.join(undecided, TEXT).select(
        "parent", *TEXT, "anchor", "low", "high", covered.alias("bytes")))
    second = scratch.cut(_split(context, BLOCK_WINDOWS, length))
    more, undecided = _settle(second, length, scratch)

    inner = undecided.select("parent", *TEXT, "anchor", F.col("low").alias("from"), F.col("high").alias("to"))
    within = (F.col("from") >= F.col("low")) & (F.col("to") <= F.col("high"))
    smaller = F.substr("bytes", F.col("high") - F.col("to") + 1, F.col("to") - F.col("from") + length)
    narrowed = context.drop("parent").join(inner, [*TEXT, "anchor"]).filter(within).select(
        "parent", *TEXT, "anchor", F.col("from").alias("low"), F.col("to").alias("high"), smaller.alias("bytes"))
    last, _ = _settle(scratch.cut(_split(narrowed, 1, length)), length, scratch)
    return found.unionByName(more).unionByName(last)


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    gap = starts[1:] > ends[:-1]
    return starts[np.append(True, gap)], ends[np.append(gap, True)]


def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, start, end in zip(texts, starts, ends, strict=True):
        if start is None or not len(start):
            rows.append((0, 0, text))
            continue
        a, b = _merged(np.asarray(start, np.int64), np.asarray(end, np.int64))
        edges = zip([0, *b.tolist()], [*a.tolist(), len(text)], strict=True)
        rows.append((int((b - a).sum()), len(a), b"".join(text[i:j] for i, j in edges)))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut from every text each byte that a repeated string of ``length`` bytes covers.

    A string is repeated if it starts at any other place of the corpus, in the
    same text or another; strings don't run from one text into the next.  All are
    judged on the texts as given, so no occurrence is spared.

    Returns the columns of ``docs`` in the struct ``doc``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (separate cuts) and ``kept``, the remaining bytes.  A cut may fall
    inside a character of several bytes.  Null counts as empty; texts shorter than
    ``length`` stay whole; repeated rows and copies lose all their text if it is
    long enough.  An empty table gives an empty one.
    """
    with Scratch(docs.sparkSession) as scratch:
        spans = scratch.keep(repeated_spans(docs, length, scratch).groupBy(*TEXT)
                             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    rows = _texts(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")).drop("text")
    cut = F.pandas_udf(_cut, "n_removed long, n_spans long, kept binary")("bytes", "spans.start", "spans.end")
    return (rows.join(spans, TEXT, "left").select("doc", "n_bytes", cut.alias("cut"))
            .select("doc", F.col("n_bytes").cast("long").alias("n_bytes"), "cut.*"))


@F.pandas_udf(StringType())
def readable(kept: pd.Series) -> pd.Series:
    """Bytes as text, without the rest of characters that a cut has split."""
    return pd.Series([k.decode("utf-8", "ignore") for k in kept], dtype="object")


def drop_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with repeated strings of ``length`` bytes cut from ``text``; other columns stay.

    Characters that a cut splits are left out.  A null text becomes an empty one,
    and a text that was repeated as a whole stays as an empty row.
    """
    return cut_repeats(docs, length).select(
        *[readable("kept").alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
