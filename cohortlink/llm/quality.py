"""A text quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is built from texts labelled good and one from texts
labelled bad.  The difference of a text's two compressed sizes, divided by its
length, says which kind it resembles; a logistic curve fitted on labelled texts
that neither dictionary has seen turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlink.session import Scratch

# Labelled texts of each class that the model is fitted on, half for the dictionary and half for the curve.
SAMPLE_TEXTS = 4000
# A dictionary is trained on pieces of this size, cut from whole texts, and on no more than so many:
# together they bound what the Spark driver holds (2 x 32 MB).
PIECE_BYTES = 128
SAMPLE_PIECES = 262_144
DICTIONARY_BYTES = 112_640
# Texts are compressed in blocks of this size.  A long text would otherwise become its own
# dictionary, and the given one would hardly matter.
BLOCK_BYTES = 2048
LEVEL = 3


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=content, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _build_dictionary(pieces: list[bytes]) -> bytes:
    """A dictionary of what the pieces have in common; empty if they are too few or too much alike."""
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, pieces))))
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b""


def _fit_curve(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression, by Newton's method.

    A small ridge keeps the slope finite where the classes don't overlap.
    """
    rows = np.stack([x, np.ones_like(x)], axis=1)
    ridge = np.diag([1e-3, 1e-6])
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = rows.T @ (weight * (good - p)) - ridge @ curve
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge
        step = np.linalg.solve(bend, slope)
        curve += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(curve[0]), float(curve[1])


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs: both dictionaries, the curve, and the unit of the size difference."""

    good: bytes
    bad: bytes
    unit: float
    slope: float
    intercept: float

    def scorer(self):
        """A function from a text to its score between 0 and 1."""
        good, bad = (_compressor(d) if d else None for d in (self.good, self.bad))

        def score(text: str | None) -> float:
            x = size_difference((text or "").encode(), good, bad) / self.unit if good and bad else 0.0
            return float(1 / (1 + np.exp(-np.clip(self.slope * x + self.intercept, -30, 30))))
        return score


def size_difference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """Compressed bytes that the good dictionary saves against the bad one, per byte of ``text``."""
    blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    return sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks) / max(1, len(text))


def _differences(good: bytes, bad: bytes):
    """The size difference of each whole text, worked out where the texts are."""
    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judges = _compressor(good), _compressor(bad)
        for texts in batches:
            yield pd.Series([size_difference(bytes(t), *judges) for t in texts], dtype="float64")
    return difference


def _pieces(texts: DataFrame, most: int) -> list[bytes]:
    """The whole ``texts`` in pieces, shuffled by a hash; of more than ``most`` pieces, the first.

    Training looks for what is common in stretch after stretch of its input, so each should hold parts of many texts.
    """
    starts = F.sequence(F.lit(1), F.length("content"), F.lit(PIECE_BYTES))
    cut = texts.select("doc_id", "content", F.explode(starts).alias("start")).select(
        "doc_id", "start", F.substring("content", F.col("start"), F.lit(PIECE_BYTES)).alias("piece"))
    drawn = cut.orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(most)
    return [bytes(r["piece"]) for r in drawn.select("piece").collect()]


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS,
                        sample_pieces: int = SAMPLE_PIECES) -> QualityModel:
    """Fit the classifier on ``labels`` (``doc_id, quality`` 0 or 1) and the whole texts they name.

    At most ``sample_texts`` documents of each class are used, chosen by a hash of their id; every
    other one goes into the class's dictionary, the rest into the curve.  A dictionary learns from at most
    ``sample_pieces`` pieces, drawn from all parts of its texts.

    Labels that are null or name no document, and empty texts, teach nothing; repeated labels count
    once, and of several texts with one id the smallest counts.  If a class is missing or has too little
    text to train a dictionary, the model gives every text the share of good labels (0.5 if there are no labels).
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    counts = {0: 0, 1: 0} | {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    picked = None
    for quality in (0, 1):
        few = (known.filter(F.col("quality") == quality).select("doc_id", "quality")
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts))
        picked = few if picked is None else picked.union(few)
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.cut(docs.select("doc_id", "text").filter("text != ''")
                            .join(F.broadcast(picked), "doc_id")  # no more than twice sample_texts rows
                            .groupBy("doc_id", "quality").agg(F.min("text").cast("binary").alias("content")))
        # Ids and classes alone, of a bounded number of texts.
        turn = F.row_number().over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")) % 2
        parts = F.broadcast(texts.select("doc_id", "quality", turn.alias("turn")))
        texts = texts.join(parts, ["doc_id", "quality"])
        bad, good = (_build_dictionary(_pieces(texts.filter((F.col("quality") == q) & (F.col("turn") == 1)), sample_pieces))
                     for q in (0, 1))
        unseen = (texts.filter("turn = 0").select("doc_id", "quality", _differences(good, bad)("content").alias("x"))
                  .orderBy("quality", "doc_id").collect() if good and bad else [])
    x, y = (np.array([r[c] for r in unseen], float) for c in ("x", "quality"))
    if len(set(y)) < 2:
        share = (counts[1] + 0.5) / (sum(counts.values()) + 1)
        return QualityModel(b"", b"", 1.0, 0.0, float(np.log(share / (1 - share))))
    # The sample holds as many texts of either class; the weights restore their true shares.
    share = np.array([counts[0], counts[1]]) / sum(counts.values())
    weight = np.where(y == 1, share[1] / (y == 1).sum(), share[0] / (y == 0).sum()) * len(y)
    unit = float(np.abs(x).mean()) or 1.0
    return QualityModel(good, bad, unit, *_fit_curve(x / unit, y, weight))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The score of each whole text: the estimated probability that it is a good one.

    It depends on the text alone.  Null, empty and blank texts get the score of
    no size difference.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judge = model.scorer()
        for texts in batches:
            yield pd.Series([judge(t) for t in texts], dtype="float64")
    return score(text)
