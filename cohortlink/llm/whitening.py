"""Whiten vectors along their leading principal components.

The components come from Chebyshev-filtered subspace iteration.  A block of vectors Q
is multiplied with the covariance matrix again and again, and a Chebyshev polynomial
combines the products so that all directions but the leading ones die away.  One
multiplication is one pass over the table, in which each task adds up its rows' share of
``XᵀXQ``; the covariance matrix itself is never built.  After each filter the block is made
orthogonal and turned towards the eigenvectors that it contains (Rayleigh-Ritz), until what
is left of ``VQ - QE`` certifies them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlink.session import Scratch

# Passes per filter.
DEGREE = 10
# Directions carried along for each component asked for; more of them make the others die away faster.
SPARE = 6
# Largest remainder of an eigenvector, as a share of the largest eigenvalue.
CERTIFIED = 1e-13
# Components with a smaller share of the largest eigenvalue have no variance but rounding errors.
NO_VARIANCE = 1e-10
LONG_LIMIT = 2.0**63 * (1 - 1e-9)


def _total(fit: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all blocks of the rows of ``fit``; its shape doesn't depend on the rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [part(b.column(0).flatten().to_numpy().reshape(-1, width)) for b in batches if b.num_rows]
        if sums:
            values = np.sum(sums, axis=0, dtype=np.float64).ravel()
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    rows = fit.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    shape = part(np.zeros((1, width), np.int64)).shape
    total = np.zeros(int(np.prod(shape)))
    for place, value in rows:
        total[place] = value
    return total.reshape(shape)


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray,
              low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix, times ``block``, that damps eigenvalues from ``low`` to ``high``.

    ``times`` multiplies with the matrix and ``product`` is the first such product.  The
    polynomial is scaled to be 1 at ``top``, so that nothing overflows.
    """
    centre, half = (low + high) / 2, max((high - low) / 2, 1e-9 * top)
    first = scale = half / (top - centre)
    before, now = block, (product - centre * block) * (scale / half)
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, 2 * after / half * (times(now) - centre * now) - scale * after * before
        scale = after
    return now


def leading_components(times: Callable[[np.ndarray], np.ndarray], width: int,
                       k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``k`` largest eigenvalues of a covariance matrix and their eigenvectors, as columns.

    ``times`` multiplies a block of vectors with the matrix.  The third value is the
    largest difference between the covariance of whitened vectors and the identity.
    """
    rng = np.random.default_rng(0)
    size = min(width, k * (1 + SPARE))
    block, low, worst = rng.normal(size=(width, size)), None, np.inf
    while True:
        block, _ = np.linalg.qr(block)
        product = times(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        rest = np.linalg.norm(product - block * values, axis=0)
        if low is None:
            # No eigenvalue lies much further below those of a random block than its remainder.
            low = max(0.0, values[-1] - np.linalg.norm(product - block * values, 2))
        before, worst = worst, rest[:k].max()
        if size == width or worst <= CERTIFIED * values[0]:
            break
        if worst > before / 10:
            # Eigenvalues lie too close together for this block.
            more = min(width - size, size)
            size += more
            extra = rng.normal(size=(width, more))
            block = np.hstack([_filtered(times, block, product, low, values[-1], values[0]), extra])
        else:
            block = _filtered(times, block, product, low, values[-1], values[0])
    kept = values[:k] > max(NO_VARIANCE * values[0], 0.0)
    values, block, product = values[:k][kept], block[:, :k][:, kept], product[:, :k][:, kept]
    whitened = block.T @ product / np.sqrt(np.outer(values, values))
    return values, block, float(np.abs(whitened - np.eye(len(values))).max(initial=0.0))


def whiten(vectors: DataFrame, k: int = 4) -> DataFrame:
    """Project vectors on their ``k`` leading principal components, each scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers.  The components are fitted on the
    distinct vectors.  Returns a row for each vector and component:

    * ``vec_id`` and ``component``, from 1 by falling variance;
    * ``n``: how many distinct vectors there are;
    * ``deviation``: squared distance of ``n`` times the vector from the sum of all distinct ones,
      exact; null where a long can't hold it;
    * ``whitened``: the centred vector's length along the component, in standard deviations;
    * ``explained``: the component's share of the whole variance;
    * ``identity_error``: largest difference between the covariance of the whitened vectors and the identity.

    Null and empty vectors take no part, nor do vectors of another length than most (of equally
    frequent lengths the longer counts).  Directions without variance are no components, so an
    empty table and one with a single distinct vector give an empty result.  Repeated
    rows are each returned.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    size = F.size("vector")
    common = (vectors.filter(size > 0).groupBy(size.alias("width")).count()
              .orderBy(F.desc("count"), F.desc("width")).first())
    width = common["width"] if common else 0
    rows = vectors.filter(size == width).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    n, sums, values, axes, error, trace = 0, np.zeros(width), np.zeros(0), np.zeros((width, 0)), 0.0, 1.0
    if width:
        with Scratch(spark) as scratch:
            fit = scratch.cut(rows.select("vector").distinct())
            n = fit.count()
            sums = _total(fit, width, lambda x: x.sum(axis=0))
            mean = sums / n
            trace = float(_total(fit, width, lambda x: ((x - mean)**2).sum(axis=0)).sum()) / n

            def times(block: np.ndarray) -> np.ndarray:
                return _total(fit, width, lambda x: (x - mean).T @ ((x - mean) @ block)) / n

            if trace > 0:
                values, axes, error = leading_components(times, width, k)
    scaled_axes, sums = axes / np.sqrt(values), sums.astype(np.int64)

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch.tolist(), np.int64).reshape(-1, width)
            apart = n * x - sums
            fits = (apart.astype(float)**2).sum(axis=1) < LONG_LIMIT
            deviation = pd.array((apart**2).sum(axis=1), "Int64")
            deviation[~fits] = pd.NA
            yield pd.DataFrame({"deviation": deviation, "whitened": list((x - sums / max(n, 1)) @ scaled_axes)})

    shares = F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>")
    return (rows.select("vec_id", projected("vector").alias("p"))
            .select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
