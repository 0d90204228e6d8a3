"""Exact nearest vectors by inner product, as a join over Voronoi cells.

Pivots divide all vectors into cells.  A cell's summary, its pivot and the largest
distance from it, bounds the score that any of its vectors can have with a query.
Each query is first solved in its own cell; its worst score there rules out most
other cells, and the query is copied only to those that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlink.session import Scratch

# Sampled vectors that serve as pivots; the Spark driver holds them and a summary of each.
PIVOTS = 64
# Vectors and queries that one task compares: a larger cell is cut into such blocks.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1024
# Scores that a task holds at once.
SCORES = 1 << 21
HIT_SCHEMA = "query_id long, vec_id long, score long"


def scaled(embedding: str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null where the vector can't be used.

    That is a null vector and one with a null, infinite or NaN component.
    """
    usable = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series | list, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return rows


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    a, b = vectors.astype(float), pivots.astype(float)
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _assign(pivots: np.ndarray):
    """The nearest pivot of each vector, and its distance."""
    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            far = _distances(_matrix(vectors, pivots.shape[1]), pivots)
            cell = far.argmin(axis=1)
            yield pd.DataFrame({"cell": cell, "gap": far[np.arange(len(cell)), cell]})
    assign.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(assign, "cell int, gap double")


def _promising_cells(pivots: np.ndarray, gaps: np.ndarray):
    """The other cells in which a query may find a score of at least ``worst``.

    By the Cauchy-Schwarz inequality no vector within ``gap`` of a pivot scores
    more than the pivot does plus ``gap`` times the query's length.
    """
    def cells(vectors: pd.Series, own: pd.Series, worst: pd.Series) -> pd.Series:
        queries = _matrix(vectors, pivots.shape[1]).astype(float)
        most = queries @ pivots.T.astype(float) + np.sqrt((queries**2).sum(1))[:, None] * gaps
        least = worst.astype(float).fillna(-np.inf).to_numpy()[:, None]
        # The margin covers rounding, which may not cost a neighbour.
        good = (most * (1 + 1e-9 * np.sign(most)) + 1e-3 >= least) & (gaps >= 0)
        good[np.arange(len(good)), own] = False
        return pd.Series([np.flatnonzero(row).tolist() for row in good], dtype="object")
    cells.__annotations__ = {"vectors": pd.Series, "own": pd.Series, "worst": pd.Series, "return": pd.Series}
    return F.pandas_udf(cells, "array<int>")


def _solve(k: int, width: int):
    """The ``k`` best vectors of a block for each query of a block."""
    def solve(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("vec_id")
            ids, rows = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"], width)
            asked, wanted = queries["query_id"].to_numpy(), _matrix(queries["vector"], width)
            # Products of doubles are exact, and much faster, while sums stay below 2**53.
            exact = float(np.abs(rows).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * width < 2**53
            rows, wanted = (x.astype(float) if exact else x for x in (rows, wanted))
            step = max(1, SCORES // len(ids))
            for at in range(0, len(asked), step):
                scores = (wanted[at:at + step] @ rows.T).astype(np.int64)
                for query, score in zip(asked[at:at + step], scores, strict=True):
                    # Ids ascend, and the sort keeps their order among equal scores.
                    best = np.argsort(-score, kind="stable")[:k + 1]
                    best = best[ids[best] != query][:k]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("query_id", "vec_id", "score")}, dtype="int64")
    return solve


def _search(queries: DataFrame, vectors: DataFrame, blocks: DataFrame, k: int, width: int) -> DataFrame:
    """Compare queries (``query_id, vector, cell``) with all vectors of their cells, in blocks."""
    def block(key: str, blocks_of: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(blocks_of)).cast("int")

    asked = queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("query_blocks"))
    sizes = blocks.join(asked, "cell")
    left = (queries.join(sizes, "cell").withColumn("query_block", block("query_id", "query_blocks"))
            .withColumn("vector_block", F.explode(F.sequence(F.lit(0), (F.col("vector_blocks") - 1).cast("int")))))
    right = (vectors.join(sizes, "cell").withColumn("vector_block", block("vec_id", "vector_blocks"))
             .withColumn("query_block", F.explode(F.sequence(F.lit(0), (F.col("query_blocks") - 1).cast("int")))))
    keys = ["cell", "query_block", "vector_block"]
    # Renamed as a whole, since both sides may come from the same table.
    left, right = (side.select(*keys, name, "vector").toDF(*keys, name, "vector")
                   for side, name in ((left, "query_id"), (right, "vec_id")))
    return (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInPandas(_solve(k, width), HIT_SCHEMA))


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows for
    which ``is_query`` holds are the queries, compared with every row but their
    own.  Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal scores go
    by the smaller ``vec_id``.  A query has fewer rows if there are fewer vectors.

    Rows with a null id or vector take no part.  An id that is repeated counts
    once, with its smallest vector.  Shorter vectors are filled with zeros.  An
    empty table gives an empty one.
    """
    with Scratch(vectors.sparkSession) as scratch:
        usable = scratch.cut(vectors.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
                             .groupBy("vec_id").agg(F.min("vector").alias("vector")))
        width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
        sample = usable.orderBy(F.xxhash64("vec_id")).limit(pivots).collect()
        centres = _matrix([r["vector"] for r in sample] or [[0]], width)
        placed = scratch.cut(usable.withColumn("place", _assign(centres)("vector")).select("vec_id", "vector", "place.*"))
        cells = scratch.cut(placed.groupBy("cell").agg(
            F.max("gap").alias("gap"), F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("vector_blocks")))
        gaps = np.full(len(centres), -1.0)
        for row in cells.collect():
            gaps[row["cell"]] = row["gap"]

        queries = placed.filter(is_query).select(F.col("vec_id").alias("query_id"), "vector", "cell")
        at_home = scratch.cut(_best(_search(queries, placed, cells, k, width), k))
        worst = at_home.filter(F.col("rank") == k).select("query_id", F.col("score").alias("worst"))
        others = _promising_cells(centres, gaps)("vector", "cell", "worst")
        copied = scratch.cut(queries.join(worst, "query_id", "left")
                             .select("query_id", "vector", F.explode(others).alias("cell")))
        hits = at_home.drop("rank").unionByName(_search(copied, placed, cells, k, width))
        return scratch.keep(_best(hits, k).select("query_id", "rank", "vec_id", "score"))
