"""Mix documents of several sources to target shares, by weighted fair queueing.

Documents of a source queue in shuffled order.  Each gets a virtual finish time:
the words of its source up to and with it, divided by the source's target.  All
sources then reach their target at time 1, and reading the queues in the order of
finish times keeps the shares right at every point of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlink.llm.ordering import SLICE_ROWS, evenly, pick_rows, running_total, word_count
from cohortlink.session import Scratch

WEIGHTS = (5, 2, 1)
# Words of the mix per word of the corpus, and how often a document may be taken.
BUDGET_SHARE = 1.5
MOST_COPIES = 2


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source of ``sized`` (``source, size``).

    Sources in the order of their code points, null last, get ``weights`` in
    turn.  They share ``budget_share`` of all words by weight, but none gets more
    than ``most_copies`` times its own; what it can't use goes to the others by
    weight.  That fixes one level, words per weight, at which all words are given
    out.  Sources are filled in the order in which they reach their limit, and
    the level is the highest that any step of this needs.

    Returns ``source, source_no, source_size, rows, target``.  A source without
    words has target 0.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    level = ((F.sum("source_size").over(everything) * budget_share
              - F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
            .withColumns({"weight": weight, "limit": F.col("source_size") * most_copies})
            .withColumn("level", level)
            .select("source", "source_no", "source_size", "rows",
                    F.least(F.col("limit").cast("double"),
                            F.col("weight") * F.max("level").over(everything)).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often each document of ``docs`` (``doc_id, source, text``) enters the mix.

    Returns ``doc_id, size`` (words), ``source_size``, ``target`` (of the source),
    ``taken`` (words in the mix, a repeated document counting each time),
    ``source``, ``text_hash``, ``copies`` (equal rows of ``docs``) and ``finish``,
    the finish times of its places in the mix.

    Every source goes through its queue again, in the same order, until its
    target is reached.  Queues are merged by finish time and cut at the total of
    the targets.  Each source ends within about one document of its target.  The
    order depends on ``seed``, ids and texts alone, so reruns agree.

    Rows equal in id, source and text are one document.  Documents without words
    are returned with nothing taken; a null source is a source.  An empty table
    gives an empty one.
    """
    with Scratch(docs.sparkSession) as scratch:
        sized = scratch.cut(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                                        word_count("text").alias("size"))
                            .groupBy("doc_id", "source", "text_hash", "size")
                            .agg(F.count(F.lit(1)).alias("copies")))
        targets = scratch.cut(source_targets(sized, weights, budget_share, most_copies))
        of_source = targets.withColumnRenamed("source", "of_source")
        queued = scratch.cut(
            sized.join(of_source, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
            .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
            .withColumn("slot", F.floor(evenly(F.col("turn")) * F.ceil(F.col("rows") / SLICE_ROWS))))
        order = ["turn", "doc_id", "text_hash"]
        places = running_total(queued.filter("size > 0 and target > 0"), ["source_no"], "slot", order, "size", "upto")
        places = places.select(
            "source_no", *order, "size", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1))).alias("round"),
            "upto", "source_size", "target").withColumn(
            "finish", (F.col("round") * F.col("source_size") + F.col("upto")) / F.col("target"))
        total = targets.agg(F.sum("target").alias("budget"),
                            F.greatest(F.lit(1), F.ceil(F.sum("rows") / SLICE_ROWS)).alias("slots"))
        # One row of totals, whatever the size of the corpus.
        places = scratch.cut(places.crossJoin(F.broadcast(total))
                             .withColumn("slot", F.floor(F.col("finish") * F.col("slots"))))
        taken = (running_total(places, [], "slot", ["finish", "source_no", *order], "size", "mixed")
                 .filter("mixed <= budget").groupBy("source_no", "doc_id", "text_hash")
                 .agg(F.sort_array(F.collect_list("finish")).alias("finish")))  # at most most_copies numbers
        same = (queued["doc_id"].eqNullSafe(taken["doc_id"]) & (queued["source_no"] == taken["source_no"])
                & (queued["text_hash"] == taken["text_hash"]))
        return scratch.keep(queued.join(taken, same, "left").select(
            queued["doc_id"], "size", "source_size", "target",
            (F.col("size") * F.coalesce(F.size("finish"), F.lit(0))).alias("taken"),
            "source", queued["text_hash"], "copies", F.coalesce("finish", F.array().cast("array<double>")).alias("finish")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` in mixed order, as often as :func:`mix_sources` takes them.

    Columns stay as they are.  Documents without words aren't part of a mix.
    """
    taken = mix_sources(docs, **options).filter("taken > 0").select("doc_id", "text_hash", "source", "copies", "finish")
    merged = taken.groupBy("doc_id", "text_hash").agg(
        F.sum("copies").alias("copies"), F.flatten(F.collect_list("finish")).alias("finish"))
    return (pick_rows(docs, merged).select("doc", F.explode("pick.finish").alias("finish"))
            .orderBy("finish", "doc.doc_id").select("doc.*"))
