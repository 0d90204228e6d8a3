"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlink.session import Scratch


def _large_star(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour.

    Here and below, the smallest neighbours are written before they are joined to the links.
    Spark can then split the join for a node with very many links, or send them to all tasks.
    """
    both = links.select("child", "parent").union(links.select("parent", "child")).toDF("node", "near")
    least = scratch.cut(both.groupBy("node").agg(F.min("near").alias("near_least")))
    return (both.filter("near > node").join(least, "node")
            .select(F.col("near").alias("child"),
                    F.least("node", "near_least").alias("parent")))


def _small_star(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = scratch.cut(links.groupBy("child").agg(F.min("parent").alias("least")))
    moved = (links.join(least, "child").filter("parent > least")
             .select(F.col("parent").alias("child"), F.col("least").alias("parent")))
    return moved.union(least.select("child", F.col("least").alias("parent"))).distinct()


def _state(links: DataFrame) -> tuple:
    """What tells one set of links from another: their number and a sum of their hashes."""
    return tuple(links.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every linked node, named after the component's smallest node.

    ``links`` holds two columns of one ordered type; direction, repeats and
    links of a node to itself don't matter, and a link with a null end is left
    out.  Returns ``node, component`` for each node that has a link to another
    one; an empty table gives an empty one.

    Every pass is made of aggregates and joins on single links, so a node with
    very many links needs no task that holds them all, and the number of passes
    grows with the logarithm of the longest chain.
    """
    a, b = (F.col(c) for c in links.columns)
    links = scratch.cut(links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
                        .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = _state(links)
    while True:
        links = scratch.cut(_small_star(scratch.cut(_large_star(links, scratch)), scratch))
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
                links.select("parent", "parent").distinct())
