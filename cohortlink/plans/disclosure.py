"""Counts that can be published: small ones are hidden, and can't be worked out from the totals."""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlink.functions import ADMITTED, REJECTED

# Numbers from 1 to this one could let a person be recognised.
SMALL = 4
TOTAL = ("total",)


def _path(near: dict, start, end, banned, price) -> list:
    """The cheapest path of edges from ``start`` to ``end`` that does without ``banned``."""
    open_, cost, came = [(0, 0, start)], {start: 0}, {}
    tick = 0
    while open_:
        spent, _, node = heapq.heappop(open_)
        if node == end:
            break
        if spent > cost[node]:
            continue
        for other, edge in near[node]:
            total = spent + price(edge)
            if edge != banned and total < cost.get(other, float("inf")):
                cost[other], came[other], tick = total, (node, edge), tick + 1
                heapq.heappush(open_, (total, tick, other))
    path = []
    while end != start and end in came:
        end, edge = came[end]
        path.append(edge)
    return path


def hidden_numbers(numbers: dict[tuple, int], small: int = SMALL) -> set[tuple]:
    """Which numbers of a table with totals to hide.

    ``numbers`` maps (line, column) to a number above 0, with ``TOTAL`` as the line or column of a total.

    Lines and columns are nodes, and each hidden number is an edge between its two.  A hidden
    number can be worked out exactly if no ring of hidden numbers goes through it.  So each small
    number that has none gets the cheapest one, and then all that turned out needless are shown again.
    """
    near = defaultdict(list)
    for edge in numbers:
        line, column = ("line", edge[0]), ("column", edge[1])
        near[line].append((column, edge))
        near[column].append((line, edge))
    hidden = {edge for edge, n in numbers.items() if n <= small}
    secret = sorted(hidden, key=repr)

    def ring(edge: tuple, price) -> list:
        return _path(near, ("line", edge[0]), ("column", edge[1]), edge, price)

    for edge in secret:
        hidden.update(ring(edge, lambda e: 0 if e in hidden else numbers[e]))
    for shown in sorted(hidden.difference(secret), key=lambda e: (-numbers[e], repr(e))):
        left = hidden - {shown}
        if all(_closed(near, left, edge) for edge in secret):
            hidden = left
    return hidden


def _closed(near: dict, hidden: set, edge: tuple) -> bool:
    """Whether a ring of hidden numbers goes through ``edge``."""
    start, end = ("line", edge[0]), ("column", edge[1])
    seen, open_ = {start}, [start]
    while open_:
        for other, step in near[open_.pop()]:
            if step in hidden and step != edge and other not in seen:
                if other == end:
                    return True
                seen.add(other)
                open_.append(other)
    return False


def _hide(table: pd.DataFrame) -> pd.DataFrame:
    """The numbers of one cohort, those to hide as null."""
    lines = [TOTAL if whole else (p,) * 2 for p, whole in zip(table["programme"], table["all_programmes"], strict=True)]
    columns = [TOTAL if whole else (bool(p), o) for p, o, whole in zip(
        table["prepared"], table["outcome"], table["all_kinds"], strict=True)]
    places = list(zip(lines, columns, strict=True))
    hidden = hidden_numbers(dict(zip(places, table["n"].tolist(), strict=True)))
    shown = [None if place in hidden else n for place, n in zip(places, table["n"], strict=True)]
    return table[["cohort", "programme", "prepared", "outcome"]].assign(n=pd.array(shown, dtype="Int64"))


def publishable_programme_counts(outcomes: DataFrame) -> DataFrame:
    """Admitted and rejected applications per cohort, programme and preparation, with totals, small numbers hidden.

    A total has nulls in what it sums over.  ``n`` is null where the number is hidden: all from 1 to 4,
    and as many others as it takes that none of those follows from the numbers shown.  Numbers
    that are 0 have no row.

    Applications are counted first; a task then sees the few numbers of one cohort.
    """
    kind = ["prepared", "outcome"]
    rows = outcomes.where(F.col("outcome").isin(ADMITTED, REJECTED) & F.col("programme").isNotNull())
    counts = rows.groupingSets([["cohort", "programme", *kind], ["cohort", "programme"], ["cohort", *kind], ["cohort"]],
                               "cohort", "programme", *kind).agg(
        F.count(F.lit(1)).alias("n"), (F.grouping("programme") == 1).alias("all_programmes"),
        (F.grouping("outcome") == 1).alias("all_kinds"))
    return counts.groupBy("cohort").applyInPandas(
        _hide, "cohort string, programme string, prepared boolean, outcome string, n bigint")
