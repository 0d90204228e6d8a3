"""Find stretches of text that repeat a few words over and over, and keep one period of each.

A *run* is a stretch of words that equal the words one period before them and that
no neighbouring word extends.  Runs are found with a suffix automaton: the suffixes
of the text up to a word are the nodes on one path of its link tree, and each node
remembers where it last ended.  Appending a word recolours its path, and every
piece of the path that had one colour tells how far back (the period) the longest
suffix of that piece was last seen.  If the suffix is longer than that distance,
the two overlap and form a repetition.  The paths are kept in a link-cut tree, whose
access operation visits each such piece once.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = "struct<start: long, length: long, period: long>"
RESULT = f"n_runs long, longest {RUN}, runs array<{RUN}>, collapsed string"


def _suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Link and length of every state, and the state of each prefix.  State 1 is the root, 0 is none."""
    follow, link, size, prefixes = [{}, {}], [0, 0], [0, 0], []
    last = 1
    for word in words:
        state = len(size)
        follow.append({})
        size.append(size[last] + 1)
        link.append(1)
        at = last
        while at and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at:
            after = follow[at][word]
            if size[after] != size[at] + 1:
                copy = len(size)
                follow.append(follow[after].copy())
                size.append(size[at] + 1)
                link.append(link[after])
                link[after] = copy
                while at and follow[at].get(word) == after:
                    follow[at][word] = copy
                    at = link[at]
                after = copy
            link[state] = after
        prefixes.append(state)
        last = state
    return link, size, prefixes


class _ColouredPaths:
    """Link-cut tree over a fixed forest, whose preferred paths each have one colour.

    Every preferred path is a splay tree ordered by depth.  Its colour is kept at
    the splay tree's root; 0 means that no access has passed yet.
    """

    def __init__(self, parents: list[int]) -> None:
        self.up = parents
        self.left, self.right = [0] * len(parents), [0] * len(parents)
        self.colour = [0] * len(parents)

    def _rotate(self, x: int, parent: int) -> None:
        up, left, right = self.up, self.left, self.right
        above = up[parent]
        if left[parent] == x:
            inner = left[parent] = right[x]
            right[x] = parent
        else:
            inner = right[parent] = left[x]
            left[x] = parent
        if inner:
            up[inner] = parent
        if left[above] == parent:
            left[above] = x
        elif right[above] == parent:
            right[above] = x
        up[parent], up[x] = x, above

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, left, right = self.up, self.left, self.right
        root = x
        while (parent := up[x]) and (left[parent] == x or right[parent] == x):
            root = parent
            above = up[parent]
            if above and (left[above] == parent or right[above] == parent):
                root = above
                same_side = (left[above] == parent) == (left[parent] == x)
                self._rotate(*((parent, above) if same_side else (x, parent)))
                parent = up[x]
            self._rotate(x, parent)
        self.colour[x] = self.colour[root]

    def recolour(self, leaf: int, colour: int) -> list[tuple[int, int]]:
        """Give the path from ``leaf`` to its root a colour.

        Returns the pieces it had before, as their deepest node and their colour.
        """
        pieces, below, node = [], 0, leaf
        while node:
            self._splay(node)
            if self.colour[node]:
                pieces.append((node, self.colour[node]))
            if cut := self.right[node]:
                self.colour[cut] = self.colour[node]
            self.right[node] = below
            below, node = node, self.up[node]
        self._splay(leaf)
        self.colour[leaf] = colour
        return pieces


def _runs_of(words: list[int], min_words: int, min_repeats: int) -> dict[tuple[int, int], int]:
    """The runs of one stretch, as ``(start, period)`` and length."""
    least = _least_overlap(min_words, min_repeats)
    link, size, prefixes = _suffix_automaton(words)
    # Shorter suffixes can't tell of a run, so the tree starts below them.
    paths = _ColouredPaths([up if size[up] >= least else 0 for up in link])
    found = {}
    for place, leaf in enumerate(prefixes, 1):
        for node, seen in paths.recolour(leaf, place):
            period, overlap = place - seen, size[node]
            length = overlap + period
            if length >= min_words and length >= min_repeats * period:
                found[place - length, period] = length
    return found


def _least_overlap(min_words: int, min_repeats: int) -> int:
    """Least number of words by which a run overlaps itself when moved by its period."""
    return -(-min_words * (min_repeats - 1) // min_repeats)


def _repeated_stretches(words: list[bytes], width: int) -> list[tuple[int, int]]:
    """Start and end of the stretches covered by sequences of ``width`` words that occur more than once.

    A run overlaps itself by ``width`` words or more, so it lies within one of them.
    """
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        codes = (codes[:-step] ^ (codes[:-step] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[step:]
        covered += step
    order = np.argsort(codes)
    same = codes[order[1:]] == codes[order[:-1]]
    if not same.any():
        return []
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    first = np.append(True, starts[1:] > starts[:-1] + width)
    last = np.append(first[1:], True)
    return list(zip(starts[first].tolist(), (starts[last] + width).tolist(), strict=True))


def word_runs(words: list[bytes], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """All runs of a text as ``(start, length, period)``, by start and then period."""
    if len(words) < min_words:
        return []
    runs = []
    for start, end in _repeated_stretches(words, _least_overlap(min_words, min_repeats)):
        numbers: dict[bytes, int] = {}
        stretch = [numbers.setdefault(w, len(numbers)) for w in words[start:end]]
        runs += [(start + at, length, period)
                 for (at, period), length in _runs_of(stretch, min_words, min_repeats).items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Find the periodic runs of every text and keep the first period of each.

    Words are runs of characters other than space and ``\\t``-``\\r``.  A run has at
    least ``min_words`` words and ``min_repeats`` (3 or more) of its smallest period.

    Returns the columns of ``docs`` in the struct ``doc``, with

    * ``n_runs`` and ``runs``: start (in words, from 0), length and period, in that order;
    * ``longest``: the run with the most repeats (ties: first start, then shortest period), null without any;
    * ``collapsed``: the words outside runs and in the first period of one, with single spaces between them.

    A null, empty or blank text has no runs and collapses to an empty one.  Repeated
    rows are each returned, and an empty table gives an empty one.  Each text is
    worked on by itself; the tree needs memory only for stretches in which long
    word sequences recur.
    """
    if min_repeats < 3 or min_words < 2:
        raise ValueError("runs need three repeats and two words at least")

    @F.pandas_udf(RESULT)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            runs = word_runs(words, min_words, min_repeats)
            named = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs]
            top = min(named, default=None, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]))
            rows.append((len(runs), top, named, _collapsed(words, runs).decode()))
        return pd.DataFrame(rows, columns=["n_runs", "longest", "runs", "collapsed"])

    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return docs.select(own, found("text").alias("found")).select("doc", "found.*")
