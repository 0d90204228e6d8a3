"""Extract the main text of web pages with a graphical model over their element trees.

Every block element and every text of a page is a node that either holds main text or
doesn't.  Weights of what a node looks like (its tag, names and text) speak for one
or the other, and so do weights that tie it to the element around it.  Sum-product
message passing, from the texts up to the root and back, combines them all into each
node's probability.  The weights are fitted on pages whose main text is known.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlink.llm.dom import Tree, read_page

STEPS = 400
STEP_SIZE = 0.1
# Pull towards zero, which keeps the weights of rare traits small.
RIDGE = 0.01
# A text cut off after this many characters still counts as the line that it begins.
LEAST_BEGINNING = 40
# HTML characters whose trees a task holds at once (more for a single larger page).
PAGE_CHARS = 4 << 20


class Forest:
    """The trees of many pages as arrays, with their nodes grouped by depth."""

    def __init__(self, trees: Sequence[Tree], traits: dict[str, int]) -> None:
        parents, depth = [], []
        at, trait = [], []
        for tree in trees:
            first = len(parents)
            for parent, own in zip(tree.parent, tree.traits, strict=True):
                for name in own:
                    if (number := traits.get(name)) is not None:
                        at.append(len(parents))
                        trait.append(number)
                depth.append(0 if parent < 0 else depth[first + parent] + 1)
                parents.append(-1 if parent < 0 else first + parent)
        self.parent = np.array(parents, np.int64)
        self.leaf = np.array([int(t != "") for tree in trees for t in tree.text], np.int64)
        self.at, self.trait = np.array(at, np.int64), np.array(trait, np.int64)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1]) if depth else []

    def marginals(self, weights: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability of being main text, and how often each tie is expected.

        ``ties`` are the log potentials by kind of node (element or text), state of
        the element around it and own state.
        """
        n = len(self.parent)
        up = np.zeros((n, 2))
        up[:, 1] = np.bincount(self.at, weights[self.trait], n)
        told = np.zeros((n, 2))
        for level in self.levels[:0:-1]:
            told[level] = np.logaddexp.reduce(ties[self.leaf[level]] + up[level][:, None, :], axis=2)
            np.add.at(up, self.parent[level], told[level])
        belief, expected = up.copy(), np.zeros_like(ties)
        for level in self.levels[1:]:
            around = belief[self.parent[level]] - told[level]
            joint = around[:, :, None] + ties[self.leaf[level]] + up[level][:, None, :]
            belief[level] = np.logaddexp.reduce(joint, axis=1)
            joint = np.exp(joint - np.logaddexp.reduce(belief[level], axis=1)[:, None, None])
            np.add.at(expected, self.leaf[level], joint)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), expected


@dataclass(frozen=True)
class ExtractionModel:
    """Numbers of the known traits, their weights, and the ties between nodes."""

    traits: dict[str, int]
    weights: np.ndarray
    ties: np.ndarray

    def main_texts(self, pages: Sequence[str | None]) -> list[str]:
        """The main text of each page: its blocks in page order, a line each."""
        trees = [read_page(page) for page in pages]
        shares, _ = Forest(trees, self.traits).marginals(self.weights, self.ties)
        texts, first = [], 0
        for tree in trees:
            own = shares[first:first + len(tree.text)]
            texts.append("\n".join(t for t, share in zip(tree.text, own, strict=True) if t and share >= 0.5))
            first += len(tree.text)
        return texts


def _labels(tree: Tree, main_text: str) -> np.ndarray:
    """Which nodes are main text: texts that are lines of it, and elements that hold any such."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    labels = np.zeros(len(tree.text), np.int64)
    for node in range(len(tree.text) - 1, -1, -1):
        text = tree.text[node]
        if text in lines or (len(text) >= LEAST_BEGINNING and any(line.startswith(text) for line in lines)):
            labels[node] = text != ""
        if labels[node] and tree.parent[node] >= 0:
            labels[tree.parent[node]] = 1
    return labels


def train_extraction_model(examples: Iterable[tuple[str, str]]) -> ExtractionModel:
    """Fit the model to pages, given as HTML and main text, by the likelihood of their labels.

    A page that holds nothing of its main text teaches nothing.
    """
    trees, labels = [], []
    for html, text in examples:
        tree = read_page(html)
        state = _labels(tree, text or "")
        if state.any():
            trees.append(tree)
            labels.append(state)
    traits = {name: i for i, name in enumerate(sorted({t for tree in trees for own in tree.traits for t in own}))}
    forest, state = Forest(trees, traits), np.concatenate([np.zeros(0, np.int64), *labels])
    inner = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, (forest.leaf[inner], state[forest.parent[inner]], state[inner]), 1)
    seen_traits = np.bincount(forest.trait, state[forest.at], len(traits))
    values = np.zeros(len(traits) + seen.size)
    speed, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):  # Adam
        weights, ties = values[:len(traits)], values[len(traits):].reshape(seen.shape)
        shares, expected = forest.marginals(weights, ties)
        missing = seen_traits - np.bincount(forest.trait, shares[forest.at], len(traits))
        slope = np.concatenate([missing, (seen - expected).ravel()]) - RIDGE * values
        speed, spread = 0.9 * speed + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        values = values + STEP_SIZE * speed / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return ExtractionModel(traits, values[:len(traits)], values[len(traits):].reshape(seen.shape))


def main_text(model: ExtractionModel, html: str = "html") -> Column:
    """The main text of every page in column ``html``, from the whole page.

    A line for each block, with single spaces inside.  Null, empty and blank pages, and
    pages without main text, give an empty text.  A page's text depends on that page
    alone, so repeated rows get equal ones.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            texts, waiting, size = [], [], 0
            for page in pages:
                waiting.append(page)
                size += len(page or "")
                if size >= PAGE_CHARS:
                    texts += model.main_texts(waiting)
                    waiting, size = [], 0
            yield pd.Series(texts + model.main_texts(waiting), dtype="object")
    return extract(html)
