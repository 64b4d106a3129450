"""Quality rules: fixed limits, then gradient-boosted trees over document statistics.

The trees are grown here, on a bounded sample of labelled documents, for the logistic loss. More symbols,
repeats or shouting never raise a document's score: splits that would break this are not made. For scoring,
all trees lie flattened in numpy arrays that a whole batch of documents walks down together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from oreline.llm.statistics import COUNTS, FEATURES, describe, labelled_sample
from oreline.llm.text import slices

#: Features whose growth may only lower the score.
FALLING = frozenset({"symbol_share", "duplicate_line_share", "repeat_share", "bar_share", "exclamation_share", "sign_ending_share"})
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
SAMPLE, TREES, DEPTH, RATE, BINS, LEAST, RIDGE = 20_000, 40, 3, 0.3, 64, 10, 1.0


@dataclass
class Forest:
    """Nodes of all trees: feature (-1 in leaves), threshold, first child (the second follows), value."""

    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    child: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    base: float = 0.0

    def add(self, n: int = 1) -> int:
        for column, start in ((self.feature, -1), (self.threshold, 0.0), (self.child, 0), (self.value, 0.0)):
            column.extend([start] * n)
        return len(self.feature) - n

    def score(self, x: np.ndarray, roots: list[int] | None = None) -> np.ndarray:
        """Log-odds of good quality for each row."""
        feature, threshold = np.array(self.feature, int), np.array(self.threshold)
        child, value, rows = np.array(self.child, int), np.array(self.value), np.arange(len(x))
        out = np.full(len(x), self.base if roots is None else 0.0)
        for root in self.roots if roots is None else roots:
            node = np.full(len(x), root)
            for _ in range(DEPTH):
                inner = feature[node] >= 0
                right = x[rows, np.maximum(feature[node], 0)] > threshold[node]
                node = np.where(inner, child[node] + right, node)
            out += value[node]
        return out


def _grow(forest: Forest, node: int, codes: np.ndarray, cuts: list[np.ndarray], g: np.ndarray, h: np.ndarray,
          depth: int, low: float, high: float) -> None:
    """Split a node where it lowers the loss most, keeping leaf values within ``low`` and ``high``."""
    forest.value[node] = RATE * float(np.clip(-g.sum() / (h.sum() + RIDGE), low, high))
    best = (1e-6, 0, 0, 0.0, 0.0)
    for k in range(codes.shape[1] if depth else 0):
        n = np.cumsum(np.bincount(codes[:, k], minlength=BINS))[:-1]
        gl = np.cumsum(np.bincount(codes[:, k], g, BINS))[:-1]
        hl = np.cumsum(np.bincount(codes[:, k], h, BINS))[:-1]
        gr, hr = g.sum() - gl, h.sum() - hl
        gain = gl**2 / (hl + RIDGE) + gr**2 / (hr + RIDGE) - g.sum()**2 / (h.sum() + RIDGE)
        left, right = np.clip(-gl / (hl + RIDGE), low, high), np.clip(-gr / (hr + RIDGE), low, high)
        allowed = (n >= LEAST) & (len(g) - n >= LEAST)
        if FEATURES[k] in FALLING:
            allowed &= right <= left
        gain = np.where(allowed, gain, 0)
        at = int(np.argmax(gain))
        if gain[at] > best[0]:
            best = (float(gain[at]), k, at, float(left[at]), float(right[at]))
    if best[0] <= 1e-6:
        return
    _, k, at, left, right = best
    first = forest.add(2)
    forest.feature[node], forest.threshold[node], forest.child[node] = k, float(cuts[k][at]), first
    middle = (left + right) / 2
    limits = ((middle, high), (low, middle)) if FEATURES[k] in FALLING else ((low, high), (low, high))
    for side, (lo, hi) in enumerate(limits):
        rows = (codes[:, k] > at) == bool(side)
        _grow(forest, first + side, codes[rows], cuts, g[rows], h[rows], depth - 1, lo, hi)


def fit(x: np.ndarray, y: np.ndarray) -> Forest:
    """Boosted trees for labels 0 and 1. Without rows of both labels every document scores as good."""
    forest = Forest()
    if not len(y) or y.min() == y.max():
        forest.base = 1.0
        return forest
    cuts = []
    for k in range(x.shape[1]):
        found = np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
        cuts.append(np.append(found, np.full(BINS - 1 - len(found), np.inf)))
    codes = np.column_stack([np.searchsorted(c, x[:, k], side="left") for k, c in enumerate(cuts)])
    forest.base = float(np.log(y.mean() / (1 - y.mean())))
    total = np.full(len(y), forest.base)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        root = forest.add()
        _grow(forest, root, codes, cuts, p - y, p * (1 - p), DEPTH, -np.inf, np.inf)
        forest.roots.append(root)
        total += forest.score(x, [root])
    return forest


def apply_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
                text_column: str = "text", sample: int = SAMPLE,
                examples: DataFrame | None = None) -> DataFrame:
    """Add document counts, ``base_failed`` and ``kept`` to the documents, which all stay.

    A document fails the fixed limits with fewer than 20 words, or with over 30 % of its words in windows
    of eight words that it repeats; of the others the trees keep those more likely good than not. A null
    text counts as empty. Columns of ``docs`` with the name of a result are replaced. The trees learn from
    at most ``sample`` labelled documents, however large the tables,
    whose texts ``examples`` holds if ``docs`` does not.
    """
    forest = fit(*labelled_sample(docs if examples is None else examples, labels, label, id_column, text_column, sample))
    results = [*COUNTS, "base_failed", "kept"]
    kept = [f for f in docs.schema.fields if f.name not in results]
    names = [f.name for f in kept]
    added = [T.StructField(n, T.LongType()) for n in COUNTS] + [T.StructField(n, T.BooleanType()) for n in results[-2:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                counts, x = describe(part.column(text_column))
                n, repeated = counts["n_words"], counts["n_repeat_words"]
                failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)
                values = [*counts.values(), failed, ~failed & (forest.score(x) >= 0)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in names] + [pa.array(v) for v in values], names + results)

    return docs.mapInArrow(run, T.StructType(kept + added))
