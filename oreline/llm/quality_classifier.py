"""Quality classifier: regularised quadratic discriminant over transformed document statistics.

Each class has a mean and a covariance that is shrunk towards the variances of all labelled documents. A
document's score comes from the difference of its two Gaussian log-densities, whose Mahalanobis distances
use Cholesky factors computed once; a logistic curve turns the difference into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from oreline.llm.statistics import FEATURES, describe, labelled_sample
from oreline.llm.text import slices

SAMPLE, SHRINKAGE = 20_000, 0.1
#: Statistics that grow without bound; the others are shares, whose square roots are used.
LOGARITHMIC = np.isin(FEATURES, ("words", "mean_word_length", "words_per_line"))


def transform(x: np.ndarray) -> np.ndarray:
    """Bring skewed statistics closer to a normal distribution."""
    return np.where(LOGARITHMIC, np.log1p(x), np.sqrt(np.minimum(x, 4)))


@dataclass
class Discriminant:
    """Per class (0, 1) the mean, the inverse Cholesky factor and half the log-determinant."""

    means: np.ndarray
    factors: np.ndarray
    halves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log-density under class 1 less that under class 0, pulled in at large values."""
        z = transform(x)
        logs = [-0.5 * (((z - m) @ f.T) ** 2).sum(axis=1) - h for m, f, h in zip(self.means, self.factors, self.halves)]
        return np.arcsinh(logs[1] - logs[0])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(x) + self.offset, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit on labels 0 and 1; None without at least two rows of each."""
    if min((y == 0).sum(), (y == 1).sum()) < 2:
        return None
    z = transform(x)
    common = np.diag(z.var(axis=0) + 1e-4)
    means, factors, halves = [], [], []
    for c in (0, 1):
        rows = z[y == c]
        factor = np.linalg.cholesky((1 - shrinkage) * np.cov(rows.T) + shrinkage * common)
        means.append(rows.mean(axis=0))
        factors.append(np.linalg.inv(factor))
        halves.append(np.log(np.diag(factor)).sum())
    model = Discriminant(np.array(means), np.array(factors), np.array(halves))
    design = np.column_stack([model.difference(x), np.ones(len(y))])
    w = np.zeros(2)
    for _ in range(25):  # Newton's method for the logistic curve, with a little ridge
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - y) + 0.01 * w
        w -= np.linalg.solve((design.T * (p * (1 - p))) @ design + 0.01 * np.eye(2), slope)
    model.slope, model.offset = float(w[0]), float(w[1])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
                  text_column: str = "text", name: str = "score", sample: int = SAMPLE,
                  examples: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the probability (0 to 1) that a document is of good quality, from its text alone.

    A null text scores as an empty one. All rows and other columns stay; a column called ``name`` is
    replaced. The classifier learns from at most ``sample`` of the labelled documents, however large the
    tables, whose texts ``examples`` holds if ``docs`` does not. With fewer than two of either label every
    score is 0.5.
    """
    model = fit(*labelled_sample(docs if examples is None else examples, labels, label, id_column, text_column, sample))
    kept = [f for f in docs.schema.fields if f.name != name]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                scores = model.score(describe(part.column(text_column))[1]) if model else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in names] + [pa.array(scores)], names + [name])

    return docs.mapInArrow(run, T.StructType(kept + [T.StructField(name, T.DoubleType())]))
