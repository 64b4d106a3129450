"""Whitened coordinates of embedding vectors along their principal directions.

The directions are fitted to every distinct vector once. Tasks reduce their share of the centred vectors to a small
triangular matrix by QR factorisations of one block after the other; such matrices are reduced again until one is left,
whose singular values and vectors are those of all centred vectors. No covariance matrix is formed on the way, which
would square the rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.llm.singular import principal_directions
from oreline.llm.vectors import SCALE, matrix, whole_numbers
from oreline.sources.store import stage

#: Triangular matrices that come together in one task, and the most that reach the driver.
FAN_IN = 32


def sums(fit: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            yield pa.RecordBatch.from_arrays([pa.array([len(x)], pa.int64()), pa.array([x.sum(axis=0)], pa.list_(pa.int64()))], ["n", "s"])

    parts = fit.mapInArrow(run, "n bigint, s array<bigint>")
    n = parts.agg(F.sum("n")).first()[0] or 0
    total = parts.select(F.posexplode("s").alias("place", "s")).groupBy("place").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    return n, [int(row["s"]) for row in total.orderBy("place").collect()]  # one row for each dimension


def reduce_matrices(rows: DataFrame, width: int, centred: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """One triangular matrix ``r`` for each task, with the same ``r'r`` as all rows of the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, centred(batch)]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    return rows.mapInArrow(run, "r binary")


def triangle(fit: DataFrame, mean: np.ndarray) -> np.ndarray:
    """A square matrix R with ``R'R`` equal to the scatter matrix of the vectors round their mean."""
    width = len(mean)

    def stacked(batch: pa.RecordBatch) -> np.ndarray:
        return np.vstack([np.frombuffer(r.as_buffer()).reshape(-1, width) for r in batch.column("r")])

    parts = reduce_matrices(fit, width, lambda batch: matrix(batch.column("x"), width) - mean)
    merged = reduce_matrices(parts.repartition(FAN_IN), width, stacked)
    r = np.vstack([np.frombuffer(row["r"]).reshape(-1, width) for row in merged.collect()])  # FAN_IN matrices at most
    return np.linalg.qr(np.vstack([r, np.zeros((width, width))]), mode="r")


def covariance(fit: DataFrame, n: int, whitened: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The covariance of the whitened coordinates, measured over all vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            y = whitened(matrix(batch.column("x")))
            y = np.hstack([y, np.ones((len(y), 1))])
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "s"])

    total = fit.mapInArrow(run, "place bigint, s double").groupBy("place").agg(F.sum("s").alias("s")).orderBy("place")
    moments = np.array([row["s"] for row in total.collect()]).reshape(size + 1, size + 1) / n  # a few numbers
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4, scale: int = SCALE) -> DataFrame:
    """For each vector and principal direction: the id, ``component`` and the ``whitened`` coordinate.

    Components count as the floor of ``scale`` times their value. Also given are ``n``, the number of distinct vectors;
    ``deviation``, the squared length of n times the vector less the sum of all, exact (null beyond 64 bits);
    ``explained``, the direction's share of the variance; and ``identity_error``, the largest difference between the
    covariance of the whitened coordinates and the identity matrix.

    Vectors that are null or hold a null or non-finite component are left out. Of shorter vectors the missing
    components count as zero, yet it differs from its filled-up form in the fit. Directions without variance do not exist, so there are fewer than ``components`` rows for
    each vector where the vectors span fewer dimensions, and none where all are equal. Rows that repeat an id stay, as
    do those without one; other columns are ignored.
    """
    rows = whole_numbers(vectors, id_column, vector_column, scale)
    fit = stage(rows.select("x").distinct(), "distinct-vectors")
    n, s = sums(fit)
    schema = T.StructType([T.StructField(id_column, rows.schema["id"].dataType), T.StructField("component", T.IntegerType()),
                           T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType()),
                           T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType())])
    width = len(s)
    mean = np.array([float(Decimal(x) / n) for x in s])
    r = triangle(fit, mean) if width else np.zeros((0, 0))
    values, directions = principal_directions(r, components) if width else (np.zeros(0), r)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    explained = values / (r**2).sum()
    unit = directions / np.sqrt(values / n)

    def whitened(x: np.ndarray) -> np.ndarray:
        return (np.pad(x, ((0, 0), (0, width - x.shape[1]))) - mean) @ unit

    error = float(np.abs(covariance(fit, n, whitened, len(values)) - np.eye(len(values))).max())

    def deviations(x: np.ndarray) -> list[int | None]:
        away = np.abs(x * float(n) - np.array(s, np.float64)).max(initial=0)
        if width * away**2 < 2**62:
            return ((n * x - np.array(s)) ** 2).sum(axis=1).tolist()
        exact = ((n * x.astype(object) - np.array(s, object)) ** 2).sum(axis=1)
        return [d if d < 2**63 else None for d in exact]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x, m = matrix(batch.column("x"), width), batch.num_rows
            each = np.repeat(np.arange(m), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, n)),
                pa.array(deviations(x), pa.int64()).take(pa.array(each)), pa.array(whitened(x).ravel()),
                pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))], schema.names)

    return rows.mapInArrow(run, schema)
