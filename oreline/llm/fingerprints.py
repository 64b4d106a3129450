"""Document fingerprints: one-permutation MinHash with densified bins and packed low bits.

Each shingle of a text is hashed once; the high bits choose one of ``BINS`` bins and the rest compete
for the smallest value there. Empty bins borrow the value of another bin in an order that is fixed per
bin (optimal densification), and only ``BITS`` low-order bits of each value are kept. Two bins that hold
different values still agree in those bits with chance 2^-BITS, for which ``likeness`` corrects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.llm.text import Words, mix, slices, window_hashes

BINS, BITS, SHINGLE_WORDS = 512, 4, 5
_BIN_BITS = BINS.bit_length() - 1
#: Texts that are sorted together; with the bin number they take the high bits of the sort key.
_GROUP = 4096


def _donors() -> np.ndarray:
    """For each bin the order in which it asks the others for a value."""
    rng = np.random.Generator(np.random.PCG64(17))
    return np.argsort(rng.random((BINS, BINS)), axis=1)


_DONORS = _donors()


def minhash(texts: pa.Array) -> np.ndarray:
    """One row of packed bytes per text; rows of texts without words are all zero."""
    values = np.zeros((len(texts), BINS), np.uint64)
    filled = np.zeros((len(texts), BINS), bool)
    hashes, owner = window_hashes(Words(texts, lower=True), SHINGLE_WORDS)
    for at in range(0, len(texts), _GROUP):
        lo, hi = np.searchsorted(owner, [at, at + _GROUP])
        cell = (owner[lo:hi] - at).astype(np.uint64) << np.uint64(_BIN_BITS)
        cell |= hashes[lo:hi] >> np.uint64(64 - _BIN_BITS)
        shift = np.uint64(64 - 12 - _BIN_BITS)
        low = hashes[lo:hi] & ((np.uint64(1) << shift) - np.uint64(1))
        keys = np.sort(cell << shift | low)
        cells = keys >> shift
        first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if len(keys) else []
        row, column = np.divmod(cells[first].astype(np.int64), BINS)
        values[at + row, column] = keys[first] & ((np.uint64(1) << shift) - np.uint64(1))
        filled[at + row, column] = True
    rows, columns = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for step in range(BINS):
        if not len(rows):
            break
        donor = _DONORS[columns, step]
        found = filled[rows, donor]
        values[rows[found], columns[found]] = values[rows[found], donor[found]]
        rows, columns = rows[~found], columns[~found]
    # Mixed with the bin's number, so that borrowed values agree by chance in each bin separately.
    values = mix(values + np.arange(BINS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * filled.any(axis=1, keepdims=True)
    nibbles = (values & np.uint64(2**BITS - 1)).astype(np.uint8)
    return nibbles[:, ::2] << BITS | nibbles[:, 1::2]


def fingerprint(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``texts`` maps each text column to a new name.

    A fingerprint is a binary column; a null text counts as empty, and a text without words has an
    empty fingerprint. Equal texts have equal fingerprints. All other columns are kept.
    """
    kept = [f for f in df.schema.fields if f.name not in texts]
    schema = T.StructType(kept + [T.StructField(name, T.BinaryType()) for name in texts.values()])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(texts))):
                columns = [part.column(n) for n in names]
                for source in texts:
                    prints = minhash(part.column(source))
                    known = prints.any(axis=1)
                    columns.append(pa.array([p.tobytes() if k else b"" for p, k in zip(prints, known)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names + list(texts.values()))

    return df.mapInArrow(run, schema)


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    out = np.zeros(len(a))
    for i, (x, y) in enumerate(zip(a, b)):
        if x == y:
            out[i] = 1.0
        elif x and y:
            differ = np.frombuffer(x, np.uint8) ^ np.frombuffer(y, np.uint8)
            equal = 2 * len(differ) - np.count_nonzero(differ >> BITS) - np.count_nonzero(differ & (2**BITS - 1))
            chance = 2.0**-BITS
            out[i] = min(1.0, max(0.0, (equal / BINS - chance) / (1 - chance)))
    return pd.Series(out)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints.

    1 for equal fingerprints, two empty ones included; 0 where just one is empty.
    """
    return _likeness(a, b)
