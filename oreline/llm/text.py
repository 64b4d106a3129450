"""Words of texts, as Spark expressions and as numpy arrays over Arrow batches.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that the result does not depend on a locale or Unicode version."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for an empty or null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of text, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


class Words:
    """The words of several texts: ``ids`` into ``vocabulary`` and the ``owner`` text of each word.

    ``starts`` has one entry more than there are texts; words of text i are
    ``ids[starts[i]:starts[i + 1]]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        flat, parents = pc.list_flatten(split), pc.list_parent_indices(split)
        real = pc.greater(pc.binary_length(flat), 0)
        flat, parents = flat.filter(real), parents.filter(real)
        coded = flat.dictionary_encode()
        self.vocabulary: pa.Array = coded.dictionary
        self.ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.owner = parents.to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.searchsorted(self.owner, np.arange(len(texts) + 1))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        hashed = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.vocabulary.to_pylist()),
                             np.uint64, len(self.vocabulary))
        return hashed[self.ids] if len(hashed) else np.zeros(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other (splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(w: Words, size: int, short: bool = True, lasting: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the text of each run.

    With ``short``, a text with fewer words (but at least one) gives one run of all its words. Without
    ``lasting``, hashes are quicker to make but can only be compared within the same batch of texts.
    """
    h = w.hashes() if lasting else mix(w.ids.astype(np.uint64) + np.uint64(1))
    n = np.diff(w.starts)
    count = np.maximum(n - size + 1, (n > 0).astype(np.int64) if short else 0)
    owner = np.repeat(np.arange(len(n)), count)
    first = w.starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    out = np.zeros(len(owner), np.uint64)
    end = w.starts[owner + 1] if len(owner) else first
    padded = np.append(h, np.zeros(size, np.uint64))
    for j in range(size):
        part = padded[first + j]
        if short:
            part = np.where(first + j < end, part, np.uint64(0))
        out = out * np.uint64(0x9E3779B97F4A7C15) + part
    return mix(out), owner
