"""Statistics of whole documents, computed on Arrow batches for the quality models."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.llm.text import Words, mix, slices, window_hashes

SYMBOLS = "#*$%&|<>"
CLASSES = (SYMBOLS, string.ascii_uppercase, string.digits, ".?", ",", "|", "!")
REPEAT_WORDS = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: ``variety`` is the number of distinct words over words^0.9, which hardly depends on the length of a text.
FEATURES = ("words", "mean_word_length", "symbol_share", "duplicate_line_share", "repeat_share", "upper_share", "digit_share",
            "mark_share", "comma_share", "bar_share", "exclamation_share", "words_per_line", "variety", "sign_ending_share",
            "short_word_share", "long_word_share")


def _count(texts: pa.Array, classes: tuple[str, ...]) -> np.ndarray:
    """For each text (row) how many of its characters are in each class of ASCII characters (column)."""
    joined = texts.cast(pa.large_binary())
    _, offsets, data = joined.buffers()
    at = np.frombuffer(offsets, np.int64)[joined.offset:joined.offset + len(texts) + 1]
    used = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    out = np.zeros((len(texts), len(classes)), np.int64)
    for column, signs in enumerate(classes):
        chosen = np.zeros(256, bool)
        chosen[list(signs.encode())] = True
        found = np.flatnonzero(chosen[used])
        out[:, column] = np.diff(np.searchsorted(found, at - at[0]))
    return out


def _distinct(owner: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
    """How many different codes each of ``size`` owners has."""
    pairs = np.sort(owner << 32 | codes)
    return np.bincount(pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]] >> 32, minlength=size)


def _repeated(w: Words) -> np.ndarray:
    """For each text the words that lie in a window of eight words found twice or more in that text."""
    hashes, owner = window_hashes(w, REPEAT_WORDS, short=False, lasting=False)
    keys = mix(hashes + owner.astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    n = np.diff(w.starts)
    count = np.maximum(n - REPEAT_WORDS + 1, 0)
    first = (w.starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))[repeated]
    change = np.bincount(first, minlength=len(w.ids) + 1) - np.bincount(first + REPEAT_WORDS, minlength=len(w.ids) + 1)[:len(w.ids) + 1]
    covered = np.cumsum(change[:len(w.ids)]) > 0
    return np.bincount(w.owner[covered], minlength=len(n))


def _duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text its lines with a word, and those of them that equal an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    codes = lines.filter(real).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = owner.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.bincount(owner, minlength=len(texts))
    return total, total - _distinct(owner, codes, len(texts))


def describe(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Exact ``COUNTS`` per text, and a matrix of ``FEATURES``; a null text counts as empty."""
    texts = pc.fill_null(texts, "")
    w = Words(texts)
    length = pc.utf8_length(w.vocabulary).to_numpy(zero_copy_only=False)[w.ids] if len(w.ids) else w.ids
    n, size = np.diff(w.starts), len(texts)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(w.owner, weights=values, minlength=size)

    signs = _count(texts, CLASSES)
    lines, duplicates = _duplicate_lines(texts)
    counts = {"n_words": n, "word_chars": per_text(length).astype(np.int64), "n_symbols": signs[:, 0],
              "n_dup_lines": duplicates, "n_repeat_words": _repeated(w)}
    ending = pc.match_substring_regex(w.vocabulary, r"[^\pL\pN.,;:]$").to_numpy(zero_copy_only=False).astype(float)
    words, chars = np.maximum(n, 1), np.maximum(counts["word_chars"], 1)
    features = np.column_stack([
        n, counts["word_chars"] / words, counts["n_symbols"] / chars, duplicates / np.maximum(lines, 1),
        counts["n_repeat_words"] / words, signs[:, 1] / chars, signs[:, 2] / chars,
        signs[:, 3] / words, signs[:, 4] / words, signs[:, 5] / words, signs[:, 6] / words,
        n / np.maximum(lines, 1), _distinct(w.owner, w.ids, size) / words**0.9, per_text(ending[w.ids] if len(w.ids) else w.ids) / words,
        per_text(length <= 3) / words, per_text(length >= 12) / words]).astype(np.float64)
    return counts, features


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_column: str, text_column: str,
                    limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``limit`` labelled documents, chosen by a hash of their id."""
    known = labels.select(labels[id_column].alias("id"), labels[label].cast("double").alias("label")).where("label IS NOT NULL")
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(limit)
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    rows = rows.join(F.broadcast(known), "id").select("text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, x = describe(part.column("text"))
                yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), part.column("label")], ["x", "label"])

    found = rows.mapInArrow(run, "x array<double>, label double").orderBy("x", "label").collect()
    return np.array([r.x for r in found]).reshape(-1, len(FEATURES)), np.array([r.label for r in found], float)
