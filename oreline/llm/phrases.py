"""Phrases whose words stand together more often than apart, mined by set-oriented relations of occurrences.

A text is cut into pieces at punctuation, and phrases lie within a piece. The first relation lists the occurrences of
words in the order of pieces and positions. Each round counts the groups of a relation, lets only occurrences of
frequent groups pass, and merges each occurrence with the one at the next position, which gives the relation of phrases
one word longer. A relation is held in chunks of whole documents, so that neighbours always lie in one row.

The occurrences are matched with the frequent groups through a bit set of fixed size. It passes every frequent group
and few others, which the next count, being exact, rules out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oreline.llm.text import mix, slices
from oreline.session import run_folder
from oreline.sources.store import stage

BREAKS = r"[.,;:!?\x0A-\x0D]+"
#: Text of the documents in one chunk.
CHUNK_BYTES = 8 << 20
#: Chunks that a task writes or reads at a time.
GROUP_CHUNKS = 2
#: Bits of the set that tells frequent groups, a multiple of 64.
BITS = 1 << 24
#: A chunk's words, its different phrases as rows of places in ``words``, and for each position of the text the
#: phrase that starts there, or -1.
RELATION = "lang string, n bigint, words array<string>, phrases binary, starts binary"


def word_relation(docs: DataFrame) -> DataFrame:
    """The occurrences of all words, from rows of ``lang`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", CHUNK_BYTES):
                langs = part.column("lang")
                for lang in langs.unique():
                    texts = pc.ascii_lower(part.column("text").filter(pc.equal(langs, lang)))
                    spaced = pc.replace_substring_regex(texts, BREAKS, " . ")
                    found = pc.list_flatten(pc.ascii_split_whitespace(pc.binary_join_element_wise(spaced, ".", " ")))
                    coded = found.filter(pc.greater(pc.binary_length(found), 0)).dictionary_encode()
                    words, starts = coded.dictionary, coded.indices.to_numpy().astype(np.int32)
                    starts[starts == pc.index(words, ".").as_py()] = -1  # no word has a full stop in it
                    phrases = np.arange(len(words), dtype=np.int32)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang.as_py()]), pa.array([int((starts >= 0).sum())]), pa.ListArray.from_arrays([0, len(words)], words),
                        pa.array([phrases.tobytes()]), pa.array([starts.tobytes()])], ["lang", "n", "words", "phrases", "starts"])

    return docs.mapInArrow(run, RELATION)


def stage_chunks(relation: DataFrame, name: str) -> DataFrame:
    """Write a relation and read it back, holding few chunks in memory however many a task has.

    Parquet is written and read by row groups. Their size is otherwise first looked at after a hundred rows, and that many
    chunks can fill an executor.
    """
    folder = run_folder(relation.sparkSession, name)
    relation.write.option("compression", "zstd").option("parquet.block.row.count.limit", GROUP_CHUNKS).parquet(folder)
    return relation.sparkSession.read.parquet(folder)


def unpack(batch: pa.RecordBatch, row: int, size: int) -> tuple[str, pa.Array, np.ndarray, np.ndarray]:
    phrases, starts = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int32) for c in ("phrases", "starts"))
    return batch.column("lang")[row].as_py(), batch.column("words")[row].values, phrases.reshape(-1, size), starts


def group_counts(relation: DataFrame, size: int, least: int) -> DataFrame:
    """How often each phrase of the relation occurs in each language: ``lang``, ``phrase`` and ``f``, from ``least`` on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lang, words, phrases, starts = unpack(batch, row, size)
                f = np.bincount(starts[starts >= 0], minlength=len(phrases))
                used = np.flatnonzero(f)
                for at in range(0, len(used), 100_000):
                    some = used[at:at + 100_000]
                    text = pc.binary_join_element_wise(*[words.take(pa.array(phrases[some, j])) for j in range(size)], " ")
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), text, pa.array(f[some])], ["lang", "phrase", "f"])

    # Each chunk counts a phrase once, so counting again before the shuffle would gain little.
    counted = relation.mapInArrow(run, "lang string, phrase string, f bigint").repartition("lang", "phrase")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def places_in_set(lang: str, words: pa.Array, phrases: np.ndarray, size: int) -> np.ndarray:
    """The bit of each phrase in a set of ``size`` bits."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))
    out = np.full(len(phrases), xxhash.xxh64_intdigest(lang), np.uint64)
    for column in phrases.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[column])
    return (out % np.uint64(size)).astype(np.int64)


def frequent_set(groups: DataFrame, size: int, room: int) -> np.ndarray:
    """The bits of all frequent phrases, packed; its size does not depend on their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(room, bool)
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique():
                coded = pc.list_flatten(pc.split_pattern(batch.column("phrase").filter(pc.equal(langs, lang)), " ")).dictionary_encode()
                bits[places_in_set(lang.as_py(), coded.dictionary, coded.indices.to_numpy().reshape(-1, size), room)] = True
        packed = np.packbits(bits).view(np.int64)
        used = np.flatnonzero(packed)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed[used])], ["place", "bits"])

    parts = groups.mapInArrow(run, "place bigint, bits bigint").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    packed = np.zeros(room // 64, np.int64)
    packed[parts["place"].to_numpy()] = parts["bits"].to_numpy()
    return packed


def longer_phrases(relation: DataFrame, size: int, groups: DataFrame, room: int = BITS) -> DataFrame:
    """The relation of phrases one word longer whose first and last ``size`` words are both frequent."""
    frequent = relation.sparkSession.sparkContext.broadcast(frequent_set(groups, size, room))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(frequent.value.view(np.uint8)).view(bool)
        for batch in batches:
            for row in range(batch.num_rows):
                lang, words, phrases, starts = unpack(batch, row, size)
                kept = np.append(bits[places_in_set(lang, words, phrases, room)], False)[starts]  # the last entry answers for -1
                places = np.flatnonzero(kept[:-1] & kept[1:])
                last = phrases[starts[places + 1], -1].astype(np.int64)
                different, which = np.unique(starts[places] * np.int64(len(words)) + last, return_inverse=True)
                longer = np.column_stack([phrases[different // len(words)], different % len(words)]).astype(np.int32)
                following = np.full(max(0, len(starts) - 1), -1, np.int32)
                following[places] = which
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang]), pa.array([len(places)]), batch.column("words").slice(row, 1), pa.array([longer.tobytes()]),
                    pa.array([following.tobytes()])], ["lang", "n", "words", "phrases", "starts"])

    return relation.mapInArrow(run, RELATION)


def weakest_cuts(groups: DataFrame, longest: int) -> DataFrame:
    """For each phrase of two or more words the cut into two parts with the lowest score, with the counts of the parts."""
    parts = F.split("phrase", " ")
    cuts = groups.withColumn("parts", parts).where(F.size("parts") > 1)
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "parts", F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("parts", F.col("k") + 1, F.lit(longest)), " ").alias("rest"))
    scored = (cuts.join(groups.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
              .join(groups.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    a, left, right = (F.col(c).cast("decimal(19,0)") for c in "alr")  # products of counts need more than 64 bits
    scored = scored.withColumn("score", F.call_function("div", a * a * F.lit(1_000_000), left * right))
    return scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def find_phrases(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = 3, least: int = 10,
                 contained: int = 50, top: int = 2000, room: int = BITS) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases have two to ``longest`` words and occur ``a`` times, at least ``least`` times. Each is cut in two where
    ``1,000,000 a² / (l r)``, rounded down, is lowest; ``l`` and ``r`` are the counts of the two parts, and ``n`` counts
    all words of the language. A phrase is dropped where a longer one that contains it occurs at least ``contained``
    percent as often. Equal scores rank by ``a``, then by the phrase.

    ``room`` is the size in bits of the set that tells frequent phrases; it changes the speed only. Only A-Z are lower-cased. A null language counts as ``und``, a null text as empty. Repeated rows count each time, and
    other columns are ignored. Without any frequent phrase the result is empty.
    """
    source = docs.select(F.coalesce(docs[lang_column].cast("string"), F.lit("und")).alias("lang"), docs[text_column].cast("string").alias("text"))
    relation = stage_chunks(word_relation(source.where("text != ''")), "word-occurrences")
    totals = relation.groupBy("lang").agg(F.sum("n").alias("n"))
    groups = stage(group_counts(relation, 1, least), "frequent-words")
    every = groups
    for size in range(1, longest):
        relation = stage_chunks(longer_phrases(relation, size, groups, room), "phrase-occurrences")
        groups = stage(group_counts(relation, size + 1, least), "frequent-phrases")
        every = every.unionByName(groups)

    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.size("words") - m + 1), lambda at: F.array_join(F.slice("words", at, m), " "))))
    covered = every.withColumn("words", words).where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "f")
    covered = covered.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    scored = weakest_cuts(every, longest).join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * contained))

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = scored.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    best = best.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return best.where(F.col("rank") <= top).join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
