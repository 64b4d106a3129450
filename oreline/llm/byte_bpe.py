"""Byte-level BPE with Spark's higher-order functions over a table of ranks.

Texts are cut into pieces. The commonest pieces are encoded once, ahead of the texts; each task encodes
any other piece where it first meets it. A fold over the bytes of a word merges the neighbouring pair of
lowest rank until no pair has a rank. The ranks are one literal:
an array of small maps, addressed by a hash of the bytes, so that a look-up does not search 50,000 keys.
Decoding looks every id up in a literal array of byte strings and joins them.

Bytes are held as strings of the characters U+0000 to U+00FF, one for each byte.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.llm.text import slices
from oreline.llm.tokens import _PIECES
from oreline.session import run_folder, store_step

#: The split pattern of the vocabulary; (?U) gives \s its Unicode meaning.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A power of two above the number of ranks.
BUCKETS = 1 << 16
#: Text whose new pieces are encoded together.
BATCH_BYTES = 8 << 20
#: Common pieces are sought in about so many documents, and at most so many pieces are encoded ahead. Others take longer only.
SAMPLE, COMMON = 60_000, 500_000
#: Pieces that a task remembers; beyond it the memory starts anew with the common ones.
REMEMBERED = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line the bytes of a token in base 64, then its rank, which is its id."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def rank_table(ranks: dict[bytes, int]) -> Column:
    """The literal array of maps from bytes to rank."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        text = token.decode("latin-1")
        buckets[xxhash.xxh64_intdigest(text.encode(), 42) & (BUCKETS - 1)][text] = rank
    return F.from_json(F.lit(json.dumps(buckets, ensure_ascii=False)), "array<map<string,int>>")


def rank(table: Column, piece: Column) -> Column:
    """The rank of some bytes, or null."""
    return table[F.xxhash64(piece).bitwiseAND(BUCKETS - 1).cast("int")][piece]


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once: the end of a fold over nothing that starts with it."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda start, _: start, use)


def merge_word(table: Column, word: Column) -> Column:
    """Ids of one word given as bytes.

    The fold's state holds the parts of the word and, for each part but the last, the rank of the part
    joined with the next one. Of equal ranks the first is merged.
    """
    letters = F.split(word, "")
    first = F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda i: rank(table, F.substring(word, i, F.lit(2))))

    def step(state: Column, _: Column) -> Column:
        parts, ranks = state["parts"], state["ranks"]

        def merge(at: Column, joined: Column) -> Column:
            left = rank(table, F.concat(F.get(parts, at - 2), joined))
            right = rank(table, F.concat(joined, F.get(parts, at + 1)))
            kept = F.transform(parts, lambda p, i: F.when(i == at - 1, joined).when(i != at, p))
            again = F.transform(F.sequence(F.lit(0), F.size(ranks) - 2), lambda i: (
                F.when(i == at - 2, left).when(i == at - 1, right).when(i < at, F.get(ranks, i)).otherwise(F.get(ranks, i + 1))))
            return F.struct(F.filter(kept, lambda p: p.isNotNull()).alias("parts"),
                            F.when(F.size(ranks) > 1, again).otherwise(F.array().cast("array<int>")).alias("ranks"))

        def merge_lowest(low: Column) -> Column:
            merged = named(F.array_position(ranks, low).cast("int"), lambda at: (
                named(F.concat(F.get(parts, at - 1), F.get(parts, at)), lambda joined: merge(at, joined))))
            return F.when(low.isNull(), state).otherwise(merged)

        return named(F.array_min(ranks), merge_lowest)

    merged = F.aggregate(F.sequence(F.lit(2), F.length(word)), F.struct(letters.alias("parts"), first.alias("ranks")), step,
                         lambda state: F.transform(state["parts"], lambda p: rank(table, p)))
    return named(rank(table, word), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(merged))


def encode_pieces(table: Column, pieces: Column) -> Column:
    """For each text piece of an array the ids of the words that the split pattern finds in it."""
    def ids(piece: Column, ranks: Column) -> Column:
        found = F.regexp_extract_all(piece, F.lit(PATTERN), F.lit(0))
        return F.flatten(F.transform(found, lambda w: named(F.decode(F.encode(w, "UTF-8"), "ISO-8859-1"), lambda b: merge_word(ranks, b))))

    # With a name for the large literal the plan holds it only once.
    return named(table, lambda ranks: F.transform(pieces, lambda p: ids(p, ranks)))


def common_pieces(texts: DataFrame, table: Column) -> pa.Table:
    """Pieces that many batches of a sample of texts have in common, with their ``ids``; a few MB, however many texts there are."""
    spark = texts.sparkSession

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                found = {p for text in part.column("text").to_pylist() if text for p in _PIECES.findall(text)}
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["piece"])

    sample = texts.select("text").sample(min(1.0, SAMPLE / max(texts.count(), 1)), seed=1)
    counts = sample.mapInArrow(distinct, "piece string").groupBy("piece").count().where("count > 1")
    counts = store_step(counts, run_folder(spark, "text-pieces"))
    least, total = 2, 0
    for row in counts.groupBy("count").agg(F.count("*").alias("pieces")).orderBy(F.desc("count")).collect():  # one row for each number of batches
        total += row["pieces"]
        if total > COMMON:
            least = row["count"] + 1
            break
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = counts.where(F.col("count") >= least).repartition(tasks, "piece")
    return chosen.select("piece", F.get(encode_pieces(table, F.array("piece")), F.lit(0)).alias("ids")).toArrow()


def encode(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every whole text: the id column and ``ids``, an array of integers.

    ``ranks`` is the path of a rank file. A null or empty text has an empty array. All rows are kept,
    repeated ids too; other columns are ignored. No text is shuffled: a batch of texts becomes one row
    with the pieces that are new to its task, Spark encodes these, and the ids are put back in the order
    of the texts. Both ends of a task number the pieces alike: first the common ones, then new ones as they come.
    """
    table = rank_table(read_ranks(ranks))
    source = docs.select(docs[id_column], docs[text_column].cast("string")).toDF("id", "text")
    id_type = source.schema["id"].dataType
    common = docs.sparkSession.sparkContext.broadcast(common_pieces(source, table).combine_chunks())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                if not places or len(places) > REMEMBERED:
                    places = {p: i for i, p in enumerate(common.value.column("piece").to_pylist())}
                known = len(places)
                coded, sizes = [], []
                for text in part.column("text").to_pylist():
                    found = _PIECES.findall(text) if text else []
                    coded.append(np.fromiter((places.setdefault(p, len(places)) for p in found), np.int32, len(found)))
                    sizes.append(len(found))
                yield pa.RecordBatch.from_arrays([
                    pa.array([part.column("id").to_pylist()], pa.list_(part.schema.field("id").type)),
                    pa.array([sizes], pa.list_(pa.int32())), pa.array([b"".join(c.tobytes() for c in coded)], pa.binary()),
                    pa.array([known], pa.int32()), pa.array([list(islice(places, known, None))], pa.list_(pa.string()))],
                    ["doc_ids", "sizes", "coded", "known", "pieces"])

    def flat(found: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some pieces in one array, and how many each piece has."""
        return pc.list_flatten(found).to_numpy().astype(np.int32), pc.list_value_length(found).to_numpy().astype(np.int64)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths = flat(common.value.column("ids"))
        starts = np.append(0, np.cumsum(lengths))
        for batch in batches:
            for row in range(batch.num_rows):
                known = batch.column("known")[row].as_py()
                new, lengths = flat(pa.chunked_array([batch.column("piece_ids")[row].values]))
                ids, starts = np.append(ids[:starts[known]], new), np.append(starts[:known + 1], starts[known] + np.cumsum(lengths))
                coded = np.frombuffer(batch.column("coded")[row].as_py(), np.int32)
                doc_ids, sizes = batch.column("doc_ids")[row].values, batch.column("sizes")[row].as_py()
                at = np.append(0, np.cumsum(sizes))
                for lo in range(0, len(sizes), 500):
                    hi = min(lo + 500, len(sizes))
                    use = coded[at[lo]:at[hi]]
                    length = starts[use + 1] - starts[use] if len(use) else use
                    to = np.append(0, np.cumsum(length, dtype=np.int64))
                    found = ids[np.arange(to[-1]) - np.repeat(to[:-1] - starts[use], length)] if len(use) else ids[:0]
                    offsets = pa.array(to[at[lo:hi + 1] - at[lo]], pa.int32())
                    yield pa.RecordBatch.from_arrays([doc_ids.slice(lo, hi - lo), pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32()))], [id_column, "ids"])

    rows = source.mapInArrow(cut, T.StructType([
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("sizes", T.ArrayType(T.IntegerType())),
        T.StructField("coded", T.BinaryType()), T.StructField("known", T.IntegerType()), T.StructField("pieces", T.ArrayType(T.StringType()))]))
    encoded = rows.select("doc_ids", "sizes", "coded", "known", encode_pieces(table, F.col("pieces")).alias("piece_ids"))
    return encoded.mapInArrow(join, T.StructType([
        T.StructField(id_column, id_type), T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(ids: Column, ranks: str) -> Column:
    """The bytes behind an array of ids, as a binary column; ids without a token give nothing."""
    tokens = {i: t for t, i in read_ranks(ranks).items()}
    listed = [tokens.get(i, b"").decode("latin-1") for i in range(max(tokens) + 1)]
    table = F.from_json(F.lit(json.dumps(listed, ensure_ascii=False)), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")
