"""Language-model scores by deleted interpolation of word pairs, single words and a uniform share.

Documents are first written as compact chunks of coded words. Each chunk asks for the counts of its own
distinct words and word pairs; the requests are grouped by ranges of their hashes, summed over the whole
corpus and answered to every chunk that asked. So each task holds one chunk or one range of hashes, a
frequent word counts once per chunk, and no table of all words is ever in one place.

How far a word pair is trusted depends on how often its first word was seen: for each power of two of that
count there are three weights. Expectation-maximisation learns them on a part of the training documents,
scored by counts that leave this part out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.llm.text import Words, mix, slices
from oreline.session import run_folder

#: What a document is used for.
HELD_OUT, TRAIN, TUNE = 0, 1, 2
CHUNK_BYTES = 8 << 20
#: Requests answered together, about.
RANGE_KEYS = 3_000_000
END = np.uint64(0x5851F42D4C957F2D)
BUCKETS, STEPS = 32, 10
#: Cells of the tuning table: a bucket and two probabilities in tenths of a power of ten, the last for none.
PAIR_CELLS, WORD_CELLS = 82, 122


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers with their highest bytes together, which hardly differ among sorted or small ones."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _chunks(docs: DataFrame, id_column: str, text_column: str, role: str) -> DataFrame:
    """Chunks of documents: ids, roles, numbers of words, coded words and the hash behind each code."""
    source = docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].cast("string").alias("text"), docs[role].cast("int").alias("role"))
    schema = "chunk bigint, ids array<bigint>, roles array<int>, sizes array<int>, codes binary, hashes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", CHUNK_BYTES):
                w = Words(part.column("text"), lower=True)
                coded = w.hashes(), w.ids
                first = np.zeros(len(w.vocabulary), np.uint64)
                first[coded[1]] = coded[0]
                yield pa.RecordBatch.from_arrays([
                    pa.array([chunk]), pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([part.column("role").to_pylist()], pa.list_(pa.int32())), pa.array([np.diff(w.starts)], pa.list_(pa.int32())),
                    pa.array([_pack(w.ids.astype("<i4"))]), pa.array([_pack(first)])],
                    ["chunk", "ids", "roles", "sizes", "codes", "hashes"])
                chunk += 1

    return source.mapInArrow(run, schema)


class Chunk:
    """The tokens of a chunk: the document of each, and the keys of its word and of its word pair.

    Every document ends with an end token, which also precedes its first word.
    """

    def __init__(self, row: dict):
        self.ids, roles = row["ids"], np.array([HELD_OUT if r is None else r for r in row["roles"]], np.int64)
        sizes = np.array(row["sizes"], np.int64)
        words = _unpack(row["hashes"], "<u8")[_unpack(row["codes"], "<i4")]
        self.owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        self.role = roles[self.owner]
        tokens = np.full(len(self.owner), END)
        tokens[np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)] = words
        self.keys = tokens, mix(np.append(END, tokens[:-1]) * np.uint64(0x9E3779B97F4A7C15) + tokens)

    def counts(self, answers: list[dict]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For words and for word pairs: each token's count in training and in tuning documents."""
        out = []
        for order, keys in enumerate(self.keys, 1):
            _, place = np.unique(keys, return_inverse=True)
            own = sorted((a for a in answers if a["size"] == order), key=lambda a: a["part"])
            out.append(tuple(np.concatenate([_unpack(a[c], "<u4") for a in own])[place].astype(np.int64) for c in ("train", "tune")))
        return out


def _before(counts: np.ndarray) -> np.ndarray:
    """The count of the word before each token; that of the end token before the first one."""
    return np.append(counts[-1:], counts[:-1])  # a chunk's last token is an end token


def _ask(parts: int):
    """Requests of each chunk: its distinct keys with its own counts, cut by ranges of the key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                for order, keys in enumerate(chunk.keys, 1):
                    found, place = np.unique(keys, return_inverse=True)
                    own = [np.bincount(place, chunk.role >= TRAIN, len(found)), np.bincount(place, chunk.role == TUNE, len(found))]
                    at = np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])
                    rows = [(order, p, row["chunk"], _pack(found[lo:hi]), *(_pack(c[lo:hi].astype("<u4")) for c in own))
                            for p, (lo, hi) in enumerate(zip(at[:-1], at[1:])) if hi > lo]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _REQUEST.types)], _REQUEST.names)
    return run


_REQUEST = pa.schema([("size", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("train", pa.binary()), ("tune", pa.binary())])
_ANSWER = pa.schema([("size", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("train", pa.binary()), ("tune", pa.binary()), ("known", pa.int64())])


def _answer(requests: pa.Table) -> pa.Table:
    """Sum the counts of each key over all chunks; ``known`` has the number of keys seen in training."""
    keys = [_unpack(k.as_py(), "<u8") for k in requests.column("keys")]
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    ends, columns = np.cumsum([len(k) for k in keys])[:-1], []
    for name in ("train", "tune"):
        own = np.concatenate([_unpack(c.as_py(), "<u4") for c in requests.column(name)])
        columns.append(np.bincount(place, own, len(found)))
    blobs = [[_pack(p) for p in np.split(np.minimum(c, 2**32 - 1).astype("<u4")[place], ends)] for c in columns]
    known = [int((columns[0] > 0).sum())] + [0] * (len(keys) - 1)
    return pa.table([requests.column("size"), requests.column("part"), requests.column("chunk"),
                     pa.array(blobs[0], pa.binary()), pa.array(blobs[1], pa.binary()), pa.array(known, pa.int64())], schema=_ANSWER)


def learn_weights(cells: np.ndarray, n: np.ndarray, uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights of pair, word and uniform share for each bucket, by expectation-maximisation.

    ``cells`` numbers bucket and rounded probabilities, ``n`` counts the tokens in each. A few imagined
    tokens keep every weight above zero and decide where a bucket has no tokens.
    """
    bucket, rest = np.divmod(cells, PAIR_CELLS * WORD_CELLS)
    pair, word = np.divmod(rest, WORD_CELLS)
    p = np.column_stack([np.where(pair < PAIR_CELLS - 1, 10.0 ** (-pair / STEPS), 0), np.where(word < WORD_CELLS - 1, 10.0 ** (-word / STEPS), 0),
                         np.full(len(cells), uniform)])
    imagined = np.tile([0.1, 1.0, 0.1], (BUCKETS, 1))
    weights = imagined / imagined.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        share = weights[bucket] * p
        share *= (n / share.sum(axis=1))[:, None]
        total = imagined + np.column_stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)])
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)


def _ratio(a: np.ndarray, b: np.ndarray | float) -> np.ndarray:
    return np.divide(a, b, out=np.zeros(len(a)), where=np.asarray(b) > 0)


def score_texts(docs: DataFrame, role: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document; ``role`` names a column with HELD_OUT, TRAIN or TUNE (a null: HELD_OUT).

    Returns the id (a bigint), ``role``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one estimate of single words) and ``score``, both the
    log10 probability of the whole text. Training documents include those of role TUNE. A null or empty
    text is an end token alone. Rows that repeat an id are separate documents. Without training documents
    every token has the same probability.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    _chunks(docs, id_column, text_column, role).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    tokens = F.transform(F.arrays_zip("roles", "sizes"), lambda d: F.struct(d["roles"].alias("role"), (d["sizes"] + 1).cast("bigint").alias("n")))

    def total(least: int):
        return F.aggregate(F.filter(tokens, lambda t: t["role"] >= least), F.lit(0).cast("bigint"), lambda a, t: a + t["n"])

    all_tokens, n_train, n_tune = [x or 0 for x in chunks.agg(F.sum(total(HELD_OUT)), F.sum(total(TRAIN)), F.sum(total(TUNE))).first()]
    parts = max(1, -(-2 * all_tokens // RANGE_KEYS))
    tasks = max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
    requests = chunks.mapInArrow(_ask(parts), "size int, part int, chunk bigint, keys binary, train binary, tune binary")
    answers = requests.repartition(tasks, "size", "part").groupBy("size", "part").applyInArrow(
        _answer, "size int, part int, chunk bigint, train binary, tune binary, known bigint")
    answers.write.option("compression", "zstd").parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    n_types = answers.where("size = 1").agg(F.sum("known")).first()[0] or 0
    both = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))

    def tune(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk, cells = Chunk(left.to_pylist()[0]), np.zeros(0, np.int64)
        chosen = chunk.role == TUNE
        if chosen.any():
            word, pair = (train - tuned for train, tuned in chunk.counts(right.to_pylist()))
            context = _before(word)[chosen]
            p = _ratio(pair[chosen], context), _ratio(word[chosen], float(n_train - n_tune))
            steps = [np.where(x > 0, np.minimum(np.rint(-STEPS * np.log10(np.maximum(x, 1e-99))), size - 2), size - 1).astype(np.int64)
                     for x, size in zip(p, (PAIR_CELLS, WORD_CELLS))]
            cells = (_bucket(context) * PAIR_CELLS + steps[0]) * WORD_CELLS + steps[1]
        found, n = np.unique(cells, return_counts=True)
        return pa.table({"cell": pa.array(found, pa.int64()), "n": pa.array(n, pa.int64())})

    table = both.applyInArrow(tune, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").collect()
    uniform = 1 / (n_types + 1)
    weights = learn_weights(np.array([r["cell"] for r in table], np.int64), np.array([r["n"] for r in table], float), uniform)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        chunk = Chunk(row)
        (word, _), (pair, _) = chunk.counts(right.to_pylist())
        context = _before(word)
        w = weights[_bucket(context)]
        p = w[:, 0] * _ratio(pair, context) + w[:, 1] * _ratio(word, float(n_train)) + w[:, 2] * uniform
        size = len(chunk.ids)
        base = np.log10((word + 1) / (n_train + n_types + 1))
        return pa.table({
            id_column: pa.array(chunk.ids, pa.int64()), "role": pa.array(row["roles"], pa.int32()),
            "n_tokens": np.bincount(chunk.owner, minlength=size).astype(np.int64),
            "n_known": np.bincount(chunk.owner, word > 0, size).astype(np.int64), "train_tokens": np.full(size, n_train, np.int64),
            "base_score": np.bincount(chunk.owner, base, size), "score": np.bincount(chunk.owner, np.log10(p), size)})

    return both.applyInArrow(score, f"`{id_column}` bigint, role int, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
