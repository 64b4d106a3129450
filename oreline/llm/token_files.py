"""Token files: independently compressed frames that can be read without the rest of the file.

A file holds the ids of whole documents in ascending order of document id, as little-endian unsigned
integers of 2 or 4 bytes. Every frame is a zstandard frame of its own with a content checksum. The file
ends with a seek table in a skippable frame: compressed size, raw size and checksum (low 32 bits of
XXH64) of each frame, then the number of frames, a flag byte and a magic number. Beside the files lies an
index in Parquet with one row per frame, naming its documents and their lengths.

Only files named by the index count, so what a failed or repeated task leaves behind does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from oreline.llm.text import slices
from oreline.llm.tokens import encoder, share_vocabulary

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("raw", "<u4"), ("checksum", "<u4")])
FOOTER = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])
#: Ids gathered before a frame is closed; a longer document has a frame of its own.
FRAME_IDS = 1 << 16


class FrameWriter:
    """Appends frames to an open file and ends it with the seek table."""

    def __init__(self, sink):
        self.sink, self.entries = sink, []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def write(self, raw: bytes) -> int:
        packed = self.compressor.compress(raw)
        self.sink.write(packed)
        self.entries.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        return len(self.entries) - 1

    def finish(self) -> None:
        table = np.array(self.entries, ENTRY).tobytes()
        footer = np.array([(len(self.entries), 0x80, SEEKABLE)], FOOTER).tobytes()
        self.sink.write(np.array([SKIPPABLE, len(table) + len(footer)], "<u4").tobytes() + table + footer)


class FrameReader:
    """Reads single frames of an open file by its seek table."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - FOOTER.itemsize)
        footer = np.frombuffer(source.read(FOOTER.itemsize), FOOTER)[0]
        if footer["magic"] != SEEKABLE:
            raise ValueError("the file does not end with a seek table")
        length = int(footer["frames"]) * ENTRY.itemsize
        source.seek(size - FOOTER.itemsize - length)
        self.entries = np.frombuffer(source.read(length), ENTRY)
        self.at = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])

    def read(self, frame: int) -> bytes:
        entry = self.entries[frame]
        self.source.seek(int(self.at[frame]))
        raw = zstandard.ZstdDecompressor().decompress(self.source.read(int(entry["packed"])), int(entry["raw"]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {frame} does not match its checksum")
        return raw


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = 2, id_bytes: int = 2) -> None:
    """Encode every document, end it with ``end_id`` and write files and index to a new ``folder``.

    ``folder`` is a path or URI that all executors can write to. A null or empty text gives the end id
    alone; documents with a null id come first; rows that repeat an id are kept as separate documents.
    An empty table gives an index without rows. ``id_bytes`` (2 or 4) must fit the vocabulary.
    """
    spark = docs.sparkSession
    shared = share_vocabulary(spark, vocabulary)
    source = docs.select(docs[id_column].cast("bigint"), docs[text_column].cast("string")).toDF("id", "text")
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    schema = "part int, file string, frame int, doc_ids array<bigint>, lengths array<bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), encoder(shared.value).encode
        name, writer, sink = f"part-{part:06d}-{uuid.uuid4().hex}.tokens", None, None
        store, base = fs.FileSystem.from_uri(folder)
        names, ids, held = [], [], 0

        def close() -> pa.RecordBatch:
            raw = np.concatenate(ids).astype(f"<u{id_bytes}").tobytes()
            row = {"part": part, "file": name, "frame": writer.write(raw), "doc_ids": names, "lengths": [len(x) for x in ids]}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("file", pa.string()), ("frame", pa.int32()),
                ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]))

        for batch in batches:
            for piece in slices(batch, "text"):
                if writer is None:
                    store.create_dir(base, recursive=True)
                    sink = store.open_output_stream(f"{base}/{name}", compression=None)
                    writer = FrameWriter(sink)
                for doc_id, found in zip(piece.column("id").to_pylist(), encode(piece.column("text").to_pylist())):
                    names.append(doc_id)
                    ids.append(np.append(found, np.uint32(end_id)))
                    held += len(ids[-1])
                    if held >= FRAME_IDS:
                        yield close()
                        names, ids, held = [], [], 0
        if ids:
            yield close()
        if writer:
            writer.finish()
            sink.close()

    ordered.mapInArrow(run, schema).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, wanted: DataFrame | None = None,
                     id_bytes: int = 2) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. ``wanted`` (a DataFrame whose first column
    holds document ids) limits the result; only frames with such documents are read and decompressed.
    """
    index = spark.read.parquet(f"{folder}/index")
    frames = index.withColumn("total", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x))
    files = frames.groupBy("part").agg(F.sum("total").alias("in_file"))
    before = F.sum("in_file").over(Window.orderBy("part")) - F.col("in_file")
    files = files.select("part", before.alias("before_file"))  # one row per file
    in_file = F.sum("total").over(Window.partitionBy("part").orderBy("frame")) - F.col("total")
    frames = frames.withColumn("in_file", in_file).join(files, "part")
    frames = frames.select("file", "frame", "doc_ids", "lengths", (F.col("before_file") + F.col("in_file")).alias("start"))
    if wanted is not None:
        ids = wanted.select(wanted[wanted.columns[0]].cast("bigint").alias("doc_id")).distinct()
        hits = frames.select("file", "frame", F.explode("doc_ids").alias("doc_id")).join(ids, "doc_id", "left_semi")
        frames = frames.join(hits.select("file", "frame").distinct(), ["file", "frame"], "left_semi")
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, reader = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    reader = FrameReader(store.open_input_file(f"{base}/{name}"))
                ids = np.frombuffer(reader.read(row["frame"]), f"<u{id_bytes}").astype("<u4")
                ends = np.cumsum(row["lengths"])
                parts = [p.tobytes() for p in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - row["lengths"], pa.int64()),
                     pa.array(parts, pa.binary())], ["doc_id", "start", "ids"])

    found = frames.repartition(F.col("file")).sortWithinPartitions("file", "frame").mapInArrow(run, schema)
    return found if wanted is None else found.join(ids, "doc_id", "left_semi")
