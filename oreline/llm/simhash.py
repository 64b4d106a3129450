"""SimHash near-duplicates: 64-bit fingerprints linked where they differ in a few bits.

Each pair of bits of a fingerprint is a segment, and the bit counts of the 32 segments embed the
fingerprint on a grid. The Manhattan distance of two such points never exceeds the number of differing
bits. Fingerprints within four bits therefore lie within two steps of each other in the first or in the
second 16 dimensions. For each half a fingerprint enters its own cell and all cells one step away, so that
such a pair meets in a cell; the bits themselves are compared in the join.

A cell holds at most about 0.05 % of the fingerprints of unrelated texts. Equal fingerprints are joined
as one. A large group of edited copies would meet in pairs in each of its cells. So all fingerprints of a cell
are first linked with two of them where near enough; only those that this leaves in different groups are paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.llm.components import connected_components
from oreline.session import cut_lineage, run_folder

SHINGLE_WORDS, MAX_BITS = 4, 4
#: Shingles of a text that are hashed at a time.
AT_ONCE = 1 << 16
EVERY_OTHER = 0x55555555


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    count = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:count], ends[-count:]
    bits = np.zeros(64, np.int64)
    for at in range(0, count, AT_ONCE):
        spans = zip(starts[at:at + AT_ONCE].tolist(), ends[at:at + AT_ONCE].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans), ">u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > count).tobytes(), "big", signed=True)


def add_fingerprint(docs: DataFrame, text_column: str, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace the text column by ``name``, its fingerprint as a signed 64-bit integer."""
    kept = [f for f in docs.schema.fields if f.name not in (text_column, name)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(t.as_py(), shingle_words) for t in batch.column(text_column)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [prints], names + [name])

    return docs.mapInArrow(run, T.StructType(kept + [T.StructField(name, T.LongType())]))


def grid_cells(fingerprints: DataFrame, name: str, group: str | None = None) -> DataFrame:
    """The cells that each fingerprint ``f`` enters, one row for each: its own and those a step away.

    Entry 0 of a half is the own cell; entries 1 to 16 raise the count of one segment, 17 to 32 lower it. ``g`` is the
    fingerprint's group, or the fingerprint itself.
    """
    half, entry = F.expr("entry DIV 33"), F.expr("entry % 33")
    bits = F.expr("shiftrightunsigned(f, cast(32 * half AS int))").bitwiseAND(2**32 - 1)
    own = bits - F.shiftright(bits, 1).bitwiseAND(EVERY_OTHER)  # 16 counts of 0 to 2, two bits for each
    count = F.expr("shiftright(own, place)").bitwiseAND(3)
    step = F.expr("shiftleft(1L, place)")
    # A fingerprint becomes some fifty rows: deal them out evenly to a fixed number of tasks, whatever their size now.
    dealt = fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    entries = dealt.select(F.col(name).alias("f"), F.col(group or name).alias("g"), F.explode(F.sequence(F.lit(0), F.lit(65))).alias("entry"))
    found = entries.select("f", "g", half.alias("half"), entry.alias("entry")).withColumn("own", own)
    found = found.withColumn("place", F.expr("2 * ((entry + 15) % 16)"))
    cell = F.when(F.col("entry") == 0, F.col("own"))
    cell = cell.when((F.col("entry") <= 16) & (count < 2), F.col("own") + step)
    cell = cell.when((F.col("entry") > 16) & (count > 0), F.col("own") - step)
    return found.select("f", "g", "half", cell.alias("cell")).where("cell IS NOT NULL")


def near(a: Column, b: Column, max_bits: int) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= max_bits


def near_pairs(fingerprints: DataFrame, name: str, max_bits: int = MAX_BITS, group: str | None = None) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` (up to 4) bits.

    With the name of a ``group`` column, pairs within a group are left out.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("cells one step away find pairs of up to 4 differing bits")
    cells = grid_cells(fingerprints, name, group)
    together = Window.partitionBy("half", "cell")
    mixed = cells.withColumn("low", F.min("g").over(together)).withColumn("high", F.max("g").over(together)).where("low < high")
    a, b = mixed.alias("a"), mixed.alias("b")
    met = (F.col("a.half") == F.col("b.half")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.f") < F.col("b.f"))
    close = (F.col("a.g") != F.col("b.g")) & near(F.col("a.f"), F.col("b.f"), max_bits)
    return a.join(b, met & close).select(F.col("a.f").alias("a"), F.col("b.f").alias("b")).distinct()


def near_groups(fingerprints: DataFrame, name: str, max_bits: int = MAX_BITS) -> DataFrame:
    """``f`` and ``g`` for each distinct fingerprint: those that near ones link, directly or not, have the same ``g``."""
    together = Window.partitionBy("half", "cell")
    ends = grid_cells(fingerprints, name).select("f", F.array(F.min("f").over(together), F.max("f").over(together)).alias("ends"))
    ends = ends.select("f", F.explode("ends").alias("end"))
    first = connected_components(ends.where((F.col("f") != F.col("end")) & near(F.col("f"), F.col("end"), max_bits)), "f", "end")
    grouped = fingerprints.select(F.col(name).alias("f")).join(first, F.col("f") == F.col("node"), "left")
    grouped = cut_lineage(grouped.select("f", F.coalesce("component", "f").alias("g")))
    pairs = near_pairs(grouped, "f", max_bits, "g")
    sides = pairs.join(grouped.toDF("a", "x"), "a").join(grouped.toDF("b", "y"), "b").select("x", "y")
    merged = connected_components(sides, "x", "y")
    return grouped.join(merged, F.col("g") == F.col("node"), "left").select("f", F.coalesce("component", "g").alias("g"))


def link_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its id, ``fingerprint`` and ``component_id``: the smallest id it is linked to.

    Documents are linked where their fingerprints differ in at most ``max_bits`` bits, directly or through
    others; a document without near-duplicates has its own id. Texts without words share fingerprint 0.
    Rows that repeat an id stay; a null id takes part but is never the smallest unless it is alone.
    """
    source = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    prints = cut_lineage(add_fingerprint(source, "text", "f"))
    smallest = prints.groupBy("f").agg(F.min("id").alias("first"))
    named = smallest.join(near_groups(smallest, "f", max_bits), "f")
    named = named.join(named.groupBy("g").agg(F.min("first").alias("component_id")), "g").select("f", "component_id")
    return prints.join(named, "f").select(F.col("id").alias(id_column), F.col("f").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each linked group the one with the smallest id stays.

    All columns stay. Rows that repeat an id, or have none, are documents of their own: each goes only if its text is
    linked to that of another row that stays. A null id comes after all others.
    """
    folder = run_folder(docs.sparkSession, "numbered-documents")  # written, so that a row keeps its number
    docs.withColumn("number of row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    order = F.struct(F.col(id_column).isNull().alias("last"), F.col(id_column).alias("id"), F.col("number of row").alias("number"))
    linked = link_near_duplicates(rows.select(order.alias("row"), F.col(text_column).alias("text")), "row", "text", shingle_words, max_bits)
    first = linked.where(F.col("row.number") == F.col("component_id.number")).select(F.col("row.number").alias("number of row"))
    return rows.join(first, "number of row", "left_semi").drop("number of row")
