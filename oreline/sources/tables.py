"""Table access over a folder of Parquet tables (one ``<name>.parquet`` each),
or over a folder that jobs keep their results in (see ``sources.store``).

Every reader is lazy: Catalyst prunes columns and pushes filters into the
Parquet scan, so a job that needs two columns of the event table reads two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.sources.versions import newest_version

#: The slice of rows that are not kept by day.
WHOLE = "all"

#: Words of 64 bits in the set that tells event ids.
ID_WORDS = 1 << 20


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_stream(spark: SparkSession, source_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream, in file order, with its batch schema."""
    return read_stream_path(spark, table_path(source_dir, name), max_files_per_trigger)


def read_stream_path(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder of files, or over one file (its
    folder filtered to that name)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).load(p.getParent().toString())
    return reader.load(path)


class Tables:
    """Lazy handles on the stored tables of one folder, in their present version."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.version, self.content = newest_version(spark, source_dir)

    def read(self, name: str, days: Iterable[dt.date | None] | None = None) -> DataFrame:
        """A table's rows; with ``days``, slices of other days are not read (but
        rows that are not kept by day are)."""
        entry = self.content["tables"].get(name)
        if entry is None:
            return read_table(self.spark, self.content["source"] or self.source_dir, name)
        wanted = None if days is None else {WHOLE} | {str(d) for d in days}
        paths = [self._full_path(self.source_dir, p) for slice_, folders in entry["slices"].items() if wanted is None or slice_ in wanted for p in folders]
        schema = T.StructType.fromJson(entry["schema"])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    @staticmethod
    def _full_path(root: str, path: str) -> str:
        """A path of a store's version: inside its folder, unless it is a source table's."""
        return path if path.startswith("/") or ":" in path.split("/")[0] else f"{root}/{path}"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    @cached_property
    def events(self) -> DataFrame:
        """Stored events, one row per event_id (repeated loads are identical copies)."""
        return unique_events(self.read("extraction_event"))

    @cached_property
    def samples(self) -> DataFrame:
        """Lab samples, one row per sample_id (repeated deliveries are identical)."""
        return unique_samples(self.read("lab_sample"))


def unique_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def may_have_id(events: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Add ``name``: true for every event whose id is in ``ids`` and for few others.

    The ids are hashed into a bit set whose size does not grow with their number, so whole events need no shuffle.
    """
    code = F.xxhash64("event_id")
    word, bit = F.pmod(code, F.lit(ID_WORDS)).alias("word"), F.expr("shiftleft(1L, CAST(pmod(shiftright(xxhash64(event_id), 32), 64) AS INT))")
    bits = ids.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    marked = events.withColumn("word", word).join(F.broadcast(bits), "word", "left")
    return marked.withColumn(name, F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))).drop("word", "bits")


def unique_samples(samples: DataFrame) -> DataFrame:
    return samples.dropDuplicates(["sample_id"])


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates: a small dimension."""
    return holidays.select(F.col("holiday_date")).where(F.col("holiday_date").isNotNull()).distinct()
