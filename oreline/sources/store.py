"""Writing job outputs: single Parquet folders, and a store of named tables.

A ``Store`` is a folder whose tables jobs change in place: rows are added, or
the rows of some days replaced, which leaves the files of all other days as
they are. Nothing is visible until ``publish`` switches to the new version of
all tables at once. Tables that no job has changed yet are read from the folder
the store was set up from, and a store's folder can be given to any job as its
source folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.session import run_folder
from oreline.sources.tables import WHOLE, Tables, table_path
from oreline.sources.versions import folders_in, full_path, newest_version, publish_version


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> str:
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stage(df: DataFrame, name: str, partition_by: list[str] | None = None,
          spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` into a new folder under the shared root and read it back.

    Used for job outputs and to cut lineage before a result replaces a table
    it was computed from.
    """
    spark = spark or df.sparkSession
    path = run_folder(spark, name)
    write_parquet(df, path, partition_by)
    back = spark.read.parquet(path)
    return back.select(*df.columns)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, columns in order."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_by_date(df: DataFrame, path: str, date_col: str, key_col: str, mode: str = "overwrite") -> str:
    """Write partitioned by ``date_col`` with few files per date.

    Rows are range-partitioned on (date, key) first, so each task holds a
    contiguous span of dates and writes one file per date it holds; a date
    with a third of all rows is still split across tasks by the key.
    """
    out = df.repartitionByRange(F.col(date_col).asc_nulls_first(), F.col(key_col))
    return write_parquet(out, path, [date_col], mode=mode)


class Store(Tables):
    """The tables of a store, with the changes that this object has made to them.

    One job at a time may change a store; of two that overlap, the second to
    publish gets an error and has changed nothing. Files of earlier versions stay,
    since readers may still use them.
    """

    def __init__(self, spark: SparkSession, root: str, source_dir: str):
        super().__init__(spark, root.rstrip("/"))
        self.changed = False
        if not self.version:  # begin with the source's tables, which may be in a store themselves
            source_dir = full_path(spark, source_dir)
            tables = newest_version(spark, source_dir)[1]
            for entry in tables["tables"].values():
                entry["slices"] = {s: [self._full_path(source_dir, p) for p in paths] for s, paths in entry["slices"].items()}
            self.content = tables | {"source": tables["source"] or source_dir}

    def has(self, name: str) -> bool:
        return name in self.content["tables"] or f"{name}.parquet" in folders_in(self.spark, self.content["source"])

    def read_or_empty(self, name: str, schema: T.StructType | str) -> DataFrame:
        """The table, or an empty one with this schema before its first row."""
        return self.read(name) if self.has(name) else self.spark.createDataFrame([], schema)

    def _entry(self, name: str, schema: T.StructType) -> dict:
        """The table's entry, which at first names the source table's own files."""
        if name not in self.content["tables"]:
            slices, source = {}, self.content["source"]
            if self.has(name):
                slices, schema = {WHOLE: [table_path(source, name)]}, self.read(name).schema
            self.content["tables"][name] = {"schema": schema.jsonValue(), "slices": slices}
        return self.content["tables"][name]

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table; a new table begins with them."""
        entry, folder = self._entry(name, df.schema), f"{name}/{uuid.uuid4().hex[:12]}"
        write_parquet(df.select(*T.StructType.fromJson(entry["schema"]).names), f"{self.source_dir}/{folder}")
        entry["slices"].setdefault(WHOLE, []).append(folder)
        self.changed = True

    def replace_all(self, name: str, df: DataFrame, day_column: str | None = None) -> None:
        """Make ``df`` the whole table, kept by day if a column is given."""
        self.content["tables"][name] = {"schema": df.schema.jsonValue(), "slices": {}}
        if day_column:
            self.replace_days(name, df, day_column, [])
        else:
            self.append(name, df)

    def replace_days(self, name: str, df: DataFrame, day_column: str, days: Iterable[dt.date | None]) -> None:
        """Put the rows of ``df`` in place of all rows of the given days.

        Days without new rows become empty; files of other days stay. Rows that are
        not yet kept by day are written once more, by day. ``df`` may only hold rows of
        the given days. None stands for rows without a day.
        """
        days, entry = list(days), self._entry(name, df.schema)
        day = F.coalesce(F.to_date(day_column).cast("string"), F.lit("None"))
        slices = {s: list(paths) for s, paths in entry["slices"].items() if s != WHOLE}
        df = df.select(*T.StructType.fromJson(entry["schema"]).names)
        if entry["slices"].get(WHOLE):
            kept = self.read(name, []).where(~day.isin([str(d) for d in days]))
            df = df.unionByName(kept)
        folder = f"{name}/{uuid.uuid4().hex[:12]}"
        by_day = df.withColumn("day_of_slice", day).hint("rebalance", "day_of_slice")  # few files a day, large days split
        write_parquet(by_day, f"{self.source_dir}/{folder}", ["day_of_slice"])
        for d in days:
            slices.pop(str(d), None)
        for written in folders_in(self.spark, f"{self.source_dir}/{folder}"):
            if "=" in written:
                slices.setdefault(written.split("=", 1)[1], []).append(f"{folder}/{written}")
        entry["slices"] = slices
        self.changed = True

    def update(self, name: str, df: DataFrame, day_column: str) -> list[dt.date | None]:
        """Make ``df`` the table's content, writing only the days whose rows differ; returns these days.

        For small tables: both contents are compared row by row.
        """
        old = self.read(name).select(*df.columns)
        rows = old.withColumn("surplus", F.lit(1)).unionByName(df.withColumn("surplus", F.lit(-1)))
        differing = rows.groupBy(*df.columns).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")
        days = [r[0] for r in differing.select(F.to_date(day_column)).distinct().collect()]  # one row for each day
        if days:
            day = F.coalesce(F.to_date(day_column).cast("string"), F.lit("None"))
            self.replace_days(name, df.where(day.isin([str(d) for d in days])), day_column, days)
        return days

    def publish(self) -> None:
        """Make all changes visible at once; nothing happens without any."""
        if self.changed:
            publish_version(self.spark, self.source_dir, self.version + 1, self.content)
            self.version, self.changed = self.version + 1, False
