"""Versions of a folder of tables: small files that name the Parquet folders of every table.

``<root>/versions/<number>.json`` holds for each table its schema and its slices, and for each slice the folders with
its rows. The file with the highest number is the present state. It appears by a rename, so that readers see all tables
as they were before a job or as they are after it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system, whatever the working directory."""
    found, fs = _path(spark, path)
    return fs.makeQualified(found).toString()


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if there is no such folder."""
    folder, fs = _path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def newest_version(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and content of the present version; 0 and an empty one before the first."""
    numbers = [int(n.removesuffix(".json")) for n in folders_in(spark, f"{root}/versions") if n.endswith(".json") and not n.startswith("new-")]
    if not numbers:
        return 0, {"source": None, "tables": {}}
    file, fs = _path(spark, f"{root}/versions/{max(numbers):012d}.json")
    stream = fs.open(file)
    try:
        return max(numbers), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_version(spark: SparkSession, root: str, number: int, content: dict) -> None:
    """Make ``content`` the version with this number; an error if another job has done so first."""
    draft, fs = _path(spark, f"{root}/versions/new-{uuid.uuid4().hex}.json")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    final, _ = _path(spark, f"{root}/versions/{number:012d}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        fs.delete(draft, False)
        raise RuntimeError(f"another job has changed the tables in {root} meanwhile; run this one again")
