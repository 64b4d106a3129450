"""Per-batch state tables for ``foreachBatch`` jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.sources.store import write_parquet


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class BatchState:
    """Tables made of one folder per micro-batch: ``<root>/<name>/batch_id=<n>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas: dict[str, T.StructType] = {}

    def first_id(self, name: str, find: Callable[[], int]) -> int:
        """The id that ``find`` gave when the stream first ran; later runs go on from it."""
        path = f"{self.root}/first_{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            write_parquet(self.spark.createDataFrame([(find(),)], "n bigint"), path)
        return self.spark.read.parquet(path).first()["n"]

    def put(self, name: str, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Write this batch's rows of ``name`` (replacing an earlier attempt),
        optionally partitioned further (partition columns go last in the schema)."""
        cols = [c for c in df.columns if c not in (partition_by or [])] + list(partition_by or [])
        self.schemas[name] = df.select(*cols).schema
        if partition_by:
            # contiguous partition values per task: few files per value, a hot value still split
            df = df.repartitionByRange(*[F.col(c) for c in partition_by], F.col(cols[0]))
        write_parquet(df, f"{self.root}/{name}/batch_id={int(batch_id)}", partition_by)

    def get(self, name: str, schema: T.StructType | None = None, before: int | None = None,
            upto: int | None = None, only: int | None = None) -> DataFrame:
        """Rows of ``name`` from batches < ``before``, <= ``upto`` or == ``only`` (all by default)."""
        schema = schema or self.schemas[name]
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(full).parquet(path)
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(int(before)))
        if upto is not None:
            df = df.where(F.col("batch_id") <= F.lit(int(upto)))
        if only is not None:
            df = df.where(F.col("batch_id") == F.lit(int(only)))
        return df.drop("batch_id")

    def put_counted(self, name: str, df: DataFrame, batch_id: int) -> int:
        """``put`` and record the number of rows this batch wrote."""
        self.put(name, df, batch_id)
        n = self.get(name, only=batch_id).count()
        self.put(f"rows_{name}", self.spark.createDataFrame([(n,)], "n bigint"), batch_id)
        return n

    def count_before(self, name: str, batch_id: int) -> int:
        """Rows written to ``name`` by earlier batches (from the small count table)."""
        counts = self.get(f"rows_{name}", T.StructType([T.StructField("n", T.LongType())]), before=batch_id)
        return int(counts.agg(F.sum("n")).first()[0] or 0)

    def latest(self, name: str, key: list[str], schema: T.StructType | None = None,
               before: int | None = None, upto: int | None = None) -> DataFrame:
        """The newest row per key across batches (a log of per-batch updates)."""
        from pyspark.sql import Window

        schema = schema or self.schemas[name]
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(full).parquet(path)
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(int(before)))
        if upto is not None:
            df = df.where(F.col("batch_id") <= F.lit(int(upto)))
        w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
        return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def run_available(stream: DataFrame, process, checkpoint: str, output_mode: str = "append",
                  available_now: bool = True, processing_time: str | None = None):
    """Run ``process(df, batch_id)`` over the stream; with ``available_now`` it
    consumes everything present and stops."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    handle = writer.start()
    if available_now:
        handle.awaitTermination()
    return handle
