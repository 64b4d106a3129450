"""Dense, increasing ids in a given order without a single-task global sort.

Rows are spread over tasks by ranges of the whole sort key and written with the number of their range.
Range sizes are counted, their running offsets computed over the (small) table of ranges, and each row
adds its ``row_number`` within its range. The result equals a global ``row_number``, and rows that share
a time are still split by the rest of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oreline.session import cut_lineage


def dense_ids(df: DataFrame, order: list[Column], first_id: int, id_col: str) -> DataFrame:
    """Add ``id_col`` = first_id, first_id + 1, ... following ``order``."""
    b = cut_lineage(df.repartitionByRange(*order).withColumn("_bucket", F.spark_partition_id()))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(running), F.lit(0))).drop("_size")
    within = Window.partitionBy("_bucket").orderBy(*order)
    return (b.join(offsets, "_bucket", "inner")
            .withColumn(id_col, F.lit(first_id).cast("bigint") + F.col("_offset")
                        + F.row_number().over(within) - F.lit(1))
            .drop("_bucket", "_offset"))


def next_id(spark: SparkSession, table: DataFrame, column: str, default_first: int) -> int:
    """One past the largest stored id (a single scalar), or ``default_first``."""
    top = table.agg(F.max(column).alias("m")).first()["m"]
    return default_first if top is None else int(top) + 1


def assign_event_ids(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Event ids for new requests in (submitted_at, request_seq) order, dense above
    the largest stored id; a repeated request gets one id."""
    spark = requests.sparkSession
    start = next_id(spark, events, "event_id", 1000)
    reqs = requests.select("request_seq", "submitted_at").dropDuplicates(["request_seq"])
    out = dense_ids(reqs, [F.col("submitted_at").asc_nulls_first(), F.col("request_seq").asc()], start, "event_id")
    return out.select("request_seq", "event_id")
