"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.session import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row per linked ``node`` with the smallest node it can reach, as ``component``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest one
    (large star), then its smaller neighbours (small star). The number of rounds grows with the logarithm
    of the graph's size; only two sums come back to the driver per round. Links with a null end, links of a
    node to itself and repeated links are ignored.
    """
    x, y = F.col(a), F.col(b)
    edges = links.select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).where(x.isNotNull() & y.isNotNull() & (x != y))
    edges, before = cut_lineage(edges.distinct()), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = cut_lineage(small.select("e.u", F.col("e.m").alias("v")).where("u != v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 2**32)).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
