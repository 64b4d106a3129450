"""Exact search for the vectors with the largest inner products.

The vectors are dealt into shards of bounded size, and the queries into groups. A task takes one shard, builds a ball
tree over it and searches it for block after block of queries. The product of a query with any vector in a ball is at
most its product with the centre plus its length times the radius; the nodes of a tree are visited in the order of
this bound, and left out where it is below the query's current k-th score.

Each query is first searched in a single shard. The k-th score found there goes with it to all other shards, which
need only return what beats it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oreline.llm.vectors import SCALE, matrix, whole_numbers
from oreline.sources.store import stage

#: Vectors in a shard and queries in a group, at most about so many; and the least vectors worth a shard.
SHARD, SMALL_SHARD = 1 << 16, 1 << 11
LEAF, BLOCK = 256, 1024
NOBODY = np.iinfo(np.int64).max
FOUND = "id bigint, found array<struct<id: bigint, score: bigint>>"


class BallTree:
    """Vectors halved again and again along the line between two distant ones, down to leaves of ``leaf`` vectors."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(x))
        self.spans, self.centres, self.radii, self.children = [], [], [], []
        self._grow(x.astype(np.float64), 0, len(x), leaf)
        self.ids, self.x = ids[self.order], x[self.order]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)
        self.largest = float(np.abs(self.x).max(initial=0))

    def _grow(self, x: np.ndarray, lo: int, hi: int, leaf: int) -> int:
        part = x[self.order[lo:hi]]
        centre = part.mean(axis=0)
        away = ((part - centre) ** 2).sum(axis=1)
        node = len(self.spans)
        self.spans.append((lo, hi))
        self.centres.append(centre)
        self.radii.append(math.sqrt(away.max()))
        self.children.append(())
        if hi - lo > leaf:
            one = part[away.argmax()]
            other = part[((part - one) ** 2).sum(axis=1).argmax()]
            middle = (hi - lo) // 2
            self.order[lo:hi] = self.order[lo:hi][np.argpartition(part @ (other - one), middle)]
            self.children[node] = (self._grow(x, lo, lo + middle, leaf), self._grow(x, lo + middle, hi, leaf))
        return node

    def search(self, ids: np.ndarray, q: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ids and scores of its ``k`` best vectors with a score of at least ``least``.

        A vector with the query's own id is left out. Free places have the id ``NOBODY``.
        """
        reach = self.largest * float(np.abs(q).max(initial=0)) * max(1, q.shape[1])
        kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64  # exact for all sums
        x, y, real = self.x.astype(kind), q.astype(kind), q.astype(np.float64)
        lengths = np.sqrt((real**2).sum(axis=1))
        best = np.full((len(q), k), NOBODY), np.repeat(least[:, None], k, axis=1)

        def bound(node: int, who: np.ndarray) -> np.ndarray:
            above = real[who] @ self.centres[node] + lengths[who] * self.radii[node]
            return above + 1e-9 * np.abs(above) + 1e-3

        tie = count()
        everyone = np.arange(len(q))
        heap = [(0.0, next(tie), 0, everyone, bound(0, everyone))]
        while heap:
            _, _, node, who, above = heapq.heappop(heap)
            who = who[above >= best[1][who, -1]]
            if not len(who):
                continue
            if self.children[node]:
                for child in self.children[node]:
                    above = bound(child, who)
                    near = above >= best[1][who, -1]
                    if near.any():
                        heapq.heappush(heap, (-float((above - best[1][who, -1])[near].max()), next(tie), child, who[near], above[near]))
                continue
            lo, hi = self.spans[node]
            scores = (y[who] @ x[lo:hi].T).astype(np.int64)
            self._keep_best(best, who, ids[who], self.ids[lo:hi], scores, k)
        return best

    @staticmethod
    def _keep_best(best: tuple[np.ndarray, np.ndarray], who: np.ndarray, own: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> None:
        last_id, last = best[0][who, -1][:, None], best[1][who, -1][:, None]
        better = ((scores > last) | ((scores == last) & (ids < last_id))) & (ids != own[:, None])
        if len(ids) > k + 1:  # one place more, since the query itself may be among them
            better &= scores >= np.partition(scores, len(ids) - k - 1, axis=1)[:, [len(ids) - k - 1]]
        row, col = np.nonzero(better)
        if not len(row):
            return
        rows = np.concatenate([row, np.repeat(np.arange(len(who)), k)])
        all_ids = np.concatenate([ids[col], best[0][who].ravel()])
        all_scores = np.concatenate([scores[row, col], best[1][who].ravel()])
        order = np.lexsort((all_ids, -all_scores, rows))
        starts = np.searchsorted(rows[order], np.arange(len(who)))
        first = order[starts[:, None] + np.arange(k)]
        best[0][who], best[1][who] = all_ids[first], all_scores[first]


def search_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search cells that arrive one after the other, each with its vectors before its queries."""
    cell, tree, ids, parts = None, None, [], []
    for batch in batches:
        cells, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "asks"))
        cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(cells)]):
            part = batch.slice(lo, hi - lo)
            if cells[lo] != cell:
                cell, tree, ids, parts = cells[lo], None, [], []
            own, x = part.column("id").to_numpy(), part.column("x")
            if not asks[lo]:
                ids.append(own)
                parts.append(x)
                continue
            if tree is None and ids:
                listed, vectors = np.concatenate(ids), matrix(pa.concat_arrays(parts))
                listed, once = np.unique(listed, return_index=True)
                tree = BallTree(listed, vectors[once])
                ids, parts = [], []
            if tree is None:  # queries that meet no vector
                continue
            width = tree.x.shape[1]
            for at in range(0, hi - lo, BLOCK):
                q = matrix(x.slice(at, BLOCK), width)[:, :width]
                asked, least = own[at:at + BLOCK], part.column("least").slice(at, BLOCK).to_numpy(zero_copy_only=False)
                found, scores = tree.search(asked, q, least, k)
                real = found != NOBODY
                inner = pa.StructArray.from_arrays([pa.array(found[real]), pa.array(scores[real])], ["id", "score"])
                offsets = pa.array(np.append(0, np.cumsum(real.sum(axis=1))), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(asked), pa.ListArray.from_arrays(offsets, inner)], ["id", "found"])


def best_products(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                  k: int = 5, scale: int = SCALE) -> DataFrame:
    """For each query its ``k`` vectors with the largest inner products: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Components count as the floor of ``scale`` times their value, so scores are whole numbers and exact. Equal scores
    rank by the smaller id. A query's own id is never among its results; a query with fewer than ``k`` others gets them
    all. Vectors that are null or hold a null or non-finite component take no part, nor do rows without an id. Of
    shorter vectors the missing components count as zero. Rows that repeat an id count once, by their smallest vector.
    Other columns are ignored. Scores must fit in 64 bits.
    """
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n, asked = vectors.count(), queries.count()
    shards = max(1, math.ceil(n / SHARD), min(tasks, n // SMALL_SHARD))
    groups = max(1, math.ceil(asked / SHARD))
    everything, wanted = (whole_numbers(df, id_column, vector_column, scale).where("id IS NOT NULL").groupBy("id").agg(F.min("x").alias("x"))
                          for df in (vectors, queries))
    shard, group = F.pmod(F.xxhash64("id"), F.lit(shards)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups))
    cells_of_shard = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: shard * groups + g)
    held = everything.select(F.explode(cells_of_shard).alias("cell"), F.lit(False).alias("asks"), "id", "x", F.lit(0).cast("bigint").alias("least"))

    def search(asking: DataFrame) -> DataFrame:
        cells = held.unionByName(asking.withColumn("asks", F.lit(True)))
        dealt = cells.repartition(min(shards * groups, 8 * tasks), "cell").sortWithinPartitions("cell", "asks")
        return dealt.mapInArrow(lambda batches: search_cells(batches, k), FOUND)

    lowest = F.lit(np.iinfo(np.int64).min + 1).cast("bigint")
    first = stage(search(wanted.select((shard * groups + group).alias("cell"), "id", "x", lowest.alias("least"))), "first-shard")
    known = first.select("id", F.when(F.size("found") == k, F.element_at("found", -1)["score"]).alias("least"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"), lambda s: s != shard)
    cells = F.explode(F.transform(others, lambda s: s * groups + group)).alias("cell")
    rest = search(wanted.join(known, "id").select(cells, "id", "x", F.coalesce("least", lowest).alias("least")))
    found = first.unionByName(rest).select(F.col("id").alias("query_id"), F.inline("found").alias("vec_id", "score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
