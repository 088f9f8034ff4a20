"""Exact nearest vectors by inner product, with one KD-tree per shard.

Vectors are dealt into shards by a hash of their id.  Each shard is split at medians of its
widest component into leaves with tight bounding boxes.  A query visits boxes best first:
a box's bound is the largest inner product any point in it could have, and the search ends
when no bound reaches the query's k-th best score so far.  That score is carried from shard
to shard within a task.

Queries travel in blocks, so a shard meets a few thousand of them at once.  A task holds
one block and a bounded number of shards.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloss.sources.tables import read_table

SCALE = 1024
SHARD_VECTORS = 4096
SHARDS_PER_TASK = 16
BLOCK_QUERIES = 512
LEAF_VECTORS = 128


class KdTree:
    """Median splits over integer vectors; node i has children 2i+1 and 2i+2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.depth = max(0, math.ceil(math.log2(max(len(ids), 1) / LEAF_VECTORS)))
        order = [np.arange(len(ids))]
        self.low, self.high = [], []
        for level in range(self.depth + 1):
            boxes = [vectors[o] for o in order]
            self.low += [b.min(0) for b in boxes]
            self.high += [b.max(0) for b in boxes]
            if level < self.depth:
                order = [half for o, b in zip(order, boxes) for half in self._halves(o, b)]
        self.leaves = [(ids[o], vectors[o]) for o in order]

    @staticmethod
    def _halves(order: np.ndarray, box: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        widest = int(np.argmax(box.max(0) - box.min(0)))
        middle = len(order) // 2
        split = np.argpartition(box[:, widest], middle)
        return order[split[:middle]], order[split[middle:]]

    def search(self, query_id: int, query: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Update ``best``, a heap of (score, -id), with this tree's vectors."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)

        def bound(node: int) -> int:
            return int(up @ self.high[node] + down @ self.low[node])

        inner = (1 << self.depth) - 1
        frontier = [(-bound(0), 0)]
        while frontier:
            most, node = heapq.heappop(frontier)
            if len(best) == k and -most < best[0][0]:
                return
            if node < inner:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(frontier, (-bound(child), child))
                continue
            ids, vectors = self.leaves[node - inner]
            scores = vectors @ query
            able = ids != query_id
            if len(best) == k:
                able &= scores >= best[0][0]
            for at in np.flatnonzero(able):
                found = (int(scores[at]), -int(ids[at]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _usable(vector: Column) -> Column:
    """Vectors without NULL or non-finite components."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(good, F.lit(False))


def _pack(key: str):
    """One row per group: ids and integer vectors as flat arrays; a repeated id counts once."""

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        values = table.column("vector").combine_chunks()
        vectors = np.asarray(values.flatten()).reshape(len(ids), -1)
        order = np.lexsort([*vectors.T[::-1], ids])
        ids, vectors = ids[order], vectors[order]
        first = np.r_[True, ids[1:] != ids[:-1]]
        return pa.table({
            key: pa.array([table.column(key)[0].as_py()], pa.int32()),
            "width": pa.array([vectors.shape[1]], pa.int32()),
            "ids": pa.array([ids[first].tobytes()]),
            "vectors": pa.array([vectors[first].tobytes()]),
        })

    return pack


def _unpack(table: pa.Table, row: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(table.column("ids")[row].as_py(), np.int64)
    return ids, np.frombuffer(table.column("vectors")[row].as_py(), np.int64).reshape(len(ids), -1)


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type that holds all inner products of rows of ``a`` and ``b`` exactly."""
    largest = [max(-int(x.min(initial=0)), int(x.max(initial=0))) for x in (a, b)]
    bound = 2 * largest[0] * largest[1] * a.shape[1]
    return float if bound < 1 << 53 else np.int64 if bound < 1 << 63 else object


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, column: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``vectors`` needs ``vec_id`` and ``column``, an array of numbers; ``is_query`` picks the
    queries.  Components x become ``floor(1024 * x)``; scores are exact and must fit 64 bits.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the
    smaller ``vec_id``.

    Rows without an id, and vectors that are NULL, empty or hold a NULL or non-finite
    component, take no part.  Rows that repeat an id count once, with the smallest of their
    vectors.  Only vectors of the query's length are compared with it.
    """
    vector = F.transform(column, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col(column)))
    n_vectors, n_queries = usable.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    shards = max(1, math.ceil(n_vectors / SHARD_VECTORS))
    groups = max(1, math.ceil(shards / SHARDS_PER_TASK))
    blocks = max(1, math.ceil(n_queries / BLOCK_QUERIES))

    def dealt(rows: DataFrame, name: str, n: int) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        key = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
        packed = rows.select("vec_id", "vector", key, F.size("vector").alias("n_parts")).groupBy(name, "n_parts")
        return packed.applyInArrow(_pack(name), f"{name} int, width int, ids binary, vectors binary")

    shard_rows = dealt(usable, "shard", shards).select(
        "*", (F.col("shard") % groups).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    query_rows = dealt(usable.where(is_query), "block", blocks).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part")
    )

    def search(shard_table: pa.Table, query_table: pa.Table) -> pa.Table:
        found: dict[int, list] = {}
        queries = [_unpack(query_table, i) for i in range(query_table.num_rows)]
        for row in range(shard_table.num_rows if queries else 0):
            ids, vectors = _unpack(shard_table, row)
            kind = exact_type(vectors, queries[0][1])
            tree = KdTree(ids, vectors.astype(kind))
            for query_id, query in zip(queries[0][0], queries[0][1].astype(kind)):
                tree.search(int(query_id), query, found.setdefault(int(query_id), []), k)
        rows = [(q, -i, s) for q, best in found.items() for s, i in best]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in
                         zip(("query_id", "vec_id", "score"), list(zip(*rows)) or ((), (), ()))})

    keys = ["block", "part", "width"]
    found = shard_rows.groupBy(*keys).cogroup(query_rows.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every embedding whose id is divisible by 100."""
    return top_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
