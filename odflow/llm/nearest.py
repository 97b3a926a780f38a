"""Exact search for the vectors with the largest inner product.

Vectors are spread over shards of bounded size.  Each shard is split at medians
into a KD-tree whose nodes keep tight bounding boxes.  For a query, a box bounds
the score of everything inside; nodes are visited best first until no box can
reach the k-th score found.  Every query first searches the shard it lies in, and
its k-th score there lets it skip much of the other shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.llm.storage import store

SHARD_ROWS = 20_000
LEAF_ROWS = 256
_LOWEST = -(1 << 63)


class Tree:
    """A KD-tree over integer vectors, split at the median of the widest dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.leaves: dict[int, np.ndarray] = {}
        self.children: dict[int, tuple[int, int]] = {}
        self._boxes: list[tuple[np.ndarray, np.ndarray]] = []
        self._split(np.arange(len(ids)))
        self.lows, self.highs = (np.array(side) for side in zip(*self._boxes, strict=True))

    def _split(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        low, high = own.min(axis=0), own.max(axis=0)
        node = len(self._boxes)
        self._boxes.append((low, high))
        widest = int((high - low).argmax())
        if len(rows) <= LEAF_ROWS or low[widest] == high[widest]:
            self.leaves[node] = rows
        else:
            half = len(rows) // 2
            order = own[:, widest].argpartition(half)
            self.children[node] = self._split(rows[order[:half]]), self._split(rows[order[half:]])
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a score that nothing in the node's box exceeds."""
        return np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """Up to ``k`` pairs (-score, id), best first, that score ``least`` or more; the query's id is left out."""
        best: list[tuple[int, int]] = []
        waiting = [(-int(bounds[0]), 0)]
        while waiting:
            bound, node = heappop(waiting)
            if -bound < least:
                break
            if node in self.children:
                for child in self.children[node]:
                    heappush(waiting, (-int(bounds[child]), child))
                continue
            rows = self.leaves[node]
            scores = self.vectors[rows] @ query
            near = np.flatnonzero((scores >= least) & (self.ids[rows] != query_id))
            best = sorted([*best, *zip((-scores[near]).tolist(), self.ids[rows[near]].tolist(), strict=True)])[:k]
            if len(best) == k:
                least = max(least, -best[-1][0])
        return best


def _search_shards(k: int):
    """Build each shard's tree from its vectors, which come first, then answer its queries batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree = None, None
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            shards, asks, ids, least, number = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2, 4, 5))
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])) + 1
            for rows in np.split(np.arange(len(ids)), cuts) if len(ids) else ():
                # Vectors of one shard are equally long, those of a batch need not be.
                vectors = batch.column(3).slice(rows[0], len(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
                if shards[rows[0]] != shard:
                    shard, tree, held = shards[rows[0]], None, []
                if not asks[rows[0]]:
                    held.append((ids[rows], vectors))
                    continue
                if tree is None:
                    if not held:
                        continue
                    tree = Tree(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))
                out = []
                for low in range(0, len(rows), 256):
                    some = vectors[low : low + 256]
                    for row, vector, bounds in zip(rows[low : low + 256], some, tree.bounds(some), strict=True):
                        found = tree.search(int(ids[row]), vector, bounds, k, int(least[row]))
                        out += [(int(number[row]), int(ids[row]), other, -score) for score, other in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in out], pa.int64()) for i in range(4)], names=["number", "query_id", "vec_id", "score"]
                )

    return run


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; NULL for a vector with NULL or non-finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best-scoring other rows for every row that ``is_query`` selects, over all rows.

    The score is the inner product of the vectors scaled to whole numbers.
    Returns ``(query_id, rank, vec_id, score)``; equal scores rank by id, and
    fewer rows come back where there are fewer candidates.

    * Vectors that are NULL or empty, or hold NULL or non-finite components, take no part.
    * Only vectors of equal length are compared.
    * Equal rows count once.  An id with different vectors is searched for each
      of them, and none of its own rows is a match.  Rows without an id take no part.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col)).alias("v"), is_query.alias("asks"))
    rows = store(rows.where("id is not null and v is not null").distinct(), "vectors").rows
    sizes = {r["n"]: -(-r["count"] // SHARD_ROWS) for r in rows.groupBy(F.size("v").alias("n")).count().collect()}
    if not sizes:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.col("id").alias("score"))
    shards_of = F.element_at(F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair)), F.size("v"))
    number = F.xxhash64("id", "v")
    placed = rows.select("*", number.alias("number"), shards_of.alias("shards")).withColumn("home", F.pmod("number", "shards").cast("int"))
    key = F.concat_ws("/", F.size("v"), "home")
    stored = placed.select(key.alias("shard"), F.lit(False).alias("asking"), "id", "v", F.lit(_LOWEST).alias("least"), "number")
    tasks = sum(sizes.values())

    def search(queries: DataFrame) -> DataFrame:
        dealt = stored.unionAll(queries).repartition(tasks, "shard").sortWithinPartitions("shard", "asking")
        return store(dealt.mapInArrow(_search_shards(k), "number long, query_id long, vec_id long, score long"), "matches").rows

    asked = placed.where("asks")
    near = search(asked.select(key.alias("shard"), F.lit(True), "id", "v", F.lit(_LOWEST), "number"))
    if max(sizes.values()) > 1:
        reached = near.groupBy("number").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).otherwise(_LOWEST).alias("least"))
        others = asked.join(reached, "number", "left").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards").cast("int") - 1)))
        near = near.unionAll(search(others.where("other <> home").select(
            F.concat_ws("/", F.size("v"), "other"), F.lit(True), "id", "v", F.coalesce("least", F.lit(_LOWEST)), "number"
        )))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
