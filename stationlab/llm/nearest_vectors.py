"""Exact search for the vectors with the highest inner products.

Vectors are dealt out to shards of bounded size.  Each shard builds a KD-tree:
median splits on the widest component, with a tight box around every node.  A
query goes down the tree best-first, by the highest product that a node's box
allows, and stops when no box can reach the query's kth best score.

Queries first search their own shard.  The kth score found there goes with them
to the other shards, which return only what reaches it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.session import checkpoint_root

LEAF_ROWS = 256
SHARD_ROWS = 8192
#: Queries that search one shard together.
QUERY_ROWS = 8192

FOUND = "query_id long, vec_id long, score long"
NOTHING = np.iinfo(np.int64).min


class KdTree:
    """Rows in leaf order, and per node its box, its rows and its children."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.low, self.high, self.rows, self.children = [], [], [], []
        self._grow(vectors, 0, len(vectors))
        self.vectors = vectors[self.order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, vectors: np.ndarray, start: int, end: int) -> int:
        own, node = vectors[self.order[start:end]], len(self.rows)
        low, high = own.min(axis=0), own.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.rows.append((start, end))
        self.children.append(())
        if end - start > LEAF_ROWS and (high > low).any():
            middle = (end - start) // 2
            split = np.argpartition(own[:, np.argmax(high - low)], middle)
            self.order[start:end] = self.order[start:end][split]
            self.children[node] = (
                self._grow(vectors, start, start + middle), self._grow(vectors, start + middle, end)
            )
        return node

    def search(self, queries: np.ndarray, own: np.ndarray, count: int, least: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores that may belong to each query's best.

        own is the query's own row in this tree, which does not count, or -1.
        Scores below least are not returned.
        """
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        found = []
        for query, skip, bound, floor in zip(queries, own.tolist(), bounds, least.tolist(), strict=True):
            rows, scores = np.zeros(0, np.int64), np.zeros(0)
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= floor:
                _, node = heapq.heappop(heap)
                if self.children[node]:
                    for child in self.children[node]:
                        if bound[child] >= floor:
                            heapq.heappush(heap, (-bound[child], child))
                    continue
                start, end = self.rows[node]
                score = self.vectors[start:end] @ query
                good = np.flatnonzero(score >= floor)
                at = self.order[start + good]
                if skip >= 0:
                    good, at = good[at != skip], at[at != skip]
                rows, scores = np.concatenate((rows, at)), np.concatenate((scores, score[good]))
                if len(scores) >= count:
                    floor = max(floor, np.partition(scores, -count)[-count])
                    rows, scores = rows[scores >= floor], scores[scores >= floor]
            found.append((rows, scores))
        return found


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles, which hold their products exactly."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def found_rows(tree: KdTree, ids: np.ndarray, query_ids: np.ndarray, found: list, count: int) -> dict[str, np.ndarray]:
    """The best of what was found, ties to the smaller id."""
    parts = []
    for query_id, (rows, scores) in zip(query_ids.tolist(), found, strict=True):
        best = np.lexsort((ids[rows], -scores))[:count]
        parts.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    columns = zip(*parts, strict=True) if parts else ([np.zeros(0)],) * 3
    return {n: np.concatenate(c).astype(np.int64) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)}


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """(vec_id, v) with v = floor(scale * x) per component, as longs.

    Vectors that are null, empty, or hold a null or non-finite component are
    left out, and so are rows without an id.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda e: F.floor(e * scale)).alias("v")
    )


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20, scale: float = 64.0) -> DataFrame:
    """The count highest inner products of each query with the other vectors.

    vectors has vec_id and embedding; is_query picks the rows to search for.
    Returns query_id, rank from 1, vec_id and score, ties to the smaller vec_id,
    and fewer rows if there are fewer vectors.  Only vectors of the same length
    are compared.  Rows that repeat a query's vec_id count as its own row.
    """
    checkpoint_root(vectors.sparkSession)
    rows = whole_vectors(vectors, scale).withColumn("asks", is_query)
    lengths = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"))
    shards = lengths.select("size", F.ceil(F.col("n") / SHARD_ROWS).cast("int").alias("shards"))
    rows = (
        rows.join(shards, F.size("v") == F.col("size"))
        .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int"))
        .dropDuplicates(["vec_id", "v"]).checkpoint()
    )

    def search_own(table: pa.Table) -> pa.Table:
        ids, own = table["vec_id"].to_numpy(), matrix(table["v"])
        asks = np.flatnonzero(table["asks"].to_numpy())
        tree = KdTree(own)
        found = tree.search(own[asks], asks, count, np.full(len(asks), -np.inf))
        return pa.table(found_rows(tree, ids, ids[asks], found, count))

    own = rows.groupBy("size", "shard").applyInArrow(search_own, FOUND).where("vec_id <> query_id").checkpoint()
    floors = own.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    queries = (
        rows.where("asks").join(floors, F.col("vec_id") == F.col("query_id"), "left")
        .withColumn("least", F.when(F.col("n") >= count, F.col("least")).otherwise(F.lit(NOTHING)))
        .select(
            F.col("size").alias("of_size"), F.col("vec_id").alias("query_id"), F.col("v").alias("q"),
            "least", "shards", F.col("shard").alias("home"),
        )
    )
    blocks = F.greatest(F.lit(1), F.ceil(F.lit(queries.count() / QUERY_ROWS)).cast("int"))
    asked = (
        queries.withColumn("to_shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .where("to_shard <> home")
        .withColumn("of_block", F.pmod(F.xxhash64("query_id"), blocks).cast("int"))
        .select("of_size", "to_shard", "of_block", "query_id", "q", "least")
    )
    held = rows.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).select("size", "shard", "block", "vec_id", "v")

    def search_other(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return pa.table({n: np.zeros(0, np.int64) for n in ("query_id", "vec_id", "score")})
        tree, asks = KdTree(matrix(vectors["v"])), matrix(queries["q"])
        least = queries["least"].to_numpy().astype(np.float64)
        found = tree.search(asks, np.full(len(asks), -1), count, least)
        return pa.table(found_rows(tree, vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy(), found, count))

    others = (
        held.groupBy("size", "shard", "block").cogroup(asked.groupBy("of_size", "to_shard", "of_block"))
        .applyInArrow(search_other, FOUND).where("vec_id <> query_id")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        own.unionByName(others).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
