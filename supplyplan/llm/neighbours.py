"""Exact top-k nearest neighbour search using one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each task
searches one (shard, block) pair. Shards are processed in rounds that grow by a factor of eight. Each
query's current kth best score is its threshold for the next round, which prunes tree nodes that
cannot reach it and returns only the few vectors that do.
"""

import heapq
from collections.abc import Iterator
from itertools import count
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from supplyplan.llm.words import Ragged, concat_ranges
from supplyplan.operators.ordering import get_top_n_per_key
from supplyplan.storage import checkpoint, scratch_tables

Metric = Literal["inner_product", "euclidean"]

LEAF_SIZE = 128
QUERIES_PER_TRAVERSAL = 512
ROUND_GROWTH_FACTOR = 8

HITS_SCHEMA = "query long, query_id long, vec_id long, score long"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    metric: Metric = "inner_product",
    scale: int = 1024,
    shard_rows: int = 32_768,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` neighbours per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Components are quantized to floor(scale * x)
    so that scores and ties are exact. The score is the inner product or the negative squared distance,
    clamped to the range of a long. Ties are broken by the smaller id, and a query never matches its own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors
    are zero-padded. Neither vectors nor queries are deduplicated.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(f"cannot search for {k} neighbours by {metric}")
    spark = vectors.sparkSession

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, metric)

    def assign_partition(
        rows: DataFrame, col_name: str, num_partitions: int
    ) -> DataFrame:
        return rows.withColumn(
            col_name, pmod(xxhash64("row"), lit(num_partitions)).cast("int")
        )

    def replicate(rows: DataFrame, col_name: str, start: int, end: int) -> DataFrame:
        return rows.withColumn(col_name, explode(sequence(lit(start), lit(end - 1))))

    with scratch_tables(spark) as save:
        vectors_df, queries_df = save(_to_fixed_point(vectors, scale)), save(
            _to_fixed_point(queries, scale)
        )
        num_shards = max(
            vectors_df.count() // shard_rows + 1, spark.sparkContext.defaultParallelism
        )
        num_blocks = queries_df.count() // block_rows + 1
        vectors_df = replicate(
            assign_partition(vectors_df, "shard", num_shards).drop("row"),
            "block",
            0,
            num_blocks,
        )
        queries_df = assign_partition(
            queries_df, "block", num_blocks
        ).withColumnRenamed("row", "query")
        top_k = spark.range(0).selectExpr(
            "id AS query", "id AS query_id", "id AS vec_id", "id AS score", "0 AS rank"
        )
        start = 0
        while start < num_shards:
            end = min(max(start * ROUND_GROWTH_FACTOR, 1), num_shards)
            thresholds = top_k.where(col("rank") == k).select(
                "query", col("score").alias("floor")
            )
            vector_groups = vectors_df.where(
                col("shard").between(start, end - 1)
            ).groupBy("shard", "block")
            query_groups = replicate(
                queries_df.join(thresholds, "query", "left"), "shard", start, end
            ).groupBy("shard", "block")
            hits = (
                vector_groups.cogroup(query_groups)
                .applyInArrow(search, HITS_SCHEMA)
                .unionByName(top_k.drop("rank"))
            )
            top_k = save(
                get_top_n_per_key(hits, ["query"], [desc("score"), "vec_id"], k, "rank")
            )
            start = end
        return checkpoint(top_k.select("query_id", "rank", "vec_id", "score"))


def _to_fixed_point(vectors: DataFrame, scale: int) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return vectors.where(isnotnull("vec_id") & is_finite).select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("long"),
        transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
            "point"
        ),
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, metric: Metric) -> pa.Table:
    """Return the shard's top-k vectors for each query in the block, excluding scores below the query's ``floor``."""
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    matrix = _to_matrix(
        pa.chunked_array(
            [*shard["point"].chunks, *block["point"].chunks]
        ).combine_chunks()
    )
    points = matrix[: len(vec_ids)]
    queries = matrix[len(vec_ids) :]
    thresholds = block["floor"].fill_null(-(2**63)).to_numpy()

    # Seed each query with k placeholders at its threshold. Their row index is out of range, so they lose ties.
    scores = np.repeat(
        np.where(thresholds == -(2**63), -np.inf, thresholds.astype(matrix.dtype))[
            :, None
        ],
        k,
        axis=1,
    )
    rows = np.full(scores.shape, len(vec_ids))
    if len(points) and len(queries):
        tree = _KDTreeNode(points, np.arange(len(points)), LEAF_SIZE)
        for query_batch in _KDTreeNode(
            queries, np.arange(len(queries)), QUERIES_PER_TRAVERSAL
        ).leaves():
            for leaf, active in _traverse_best_first(
                tree, queries, query_batch, scores[:, -1], metric
            ):
                leaf_scores = _compute_scores(queries[active], points[leaf], metric)
                leaf_scores[query_ids[active, None] == vec_ids[leaf]] = -np.inf
                can_improve = (leaf_scores >= scores[active, -1:]).any(axis=1)
                active = active[can_improve]
                leaf_scores = leaf_scores[can_improve]
                candidate_scores = np.hstack((scores[active], leaf_scores))
                candidate_rows = np.hstack(
                    (rows[active], np.broadcast_to(leaf, leaf_scores.shape))
                )
                order = np.lexsort((candidate_rows, -candidate_scores))[:, :k]
                scores[active] = np.take_along_axis(candidate_scores, order, axis=1)
                rows[active] = np.take_along_axis(candidate_rows, order, axis=1)
    query_idx, rank = np.nonzero((rows < len(vec_ids)) & (scores > -np.inf))
    score = np.clip(scores[query_idx, rank], -(2**63), 2**63 - 1).astype(np.int64)
    columns = [
        block["query"].to_numpy()[query_idx],
        query_ids[query_idx],
        vec_ids[rows[query_idx, rank]],
        score,
    ]
    return pa.table(columns, ["query", "query_id", "vec_id", "score"])


class _KDTreeNode:
    """A KD-tree node holding the minimum bounding box of its rows, split at the median of the widest dimension."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_size: int):
        node_points = points[rows]
        self.rows = rows
        self.low = node_points.min(axis=0)
        self.high = node_points.max(axis=0)
        self.halves = []
        if len(rows) > leaf_size:
            order = np.argpartition(
                node_points[:, np.argmax(self.high - self.low)], len(rows) // 2
            )
            self.halves = [
                _KDTreeNode(points, rows[half], leaf_size)
                for half in np.split(order, [len(rows) // 2])
            ]

    def leaves(self) -> list[np.ndarray]:
        return [rows for child in self.halves for rows in child.leaves()] or [self.rows]

    def bound(self, queries: np.ndarray, metric: Metric) -> np.ndarray:
        """Return each query's upper bound on the score of any point in the bounding box."""
        if metric == "euclidean":
            return -np.square(queries - np.clip(queries, self.low, self.high)).sum(
                axis=1
            )
        return np.maximum(queries, 0) @ (self.high - self.low) + queries @ self.low


def _traverse_best_first(
    tree: _KDTreeNode,
    queries: np.ndarray,
    active: np.ndarray,
    kth_scores: np.ndarray,
    metric: Metric,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaves by descending upper bound, each with the indices of the queries it could still improve.

    Nearby queries share one traversal. The caller updates ``kth_scores`` in place between leaves.
    """
    tiebreaker = count()
    heap = [(0, next(tiebreaker), tree, active, tree.bound(queries[active], metric))]
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= kth_scores[active]]
        if not len(active):
            continue
        if not node.halves:
            yield node.rows, active
        for child in node.halves:
            bounds = child.bound(queries[active], metric)
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
            )


def _compute_scores(
    queries: np.ndarray, points: np.ndarray, metric: Metric
) -> np.ndarray:
    products = queries @ points.T
    if metric == "euclidean":
        return (
            2 * products
            - np.square(queries).sum(axis=1)[:, None]
            - np.square(points).sum(axis=1)
        )
    return products


def _to_matrix(points: pa.ListArray) -> np.ndarray:
    """Convert vectors to zero-padded matrix rows, using a float type wide enough to keep scores exact."""
    vectors = Ragged.of_sizes(
        points.flatten().to_numpy(), points.value_lengths().to_numpy()
    )
    width = vectors.sizes.max(initial=1)
    fits_double = (
        4 * width * np.abs(vectors.values, dtype=np.float64).max(initial=0) ** 2 < 2**53
    )
    matrix = np.zeros(
        (len(vectors), width), np.float64 if fits_double else np.longdouble
    )
    matrix[vectors.rows, concat_ranges(np.zeros_like(vectors.sizes), vectors.sizes)] = (
        vectors.values
    )
    return matrix
