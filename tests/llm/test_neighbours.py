"""Tests for top-k nearest neighbour search against a brute-force reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from supplyplan.llm import neighbours
from supplyplan.llm.neighbours import nearest_neighbours
from supplyplan.llm.queries import TOP_NEIGHBOURS_SQL, top_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_tables_equal, connect_duckdb

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
SCORE_FUNCTIONS = {
    "inner_product": lambda q, v: sum(a * b for a, b in zip(q, v)),
    "euclidean": lambda q, v: -sum((a - b) ** 2 for a, b in zip(q, v)),
}


def brute_force_knn(rows, queries, k, metric="inner_product"):
    def to_fixed_point(vector):
        return [math.floor(1024 * x) for x in vector]

    for query_id, query in queries:
        ranked = sorted(
            (-SCORE_FUNCTIONS[metric](to_fixed_point(query), to_fixed_point(vector)), i)
            for i, vector in rows
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_matches_brute_force_with_many_shards_blocks_and_ties(spark, metric):
    rng = random.Random(12)
    rows = [
        (
            i,
            (
                [0.5, 0.5, 0.5]
                if i % 3 == 0
                else [rng.randint(-4, 4) / 7 for _ in range(3)]
            ),
        )
        for i in range(3000)
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(2)
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 100 = 0"),
        5,
        metric,
        shard_rows=300,
        block_rows=20,
    )
    assert sorted(result_df.collect()) == list(
        brute_force_knn(rows, rows[::100], 5, metric)
    )


def test_report_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_tables_equal(
        top_neighbours(spark, data_dir).toArrow(),
        pa.table(connect_duckdb(data_dir).sql(TOP_NEIGHBOURS_SQL)),
    )


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, -2.0]),
        (2, [-1e6 - 0.001, 1e6]),
        (3, [0.5]),
        (3, [0.5]),
        (4, []),
        (5, [1e6 + 0.001, 3.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, VECTORS_SCHEMA).coalesce(1),
        "score",
        "point",
        "shard",
    )
    assert sorted(nearest_neighbours(vectors_df, vectors_df).collect()) == sorted(
        brute_force_knn(valid_rows, valid_rows, 10)
    )
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()


def test_kth_score_bound_prunes_most_kd_tree_leaves():
    points = np.random.default_rng(0).integers(0, 1000, (20_000, 2)).astype(float)
    tree = neighbours._KDTreeNode(points, np.arange(len(points)), 64)
    visited = list(
        neighbours._traverse_best_first(
            tree, points[:1], np.arange(1), np.array([-(15.0**2)]), "euclidean"
        )
    )
    assert 0 in visited[0][0] and len(visited) < len(tree.leaves()) / 50
