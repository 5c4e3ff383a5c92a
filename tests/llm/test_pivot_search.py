"""Test exact top-k search against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from viewledger.llm.pivot_search import (
    Block,
    pivot_distances,
    quantize,
    search_block,
    top_inner_products,
)


def brute_force(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def search(spark, queries, rows, **options):
    dfs = (
        spark.createDataFrame(r, "vec_id long, vector array<long>")
        for r in (queries, rows)
    )
    dfs_with_conflicts = (
        df.withColumns({"score": lit("x"), "table": lit(1)}) for df in dfs
    )
    return sorted(
        map(tuple, top_inner_products(*dfs_with_conflicts, **options).collect())
    )


@pytest.mark.parametrize("width, spread", [(2, 3), (3, 10**8), (40, 200)])
def test_block_search_matches_brute_force_with_ties(spark, width, spread):
    vectors = (
        np.random.default_rng(width).integers(-spread, spread, (600, width)).tolist()
    )
    rows = list(enumerate(vectors + vectors[:1] * 300 + [[0] * width, [], [1]]))
    queries = rows[::3] + rows[-2:]
    assert search(spark, queries, rows, block_rows=200) == list(
        brute_force(queries, rows, 5)
    )


def test_handles_nulls_duplicates_overflow_and_empty_input(spark):
    valid_rows = [(1, [2**40, 1]), (2, [2**40, 0]), (3, [0, -4])]
    rows = [*valid_rows, *valid_rows, (None, [1, 1]), (4, None), (5, [1, None])]
    assert search(spark, [valid_rows[0], *rows[-3:]], rows) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, -4),
    ]
    assert search(spark, [], rows) == search(spark, rows, []) == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    actual = [row[0] for row in df.select(quantize(col("v"))).collect()]
    assert actual == [[128, -1], [], None, None, None, None]


def test_pivots_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-100, 100, (30, 32))
    vectors = np.repeat(centroids, 100, axis=0) + rng.integers(-5, 5, (3000, 32))
    ids = np.arange(3000)
    distances = pivot_distances(vectors, centroids)
    queries = Block(ids[::100], vectors[::100], distances[::100])
    actual, n_scored = search_block(queries, Block(ids, vectors, distances), 5)
    rows = list(enumerate(vectors.tolist()))
    assert actual.tolist() == [
        [q, v, score] for q, _, v, score in brute_force(rows[::100], rows, 5)
    ]
    assert n_scored < 0.1 * 30 * 3000
