"""Exact top-k inner product search with pivot-based pruning.

Distances from each vector to a set of pivots are precomputed. By the triangle inequality, the
maximum absolute difference between two vectors' pivot distances is a lower bound on their distance
d. Since the inner product is (|q|^2 + |x|^2 - d^2) / 2, this gives an upper bound on their score.
Each query scores candidates in descending order of that bound and stops early once the next bound
is below its k-th best score (based on LAESA; Micó, Oncina and Vidal).
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from viewledger.llm.batches import RaggedArray
from viewledger.operators.skew import top_n_per_group

# Number of vectors sampled per pivot during pivot selection.
_SAMPLED_PER_PIVOT = 32
# Candidates scored before the first early-stopping check. The batch size then grows 4x per step.
_FIRST_STEP = 32
# Bounds are relaxed by this fraction of the squared norms, well above their rounding error.
_TOLERANCE = 1e-5
_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x); return null for null or non-finite input."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(scale * x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    pivots: int = 32,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both DataFrames need an integer `vec_id` and an integer array `vector`; other columns are
    ignored. A query never matches its own id, and ties go to the smaller id. Rows with a null id,
    vector or component are dropped, duplicate rows count once, and different vectors with the same
    query id are ranked together. Shorter vectors are zero-padded and scores are clamped to the
    int64 range. The result is empty if there are no queries or no candidates.

    Queries and candidates are hash-partitioned into blocks of about `block_rows` rows. The hash
    includes the id, so duplicate vectors do not cause skew. Each pair of blocks is searched
    independently and contributes up to `k` rows per query to the final ranking.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_query_blocks = max(1, ceil(queries.count() / block_rows))
    n_vector_blocks = max(1, ceil(vectors.count() / block_rows))
    pivot_vectors = choose_pivots(vectors, pivots)

    def compute_distances(column: pa.Array) -> pa.Array:
        table = pivot_distances(_to_matrix(column), pivot_vectors)
        return RaggedArray.of_lengths(
            table.ravel(), np.full(len(table), len(pivot_vectors))
        ).to_lists()

    def assign_blocks(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ) -> DataFrame:
        return df.select(
            "*",
            arrow_udf(compute_distances, "array<float>")("vector").alias("table"),
            pmod(F.hash("vec_id", "vector"), lit(n_blocks)).alias(block_col),
        ).withColumn(other_col, explode(sequence(lit(0), lit(n_other_blocks - 1))))

    def search(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        matches = search_block(Block.of(query_rows), Block.of(vector_rows), k)[0]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], matches.T)))

    keys = ["query_block", "vector_block"]
    query_groups = assign_blocks(
        queries, keys[0], n_query_blocks, keys[1], n_vector_blocks
    ).groupBy(*keys)
    vector_groups = assign_blocks(
        vectors, keys[1], n_vector_blocks, keys[0], n_query_blocks
    ).groupBy(*keys)
    matches = query_groups.cogroup(vector_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_matches = top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select("query_id", col("place").alias("rank"), "vec_id", "score")


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Select up to `count` pivots by farthest-first traversal, starting from the origin.

    Samples 32 vectors per pivot. The choice of pivots affects only performance, not the results.
    """
    shuffled = vectors.orderBy(xxhash64("vec_id", "vector")).select("vector")
    sample_table = shuffled.limit(count * _SAMPLED_PER_PIVOT).toArrow()
    sample = _to_matrix(sample_table["vector"].combine_chunks())
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(count - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, pivot_distances(sample, pivots[-1][None])[:, 0]
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    vectors, pivots = (
        matrix.astype(np.float64) for matrix in _pad_to_same_width(vectors, pivots)
    )
    columns = [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    return np.column_stack(columns).astype(np.float32)


@dataclass(frozen=True)
class Block:
    """A block of vectors with their ids and pivot distances."""

    ids: np.ndarray
    vectors: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        matrices = (
            _to_matrix(rows[name].combine_chunks()) for name in ("vector", "table")
        )
        return cls(rows["vec_id"].to_numpy(), *matrices)


def search_block(queries: Block, candidates: Block, k: int) -> tuple[np.ndarray, int]:
    """Return the top-k (query id, candidate id, score) rows and the number of scores computed."""
    matches = [np.empty((0, 3), np.int64)]
    n_scored = 0
    if not len(queries.ids) or not len(candidates.ids):
        return matches[0], n_scored
    query_matrix, candidate_matrix = _pad_to_same_width(
        queries.vectors, candidates.vectors
    )
    query_sq_norms, sq_norms = (
        np.square(m, dtype=np.float64).sum(axis=1)
        for m in (query_matrix, candidate_matrix)
    )
    if query_sq_norms.max() * sq_norms.max() >= (_LONG.max / 2) ** 2:
        query_matrix, candidate_matrix = query_matrix.astype(
            object
        ), candidate_matrix.astype(object)
    distances_by_pivot = np.ascontiguousarray(candidates.table.T)
    slack = _TOLERANCE * np.square(candidates.table.max(axis=1), dtype=np.float64)

    for query_id, query, query_sq_norm, row in zip(
        queries.ids, query_matrix, query_sq_norms, queries.table
    ):
        min_distances = (
            np.abs(distances_by_pivot - row[:, None]).max(axis=0).astype(np.float64)
        )
        bounds = (
            (query_sq_norm + sq_norms - min_distances**2) / 2
            + slack
            + _TOLERANCE * float(row.max()) ** 2
        )
        pending = np.argsort(-bounds)
        pending = pending[candidates.ids[pending] != query_id]
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size = _FIRST_STEP
        while len(pending) and (
            len(ids) < k or max(bounds[pending[0]], _LONG.min) >= scores[-1]
        ):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            batch_scores = np.clip(
                candidate_matrix[batch] @ query, _LONG.min, _LONG.max
            ).astype(np.int64)
            ids, scores = _top_k(
                np.append(ids, candidates.ids[batch]),
                np.append(scores, batch_scores),
                k,
            )
            n_scored += len(batch)
        matches.append(np.column_stack([np.full(len(ids), query_id), ids, scores]))
    return np.concatenate(matches), n_scored


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, ~scores))[:k]
    return ids[order], scores[order]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    has_no_nulls = forall("vector", lambda x: x.isNotNull())
    return typed.where(col("vec_id").isNotNull() & has_no_nulls).distinct()


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    rows = RaggedArray.of_lists(lists)
    mask = np.arange(rows.lengths.max(initial=0)) < rows.lengths[:, None]
    matrix = np.zeros(mask.shape, rows.values.dtype)
    matrix[mask] = rows.values
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    ]
