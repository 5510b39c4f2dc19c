"""Exact top-k search by inner product, with Fagin's threshold algorithm.

Candidates and queries are hash-partitioned into blocks of bounded size, and each pair of query and
candidate blocks is processed in one task. The task sorts the candidates along every dimension and
scans the lists in lockstep, starting from the end that maximizes the query's score. A row seen in
any list is scored in full. The values at the current depth give an upper bound on the score of any
unseen row, so a query stops once its kth score exceeds it. The per-block results are then merged.
"""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
)

from reelkeep.llm.arrays import (
    from_lists,
    lengths_to_row_indices,
    positions_within_runs,
    concat_ranges,
)
from reelkeep.llm.corpus import deduplicate_by_id
from reelkeep.llm.tasks import Columns, map_group_pairs
from reelkeep.operators.keyed import top_per_key
from reelkeep.workspace import materialize_with_metrics

_INT64_INFO = np.iinfo(np.int64)
_NO_SCORE = _INT64_INFO.min
# An inner product is exact in float64 if both vectors' squared norms are below this limit.
_FLOAT64_EXACT_LIMIT = 2.0**52
# Queries scan the lists in batches, so that rows are scored by matrix products of bounded size.
_MAX_BUFFERED_SCORES = 2**21
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint, rows_scored bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to 64 bits.

    Returns null if any component is null or non-finite.
    """
    values = vector.cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    return when(is_finite, transform(values, lambda value: floor(value * scale)))


def _as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values, offsets = from_lists(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    lengths = np.diff(offsets)
    matrix[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact inner product of every row of ``left`` with every row of ``right``."""

    def to_float64(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        floats = matrix.astype(float)
        is_large = np.einsum("ij,ij->i", floats, floats) >= _FLOAT64_EXACT_LIMIT
        floats[is_large] = 0
        return floats, is_large

    def saturating_matmul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.clip(
            a.astype(object) @ b.astype(object).T, -_INT64_INFO.max, _INT64_INFO.max
        )

    (left_floats, left_is_large), (right_floats, right_is_large) = to_float64(
        left
    ), to_float64(right)
    products = (left_floats @ right_floats.T).astype(np.int64)
    if left_is_large.any():
        products[left_is_large] = saturating_matmul(left[left_is_large], right)
    if right_is_large.any():
        products[:, right_is_large] = saturating_matmul(left, right[right_is_large])
    return products


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores, descending, and their ids. Ties go to the smaller id."""
    kth_scores = np.partition(scores, -k, axis=1)[:, -k, None]
    rows, _ = indices = np.nonzero(scores >= kth_scores)
    scores, ids = scores[indices], ids[indices]
    top_indices = np.lexsort((ids, ~scores, rows))[positions_within_runs(rows) < k]
    return scores[top_indices].reshape(-1, k), ids[top_indices].reshape(-1, k)


class _SortedListIndex:
    """An index over a block of candidates, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._ascending = np.argsort(vectors, axis=0).astype(np.int32)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> Columns:
        """Return each query's top ``k`` candidates in this block and the number of rows scored."""
        scores, ids = np.full((2, len(queries), k), _NO_SCORE)
        rows_scored = np.zeros(len(queries), np.int64)
        seen = np.zeros(len(self._ids), bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and not seen.all():
            accessed = self._rows_between(queries[active], depth, 2 * depth + 1)
            new_rows = np.flatnonzero(accessed & ~seen)
            depth = 2 * depth + 1
            seen[new_rows] = True
            rows_scored[active] += len(new_rows)

            new_scores = _inner_products(queries[active], self._vectors[new_rows])
            new_ids = np.broadcast_to(self._ids[new_rows], new_scores.shape)
            if skip_own:
                new_scores[new_ids == query_ids[active, None]] = _NO_SCORE
            scores[active], ids[active] = _select_top_k(
                np.hstack([scores[active], new_scores]),
                np.hstack([ids[active], new_ids]),
                k,
            )
            # Continue on equality: an unseen row that ties the kth score may have a smaller id.
            active = active[scores[active, -1] <= self._bound(queries[active], depth)]
        query_rows, ranks = indices = np.nonzero(scores != _NO_SCORE)
        return (
            query_ids[query_rows],
            ids[indices],
            scores[indices],
            rows_scored[query_rows] * (ranks == 0),
        )

    def _rows_between(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        """Sorted access: mark the rows at depths ``[start, end)`` in any query's scan direction."""
        accessed = np.zeros(len(self._ids), bool)
        accessed[self._ascending[::-1][start:end, (queries >= 0).any(axis=0)]] = True
        accessed[self._ascending[start:end, (queries < 0).any(axis=0)]] = True
        return accessed

    def _bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of any row not seen before ``depth``."""
        depth = min(depth, len(self._ids) - 1)
        frontier = np.take_along_axis(
            self._vectors, self._ascending[[-1 - depth, depth]], axis=0
        )
        by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        return _inner_products(by_sign, frontier.reshape(1, -1)).ravel()


def _search_block(
    width: int,
    k: int,
    skip_own: bool,
    candidates: pa.RecordBatch,
    queries: pa.RecordBatch,
) -> Columns:
    index = _SortedListIndex(
        candidates["id"].to_numpy(), _as_matrix(candidates["vector"], width)
    )
    ids = queries["id"].to_numpy()
    vectors = _as_matrix(queries["vector"], width)
    chunks = np.array_split(
        np.arange(len(ids)), len(ids) * len(candidates) // _MAX_BUFFERED_SCORES + 1
    )
    return np.hstack(
        [index.search(ids[chunk], vectors[chunk], k, skip_own) for chunk in chunks]
    )


def _prepare_vectors(df: DataFrame, id_col: str) -> tuple[DataFrame, int, int]:
    """Materialize deduplicated, valid vectors and return them with their count and max width."""
    df = deduplicate_by_id(df.select(id_col, "vector"), id_col, "vector")
    vector = col("vector").cast("array<bigint>")
    valid = df.where(forall(vector, isnotnull))
    materialized, metrics = materialize_with_metrics(
        valid.select(col(id_col).cast("bigint").alias("id"), vector),
        count=count("*"),
        width=F.max(size("vector")),
    )
    return materialized, metrics["count"], metrics["width"] or 1


def search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = False,
    block_values: int = 2**20,
) -> DataFrame:
    """Return per-block results for ``search_top_k``. Sum ``rows_scored`` to get a query's cost."""
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, query_count, query_width = _prepare_vectors(queries, "query_id")
    candidates, candidate_count, candidate_width = _prepare_vectors(
        candidates, "vec_id"
    )
    width = max(query_width, candidate_width)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = {
        "query_block": max(ceil(query_count * width / block_values), 1),
        "candidate_block": max(
            ceil(candidate_count * width / block_values), parallelism
        ),
    }

    def assign_block_pairs(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
        bucketed = df.withColumn(
            block_col, pmod(F.hash("id"), lit(num_blocks[block_col]))
        )
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), lit(num_blocks[other_col] - 1)))
        )
        pair_id = col("query_block") * num_blocks["candidate_block"] + col(
            "candidate_block"
        )
        return replicated.select("id", "vector", pair_id.alias("meeting"))

    return map_group_pairs(
        assign_block_pairs(candidates, "candidate_block", "query_block"),
        assign_block_pairs(queries, "query_block", "candidate_block"),
        "meeting",
        partial(_search_block, width, k, skip_own),
        _RESULT_SCHEMA,
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = False,
    block_values: int = 2**20,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` candidates per ``query_id``.

    Both inputs need their id column and an integer ``vector``; other columns are ignored. Ties go
    to the smaller ``vec_id``, and ``skip_own`` excludes the candidate with the query's id. A block
    holds about ``block_values`` vector components.

    Rows with a null id, vector or component are dropped, and duplicate ids keep their greatest
    vector. Short and empty vectors are zero-padded, and scores are clamped to 64 bits. If either
    input is empty, the result is empty.
    """
    block_results = search_blocks(queries, candidates, k, skip_own, block_values)
    ranked = top_per_key(
        block_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
