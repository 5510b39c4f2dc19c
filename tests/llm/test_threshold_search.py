"""Tests for exactness and early termination of top-k search with the threshold algorithm."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelkeep.llm.threshold_search import quantize, search_blocks, search_top_k
from reelkeep.workspace import create_report_df
from tests.support import assert_rows

INT64_MAX = 2**63 - 1


def table(spark, rows, id_column: str):
    df = create_report_df(spark, rows, f"{id_column} bigint, vector array<bigint>")
    return df.withColumns(
        dict.fromkeys(["id", "score", "rank", "query_block"], lit("extra"))
    )


def brute_force(queries, candidates, k: int):
    for query_id, query in queries:
        scored = [
            (
                -max(
                    -INT64_MAX,
                    min(INT64_MAX, sum(a * b for a, b in zip(query, vector))),
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(("width", "spread"), [(2, 2), (3, 500), (16, 50)])
def test_results_match_brute_force_across_blocks_and_ties(spark, width, spread):
    rng = random.Random(width)
    rows = [
        (n - 50, [rng.randint(-spread, spread) for _ in range(width)])
        for n in range(900)
    ]
    queries_df = table(spark, rows[::5], "query_id")
    candidates_df = table(spark, rows, "vec_id")
    result_df = search_top_k(
        queries_df, candidates_df, 5, skip_own=True, block_values=100 * width
    )
    assert_rows(result_df, brute_force(rows[::5], rows, 5))


def test_threshold_prunes_most_low_dimensional_candidates(spark):
    rng = random.Random(3)
    rows = [(n, [int(rng.gauss(0, 1000)) for _ in range(3)]) for n in range(40_000)]
    result_df = search_blocks(
        table(spark, rows[:1], "query_id"), table(spark, rows, "vec_id"), 1
    )
    assert 0 < result_df.agg(F.sum("rows_scored")).first()[0] < len(rows) / 4


def test_handles_edge_case_vectors(spark):
    valid = [
        (1, [2**40 + 1, 1]),
        (2, [2**20 + 1, -3]),
        (3, []),
        (4, [0, 0, 9]),
        (5, [-INT64_MAX]),
    ]
    rows = [*valid, valid[0], (2, [1, 1]), (6, None), (7, [1, None]), (None, [5, 5])]
    result_df = search_top_k(
        table(spark, rows, "query_id"), table(spark, rows, "vec_id"), 9, True
    )
    assert_rows(result_df, brute_force(valid, valid, 9))


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], [(1, [1])]), ([(1, [1])], [])]
)
def test_empty_queries_or_candidates_return_no_rows(spark, queries, candidates):
    result_df = search_top_k(
        table(spark, queries, "query_id"), table(spark, candidates, "vec_id"), 5
    )
    assert result_df.isEmpty()


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], [3e38], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_report_df(spark, [(vector,) for vector in vectors], "v array<float>")
    actual = [row[0] for row in df.select(quantize(col("v"), 256)).collect()]
    assert actual == [[128, -1], [], [INT64_MAX], None, None, None, None]
