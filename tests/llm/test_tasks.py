"""Tests for partitioning and batching rows across Spark tasks."""

from __future__ import annotations

from pyspark import TaskContext

from reelkeep.llm.tasks import map_batches, map_group_pairs
from tests.support import assert_rows


def test_groups_are_partitioned_evenly_with_one_shuffle_per_side(spark, capsys):
    def get_stats(left, right):
        return [TaskContext.get().partitionId()], [len(left)], [len(right)]

    df = spark.range(32).selectExpr("id % 16 AS number")
    stats_df = map_group_pairs(
        df, df.where("number = 3"), "number", get_stats, "a int, b int, c int"
    )
    assert_rows(
        stats_df, [(group_id % 8, 2, 2 * (group_id == 3)) for group_id in range(16)]
    )
    stats_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("Exchange")
        == 2
    )


def test_batches_respect_byte_limit_and_isolate_oversized_rows(spark):
    df = spark.range(0, 40, 1, 1).selectExpr(
        "repeat('x', if(id = 7, 5000, 100)) AS text"
    )
    sizes_df = map_batches(
        df, lambda batch: ([len(batch)], [batch.nbytes]), "n int, size int", 1000
    )
    assert sum(row.n for row in sizes_df.collect()) == 40
    assert_rows(sizes_df.where("size > 1000").select("n"), [(1,)])
