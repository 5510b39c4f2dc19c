"""Tests for physical plan properties that affect scalability on large, skewed data."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from reelkeep.catalog.reading import FeedCatalog
from reelkeep.operators.joins import lookup_join
from reelkeep.operators.keyed import first_per_key, top_per_key
from reelkeep.plans.loading.feeds import lookup_person_credits
from reelkeep.plans.people.writes import request_receipts
from reelkeep.plans.reports.titles import sorted_title_report
from tests.support import with_line_numbers, write_inputs


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def as_if_large(set_options):
    """Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes."""
    set_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )


@pytest.fixture
def lopsided(spark):
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key", "md5(string(id)) AS text"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_to_own_aggregate_uses_skew_join(as_if_large, lopsided, final_plan, how):
    totals_df = lopsided.groupBy("key").count()
    assert "skew=true" in final_plan(lookup_join(lopsided, totals_df, "key", how))


def test_foreign_key_check_uses_skew_join_for_hot_key(
    spark, as_if_large, tmp_path, final_plan
):
    credits = [
        (f"tt{n % 999}", str(n), f"nm{n % 3 and n % 1000}", "actor", str(hash((n, 1))))
        for n in range(60_000)
    ]
    data_dir = write_inputs(
        tmp_path,
        title_feed=with_line_numbers(*[(f"tt{n}",) for n in range(999)]),
        name_feed=with_line_numbers(*[(f"nm{n}",) for n in range(1000)]),
        principal_feed=with_line_numbers(*credits),
    )
    assert "skew=true" in final_plan(FeedCatalog(spark, data_dir).read("principals"))


@pytest.mark.parametrize("table", ["title_basics", "basics_genres", "principals"])
def test_key_scan_prunes_unbounded_text_columns(spark, small_dir, final_plan, table):
    plan = final_plan(FeedCatalog(spark, small_dir).keys(table))
    assert "FileScan parquet" in plan
    assert [
        name for name in ("primarytitle", "originaltitle", "characters") if name in plan
    ] == []


def test_first_and_top_per_key_reduce_rows_before_shuffle(lopsided, final_plan):
    assert "partial_min_by" in final_plan(first_per_key(lopsided, ["key"], "id"))
    assert ", 3, Partial" in final_plan(
        top_per_key(lopsided, ["key"], [desc("id")], 3, "rank")
    )


@pytest.mark.parametrize("job", [request_receipts])
def test_json_is_parsed_once_and_validated_without_a_shuffle(
    spark, small_dir, final_plan, job
):
    plan = final_plan(job(spark, small_dir))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


def test_lookup_filter_is_pushed_down_to_parquet_scan(spark, small_dir, final_plan):
    assert "EqualTo(nconst,nm1)" in final_plan(
        lookup_person_credits(spark, small_dir, "nm1")
    )


def test_sorted_report_preserves_order_across_files(
    spark, small_dir, target, many_blocks
):
    count = sorted_title_report(spark, small_dir, target).count()
    files = sorted(Path(target).glob("part-*"))
    assert len(files) > 1
    row_numbers = [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert row_numbers == list(range(1, count + 1))
