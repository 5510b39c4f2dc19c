"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from reelkeep.operators import bloom, joins
from reelkeep.plans.estimates import changes, feeds
from tests.support import as_tuples, query_catalog


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def values(data_dir: str, feed: str, column: str) -> Counter:
    rows = query_catalog(
        data_dir, f"SELECT {column} FROM {feed} WHERE {column} IS NOT NULL"
    )
    return Counter(value for (value,) in rows)


def approx_count(exact_count: int):
    return pytest.approx(exact_count, abs=max(0.05 * exact_count, 2))


def test_distinct_id_counts_are_within_error_bounds(spark, data_dir):
    estimates = as_tuples(feeds.approx_feed_key_counts(spark, data_dir))
    assert len(estimates) == 9
    for feed, column, value_count, estimate in estimates:
        exact = values(data_dir, feed, column)
        assert (value_count, estimate) == (exact.total(), approx_count(len(exact)))


def test_hot_key_counts_are_within_error_bounds(spark, data_dir):
    hot_keys = as_tuples(feeds.approx_hot_keys(spark, data_dir))
    for feed, columns in feeds.LINK_COLUMNS.items():
        for column in columns:
            exact = values(data_dir, feed, column)
            total = exact.total()
            approx = {
                key: count
                for *source, key, count in hot_keys
                if source == [feed, column]
            }
            assert {
                key for key, count in exact.items() if count >= 0.01 * total
            } <= approx.keys()
            for key, count in approx.items():
                assert exact[key] >= 0.005 * total
                assert abs(count - exact[key]) <= 0.005 * total


def test_orphan_detection_has_no_false_positives_and_few_false_negatives(
    spark, data_dir
):
    flagged = set(as_tuples(feeds.approx_orphan_screen(spark, data_dir)))
    orphans_query = (
        "SELECT line_no, tconst, nconst FROM principals_offered WHERE orphaned"
    )
    orphans = set(query_catalog(data_dir, orphans_query))
    assert flagged <= orphans
    assert len({row[1:] for row in orphans - flagged}) <= 3


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_bloom_table_has_no_false_negatives_and_few_false_positives(
    spark, target, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_limit)
    bloom.BloomTable.build(spark.range(100_000), 100_000, target)
    marked_df = bloom.BloomTable.load(spark, target).mark(
        spark.range(200_000), "id", "maybe"
    )
    assert marked_df.where("id < 100000 AND NOT maybe").count() == 0
    assert marked_df.where("id >= 100000 AND maybe").count() < 200


def test_lag_percentiles_are_within_rank_error_bounds(spark, data_dir):
    daily_lags = defaultdict(list)
    lag_query = """
        SELECT DISTINCT lsn, committed_at, epoch_us(received_at) - epoch_us(committed_at) AS lag
        FROM person_changes WHERE lag IS NOT NULL
    """
    for _, committed_at, lag in query_catalog(data_dir, lag_query):
        daily_lags[committed_at.date()].append(lag)
    estimates = as_tuples(changes.approx_lag_percentiles(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (day, len(lags)) for day, lags in daily_lags.items()
    }
    for day, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            ranks = [
                rank
                for rank, lag in enumerate(sorted(daily_lags[day]), 1)
                if lag == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_changed_people_counts_are_within_error_bounds(spark, data_dir):
    changed = {
        (committed_at.date(), nconst)
        for committed_at, nconst in query_catalog(
            data_dir, "SELECT committed_at, nconst FROM person_changes"
        )
    }
    estimates = as_tuples(changes.approx_changed_people(spark, data_dir))
    assert {row[0] for row in estimates} == {day for day, _ in changed}
    for date, daily, cumulative in estimates:
        assert daily == approx_count(
            len({nconst for day, nconst in changed if day == date})
        )
        assert cumulative == approx_count(
            len({nconst for day, nconst in changed if day <= date})
        )
