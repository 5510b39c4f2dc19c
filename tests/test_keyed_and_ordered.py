"""Test keyed writes, running aggregates and interval operators against row-by-row references."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from reelkeep.operators import keyed
from reelkeep.operators.frames import equal_width_boundaries, split_at
from reelkeep.operators.intervals import count_events_in_window, merge_spans
from reelkeep.operators.ordered import WindowAggregate, OrderedGroups, number_rows
from reelkeep.workspace import create_report_df
from tests.support import assert_rows, march_timestamp


@pytest.fixture
def stored(spark):
    return create_report_df(
        spark, [("a", "old"), ("b", None)], "id string, value string"
    )


@pytest.fixture
def incoming(spark):
    rows = [("c", "first", 1), ("a", "new", 2), ("c", "last", 3), ("a", None, 4)]
    return create_report_df(spark, rows, "id string, value string, place int")


def test_insert_ignore_keeps_existing_rows_and_first_row_per_new_key(stored, incoming):
    merged_df = keyed.insert_ignore(stored, incoming, ["id"], "place")
    expected = [("a", "old"), ("b", None), ("c", "first")]
    assert_rows(merged_df, expected)
    assert_rows(keyed.insert_ignore(merged_df, incoming, ["id"], "place"), expected)


def test_upsert_applies_latest_row_including_nulls(stored, incoming):
    merged_df = keyed.upsert(stored, incoming, ["id"], "place")
    assert_rows(
        merged_df.select("id", "value"), [("a", None), ("b", None), ("c", "last")]
    )
    assert_rows(
        merged_df.select("id", "effect", "replaced.value"),
        [("a", "updated", "old"), ("b", "untouched", None), ("c", "inserted", None)],
    )
    rerun_df = keyed.upsert(merged_df.select("id", "value"), incoming, ["id"], "place")
    assert_rows(rerun_df.where("effect = 'unchanged'").select("id"), [("a",), ("c",)])


def test_midpoint_is_exact_for_large_and_negative_values(spark):
    for values in ([2**63 - 4, 2**63 - 3, 2**63 - 2, 2**63 - 1], [-4, -3, -2, -1]):
        rows = [(value,) for value in values]
        df = create_report_df(spark, rows, "n bigint")
        lower_df, upper_df = split_at(df, "n", equal_width_boundaries(df, "n", 2))
        assert_rows(lower_df, rows[:2])
        assert_rows(upper_df, rows[2:])


def test_each_row_is_assigned_to_exactly_one_split(spark):
    df = spark.range(1, 11)
    splits = split_at(df, "id", equal_width_boundaries(df, "id", 3))
    assert [split_df.count() for split_df in splits] == [4, 3, 3]
    assert equal_width_boundaries(df, "id", 1) == []


def test_rows_are_numbered_across_blocks(spark, many_blocks):
    values = random.Random(1).sample(range(5000), 900)
    df = create_report_df(spark, [(value,) for value in values], "n int")
    expected = [
        (value, row_no) for row_no, value in enumerate(sorted(values, reverse=True), 11)
    ]
    assert_rows(number_rows(df, [desc("n")], "row_no", first=11), expected)


def test_window_aggregates_span_blocks_of_a_skewed_key(spark, many_blocks):
    rng = random.Random(2)
    rows = [
        (rng.choice("mmmmmmabcxyz"), position, rng.choice([None, 1, 5, -7]))
        for position in range(600)
    ]
    rows += [
        ("sparse", position, 3 if position == 5 else None) for position in range(400)
    ]
    df = create_report_df(spark, rows, "key string, place int, n int")
    groups = OrderedGroups.of(df, ["key"], ["place"])
    assert groups.blocks.where("key = 'm'").select("_block").distinct().count() > 2

    def build_expected_row(key, position, n):
        non_null = [
            (other, value) for k, other, value in rows if k == key and value is not None
        ]
        preceding = [value for other, value in non_null if other < position]
        following = [value for other, value in non_null if other > position]
        total = sum(value for _, value in non_null)
        return (
            key,
            position,
            n,
            sum(preceding) if preceding else None,
            min(following, default=None),
            total,
        )

    n = col("n")
    aggregated = groups.fold(
        a=WindowAggregate("sum", n),
        b=WindowAggregate("min", n, over="after"),
        c=WindowAggregate("sum", n, over="all"),
    )
    assert_rows(aggregated.rows, [build_expected_row(*row) for row in rows])


def test_merge_spans_gap_threshold_is_inclusive(spark):
    def make_span(key, start, end):
        return (
            key,
            march_timestamp(1) + timedelta(minutes=start),
            march_timestamp(1) + timedelta(minutes=end),
        )

    spans = [
        make_span("a", 0, 200),
        make_span("a", 40, 40),
        make_span("a", 230, 230),
        make_span("a", 261, 261),
        make_span("b", 1, 1),
    ]
    df = create_report_df(
        spark,
        [(*row, 1) for row in spans],
        "key string, start timestamp, end timestamp, n int",
    )
    merged_df = merge_spans(df, "key", timedelta(minutes=30), [F.sum("n").alias("n")])
    assert_rows(
        merged_df,
        [
            (*make_span("a", 0, 230), 3),
            (*make_span("a", 261, 261), 1),
            (*make_span("b", 1, 1), 1),
        ],
    )


def test_count_events_in_window_matches_range_join(spark, many_blocks):
    rng = random.Random(3)
    window_duration = timedelta(hours=3)

    def generate_rows(count):
        times = [
            march_timestamp(1) + timedelta(minutes=30 * rng.randrange(60))
            for _ in range(count)
        ]
        return [
            (rng.choice("aaaab"), row_id, time) for row_id, time in enumerate(times)
        ]

    probes = generate_rows(200)
    events = generate_rows(150)

    def build_expected_row(key, probe_id, start):
        matches = [
            event_id
            for k, event_id, time in events
            if k == key and start <= time <= start + window_duration
        ]
        return key, probe_id, start, len(matches), min(matches, default=None)

    dfs = [
        create_report_df(spark, rows, "key string, id bigint, time timestamp")
        for rows in (probes, events)
    ]
    assert_rows(
        count_events_in_window(*dfs, ["key"], window_duration),
        [build_expected_row(*probe) for probe in probes],
    )
