"""Tests for monitoring jobs, using small synthetic event logs with hand-computed results."""

from __future__ import annotations

import json
from datetime import timedelta
from reelkeep.plans.people.replication import dangling_person_links, replication_outages
from reelkeep.plans.people.writes import stale_request_retries
from tests.support import assert_rows, march_timestamp, with_line_numbers, write_inputs

HOUR_US = 3_600_000_000


def test_outage_detection_ignores_empty_windows_and_isolated_late_events(
    spark, tmp_path
):
    lags = {
        (1, 0): 5,
        (2, 0): 0,
        (6, 0): 3,
        (6, 20): 2,
        (7, 40): 1,
        (9, 0): 0,
        (9, 30): 1,
    }
    changes = [
        (
            march_timestamp(1, *time),
            march_timestamp(1, *time) + timedelta(hours=lag),
            "U",
            "nm1",
        )
        for time, lag in lags.items()
    ]
    outages_df = replication_outages(
        spark, write_inputs(tmp_path, person_changes=with_line_numbers(*changes))
    )
    assert_rows(
        outages_df,
        [(march_timestamp(1, 6), march_timestamp(1, 7, 45), 3, 3, 3 * HOUR_US)],
    )


def test_detects_three_outages_in_sample_data(spark, medium_dir):
    assert replication_outages(spark, medium_dir).count() == 3


def test_retry_is_stale_only_if_it_restores_older_values(spark, tmp_path):
    bodies = [
        json.dumps({"nconst": "nm1", "primaryName": name})
        for name in ("Old", "New") * 2
    ]
    requests = with_line_numbers(
        *[(march_timestamp(1), None, 7, "/name_basics", None, body) for body in bodies]
    )
    stale_retries_df = stale_request_retries(
        spark, write_inputs(tmp_path, person_requests=requests)
    )
    assert_rows(stale_retries_df, [(3, "nm1", 1, 2, "New", None, None)])


def test_dangling_links_include_only_people_deleted_and_not_reinserted(spark, tmp_path):
    changes = [
        (march_timestamp(1), None, *change)
        for change in [("D", "nm1"), ("D", "nm2"), ("I", "nm2")]
    ]
    input_dir = write_inputs(
        tmp_path,
        name_feed=with_line_numbers(
            *[(f"nm{n}", "Ada", None, None, "actor,writer") for n in (1, 2, 3)]
        ),
        person_changes=with_line_numbers(*changes),
    )
    assert_rows(
        dangling_person_links(spark, input_dir),
        [("nm1", "name_professions", 2, 1, march_timestamp(1))],
    )
