"""Tests for the backup log, retention and snapshots. The corrupt entries are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from reelkeep.plans.snapshots.people import (
    point_in_time_recovery,
    run_snapshot_schedule,
)
from reelkeep.streaming.changes import stream_archive_changes
from reelkeep.workspace import create_report_df
from tests.support import (
    as_tuples,
    assert_rows,
    march_timestamp,
)


def entry(**overrides) -> str:
    return json.dumps(
        {"node": "n", "stanza": "s", "dbname": "d", "type": "full"} | overrides
    )


def run(
    backup_type: str = "full", manifest: object = None, exit_code: int = 0
) -> tuple:
    return (
        march_timestamp(1),
        march_timestamp(2),
        "n",
        "s",
        "d",
        backup_type,
        exit_code,
        json.dumps(manifest),
    )


STATES = [
    ("full", [("a", "Ann", 1, None), ("b", "Bo", None, None)]),
    ("incr", [("a", "Ann", None, 1), ("c", "", None, None)]),
    ("incr", [("a", "Ann", None, 1), ("b", "Bo", None, None)]),
    ("diff", [("b", "Bo", None, None), ("d", None, None, None)]),
    ("incr", []),
]


def test_restarted_schedule_skips_completed_snapshots(spark, awkward_dir, target):
    snapshots = as_tuples(run_snapshot_schedule(spark, awkward_dir, target=target))
    files = set(Path(target).rglob("*"))
    assert_rows(run_snapshot_schedule(spark, awkward_dir, target=target), snapshots)
    assert set(Path(target).rglob("*")) == files


def test_recovery_requires_only_base_snapshot_and_archive(spark, awkward_dir, target):
    stream_archive_changes(spark, awkward_dir, f"{target}_stream")
    expected = as_tuples(
        point_in_time_recovery(spark, awkward_dir, march_timestamp(3, 1), target)
    )
    missing_data_dir = f"{target}_lost"
    archive_dir = f"{target}_stream/archive"
    assert_rows(
        point_in_time_recovery(
            spark, missing_data_dir, march_timestamp(3, 1), target, archive_dir
        ),
        expected,
    )
