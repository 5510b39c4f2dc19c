"""Tests that streaming and batch results match across batch boundaries, restarts and replays."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelkeep.catalog.loader import load_tables
from reelkeep.catalog.reading import FeedCatalog
from reelkeep.plain_sql import render_statement, plain_sql
from reelkeep.streaming import backups, changes, feeds, requests
from tests.awkward_inputs import generate_edge_case_inputs
from tests.support import (
    as_tuples,
    assert_rows,
    assert_same_table,
    march_timestamp,
    with_line_numbers,
    run_sql,
    write_input,
    write_inputs,
)

NUM_DELIVERIES = 3
INPUT_ROWS = generate_edge_case_inputs()


def plain(consumer_class):
    return lambda spark, feeds_dir, inbox, target: consumer_class(spark, inbox, target)


def make_seeded_factory(consumer_class):
    def create_consumer(spark, feeds_dir, inbox, target):
        people_df = FeedCatalog(spark, feeds_dir).read("name_basics")
        return consumer_class(spark, inbox, target).seed(people_df)

    return create_consumer


def credit_loader(spark, feeds_dir, inbox, target):
    parents = load_tables(spark, feeds_dir, ["title_basics", "name_basics"], target)
    return feeds.FeedLoader(parents, inbox, "principals")


ORDER_DEPENDENT_CONSUMERS = {
    backups.stream_backup_log: plain(backups.BackupLogWriter),
    feeds.stream_load_principals: credit_loader,
}
ORDER_INDEPENDENT_CONSUMERS = {
    backups.stream_backup_gaps: plain(backups.BackupGapMonitor),
    backups.stream_match_runs_to_posts: plain(backups.RunMatcher),
    changes.stream_archive_changes: plain(changes.Archiver),
    changes.stream_replication_lag: plain(changes.LagMonitor),
    changes.stream_mirror_people: make_seeded_factory(changes.PeopleReplica),
    requests.stream_person_requests: make_seeded_factory(requests.PeopleWriter),
    requests.stream_request_traffic: plain(requests.TrafficMonitor),
    requests.stream_client_sessions: plain(requests.SessionTracker),
}
CONSUMERS = ORDER_DEPENDENT_CONSUMERS | ORDER_INDEPENDENT_CONSUMERS


@pytest.fixture
def inbox(tmp_path) -> str:
    """Create a data directory with an empty subdirectory for each input."""
    for name in INPUT_ROWS:
        (tmp_path / "inbox" / f"{name}.parquet").mkdir(parents=True)
    return str(tmp_path / "inbox")


def write_delivery(consumer, delivery_index: int, shuffled: bool) -> None:
    for name in consumer.inputs:
        rows = sorted(INPUT_ROWS[name], key=lambda row: row[0])
        if shuffled:
            random.Random(name).shuffle(rows)
        delivery_size = len(rows) // NUM_DELIVERIES + 1
        path = f"{consumer.data_dir}/{name}.parquet/{delivery_index}.parquet"
        write_input(path, name, rows[delivery_index * delivery_size :][:delivery_size])


def fail_before_checkpoint(consumer) -> None:
    """Process a micro-batch, then fail before Spark commits it so it is replayed on restart."""
    process_batch = consumer.absorb

    def process_and_fail(batch, label):
        process_batch(batch, label)
        raise OSError("power cut")

    consumer.absorb = process_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        consumer.run()


def run_consumer(consumer_factory, shuffled: bool):
    consumer = consumer_factory()
    for delivery_index in range(NUM_DELIVERIES):
        write_delivery(consumer, delivery_index, shuffled)
        if delivery_index == 1:
            fail_before_checkpoint(consumer)
            consumer = consumer_factory()
        consumer.run()
    return consumer


def test_each_rejected_request_is_quarantined_once(spark, awkward_dir, inbox, target):
    writer = run_consumer(
        lambda: requests.PeopleWriter(spark, inbox, target), shuffled=False
    )
    rejected_sql = render_statement(
        "-- uses: people/judged_requests.sql\n"
        "SELECT request_id, status, body FROM judged_requests WHERE status <> 'accepted'"
    )
    quarantined_df = writer.quarantine.read().select("request_id", "reason", "body")
    assert_rows(quarantined_df, as_tuples(run_sql(awkward_dir, rejected_sql)))


def test_archive_is_partitioned_by_day_and_idempotent(spark, awkward_dir, target):
    archived_rows = as_tuples(
        changes.stream_archive_changes(spark, awkward_dir, target)
    )
    expected_partitions = {f"commit_day={row[1]}" for row in archived_rows}
    assert {
        path.name for path in Path(target, "archive").iterdir()
    } == expected_partitions
    assert_rows(
        changes.stream_archive_changes(spark, awkward_dir, target), archived_rows
    )


def test_backlog_is_processed_in_batches_regardless_of_file_age(
    spark, awkward_dir, inbox, target
):
    monitor = changes.LagMonitor(spark, inbox, target)
    monitor.batch_bytes = 1
    write_delivery(monitor, 0, shuffled=True)
    monitor.run()
    for index in range(1, NUM_DELIVERIES):
        write_delivery(monitor, index, shuffled=True)
        os.utime(f"{inbox}/person_changes.parquet/{index}.parquet", (index, index))
    result_df = monitor.run()
    assert len(monitor.windows.stored.labels()) == NUM_DELIVERIES
    expected = run_sql(awkward_dir, plain_sql(changes.stream_replication_lag))
    assert_same_table(result_df.toArrow(), expected)


def test_late_request_merges_two_sessions(spark, tmp_path, target):
    def ingest_requests(*minutes: int):
        times = {n: march_timestamp(1, *divmod(n, 60)).isoformat() for n in minutes}
        records = [
            dict(request_id=n, received_at=times[n], client_id=7, route="/")
            for n in times
        ]
        lines = "\n".join(map(json.dumps, records))
        (tmp_path / f"person_requests.jsonl.{minutes[0]}").write_text(lines)
        return requests.stream_client_sessions(spark, str(tmp_path), target)

    assert ingest_requests(0, 60).count() == 2
    assert_rows(
        ingest_requests(30), [(7, march_timestamp(1, 0), march_timestamp(1, 1), 3, 0)]
    )


def test_streams_tsv_credits_into_existing_catalog(spark, tmp_path, target):
    parent_feeds_dir = write_inputs(
        tmp_path / "parents",
        title_feed=with_line_numbers(("tt1",)),
        name_feed=with_line_numbers(("nm1",)),
    )
    load_tables(spark, parent_feeds_dir, ["title_basics", "name_basics"], target)
    inbox = tmp_path / "new files"
    (inbox / "title.principals.tsv").mkdir(parents=True)

    def ingest_file(name: str, *lines: str):
        (inbox / "title.principals.tsv" / name).write_text(
            "\n".join(lines).replace("|", "\t")
        )
        credits_df = feeds.stream_load_principals(spark, str(inbox), target)
        return credits_df.select("ordering", "category")

    first_df = ingest_file(
        "b.tsv", "tconst|ordering|nconst|category", "tt1|1|nm1|actor", "tt9|2|nm1|actor"
    )
    assert_rows(first_df, [(1, "actor")])
    second_df = ingest_file(
        "a.tsv", "category|nconst|tconst|ordering", "self|nm1|tt1|1", "self|nm1|tt1|2"
    )
    assert_rows(second_df, [(1, "actor"), (2, "self")])
