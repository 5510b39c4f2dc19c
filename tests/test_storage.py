"""Tests for stored tables, namespaces and the shared working directory."""

from __future__ import annotations

import os
import threading
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelkeep import workspace
from reelkeep.catalog.reading import open_namespace
from reelkeep.catalog.tables import TABLES
from reelkeep.sources.ledger import Ledger
from reelkeep.sources.tables import StoredTable
from reelkeep.streaming.merging import MergedTable
from tests.support import assert_rows, march_timestamp


def test_append_returns_row_count_and_is_idempotent_per_label(spark, target):
    table = StoredTable(spark, target, "id bigint")
    assert table.append(spark.range(0)) == 0
    assert table.labels() == []
    assert table.append(spark.range(2), "first") == 2
    table.replace(table.read().select((col("id") + 10).alias("id")))
    assert table.append(spark.range(2), "first") == 0
    assert_rows(table.read(), [(10,), (11,)])


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_failed_write_leaves_no_partial_output(spark, target, write):
    table = StoredTable(spark, target, "id bigint")
    table.append(spark.range(1))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        write(table, failing_df)
    assert_rows(table.read(), [(0,)])
    assert os.listdir(target) == ["v000001"]


def test_retried_task_rows_are_written_and_counted_once(spark, target):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = StoredTable(spark, target, "id bigint")
    df = spark.range(0, 60_000, 1, 2).mapInArrow(fail_on_first_attempt, table.schema)
    assert (
        table.append(df)
        == table.read().count()
        == table.read().distinct().count()
        == 60_000
    )


def test_writer_deletes_only_its_own_stale_versions(spark, target):
    StoredTable(spark, target, "id bigint").replace(spark.range(1))
    table = StoredTable(spark, target, "id bigint")
    for _ in range(5):
        table.replace(table.read())
    assert sorted(os.listdir(target)) == ["v000002", "v000005", "v000006", "v000007"]


def test_reads_have_snapshot_isolation(spark, target):
    table = StoredTable(spark, target, "id bigint")
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.append(spark.range(5, 6))
    table.replace(spark.range(7, 8))
    assert_rows(snapshot_df, [(0,)])


def test_compaction_preserves_rows_and_merge_idempotency(spark, target):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(
        StoredTable(spark, target, "id bigint, n bigint"), sum_by_id, check_every=3
    )
    for label in ("a", "b", "c", "d", "a", "c"):
        table.merge(spark.range(2).withColumn("n", lit(1)), label)
    assert len(table.stored.labels()) == 2
    assert_rows(table.read(), [(0, 4), (1, 4)])


def test_namespace_database_reflects_table_writes(spark, target):
    namespace = open_namespace(spark, target)
    namespace.create(TABLES)
    assert {table.name for table in spark.catalog.listTables(namespace.name)} == set(
        TABLES
    )

    def create_crew_df(*rows):
        return workspace.create_report_df(spark, rows, TABLES["crew_writers"].schema)

    query = f"SELECT * FROM {namespace.name}.crew_writers"
    table = namespace.table("crew_writers")
    assert_rows(spark.sql(query), [])
    table.append(create_crew_df(("tt1", "nm1")))
    assert_rows(spark.sql(query), [("tt1", "nm1")])
    table.replace(create_crew_df(("tt2", "nm2")))
    open_namespace(spark, target).create(TABLES)
    assert_rows(spark.sql(query), [("tt2", "nm2")])
    with pytest.raises(ValueError, match="already holds rows of crew_writers"):
        namespace.require_empty()


def test_create_fails_when_database_exists_at_another_location(spark, target):
    existing_namespace = open_namespace(spark, target)
    existing_namespace.create()
    with pytest.raises(ValueError, match="already exists"):
        open_namespace(spark, f"{target}/{existing_namespace.name}").create()


def test_length_limits_are_persisted_and_cannot_be_narrowed(spark, target):
    namespace = open_namespace(spark, target)
    namespace.create(["principals"])
    namespace.table("principals").widen({"job": None, "category": 100})
    reopened = open_namespace(spark, target).table("principals")
    assert [reopened.spec.length_limits[name] for name in ("job", "category")] == [
        None,
        100,
    ]
    with pytest.raises(ValueError, match="cannot be narrowed"):
        reopened.widen({"job": 4000})
    with pytest.raises(ValueError, match="no string column ordering"):
        reopened.widen({"ordering": None})


def test_materialize_writes_to_configured_shared_directory(spark):
    materialized_df = workspace.materialize(spark.range(3))
    shared_dir = workspace.shared_folder(spark).removeprefix("file:")
    assert spark.conf.get("spark.checkpoint.dir", shared_dir) in shared_dir
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_temporary_steps_deletes_only_files_created_in_scope(spark):
    def materialize_range(num_rows: int) -> Path:
        [file] = workspace.materialize(
            spark.range(num_rows, numPartitions=1)
        ).inputFiles()
        return Path(urlparse(file).path)

    existing_file = materialize_range(1)
    with workspace.temporary_steps(spark):
        temp_files = workspace.run_concurrently(
            spark, materialize_range, [2, 3]
        ).values()
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert existing_file.exists()


def test_ledger_entries_round_trip_and_cannot_be_overwritten(spark, target):
    ledger = Ledger(spark, target, "name string, at timestamp")
    assert_rows(ledger.read(), [])
    timestamp = march_timestamp(1).replace(microsecond=7)
    ledger.record("b", [{"name": "two\nlines é", "at": timestamp}, {"name": None}])
    ledger.record("a", [])
    with pytest.raises(FileExistsError):
        ledger.record("b", [])
    assert ledger.labels() == ["a", "b"]
    assert [row["name"] for row in ledger.entry("b")] == ["two\nlines é", None]
    assert_rows(ledger.read(), [("two\nlines é", timestamp), (None, None)])


def test_concurrent_tasks_run_only_after_dependencies_succeed(spark):
    barrier = threading.Barrier(2, timeout=30)
    completed = []

    def run_task(task: str) -> None:
        if task in ("fine", "broken"):
            barrier.wait()
        if task == "broken":
            raise OSError("disk full")
        completed.append(task)

    dependencies = {
        "fine": [],
        "broken": [],
        "after fine": ["fine"],
        "after broken": ["broken"],
    }
    with pytest.raises(OSError, match="disk full"):
        workspace.run_concurrently(
            spark, run_task, dependencies, after=dependencies.get
        )
    assert completed == ["fine", "after fine"]
