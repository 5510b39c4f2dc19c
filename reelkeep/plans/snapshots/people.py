"""Scheduled snapshot and recovery jobs for the person table.

Each job first backfills any required snapshots that are missing from the target. Sequence numbers
in the results are relative to the job's own schedule, regardless of other snapshots in the target.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from reelkeep.backups.manifests import DIFFERENTIAL, FULL, INCREMENTAL
from reelkeep.backups.snapshots import (
    CYCLE_START,
    SIX_DAY_CYCLE,
    Slot,
    SnapshotStore,
    schedule,
)
from reelkeep.catalog.reading import open_catalog
from reelkeep.operators.differences import require_same_rows
from reelkeep.people.archive import ChangeArchive
from reelkeep.people.changes import people_as_of, read_changes
from reelkeep.people.requests import PEOPLE
from reelkeep.sources.tables import StoredTable
from reelkeep.workspace import (
    materialize,
    output_folder,
    create_report_df,
    run_concurrently,
)

# The snapshots needed to restore day four of the six-day cycle.
FOUR_DAY_CHAIN = ((16, FULL), (64, DIFFERENTIAL), (80, INCREMENTAL), (96, INCREMENTAL))


class PeopleBackups:
    """Manages snapshots of the person table, built from the initial load and the change log."""

    def __init__(self, spark: SparkSession, data_dir: str, target: str | None) -> None:
        self.store = SnapshotStore(
            spark, output_folder(spark, target, "snapshots"), [PEOPLE]
        )
        self._people = open_catalog(spark, data_dir, rows=[PEOPLE.name]).read(
            PEOPLE.name
        )
        self._changes = read_changes(spark, data_dir)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the live table as of ``timestamp``."""
        return people_as_of(self._people, self._changes, timestamp)

    def catch_up(self, slots: list[Slot]) -> list[int]:
        """Take missing or incomplete snapshots, parents first, and return each slot's ``seq``."""
        seq_by_slot = self.store.place(slots)

        def take_snapshot(slot: Slot) -> None:
            number, snapshot_type, taken_at, parent = slot
            tables = {PEOPLE.name: self.as_of(taken_at)}
            self.store.take(
                seq_by_slot[number],
                snapshot_type,
                taken_at,
                tables.get,
                seq_by_slot.get(parent),
            )

        def get_dependencies(slot: Slot) -> list[Slot]:
            return [other for other in slots if other.number == slot.parent]

        run_concurrently(self.store.spark, take_snapshot, slots, after=get_dependencies)
        return list(seq_by_slot.values())


def run_snapshot_schedule(
    spark: SparkSession,
    data_dir: str,
    start: datetime = CYCLE_START,
    target: str | None = None,
) -> DataFrame:
    """Take the nine snapshots of a six-day cycle and return their metadata."""
    backups = PeopleBackups(spark, data_dir, target)
    slots = schedule(start, SIX_DAY_CYCLE)
    snapshots = [
        backups.store.links(seq)[PEOPLE.name] for seq in backups.catch_up(slots)
    ]
    return create_report_df(
        spark,
        [
            (
                *slot,
                snapshot.table_rows,
                snapshot.inserted,
                snapshot.updated,
                snapshot.deleted,
            )
            for slot, snapshot in zip(slots, snapshots, strict=True)
        ],
        "seq int, snapshot_type string, taken_at timestamp, parent_seq int, table_rows bigint, "
        "inserted bigint, updated bigint, deleted bigint",
    )


def _read_last_delta(backups: PeopleBackups, slots: list[Slot]) -> DataFrame:
    delta_df = backups.store.changes(backups.catch_up(slots)[-1], PEOPLE.name)
    return delta_df.select("nconst", "op", *PEOPLE.value_names)


def snapshot_differential(
    spark: SparkSession,
    data_dir: str,
    start: datetime = CYCLE_START,
    target: str | None = None,
) -> DataFrame:
    """Take a differential snapshot and return the net changes since the stored full snapshot."""
    return _read_last_delta(
        PeopleBackups(spark, data_dir, target), schedule(start, FOUR_DAY_CHAIN[:2])
    )


def snapshot_incremental(
    spark: SparkSession,
    data_dir: str,
    start: datetime = CYCLE_START,
    target: str | None = None,
) -> DataFrame:
    """Take an incremental snapshot and return the net changes since its parent snapshot."""
    return _read_last_delta(
        PeopleBackups(spark, data_dir, target), schedule(start, FOUR_DAY_CHAIN)
    )


def restore_snapshot_chain(
    spark: SparkSession,
    data_dir: str,
    start: datetime = CYCLE_START,
    target: str | None = None,
) -> DataFrame:
    """Restore the person table from a snapshot chain alone and verify it against the live table.

    Fails without publishing if any snapshot in the chain is missing, incomplete or corrupt, or if
    the restored rows differ from the live table.
    """
    backups = PeopleBackups(spark, data_dir, target)
    slots = schedule(start, FOUR_DAY_CHAIN)
    store = backups.store
    seqs = backups.catch_up(slots)
    chain_position = array_position(lit(seqs), col("source_link")).cast("int")
    restored_df = materialize(
        store.restore(seqs[-1], PEOPLE.name).withColumn("source_link", chain_position)
    )
    live_df = backups.as_of(slots[-1].taken_at)
    require_same_rows(
        live_df,
        restored_df.drop("source_link"),
        PEOPLE.key,
        "the restored person table",
    )
    restored_table = StoredTable(spark, f"{store.path}/restored", PEOPLE.schema)
    restored_table.replace(restored_df)
    return restored_table.read(extra="source_link int")


def point_in_time_recovery(
    spark: SparkSession,
    data_dir: str,
    at: datetime = datetime(2025, 3, 4, 12, 30, tzinfo=UTC),
    target: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Recover the person table to a point in time by replaying changes onto a base snapshot.

    Changes come from ``archive`` (written by ``stream_archive_changes``) if set, else ``data_dir``.
    """
    if archive:
        changes_df = ChangeArchive(spark, archive).up_to_day_of(at)
    else:
        changes_df = read_changes(spark, data_dir)
    store = SnapshotStore(spark, output_folder(spark, target, "recovery"), [PEOPLE])
    # The base snapshot predates all changes, so it precedes every scheduled snapshot.
    base_seq = 0
    if not store.links(base_seq):
        store.take(
            base_seq, FULL, datetime.now(UTC), open_catalog(spark, data_dir).read
        )
    base_df = store.restore(base_seq, PEOPLE.name).select(*PEOPLE.column_names)
    recovered_table = StoredTable(
        spark, f"{store.path}/recovered", f"{PEOPLE.schema}, last_lsn bigint"
    )
    recovered_table.replace(people_as_of(base_df, changes_df, at))
    return recovered_table.read()
