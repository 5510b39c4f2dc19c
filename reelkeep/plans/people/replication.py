"""Replication monitoring, reconciliation and failback for the person table's standby."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    timestamp_micros,
    when,
)

from reelkeep.catalog.reading import open_catalog
from reelkeep.catalog.tables import TABLES
from reelkeep.functions.times import to_micros, time_bucket
from reelkeep.operators.differences import copy_counts, difference, require_same_rows
from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import candidates
from reelkeep.operators.keyed import DELETED, apply_changes, insert_ignore, last_per_key
from reelkeep.operators.ordered import number_rows
from reelkeep.people.changes import (
    committed_before,
    is_slow,
    lag_micros,
    people_as_of,
    read_changes,
    received_before,
)
from reelkeep.people.requests import PEOPLE
from reelkeep.sources.tables import StoredTable
from reelkeep.workspace import (
    materialize,
    output_folder,
    create_report_df,
    run_concurrently,
    save,
)

DEFAULT_CHECK_TIME = datetime(2025, 3, 5, 12, tzinfo=UTC)
# Probe row used to verify that writes replicate to the standby again.
FAILBACK_PROBE = ("nmFA01", "Failback OK", None, None)


def reconcile_replica(
    spark: SparkSession,
    data_dir: str,
    at: datetime = DEFAULT_CHECK_TIME,
    target: str | None = None,
) -> DataFrame:
    """Compare the standby and primary person tables row by row at a point in time.

    Both snapshots are written under ``target``. Returns a single row with the counts of missing,
    extra and mismatched rows, and the standby's LSN lag.
    """
    people = open_catalog(spark, data_dir, rows=[PEOPLE.name]).read(PEOPLE.name)
    changes = read_changes(spark, data_dir).where(committed_before(at))
    output_dir = output_folder(spark, target, "replica")
    changes_by_side = {"source": changes, "copy": changes.where(received_before(at))}

    def write_snapshot(side: str) -> DataFrame:
        return save(
            people_as_of(people, changes_by_side[side], at).drop("last_lsn"),
            f"{output_dir}/{side}",
        )

    source, replica = run_concurrently(spark, write_snapshot, changes_by_side).values()
    received_lsn = when(received_before(at), col("lsn"))
    max_lsns = changes.agg(F.max("lsn"), F.max(received_lsn)).first()
    source_lsn, replica_lsn = (lit(lsn).cast("bigint") for lsn in max_lsns)
    return copy_counts(source, replica, PEOPLE.key).withColumns(
        {
            "source_lsn": source_lsn,
            "copy_lsn": replica_lsn,
            "lsn_lag": source_lsn - replica_lsn,
        }
    )


def _classify_change(before: Column, after: Column) -> Column:
    """Classify a row change as none, insert, delete or update. Null means the row is absent."""
    return (
        when(after.eqNullSafe(before), "none")
        .when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )


def failover_lost_writes(
    spark: SparkSession, data_dir: str, at: datetime = DEFAULT_CHECK_TIME
) -> DataFrame:
    """List the people whose committed writes would be lost in a failover at the given time.

    Each row includes the old primary's values and the repair action that brings the standby in sync.
    """
    values = struct(*PEOPLE.value_names)
    lsn = col("lsn")
    after_image = struct(when(col("op") != DELETED, values).alias("row"))
    lost_lsn = when(~received_before(at), lsn)
    affected = (
        read_changes(spark, data_dir)
        .where(committed_before(at))
        .groupBy("nconst")
        .agg(
            count_distinct(lost_lsn).alias("lost_changes"),
            F.min(lost_lsn).alias("first_lost_lsn"),
            max_by(after_image, lsn).alias("last_committed"),
            max_by(after_image, when(received_before(at), lsn)).alias("last_received"),
        )
        .where(col("lost_changes") > 0)
    )
    people = open_catalog(spark, data_dir).read(PEOPLE.name)
    baseline = people.select("nconst", values.alias("loaded"))

    primary_row = col("last_committed.row")
    last_received = col("last_received")
    standby_row = when(last_received.isNull(), col("loaded")).otherwise(
        last_received["row"]
    )
    return affected.join(baseline, "nconst", "left").select(
        "nconst",
        "lost_changes",
        "first_lost_lsn",
        _classify_change(standby_row, primary_row).alias("repair_action"),
        "last_committed.row.*",
    )


def _sync_replica(replica: StoredTable, source: StoredTable, label: str) -> None:
    changes = materialize(difference(replica.read(), source.read(), PEOPLE.key))
    replica.replace(apply_changes(replica.read(), changes, PEOPLE.key, "op"), label)


def failback_people(
    spark: SparkSession,
    data_dir: str,
    at: datetime = DEFAULT_CHECK_TIME,
    target: str | None = None,
) -> DataFrame:
    """Repair a standby promoted at the given time, resync the old primary, and verify the failback.

    Lost writes are replayed on the promoted table unless a later change supersedes them. The old
    primary is then synced from it, and a probe row is inserted and replicated back. The job is
    idempotent and fails if the tables still differ. Returns the actions applied to each person.
    """
    people = open_catalog(spark, data_dir, rows=[PEOPLE.name]).read(PEOPLE.name)
    changes = read_changes(spark, data_dir)
    is_lost = committed_before(at) & ~received_before(at)
    diverged = {
        "promoted": materialize(
            apply_changes(people, changes.where(~is_lost), PEOPLE.key, "lsn")
        ),
        "old_primary": materialize(people_as_of(people, changes, at).drop("last_lsn")),
    }
    output_dir = output_folder(spark, target, "failback")
    tables = {
        name: StoredTable(spark, f"{output_dir}/{name}", PEOPLE.schema)
        for name in diverged
    }
    for name, table in tables.items():
        if table.is_new():
            table.append(diverged[name])

    promoted, primary = tables.values()
    repairs = materialize(last_per_key(changes, PEOPLE.key, "lsn").where(is_lost))
    promoted.replace(
        apply_changes(promoted.read(), repairs, PEOPLE.key, "lsn"), "repaired"
    )
    _sync_replica(primary, promoted, "rejoined")
    probe = create_report_df(spark, [FAILBACK_PROBE], PEOPLE.schema)
    primary.replace(
        insert_ignore(primary.read(), probe, PEOPLE.key, "nconst"), "probed"
    )
    _sync_replica(promoted, primary, "probed")
    require_same_rows(
        primary.read(), promoted.read(), PEOPLE.key, "the promoted person table"
    )

    def pack_values(alias: str, df: DataFrame) -> DataFrame:
        return df.select("nconst", struct(*PEOPLE.value_names).alias(alias))

    comparison = pack_values("final", promoted.read())
    for name, df in diverged.items():
        comparison = comparison.join(pack_values(name, df), "nconst", "full_outer")
    return comparison.select(
        "nconst",
        "final.*",
        _classify_change(col("promoted"), col("final")).alias("repair_action"),
        _classify_change(col("old_primary"), col("final")).alias("rejoin_action"),
    )


def dangling_person_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned rows per deleted person and child table.

    The change log covers only the person table. A replica that applies it must also delete these
    rows to preserve referential integrity.
    """
    catalog = open_catalog(spark, data_dir, keys=["title_basics", PEOPLE.name])
    latest_changes = last_per_key(read_changes(spark, data_dir), PEOPLE.key, "lsn")
    deleted = latest_changes.where(col("op") == DELETED).select(
        "nconst",
        col("lsn").alias("deleted_lsn"),
        col("committed_at").alias("deleted_at"),
    )
    deleted = materialize(deleted)

    def count_references(table_name: str) -> DataFrame:
        links = catalog.read(table_name).select(
            "nconst", lit(table_name).alias("table_name")
        )
        grouped_candidates = candidates(links, deleted.select("nconst")).groupBy(
            *links.columns
        )
        return materialize(grouped_candidates.agg(count("*").alias("dangling_rows")))

    # Count each table in a separate job so that no task holds the joins for several tables.
    child_tables = [
        name for name, spec in TABLES.items() if PEOPLE.name in spec.parents
    ]
    return union_all(
        run_concurrently(spark, count_references, child_tables).values()
    ).join(deleted, "nconst")


def replication_outages(
    spark: SparkSession, data_dir: str, slot_minutes: int = 15, min_delayed: int = 3
) -> DataFrame:
    """Find the periods when the standby was effectively down, and the backlog in each.

    A commit-time slot is down if most of its changes arrived late or never. Only a slot with
    healthy traffic ends an outage, since an empty slot is inconclusive. Periods with fewer than
    ``min_delayed`` delayed changes are treated as noise and not reported.
    """
    slot_duration = timedelta(minutes=slot_minutes)
    lag = col("lag")
    changes = read_changes(spark, data_dir).select(
        "lsn", "committed_at", lag_micros().alias("lag")
    )
    slots = (
        changes.distinct()
        .groupBy(time_bucket("committed_at", slot_duration).alias("slot"))
        .agg(
            count("*").alias("change_count"),
            count_if(lag.isNull() | is_slow(lag)).alias("delayed_changes"),
            F.max(lag).alias("max_lag_us"),
        )
    )
    down_slots = number_rows(slots, ["slot"], "place").where(
        "2 * delayed_changes > change_count"
    )
    # Gaps and islands: the row number difference is constant across consecutive down slots.
    island_id = (col("place") - col("down_place")).alias("series")
    outages = number_rows(down_slots, ["slot"], "down_place").groupBy(island_id)
    periods = outages.agg(
        timestamp_micros(F.min("slot") * to_micros(slot_duration)).alias(
            "outage_start"
        ),
        timestamp_micros((F.max("slot") + 1) * to_micros(slot_duration)).alias(
            "outage_end"
        ),
        F.sum("change_count").alias("change_count"),
        F.sum("delayed_changes").alias("delayed_changes"),
        F.max("max_lag_us").alias("max_lag_us"),
    )
    return periods.where(col("delayed_changes") >= min_delayed).drop("series")
