"""Streaming jobs for person change events, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when, window

from reelkeep.catalog.reading import open_catalog
from reelkeep.functions.numbers import widen_for_sum
from reelkeep.operators.keyed import DELETED, INSERTED, last_per_key
from reelkeep.people.archive import ChangeArchive
from reelkeep.people.changes import is_slow, lag_micros
from reelkeep.people.requests import PEOPLE
from reelkeep.streaming.follower import FileStreamConsumer
from reelkeep.streaming.merging import MergedTable

LAG_WINDOW, LAG_SLIDE = "1 hour", "15 minutes"


class Archiver(FileStreamConsumer):
    """Writes each change exactly once to the ``archive`` directory under ``target``."""

    inputs = ("person_changes",)

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, target)
        self.archive = ChangeArchive(spark, f"{self.folder}/archive").create()

    def prepare(self, changes: DataFrame) -> DataFrame:
        return changes

    def absorb(self, batch: DataFrame, label: str) -> None:
        self.archive.add(batch)

    def result(self) -> DataFrame:
        columns = ["lsn", "commit_day", "committed_at", "op", *PEOPLE.column_names]
        return self.archive.read().select(*columns)


def _merge_window_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start").agg(
        *[
            F.sum(name).alias(name)
            for name in ("change_count", "unreceived", "slow_changes")
        ],
        F.max("max_lag_us").alias("max_lag_us"),
        F.sum("total_lag_us").alias("total_lag_us"),
    )


class LagMonitor(FileStreamConsumer):
    """Measures replication lag over sliding windows, counting each change once."""

    inputs = ("person_changes",)

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, target)
        schema = (
            "window_start timestamp, change_count bigint, unreceived bigint, slow_changes bigint, "
            "max_lag_us bigint, total_lag_us decimal(38,0)"
        )
        self.windows = MergedTable(
            self.table("lag_windows", schema), _merge_window_aggregates
        )
        lag_schema = "lsn bigint, committed_at timestamp, lag bigint"
        self.counted = ChangeArchive(
            spark, f"{self.folder}/counted", lag_schema
        ).create()

    def prepare(self, changes: DataFrame) -> DataFrame:
        return changes.select("lsn", "committed_at", lag_micros().alias("lag"))

    def absorb(self, batch: DataFrame, label: str) -> None:
        lag = col("lag")
        with self.counted.adding(batch) as new_changes:
            partial_aggregates = new_changes.select(
                window("committed_at", LAG_WINDOW, LAG_SLIDE)["start"].alias(
                    "window_start"
                ),
                lit(1).alias("change_count"),
                lag.isNull().cast("int").alias("unreceived"),
                when(is_slow(lag), 1).otherwise(0).alias("slow_changes"),
                lag.alias("max_lag_us"),
                widen_for_sum(lag).alias("total_lag_us"),
            )
            self.windows.merge(partial_aggregates, label)

    def result(self) -> DataFrame:
        received_count = col("change_count") - col("unreceived")
        mean_lag = try_divide(col("total_lag_us").cast("double"), received_count)
        return (
            self.windows.read().withColumn("mean_lag_us", mean_lag).drop("total_lag_us")
        )


class PeopleReplica(FileStreamConsumer):
    """Maintains a standby replica of the person table.

    Deletes are retained as tombstones, so a late-arriving older change cannot restore a person.
    """

    inputs = ("person_changes",)

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, target)
        # Snapshot rows have a null LSN, which sorts before every change when wrapped in a struct.
        self.people = MergedTable(
            self.table("mirror", f"{PEOPLE.schema}, op string, last_lsn bigint"),
            lambda df: last_per_key(df, PEOPLE.key, struct("last_lsn")),
        )

    def seed(self, people: DataFrame) -> PeopleReplica:
        """Write the initial snapshot unless the replica is already initialized."""
        self.people.seed(people.withColumn("op", lit(INSERTED)))
        return self

    def prepare(self, changes: DataFrame) -> DataFrame:
        received = changes.where(col("received_at").isNotNull())
        return received.select(*PEOPLE.column_names, "op", col("lsn").alias("last_lsn"))

    def absorb(self, batch: DataFrame, label: str) -> None:
        self.people.merge(batch, label)

    def result(self) -> DataFrame:
        return self.people.read().where(col("op") != DELETED).drop("op")


def stream_archive_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Archive each change exactly once, partitioned by commit day, and return the archive."""
    return Archiver(spark, data_dir, target).run(every)


def stream_replication_lag(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Measure replication lag over one-hour windows that slide every 15 minutes."""
    return LagMonitor(spark, data_dir, target).run(every)


def stream_mirror_people(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    every: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Snapshot the person table, apply changes received by the standby, and return the replica.

    The snapshot is taken once, from ``catalog_dir`` if set, or from the name feed in ``data_dir``.
    """
    people = open_catalog(spark, catalog_dir or data_dir).read(PEOPLE.name)
    return PeopleReplica(spark, data_dir, target).seed(people).run(every)
