"""The change log of the person table, as shipped from a primary to its standby."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from reelkeep.functions.times import elapsed_micros, to_micros
from reelkeep.operators.frames import union_all
from reelkeep.operators.keyed import INSERTED, replay_changes
from reelkeep.sources.inputs import read_input

SLOW_LAG_THRESHOLD = timedelta(seconds=60)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all changes. ``lsn`` defines their order; rows with the same ``lsn`` are redeliveries."""
    return read_input(spark, data_dir, "person_changes", spread=False)


def committed_before(cutoff: datetime) -> Column:
    """Check whether the primary committed a change strictly before ``cutoff``."""
    return col("committed_at") < lit(cutoff)


def received_before(cutoff: datetime) -> Column:
    """Check whether the standby received a change strictly before ``cutoff``; never null."""
    return col("received_at").isNotNull() & (col("received_at") < lit(cutoff))


def lag_micros() -> Column:
    """Return replication lag in microseconds, or null if the standby never received the change."""
    return elapsed_micros("committed_at", "received_at")


def is_slow(lag: Column) -> Column:
    """Check whether a lag in microseconds exceeds ``SLOW_LAG_THRESHOLD``."""
    return lag > to_micros(SLOW_LAG_THRESHOLD)


def people_as_of(people: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the person table after applying the changes committed strictly before ``as_of``.

    ``last_lsn`` identifies the last change applied to a row, and is null if there was none.
    """
    committed_changes = changes.where(committed_before(as_of)).withColumnRenamed(
        "lsn", "last_lsn"
    )
    change_log = union_all([people.withColumn("op", lit(INSERTED)), committed_changes])
    # Wrap the LSN in a struct so that a null sorts before every change.
    sort_key = struct("last_lsn")
    return replay_changes(
        change_log.select(*people.columns, "op", "last_lsn"), ["nconst"], sort_key
    )
