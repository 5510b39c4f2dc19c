"""Tables derived from the person change log: SCD Type 2 history and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from reelkeep.catalog.reading import FeedCatalog, open_catalog
from reelkeep.operators.frames import union_all
from reelkeep.operators.keyed import DELETED, get_new_rows
from reelkeep.operators.ordered import WindowAggregate, OrderedGroups, number_rows
from reelkeep.people.changes import read_changes
from reelkeep.people.requests import PEOPLE
from reelkeep.sources.tables import StoredTable
from reelkeep.workspace import output_folder, save

REGISTRY_SCHEMA = "nconst string, person_id bigint, append_no int"


def person_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every person, with a validity interval for each version.

    No-op changes create no version. A delete closes the current version without opening a new one.
    """
    values = struct(*PEOPLE.value_names)
    snapshot = (
        open_catalog(spark, data_dir)
        .read(PEOPLE.name)
        .select("nconst", values.alias("state"))
    )
    changes = read_changes(spark, data_dir).select(
        "nconst",
        "lsn",
        "committed_at",
        when(col("op") != DELETED, values).alias("state"),
    )
    # Snapshot rows have a null LSN, so they sort before all changes.
    events = OrderedGroups.of(
        union_all([snapshot, changes.distinct()]), ["nconst"], ["lsn"]
    )

    state = col("state")
    state_changes = events.fold(
        previous=WindowAggregate("max", struct("lsn", "state"))
    ).where(~state.eqNullSafe(col("previous.state")))
    versions = state_changes.fold(
        earlier=WindowAggregate("sum", state.isNotNull().cast("int")),
        following=WindowAggregate("min", struct("lsn", "committed_at"), over="after"),
    )
    history = versions.rows.where(state.isNotNull()).select(
        "nconst",
        (zeroifnull("earlier") + 1).cast("int").alias("version_no"),
        "state.*",
        col("committed_at").alias("valid_from"),
        col("following.committed_at").alias("valid_to"),
        col("following").isNull().alias("is_current"),
    )
    return save(history, output_folder(spark, target, "person_history"))


def register_people(registry: StoredTable, people: DataFrame, order_col: str) -> int:
    """Append new people to the registry, assigning surrogate keys by their earliest ``order_col``.

    Keys continue from the highest existing one without gaps. Returns the number of people added.
    """
    existing = registry.read()
    last_id, last_append_no = existing.agg(
        F.max("person_id"), F.max("append_no")
    ).first()
    new_people = get_new_rows(
        existing, people.select("nconst", order_col), ["nconst"], order_col
    )
    numbered = number_rows(
        new_people, [order_col], "person_id", first=(last_id or 0) + 1
    )
    append_no = lit((last_append_no or 0) + 1).alias("append_no")
    return registry.append(numbered.select("nconst", "person_id", append_no))


def append_with_serial_ids(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign sequential surrogate keys to loaded people, then to new people in the change log."""
    registry = StoredTable(
        spark, output_folder(spark, target, "registry"), REGISTRY_SCHEMA
    )
    register_people(
        registry, FeedCatalog(spark, data_dir).eligible(PEOPLE.name), "line_no"
    )
    register_people(registry, read_changes(spark, data_dir), "lsn")
    return registry.read()
