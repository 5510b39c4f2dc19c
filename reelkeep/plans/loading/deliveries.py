"""Jobs that run an initial load and then apply the update batches in ``feed_updates``.

For an existing catalogue, see ``apply_delivery`` and ``compare_namespaces``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from reelkeep.catalog.addresses import row_key_columns, serialize_values
from reelkeep.catalog.reading import open_namespace
from reelkeep.catalog.refresh import Timeline
from reelkeep.catalog.tables import TABLES
from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import candidates
from reelkeep.plans.loading.upkeep import compare_namespaces
from reelkeep.specs import TableSpec
from reelkeep.workspace import run_concurrently


def _net_changes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    row = struct(*spec.column_names)
    old = col("old")
    new = col("new")
    joined = before.select(*spec.key, row.alias("old")).join(
        after.select(*spec.key, row.alias("new")), list(spec.key), "full_outer"
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return joined.where(~old.eqNullSafe(new)).select(
        *row_key_columns(spec),
        change_type.alias("effect"),
        serialize_values(spec, old).alias("old_values"),
        serialize_values(spec, new).alias("new_values"),
    )


def refresh_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the feeds, apply all update batches, and return the net row changes."""
    timeline = Timeline(spark, data_dir, target)
    initial_tables = {name: timeline.namespace.read(name) for name in TABLES}
    final_namespace = timeline.advance()

    def diff_table(name: str) -> DataFrame:
        keys = timeline.mentioned(name)
        before = candidates(initial_tables[name], keys)
        after = candidates(final_namespace.read(name), keys)
        return _net_changes(before, after, TABLES[name])

    return union_all(map(diff_table, TABLES))


def compare_catalogs(
    spark: SparkSession,
    data_dir: str,
    copied_at: datetime = datetime(2025, 3, 5, 12, tzinfo=UTC),
    target: str | None = None,
    copy_to: str | None = None,
) -> DataFrame:
    """Count per-table differences between a snapshot at ``copied_at`` and the latest catalogue."""
    timeline = Timeline(spark, data_dir, target)
    snapshot = open_namespace(spark, copy_to)
    snapshot.require_empty()
    snapshot.create(TABLES)
    source = timeline.advance(copied_at)
    run_concurrently(
        spark, lambda name: snapshot.table(name).append(source.read(name)), TABLES
    )
    return compare_namespaces(spark, timeline.advance().location, snapshot.location)
