"""Maintenance jobs for an existing catalogue."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelkeep.catalog.loader import COUNTS_SCHEMA, Loader
from reelkeep.catalog.reading import require_namespace
from reelkeep.catalog.refresh import refresh
from reelkeep.catalog.tables import PROVENANCE_SCHEMA, TABLES
from reelkeep.operators.constraints import summarize_integrity
from reelkeep.operators.differences import copy_counts
from reelkeep.operators.frames import row_counts, union_all
from reelkeep.sources.inputs import FEEDS, read_feeds
from reelkeep.workspace import create_report_df, run_concurrently


def _summarise_tables(
    summarise: Callable[[str], DataFrame], tables: Iterable[str]
) -> DataFrame:
    return union_all(
        summarise(t).select(lit(t).alias("table_name"), "*") for t in tables
    )


def catalog_status(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Report each table's stored, quarantined and parked row counts, write count and size in bytes.

    Reads only file listings and Parquet footers. Tables with many writes are worth compacting.
    """
    namespace = require_namespace(spark, catalog_dir)
    loader = Loader(namespace)
    counts = [
        row_counts({name: open_table(name).read() for name in TABLES})
        for open_table in (namespace.table, loader.quarantine, loader.parked)
    ]

    def get_table_status(name: str) -> tuple:
        table = namespace.table(name)
        size_bytes = table.files.usage(table.location).size
        return name, *[count[name] for count in counts], len(table.labels()), size_bytes

    return create_report_df(
        spark,
        map(get_table_status, TABLES),
        "table_name string, stored_rows bigint, quarantined_rows bigint, parked_rows bigint, "
        "writes int, stored_bytes bigint",
    )


def verify_catalog(
    spark: SparkSession, catalog_dir: str, tables: Sequence[str] = tuple(TABLES)
) -> DataFrame:
    """Count orphaned rows, column limit violations and duplicate keys in the stored tables.

    Loads never store such rows, but Parquet does not enforce constraints on other writers.
    """
    namespace = require_namespace(spark, catalog_dir)

    def audit_table(name: str) -> DataFrame:
        return summarize_integrity(
            namespace.read(name), namespace.table(name).spec, namespace.keys
        )

    return _summarise_tables(audit_table, tables)


def compare_namespaces(
    spark: SparkSession,
    catalog_dir: str,
    copy_dir: str,
    tables: Sequence[str] = tuple(TABLES),
) -> DataFrame:
    """Count missing, extra and mismatched rows per table in a copy of the catalogue."""
    source = require_namespace(spark, catalog_dir)
    replica = require_namespace(spark, copy_dir)
    namespace_counts = source.row_counts(tables), replica.row_counts(tables)

    def reconcile_table(name: str) -> DataFrame:
        max_rows = max(counts[name] for counts in namespace_counts)
        return copy_counts(
            source.read(name), replica.read(name), TABLES[name].key, max_rows
        )

    return _summarise_tables(reconcile_table, tables)


def compact_catalog(
    spark: SparkSession, catalog_dir: str, tables: Sequence[str] = tuple(TABLES)
) -> DataFrame:
    """Compact tables to enable data skipping on id lookups, and return the updated status.

    In place of indexes, each file covers its own key range and has Bloom filters on the other id
    columns. The rows are unchanged, and readers of the old files are unaffected.
    """
    namespace = require_namespace(spark, catalog_dir)
    existing_tables = [name for name in tables if not namespace.table(name).is_new()]
    namespace.create(existing_tables)

    def compact_table(name: str) -> None:
        spec, table = TABLES[name], namespace.table(name)
        table.replace(
            table.read(extra=PROVENANCE_SCHEMA).orderBy(*spec.key),
            options=spec.write_options,
        )

    run_concurrently(spark, compact_table, existing_tables)
    return catalog_status(spark, catalog_dir)


def widen_columns(
    spark: SparkSession,
    catalog_dir: str,
    columns: Sequence[str],
    limit: int | None = None,
) -> DataFrame:
    """Increase the length limit of each ``table.column``, or remove it if ``limit`` is None.

    No rows are rewritten. Reload the feeds to backfill rows that exceeded the old limit.
    """
    namespace = require_namespace(spark, catalog_dir)
    changes = []
    for name, _, column in (
        qualified_name.partition(".") for qualified_name in columns
    ):
        table = namespace.table(name)
        old_limit = table.spec.length_limits.get(column)
        table.widen({column: limit})
        changes.append((name, column, old_limit, limit))
    schema = "table_name string, column_name string, old_limit int, new_limit int"
    return create_report_df(spark, changes, schema)


def retry_parked_rows(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Retry each table's parked orphan rows, parent tables first, and return the load counts."""
    loader = Loader(require_namespace(spark, catalog_dir))
    pending = [name for name in TABLES if not loader.parked(name).is_new()]
    loader.namespace.create(pending)
    counts = run_concurrently(
        spark, loader.retry_parked, pending, after=lambda t: TABLES[t].parents
    )
    return create_report_df(spark, counts.values(), COUNTS_SCHEMA)


def apply_delivery(
    spark: SparkSession,
    catalog_dir: str,
    data_dir: str,
    feeds: Sequence[str] = tuple(FEEDS),
) -> DataFrame:
    """Upsert a newer delivery into the catalogue, keeping the last line for each key.

    Returns the orphaned, invalid and written row counts for each table.
    """
    counts = refresh(
        require_namespace(spark, catalog_dir), read_feeds(spark, data_dir, feeds)
    )
    schema = "table_name string, orphaned bigint, invalid bigint, written bigint"
    return create_report_df(spark, counts.values(), schema)
