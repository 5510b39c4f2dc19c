"""Load feeds into a namespace: validate, keep the first row per key, append, and record counts.

Each table takes a single pass over its feed, which stages both new and rejected rows and counts
every outcome. The staged output is then published by renaming it. Existing rows are never
modified, so a load is idempotent and can be resumed at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    inline,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from reelkeep.catalog.reading import is_namespace, open_namespace
from reelkeep.catalog.tables import TABLES, get_tables_for_feeds, with_ancestors
from reelkeep.operators.constraints import (
    ELIGIBLE,
    INVALID,
    ORPHANED,
    classify_rows,
    cast_to_stored_types,
    extract_input_rows,
    find_orphans,
)
from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import mark_matches, filter_by_keys
from reelkeep.sources.inputs import FEEDS, find_input, read_feeds
from reelkeep.sources.ledger import Ledger
from reelkeep.sources.namespace import Namespace
from reelkeep.sources.tables import StoredTable, new_label
from reelkeep.specs import TableSpec
from reelkeep.workspace import create_report_df, run_concurrently

logger = logging.getLogger(__name__)

REJECTED_SCHEMA = "line_no bigint, reasons string, offered_row string"


class InvalidRowsError(ValueError):
    """Raised when a strict load encounters rows that violate a constraint."""


class LoadCounts(NamedTuple):
    """Input row counts by outcome for one table. The five outcomes sum to ``offered``."""

    table_name: str
    offered: int
    orphaned: int
    invalid: int
    already_stored: int
    duplicate: int
    inserted: int


COUNTS_SCHEMA = "table_name string, " + ", ".join(
    f"{n} bigint" for n in LoadCounts._fields[1:]
)


@dataclass(frozen=True)
class Loader:
    """Loads feeds into a namespace.

    ``strict`` fails on a table with invalid rows, loading neither that table nor its children.
    ``park_orphans`` saves orphaned rows for ``retry_parked`` instead of only counting them.
    ``small_deliveries`` optimises small batches into large tables: existing keys are filtered by
    the batch's keys during the scan instead of being shuffled.
    """

    namespace: Namespace
    strict: bool = False
    park_orphans: bool = False
    small_deliveries: bool = False

    def quarantine(self, table_name: str) -> StoredTable:
        """Return the quarantine table of invalid rows (as JSON) and their constraint violations."""
        return self._refused_rows(f"quarantine/{table_name}")

    def quarantine_invalid(self, table_name: str, classified_df: DataFrame) -> None:
        """Quarantine rows marked invalid by ``classify_rows``, skipping any already quarantined."""
        input_row = struct("line_no", "element_pos", *TABLES[table_name].column_names)
        invalid_df = classified_df.where(col("outcome") == INVALID)
        rejected_df = invalid_df.select(
            "line_no", "reasons", to_json(input_row).alias("offered_row")
        )
        self.quarantine(table_name).append_new(rejected_df, ["offered_row"])

    def parked(self, table_name: str) -> StoredTable:
        """Return the table of orphaned rows saved for retry once their parent rows exist."""
        return self._refused_rows(f"parked/{table_name}")

    def reports(self) -> Ledger:
        """Return the ledger of row counts for all previous loads."""
        path = f"{self.namespace.location}/load_reports"
        return Ledger(self.namespace.spark, path, f"load_label string, {COUNTS_SCHEMA}")

    def load(
        self,
        feeds: Mapping[str, DataFrame],
        tables: Iterable[str] | None = None,
        label: str | None = None,
    ) -> dict[str, LoadCounts]:
        """Load ``tables`` (by default, all tables of the given feeds) in dependency order.

        Foreign keys are checked against the namespace's contents at that point, so any subset of
        feeds can be loaded.
        """
        spark, label = self.namespace.spark, label or new_label()
        requested_tables = set(
            get_tables_for_feeds(feeds) if tables is None else tables
        )
        names = [name for name in TABLES if name in requested_tables]
        self.namespace.create(names)

        def load_table(name: str) -> LoadCounts:
            spec = TABLES[name]
            return self.load_rows(
                name, extract_input_rows(feeds[spec.feed], spec), label
            )

        counts = run_concurrently(
            spark, load_table, names, after=lambda name: TABLES[name].parents
        )
        reports = self.reports()
        if not reports.has(label):
            reports.record(
                label, (dict(c._asdict(), load_label=label) for c in counts.values())
            )
        return counts

    def retry_parked(self, name: str, label: str | None = None) -> LoadCounts:
        """Retry loading a table's parked rows. Rows that are still orphaned remain parked."""
        spec = TABLES[name]
        parked_table = self.parked(name)
        empty_feed_df = create_report_df(
            self.namespace.spark, [], FEEDS[spec.feed].schema
        )
        row = from_json("offered_row", extract_input_rows(empty_feed_df, spec).schema)
        parked_df = parked_table.read().select("offered_row", inline(array(row)))
        counts = Loader(self.namespace).load_rows(
            name, parked_df.drop("offered_row"), label
        )
        orphans_df = find_orphans(parked_df, spec, self.namespace.keys)
        parked_table.replace(orphans_df.select("line_no", "offered_row"))
        return counts

    def load_rows(
        self, name: str, input_df: DataFrame, label: str | None = None
    ) -> LoadCounts:
        """Load input rows into one table. The data files also retain each row's ``line_no``."""
        table, label = self.namespace.table(name), label or new_label()
        spec = table.spec
        reject_tables = {INVALID: self.quarantine(name)}
        if self.park_orphans:
            reject_tables[ORPHANED] = self.parked(name)

        observation = Observation()
        outcome = col("outcome")
        output_df = (
            self._settle(input_df, spec, list(reject_tables))
            .sortWithinPartitions(*spec.key)
            .observe(observation, *_load_count_metrics())
            .where(
                outcome.isin(*reject_tables) | ((outcome == ELIGIBLE) & ~col("_stored"))
            )
            .select(*spec.column_names, "line_no", "reasons", "offered_row", "outcome")
        )
        with table.files.staging(table.path) as staging_dir:

            def publish_partition(outcome_name: str, destination: StoredTable) -> None:
                if not table.files.exists(
                    partition_dir := f"{staging_dir}/outcome={outcome_name}"
                ):
                    return
                if outcome_name == ELIGIBLE or destination.is_new():
                    destination.publish(partition_dir, label)
                else:
                    rejected_df = table.spark.read.schema(REJECTED_SCHEMA).parquet(
                        partition_dir
                    )
                    destination.append_new(rejected_df, ["offered_row"], label)

            writer = cast_to_stored_types(output_df, spec).write.options(
                **spec.write_options
            )
            writer.partitionBy("outcome").parquet(staging_dir)
            counts = LoadCounts(name, **observation.get)
            # Publish the main table last, so rejects are recorded before its rows become visible.
            for outcome_name, destination in reject_tables.items():
                publish_partition(outcome_name, destination)
            if self.strict and counts.invalid:
                message = f"{name} was offered {counts.invalid} invalid rows"
                raise InvalidRowsError(f"{message}; see {reject_tables[INVALID].path}")
            publish_partition(ELIGIBLE, table)

        logger.info("%s", counts)
        return counts

    def _settle(
        self, input_df: DataFrame, spec: TableSpec, reject_outcomes: list[str]
    ) -> DataFrame:
        """Deduplicate to the first row per key and outcome, and flag keys that already exist.

        Rows with an outcome in ``reject_outcomes`` are all retained.
        """

        def get_parent_keys(parent: str) -> DataFrame:
            fk_columns = [fk.columns for fk in spec.foreign_keys if fk.parent == parent]
            return self._stored_keys(parent, input_df, fk_columns)

        outcome = col("outcome")
        reject_cols = {
            "reasons": when(outcome == INVALID, col("reasons")),
            "offered_row": when(
                outcome.isin(reject_outcomes), to_json(struct(*input_df.columns))
            ),
        }
        classified_df = classify_rows(input_df, spec, get_parent_keys).withColumns(
            reject_cols
        )
        agg_exprs = [count("*").alias("_rows"), F.min("line_no").alias("line_no")]
        if spec.value_names:
            agg_exprs.append(
                min_by(struct(*spec.value_names), "line_no").alias("_first")
            )
        deduped_df = (
            classified_df.groupBy(*spec.key, "outcome", "reasons", "offered_row")
            .agg(*agg_exprs)
            .withColumns({name: col("_first")[name] for name in spec.value_names})
        )
        if self.namespace.table(spec.name).is_new():
            return deduped_df.withColumn("_stored", lit(False))
        return mark_matches(
            deduped_df, self._stored_keys(spec.name, input_df, [spec.key]), "_stored"
        )

    def _stored_keys(
        self, table_name: str, input_df: DataFrame, join_keys: list[tuple[str, ...]]
    ) -> DataFrame:
        keys_df = self.namespace.keys(table_name)
        if not self.small_deliveries:
            return keys_df
        input_keys_df = union_all(
            input_df.select(*cols).toDF(*keys_df.columns) for cols in join_keys
        )
        return filter_by_keys(keys_df, input_keys_df)

    def _refused_rows(self, subdir: str) -> StoredTable:
        path = f"{self.namespace.location}/{subdir}"
        return StoredTable(self.namespace.spark, path, REJECTED_SCHEMA)


def load_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str], target: str | None = None
) -> Namespace:
    """Load the given tables and their ancestors from ``data_dir`` and return the namespace.

    Feeds are optional for tables already loaded in ``target``. If ``target`` is omitted,
    ``data_dir`` may itself be a loaded namespace.
    """
    if target is None and is_namespace(spark, data_dir):
        namespace = open_namespace(spark, data_dir)
        namespace.create()
        return namespace
    namespace = open_namespace(spark, target)
    tables_to_load = [
        name
        for name in with_ancestors(tables)
        if namespace.table(name).is_new()
        or find_input(spark, data_dir, TABLES[name].feed)
    ]
    feeds = read_feeds(spark, data_dir, (TABLES[name].feed for name in tables_to_load))
    Loader(namespace).load(feeds, tables_to_load)
    return namespace


def _load_count_metrics() -> list[Column]:
    """Build the metric expressions for ``LoadCounts``.

    They are observed in the write stage, so retries are not double-counted.
    """
    is_new = f"outcome = '{ELIGIBLE}' AND NOT _stored"
    count_exprs = {
        "offered": "_rows",
        "orphaned": f"if(outcome = '{ORPHANED}', _rows, 0)",
        "invalid": f"if(outcome = '{INVALID}', _rows, 0)",
        "already_stored": f"if(outcome = '{ELIGIBLE}' AND _stored, _rows, 0)",
        "duplicate": f"if({is_new}, _rows - 1, 0)",
        "inserted": f"if({is_new}, 1, 0)",
    }
    return [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in count_exprs.items()
    ]
