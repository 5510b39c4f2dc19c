"""Multi-feed load jobs: bulk, resumed, incremental and strict."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkeep.catalog.loader import COUNTS_SCHEMA, Loader
from reelkeep.catalog.reading import FeedCatalog, open_namespace, require_namespace
from reelkeep.catalog.tables import PARENT_TABLES, TABLES, get_tables_for_feeds
from reelkeep.operators.constraints import summarize_invalid_rows
from reelkeep.operators.frames import equal_width_boundaries, split_at
from reelkeep.operators.keyed import get_new_rows
from reelkeep.sources.files import Files
from reelkeep.sources.inputs import FEEDS, read_feeds, read_input
from reelkeep.sources.ledger import Ledger
from reelkeep.sources.tables import new_label
from reelkeep.sources.tsv import read_tsv, stage_tsv
from reelkeep.workspace import (
    create_report_df,
    run_concurrently,
    save,
    shared_folder,
    temporary_steps,
)

logger = logging.getLogger(__name__)

VALIDATION_RESULT_SCHEMA = (
    "table_name string, offered bigint, violations bigint, first_line_no bigint, "
    "first_reasons string, written boolean, rows_written bigint"
)


class TableValidationResult(NamedTuple):
    """The validation and write outcome for one table in a strict load."""

    table_name: str
    offered: int
    violations: int
    first_line_no: int | None
    first_reasons: str | None
    written: bool
    rows_written: int


def _load_and_count_outcomes(
    loader: Loader, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    loader.namespace.create(TABLES.keys() - get_tables_for_feeds(feeds))
    counts = create_report_df(
        loader.namespace.spark, loader.load(feeds).values(), COUNTS_SCHEMA
    )
    duplicate_count = col("duplicate") + col("already_stored")
    return counts.withColumn("duplicate", duplicate_count).drop("already_stored")


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feeds: Sequence[str] = tuple(FEEDS),
    strict: bool = False,
    park_orphans: bool = False,
) -> DataFrame:
    """Load the selected feeds into a namespace and count all input rows by outcome.

    This is the main entry point. The namespace and its 13 tables are created if absent. A row
    whose key was stored by an earlier load counts as a duplicate. A strict load fails on invalid
    rows instead of only quarantining them, and ``park_orphans`` saves orphans for a later retry.
    """
    loader = Loader(open_namespace(spark, target), strict, park_orphans)

    def read_feed(name: str) -> DataFrame:
        return read_input(
            spark, data_dir, name, reused=len(get_tables_for_feeds([name])) > 1
        )

    with temporary_steps(spark):
        return _load_and_count_outcomes(
            loader, run_concurrently(spark, read_feed, dict.fromkeys(feeds))
        )


def bulk_load_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feeds: Sequence[str] = tuple(FEEDS),
) -> DataFrame:
    """Stage the feeds as TSV files, load them, and count all input rows by outcome.

    The staged files are a snapshot, so the source may change during the load. They are cleaned up
    afterwards. A feed shared by several tables is parsed once, and each table reads its own columns.
    """
    loader = Loader(open_namespace(spark, target))
    with Files(spark).staging(shared_folder(spark)) as staging_dir:

        def stage_feed(name: str) -> DataFrame:
            feed = FEEDS[name]
            path = f"{staging_dir}/{FEEDS[name].file_name}"
            stage_tsv(read_input(spark, data_dir, name), path, feed)
            feed_df = read_tsv(spark, path, feed, staged=True)
            return (
                save(feed_df, f"{staging_dir}/{name}")
                if len(get_tables_for_feeds([name])) > 1
                else feed_df
            )

        return _load_and_count_outcomes(
            loader, run_concurrently(spark, stage_feed, feeds)
        )


def resume_load(
    spark: SparkSession, catalog_dir: str, data_dir: str, feeds: Sequence[str]
) -> DataFrame:
    """Resume an interrupted load from its unfinished feeds and report the rows added per table.

    No metadata from the original run is needed. Parent rows and existing keys are read from the
    stored tables, and the result matches an uninterrupted load.
    """
    namespace = require_namespace(spark, catalog_dir)
    counts_before = namespace.row_counts(TABLES)
    load_counts = Loader(namespace).load(read_feeds(spark, data_dir, feeds))
    counts_after = counts_before | namespace.row_counts(load_counts)
    metrics = {
        name: (counts.offered, counts.inserted) for name, counts in load_counts.items()
    }
    return create_report_df(
        spark,
        [
            (name, counts_before[name], *metrics.get(name, (0, 0)), counts_after[name])
            for name in TABLES
        ],
        "table_name string, rows_before bigint, offered bigint, inserted bigint, rows_after bigint",
    )


def incremental_catalog_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feeds: Sequence[str] = ("title_feed", "name_feed", "principal_feed"),
    deliveries: int = 2,
) -> DataFrame:
    """Load feeds in successive batches of equal line ranges and report row counts per batch.

    Each batch is visible as soon as it is loaded and inserts only new keys. Foreign keys are
    checked against the rows stored so far, so a row whose parent is in a later batch is an orphan.
    """
    namespace = open_namespace(spark, target)

    def split_feed(name: str) -> list[DataFrame]:
        feed_df = read_input(spark, data_dir, name)
        return split_at(
            feed_df, "line_no", equal_width_boundaries(feed_df, "line_no", deliveries)
        )

    batches_by_feed = run_concurrently(spark, split_feed, feeds)
    report_rows = []
    for batch_number, batch in enumerate(
        zip(*batches_by_feed.values(), strict=True), start=1
    ):
        load_counts = Loader(namespace).load(
            dict(zip(batches_by_feed, batch, strict=True))
        )
        totals = namespace.row_counts(load_counts)
        report_rows += [
            (batch_number, *counts, totals[name])
            for name, counts in load_counts.items()
        ]
    return create_report_df(
        spark, report_rows, f"delivery int, {COUNTS_SCHEMA}, total_rows bigint"
    )


def strict_load_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write only tables with no constraint violations, and report the first violation in the rest.

    Each table is validated independently against the parent rows a normal load would produce. The
    results, including rejection reasons, are stored in the namespace's ``gate_reports``.
    """
    catalog = FeedCatalog(spark, data_dir).precompute(keys=PARENT_TABLES)
    namespace = open_namespace(spark, target)
    namespace.create(TABLES)

    def validate_and_load(name: str) -> TableValidationResult:
        spec, table = TABLES[name], namespace.table(name)
        input_count, invalid_count, first_violation = summarize_invalid_rows(
            catalog.offered(name), spec, catalog.keys
        ).first()
        if invalid_count:
            logger.warning("refused %s: line %d breaks %s", name, *first_violation)
            return TableValidationResult(
                name,
                input_count,
                invalid_count,
                *first_violation,
                written=False,
                rows_written=0,
            )
        rows_written = table.append(
            get_new_rows(table.read(), catalog.eligible(name), spec.key, "line_no")
        )
        return TableValidationResult(
            name, input_count, 0, None, None, written=True, rows_written=rows_written
        )

    results = run_concurrently(spark, validate_and_load, TABLES).values()
    reports = Ledger(
        spark, f"{namespace.location}/gate_reports", VALIDATION_RESULT_SCHEMA
    )
    reports.record(new_label(), (result._asdict() for result in results))
    return create_report_df(spark, results, VALIDATION_RESULT_SCHEMA).drop(
        "first_reasons"
    )
