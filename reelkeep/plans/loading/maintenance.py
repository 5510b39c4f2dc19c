"""Jobs that run a load followed by a schema migration, refresh or retry.

See ``upkeep`` for the same operations on an existing catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    when,
)

from reelkeep.catalog.loader import Loader
from reelkeep.catalog.reading import FeedCatalog, open_namespace
from reelkeep.catalog.tables import TABLES, with_ancestors
from reelkeep.operators.frames import equal_width_boundaries, split_at, union_all
from reelkeep.operators.keyed import get_new_rows, upsert
from reelkeep.people.merging import merge_requests
from reelkeep.sources.inputs import read_feeds, read_input
from reelkeep.sources.namespace import Namespace
from reelkeep.sources.tables import StoredTable, new_label
from reelkeep.workspace import materialize, output_folder

# Length limits from the original catalogue schema that the current schema no longer has.
OLD_LIMITS = {
    "title_basics": {"primarytitle": 1024, "originaltitle": 1024},
    "basics_genres": {"primarytitle": 1024},
    "akas": {"title": 1024},
    "aka_types": {"type": 64},
    "aka_attributes": {"attribute": 256},
}


def widen_text_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load with the old length limits, remove them, and backfill the rows that exceeded them.

    The migration changes only the declared limits; stored rows are not rewritten. Returns the
    number of values over the old limit for each widened column.
    """
    specs = {
        name: TABLES[name].with_length_limits(limits)
        for name, limits in OLD_LIMITS.items()
    }
    namespace = Namespace(spark, output_folder(spark, target, "catalog"), specs)
    feeds = read_feeds(spark, data_dir, ["title_feed", "aka_feed"])
    Loader(namespace).load(feeds)
    counts_before = namespace.row_counts(specs)
    for name, limits in OLD_LIMITS.items():
        namespace.table(name).widen(dict.fromkeys(limits))
    Loader(namespace).load(feeds)

    return union_all(
        namespace.read(name).agg(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(limit).alias("old_limit"),
            lit(counts_before[name]).cast("bigint").alias("rows_before"),
            count("*").alias("rows_after"),
            count_if(length(column) > limit).alias("over_limit"),
            F.max(length(column)).alias("max_length"),
        )
        for name, limits in OLD_LIMITS.items()
        for column, limit in limits.items()
    )


def refresh_ratings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    newer_after: int | None = None,
) -> DataFrame:
    """Upsert the lines appended to a rating feed and report the effect on each title.

    Lines up to ``newer_after`` (default: the feed's midpoint) form the initial load. Newer lines
    are deduplicated to the last one per key, and the merged table replaces the stored one in a
    single write.
    """
    catalog = FeedCatalog(spark, data_dir)
    spec = TABLES["ratings"]
    if newer_after is None:
        [newer_after] = equal_width_boundaries(catalog.feed(spec.feed), "line_no", 2)
    initial, updates = split_at(
        materialize(catalog.eligible(spec.name)), "line_no", [newer_after]
    )

    table = StoredTable(spark, output_folder(spark, target, spec.name), spec.schema)
    table.append(get_new_rows(table.read(), initial, spec.key, "line_no"))
    merged = upsert(table.read(), updates, spec.key, "line_no")
    table.replace(merged)

    audit_schema = (
        f"effect string, replaced {merged.schema['replaced'].dataType.simpleString()}"
    )
    was_stored = col("effect") != "inserted"
    old_values = when(was_stored, coalesce("replaced", struct(*spec.value_names)))
    return table.read(extra=audit_schema).select(
        *spec.column_names,
        old_values["averagerating"].alias("old_rating"),
        old_values["numvotes"].alias("old_votes"),
        "effect",
    )


def retry_orphaned_credits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recover orphaned credits for people added through the write service after the load.

    The load parks orphaned rows. After the person requests are merged, only those rows are retried.
    """
    namespace = open_namespace(spark, target)
    loader = Loader(namespace, park_orphans=True)
    feeds = read_feeds(spark, data_dir, ["title_feed", "name_feed", "principal_feed"])
    loader.load(feeds, with_ancestors(["principals"]))
    merge_requests(namespace, read_input(spark, data_dir, "person_requests"))
    retry_label = new_label()
    loader.retry_parked("principals", retry_label)
    return namespace.table("principals").read(retry_label, extra="line_no bigint")
