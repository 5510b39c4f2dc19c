"""Approximate profiling of feeds before they are loaded."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)

from reelkeep.catalog.reading import FeedCatalog
from reelkeep.catalog.tables import TABLES
from reelkeep.functions.sketches import distinct_sketch, approx_frequent_items
from reelkeep.functions.text import verbatim_id
from reelkeep.operators.bloom import BloomTable
from reelkeep.operators.frames import all_of, union_all
from reelkeep.sources.inputs import read_input
from reelkeep.workspace import output_folder, run_concurrently

ID_COLUMNS = {
    "title_feed": ("tconst",),
    "name_feed": ("nconst",),
    "aka_feed": ("titleid",),
    "crew_feed": ("tconst",),
    "episode_feed": ("tconst", "parenttconst"),
    "principal_feed": ("tconst", "nconst"),
    "rating_feed": ("tconst",),
}
# Foreign key columns in which many rows may reference the same id.
LINK_COLUMNS = {
    "principal_feed": ("nconst", "tconst"),
    "episode_feed": ("parenttconst",),
    "aka_feed": ("titleid",),
}


def _sketch_columns(
    spark: SparkSession,
    data_dir: str,
    columns_by_feed: Mapping[str, Sequence[str]],
    sketch_fn: Callable[[str], Column],
) -> DataFrame:
    """Return one row per feed and column, with its ``value_count`` and ``sketch``."""

    def sketch_feed(feed: str) -> DataFrame:
        column_summaries = [
            struct(
                lit(name).alias("column_name"),
                count(name).alias("value_count"),
                sketch_fn(name).alias("sketch"),
            )
            for name in columns_by_feed[feed]
        ]
        feed_df = read_input(spark, data_dir, feed, spread=False)
        summary = feed_df.agg(array(*column_summaries).alias("columns"))
        return summary.select(lit(feed).alias("feed_name"), inline("columns"))

    return union_all(map(sketch_feed, columns_by_feed))


def approx_feed_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count and exact value count of each feed's id columns."""
    sketches = _sketch_columns(spark, data_dir, ID_COLUMNS, distinct_sketch)
    return sketches.withColumn("distinct_estimate", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Report every id that makes up at least ``share`` of a column, and none below half of that."""
    sketches = _sketch_columns(
        spark, data_dir, LINK_COLUMNS, lambda name: approx_frequent_items(name, share)
    )
    key_counts = sketches.select(
        "*", inline("sketch").alias("key_value", "count_estimate")
    )
    hot_keys = key_counts.where(
        col("count_estimate") >= 0.75 * share * col("value_count")
    )
    return hot_keys.drop("value_count", "sketch").where(col("key_value").isNotNull())


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flag the credit rows whose title or person is definitely missing.

    Rows are checked only against Bloom filters of the parent ids, stored under ``target`` at two
    bytes per id. Valid rows are never flagged; about 0.1% of unknown ids go undetected.
    """
    catalog = FeedCatalog(spark, data_dir)
    output_dir = output_folder(spark, target, "id_summaries")
    parent_tables = {"tconst": "title_basics", "nconst": "name_basics"}

    def build_bloom_filter(column: str) -> BloomTable:
        table = parent_tables[column]
        row_count = read_input(
            spark, data_dir, TABLES[table].feed, spread=False
        ).count()
        return BloomTable.build(
            catalog.eligible(table).select(column), row_count, f"{output_dir}/{table}"
        )

    credits = read_input(spark, data_dir, "principal_feed", spread=False).select(
        "line_no", *[verbatim_id(column).alias(column) for column in parent_tables]
    )
    marked = credits
    for column, bloom_filter in run_concurrently(
        spark, build_bloom_filter, parent_tables
    ).items():
        marked = bloom_filter.mark(marked, column, f"{column}_may_exist")
    all_may_exist = all_of(col(f"{column}_may_exist") for column in parent_tables)
    return marked.where(~all_may_exist).select(*credits.columns)
