"""Detect data drift between the baseline feeds and later deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from reelkeep.catalog.refresh import read_updates
from reelkeep.functions.numbers import integer, parse_double
from reelkeep.functions.text import NULL_MARKER, clean
from reelkeep.operators.frames import compute_once, union_all
from reelkeep.sources.inputs import FEEDS, read_feeds

# A value is classified as the first of these types that it matches.
_VALUE_TYPES = ("missing", "integer", "decimal", "text")
_FEED_COLUMN_KEY = ["feed_name", "column_name"]


def _count_value_types(feeds: dict[str, DataFrame], *group_columns: str) -> DataFrame:
    """Return a ``counts`` struct of total and per-type line counts for each feed and column."""
    unpivoted = union_all(
        df.withColumn("feed_name", lit(name)).unpivot(
            [*group_columns, "feed_name"], FEEDS[name].fields, "column_name", "field"
        )
        for name, df in feeds.items()
    )
    field = col("field")
    # Fast path: the first three conditions classify nearly every value without trimming or parsing.
    value_type = (
        when(field.isNull() | (field == NULL_MARKER), "missing")
        .when(field.between(":", "[~") | field.between("]", "~"), "text")
        .when(field.rlike(r"\A[0-9]{1,18}\z"), "integer")
        .when(clean("field").isNull(), "missing")
        .when(integer("field").isNotNull(), "integer")
        .when(parse_double("field").isNotNull(), "decimal")
        .otherwise("text")
    )
    type_counts = [count_if(col("form") == name).alias(name) for name in _VALUE_TYPES]
    counts = struct(count("*").alias("lines"), *type_counts).alias("counts")
    return (
        compute_once(unpivoted, "form", value_type)
        .groupBy(*group_columns, *_FEED_COLUMN_KEY)
        .agg(counts)
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's value type distribution in each delivery with the baseline feed.

    ``drift`` is the total variation distance: the fraction of lines whose type would have to change
    to match. ``grown_form`` is the type whose share increased most. This catches swapped columns
    and decimal commas before a refresh overwrites good rows.
    """
    updates = read_updates(spark, data_dir)
    updates_by_feed = {name: updates.where(col("feed_name") == name) for name in FEEDS}
    baseline_counts = _count_value_types(read_feeds(spark, data_dir)).withColumnRenamed(
        "counts", "first"
    )
    joined = _count_value_types(updates_by_feed, "delivered_at").join(
        baseline_counts, _FEED_COLUMN_KEY, "left"
    )
    current = col("counts")
    baseline = col("first")

    def multiply_exact(a: Column, b: Column) -> Column:
        return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")

    # Cross-multiply to compare the proportions without rounding error.
    deltas = [
        multiply_exact(current[t], baseline["lines"])
        - multiply_exact(baseline[t], current["lines"])
        for t in _VALUE_TYPES
    ]
    total_abs_delta = sum(F.abs(delta).cast("double") for delta in deltas)
    max_delta = greatest(*deltas)
    max_delta_type = coalesce(
        *[when(delta == max_delta, t) for t, delta in zip(_VALUE_TYPES, deltas)]
    )
    return joined.select(
        "delivered_at",
        *_FEED_COLUMN_KEY,
        current["lines"].alias("line_count"),
        (total_abs_delta / 2 / current["lines"] / baseline["lines"]).alias("drift"),
        when(max_delta > 0, max_delta_type).alias("grown_form"),
    )
