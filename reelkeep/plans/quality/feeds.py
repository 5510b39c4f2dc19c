"""Data quality audits for troubleshooting the raw feeds."""

from __future__ import annotations

from collections.abc import Callable
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    posexplode,
    when,
)

from reelkeep.catalog.reading import FeedCatalog
from reelkeep.catalog.tables import PARENT_TABLES, TABLES
from reelkeep.functions.numbers import integer
from reelkeep.functions.text import NULL_MARKER, clean, list_elements, trim, verbatim_id
from reelkeep.operators.constraints import (
    DUPLICATE,
    ELIGIBLE,
    violates_any_constraint,
    classify_rows,
    feed_order_key,
    repeated_keys,
    violations,
)
from reelkeep.operators.frames import compute_once, union_all
from reelkeep.operators.joins import candidates, lookup_join, mark_candidates
from reelkeep.sources.inputs import FEEDS, read_input
from reelkeep.workspace import (
    materialize,
    output_folder,
    create_report_df,
    run_concurrently,
    save,
)


def _explode_list(field: str) -> Column:
    return explode(list_elements(field))


# The parent table for each id kind, and each reference as (id kind, feed, field, id extractor).
_ID_TABLES = {"title": "title_basics", "person": "name_basics"}
_ID_REFERENCES = (
    ("title", "name_feed", "knownfortitles", _explode_list),
    ("title", "aka_feed", "titleid", verbatim_id),
    ("title", "crew_feed", "tconst", verbatim_id),
    ("title", "episode_feed", "tconst", verbatim_id),
    ("title", "episode_feed", "parenttconst", clean),
    ("title", "principal_feed", "tconst", verbatim_id),
    ("title", "rating_feed", "tconst", verbatim_id),
    ("person", "crew_feed", "directors", _explode_list),
    ("person", "crew_feed", "writers", _explode_list),
    ("person", "principal_feed", "nconst", verbatim_id),
)


def check_constraints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the input rows that violate each constraint of each table.

    No rows are filtered out first, so one row may violate several constraints. Violating rows are
    written under ``target`` with their line number and rule, in one directory per table.
    """
    catalog = FeedCatalog(spark, data_dir).precompute(keys=PARENT_TABLES)
    output_dir = output_folder(spark, target, "violations")

    def write_violations(table_name: str) -> DataFrame:
        violations_df = violations(
            catalog.offered(table_name), TABLES[table_name], catalog.keys
        )
        return save(violations_df, f"{output_dir}/{table_name}").select(
            lit(table_name).alias("table_name"), "rule_name", "column_name"
        )

    violations_df = union_all(
        run_concurrently(spark, write_violations, TABLES).values()
    )
    return violations_df.groupBy(*violations_df.columns).agg(
        count("*").alias("violations")
    )


def dropped_feed_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List every input row that a load would drop, with the reason.

    Duplicates include the line number that was kept for their key. The rows are written under
    ``target`` with their raw fields, in one directory per table. A row exploded from a list field
    keeps only its own element.
    """
    catalog = FeedCatalog(spark, data_dir).precompute(keys=PARENT_TABLES)
    output_dir = output_folder(spark, target, "dropped")
    output_columns = ["line_no", "element_pos", "outcome", "kept_line_no"]

    def write_dropped_rows(table_name: str) -> DataFrame:
        spec = TABLES[table_name]
        is_eligible = col("outcome") == ELIGIBLE
        classified = classify_rows(catalog.offered(table_name), spec, catalog.keys)
        classified = materialize(
            classified.select("line_no", "element_pos", "outcome", *spec.key)
        )
        duplicate_keys = materialize(repeated_keys(classified.where(is_eligible), spec))
        flagged = mark_candidates(
            classified, duplicate_keys.select(*spec.key), "may_repeat"
        )
        drop_candidates = flagged.where(~is_eligible | col("may_repeat"))
        joined = lookup_join(drop_candidates, duplicate_keys, spec.key, "left")
        element_columns = (
            [col(spec.column_names[-1]).alias("element")] if spec.list_field else []
        )
        dropped = joined.where(
            ~is_eligible | (feed_order_key() > col("first_place"))
        ).select(
            "line_no",
            "element_pos",
            when(is_eligible, DUPLICATE).otherwise(col("outcome")).alias("outcome"),
            when(is_eligible, col("first_place.line_no")).alias("kept_line_no"),
            *element_columns,
        )
        dropped = materialize(dropped)
        raw = candidates(catalog.feed(spec.feed), dropped.select("line_no"))
        if spec.list_field:
            raw = raw.drop(
                *[other.list_field for other in TABLES.values() if other.list_field]
            )
        saved = save(lookup_join(dropped, raw, "line_no"), f"{output_dir}/{table_name}")
        return saved.select(lit(table_name).alias("table_name"), *output_columns)

    return union_all(run_concurrently(spark, write_dropped_rows, TABLES).values())


def missing_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the title and person ids that are referenced by feeds but missing from the catalogue.

    ``rejected_parent`` is true if all of the id's parent rows were invalid, and false if none were
    delivered. References and parent keys are unioned and aggregated once to avoid a join.
    """
    catalog = FeedCatalog(spark, data_dir)

    def read_references(
        id_kind: str, feed_name: str, field: str, extract_id: Callable[[str], Column]
    ) -> DataFrame:
        feed_bit = lit(1 << list(FEEDS).index(feed_name)).alias("feed_bit")
        return catalog.feed(feed_name).select(
            lit(id_kind).alias("id_kind"),
            extract_id(field).alias("missing_id"),
            feed_bit,
        )

    def read_parent_keys(id_kind: str, table_name: str) -> DataFrame:
        input_df = catalog.offered(table_name)
        return input_df.select(
            lit(id_kind).alias("id_kind"),
            col(*TABLES[table_name].key).alias("missing_id"),
            violates_any_constraint(input_df, TABLES[table_name]).alias("invalid"),
        )

    all_ids = union_all(
        [
            *starmap(read_references, _ID_REFERENCES),
            *starmap(read_parent_keys, _ID_TABLES.items()),
        ]
    )
    by_id = all_ids.where(col("missing_id").isNotNull()).groupBy(
        "id_kind", "missing_id"
    )
    summary = by_id.agg(
        count("feed_bit").alias("reference_count"),
        bit_count(bit_or("feed_bit")).cast("bigint").alias("feed_count"),
        bool_and("invalid").alias("rejected_parent"),
    )
    is_missing = coalesce("rejected_parent", lit(True))
    return summary.where(is_missing & (col("reference_count") > 0)).fillna(False)


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate keys in each feed and count their distinct versions.

    Keys are counted first, so only the few lines with duplicate keys are cleaned and compared.
    """
    key = ["key_id", "key_ordering"]

    def find_conflicts(feed_name: str) -> DataFrame:
        id_field, *other_fields = FEEDS[feed_name].fields
        ordering = (
            integer("ordering") if "ordering" in other_fields else lit(0).cast("bigint")
        )
        lines = read_input(spark, data_dir, feed_name, spread=False)
        lines = compute_once(
            lines.withColumn("key_id", verbatim_id(id_field)), "key_ordering", ordering
        )
        key_counts = lines.groupBy(*key).agg(count("*").alias("line_count"))
        duplicate_keys = materialize(key_counts.where(col("line_count") > 1))

        content = array(
            *[clean(field) for field in other_fields if field != "ordering"]
        )
        return (
            lookup_join(lines, duplicate_keys, key, "left_semi")
            .groupBy(lit(feed_name).alias("feed_name"), *key)
            .agg(
                count("*").alias("line_count"),
                count_distinct(content).alias("versions"),
                F.min("line_no").alias("first_line_no"),
                F.max("line_no").alias("last_line_no"),
            )
        )

    return union_all(run_concurrently(spark, find_conflicts, FEEDS).values())


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column: missing, padded and exact distinct counts, max length, integer range.

    Rows are pre-aggregated by value, so each distinct value is measured only once.
    """
    feed_columns = [
        (feed.name, field) for feed in FEEDS.values() for field in feed.fields
    ]

    def unpivot_feed(feed_name: str) -> DataFrame:
        fields = FEEDS[feed_name].fields
        exploded = read_input(spark, data_dir, feed_name).select(
            posexplode(array(*fields))
        )
        column_no = col("pos") + feed_columns.index((feed_name, fields[0]))
        return exploded.select(column_no.alias("column_no"), col("col").alias("raw"))

    raw = col("raw")
    value = col("value")
    line_count = col("lines")
    value_counts = (
        union_all(map(unpivot_feed, FEEDS))
        .withColumn("value", trim(raw))
        .groupBy("column_no", "value")
        .agg(count("*").alias("lines"), count_if(raw != value).alias("padded"))
        .withColumn("number", integer(value))
    )
    is_present = value.isNotNull() & ~value.isin("", NULL_MARKER)
    count_metrics = {
        "row_count": F.sum(line_count),
        "null_count": F.sum(when(value.isNull(), line_count)),
        "missing_count": F.sum(when(~is_present, line_count)),
        "padded_count": F.sum("padded"),
        "distinct_count": count_if(is_present),
    }
    profile = value_counts.groupBy("column_no").agg(
        *[metric.alias(name) for name, metric in count_metrics.items()],
        F.max(when(is_present, length(value))).alias("max_length"),
        F.sum(when(col("number").isNotNull(), line_count)).alias("integer_count"),
        F.min("number").alias("min_integer"),
        F.max("number").alias("max_integer"),
    )
    column_lookup = create_report_df(
        spark,
        [(index, *column) for index, column in enumerate(feed_columns)],
        "column_no int, feed_name string, column_name string",
    )
    return (
        column_lookup.join(profile, "column_no", "left")
        .drop("column_no")
        .fillna(0, [*count_metrics, "integer_count"])
    )
