"""Jobs that export the catalogue or a referentially consistent subset of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count_if, lit

from reelkeep.catalog.measures import aggregate_genres
from reelkeep.catalog.reading import open_catalog, open_namespace
from reelkeep.catalog.tables import TABLES
from reelkeep.functions.text import NULL_MARKER
from reelkeep.operators.constraints import (
    extract_input_rows,
    find_orphans,
    drop_orphans,
    filter_valid_rows,
)
from reelkeep.operators.differences import require_same_rows
from reelkeep.operators.frames import row_counts, union_all
from reelkeep.operators.graph import expand_to_ancestors
from reelkeep.sources.inputs import FEEDS
from reelkeep.sources.namespace import Namespace
from reelkeep.sources.tsv import quote, read_tsv, write_tsv
from reelkeep.workspace import (
    materialize,
    materialize_with_metrics,
    output_folder,
    create_report_df,
    run_concurrently,
)


def _as_feed_text(column: str) -> Column:
    value = col(column).cast("int") if column == "isadult" else col(column)
    return coalesce(value.cast("string"), lit(NULL_MARKER))


def export_title_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export titles and genres as a TSV feed, verify the round trip, and return the feed lines.

    Output is written to ``title.basics.tsv`` under the target. Rows with a tab or line break in a
    field would break readers that split on those delimiters, so they go to ``multiline`` instead.
    """
    catalog = open_catalog(spark, data_dir)
    spec = TABLES["title_basics"]
    feed = FEEDS["title_feed"]
    fields = [_as_feed_text(name) for name in feed.fields]
    titles, metrics = materialize_with_metrics(
        catalog.read(spec.name)
        .join(aggregate_genres(catalog), "tconst", "left")
        .withColumn("multiline", concat(*fields).rlike(r"[\t\r\n]")),
        multiline=count_if("multiline"),
    )

    output_dir = output_folder(spark, target, "export")
    single_line_rows = titles.where(~col("multiline"))
    write_tsv(
        single_line_rows.select(*fields).toDF(*feed.header),
        f"{output_dir}/{feed.file_name}",
    )
    if metrics["multiline"]:
        multiline_rows = titles.where("multiline")
        write_tsv(
            multiline_rows.select(*fields).toDF(*feed.header), f"{output_dir}/multiline"
        )

    exported = read_tsv(spark, f"{output_dir}/{feed.file_name}", feed)
    reloaded = filter_valid_rows(extract_input_rows(exported, spec), spec).select(
        *spec.column_names
    )
    require_same_rows(single_line_rows, reloaded, spec.key, "the exported title feed")
    return titles.select(
        "tconst", concat_ws("\t", *map(quote, fields)).alias("feed_line")
    )


def _check_referential_integrity(namespace: Namespace) -> None:
    orphans = {
        name: find_orphans(namespace.read(name), TABLES[name], namespace.keys)
        for name in TABLES
    }
    if invalid_tables := [name for name, count in row_counts(orphans).items() if count]:
        raise RuntimeError(
            f"rows of {', '.join(invalid_tables)} in {namespace.location} lack a parent"
        )


def extract_catalog_subset(
    spark: SparkSession, data_dir: str, target: str | None = None, min_votes: int = 100
) -> DataFrame:
    """Copy non-adult titles with at least ``min_votes`` votes and related rows to a new namespace.

    Related rows are all ancestor series of the selected episodes, everyone credited on a selected
    title, and any other row whose parents are all included. Returns the source and copied row
    counts for each table.
    """
    subset = open_namespace(spark, target)
    subset.require_empty()
    subset.create(TABLES)
    catalog = open_catalog(spark, data_dir, rows=TABLES)
    source = {name: catalog.read(name) for name in TABLES}

    popular = source["ratings"].where(col("numvotes") >= min_votes)
    seed_titles = (
        source["title_basics"]
        .where(~col("isadult"))
        .join(popular, "tconst", "left_semi")
    )
    series_links = source["episodes"].select("tconst", "parenttconst")
    titles = expand_to_ancestors(
        materialize(seed_titles.select("tconst")), series_links
    )
    credits = union_all(
        source[name].select("tconst", "nconst")
        for name in ("principals", "crew_directors", "crew_writers")
    )
    people = credits.join(titles, "tconst", "left_semi").select("nconst").distinct()
    root_keys = {"title_basics": titles, "name_basics": people}

    def copy_table(name: str) -> int:
        if name in root_keys:
            subset_rows = source[name].join(
                root_keys[name], root_keys[name].columns, "left_semi"
            )
        else:
            subset_rows = drop_orphans(source[name], TABLES[name], subset.keys)
        return subset.table(name).append(subset_rows)

    copied_counts = run_concurrently(
        spark, copy_table, TABLES, after=lambda name: TABLES[name].parents
    )
    _check_referential_integrity(subset)
    return create_report_df(
        spark,
        [
            (name, count, copied_counts[name])
            for name, count in row_counts(source).items()
        ],
        "table_name string, source_rows bigint, kept_rows bigint",
    )
