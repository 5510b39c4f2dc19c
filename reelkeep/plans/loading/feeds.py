"""One job per feed: load its parent tables, then its own tables, and return the stored rows.

Every job reads its feeds from Parquet or TSV, quarantines invalid rows and records its counts in
``load_reports``. Loads are idempotent: a rerun inserts no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
)

from reelkeep.catalog.loader import load_tables
from reelkeep.catalog.reading import open_catalog
from reelkeep.catalog.tables import TABLES, get_tables_for_feeds
from reelkeep.operators.frames import union_all
from reelkeep.sources.namespace import Namespace


def _with_list_columns(
    namespace: Namespace, parent: str, **child_tables: str
) -> DataFrame:
    """Read a parent table and add each child table's values as a sorted, comma-separated column."""
    df = namespace.read(parent)
    key = list(TABLES[parent].key)
    for column, table in child_tables.items():
        values = sort_array(collect_list(TABLES[table].column_names[-1]))
        aggregated = (
            namespace.read(table)
            .groupBy(*key)
            .agg(array_join(values, ",").alias(column))
        )
        df = df.join(aggregated, key, "left")
    return df.fillna("", list(child_tables))


def load_titles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load titles and their genres, and return each stored title with its genre list."""
    namespace = load_tables(
        spark, data_dir, get_tables_for_feeds(["title_feed"]), target
    )
    return _with_list_columns(namespace, "title_basics", genres="basics_genres")


def load_title_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode genre lists into title-genre pairs, each with the title from its first feed line."""
    genres = open_catalog(spark, data_dir).read("basics_genres")
    return genres.select("tconst", "genre", "primarytitle")


def load_people(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load people, and return each with their professions and the titles they are known for."""
    namespace = load_tables(
        spark, data_dir, get_tables_for_feeds(["name_feed"]), target
    )
    return _with_list_columns(
        namespace,
        "name_basics",
        professions="name_professions",
        known_for="name_known_for",
    )


def load_akas(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the alternative titles of existing titles, and return each with types and attributes."""
    namespace = load_tables(spark, data_dir, get_tables_for_feeds(["aka_feed"]), target)
    return _with_list_columns(
        namespace, "akas", types="aka_types", attributes="aka_attributes"
    )


def load_crew(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the director and writer lists as links between existing titles and people."""
    namespace = load_tables(
        spark, data_dir, get_tables_for_feeds(["crew_feed"]), target
    )
    return union_all(
        namespace.read(table).select(lit(role).alias("crew_role"), "tconst", "nconst")
        for role, table in {
            "director": "crew_directors",
            "writer": "crew_writers",
        }.items()
    )


def load_episodes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the episode-to-series links for which both titles exist."""
    return load_tables(spark, data_dir, ["episodes"], target).read("episodes")


def load_principals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the credits whose title and person both exist."""
    return load_tables(spark, data_dir, ["principals"], target).read("principals")


def load_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the ratings of existing titles; a missing rating or vote count defaults to zero."""
    return load_tables(spark, data_dir, ["ratings"], target).read("ratings")


def lookup_person_credits(
    spark: SparkSession,
    data_dir: str,
    nconst: str = "nm99999700",
    target: str | None = None,
) -> DataFrame:
    """Load the credits and return those that exactly match the given person id."""
    return load_principals(spark, data_dir, target).where(col("nconst") == nconst)


def table_counts(namespace: Namespace, tables: list[str]) -> DataFrame:
    """Return a single row with each table's row count in a ``cnt_<table>`` column."""
    tagged = union_all(
        namespace.read(name).select(lit(name).alias("name")) for name in tables
    )
    return tagged.agg(
        *[count_if(col("name") == name).alias(f"cnt_{name}") for name in tables]
    )


def catalog_health_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load titles, ratings and genres, and return the resulting row counts."""
    tables = ["title_basics", "ratings", "basics_genres"]
    return table_counts(load_tables(spark, data_dir, tables, target), tables)
