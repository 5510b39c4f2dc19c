"""Title-level reports, with one or a few rows per title."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from reelkeep.catalog.measures import aggregate_genres
from reelkeep.catalog.reading import open_catalog
from reelkeep.functions.text import NULL_MARKER
from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import lookup_join, mark_matches
from reelkeep.operators.ordered import number_rows
from reelkeep.workspace import output_folder, save

# Count column in the wide title table -> (child table, foreign key to the title).
_COUNTS = {
    "aka_count": ("akas", "titleid"),
    "credit_count": ("principals", "tconst"),
    "writer_count": ("crew_writers", "tconst"),
    "episode_count": ("episodes", "parenttconst"),
}


def title_details(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a denormalized title table with genres, rating, directors, series and child row counts.

    Each child table is aggregated to one row per title before the join.
    """
    catalog = open_catalog(spark, data_dir, rows=["title_basics", "name_basics"])
    titles_df = catalog.read("title_basics").select(
        "tconst", "titletype", "primarytitle", "startyear"
    )

    names_df = catalog.read("name_basics").select("nconst", "primaryname")
    sorted_directors = sort_array(collect_list(struct("nconst", "primaryname")))
    directors_df = (
        lookup_join(catalog.read("crew_directors"), names_df, "nconst")
        .groupBy("tconst")
        .agg(array_join(sorted_directors["primaryname"], ";").alias("director_names"))
    )
    series_titles_df = titles_df.select("tconst", "primarytitle").toDF(
        "parenttconst", "series_title"
    )
    episodes_df = lookup_join(
        catalog.read("episodes"), series_titles_df, "parenttconst"
    )

    child_rows_df = union_all(
        catalog.read(table).select(col(foreign_key).alias("tconst"), lit(1).alias(name))
        for name, (table, foreign_key) in _COUNTS.items()
    )
    counts_df = child_rows_df.groupBy("tconst").agg(
        *[count(name).alias(name) for name in _COUNTS]
    )

    details_df = (
        titles_df.join(aggregate_genres(catalog), "tconst", "left")
        .join(catalog.read("ratings"), "tconst", "left")
        .join(directors_df, "tconst", "left")
        .join(episodes_df.select("tconst", "series_title"), "tconst", "left")
        .join(counts_df, "tconst", "left")
        .fillna({"genres": "", "director_names": ""} | dict.fromkeys(_COUNTS, 0))
    )
    return save(details_df, output_folder(spark, target, "title_details"))


def sorted_title_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all titles with row numbers, sorted by start year (nulls last), title and ID.

    Reading the output in file name order preserves the sort order.
    """
    report_cols = ["startyear", "primarytitle", "titletype"]
    titles_df = (
        open_catalog(spark, data_dir)
        .read("title_basics")
        .select("tconst", *report_cols)
    )
    order_by = [asc_nulls_last("startyear"), "primarytitle", "tconst"]
    numbered_df = number_rows(titles_df, order_by, "row_no").select(
        "tconst", "row_no", *report_cols
    )
    return save(numbered_df, output_folder(spark, target, "title_report"))


def regional_titles(
    spark: SparkSession, data_dir: str, markets: Sequence[str] = ("US", "DE", "JP")
) -> DataFrame:
    """Select the display title for each title and market.

    The order of precedence is a regional title of type ``display``, any other regional title, the
    original title, then the primary title. Ties are broken by the lowest ``ordering``.
    """
    catalog = open_catalog(spark, data_dir)
    region = col("region")
    is_original = col("isoriginaltitle")
    candidates_df = catalog.read("akas").where(
        (col("title") != NULL_MARKER) & (region.isin(*markets) | is_original)
    )
    display_keys_df = (
        catalog.read("aka_types").where(col("type") == "display").drop("type")
    )
    akas_df = mark_matches(candidates_df, display_keys_df, "for_display")

    def build_candidate(
        origin: str, title_col: str, ordering: Column, is_fallback: Column
    ) -> Column:
        return struct(
            is_fallback.alias("second_best"),
            ordering.alias("ordering"),
            col(title_col).alias("display_title"),
            lit(origin).alias("origin"),
        )

    regional = build_candidate(
        "regional", "title", col("ordering"), ~col("for_display")
    )
    original = build_candidate("original", "title", col("ordering"), lit(False))
    primary = build_candidate(
        "primary", "primarytitle", lit(None).cast("int"), lit(False)
    )
    best_regional = [F.min(when(region == market, regional)) for market in markets]
    best_candidates_df = akas_df.groupBy(col("titleid").alias("tconst")).agg(
        array(*best_regional).alias("regional"),
        F.min(when(is_original, original)).alias("original"),
    )
    title_markets_df = (
        catalog.read("title_basics")
        .join(best_candidates_df, "tconst", "left")
        .select("*", posexplode(lit(list(markets))).alias("market_no", "market"))
    )
    selected_title = coalesce(get("regional", "market_no"), "original", primary)
    return title_markets_df.select(
        "tconst",
        "market",
        *[
            selected_title[name].alias(name)
            for name in ("display_title", "origin", "ordering")
        ],
    )
