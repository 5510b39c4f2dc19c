"""Rankings and rollups by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    lit,
    pmod,
    when,
    zeroifnull,
)

from reelkeep.catalog.measures import mean_rating, get_non_default_ratings
from reelkeep.catalog.reading import open_catalog
from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import lookup_join
from reelkeep.operators.keyed import top_per_key


def top_titles_by_genre(
    spark: SparkSession, data_dir: str, top_n: int = 10, min_votes: int = 100
) -> DataFrame:
    """Rank the top-rated titles with at least ``min_votes`` votes per genre and title type."""
    catalog = open_catalog(spark, data_dir)
    eligible_ratings_df = catalog.read("ratings").where(
        (col("numvotes") >= min_votes) & col("averagerating").between(1, 10)
    )
    titles_df = catalog.read("title_basics").join(eligible_ratings_df, "tconst")
    title_genres_df = lookup_join(catalog.keys("basics_genres"), titles_df, "tconst")
    order_by = [desc("averagerating"), desc("numvotes"), "tconst"]
    return top_per_key(
        title_genres_df, ["genre", "titletype"], order_by, top_n, "chart_rank"
    ).select(
        "genre",
        "titletype",
        "chart_rank",
        "tconst",
        "primarytitle",
        "averagerating",
        "numvotes",
    )


def genre_decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate titles, votes and ratings by genre and decade, with subtotals and a grand total.

    A title counts once in each of its groups. To avoid double-counting multi-genre titles, the
    decade subtotals and grand total are computed from the titles rather than summed across genres.
    """
    catalog = open_catalog(spark, data_dir)
    year = col("startyear").cast("int")
    titles_df = (
        catalog.read("title_basics")
        .select("tconst", (year - pmod(year, lit(10))).alias("decade"))
        .join(get_non_default_ratings(catalog), "tconst", "left")
    )
    agg_exprs = [
        count("*").alias("title_count"),
        count("averagerating").alias("rated_count"),
        zeroifnull(F.sum("numvotes")).alias("total_votes"),
        mean_rating().alias("mean_rating"),
    ]

    def aggregate_levels(
        df: DataFrame, group_cols: list[str], decade_level: str, total_level: str
    ) -> DataFrame:
        level_name = when(grouping("decade") == 0, decade_level).otherwise(total_level)
        grouped = df.groupingSets(
            [[*group_cols, "decade"], group_cols], *group_cols, "decade"
        )
        return grouped.agg(level_name.alias("level_name"), *agg_exprs)

    title_genres_df = titles_df.join(catalog.keys("basics_genres"), "tconst", "left")
    rollup_df = union_all(
        [
            aggregate_levels(title_genres_df, ["genre"], "genre_decade", "genre"),
            aggregate_levels(titles_df, [], "decade", "total"),
        ]
    )
    return rollup_df.select(
        "level_name", *[name for name in rollup_df.columns if name != "level_name"]
    )
