"""Reports on series and their episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from reelkeep.catalog.measures import get_non_default_ratings
from reelkeep.catalog.reading import open_catalog
from reelkeep.operators.graph import resolve_roots
from reelkeep.operators.joins import lookup_join
from reelkeep.operators.ordered import WindowAggregate, OrderedGroups


def series_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's episode count, runtime, vote-weighted rating and prior season's rating.

    Episodes with a null season form a separate group that is excluded from the season sequence.
    """
    catalog = open_catalog(spark, data_dir, rows=["title_basics"])
    titles_df = catalog.read("title_basics")
    weighted_rating_sum = F.sum(col("averagerating") * col("numvotes")).cast("double")
    seasons_df = (
        catalog.read("episodes")
        .join(titles_df.select("tconst", "runtimeminutes"), "tconst")
        .join(get_non_default_ratings(catalog), "tconst", "left")
        .groupBy("parenttconst", "seasonnumber")
        .agg(
            count("*").alias("episode_count"),
            F.sum("runtimeminutes").alias("total_minutes"),
            count("averagerating").alias("rated_count"),
            (weighted_rating_sum / F.sum("numvotes")).alias("weighted_rating"),
        )
    )
    season_rating = when(
        col("seasonnumber").isNotNull(), struct("seasonnumber", "weighted_rating")
    )
    ordered_seasons = OrderedGroups.of(seasons_df, ["parenttconst"], ["seasonnumber"])
    series_df = titles_df.select("tconst", "primarytitle").toDF(
        "parenttconst", "series_title"
    )
    return lookup_join(
        ordered_seasons.fold(previous=WindowAggregate("max", season_rating)).rows,
        series_df,
        "parenttconst",
    ).select(
        *seasons_df.columns[:2],
        "series_title",
        *seasons_df.columns[2:],
        col("previous.weighted_rating").alias("previous_rating"),
    )


def episode_root_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each episode to its root series at any depth, flagging those that reach a cycle."""
    edges_df = (
        open_catalog(spark, data_dir).read("episodes").select("tconst", "parenttconst")
    )
    roots_df = resolve_roots(edges_df).toDF("tconst", "root_tconst", "depth")
    return roots_df.withColumn("reaches_loop", col("root_tconst").isNull())
