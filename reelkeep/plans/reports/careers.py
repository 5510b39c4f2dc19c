"""Filmography and character reports per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, struct, when

from reelkeep.catalog.measures import mean_rating, get_non_default_ratings
from reelkeep.catalog.reading import open_catalog
from reelkeep.functions.json import as_string, parse_json
from reelkeep.functions.text import trim
from reelkeep.operators.frames import compute_once, union_all
from reelkeep.operators.joins import lookup_join
from reelkeep.workspace import materialize, run_concurrently


def person_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's titles across principal, director and writer credits."""
    catalog = open_catalog(spark, data_dir, keys=["title_basics", "name_basics"])
    key_cols = ["tconst", "nconst"]
    input_dfs = {
        "starts": catalog.read("title_basics").select("tconst", "startyear"),
        "ratings": get_non_default_ratings(catalog),
        "credited": catalog.read("principals").select(*key_cols),
        "directed": catalog.read("crew_directors").withColumn("directed", lit(True)),
        "written": catalog.read("crew_writers").withColumn("written", lit(True)),
    }
    # All inputs are partitioned by title, so in a single plan each task would run every join.
    materialized_dfs = run_concurrently(
        spark, lambda name: materialize(input_dfs[name]), input_dfs
    )
    start_years_df, ratings_df, *credit_dfs = materialized_dfs.values()
    titles_df = materialize(start_years_df.join(ratings_df, "tconst", "left"))
    role_flags = [bool_or(role).alias(role) for role in ("directed", "written")]
    credits_df = union_all(credit_dfs).groupBy(*key_cols).agg(*role_flags)
    votes_sort_key = when(
        col("numvotes").isNotNull(), struct(-col("numvotes"), "tconst")
    )
    career_stats_df = (
        lookup_join(credits_df, titles_df, "tconst")
        .groupBy("nconst")
        .agg(
            count("*").alias("title_count"),
            count("directed").alias("directed_count"),
            count("written").alias("written_count"),
            F.min("startyear").alias("first_year"),
            F.max("startyear").alias("last_year"),
            mean_rating().alias("mean_rating"),
            F.min(votes_sort_key)["tconst"].alias("top_tconst"),
        )
    )
    people_df = catalog.read("name_basics").select("nconst", "primaryname")
    return people_df.join(career_stats_df, "nconst", "left").fillna(
        0, ["title_count", "directed_count", "written_count"]
    )


def character_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode JSON character arrays into title counts and year ranges per person and character."""
    catalog = open_catalog(spark, data_dir)
    credits_df = catalog.read("principals").where(col("characters").isNotNull())
    exploded_df = credits_df.withColumn(
        "element", explode(parse_json("characters", "array<variant>"))
    )
    characters_df = compute_once(
        exploded_df, "character_name", trim(as_string(col("element")))
    )
    roles_df = characters_df.where(col("character_name") != "").select(
        "tconst", "nconst", "character_name"
    )
    start_years_df = catalog.read("title_basics").select("tconst", "startyear")
    return (
        lookup_join(roles_df.distinct(), start_years_df, "tconst")
        .groupBy("nconst", "character_name")
        .agg(
            count("*").alias("title_count"),
            F.min("startyear").alias("first_year"),
            F.max("startyear").alias("last_year"),
        )
    )
