"""Collaboration graph analytics. Two people are linked if they are credited on the same title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from reelkeep.catalog.reading import open_catalog
from reelkeep.operators.graph import (
    breadth_first_search,
    connected_components,
    compute_pagerank,
)
from reelkeep.operators.joins import lookup_join
from reelkeep.operators.similarity import pairs_sharing_groups
from reelkeep.workspace import materialize, materialize_with_count


def _credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of ``credits`` for each title-person pair."""
    credits = open_catalog(spark, data_dir).read("principals")
    return materialize(
        credits.groupBy("tconst", "nconst").agg(count("*").alias("credits"))
    )


def _read_title_person_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _credit_counts(spark, data_dir).drop("credits")


def frequent_collaborators(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of people sharing at least ``min_shared`` titles, with their Jaccard similarity."""
    shared_count = col("shared")
    return pairs_sharing_groups(
        _read_title_person_pairs(spark, data_dir), min_shared
    ).select(
        col("a").alias("nconst_a"),
        col("b").alias("nconst_b"),
        shared_count.alias("shared_titles"),
        (shared_count / (col("groups_a") + col("groups_b") - shared_count)).alias(
            "overlap"
        ),
    )


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group credited people into connected components, each identified by its smallest person id."""
    members = connected_components(_read_title_person_pairs(spark, data_dir))
    components = members.groupBy("component").agg(
        F.min("member").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(members, components, "component").select(
        col("member").alias("nconst"), "component_id", "component_size"
    )


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's shortest-path distance and next hop to the most credited person."""
    credits = _credit_counts(spark, data_dir)
    people, person_count = materialize_with_count(
        credits.groupBy("nconst").agg(F.sum("credits").alias("credits"))
    )
    source_vertex = people.orderBy(desc("credits"), "nconst").limit(1).select("nconst")
    reachable = breadth_first_search(
        credits.drop("credits"), source_vertex, person_count
    )
    paths = reachable.select(
        col("member").alias("nconst"), "hops", col("via").alias("via_nconst")
    )
    return people.select("nconst").join(paths, "nconst", "left")


def person_influence_rank(
    spark: SparkSession, data_dir: str, passes: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each person's PageRank in the title-person graph. Scores have a mean of 1."""
    return compute_pagerank(
        _read_title_person_pairs(spark, data_dir), passes, damping
    ).toDF("nconst", "title_count", "score")
