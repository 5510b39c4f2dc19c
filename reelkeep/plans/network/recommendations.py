"""Content-based title recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, monotonically_increasing_id

from reelkeep.catalog.reading import open_catalog
from reelkeep.functions.text import NULL_MARKER
from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import lookup_join
from reelkeep.operators.similarity import nearest_by_shared_features
from reelkeep.workspace import materialize

# Similarity features as (feature kind, source table, source column).
_FEATURES = (
    ("person", "principals", "nconst"),
    ("person", "crew_directors", "nconst"),
    ("person", "crew_writers", "nconst"),
    ("series", "episodes", "parenttconst"),
    ("genre", "basics_genres", "genre"),
)
# Sum weights as fixed-point integers so that floating-point error cannot affect ties.
_WEIGHT_SCALE = 1e6


def recommend_similar_titles(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Return each title's nearest neighbours based on shared people, series and genres.

    The score is the sum of the shared features' IDF weights. The search is exact, ties go to the
    smallest id, and titles with no shared features get no recommendations.
    """
    catalog = open_catalog(spark, data_dir, keys=["title_basics", "name_basics"])
    title_features = union_all(
        catalog.read(table).select(
            "tconst", lit(kind).alias("kind"), col(column).alias("value")
        )
        for kind, table, column in _FEATURES
    )
    is_unknown_genre = (col("kind") == "genre") & (col("value") == NULL_MARKER)
    title_features = materialize(title_features.where(~is_unknown_genre).distinct())
    feature_key = ["kind", "value"]
    shared_features = title_features.groupBy(feature_key).count().where("count > 1")
    features = materialize(
        shared_features.withColumn("feature", monotonically_increasing_id())
    )
    idf = log1p(catalog.keys("title_basics").count() / col("count"))
    weight = F.round(idf * _WEIGHT_SCALE).cast("bigint").alias("weight")
    weighted_features = lookup_join(title_features, features, feature_key).select(
        "tconst", "feature", "count", weight
    )
    return nearest_by_shared_features(
        materialize(weighted_features), neighbours
    ).select(
        col("item").alias("tconst"),
        col("rank").alias("similarity_rank"),
        col("other").alias("similar_tconst"),
        (col("score") / _WEIGHT_SCALE).alias("score"),
    )
