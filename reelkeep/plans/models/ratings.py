"""Title rating prediction using ridge regression with per-series residual offsets."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from reelkeep.catalog.reading import Catalog, open_catalog
from reelkeep.operators.joins import lookup_join
from reelkeep.plans.models.evaluation import (
    TRAIN,
    fold,
    in_fold,
    report_score,
    token,
    token_set,
)
from reelkeep.workspace import materialize_with_metrics, output_folder, save

LOWEST, HIGHEST = 1.0, 10.0

_NUM_BUCKETS = 512
_RIDGE_PENALTY = 0.05
# Shrinks series offsets towards zero; the offset is halved at this many rated episodes.
_SERIES_PRIOR = 2.0


def _build_examples(catalog: Catalog) -> DataFrame:
    genres = (
        catalog.keys("basics_genres")
        .groupBy("tconst")
        .agg(token_set("genre").alias("genres"))
    )
    valid_rating = when(
        col("averagerating").between(LOWEST, HIGHEST), col("averagerating")
    )
    title_tokens = array(
        token("type", "titletype"),
        token("adult", "isadult"),
        token("era", floor(col("startyear") / 25)),
    )
    return (
        catalog.read("title_basics")
        .join(genres, "tconst", "left")
        .join(catalog.read("ratings"), "tconst", "left")
        .join(catalog.read("episodes"), "tconst", "left")
        .select(
            "tconst",
            fold(valid_rating.isNotNull(), "unrated").alias("fold"),
            valid_rating.alias("actual_rating"),
            coalesce("parenttconst", "tconst").alias("series"),
            concat(title_tokens, coalesce("genres", array())).alias("tokens"),
        )
    )


def _fit(train: DataFrame, model_dir: str) -> None:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_BUCKETS
    )
    regression = LinearRegression(
        labelCol="actual_rating", regParam=_RIDGE_PENALTY, solver="normal"
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(train)
    model.save(f"{model_dir}/regression")
    residual = col("actual_rating") - col("prediction")
    offset = F.sum(residual) / (count("*") + _SERIES_PRIOR)
    offsets = model.transform(train).groupBy("series").agg(offset.alias("offset"))
    offsets.write.parquet(f"{model_dir}/series_offsets")


def _predict(examples: DataFrame, model_dir: str) -> DataFrame:
    predictions = PipelineModel.load(f"{model_dir}/regression").transform(examples)
    offsets = examples.sparkSession.read.parquet(f"{model_dir}/series_offsets")
    estimate = col("prediction") + zeroifnull("offset")
    clipped = least(greatest(estimate, lit(LOWEST)), lit(HIGHEST))
    return lookup_join(predictions, offsets, "series", "left").withColumn(
        "predicted_rating", clipped
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each title's rating from its type, era, genres and series.

    RMSE on the held-out titles is reported against a baseline that predicts the training mean.
    If there are no training ratings, every title gets the midpoint of the rating scale.
    """
    examples, metrics = materialize_with_metrics(
        _build_examples(open_catalog(spark, data_dir)),
        mean=avg(when(in_fold(TRAIN), col("actual_rating").cast("double"))),
    )
    columns = ["tconst", "fold", "actual_rating", "predicted_rating"]
    if metrics["mean"] is None:
        return examples.withColumn(
            "predicted_rating", lit((LOWEST + HIGHEST) / 2)
        ).select(*columns)

    output_dir = output_folder(spark, target, "rating_model")
    _fit(examples.where(in_fold(TRAIN)), f"{output_dir}/model")
    predicted = _predict(examples, f"{output_dir}/model")
    predictions = save(predicted.select(*columns), f"{output_dir}/predictions")

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((col("actual_rating") - prediction) ** 2))

    model_score = rmse(col("predicted_rating"))
    baseline_score = rmse(lit(metrics["mean"]))
    report_score(predictions, "rmse", model_score, baseline_score, output_dir)
    return predictions
