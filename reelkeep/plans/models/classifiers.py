"""Token-based Naive Bayes classifiers for missing genres and credit categories.

Each model is stored as two tables, so labels and tokens have no cardinality or frequency cutoff.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    log,
    log1p,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
)

from reelkeep.catalog.reading import open_catalog
from reelkeep.functions.text import NULL_MARKER
from reelkeep.operators.joins import lookup_join
from reelkeep.plans.models.evaluation import (
    TRAIN,
    fold,
    in_fold,
    report_score,
    token,
    token_set,
)
from reelkeep.workspace import materialize, output_folder, save

# Pseudocount added to each token, distributed across labels in proportion to their priors.
_SMOOTHING_PSEUDOCOUNT = 5


def _fit(train: DataFrame, model_dir: str) -> tuple[DataFrame, DataFrame]:
    """Save and return the label priors (``share``) and the log weight of each token-label pair."""
    labelled = train.select("tokens", explode("labels").alias("label"))
    prior = count("*") / max(labelled.count(), 1)
    priors = save(
        labelled.groupBy("label").agg(prior.alias("share")), f"{model_dir}/labels"
    )
    counts = (
        labelled.withColumn("token", explode("tokens"))
        .groupBy("label", "token")
        .count()
    )
    weight = log1p(col("count") / (_SMOOTHING_PSEUDOCOUNT * col("share"))).alias(
        "weight"
    )
    weights = lookup_join(counts, priors, "label").select(
        "token", "label", "share", weight
    )
    return priors, save(weights, f"{model_dir}/tokens")


def _predict_labels(
    examples: DataFrame, weights: DataFrame, majority_class: Row
) -> DataFrame:
    """Return the ``predicted`` label per distinct ``tokens`` set; ties go to the smallest label.

    The majority class is the only possible prediction among labels that never co-occurred with
    any token in the set, so it is the only fallback that needs scoring.
    """
    token_sets = (
        examples.select("tokens")
        .distinct()
        .withColumn("set", monotonically_increasing_id())
    )
    token_sets = materialize(token_sets)
    num_partitions = int(
        token_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tokens = token_sets.repartition(num_partitions, "set").select(
        "set", explode("tokens").alias("token")
    )
    cost = F.round(-F.sum("weight") - log(F.max("share")), 9).alias("cost")
    costs = lookup_join(tokens, weights, "token").groupBy("set", "label").agg(cost)
    best_labels = costs.groupBy("set").agg(F.min(struct("cost", "label")).alias("best"))
    fallback = struct(
        lit(-math.log(majority_class.share)).alias("cost"),
        lit(majority_class.label).alias("label"),
    )
    predicted = least("best", fallback)["label"].alias("predicted")
    return token_sets.join(best_labels, "set", "left").select("tokens", predicted)


def classify(examples: DataFrame, output_dir: str) -> DataFrame:
    """Fit on the training rows' ``tokens`` and ``labels``, and add ``predicted`` to all rows.

    The model is saved under ``output_dir`` and reloaded for prediction. Its accuracy is reported
    against a majority-class baseline. Predictions are null if there are no training labels.
    """
    examples = materialize(
        examples.withColumn("tokens", sort_array(array_distinct("tokens")))
    )
    priors, weights = _fit(examples.where(in_fold(TRAIN)), f"{output_dir}/model")
    if not (majority_class := priors.orderBy(desc("share"), "label").first()):
        return examples.withColumn("predicted", lit(None).cast("string"))
    predicted = lookup_join(
        examples, _predict_labels(examples, weights, majority_class), "tokens"
    )
    predictions = save(predicted.drop("tokens"), f"{output_dir}/predictions")

    def accuracy(prediction: Column) -> Column:
        return avg(array_contains("labels", prediction).cast("int"))

    model_score = accuracy(col("predicted"))
    baseline_score = accuracy(lit(majority_class.label))
    report_score(predictions, "accuracy", model_score, baseline_score, output_dir)
    return predictions


def _tokenize(*columns: str) -> Column:
    return regexp_extract_all(lower(concat_ws(" ", *columns)), lit(r"[\p{L}\p{M}]+"), 0)


def predict_genres(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each title's genre from its type and the words in its primary and original titles."""
    catalog = open_catalog(spark, data_dir)
    genres = catalog.keys("basics_genres").where(col("genre") != NULL_MARKER)
    labels = genres.groupBy("tconst").agg(collect_list("genre").alias("labels"))
    tokens = array_append(
        _tokenize("primarytitle", "originaltitle"), token("type", "titletype")
    )
    examples = (
        catalog.read("title_basics")
        .join(labels, "tconst", "left")
        .withColumns(
            {"fold": fold(col("labels").isNotNull(), "unlabelled"), "tokens": tokens}
        )
        .select("tconst", "fold", "labels", "tokens")
    )
    predictions = classify(examples, output_folder(spark, target, "genre_model"))
    return predictions.select(
        "tconst", "fold", col("predicted").alias("predicted_genre")
    )


def predict_credit_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each credit's category from its job, billing order, characters and professions."""
    catalog = open_catalog(spark, data_dir)
    by_person = catalog.read("name_professions").groupBy("nconst")
    professions = by_person.agg(token_set("profession").alias("professions"))
    has_characters_token = token("plays", col("characters").isNotNull())
    tokens = concat(
        array(token("job", "job"), token("place", "ordering"), has_characters_token),
        _tokenize("characters"),
        coalesce("professions", array()),
    )
    examples = lookup_join(
        catalog.read("principals"), professions, "nconst", "left"
    ).select(
        "tconst",
        "ordering",
        fold(col("category") != NULL_MARKER, "unlabelled").alias("fold"),
        "category",
        array("category").alias("labels"),
        tokens.alias("tokens"),
    )
    predictions = classify(examples, output_folder(spark, target, "category_model"))
    predicted_category = col("predicted").alias("predicted_category")
    return predictions.select(
        "tconst", "ordering", "fold", "category", predicted_category
    )
