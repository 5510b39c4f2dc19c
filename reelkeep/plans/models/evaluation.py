"""Shared model utilities: feature tokens, the train/test split and metric reporting."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    pmod,
    right,
    when,
    xxhash64,
)

from reelkeep.workspace import save

logger = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"

_TOKEN_SET_SLOTS = 4096


def token(feature: str, value: Column | str) -> Column:
    """Encode a categorical feature as ``feature=value``, or just ``feature`` for a null value."""
    return concat_ws("=", lit(feature), value)


def token_set(column: str) -> Column:
    """Aggregate a column's values into a set of tokens.

    Values are hashed into a fixed number of buckets to bound the set size for large groups.
    """
    return collect_set(token(column, pmod(xxhash64(column), lit(_TOKEN_SET_SLOTS))))


def is_held_out() -> Column:
    """Return whether a row's title is held out for testing, i.e. its id ends in 0 or 5."""
    return right("tconst", lit(1)).isin("0", "5")


def fold(has_label: Column, unlabelled_fold: str) -> Column:
    """Assign labelled rows to the test or train fold, and the rest to ``unlabelled_fold``."""
    return when(~has_label, unlabelled_fold).when(is_held_out(), TEST).otherwise(TRAIN)


def in_fold(name: str) -> Column:
    """Return whether a row belongs to the given fold."""
    return col("fold") == name


def report_score(
    predictions: DataFrame,
    metric: str,
    model_score: Column,
    baseline_score: Column,
    output_dir: str,
) -> None:
    """Compute the model and baseline scores on the test fold, then save and log them."""
    scores = predictions.where(in_fold(TEST)).agg(
        lit(metric).alias("metric"),
        count("*").alias("test_rows"),
        model_score.alias("model_score"),
        baseline_score.alias("baseline_score"),
    )
    score_row = save(scores, f"{output_dir}/score").first()
    logger.info("%s on %d test rows: model %s, baseline %s", *score_row)
