"""Daily estimates over the person change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from reelkeep.functions.sketches import distinct_sketch
from reelkeep.functions.times import utc_date
from reelkeep.people.changes import lag_micros, read_changes
from reelkeep.workspace import output_folder, save

LAG_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p95 and p99 replication lag, in microseconds."""
    received = read_changes(spark, data_dir).where(col("received_at").isNotNull())
    lags = received.select(
        "lsn", utc_date("committed_at").alias("commit_day"), lag_micros().alias("lag")
    ).distinct()
    quantiles = percentile_approx("lag", list(LAG_QUANTILES.values()), _RANK_ACCURACY)
    return lags.groupBy("commit_day").agg(
        count("*").alias("change_count"),
        *[
            quantiles[position].alias(name)
            for position, name in enumerate(LAG_QUANTILES)
        ],
    )


def approx_changed_people(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of changed people.

    These size incremental and differential snapshots respectively. One sketch per day is stored,
    and the cumulative estimate merges only those, over a window with one row per calendar day.
    """
    sketches = save(
        read_changes(spark, data_dir)
        .groupBy(utc_date("committed_at").alias("commit_day"))
        .agg(distinct_sketch("nconst").alias("sketch")),
        output_folder(spark, target, "changed_people"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("commit_day"))
    return sketches.select(
        "commit_day",
        hll_sketch_estimate("sketch").alias("day_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_estimate"),
    )
