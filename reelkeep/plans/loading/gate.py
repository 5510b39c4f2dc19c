"""Data quality gate that blocks deliveries with excessive drift from updating the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, sqrt, struct, when

from reelkeep.catalog.loader import Loader
from reelkeep.catalog.reading import open_namespace
from reelkeep.catalog.refresh import catch_up, read_updates
from reelkeep.operators.joins import lookup_join
from reelkeep.plans.quality.drift import delivery_drift
from reelkeep.sources.inputs import read_feeds
from reelkeep.workspace import save

_DELIVERY_FEED_KEY = ["delivered_at", "feed_name"]


def evaluate_delivery_drift(drift: DataFrame, max_drift: float) -> DataFrame:
    """Aggregate ``delivery_drift`` output into an accept/reject decision per delivery and feed.

    The decision uses the column with the highest drift, with ties broken by name. To allow for
    sampling noise in small deliveries, the threshold for ``n`` lines is ``max_drift`` plus
    ``1 / sqrt(n)``. A feed that was initially empty has no baseline and is accepted.
    """
    worst_column = min_by("column_name", struct(-col("drift"), "column_name"))
    feed_drift = drift.groupBy(*_DELIVERY_FEED_KEY, "line_count").agg(
        when(F.max("drift") > 0, worst_column).alias("worst_column"),
        F.max("drift").alias("drift"),
    )
    threshold = max_drift + 1 / sqrt("line_count")
    is_accepted = col("drift").isNull() | (col("drift") <= threshold)
    return feed_drift.withColumns({"allowed_drift": threshold, "accepted": is_accepted})


def gate_deliveries(
    spark: SparkSession,
    data_dir: str,
    max_drift: float = 0.1,
    target: str | None = None,
) -> DataFrame:
    """Load the feeds, apply the updates that pass the drift check, and return the decisions.

    Decisions are saved to ``delivery_verdicts`` in the new namespace. Rejected updates are not
    applied. They are written to its ``held`` data folder for review or replay with ``catch_up``.
    """
    namespace = open_namespace(spark, target)
    namespace.require_empty()
    Loader(namespace).load(read_feeds(spark, data_dir))
    decisions = evaluate_delivery_drift(delivery_drift(spark, data_dir), max_drift)
    decisions = save(decisions, f"{namespace.location}/delivery_verdicts")

    updates = read_updates(spark, data_dir)
    rejected_feeds = decisions.where("NOT accepted")
    rejected_updates = lookup_join(
        updates, rejected_feeds, _DELIVERY_FEED_KEY, "left_semi"
    )
    rejected_updates.write.parquet(f"{namespace.location}/held/feed_updates.parquet")
    catch_up(
        namespace, lookup_join(updates, rejected_feeds, _DELIVERY_FEED_KEY, "left_anti")
    )
    return decisions
