"""SparkSession setup and the configuration the jobs depend on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Split skewed join partitions across tasks, even if the next stage needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Avoid sorts by using a shuffled hash join when no build-side partition exceeds this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # With isolation, each streaming query run gets a new class loader and recompiles all code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM won't JIT-compile larger methods, so skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load writes up to three output partitions; concurrent writers avoid sorting by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # IDs and names compress much better with zstd than with the default codec.
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike the legacy INT96 default, this type supports predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Otherwise one task runs every branch of a union and holds all their joins in memory.
    "spark.sql.unionOutputPartitioning": "false",
    # JSON allows duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# IDs compress so well that, at single-machine scale, Spark's default partition sizes would leave
# most cores idle and never trigger skew join handling.
ONE_MACHINE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "384k",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
}

# Applied only by build_session.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A load compiles several hundred stages, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("reelkeep")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=STARTUP_SETTINGS | dict(settings or {})).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings without overriding values already set on the session."""
    is_single_machine = spark.sparkContext.master.startswith("local")
    for key, value in (
        JOB_SETTINGS | (ONE_MACHINE_SETTINGS if is_single_machine else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
