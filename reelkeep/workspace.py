"""Scratch directories on shared cluster storage, and helpers for multi-step jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkeep.session import is_local
from reelkeep.sources.files import Files

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 16

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelkeep-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/reelkeep-{spark.sparkContext.applicationId}"


def new_folder(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, defaulting to this application's shared directory."""
    return f"{parent or _application_folder(spark)}/{prefix}_{uuid.uuid4().hex[:16]}"


def output_folder(spark: SparkSession, target: str | None, prefix: str) -> str:
    """Return a job's output path: ``target`` if given, otherwise a new path on shared storage."""
    return target.rstrip("/") if target else new_folder(spark, prefix)


def save(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so intermediate files don't accumulate."""
    with Files(spark).staging(_application_folder(spark)) as staging_dir:
        token = _step_folder.set(staging_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The result survives executor loss.

    Unlike a checkpoint, the Parquet copy supports column pruning and has accurate size statistics.
    """
    return save(df, new_folder(df.sparkSession, "step", _step_folder.get()))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows_seen=count("*"))
    return materialized_df, metrics["rows_seen"]


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of report rows, such as one row per table."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    after: Callable[[Item], Iterable[Item]] = lambda item: (),
) -> dict[Item, Result]:
    """Run ``func`` on the items concurrently, so that small Spark jobs can use idle cores.

    Each item starts once its dependencies, given by ``after``, have succeeded.
    Dependencies that do not appear earlier in ``items`` are ignored.
    """

    def run_item(item: Item, dependencies: list[Future]) -> Result:
        for dependency in dependencies:
            dependency.result()
        return func(item)

    futures: dict[Item, Future] = {}
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        for item in items:
            dependencies = [
                futures[upstream] for upstream in after(item) if upstream in futures
            ]
            run_in_job_group = inheritable_thread_target(spark)(run_item)
            futures[item] = pool.submit(
                copy_context().run, run_in_job_group, item, dependencies
            )
    return {item: future.result() for item, future in futures.items()}
