"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkeep.session import configure
from reelkeep.sources.files import Files
from reelkeep.workspace import new_folder

# Output columns in schema order, as arrays or lists of equal length.
Columns = Sequence[Any]

# Processing a batch of text takes tens of times its size in memory.
BATCH_BYTES = 4 * 1024**2
# For operations that benefit from CPU cache locality rather than from large batches.
SMALL_BATCH_BYTES = 512 * 1024

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_package_upload_lock = Lock()
_package_uploaded_to: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, and make its modules importable on the executors."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES * 7 // 8))
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _package_upload_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if package_dir.is_dir() and sc.applicationId not in _package_uploaded_to:
            path = f"{new_folder(spark, 'library')}.zip"
            Files(spark).write_bytes(path, _zip_package(package_dir))
            sc.addPyFile(path)
            _package_uploaded_to.add(sc.applicationId)
    return configure(spark)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files once its result is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def task_count(spark: SparkSession) -> int:
    """Return an explicit partition count, so Spark won't coalesce small but compute-heavy data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _split_oversized_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            mid = batch.num_rows // 2
            yield from _split_oversized_batches([batch[:mid], batch[mid:]], max_bytes)
        elif batch.num_rows:
            yield batch


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    prepare(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table], schema=table.schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, in batches of at least one row, up to ``batch_bytes``."""
    arrow_schema = _arrow_schema(df, schema)

    def process_partition(batches):
        for columns in func(_split_oversized_batches(batches, batch_bytes)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to one batch at a time."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def _group_round_robin(df: DataFrame, key: str) -> GroupedData:
    """Assign groups to partitions round-robin, since hashing a few large groups causes skew."""
    keyed = df.withColumn(key, col(key).cast("int"))
    return keyed.repartitionById(task_count(df.sparkSession), key).groupBy(key)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must number groups from 0 and bound their size."""
    arrow_schema = _arrow_schema(df, schema)

    def process_group(group):
        return pa.table(list(func(_to_record_batch(group))), schema=arrow_schema)

    return _group_round_robin(df, key).applyInArrow(process_group, schema)


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames. Keys missing from ``left`` are skipped."""
    arrow_schema = _arrow_schema(left, schema)

    def process_cogroup(left_group, right_group):
        if not left_group.num_rows:
            return arrow_schema.empty_table()
        return pa.table(
            list(func(_to_record_batch(left_group), _to_record_batch(right_group))),
            schema=arrow_schema,
        )

    return (
        _group_round_robin(left, key)
        .cogroup(_group_round_robin(right, key))
        .applyInArrow(process_cogroup, schema)
    )
