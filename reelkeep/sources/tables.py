"""Versioned Parquet tables with atomic writes.

Data is written to a hidden staging directory and committed with a single rename::

    <table>/v000001/<label>/part-*.parquet

An append adds a labeled batch directory to the latest version; a replace creates a new version.
Committed files are never overwritten, so concurrent readers are safe. A writer that repeatedly
replaces a table, such as a streaming query, deletes its own versions once three newer ones exist.
Tables support one writer at a time and require storage with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelkeep.sources.files import Files
from reelkeep.workspace import create_report_df

_RETAINED_VERSIONS = 3


def new_label() -> str:
    """Generate a unique batch label that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_and_count(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet to a new path and return the row count."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(path)
    return observation.get["rows"]


class StoredTable:
    """A Parquet table. Writes that reuse a recent label are skipped, making retries idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.files = Files(spark)

    @property
    def location(self) -> str:
        """The directory of the latest version."""
        return self._version_folder(self._newest_version())

    def labels(self) -> list[str]:
        """Return the batch labels in the latest version."""
        return self.files.names(self.location)

    def is_new(self) -> bool:
        """Return whether the table has no committed batches."""
        return not self.labels()

    def has(self, label: str) -> bool:
        """Return whether the latest or previous version contains a batch with this label.

        Two versions are enough to detect a retry, even if the table was rewritten in between.
        """
        latest_version = self._newest_version()
        version_dirs = map(self._version_folder, (latest_version, latest_version - 1))
        return any(
            self.files.exists(f"{version_dir}/{label}") for version_dir in version_dirs
        )

    def read(self, label: str | None = None, extra: str | None = None) -> DataFrame:
        """Read the current table or a single batch. Later writes don't affect the result.

        ``extra`` is the DDL for additional stored columns, such as ``line_no bigint``.
        """
        schema = f"{self.schema}, {extra}" if extra else self.schema
        path = f"{self.location}/{label}" if label else self.location
        if not self.files.exists(path):
            return create_report_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append ``df`` and return the number of rows written. Empty input is a no-op."""
        if label and self.has(label):
            return 0
        with self.files.staging(self.path) as staging_dir:
            row_count = write_and_count(df, staging_dir)
            if row_count:
                self.publish(staging_dir, label or new_label())
        return row_count

    def append_new(
        self, df: DataFrame, key_cols: Sequence[str], label: str | None = None
    ) -> int:
        """Append only rows whose key is not already in the table, making reruns idempotent."""
        new_rows_df = (
            df if self.is_new() else df.join(self.read(), list(key_cols), "left_anti")
        )
        return self.append(new_rows_df, label)

    def publish(self, staging_dir: str, label: str) -> None:
        """Commit a directory of fully written Parquet files by moving it into the table."""
        if not self.has(label):
            self.files.rename(staging_dir, f"{self.location}/{label}")
            self._changed()

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself.

        ``options`` are passed to the Parquet writer.
        """
        if label and self.has(label):
            return
        with self.files.staging(self.path) as staging_dir:
            df.write.options(**(options or {})).parquet(
                f"{staging_dir}/{label or new_label()}"
            )
            version = self._newest_version() + 1
            self.files.rename(staging_dir, self._version_folder(version))
        self._changed()
        self.files.withdraw(self._version_folder(version - _RETAINED_VERSIONS))

    def _changed(self) -> None:
        """Hook called after each committed write."""

    def _newest_version(self) -> int:
        version_names = self.files.names(self.path)
        return int(version_names[-1].removeprefix("v")) if version_names else 1

    def _version_folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"
