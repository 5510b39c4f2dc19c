"""Archive of person changes, used for point-in-time recovery of the table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelkeep.functions.times import utc_date
from reelkeep.sources.files import Files
from reelkeep.sources.inputs import SCHEMAS
from reelkeep.sources.tables import new_label


class ChangeArchive:
    """A deduplicated change archive, partitioned by commit day.

    Batches are deduplicated against the archive itself. Duplicates share a commit day and LSN,
    so each batch is compared only with the matching range of the archive.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = SCHEMAS["person_changes"]
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, commit_day date"
        self._files = Files(spark)

    def create(self) -> ChangeArchive:
        """Create an empty archive if none exists."""
        self._files.make_folder(self._path)
        return self

    def read(self) -> DataFrame:
        """Read all archived changes."""
        return self._spark.read.schema(self._schema).parquet(self._path).drop("part")

    def up_to_day_of(self, as_of: datetime) -> DataFrame:
        """Read changes up to and including the UTC day of ``as_of``, pruning later partitions."""
        return self.read().where(col("commit_day") <= utc_date(lit(as_of)))

    @contextmanager
    def adding(self, changes: DataFrame) -> Iterator[DataFrame]:
        """Yield the new changes, and archive them if the ``with`` block succeeds.

        If archiving is interrupted between partitions, retrying with the same changes completes it.
        """
        new_changes = self._not_archived(
            changes.withColumn("commit_day", utc_date("committed_at"))
        )
        # Rebalance to avoid writing one file per task per day. Large partitions are still split.
        rebalanced = new_changes.hint("rebalance", "commit_day")
        with self._files.staging(self._path) as staging_dir:
            staged_path = f"{staging_dir}/days"
            rebalanced.write.partitionBy("commit_day").parquet(staged_path)
            yield self._spark.read.schema(self._schema).parquet(staged_path)
            part_dir = f"part={new_label()}"
            for day_dir in self._files.names(staged_path):
                self._files.rename(
                    f"{staged_path}/{day_dir}", f"{self._path}/{day_dir}/{part_dir}"
                )

    def add(self, changes: DataFrame) -> None:
        """Append the changes that are not already archived."""
        with self.adding(changes):
            pass

    def _not_archived(self, changes: DataFrame) -> DataFrame:
        if not self._files.names(self._path):
            return changes.distinct()
        bounds = [
            agg_fn(name) for name in ("commit_day", "lsn") for agg_fn in (F.min, F.max)
        ]
        min_day, max_day, min_lsn, max_lsn = changes.agg(*bounds).first()
        archived_in_range = self.read().where(
            col("commit_day").between(min_day, max_day)
            & col("lsn").between(min_lsn, max_lsn)
        )
        return changes.distinct().join(archived_in_range, "lsn", "left_anti")
