"""Keyed merge-on-read tables that avoid a full rewrite for every streaming batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from reelkeep.operators.joins import lookup_join
from reelkeep.operators.keyed import DELETED, UPDATED, last_per_key
from reelkeep.sources.tables import StoredTable


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table that combines all merged rows using ``reduce``.

    ``reduce`` must be associative and return one row per key. A merge appends only the reduced
    batch, so its cost scales with batch size, and the final reduction happens at read time. Every
    ``check_every`` merges, the table is compacted if it has grown by more than 25%.
    """

    stored: StoredTable
    reduce: Callable[[DataFrame], DataFrame]
    check_every: int = 64

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows, one per key, unless the table is already initialized."""
        if self.stored.is_new():
            self.stored.append(df)

    def merge(self, df: DataFrame, label: str) -> None:
        """Merge rows atomically, skipping the write if ``label`` matches the previous merge."""
        self.stored.append(self.reduce(df), label)
        labels = self.stored.labels()
        location = self.stored.location
        if labels and len(labels) % self.check_every == 0:
            sizes = [
                self.stored.files.usage(f"{location}/{name}").size for name in labels
            ]
            if sum(sizes) > 1.25 * max(sizes):
                self.stored.replace(self.read())

    def read(
        self, only: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the merged rows, optionally filtered to the distinct keys in ``only``.

        ``where`` is applied before the reduction to allow file skipping. If it matches a row, it
        must also match all later rows for the same key.
        """
        df = self.stored.read()
        if where is not None:
            df = df.where(where)
        if only is not None:
            df = lookup_join(df, only, only.columns, "left_semi")
        return self.reduce(df)


class ChangeTable:
    """A merge-on-read table of upserts and deletes, resolved by the latest batch for each key."""

    def __init__(self, table: StoredTable, key: Sequence[str]) -> None:
        schema = f"{table.schema}, op string, batch string"
        versioned_table = StoredTable(table.spark, table.path, schema)
        self._merged = MergedTable(
            versioned_table, lambda df: last_per_key(df, key, "batch")
        )

    def is_new(self) -> bool:
        """Return True if no changes have been applied yet."""
        return self._merged.stored.is_new()

    def apply(self, changes: DataFrame, label: str) -> None:
        """Apply one change per key, with ``op`` marking it as an upsert or a delete."""
        self._merged.merge(changes.withColumn("batch", lit(label)), label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or update one row per key."""
        self.apply(df.withColumn("op", lit(UPDATED)), label)

    def read(
        self, only: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current non-deleted rows, filtered as in ``MergedTable.read``."""
        return (
            self._merged.read(only, where)
            .where(col("op") != DELETED)
            .drop("op", "batch")
        )
