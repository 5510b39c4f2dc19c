"""Read the catalogue from a loaded namespace or directly from its feeds."""

from __future__ import annotations

from collections.abc import Iterable
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from reelkeep.catalog.tables import TABLES
from reelkeep.operators.constraints import (
    extract_input_rows,
    drop_orphans,
    filter_valid_rows,
)
from reelkeep.operators.keyed import first_per_key
from reelkeep.sources.files import Files
from reelkeep.sources.inputs import FEEDS, read_input
from reelkeep.sources.namespace import Namespace
from reelkeep.workspace import materialize, output_folder, run_concurrently


class Catalog(Protocol):
    """Read-only catalogue interface used by reports."""

    def read(self, name: str) -> DataFrame:
        """Return all rows of a table."""

    def keys(self, name: str) -> DataFrame:
        """Return the key columns of a table."""


class FeedCatalog:
    """Exposes a directory's feeds as the tables a load would produce, using lazy DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._feeds: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in FEEDS}
        self._keys: dict[str, DataFrame] = {}
        self._rows: dict[str, DataFrame] = {}

    def feed(self, name: str) -> DataFrame:
        """Return a feed's raw rows. Text is parsed only once, even with concurrent callers."""
        with self._opening[name]:
            if name not in self._feeds:
                self._feeds[name] = read_input(self.spark, self._data_dir, name)
        return self._feeds[name]

    def offered(self, name: str) -> DataFrame:
        """Return all input rows for a table, before validation."""
        return extract_input_rows(self.feed(TABLES[name].feed), TABLES[name])

    def eligible(self, name: str) -> DataFrame:
        """Return input rows that are neither orphaned nor invalid, including ``line_no``."""
        spec = TABLES[name]
        valid_df = filter_valid_rows(self.offered(name), spec).drop("element_pos")
        return drop_orphans(valid_df, spec, self.keys)

    def keys(self, name: str) -> DataFrame:
        """Return a table's distinct keys without computing the first row per key."""
        if name not in self._keys:
            self._keys[name] = self.eligible(name).select(*TABLES[name].key).distinct()
        return self._keys[name]

    def read(self, name: str) -> DataFrame:
        """Return all rows of a table."""
        if name in self._rows:
            return self._rows[name]
        return first_per_key(self.eligible(name), TABLES[name].key, "line_no").drop(
            "line_no"
        )

    def precompute(
        self, keys: Iterable[str] = (), rows: Iterable[str] = ()
    ) -> FeedCatalog:
        """Materialize the keys or full rows of the given tables for reuse by later jobs."""
        full_tables = set(rows)

        def materialize_table(name: str) -> None:
            if name in full_tables:
                self._rows[name] = materialize(self.read(name))
                self._keys[name] = self._rows[name].select(*TABLES[name].key)
            else:
                self._keys[name] = materialize(self.keys(name))

        requested_tables = full_tables.union(keys)
        names = [name for name in TABLES if name in requested_tables]
        run_concurrently(
            self.spark,
            materialize_table,
            names,
            after=lambda name: TABLES[name].parents,
        )
        return self


def open_namespace(spark: SparkSession, location: str | None = None) -> Namespace:
    """Open the catalogue at ``location``, or a new, empty one in the shared directory."""
    return Namespace(spark, output_folder(spark, location, "catalog"), TABLES)


def is_namespace(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains any catalogue tables."""
    return not TABLES.keys().isdisjoint(Files(spark).names(location))


def require_namespace(spark: SparkSession, location: str) -> Namespace:
    """Open the loaded catalogue at ``location``, or raise ``FileNotFoundError`` if none exists."""
    if not is_namespace(spark, location):
        raise FileNotFoundError(f"{location} holds no loaded catalogue")
    return open_namespace(spark, location)


def open_catalog(
    spark: SparkSession,
    location: str,
    keys: Iterable[str] = (),
    rows: Iterable[str] = (),
) -> Catalog:
    """Open the catalogue from a directory containing either a loaded namespace or raw feeds.

    List the tables whose ``keys`` or ``rows`` will be reused, so that they are computed from the
    feeds only once.
    """
    if is_namespace(spark, location):
        return open_namespace(spark, location)
    return FeedCatalog(spark, location).precompute(keys, rows)
