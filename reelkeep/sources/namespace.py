"""Namespaces: directories of declared tables, registered as Spark SQL databases."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelkeep.operators.frames import row_counts
from reelkeep.session import configure
from reelkeep.sources.files import Files
from reelkeep.sources.ledger import Ledger
from reelkeep.sources.tables import StoredTable
from reelkeep.specs import TableSpec
from reelkeep.workspace import run_concurrently


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class DeclaredTable(StoredTable):
    """A stored table registered in Spark SQL, with column length limits persisted as metadata."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, sql_name: str
    ) -> None:
        super().__init__(spark, path, spec.schema)
        self.key = spec.key
        self.sql_name = sql_name
        self._initial_spec = spec
        self._limits = Ledger(
            spark, f"{path}/_limits", "column_name string, max_length int"
        )
        self._registered_at: str | None = None

    @property
    def spec(self) -> TableSpec:
        """The table spec with the current column length limits."""
        revisions = self._limits.labels()
        if not revisions:
            return self._initial_spec
        limit_rows = self._limits.entry(revisions[-1])
        limits = {row["column_name"]: row["max_length"] for row in limit_rows}
        return self._initial_spec.with_length_limits(limits)

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing data and length limits."""
        location = self.location
        if location == self._registered_at:
            return
        self.files.make_folder(location)
        if not self._limits.labels():
            self._declare(self._initial_spec)
        if self.spark.catalog.tableExists(self.sql_name):
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} SET LOCATION {_to_sql_literal(location)}"
            )
        else:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({self.schema}) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') LOCATION {_to_sql_literal(location)}"
            )
        self._registered_at = location

    def widen(self, limits: Mapping[str, int | None]) -> None:
        """Increase or remove column length limits. This is a metadata-only operation."""
        spec = self.spec
        widened_spec = spec.with_length_limits(limits)
        for name, limit in limits.items():
            current_limit = spec.length_limits[name]
            if limit is not None and (current_limit is None or limit < current_limit):
                raise ValueError(f"{spec.name}.{name} cannot be narrowed to {limit}")
        self._declare(widened_spec)

    def adopt_limits(self, limits: Mapping[str, int | None]) -> None:
        """Apply another table's length limits to this table, which must be empty."""
        if not self.is_new():
            raise ValueError(f"{self.path} already holds rows")
        if (updated_spec := self.spec.with_length_limits(limits)) != self.spec:
            self._declare(updated_spec)

    def _declare(self, spec: TableSpec) -> None:
        limits = spec.length_limits.items()
        limit_rows = [
            {"column_name": name, "max_length": limit} for name, limit in limits
        ]
        self._limits.record(f"{len(self._limits.labels()) + 1:06d}", limit_rows)

    def _changed(self) -> None:
        self.create()
        self.spark.catalog.refreshTable(self.sql_name)


class Namespace:
    """Declared tables under ``location``. The database is named after the directory."""

    def __init__(
        self, spark: SparkSession, location: str, specs: Mapping[str, TableSpec]
    ) -> None:
        self.spark = configure(spark)
        self.files = Files(spark)
        self.location = self.files.qualified(location)
        self.name = re.sub("[^a-z0-9_]", "_", self.location.rpartition("/")[2].lower())
        self._tables = {
            name: DeclaredTable(
                spark, f"{self.location}/{name}", spec, f"`{self.name}`.`{name}`"
            )
            for name, spec in specs.items()
        }

    def create(self, table_names: Iterable[str] = ()) -> None:
        """Create the database and the named tables if they do not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_to_sql_literal(self.location)}"
        )
        registered_location = self.spark.catalog.getDatabase(
            f"`{self.name}`"
        ).locationUri
        if self.files.qualified(registered_location) != self.location:
            raise ValueError(
                f"database {self.name} already exists at {registered_location}"
            )
        run_concurrently(
            self.spark, lambda name: self.table(name).create(), table_names
        )

    def require_empty(self) -> None:
        """Raise if any table is populated, to avoid mixing copied data with existing data."""
        if populated_tables := [
            name for name, table in self._tables.items() if not table.is_new()
        ]:
            raise ValueError(
                f"{self.location} already holds rows of {', '.join(populated_tables)}"
            )

    def table(self, name: str) -> DeclaredTable:
        """Look up a declared table by name."""
        if name not in self._tables:
            raise ValueError(
                f"there is no table {name}; choose from {', '.join(self._tables)}"
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        return self.table(name).read()

    def keys(self, name: str) -> DataFrame:
        """Read only the key columns of a table."""
        return self.read(name).select(*self.table(name).key)

    def row_counts(self, table_names: Iterable[str]) -> dict[str, int]:
        """Count each table's rows in a single job that reads only Parquet footers."""
        return row_counts({name: self.read(name) for name in table_names})
