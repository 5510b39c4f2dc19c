"""Schema and constraint specifications for feeds and keyed tables.

Parquet enforces no key or length constraints, so they are declared here and checked by operators.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column


@dataclass(frozen=True)
class FeedSpec:
    """A TSV feed with a header row. Column names are the lowercased header names."""

    name: str
    file_name: str
    header: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def fields(self) -> list[str]:
        """The names of the string columns."""
        return [name.lower() for name in self.header]

    @property
    def schema(self) -> str:
        """The DDL schema: ``line_no``, which records line order, followed by the string columns."""
        return ", ".join(
            ["line_no bigint", *(f"{name} string" for name in self.fields)]
        )


@dataclass(frozen=True)
class ColumnSpec:
    """A table column. ``parse`` converts the raw field to a type wide enough for any input."""

    name: str
    parse: Callable[[str], Column]
    type: str = "string"
    max_length: int | None = None
    nullable: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """Columns that must reference a key of ``parent``. Set ``unless_null`` to allow nulls."""

    columns: tuple[str, ...]
    parent: str
    unless_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A keyed table and its source feed.

    Each feed line produces one input row. If ``list_field`` is set, that comma-separated field is
    exploded into one row per element, with the element as the table's last column.
    """

    name: str
    feed: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    list_field: str | None = None

    @property
    def column_names(self) -> list[str]:
        """All column names, in schema order."""
        return [column.name for column in self.columns]

    @property
    def value_names(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.column_names if name not in self.key]

    @property
    def parents(self) -> list[str]:
        """The distinct tables referenced by the foreign keys."""
        return list(dict.fromkeys(fk.parent for fk in self.foreign_keys))

    @property
    def schema(self) -> str:
        """The DDL schema of the stored table."""
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)

    @property
    def write_options(self) -> dict[str, str]:
        """Parquet Bloom filter options for foreign key IDs that key ordering cannot help prune."""
        bloom_columns = {fk.columns[0] for fk in self.foreign_keys} - {self.key[0]}
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true" for column in bloom_columns
        }
        return options | {"parquet.bloom.filter.adaptive.enabled": "true"}

    @property
    def length_limits(self) -> dict[str, int | None]:
        """The maximum length of each string column, or None if unlimited."""
        return {c.name: c.max_length for c in self.columns if c.type == "string"}

    def with_length_limits(self, limits: Mapping[str, int | None]) -> TableSpec:
        """Return a copy of this spec with new length limits for the given string columns."""
        if unknown_columns := sorted(set(limits) - set(self.length_limits)):
            raise ValueError(
                f"{self.name} has no string column {', '.join(unknown_columns)}"
            )
        columns = (
            replace(c, max_length=limits.get(c.name, c.max_length))
            for c in self.columns
        )
        return replace(self, columns=tuple(columns))
