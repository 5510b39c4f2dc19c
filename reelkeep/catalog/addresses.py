"""A common row schema for reports that combine rows from different tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from reelkeep.specs import TableSpec


def row_key_columns(spec: TableSpec) -> list[Column]:
    """Return the table name, first key column, ordering (or 0) and list element (or ``''``)."""
    return [
        lit(spec.name).alias("table_name"),
        col(spec.key[0]).alias("key_id"),
        (col("ordering") if "ordering" in spec.key else lit(0)).alias("key_ordering"),
        (col(spec.key[-1]) if spec.list_field else lit("")).alias("key_item"),
    ]


def serialize_values(spec: TableSpec, row: Column) -> Column:
    """Serialize a struct's non-key fields as a tab-separated string, or null for a null struct.

    Null fields become empty strings, and booleans become 1 or 0.
    """
    values = [
        row[column.name].cast("int") if column.type == "boolean" else row[column.name]
        for column in spec.columns
        if column.name not in spec.key
    ]
    string_values = [coalesce(value.cast("string"), lit("")) for value in values]
    return when(row.isNotNull(), concat_ws("\t", *string_values))
