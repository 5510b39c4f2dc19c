"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from reelkeep.plain_sql import render_statement
from reelkeep.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def march_timestamp(
    day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    return datetime(2025, 3, day, hour, minute, second, tzinfo=UTC)


def write_input(path: Path | str, input_name: str, rows) -> None:
    """Write rows to Parquet with the named input's schema, padding short rows with nulls."""
    columns = [column.split() for column in SCHEMAS[input_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_inputs(data_dir: Path, **inputs) -> str:
    """Write all input tables to a data directory, leaving unspecified inputs empty."""
    for name in SCHEMAS:
        write_input(data_dir / f"{name}.parquet", name, inputs.get(name, []))
    return str(data_dir)


def with_line_numbers(*rows: tuple) -> list[tuple]:
    """Prefix each feed row with a 1-based line number."""
    return [(line_no, *row) for line_no, row in enumerate(rows, start=1)]


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows(result: DataFrame, expected_rows) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual = Counter(as_tuples(result))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected {[*actual - expected][:5]}, missing {[*expected - actual][:5]}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a complete DuckDB statement against the input tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def query_catalog(data_dir: str, statement: str) -> list[tuple]:
    """Query the inputs and the catalog derived from them in DuckDB, returning rows as tuples."""
    uses_directive = "-- uses: catalog/loaded_catalog.sql\n"
    return as_tuples(run_sql(data_dir, render_statement(uses_directive + statement)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and rounding error in doubles."""
    assert actual.column_names == expected.column_names
    exact_cols = [
        name for name in actual.column_names if actual[name].type != pa.float64()
    ]
    assert_rows(actual.select(exact_cols), as_tuples(expected.select(exact_cols)))
    for name in set(actual.column_names) - set(exact_cols):
        actual_vals, expected_vals = (
            dict(
                zip(
                    as_tuples(table.select(exact_cols)),
                    table[name].fill_null(math.nan).to_pylist(),
                )
            )
            for table in (actual, expected)
        )
        assert actual_vals == pytest.approx(
            expected_vals, rel=1e-9, abs=1e-6, nan_ok=True
        ), name
