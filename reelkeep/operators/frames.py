"""Common DataFrame and Column helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows in each of a small number of named DataFrames, using a single job."""
    tagged_df = union_all(
        df.select(lit(name).alias("name")) for name, df in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | dict(tagged_df.groupBy("name").count().collect())


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def compute_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once per row.

    Predicate pushdown inlines projected expressions into the filter, so a parsed document would
    be parsed again for every field the filter tests. Wrapping the expression in a generator
    prevents this, because Spark cannot inline generator output.
    """
    return df.withColumn(output_col, explode(array(expr)))


def value_range(df: DataFrame, column: Column | str) -> tuple[int, int]:
    """Return the min and max of an integer column, or ``(0, 0)`` if there are no rows."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return (0, 0) if low is None else (low, high)


def equal_width_boundaries(df: DataFrame, column: str, num_bins: int) -> list[int]:
    """Return the boundaries between equal-width bins of an integer column, rounded down."""
    if num_bins < 1:
        raise ValueError("there must be at least one part")
    low, high = value_range(df, column)
    return [low + (high - low) * i // num_bins for i in range(1, num_bins)]


def split_at(df: DataFrame, column: str, boundaries: Sequence[int]) -> list[DataFrame]:
    """Split a DataFrame into ranges of ``column`` at the ascending ``boundaries``.

    Each boundary is an inclusive upper bound. The final split holds the rows above the last one.
    """
    splits = []
    for boundary in boundaries:
        splits.append(df.where(col(column) <= boundary))
        df = df.where(col(column) > boundary)
    return [*splits, df]
