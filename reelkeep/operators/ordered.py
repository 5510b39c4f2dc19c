"""Row numbers and running aggregates over groups that may be too large for one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned by their sort
order into blocks of similar size, so a skewed group spans many blocks. Each block is processed
independently, and only needs a summary of at most two rows from each of the other blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from reelkeep.operators.joins import broadcast_if_small
from reelkeep.workspace import (
    checkpoint,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Limits the size of the broadcast summaries. Part file names also stop sorting correctly above it.
MAX_BLOCKS = 100_000


def _add_ignoring_nulls(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


# Maps each name to its within-block aggregate and the function that merges two partial results.
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, _add_ignoring_nulls),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition id as ``_block``."""
    conf = df.sparkSession.conf
    num_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        conf.get("spark.sql.shuffle.partitions"),
    )
    # Without an explicit partition count, Spark is free to coalesce small partitions.
    partition_args = [MAX_BLOCKS] if int(num_partitions) > MAX_BLOCKS else []
    return df.repartitionByRange(*partition_args, *order).withColumn(
        "_block", spark_partition_id()
    )


def _block_offsets(df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Compute the per-block offset that converts ``_position`` to a zero-based global row index."""
    block_stats = df.groupBy(*block_cols).agg(
        count("*").alias("_size"), F.min("_position").alias("_start")
    )
    rows_before = F.sum("_size").over(Window.orderBy(*block_cols)) - col("_size")
    return block_stats.select(
        *block_cols, (rows_before - col("_start")).alias("_offset")
    )


def _add_offsets(
    df: DataFrame, offsets: DataFrame, output_col: str, first: int
) -> DataFrame:
    block_cols = offsets.columns[:-1]
    row_number = col("_position") + col("_offset") + first
    return (
        df.join(offsets, block_cols)
        .withColumn(output_col, row_number)
        .drop("_position", *offsets.columns)
    )


def number_blocks(
    df: DataFrame, block_cols: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers, ordered by ``block_cols`` and then by current row order.

    Each block must be contiguous within a single partition, as a file split is.
    """
    with_positions = materialize(
        df.withColumn("_position", monotonically_increasing_id())
    )
    offsets = broadcast_if_small(
        *materialize_with_count(_block_offsets(with_positions, block_cols))
    )
    return _add_offsets(with_positions, offsets, output_col, first)


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add a global bigint row number starting at ``first``. ``order`` must be a total order."""
    sorted_df = _range_partition(df, order).sortWithinPartitions(*order)
    with_positions = checkpoint(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    return _add_offsets(
        with_positions,
        broadcast(_block_offsets(with_positions, ["_block"])),
        output_col,
        first,
    )


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` over a group's preceding rows, following rows, or all rows.

    Nulls are ignored. ``max`` of a struct that starts with the sort columns gives the previous
    row, like ``lag``, and ``min`` over the following rows gives the next row, like ``lead``.
    """

    function: Literal["sum", "min", "max"]
    value: Column
    over: Literal["before", "after", "all"] = "before"

    def aggregate(self, value: Column) -> Column:
        """Apply the aggregate function to ``value``."""
        return _AGGREGATE_FUNCTIONS[self.function][0](value)

    def within(
        self, partition_cols: Sequence[str], order: Sequence[str], value: Column
    ) -> Column:
        """Return the aggregate of ``value`` as a window expression."""
        window = Window.partitionBy(*partition_cols)
        if self.over != "all":
            direction = asc if self.over == "before" else desc
            window = window.orderBy(*map(direction, order))
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return self.aggregate(value).over(window)

    def combine(self, cross_block: Column, in_block: Column) -> Column:
        """Merge two partial results. With ``over="all"``, ``cross_block`` includes ``in_block``."""
        if self.over == "all":
            return coalesce(cross_block, in_block)
        return _AGGREGATE_FUNCTIONS[self.function][1](cross_block, in_block)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null ``key`` and ordered by columns that are unique within a group."""

    blocks: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    is_one_block: bool

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition rows into blocks, materialized so every pass sees the same boundaries."""
        partitioned = _range_partition(df, [*key, *order])
        blocks, metrics = materialize_with_metrics(
            partitioned, last_block=F.max("_block")
        )
        return cls(
            blocks, tuple(key), tuple(order), is_one_block=not metrics["last_block"]
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added by ``fold``."""
        return self.blocks.drop("_block")

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows for further aggregation without repartitioning."""
        return replace(self, blocks=materialize(self.blocks.where(condition)))

    def fold(self, **aggregates: WindowAggregate) -> OrderedGroups:
        """Add one column for each named window aggregate."""
        partition_cols = [*self.key, "_block"]
        in_block = {
            name: agg.within(partition_cols, self.order, agg.value)
            for name, agg in aggregates.items()
        }
        if self.is_one_block:
            return replace(self, blocks=self.blocks.withColumns(in_block))
        joined = self.blocks.join(
            broadcast(self._from_other_blocks(aggregates)), partition_cols, "left"
        )
        cross_block = col("_others")
        columns = {
            name: agg.combine(cross_block[name], in_block[name])
            for name, agg in aggregates.items()
        }
        return replace(self, blocks=joined.withColumns(columns).drop("_others"))

    def _from_other_blocks(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Return cross-block aggregates for each block's first and last group (up to two rows)."""
        group_key = struct(*self.key)
        partition_cols = [*self.key, "_block"]
        key_ranges = self.blocks.groupBy("_block").agg(
            array(F.min(group_key), F.max(group_key)).alias("_ends")
        )
        boundary_keys = key_ranges.select("_block", inline("_ends"))
        partial_aggregates = (
            self.blocks.join(broadcast(boundary_keys), partition_cols, "left_semi")
            .groupBy(*partition_cols)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        cross_block_cols = [
            agg.within(self.key, ["_block"], col(name)).alias(name)
            for name, agg in aggregates.items()
        ]
        return partial_aggregates.select(
            *partition_cols, struct(*cross_block_cols).alias("_others")
        )
