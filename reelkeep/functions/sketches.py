"""Approximate aggregations that use fixed memory regardless of row count."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    lit,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _REGISTER_BITS)


def approx_frequent_items(column: str, min_support: float) -> Column:
    """Return an array of (value, estimated count) for a column's most frequent values.

    The array includes every value found in at least a ``min_support`` fraction of rows. The sketch
    is sized to keep the count error within a few percent of that threshold.
    """
    k = math.ceil(2 / min_support)
    return call_function("approx_top_k", col(column), lit(k), lit(50 * k))
