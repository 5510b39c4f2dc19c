"""Set-based deduplication, inserts, upserts and change replay for keyed tables.

Deduplication uses an aggregate rather than a window. Each task partially aggregates its own rows,
so even a key that holds a third of the table reaches the shuffle as one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct, when

from reelkeep.operators.joins import exclude_keys

# Values of the ``op`` column in a change log.
INSERTED, UPDATED, DELETED = "I", "U", "D"


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    if not value_cols:
        return df.distinct()
    if isinstance(order, str):
        # One aggregate per column lets Spark prune unused columns.
        deduplicated = df.groupBy(*key).agg(
            *[agg_func(name, order).alias(name) for name in value_cols]
        )
    else:
        # Each aggregate buffers its own copy of the sort key, which is too costly if it is composite.
        selected_row = agg_func(struct(*value_cols), order).alias("_winner")
        deduplicated = df.groupBy(*key).agg(selected_row).select(*key, "_winner.*")
    return deduplicated.select(*df.columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Tied rows must be identical."""
    return _select_row_per_key(df, key, order, min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Tied rows must be identical."""
    return _select_row_per_key(df, key, order, max_by)


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    For limits below 1000, Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def get_new_rows(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the first incoming row for each key that is not in ``existing``."""
    return first_per_key(incoming, key, order).join(existing, list(key), "left_anti")


def insert_ignore(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the existing rows unchanged, plus the first incoming row for each new key."""
    return existing.unionByName(
        get_new_rows(existing, incoming, key, order).select(*existing.columns)
    )


def upsert(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], order: Column | str
) -> DataFrame:
    """Upsert the latest incoming row for each key into ``existing`` and return all rows.

    The ``effect`` column marks each row as untouched, inserted, unchanged or updated. For updated
    rows, the ``replaced`` struct holds the previous values.
    """
    value_cols = [name for name in existing.columns if name not in key]
    target = existing.select(*key, struct(*value_cols).alias("_held"))
    source = last_per_key(incoming, key, order).select(
        *key, struct(*value_cols).alias("_sent")
    )
    old_values = col("_held")
    new_values = col("_sent")
    effect = (
        when(new_values.isNull(), "untouched")
        .when(old_values.isNull(), "inserted")
        .when(old_values == new_values, "unchanged")
        .otherwise("updated")
    )
    replaced = when(old_values != new_values, old_values)
    return (
        target.join(source, list(key), "full_outer")
        .withColumns(
            {name: coalesce(new_values, old_values)[name] for name in value_cols}
        )
        .select(*existing.columns, effect.alias("effect"), replaced.alias("replaced"))
    )


def replay_changes(
    changes: DataFrame, key: Sequence[str], order: Column | str
) -> DataFrame:
    """Reduce a change log to the latest row per key, dropping keys whose last change is a delete."""
    return last_per_key(changes, key, order).where(col("op") != DELETED).drop("op")


def apply_changes(
    existing: DataFrame, changes: DataFrame, key: Sequence[str], order: Column | str
) -> DataFrame:
    """Apply a change log to ``existing``, avoiding a shuffle for nearly all untouched rows."""
    untouched = exclude_keys(existing, changes.select(*key).distinct())
    changed = replay_changes(changes, key, order)
    return untouched.select(*existing.columns).unionByName(
        changed.select(*existing.columns)
    )
