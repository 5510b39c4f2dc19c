"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit

# For rows of about a hundred bytes, this keeps a broadcast near 100 MB.
BROADCAST_ROWS = 1_000_000
# Maximum ids to push down to a scan as an IN filter. Above this, only their range is pushed down.
_MAX_PUSHDOWN_IDS = 2000
# Maximum number of 64-bit words in the Bloom filter. Each key sets a few bits in a single word.
_SCREEN_WORDS = 2**20
_BITS_PER_KEY = 3


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the broadcast limit."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with one or a few rows per key.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive query execution splits
    skewed partitions across tasks, but only when both inputs come directly from a shuffle, and a
    table just grouped by the join key would skip its shuffle. ``greatest(key, key)`` preserves the
    value but hides the known partitioning, so the skew join optimization can always apply.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        lookup.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def mark_matches(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column flagging rows whose key is in ``keys``, which must be distinct."""
    joined = lookup_join(rows, keys.withColumn(name, lit(True)), keys.columns, "left")
    return joined.withColumn(name, col(name).isNotNull())


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large stored table to the rows matching ``keys``, using predicate pushdown.

    Stored files are sorted by key, so Parquet skips pages with no match on the leading key column.
    """
    leading_key = col(keys.columns[0])
    ids = [
        row[0]
        for row in keys.select(leading_key)
        .dropna()
        .distinct()
        .take(_MAX_PUSHDOWN_IDS + 1)
    ]
    if len(ids) <= _MAX_PUSHDOWN_IDS:
        table = table.where(leading_key.isin(ids))
    else:
        table = table.where(
            leading_key.between(
                *keys.agg(F.min(leading_key), F.max(leading_key)).first()
            )
        )
    return table.join(keys.distinct(), keys.columns, "left_semi")


def mark_candidates(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column flagging every row that matches ``keys``, plus a few false positives.

    The keys are broadcast as a Bloom filter of bounded size, so the rows are never shuffled. More
    keys only raise the false positive rate. Rows with the same key always get the same flag.
    """
    cast_keys = [
        col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys.columns
    ]
    key_hash = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys.columns))
    word_index = expr(f"pmod({key_hash}, {_SCREEN_WORDS})")
    bit_positions = (
        f"int(shiftright({key_hash}, {58 - 6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    bloom_filter = (
        keys.select(*cast_keys)
        .groupBy(word_index.alias("_word"))
        .agg(expr(f"bit_or({bitmask}) AS _set"))
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    flagged = joined.withColumn(name, expr(f"(({bitmask}) & ~coalesce(_set, 0L)) = 0"))
    return flagged.drop("_word", "_set")


def candidates(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching ``keys``, plus a few false positives, without shuffling ``rows``."""
    return (
        mark_candidates(rows, keys, "_candidate").where("_candidate").drop("_candidate")
    )


def exclude_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that do not match ``keys``. Only Bloom filter candidates are anti-joined."""
    flagged = mark_candidates(table, keys, "_candidate")
    false_positives = flagged.where("_candidate").join(keys, keys.columns, "left_anti")
    return (
        flagged.where("NOT _candidate").unionByName(false_positives).drop("_candidate")
    )
