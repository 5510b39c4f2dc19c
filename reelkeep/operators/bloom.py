"""A table-backed Bloom filter that is built, stored and probed in a distributed way.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): a key sets one bit in each of
the eight words of one row. At two bytes per key, the false positive rate is about 0.1%.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

from reelkeep.operators.frames import all_of
from reelkeep.operators.joins import broadcast_if_small, lookup_join

_WORD_COLUMNS = [f"word{i}" for i in range(8)]
_SCHEMA = ", ".join(f"{name} bigint" for name in ["block", *_WORD_COLUMNS, "blocks"])
_KEYS_PER_BLOCK = 32


def _with_hashes(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Add the key's ``block`` index and a second hash that determines its bit positions."""
    block = pmod(xxhash64(key), lit(num_blocks))
    return df.withColumns({"block": block, "_hash": xxhash64(key, lit("bits"))})


def _bit_masks() -> dict[str, Column]:
    """Return a single-bit mask per word, each from a separate six-bit slice of ``_hash``."""
    return {
        word: expr(f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))")
        for i, word in enumerate(_WORD_COLUMNS)
    }


@dataclass(frozen=True)
class BloomTable:
    """A Bloom filter over a set of keys, stored as a Parquet table."""

    rows: DataFrame
    blocks: int

    @classmethod
    def build(cls, keys_df: DataFrame, capacity: int, path: str) -> BloomTable:
        """Build and save a filter over one column of up to roughly ``capacity`` distinct keys."""
        [key], num_blocks = keys_df.columns, capacity // _KEYS_PER_BLOCK + 1
        word_aggs = [bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
        bloom_df = (
            _with_hashes(keys_df, key, num_blocks).groupBy("block").agg(*word_aggs)
        )
        bloom_df.withColumn("blocks", lit(num_blocks).cast("bigint")).write.parquet(
            path
        )
        return cls.load(keys_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomTable:
        """Load a saved Bloom filter."""
        bloom_df = spark.read.schema(_SCHEMA).parquet(path)
        first_row = bloom_df.select("blocks").first()
        return cls(bloom_df.drop("blocks"), first_row.blocks if first_row else 1)

    def mark(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean column that is false only if the row's key is definitely not in the set."""
        hashed_df = _with_hashes(df, key, self.blocks)
        joined_df = lookup_join(
            hashed_df, broadcast_if_small(self.rows, self.blocks), "block", "left"
        )
        all_bits_set = all_of(
            col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()
        )
        return joined_df.select(
            *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
        )
