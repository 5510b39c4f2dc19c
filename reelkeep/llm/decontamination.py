"""Detect benchmark contamination in training documents using spaced seeds.

A seed is a hash of the words selected by a mask that skips some positions. The masks guarantee that
any overlap within the substitution limit keeps at least one seed intact. Benchmark and training
seeds are joined, and each hit is verified by comparing the surrounding words.

The corpus is scanned once and never shuffled: a Bloom filter of the benchmark seeds ensures that
each task emits only the training seeds that might match.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    least,
    lit,
    min_by,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from reelkeep.llm.arrays import lengths_to_offsets, mix64, to_list_array
from reelkeep.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    prepare_texts,
    without,
)
from reelkeep.llm.tasks import SMALL_BATCH_BYTES, Columns, map_batches
from reelkeep.llm.words import WordBatch
from reelkeep.operators.frames import compute_once
from reelkeep.operators.joins import broadcast_if_small, lookup_join
from reelkeep.workspace import materialize_with_count

_SEEDS_SCHEMA = (
    "id bigint, n_words int, position int, seed bigint, around array<bigint>"
)
# A seed row with its context words is about three times the size of a typical row.
_SEED_WIDTH = 3
# The Bloom filter has 256 bits per seed, up to 32 MB. Saturation only sends more seeds to the join.
_SPARE_FILTER_BITS, _MOST_FILTER_BITS = 8, 28


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    An item too short for that must match exactly and in full. An item shorter than a seed (six
    words by default) is not evidence of copying and never matches.
    """

    window: int = 15
    substitutions: int = 3

    def __post_init__(self) -> None:
        if not 2 <= self.substitutions + 2 <= self.window <= 32:
            raise ValueError("the window must hold from substitutions + 2 to 32 words")

    @property
    def masks(self) -> list[str]:
        """Seed masks for every spacing of two blocks. A window has ``substitutions + 2`` blocks."""
        block_size = self.window // (self.substitutions + 2)
        gaps = ("0" * block_size * skipped for skipped in range(self.substitutions + 1))
        return ["1" * block_size + gap + "1" * block_size for gap in gaps]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed in its window."""
        return self.window - len(self.masks[0])


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A Bloom filter of ``2**bits`` bits, probed with the top bits of each half of a seed."""

    bits: int
    table: Broadcast

    @classmethod
    def of(cls, seeds: DataFrame, count: int) -> _SeedBloomFilter:
        bits = min(count.bit_length() + _SPARE_FILTER_BITS, _MOST_FILTER_BITS)
        probes = [
            shiftrightunsigned(shiftleft("seed", shift), 64 - bits) for shift in (0, 32)
        ]
        bitmasks = (
            seeds.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("place"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        table = np.zeros(2**bits // 64, "<i8")
        table[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(
            bits, seeds.sparkSession.sparkContext.broadcast(table.view(np.uint8))
        )

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that the filter might contain."""
        candidates = np.flatnonzero(self._is_set(seeds))
        return candidates[self._is_set(seeds[candidates] << 32)]

    def _is_set(self, seeds: np.ndarray) -> np.ndarray:
        bit = (seeds >> (64 - self.bits)).view(np.int64)
        return (self.table.value[bit >> 3] >> (bit.astype(np.uint8) & 7) & 1).view(bool)


def _extract_seeds_batch(
    rule: OverlapRule, wanted: _SeedBloomFilter | None, batch: pa.RecordBatch
) -> Columns:
    """Extract a batch's seeds and their context word hashes, zero-padded at text boundaries."""
    words = WordBatch.plain(batch["text"])
    hashes = np.concatenate([words.hashes(), np.zeros(rule.window, np.uint64)])
    multipliers = mix64(np.arange(1, rule.window + 1, dtype=np.uint64)) | 1
    seeds_per_mask = []
    for mask in rule.masks:
        seeds = np.zeros(len(words), np.uint64)
        for offset in (offset for offset, flag in enumerate(mask) if flag == "1"):
            seeds += hashes[offset : offset + len(words)] * multipliers[offset]
        starts = wanted.passing(seeds) if wanted else np.arange(len(words))
        starts = starts[starts + len(mask) <= words.bounds[words.text_of(starts) + 1]]
        seeds_per_mask.append((starts, seeds[starts].view(np.int64)))

    starts, seeds = map(np.concatenate, zip(*seeds_per_mask))
    rows = words.text_of(starts)
    positions = starts[:, None] + np.arange(-rule.lead, rule.window)
    in_bounds = (positions >= words.bounds[rows, None]) & (
        positions < words.bounds[rows + 1, None]
    )
    context = (hashes[positions] * in_bounds).view(np.int64)
    return (
        batch["doc_id"].take(rows),
        words.counts[rows],
        starts - words.bounds[rows],
        seeds,
        to_list_array(
            context.ravel(), lengths_to_offsets(np.full(len(starts), context.shape[1]))
        ),
    )


def _extract_seeds(
    texts: DataFrame, rule: OverlapRule, wanted: _SeedBloomFilter | None = None
) -> DataFrame:
    return map_batches(
        texts,
        partial(_extract_seeds_batch, rule, wanted),
        _SEEDS_SCHEMA,
        SMALL_BATCH_BYTES,
    )


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep hits within an overlap and add ``covered``, a bitmask of its matching context words."""

    def match_bit(index: int) -> Column:
        doc_hash = col("around")[index]
        item_hash = col("item_around")[index]
        return shiftleft(
            ((doc_hash == item_hash) & (doc_hash != 0)).cast("bigint"), index
        )

    def window_bits(start: int) -> Column:
        bits = col("equal").bitwiseAND((2**rule.window - 1) << start)
        min_matches = least("item_words", lit(rule.window - rule.substitutions))
        return when(bit_count(bits) >= min_matches, bits).otherwise(0)

    matches = reduce(operator.add, map(match_bit, range(rule.lead + rule.window)))
    windows = map(window_bits, range(rule.lead + 1))
    covered = reduce(lambda acc, bits: acc.bitwiseOR(bits), windows)
    return (
        compute_once(hits, "equal", matches)
        .withColumn("covered", covered)
        .where("covered != 0")
    )


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = select_id_and_text(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    item_seeds, count = materialize_with_count(
        _extract_seeds(items, rule).toDF(
            "item_id", "item_words", "item_position", "seed", "item_around"
        )
    )
    doc_seeds = _extract_seeds(
        texts, rule, _SeedBloomFilter.of(item_seeds, count)
    ).withColumnRenamed("id", "doc_id")
    hits = lookup_join(
        doc_seeds, broadcast_if_small(item_seeds, count * _SEED_WIDTH), "seed"
    )

    covered = col("covered")
    context_start = col("position") - rule.lead
    lowest_bit = bit_count(covered.bitwiseXOR(covered - 1)) - 1
    item_start = (col("position") - col("item_position")).alias("item_start")
    return (
        _verify_hits(hits, rule)
        .groupBy("doc_id", "item_id", item_start)
        .agg(
            F.min(context_start + lowest_bit).alias("first_word"),
            F.max(context_start + F.length(F.bin(covered))).alias("end_word"),
        )
    )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a ``benchmark`` item.

    ``item_start`` is the document position aligned with the item's first word. The overlap spans
    ``first_word`` to ``end_word`` (exclusive). Words are runs of letters and digits, indexed from
    0, so case, punctuation and whitespace are ignored.

    Texts are never truncated. Null and empty texts never match, and an empty table on either side
    returns no rows. Documents with a null id are dropped, and duplicate ids keep the greatest text.
    Every distinct benchmark row is used, even with a null or duplicate ``item_id``. Other columns
    are ignored.
    """
    return _compute_overlaps(prepare_texts(documents), benchmark, rule)


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Aggregate the results of ``find_overlaps`` for every ``doc_id``.

    ``item_id`` is the item with the longest overlap, with ties broken by the smallest id. It is
    null for documents that are not ``contaminated``.
    """
    texts = prepare_texts(documents)
    length = col("end_word") - col("first_word")
    summary = (
        _compute_overlaps(texts, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            lit(True).alias("contaminated"),
            F.count("*").alias("n_overlaps"),
            F.max(length).alias("longest_overlap"),
            min_by("item_id", struct(-length, "item_id")).alias("item_id"),
        )
    )
    defaults = {"contaminated": False, "n_overlaps": 0, "longest_overlap": 0}
    return texts.select("doc_id").join(summary, "doc_id", "left").fillna(defaults)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents matched by ``find_overlaps``, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return without(
        documents, _compute_overlaps(select_id_and_text(documents), benchmark, rule)
    )
