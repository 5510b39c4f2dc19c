"""Exact substring deduplication across a corpus, using sharded Aho-Corasick automata.

1. Generate candidates. Each window of words has an anchor, its minimizer (the shorter n-gram with
   the smallest hash), so equal windows have equal anchors. Consecutive windows with the same anchor
   form a segment, and only segments with a repeated anchor can contain a duplicate. This reduces
   the shuffle to a twelfth of the word positions.
2. Verify. The windows of each distinct candidate segment are counted across the corpus. A span of
   a segment in which every window is repeated is a duplicate passage.
3. Match. Documents are hash-partitioned into shards of bounded size. Each shard builds an automaton
   from the passages in its own candidate segments and scans all its documents with it.

Each document is therefore scanned by one automaton regardless of the shard count, and even a
passage shared by a third of the corpus takes only one row per shard.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, islice
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from reelkeep.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
    to_string_array,
)
from reelkeep.llm.corpus import prepare_texts
from reelkeep.llm.tasks import (
    SMALL_BATCH_BYTES,
    Columns,
    map_batches,
    map_group_pairs,
    releasing_shuffles,
    task_count,
)
from reelkeep.llm.words import RollingHashes, WordBatch
from reelkeep.operators.joins import lookup_join
from reelkeep.workspace import materialize

# A segment is identified by the hash of its anchor and the hash of all its words.
_SEGMENT_KEY = ["anchor", "digest"]
_MAX_WINDOWS = 24
_ALL_WINDOWS_MASK = 2**_MAX_WINDOWS - 1
_MAX_BUFFERED_MATCHES = 1_000_000
# Per-document overhead, added to the text size when sizing shards.
_ROW_BYTES = 32

_SEGMENTS_SCHEMA = (
    "doc_id bigint, first_word int, length int, anchor bigint, digest bigint"
)
_SEGMENT_TEXT_SCHEMA = (
    "anchor bigint, digest bigint, copies bigint, text string, windows array<bigint>"
)
_PATTERNS_SCHEMA = "anchor bigint, digest bigint, symbols string, passage bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word: bigint, end_word: bigint>>, text string"
)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_segments(window: int, batch: pa.RecordBatch) -> Columns:
    words = WordBatch.split(batch["text"])
    rolling_hashes = RollingHashes(words.hashes())
    ngram_size = max(window - _MAX_WINDOWS + 1, ceil(window / 3))
    positions = np.arange(max(len(words) - ngram_size + 1, 0))
    ngram_hashes = rolling_hashes.of(positions, ngram_size)
    # Pack the position into the low bits to break ties leftmost and recover the minimum's position.
    minimizers = _sliding_minimum(
        ngram_hashes >> 32 << 32 | positions, window - ngram_size + 1
    )
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )
    anchor_positions = minimizers[window_starts] & 0xFFFFFFFF
    boundaries = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    starts = window_starts[boundaries]
    lengths = np.diff(boundaries, append=len(window_starts)) + window - 1
    doc_indices = words.text_of(starts)
    return (
        batch["doc_id"].take(doc_indices),
        starts - words.bounds[doc_indices],
        lengths,
        ngram_hashes[anchor_positions[boundaries]],
        rolling_hashes.of(starts, lengths),
    )


def _materialize_segments(window: int, batch: pa.RecordBatch) -> Columns:
    """Return the text and window hashes of the segments in each document's ``wanted`` column."""
    words = WordBatch.split(batch["text"])
    first_word, length, *passthrough = batch["wanted"].flatten().flatten()
    doc_offsets = np.repeat(
        words.bounds[:-1], batch["wanted"].value_lengths().to_numpy()
    )
    starts = doc_offsets + first_word.to_numpy()
    counts = length.to_numpy() - window + 1
    hashes = RollingHashes(words.hashes()).of(concat_ranges(starts, counts), window)
    return (
        *passthrough,
        words.joined(starts, length.to_numpy()),
        to_list_array(hashes, lengths_to_offsets(counts)),
    )


def _encode_symbols(word_hashes: np.ndarray) -> str:
    """Map each word to one of 32 symbols to keep the automaton's node count and fan-out low."""
    return ((word_hashes >> 59).astype(np.uint8) + ord("@")).tobytes().decode("ascii")


def _extract_patterns(window: int, batch: pa.RecordBatch) -> Columns:
    """Extract a pattern for each run of windows flagged in a segment's ``recurring`` bitmask."""
    words = WordBatch.split(batch["text"])
    hashes = words.hashes()
    positions = np.arange(_MAX_WINDOWS + 1)
    in_bounds = positions <= (words.counts - window)[:, None]
    edges = np.diff(
        batch["recurring"].to_numpy()[:, None] >> positions & in_bounds, prepend=0
    )
    (segment_indices, run_starts), (_, run_ends) = np.nonzero(edges > 0), np.nonzero(
        edges < 0
    )
    starts = words.bounds[segment_indices] + run_starts
    lengths = run_ends - run_starts + window - 1
    symbols = _encode_symbols(hashes)
    return (
        *(batch[name].take(segment_indices) for name in _SEGMENT_KEY),
        [
            symbols[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        RollingHashes(hashes).of(starts, lengths),
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the duplicate passages in the candidate segments as Aho-Corasick patterns."""
    distinct_segments = candidates.groupBy(*_SEGMENT_KEY).agg(
        F.min(struct("doc_id", "first_word", "length")).alias("at"),
        count("*").alias("copies"),
    )
    segment = struct("at.first_word", "at.length", *_SEGMENT_KEY, "copies")
    segments_by_doc = distinct_segments.groupBy("at.doc_id").agg(
        collect_list(segment).alias("wanted")
    )
    load_segments = partial(_materialize_segments, window)
    segments = materialize(
        map_batches(
            texts.join(segments_by_doc, "doc_id"), load_segments, _SEGMENT_TEXT_SCHEMA
        )
    )

    windows = segments.select(
        *_SEGMENT_KEY, "copies", posexplode("windows").alias("place", "window")
    )
    window_counts = windows.groupBy("anchor", "window").agg(
        F.sum("copies").alias("total")
    )
    partial_masks = (
        lookup_join(
            windows.where("copies = 1"),
            window_counts.where("total > 1"),
            ["anchor", "window"],
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(expr("bit_or(shiftleft(1, place))").alias("recurring"))
    )
    full_duplicates = segments.where("copies > 1").withColumn(
        "recurring", lit(_ALL_WINDOWS_MASK)
    )
    verified = full_duplicates.unionByName(
        segments.where("copies = 1").join(partial_masks, _SEGMENT_KEY)
    )
    columns = [*_SEGMENT_KEY, "text", "recurring"]
    return map_batches(
        verified.select(columns), partial(_extract_patterns, window), _PATTERNS_SCHEMA
    )


def _mark_matched_words(words: WordBatch, patterns: pa.RecordBatch) -> np.ndarray:
    """Scan the words for the patterns and return a mask of the words in verified matches."""
    max_ends = np.zeros(len(words), np.int64)
    if patterns.num_rows:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for symbols in patterns["symbols"].to_pylist():
            automaton.add_word(symbols)
        automaton.make_automaton()
        hashes = words.hashes()
        rolling_hashes = RollingHashes(hashes)
        hits = chain.from_iterable(automaton.iter(_encode_symbols(hashes)))
        while len(
            matches := np.fromiter(islice(hits, 2 * _MAX_BUFFERED_MATCHES), np.int64)
        ):
            ends, lengths = matches[0::2] + 1, matches[1::2]
            starts = ends - lengths
            # Symbols collide, so a match must also have a passage's hash and lie in one document.
            is_valid = np.isin(
                rolling_hashes.of(starts, lengths), patterns["passage"].to_numpy()
            )
            is_valid &= words.text_of(starts) == words.text_of(ends - 1)
            np.maximum.at(max_ends, starts[is_valid], ends[is_valid])
    return np.maximum.accumulate(max_ends) > np.arange(len(words))


def _deduplicate_shard(documents: pa.RecordBatch, patterns: pa.RecordBatch) -> Columns:
    words = WordBatch.split(documents["text"])
    is_duplicate = _mark_matched_words(words, patterns)
    continues_span = np.concatenate([[False], is_duplicate]) & np.concatenate(
        [is_duplicate, [False]]
    )
    continues_span[words.bounds] = False
    starts = np.flatnonzero(is_duplicate & ~continues_span[:-1])
    ends = np.flatnonzero(is_duplicate & ~continues_span[1:]) + 1
    doc_offsets = words.bounds[words.text_of(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], names=["first_word", "end_word"]
    )

    word_sizes = np.diff(words.starts)
    deduped_bytes = words.data[np.repeat(~is_duplicate, word_sizes)]
    deduped_texts = to_string_array(
        deduped_bytes, lengths_to_offsets(word_sizes * ~is_duplicate)[words.bounds]
    )
    return (
        documents["doc_id"],
        words.counts,
        np.diff(lengths_to_offsets(is_duplicate)[words.bounds]),
        to_list_array(spans, np.searchsorted(starts, words.bounds)),
        pc.ascii_rtrim(deduped_texts, " "),
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, shard_bytes: int = 2 * 1024**2
) -> DataFrame:
    """Remove every passage that occurs more than once in the corpus.

    Returns ``n_words``, ``n_removed``, the ``removed`` spans and the remaining ``text`` for each
    ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it belongs to
    ``window`` consecutive words that also occur at any other position, including in the same
    document, so no occurrence is kept. Spans use zero-based word indices with an exclusive
    ``end_word``. The remaining words are joined by single spaces.

    Texts are never truncated. A null or empty text has no words and yields an empty string, and
    empty input yields no rows. Rows with a null id are dropped, duplicate ids keep their greatest
    text, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    texts = prepare_texts(documents)
    spark = documents.sparkSession
    corpus_metrics = Observation()
    observed = texts.observe(
        corpus_metrics, F.sum(octet_length("text") + _ROW_BYTES).alias("bytes")
    )
    with releasing_shuffles(spark):
        extract_segments = partial(_extract_segments, window)
        segments = materialize(
            map_batches(observed, extract_segments, _SEGMENTS_SCHEMA, SMALL_BATCH_BYTES)
        )
        repeated_anchors = (
            segments.groupBy("anchor").count().where("count > 1").select("anchor")
        )
        candidates = materialize(
            lookup_join(segments, repeated_anchors, "anchor", "left_semi")
        )
        patterns = materialize(_verify_candidates(texts, candidates, window))

    num_shards = max(
        ceil((corpus_metrics.get["bytes"] or 0) / shard_bytes), task_count(spark)
    )
    shard_id = pmod(xxhash64("doc_id"), lit(num_shards))
    shard_segments = candidates.select(
        shard_id.alias("shard"), *_SEGMENT_KEY
    ).distinct()
    shard_patterns = lookup_join(shard_segments, patterns, _SEGMENT_KEY).select(
        "shard", "symbols", "passage"
    )
    shard_texts = texts.withColumn("shard", shard_id)
    return map_group_pairs(
        shard_texts, shard_patterns, "shard", _deduplicate_shard, _RESULT_SCHEMA
    )
