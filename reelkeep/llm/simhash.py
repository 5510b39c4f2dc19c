"""Near-duplicate detection with SimHash fingerprints and one-wildcard signatures.

If two fingerprints differ in at most ``k`` bits and are split into ``k // 2 + 1`` segments, at
least one segment differs in at most one bit. Each segment is therefore indexed both unchanged and
with each of its bits as a wildcard. An equi-join on these signatures has no false negatives.

Three optimisations keep large duplicate clusters cheap. Identical fingerprints are indexed once.
Fingerprints that share a segment are indexed together, in tiles of bounded size. Each task also
contracts its verified edges to star graphs, which preserve connectivity with one row per node.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelkeep.llm.arrays import from_lists, lengths_to_row_indices, concat_ranges
from reelkeep.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    prepare_texts,
    without,
)
from reelkeep.llm.tasks import SMALL_BATCH_BYTES, Columns, map_batches, task_count
from reelkeep.llm.words import WordBatch
from reelkeep.operators.graph import connected_components
from reelkeep.operators.joins import lookup_join
from reelkeep.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_NO_WILDCARD = -1
_MAX_BUFFERED_EDGES = 1_000_000
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    words = WordBatch.split(pc.ascii_lower(batch["text"]))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = words.counts - shingle_lengths + (shingle_lengths > 0)
    text_idx = lengths_to_row_indices(shingle_counts)
    shingles = words.joined(
        concat_ranges(words.bounds[:-1], shingle_counts), shingle_lengths[text_idx]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(shingles)
    )

    # A histogram of each byte's values gives the counts for all eight of its bits at once.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return batch["doc_id"], bits.view("<i8").ravel()


def _build_tiles(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Group fingerprints by ``segment`` and ``value`` into tiles of about ``tile_size``."""
    segment_count = max_distance // 2 + 1

    def extract_segment(low: int, high: int) -> Column:
        value = shiftrightunsigned(shiftleft("fingerprint", 64 - high), 64 - high + low)
        return struct(
            lit(low).alias("segment"),
            lit(high - low).alias("width"),
            value.alias("value"),
        )

    bit_ranges = pairwise(
        64 * index // segment_count for index in range(segment_count + 1)
    )
    segments = fingerprints.select(
        "fingerprint",
        inline(array(*(extract_segment(*bounds) for bounds in bit_ranges))),
    )
    hot_keys = (
        segments.groupBy("segment", "value").count().where(col("count") > tile_size)
    )
    salt = pmod(xxhash64("fingerprint"), ceil(col("count") / tile_size))
    return (
        lookup_join(segments, hot_keys, ["segment", "value"], "left")
        .groupBy("segment", "width", "value", coalesce(salt, lit(0)).alias("tile"))
        .agg(
            collect_list("fingerprint").alias("members"),
            bit_and("fingerprint").alias("ones"),
            bitwise_not(bit_or("fingerprint")).alias("zeros"),
        )
    )


def _find_candidate_tile_pairs(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return the unique tile pairs that share a signature and may contain near-duplicates."""
    wildcards = explode(sequence(lit(_NO_WILDCARD), col("width") - 1))
    is_exact = col("wildcard") == _NO_WILDCARD
    masked_bit = when(is_exact, 0).otherwise(expr("value & shiftleft(1L, wildcard)"))
    variants = tiles.withColumn("wildcard", wildcards)

    def build_join_side(name: str, condition: Column) -> DataFrame:
        tile = struct("tile", "members", "ones", "zeros").alias(name)
        variant = col("value").bitwiseXOR(masked_bit).alias("variant")
        return variants.where(is_exact | condition).select(
            "segment", "wildcard", variant, tile
        )

    # A wildcard joins values that have the masked bit set to those that have it unset.
    pairs = build_join_side("a", masked_bit != 0).join(
        build_join_side("b", masked_bit == 0), ["segment", "wildcard", "variant"]
    )
    a, b = col("a"), col("b")
    is_intra_tile = (a["tile"] == b["tile"]) & (size(a["members"]) > 1)
    known_diff_bits = (
        a["ones"].bitwiseAND(b["zeros"]).bitwiseOR(a["zeros"].bitwiseAND(b["ones"]))
    )
    return (
        pairs.where(~is_exact | (a["tile"] < b["tile"]) | is_intra_tile)
        .where(bit_count(known_diff_bits) <= max_distance)
        .select(a["members"].alias("left"), b["members"].alias("right"))
    )


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge per node, linking it to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return np.stack([nodes[parent], nodes])


def _verify_batch(max_distance: int, batch: pa.RecordBatch) -> Columns:
    sides = map(from_lists, batch.columns)
    left_tiles, right_tiles = (
        np.split(members, offsets[1:-1]) for members, offsets in sides
    )
    edges, buffered_count = [], 0
    for left, right in zip(left_tiles, right_tiles):
        distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        rows, columns = np.nonzero(distances <= max_distance)
        edges.append(np.array([left[rows], right[columns]]))
        buffered_count += len(rows)
        if buffered_count > _MAX_BUFFERED_EDGES:
            edges = [_contract_to_stars(np.hstack(edges))]
            buffered_count = 0
    return _contract_to_stars(np.hstack(edges))


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = 1024
) -> DataFrame:
    """Label each (``doc_id``, bigint ``fingerprint``) row with its component's smallest id."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    )
    tiles = materialize(_build_tiles(distinct, max_distance, tile_size))
    candidates = _find_candidate_tile_pairs(tiles, max_distance)
    repartitioned = candidates.repartition(
        task_count(tiles.sparkSession), "left", "right"
    )
    star_edges = map_batches(
        repartitioned, partial(_verify_batch, max_distance), "hub bigint, member bigint"
    )

    components = connected_components(materialize(star_edges.distinct())).toDF(
        "fingerprint", "component"
    )
    component = coalesce("component", "fingerprint")
    clustered = distinct.join(components, "fingerprint", "left").withColumn(
        "component", component
    )
    component_ids = clustered.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    labelled = lookup_join(clustered, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, labelled, "fingerprint").select(
        "doc_id", *labelled.columns
    )


def _find_components(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle must hold at least one word")
    fingerprint_fn = partial(_fingerprint_batch, shingle_words)
    schema = "doc_id bigint, fingerprint bigint"
    return group_fingerprints(
        map_batches(texts, fingerprint_fn, schema, SMALL_BATCH_BYTES), max_distance
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return a bigint ``fingerprint`` and a ``component_id`` for each ``doc_id``.

    ``component_id`` is the smallest document id in the connected component of near-duplicates.

    Words are split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is
    set in the XXH64 hashes of more than half of all the text's shingles, so a tie gives 0. Text
    shorter than a shingle counts as one shingle. Null or wordless text has fingerprint 0 and is
    matched like any other. Empty input returns no rows. Rows with a null id are dropped, duplicate
    ids keep the greatest text, and other columns are ignored.
    """
    return _find_components(prepare_texts(documents), shingle_words, max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document of each ``find_near_duplicates`` group, with all its columns."""
    documents = deduplicate_by_id(documents)
    groups = _find_components(
        select_id_and_text(documents), shingle_words, max_distance
    )
    return without(documents, groups.where("doc_id != component_id"))
