"""Top-k overlap search over short lists of weighted features, without shuffling all pairs.

A pair of lists gets its exact score in the group of the rarest feature they share. There, each list
only needs its suffix: that feature and the more common ones. The pair scores lower in any other
group, so it cannot displace a better match, and the per-feature top k include the overall top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from reelkeep.operators.joins import lookup_join
from reelkeep.operators.keyed import top_per_key
from reelkeep.workspace import materialize

# Approximate number of suffixes on each side of a tile, and of scores held in memory at a time.
_TILE_TAILS = 8192
_MAX_SCORES_PER_BATCH = 2**18
# Small tiles are sent to tasks in buckets of about this many suffixes.
_SUFFIXES_PER_BUCKET = 50_000


def find_top_overlaps(
    profiles: DataFrame, top_k: int, max_rare_frequency: int
) -> DataFrame:
    """Return rows of ``item``, ``others`` and ``scores`` that include each item's top matches.

    A profile is a member and its list of (size, group, weight), rarest first. For each of the
    ``top_k`` best matches, the highest reported score is exact. Scores are never overestimated,
    and an item may match itself. Features shared by more than ``max_rare_frequency`` items have
    their suffixes deduplicated and split into tiles.
    """
    exploded = profiles.toDF("item", "listed").select("*", posexplode("listed"))
    suffix = F.slice("listed", col("pos") + 1, size("listed"))
    suffixes = exploded.select(
        "item",
        "col.group",
        "col.size",
        suffix["group"].alias("features"),
        suffix["weight"].alias("weights"),
    )
    is_rare = col("size") <= max_rare_frequency
    num_buckets = exploded.count() // _SUFFIXES_PER_BUCKET + 1
    search_cols = {
        "lot": pmod(xxhash64("group"), num_buckets),
        "seeks": lit(True),
        "offers": lit(True),
    }
    rare_matches = _search_suffixes(
        suffixes.where(is_rare).withColumns(search_cols), top_k + 1
    ).drop("group")
    return rare_matches.unionByName(
        _search_distinct_suffixes(suffixes.where(~is_rare), top_k + 1)
    )


def _search_distinct_suffixes(suffixes: DataFrame, top_k: int) -> DataFrame:
    """Search once per distinct suffix, keeping only its first ``top_k`` items as candidates."""
    suffix_key = ["group", "features"]
    top_items = materialize(top_per_key(suffixes, suffix_key, ["item"], top_k, "place"))
    slice_counts = top_items.groupBy("group").agg(
        ceil(count("*") / _TILE_TAILS).alias("slices")
    )
    replicated = lookup_join(top_items, slice_counts, "group")
    replicated = replicated.withColumn(
        "every", explode(sequence(lit(0), col("slices") - 1))
    )
    item_slice = pmod(xxhash64("item"), col("slices"))
    queries = replicated.where("place = 1").withColumns(
        {"lot": xxhash64("group", item_slice, "every"), "seeks": lit(True)}
    )
    candidates = replicated.withColumns(
        {"lot": xxhash64("group", "every", item_slice), "seeks": lit(False)}
    )
    matches = _search_suffixes(
        queries.unionByName(candidates).withColumn("offers", ~col("seeks")), top_k
    )

    scored_pairs = matches.select(
        "group", "item", inline(arrays_zip("others", "scores"))
    )
    top_matches = top_per_key(
        scored_pairs, ["group", "item"], [desc("scores"), "others"], top_k, "_rank"
    )
    match_lists = top_matches.groupBy("group", "item").agg(
        collect_list(struct("others", "scores")).alias("best")
    )
    matches_by_suffix = match_lists.join(top_items, ["group", "item"]).select(
        *suffix_key, "best.others", "best.scores"
    )
    return lookup_join(suffixes, materialize(matches_by_suffix), suffix_key).select(
        "item", "others", "scores"
    )


def _search_suffixes(suffixes: DataFrame, top_k: int) -> DataFrame:
    """Find the ``top_k`` candidates for each query suffix within the same bucket and group.

    ``lot`` is the bucket id, ``seeks`` flags query rows and ``offers`` flags candidate rows.
    """
    suffixes = suffixes.select(
        "lot", "group", "item", "features", "weights", "seeks", "offers"
    )
    dtypes = dict(suffixes.dtypes)
    schema = "group {group}, item {item}, others array<{item}>, scores array<bigint>"
    # Tiles are compute-heavy for their size in bytes, so their partitions must not be coalesced.
    num_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(bucket: pa.Table) -> pa.Table:
        return _search_bucket(bucket, top_k)

    buckets = suffixes.repartition(num_partitions, "lot").groupBy("lot")
    return buckets.applyInArrow(search, schema.format(**dtypes))


def _search_bucket(bucket: pa.Table, top_k: int) -> pa.Table:
    bucket = bucket.sort_by([("group", "ascending"), ("item", "ascending")])
    groups, items, suffixes, weights = (
        bucket[name].combine_chunks()
        for name in ("group", "item", "features", "weights")
    )
    features = suffixes.flatten().dictionary_encode().indices.to_numpy()
    row_indices = suffixes.value_parent_indices().to_numpy()
    weights = weights.flatten().to_numpy()
    is_query = bucket["seeks"].to_numpy()
    is_candidate = bucket["offers"].to_numpy()
    tile_offsets = np.flatnonzero(
        np.diff(groups.dictionary_encode().indices, prepend=-1, append=-1)
    )
    entry_offsets = np.searchsorted(row_indices, tile_offsets)

    match_rows = np.zeros((len(bucket), top_k), np.int64)
    scores = np.full((len(bucket), top_k), -np.inf)
    for (row_start, row_end), (start, end) in zip(
        pairwise(tile_offsets.tolist()), pairwise(entry_offsets.tolist())
    ):
        candidate_rows = row_start + np.flatnonzero(is_candidate[row_start:row_end])
        tile = row_indices[start:end], features[start:end], weights[start:end]
        for batch_rows, batch_scores in _iter_overlap_scores(
            *tile, is_query, is_candidate, candidate_rows
        ):
            batch_indices = np.arange(len(batch_rows))
            for rank in range(min(top_k, len(candidate_rows))):
                # Items are sorted, so argmax breaks ties in favour of the smallest item.
                best = batch_scores.argmax(axis=1)
                match_rows[batch_rows, rank], scores[batch_rows, rank] = (
                    candidate_rows[best],
                    batch_scores[batch_indices, best],
                )
                batch_scores[batch_indices, best] = -np.inf

    is_match = np.isfinite(scores)
    offsets = pa.array(np.append(0, is_match.sum(axis=1).cumsum()), pa.int32())
    flat_values = {
        "others": items.take(match_rows[is_match]),
        "scores": scores[is_match].astype(np.int64),
    }
    columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_values.items()
    }
    return pa.table({"group": groups, "item": items, **columns}).filter(is_query)


def _iter_overlap_scores(
    row_indices: np.ndarray,
    features: np.ndarray,
    weights: np.ndarray,
    is_query: np.ndarray,
    is_candidate: np.ndarray,
    candidate_rows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of a tile's query rows with their weighted overlap against each candidate."""
    if not len(candidate_rows):
        return
    unique_features, col_indices = np.unique(features, return_inverse=True)
    candidate_matrix = np.zeros((len(unique_features), len(candidate_rows)), bool)
    candidate_mask = is_candidate[row_indices]
    candidate_matrix[
        col_indices[candidate_mask],
        candidate_rows.searchsorted(row_indices[candidate_mask]),
    ] = True
    query_mask = is_query[row_indices]
    row_indices = row_indices[query_mask]
    col_indices = col_indices[query_mask]
    weights = weights[query_mask]
    query_rows = np.unique(row_indices)
    batch_size = _MAX_SCORES_PER_BATCH // len(candidate_rows) + 1
    for start in range(0, len(query_rows), batch_size):
        batch_rows = query_rows[start : start + batch_size]
        entries = slice(*row_indices.searchsorted([batch_rows[0], batch_rows[-1] + 1]))
        used_cols = np.flatnonzero(np.bincount(col_indices[entries]))
        query_matrix = np.zeros((len(batch_rows), len(used_cols)))
        query_matrix[
            batch_rows.searchsorted(row_indices[entries]),
            used_cols.searchsorted(col_indices[entries]),
        ] = weights[entries]
        yield batch_rows, query_matrix @ candidate_matrix[used_cols].astype(np.float64)
