"""Exact similarity searches that avoid all-pairs comparisons within a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nth_value,
    overlay,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import candidates, lookup_join, mark_matches
from reelkeep.operators.keyed import top_per_key
from reelkeep.operators.overlaps import find_top_overlaps
from reelkeep.workspace import materialize

# Approximate slice size used to spread a large group's pair generation across tasks.
_SLICE_MEMBERS = 256
# Maximum number of groups that may be collected into an array for one member.
_LISTED_GROUPS = 64
# Number of most frequent features per item that are kept in an array and matched without pairing.
_BROAD_FEATURES = 64


def pairs_sharing_groups(memberships: DataFrame, at_least: int) -> DataFrame:
    """Find member pairs ``a`` < ``b`` sharing ``at_least`` or more groups in (group, member) rows.

    Returns the ``shared`` count, and each member's group count as ``groups_a`` and ``groups_b``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A member's ``at_least - 1`` largest
    groups form its suffix and the rest its prefix. A qualifying pair must share a group in both
    prefixes, so a very large group only yields candidates that are in several groups at least as
    large. The suffix groups are then looked up for each candidate pair to get exact counts.

    Members of a few large groups would still yield many candidates, so they are joined to each
    other on pairs of groups, which rarely match by chance. Ids are mapped to numeric surrogate keys.
    """
    if at_least < 2:
        raise ValueError(
            "at_least must be 2 or more; 1 would list every pair of every group"
        )
    memberships = memberships.toDF("group", "member")
    surrogate_key = monotonically_increasing_id()
    sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    degrees = memberships.groupBy("member").agg(F.count("*").alias("groups"))
    members = materialize(
        degrees.where(col("groups") >= at_least).withColumn("number", surrogate_key)
    )
    eligible = lookup_join(memberships, members, "member").select(
        "group", "number", "groups"
    )
    with_sizes = lookup_join(
        eligible, materialize(sizes.withColumn("group_no", surrogate_key)), "group"
    )
    with_sizes = materialize(
        with_sizes.selectExpr("group_no AS group", "number AS member", "groups", "size")
    )

    sort_key = struct("size", "group")
    largest_groups = top_per_key(
        with_sizes, ["member"], [sort_key.desc()], at_least - 1, "_rank"
    )
    profiles = materialize(
        largest_groups.groupBy("member").agg(
            F.min(sort_key).alias("cut"), collect_list("group").alias("aside")
        )
    )
    suffix_cols = [f"aside{position}" for position in range(at_least - 1)]
    cutoffs = profiles.withColumns(
        {name: get("aside", n) for n, name in enumerate(suffix_cols)}
    )
    with_cutoffs = lookup_join(with_sizes, cutoffs.drop("aside"), "member")
    is_prefix = sort_key < col("cut")
    group_lists = materialize(
        with_cutoffs.where(col("groups") <= _LISTED_GROUPS)
        .groupBy("member", "groups")
        .agg(
            collect_list("group").alias("all"),
            collect_list(when(sort_key <= col("cut"), col("group"))).alias("smallest"),
            F.sum(when(is_prefix, col("size"))).alias("partners"),
        )
        .where(col("partners") > F.pow("groups", 2))
    )
    prefix_rows = mark_matches(
        with_cutoffs.where(is_prefix), group_lists.select("member"), "is_spared"
    )
    # Every uncounted group is at or above the lower cutoff, so it is in that member's suffix.
    profile = struct("cut.size", "cut.group", "member", *suffix_cols)
    candidate_pairs = _generate_sliced_pairs(
        prefix_rows.withColumn("member", profile)
    ).select(
        col("a.member").alias("lower"),
        "b.member",
        *[f"a.{name}" for name in suffix_cols],
    )
    membership_lookup = with_sizes.select("group", "member", lit(1).alias("found"))
    for position, name in enumerate(suffix_cols):
        joined = lookup_join(
            candidate_pairs.withColumnRenamed(name, "group"),
            membership_lookup,
            ["group", "member"],
            "left",
        )
        if not position:
            # The lookup join has already co-located all candidate rows for a pair.
            joined = joined.groupBy(*joined.columns).agg(F.count("*").alias("shared"))
        shared_count = col("shared") + coalesce("found", lit(0))
        can_still_qualify = col("shared") >= position + 2
        candidate_pairs = (
            joined.withColumn("shared", shared_count)
            .where(can_still_qualify)
            .drop("found", "group")
        )

    pairs = candidate_pairs.select("lower", "member", "shared").union(
        _prefix_filter_pairs(group_lists, at_least)
    )
    pairs = pairs.toDF("a", "b", "shared")
    member_struct = struct("member", "groups")
    for side in "ab":
        pairs = lookup_join(
            pairs,
            members.select("number", member_struct).toDF(side, f"of_{side}"),
            side,
        )
    a = least("of_a", "of_b")
    b = greatest("of_a", "of_b")
    ordered = pairs.select(a["member"], b["member"], a["groups"], b["groups"], "shared")
    return ordered.toDF("a", "b", "groups_a", "groups_b", "shared")


def _prefix_filter_pairs(group_lists: DataFrame, at_least: int) -> DataFrame:
    """Find qualifying pairs among members whose groups are collected in ``all``.

    Every such pair shares two of its ``smallest`` groups, which form the join key.
    """
    keyed = group_lists.withColumn("first", explode("smallest"))
    keyed = keyed.withColumn("second", explode("smallest")).where("first < second")
    a, b = (
        keyed.select("first", "second", struct("member", "all").alias(side))
        for side in "ab"
    )
    candidate_pairs = (
        a.hint("shuffle_hash").join(b, ["first", "second"]).where("a.member < b.member")
    )
    overlap_counts = candidate_pairs.selectExpr(
        "a.member AS a",
        "b.member AS b",
        "bigint(size(array_intersect(a.all, b.all))) AS shared",
    )
    return overlap_counts.where(col("shared") >= at_least).distinct()


def _generate_sliced_pairs(rows: DataFrame, *carried: str) -> DataFrame:
    """Pair members ``a`` < ``b`` in each group of known ``size``, unless both are ``is_spared``."""
    num_slices = ceil(col("size") / _SLICE_MEMBERS)
    member_slice = pmod(xxhash64("member"), num_slices).alias("slice")
    all_slices = explode(sequence(lit(0), num_slices - 1)).alias("slice")
    join_keys = ["group", "slice"]
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.select(
        "group", member_slice, col("member").alias("other"), "is_spared"
    )
    replicated = rows.where(~col("is_spared")).select(
        "group", all_slices, "member", *carried
    )
    pairs = salted.repartition(num_partitions, *join_keys).join(replicated, join_keys)
    return pairs.where("is_spared OR member < other").select(
        least("member", "other").alias("a"),
        greatest("member", "other").alias("b"),
        *carried,
    )


def generate_deletion_variants(rows: DataFrame, text_col: str) -> DataFrame:
    """Return one row per character ``position``, with that character deleted in ``shortened``."""
    length = F.length(text_col)
    position = col("position")
    with_positions = rows.withColumn(
        "position", explode(when(length > 0, sequence(lit(1), length)))
    )
    return with_positions.withColumn(
        "shortened", overlay(text_col, lit(""), position, 1)
    )


def one_edit_neighbours(rows: DataFrame) -> DataFrame:
    """For each (id, block, text) row, summarise the others in its block within edit distance 1.

    Returns ``id``, ``neighbours``, and the ``nearest`` id with its ``distance``; ties go to the
    smallest id. Texts are deduplicated first. Texts that differ by a substitution are equal once
    that position is deleted, and a deletion variant matches the shorter text directly, so
    aggregating on those keys gives exact results without enumerating row pairs.
    """
    rows = materialize(rows.toDF("id", "block", "text"))
    spelling_key = ["block", "text"]
    counts = rows.groupBy(*spelling_key).agg(F.count("*").alias("bearers"))
    smallest_two = top_per_key(rows, spelling_key, ["id"], 2, "_rank").groupBy(
        *spelling_key
    )
    ids = smallest_two.agg(F.min("id").alias("first"), F.max("id").alias("second"))
    spellings = materialize(counts.join(ids, spelling_key))

    variants = generate_deletion_variants(spellings.drop("second"), "text")
    matches = union_all(
        [_match_by_substitution(variants), _match_by_deletion(variants, spellings)]
    )
    totals = matches.groupBy(*spelling_key).agg(
        F.sum("bearers").alias("near_bearers"), F.min("first").alias("near_first")
    )
    summary = spellings.join(totals, spelling_key, "left").withColumn(
        "neighbours", col("bearers") - 1 + coalesce("near_bearers", lit(0))
    )
    has_exact_match = col("bearers") > 1
    exact_match_id = when(col("id") == col("first"), col("second")).otherwise(
        col("first")
    )
    return lookup_join(rows, summary.where(col("neighbours") > 0), spelling_key).select(
        "id",
        "neighbours",
        when(has_exact_match, exact_match_id)
        .otherwise(col("near_first"))
        .alias("nearest"),
        when(has_exact_match, 0).otherwise(1).alias("distance"),
    )


def _match_by_substitution(variants: DataFrame) -> DataFrame:
    """Match texts that differ by one substitution. The alphabet size bounds each window."""
    variant_window = (
        Window.partitionBy("block", "position", "shortened")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    min_id = first("first").over(variant_window)
    min_match_id = when(min_id != col("first"), min_id).otherwise(
        nth_value("first", 2).over(variant_window)
    )
    match_count = F.sum("bearers").over(variant_window) - col("bearers")
    matches = variants.select(
        "block", "text", match_count.alias("bearers"), min_match_id.alias("first")
    )
    return matches.where(col("bearers") > 0)


def _match_by_deletion(variants: DataFrame, spellings: DataFrame) -> DataFrame:
    """Match texts that differ by one deletion, emitting each match in both directions."""

    def char_at(offset: int) -> Column:
        return substring("text", col("position") + offset, 1)

    def build_match(text_col: str, count_col: str, id_col: str) -> Column:
        return struct(
            col(text_col).alias("text"),
            col(count_col).alias("bearers"),
            col(id_col).alias("first"),
        )

    # Deleting any character in a repeated run gives the same variant, so keep only the last.
    distinct_variants = variants.where(char_at(0) != char_at(1))
    shorter_texts = spellings.drop("second").toDF(
        "block", "shortened", "its_bearers", "its_first"
    )
    symmetric_matches = array(
        build_match("text", "its_bearers", "its_first"),
        build_match("shortened", "bearers", "first"),
    )
    return distinct_variants.join(shorter_texts, ["block", "shortened"]).select(
        "block", inline(symmetric_matches)
    )


def nearest_by_max_feature_weight(item_features: DataFrame, count: int) -> DataFrame:
    """Find each item's exact ``count`` nearest neighbours from distinct (item, trait, weight) rows.

    Similarity is the maximum weight of any shared feature, and ties go to the smaller item. So
    only a feature's ``count + 1`` smallest items can be neighbours, and once one feature gives an
    item enough neighbours, its lower-weight features can be pruned. Returns ``item``, ``other``,
    the best shared feature as ``trait``, its ``weight``, and ``rank``.
    """
    item_features = item_features.toDF("item", "trait", "weight")
    top_items = top_per_key(item_features, ["trait"], ["item"], count + 1, "_rank")
    candidate_lists = top_items.groupBy("trait").agg(
        collect_list("item").alias("leaders")
    )
    shared_features = materialize(
        lookup_join(item_features, candidate_lists.where(size("leaders") > 1), "trait")
    )

    full_list_weight = when(size("leaders") > count, col("weight"))
    thresholds = shared_features.groupBy("item").agg(
        coalesce(F.max(full_list_weight), F.min("weight")).alias("floor")
    )
    eligible = lookup_join(shared_features, thresholds, "item").where(
        col("weight") >= col("floor")
    )
    candidate_pairs = eligible.withColumn("other", explode("leaders")).where(
        col("other") != col("item")
    )
    best_features = candidate_pairs.groupBy("item", "other").agg(
        F.max(struct("weight", "trait")).alias("best")
    )
    scored = best_features.select("item", "other", "best.trait", "best.weight")
    return top_per_key(scored, ["item"], [desc("weight"), "other"], count, "rank")


def nearest_by_shared_features(item_features: DataFrame, count: int) -> DataFrame:
    """Find each item's exact ``count`` nearest neighbours by total weight of shared features.

    Takes distinct rows of item, feature, the feature's item count and its integer weight.
    Returns ``item``, ``other``, ``score`` and ``rank``; ties go to the smaller item.

    An item's most frequent features (for most items, all of them) form its ``broad`` list. Two
    items are never joined on a feature in both lists: ``find_top_overlaps`` returns the few
    relevant matches. All other shared features are summed pairwise. Scores must stay below 2^53.
    """
    item_features = item_features.toDF("member", "group", "size", "weight")
    broad_features = top_per_key(
        item_features, ["member"], [desc("size"), "group"], _BROAD_FEATURES, "_rank"
    )
    feature_list = sort_array(collect_list(struct("size", "group", "weight")))
    profiles = materialize(
        broad_features.groupBy("member").agg(feature_list.alias("broad"))
    )

    candidate_lists = find_top_overlaps(profiles, count, _SLICE_MEMBERS)
    candidate_lists = candidate_lists.unionByName(
        _score_selective_overlaps(item_features, profiles)
    )
    candidate_pairs = candidate_lists.repartition("item").select(
        "item", inline(arrays_zip("others", "scores"))
    )
    candidate_pairs = candidate_pairs.toDF("item", "other", "score").where(
        "item != other"
    )
    scored = candidate_pairs.groupBy("item", "other").agg(F.max("score").alias("score"))
    return top_per_key(scored, ["item"], [desc("score"), "other"], count, "rank")


def _score_selective_overlaps(
    item_features: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the total score of pairs sharing a feature that is not in both ``broad`` lists."""
    full_profiles = profiles.where(size("broad") == _BROAD_FEATURES)
    broad_features = full_profiles.select(
        "member", explode("broad.group").alias("group")
    )
    full_profile_features = candidates(
        item_features, full_profiles.select("member")
    ).join(full_profiles, "member", "left_semi")
    selective_features = materialize(
        full_profile_features.join(broad_features, broad_features.columns, "left_anti")
    )
    feature_members = candidates(
        item_features.select("member", "group"), selective_features.select("group")
    )
    feature_members = mark_matches(
        feature_members, selective_features.select("member", "group"), "is_narrow"
    )
    matches = selective_features.join(
        feature_members.withColumnRenamed("member", "other"), "group"
    )
    # Join the side with a full feature list last to avoid shuffling that list with the pairs.
    matches = mark_matches(
        matches, full_profiles.select(col("member").alias("other")), "is_full"
    )
    matches = matches.where("NOT is_narrow OR member < other").selectExpr(
        "if(is_full, least(member, other), other) AS a",
        "if(is_full, greatest(member, other), member) AS b",
        "weight",
    )
    pairs = matches.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
    for side in "ab":
        pairs = lookup_join(pairs, profiles.toDF(side, f"of_{side}"), side)
    shared_weights = array_intersect("of_a", "of_b")["weight"]
    scores = array(
        aggregate(shared_weights, col("weight"), lambda acc, x: acc + x)
    ).alias("scores")
    return pairs.select(
        expr("stack(2, a, array(b), b, array(a)) AS (item, others)"), scores
    )
