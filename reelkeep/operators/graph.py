"""Graph algorithms implemented as iterative joins and aggregations.

Graphs are given as memberships: distinct (group, member) rows. Members of the same group are
neighbours, but those edges are never materialized. Values propagate through the group instead, so
an iteration costs one row per membership regardless of group size. Intermediate results are
checkpointed to the shared folder to truncate lineage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import lookup_join
from reelkeep.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    run_concurrently,
)

_MERGE_HOPS = 2
_CHECKPOINT_INTERVAL = 5
# BFS finishes within this many hops on nearly every graph. Deeper searches follow long chains.
_USUAL_HOPS = 10
# A deep BFS finishes in a single task once at most this many memberships remain.
_MEMBERSHIPS_PER_TASK = 500_000
# Target memberships per PageRank block. If any group is too large, PageRank runs row by row.
_BLOCK_MEMBERSHIPS = 1_000_000
_MAX_BLOCKED_GROUP_SIZE = 4_000_000


def resolve_roots(links: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each child in the (child, parent) ``links``.

    ``root`` and ``depth`` are null if the path enters a cycle. Pointer jumping doubles the distance
    covered in each iteration. If an iteration resolves no path, only cyclic paths remain.
    """
    initial_paths = links.toDF("node", "root").withColumns(
        {"depth": lit(1), "done": lit(False)}
    )
    unresolved = all_paths = materialize(initial_paths)
    resolved = []
    while True:
        next_paths = all_paths.select(
            col("node").alias("root"), struct("*").alias("ahead")
        )
        extended, metrics = materialize_with_metrics(
            lookup_join(unresolved, next_paths, "root", "left").select(
                "node",
                coalesce("ahead.root", "root").alias("root"),
                (col("depth") + coalesce("ahead.depth", lit(0))).alias("depth"),
                coalesce("ahead.done", lit(True)).alias("done"),
            ),
            done=count_if("done"),
            open=count_if(~col("done")),
        )
        all_paths = union_all([*resolved, extended])
        if not metrics["done"] or not metrics["open"]:
            result_cols = [
                when(col("done"), col(name)).alias(name) for name in ("root", "depth")
            ]
            return all_paths.select("node", *result_cols)
        resolved.append(extended.where("done"))
        unresolved = extended.where(~col("done"))


def expand_to_ancestors(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct ``nodes`` and all their ancestors in the (child, parent) ``links``.

    Pointer jumping doubles the distance covered in each iteration. Cycles are handled safely.
    """
    batches = [nodes.toDF("node")]
    jumps = links.toDF("node", "ancestor")
    while True:
        visited = union_all(batches)
        ancestors = jumps.join(visited, "node", "left_semi").select(
            col("ancestor").alias("node")
        )
        new_nodes, new_count = materialize_with_count(
            ancestors.distinct().join(visited, "node", "left_anti")
        )
        if not new_count:
            return visited.toDF(*nodes.columns)
        batches.append(new_nodes)
        doubled = lookup_join(jumps, jumps.toDF("ancestor", "further"), "ancestor")
        jumps = materialize(doubled.select("node", col("further").alias("ancestor")))


def _find_min_hash_neighbours(memberships: DataFrame, salt: int) -> DataFrame:
    """Label each member with the member of lowest salted hash within ``_MERGE_HOPS`` hops."""
    min_hash_label = min_by("component", xxhash64("component", lit(salt))).alias(
        "component"
    )
    labelled = memberships.withColumn("component", col("member"))
    for _ in range(_MERGE_HOPS):
        group_labels = labelled.groupBy("group").agg(min_hash_label)
        member_labels = (
            lookup_join(memberships, group_labels, "group")
            .groupBy("member")
            .agg(min_hash_label)
        )
        labelled = lookup_join(memberships, member_labels, "member")
    return member_labels


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``component``, identified by a representative member.

    Each iteration contracts every node into the nearby node with the lowest hash (Lacki, Mirrokni
    and Wlodarczyk, 2018). This removes a constant fraction of the nodes regardless of the graph's
    shape, so even a long chain converges in a few iterations.
    """
    memberships = memberships.toDF("group", "member")
    contractions = []
    while True:
        contractions.append(
            materialize(_find_min_hash_neighbours(memberships, salt=len(contractions)))
        )
        contracted = (
            lookup_join(memberships, contractions[-1], "member")
            .select("group", "component")
            .distinct()
        )
        hubs = contracted.groupBy("group").agg(F.min("component").alias("hub"))
        star_edges = lookup_join(contracted, hubs, "group").where(
            col("component") != col("hub")
        )
        edges, edge_count = materialize_with_count(
            star_edges.select("hub", "component").distinct()
        )
        if not edge_count:
            break
        endpoints = explode(array("hub", "component"))
        memberships = edges.select(struct("hub", "component"), endpoints).toDF(
            "group", "member"
        )

    # Working back from the last and smallest iteration keeps most of these joins small.
    labels = contractions.pop()
    for contracted in reversed(contractions):
        joined = lookup_join(
            contracted, labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.select(
            "member", coalesce("final", "component").alias("component")
        )
    return materialize(labels)


def _find_reachable_subgraph(memberships: DataFrame, members: DataFrame) -> DataFrame:
    """Return the memberships reachable from any of the given ``members``."""
    labels = connected_components(memberships.select("group", "member"))
    source_components = (
        labels.join(members, "member", "left_semi").select("component").distinct()
    )
    reachable = lookup_join(labels, source_components, "component", "left_semi")
    return lookup_join(memberships, reachable, "member", "left_semi")


def _finish_bfs_in_one_task(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Compute all remaining BFS levels in memory. The memberships must fit in a single task."""

    def run_bfs(membership_table: pa.Table, frontier_table: pa.Table) -> pa.Table:
        groups_by_member = defaultdict(list)
        members_by_group = defaultdict(list)
        for group, member in zip(
            membership_table["group"].to_pylist(),
            membership_table["member"].to_pylist(),
        ):
            groups_by_member[member].append(group)
            members_by_group[group].append(member)
        level, results = frontier_table.to_pylist(), []
        visited = {row["member"] for row in level}
        while level:
            level_start = len(results)
            for via, hops in sorted((row["member"], row["hops"]) for row in level):
                for group in groups_by_member[via]:
                    for member in set(members_by_group.pop(group, ())) - visited:
                        visited.add(member)
                        results.append({"member": member, "via": via, "hops": hops + 1})
            level = results[level_start:]
        return pa.Table.from_pylist(results, frontier_table.schema)

    return (
        memberships.groupBy()
        .cogroup(frontier.groupBy())
        .applyInArrow(run_bfs, frontier.schema)
    )


def breadth_first_search(
    memberships: DataFrame, start: DataFrame, member_count: int
) -> DataFrame:
    """Return each ``member`` reachable from ``start``, with its ``via`` and ``hops``.

    ``via`` is the smallest predecessor on a shortest path, and ``hops`` is that path's length.

    Neighbours are at most one level apart, so each iteration checks only the last two levels for
    visited members. Whenever half of the remaining members have been visited, their memberships
    are dropped, which also removes exhausted groups. An unusually deep search also prunes
    unreachable memberships each time its depth doubles, and finishes in a single task once few
    enough remain.
    """
    memberships = memberships.toDF("group", "member")
    null_predecessor = lit(None).cast(start.schema[0].dataType)
    sources = start.toDF("member").withColumns(
        {"via": null_predecessor, "hops": lit(0)}
    )
    frontier, frontier_size = materialize_with_count(sources)
    levels = [frontier]
    visited_count = 0
    next_prune_depth = _USUAL_HOPS
    while frontier_size:
        frontier_memberships = lookup_join(
            memberships, frontier.select("member"), "member", "left_semi"
        )
        groups = frontier_memberships.groupBy("group").agg(F.min("member").alias("via"))
        neighbours = (
            lookup_join(memberships, groups, "group")
            .groupBy("member")
            .agg(F.min("via").alias("via"))
        )
        visited_count = visited_count + frontier_size
        hops = len(levels)
        frontier, frontier_size = materialize_with_count(
            neighbours.join(union_all(levels[-2:]), "member", "left_anti").withColumn(
                "hops", lit(hops)
            )
        )
        if frontier_size and (
            2 * visited_count > member_count or hops == next_prune_depth
        ):
            visited = union_all(levels).select("member")
            memberships = materialize(
                lookup_join(memberships, visited, "member", "left_anti")
            )
            member_count = member_count - visited_count
            visited_count = 0
        levels.append(frontier)
        if frontier_size and hops == next_prune_depth:
            memberships, remaining_count = materialize_with_count(
                _find_reachable_subgraph(memberships, frontier)
            )
            if remaining_count <= _MEMBERSHIPS_PER_TASK:
                return union_all(
                    [*levels, _finish_bfs_in_one_task(memberships, frontier)]
                )
            next_prune_depth *= 2
    return union_all(levels)


def compute_pagerank(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each ``member`` with its number of ``groups`` and its PageRank ``score``.

    Members split their score equally among their groups, and groups among their members.
    """
    memberships = memberships.toDF("group", "member")
    # Counting by hash bucket may overestimate group sizes, but shuffles few rows.
    bucket_counts = memberships.groupBy(pmod(xxhash64("group"), lit(2**14))).count()
    total, max_bucket_size = bucket_counts.agg(F.sum("count"), F.max("count")).first()
    if iterations < 1 or not total or max_bucket_size > _MAX_BLOCKED_GROUP_SIZE:
        return _pagerank_by_rows(memberships, iterations, damping)
    return _pagerank_by_blocks(
        memberships, iterations, damping, total // _BLOCK_MEMBERSHIPS + 1
    )


def _flatten_list_column(rows: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list column."""
    list_array = rows[name].combine_chunks()
    return list_array.flatten().to_numpy(), np.append(
        0, list_array.value_lengths().to_numpy().cumsum()
    )


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _build_routing_table(links: pa.Table) -> pa.Table:
    """Build one block's routing table, with a row for each ``home`` that has members in the block.

    ``seats`` maps each membership to its member's index within the block.
    """
    links = links.sort_by([("home", "ascending"), ("number", "ascending")])
    home_ids = links["home"].to_numpy()
    member_ids = links["number"].to_numpy()
    is_new_member = np.diff(member_ids, prepend=-1) != 0
    link_offsets = np.flatnonzero(np.diff(home_ids, prepend=-1, append=-1))
    member_offsets = np.append(0, is_new_member.cumsum())[link_offsets]
    group_indices = (
        links["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    routes = {
        "block": links["block"].take(link_offsets[:-1]),
        "home": home_ids[link_offsets[:-1]],
        "numbers": _lists(member_ids[is_new_member], member_offsets),
        "degrees": _lists(links["groups"].to_numpy()[is_new_member], member_offsets),
        "seats": _lists((is_new_member.cumsum() - 1).astype(np.int32), link_offsets),
        "groups": _lists(group_indices, link_offsets),
    }
    return pa.table(routes)


def _propagate_within_groups(routes: pa.Table, inbox: pa.Table) -> pa.Table:
    routes = routes.sort_by("home")
    inbox = inbox.sort_by("home")
    (member_indices, _), (group_indices, _) = _flatten_list_column(
        routes, "seats"
    ), _flatten_list_column(routes, "groups")
    shares, offsets = _flatten_list_column(inbox, "shares")
    group_shares = np.bincount(group_indices, shares[member_indices]) / np.bincount(
        group_indices
    )
    return inbox.set_column(
        2,
        "shares",
        _lists(np.bincount(member_indices, group_shares[group_indices]), offsets),
    )


def _pagerank_by_blocks(
    memberships: DataFrame, iterations: int, damping: float, blocks: int
) -> DataFrame:
    """Run PageRank with groups hash-partitioned by ``block`` and members by ``home``.

    A routing table fixes the member order for each (block, home) pair up front. Iterations then
    exchange only arrays of score shares, with one value per member regardless of how many groups
    it has in the block.
    """

    def update_scores(routes: pa.Table, inbox: pa.Table) -> pa.Table:
        routes = routes.sort_by("block")
        inbox = inbox.sort_by("block")
        (member_ids, _), (degrees, _) = _flatten_list_column(
            routes, "numbers"
        ), _flatten_list_column(routes, "degrees")
        received_shares, offsets = _flatten_list_column(inbox, "shares")
        _, member_indices = np.unique(member_ids, return_inverse=True)
        scores = 1 - damping + damping * np.bincount(member_indices, received_shares)
        return inbox.set_column(
            2, "shares", _lists(scores[member_indices] / degrees, offsets)
        )

    memberships = memberships.dropna()
    members = memberships.groupBy("member").agg(count("*").alias("groups"))
    members = materialize(members.withColumn("number", monotonically_increasing_id()))
    block_id, home_id = (
        pmod(xxhash64(name), lit(blocks)) for name in ("group", "number")
    )
    links = lookup_join(memberships, members, "member").withColumns(
        {"block": block_id, "home": home_id}
    )
    route_keys = ["block", "home"]
    key_schema = "block bigint, home bigint"
    array_schema = "numbers array<bigint>, degrees array<bigint>, seats array<int>, groups array<int>"
    by_block = links.drop("member").groupBy("block")
    routes = materialize(
        by_block.applyInArrow(_build_routing_table, f"{key_schema}, {array_schema}")
    )

    def exchange_messages(
        messages: DataFrame,
        partition_col: str,
        route_cols: list[str],
        handler: Callable,
    ) -> DataFrame:
        grouped_routes = (
            routes.select(*route_keys, *route_cols)
            .toDF(*route_keys, *route_cols)
            .groupBy(partition_col)
        )
        cogrouped = grouped_routes.cogroup(
            messages.toDF(*route_keys, "shares").groupBy(partition_col)
        )
        return cogrouped.applyInArrow(handler, f"{key_schema}, shares array<double>")

    initial_shares = transform("degrees", lambda degree: 1 / degree).alias("shares")
    messages = materialize(routes.select(*route_keys, initial_shares))
    for iteration in range(1, iterations + 1):
        messages = exchange_messages(
            messages, "block", ["seats", "groups"], _propagate_within_groups
        )
        if iteration < iterations:
            messages = exchange_messages(
                messages, "home", ["numbers", "degrees"], update_scores
            )
            messages = (
                messages if iteration % _CHECKPOINT_INTERVAL else materialize(messages)
            )
    received_shares = messages.join(routes, route_keys).select(
        inline(arrays_zip("numbers", "shares"))
    )
    score = (1 - damping + damping * F.sum("share")).alias("score")
    scores = received_shares.toDF("number", "share").groupBy("number").agg(score)
    return members.join(scores, "number").select("member", "groups", "score")


def _pagerank_by_rows(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank with joins on numeric surrogate keys, spreading even huge groups over tasks."""
    degree = count("*").alias("groups")

    def assign_node_ids(node_col: str) -> DataFrame:
        nodes = memberships.groupBy(node_col).agg(degree)
        return materialize(
            nodes.withColumn(f"{node_col}_no", monotonically_increasing_id())
        )

    groups, members = run_concurrently(
        memberships.sparkSession, assign_node_ids, memberships.columns
    ).values()
    links = lookup_join(
        lookup_join(memberships, groups.drop("groups"), "group"), members, "member"
    )
    links = materialize(links.select("group_no", "member_no"))

    scores = members.withColumn("score", lit(1.0))
    score = (1 - damping + damping * F.sum("share")).alias("score")
    for iteration in range(1, iterations + 1):
        member_shares = scores.select(
            "member_no", (col("score") / col("groups")).alias("share")
        )
        by_group = lookup_join(links, member_shares, "member_no").groupBy("group_no")
        group_shares = by_group.agg(avg("share").alias("share"))
        scores = (
            lookup_join(links, group_shares, "group_no")
            .groupBy("member_no")
            .agg(degree, score)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    scored_members = members.join(scores.select("member_no", "score"), "member_no")
    return scored_members.select("member", "groups", "score")
