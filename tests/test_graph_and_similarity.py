"""Test graph and similarity operators and their jobs against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from reelkeep.operators import graph, similarity
from reelkeep.plans.network import collaboration
from reelkeep.workspace import create_report_df
from tests.support import (
    as_tuples,
    assert_rows,
    with_line_numbers,
    query_catalog,
    write_inputs,
)


def group_pairs(pairs) -> dict[str, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def search(casts, start) -> dict[str, tuple]:
    """Return the BFS distance and smallest predecessor of each person reachable from ``start``."""
    adjacency = group_pairs(
        pair for cast in group_pairs(casts).values() for pair in product(cast, cast)
    )
    visited, frontier = {start: (0, None)}, {start}
    while (
        next_frontier := {
            neighbour for person in frontier for neighbour in adjacency[person]
        }
        - visited.keys()
    ):
        hops = visited[min(frontier)][0] + 1
        visited |= {
            person: (hops, min(adjacency[person] & frontier))
            for person in next_frontier
        }
        frontier = next_frontier
    return visited


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory):
    """Write a graph with a dense core, a chain from its hub, and an isolated pair and node."""
    rng = random.Random(4)
    casts = [
        (f"t{rng.randrange(25)}", rng.choice(["hub", f"p{rng.randrange(40)}"]))
        for _ in range(150)
    ]
    chain = ["hub", *(f"c{number}" for number in rng.sample(range(99), 6))]
    casts += [
        (f"link{step}", person)
        for step in range(6)
        for person in chain[step : step + 2]
    ]
    casts += [("island", "nm10"), ("island", "nm9"), ("island", "nm9"), ("solo", "")]
    return write_inputs(
        tmp_path_factory.mktemp("network"),
        title_feed=with_line_numbers(*[(title,) for title, _ in casts]),
        name_feed=with_line_numbers(*[(person,) for _, person in casts]),
        principal_feed=with_line_numbers(
            *[(title, str(n), person) for n, (title, person) in enumerate(casts)]
        ),
    )


@pytest.fixture(params=["network_dir", "small_dir"])
def network(request):
    input_dir = request.getfixturevalue(request.param)
    return input_dir, query_catalog(input_dir, "SELECT tconst, nconst FROM principals")


def test_connected_components(spark, network):
    input_dir, casts = network
    expected = []
    unvisited = {person for _, person in casts}
    while unvisited:
        component = search(casts, min(unvisited)).keys()
        expected += [(person, min(component), len(component)) for person in component]
        unvisited -= component
    assert_rows(collaboration.collaboration_components(spark, input_dir), expected)


def test_degrees_of_separation(spark, network):
    input_dir, casts = network
    credit_counts = Counter(person for _, person in casts)
    reachable = search(
        casts, min(credit_counts, key=lambda person: (-credit_counts[person], person))
    )
    expected = [
        (person, *reachable.get(person, (None, None))) for person in credit_counts
    ]
    assert_rows(collaboration.degrees_of_separation(spark, input_dir), expected)


def test_influence_matches_reference_pagerank(spark, network):
    input_dir, casts = network
    people_by_title = group_pairs(casts)
    titles_by_person = group_pairs(pair[::-1] for pair in casts)
    scores = dict.fromkeys(titles_by_person, 1.0)
    for _ in range(10):
        contributions = {
            title: sum(
                scores[person] / len(titles_by_person[person]) for person in cast
            )
            / len(cast)
            for title, cast in people_by_title.items()
        }
        scores = {
            person: 0.15 + 0.85 * sum(map(contributions.get, titles))
            for person, titles in titles_by_person.items()
        }
    ranked = as_tuples(collaboration.person_influence_rank(spark, input_dir))
    assert {person: score for person, _, score in ranked} == pytest.approx(scores)
    assert all(count == len(titles_by_person[person]) for person, count, _ in ranked)


def test_long_chain_forms_a_single_component(spark):
    memberships = [(link, link + step) for link in range(300) for step in (0, 1)]
    actual = as_tuples(
        graph.connected_components(create_report_df(spark, memberships, "g int, m int"))
    )
    assert len(actual) == 301
    assert len({component for _, component in actual}) == 1


@pytest.fixture
def hierarchy(spark):
    """Return a 70-edge chain rooted at 0, a three-node cycle with a leaf, and a self-loop."""
    chain = [(n, n - 1) for n in range(1, 71)]
    cycles = [(101, 102), (102, 103), (103, 101), (104, 101), (200, 200)]
    return create_report_df(spark, chain + cycles, "child int, parent int")


def test_roots_resolve_at_any_depth_and_are_null_for_cycles(hierarchy):
    unresolved = [(node, None, None) for node in (101, 102, 103, 104, 200)]
    assert_rows(
        graph.resolve_roots(hierarchy), [(n, 0, n) for n in range(1, 71)] + unresolved
    )


def test_ancestors_are_added_at_any_depth(spark, hierarchy):
    seeds_df = create_report_df(spark, [(40,), (102,), (999,)], "id int")
    expected = [*range(41), 101, 102, 103, 999]
    assert_rows(
        graph.expand_to_ancestors(seeds_df, hierarchy), [(node,) for node in expected]
    )


@pytest.mark.parametrize("at_least", [2, 3, 5])
def test_pairs_sharing_groups(spark, at_least):
    rng = random.Random(5)
    memberships = {(rng.randrange(14), rng.randrange(40)) for _ in range(260)}
    memberships |= {
        (large_group, member)
        for large_group in (100, 101)
        for member in rng.sample(range(900), 300)
    }
    groups = group_pairs(pair[::-1] for pair in memberships)
    expected = [
        (a, b, len(groups[a]), len(groups[b]), len(groups[a] & groups[b]))
        for a, b in combinations(sorted(groups), 2)
        if len(groups[a] & groups[b]) >= at_least
    ]
    assert expected
    assert_rows(
        similarity.pairs_sharing_groups(
            create_report_df(spark, memberships, "g int, m int"), at_least
        ),
        expected,
    )


def test_two_large_casts_generate_no_candidate_pairs(spark):
    # A self-join on either cast would produce five billion pairs.
    people_df = spark.range(100_000)
    memberships_df = people_df.selectExpr(
        "explode(array(-1, -2, id div 2)) AS title", "id"
    )
    assert similarity.pairs_sharing_groups(memberships_df, 3).count() == 50_000


def test_one_edit_neighbours(spark):
    def levenshtein(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
        )

    rng = random.Random(6)
    rows = [
        (n, rng.randrange(3), "".join(rng.choices("aab𠮷", k=rng.randrange(5))))
        for n in range(130)
    ]
    expected = []
    for row_id, block, text in rows:
        distances = [
            (levenshtein(text, t), other_id)
            for other_id, b, t in rows
            if b == block and other_id != row_id
        ]
        if neighbours := [candidate for candidate in distances if candidate[0] <= 1]:
            expected.append((row_id, len(neighbours), *min(neighbours)[::-1]))
    assert_rows(
        similarity.one_edit_neighbours(
            create_report_df(spark, rows, "a int, b int, c string")
        ),
        expected,
    )


def test_nearest_by_max_feature_weight_matches_brute_force(spark):
    rng = random.Random(7)
    weights = [float(rng.randrange(1, 6)) for _ in range(30)]
    features_by_item = group_pairs(
        (rng.randrange(50), rng.choice([0, rng.randrange(30)])) for _ in range(170)
    )
    expected = []
    for item, features in features_by_item.items():
        shared = {
            other: features & other_features
            for other, other_features in features_by_item.items()
            if other != item
        }
        scored = [
            (-max(weights[f] for f in common), other)
            for other, common in shared.items()
            if common
        ]
        expected += [
            (item, other, -score, rank)
            for rank, (score, other) in enumerate(sorted(scored)[:3], 1)
        ]
    rows = [
        (item, feature, weights[feature])
        for item, features in features_by_item.items()
        for feature in features
    ]
    nearest_df = similarity.nearest_by_max_feature_weight(
        create_report_df(spark, rows, "i int, t int, w double"), 3
    )
    assert_rows(nearest_df.drop("trait"), expected)


def test_nearest_by_shared_features_is_exact_with_frequent_and_rare_features(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "_SLICE_MEMBERS", 8)
    monkeypatch.setattr(similarity, "_BROAD_FEATURES", 3)
    rng = random.Random(8)
    features_by_item = group_pairs(
        (rng.randrange(80), int(40 * rng.random() ** 3)) for _ in range(400)
    )
    feature_counts = Counter(
        feature for features in features_by_item.values() for feature in features
    )
    expected = []
    for item, features in features_by_item.items():
        scores = [
            (-sum(1 + f % 3 for f in features & features_by_item[other]), other)
            for other in features_by_item
        ]
        top_k = sorted(
            (score, other) for score, other in scores if score and other != item
        )[:3]
        expected += [
            (item, other, -score, rank) for rank, (score, other) in enumerate(top_k, 1)
        ]
    rows = [
        (item, f, feature_counts[f], 1 + f % 3)
        for item, features in features_by_item.items()
        for f in features
    ]
    item_features_df = create_report_df(spark, rows, "i int, f int, s bigint, w bigint")
    assert_rows(similarity.nearest_by_shared_features(item_features_df, 3), expected)


def test_deep_bfs_prunes_unreachable_nodes_and_finishes_in_one_pass(spark, monkeypatch):
    # The remaining memberships exceed the per-task limit after two hops but fit after four.
    monkeypatch.setattr(graph, "_USUAL_HOPS", 2)
    monkeypatch.setattr(graph, "_MEMBERSHIPS_PER_TASK", 392)
    nodes = random.Random(9).sample(range(9999), 1200)
    group_ids = [*range(100), *range(200, 500)]
    casts = [
        (group_id, nodes[2 * group_id + offset])
        for group_id in group_ids
        for offset in range(4)
    ]
    start_df = create_report_df(spark, [(nodes[0],)], "m int")
    result_df = graph.breadth_first_search(
        create_report_df(spark, casts, "g int, m int"), start_df, 804
    )
    assert_rows(
        result_df,
        [
            (node, predecessor, hops)
            for node, (hops, predecessor) in search(casts, nodes[0]).items()
        ],
    )
