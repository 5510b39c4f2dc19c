"""Tests for shuffle volume and the correctness of shuffle optimizations. All rows are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from reelkeep.catalog.reading import FeedCatalog
from reelkeep.catalog.tables import TABLES
from reelkeep.operators import constraints, graph, joins, keyed, similarity
from reelkeep.plans.loading.deliveries import refresh_catalog
from reelkeep.plans.loading.upkeep import compare_namespaces
from reelkeep.plans.people import identities
from reelkeep.plans.people.replication import dangling_person_links
from reelkeep.plans.quality import drift
from reelkeep.plans.quality.feeds import dropped_feed_rows
from reelkeep.plans.reports.careers import person_filmography
from reelkeep.workspace import create_report_df
from tests.awkward_inputs import as_updates
from tests.support import assert_rows, march_timestamp, with_line_numbers, write_inputs


@pytest.fixture
def plan_of(capsys, set_options):
    """Disable auto-broadcast joins and provide a helper to run a DataFrame and return its plan."""
    set_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def run_and_explain(df) -> str:
        df.toArrow()
        with stdout_lock:
            df.explain("formatted")
            return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    stdout_lock = Lock()
    return run_and_explain


@pytest.fixture
def written(plan_of, monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans[path] = plan_of(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def get_shuffle_row_counts(*plans: str) -> list[float]:
    """Return the row count of each shuffle stage in the given plans."""
    return [
        float(n)
        for n in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", "".join(plans))
    ]


def people(spark, start: int, end: int, name_expr: str = "'Ada'"):
    years = "smallint(id) AS birthyear", "smallint(NULL) AS deathyear"
    return spark.range(start, end).selectExpr(
        "'nm' || id nconst", f"{name_expr} primaryname", *years
    )


def test_apply_changes_does_not_shuffle_unchanged_rows(spark, plan_of):
    changes_df = spark.range(10).selectExpr("int(id) AS id", "'D' AS op")
    remaining_df = keyed.apply_changes(spark.range(5000), changes_df, ["id"], "op")
    assert 0 < sum(get_shuffle_row_counts(plan_of(remaining_df))) < 100
    assert_rows(remaining_df, [(n,) for n in range(10, 5000)])


def test_exclude_keys_is_exact_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(joins, "_SCREEN_WORDS", 2)
    df = spark.range(200).selectExpr("nullif(id, 0) AS id")
    remaining_df = joins.exclude_keys(df, df.where("id IS NULL OR id < 50"))
    assert_rows(remaining_df, [(n,) for n in (None, *range(50, 200))])


def test_nearest_neighbors_avoid_shuffling_pairs_for_common_features(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr("reelkeep.operators.overlaps._TILE_TAILS", 150)
    rng = random.Random(1)
    feature_sets = [set(rng.sample(range(16), 10)) for _ in range(500)]
    counts = Counter(feature for features in feature_sets for feature in features)
    expected = []
    for item, features in enumerate(feature_sets):
        scores = [
            (-sum(1 + f for f in features & other), n)
            for n, other in enumerate(feature_sets)
        ]
        top_k = sorted(scores[:item] + scores[item + 1 :])[:3]
        expected += [
            (item, neighbor, -score, rank)
            for rank, (score, neighbor) in enumerate(top_k, 1)
        ]
    rows = [
        (item, f, counts[f], 1 + f)
        for item, features in enumerate(feature_sets)
        for f in features
    ]
    item_features_df = create_report_df(spark, rows, "i int, f int, s bigint, w bigint")
    neighbors_df = similarity.nearest_by_shared_features(item_features_df, 3)
    assert max(get_shuffle_row_counts(plan_of(neighbors_df))) <= 2 * len(rows)
    assert_rows(neighbors_df, expected)


def test_unique_blocking_keys_are_shuffled_only_once_as_hashes(spark, written):
    years = "1950 AS birthyear", "2000 AS deathyear"
    keys_df = spark.range(5000).selectExpr(
        "'c' || greatest(id, 1) clue", "'nm' || id nconst", *years
    )
    assert_rows(identities._find_matches(keys_df), [("c1", "nm0"), ("c1", "nm1")])
    assert 0 < sum(get_shuffle_row_counts(*written.values())) < 5100


def test_refresh_computes_net_changes_only_for_incoming_keys(spark, tmp_path, plan_of):
    data_dir = write_inputs(
        tmp_path,
        name_feed=with_line_numbers(*[(f"nm{n}", "Ada") for n in range(5000)]),
        feed_updates=as_updates(
            march_timestamp(1), {"name_feed": [(1, "nm1", "Bo"), (2, "nm2", "Ada")]}
        ),
    )
    changes_df = refresh_catalog(spark, data_dir)
    assert 0 < sum(get_shuffle_row_counts(plan_of(changes_df))) < 100
    assert_rows(
        changes_df, [("name_basics", "nm1", 0, "", "updated", "Ada\t\t", "Bo\t\t")]
    )


def test_type_inference_skips_parsing_for_simple_values(spark, tmp_path, monkeypatch):
    def count_types(*fields: str | None):
        lines = with_line_numbers(*[("tt1", None, field) for field in fields])
        catalog = FeedCatalog(
            spark, write_inputs(tmp_path / str(len(fields)), rating_feed=lines)
        )
        counts_df = drift._count_value_types(
            {"rating_feed": catalog.feed("rating_feed")}
        )
        return counts_df.where("column_name = 'numvotes'").select("counts.*")

    edge_cases = (
        "",
        " \\N",
        "\\N ",
        "+7",
        "7\n",
        "9" * 19,
        "1e3",
        ".5",
        "\\n",
        "7a",
        "é",
        "~~",
    )
    assert_rows(count_types(*edge_cases), [(12, 3, 2, 3, 4)])
    monkeypatch.setattr(drift, "clean", lambda field: drift.F.raise_error(field))
    assert_rows(
        count_types(None, "\\N", "12", "Ada", "tt1", '["Bo"]'), [(6, 2, 1, 0, 3)]
    )


def test_audit_shuffles_full_rows_only_for_potential_violations(
    spark, tmp_path, plan_of
):
    titles = [(f"tt{n}",) for n in range(5000)]
    ratings = with_line_numbers(*titles, ("tt1",), ("unknown",))
    data_dir = write_inputs(
        tmp_path, title_feed=with_line_numbers(*titles), rating_feed=ratings
    )
    catalog = FeedCatalog(spark, data_dir)
    result_df = constraints.violations(
        catalog.offered("ratings"), TABLES["ratings"], catalog.keys
    )
    assert 0 < sum(get_shuffle_row_counts(plan_of(result_df))) < 100
    expected = [("primary_key", 5001), ("foreign_key", 5002)]
    assert_rows(result_df.select("rule_name", "line_no"), expected)


def test_pagerank_shuffles_scores_between_blocks_as_arrays(spark, plan_of, monkeypatch):
    monkeypatch.setattr(graph, "_BLOCK_MEMBERSHIPS", 2000)
    memberships_df = (
        spark.range(5000).selectExpr("id div 3 AS g", "hash(id) % 20 AS m").distinct()
    )
    scores_df = graph.compute_pagerank(memberships_df, 3, 0.85)
    assert 0 < max(get_shuffle_row_counts(plan_of(scores_df))) < 200
    expected_df = graph._pagerank_by_rows(
        memberships_df.toDF("group", "member"), 3, 0.85
    )
    by_member = [
        {row[:2]: row.score for row in df.collect()} for df in (scores_df, expected_df)
    ]
    assert by_member[0] == pytest.approx(by_member[1])


def test_candidate_pairs_are_shuffled_once(spark, plan_of, monkeypatch):
    monkeypatch.setattr(similarity, "_LISTED_GROUPS", 0)
    # No two members of a 30-member group also share one of the larger groups.
    groups_expr = "explode(array(id div 30, 100 + id % 31, 200 + id % 37)) AS g"
    matching_pair_df = spark.range(2000, 2002).selectExpr(
        "explode(array(-1, -2, -3))", "id"
    )
    memberships_df = (
        spark.range(1500).selectExpr(groups_expr, "id").union(matching_pair_df)
    )
    pairs_df = similarity.pairs_sharing_groups(memberships_df, 3)
    assert (
        len(
            [
                count
                for count in get_shuffle_row_counts(plan_of(pairs_df))
                if count > 20_000
            ]
        )
        == 1
    )
    assert_rows(pairs_df, [(2000, 2001, 3, 3, 3)])


def write_single_person_inputs(data_dir) -> str:
    return write_inputs(
        data_dir,
        title_feed=with_line_numbers(("tt1",)),
        name_feed=with_line_numbers(("nm1", "Ada", None, None, "actor", "tt1")),
        principal_feed=with_line_numbers(("tt1", "1", "nm1")),
        crew_feed=with_line_numbers(("tt1", "nm1", "nm1")),
        rating_feed=with_line_numbers(("tt1", "7.0", "9")),
        person_changes=[(1, march_timestamp(1), None, "D", "nm1")],
    )


def test_dangling_links_are_counted_per_table(spark, tmp_path, plan_of):
    links_df = dangling_person_links(spark, write_single_person_inputs(tmp_path))
    assert plan_of(links_df).count("Join") == 1
    assert_rows(links_df.select("nconst", "dangling_rows"), [("nm1", 1)] * 5)


def test_filmography_is_aggregated_separately_from_foreign_key_checks(
    spark, tmp_path, plan_of
):
    filmography_df = person_filmography(spark, write_single_person_inputs(tmp_path))
    assert plan_of(filmography_df).count("Join") == 2
    assert_rows(filmography_df, [("nm1", "Ada", 1, 1, 1, None, None, 7.0, "tt1")])


def test_raw_lines_are_shuffled_only_for_dropped_rows(spark, tmp_path, target, written):
    lines = with_line_numbers(*[(f"nm{n % 5000}", "Ada") for n in range(5001)])
    dropped_df = dropped_feed_rows(
        spark, write_inputs(tmp_path, name_feed=lines), target
    )
    assert_rows(dropped_df, [("name_basics", 5001, 0, "duplicate", 1)])
    assert 0 < sum(get_shuffle_row_counts(written[f"{target}/name_basics"])) < 100
