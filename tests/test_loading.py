"""Test loading feeds into a namespace, using a small dataset with hand-computed results."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest

from reelkeep.catalog.loader import InvalidRowsError, Loader
from reelkeep.catalog.reading import FeedCatalog, open_namespace
from reelkeep.catalog.tables import TABLES
from reelkeep.plans.loading import bulk, exports, feeds, maintenance
from reelkeep.plans.quality.feeds import check_constraints, dropped_feed_rows
from reelkeep.plans.reports.titles import title_details
from reelkeep.sources.inputs import FEEDS, read_feeds
from reelkeep.workspace import create_report_df
from tests.support import as_tuples, assert_rows, query_catalog

# Synthetic feed data. Pipes represent tabs; tt8, tt9 and nm9 have no parent records.
DELIVERY = {
    "title_feed": [
        r"tt1|movie| Alpha |Alpha|0|1999|\N|120|Drama, Comedy,,Drama",
        r"tt2|tvSeries|\N||1|2001|2005|abc|\N",
        r'tt3|tvEpisode|"Pilot" cut|Pilot|true|2001|\N|1.0|Drama',
        r"tt1|short|Again|Again|0|2000|\N|5|Drama,Horror",
    ],
    "name_feed": [r"nm1|Ada|1950|\N|actor,writer|tt1,tt9", r"nm2|\N|\N|\N|\N|tt2"],
    "aka_feed": [
        r"tt1|1|Alfa|ES|es|festival,working|\N|0",
        r"tt1|2|\N|\N|\N|original|literal title|1",
        r"tt9|1|Ghost|US|en|working|cut|0",
    ],
    "crew_feed": [r"tt1|nm1,nm9|nm1,nm2,nm2", r"tt9|nm1|\N"],
    "episode_feed": [r"tt3|tt2|1|\N", r"tt1|tt9|1|2", r"tt8|tt2|1|3", r"tt2|\N|1|1"],
    "principal_feed": [
        r"tt1|1|nm9|actor|\N|\N",
        r'tt1|1|nm1|\N|\N|["Self"]',
        r"tt1|1|nm2|writer|story|\N",
        r"tt1|2|nm9|actor|\N|\N",
        r"tt9|1|nm1|actor|\N|\N",
    ],
    "rating_feed": [
        r"tt1|7.25|100",
        r"tt2|\N|x",
        r"tt9|5.0|1",
        r"tt3|99.95|3000000000",
    ],
}
EXPECTED_TABLES = {
    "title_basics": [
        ("tt1", "movie", "Alpha", "Alpha", False, 1999, None, 120),
        ("tt2", "tvSeries", "\\N", "\\N", True, 2001, 2005, None),
        ("tt3", "tvEpisode", "Pilot cut", "Pilot", False, 2001, None, None),
    ],
    "basics_genres": [
        ("tt1", "Alpha", "Drama"),
        ("tt1", "Alpha", "Comedy"),
        ("tt1", "Again", "Horror"),
        ("tt3", "Pilot cut", "Drama"),
    ],
    "name_basics": [("nm1", "Ada", 1950, None), ("nm2", "\\N", None, None)],
    "name_professions": [("nm1", "actor"), ("nm1", "writer")],
    "name_known_for": [("nm1", "tt1"), ("nm2", "tt2")],
    "akas": [("tt1", 1, "Alfa", "ES", False), ("tt1", 2, "\\N", None, True)],
    "aka_types": [
        ("tt1", 1, "festival"),
        ("tt1", 1, "working"),
        ("tt1", 2, "original"),
    ],
    "aka_attributes": [("tt1", 2, "literal title")],
    "crew_directors": [("tt1", "nm1")],
    "crew_writers": [("tt1", "nm1"), ("tt1", "nm2")],
    "episodes": [("tt3", "tt2", 1, None)],
    "principals": [("tt1", 1, "nm1", "\\N", None, '["Self"]')],
    "ratings": [("tt1", Decimal("7.3"), 100), ("tt2", Decimal("0.0"), 0)],
}


@pytest.fixture(scope="module")
def delivery_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("delivery")
    for name, lines in DELIVERY.items():
        text = "\n".join(["|".join(FEEDS[name].header), *lines])
        (input_dir / FEEDS[name].file_name).write_text(text.replace("|", "\t"))
    return str(input_dir)


def test_load_reports_counts_quarantines_invalid_rows_and_is_idempotent(
    spark, delivery_dir, target
):
    initial_counts = {
        name: counts
        for name, *counts in as_tuples(bulk.load_catalog(spark, delivery_dir, target))
    }
    assert initial_counts["basics_genres"] == [6, 0, 0, 2, 4]
    assert initial_counts["episodes"] == [4, 2, 1, 0, 1]
    assert initial_counts["principals"] == [5, 3, 0, 1, 1]

    namespace = open_namespace(spark, target)
    loader = Loader(namespace)
    [(line_no, reasons, row)] = as_tuples(loader.quarantine("ratings").read())
    assert (line_no, reasons) == (4, "range:averagerating,range:numvotes")
    assert json.loads(row)["numvotes"] == 3_000_000_000
    assert_rows(
        loader.quarantine("episodes").read().drop("offered_row"),
        [(4, "not_null:parenttconst")],
    )

    for name, input_count, *outcome_counts in as_tuples(
        bulk.load_catalog(spark, delivery_dir, target)
    ):
        assert input_count == sum(outcome_counts) == initial_counts[name][0]
        assert outcome_counts[-1] == 0
    assert loader.reports().read().count() == 2 * len(TABLES)
    for name, rows in EXPECTED_TABLES.items():
        assert_rows(spark.table(f"{namespace.name}.{name}"), rows)


def test_feed_catalog_matches_loaded_tables(spark, delivery_dir):
    catalog = FeedCatalog(spark, delivery_dir)
    for name, rows in EXPECTED_TABLES.items():
        assert_rows(catalog.read(name), rows)


def test_partial_load_resolves_foreign_keys_against_namespace(
    spark, delivery_dir, target
):
    def load_feed(feed):
        return bulk.load_catalog(spark, delivery_dir, target, feeds=[feed])

    assert_rows(load_feed("rating_feed"), [("ratings", 4, 4, 0, 0, 0)])
    assert len(spark.catalog.listTables(open_namespace(spark, target).name)) == len(
        TABLES
    )
    load_feed("title_feed")
    assert_rows(load_feed("rating_feed"), [("ratings", 4, 1, 1, 0, 2)])


def test_resumed_load_matches_uninterrupted_load(spark, awkward_dir, target):
    namespace = open_namespace(spark, target)
    feed_dfs = read_feeds(spark, awkward_dir)
    feed_dfs["principal_feed"] = feed_dfs["principal_feed"].where("line_no < 1700")
    feed_dfs["rating_feed"] = feed_dfs["rating_feed"].where(
        "line_no < 250 OR raise_error('lost')"
    )
    with pytest.raises(Exception, match="lost"):
        Loader(namespace).load(feed_dfs)
    assert namespace.table("ratings").is_new()

    report_df = bulk.resume_load(
        spark, target, awkward_dir, ["principal_feed", "rating_feed"]
    )
    changed_tables_df = report_df.where(
        "rows_after > rows_before AND rows_after = rows_before + inserted"
    )
    assert_rows(changed_tables_df.select("table_name"), [("principals",), ("ratings",)])
    for name in TABLES:
        assert_rows(namespace.read(name), query_catalog(awkward_dir, f"FROM {name}"))
    assert_rows(
        title_details(spark, target), as_tuples(title_details(spark, awkward_dir))
    )


def test_strict_load_gate_leaves_rejected_tables_empty(
    spark, delivery_dir, target, caplog
):
    report_df = bulk.strict_load_gate(spark, delivery_dir, target)
    assert_rows(
        report_df.where("NOT written"),
        [(name, 4, 1, 4, False, 0) for name in ("episodes", "ratings")],
    )
    assert "refused episodes: line 4 breaks not_null:parenttconst" in caplog.text
    for name, rows in EXPECTED_TABLES.items():
        assert_rows(
            open_namespace(spark, target).read(name),
            [] if name in ("episodes", "ratings") else rows,
        )


def test_strict_load_raises_on_invalid_rows_and_quarantines_them(
    spark, delivery_dir, target
):
    with pytest.raises(InvalidRowsError, match="ratings was offered 1 invalid rows"):
        bulk.load_catalog(
            spark, delivery_dir, target, ["title_feed", "rating_feed"], strict=True
        )
    namespace = open_namespace(spark, target)
    assert namespace.row_counts(["title_basics", "ratings"]) == {
        "title_basics": 3,
        "ratings": 0,
    }
    assert Loader(namespace).quarantine("ratings").read().count() == 1


def test_deferred_orphans_load_on_retry_once_parent_exists(spark, delivery_dir, target):
    namespace = open_namespace(spark, target)
    catalog = FeedCatalog(spark, delivery_dir)
    loader = Loader(namespace, park_orphans=True)
    loader.load(
        {
            name: catalog.feed(name)
            for name in ("title_feed", "name_feed", "principal_feed")
        }
    )
    assert_rows(
        loader.parked("principals").read().select("line_no"), [(1,), (4,), (5,)]
    )

    people_table = namespace.table("name_basics")
    people_table.append(
        create_report_df(spark, [("nm9", "Late", None, None)], people_table.schema)
    )
    assert loader.retry_parked("principals") == ("principals", 3, 1, 0, 1, 0, 1)
    assert loader.retry_parked("principals").inserted == 0
    assert_rows(
        namespace.read("principals"),
        [*EXPECTED_TABLES["principals"], ("tt1", 2, "nm9", "actor", None, None)],
    )
    assert_rows(loader.parked("principals").read().select("line_no"), [(5,)])


def test_audits_write_dropped_rows_and_constraint_violations(
    spark, delivery_dir, target
):
    dropped_feed_rows(spark, delivery_dir, f"{target}/dropped")
    assert_rows(
        spark.read.parquet(f"{target}/dropped/ratings"),
        [
            (3, 0, "orphaned", None, "tt9", "5.0", "1"),
            (4, 0, "invalid", None, "tt3", "99.95", "3000000000"),
        ],
    )
    check_constraints(spark, delivery_dir, f"{target}/violations")
    violations_df = spark.read.parquet(f"{target}/violations/title_basics")
    assert_rows(
        violations_df.select("line_no", "rule_name", "primarytitle"),
        [(4, "primary_key", "Again")],
    )


def test_refresh_ratings_is_idempotent(spark, awkward_dir, target):
    first_run = as_tuples(maintenance.refresh_ratings(spark, awkward_dir, target))
    second_run = as_tuples(maintenance.refresh_ratings(spark, awkward_dir, target))
    assert sorted(row[:3] for row in second_run) == sorted(row[:3] for row in first_run)
    assert {row[-1] for row in second_run} == {"untouched", "unchanged"}


def test_title_feed_export_round_trips(spark, small_dir, target):
    lines = {
        line
        for _, line in as_tuples(exports.export_title_feed(spark, small_dir, target))
    }
    files = [
        path.read_text().split("\n")[:-1]
        for path in Path(target, "title.basics.tsv").glob("part-*")
    ]
    assert {file[0] for file in files} == {"\t".join(FEEDS["title_feed"].header)}
    assert {line for file in files for line in file[1:]} == lines
    assert_rows(
        feeds.load_titles(spark, target).drop("genres"),
        query_catalog(small_dir, "FROM title_basics"),
    )


def test_catalog_subset_preserves_referential_integrity(spark, delivery_dir, target):
    exports.extract_catalog_subset(spark, delivery_dir, target)
    subset = open_namespace(spark, target)
    assert_rows(subset.keys("title_basics"), [("tt1",)])
    assert_rows(subset.keys("name_basics"), [("nm1",), ("nm2",)])
    assert_rows(subset.read("name_known_for"), [("nm1", "tt1")])
    with pytest.raises(ValueError, match="already holds rows"):
        exports.extract_catalog_subset(spark, delivery_dir, target)
