"""Tests for maintenance of a stored catalog. All titles and people are fictional."""

from __future__ import annotations

from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from reelkeep.catalog.loader import Loader
from reelkeep.catalog.reading import open_namespace
from reelkeep.plans.loading import upkeep
from reelkeep.plans.loading.bulk import load_catalog
from reelkeep.plans.loading.feeds import catalog_health_counts, load_ratings
from reelkeep.plans.people.merges import merge_people
from reelkeep.sources.tables import StoredTable
from reelkeep.workspace import create_report_df
from tests.support import (
    as_tuples,
    assert_rows,
    with_line_numbers,
    write_input,
    write_inputs,
)


def bloom_filtered_columns(table: StoredTable) -> set[str]:
    file_glob = f"{table.location.removeprefix('file:')}/*/*.parquet"
    with duckdb.connect() as connection:
        metadata = connection.sql(f"FROM parquet_metadata('{file_glob}')")
        bloom_columns = metadata.filter("bloom_filter_offset IS NOT NULL").select(
            "path_in_schema"
        )
        return {name for (name,) in bloom_columns.fetchall()}


def store(spark, catalog_dir: str, **tables: list[tuple]) -> None:
    """Append rows without validation, padding missing trailing columns with nulls."""
    namespace = open_namespace(spark, catalog_dir)
    namespace.create(tables)
    for name, rows in tables.items():
        table = namespace.table(name)
        num_columns = len(table.spec.columns)
        padded_rows = [row + (None,) * (num_columns - len(row)) for row in rows]
        table.append(create_report_df(spark, padded_rows, table.schema).coalesce(1))


def make_rating_row(tconst: str, votes: int) -> tuple:
    return tconst, Decimal("7.0"), votes


def test_missing_catalog_or_feed_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no loaded catalogue"):
        upkeep.catalog_status(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="holds no title_feed"):
        load_ratings(spark, str(tmp_path))


def test_single_feed_loads_against_stored_parents_and_appears_in_health_counts(
    spark, tmp_path, target
):
    store(spark, target, title_basics=[("tt1",)])
    lines = with_line_numbers(("tt1", "7", "3"), ("tt2", "7", "3"))
    write_input(tmp_path / "rating_feed.parquet", "rating_feed", lines)
    assert_rows(load_ratings(spark, str(tmp_path), target), [make_rating_row("tt1", 3)])
    assert_rows(catalog_health_counts(spark, target), [(1, 1, 0)])


def test_verify_catalog_detects_constraint_violations(spark, target):
    store(
        spark,
        target,
        name_basics=[("nm1", "Ada"), ("nm2", None)],
        name_professions=[*[("nm1", "actor")] * 3, ("nm9", "actor"), ("nm1", "x" * 65)],
    )
    assert_rows(
        upkeep.verify_catalog(
            spark, target, ["name_basics", "name_professions", "ratings"]
        ),
        [
            ("name_basics", 2, 0, 1, 0),
            ("name_professions", 5, 1, 1, 2),
            ("ratings", 0, 0, 0, 0),
        ],
    )


def test_compare_namespaces_counts_row_level_differences(spark, target):
    copy_dir = f"{target}_copy"
    store(spark, target, ratings=[make_rating_row(f"tt{n}", 1) for n in range(4)])
    store(
        spark,
        copy_dir,
        ratings=[
            make_rating_row("tt0", 1),
            make_rating_row("tt1", 2),
            make_rating_row("tt9", 1),
        ],
    )
    assert_rows(
        upkeep.compare_namespaces(spark, target, copy_dir, ["ratings", "akas"]),
        [("ratings", 4, 3, 2, 1, 1), ("akas", 0, 0, 0, 0, 0)],
    )


def test_compaction_preserves_rows_and_range_partitions_by_key(
    spark, target, many_blocks
):
    crew_rows = [(f"tt{n:03d}", f"nm{n * 7 % 200}") for n in range(200)]
    for batch in (crew_rows[::2], crew_rows[1::2]):
        store(spark, target, crew_writers=batch)
    status_df = (
        upkeep.compact_catalog(spark, target)
        .where("stored_rows > 0")
        .drop("stored_bytes")
    )
    assert_rows(status_df, [("crew_writers", 200, 0, 0, 1)])

    table = open_namespace(spark, target).table("crew_writers")
    assert_rows(spark.table(table.sql_name), crew_rows)
    files = sorted(Path(table.location.removeprefix("file:")).rglob("part-*"))
    keys_per_file = [pq.read_table(file)["tconst"].to_pylist() for file in files]
    assert len(keys_per_file) > 1
    assert all(
        max(prev_keys) < min(next_keys)
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
    assert bloom_filtered_columns(table) == {"nconst"}


def test_load_and_refresh_write_bloom_filter_on_person_id(spark, tmp_path, target):
    people = [f"nm{n}" for n in range(200)]
    delivery_dir = write_inputs(
        tmp_path,
        title_feed=with_line_numbers(("tt1",)),
        name_feed=with_line_numbers(*zip(people)),
        principal_feed=with_line_numbers(
            *[("tt1", str(n), person) for n, person in enumerate(people)]
        ),
    )
    credits_table = open_namespace(spark, target).table("principals")
    load_catalog(
        spark, delivery_dir, target, ["title_feed", "name_feed", "principal_feed"]
    )
    assert bloom_filtered_columns(credits_table) == {"nconst"}
    upkeep.apply_delivery(spark, target, delivery_dir, ["principal_feed"])
    assert bloom_filtered_columns(credits_table) == {"nconst"}


def test_widened_column_accepts_previously_oversized_values(spark, tmp_path, target):
    delivery_dir = write_inputs(
        tmp_path, title_feed=with_line_numbers(("tt1", "t" * 65), ("tt2", "t" * 101))
    )

    def load_and_get_title_keys() -> list[tuple]:
        load_catalog(spark, delivery_dir, target, ["title_feed"])
        return as_tuples(open_namespace(spark, target).keys("title_basics"))

    assert load_and_get_title_keys() == []
    widened_df = upkeep.widen_columns(
        spark, target, ["title_basics.titletype"], limit=100
    )
    assert_rows(widened_df, [("title_basics", "titletype", 64, 100)])
    assert load_and_get_title_keys() == [("tt1",)]


def test_orphaned_rows_are_retried_in_dependency_order(spark, tmp_path, target):
    akas = [(title, "1", "Alfa", None, None, "working") for title in ("tt1", "tt9")]
    delivery_dir = write_inputs(tmp_path, aka_feed=with_line_numbers(*akas))
    load_catalog(spark, delivery_dir, target, ["aka_feed"], park_orphans=True)
    store(spark, target, title_basics=[("tt1",)])

    retried_df = upkeep.retry_parked_rows(spark, target).select(
        "table_name", "orphaned", "inserted"
    )
    assert_rows(retried_df, [("akas", 1, 1), ("aka_types", 1, 1)])
    status_df = upkeep.catalog_status(spark, target).select(
        "table_name", "stored_rows", "parked_rows"
    )
    assert_rows(
        status_df.where("parked_rows > 0"), [("akas", 1, 1), ("aka_types", 1, 1)]
    )


def test_refresh_upserts_rows_and_is_idempotent(spark, tmp_path, target):
    titles = [(f"tt{n}",) for n in range(4)]
    store(
        spark,
        target,
        title_basics=titles,
        ratings=[make_rating_row(f"tt{n}", 1) for n in range(3)],
    )
    votes = [
        ("tt1", 5),
        ("tt1", 6),
        ("tt1", 2**40),
        ("tt2", 1),
        ("tt3", 9),
        ("unknown", 1),
    ]
    lines = with_line_numbers(*[(tconst, "7", str(count)) for tconst, count in votes])
    delivery_dir = write_inputs(tmp_path, rating_feed=lines)

    for _ in range(2):
        counts_df = upkeep.apply_delivery(spark, target, delivery_dir, ["rating_feed"])
        assert_rows(counts_df, [("ratings", 1, 1, 3)])
        assert (
            Loader(open_namespace(spark, target)).quarantine("ratings").read().count()
            == 1
        )
        expected = [
            make_rating_row(f"tt{n}", count) for n, count in enumerate([1, 6, 1, 9])
        ]
        assert_rows(open_namespace(spark, target).read("ratings"), expected)


def test_repeated_load_quarantines_only_new_lines(spark, tmp_path, target):
    for count in (1, 2, 1):
        lines = with_line_numbers(*[("tt1", "7", str(2**40))] * count)
        delivery_dir = write_inputs(
            tmp_path / f"d{count}", title_feed=[(1, "tt1")], rating_feed=lines
        )
        load_ratings(spark, delivery_dir, target)
    quarantine = Loader(open_namespace(spark, target)).quarantine("ratings")
    assert_rows(quarantine.read().select("line_no"), [(1,), (2,)])


def test_merge_people_remaps_child_rows_and_rejects_invalid_mapping(spark, target):
    professions = [
        ("nm1", "actor"),
        ("nm2", "actor"),
        ("nm2", "writer"),
        ("nm3", "writer"),
    ]
    store(
        spark,
        target,
        name_basics=[(f"nm{n}", "Ada") for n in (1, 2, 3)],
        name_professions=professions,
    )
    for name, surviving_id in {"sound": "nm1", "chain": "nm2"}.items():
        pairs = [("nm2", "nm1"), ("nm3", surviving_id)]
        mapping_df = create_report_df(
            spark, pairs, "retired_nconst string, surviving_nconst string"
        )
        mapping_df.write.parquet(f"{target}_{name}")
    with pytest.raises(ValueError, match="unknown or retired"):
        merge_people(spark, target, f"{target}_chain")
    for affected_rows in (5, 0):
        assert merge_people(spark, target, f"{target}_sound").count() == affected_rows
    namespace = open_namespace(spark, target)
    assert_rows(
        namespace.read("name_professions"), [("nm1", "actor"), ("nm1", "writer")]
    )
    assert_rows(namespace.keys("name_basics"), [("nm1",)])
