"""Tests for incremental loads, replicas, backups and streams. All rows are synthetic."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from reelkeep.catalog.loader import Loader
from reelkeep.catalog.reading import open_namespace
from reelkeep.catalog.tables import TABLES
from reelkeep.people.merging import merge_requests
from reelkeep.plans.loading.deliveries import compare_catalogs, refresh_catalog
from reelkeep.sources.inputs import SCHEMAS
from reelkeep.streaming.catalog import stream_catalog_writes
from reelkeep.workspace import create_report_df
from tests.awkward_inputs import as_updates, generate_later_deliveries
from tests.support import (
    assert_rows,
    march_timestamp,
    with_line_numbers,
    query_catalog,
    write_input,
    write_inputs,
)


def read_rows(data_dir: str, table: str, columns: list[str]) -> list[dict]:
    select_list = ", ".join(f'"{name}"' for name in columns)
    rows = query_catalog(data_dir, f"SELECT {select_list} FROM {table}")
    return [dict(zip(columns, row)) for row in rows]


def select_fields(row: dict, names) -> tuple:
    return tuple(row[name] for name in names)


def compute_expected_tables(previous_tables: dict, delivery_dir: str) -> dict:
    """Apply a delivery line by line and return each table as a mapping of key to values."""
    tables = {name: dict(rows) for name, rows in previous_tables.items()}
    latest_lines_by_feed = {}
    crew_lines = sorted(
        query_catalog(delivery_dir, "SELECT line_no, tconst FROM crew_lines")
    )
    latest_lines_by_feed["crew_feed"] = {
        (tconst,): line_no for line_no, tconst in crew_lines
    }
    for name, spec in TABLES.items():
        incoming = read_rows(
            delivery_dir, f"{name}_offered", ["line_no", "invalid", *spec.column_names]
        )
        lines = latest_lines_by_feed.setdefault(spec.feed, {})
        if spec.list_field:
            tables[name] = {
                key: row for key, row in tables[name].items() if key[:-1] not in lines
            }
            incoming = [row for row in incoming if row["line_no"] in lines.values()]
        for row in sorted(incoming, key=lambda row: row["line_no"]):
            fk_checks = [
                select_fields(row, fk.columns) in tables[fk.parent]
                for fk in spec.foreign_keys
            ]
            if all(fk_checks) and not row["invalid"]:
                tables[name][select_fields(row, spec.key)] = select_fields(
                    row, spec.value_names
                )
                if not spec.list_field:
                    lines[select_fields(row, spec.key)] = row["line_no"]
    return tables


@pytest.fixture(scope="module")
def as_of(awkward_dir, tmp_path_factory):
    """Provide a function that returns the expected edge-case catalog just before a timestamp."""
    initial_tables = {
        name: {
            select_fields(row, spec.key): select_fields(row, spec.value_names)
            for row in read_rows(awkward_dir, name, spec.column_names)
        }
        for name, spec in TABLES.items()
    }
    states = [(march_timestamp(1).replace(year=2000), initial_tables)]
    for arrival_time, feeds in generate_later_deliveries().items():
        delivery_dir = write_inputs(tmp_path_factory.mktemp("delivery"), **feeds)
        states.append(
            (arrival_time, compute_expected_tables(states[-1][1], delivery_dir))
        )
    return lambda timestamp: [
        state for valid_from, state in states if valid_from < timestamp
    ][-1]


def classify_changes(old: dict, new: dict) -> dict[tuple, str]:
    return {
        key: "inserted" if key not in old else "updated" if key in new else "deleted"
        for key in old | new
        if old.get(key) != new.get(key)
    }


def test_refresh_net_changes_match_line_by_line_replay(spark, awkward_dir, as_of):
    def to_tsv(values: tuple | None) -> str | None:
        fields = [
            int(value) if isinstance(value, bool) else value for value in values or ()
        ]
        return (
            None
            if values is None
            else "\t".join("" if v is None else str(v) for v in fields)
        )

    expected = []
    for name, spec in TABLES.items():
        old = as_of(march_timestamp(1))[name]
        new = as_of(march_timestamp(31))[name]
        for key, change_type in classify_changes(old, new).items():
            subkey = key[1] if "ordering" in spec.key else 0, (
                key[-1] if spec.list_field else ""
            )
            expected.append(
                (
                    name,
                    key[0],
                    *subkey,
                    change_type,
                    to_tsv(old.get(key)),
                    to_tsv(new.get(key)),
                )
            )
    assert {row[0] for row in expected} == set(TABLES)
    assert_rows(refresh_catalog(spark, awkward_dir), expected)


def test_stale_replica_is_missing_latest_delivery(spark, awkward_dir, as_of):
    expected = []
    for name in TABLES:
        replica = as_of(march_timestamp(5, 12))[name]
        source = as_of(march_timestamp(31))[name]
        counts = select_fields(
            Counter(classify_changes(replica, source).values()),
            ["inserted", "deleted", "updated"],
        )
        expected.append((name, len(source), len(replica), *counts))
    assert_rows(compare_catalogs(spark, awkward_dir), expected)


def test_streamed_person_can_be_referenced_only_by_later_credits(
    spark, tmp_path, target
):
    def append_input(name: str, rows: list[tuple]) -> None:
        write_input(tmp_path / f"{name}.parquet" / f"{rows[0][0]}.parquet", name, rows)

    def append_credits(day: int, *lines: tuple) -> None:
        append_input(
            "feed_updates", as_updates(march_timestamp(day), {"principal_feed": lines})
        )

    def append_person_request(day: int, name: str) -> None:
        body = json.dumps({"nconst": "nm2", "primaryName": name})
        append_input(
            "person_requests",
            [(day, march_timestamp(day), None, None, "/name_basics", None, body)],
        )

    append_input("title_feed", with_line_numbers(("tt1",)))
    append_input("name_feed", with_line_numbers(("nm1", "Ada")))
    append_input(
        "principal_feed",
        with_line_numbers(("tt1", "1", "nm1", "actor"), ("tt1", "9", "nm2", "orphan")),
    )
    append_credits(1, (1, "tt1", "2", "nm2", "too early"))
    append_person_request(2, "Bo")
    initial_row = ("tt1", 1, "nm1", "actor", None, "Ada")
    assert_rows(stream_catalog_writes(spark, str(tmp_path), target), [initial_row])

    append_credits(
        3,
        (2, "tt1", "2", "nm2", "writer"),
        (3, "tt1", "1", "nm2"),
        (4, "tt1", "x", "nm2"),
    )
    append_person_request(4, "Bea")
    for _ in range(2):
        stored_df = stream_catalog_writes(spark, str(tmp_path), target)
        assert_rows(
            stored_df,
            [initial_row, ("tt1", 2, "nm2", "writer", march_timestamp(3), "Bea")],
        )
    quarantine_df = (
        Loader(open_namespace(spark, target)).quarantine("principals").read()
    )
    assert_rows(quarantine_df.drop("offered_row"), [(4, "not_null:ordering")])


def test_small_batch_upsert_rewrites_table_only_if_existing_person_changes(
    spark, target
):
    namespace = open_namespace(spark, target)
    namespace.create(["name_basics"])
    table = namespace.table("name_basics")

    def upsert_and_list_files(day: int, nconst: str, name: str) -> set[str]:
        body = json.dumps({"nconst": nconst, "primaryName": name})
        request = (day, march_timestamp(day), None, None, "/name_basics", None, body)
        batch_df = create_report_df(spark, [request], SCHEMAS["person_requests"])
        merge_requests(namespace, batch_df, small_batch=True)
        return set(table.read().inputFiles())

    initial_files = upsert_and_list_files(1, "nm1", "Ada")
    files_after_insert = upsert_and_list_files(2, "nm2", "Bo")
    assert initial_files < files_after_insert
    assert upsert_and_list_files(2, "nm2", "Bo") == files_after_insert
    files_after_update = upsert_and_list_files(3, "nm2", "Bea")
    assert not files_after_update & files_after_insert
    assert upsert_and_list_files(2, "nm2", "Bo") == files_after_update
    assert_rows(
        table.read().select("nconst", "primaryname"), [("nm1", "Ada"), ("nm2", "Bea")]
    )
