"""Tests for write requests, synthetic people and identity resolution. All people are fictional."""

from __future__ import annotations

import json
import math
import random
import string
from collections import Counter
from pathlib import Path
from statistics import mean

import pytest

from reelkeep.people.requests import REJECTED_SCHEMA
from reelkeep.plans.people import history, identities, replication, synthetic, writes
from reelkeep.sources.tables import StoredTable
from tests.support import (
    as_tuples,
    assert_rows,
    march_timestamp,
    with_line_numbers,
    query_catalog,
    write_inputs,
)


def batch(upsert: bool, *people: tuple) -> tuple:
    field_names = ("nconst", "primaryName", "birthYear", "deathYear")
    body = {
        "items": [dict(zip(field_names, person)) for person in people],
        "upsert": upsert,
    }
    return march_timestamp(1), None, None, "/name_basics/batch", None, json.dumps(body)


@pytest.fixture(scope="module")
def requests_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("requests"),
        name_feed=with_line_numbers(("nm1", "Ada", "1950"), ("nm2",)),
        person_requests=with_line_numbers(
            batch(False, ("nm1", "Other", 1900)),
            batch(False, ("nm3", "First", 1980), ("nm3", "Second", 1981)),
            batch(True, ("nm2", "Bo", 1970, 2020), ("nm2", "Bea"), ("nm2", "Bea")),
            batch(True, ("nm4", "Fine", 1990), ("x", "Bad", 10000)),
            batch(True),
            batch(True, (" nm5 ", "Eve", "2000", 1990)),
            batch(False, ("nm5", "Late", 1)),
        ),
    )


def test_requests_apply_in_order_and_are_idempotent(spark, requests_dir, target):
    expected = [
        ("nm1", "Ada", 1950, None, None),
        ("nm2", "Bea", None, None, 3),
        ("nm3", "First", 1980, None, 2),
        ("nm5", "Eve", 2000, 1990, 6),
    ]
    for _ in range(2):
        assert_rows(writes.apply_person_requests(spark, requests_dir, target), expected)
    rejected_df = StoredTable(
        spark, f"{target}/quarantine/person_requests", REJECTED_SCHEMA
    ).read()
    errors_df = rejected_df.selectExpr(
        "request_id", "reason", "inline(bad_items)", "body LIKE '%Fine%'"
    )
    assert_rows(errors_df, [(4, "bad_item", 1, "nconst,birthYear", True)])


def test_late_replay_does_not_overwrite_newer_request(spark, tmp_path, target):
    for request_id, name in [(1, "Old"), (2, "New"), (1, "Old")]:
        requests = [(request_id, *batch(True, ("nm1", name)))]
        data_dir = write_inputs(tmp_path / name, person_requests=requests)
        people_df = writes.apply_person_requests(spark, data_dir, target)
    assert_rows(people_df, [("nm1", "New", None, None, 2)])


def test_failback_is_idempotent(spark, awkward_dir, target):
    first_run_rows = as_tuples(
        replication.failback_people(spark, awkward_dir, target=target)
    )
    files = set(Path(target).rglob("*"))
    assert_rows(
        replication.failback_people(spark, awkward_dir, target=target), first_run_rows
    )
    assert set(Path(target).rglob("*")) == files


def test_reports_effect_of_each_request_item(spark, requests_dir):
    assert_rows(
        writes.request_item_effects(spark, requests_dir),
        [
            (1, 0, "nm1", "ignored", "Ada"),
            (2, 0, "nm3", "inserted", None),
            (2, 1, "nm3", "ignored", "First"),
            (3, 0, "nm2", "updated", "\\N"),
            (3, 1, "nm2", "updated", "Bo"),
            (3, 2, "nm2", "unchanged", "Bea"),
            (6, 0, "nm5", "inserted", None),
            (7, 0, "nm5", "ignored", "Eve"),
        ],
    )


def test_reads_requests_from_json_lines(spark, tmp_path):
    body = json.dumps({"nconst": "nm1", "primaryName": "Ada"})
    request = {
        "request_id": 1,
        "route": "/name_basics",
        "upsert_param": False,
        "body": body,
    }
    (tmp_path / "person_requests.jsonl").write_text(json.dumps(request))
    assert_rows(
        writes.request_receipts(spark, str(tmp_path)),
        [(1, "accepted", False, 1, "nm1")],
    )


def test_serial_ids_are_stable_across_reruns(spark, awkward_dir, target):
    first_run_rows = as_tuples(
        history.append_with_serial_ids(spark, awkward_dir, target)
    )
    assert_rows(
        history.append_with_serial_ids(spark, awkward_dir, target), first_run_rows
    )


def test_synthetic_people_match_expected_distributions(spark):
    count = 20_000
    people = sorted(
        as_tuples(synthetic.synthetic_people(spark, count, offset=9_999_998))
    )
    assert [person[:2] for person in people[:3]] == [
        (0, "nm9999998"),
        (1, "nm9999999"),
        (2, "nm0000000"),
    ]

    def approx_count(fraction: float):
        return pytest.approx(
            fraction * count, abs=5 * math.sqrt(count * fraction * (1 - fraction))
        )

    _, _, names, birth_years, death_years = zip(*people)
    word_counts = Counter(word for name in names for word in name.split(" "))
    assert list(word_counts.values()) == [approx_count(0.1)] * 20
    assert death_years.count(None) == approx_count(0.75)
    assert set(birth_years) == set(range(1850, 2011))
    assert mean(birth_years) == pytest.approx(1930, abs=5 * 46.5 / math.sqrt(count))
    assert set(death_years) == {None, *range(1900, 2025)}
    assert all(
        birth <= death for birth, death in zip(birth_years, death_years) if death
    )


def test_synthetic_people_are_deterministic_for_a_seed(spark, small_dir, set_options):
    people = as_tuples(synthetic.generate_people(spark, small_dir))
    assert [(len(people),)] == query_catalog(
        small_dir, "SELECT count(*) FROM name_feed"
    )
    assert people != as_tuples(synthetic.generate_people(spark, small_dir, seed=1))
    set_options({"spark.sql.leafNodeDefaultParallelism": "3"})
    assert_rows(synthetic.generate_people(spark, small_dir), people)


def test_identity_resolution_requires_evidence_beyond_matching_names(spark, tmp_path):
    # Each ID is the expected surviving ID, optionally followed by a letter suffix.
    people = [
        ("nm10", "Zoë Ann-Kruse", "1970", None, None, "tt1"),
        ("nm10a", "ZOE  ANN KRUSE", "1970"),
        ("nm10b", "Zoe Ann Kruze", "1970"),
        ("nm11", "Zoe Ann Kruse", "1931"),
        ("nm20", "Omar Vance", None, None, None, "tt1,tt2"),
        ("nm20a", "Omar Vance", "1960", None, None, "tt2"),
        ("nm21", "Omar Vance", None, None, None, "tt3"),
        *[
            (f"nm3{n}", "Lee Common", year)
            for n, year in enumerate(["1950", "1950", "1951"])
        ],
        ("nm40", "Lee Common", "1952", "2001"),
        ("nm40a", "Lee Common", "1952", "2001"),
        ("nm50", "Ivy Conflict", "1940", "1999"),
        ("nm51", "Ivy Conflict", "1940", "2005"),
        ("nm60", "Max Bridge", "1901", None, None, "tt1"),
        ("nm61", "Max Bridge", None, None, None, "tt1,tt2"),
        ("nm62", "Max Bridge", "1988", None, None, "tt2"),
        ("nm70", None, "1970", None, None, "tt1"),
        ("nm71", None, "1970", None, None, "tt1"),
        ("nm80", "Uma Service", "1999"),
        ("nm12", "Zoe Ann Kruse", "1850"),
        ("nm90", "Maria Anders", "1970"),
        ("nm91", "Mari Sanders", "1970"),
        ("nm92", "Bo Li", "1930"),
        ("nm93", "Bo Lu", "1930"),
        ("nm94", "Al Wu", "1930", "1999"),
        ("nm94a", "Al Wuu", "1930", "1999"),
    ]
    data_dir = write_inputs(
        tmp_path,
        title_feed=with_line_numbers(("tt1",), ("tt2",), ("tt3",)),
        name_feed=with_line_numbers(*people),
        person_requests=with_line_numbers(batch(True, ("nm00", "Uma Servise", 1999))),
    )
    resolved_df = identities.resolve_person_identities(spark, data_dir)
    expected = [(person[0], person[0][:4], "feed") for person in people]
    expected.append(("nm00", "nm80", "service"))
    assert_rows(resolved_df.select("nconst", "surviving_nconst", "source"), expected)


def test_identity_resolution_matches_misspellings_without_false_positives(
    spark, tmp_path
):
    rng = random.Random(8)
    mutations = [
        str.upper,
        lambda name: f" {name.replace(' ', ' - ')}\u3000",
        lambda name: name[:3] + name[4:],
        lambda name: name[:8] + "q" + name[8:],
        lambda name: name[:-1] + "é",
    ]
    people, expected = [], []
    for index in range(300):
        name = " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(2)
        )
        nconst = f"nm{index:03d}"
        year = rng.randrange(1950, 1955)
        people += [(nconst, name, str(year)), (f"{nconst}x", name, str(year + 30))]
        expected += [(nconst, nconst), (f"{nconst}x", f"{nconst}x")]
        for suffix, mutate in zip("ab", rng.sample(mutations, index % 3)):
            people.append((nconst + suffix, mutate(name), str(year)))
            expected.append((nconst + suffix, nconst))
    data_dir = write_inputs(tmp_path, name_feed=with_line_numbers(*people))
    resolved_df = identities.resolve_person_identities(spark, data_dir)
    assert_rows(resolved_df.select("nconst", "surviving_nconst"), expected)
