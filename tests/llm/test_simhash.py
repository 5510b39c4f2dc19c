"""Tests for SimHash fingerprinting and clustering against a brute-force reference."""

from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from reelkeep.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from reelkeep.workspace import create_report_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    generate_text,
    split_into_words,
)
from tests.support import assert_rows


def reference_simhash(text: str) -> int:
    words = split_into_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def grouped(fingerprints: dict[int, int], distance: int) -> list[tuple[int, int, int]]:
    rows, unvisited = [], set(fingerprints)
    while unvisited:
        component = [min(unvisited)]
        unvisited -= set(component)
        for doc_id in component:
            value = fingerprints[doc_id]
            neighbors = {
                n
                for n in unvisited
                if (fingerprints[n] ^ value).bit_count() <= distance
            }
            unvisited -= neighbors
            component += neighbors
            rows.append((doc_id, value - (value >> 63 << 64), component[0]))
    return rows


@pytest.mark.parametrize(("distance", "tile_size"), [(4, 1024), (4, 3), (1, 1024)])
def test_fingerprint_groups_match_brute_force(spark_as_if_large, distance, tile_size):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for i in range(700):
        flipped_bits = rng.sample(
            range(64 if i % 2 else 30), rng.randrange(distance + 4)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    expected = grouped(dict(enumerate(reversed(fingerprints))), distance)
    rows = [row[:2] for row in expected]
    df = create_report_df(spark_as_if_large, rows, "doc_id bigint, fingerprint bigint")
    assert_rows(group_fingerprints(df, distance, tile_size), expected)


def test_finds_and_drops_near_duplicates_including_edge_cases(spark):
    text = generate_text(1, 900)
    rows = [
        *EDGE_CASE_ROWS,
        (1, text),
        (2, text.upper()),
        (3, f"{text} more"),
        (4, "a b c d e"),
    ]
    expected = grouped(
        {n: reference_simhash(text) for n, text in texts_by_id(rows).items()}, 4
    )
    duplicates = {
        doc_id: group_id for doc_id, _, group_id in expected if doc_id != group_id
    }
    assert duplicates == {-6: -7, -5: -7, 2: 1, 3: 1}
    df = documents(spark, rows)
    assert_rows(find_near_duplicates(df), expected)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [(n,) for n in texts_by_id(rows) if n not in duplicates],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
