"""Tests that spaced-seed matching finds exactly the same overlaps as brute-force alignment."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from reelkeep.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    mark_contaminated,
)
from reelkeep.operators import joins
from reelkeep.workspace import create_report_df
from tests.llm.support import EDGE_CASE_ROWS, texts_by_id, documents, generate_text
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(13, 2), OverlapRule(8, 0)])
def test_at_least_one_seed_matches_under_any_allowed_substitutions(rule):
    seeds = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in rule.masks
        for start in range(rule.window - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(rule.window), rule.substitutions):
        assert any(seed.isdisjoint(substituted_positions) for seed in seeds)


def alignments(text: list[str], item: list[str]):
    for start in range(-len(item), len(text)):
        matches = [
            0 <= start + i < len(text) and text[start + i] == w
            for i, w in enumerate(item)
        ]
        max_matches = max(
            sum(matches[offset : offset + 15]) for offset in range(len(item))
        )
        if len(item) >= 6 and max_matches >= min(12, len(item)):
            yield start


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_overlaps_match_brute_force(spark_as_if_large, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    items = [
        generate_text(size, size).split() for size in (5, 6, 11, 12, 14, 15, 30, 45)
    ]
    texts = []
    for i in range(160):
        excerpt = rng.choice(items)[
            rng.choice([0, 0, 2]) : rng.choice([None, None, -3])
        ]
        edited = [word if rng.random() > i % 4 / 10 else "other" for word in excerpt]
        padding = [
            generate_text(1000 + i, rng.choice([0, 1, 20])).split() for _ in range(2)
        ]
        texts.append(padding[0] + edited + padding[1])
    expected = [
        (doc_id, item_id, start)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for start in alignments(text, item)
    ]
    assert 40 < len(expected) < 120
    overlaps_df = find_overlaps(
        documents(spark_as_if_large, enumerate(map(" ".join, texts))),
        create_report_df(
            spark_as_if_large, enumerate(map(" ".join, items)), ITEMS_SCHEMA
        ),
    )
    assert_rows(overlaps_df.select("doc_id", "item_id", "item_start"), expected)


def test_handles_edge_cases_and_contamination_at_end_of_long_document(spark):
    item = generate_text(77, 20)
    items = [
        (8, item),
        (8, item),
        (9, item),
        (3, None),
        (4, ""),
        (None, generate_text(78, 20)),
    ]
    contaminated_rows = [
        (1, f"{generate_text(5, 50_000)} {item.upper().replace(' ', ', ')}"),
        (2, generate_text(78, 20)),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    benchmark_df = create_report_df(spark, items, ITEMS_SCHEMA)
    trailing_overlaps = [(1, item_id, 50_000, 50_000, 50_020) for item_id in (8, 9)]
    assert_rows(
        find_overlaps(docs_df, benchmark_df), [*trailing_overlaps, (2, None, 0, 0, 20)]
    )
    expected_clean = [
        (doc_id, False, 0, 0, None) for doc_id in texts_by_id(EDGE_CASE_ROWS)
    ]
    expected_contaminated = [(1, True, 2, 20, 8), (2, True, 1, 20, None)]
    assert_rows(
        mark_contaminated(docs_df, benchmark_df), expected_clean + expected_contaminated
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id"), [(doc_id,) for doc_id in texts_by_id(EDGE_CASE_ROWS)]
    )


def test_empty_inputs_have_no_overlaps(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        drop_contaminated(
            documents(spark, rows), create_report_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert mark_contaminated(
        documents(spark, []), create_report_df(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()
