"""Tests for substring deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reelkeep.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    generate_text,
    split_into_words,
)
from tests.support import assert_rows


def brute_force(rows, size: int):
    doc_words = {
        doc_id: tuple(split_into_words(text))
        for doc_id, text in texts_by_id(rows).items()
    }

    def get_windows(words: tuple) -> list[tuple]:
        return [words[start : start + size] for start in range(len(words) - size + 1)]

    counts = Counter(
        window for words in doc_words.values() for window in get_windows(words)
    )
    for doc_id, words in doc_words.items():
        starts = [
            start
            for start, window in enumerate(get_windows(words))
            if counts[window] > 1
        ]
        removed_indices = {start + offset for start in starts for offset in range(size)}
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), " ".join(remaining_words)


def test_handles_excerpts_near_duplicates_periodic_text_and_edge_cases(
    spark_as_if_large,
):
    rng = random.Random(5)
    source_words = generate_text(1, 4000).split()
    texts = [
        "a " * 35,
        "b " * 36,
        "c d " * 18,
        "e f g " * 500,
        f"{generate_text(2, 35)} x {generate_text(2, 35)}",
    ]
    for i in range(120):
        start = rng.randrange(len(source_words))
        excerpt = "\n".join(source_words[start : start + rng.choice([34, 35, 36, 90])])
        texts.append(f"{generate_text(100 + i, i % 3 * 9)} {excerpt}")
    for i in range(150):
        edited_words = generate_text(4, 60).split()
        edited_words[rng.randrange(60)] = f"edit{i}"
        texts.append(" ".join(edited_words))
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    result_df = remove_repeated_passages(
        documents(spark_as_if_large, rows), shard_bytes=20_000
    )
    assert_rows(result_df.drop("removed"), brute_force(rows, 35))


@pytest.mark.parametrize("size", [1, 11])
def test_removes_random_repeats_with_two_word_vocabulary(spark, size):
    rng = random.Random(size)
    rows = [(n, " ".join(rng.choices("ab", k=n)) + f" end{n}") for n in range(60)]
    result_df = remove_repeated_passages(documents(spark, rows), size)
    assert_rows(result_df.drop("removed"), brute_force(rows, size))


def test_reports_removed_word_spans(spark):
    rows = [(1, "a b c x a b c"), (2, "a b c"), (3, "a B c")]
    actual = sorted(remove_repeated_passages(documents(spark, rows), 3).collect())
    assert [list(map(tuple, row.removed)) for row in actual] == [
        [(0, 3), (4, 7)],
        [(0, 3)],
        [],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
