"""Tests for deduplicating three-line windows, keeping the first occurrence."""

from __future__ import annotations

import random
import re

import pytest

from reelkeep.llm.line_dedup import dedupe_lines, drop_repeated_lines
from tests.llm.support import EDGE_CASE_ROWS, texts_by_id, documents
from tests.support import assert_rows


def brute_force_line_dedup(texts: dict[int, str], window_size: int):
    seen = set()
    for doc_id, text in texts.items():
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(
            *(nonblank_indices[offset:] for offset in range(window_size))
        ):
            if (window := tuple(lines[i] for i in indices)) in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        yield doc_id, len(lines), len(removed_indices), "\n".join(remaining_lines)


@pytest.mark.parametrize("size", [1, 3])
def test_line_dedup_matches_brute_force(spark_as_if_large, size):
    rng = random.Random(2)
    lines = ["", " ", "a", "A", "a ", "b", "ab", "c", "d", "é"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(16)))) for n in range(150)]
    rows.append((150, "\n".join(str(n % 15_000) for n in range(40_000))))
    deduped_df = dedupe_lines(documents(spark_as_if_large, rows), size)
    assert_rows(
        deduped_df.drop("removed"), brute_force_line_dedup(texts_by_id(rows), size)
    )


def test_merges_overlapping_windows_into_spans_without_python_udfs(spark, capsys):
    rows = [(2, "x\na\nb\n\nc\nd\ny\nb\nc\nd"), (1, "a\nb\nc\nd")]
    deduped_df = dedupe_lines(documents(spark, rows))
    first, second = sorted(deduped_df.collect())
    assert (first.removed, first.text) == ([], "a\nb\nc\nd")
    assert (list(map(tuple, second.removed)), second.text) == (
        [(1, 6), (7, 10)],
        "x\ny",
    )
    deduped_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_preserves_edge_case_rows_and_drops_fully_duplicated_document(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *[(1, "a\nb\nc\n")] * 2, (2, "a\nb\nc\n")]
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = texts_by_id(EDGE_CASE_ROWS) | {-7: None, 1: "a\nb\nc\n"}
    assert_rows(
        deduped_df.select("doc_id", "text", "row"),
        [(*row, "extra") for row in expected.items()],
    )
    assert_rows(
        dedupe_lines(docs_df).where("doc_id = -7").drop("removed"), [(-7, 0, 0, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(documents(spark, [])).isEmpty()
