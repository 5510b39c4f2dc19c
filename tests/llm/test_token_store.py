"""Tests for minimal perfect hashing and token store round trips."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from reelkeep.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from reelkeep.llm.queries import default_tokenizer
from reelkeep.llm.storage import create_file
from reelkeep.llm.token_store import TokenStore, write_token_store
from reelkeep.workspace import create_report_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    encode_token_ids,
    generate_text,
)
from tests.support import assert_rows


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 50, 100_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count) * 977 - count
    slots = compute_slots(keys, find_pilots(keys)[compute_buckets(keys, count)], count)
    assert np.array_equal(np.sort(slots), np.arange(count))


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([4, 5, 4]))


def test_round_trip_preserves_order_and_supports_key_lookup(spark_as_if_large, target):
    spark = spark_as_if_large
    target = f"{target} 100%"
    rows = EDGE_CASE_ROWS + [
        (n * 37 % 1009, generate_text(n, n % 20)) for n in range(300)
    ]
    write_token_store(
        documents(spark, rows), default_tokenizer(), 2, target, keys_per_part=25
    )
    expected, all_tokens = [], []
    for doc_id, text in texts_by_id(rows).items():
        ids = [*encode_token_ids(text), 2]
        expected.append(
            (doc_id, len(all_tokens), len(ids), np.array(ids, "<u4").tobytes())
        )
        all_tokens += ids

    shards = sorted(Path(target, "shards").iterdir())
    assert len(shards) == 3
    assert (
        np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
        == all_tokens
    )
    store = TokenStore.open(target)
    assert_rows(store.fetch(store.keys(spark)), expected)
    assert all(
        store.get(doc_id).astype("<u4").tobytes() == ids for doc_id, *_, ids in expected
    )
    assert all(store.get(missing_id) is None for missing_id in range(2000, 2200))
    keys_df = create_report_df(spark, [(-7,), (-7,), (None,), (2000,)], "doc_id int")
    assert_rows(store.fetch(keys_df), expected[:1])
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), default_tokenizer(), 2, target)


def test_empty_input_creates_empty_store(spark):
    store = write_token_store(documents(spark, []), default_tokenizer(), 2)
    assert store.fetch(store.keys(spark)).isEmpty()
    assert store.get(1) is None


def test_failed_write_leaves_no_files_and_retry_overwrites(tmp_path):
    path = tmp_path / "shard.bin"
    with pytest.raises(OSError, match="lost"), create_file(str(path)) as file:
        file.write(b"half")
        raise OSError("the executor is lost")
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        with create_file(str(path)) as file:
            file.write(b"whole")
    assert [output_path.read_bytes() for output_path in tmp_path.iterdir()] == [
        b"whole"
    ]
