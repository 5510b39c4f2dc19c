"""Tests for writing WARC files and auditing replicas, using synthetic pages and corruption."""

from __future__ import annotations

import gzip
import random
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest

from reelkeep.llm.fixity import (
    MerkleTree,
    audit_replicas,
    compare_trees,
    find_mismatched_leaves,
)
from reelkeep.llm.warc import scan_warc, write_warc
from reelkeep.workspace import create_report_df
from tests.support import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, file string"
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
EDGE_CASE_PAGES = [
    (
        1,
        "https://a.example/é x\r\nContent-Length: 1",
        "<p>é\r\n\r\nWARC/1.1\r\n</p>",
        "extra",
    ),
    (2, None, None, None),
    (3, "", "", None),
    (4, "https://b.example/", random.Random(0).randbytes(200_000).hex(), None),
    *[(5, "https://c.example/", "twice", None)] * 2,
    (None, "https://d.example/", "no id", None),
]


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_and_scan_is_independent_of_split_size(
    spark, target, compress
):
    target = f"{target} 100%"
    pages_df = create_report_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
    index = sorted(write_warc(pages_df, target, NOON, compress).collect())
    assert [row.page_id for row in index] == [1, 2, 3, 4, 5]
    for row, (_, _, html, _) in zip(index, EDGE_CASE_PAGES):
        raw_bytes = Path(target, row.file).read_bytes()[row.offset :][: row.length]
        record = gzip.decompress(raw_bytes) if compress else raw_bytes
        assert record.partition(b"\r\n\r\n")[2] == f"{html or ''}\r\n\r\n".encode()

    corrupt_record = index[3]
    with Path(target, corrupt_record.file).open("r+b") as file:
        file.seek(corrupt_record.offset + corrupt_record.length // 2)
        file.write(b"damage")
    expected = [(*row[1:], row != corrupt_record) for row in index]
    for split_bytes in (10**9, 100, corrupt_record.offset or corrupt_record.length):
        spans_df = scan_warc(spark, target, split_bytes)
        assert_rows(spans_df.select("file", "offset", "length", "is_sound"), expected)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Return a directory of four 100-record files, the records per file, and its Merkle tree."""
    base_dir = tmp_path_factory.mktemp("archive")
    rng = random.Random(1)
    pages = [
        (n, f"https://e.example/{n}", rng.randbytes(3000).hex(), None)
        for n in range(400)
    ]
    index_df = write_warc(
        create_report_df(spark, pages, PAGES_SCHEMA).repartition(4),
        f"{base_dir}/warc",
        NOON,
    )
    records = sorted(index_df.collect(), key=lambda row: (row.file, row.offset))
    file_names = sorted({row.file for row in records})
    MerkleTree.build(spark, f"{base_dir}/warc", f"{base_dir}/tree")
    records_by_file = [
        [row for row in records if row.file == name] for name in file_names
    ]
    return (
        base_dir / "warc",
        records_by_file,
        MerkleTree.load(spark, f"{base_dir}/tree"),
    )


def test_locates_bit_flip_by_traversing_one_branch(spark, archive, target):
    primary_dir, records_by_file, tree = archive
    shutil.copytree(primary_dir, target)
    assert compare_trees(tree, MerkleTree.build(spark, target)).isEmpty()

    record = records_by_file[2][50]
    content = bytearray(Path(target, record.file).read_bytes())
    content[record.offset] ^= 1
    Path(target, record.file).write_bytes(content)
    corrupt_tree = MerkleTree.build(spark, target)
    assert corrupt_tree.root() != tree.root()
    assert all(
        0 < leaves_df.count() < 25
        for leaves_df in find_mismatched_leaves(tree, corrupt_tree)
    )
    identifiers = f"<urn:page:{record.page_id}>", f"https://e.example/{record.page_id}"
    assert_rows(
        compare_trees(corrupt_tree, tree),
        [(*record[1:], *identifiers, "damaged", "sound")],
    )


def test_detects_truncation_emptied_files_and_shifted_records(spark, archive, target):
    primary_dir, (truncated, emptied, shifted, _), tree = archive
    shutil.copytree(primary_dir, target)

    def delete_byte_range(file_name: str, start: int, end: int) -> None:
        content = Path(target, file_name).read_bytes()
        Path(target, file_name).write_bytes(content[:start] + content[end:])

    delete_byte_range(truncated[0].file, truncated[-2].offset + 9, 10**9)
    delete_byte_range(emptied[0].file, 0, 10**9)
    delete_byte_range(shifted[0].file, shifted[-2].offset, shifted[-1].offset)
    states = dict.fromkeys([truncated[-1], *emptied], "absent")
    states |= {truncated[-2]: "damaged", shifted[-2]: "sound", shifted[-1]: "moved"}
    diff_df = compare_trees(tree, MerkleTree.build(spark, target))
    expected = [(row.file, row.offset, "sound", state) for row, state in states.items()]
    assert_rows(
        diff_df.select("file", "offset", "primary_state", "copy_state"), expected
    )


def test_empty_replicas_match(spark, target, tmp_path_factory):
    assert write_warc(create_report_df(spark, [], PAGES_SCHEMA), target, NOON).isEmpty()
    assert audit_replicas(
        spark, target, str(tmp_path_factory.mktemp("nothing"))
    ).isEmpty()
