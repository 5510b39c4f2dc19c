"""Tests for reading and writing TSV feeds."""

from __future__ import annotations

import gzip

import pytest

from reelkeep.sources.inputs import FEEDS, read_input
from reelkeep.sources.tsv import FeedHeaderError, read_tsv, stage_tsv
from tests.support import as_tuples, assert_rows

CREW_FEED = FEEDS["crew_feed"]


def test_maps_columns_by_name_and_tolerates_ragged_rows(spark, tmp_path):
    path = tmp_path / "crew.tsv"
    lines = [
        "\ufeffwriters\tnote\ttconst",
        "nm1\tx\ttt1\textra",
        "",
        "nm2",
        "\t\t",
        " \\N \t\t#tt3",
    ]
    path.write_bytes("\r\n".join(lines).encode())
    assert_rows(
        read_tsv(spark, str(path), CREW_FEED),
        [
            (1, "tt1", None, "nm1"),
            (2, None, None, "nm2"),
            (3, None, None, None),
            (4, "#tt3", None, " \\N "),
        ],
    )


def test_parses_quoted_fields(spark, tmp_path):
    cases = {
        '"Pilot" cut': "Pilot cut",
        '"say ""hi"""': 'say "hi"',
        '"a"b"c""': 'ab"c""',
        '"never closed': '"never closed',
        '"only doubled""': '"only doubled""',
        'not "leading"': 'not "leading"',
        '""': None,
        '"': '"',
        '"' + 'x""' * 70_000 + '"': 'x"' * 70_000,
    }
    path = tmp_path / "crew.tsv"
    path.write_text("\n".join(["tconst", *cases]))
    assert_rows(
        read_tsv(spark, str(path), CREW_FEED).select("line_no", "tconst"),
        enumerate(cases.values(), 1),
    )


def test_line_numbers_are_sequential_across_splits_files_and_layouts(
    spark, tmp_path, set_options
):
    set_options({"spark.sql.files.maxPartitionBytes": "2000"})
    feed_dir = tmp_path / "new delivery"
    feed_dir.mkdir()
    (feed_dir / "a.tsv").write_text(
        "tconst\twriters\n" + "".join(f"{n}\tw\n" for n in range(1, 3001))
    )
    (feed_dir / "b.tsv.gz").write_bytes(
        gzip.compress(b"writers\ttconst\nw\t3001\nw\t3002\n")
    )
    (feed_dir / "c.tsv").write_text("")
    assert_rows(
        read_tsv(spark, str(feed_dir), CREW_FEED),
        [(n, str(n), None, "w") for n in range(1, 3003)],
    )


@pytest.mark.parametrize("lacking", ["titleId", "ordering", "title"])
def test_rejects_header_missing_required_column(spark, tmp_path, lacking):
    (tmp_path / "good.tsv").write_text("titleId\tordering\ttitle\n")
    columns = [name for name in ("titleId", "ordering", "title") if name != lacking]
    (tmp_path / "bad.tsv").write_text("\t".join([*columns, lacking.upper()]))
    with pytest.raises(FeedHeaderError, match=f"bad.tsv lacks {lacking}"):
        read_tsv(spark, str(tmp_path), FEEDS["aka_feed"])


def test_staging_round_trip_preserves_all_characters(spark, awkward_dir, target):
    df = read_input(spark, awkward_dir, "aka_feed")
    feed = FEEDS["aka_feed"]
    stage_tsv(df, target, feed)
    expected = [
        tuple(None if field == "" else field for field in row) for row in as_tuples(df)
    ]
    assert_rows(read_tsv(spark, target, feed, staged=True), expected)


def test_rejects_invalid_line_number(spark, tmp_path):
    (tmp_path / "crew.tsv").write_text("line_no\ttconst\n1\ttt1\nsecond\ttt2\n")
    with pytest.raises(Exception, match="without a readable line_no is in .*crew.tsv"):
        read_tsv(spark, str(tmp_path), CREW_FEED).collect()


def test_reused_feed_reads_source_file_only_once(spark, tmp_path):
    path = tmp_path / CREW_FEED.file_name
    path.write_text("tconst\tdirectors\twriters\ntt1\tnm1\tnm2\n")
    df = read_input(spark, str(tmp_path), CREW_FEED.name, reused=True)
    path.write_text("tconst\tdirectors\twriters\ntt7\tnm8\tnm9\n")
    assert_rows(df, [(1, "tt1", "nm1", "nm2")])
