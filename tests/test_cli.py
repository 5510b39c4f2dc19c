"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from reelkeep import cli


def test_job_runs_and_saves_result(spark, small_dir, target, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["top_titles_by_genre", small_dir, "--places", "2", "--save", target])
    assert {row.chart_rank for row in spark.read.parquet(target).collect()} == {1, 2}


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
