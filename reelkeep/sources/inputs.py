"""Readers for a data directory's raw inputs: seven feeds, feed updates and five event tables.

Each input is stored as ``<name>.parquet``. Feeds may instead be TSV under their standard file name,
and event tables may be JSON Lines in ``<name>.jsonl``. Each path can be a file or a directory.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelkeep.session import configure
from reelkeep.sources.files import Files
from reelkeep.sources.tsv import read_tsv
from reelkeep.specs import FeedSpec
from reelkeep.workspace import run_concurrently

# File names and column headers used by the upstream feed providers.
FEEDS = {
    feed.name: feed
    for feed in (
        FeedSpec(
            "title_feed",
            "title.basics.tsv",
            (
                "tconst",
                "titleType",
                "primaryTitle",
                "originalTitle",
                "isAdult",
                "startYear",
                "endYear",
                "runtimeMinutes",
                "genres",
            ),
            optional=("genres",),
        ),
        FeedSpec(
            "name_feed",
            "name.basics.tsv",
            (
                "nconst",
                "primaryName",
                "birthYear",
                "deathYear",
                "primaryProfession",
                "knownForTitles",
            ),
            optional=("primaryProfession", "knownForTitles"),
        ),
        FeedSpec(
            "aka_feed",
            "title.akas.tsv",
            (
                "titleId",
                "ordering",
                "title",
                "region",
                "language",
                "types",
                "attributes",
                "isOriginalTitle",
            ),
            optional=("region", "language", "types", "attributes", "isOriginalTitle"),
        ),
        FeedSpec(
            "crew_feed",
            "title.crew.tsv",
            ("tconst", "directors", "writers"),
            optional=("directors", "writers"),
        ),
        FeedSpec(
            "episode_feed",
            "title.episode.tsv",
            ("tconst", "parentTconst", "seasonNumber", "episodeNumber"),
            optional=("seasonNumber", "episodeNumber"),
        ),
        FeedSpec(
            "principal_feed",
            "title.principals.tsv",
            ("tconst", "ordering", "nconst", "category", "job", "characters"),
            optional=("job", "characters"),
        ),
        FeedSpec(
            "rating_feed", "title.ratings.tsv", ("tconst", "averageRating", "numVotes")
        ),
    )
}

_ALL_FIELDS = dict.fromkeys(field for feed in FEEDS.values() for field in feed.fields)

SCHEMAS = {name: feed.schema for name, feed in FEEDS.items()} | {
    "feed_updates": (
        "line_no bigint, delivered_at timestamp, feed_name string, "
        + ", ".join(f"{field} string" for field in _ALL_FIELDS)
    ),
    "person_requests": (
        "request_id bigint, received_at timestamp, sent_at timestamp, client_id bigint, "
        "route string, upsert_param boolean, body string"
    ),
    "person_changes": (
        "lsn bigint, committed_at timestamp, received_at timestamp, op string, nconst string, "
        "primaryname string, birthyear smallint, deathyear smallint"
    ),
    "backup_runs": (
        "run_id bigint, started_at timestamp, finished_at timestamp, node string, stanza string, "
        "dbname string, backup_type string, exit_code int, manifest string"
    ),
    "backup_posts": "post_id bigint, received_at timestamp, body string",
    "backup_log": "entry_no bigint, entry string",
}

_JSON_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}

# Spark cannot split a Parquet row group, so having few files can limit parallelism. Repartitioning
# helps within these (min, max) bytes per task. JSON documents cost far more CPU than plain rows.
_ROW_REPARTITION_THRESHOLDS = (256 * 1024, 4 * 1024**2)
_DOCUMENT_REPARTITION_THRESHOLDS = (96 * 1024, 128 * 1024**2)
_DOCUMENT_INPUTS = ("person_requests", "backup_runs", "backup_posts", "backup_log")


class Source(NamedTuple):
    """An input's format (parquet, tsv or json), glob pattern and currently matching paths."""

    format: str
    pattern: str
    paths: list[str]


def find_input(spark: SparkSession, data_dir: str, name: str) -> Source | None:
    """Locate an input's files, or return None if there are none."""
    text_patterns = (
        {"tsv": f"{FEEDS[name].file_name}*"}
        if name in FEEDS
        else {"json": f"{name}.jsonl*"}
    )
    # The braces make the path a glob, which a streaming source needs to read a single file.
    for file_format, file_pattern in {
        "parquet": f"{name}.{{parquet}}",
        **text_patterns,
    }.items():
        pattern = f"{data_dir}/{file_pattern}"
        if paths := Files(spark).glob(pattern):
            return Source(file_format, pattern, paths)
    return None


def require_input(spark: SparkSession, data_dir: str, name: str) -> Source:
    """Locate an input's files, raising FileNotFoundError if there are none."""
    if source := find_input(spark, data_dir, name):
        return source
    raise FileNotFoundError(
        f"{data_dir} holds no {name}, neither as Parquet nor as text"
    )


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = True,
    reused: bool = False,
) -> DataFrame:
    """Read one input with its declared schema.

    Parquet inputs with too few files to use all cores are repartitioned, unless they are large.
    Pass ``spread=False`` to skip this shuffle when per-row work is cheap.
    Pass ``reused=True`` to parse a TSV feed only once when several jobs use it.
    """
    source = require_input(configure(spark), data_dir, name)
    if source.format == "tsv":
        return read_tsv(spark, source.paths, FEEDS[name], reused=reused)
    reader = spark.read.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if source.format == "json":
        return reader.options(**_JSON_OPTIONS).json(source.paths)
    df = reader.parquet(*source.paths)
    return _repartition_if_needed(df, source, name) if spread else df


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Stream an input's existing and newly arriving Parquet or JSON files."""
    source = require_input(configure(spark), data_dir, name)
    if source.format == "tsv":
        raise ValueError(
            f"{name} is tab-separated text, which must be read file by file"
        )
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, **options
    )
    if source.format == "json":
        return reader.options(**_JSON_OPTIONS).json(source.pattern)
    return _repartition_if_needed(reader.parquet(source.pattern), source, name)


def _repartition_if_needed(df: DataFrame, source: Source, name: str) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_count, total_bytes = Files(df.sparkSession).usage(source.paths[0])
    min_bytes, max_bytes = (
        _DOCUMENT_REPARTITION_THRESHOLDS
        if name in _DOCUMENT_INPUTS
        else _ROW_REPARTITION_THRESHOLDS
    )
    num_partitions = min(parallelism, total_bytes // min_bytes)
    if file_count < num_partitions and total_bytes < num_partitions * max_bytes:
        return df.repartition(num_partitions, df.columns[0])
    return df


def read_feeds(
    spark: SparkSession, data_dir: str, names: Iterable[str] = FEEDS
) -> dict[str, DataFrame]:
    """Read the named feeds concurrently, defaulting to all seven."""
    return run_concurrently(
        spark, lambda name: read_input(spark, data_dir, name), dict.fromkeys(names)
    )
