"""Validate backup runs and parse the nested JSON manifests reported by the backup tool."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    flatten,
    get,
    lit,
    schema_of_variant,
    struct,
    try_element_at,
    when,
)

from reelkeep.backups.log import with_log_id
from reelkeep.functions.json import as_string, member, build_object_schema, parse_json
from reelkeep.functions.numbers import size_bytes
from reelkeep.functions.text import ascii_lower, failed_checks
from reelkeep.functions.times import from_epoch, parse_time
from reelkeep.operators.frames import any_of, compute_once

FULL, DIFFERENTIAL, INCREMENTAL = BACKUP_TYPES = ("full", "diff", "incr")

_MANIFEST_SCHEMA = "struct<backup:array<struct<backup:array<variant>>>>"
# JSON paths of the string fields in a manifest entry.
_TEXT_PATHS = {
    "label": "$.label",
    "stop": "$.timestamp.stop",
    "db_size": "$['database-backup-size']",
    "repo_size": "$.repo1['backup-set-size']",
    "wal_start": "$.wal.start",
    "wal_stop": "$.wal.stop",
}
_EPOCH_PATH = "$.timestamp['stop-epoch']"

# Marks log entries derived from a manifest rather than posted by an agent.
_DERIVED_NOTE = "sim"


def _run_failure_conditions() -> dict[str, Column]:
    is_known_type = ascii_lower("backup_type").isin(*BACKUP_TYPES)
    return {
        "failed": ~col("exit_code").eqNullSafe(0),
        "no_stanza": col("stanza").isNull(),
        "unknown_type": col("backup_type").isNull() | ~is_known_type,
    }


def is_valid_run() -> Column:
    """Return whether a run succeeded and has a stanza and a known backup type. Never null."""
    return ~any_of(_run_failure_conditions().values())


def filter_valid_runs(runs_df: DataFrame) -> DataFrame:
    """Keep valid backup runs and lowercase their ``backup_type``."""
    return runs_df.where(is_valid_run()).withColumn(
        "backup_type", ascii_lower("backup_type")
    )


def _select_manifest_entry(entry_lists: Column) -> Column:
    """Return the last entry of the first list, falling back to the last entry overall."""
    last_index = lit(-1)
    return coalesce(
        try_element_at(get(entry_lists, 0), last_index),
        try_element_at(flatten(array_compact(entry_lists)), last_index),
    )


def _stop_time(stop_text: Column, epoch: Column) -> Column:
    """Resolve the stop time from the stop string, the epoch or ``finished_at``, in that order.

    If the selected value cannot be parsed, return null instead of falling back to the next one.
    """
    epoch_type = schema_of_variant(epoch)
    seconds = epoch.try_cast("bigint")
    overflows_bigint = epoch_type.rlike(r"^DECIMAL\(\d+,0\)") & seconds.isNull()
    return (
        when(stop_text != "", parse_time(stop_text))
        .when(
            ((epoch_type == "BIGINT") & (seconds != 0)) | overflows_bigint,
            from_epoch(seconds),
        )
        .otherwise(col("finished_at"))
    )


def parse_manifests(runs_df: DataFrame) -> DataFrame:
    """Add ``has_entry`` and the label, time, sizes and WAL range from each run's manifest entry.

    Fields that are missing or have the wrong JSON type become null. No shuffle is required.
    """
    entry = col("_entry")
    text_fields = col("_texts")
    manifest = parse_json("manifest", _MANIFEST_SCHEMA, roots=("", "[0]"))
    parsed_df = compute_once(runs_df, "_lists", manifest["backup"]["backup"])
    parsed_df = compute_once(parsed_df, "_entry", _select_manifest_entry(col("_lists")))
    text_cols = [
        as_string(member(entry, path)).alias(name) for name, path in _TEXT_PATHS.items()
    ]
    return compute_once(parsed_df, "_texts", struct(*text_cols)).select(
        *runs_df.columns,
        entry.try_cast(build_object_schema(["label"])).isNotNull().alias("has_entry"),
        *[text_fields[name].alias(name) for name in ("label", "wal_start", "wal_stop")],
        _stop_time(text_fields["stop"], member(entry, _EPOCH_PATH)).alias("logged_at"),
        size_bytes(text_fields["repo_size"]).alias("repo_size_bytes"),
        size_bytes(text_fields["db_size"]).alias("db_backup_bytes"),
    )


def add_log_entry_columns(runs_df: DataFrame) -> DataFrame:
    """Add log entry columns to every run, with ``reasons`` for runs that cannot be logged."""
    failure_conditions = _run_failure_conditions() | {
        "no_node": col("node").isNull(),
        "no_dbname": col("dbname").isNull(),
        "no_manifest_entry": ~col("has_entry"),
        "unreadable_time": col("logged_at").isNull(),
    }
    return with_log_id(parse_manifests(runs_df)).withColumns(
        {
            "duration_sec": lit(None).cast("double"),
            "notes": lit(_DERIVED_NOTE),
            "reasons": failed_checks(failure_conditions),
        }
    )
