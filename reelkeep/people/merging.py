"""Merge write requests into a catalogue's person table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from reelkeep.catalog.tables import PROVENANCE_SCHEMA
from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import filter_by_keys
from reelkeep.people.requests import (
    PEOPLE,
    REJECTED_SCHEMA,
    accepted_writes,
    is_accepted,
    parse_requests,
    rejected_requests,
    write_precedence,
)
from reelkeep.sources.namespace import Namespace
from reelkeep.sources.tables import StoredTable
from reelkeep.workspace import materialize, materialize_with_metrics

_COLUMNS = [
    *PEOPLE.column_names,
    "last_request_id",
    "is_upsert",
    "item_pos",
    "created_at",
]


def _merged(existing: DataFrame, writes: DataFrame) -> DataFrame:
    last_request_id = col("request_id").alias("last_request_id")
    row = struct(*PEOPLE.value_names, last_request_id, "is_upsert", "item_pos")
    created_at = when(count("created_at") == count("*"), F.min("created_at"))
    return (
        union_all([existing.withColumnRenamed("last_request_id", "request_id"), writes])
        .groupBy("nconst")
        .agg(
            max_by(row, write_precedence()).alias("row"), created_at.alias("created_at")
        )
        .select("nconst", "row.*", "created_at")
    )


def merge_requests(
    namespace: Namespace, requests: DataFrame, small_batch: bool = False
) -> None:
    """Merge accepted requests into the person table and quarantine rejected ones.

    Each row records the write that set it, so replaying an older write cannot overwrite it. For
    people not loaded from a feed, ``created_at`` is the time their first request was received.

    Use ``small_batch`` for a few writes to a large table. Only the batch's keys are aggregated,
    and if no existing row changes, new rows are appended without rewriting any files.
    """
    table = namespace.table(PEOPLE.name)
    quarantine_path = f"{namespace.location}/quarantine/person_requests"
    parsed, metrics = materialize_with_metrics(
        parse_requests(requests), accepted=count_if(is_accepted()), all=count("*")
    )
    if metrics["accepted"] < metrics["all"]:
        quarantine = StoredTable(namespace.spark, quarantine_path, REJECTED_SCHEMA)
        quarantine.append_new(rejected_requests(parsed), ["request_id"])
    if not metrics["accepted"]:
        return

    existing = table.read(extra=PROVENANCE_SCHEMA).select(_COLUMNS)
    writes = accepted_writes(parsed, "received_at").withColumnRenamed(
        "received_at", "created_at"
    )
    if not small_batch:
        table.replace(_merged(existing, writes))
        return
    matched = materialize(filter_by_keys(existing, writes.select("nconst")))
    merged = materialize(_merged(matched, writes))
    if matched.subtract(merged).isEmpty():
        table.append(merged.join(matched, "nconst", "left_anti"))
    else:
        table.replace(existing.join(matched, "nconst", "left_anti").unionByName(merged))
