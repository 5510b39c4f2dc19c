"""Jobs that validate, acknowledge, merge and audit write service requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, sha2, size, struct, to_json, when

from reelkeep.catalog.loader import load_tables
from reelkeep.catalog.reading import open_catalog
from reelkeep.operators.frames import union_all
from reelkeep.operators.joins import lookup_join
from reelkeep.operators.keyed import last_per_key
from reelkeep.operators.ordered import WindowAggregate, OrderedGroups
from reelkeep.people.merging import merge_requests
from reelkeep.people.requests import (
    PEOPLE,
    SINGLE_ROUTE,
    accepted_writes,
    is_accepted,
    parse_requests,
    explode_request_items,
)
from reelkeep.sources.inputs import read_input
from reelkeep.workspace import materialize


def _read_parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(read_input(spark, data_dir, "person_requests"))


def request_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt or a rejection reason for each request."""
    is_single = col("route") == SINGLE_ROUTE
    return _read_parsed_requests(spark, data_dir).select(
        "request_id",
        "status",
        when(is_accepted(), col("is_upsert")).alias("is_upsert"),
        when(is_accepted(), size("items")).cast("bigint").alias("item_count"),
        when(is_accepted() & is_single, get("items", 0)["nconst"]).alias("nconst"),
    )


def validate_request_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every request item with its valid values and the fields that failed validation."""
    return explode_request_items(_read_parsed_requests(spark, data_dir)).select(
        "request_id",
        "item_pos",
        *PEOPLE.column_names,
        "bad_fields",
        is_accepted().alias("request_accepted"),
    )


def apply_person_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the person table, merge the accepted requests into it, and return the result.

    Each request specifies insert or upsert. Replays are idempotent, however late they arrive.
    """
    namespace = load_tables(spark, data_dir, [PEOPLE.name], target)
    merge_requests(namespace, read_input(spark, data_dir, "person_requests"))
    return namespace.table(PEOPLE.name).read(extra="last_request_id bigint")


def request_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each accepted item's effect on the table: inserted, ignored, unchanged or updated.

    A person's state before an item is their latest upsert, or their first row if there is none.
    Both are running aggregates, so no history has to be replayed.
    """
    people = open_catalog(spark, data_dir).read(PEOPLE.name)
    # Rows from the initial load have a null request_id, so they sort first.
    order_columns = ["request_id", "item_pos"]
    events = materialize(
        union_all([people, accepted_writes(_read_parsed_requests(spark, data_dir))])
    )

    values = struct(*PEOPLE.value_names)
    event = struct(*order_columns, values.alias("values"))
    history = OrderedGroups.of(events, PEOPLE.key, order_columns).fold(
        first_row=WindowAggregate("min", event),
        last_upsert=WindowAggregate("max", when(col("is_upsert"), event)),
    )
    previous = coalesce("last_upsert", "first_row")["values"]
    effect = (
        when(previous.isNull(), "inserted")
        .when(~col("is_upsert"), "ignored")
        .when(previous == values, "unchanged")
        .otherwise("updated")
    )
    return history.rows.where(col("request_id").isNotNull()).select(
        *order_columns,
        "nconst",
        effect.alias("effect"),
        previous["primaryname"].alias("previous_name"),
    )


def stale_request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the retried upserts that overwrote a newer write, with the values that were lost.

    A retry is an exact duplicate of an earlier request from the same client. The service cannot
    detect retries, so it reapplies the stale values over any intervening writes. A retry that
    overwrites values older than its own repairs the row and is not listed.
    """
    content_hash = sha2(
        to_json(struct("client_id", "route", "upsert_param", "body")), 256
    )
    requests = read_input(spark, data_dir, "person_requests").withColumn(
        "content", content_hash
    )
    upserts = materialize(
        parse_requests(requests).where(is_accepted() & col("is_upsert"))
    )

    request_hashes = upserts.where(col("client_id").isNotNull()).select(
        "request_id", "content"
    )
    originals = request_hashes.groupBy("content").agg(
        F.min("request_id").alias("original_request_id")
    )
    request_to_original = lookup_join(request_hashes, originals, "content").drop(
        "content"
    )

    values = struct(*PEOPLE.value_names)
    original_id = col("original_request_id")
    writes = last_per_key(
        accepted_writes(upserts), ["nconst", "request_id"], "item_pos"
    )
    enriched_writes = lookup_join(writes, request_to_original, "request_id", "left")
    first_sent = coalesce(original_id, "request_id").alias("first_sent")
    history = OrderedGroups.of(enriched_writes, PEOPLE.key, ["request_id"]).fold(
        previous=WindowAggregate(
            "max", struct("request_id", first_sent, values.alias("values"))
        )
    )
    is_stale_retry = (col("previous.values") != values) & (
        col("previous.first_sent") > original_id
    )
    return history.rows.where(is_stale_retry).select(
        "request_id",
        "nconst",
        original_id,
        col("previous.request_id").alias("overwritten_request_id"),
        "previous.values.*",
    )
