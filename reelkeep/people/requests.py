"""Parse, validate and apply single and batch write requests.

Each request is validated within its own row, so validation needs no shuffle and supports streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    coalesce,
    length,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from reelkeep.catalog.tables import ID_LENGTH, NAME_LENGTH, TABLES
from reelkeep.functions.json import (
    as_boolean,
    as_string,
    as_whole,
    is_present,
    build_object_schema,
    parse_json,
)
from reelkeep.functions.text import failed_checks, trim
from reelkeep.operators.frames import compute_once
from reelkeep.operators.keyed import last_per_key

PEOPLE = TABLES["name_basics"]

SINGLE_ROUTE = "/name_basics"
BATCH_ROUTE = "/name_basics/batch"
ACCEPTED = "accepted"

# Item field constraints: length bounds for trimmed strings and value ranges for optional years.
TEXT_LENGTHS = {"nconst": (2, ID_LENGTH), "primaryName": (1, NAME_LENGTH)}
YEAR_RANGES = {"birthYear": (0, 9999), "deathYear": (0, 9999)}

REJECTED_SCHEMA = (
    "request_id bigint, received_at timestamp, route string, reason string, "
    "bad_items array<struct<item_pos:int,bad_fields:string>>, body string"
)


def _parse_fields(members: Column) -> Column:
    return struct(
        *[trim(as_string(members[name])).alias(name) for name in TEXT_LENGTHS],
        *[as_whole(members[name]).alias(name) for name in YEAR_RANGES],
        *[is_present(members[name]).alias(f"has_{name}") for name in YEAR_RANGES],
    )


def _validate_fields(values: Column) -> Column:
    valid_values, failures = {}, {}
    for name, bounds in TEXT_LENGTHS.items():
        valid_values[name] = when(length(values[name]).between(*bounds), values[name])
        failures[name] = valid_values[name].isNull()
    for name, bounds in YEAR_RANGES.items():
        valid_values[name] = when(values[name].between(*bounds), values[name]).cast(
            "smallint"
        )
        failures[name] = valid_values[name].isNull() & values[f"has_{name}"]
    columns = [value.alias(name.lower()) for name, value in valid_values.items()]
    return struct(*columns, failed_checks(failures).alias("bad_fields"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``status``, ``is_upsert`` and the validated ``items`` to each request.

    ``status`` is the first match among unknown_route, malformed, bad_envelope, bad_item and
    accepted; one invalid item rejects the whole request. Each item holds its valid values and
    lists its invalid fields in ``bad_fields``. ``body`` is retained only for rejected requests.
    """
    is_single = F.col("route") == SINGLE_ROUTE
    is_batch = F.col("route") == BATCH_ROUTE
    # One schema covers both single and batch bodies, so each body is parsed only once.
    field_names = [*TEXT_LENGTHS, *YEAR_RANGES]
    document = F.col("_document")
    schema = build_object_schema(
        [*field_names, "upsert"], items=f"array<{build_object_schema(field_names)}>"
    )
    parsed = compute_once(requests, "_document", parse_json("body", schema))

    single_item_array = when(
        document.isNotNull(), array(document.dropFields("items", "upsert"))
    )
    raw_items = when(is_single, single_item_array).when(is_batch, document["items"])
    items = transform(transform(raw_items, _parse_fields), _validate_fields)
    parsed = compute_once(parsed, "items", items)

    batch_upsert = when(document["upsert"].isNull(), True).otherwise(
        as_boolean(document["upsert"])
    )
    is_upsert = when(is_batch, batch_upsert).otherwise(
        coalesce("upsert_param", lit(True))
    )
    status = (
        when(~is_single & ~is_batch, "unknown_route")
        .when(document.isNull(), "malformed")
        .when(F.col("items").isNull() | is_upsert.isNull(), "bad_envelope")
        .when(array_join("items.bad_fields", "") != "", "bad_item")
        .otherwise(ACCEPTED)
    )
    validated = parsed.withColumns({"status": status, "is_upsert": is_upsert})
    rejected_body = when(~is_accepted(), F.col("body"))
    return validated.withColumn("body", rejected_body).drop("_document")


def is_accepted() -> Column:
    """Check whether a parsed request is accepted."""
    return F.col("status") == ACCEPTED


def explode_request_items(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed requests into one row per item, with its ``item_pos`` and request status."""
    request_cols = ["request_id", "status", "is_upsert", *passthrough_cols]
    items = parsed.select(*request_cols, posexplode("items").alias("item_pos", "item"))
    return items.select(*request_cols, "item_pos", "item.*")


def accepted_writes(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the items of accepted requests as person rows with write mode and ordering columns."""
    items = explode_request_items(parsed.where(is_accepted()), *passthrough_cols)
    return items.select(
        *PEOPLE.column_names, "is_upsert", "request_id", "item_pos", *passthrough_cols
    )


def rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return the rejected requests with their rejection reason, invalid items and body."""
    item_errors = transform(
        "items",
        lambda item, position: struct(
            position.alias("item_pos"), item["bad_fields"].alias("bad_fields")
        ),
    )
    return parsed.where(~is_accepted()).select(
        "request_id",
        "received_at",
        "route",
        F.col("status").alias("reason"),
        F.filter(item_errors, lambda error: error["bad_fields"] != "").alias(
            "bad_items"
        ),
        "body",
    )


def write_precedence() -> Column:
    """Build a sort key whose maximum selects the result of applying a person's writes in order.

    The last upsert takes precedence, then the existing row (null ``is_upsert``), then the first
    insert. The selection is associative, so results can be merged with later writes at any time.
    """
    order_cols = [F.col("request_id"), F.col("item_pos")]
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    return struct(
        when(F.col("is_upsert"), 2).when(F.col("is_upsert").isNull(), 1).otherwise(0),
        *[
            when(F.col("is_upsert"), col).otherwise(bitwise_not(col))
            for col in order_cols
        ],
    )


def winning_writes(writes: DataFrame) -> DataFrame:
    """Return the highest-precedence write per person, equivalent to applying writes in order."""
    return last_per_key(writes, PEOPLE.key, write_precedence())
