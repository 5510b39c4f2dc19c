"""Strict JSON parsing using Spark's variant type.

``from_json`` coerces numbers to strings and cannot distinguish a missing field from a null one.
Validation needs both distinctions, so fields remain variants until their type has been checked.
A missing field is SQL null; a JSON null is a variant of type ``VOID``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from reelkeep.functions.numbers import integer, parse_double


def build_object_schema(variant_fields: Iterable[str], **nested_schemas: str) -> str:
    """Build a struct DDL string from variant field names and explicitly typed nested fields."""
    fields = dict.fromkeys(variant_fields, "variant") | nested_schemas
    return f"struct<{','.join(f'`{name}`:{data_type}' for name, data_type in fields.items())}>"


def parse_json(
    text: Column | str, schema: str = "variant", roots: Iterable[str] = ("",)
) -> Column:
    """Parse strict JSON into a ``schema`` of structs, arrays and variants, or null if malformed.

    Any part that does not match its schema becomes null. ``roots`` lists paths to try in order.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is parsed as ``[text, hash of text]``: the sentinel hash is recovered only if the entire
    text was consumed.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))

    def unwrap(pair: Column) -> Column:
        candidates = [try_variant_get(pair, f"$[0]{root}", schema) for root in roots]
        return when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel, coalesce(*candidates)
        )

    return transform(array(try_parse_json(wrapped_json)), unwrap)[0]


def member(value: Column, path: str) -> Column:
    """Return the variant at a JSON path, or null if the path does not exist."""
    return try_variant_get(value, path, "variant")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_whole(value: Column) -> Column:
    """Convert a whole number or an integer string to a bigint."""
    variant_type = schema_of_variant(value)
    number = value.try_cast("double")
    return (
        when(variant_type.isin("BIGINT", "VOID"), value.try_cast("bigint"))
        .when(
            variant_type == "DOUBLE", when(number % 1 == 0, number.try_cast("bigint"))
        )
        .otherwise(integer(value.cast("string")))
    )


def as_number(value: Column) -> Column:
    """Convert a number or a decimal string to a double."""
    return when(
        schema_of_variant(value) == "DOUBLE", value.try_cast("double")
    ).otherwise(parse_double(value.cast("string")))


def is_present(value: Column) -> Column:
    """Return whether a field is present and not a JSON null."""
    return value.isNotNull() & ~is_variant_null(value)
