"""Extract a table's input rows from a feed and validate them against database-style constraints."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from reelkeep.functions.text import failed_checks, list_elements
from reelkeep.operators.frames import any_of, compute_once
from reelkeep.operators.joins import lookup_join, mark_candidates, mark_matches
from reelkeep.specs import ForeignKey, TableSpec
from reelkeep.workspace import materialize

# Returns the distinct keys of a parent table, given its name.
ParentKeys = Callable[[str], DataFrame]

ORPHANED = "orphaned"
INVALID = "invalid"
DUPLICATE = "duplicate"
ELIGIBLE = "eligible"

# Minimum and maximum value of each numeric column type.
TYPE_RANGES = {
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "decimal(3,1)": (-99.9, 99.9),
}


def extract_input_rows(
    feed_df: DataFrame, spec: TableSpec, carried: Sequence[str] = ()
) -> DataFrame:
    """Parse a feed into a table's cleaned input rows, with ``line_no`` and ``element_pos``.

    Numeric columns keep a wide type until they are range-checked. ``carried`` columns pass through.
    """
    if spec.list_field is None:
        columns = [
            column.parse(column.name).alias(column.name) for column in spec.columns
        ]
        return feed_df.select(
            "line_no", lit(0).alias("element_pos"), *columns, *carried
        )
    *scalar_columns, element_column = spec.columns
    parsed_df = feed_df.select(
        "line_no",
        spec.list_field,
        *[column.parse(column.name).alias(column.name) for column in scalar_columns],
        *carried,
    )
    elements = posexplode(list_elements(spec.list_field)).alias(
        "element_pos", element_column.name
    )
    return parsed_df.select("*", elements).select(
        "line_no", "element_pos", *spec.column_names, *carried
    )


def cast_to_stored_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast numeric columns to their storage types. Out-of-range values become null."""
    numeric_columns = [column for column in spec.columns if column.type in TYPE_RANGES]
    return df.withColumns(
        {c.name: col(c.name).try_cast(c.type) for c in numeric_columns}
    )


def constraint_violations(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Return a violation predicate per applicable column constraint, keyed by ``rule:column``."""
    checks = {}
    for column in spec.columns:
        name = column.name
        # Skip null checks that cannot fail, since they would still prevent column pruning.
        if not column.nullable and df.schema[name].nullable:
            checks[f"not_null:{name}"] = f"{name} IS NULL"
        if column.max_length is not None:
            checks[f"length:{name}"] = f"length({name}) > {column.max_length}"
        if column.type in TYPE_RANGES:
            low, high = TYPE_RANGES[column.type]
            checks[f"range:{name}"] = f"{name} < {low} OR {name} > {high}"
    return {constraint: expr(condition) for constraint, condition in checks.items()}


def violates_any_constraint(df: DataFrame, spec: TableSpec) -> Column:
    """Return a non-null predicate that is true if a row violates any column constraint."""
    return coalesce(any_of(constraint_violations(df, spec).values()), lit(False))


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that satisfy all column constraints, cast to their storage types."""
    checked_df = compute_once(df, "_broken", violates_any_constraint(df, spec))
    return cast_to_stored_types(checked_df.where(~col("_broken")).drop("_broken"), spec)


def _has_null(columns: tuple[str, ...]) -> Column:
    return any_of(col(name).isNull() for name in columns)


def _mark_parent_matches(
    df: DataFrame, spec: TableSpec, parent_keys: ParentKeys
) -> tuple[DataFrame, dict[ForeignKey, Column]]:
    match_flags = {}
    for i, fk in enumerate(spec.foreign_keys):
        df = mark_matches(df, parent_keys(fk.parent).toDF(*fk.columns), f"_parent{i}")
        match_flags[fk] = col(f"_parent{i}")
    return df, match_flags


def drop_orphans(df: DataFrame, spec: TableSpec, parent_keys: ParentKeys) -> DataFrame:
    """Return the rows that satisfy all foreign key constraints."""
    columns = df.columns
    for fk in spec.foreign_keys:
        parent_keys_df = parent_keys(fk.parent).toDF(*fk.columns)
        if fk.unless_null:
            marked_df = mark_matches(df, parent_keys_df, "_found")
            df = marked_df.where(col("_found") | _has_null(fk.columns)).drop("_found")
        else:
            df = lookup_join(df, parent_keys_df, fk.columns, "left_semi")
    return df.select(*columns)


def _is_orphan(match_flags: dict[ForeignKey, Column]) -> Column:
    return any_of(
        ~has_parent & ~_has_null(fk.columns) if fk.unless_null else ~has_parent
        for fk, has_parent in match_flags.items()
    )


def find_orphans(df: DataFrame, spec: TableSpec, parent_keys: ParentKeys) -> DataFrame:
    """Return the rows that have a foreign key with no matching parent row."""
    marked_df, match_flags = _mark_parent_matches(df, spec, parent_keys)
    return marked_df.where(_is_orphan(match_flags)).select(*df.columns)


def _with_reasons(df: DataFrame, spec: TableSpec) -> DataFrame:
    return compute_once(df, "reasons", failed_checks(constraint_violations(df, spec)))


def _with_outcome(df: DataFrame, spec: TableSpec, parent_keys: ParentKeys) -> DataFrame:
    marked_df, match_flags = _mark_parent_matches(df, spec, parent_keys)
    is_invalid = col("reasons") != ""
    outcome = (
        when(_is_orphan(match_flags), ORPHANED)
        .when(is_invalid, INVALID)
        .otherwise(ELIGIBLE)
    )
    return marked_df.select(*df.columns, outcome.alias("outcome"))


def classify_rows(
    input_df: DataFrame, spec: TableSpec, parent_keys: ParentKeys
) -> DataFrame:
    """Add each row's ``outcome`` and its column constraint violations as ``reasons``.

    In order of precedence, the outcome is orphaned, invalid or eligible for key deduplication.
    """
    return _with_outcome(_with_reasons(input_df, spec), spec, parent_keys)


def summarize_invalid_rows(
    input_df: DataFrame, spec: TableSpec, parent_keys: ParentKeys
) -> DataFrame:
    """Return one row with total (``offered``) and ``invalid`` counts and the ``first`` invalid row.

    Valid rows are aggregated into one group, so only the rest need a lookup in the parent tables.
    """
    fk_columns = dict.fromkeys(name for fk in spec.foreign_keys for name in fk.columns)
    fks_if_invalid = [
        when(col("reasons") != "", col(name)).alias(name) for name in fk_columns
    ]
    grouped_df = (
        _with_reasons(input_df, spec)
        .groupBy("reasons", *fks_if_invalid)
        .agg(F.count("*").alias("_rows"), F.min("line_no").alias("line_no"))
    )
    is_invalid = col("outcome") == INVALID
    return _with_outcome(grouped_df, spec, parent_keys).agg(
        zeroifnull(F.sum("_rows")).alias("offered"),
        zeroifnull(F.sum(when(is_invalid, col("_rows")))).alias("invalid"),
        F.min(when(is_invalid, struct("line_no", "reasons"))).alias("first"),
    )


def summarize_integrity(
    table_df: DataFrame, spec: TableSpec, parent_keys: ParentKeys
) -> DataFrame:
    """Return one row with a stored table's total, orphaned, invalid and duplicate row counts."""
    marked_df, match_flags = _mark_parent_matches(table_df, spec, parent_keys)
    metrics = {
        "stored_rows": F.count("*"),
        "orphaned_rows": count_if(_is_orphan(match_flags)),
        "invalid_rows": count_if(violates_any_constraint(table_df, spec)),
        "repeated_keys": F.count("*") - 1,
    }
    key_counts_df = marked_df.groupBy(*spec.key).agg(
        *[count.alias(name) for name, count in metrics.items()]
    )
    return key_counts_df.agg(*[zeroifnull(F.sum(name)).alias(name) for name in metrics])


def feed_order_key() -> Column:
    """Return the sort key for input rows: line number, then position in the line's list."""
    return struct("line_no", "element_pos")


def repeated_keys(input_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each duplicate key with the position of its first occurrence as ``first_place``."""
    # Without a list field, line_no determines the order, and a numeric min avoids a sort.
    first_by_line = struct(
        F.min("line_no").alias("line_no"), lit(0).alias("element_pos")
    )
    first_position = F.min(feed_order_key()) if spec.list_field else first_by_line
    key_counts_df = input_df.groupBy(*spec.key).agg(
        F.count("*").alias("_rows"), first_position.alias("first_place")
    )
    return key_counts_df.where(col("_rows") > 1).drop("_rows")


def violations(
    input_df: DataFrame, spec: TableSpec, parent_keys: ParentKeys
) -> DataFrame:
    """Return one row per input row and violated constraint, checking constraints independently.

    ``rule_name`` is not_null, length, range, foreign_key or primary_key. As in SQL, a key that
    contains a null violates neither of the last two.

    Duplicate keys and missing parents are found first, using only the key columns. Full rows are
    then shuffled only if they may match one of those keys or if they violate a column constraint.
    """
    checks = constraint_violations(input_df, spec)
    duplicate_keys_df = materialize(repeated_keys(input_df, spec))
    missing_keys = {}
    for fk in spec.foreign_keys:
        child_keys_df = input_df.select(*fk.columns).distinct()
        parent_keys_df = parent_keys(fk.parent).toDF(*fk.columns)
        missing_keys[fk] = materialize(
            child_keys_df.join(parent_keys_df, list(fk.columns), "left_anti")
        )

    marked_df = input_df
    candidate_flags = [violates_any_constraint(input_df, spec)]
    for i, keys_df in enumerate(
        [duplicate_keys_df.select(*spec.key), *missing_keys.values()]
    ):
        marked_df = mark_candidates(marked_df, keys_df, f"_doubt{i}")
        candidate_flags.append(col(f"_doubt{i}"))
    marked_df = marked_df.where(any_of(candidate_flags))
    for i, (fk, keys_df) in enumerate(missing_keys.items()):
        marked_df = mark_matches(marked_df, keys_df, f"_missing{i}")
        checks[f"foreign_key:{','.join(fk.columns)}"] = col(f"_missing{i}")
    marked_df = lookup_join(marked_df, duplicate_keys_df, spec.key, "left")
    checks[f"primary_key:{','.join(spec.key)}"] = feed_order_key() > col("first_place")

    failed_names = concat_ws(
        " ", *[when(failed, name) for name, failed in checks.items()]
    )
    exploded_df = marked_df.withColumn(
        "_check", explode(regexp_extract_all(failed_names, lit(r"\S+"), 0))
    )
    return exploded_df.select(
        substring_index("_check", ":", 1).alias("rule_name"),
        substring_index("_check", ":", -1).alias("column_name"),
        *input_df.columns,
    )
