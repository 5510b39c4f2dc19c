"""Merge duplicate person ids across the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, struct, when

from reelkeep.catalog.addresses import row_key_columns
from reelkeep.catalog.loader import load_tables
from reelkeep.catalog.reading import require_namespace
from reelkeep.catalog.tables import PROVENANCE_SCHEMA, TABLES
from reelkeep.functions.text import NULL_MARKER, ascii_lower
from reelkeep.operators.frames import row_counts, union_all
from reelkeep.operators.joins import lookup_join, mark_matches
from reelkeep.people.requests import PEOPLE
from reelkeep.plans.loading.upkeep import verify_catalog
from reelkeep.sources.namespace import Namespace
from reelkeep.sources.tables import new_label
from reelkeep.workspace import materialize, run_concurrently

_RETIRED = "retired_nconst"
_SURVIVING = "surviving_nconst"
_LINKED_TABLES = [name for name, spec in TABLES.items() if PEOPLE.name in spec.parents]


def _validate_mapping(mapping: DataFrame, namespace: Namespace) -> None:
    active_ids = (
        namespace.keys(PEOPLE.name).subtract(mapping.select(_RETIRED)).toDF(_SURVIVING)
    )
    violations = {
        "an id is retired twice": mapping.groupBy(_RETIRED).count().where("count > 1"),
        "a surviving id is unknown or retired": mapping.join(
            active_ids, _SURVIVING, "left_anti"
        ),
    }
    if errors := [
        message for message, count in row_counts(violations).items() if count
    ]:
        raise ValueError(f"the mapping is refused: {' and '.join(errors)}")


def _remap_person_ids(
    namespace: Namespace, table_name: str, mapping: DataFrame
) -> DataFrame:
    """Remap a table's retired ids to surviving ids and report each affected row as moved or dropped."""
    table = namespace.table(table_name)
    key = list(TABLES[table_name].key)
    df = table.read(extra=PROVENANCE_SCHEMA)
    retired = mapping.withColumn("nconst", col(_RETIRED))
    unaffected = lookup_join(df, retired, "nconst", "left_anti")
    affected = lookup_join(df, retired, "nconst").select(
        "*", *row_key_columns(TABLES[table_name])
    )
    remapped = materialize(affected.withColumn("nconst", col(_SURVIVING)))

    new_keys = remapped.groupBy(key).agg(F.min(_RETIRED).alias(_RETIRED))
    available_keys = new_keys.join(
        unaffected.join(new_keys.select(key), key, "left_semi"), key, "left_anti"
    )
    flagged = materialize(mark_matches(remapped, available_keys, "moves"))
    table.replace(unaffected.unionByName(flagged.where("moves").select(*df.columns)))
    effect = when(col("moves"), "moved").otherwise("dropped").alias("effect")
    row_id_columns = ["table_name", "key_id", "key_ordering", "key_item"]
    return flagged.select(*row_id_columns, _RETIRED, _SURVIVING, effect)


def merge_people(spark: SparkSession, catalog_dir: str, mapping_path: str) -> DataFrame:
    """Merge person ids using a Parquet mapping of ``retired_nconst`` to ``surviving_nconst``.

    Each affected row is remapped to the surviving id, or dropped if the resulting key already
    exists or goes to a row with a smaller retired id. The result lists these rows. The person table
    is updated last so foreign keys stay valid throughout. Rerun to complete an interrupted merge.
    """
    namespace = require_namespace(spark, catalog_dir)
    mapping = spark.read.parquet(mapping_path).select(_RETIRED, _SURVIVING)
    _validate_mapping(mapping, namespace)
    table_names = [*_LINKED_TABLES, PEOPLE.name]
    namespace.create(table_names)
    effects = run_concurrently(
        spark,
        lambda name: _remap_person_ids(namespace, name, mapping),
        table_names,
        after=lambda name: _LINKED_TABLES if name == PEOPLE.name else (),
    )
    violations = verify_catalog(spark, catalog_dir, table_names).where(
        "orphaned_rows + repeated_keys > 0"
    )
    if invalid_tables := [row.table_name for row in violations.collect()]:
        raise RuntimeError(
            f"keys of {', '.join(invalid_tables)} are broken after the merge"
        )
    return union_all(effects.values())


def merge_duplicate_people(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate people by name, birth year and death year, keeping the smallest id.

    ASCII case and repeated spaces are ignored. The mapping is saved under the namespace's ``merges``.
    """
    namespace = load_tables(spark, data_dir, _LINKED_TABLES, target)
    is_eligible = col("birthyear").isNotNull() & (col("primaryname") != NULL_MARKER)
    normalized_name = regexp_replace(ascii_lower("primaryname"), " +", " ")
    identity = struct(normalized_name.alias("name"), "birthyear", "deathyear").alias(
        "identity"
    )
    people = namespace.read(PEOPLE.name).where(is_eligible).select(identity, "nconst")
    survivors = people.groupBy("identity").agg(F.min("nconst").alias(_SURVIVING))
    mapping = lookup_join(
        people.toDF("identity", _RETIRED), survivors, "identity"
    ).drop("identity")
    mapping_path = f"{namespace.location}/merges/{new_label()}"
    mapping.where(col(_RETIRED) != col(_SURVIVING)).write.parquet(mapping_path)
    return merge_people(spark, namespace.location, mapping_path)
