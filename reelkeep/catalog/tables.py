"""Schemas, constraints and keys of the 13 catalogue tables, in dependency order."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from reelkeep.functions.numbers import integer, tenths
from reelkeep.functions.text import clean, clean_required, flag, verbatim_id
from reelkeep.specs import ColumnSpec, ForeignKey, TableSpec

ID_LENGTH = 20
NAME_LENGTH = 512


def _id_column(name: str) -> ColumnSpec:
    return ColumnSpec(name, verbatim_id, max_length=ID_LENGTH)


def _text_column(name: str, max_length: int | None = None) -> ColumnSpec:
    return ColumnSpec(name, clean_required, max_length=max_length)


def _optional_text_column(name: str, max_length: int | None = None) -> ColumnSpec:
    return ColumnSpec(name, clean, max_length=max_length, nullable=True)


def _optional_number_column(name: str, type_name: str) -> ColumnSpec:
    return ColumnSpec(name, integer, type_name, nullable=True)


def _rating_or_zero(field: str) -> Column:
    return coalesce(tenths(field), lit(Decimal("0.0")))


def _integer_or_zero(field: str) -> Column:
    return coalesce(integer(field), lit(0))


_ORDERING = ColumnSpec("ordering", integer, "int")
_TITLE_FK = ForeignKey(("tconst",), "title_basics")
_PERSON_FK = ForeignKey(("nconst",), "name_basics")
_AKA_FK = ForeignKey(("titleid", "ordering"), "akas")

_SPECS = (
    TableSpec(
        "title_basics",
        "title_feed",
        (
            _id_column("tconst"),
            _text_column("titletype", 64),
            _text_column("primarytitle"),
            _text_column("originaltitle"),
            ColumnSpec("isadult", flag, "boolean"),
            _optional_number_column("startyear", "smallint"),
            _optional_number_column("endyear", "smallint"),
            _optional_number_column("runtimeminutes", "int"),
        ),
        key=("tconst",),
    ),
    TableSpec(
        "basics_genres",
        "title_feed",
        (_id_column("tconst"), _text_column("primarytitle"), _text_column("genre", 64)),
        key=("tconst", "genre"),
        foreign_keys=(_TITLE_FK,),
        list_field="genres",
    ),
    TableSpec(
        "name_basics",
        "name_feed",
        (
            _id_column("nconst"),
            _text_column("primaryname", NAME_LENGTH),
            _optional_number_column("birthyear", "smallint"),
            _optional_number_column("deathyear", "smallint"),
        ),
        key=("nconst",),
    ),
    TableSpec(
        "name_professions",
        "name_feed",
        (_id_column("nconst"), _text_column("profession", 64)),
        key=("nconst", "profession"),
        foreign_keys=(_PERSON_FK,),
        list_field="primaryprofession",
    ),
    TableSpec(
        "name_known_for",
        "name_feed",
        (_id_column("nconst"), _id_column("tconst")),
        key=("nconst", "tconst"),
        foreign_keys=(_PERSON_FK, _TITLE_FK),
        list_field="knownfortitles",
    ),
    TableSpec(
        "akas",
        "aka_feed",
        (
            _id_column("titleid"),
            _ORDERING,
            _text_column("title"),
            _optional_text_column("region", 64),
            ColumnSpec("isoriginaltitle", flag, "boolean"),
        ),
        key=("titleid", "ordering"),
        foreign_keys=(ForeignKey(("titleid",), "title_basics"),),
    ),
    TableSpec(
        "aka_types",
        "aka_feed",
        (_id_column("titleid"), _ORDERING, _text_column("type")),
        key=("titleid", "ordering", "type"),
        foreign_keys=(_AKA_FK,),
        list_field="types",
    ),
    TableSpec(
        "aka_attributes",
        "aka_feed",
        (_id_column("titleid"), _ORDERING, _text_column("attribute")),
        key=("titleid", "ordering", "attribute"),
        foreign_keys=(_AKA_FK,),
        list_field="attributes",
    ),
    TableSpec(
        "crew_directors",
        "crew_feed",
        (_id_column("tconst"), _id_column("nconst")),
        key=("tconst", "nconst"),
        foreign_keys=(_PERSON_FK, _TITLE_FK),
        list_field="directors",
    ),
    TableSpec(
        "crew_writers",
        "crew_feed",
        (_id_column("tconst"), _id_column("nconst")),
        key=("tconst", "nconst"),
        foreign_keys=(_PERSON_FK, _TITLE_FK),
        list_field="writers",
    ),
    TableSpec(
        "episodes",
        "episode_feed",
        (
            _id_column("tconst"),
            ColumnSpec("parenttconst", clean, max_length=ID_LENGTH),
            _optional_number_column("seasonnumber", "int"),
            _optional_number_column("episodenumber", "int"),
        ),
        key=("tconst",),
        foreign_keys=(
            ForeignKey(("parenttconst",), "title_basics", unless_null=True),
            _TITLE_FK,
        ),
    ),
    TableSpec(
        "principals",
        "principal_feed",
        (
            _id_column("tconst"),
            _ORDERING,
            _id_column("nconst"),
            _text_column("category", 64),
            _optional_text_column("job", 512),
            _optional_text_column("characters"),
        ),
        key=("tconst", "ordering"),
        # Join on part of the primary key last, so that grouping by key reuses that shuffle.
        foreign_keys=(_PERSON_FK, _TITLE_FK),
    ),
    TableSpec(
        "ratings",
        "rating_feed",
        (
            _id_column("tconst"),
            ColumnSpec("averagerating", _rating_or_zero, "decimal(3,1)"),
            ColumnSpec("numvotes", _integer_or_zero, "int"),
        ),
        key=("tconst",),
        foreign_keys=(_TITLE_FK,),
    ),
)

TABLES = {spec.name: spec for spec in _SPECS}

# Row-level provenance columns. Data files may contain these in addition to the table's own
# columns, and jobs that rewrite a table preserve them.
PROVENANCE_SCHEMA = (
    "line_no bigint, delivered_at timestamp, last_request_id bigint, is_upsert boolean, "
    "item_pos int, created_at timestamp"
)

PARENT_TABLES = [
    name for name in TABLES if any(name in spec.parents for spec in _SPECS)
]


def get_tables_for_feeds(feeds: Iterable[str]) -> list[str]:
    """Return the tables populated by the given feeds, in dependency order."""
    feed_names = set(feeds)
    return [name for name, spec in TABLES.items() if spec.feed in feed_names]


def with_ancestors(tables: Iterable[str]) -> list[str]:
    """Return the given tables and their transitive foreign key parents, in dependency order."""
    required_tables = set(tables)
    for spec in reversed(_SPECS):
        if spec.name in required_tables:
            required_tables.update(spec.parents)
    return [name for name in TABLES if name in required_tables]
