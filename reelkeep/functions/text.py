"""Text cleaning helpers for whitespace, missing values, flags and comma-separated lists."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

# Represents a missing value in feeds and in non-nullable text columns.
NULL_MARKER = "\\N"

# Unicode whitespace plus U+001C to U+001F, as literal characters and as a regex class body.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE_CLASS = r"\p{Z}\t-\r\x1c-\x1f\x85"

_LIST_ELEMENT_PATTERN = f"[^,{SPACE_CLASS}](?:[^,]*[^,{SPACE_CLASS}])?"

# Maps accented Latin letters to their base letters using Unicode NFD decomposition.
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def trim(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's built-in ``trim`` strips only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def _has_printable_ascii_ends(field: str) -> Column:
    """Return whether a field starts and ends with printable ASCII. Much cheaper than trimming."""
    return expr(
        f"`{field}` BETWEEN '!' AND '~' AND substr(`{field}`, -1) BETWEEN '!' AND '~'"
    )


def clean(field: str) -> Column:
    """Trim a field, returning null if the result is empty or ``NULL_MARKER``."""
    return nullif(clean_required(field), lit(NULL_MARKER))


def clean_required(field: str) -> Column:
    """Trim a field, replacing null and empty values with ``NULL_MARKER``."""
    already_trimmed = when(_has_printable_ascii_ends(field), col(field))
    return coalesce(already_trimmed, null_if_empty(trim(field)), lit(NULL_MARKER))


def verbatim_id(field: str) -> Column:
    """Return the raw, untrimmed id, replacing null with an empty string."""
    return coalesce(field, lit(""))


def flag(field: str) -> Column:
    """Parse a boolean flag that is true only for ``1``. Never null."""
    return clean_required(field) == "1"


def list_elements(field: str) -> Column:
    """Split a comma-separated field into trimmed, non-empty elements, keeping duplicates.

    A missing value returns an empty array.
    """
    return regexp_extract_all(
        coalesce(clean(field), lit("")), lit(_LIST_ELEMENT_PATTERN), 0
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_spelling(text: Column | str) -> Column:
    """Normalise text to lowercase, single-spaced words without accents or punctuation."""
    unaccented = translate(
        lower(text), "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    return F.trim(regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))


def failed_checks(checks: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true failure conditions, or ``''`` if none."""
    return concat_ws(",", *[when(failed, name) for name, failed in checks.items()])
