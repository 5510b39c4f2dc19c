"""Strict parsers for integers, decimals and byte sizes. Malformed input returns null.

Each parser matches a regex before casting. Spark's casts accept more than the feeds allow
(``7.5f``, ``0x1p3``, ``NaN``), and a failed cast is much slower than a failed match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    col,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    signum,
    try_element_at,
    upper,
    when,
)

from reelkeep.functions.text import SPACE_CLASS, null_if_empty

# Bytes per size unit.
SIZE_UNITS = {"B": 1, "KB": 1024, "MB": 1024**2, "GB": 1024**3, "TB": 1024**4}

_OPTIONAL_SPACE = f"[{SPACE_CLASS}]*+"
_DIGITS_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_INTEGER_PATTERN = rf"^{_OPTIONAL_SPACE}([+-]?[0-9]++){_OPTIONAL_SPACE}\z"
_DECIMAL_PATTERN = rf"^{_OPTIONAL_SPACE}([+-]?{_DIGITS_PATTERN}(?:[eE][+-]?[0-9]++)?){_OPTIONAL_SPACE}\z"
_SIZE_PATTERN = rf"(?i)^{_OPTIONAL_SPACE}({_DIGITS_PATTERN}){_OPTIONAL_SPACE}({'|'.join(SIZE_UNITS)}){_OPTIONAL_SPACE}\z"

_MAX_TENTHS = 1e15


def _extract_group(text: Column | str, pattern: str, group: int = 1) -> Column:
    return null_if_empty(regexp_extract(text, pattern, group))


def integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null on overflow."""
    return _extract_group(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_double(text: Column | str) -> Column:
    """Parse a decimal with an optional exponent as a double."""
    return _extract_group(text, _DECIMAL_PATTERN).try_cast("double")


def tenths(text: Column | str) -> Column:
    """Parse a decimal exactly and round it to one decimal place, half away from zero.

    Magnitudes too large for any column are clamped to 10^15 so that range checks still catch them.
    """
    approx_value = parse_double(text)
    decimal_text = (
        when(F.abs(approx_value) < 0.01, "0")
        .when(
            F.abs(approx_value) > _MAX_TENTHS,
            (signum(approx_value) * _MAX_TENTHS).cast("string"),
        )
        .otherwise(_extract_group(text, _DECIMAL_PATTERN))
    )
    return decimal_text.try_cast("decimal(18,1)")


def size_bytes(text: Column | str) -> Column:
    """Parse a size such as ``1.5MB`` into bytes, rounding half to even; null on bigint overflow."""
    units = map_from_arrays(lit(list(SIZE_UNITS)), lit(list(SIZE_UNITS.values())))
    factor = try_element_at(units, upper(_extract_group(text, _SIZE_PATTERN, 2))).cast(
        "decimal(13,0)"
    )
    amount = _extract_group(text, _SIZE_PATTERN).try_cast("decimal(37,18)")
    # Split the amount so both products fit a decimal exactly. The even part cannot affect
    # half-to-even rounding.
    remainder = (amount % 2).cast("decimal(19,18)")
    even_part = (amount - remainder).cast("decimal(19,0)")
    return (even_part * factor + bround(remainder * factor)).try_cast("bigint")


def widen_for_sum(number: Column | str) -> Column:
    """Widen a bigint to a decimal so sums cannot overflow. Cast the sum back with ``try_cast``."""
    return (col(number) if isinstance(number, str) else number).cast("decimal(28,0)")


def floor_divide(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))
