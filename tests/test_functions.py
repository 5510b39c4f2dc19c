"""Tests for column functions, using explicit cases and Python's parsers as a reference.

The malformed strings are synthetic.
"""

from __future__ import annotations

import json
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelkeep.functions import numbers, text, times
from reelkeep.functions import json as strict_json
from reelkeep.workspace import create_report_df
from tests.support import as_tuples

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_column_function(spark, function, values) -> dict:
    df = create_report_df(
        spark, [(value,) for value in values], "value string"
    ).coalesce(1)
    return dict(as_tuples(df.select("value", function(col("value")).alias("result"))))


def assert_function_results(spark, function, expected: dict) -> None:
    assert evaluate_column_function(spark, function, expected) == expected


def with_column_name(function):
    return lambda value: function("value")


def test_missing_values(spark):
    missing = dict.fromkeys(["", "\\N", "\x1f\\N\u3000", None])
    assert_function_results(
        spark, with_column_name(text.clean), {" a b\xa0": "a b", "\\n": "\\n"} | missing
    )
    assert_function_results(
        spark,
        with_column_name(text.clean_required),
        {" a ": "a", " ": "\\N", None: "\\N"},
    )
    assert_function_results(
        spark, with_column_name(text.verbatim_id), {" a ": " a ", None: ""}
    )
    assert_function_results(
        spark,
        with_column_name(text.flag),
        {" 1": True, "true": False, "01": False, None: False},
    )


@few_examples
@given(st.lists(st.text(", \t\n\x1c\x85\xa0\u200b \\Né𠮷", max_size=9), min_size=40))
def test_trimming_and_list_parsing_match_python(spark, values):
    def parse_list(value: str) -> list[str]:
        parts = [] if value.strip() == "\\N" else value.split(",")
        return list(filter(None, map(str.strip, parts)))

    assert_function_results(
        spark, text.trim, {value: value.strip() for value in values}
    )
    assert_function_results(
        spark,
        with_column_name(text.clean_required),
        {value: value.strip() or "\\N" for value in values},
    )
    expected_lists = {value: parse_list(value) for value in values}
    assert_function_results(
        spark, with_column_name(text.list_elements), expected_lists | {None: []}
    )


def test_case_folding(spark):
    assert_function_results(spark, text.ascii_lower, {"FuLL": "full", "ÉİX": "Éİx"})
    assert_function_results(
        spark,
        text.fold_spelling,
        {" Zoë  O'Brien-NÚÑEZ ": "zoe o brien nunez", "--": ""},
    )


def test_integer_parsing_requires_ascii_digits_and_64_bit_range(spark):
    valid = {"+5": 5, " 007\n": 7, "-0": 0, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    invalid = [None, "", "+", "1.0", "1e3", "1_000", "１２", "1 2", "\x001", str(2**63)]
    assert_function_results(spark, numbers.integer, valid | dict.fromkeys(invalid))


def test_tenths_rounds_exact_decimals_half_away_from_zero(spark):
    valid = {
        "7.25": "7.3",
        "-7.25": "-7.3",
        "7.349999999999999999": "7.3",
        "6.": "6.0",
        "+.5": "0.5",
        "25E-1": "2.5",
        "0e99": "0.0",
        "1e-999999999": "0.0",
        "99.95": "100.0",
        "-1e999": "-1e15",
    }
    invalid = dict.fromkeys(
        [None, ".", "7,5", "7.5f", "1d", "0x1p3", "NaN", "Infinity", "1e"]
    )
    rounded = {raw: Decimal(value) for raw, value in valid.items()}
    assert_function_results(spark, numbers.tenths, rounded | invalid)


def test_size_parsing(spark):
    valid = {
        "1.5MB": 1572864,
        " 2 kb ": 2048,
        "1.1KB": 1126,
        "2.5B": 2,
        "3.5B": 4,
        "2.5000001B": 3,
    }
    invalid = [
        None,
        "",
        "1PB",
        "123",
        "1.2.3MB",
        "-1KB",
        "1e3B",
        "1\u212aB",
        "8388608TB",
    ]
    assert_function_results(spark, numbers.size_bytes, valid | dict.fromkeys(invalid))


@few_examples
@given(
    st.lists(
        st.tuples(
            st.decimals(0, 8_000_000, places=4), st.sampled_from([*numbers.SIZE_UNITS])
        ),
        min_size=20,
    )
)
def test_size_parsing_matches_exact_arithmetic(spark, sizes):
    expected = {
        f"{n}{unit}": round(Fraction(n) * numbers.SIZE_UNITS[unit]) for n, unit in sizes
    }
    assert_function_results(spark, numbers.size_bytes, expected)


def test_timestamp_parsing(spark):
    valid = [
        "2025-03-01T10:00:00Z",
        "2025-03-01T23:30:00.1234567-06:00",
        "2024-02-29 00:10:00.5+23:59",
        "1969-12-31T23:59:58.5Z",
    ]
    invalid = [
        *(
            "2025-02-29T00:00:00",
            "2025-03-01",
            "2025-03-01T24:00:00",
            "2025-03-01T10:00:60",
        ),
        *("2025-03-01T10:00:00Z\n", "2025-03-01T10:00:00+0100", "0000-01-01T00:00:00"),
        *("soon", None),
    ]
    no_timezone = {"2025-03-01 10:00:00": datetime(2025, 3, 1, 10, tzinfo=UTC)}
    expected = {value: datetime.fromisoformat(value) for value in valid}
    assert_function_results(
        spark, times.parse_time, expected | no_timezone | dict.fromkeys(invalid)
    )


def test_epoch_seconds_truncate_toward_zero_and_dates_use_utc(spark):
    timestamps = ["2024-01-01T00:00:00.9Z", "1969-12-31T23:59:58.5Z"]
    seconds = evaluate_column_function(
        spark, lambda value: times.epoch_seconds(times.parse_time(value)), timestamps
    )
    dates = evaluate_column_function(
        spark, lambda value: times.utc_date(times.parse_time(value)), timestamps
    )
    assert [seconds[timestamp] for timestamp in timestamps] == [1704067200, -1]
    assert [dates[timestamp] for timestamp in timestamps] == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]


@few_examples
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"[]{},: ", '"a"', "1", "01", "NaN", "'a'"]), max_size=5
        ),
        min_size=80,
    )
)
def test_parse_json_accepts_only_a_single_strict_json_value(spark, token_lists):
    def is_strict_json(value: str) -> bool:
        try:
            json.loads(value)
        except ValueError:
            return False
        return not re.search("NaN", value)

    edge_cases = ["{} x", "{}]", "{},{}", "1,2]", ' {"a":1,"a":2}\n']
    values = ["".join(tokens) for tokens in token_lists] + edge_cases
    expected = {value: is_strict_json(value) for value in values}
    assert_function_results(
        spark,
        lambda value: strict_json.parse_json(value).isNotNull(),
        expected | {None: False},
    )


def test_typed_json_extraction(spark):
    def with_parsed_json(extract):
        return lambda value: extract(strict_json.parse_json(value))

    other_types = dict.fromkeys(["null", "true", "[1]", "{}"])
    assert_function_results(
        spark,
        with_parsed_json(strict_json.as_string),
        {'"\\u00e9 "': "é ", "5": None} | other_types,
    )
    assert_function_results(
        spark,
        with_parsed_json(strict_json.as_boolean),
        {"false": False, '"true"': None, "1": None},
    )
    assert_function_results(
        spark,
        with_parsed_json(strict_json.as_number),
        {"2": 2.0, '" 2.5e1"': 25.0, '"NaN"': None} | other_types,
    )
    valid_integers = {
        "1975": 1975,
        "1975.0": 1975,
        "2000.00": 2000,
        "-0.0": 0,
        "1e3": 1000,
        '" +7 "': 7,
    }
    invalid_integers = dict.fromkeys(
        ["1.5", "1e-44", '"1.0"', '""', "1e22", str(2**63)]
    )
    assert_function_results(
        spark,
        with_parsed_json(strict_json.as_whole),
        valid_integers | invalid_integers | other_types,
    )
