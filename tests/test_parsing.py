"""Parsing raw export strings into numbers and timestamps."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelpace.functions.parsing import (
    exact_int,
    readable_number,
    readable_time,
    truncated_int,
)
from tests import plain, sources


def apply_conversion(spark, conversion, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    return [row[0] for row in df.select(conversion(F.col("text"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integers_are_truncated_and_invalid_input_is_null(
    spark, settings_for_test, ansi
):
    settings_for_test({"spark.sql.ansi.enabled": ansi})
    expected = {
        "4.7": 4,
        "-4.7": -4,
        "01037": 1037,
        "\v+5\f": 5,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
        **dict.fromkeys(
            ["2147483648", "4,5", "1e3", ".5", "5.", "", "x", "\xa05", "٣", None]
        ),
    }
    assert apply_conversion(spark, truncated_int, expected) == list(expected.values())


def test_exact_int_returns_null_for_decimals_and_overflow(spark):
    assert apply_conversion(spark, exact_int, ["007", "7.0", "2147483648"]) == [
        7,
        None,
        None,
    ]


def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(spark):
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-02-29T23:59:59\n": datetime(2024, 2, 29, 23, 59, 59),
        "0024-01-02": datetime(24, 1, 2),
        **dict.fromkeys(
            ["2023-02-29", "2024-01-01 24:00:00", "2024-01-01 10:00:60", "0000-01-01"]
        ),
        **dict.fromkeys(
            ["2024", "2024-1-2", "2024-01-02 10:00", "2024-01-02 10:00:00Z", "now"]
        ),
    }
    assert apply_conversion(spark, readable_time, expected) == list(expected.values())


TIMESTAMP_LIKE_PATTERN = (
    r"[0-2][0-9]{3}-[01][0-9]-[0-3][0-9]([ T][0-2][0-9](:[0-6][0-9]){2})?"
)
NEAR_VALID_TEXT_STRATEGY = st.one_of(
    st.sampled_from(sources.EDGE_CASE_NUMBERS + sources.EDGE_CASE_TIMESTAMPS),
    st.text(" \t\n+-.,0123456789e", max_size=13),
    st.from_regex(TIMESTAMP_LIKE_PATTERN, fullmatch=True),
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(NEAR_VALID_TEXT_STRATEGY, min_size=100, max_size=200))
def test_conversions_match_python_reference(spark, texts):
    def parse_all_types(text):
        return F.struct(truncated_int(text), readable_number(text), readable_time(text))

    expected = [(plain.to_int(t), plain.to_number(t), plain.to_time(t)) for t in texts]
    assert [
        tuple(row) for row in apply_conversion(spark, parse_all_types, texts)
    ] == expected
