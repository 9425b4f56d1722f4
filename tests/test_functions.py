"""Example-based and property-based tests for column expressions."""

import math
import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hooplake.functions.numbers import band_start, log_gamma, parse_count, parse_dollars
from hooplake.functions.text import blank_to_null, fold_name, strip_marker
from hooplake.functions.times import (
    clock_to_minutes,
    clock_to_seconds,
    parse_long_date,
    years_between,
)
from tests.support import make_df, settings


def _apply_to_values(spark, function, values, type_name="STRING") -> dict:
    df = make_df(spark, [(value,) for value in values], f"value {type_name}")
    return dict(df.repartition(1).select("value", function(F.col("value"))).collect())


def _expect_nulls(*inputs) -> dict:
    return dict.fromkeys([None, "", *inputs])


PARSER_CASES = {
    parse_count: {
        "12": 12,
        " 7 ": 7,
        "12.7": 12,
        "-3.9": -3,
        "1e1": 10,
        "+.5": 0,
        "2147483647.9": 2**31 - 1,
    }
    | _expect_nulls(
        "n/a",
        "2147483648",
        "7d",
        "NaN",
        "Infinity",
        "0x10",
        "1e999",
        "\t4",
        "1 2",
        "７",
    ),
    parse_dollars: {"$1,250,000": 1_250_000, "1250000": 1_250_000, "$ 0": 0}
    | _expect_nulls("undisclosed", "$77,250 (TW)", "-5", "1.5", "9" * 13),
    clock_to_minutes: {"36:30": 36.5, "0:00": 0.0, "1:02:30": 1.5, "12:75": 13.25}
    | _expect_nulls("35", " 5:30", "5:30 ", "5:30\n", "5:", ":30", "DNP"),
    clock_to_seconds: {"11:42": 702, "0:07": 7}
    | _expect_nulls("--", "0:07.4", "100:00", "1:2"),
    parse_long_date: dict.fromkeys(
        ["March 4, 1988", "March 04, 1988", "MARCH 4, 1988"], date(1988, 3, 4)
    )
    | _expect_nulls(
        "unknown",
        "Mar 4, 1988",
        "February 30, 1990",
        "March 4, 88",
        "March 4, 1988 ",
        "1988-03-04",
    ),
    strip_marker: {"Ada*": "Ada", "*A*da ": "Ada ", "*": "", None: None},
    blank_to_null: {" ": " ", "a": "a"} | _expect_nulls(),
    fold_name: {" ZOÉ \u00a0 Cole* ": "zoé cole", "a * b": "a b", "* ": "", None: None},
}


@pytest.mark.parametrize("ansi", [True, False], ids=["ansi", "lenient"])
@pytest.mark.parametrize("function", PARSER_CASES)
def test_parsers_return_expected_values(spark, function, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            _apply_to_values(spark, function, PARSER_CASES[function])
            == PARSER_CASES[function]
        )


def test_parse_count_accepts_numeric_columns(spark):
    assert _apply_to_values(spark, parse_count, [12.7, 1e7, 1e12], "DOUBLE") == {
        12.7: 12,
        1e7: 10**7,
        1e12: None,
    }
    assert _apply_to_values(spark, parse_count, [-3, 2**40], "BIGINT") == {
        -3: -3,
        2**40: None,
    }


def _reference_parse_count(text: str) -> int | None:
    try:
        number = (
            math.trunc(float(text)) if re.fullmatch(r"[ 0-9.eE+-]+", text) else None
        )
    except (ValueError, OverflowError):
        return None
    return number if number is not None and -(2**31) <= number < 2**31 else None


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789.eE+-: ", max_size=11) | st.text(max_size=6),
        min_size=150,
        max_size=300,
    )
)
def test_parsers_do_not_raise_on_arbitrary_text(spark, texts):
    parsed = _apply_to_values(
        spark,
        lambda col: F.struct(*(function(col) for function in PARSER_CASES)),
        texts,
    )
    assert {text: values[0] for text, values in parsed.items()} == {
        text: _reference_parse_count(text) for text in texts
    }


def test_band_start_rounds_down(spark):
    expected = {0: 0, 4: 0, 5: 5, -1: -5, -5: -5, -(2**31): None, None: None}
    assert (
        _apply_to_values(spark, lambda age: band_start(age, 5), expected, "INT")
        == expected
    )


def test_years_between_returns_null_on_overflow(spark):
    expected = {2010: 0, 2020: -10, -(2**31): None}
    assert (
        _apply_to_values(
            spark, lambda start: years_between(start, F.lit(2010)), expected, "INT"
        )
        == expected
    )


def test_log_gamma(spark):
    expected = {x: math.lgamma(x) for x in (1e-9, 0.5, 1.0, 7.3, 1e4, 1e10)}
    assert _apply_to_values(spark, log_gamma, expected, "DOUBLE") == pytest.approx(
        expected, rel=1e-12, abs=1e-9
    )
