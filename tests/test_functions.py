"""Tests for column functions on edge cases of the export format."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, when

from ordermill.functions import file_names, money, text, times
from tests.support import by_hand, made_up
from tests.support.compare import collect_sorted_tuples

numeric_strings = st.from_regex(
    r" ?[+-]?[0-9]{0,18}\.?[0-9]{0,4}(e-?[0-9])? ?", fullmatch=True
)


def _apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], values
) -> list:
    df = spark.createDataFrame(list(enumerate(values)), "place int, value string")
    return [
        result
        for _, result in collect_sorted_tuples(
            df.withColumn("value", function(col("value")))
        )
    ]


def _parse_or_none(parse: Callable, value: str):
    try:
        return parse(value)
    except (ValueError, InvalidOperation):
        return None


def _instant(value: Column) -> Column:
    return when(times.is_time(value), times.to_instant(value))


def _amount(value: Column) -> Column:
    return when(money.is_amount(value), money.to_amount(value))


def test_parses_only_valid_timestamps(spark):
    expected = [by_hand.instant(value) for value in made_up.VALID_TIMESTAMPS]
    assert _apply_column_function(spark, _instant, made_up.VALID_TIMESTAMPS) == expected
    assert set(
        _apply_column_function(spark, _instant, [None, *made_up.INVALID_TIMESTAMPS])
    ) == {None}


def test_date_pattern_matches_only_valid_calendar_dates(spark):
    years = (0, 1, 4, 100, 400, 1582, 1900, 2000, 2023, 2024, 2100, 9999)
    days = [
        f"{y:04}-{m:02}-{d:02}" for y in years for m in range(14) for d in range(33)
    ]
    days += [f"{year:04}-02-29" for year in range(10_000)]
    files = [by_hand.File(0, 0, f"data/{day}.json", b"") for day in days]
    names = [file.name for file in files]
    assert _apply_column_function(spark, file_names.file_date, names) == [
        file.day for file in files
    ]
    assert _apply_column_function(spark, file_names.file_month, names) == [
        file.month for file in files
    ]
    assert list(map(file_names.month_of_name, names)) == [file.month for file in files]


def test_rejects_non_daily_file_names(spark):
    assert set(
        _apply_column_function(
            spark, file_names.is_daily_file, made_up.NON_DAILY_FILE_NAMES
        )
    ) == {False}
    assert set(map(file_names.month_of_name, made_up.NON_DAILY_FILE_NAMES)) == {None}


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(numeric_strings, min_size=30))
def test_amount_parsing_matches_decimal_reference(spark, values):
    assert _apply_column_function(spark, _amount, values) == [
        _parse_or_none(by_hand.amount, value) for value in values
    ]


def test_amount_parsing_handles_boundary_values(spark):
    expected = {
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0e50": 0,
        "1e-999999999": 0,
        "1e2147483647": None,
        **dict.fromkeys(made_up.INVALID_AMOUNTS),
    }
    assert _apply_column_function(spark, _amount, expected) == list(expected.values())


@pytest.mark.parametrize(
    ("hours", "days"), [(0, 1), (23, 1), (23.999, 1), (24, 2), (47.5, 2)]
)
def test_inclusive_day_span_uses_elapsed_time_across_dst_transition(spark, hours, days):
    start_time = datetime(2024, 3, 9, 23)
    end_iso = f"{start_time + timedelta(hours=hours):%FT%T}Z"
    start = times.to_instant(lit(f"{start_time:%FT%T}Z"))
    assert _apply_column_function(
        spark, lambda end: times.inclusive_day_span(start, _instant(end)), [end_iso]
    ) == [days]


def test_format_utc_ignores_session_time_zone(spark):
    values = ["2024-03-09T21:30:00-05:00", None]
    formatted = _apply_column_function(
        spark, lambda value: times.format_utc(_instant(value)), values
    )
    assert formatted == ["2024-03-10 02:30:00+0000", None]


def test_text_normalization_trims_spaces_and_lowercases_only_ascii(spark):
    values = [" ÉA@Example.COM ", "\tx", "  ", None]
    assert _apply_column_function(spark, text.tidy, values) == [
        "Éa@example.com",
        "\tx",
        None,
        None,
    ]


def test_extracts_url_host(spark):
    expected = {
        "HTTPS://WWW.Shop.example:8080/x": "shop.example",
        "app://www.www.example#top": "www.example",
        "shop.example/no-scheme": None,
        "git+ssh://shop.example": None,
        "http://www./": None,
    }
    assert _apply_column_function(spark, text.url_host, expected) == list(
        expected.values()
    )
