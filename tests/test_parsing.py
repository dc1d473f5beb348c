from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from burdenmart.functions import aggregates, parsing
from tests.builders import make_df, evaluate_column_function
from tests.dirty_data import BAD_DATES, BAD_NUMBERS


@pytest.fixture(params=["true", "false"], autouse=True)
def either_ansi_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def test_parse_integer_accepts_sign_padding_and_up_to_nine_digits(spark):
    texts = ["7", " 07 ", "+7", "-7", "999999999"]
    assert evaluate_column_function(spark, parsing.parse_integer, texts) == [
        7,
        7,
        7,
        -7,
        999_999_999,
    ]
    assert set(evaluate_column_function(spark, parsing.parse_integer, BAD_NUMBERS)) == {
        None
    }


def test_parse_amount_is_exact_and_allows_up_to_two_decimal_places(spark):
    valid = {" 500.5": Decimal("500.50"), "-0.01": Decimal("-0.01"), "+3": Decimal(3)}
    assert evaluate_column_function(spark, parsing.parse_amount, valid) == list(
        valid.values()
    )
    invalid = ["1,50", "1.", ".5", "1.005", "1e2", "1234567890", "", None]
    assert set(evaluate_column_function(spark, parsing.parse_amount, invalid)) == {None}


def test_parse_date_accepts_only_valid_calendar_dates(spark):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = [
        (y, m, d)
        for y in (1900, 2000, 2011, 2012)
        for m in range(14)
        for d in range(33)
    ]
    texts = [f"{y}{m:02}{d:02}" for y, m, d in date_parts]
    assert evaluate_column_function(spark, parsing.parse_date, texts) == [
        date_or_none(*ymd) for ymd in date_parts
    ]
    assert set(evaluate_column_function(spark, parsing.parse_date, BAD_DATES)) == {None}


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    dates = ["20110228", "20110301", "20120229", "19760228", "junk"]
    ages = evaluate_column_function(
        spark, lambda as_of: parsing.age_in_years(F.lit("19760229"), as_of), dates
    )
    assert ages == [34, 35, 36, None, None]


def test_blank_safe_cast_maps_blanks_to_null_and_rejects_invalid_values(spark):
    def cast_to_int(col):
        return parsing.blank_safe_cast(col, "int")

    assert evaluate_column_function(spark, cast_to_int, [" 7 ", "", "  ", None]) == [
        7,
        None,
        None,
        None,
    ]
    with pytest.raises(PySparkException, match="'x' does not fit int"):
        evaluate_column_function(spark, cast_to_int, ["x"])


def test_strict_int_raises_on_blank(spark):
    assert evaluate_column_function(spark, parsing.strict_int, ["01", None]) == [
        1,
        None,
    ]
    with pytest.raises(PySparkException, match="does not fit int"):
        evaluate_column_function(spark, parsing.strict_int, [""])


def test_to_decimal_rounds_half_away_from_zero_and_raises_on_overflow(spark):
    def cast_to_decimal(col):
        return parsing.to_decimal(col, 15, 2)

    assert evaluate_column_function(spark, cast_to_decimal, ["0.125", "-0.125"]) == [
        Decimal("0.13"),
        Decimal("-0.13"),
    ]
    with pytest.raises(PySparkException, match="does not fit decimal"):
        evaluate_column_function(spark, cast_to_decimal, ["1" + "0" * 13])


def test_sums_skip_invalid_values_and_return_null_if_none_are_valid(spark):
    rows = [("a", "A1", " 7", "0.50"), ("a", "A1", "x", "0.25"), ("b", None, "", None)]
    totals_df = (
        make_df(spark, "key string, number string, days string, cost string", rows)
        .groupBy("key")
        .agg(
            aggregates.count_records("number"),
            aggregates.sum_integer_strings("days"),
            aggregates.weighted_sum(
                parsing.parse_amount("cost"), F.lit(Decimal("0.25"))
            ),
        )
    )
    assert sorted(totals_df.collect()) == [
        ("a", 2, 7, Decimal("0.1875")),
        ("b", 0, None, None),
    ]


def test_ratio_is_null_for_zero_or_null_denominator(spark):
    ratios = evaluate_column_function(
        spark, lambda n: aggregates.ratio(F.lit(1), n, 100), [4, 0, None], "int"
    )
    assert ratios == [25.0, None, None]
