"""Tests for column expressions on edge cases that naive implementations get wrong."""

import re
from datetime import date, datetime
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from staymart.functions import measures, months, numbers, text


@pytest.fixture
def check(spark):
    def assert_column_results(column_fn, input_type: str, expected: dict) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    return assert_column_results


def test_to_double_parses_only_finite_numbers(check):
    valid_cases = {
        "007": 7.0,
        " 1.2e4 ": 12000.0,
        "+.5": 0.5,
        "-3.": -3.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "..",
        ".",
        "",
        "45d",
        "1f",
        "0x1p3",
        "1,200",
        "NaN",
        "inf",
        "\t1",
        "1\n",
        "1e",
        None,
    ]
    check(
        numbers.to_double,
        "string",
        valid_cases | dict.fromkeys([*invalid_inputs, "1e999", "9" * 400]),
    )


def test_to_integer_truncates_toward_zero_without_precision_loss(check):
    expected = {
        "1234567890123456789": 1234567890123456789,
        " 1234567890123456789.0 ": 1234567890123456789,
        "1.234567890123456789e18": 1234567890123456789,
        "-9223372036854775808.99": -(2**63),
        "9223372036854775808": None,
        "0." + "9" * 50: 0,
        "0" * 50 + "12": 12,
        "-2.7": -2,
        "-.7": 0,
        "1200e-2": 12,
        "0e99999999999": 0,
        "1e-99999999999": 0,
        "1e99999999999": None,
        "12d": None,
    }
    check(numbers.to_integer, "string", expected)
    int32_cases = {"2147483647.9": 2**31 - 1, "2147483648": None}
    check(partial(numbers.to_integer, integer_type="int"), "string", int32_cases)


def test_ties_round_away_from_zero(check):
    ties = {0.285: 0.29, -0.285: -0.29, 0.6449999999999999: 0.65, 0.28499: 0.28}
    check(
        partial(numbers.round_decimal, places=2),
        "double",
        ties | {1e300: 1e300, None: None},
    )
    check(
        partial(numbers.round_decimal, places=0), "double", {30.5: 31.0, 180.5: 181.0}
    )


def test_is_valid_month_matches_reference_regex(check):
    years = [
        "0000",
        "0001",
        "9999",
        " 023",
        "+023",
        "-023",
        "202 ",
        "20-1",
        "20231",
        "٢٠٢٣",
    ]
    suffixes = [
        "-01",
        "-12",
        "-00",
        "-13",
        "-1",
        "-1 ",
        "-01 ",
        "-01\n",
        "-01-01",
        "/01",
        "001",
        "",
    ]
    pattern = re.compile(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])")
    texts = ["".join(parts) for parts in product([*years, "2023", ""], suffixes)]
    check(
        months.is_valid_month, "string", {t: bool(pattern.fullmatch(t)) for t in texts}
    )


def test_month_index_increments_across_year_boundary(check):
    next_months = {"0001-01": "0001-02", "2023-12": "2024-01", "9999-11": "9999-12"}
    check(
        lambda month: months.month_from_index(months.month_index(month) + 1),
        "string",
        next_months,
    )


def test_month_names_require_exact_match(check):
    check(
        months.month_number,
        "string",
        {"Jan": 1, "Dec": 12, "jan": None, "January": None},
    )
    check(months.two_digits, "int", {1: "01", 12: "12", None: None})


def test_weeks_start_on_monday(check):
    sunday = datetime(2023, 6, 4, 23, 59, 59)
    monday = datetime(2023, 6, 5)
    check(
        months.week_start,
        "timestamp_ntz",
        {sunday: date(2023, 5, 29), monday: monday.date()},
    )


def test_rating_bands(check):
    bands = {
        5.1: "Excellent (4.5–5.0)",
        4.5: "Excellent (4.5–5.0)",
        4.495: "Good (4.0–4.49)",
        4.0: "Good (4.0–4.49)",
        3.0: "Average (3.0–3.99)",
        2.99: "Low (<3.0)",
        None: "Unrated",
    }
    check(measures.rating_band, "double", bands)


@pytest.mark.parametrize(
    "choice, expected",
    [
        ("ÉLVARIA", [True, False, None]),
        ("All Countries", [True, True, True]),
        ("", [True, True, True]),
        ("all countries", [False, False, None]),
        # Synthetic SQL injection input, which must be treated as a literal string.
        ("x' OR 'a'='a", [False, False, None]),
    ],
)
def test_matches_choice(check, choice, expected):
    predicate = partial(
        text.matches_choice, choice=choice, all_tokens=["All Countries"]
    )
    check(predicate, "string", dict(zip(["élvaria", "élvaria ", None], expected)))
