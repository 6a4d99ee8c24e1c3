"""Tests for number parsing, date handling and exact sums. The malformed values are synthetic."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

from tests.comparison import assert_rows_equal
from tests.made_up import create_df
from tillroll.functions.calendar import parse_month_label, month_label, month_index
from tillroll.functions.money import Money, exact_sum, finite_or_null
from tillroll.functions.parsing import is_number_or_missing, to_date, to_number

MISSING_VALUES = {None: None, "": None, "   ": None}
VALID_DOUBLES = {
    "5": 5.0,
    " 5 ": 5.0,
    "\t5\n": 5.0,
    "+5.00": 5.0,
    "-.5": -0.5,
    "5.": 5.0,
    "1250e-2": 12.5,
    "1E3": 1000.0,
    "5.00d": 5.0,
    "2F": 2.0,
    "1e999": inf,
    "nan": nan,
    " NaN ": nan,
    "INF": inf,
    "-Infinity": -inf,
}
INVALID_DOUBLES = ["n/a", "$5", "10%", "1,000", "NULL", "１２", "5\u00a0"]
INVALID_DOUBLES += ["\t", ".", "/", ":", "1e", "5dd", "5\x01"]
VALID_INTEGERS = {
    "5": 5,
    " -4 ": -4,
    "+007": 7,
    "2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
}
VALID_INTEGERS |= {"0": 0, "9": 9}
INVALID_INTEGERS = [
    "3.7",
    "1.0",
    "1e3",
    "two",
    "2147483648",
    "99999999999",
    "-",
    "1 2",
    "٣",
    "5\x01",
]

VALID_DATES = {
    "2024-01-05": date(2024, 1, 5),
    "05/01/2024": date(2024, 1, 5),
    "29/02/2024": date(2024, 2, 29),
    "9999-12-31": date(9999, 12, 31),
}
INVALID_DATES = [
    None,
    "",
    "junk",
    "2024-1-5",
    "5/1/2024",
    "31/02/2024",
    "29/02/2023",
    "01/13/2024",
    "2024/01/05",
    "05-01-2024",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05 10:00:00",
    "0000-01-01",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def create_text_df(spark, values):
    return create_df(spark, "text string", [(value,) for value in values])


@pytest.mark.parametrize(
    "number_type, numbers, others",
    [
        (DoubleType(), VALID_DOUBLES, INVALID_DOUBLES),
        (IntegerType(), VALID_INTEGERS, INVALID_INTEGERS),
        (LongType(), {"99999999999": 99_999_999_999}, ["1.0", "9" * 20]),
        (DecimalType(4, 2), {" 12.5": Decimal("12.50")}, ["100", "NaN", "$5"]),
    ],
    ids=["double", "integer", "long", "decimal"],
)
def test_number_parsing_accepts_only_valid_or_missing_values(
    spark, any_ansi_mode, number_type, numbers, others
):
    df = create_text_df(spark, [*numbers, *MISSING_VALUES, *others])
    is_valid = is_number_or_missing("text", number_type)
    parsed_df = df.where(is_valid).select("text", to_number("text", number_type))
    assert_rows_equal(parsed_df, {**numbers, **MISSING_VALUES}.items())
    assert_rows_equal(df.where(~is_valid), [(value,) for value in others])


def test_to_date_accepts_only_valid_dates_in_supported_formats(spark, any_ansi_mode):
    parsed_df = create_text_df(spark, [*VALID_DATES, *INVALID_DATES]).select(
        "text", to_date("text")
    )
    assert_rows_equal(
        parsed_df, {**VALID_DATES, **dict.fromkeys(INVALID_DATES)}.items()
    )


def test_month_functions_are_time_zone_independent(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    dates_df = create_df(
        spark, "day date", [(date(2024, 12, 31),), (date(2025, 1, 1),), (None,)]
    )
    label = month_label("day")
    assert_rows_equal(
        dates_df.select(
            label, parse_month_label(label), month_index("day") - 2025 * 12
        ),
        [
            ("2024-12", date(2024, 12, 1), -1),
            ("2025-01", date(2025, 1, 1), 0),
            (None, None, None),
        ],
    )


def test_exact_sum_matches_decimal_arithmetic_for_any_partitioning(spark):
    rng = random.Random(0)
    amounts = [rng.uniform(-1e4, 1e5) for _ in range(2000)]
    rounded = (
        Decimal(amount).quantize(Decimal("1e-6"), ROUND_HALF_UP) for amount in amounts
    )
    expected = float(sum(rounded))
    df = create_df(spark, "amount double", [(amount,) for amount in amounts])
    for num_partitions in (1, 3, 16):
        assert (
            df.repartition(num_partitions).agg(exact_sum("amount")).first()[0]
            == expected
        )


def test_exact_sum_ignores_nulls_and_propagates_non_finite_values(spark):
    cases = {
        "cents": ([0.1, 0.2, None], 0.3),
        "cancelling": ([0.1, 0.2, -0.3], 0.0),
        "below a millionth": ([4e-7, 4e-7, 4e-7], 0.0),
        "nulls": ([None, None], None),
        "nan": ([1.0, nan], nan),
        "infinite": ([1.0, -inf], -inf),
        "opposed": ([inf, -inf], nan),
        "vast": ([1e300, 1e300], 2e300),
    }
    rows = [
        (name, amount) for name, (amounts, _) in cases.items() for amount in amounts
    ]
    sums_df = (
        create_df(spark, "name string, amount double", rows)
        .groupBy("name")
        .agg(exact_sum("amount"))
    )
    assert {name: repr(total) for name, total in sums_df.collect()} == {
        name: repr(total) for name, (_, total) in cases.items()
    }


def test_money_subtraction_is_exact(spark):
    df = create_df(spark, "a double, b double", [(100.01, 100.0)])
    assert df.select((Money.of("a") - Money.of("b")).double()).first()[0] == 0.01


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    df = create_df(spark, "amount double", [(-1.5,), (nan,), (inf,), (-inf,), (None,)])
    assert_rows_equal(df.select(finite_or_null("amount")), [(-1.5,), *[(None,)] * 4])


def test_large_fractional_total_scales_and_sums_without_overflow(spark):
    total = Money(F.lit(1.0), F.lit(5 * 10**17 + 250_000))
    result_df = spark.range(1).select(
        (total * 20).double(), (total * 20 - total * 19).double()
    )
    assert_rows_equal(result_df, [(1e13 + 25, 5e11 + 1.25)])
    assert_rows_equal(spark.range(2).agg(total.sum().millionths), [(500_000,)])
