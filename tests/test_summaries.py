"""Tests for the batch run summaries, with hand-calculated expected values."""

from datetime import date

from tests.comparison import assert_rows_equal
from tests.made_up import create_df
from tillroll.operators import revenue

ORDER_LINES_SCHEMA = "order_date date, category string, quantity int, unit_price double"


def january(day: int) -> date:
    return date(2024, 1, day)


def create_order_ids_df(spark, *order_ids):
    return create_df(spark, "order_id string", [(order_id,) for order_id in order_ids])


def test_category_shares_are_monthly_and_null_when_total_is_zero(spark):
    order_lines = [
        (january(1), "tea", 2, 10.0),
        (january(31), "tea", 1, 10.0),
        (january(2), None, 1, 10.0),
        (january(3), "toys", None, 5.0),
        (date(2024, 2, 1), "tea", 1, 5.0),
        (date(2024, 2, 1), "toys", -1, 5.0),
        (None, "tea", 1, 1.0),
    ]
    assert_rows_equal(
        revenue.category_shares(create_df(spark, ORDER_LINES_SCHEMA, order_lines)),
        [
            ("2024-01", "tea", 30.0, 0.75),
            ("2024-01", None, 10.0, 0.25),
            ("2024-01", "toys", None, None),
            ("2024-02", "tea", 5.0, None),
            ("2024-02", "toys", -5.0, None),
            (None, "tea", 1.0, 1.0),
        ],
    )


def test_category_growth_zero_fills_missing_months_and_resets_ytd(spark):
    order_lines = [
        (date(2023, 12, 1), "tea", 1, 10.0),
        (date(2024, 2, 1), "tea", 1, 5.0),
    ]
    assert_rows_equal(
        revenue.category_growth(
            revenue.category_shares(create_df(spark, ORDER_LINES_SCHEMA, order_lines))
        ),
        [
            ("2023-12", "tea", 10.0, None, None, 10.0),
            ("2024-01", "tea", 0.0, -1.0, None, 0.0),
            ("2024-02", "tea", 5.0, None, None, 5.0),
        ],
    )
