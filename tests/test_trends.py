"""Tests for the trend reports, with hand-calculated expected values."""

from datetime import date, datetime

from tests.comparison import assert_rows_equal
from tests.made_up import create_df
from tillroll.operators import history, revenue
from tillroll.sources.schemas import ORDER_UPDATES_SCHEMA

ORDER_LINES_SCHEMA = "order_date date, category string, product_id string, quantity int, unit_price double"


def test_revenue_bridge_reconciles_year_over_year_change(spark):
    prior_date = date(2023, 5, 1)
    current_date = date(2024, 5, 31)
    order_lines = [
        (prior_date, "tea", "kept", 10, 2.0),
        (prior_date, "tea", "dropped", 1, 5.0),
        (current_date, "tea", "kept", 12, 3.0),
        (current_date, "tea", "added", 1, 7.0),
        (current_date, "tea", "kept", -1, 3.0),
        (current_date, "toys", "without a past", 1, 9.0),
    ]
    bridge_df = revenue.revenue_bridge(
        create_df(spark, ORDER_LINES_SCHEMA, order_lines)
    )
    assert_rows_equal(bridge_df, [("2024-05", "tea", 25.0, 4.0, 12.0, 2.0, 43.0)])


def test_status_duration_is_measured_from_first_occurrence(spark, many_slices):
    status_by_hour = {0: "pending", 1: " PENDING", 2: None, 6: "packed", 7: "(removed)"}
    updates = []
    for hour, status in status_by_hour.items():
        timestamp = datetime(2024, 3, 31, hour)
        updates.append(
            (
                hour,
                timestamp,
                timestamp,
                status == "(removed)",
                "o",
                "c",
                None,
                status,
                "1",
                "0",
            )
        )
    assert_rows_equal(
        history.status_transitions(create_df(spark, ORDER_UPDATES_SCHEMA, updates * 2)),
        [("pending", "packed", 1, 6.0, 6.0), ("packed", "(deleted)", 1, 1.0, 1.0)],
    )
