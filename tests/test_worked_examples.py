"""Boundary tests for reports, with small synthetic inputs and hand-calculated expected values."""

from datetime import date
from hashlib import sha256

import pytest

from tests import made_up
from tests.comparison import assert_rows_equal
from tillroll.plans import preparation


def make_customer_row(
    customer_id, signup_date="2024-01-01", country="Arvel", tier="plus", email=None
):
    return customer_id, signup_date, country, tier, email


def order(
    order_id, customer_id="c", order_date="2024-01-10", total="100", discount="0"
):
    return order_id, customer_id, order_date, None, total, discount


def line(
    item_id, order_id="o", product_id="p", quantity="1", price="10", category="tea"
):
    return item_id, order_id, product_id, quantity, price, category


def refund(return_id, order_id="o", return_date="2024-01-20", reason=None, amount="10"):
    return return_id, order_id, return_date, reason, amount


def january(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture
def report(spark, tmp_path):
    def run_job(
        job, customers=(), orders=(), order_items=(), returns=(), customer_updates=()
    ):
        input_dir = made_up.write_tables(
            tmp_path,
            raw_customers=customers,
            raw_orders=orders,
            raw_order_items=order_items,
            raw_returns=returns,
            customer_updates=customer_updates,
        )
        return job(spark, input_dir)

    return run_job


def test_sample_is_hash_based_and_counts_shared_order_for_both_customers(report):
    customer_ids = [f"c{i}" for i in range(80)]
    first_id, second_id, *inactive_ids = [
        cid for cid in customer_ids if sha256(cid.encode()).hexdigest()[0] == "0"
    ]
    result_df = report(
        preparation.customer_sample_extract,
        customers=[make_customer_row(cid) for cid in customer_ids],
        orders=[order("o", first_id), order("o", first_id), order("o", second_id)],
        order_items=[line("1"), line("1"), line("2", None)],
        returns=[refund("r")],
    )
    assert_rows_equal(
        result_df,
        [
            (first_id, 1, 2, 2, 1),
            (second_id, 1, 1, 2, 1),
            *((cid, 1, 0, 0, 0) for cid in inactive_ids),
        ],
    )
