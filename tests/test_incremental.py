"""Tests that change feeds yield the same tables for any batching and modify only affected data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparison import assert_rows_equal
from tillroll.operators import history
from tillroll.sources.schemas import CUSTOMER_UPDATES_SCHEMA
from tillroll.sources.tables import read_table

NOON = datetime(2024, 6, 1, 12)


def split_into_two_batches(updates_df):
    """Return out-of-order batches: recent updates first, then older ones with some redeliveries."""
    is_recent = F.col("changed_at") > F.lit("2024-12-05").cast("timestamp_ntz")
    return updates_df.where(is_recent), updates_df.where(
        ~is_recent | (F.col("update_id") < 20)
    )


@pytest.fixture
def changed_shop(tmp_path):
    """Write tables whose updates move January's order to April, delete February's and keep March's."""
    month_by_order = {"moved": "01", "deleted": "02", "kept": "03"}
    return made_up.write_tables(
        tmp_path / "tables",
        raw_orders=[
            (order_id, "c", f"2024-{month}-15", None, "10", "0")
            for order_id, month in month_by_order.items()
        ],
        raw_order_items=[
            ("i", order_id, "p", "1", "10", order_id)
            for order_id in (*month_by_order, "new")
        ],
        order_updates=[
            (1, NOON, NOON, False, "moved", "c", "15/04/2024", None, "20", "0"),
            (2, NOON, NOON, True, "deleted", None, None, None, None, None),
            (3, NOON, NOON, False, "kept", "c", "2024-05-15", None, "n/a", "0"),
            (4, NOON, NOON, False, "new", "c", "2024-04-01", None, "5", "0"),
        ],
    )


def test_history_creates_version_only_when_attributes_change(spark, many_slices):
    def make_timestamp(day: int) -> datetime:
        return datetime(2024, 1, day)

    updates = [
        (1, 1, "Plus"),
        (2, 2, "PLUS"),
        (4, 3, None),
        (3, 3, "overtaken"),
        (5, 4, "plus"),
    ]
    rows = [
        (update_id, make_timestamp(day), "c", None, None, tier, None)
        for update_id, day, tier in updates
    ]
    versions_df = history.account_versions(
        made_up.create_df(spark, CUSTOMER_UPDATES_SCHEMA, rows * 2)
    )
    assert_rows_equal(
        versions_df.select("version", "customer_tier", "valid_from", "valid_to"),
        [
            (1, "plus", make_timestamp(1), make_timestamp(3)),
            (2, None, make_timestamp(3), make_timestamp(4)),
            (3, "plus", make_timestamp(4), None),
        ],
    )
