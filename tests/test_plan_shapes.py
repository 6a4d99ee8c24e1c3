"""Tests for the physical plan properties that the output queries need in order to scale."""

import re

import pytest

from tillroll.plans import outputs
from tillroll.plans.shop import ShopDataset


@pytest.fixture
def shop(spark, configure, odd_dir):
    """Return a dataset with automatic broadcast joins disabled to simulate large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return ShopDataset.from_tables(spark, odd_dir)


def get_physical_plan(df) -> str:
    """Return the formatted physical plan without truncation."""
    query_execution = df._jdf.queryExecution()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    return query_execution.explainString(mode)


def get_scanned_columns(df, table: str) -> set[str]:
    read_schemas = re.findall(
        rf"{table}\.parquet\].*?ReadSchema: (.*?)\n", get_physical_plan(df), re.DOTALL
    )
    return set(re.findall(r"(\w+):string", "".join(read_schemas)))


def test_null_key_filter_is_pushed_down(shop):
    assert re.search(
        r"PushedFilters: \[.*IsNotNull\(order_id\)",
        get_physical_plan(shop.orders_enriched),
    )
