"""Scalability tests for shuffle volume, per-task load and disk cleanup. All data is synthetic."""

import time
from pathlib import Path

import pytest

from tests import made_up
from tests.comparison import assert_matches_sql
from tests.shuffles import measured_shuffles
from tillroll.plans import (
    catalog,
    preparation_sql,
)
from tillroll.plans.shop import ShopDataset
from tillroll.sources.schemas import ORDER_ITEMS
from tillroll.sources.tables import read_table
from tillroll.workspace import get_shared_folder

ORDER_COUNT, LINE_COUNT = 4_000, 24_000
SALES_TABLES = {
    "raw_customers": [(f"c{n}", None, "Arvel", "plus", None) for n in range(1_000)],
    "raw_orders": [
        (f"o{n}", f"c{n % 1_000}", f"2024-{n % 12 + 1:02}-01", None, "5", "0")
        for n in range(ORDER_COUNT)
    ],
    "raw_order_items": [
        (f"i{n}", f"o{n // 6 + 5}", f"p{n % 97}", "1", "5", "tea" if n % 50 else None)
        for n in range(LINE_COUNT)
    ],
    "raw_returns": [(f"r{n}", f"o{n}", None, None, "1") for n in range(100)],
}


@pytest.fixture(scope="module")
def trade_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("trade")
    made_up.write_tables(data_dir, **SALES_TABLES)
    return made_up.write_csv_exports(data_dir, **SALES_TABLES)


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle*.data")
    }


def get_remaining_shuffle_files(spark, baseline: set[Path]) -> set[Path]:
    """Return shuffle files not in ``baseline``, allowing up to 5 seconds for Spark's async cleanup."""
    deadline = time.monotonic() + 5
    while (
        remaining := list_shuffle_files(spark) - baseline
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining


def test_persisted_dataset_finds_orphan_items_without_full_shuffle(spark, trade_dir):
    with ShopDataset.from_tables(spark, trade_dir).held() as shop:
        with measured_shuffles(spark) as full_shuffle_metrics:
            shop.cleaned(ORDER_ITEMS).repartition("order_id").collect()
        with measured_shuffles(spark) as shuffle_metrics:
            assert_matches_sql(
                shop.orphan_items, preparation_sql.ORPHAN_ITEMS, trade_dir
            )
    assert shuffle_metrics.bytes_written < full_shuffle_metrics.bytes_written


@pytest.fixture
def small_tasks(monkeypatch, configure):
    """Lower the target task size so that the test tables count as large."""
    monkeypatch.setattr("tillroll.sizing.TASK_FILE_BYTES", 2_000)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})


def most_read(spark, job_name: str, sql: str, data_dir: str) -> int:
    """Assert that the job matches ``sql`` and return the maximum shuffle records read by one task."""
    with measured_shuffles(spark) as shuffle_metrics:
        assert_matches_sql(catalog.JOBS[job_name](spark, data_dir), sql, data_dir)
    return shuffle_metrics.most_read


def test_large_sources_are_aggregated_across_more_tasks(spark, small_tasks, trade_dir):
    sql = preparation_sql.CLEAN_ALL_SOURCES
    assert most_read(spark, "clean_all_sources", sql, trade_dir) < LINE_COUNT / 16
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_large_inputs_are_cleaned_across_more_tasks_without_duplicate_skew(
    spark, small_tasks, tmp_path
):
    duplicates = [("i", None, "p", "1", zero, None) for zero in ("0", "-0.0")] * 5_000
    order_items = (
        SALES_TABLES["raw_order_items"]
        + duplicates
        + made_up.generate_dirty_tables(seed=5)["raw_order_items"]
    )
    tables_dir = made_up.write_tables(
        tmp_path / "50% more", raw_order_items=order_items
    )
    sql = preparation_sql.CLEAN_ORDER_ITEMS
    assert most_read(spark, "clean_order_items", sql, tables_dir) < LINE_COUNT / 16
