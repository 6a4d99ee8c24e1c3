"""End-to-end batch tests, from CSV exports to written outputs, through the library and the CLI."""

import pytest

from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows_equal
from tillroll import cli
from tillroll.plans import (
    preparation_sql,
)
from tillroll.plans.shop import ShopDataset
from tillroll.sources.schemas import SOURCES

OUTPUT_SQL = {
    "orders_enriched": preparation_sql.ORDERS_ENRICHED_PARQUET,
    "orphan_items": preparation_sql.ORPHAN_ITEMS,
    "quarantine": preparation_sql.REJECTED_ROWS,
}

# A batch that passes every check, dated in a year that does not appear in DIRTY_TABLES.
VALID_TABLES = {
    "raw_customers": [("c", "2019-01-01", "Arvel", "plus", "c@example.com")],
    "raw_orders": [("o", "c", "2019-05-01", "shipped", "10", "0")],
    "raw_order_items": [("i", "o", "p", "1", "10", "tea")],
    "raw_returns": [("r", "o", "2019-05-09", "damaged", "10")],
}
DIRTY_TABLES = made_up.empty_strings_to_null(made_up.generate_dirty_tables(seed=2))


class SimulatedFailure(Exception):
    pass


@pytest.fixture(scope="module")
def odd_delivery(tmp_path_factory):
    """Write the dirty batch as CSV exports, and as Parquet tables for the reference SQL."""
    data_dir = tmp_path_factory.mktemp("delivery")
    made_up.write_tables(data_dir, **DIRTY_TABLES)
    return made_up.write_csv_exports(data_dir, **DIRTY_TABLES)


@pytest.fixture(scope="module")
def sound_delivery(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("delivery")
    made_up.write_tables(data_dir, **VALID_TABLES)
    return made_up.write_csv_exports(data_dir, **VALID_TABLES)


def command(spark, *args) -> int:
    return cli.execute_command(
        spark, cli.build_parser().parse_args(list(map(str, args)))
    )


def is_cache_empty(spark) -> bool:
    return spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_individual_jobs_run_on_ingested_tables(spark, tmp_path, odd_delivery):
    tables_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    assert command(spark, "land", odd_delivery, tables_dir) == 0
    for source in SOURCES:
        assert_rows_equal(
            ShopDataset.from_tables(spark, str(tables_dir)).raw(source),
            DIRTY_TABLES[source.table],
        )
    assert command(spark, "job", "clean_returns", tables_dir, output_dir) == 0
    assert command(spark, "job", "rejected_rows", tables_dir, output_dir) == 0
    cleaned_df = spark.read.parquet(f"{output_dir}/clean_returns")
    assert_matches_sql(cleaned_df, preparation_sql.CLEAN_RETURNS, odd_delivery)
    assert (output_dir / "quarantine/source_table=raw_returns").is_dir()
