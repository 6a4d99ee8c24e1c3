"""Jobs that cast, clean and join the raw source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality, sampling
from tillroll.operators.joins import union_all
from tillroll.plans import outputs
from tillroll.plans.shop import ShopDataset
from tillroll.sources.csv_files import store_csv
from tillroll.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS, SOURCES
from tillroll.sources.tables import store_table
from tillroll.workspace import materialize, resolve_output_path, run_concurrently


def typed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast customers to their schema. It has no numeric columns, so no rows are rejected."""
    return ShopDataset.from_tables(spark, data_dir).typed(CUSTOMERS)


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed orders whose total and discount are numeric or missing."""
    return ShopDataset.from_tables(spark, data_dir).typed(ORDERS)


def typed_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines whose quantity and price are numeric or missing."""
    return ShopDataset.from_tables(spark, data_dir).typed(ORDER_ITEMS)


def typed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed return records whose refund is numeric or missing."""
    return ShopDataset.from_tables(spark, data_dir).typed(RETURNS)


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that fail casting, by source, with their raw values and failed columns."""
    return outputs.QUARANTINE.publish(
        spark, ShopDataset.from_tables(spark, data_dir), output_dir
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate customers, parse signup dates and lowercase tiers."""
    return ShopDataset.from_tables(spark, data_dir).cleaned(CUSTOMERS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates and null keys from orders, parse dates and flag negative totals."""
    return ShopDataset.from_tables(spark, data_dir).cleaned(ORDERS)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the typed order lines."""
    return ShopDataset.from_tables(spark, data_dir).cleaned(ORDER_ITEMS)


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the typed returns and parse their dates."""
    return ShopDataset.from_tables(spark, data_dir).cleaned(RETURNS)


def clean_all_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four cleaned tables and return a row count reconciliation for each source."""
    cleaned_dir = resolve_output_path(spark, output_dir, "cleaned")
    with ShopDataset.from_tables(spark, data_dir).held() as shop:
        writes = [
            partial(store_table, shop.cleaned(source), f"{cleaned_dir}/{source.name}")
            for source in SOURCES
        ]
        run_concurrently(spark, writes)
        return materialize(
            union_all(
                quality.row_account(shop.tallies[source], source) for source in SOURCES
            )
        )


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every cleaned order with customer attributes and the net amount after discount."""
    return ShopDataset.from_tables(spark, data_dir).orders_enriched


def orders_enriched_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the enriched orders as Parquet, partitioned by order year and month."""
    return outputs.ORDERS_ENRICHED.publish(
        spark, ShopDataset.from_tables(spark, data_dir), output_dir
    )


def items_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned order lines to their orders and customers."""
    return ShopDataset.from_tables(spark, data_dir).items_with_orders


def orphan_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export order lines whose order is missing, was rejected or was dropped during cleaning."""
    return outputs.ORPHAN_ITEMS.publish(
        spark, ShopDataset.from_tables(spark, data_dir), output_dir
    )


def returns_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join returns to enriched orders and flag refunds above the order's net amount."""
    return ShopDataset.from_tables(spark, data_dir).returns_enriched


def export_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the enriched returns as CSV with trimmed strings and read them back."""
    path = resolve_output_path(spark, output_dir, "returns_enriched")
    return store_csv(returns_enriched(spark, data_dir), path, trim=True)


def customer_sample_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write raw tables for a 1-in-16 customer sample and count the rows written per customer.

    The ``sample`` directory can be used as the ``data_dir`` of a test run.
    """
    shop = ShopDataset.from_tables(spark, data_dir)
    sample_dir = resolve_output_path(spark, output_dir, "sample")
    samples = sampling.sample_by_customer(
        {source: shop.raw(source) for source in SOURCES}
    )
    writes = [
        partial(store_table, df, f"{sample_dir}/{source.table}.parquet")
        for source, df in samples.items()
    ]
    return sampling.rows_per_customer(
        dict(zip(samples, run_concurrently(spark, writes)))
    )
