"""Approximate reports that trade a small, bounded error for much less shuffling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import enrichment, sketches
from tillroll.operators.joins import union_all
from tillroll.plans.shop import ShopDataset
from tillroll.sources.schemas import ORDER_ITEMS, ORDERS
from tillroll.sources.tables import store_table
from tillroll.workspace import resolve_output_path

JOIN_KEYS = {ORDERS: ["customer_id"], ORDER_ITEMS: ["order_id", "product_id"]}


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per country and month, then estimate distinct buyers for each period."""
    monthly_sketches = sketches.monthly_buyer_sketches(
        ShopDataset.from_tables(spark, data_dir).orders_enriched
    )
    stored_sketches = store_table(
        monthly_sketches, resolve_output_path(spark, output_dir, "buyer_sketches")
    )
    return sketches.buyers_by_period(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of net order value per country and tier."""
    return sketches.order_value_quantiles(
        ShopDataset.from_tables(spark, data_dir).orders_enriched
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join keys in the raw data, such as resellers, placeholders and best sellers."""
    shop = ShopDataset.from_tables(spark, data_dir)
    return union_all(
        sketches.find_heavy_hitters(shop.raw(source), columns).withColumn(
            "key_column", F.concat_ws(".", F.lit(source.table), "key_column")
        )
        for source, columns in JOIN_KEYS.items()
    )


def approx_category_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    shop = ShopDataset.from_tables(spark, data_dir)
    lines = enrichment.join_lines_with_orders(
        shop.with_repeats(ORDER_ITEMS), shop.with_repeats(ORDERS)
    )
    return sketches.category_buyer_overlap(lines)
