"""Published output definitions: the query, relative path and writer for each output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import activity, customers, enrichment, returns
from tillroll.plans.shop import ShopDataset
from tillroll.sources.csv_files import store_csv
from tillroll.sources.partitioned import PartitionedTable
from tillroll.sources.schemas import ORDER_ITEMS, ORDERS, RETURNS
from tillroll.workspace import resolve_output_path


def create_order_dataset(orders: DataFrame, path: str) -> PartitionedTable:
    """Overwrite the dataset at ``path`` with ``orders``, partitioned by year and month."""
    partitioned = enrichment.with_order_partitions(orders)
    return PartitionedTable.create(
        partitioned, path, enrichment.ORDER_PARTITION_COLUMNS
    )


def store_by_month(orders: DataFrame, path: str) -> DataFrame:
    return create_order_dataset(orders, path).read()


def store_by_source(rejected: DataFrame, path: str) -> DataFrame:
    return PartitionedTable.create(rejected, path, ("source_table",)).read()


@dataclass(frozen=True)
class Output:
    """An output that is written by the batch run and can also run as a standalone job."""

    folder: str
    build: Callable[[ShopDataset], DataFrame]
    store: Callable[[DataFrame, str], DataFrame] = store_csv

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def publish(
        self, spark: SparkSession, shop: ShopDataset, output_dir: str | None
    ) -> DataFrame:
        """Build the output, overwrite any previous version and read it back."""
        return self.store(
            self.build(shop), resolve_output_path(spark, output_dir, self.folder)
        )


QUARANTINE = Output("quarantine", lambda shop: shop.all_rejected, store_by_source)
ORDERS_ENRICHED = Output(
    "orders_enriched", lambda shop: shop.orders_enriched, store_by_month
)
ORPHAN_ITEMS = Output("orphan_items", lambda shop: shop.orphan_items)
CUSTOMER_COUNTRY_RANK = Output(
    "summary/customer_country_rank",
    lambda shop: customers.country_spend_ranks(shop.orders_enriched),
)
ROLLING_7D_ORDERS = Output(
    "summary/rolling_7d_orders",
    lambda shop: activity.with_trailing_order_count(shop.orders_enriched),
)
CATEGORY_REVENUE_SHARE = Output(
    "summary/category_revenue_share", lambda shop: shop.category_shares
)
RETURN_RATE_BY_CATEGORY = Output(
    "summary/return_rate_by_category",
    lambda shop: returns.category_return_rates(
        shop.with_repeats(ORDER_ITEMS),
        shop.with_repeats(ORDERS),
        shop.with_repeats(RETURNS),
    ),
)
RETURN_RATE_BY_TIER = Output(
    "summary/return_rate_by_tier",
    lambda shop: returns.tier_return_rates(
        shop.orders_enriched, shop.with_repeats(RETURNS)
    ),
)
TOP_REFUND_CUSTOMERS = Output(
    "summary/top_refund_customers",
    lambda shop: returns.largest_refund_totals(shop.returns_enriched),
)
