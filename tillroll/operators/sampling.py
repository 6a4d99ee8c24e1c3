"""Deterministic sampling of customers along with all their related records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join, union_all, semi_join
from tillroll.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS, Source


def is_sampled(sample_buckets: int = 1) -> Column:
    """Return a predicate matching customers in the first ``sample_buckets`` of 16 hash buckets.

    The bucket depends only on the customer ID, so membership is stable as new data arrives.
    """
    hash_prefix = F.sha2("customer_id", 256).substr(1, 1)
    return hash_prefix.isin([f"{bucket:x}" for bucket in range(sample_buckets)])


def sample_by_customer(
    raw_tables: Mapping[Source, DataFrame], sample_buckets: int = 1
) -> dict[Source, DataFrame]:
    """Return the raw rows of the sampled customers and their orders, order items and returns."""
    orders = raw_tables[ORDERS].where(is_sampled(sample_buckets))
    return {
        CUSTOMERS: raw_tables[CUSTOMERS].where(is_sampled(sample_buckets)),
        ORDERS: orders,
        ORDER_ITEMS: semi_join(raw_tables[ORDER_ITEMS], orders, "order_id"),
        RETURNS: semi_join(raw_tables[RETURNS], orders, "order_id"),
    }


def rows_per_customer(raw_tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Count each table's rows per customer. An order ID shared by customers counts toward each."""

    def select_with_counter(source: Source, key: str, count_col: str) -> DataFrame:
        return raw_tables[source].select(key, F.lit(1).alias(count_col))

    def sum_by_key(key: str, tables: list[DataFrame]) -> DataFrame:
        combined = union_all(tables, fill_missing=True).fillna(0)
        count_cols = [name for name in combined.columns if name != key]
        return combined.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    counts_per_order = sum_by_key(
        "order_id",
        [
            select_with_counter(ORDER_ITEMS, "order_id", "item_rows"),
            select_with_counter(RETURNS, "order_id", "return_rows"),
        ],
    )
    order_customers = raw_tables[ORDERS].select("order_id", "customer_id").distinct()
    return sum_by_key(
        "customer_id",
        [
            select_with_counter(CUSTOMERS, "customer_id", "customer_rows"),
            select_with_counter(ORDERS, "customer_id", "order_rows"),
            lookup_join(order_customers, counts_per_order, "order_id").drop("order_id"),
        ],
    )
