"""Joins between customers, orders, order lines and returns.

Join keys match exactly and nulls never match. The exports do not enforce uniqueness, so duplicate
keys cause join fan-out; ``audits.repeated_keys`` reports where that happens.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import net_amount
from tillroll.operators.joins import lookup_join

ORDER_PARTITION_COLUMNS = ("order_year", "order_month")


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer attributes (null if unmatched) and the net amount to each order."""
    return lookup_join(orders, customers, "customer_id", "left").withColumn(
        "net_amount", net_amount()
    )


def with_order_partitions(orders: DataFrame) -> DataFrame:
    """Add the year and month partition columns, which are null for undated orders."""
    return orders.withColumns(
        {"order_year": F.year("order_date"), "order_month": F.month("order_date")}
    )


def join_lines_with_orders(items: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Build the line-level fact table. Order-level amounts are repeated per line, not allocated."""
    return lookup_join(items, enriched_orders, "order_id")


def find_orphan_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct order lines with no matching cleaned order.

    ``items`` may still contain exact duplicates: deduplicating the few orphans is much cheaper.
    """
    return lookup_join(
        items, orders.select("order_id").distinct(), "order_id", "anti"
    ).distinct()


def join_returns_with_orders(
    returns: DataFrame, enriched_orders: DataFrame
) -> DataFrame:
    """Inner-join returns to orders, flagging any single refund above the order's net amount."""
    order_details = enriched_orders.select(
        "order_id", "customer_id", "customer_tier", "net_amount"
    )
    return lookup_join(returns, order_details, "order_id").withColumn(
        "refund_exceeds_order", F.col("refund_amount") > F.col("net_amount")
    )
