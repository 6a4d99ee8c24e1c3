"""DuckDB SQL for the return and refund reports."""

from tillroll.plans import preparation_sql as tables
from tillroll.plans.incremental_sql import CUSTOMER_HISTORY
from tillroll.plans.sql_terms import (
    NET_AMOUNT,
    exact_difference,
    exact_sum,
    finite_or_null,
)

_IS_RETURNED = (
    f"coalesce(order_id IN (SELECT order_id FROM ({tables.CLEAN_RETURNS})), false)"
)
_RETURN_RATE_COLUMNS = """count(*) AS total_orders, count(*) FILTER (returned) AS returned_orders,
           count(*) FILTER (returned) / count(*) AS return_rate"""

RETURN_RATE_BY_CATEGORY = f"""
SELECT category, {_RETURN_RATE_COLUMNS}
FROM (SELECT DISTINCT order_id, category, {_IS_RETURNED} AS returned FROM ({tables.ITEMS_WITH_ORDERS}))
GROUP BY category"""

RETURN_RATE_BY_TIER = f"""
SELECT customer_tier, {_RETURN_RATE_COLUMNS}
FROM (SELECT customer_tier, {_IS_RETURNED} AS returned FROM ({tables.ORDERS_ENRICHED}))
GROUP BY customer_tier"""

TOP_REFUND_CUSTOMERS = f"""
SELECT customer_id, {exact_sum("refund_amount")} AS total_refund_amount
FROM ({tables.RETURNS_ENRICHED}) GROUP BY customer_id
ORDER BY total_refund_amount DESC NULLS LAST, customer_id LIMIT 10"""

RETURN_RATE_BY_TIER_AT_ORDER = f"""
SELECT tier_at_order, {_RETURN_RATE_COLUMNS},
       count(*) FILTER (tier_at_order IS DISTINCT FROM customer_tier) AS retiered_orders
FROM (
    SELECT o.customer_tier, {_IS_RETURNED} AS returned,
           if(h.version IS NULL, o.customer_tier, h.customer_tier) AS tier_at_order
    FROM ({tables.ORDERS_ENRICHED}) AS o LEFT JOIN ({CUSTOMER_HISTORY}) AS h
      ON h.customer_id = o.customer_id AND h.valid_from <= o.order_date
     AND o.order_date < coalesce(h.valid_to, 'infinity')
) GROUP BY tier_at_order"""

RETURN_RATE_BY_DISCOUNT = f"""
SELECT CASE WHEN discount_pct < 0 THEN NULL WHEN discount_pct = 0 THEN 0
            WHEN discount_pct <= 5 THEN 5 WHEN discount_pct <= 10 THEN 10
            WHEN discount_pct <= 20 THEN 20 WHEN discount_pct <= 50 THEN 50
            WHEN discount_pct <= 100 THEN 100 END AS discount_up_to,
       {_RETURN_RATE_COLUMNS}, {exact_sum(finite_or_null("total_amount"))} AS gross_revenue,
       {exact_sum(finite_or_null(f"total_amount - {NET_AMOUNT}"))} AS discounts_given
FROM (SELECT *, {_IS_RETURNED} AS returned FROM ({tables.CLEAN_ORDERS})) GROUP BY discount_up_to"""

PRODUCT_RETURN_RATES = f"""
WITH pairs AS (
    SELECT DISTINCT order_id, product_id, {_IS_RETURNED} AS returned
    FROM ({tables.CLEAN_ORDER_ITEMS}) SEMI JOIN ({tables.CLEAN_ORDERS}) USING (order_id)
    WHERE product_id IS NOT NULL
), overall AS (
    SELECT count(DISTINCT order_id) FILTER (returned) / count(DISTINCT order_id) AS rate FROM pairs
)
SELECT *, return_rate / nullif((SELECT rate FROM overall), 0) AS rate_ratio
FROM (SELECT product_id, {_RETURN_RATE_COLUMNS} FROM pairs GROUP BY product_id)"""

RETURN_LAG_BY_REASON = f"""
WITH lags AS (
    SELECT nullif(lower(trim(reason, ' ')), '') AS reason,
           (return_date - ordered_on)::INTEGER AS waited
    FROM ({tables.CLEAN_RETURNS})
    JOIN (SELECT order_id, min(order_date) AS ordered_on FROM ({tables.CLEAN_ORDERS}) GROUP BY ALL)
    USING (order_id)
), reasons AS (
    SELECT reason, count(*) AS return_count, count(*) FILTER (waited < 0) AS early_count,
           list(waited ORDER BY waited) FILTER (waited >= 0) AS sorted
    FROM lags WHERE waited IS NOT NULL GROUP BY reason
)
SELECT reason, return_count, early_count, list_sum(sorted) / len(sorted) AS mean_days,
       sorted[(len(sorted) + 1) // 2] AS median_days,
       sorted[(len(sorted) * 9 + 9) // 10] AS p90_days
FROM reasons"""

OVER_REFUNDED_ORDERS = f"""
WITH paid AS (
    SELECT order_id, round(max({NET_AMOUNT}) * 1e6) / 1e6 AS net_amount
    FROM ({tables.CLEAN_ORDERS}) GROUP BY ALL
), refunded AS (
    SELECT order_id, count(*) AS refund_count, {exact_sum("refund_amount")} AS refund_total
    FROM (SELECT DISTINCT * FROM ({tables.CLEAN_RETURNS}))
    WHERE refund_amount IS NOT NULL GROUP BY ALL
)
SELECT order_id, net_amount, refund_count, refund_total,
       {exact_difference("refund_total", "net_amount")} AS excess
FROM paid JOIN refunded USING (order_id) WHERE refund_total > net_amount"""
