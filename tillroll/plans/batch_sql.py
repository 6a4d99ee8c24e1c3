"""Reference DuckDB SQL for the quality gate checks."""

from tillroll.plans.preparation_sql import REJECTED_ROWS
from tillroll.plans.revenue_sql import CATEGORY_REVENUE_SHARE

QUALITY_GATE = f"""
WITH sizes AS (
    SELECT 'raw_customers' AS subject, count(*) AS n, count(customer_id) AS keyed FROM raw_customers
    UNION ALL SELECT 'raw_orders', count(*), count(order_id || customer_id) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', count(*), count(item_id) FROM raw_order_items
    UNION ALL SELECT 'raw_returns', count(*), count(return_id) FROM raw_returns
), rejects AS (
    SELECT source_table AS subject, count(*) AS rejected FROM ({REJECTED_ROWS}) GROUP BY ALL
), ratios AS (
    SELECT 'reject_ratio' AS check_name, subject, coalesce(rejected, 0) / nullif(n, 0) AS observed
    FROM sizes LEFT JOIN rejects USING (subject)
    UNION ALL SELECT 'null_key_ratio', subject, (n - keyed) / nullif(n, 0) FROM sizes
)
SELECT *, coalesce(observed <= 0.05, false) AS passed FROM ratios
UNION ALL SELECT 'row_count', subject, n, n >= 1 FROM sizes
UNION ALL
SELECT 'share_sum', 'category_revenue_share', count(*), count(*) = 0
FROM (SELECT order_month FROM ({CATEGORY_REVENUE_SHARE}) GROUP BY order_month
      HAVING abs(sum(monthly_revenue_share) - 1) > 0.000001)"""
