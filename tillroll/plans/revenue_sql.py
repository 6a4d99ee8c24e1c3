"""DuckDB SQL for the revenue reports."""

from tillroll.plans import preparation_sql as tables
from tillroll.plans.sql_terms import (
    LINE_REVENUE,
    NET_AMOUNT,
    ORDER_MONTH,
    exact_sum,
    finite_or_null,
)


def category_shares_sql(order_lines_query: str) -> str:
    month_total = exact_sum("category_revenue", "OVER (PARTITION BY order_month)")
    return f"""
    SELECT *, category_revenue / nullif({month_total}, 0) AS monthly_revenue_share
    FROM (SELECT {ORDER_MONTH} AS order_month, category,
                 {exact_sum(LINE_REVENUE)} AS category_revenue
          FROM ({order_lines_query}) GROUP BY ALL)"""


CATEGORY_REVENUE_SHARE = category_shares_sql(tables.ITEMS_WITH_ORDERS)

CATEGORY_REVENUE_GROWTH = f"""
WITH dated AS (
    SELECT category, (order_month || '-01')::DATE AS first_day, category_revenue
    FROM ({CATEGORY_REVENUE_SHARE}) WHERE order_month IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM dated
), gapless AS (
    SELECT m.first_day, c.category, coalesce(d.category_revenue, 0) AS revenue
    FROM calendar AS m CROSS JOIN (SELECT DISTINCT category FROM dated) AS c
    LEFT JOIN dated AS d ON d.first_day = m.first_day AND d.category IS NOT DISTINCT FROM c.category
)
SELECT strftime(first_day, '%Y-%m') AS order_month, category, revenue,
       (revenue - lag(revenue, 1) OVER w) / nullif(lag(revenue, 1) OVER w, 0) AS month_growth,
       (revenue - lag(revenue, 12) OVER w) / nullif(lag(revenue, 12) OVER w, 0) AS year_growth,
       {exact_sum("revenue", "OVER this_year")} AS year_to_date
FROM gapless
WINDOW w AS (PARTITION BY category ORDER BY first_day),
       this_year AS (PARTITION BY category, year(first_day) ORDER BY first_day)"""

NET_REVENUE_CUBE = f"""
SELECT grouping(order_month, country, customer_tier)::INTEGER AS rollup_level,
       order_month, country, customer_tier, count(*) AS order_rows,
       count(DISTINCT customer_id) AS buyers,
       {exact_sum("total_amount")} AS gross_revenue, {exact_sum("net_amount")} AS net_revenue
FROM (SELECT *, {ORDER_MONTH} AS order_month FROM ({tables.ORDERS_ENRICHED}))
GROUP BY CUBE (order_month, country, customer_tier) HAVING count(*) > 0"""

CATEGORY_NET_AFTER_REFUNDS = f"""
WITH nets AS (
    SELECT order_id, max({finite_or_null(NET_AMOUNT)}) AS net FROM ({tables.CLEAN_ORDERS}) GROUP BY ALL
), refunds AS (
    SELECT order_id, sum({finite_or_null("refund_amount")}) AS refund
    FROM (SELECT DISTINCT * FROM ({tables.CLEAN_RETURNS})) GROUP BY ALL
), weighted AS (
    SELECT order_id, category,
           {LINE_REVENUE} / sum({LINE_REVENUE}) OVER (PARTITION BY order_id) AS weight
    FROM ({tables.CLEAN_ORDER_ITEMS}) WHERE {finite_or_null(LINE_REVENUE)} > 0
)
SELECT category, count(DISTINCT order_id) AS order_count, sum(net * weight) AS allocated_net,
       sum(coalesce(refund, 0) * weight) AS allocated_refund,
       allocated_net - allocated_refund AS net_after_refunds
FROM weighted JOIN nets USING (order_id) LEFT JOIN refunds USING (order_id)
WHERE net IS NOT NULL GROUP BY category"""

CATEGORY_REVENUE_BRIDGE = f"""
WITH sales AS (
    SELECT date_trunc('month', order_date) AS first_day, category, product_id,
           sum(quantity) AS units, {exact_sum(LINE_REVENUE)} AS revenue
    FROM ({tables.ITEMS_WITH_ORDERS})
    WHERE order_date IS NOT NULL AND quantity > 0 AND isfinite({LINE_REVENUE}) GROUP BY ALL
), compared AS (
    SELECT coalesce(n.first_day, e.first_day) AS order_date,
           coalesce(n.category, e.category) AS category, n.revenue AS later, e.revenue AS earlier,
           e.revenue / e.units * n.units AS at_old_price
    FROM sales AS n
    FULL JOIN (SELECT * REPLACE (first_day + INTERVAL 1 YEAR AS first_day) FROM sales) AS e
      ON n.first_day = e.first_day AND n.category IS NOT DISTINCT FROM e.category
     AND n.product_id IS NOT DISTINCT FROM e.product_id
)
SELECT {ORDER_MONTH} AS order_month, category, {exact_sum("earlier")} AS earlier_revenue,
       {exact_sum("coalesce(at_old_price - earlier, 0)")} AS volume_effect,
       {exact_sum("coalesce(later - at_old_price, 0)")} AS price_effect,
       {exact_sum("if(at_old_price IS NULL, coalesce(later, -earlier), 0)")} AS range_effect,
       {exact_sum("later")} AS revenue
FROM compared GROUP BY ALL HAVING count(earlier) > 0 AND count(later) > 0"""
