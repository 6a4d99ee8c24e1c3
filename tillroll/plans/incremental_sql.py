"""Reference DuckDB SQL for the state of each table after applying the change feeds."""

from tillroll.plans import preparation_sql as tables
from tillroll.plans.revenue_sql import category_shares_sql
from tillroll.plans.sql_terms import exact_sum, to_date, to_double

USABLE_ORDER_UPDATES = f"""
SELECT DISTINCT * REPLACE ({to_date("order_date")} AS order_date,
    {to_double("total_amount")} AS total_amount, {to_double("discount_pct")} AS discount_pct)
FROM order_updates
WHERE order_id IS NOT NULL
  AND (is_deleted OR customer_id IS NOT NULL AND NOT {tables.ORDER_CAST_FAILS})"""

ORDERS_UPSERT = f"""
WITH winners AS (
    SELECT * FROM ({USABLE_ORDER_UPDATES})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_update_id
FROM ({tables.CLEAN_ORDERS}) ANTI JOIN winners USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_date, status, total_amount, discount_pct, total_amount < 0,
       update_id
FROM winners WHERE NOT is_deleted"""

CUSTOMERS_UPSERT = f"""
SELECT *, NULL::BIGINT AS last_update_id
FROM ({tables.CLEAN_CUSTOMERS}) ANTI JOIN customer_updates USING (customer_id)
UNION ALL
SELECT customer_id, {to_date("signup_date")}, country, lower(customer_tier), email, update_id
FROM customer_updates WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1"""

CUSTOMER_HISTORY = """
WITH settled AS (
    SELECT customer_id, changed_at, country, lower(customer_tier) AS customer_tier, email
    FROM customer_updates WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), openings AS (
    SELECT * FROM settled
    QUALIFY [country, customer_tier, email] IS DISTINCT FROM
            lag([country, customer_tier, email]) OVER (PARTITION BY customer_id ORDER BY changed_at)
)
SELECT customer_id, row_number() OVER w::INTEGER AS version, country, customer_tier, email,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM openings WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)"""

ENRICHED_MONTH_REFRESH = f"""
SELECT year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
       count(*) FILTER (NOT refreshed) AS rows_before, count(*) FILTER (refreshed) AS rows_after,
       {exact_sum("net_amount")} AS net_after,
       bool_or(order_id IN (SELECT order_id FROM ({USABLE_ORDER_UPDATES}))) AS rewritten
FROM (SELECT order_id, order_date, NULL AS net_amount, false AS refreshed
      FROM ({tables.ORDERS_ENRICHED})
      UNION ALL
      SELECT order_id, order_date, net_amount, true FROM ({tables.orders_enriched_sql(ORDERS_UPSERT)}))
GROUP BY 1, 2"""

CATEGORY_SHARE_REFRESH = category_shares_sql(
    tables.items_with_orders_sql(tables.orders_enriched_sql(ORDERS_UPSERT))
)

ORDER_STATUS_TRANSITIONS = f"""
WITH entries AS (
    SELECT *, lag(to_status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id)
              AS from_status
    FROM (SELECT order_id, changed_at, update_id,
                 if(is_deleted, '(deleted)', lower(trim(status, ' '))) AS to_status
          FROM ({USABLE_ORDER_UPDATES}))
    WHERE to_status <> '' QUALIFY to_status IS DISTINCT FROM from_status
), stays AS (
    SELECT *, (epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER w) // 1000000 AS stayed
    FROM entries WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(stayed) / 3600 AS mean_hours,
       max(stayed) / 3600 AS longest_hours
FROM stays WHERE from_status IS NOT NULL GROUP BY ALL"""
