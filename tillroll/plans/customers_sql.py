"""Reference DuckDB SQL for the customer reports."""

from tillroll.plans import preparation_sql as tables
from tillroll.plans.sql_terms import exact_sum, finite_or_null

CUSTOMER_COUNTRY_RANK = f"""
SELECT *, rank() OVER (PARTITION BY country ORDER BY lifetime_net_spend DESC NULLS LAST)::INTEGER
          AS spend_rank
FROM (SELECT country, customer_id, {exact_sum("net_amount")} AS lifetime_net_spend
      FROM ({tables.ORDERS_ENRICHED}) GROUP BY ALL)"""

ROLLING_7D_ORDERS = f"""
SELECT *, count(*) OVER (
    PARTITION BY customer_id ORDER BY order_date
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
) AS rolling_7d_order_count
FROM ({tables.ORDERS_ENRICHED})"""

ROLLING_7D_ACTIVE_CUSTOMERS = f"""
WITH dated AS (SELECT * FROM ({tables.ORDERS_ENRICHED}) WHERE order_date IS NOT NULL)
SELECT country, order_date + age::INTEGER AS window_end,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) FILTER (age = 0) AS day_customers, count(*) AS order_rows
FROM (SELECT *, unnest(range(7)) AS age FROM dated)
WHERE order_date + age::INTEGER <= (SELECT max(order_date) FROM dated) GROUP BY ALL"""

CUSTOMER_LIFETIME_SUMMARY = f"""
WITH spent AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           {exact_sum("net_amount")} AS net_spend
    FROM ({tables.ORDERS_ENRICHED}) GROUP BY ALL
), refunded AS (
    SELECT customer_id, count(DISTINCT order_id) AS returned_orders,
           {exact_sum("refund_amount")} AS refund_total
    FROM ({tables.RETURNS_ENRICHED}) GROUP BY ALL
), favourites AS (
    SELECT customer_id, category AS top_category FROM ({tables.ITEMS_WITH_ORDERS})
    WHERE category IS NOT NULL GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, coalesce(order_count, 0) AS order_count, first_order_date, last_order_date,
       coalesce(net_spend, 0) AS net_spend, coalesce(returned_orders, 0) AS returned_orders,
       coalesce(refund_total, 0) AS refund_total, top_category
FROM (SELECT customer_id FROM raw_customers UNION SELECT customer_id FROM spent)
LEFT JOIN spent USING (customer_id) LEFT JOIN refunded USING (customer_id)
LEFT JOIN favourites USING (customer_id) WHERE customer_id IS NOT NULL"""

CUSTOMER_RFM_SCORES = f"""
WITH measures AS (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS order_count,
           coalesce({exact_sum(finite_or_null("net_amount"))}, 0) AS net_spend, count(*) OVER () AS n
    FROM ({tables.ORDERS_ENRICHED}) WHERE order_date IS NOT NULL GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // n)::INTEGER AS spend_score
FROM measures"""

SIGNUP_COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(signup_date)) AS cohort
          FROM ({tables.CLEAN_CUSTOMERS}) WHERE customer_id IS NOT NULL GROUP BY ALL)
)
SELECT strftime(cohort, '%Y-%m') AS signup_month,
       date_diff('month', cohort, order_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM cohorts JOIN ({tables.CLEAN_ORDERS}) USING (customer_id)
WHERE order_date >= cohort GROUP BY 1, 2, 3"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id,
           CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END AS address
    FROM (SELECT customer_id, email FROM raw_customers
          UNION ALL SELECT customer_id, email FROM customer_updates)
    WHERE customer_id IS NOT NULL
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS hub
    FROM uses WHERE address IS NOT NULL
), links AS (
    SELECT customer_id AS here, hub AS there FROM spokes UNION SELECT hub, customer_id FROM spokes
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM uses
    WHERE customer_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id"""

MONTHLY_BUYER_FLOWS = f"""
WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS first_day
    FROM ({tables.CLEAN_ORDERS}) WHERE order_date IS NOT NULL
), compared AS (
    SELECT *, min(first_day) OVER (PARTITION BY customer_id) = first_day AS is_new
    FROM (SELECT *, true AS here FROM visits)
    FULL JOIN (SELECT customer_id, first_day + INTERVAL 1 MONTH AS first_day, true AS was_here
               FROM visits) USING (customer_id, first_day)
)
SELECT strftime(first_day, '%Y-%m') AS order_month, count(here) AS buyers,
       count(here) FILTER (is_new) AS new_buyers, count(here) FILTER (was_here) AS retained_buyers,
       count(here) FILTER (was_here IS NULL AND NOT is_new) AS won_back_buyers,
       count(*) FILTER (here IS NULL) AS lapsed_buyers
FROM compared GROUP BY order_month HAVING buyers > 0"""
