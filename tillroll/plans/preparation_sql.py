"""DuckDB SQL for the typed, cleaned and joined tables."""

from tillroll.plans.sql_terms import (
    NET_AMOUNT,
    cast_fails,
    to_date,
    to_double,
    to_integer,
)

ORDER_CAST_FAILS = f"({cast_fails('total_amount')} OR {cast_fails('discount_pct')})"


def typed_orders_sql(raw_table: str) -> str:
    return f"""
    SELECT order_id, customer_id, order_date, status,
           {to_double("total_amount")} AS total_amount, {to_double("discount_pct")} AS discount_pct
    FROM {raw_table} AS raw WHERE NOT {ORDER_CAST_FAILS}"""


def clean_orders_sql(raw_table: str) -> str:
    return f"""
    SELECT * REPLACE ({to_date("order_date")} AS order_date), total_amount < 0 AS is_negative_amount
    FROM (SELECT DISTINCT * FROM ({typed_orders_sql(raw_table)}))
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL"""


def orders_enriched_sql(orders_query: str) -> str:
    return f"""
    SELECT o.customer_id, o.* EXCLUDE (customer_id), c.* EXCLUDE (customer_id),
           {NET_AMOUNT} AS net_amount
    FROM ({orders_query}) AS o LEFT JOIN ({CLEAN_CUSTOMERS}) AS c ON o.customer_id = c.customer_id"""


def items_with_orders_sql(orders_query: str) -> str:
    return f"""
    SELECT i.order_id, i.* EXCLUDE (order_id), o.* EXCLUDE (order_id)
    FROM ({CLEAN_ORDER_ITEMS}) AS i JOIN ({orders_query}) AS o ON i.order_id = o.order_id"""


TYPED_CUSTOMERS = """
SELECT customer_id, signup_date, country, customer_tier, email FROM raw_customers"""

TYPED_ORDERS = typed_orders_sql("raw_orders")

TYPED_ORDER_ITEMS = f"""
SELECT item_id, order_id, product_id, {to_integer("quantity")} AS quantity,
       {to_double("unit_price")} AS unit_price, category
FROM raw_order_items WHERE NOT ({cast_fails("quantity", to_integer)} OR {cast_fails("unit_price")})"""

TYPED_RETURNS = f"""
SELECT return_id, order_id, return_date, reason, {to_double("refund_amount")} AS refund_amount
FROM raw_returns WHERE NOT {cast_fails("refund_amount")}"""

REJECTED_ROWS = f"""
SELECT * FROM (
    SELECT 'raw_orders' AS source_table, order_id AS record_id,
           [order_id, customer_id, order_date, status, total_amount, discount_pct] AS raw_values,
           concat_ws(',', CASE WHEN {cast_fails("total_amount")} THEN 'total_amount' END,
                     CASE WHEN {cast_fails("discount_pct")} THEN 'discount_pct' END) AS failed_columns
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', item_id,
           [item_id, order_id, product_id, quantity, unit_price, category],
           concat_ws(',', CASE WHEN {cast_fails("quantity", to_integer)} THEN 'quantity' END,
                     CASE WHEN {cast_fails("unit_price")} THEN 'unit_price' END)
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_returns', return_id, [return_id, order_id, return_date, reason, refund_amount],
           CASE WHEN {cast_fails("refund_amount")} THEN 'refund_amount' END
    FROM raw_returns
) WHERE failed_columns <> ''"""

CLEAN_CUSTOMERS = f"""
SELECT * REPLACE ({to_date("signup_date")} AS signup_date, lower(customer_tier) AS customer_tier)
FROM (SELECT DISTINCT * FROM ({TYPED_CUSTOMERS}))"""

CLEAN_ORDERS = clean_orders_sql("raw_orders")

CLEAN_ORDER_ITEMS = f"SELECT DISTINCT * FROM ({TYPED_ORDER_ITEMS})"

CLEAN_RETURNS = f"""
SELECT * REPLACE ({to_date("return_date")} AS return_date)
FROM (SELECT DISTINCT * FROM ({TYPED_RETURNS}))"""

CLEAN_ALL_SOURCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, raw AS raw_rows, raw - typed AS rejected_rows,
           typed - different AS repeats_removed, different - kept AS null_key_rows,
           kept AS clean_rows, undated AS undated_rows
    FROM (SELECT (SELECT count(*) FROM {table}) AS raw,
                 (SELECT count(*) FROM ({typed_query})) AS typed,
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM ({typed_query}))) AS different,
                 count(*) AS kept, count(*) FILTER ({null_date_predicate}) AS undated
          FROM ({cleaned_query}))"""
    for table, typed_query, cleaned_query, null_date_predicate in (
        ("raw_customers", TYPED_CUSTOMERS, CLEAN_CUSTOMERS, "signup_date IS NULL"),
        ("raw_orders", TYPED_ORDERS, CLEAN_ORDERS, "order_date IS NULL"),
        ("raw_order_items", TYPED_ORDER_ITEMS, CLEAN_ORDER_ITEMS, "false"),
        ("raw_returns", TYPED_RETURNS, CLEAN_RETURNS, "return_date IS NULL"),
    )
)

ORDERS_ENRICHED = orders_enriched_sql(CLEAN_ORDERS)

ORDERS_ENRICHED_PARQUET = f"""
SELECT *, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month
FROM ({ORDERS_ENRICHED})"""

ITEMS_WITH_ORDERS = items_with_orders_sql(ORDERS_ENRICHED)

ORPHAN_ITEMS = f"""
SELECT order_id, item_id, product_id, quantity, unit_price, category
FROM ({CLEAN_ORDER_ITEMS}) ANTI JOIN ({CLEAN_ORDERS}) USING (order_id)"""

RETURNS_ENRICHED = f"""
SELECT order_id, return_id, return_date, reason, refund_amount, customer_id, customer_tier,
       net_amount, refund_amount > net_amount AS refund_exceeds_order
FROM ({CLEAN_RETURNS}) JOIN ({ORDERS_ENRICHED}) USING (order_id)"""

_TRIMMED_TEXT = ", ".join(
    f"nullif(regexp_replace({column}, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') AS {column}"
    for column in ("order_id", "return_id", "reason", "customer_id", "customer_tier")
)
EXPORT_RETURNS = f"SELECT * REPLACE ({_TRIMMED_TEXT}) FROM ({RETURNS_ENRICHED})"

CUSTOMER_SAMPLE_EXTRACT = """
WITH owners AS (SELECT DISTINCT customer_id, order_id FROM raw_orders),
belongings AS (
    SELECT customer_id, 'customer' AS kind FROM raw_customers
    UNION ALL SELECT customer_id, 'order' FROM raw_orders
    UNION ALL SELECT customer_id, 'item' FROM owners JOIN raw_order_items USING (order_id)
    UNION ALL SELECT customer_id, 'return' FROM owners JOIN raw_returns USING (order_id)
)
SELECT customer_id,
       count(*) FILTER (kind = 'customer') AS customer_rows,
       count(*) FILTER (kind = 'order') AS order_rows,
       count(*) FILTER (kind = 'item') AS item_rows,
       count(*) FILTER (kind = 'return') AS return_rows
FROM belongings WHERE sha256(customer_id) LIKE '0%' GROUP BY customer_id"""
