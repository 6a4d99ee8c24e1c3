"""Reference DuckDB SQL for the data quality reports and repairs."""

from tillroll.plans import preparation_sql as tables
from tillroll.plans.sql_terms import (
    LINE_REVENUE,
    ORDER_MONTH,
    exact_difference,
    exact_sum,
    cast_fails,
    finite_or_null,
    to_date,
    to_double,
)
from tillroll.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    RETURNS,
    SOURCES,
    Source,
)

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{source.table}' AS source_table, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(*) FILTER (trim(v, ' ') = '') AS blank_count,
           count(DISTINCT v) AS distinct_count, max(length(v))::INTEGER AS max_length,
           first(v ORDER BY n DESC, v) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {name} AS v, count({name}) OVER (PARTITION BY {name}) AS n FROM {source.table})"""
    for source in SOURCES
    for name in source.columns
)

DATE_FORMAT_AUDIT = f"""
WITH spelled AS (
    SELECT 'raw_customers' AS source_table, signup_date AS spelling FROM raw_customers
    UNION ALL SELECT 'raw_orders', order_date FROM raw_orders
    UNION ALL SELECT 'raw_returns', return_date FROM raw_returns
)
SELECT source_table,
       CASE WHEN coalesce(trim(spelling, ' '), '') = '' THEN 'missing'
            WHEN parsed IS NULL THEN 'unparsed'
            WHEN spelling LIKE '____-__-__' THEN 'iso'
            WHEN day(parsed) <= 12 AND day(parsed) <> month(parsed) THEN 'ambiguous'
            ELSE 'day_first' END AS date_form,
       count(*) AS row_count, min(parsed) AS first_date, max(parsed) AS last_date
FROM (SELECT *, {to_date("spelling")} AS parsed FROM spelled) GROUP BY ALL"""


def _duplicate_keys_sql(source: Source, cleaned_sql: str, *derived_cols: str) -> str:
    value_cols = sorted([*source.columns[1:], *derived_cols])
    conflict_exprs = ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in value_cols
    )
    return f"""
    SELECT 'clean_{source.name}' AS table_name, {source.key} AS key_value, count(*) AS row_count,
           count(DISTINCT ({", ".join(value_cols)})) AS distinct_rows,
           nullif(concat_ws(',', {conflict_exprs}), '') AS differing_columns
    FROM ({cleaned_sql}) WHERE {source.key} IS NOT NULL GROUP BY {source.key} HAVING count(*) > 1"""


DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    [
        _duplicate_keys_sql(CUSTOMERS, tables.CLEAN_CUSTOMERS),
        _duplicate_keys_sql(ORDERS, tables.CLEAN_ORDERS, "is_negative_amount"),
        _duplicate_keys_sql(ORDER_ITEMS, tables.CLEAN_ORDER_ITEMS),
        _duplicate_keys_sql(RETURNS, tables.CLEAN_RETURNS),
    ]
)

ORPHAN_ITEM_CAUSES = f"""
SELECT order_id,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN order_id IN (SELECT order_id FROM ({tables.TYPED_ORDERS}))
                THEN 'dropped_in_cleaning'
            WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'rejected_at_ingest'
            WHEN lower(trim(order_id, ' '))
                 IN (SELECT lower(trim(order_id, ' ')) FROM ({tables.CLEAN_ORDERS}))
                THEN 'misspelled_id'
            ELSE 'unknown_order' END AS cause,
       item_rows, units
FROM (SELECT order_id, count(*) AS item_rows, sum(quantity)::BIGINT AS units
      FROM ({tables.ORPHAN_ITEMS}) GROUP BY order_id)"""

ORPHAN_RETURNS = f"""
SELECT *, coalesce(order_id IN (SELECT order_id FROM raw_orders), false) AS order_in_source
FROM ({tables.CLEAN_RETURNS}) ANTI JOIN ({tables.CLEAN_ORDERS}) USING (order_id)"""

UNKNOWN_CUSTOMER_REFERENCES = f"""
SELECT customer_id, count(*) AS order_rows, {exact_sum("net_amount")} AS net_spend,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ({tables.ORDERS_ENRICHED}) ANTI JOIN raw_customers USING (customer_id) GROUP BY customer_id"""

ORDER_TOTAL_RECONCILIATION = f"""
WITH summed AS (
    SELECT order_id, count(*) AS line_count, {exact_sum(LINE_REVENUE)} AS items_amount,
           bool_or(quantity IS NULL OR unit_price IS NULL) AS has_gap
    FROM ({tables.CLEAN_ORDER_ITEMS}) GROUP BY order_id
)
SELECT order_id, total_amount, coalesce(line_count, 0) AS item_rows, items_amount,
       {exact_difference("total_amount", "items_amount")} AS difference,
       CASE WHEN line_count IS NULL THEN 'no_items'
            WHEN total_amount IS NULL OR has_gap THEN 'incomplete'
            WHEN abs(difference) <= 0.01 THEN 'match' ELSE 'mismatch' END AS outcome
FROM ({tables.CLEAN_ORDERS}) LEFT JOIN summed USING (order_id)"""

MISSING_CATEGORY_BACKFILL = f"""
WITH items AS ({tables.CLEAN_ORDER_ITEMS}), usual AS (
    SELECT product_id, category AS filled_category, count(*) AS n
    FROM items WHERE category IS NOT NULL GROUP BY product_id, category
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, category) = 1
)
SELECT item_id, order_id, product_id, filled_category, coalesce(n, 0) AS supporting_rows
FROM items LEFT JOIN usual USING (product_id) WHERE category IS NULL"""


def _normalize_numeric_text(column: str, unit_pattern: str) -> str:
    stripped = f"regexp_replace(trim({column}, ' '), '{unit_pattern}', '')"
    return rf"replace({stripped}, ',', if(regexp_full_match({stripped}, '[^.,]*,\d\d'), '.', ''))"


REJECTED_ORDERS_REPLAY = f"""
WITH respelled AS (
    SELECT *, {cast_fails("total_amount")} AS bad_total, {cast_fails("discount_pct")} AS bad_discount,
           if(bad_total, {_normalize_numeric_text("total_amount", "^[$]")}, total_amount) AS total_text,
           if(bad_discount, {_normalize_numeric_text("discount_pct", "%$")}, discount_pct) AS discount_text
    FROM raw_orders
), repaired AS (
    SELECT * REPLACE ({to_double("total_text")} AS total_amount,
                      {to_double("discount_text")} AS discount_pct)
    FROM respelled WHERE bad_total OR bad_discount
)
SELECT order_id, customer_id, order_date, status, total_amount, discount_pct,
       NOT (bad_total AND total_amount IS NULL OR bad_discount AND discount_pct IS NULL)
           AS recovered
FROM repaired"""

DUPLICATE_KEY_INFLATION = f"""
WITH orders AS ({tables.CLEAN_ORDERS}),
lines AS (SELECT order_id, {finite_or_null(LINE_REVENUE)} AS revenue FROM ({tables.CLEAN_ORDER_ITEMS})),
joins AS (
    SELECT DISTINCT order_id, 'once' AS step FROM orders
    UNION ALL SELECT order_id, 'orders' FROM orders
    UNION ALL SELECT order_id, 'customers' FROM ({tables.ORDERS_ENRICHED})
), steps AS (
    SELECT {ORDER_MONTH} AS order_month, count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_id) FILTER (copies > 1) AS multiplied_orders,
           {exact_sum("if(step = 'once', revenue, NULL)")} AS revenue_once,
           {exact_sum("if(step = 'orders', revenue, NULL)")} AS with_orders,
           {exact_sum("if(step = 'customers', revenue, NULL)")} AS reported
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id, step) AS copies FROM joins)
    JOIN lines USING (order_id)
    JOIN (SELECT order_id, min(order_date) AS order_date FROM orders GROUP BY ALL) USING (order_id)
    GROUP BY order_month
)
SELECT order_month, order_count, multiplied_orders, revenue_once,
       {exact_difference("with_orders", "revenue_once")} AS added_by_orders,
       {exact_difference("reported", "with_orders")} AS added_by_customers,
       (added_by_orders + added_by_customers) / nullif(revenue_once, 0) AS overstated_by
FROM steps"""

DAILY_VOLUME_AUDIT = f"""
WITH daily AS (SELECT order_date, count(*) AS n FROM ({tables.CLEAN_ORDERS}) GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(order_date) - 35, max(order_date), INTERVAL 1 DAY))::DATE
           AS order_date
    FROM daily
), compared AS (
    SELECT order_date, coalesce(n, 0) AS order_rows,
           quantile_disc(coalesce(n, 0), 0.5) OVER (
               PARTITION BY dayofweek(order_date) ORDER BY order_date
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
           ) AS usual_rows
    FROM calendar LEFT JOIN daily USING (order_date)
), ended AS (
    SELECT *, order_date > coalesce(
        max(order_date) FILTER (usual_rows BETWEEN 1 AND order_rows * 2) OVER (),
        max(order_date) OVER ()
    ) AS after_end
    FROM compared
)
SELECT order_date, order_rows, usual_rows,
       CASE WHEN after_end THEN 'after_end' WHEN usual_rows < 10 THEN NULL
            WHEN order_rows * 2 < usual_rows THEN 'too_few'
            WHEN order_rows > usual_rows * 2 THEN 'too_many' END AS finding
FROM ended WHERE order_rows > 0 OR (usual_rows > 0 AND NOT after_end)"""
