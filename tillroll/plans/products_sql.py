"""DuckDB SQL for the product reports."""

from tillroll.plans import preparation_sql as tables
from tillroll.plans.sql_terms import LINE_REVENUE, ORDER_MONTH, exact_sum, millionths

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT order_month, category,
       row_number() OVER (PARTITION BY order_month, category ORDER BY revenue DESC, product_id)
           ::INTEGER AS place,
       product_id, units, revenue
FROM (SELECT {ORDER_MONTH} AS order_month, category, product_id, sum(quantity)::BIGINT AS units,
             {exact_sum(LINE_REVENUE)} AS revenue
      FROM ({tables.ITEMS_WITH_ORDERS})
      WHERE product_id IS NOT NULL AND {LINE_REVENUE} IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5"""

PRODUCT_ABC_CLASSES = f"""
WITH placed AS (
    SELECT *, row_number() OVER w AS place, sum(earned) OVER w AS so_far,
           sum(earned) OVER () AS total
    FROM (SELECT product_id, sum({millionths(LINE_REVENUE)}) AS earned
          FROM ({tables.ITEMS_WITH_ORDERS}) WHERE product_id IS NOT NULL GROUP BY ALL)
    WHERE earned > 0 WINDOW w AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE / 1e6 AS revenue, place,
       (so_far::DOUBLE / 1e6) / (total::DOUBLE / 1e6) AS cumulative_share,
       CASE WHEN (so_far - earned) * 100 < total * 80 THEN 'A'
            WHEN (so_far - earned) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM placed"""

UNIT_PRICE_OUTLIERS = f"""
SELECT item_id, order_id, product_id, unit_price,
       quantile_disc(unit_price, 0.5) OVER (PARTITION BY product_id) AS median_price
FROM ({tables.CLEAN_ORDER_ITEMS})
WHERE product_id IS NOT NULL AND isfinite(unit_price) AND unit_price > 0
QUALIFY unit_price > 5 * median_price OR 5 * unit_price < median_price"""

BASKET_MEMBERS = f"""
SELECT DISTINCT order_id, product_id
FROM ({tables.CLEAN_ORDER_ITEMS}) SEMI JOIN ({tables.CLEAN_ORDERS}) USING (order_id)
WHERE product_id IS NOT NULL"""

PRODUCT_PAIR_AFFINITY = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM ({BASKET_MEMBERS}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.n AS orders_a, b.n AS orders_b, count(*) / a.n AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.n * b.n) AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 5"""


def _extend_itemsets_sql(itemsets_table: str) -> str:
    """Build SQL for frequent itemsets one product larger, with a row per matching basket."""
    return f"""
    SELECT order_id, list_append(s.products, product_id) AS products
    FROM {itemsets_table} AS s JOIN members USING (order_id)
    WHERE len(s.products) = 0 OR product_id > s.products[-1]
    QUALIFY count(*) OVER (PARTITION BY s.products, product_id)
            >= (SELECT greatest(5, count(*) / 5000) FROM baskets)"""


FREQUENT_PRODUCT_SETS = f"""
WITH members AS ({BASKET_MEMBERS}),
baskets AS (SELECT DISTINCT order_id, []::VARCHAR[] AS products FROM members),
ones AS ({_extend_itemsets_sql("baskets")}), twos AS ({_extend_itemsets_sql("ones")}),
threes AS ({_extend_itemsets_sql("twos")}), fours AS ({_extend_itemsets_sql("threes")})
SELECT products, len(products)::INTEGER AS set_size, count(*) AS order_count,
       count(*) / (SELECT count(*) FROM baskets) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY products"""
