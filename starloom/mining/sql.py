"""Brute-force statements of the exact mining results, in DuckDB SQL over the raw tables. The tests compare both."""

from starloom.models.sql import DISTINCT_SALES_LINES, PRODUCT_HIERARCHY, SALES_LINES

BASKETS = f"SELECT DISTINCT sales_order_id AS basket, product_id FROM ({SALES_LINES})"

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH member AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM ({BASKETS}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
       b.orders AS orders_b, pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
       pair_orders * (SELECT count(DISTINCT basket) FROM member) / (orders_a * orders_b) AS lift
FROM member a JOIN member b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE member AS ({BASKETS}),
held (basket, items, order_count) AS (
    SELECT basket, [product_id], count(*) OVER (PARTITION BY product_id) AS n FROM member QUALIFY n >= 20
    UNION ALL
    SELECT basket, list_append(items, product_id), count(*) OVER (PARTITION BY items, product_id) AS n
    FROM held JOIN member USING (basket) WHERE product_id > items[-1] AND len(items) < 4 QUALIFY n >= 20)
SELECT DISTINCT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
       len(items)::INT AS set_size, order_count
FROM held WHERE len(items) > 1
"""

PRODUCT_AFFINITY_GROUPS = f"""
WITH RECURSIVE link AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM ({PRODUCTS_BOUGHT_TOGETHER}) WHERE 10 * pair_orders >= orders_a + orders_b - pair_orders),
reach (product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM ({BASKETS})
    UNION
    SELECT other, origin FROM reach JOIN link USING (product_id) WHERE origin < other)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(origin) AS group_id FROM reach GROUP BY 1)
"""

UNIT_PRICE_OUTLIERS = f"""
WITH RECURSIVE trimmed AS (
    SELECT sales_order_detail_id, product_id, online, unit_price, (unit_price * 10000)::HUGEINT AS x,
           0 AS pass, false AS removed, true AS changing
    FROM ({DISTINCT_SALES_LINES}) WHERE unit_price IS NOT NULL
    UNION ALL
    SELECT sales_order_detail_id, product_id, online, unit_price, x, pass + 1, far,
           bool_or(far) OVER (PARTITION BY product_id, online)
    FROM (SELECT *, (n * x - total) * (n * x - total) * (n - 1) > 9 * n * (n * squares - total * total) AS far
          FROM (SELECT *, count(*) OVER peers AS n, sum(x) OVER peers AS total, sum(x * x) OVER peers AS squares
                FROM trimmed WHERE changing AND NOT removed WINDOW peers AS (PARTITION BY product_id, online))))
SELECT sales_order_detail_id, product_id, online AS online_order_flag, unit_price, pass AS removed_in_round
FROM trimmed WHERE removed
"""

DISCOUNT_RESPONSE = f"""
SELECT category_name, online AS online_order_flag, n AS line_count,
       (y - spread_xy / nullif(spread_x, 0) * x) / n AS intercept,
       10000 * spread_xy / nullif(spread_x, 0) AS slope,
       spread_xy / nullif(spread_x, 0) * spread_xy / nullif(spread_y, 0) AS r_squared
FROM (SELECT ifnull(category, 'N/A') AS category_name, online, count(*) AS n, sum(points) AS x, sum(quantity) AS y,
             n * sum(points * points) - x * x AS spread_x, n * sum(quantity * quantity) - y * y AS spread_y,
             n * sum(points * quantity) - x * y AS spread_xy
      FROM (SELECT *, (ifnull(unit_price_discount, 0) * 10000)::HUGEINT AS points, order_qty::HUGEINT AS quantity
            FROM ({DISTINCT_SALES_LINES}) LEFT JOIN ({PRODUCT_HIERARCHY}) USING (product_id)
            WHERE order_qty IS NOT NULL)
      GROUP BY 1, 2)
"""
