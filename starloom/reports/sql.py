"""What each report must show, stated in DuckDB SQL over the raw tables. The tests compare both."""

from starloom.models.sql import (
    CONVERTED_SALES_LINES,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SALESPERSON,
    DIM_TERRITORY,
    FACT_SALES,
    PRODUCT_HIERARCHY,
    RATE_CHANGES,
    RATING_SUMMARY,
    SALES_LINES,
    STG_DATE,
    STG_TERRITORY,
    USD_RATES,
)

CATEGORY_SALES_LINES = f"""
SELECT *, ifnull(category, 'N/A') AS category_name
FROM ({SALES_LINES}) LEFT JOIN ({PRODUCT_HIERARCHY}) USING (product_id)
"""

REVENUE = "ifnull(sum(amount), 0)::DECIMAL(28,4) AS revenue"
UNITS = "ifnull(sum(order_qty), 0)::BIGINT AS units"
ORDER_COUNT = "count(DISTINCT sales_order_id) AS order_count"

SALES_CALENDAR_ROLLUP = f"""
SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN quarter IS NOT NULL THEN 'quarter'
            WHEN half_year IS NOT NULL THEN 'half_year' WHEN year IS NOT NULL THEN 'year' ELSE 'total' END AS grain,
       year, half_year, quarter, month, count(*) AS line_count, {ORDER_COUNT}, {UNITS}, {REVENUE},
       sum(amount_pln)::DECIMAL(28,4) AS revenue_pln
FROM ({CONVERTED_SALES_LINES}) JOIN ({DIM_DATE}) ON full_date = order_day
GROUP BY ROLLUP (year, half_year, quarter, month) HAVING count(*) > 0
"""

SALES_TERRITORY_ROLLUP = f"""
WITH sale AS (
    SELECT year(order_day)::INT AS year, ifnull(territory_group, 'N/A') AS territory_group,
           ifnull(country_name, 'N/A') AS country_name, territory_id, sales_order_id, customer_id, amount,
           sum(amount) OVER (PARTITION BY year(order_day)) AS year_revenue
    FROM ({SALES_LINES}) LEFT JOIN ({STG_TERRITORY}) USING (territory_id))
SELECT year,
       CASE grouping(country_name, territory_id) WHEN 0 THEN 'territory' WHEN 1 THEN 'country' ELSE 'group' END
           AS grain,
       territory_group, country_name, territory_id, {ORDER_COUNT}, count(DISTINCT customer_id) AS customer_count,
       {REVENUE}, sum(amount) / nullif(max(year_revenue), 0) AS share_of_year
FROM sale GROUP BY year, territory_group, ROLLUP (country_name, territory_id)
"""

SALES_CUBE = f"""
SELECT year(order_day)::INT AS year, category_name, ifnull(group_name, 'N/A') AS territory_group,
       online AS online_order_flag, count(*) AS line_count, {ORDER_COUNT}, {UNITS}, {REVENUE}
FROM ({CATEGORY_SALES_LINES}) LEFT JOIN sales_territory USING (territory_id)
GROUP BY CUBE (1, 2, 3, 4) HAVING count(*) > 0
"""

SALES_GROWTH_BY_CATEGORY = f"""
WITH sale AS ({CATEGORY_SALES_LINES}),
grid AS (
    SELECT category_name,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM sale))::DATE
               AS month_start
    FROM (SELECT DISTINCT category_name FROM sale))
SELECT *, lag(revenue) OVER series AS previous_month_revenue, lag(revenue, 12) OVER series AS previous_year_revenue,
       if(previous_month_revenue > 0, (revenue - previous_month_revenue) / previous_month_revenue, NULL)
           AS month_growth,
       if(previous_year_revenue > 0, (revenue - previous_year_revenue) / previous_year_revenue, NULL) AS year_growth
FROM (SELECT category_name, month_start, {REVENUE}
      FROM grid LEFT JOIN sale USING (category_name, month_start) GROUP BY ALL)
WINDOW series AS (PARTITION BY category_name ORDER BY month_start)
"""

REVENUE_BRIDGE_BY_CATEGORY = f"""
WITH sold AS (SELECT *, date_trunc('quarter', order_day)::DATE AS started FROM ({SALES_LINES})),
compared AS (
    SELECT product_id, (started + to_years(years))::DATE AS quarter_start,
           sum((1 - years) * ifnull(order_qty, 0)) AS units, sum(years * ifnull(order_qty, 0)) AS old_units,
           sum(if(years = 0, amount, 0)) AS earned, sum(if(years = 1, amount, 0)) AS old_earned
    FROM sold, (VALUES (0), (1)) shifts(years)
    WHERE order_day + to_years(years) <= (SELECT max(order_day) FROM sold) GROUP BY 1, 2)
SELECT ifnull(category, 'N/A') AS category_name, quarter_start, sum(old_earned)::DECIMAL(28,4) AS previous_year_revenue,
       sum(if(units > 0 AND old_units <= 0, earned - old_earned, 0))::DECIMAL(28,4) AS new_products,
       sum(if(units <= 0 AND old_units > 0, earned - old_earned, 0))::DECIMAL(28,4) AS lost_products,
       (sum(if(least(units, old_units) > 0, (old_earned * 10000)::HUGEINT * (units - old_units) // old_units, 0))
           ::DECIMAL(28,0) * 0.0001)::DECIMAL(28,4) AS volume_effect,
       (sum(earned - old_earned) - new_products - lost_products - volume_effect)::DECIMAL(28,4) AS price_effect,
       sum(earned)::DECIMAL(28,4) AS revenue,
       least((quarter_start + INTERVAL 3 MONTH)::DATE - 1, (SELECT max(order_day) FROM sold)) AS compared_until
FROM compared LEFT JOIN ({PRODUCT_HIERARCHY}) USING (product_id)
WHERE quarter_start BETWEEN (SELECT min(started) + INTERVAL 1 YEAR FROM sold) AND (SELECT max(started) FROM sold)
GROUP BY 1, 2
"""

DAILY_SALES_RUNNING_TOTALS = f"""
WITH sale AS ({SALES_LINES}),
grid AS (
    SELECT territory_id, unnest((SELECT list(date_day) FROM ({STG_DATE}))) AS date_day
    FROM (SELECT DISTINCT territory_id FROM sale)),
daily AS (
    SELECT grid.*, {REVENUE}
    FROM grid LEFT JOIN sale ON sale.territory_id IS NOT DISTINCT FROM grid.territory_id AND order_day = date_day
    GROUP BY ALL)
SELECT *, (sum(revenue) OVER (series RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(28,4) AS revenue_7d,
       (sum(revenue) OVER (series RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(28,4) AS revenue_28d,
       (sum(revenue) OVER (PARTITION BY territory_id, year(date_day) ORDER BY date_day))::DECIMAL(28,4) AS revenue_ytd
FROM daily WINDOW series AS (PARTITION BY territory_id ORDER BY date_day)
"""

WEEKLY_SALES_BY_PRICE_TIER = f"""
SELECT date_trunc('week', order_day)::DATE AS week_start, isoyear(order_day)::INT AS iso_year,
       week(order_day)::INT AS iso_week,
       sum(if(list_price <> 0 AND list_price < 100, amount, 0))::DECIMAL(28,4) AS revenue_low,
       sum(if(list_price >= 100 AND list_price < 300, amount, 0))::DECIMAL(28,4) AS revenue_medium,
       sum(if(list_price >= 300 AND list_price < 500, amount, 0))::DECIMAL(28,4) AS revenue_high,
       sum(if(list_price >= 500, amount, 0))::DECIMAL(28,4) AS revenue_very_high,
       sum(if(ifnull(list_price, 0) = 0, amount, 0))::DECIMAL(28,4) AS revenue_na
FROM ({SALES_LINES}) LEFT JOIN product USING (product_id) GROUP BY ALL
"""

SALES_WIDE_EXPORT = f"""
SELECT sales_fact_key, full_date, quarter_label, product_key, product_name, category_name, discrete_price,
       salesperson_key, full_name, territory_key, area.territory_name, area.country_name, order_qty, line_total,
       line_total_pln
FROM ({FACT_SALES})
LEFT JOIN ({DIM_DATE}) ON date_key = order_date_key
LEFT JOIN ({DIM_PRODUCT}) USING (product_key)
LEFT JOIN ({DIM_SALESPERSON}) USING (salesperson_key)
LEFT JOIN ({DIM_TERRITORY}) area USING (territory_key)
"""

RATE_DIRECTION_BY_CURRENCY = f"SELECT * EXCLUDE (previous_date) FROM ({RATE_CHANGES})"

EFFECTIVE_RATES = f"""
SELECT grid.*, rate_date AS published_on, rate
FROM (SELECT currency, unnest((SELECT list(date_day) FROM ({STG_DATE}))) AS date_day
      FROM (SELECT DISTINCT currency FROM currency_rate_data)) grid
ASOF LEFT JOIN ({RATE_CHANGES}) published ON grid.currency = published.currency AND date_day >= rate_date
"""

DAILY_RATES_BY_CURRENCY = (
    f"SELECT * REPLACE (round(rate, 4)::DECIMAL(10,4) AS rate) FROM ({EFFECTIVE_RATES})"
)

REVENUE_IN_REPORTING_CURRENCIES = f"""
WITH in_force AS (
    SELECT *, max(rate) FILTER (currency = 'USD') OVER (PARTITION BY date_day) AS usd FROM ({EFFECTIVE_RATES}))
SELECT month_start, currency, count(converted) AS converted_lines, count(*) - count(converted) AS unconverted_lines,
       ifnull(sum(converted), 0) AS revenue
FROM (SELECT *, if(usd > 0 AND rate > 0, amount::DOUBLE * usd / rate, NULL) AS converted
      FROM ({SALES_LINES}) JOIN in_force ON date_day = order_day)
GROUP BY ALL
"""

SALES_BY_RATE_DIRECTION = f"""
SELECT year(order_day)::INT AS year, rate_change_direction, isodow(order_day) > 5 AS is_weekend,
       count(DISTINCT order_day) AS sales_days, count(*) AS line_count, {REVENUE},
       sum(amount_pln)::DECIMAL(28,4) AS revenue_pln, revenue / sales_days AS revenue_per_day
FROM ({CONVERTED_SALES_LINES}) GROUP BY 1, 2, 3
"""

CONSTANT_CURRENCY_REVENUE = f"""
WITH sale AS (
    SELECT sale.*, round(amount * earlier.usd_pln_rate, 4) AS restated,
           sale.usd_pln_rate + earlier.usd_pln_rate IS NOT NULL AS comparable
    FROM ({CONVERTED_SALES_LINES}) sale
    ASOF LEFT JOIN ({USD_RATES}) earlier ON (order_day - INTERVAL 1 YEAR)::DATE >= rate_date)
SELECT month_start, count(*) AS line_count, count(*) FILTER (comparable) AS comparable_lines,
       sum(if(comparable, amount_pln, 0))::DECIMAL(28,4) AS revenue_pln,
       sum(if(comparable, restated, 0))::DECIMAL(28,4) AS constant_revenue_pln,
       (revenue_pln - constant_revenue_pln)::DECIMAL(28,4) AS rate_effect_pln
FROM sale GROUP BY 1
"""

ORDER_SEQUENCE_NUMBERS = """
SELECT sales_order_id, count(*) OVER (ORDER BY sales_order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS sequence_number
FROM sales_order_header
"""

ORDER_TOTALS_BY_CHANNEL = """
SELECT date_trunc('month', order_date)::DATE AS month_start, online_order_flag <> 0 AS online_order_flag,
       count(*) AS order_count, sum(lines)::BIGINT AS line_count,
       sum(ifnull(sub_total, 0))::DECIMAL(28,4) AS sub_total, sum(ifnull(tax_amt, 0))::DECIMAL(28,4) AS tax_amt,
       sum(ifnull(freight, 0))::DECIMAL(28,4) AS freight, sum(ifnull(total_due, 0))::DECIMAL(28,4) AS total_due,
       avg(ifnull(head.total_due, 0)) AS avg_order_value
FROM sales_order_header head
JOIN (SELECT sales_order_id, count(*) AS lines FROM sales_order_detail GROUP BY 1) USING (sales_order_id)
WHERE status = 5 GROUP BY 1, 2
"""

SALESPERSON_PERFORMANCE = f"""
SELECT year, salesperson_key, territory_id, order_count, revenue,
       if(sales_quota > 0, revenue / sales_quota, NULL) AS quota_attainment,
       ifnull(round(revenue * commission_pct, 2), 0)::DECIMAL(28,2) AS commission,
       if(territory_id IS NULL, NULL, rank() OVER (PARTITION BY year, territory_id ORDER BY revenue DESC))::INT
           AS territory_rank
FROM (SELECT year(order_day)::INT AS year, ifnull(sales_person_id, -1) AS salesperson_key, {ORDER_COUNT}, {REVENUE}
      FROM ({SALES_LINES}) GROUP BY ALL)
LEFT JOIN sales_person ON business_entity_id = salesperson_key
"""

SHIPPING_LEAD_TIMES = """
SELECT territory_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
       count(*) FILTER (ship_date::DATE > due_date::DATE) AS late_orders, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days, max(days) AS max_days
FROM (SELECT *, (ship_date::DATE - order_date::DATE)::INT AS days FROM sales_order_header)
WHERE status = 5 AND days IS NOT NULL GROUP BY 1, 2
"""

DAILY_ORDER_BACKLOG = """
WITH span AS (SELECT min(order_date)::DATE AS first_day, max(order_date)::DATE AS last_day FROM sales_order_header),
grid AS (
    SELECT territory_id,
           unnest((SELECT generate_series(first_day, last_day, INTERVAL 1 DAY) FROM span))::DATE AS date_day
    FROM (SELECT DISTINCT territory_id FROM sales_order_header)),
open_days AS (
    SELECT territory_id, total_due,
           unnest(range(order_date::DATE, if(status = 5, ship_date::DATE, (SELECT last_day + 1 FROM span)),
                        INTERVAL 1 DAY))::DATE AS open_day
    FROM sales_order_header WHERE status IN (1, 2, 3, 5))
SELECT grid.*, count(open_day) AS open_orders, ifnull(sum(total_due), 0)::DECIMAL(28,4) AS open_value
FROM grid LEFT JOIN open_days ON open_days.territory_id IS NOT DISTINCT FROM grid.territory_id AND open_day = date_day
GROUP BY ALL
"""

PRODUCT_ACTIVITY_FEED = f"""
SELECT product_id, 'sale' AS activity, order_day AS activity_date, ifnull(order_qty, 0) AS units FROM ({SALES_LINES})
UNION ALL
SELECT try_cast(productid AS BIGINT), 'review', try_cast(review_date AS DATE), NULL FROM product_rating
WHERE regexp_full_match(productid, ' *[0-9]{{1,18}} *') AND length(review_date) = 10
  AND try_cast(review_date AS DATE)::VARCHAR = review_date
"""

PRODUCT_PRICE_AS_OF_MONTH_END = f"""
WITH sale AS (
    FROM ({SALES_LINES})
    QUALIFY row_number() OVER (PARTITION BY product_id, order_day
                               ORDER BY order_date DESC, sales_order_detail_id DESC) = 1),
grid AS (
    SELECT product_id,
           last_day(unnest(generate_series(min(month_start), (SELECT max(month_start) FROM sale), INTERVAL 1 MONTH)))
               AS month_end
    FROM sale GROUP BY 1)
SELECT grid.*, order_day AS sold_on, unit_price
FROM grid ASOF JOIN sale ON grid.product_id = sale.product_id AND month_end >= order_day
"""

PRODUCT_PROFITABILITY = f"""
SELECT product_id, {UNITS}, {REVENUE},
       (ifnull(sum(order_qty * unit_price), 0) - revenue)::DECIMAL(28,4) AS discount_given,
       (revenue - units * ifnull(standard_cost, 0))::DECIMAL(28,4) AS gross_profit,
       if(revenue > 0, 100 * gross_profit / revenue, NULL) AS realised_margin_pct,
       if(list_price > 0, 100 * (1 - ifnull(standard_cost, 0) / list_price), 0) AS list_margin_pct
FROM product LEFT JOIN ({SALES_LINES}) USING (product_id) GROUP BY product_id, list_price, standard_cost
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
SELECT quarter_label, category_name,
       (row_number() OVER (PARTITION BY quarter_label, category_name ORDER BY sum(amount) DESC, product_id))::INT
           AS product_rank,
       product_id, product_name, {REVENUE}
FROM ({CATEGORY_SALES_LINES}) JOIN ({DIM_DATE}) ON full_date = order_day
GROUP BY quarter_label, category_name, product_id, product_name QUALIFY product_rank <= 10
"""

PRODUCT_ABC_CLASSES = f"""
SELECT product_id, revenue, product_rank, so_far / everything AS cumulative_share,
       CASE WHEN so_far - revenue < 0.8 * everything THEN 'A' WHEN so_far - revenue < 0.95 * everything THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER best AS product_rank, sum(revenue) OVER best AS so_far,
             sum(revenue) OVER () AS everything
      FROM (SELECT product_id, {REVENUE} FROM ({SALES_LINES}) GROUP BY 1 HAVING revenue > 0)
      WINDOW best AS (ORDER BY revenue DESC, product_id))
"""

SALES_BY_RATING_BAND = f"""
SELECT ifnull(category, 'N/A') AS category_name, floor(avg_rating_product)::INT AS rating_band,
       count(DISTINCT product_id) AS product_count,
       count(DISTINCT product_id) FILTER (amount IS NOT NULL) AS sold_products,
       {UNITS}, {REVENUE}, revenue / product_count AS revenue_per_product
FROM ({PRODUCT_HIERARCHY}) LEFT JOIN ({RATING_SUMMARY}) USING (product_id) LEFT JOIN ({SALES_LINES}) USING (product_id)
GROUP BY 1, 2
"""

DORMANT_ACTIVE_PRODUCTS = f"""
SELECT product_id, name AS product_name, list_price,
       max(order_day) FILTER (order_day <= DATE '2014-07-01') AS last_sold_on,
       (DATE '2014-07-01' - last_sold_on)::INT AS idle_days
FROM product LEFT JOIN ({SALES_LINES}) USING (product_id)
WHERE coalesce(sell_end_date, discontinued_date) IS NULL AND list_price > 0
GROUP BY 1, 2, 3 HAVING (idle_days <= 180) IS NOT TRUE
"""

LATEST_ORDER_PER_CUSTOMER = """
SELECT DISTINCT ON (customer_id) customer_id, sales_order_id, order_date::DATE AS order_day, territory_id, total_due
FROM sales_order_header WHERE status = 5 ORDER BY customer_id, order_date DESC, sales_order_id DESC
"""

CUSTOMER_RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (SELECT customer_id, (DATE '2014-07-01' - max(order_day))::INT AS recency_days, {ORDER_COUNT}, {REVENUE}
      FROM ({SALES_LINES}) GROUP BY 1)
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH sale AS (SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM ({SALES_LINES})),
cohort AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sale GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, {REVENUE}, active_customers / cohort_size AS retention
FROM sale JOIN cohort USING (cohort_month) GROUP BY 1, 2, 3
"""

EXACT_DISTINCT_CUSTOMERS = f"""
SELECT category_name, period, count(DISTINCT customer_id) AS customers
FROM (SELECT *, unnest([strftime(order_day, '%Y-%m'), strftime(order_day, '%Y'), 'all']) AS period
      FROM ({CATEGORY_SALES_LINES}))
GROUP BY ALL
"""

SORTED_LINE_AMOUNTS = f"""
SELECT category_name, online, list(amount ORDER BY amount) AS amounts FROM ({CATEGORY_SALES_LINES}) GROUP BY ALL
"""

EXACT_PRODUCT_FREQUENCIES = f"""
SELECT territory_id, product_id, count(*) AS lines, sum(count(*)) OVER (PARTITION BY territory_id) AS territory_lines
FROM ({SALES_LINES}) GROUP BY 1, 2
"""

CUSTOMER_TERRITORY_HISTORY = """
WITH seen AS (
    SELECT DISTINCT ON (customer_id, day) customer_id, order_date::DATE AS day, territory_id
    FROM sales_order_header WHERE territory_id IS NOT NULL
    ORDER BY customer_id, day, order_date DESC, sales_order_id DESC),
stay AS (
    SELECT customer_id, territory_id, min(day) AS valid_from
    FROM (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY day)
                    - rank() OVER (PARTITION BY customer_id, territory_id ORDER BY day) AS run FROM seen)
    GROUP BY customer_id, territory_id, run)
SELECT customer_id, (rank() OVER history)::INT AS version, territory_id, valid_from,
       lead(valid_from) OVER history - 1 AS valid_until
FROM stay WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
"""
