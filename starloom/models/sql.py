"""DuckDB reference queries over the raw tables. Tests compare each model's output with its query."""

LINE_AMOUNT = """
coalesce(round(order_qty::DECIMAL(20,0) * unit_price * (1 - coalesce(unit_price_discount, 0)), 4), 0)::DECIMAL(28,4)
"""

SALES_LINES = f"""
SELECT line.*, head.* EXCLUDE (sales_order_id, modified_date), head.modified_date AS order_modified_date,
       head.order_date::DATE AS order_day, date_trunc('month', head.order_date)::DATE AS month_start,
       head.online_order_flag <> 0 AS online, {LINE_AMOUNT} AS amount
FROM sales_order_detail line JOIN sales_order_header head USING (sales_order_id)
WHERE head.status = 5
"""

DISTINCT_SALES_LINES = f"SELECT DISTINCT * FROM ({SALES_LINES})"

RATE_CHANGES = """
SELECT currency, rate_date, rate, lag(rate_date) OVER series AS previous_date, lag(rate) OVER series AS previous_rate,
       CASE WHEN rate > previous_rate THEN 'INCREASE' WHEN rate < previous_rate THEN 'DECREASE'
            WHEN rate = previous_rate THEN 'STABLE' ELSE 'UNKNOWN' END AS rate_change_direction,
       lead(rate_date) OVER series - 1 AS valid_until
FROM (SELECT currency, rate_date, max(rate) AS rate FROM currency_rate_data GROUP BY ALL)
WINDOW series AS (PARTITION BY currency ORDER BY rate_date)
"""

USD_RATES = f"""
SELECT rate_date, round(rate, 4)::DECIMAL(10,4) AS usd_pln_rate, rate_change_direction
FROM ({RATE_CHANGES}) WHERE currency = 'USD'
"""

CONVERTED_SALES_LINES = f"""
SELECT sale.*, usd_pln_rate, coalesce(usd.rate_change_direction, 'UNKNOWN') AS rate_change_direction,
       coalesce(round(amount * usd_pln_rate, 4), 0)::DECIMAL(28,4) AS amount_pln
FROM ({SALES_LINES}) sale ASOF LEFT JOIN ({USD_RATES}) usd ON sale.order_day >= usd.rate_date
"""

PRODUCT_HIERARCHY = """
SELECT product_id, product.name AS product_name, product_subcategory.name AS subcategory,
       product_category.name AS category
FROM product
LEFT JOIN product_subcategory USING (product_subcategory_id)
LEFT JOIN product_category USING (product_category_id)
"""


def _rounded_division_sql(numerator: str, denominator: str) -> str:
    """Return SQL that divides and rounds to 2 places, using scaled integers since DuckDB divides decimals as floats."""
    dividend, divisor = (
        f"(({value})::DECIMAL(30,6) * 1000000)::HUGEINT"
        for value in (numerator, denominator)
    )
    return f"(sign({dividend}) * ((200 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))::DECIMAL(30,0) * 0.01"


def _avg_rating_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    score = f"if(regexp_full_match({trimmed}, '-?[0-9][0-9]?([.][0-9]{{1,6}})?'), try_cast({trimmed} AS DECIMAL(8,6)), NULL)"
    return (
        f"({_rounded_division_sql(f'sum({score})', f'count({score})')})::DECIMAL(5,2)"
    )


RATING_SUMMARY = f"""
SELECT try_cast(trim(productid, ' ') AS BIGINT) AS product_id, {_avg_rating_sql("rating_product")} AS avg_rating_product,
       {_avg_rating_sql("rating_overall")} AS avg_rating_overall, count(*) AS review_count
FROM product_rating WHERE regexp_full_match(productid, ' *[0-9]{{1,18}} *') GROUP BY 1
"""

STG_PRODUCT = f"""
WITH tidy AS (
    SELECT * REPLACE (
        nullif(trim(color, ' '), '') AS color, nullif(trim(size, ' '), '') AS size,
        ifnull(list_price, 0) AS list_price, ifnull(standard_cost, 0) AS standard_cost),
        nullif(upper(trim(size_unit_measure_code, ' ')), '') AS size_code,
        nullif(upper(trim(weight_unit_measure_code, ' ')), '') AS weight_code,
        round(try_cast(size AS DECIMAL(30,10)) * 2.54, 2)::VARCHAR AS centimetres
    FROM product)
SELECT product_id, product_name, product_number, make_flag <> 0 AS make_flag,
       finished_goods_flag <> 0 AS finished_goods_flag, ifnull(color, 'N/A') AS color,
       standard_cost::DECIMAL(19,4) AS standard_cost, list_price::DECIMAL(19,4) AS list_price,
       if(size IS NULL, 'N/A', if(size_code = 'IN', rtrim(rtrim(centimetres, '0'), '.'), size)) AS size,
       if(size_code = 'IN', 'CM', ifnull(size_code, 'N/A')) AS size_unit,
       ifnull(round(weight * if(weight_code = 'LB', 0.453592, 1.0), 4), 0)::DECIMAL(10,4) AS weight_kg,
       if(weight_code IS NULL, 'N/A', 'KG') AS weight_unit,
       ifnull(MAP {{'R': 'Road', 'M': 'Mountain', 'T': 'Touring', 'S': 'Standard'}}[upper(trim(product_line, ' '))],
              'N/A') AS product_line,
       ifnull(MAP {{'L': 'Low', 'M': 'Medium', 'H': 'High'}}[upper(trim(class, ' '))], 'N/A') AS class,
       ifnull(MAP {{'W': 'Women', 'M': 'Men', 'U': 'Universal'}}[upper(trim(style, ' '))], 'N/A') AS style,
       ifnull(subcategory, 'N/A') AS subcategory_name, ifnull(category, 'N/A') AS category_name,
       sell_start_date::DATE AS sell_start_date, sell_end_date::DATE AS sell_end_date,
       discontinued_date::DATE AS discontinued_date,
       round(list_price - standard_cost, 2)::DECIMAL(19,2) AS profit,
       if(list_price > 0, {_rounded_division_sql("100 * (list_price - standard_cost)", "list_price")}, 0)::DECIMAL(24,2)
           AS margin,
       if(coalesce(sell_end_date, discontinued_date) IS NULL, 'ACTIVE', 'INACTIVE') AS active,
       if(list_price = 0, 0, date_diff('month', sell_start_date, ifnull(sell_end_date, DATE '2014-07-01')))::INT
           AS sold_for,
       CASE WHEN list_price = 0 THEN 'N/A' WHEN list_price < 100 THEN 'LOW' WHEN list_price < 300 THEN 'MEDIUM'
            WHEN list_price < 500 THEN 'HIGH' ELSE 'VERY HIGH' END AS discrete_price,
       ifnull(avg_rating_product, 0)::DECIMAL(5,2) AS avg_rating_product,
       ifnull(avg_rating_overall, 0)::DECIMAL(5,2) AS avg_rating_overall, ifnull(review_count, 0) AS review_count
FROM tidy JOIN ({PRODUCT_HIERARCHY}) USING (product_id) LEFT JOIN ({RATING_SUMMARY}) USING (product_id)
"""

STG_SALESPERSON = """
WITH named AS (
    SELECT business_entity_id, trim(title, ' ') AS title, trim(first_name, ' ') AS first_name,
           trim(middle_name, ' ') AS middle_name, trim(last_name, ' ') AS last_name, trim(suffix, ' ') AS suffix
    FROM person WHERE person_type = 'SP')
SELECT sales_person.business_entity_id AS salesperson_id, territory_id,
       trim(concat(title, ' ') || first_name || concat(' ', nullif(middle_name, '') || ' ') || last_name
            || concat(' ', suffix), ' ') AS full_name,
       first_name, if(named.business_entity_id IS NULL, NULL, ifnull(middle_name, '')) AS middle_name, last_name,
       ifnull(sales_quota, 0)::DECIMAL(19,4) AS sales_quota, ifnull(bonus, 0)::DECIMAL(19,4) AS bonus,
       ifnull(commission_pct, 0)::DECIMAL(10,4) AS commission_pct,
       ifnull(sales_ytd, 0)::DECIMAL(19,4) AS sales_ytd,
       ifnull(sales_last_year, 0)::DECIMAL(19,4) AS sales_last_year
FROM sales_person LEFT JOIN named ON named.business_entity_id = sales_person.business_entity_id
"""

STG_TERRITORY = """
SELECT territory_id, trim(name, ' ') AS territory_name, country_region_code,
       ifnull((SELECT trim(name, ' ') FROM country_region WHERE country_region_code = area.country_region_code),
              country_region_code) AS country_name,
       group_name AS territory_group, ifnull(sales_ytd, 0)::DECIMAL(19,4) AS sales_ytd,
       ifnull(sales_last_year, 0)::DECIMAL(19,4) AS sales_last_year
FROM sales_territory area
"""

STG_SALES_ORDER = f"""
SELECT sales_order_detail_id, sales_order_id, sales_order_number, order_day AS order_date,
       due_date::DATE AS due_date, ship_date::DATE AS ship_date,
       online AS online_order_flag, customer_id, sales_person_id, territory_id, product_id,
       ifnull(order_qty, 0) AS order_qty, ifnull(unit_price, 0)::DECIMAL(19,4) AS unit_price,
       ifnull(unit_price_discount, 0)::DECIMAL(10,4) AS unit_price_discount, amount AS line_total,
       ifnull(sub_total, 0)::DECIMAL(19,4) AS sub_total, ifnull(tax_amt, 0)::DECIMAL(19,4) AS tax_amt,
       ifnull(freight, 0)::DECIMAL(19,4) AS freight, ifnull(total_due, 0)::DECIMAL(19,4) AS total_due
FROM ({SALES_LINES})
"""

STG_DATE = f"""
SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date_day
FROM (SELECT min(order_day) AS first_day, max(order_day) AS last_day FROM ({SALES_LINES}))
"""

STG_EXCHANGE_RATE = f"""
SELECT date_day, usd_pln_rate, rate_change_direction
FROM ({STG_DATE}) calendar ASOF LEFT JOIN ({USD_RATES}) usd ON calendar.date_day >= usd.rate_date
"""

DIM_PRODUCT = f"""
SELECT product_id AS product_key, product_id, product_number, product_name, category_name, subcategory_name,
       product_line, class, style, color, size, size_unit, weight_kg, weight_unit,
       round(list_price, 2)::DECIMAL(10,2) AS list_price, round(standard_cost, 2)::DECIMAL(10,2) AS standard_cost,
       profit::DECIMAL(10,2) AS profit, margin::DECIMAL(7,2) AS margin_pct, discrete_price, active, sell_start_date,
       sell_end_date, sold_for AS sold_for_months, avg_rating_product, avg_rating_overall,
       review_count::INT AS review_count
FROM ({STG_PRODUCT})
"""

DIM_SALESPERSON = f"""
SELECT salesperson_id AS salesperson_key, salesperson_id, full_name, first_name, middle_name, last_name, territory_id,
       ifnull(territory_name, 'N/A') AS territory_name, ifnull(country_name, 'N/A') AS country_name,
       ifnull(territory_group, 'N/A') AS territory_group,
       round(sales_quota, 2)::DECIMAL(18,2) AS sales_quota, round(bonus, 2)::DECIMAL(10,2) AS bonus,
       commission_pct::DECIMAL(5,4) AS commission_pct, round(sales_ytd, 2)::DECIMAL(18,2) AS sales_ytd,
       round(sales_last_year, 2)::DECIMAL(18,2) AS sales_last_year
FROM ({STG_SALESPERSON})
LEFT JOIN (SELECT * EXCLUDE (sales_ytd, sales_last_year) FROM ({STG_TERRITORY})) USING (territory_id)
"""

DIM_TERRITORY = f"""
SELECT territory_id AS territory_key, * EXCLUDE (sales_ytd, sales_last_year),
       round(sales_ytd, 2)::DECIMAL(18,2) AS sales_ytd,
       round(sales_last_year, 2)::DECIMAL(18,2) AS sales_last_year
FROM ({STG_TERRITORY})
"""

DIM_DATE = f"""
SELECT strftime(date_day, '%Y%m%d')::INT AS date_key, date_day AS full_date, year(date_day)::INT AS year,
       ((month(date_day) + 5) // 6)::INT AS half_year, quarter(date_day)::INT AS quarter, month(date_day)::INT AS month,
       strftime(date_day, '%B') AS month_name, strftime(date_day, '%b') AS month_short,
       day(date_day)::INT AS day_of_month, strftime(date_day, '%A') AS day_name, isodow(date_day)::INT AS day_of_week,
       dayofyear(date_day)::INT AS day_of_year, week(date_day)::INT AS week_of_year,
       printf('Q%d %d', quarter(date_day), year(date_day)) AS quarter_label, isodow(date_day) > 5 AS is_weekend
FROM ({STG_DATE})
"""

FACT_SALES = f"""
SELECT sales_order_detail_id AS sales_fact_key, strftime(order_day, '%Y%m%d')::INT AS order_date_key,
       product_id AS product_key, ifnull(sales_person_id, -1) AS salesperson_key, territory_id AS territory_key,
       sales_order_id, sales_order_number, online AS online_order_flag, ifnull(order_qty, 0) AS order_qty,
       round(ifnull(unit_price, 0), 2)::DECIMAL(10,2) AS unit_price,
       ifnull(unit_price_discount, 0)::DECIMAL(5,4) AS unit_price_discount, amount::DECIMAL(18,4) AS line_total,
       amount_pln::DECIMAL(18,4) AS line_total_pln, usd_pln_rate, rate_change_direction,
       ifnull(sub_total, 0)::DECIMAL(18,4) AS order_sub_total, ifnull(tax_amt, 0)::DECIMAL(18,4) AS order_tax_amt,
       ifnull(freight, 0)::DECIMAL(18,4) AS order_freight, ifnull(total_due, 0)::DECIMAL(18,4) AS order_total_due
FROM ({CONVERTED_SALES_LINES})
"""
