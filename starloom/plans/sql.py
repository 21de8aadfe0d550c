"""DuckDB reference queries over the raw tables. The tests compare each job's output with these expected results."""

from starloom.models.sales import FACT_SALES_COLUMNS
from starloom.models.sql import FACT_SALES
from starloom.quality.sql import MODEL_NAMES, MODEL_CTES, union_all

PARSED_RESPONSES = """
SELECT * REPLACE (upper(currency) AS currency),
       CASE WHEN http_status = 200 AND json_type(parsed, '$.rates') = 'ARRAY' THEN parsed -> '$.rates[*]' END
           AS elements,
       CASE WHEN http_status NOT IN (200, 404) THEN 'failed_request'
            WHEN http_status = 200 AND elements IS NULL THEN 'unreadable_body' END AS failure
FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM rate_response)
"""

RATE_ELEMENTS = f"""
SELECT *, json_extract_string(element, '$.effectiveDate') AS written,
       if(regexp_full_match(written, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]'), try_cast(written AS DATE), NULL) AS rate_date,
       try_cast(json_extract_string(element, '$.mid') AS DECIMAL(12,6)) AS rate
FROM (SELECT * EXCLUDE (body, parsed, elements), unnest(elements) AS element,
             (generate_subscripts(elements, 1) - 1)::INT AS position
      FROM ({PARSED_RESPONSES}))
"""

FETCHED_RATES = f"SELECT rate_date, currency, rate FROM ({RATE_ELEMENTS}) WHERE rate_date IS NOT NULL"

RATE_FEED_FAILURES = f"""
SELECT response_id, currency, start_date, end_date, http_status, failure, NULL::INT AS position,
       NULL::VARCHAR AS element
FROM ({PARSED_RESPONSES}) WHERE failure IS NOT NULL
UNION ALL
SELECT response_id, currency, start_date, end_date, http_status, 'invalid_date', position,
       json_extract_string(element, '$')
FROM ({RATE_ELEMENTS}) WHERE rate_date IS NULL
"""

RATE_WINDOWS_TO_FETCH = f"""
WITH wanted AS (
    SELECT currency, unnest((SELECT generate_series(min(order_date)::DATE - 7, max(order_date)::DATE, INTERVAL 1 DAY)
                             FROM sales_order_header))::DATE AS day
    FROM (SELECT upper(currency) AS currency FROM rate_response UNION SELECT upper(currency) FROM currency_rate_data)),
missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY currency ORDER BY day))::INT AS run FROM wanted
    WHERE NOT EXISTS (FROM ({PARSED_RESPONSES}) answer
                      WHERE failure IS NULL AND answer.currency = wanted.currency
                          AND day BETWEEN start_date AND end_date AND day < fetched_at::DATE))
SELECT currency, start_date, least(start_date + 364, last_day) AS end_date
FROM (SELECT currency, max(day) AS last_day,
             unnest(generate_series(min(day), max(day), INTERVAL 365 DAY))::DATE AS start_date
      FROM missing GROUP BY currency, run)
"""

MODEL_ROW_COUNTS = union_all(
    f"SELECT '{name}' AS model, count(*) AS row_count FROM {name}"
    for name in MODEL_NAMES
)

MODEL_SIZES = f"""
WITH {MODEL_CTES},
width (model, column_count) AS (
    VALUES ('stg_product', 28), ('stg_salesperson', 11), ('stg_territory', 7), ('stg_sales_order', 19), ('stg_date', 1),
           ('stg_exchange_rate', 3), ('dim_product', 26), ('dim_salesperson', 15), ('dim_territory', 8),
           ('dim_date', 15), ('fact_sales', 19))
SELECT if(model LIKE 'stg%', 'staging', 'main') AS namespace, model, column_count, row_count
FROM ({MODEL_ROW_COUNTS}) JOIN width USING (model)
"""

FACT_SALES_REFRESH_CHANGES = f"""
WITH stored AS (SELECT DISTINCT * FROM ({FACT_SALES})),
refreshed AS (WITH currency_rate_data AS ({FETCHED_RATES}) SELECT DISTINCT * FROM ({FACT_SALES}))
""" + union_all(
    f"""SELECT '{column}' AS column_name, count(*) FILTER (a IS NOT DISTINCT FROM b) AS unchanged,
               count(*) FILTER (a <> b) AS changed, count(b) FILTER (a IS NULL) AS filled,
               count(a) FILTER (b IS NULL) AS emptied
        FROM (SELECT stored.{column} AS a, refreshed.{column} AS b FROM stored JOIN refreshed USING (sales_fact_key))"""
    for column in FACT_SALES_COLUMNS
)

# Prepend this to a query to make it read the later extracts.
LATER_SNAPSHOT_CTES = "WITH product AS (FROM product_later), sales_order_header AS (FROM sales_order_header_later)"

STAR_SCHEMA_TOTALS = f"WITH {MODEL_CTES} " + union_all(
    f"""SELECT 'main.{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count, count(*) AS fact_rows,
               ifnull(sum(line_total), 0)::DECIMAL(28,4) AS revenue,
               ifnull(sum(line_total_pln), 0)::DECIMAL(28,4) AS revenue_pln
        FROM fact_sales WHERE {predicate}"""
    for table, predicate in {
        "fact_sales": "true",
        "dim_product": "product_key IN (SELECT product_key FROM dim_product)",
        "dim_salesperson": "salesperson_key IN (SELECT salesperson_key FROM dim_salesperson)",
        "dim_territory": "territory_key IN (SELECT territory_key FROM dim_territory)",
        "dim_date": "order_date_key IN (SELECT date_key FROM dim_date)",
    }.items()
)

TOTALS_AFTER_EACH_BUILD = f"""
SELECT 1 AS build_number, * FROM ({STAR_SCHEMA_TOTALS})
UNION ALL ({LATER_SNAPSHOT_CTES} SELECT 2, * FROM ({STAR_SCHEMA_TOTALS}))
"""
