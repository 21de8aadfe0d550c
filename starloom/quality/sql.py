"""What the checks and audits must report, stated in DuckDB SQL over the raw tables. The tests compare both."""

from starloom.models import sql as models
from starloom.models.sql import (
    FACT_SALES,
    LINE_AMOUNT,
    SALES_LINES,
    STG_DATE,
    USD_RATES,
)
from starloom.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
)
from starloom.quality.raw import (
    PROFILED_TABLES,
    RAW_ACCEPTED_VALUES_CHECKS,
    RAW_RELATIONSHIP_CHECKS,
)
from starloom.quality.suites import ALL_CHECKS, MART_CHECKS, STAGING_CHECKS
from starloom.sources.catalog import RAW_COLUMNS

MODEL_NAMES = tuple(dict.fromkeys(check.model for check in ALL_CHECKS))
MODEL_CTES = ", ".join(
    f"{name} AS ({getattr(models, name.upper())})" for name in MODEL_NAMES
)


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def _failing_values_sql(check: Check) -> str:
    value = check.column
    rule = {
        NOT_NULL: f"{value} IS NULL GROUP BY 1",
        UNIQUE: f"{value} IS NOT NULL GROUP BY 1 HAVING count(*) > 1",
        ACCEPTED_VALUES: f"NOT list_contains({list(check.accepted)}, {value}) GROUP BY 1",
        RELATIONSHIPS: f"""{value} IS NOT NULL AND NOT EXISTS (
            FROM {check.parent_model} parent WHERE parent.{check.parent_column} = child.{value}) GROUP BY 1""",
    }
    return f"SELECT {value} AS value, count(*) AS row_count FROM {check.model} child WHERE {rule[check.kind]}"


def _check_labels_sql(check: Check) -> str:
    return f"'{check.model}' AS model, '{check.column}' AS column_name, '{check.kind}' AS check_name"


def check_results_sql(checks) -> str:
    """One counting statement per check, over tables named like the models."""
    counts = union_all(f"""SELECT {_check_labels_sql(check)},
                   ifnull(sum({"row_count" if check.kind in (NOT_NULL, RELATIONSHIPS) else 1}), 0)::BIGINT AS failures
            FROM ({_failing_values_sql(check)})""" for check in checks)
    return f"SELECT *, if(failures = 0, 'PASS', 'ERROR') AS status FROM ({counts})"


STAGING_CHECK_RESULTS = f"WITH {MODEL_CTES} {check_results_sql(STAGING_CHECKS)}"

MART_CHECK_RESULTS = f"WITH {MODEL_CTES} {check_results_sql(MART_CHECKS)}"

MART_FAILING_VALUES = f"WITH {MODEL_CTES} " + union_all(
    f"SELECT {_check_labels_sql(check)}, value::VARCHAR AS value, row_count FROM ({_failing_values_sql(check)})"
    for check in MART_CHECKS
)

DUPLICATE_KEYS = """
SELECT *, count(*) AS occurrences FROM (
    SELECT 'sales_order_detail', 'sales_order_detail_id', sales_order_detail_id::VARCHAR FROM sales_order_detail
    UNION ALL SELECT 'sales_order_header', 'sales_order_number', sales_order_number FROM sales_order_header
    UNION ALL SELECT 'product', 'product_number', product_number FROM product
    UNION ALL SELECT 'product', 'name', name FROM product
    UNION ALL SELECT 'currency_rate_data', 'currency,rate_date', currency || ',' || rate_date FROM currency_rate_data
) AS keys (table_name, key_name, key_value)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

UNEXPECTED_CODES = union_all(
    f"""SELECT '{check.model}' AS table_name, '{check.column}' AS column_name,
               upper(trim({check.column}::VARCHAR, ' ')) AS code, count(*) AS row_count
        FROM {check.model} WHERE code NOT IN {("", *map(str, check.accepted))} GROUP BY code"""
    for check in RAW_ACCEPTED_VALUES_CHECKS
)

ORPHAN_KEYS = union_all(
    f"""SELECT '{check.model}' AS child_table, '{check.column}' AS child_column, value AS missing_id,
               '{check.parent_model}' AS parent_table, row_count
        FROM ({_failing_values_sql(check)})"""
    for check in RAW_RELATIONSHIP_CHECKS
)

RAW_COLUMN_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               count(*) FILTER (trim({column}::VARCHAR, ' ') = '') AS blank_count,
               count(DISTINCT {column}) AS distinct_count,
               (SELECT ifnull(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count
        FROM {table}"""
    for table in PROFILED_TABLES
    for column in RAW_COLUMNS[table]
)

ORDER_TOTAL_RECONCILIATION = f"""
SELECT * FROM (
    SELECT sales_order_id, count(sales_order_detail_id) AS line_count, sum({LINE_AMOUNT})::DECIMAL(28,4) AS lines_total,
           (ifnull(sub_total, 0) - lines_total)::DECIMAL(28,4) AS sub_total_gap,
           (ifnull(total_due, 0) - ifnull(list_sum([sub_total, tax_amt, freight]), 0))::DECIMAL(28,4) AS total_due_gap
    FROM sales_order_header LEFT JOIN sales_order_detail USING (sales_order_id)
    WHERE status = 5 GROUP BY sales_order_id, sub_total, tax_amt, freight, total_due)
WHERE abs(sub_total_gap) > 0.01 OR abs(total_due_gap) > 0.01
"""

SOURCE_TO_FACT_RECONCILIATION = f"""
WITH rated AS (
    SELECT head.*, usd_pln_rate
    FROM sales_order_header head ASOF LEFT JOIN ({USD_RATES}) usd ON head.order_date::DATE >= usd.rate_date)
SELECT date_trunc('month', ifnull(order_date, line.modified_date))::DATE AS month_start,
       CASE WHEN status IS NULL THEN 'no_header' WHEN status <> 5 THEN 'not_shipped'
            WHEN usd_pln_rate IS NULL THEN 'loaded_without_rate' ELSE 'loaded' END AS outcome,
       count(*) AS line_count, count(DISTINCT sales_order_detail_id) AS distinct_lines,
       sum({LINE_AMOUNT})::DECIMAL(28,4) AS amount
FROM sales_order_detail line LEFT JOIN rated USING (sales_order_id) GROUP BY ALL
"""

STALE_RATE_PERIODS = f"""
WITH bad AS (
    SELECT date_day, date_day - (row_number() OVER (ORDER BY date_day))::INT AS run
    FROM ({STG_DATE}) calendar ASOF LEFT JOIN ({USD_RATES}) usd ON calendar.date_day >= usd.rate_date
    WHERE usd_pln_rate IS NULL OR date_day - rate_date > 4)
SELECT min(date_day) AS first_day, max(date_day) AS last_day, count(DISTINCT date_day)::INT AS day_count,
       count(amount) AS line_count, ifnull(sum(amount), 0)::DECIMAL(28,4) AS revenue
FROM bad LEFT JOIN ({SALES_LINES}) ON order_day = date_day GROUP BY run
"""

SALES_OUTSIDE_SELL_WINDOW = f"""
SELECT product_id,
       CASE WHEN order_day < sell_start_date::DATE THEN 'before_start'
            WHEN order_day > sell_end_date::DATE THEN 'after_end'
            WHEN order_day > discontinued_date::DATE THEN 'after_discontinued' END AS reason,
       count(*) AS line_count, sum(amount)::DECIMAL(28,4) AS revenue,
       min(order_day) AS first_day, max(order_day) AS last_day
FROM ({SALES_LINES}) JOIN product USING (product_id) WHERE reason IS NOT NULL GROUP BY ALL
"""

QUARANTINED_KEYS = f"""
SELECT * FROM (
    SELECT sales_fact_key, sales_order_id,
           concat_ws(',', if(count(*) > 1, 'duplicate_key', NULL),
                     if(count(usd_pln_rate) = 0, 'missing_rate', NULL),
                     if(count(territory_key) = 0, 'missing_territory', NULL),
                     if(count(product_id) = 0, 'unknown_product', NULL),
                     if(count(territory_id) < count(territory_key), 'unknown_territory', NULL)) AS reasons,
           count(*) AS row_count
    FROM ({FACT_SALES})
    LEFT JOIN product ON product_id = product_key LEFT JOIN sales_territory ON territory_id = territory_key
    GROUP BY sales_fact_key, sales_order_id)
WHERE reasons <> ''
"""

INFERRED_MEMBERS = f"WITH sale AS ({SALES_LINES}) " + union_all(
    f"""SELECT '{dimension}' AS dimension, {used} AS member_key, count(*) AS line_count,
               min(order_day) AS first_order_day
        FROM sale ANTI JOIN {table} listed ON listed.{key} = {used} WHERE {used} IS NOT NULL GROUP BY 2"""
    for dimension, used, table, key in (
        ("dim_product", "sale.product_id", "product", "product_id"),
        (
            "dim_salesperson",
            "ifnull(sale.sales_person_id, -1)",
            "sales_person",
            "business_entity_id",
        ),
        ("dim_territory", "sale.territory_id", "sales_territory", "territory_id"),
    )
)

SOURCE_FRESHNESS = """
WITH delivery (table_name, currency, day) AS (
    SELECT unnest(['sales_order_header', 'sales_order_detail', 'product_rating']), NULL::VARCHAR, NULL::DATE
    UNION ALL SELECT 'sales_order_header', NULL, modified_date::DATE FROM sales_order_header
    UNION ALL SELECT 'sales_order_detail', NULL, modified_date::DATE FROM sales_order_detail
    UNION ALL SELECT 'product_rating', NULL, try_cast(review_date AS DATE) AS day FROM product_rating
              WHERE day::VARCHAR = review_date
    UNION ALL SELECT 'currency_rate_data', currency, if(rate IS NULL, NULL, rate_date) FROM currency_rate_data)
SELECT table_name, currency, max(day) AS latest_day,
       (current_date - latest_day)::INT AS age_days, if(age_days <= 7, 'PASS', 'ERROR') AS status
FROM delivery GROUP BY 1, 2
"""

LATE_ARRIVING_SALES = f"""
SELECT month_start, count(*) AS line_count, sum(amount)::DECIMAL(28,4) AS revenue,
       count(*) FILTER (delay > 0) AS late_lines, sum(if(delay > 0, amount, 0))::DECIMAL(28,4) AS late_revenue,
       max(arrived_on) AS settled_on, greatest(max(delay), 0)::INT AS days_to_settle
FROM (SELECT *, greatest(modified_date, order_modified_date)::DATE AS arrived_on,
             arrived_on - last_day(order_day) AS delay
      FROM ({SALES_LINES}))
GROUP BY 1
"""
