"""DuckDB reference queries that fully rebuild the incremental tables. Tests compare them with the merged results."""

from starloom.models.sql import (
    CONVERTED_SALES_LINES,
    DIM_PRODUCT,
    FACT_SALES,
    RATE_CHANGES,
    SALES_LINES,
)
from starloom.plans.sql import LATER_SNAPSHOT_CTES, RATE_ELEMENTS, union_all
from starloom.sources.catalog import RAW_COLUMNS

IN_BACKFILL = "greatest(modified_date, order_modified_date) < TIMESTAMP '2014-01-01'"

MERGED_FACT = f"""
SELECT DISTINCT sales_order_detail_id AS sales_fact_key, strftime(order_day, '%Y%m%d')::INT AS order_date_key,
       amount::DECIMAL(18,4) AS line_total, amount_pln::DECIMAL(18,4) AS line_total_pln,
       if({IN_BACKFILL}, 1, 2) AS loaded_in_run
FROM ({CONVERTED_SALES_LINES})
"""

MONTHLY_PRODUCT_SALES = f"""
SELECT product_id, month_start, count(*) AS line_count, ifnull(sum(order_qty), 0)::BIGINT AS units,
       sum(amount)::DECIMAL(28,4) AS revenue,
       CASE WHEN bool_and({IN_BACKFILL}) THEN 'kept' WHEN bool_or({IN_BACKFILL}) THEN 'updated' ELSE 'inserted' END
           AS merge_action
FROM ({SALES_LINES}) GROUP BY 1, 2
"""

MERGED_RATE_HISTORY = f"""
WITH fetched AS (
    SELECT DISTINCT ON (currency, rate_date) currency, rate_date, rate FROM ({RATE_ELEMENTS})
    WHERE rate_date IS NOT NULL AND rate IS NOT NULL
    ORDER BY currency, rate_date, fetched_at DESC, response_id DESC, rate DESC)
SELECT currency, rate_date, ifnull(fetched.rate, history.rate) AS rate, history.rate AS stored_rate,
       CASE WHEN history.currency IS NULL THEN 'inserted'
            WHEN fetched.rate IS NULL OR fetched.rate = history.rate THEN 'kept' ELSE 'updated' END AS merge_action
FROM ({RATE_CHANGES}) history FULL JOIN fetched USING (currency, rate_date)
"""

CORRECTED_LINES = f"""
WITH earlier AS (SELECT *, count(*) AS row_count FROM ({FACT_SALES}) GROUP BY ALL),
later AS ({LATER_SNAPSHOT_CTES} SELECT *, count(*) AS row_count FROM ({FACT_SALES}) GROUP BY ALL),
judged AS (
    SELECT later.*, CASE WHEN earlier.sales_fact_key IS NULL THEN 'inserted'
                         WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'kept' END AS merge_action
    FROM later LEFT JOIN earlier ON earlier.sales_fact_key = later.sales_fact_key
    UNION ALL
    SELECT * REPLACE (0 AS row_count), 'deleted' FROM earlier ANTI JOIN later USING (sales_fact_key))
SELECT sales_fact_key, merge_action, row_count, sales_order_id, order_date_key, salesperson_key, territory_key,
       line_total, line_total_pln, usd_pln_rate, rate_change_direction, order_total_due
FROM judged
"""

REVENUE_REVISIONS = f"""
WITH earlier AS (SELECT sales_order_detail_id, month_start, sum(amount_pln) AS pln
                 FROM ({CONVERTED_SALES_LINES}) GROUP BY ALL),
later AS ({LATER_SNAPSHOT_CTES} SELECT sales_order_detail_id, month_start, sum(amount_pln) AS pln
          FROM ({CONVERTED_SALES_LINES}) GROUP BY ALL),
entry AS (
    SELECT earlier.month_start, earlier.pln AS reported, if(later.pln IS NULL, earlier.pln, 0) AS removed,
           if(later.month_start <> earlier.month_start, earlier.pln, 0) AS moved_out
    FROM earlier LEFT JOIN later USING (sales_order_detail_id)
    UNION ALL BY NAME
    SELECT later.month_start, later.pln AS revised, if(earlier.pln IS NULL, later.pln, 0) AS added,
           if(later.month_start <> earlier.month_start, earlier.pln, 0) AS moved_in,
           later.pln - earlier.pln AS rate_effect
    FROM later LEFT JOIN earlier USING (sales_order_detail_id))
SELECT month_start, ifnull(sum(reported), 0)::DECIMAL(28,4) AS reported_pln,
       ifnull(sum(added), 0)::DECIMAL(28,4) AS added_pln, ifnull(sum(removed), 0)::DECIMAL(28,4) AS removed_pln,
       ifnull(sum(moved_in), 0)::DECIMAL(28,4) AS moved_in_pln,
       ifnull(sum(moved_out), 0)::DECIMAL(28,4) AS moved_out_pln,
       ifnull(sum(rate_effect), 0)::DECIMAL(28,4) AS rate_effect_pln,
       ifnull(sum(revised), 0)::DECIMAL(28,4) AS revised_pln
FROM entry GROUP BY month_start
"""

TRACKED_PRODUCTS = f"""
SELECT product_key, product_name, category_name, subcategory_name, list_price, standard_cost, discrete_price, active
FROM ({DIM_PRODUCT})
"""

PRODUCT_VERSIONS = f"""
WITH earlier AS ({TRACKED_PRODUCTS}), later AS ({LATER_SNAPSHOT_CTES} {TRACKED_PRODUCTS})
SELECT *, DATE '2014-07-01' AS valid_from, DATE '2014-10-31' AS valid_until FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, DATE '2014-07-01', NULL FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, DATE '2014-11-01', NULL FROM (FROM later EXCEPT FROM earlier)
"""


def _build_changes_query(table: str, key: str) -> str:
    changed_column_exprs = ", ".join(
        f"""if(a."{column}" IS DISTINCT FROM b."{column}", '{column}', NULL)"""
        for column in RAW_COLUMNS[table]
    )
    return f"""
    SELECT '{table}' AS table_name, ifnull(a.{key}, b.{key}) AS row_id,
           CASE WHEN a.{key} IS NULL THEN 'inserted' WHEN b.{key} IS NULL THEN 'deleted' ELSE 'updated' END
               AS change_type,
           if(change_type = 'updated', concat_ws(',', {changed_column_exprs}), NULL) AS changed_columns
    FROM {table} a FULL JOIN {table}_later b ON a.{key} = b.{key} WHERE changed_columns IS DISTINCT FROM ''
    """


EXTRACT_CHANGES = union_all(
    [
        _build_changes_query("product", "product_id"),
        _build_changes_query("sales_order_header", "sales_order_id"),
    ]
)
