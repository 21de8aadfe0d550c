"""Detect changes between full extracts, apply them to the fact table and report revenue revisions.

Comparing full extracts catches what `modified_date` misses: hard deletes and updates that leave it unchanged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_together
from starloom.functions.dates import date_key, month_start
from starloom.functions.money import apply_rate, sum_amounts
from starloom.incremental.loads import get_last_run_number
from starloom.models.calendar import LATER_EXTRACT_DAY
from starloom.models.graph import get_last_build_pricing
from starloom.models.rates import Pricing, daily_rates, with_exchange_rate
from starloom.models.sales import (
    ORDER_AMOUNTS,
    ORDER_MONTH,
    clean_sales,
    with_line_total,
    sales_fact,
    get_shipped_orders,
)
from starloom.models.sales_data import SalesData
from starloom.models.salespeople import salesperson_key
from starloom.operators.diff import (
    DELETED,
    KEPT,
    compute_row_changes,
    symmetric_difference,
)
from starloom.operators.merge import delete_and_insert, filter_by_batch_keys
from starloom.operators.shape import conform_to_schema, union_tables
from starloom.operators.sieve import split_by_candidate_keys
from starloom.operators.skew import lookup
from starloom.scratch import materialize
from starloom.sources.catalog import (
    LATER_EXTRACTS,
    Tables,
    get_later_snapshot,
    load_raw_tables,
)
from starloom.warehouse import Table, Warehouse

CORRECTED_FACT_TABLE = "main.fact_sales_corrected"
CORRECTION_COLUMNS = (
    "sales_fact_key",
    "merge_action",
    "row_count",
    "sales_order_id",
    "order_date_key",
    "salesperson_key",
    "territory_key",
    "line_total",
    "line_total_pln",
    "usd_pln_rate",
    "rate_change_direction",
    "order_total_due",
)

_ORDER, _LINE = "sales_order_id", "sales_fact_key"


def log_changes(
    change_log: Table,
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    extracted_on: date,
) -> DataFrame:
    """Overwrite the change log's `extracted_on` partition with the row-level changes between two extracts."""
    changes = compute_row_changes(old_df, new_df, key).withColumn(
        "extracted_on", F.lit(extracted_on)
    )
    partitions = [f"{extracted_on:%Y%m%d}"]
    change_log.create_if_missing(
        dict(changes.dtypes), "date_format(extracted_on, 'yyyyMMdd')"
    )
    change_log.replace_partitions(changes, partitions)
    return change_log.read(partitions)


def extract_change_log(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    extracted_on: date = LATER_EXTRACT_DAY,
) -> DataFrame:
    """Log the later extract's product and order inserts, updates and deletes to `history.<table>_changes`."""
    warehouse, raw = warehouse or Warehouse.of_session(spark), load_raw_tables(
        spark, data_dir
    )

    def log_table_changes(name: str) -> DataFrame:
        change_log = warehouse.table(f"history.{name}_changes")
        key = raw[name].columns[0]
        changes = log_changes(
            change_log, raw[name], raw[LATER_EXTRACTS[name]], key, extracted_on
        )
        return changes.selectExpr(
            f"'{name}' AS table_name",
            f"{key} AS row_id",
            "change_type",
            "changed_columns",
        )

    return union_tables(run_together(spark, log_table_changes, LATER_EXTRACTS))


def correct_orders(fact_table: Table, raw: Tables) -> DataFrame:
    """Reconcile a fact table with a full extract of order headers. Its order lines and rates must match `raw`.

    Only lines of changed orders are reread and repriced. Returns the `compute_row_changes` output
    of the latest non-empty correction, with the number of rows per order line in `row_count`.
    """
    fact_df = fact_table.read()
    headers = raw["sales_order_header"]
    change_log = fact_table.companion("last_correction")
    changed_orders = materialize(_find_changed_orders(fact_df, headers))

    def filter_changed_orders(rows: DataFrame) -> DataFrame:
        return materialize(filter_by_batch_keys(rows, changed_orders, _ORDER))

    old_df, new_headers, lines = run_together(
        fact_table.spark,
        filter_changed_orders,
        [fact_df, headers, raw["sales_order_detail"]],
    )
    new_df = sales_fact(
        clean_sales(new_headers, lines),
        daily_rates(raw["currency_rate_data"], Pricing.of(fact_table)),
    )
    changes = materialize(
        compute_row_changes(_counted(old_df), _counted(new_df), _LINE)
    )
    has_changes = not changes.isEmpty()
    # Write the change log first: if the job fails between the two writes, a retry detects the same changes.
    if (
        has_changes
        or not change_log.exists()
        or get_last_run_number(change_log) != get_last_run_number(fact_table)
    ):
        change_log.replace(
            changes, progress={"run": get_last_run_number(fact_table) + has_changes}
        )
    if has_changes:
        rows_to_delete = changes.filter(F.isnotnull("old_row")).select("old_row.*")
        delete_and_insert(
            fact_table,
            rows_to_delete,
            lookup(new_df, changes.select(_LINE), _LINE, "left_semi"),
            _LINE,
            change_log.progress(),
        )
    return change_log.read()


def fact_sales_order_corrections(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the fact table from the first extract, apply the later one and return each line with its merge action."""
    warehouse = warehouse or Warehouse.of_session(spark)
    raw = load_raw_tables(spark, data_dir)
    fact_table = warehouse.table(CORRECTED_FACT_TABLE)
    if not fact_table.exists():
        pricing = get_last_build_pricing(warehouse)
        sales = clean_sales(raw["sales_order_header"], raw["sales_order_detail"])
        fact_table.replace(
            sales_fact(sales, daily_rates(raw["currency_rate_data"], pricing)),
            ORDER_MONTH,
            pricing.progress,
        )
    changes = correct_orders(fact_table, get_later_snapshot(raw)).withColumnRenamed(
        "change_type", "merge_action"
    )
    fact_columns = [name for name in CORRECTION_COLUMNS if name in fact_table.columns()]
    current_lines = _lines_with_actions(
        fact_table.read().select(*fact_columns), changes.select(_LINE, "merge_action")
    )
    deleted_lines = changes.filter(F.col("merge_action") == DELETED).select(
        "old_row.*", "merge_action"
    )
    lines = union_tables(
        [
            current_lines.fillna({"merge_action": KEPT}),
            deleted_lines.withColumn("row_count", F.lit(0)),
        ]
    )
    return lines.select(*CORRECTION_COLUMNS)


def revenue_revisions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in monthly PLN revenue between the first and later extracts.

    The components are added lines, removed lines, and lines moved in or out at their original amount.
    Gains or losses from using a different date's exchange rate are reported as the rate effect in the
    line's new month. The components reconcile exactly to the total change.
    """
    sales = SalesData(spark, data_dir)

    def get_order_month_and_rate(raw: Tables, prefix: str) -> DataFrame:
        orders = with_exchange_rate(
            get_shipped_orders(raw["sales_order_header"]),
            "order_date",
            sales.daily_rates,
        )
        month = month_start("order_date").alias(f"{prefix}_month")
        rate = F.col("usd_pln_rate").alias(f"{prefix}_rate")
        return orders.select(_ORDER, month, rate)

    # Join the old and new versions of each order first, so order lines are scanned and joined only once.
    orders = materialize(
        get_order_month_and_rate(sales.raw, "old").join(
            get_order_month_and_rate(get_later_snapshot(sales.raw), "new"),
            _ORDER,
            "full",
        )
    )
    lines = lookup(
        with_line_total(sales.raw["sales_order_detail"]), orders, _ORDER, "inner"
    )
    amounts = (
        sum_amounts(apply_rate("line_total", f"{prefix}_rate")).alias(prefix)
        for prefix in ("old", "new")
    )
    month_pair_totals = lines.groupBy("old_month", "new_month").agg(*amounts)
    exploded_month = F.explode(
        F.array_distinct(F.array_compact(F.array("old_month", "new_month")))
    )
    by_month = month_pair_totals.withColumn("month_start", exploded_month).groupBy(
        "month_start"
    )

    def sum_component(name: str, amount_expr: str, condition: str) -> Column:
        return sum_amounts(F.when(F.expr(condition), F.expr(amount_expr))).alias(
            f"{name}_pln"
        )

    return by_month.agg(
        sum_component("reported", "old", "month_start = old_month"),
        sum_component("added", "new", "old_month IS NULL"),
        sum_component("removed", "old", "new_month IS NULL"),
        sum_component("moved_in", "old", "month_start != old_month"),
        sum_component("moved_out", "old", "month_start != new_month"),
        sum_component(
            "rate_effect",
            "new - old",
            "month_start = new_month AND old_month IS NOT NULL",
        ),
        sum_component("revised", "new", "month_start = new_month"),
    )


def _find_changed_orders(fact_df: DataFrame, headers: DataFrame) -> DataFrame:
    """Return IDs of orders that differ between the fact table and the shipped headers, or appear in only one."""
    header_columns = {
        **{
            name: F.col(name)
            for name in (_ORDER, "sales_order_number", "online_order_flag")
        },
        "order_date_key": date_key("order_date"),
        "salesperson_key": salesperson_key("sales_person_id"),
        "territory_key": F.col("territory_id"),
        **{f"order_{name}": F.col(name) for name in ORDER_AMOUNTS},
    }
    stored_df = fact_df.select(*header_columns)
    expected_df = conform_to_schema(
        get_shipped_orders(headers).withColumns(header_columns), dict(stored_df.dtypes)
    )
    return compute_row_changes(
        *symmetric_difference(stored_df, expected_df), _ORDER
    ).select(_ORDER)


def _lines_with_actions(fact_df: DataFrame, actions: DataFrame) -> DataFrame:
    """Deduplicate order lines, adding `row_count` and the merge action, if any.

    For unique, unchanged rows, only the key is shuffled.
    """
    duplicate_keys = fact_df.groupBy(_LINE).count().filter("count > 1").select(_LINE)
    candidate_rows, passthrough_rows = split_by_candidate_keys(
        fact_df, materialize(duplicate_keys).union(actions.select(_LINE)), _LINE
    )
    return union_tables(
        [
            _counted(lookup(candidate_rows, actions, _LINE)),
            passthrough_rows.withColumn("row_count", F.lit(1)),
        ]
    )


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy(rows.columns).agg(F.count("*").alias("row_count"))
