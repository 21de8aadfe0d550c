"""Shipped orders, order lines and the sales fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.money import (
    AMOUNT,
    MONEY,
    RATE,
    TOTAL,
    UNKNOWN,
    apply_rate,
    line_amount,
    null_to_zero,
    sum_amounts,
)
from starloom.models.rates import with_exchange_rate
from starloom.models.salespeople import salesperson_key
from starloom.operators.shape import conform_to_schema
from starloom.operators.skew import lookup

# Order statuses.
IN_PROCESS, APPROVED, BACKORDERED, REJECTED, SHIPPED, CANCELLED = ORDER_STATUSES = (
    1,
    2,
    3,
    4,
    5,
    6,
)

ORDER_DATES = ("order_date", "due_date", "ship_date")
ORDER_AMOUNTS = ("sub_total", "tax_amt", "freight", "total_due")
ORDER_COLUMNS = (
    *ORDER_DATES,
    "online_order_flag",
    "customer_id",
    "sales_person_id",
    "territory_id",
    *ORDER_AMOUNTS,
)
LINE_NUMERIC_COLUMNS = ("order_qty", "unit_price", "unit_price_discount")

STG_SALES_ORDER_COLUMNS = {
    "sales_order_detail_id": "bigint",
    "sales_order_id": "bigint",
    "sales_order_number": "string",
    "order_date": "date",
    "due_date": "date",
    "ship_date": "date",
    "online_order_flag": "boolean",
    "customer_id": "bigint",
    "sales_person_id": "bigint",
    "territory_id": "bigint",
    "product_id": "bigint",
    "order_qty": "int",
    "unit_price": MONEY,
    "unit_price_discount": "decimal(10,4)",
    "line_total": TOTAL,
    "sub_total": MONEY,
    "tax_amt": MONEY,
    "freight": MONEY,
    "total_due": MONEY,
}

FACT_SALES_COLUMNS = {
    "sales_fact_key": "bigint",
    "order_date_key": "int",
    "product_key": "bigint",
    "salesperson_key": "bigint",
    "territory_key": "bigint",
    "sales_order_id": "bigint",
    "sales_order_number": "string",
    "online_order_flag": "boolean",
    "order_qty": "int",
    "unit_price": "decimal(10,2)",
    "unit_price_discount": "decimal(5,4)",
    "line_total": AMOUNT,
    "line_total_pln": AMOUNT,
    "usd_pln_rate": RATE,
    "rate_change_direction": "string",
    "order_sub_total": AMOUNT,
    "order_tax_amt": AMOUNT,
    "order_freight": AMOUNT,
    "order_total_due": AMOUNT,
}

# Partition expression for the fact table: the order month as a YYYYMM integer.
ORDER_MONTH = "order_date_key div 100"


def is_shipped() -> Column:
    return F.col("status") == SHIPPED


def clean_orders(headers: DataFrame) -> DataFrame:
    """Cast order timestamps to dates and the online flag to boolean, and fill null amounts with 0.

    The original order timestamp is preserved as `ordered_at`.
    """
    return headers.withColumnRenamed(
        "modified_date", "order_modified_date"
    ).withColumns(
        {
            "ordered_at": F.col("order_date"),
            "online_order_flag": F.col("online_order_flag").cast("boolean"),
            **{name: F.to_date(name) for name in ORDER_DATES},
            **{name: null_to_zero(name) for name in ORDER_AMOUNTS},
        }
    )


def get_shipped_orders(headers: DataFrame) -> DataFrame:
    """Return the cleaned headers of shipped orders, the only orders that count as sales."""
    return clean_orders(headers.filter(is_shipped()))


def with_line_total(details: DataFrame) -> DataFrame:
    """Recompute `line_total` for each order line."""
    return details.withColumn("line_total", line_amount(*LINE_NUMERIC_COLUMNS))


def deduplicate_lines(details: DataFrame) -> DataFrame:
    """Deduplicate order lines by ID. Rows that share an ID are exact duplicates, so any one can be kept."""
    return details.dropDuplicates(["sales_order_detail_id"])


def build_sales_lines(
    headers: DataFrame, details: DataFrame, keep_copies: bool = True
) -> DataFrame:
    """Join order lines to their shipped order headers and compute `line_total`."""
    lines = details if keep_copies else deduplicate_lines(details)
    return with_line_total(
        lookup(
            lines, get_shipped_orders(headers), "sales_order_id", "inner", like=details
        )
    )


def line_measures() -> list[Column]:
    """Return the `line_count`, `units` and `revenue` aggregates for lines that have a `line_total`."""
    return [
        F.count("*").alias("line_count"),
        null_to_zero(F.sum("order_qty")).alias("units"),
        sum_amounts("line_total").alias("revenue"),
    ]


def aggregate_order_totals(details: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `line_measures` by order and any additional line-level `group_cols`."""
    return (
        with_line_total(details)
        .groupBy("sales_order_id", *group_cols)
        .agg(*line_measures())
    )


def build_sales_orders(
    headers: DataFrame, details: DataFrame, *group_cols: str
) -> DataFrame:
    """Join the output of `aggregate_order_totals` to the shipped order headers.

    Lines are aggregated before the join, so only about one row per order is shuffled,
    large orders cause no skew, and orders can be counted without a distinct.
    """
    return aggregate_order_totals(details, *group_cols).join(
        get_shipped_orders(headers), "sales_order_id"
    )


def order_measures() -> list[Column]:
    """Return the `line_count`, `order_count`, `units` and `revenue` aggregates for `build_sales_orders` output."""
    return [
        F.sum("line_count").alias("line_count"),
        F.count("*").alias("order_count"),
        F.sum("units").alias("units"),
        sum_amounts("revenue").alias("revenue"),
    ]


def clean_sales(
    headers: DataFrame, details: DataFrame, keep_copies: bool = True
) -> DataFrame:
    """Return one row per shipped order line, with null measures set to 0. Header amounts repeat on each line."""
    filled = build_sales_lines(headers, details, keep_copies).withColumns(
        {name: null_to_zero(name) for name in LINE_NUMERIC_COLUMNS}
    )
    return conform_to_schema(filled, STG_SALES_ORDER_COLUMNS)


def convert_to_pln(
    lines: DataFrame, date_col: Column | str, daily_rates: DataFrame
) -> DataFrame:
    """Add the daily exchange rate, its change direction and `line_total_pln` (0 if no rate is available)."""
    return with_exchange_rate(lines, date_col, daily_rates).withColumns(
        {
            "line_total_pln": apply_rate("line_total", "usd_pln_rate"),
            "rate_change_direction": F.coalesce(
                "rate_change_direction", F.lit(UNKNOWN)
            ),
        }
    )


def with_dimension_keys(lines: DataFrame) -> DataFrame:
    """Add foreign keys to the date, product, salesperson and territory dimensions.

    These are natural keys from the source, so no dimension join is needed. Orphaned keys
    remain in the fact table, where the relationship checks detect them.
    """
    return lines.withColumns(
        {
            "order_date_key": date_key("order_date"),
            "product_key": F.col("product_id"),
            "salesperson_key": salesperson_key("sales_person_id"),
            "territory_key": F.col("territory_id"),
        }
    )


def sales_fact(stg_sales_order: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Build the sales fact table: one row per sales line, with dimension keys and USD and PLN amounts."""
    lines = convert_to_pln(
        with_dimension_keys(stg_sales_order), "order_date", daily_rates
    )
    renames = {
        "sales_order_detail_id": "sales_fact_key",
        **{name: f"order_{name}" for name in ORDER_AMOUNTS},
    }
    return conform_to_schema(lines.withColumnsRenamed(renames), FACT_SALES_COLUMNS)
