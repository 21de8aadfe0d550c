"""Audits that reconcile sales against order headers, source data, exchange rates and products."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.money import TOTAL, null_to_zero, sum_amounts
from starloom.models.rates import (
    deduplicate_rates,
    get_sales_currency_rates,
    with_exchange_rate,
)
from starloom.models.sales import (
    is_shipped,
    with_line_total,
    get_shipped_orders,
    aggregate_order_totals,
)
from starloom.models.sales_data import SalesData
from starloom.operators.series import forward_fill, as_of_join, date_spine
from starloom.operators.skew import lookup
from starloom.scratch import materialize
from starloom.sources.catalog import load_raw_tables


def order_total_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find shipped orders whose subtotal is not the sum of their lines, or whose total is not the sum of its parts."""
    raw = load_raw_tables(spark, data_dir)
    order_totals = aggregate_order_totals(raw["sales_order_detail"])
    orders = get_shipped_orders(raw["sales_order_header"]).join(
        order_totals, "sales_order_id", "left"
    )
    differences = orders.select(
        "sales_order_id",
        null_to_zero("line_count").alias("line_count"),
        null_to_zero("revenue").alias("lines_total"),
        (F.col("sub_total") - null_to_zero("revenue"))
        .cast(TOTAL)
        .alias("sub_total_gap"),
        F.expr("total_due - sub_total - tax_amt - freight")
        .cast(TOTAL)
        .alias("total_due_gap"),
    )
    return differences.filter(
        F.greatest(F.abs("sub_total_gap"), F.abs("total_due_gap")) > tolerance
    )


def source_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw order lines by month and load outcome: loaded, loaded without a rate, or the drop reason."""
    sales = SalesData(spark, data_dir)
    raw = sales.raw
    # Group duplicate rows before the join to count distinct lines without a distinct aggregate.
    lines = with_line_total(
        raw["sales_order_detail"].groupBy(raw["sales_order_detail"].columns).count()
    )
    headers = raw["sales_order_header"].select(
        "sales_order_id", "status", F.to_date("order_date").alias("order_day")
    )
    with_headers = lookup(
        lines, headers, "sales_order_id", like=raw["sales_order_detail"]
    )
    with_rates = with_exchange_rate(with_headers, "order_day", sales.daily_rates)
    outcome = (
        F.when(F.isnull("status"), "no_header")
        .when(~is_shipped(), "not_shipped")
        .when(F.isnull("usd_pln_rate"), "loaded_without_rate")
        .otherwise("loaded")
    )
    month = month_start(F.coalesce("order_day", F.to_date("modified_date")))
    return with_rates.groupBy(month.alias("month_start"), outcome.alias("outcome")).agg(
        F.sum("count").alias("line_count"),
        F.count("*").alias("distinct_lines"),
        sum_amounts(F.col("line_total") * F.col("count")).alias("amount"),
    )


def stale_rate_periods(
    spark: SparkSession, data_dir: str, max_age_days: int = 4
) -> DataFrame:
    """Find periods when the USD rate is missing or older than `max_age_days`, with their sales totals.

    A period ends only when a non-null rate is published, so all its days share the same last valid
    rate date. Grouping by that date avoids a window over the whole calendar.
    """
    sales = SalesData(spark, data_dir)
    measures = null_to_zero(F.sum("line_count")).alias("line_count"), sum_amounts(
        "revenue"
    ).alias("revenue")
    daily_sales = materialize(
        sales.orders.groupBy(F.col("order_date").alias("date_day")).agg(*measures)
    )

    currency_window = Window.partitionBy("currency").orderBy("rate_date")
    last_valid_date = F.max(F.when(F.isnotnull("rate"), F.col("rate_date"))).over(
        currency_window
    )
    published_rates = deduplicate_rates(
        get_sales_currency_rates(sales.raw["currency_rate_data"], sales.pricing)
    )
    filled_rates = forward_fill(
        published_rates.withColumn("last_usable", last_valid_date),
        ["currency"],
        "rate_date",
    )
    days = as_of_join(
        date_spine(daily_sales, "date_day"), "date_day", filled_rates, "rate_date"
    )
    stale_days = days.filter(
        F.isnull("rate") | (F.datediff("date_day", "last_usable") > max_age_days)
    )
    periods = stale_days.join(daily_sales, "date_day", "left").groupBy("last_usable")
    return periods.agg(
        F.min("date_day").alias("first_day"),
        F.max("date_day").alias("last_day"),
        F.count("*").cast("int").alias("day_count"),
        *measures,
    ).drop("last_usable")


def sales_outside_sell_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products sold before their sell start date, after their sell end date or after being discontinued."""
    sales = SalesData(spark, data_dir)
    date_columns = (
        F.to_date(name).alias(name)
        for name in ("sell_start_date", "sell_end_date", "discontinued_date")
    )
    order_date = F.col("order_date")
    reason = (
        F.when(order_date < F.col("sell_start_date"), "before_start")
        .when(order_date > F.col("sell_end_date"), "after_end")
        .when(order_date > F.col("discontinued_date"), "after_discontinued")
    )
    flagged_lines = sales.with_product(sales.lines, *date_columns).withColumn(
        "reason", reason
    )
    return (
        flagged_lines.filter(F.isnotnull("reason"))
        .groupBy("product_id", "reason")
        .agg(
            F.count("*").alias("line_count"),
            sum_amounts("line_total").alias("revenue"),
            F.min(order_date).alias("first_day"),
            F.max(order_date).alias("last_day"),
        )
    )
