"""Reports on exchange rates and their impact on revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import is_weekend, month_start
from starloom.functions.money import (
    RATE,
    TOTAL,
    apply_rate,
    null_to_zero,
    safe_divide,
    sum_amounts,
)
from starloom.models.rates import (
    deduplicate_rates,
    compute_rate_changes,
    get_sales_currency_rates,
    with_exchange_rate,
)
from starloom.models.sales import convert_to_pln, line_measures, order_measures
from starloom.models.sales_data import SalesData
from starloom.operators.series import forward_fill, get_date_bounds
from starloom.scratch import materialize
from starloom.sources.catalog import load_raw_tables


def _get_effective_rates(rates: DataFrame, order_days: DataFrame) -> DataFrame:
    """Forward-fill each currency's unrounded rate and publication date over the sales date range."""
    published_rates = deduplicate_rates(rates).selectExpr(
        "currency", "rate_date AS date_day", "rate_date AS published_on", "rate"
    )
    return forward_fill(
        published_rates,
        ["currency"],
        "date_day",
        get_date_bounds(order_days, "order_date"),
        pad_start=True,
    )


def rate_direction_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published rate with the previous rate for its currency, and include its last effective date."""
    changes = compute_rate_changes(
        load_raw_tables(spark, data_dir)["currency_rate_data"]
    )
    return changes.select(
        "currency",
        "rate_date",
        "rate",
        "previous_rate",
        "rate_change_direction",
        "valid_until",
    )


def daily_rates_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published rate for each currency on each day of the sales date range."""
    sales = SalesData(spark, data_dir)
    order_days = materialize(sales.orders.select("order_date").distinct())
    return _get_effective_rates(sales.raw["currency_rate_data"], order_days).withColumn(
        "rate", F.col("rate").cast(RATE)
    )


def revenue_in_reporting_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in every published currency, converted at each order date's cross rate.

    There is no per-line rounding, so sales are aggregated by day before being joined to the rates.
    """
    sales = SalesData(spark, data_dir)
    daily_sales = materialize(sales.orders.groupBy("order_date").agg(*order_measures()))
    rates = _get_effective_rates(
        sales.raw["currency_rate_data"], daily_sales
    ).withColumnRenamed("date_day", "order_date")
    sales_rates = _get_effective_rates(
        get_sales_currency_rates(sales.raw["currency_rate_data"], sales.pricing),
        daily_sales,
    )
    base_rates = sales_rates.selectExpr("date_day AS order_date", "rate AS base_rate")
    with_rates = daily_sales.join(base_rates, "order_date", "left").join(
        rates, "order_date"
    )
    can_convert = (null_to_zero("base_rate") > 0) & (null_to_zero("rate") > 0)
    return with_rates.groupBy(
        month_start("order_date").alias("month_start"), "currency"
    ).agg(
        null_to_zero(F.sum(F.when(can_convert, F.col("line_count")))).alias(
            "converted_lines"
        ),
        null_to_zero(F.sum(F.when(~can_convert, F.col("line_count")))).alias(
            "unconverted_lines"
        ),
        null_to_zero(
            F.sum(
                F.when(can_convert, F.col("revenue") * safe_divide("base_rate", "rate"))
            )
        ).alias("revenue"),
    )


def sales_by_rate_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by USD rate change direction, split into weekdays and weekends."""
    sales = SalesData(spark, data_dir)
    converted = convert_to_pln(sales.lines, "order_date", sales.daily_rates)
    daily_sales = converted.groupBy("order_date", "rate_change_direction").agg(
        *line_measures(), sum_amounts("line_total_pln").alias("revenue_pln")
    )
    with_date_parts = daily_sales.withColumns(
        {"year": F.year("order_date"), "is_weekend": is_weekend("order_date")}
    )
    totals = with_date_parts.groupBy("year", "rate_change_direction", "is_weekend").agg(
        F.count("*").alias("sales_days"),
        F.sum("line_count").alias("line_count"),
        sum_amounts("revenue").alias("revenue"),
        sum_amounts("revenue_pln").alias("revenue_pln"),
    )
    return totals.withColumn("revenue_per_day", safe_divide("revenue", "sales_days"))


def constant_currency_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly PLN revenue at actual and prior-year rates, with the difference as the exchange rate effect.

    Only lines that have both rates are compared.
    """
    sales = SalesData(spark, data_dir)
    rates = sales.daily_rates.drop("rate_change_direction")
    lines = with_exchange_rate(sales.lines, "order_date", rates)
    lines = with_exchange_rate(
        lines,
        F.add_months("order_date", -12),
        rates.withColumnRenamed("usd_pln_rate", "earlier_rate"),
    )
    has_both_rates = F.isnotnull("usd_pln_rate") & F.isnotnull("earlier_rate")
    monthly_sales = lines.groupBy(month_start("order_date").alias("month_start")).agg(
        F.count("*").alias("line_count"),
        F.count_if(has_both_rates).alias("comparable_lines"),
        sum_amounts(
            F.when(has_both_rates, apply_rate("line_total", "usd_pln_rate"))
        ).alias("revenue_pln"),
        sum_amounts(
            F.when(has_both_rates, apply_rate("line_total", "earlier_rate"))
        ).alias("constant_revenue_pln"),
    )
    return monthly_sales.withColumn(
        "rate_effect_pln", F.expr("revenue_pln - constant_revenue_pln").cast(TOTAL)
    )
