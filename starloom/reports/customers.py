"""Customer reports: RFM scores, cohort retention, latest orders and territory history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_diff, month_start
from starloom.functions.money import safe_divide, sum_amounts
from starloom.models.calendar import CLOSING_DAY
from starloom.models.sales import is_shipped
from starloom.models.sales_data import SalesData
from starloom.operators.ranking import latest_per_key, with_quantile_scores
from starloom.operators.series import build_scd2_history
from starloom.scratch import materialize
from starloom.sources.catalog import load_raw_tables


def aggregate_customer_totals(orders: DataFrame) -> DataFrame:
    """Return `last_order_day`, `order_count` and `revenue` for each customer with a sale."""
    return orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_day"),
        F.count("*").alias("order_count"),
        sum_amounts("revenue").alias("revenue"),
    )


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest shipped order, breaking timestamp ties by the highest order ID."""
    shipped_orders = load_raw_tables(spark, data_dir)["sales_order_header"].filter(
        is_shipped()
    )
    latest_orders = latest_per_key(
        shipped_orders, ["customer_id"], ["order_date", "sales_order_id"]
    )
    order_day = F.to_date("order_date").alias("order_day")
    return latest_orders.select(
        "customer_id", "sales_order_id", order_day, "territory_id", "total_due"
    )


def customer_territory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's territory, with validity date ranges.

    The source has no customer table, so the territory is derived from orders of any status. Orders
    with a null territory are ignored, and the latest remaining order of each day is used.
    """
    orders = load_raw_tables(spark, data_dir)["sales_order_header"].filter(
        F.isnotnull("territory_id")
    )
    dated_orders = orders.withColumn("order_day", F.to_date("order_date"))
    latest_per_day = latest_per_key(
        dated_orders, ["customer_id", "order_day"], ["order_date", "sales_order_id"]
    )
    return build_scd2_history(
        latest_per_day, ["customer_id"], "order_day", ["territory_id"]
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY, levels: int = 5
) -> DataFrame:
    """Score each customer from 1 to `levels` on recency, frequency and monetary value. Higher is better."""
    totals = aggregate_customer_totals(SalesData(spark, data_dir).orders)
    recency = F.datediff(F.lit(as_of), "last_order_day").alias("recency_days")
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("revenue"),
    }
    customers = materialize(
        totals.select("customer_id", recency, "order_count", "revenue")
    )
    return with_quantile_scores(customers, measures, levels)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active customers, revenue and retention for cohorts defined by first purchase month."""
    orders = SalesData(spark, data_dir).orders
    revenue = sum_amounts("revenue").alias("revenue")
    # Pre-aggregate by month to keep window partitions small, even for high-volume customers.
    monthly_sales = orders.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(revenue)
    with_cohort = monthly_sales.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    by_cohort_period = with_cohort.groupBy(
        "cohort_month", month_diff("cohort_month", "month").alias("months_since")
    )
    # All of a cohort's customers are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return by_cohort_period.agg(F.count("*").alias("active_customers"), revenue).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        safe_divide("active_customers", cohort_size).alias("retention"),
    )
