"""Timeliness audits: source freshness and late-arriving data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.money import sum_amounts
from starloom.functions.text import parse_iso_date
from starloom.models.sales import build_sales_lines
from starloom.operators.shape import union_tables
from starloom.quality.checks import ERROR, PASS
from starloom.sources.catalog import load_raw_tables


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: date | None = None, max_age_days: int = 7
) -> DataFrame:
    """Return the latest date in each dated source and its freshness status on `as_of` (today by default).

    Data quality checks still pass on a stalled feed because its existing rows remain valid. Exchange
    rate freshness is evaluated per currency, using only non-null rates.
    """
    raw = load_raw_tables(spark, data_dir)

    def get_latest_date(table: str, day: Column, *group_by: str) -> DataFrame:
        return (
            raw[table]
            .groupBy(*group_by)
            .agg(F.lit(table).alias("table_name"), F.max(day).alias("latest_day"))
        )

    sources = union_tables(
        [
            get_latest_date("sales_order_header", F.to_date("modified_date")),
            get_latest_date("sales_order_detail", F.to_date("modified_date")),
            get_latest_date("product_rating", parse_iso_date("review_date")),
            get_latest_date(
                "currency_rate_data",
                F.when(F.isnotnull("rate"), F.col("rate_date")),
                "currency",
            ),
        ]
    )
    age = F.datediff(F.lit(as_of or date.today()), "latest_day")
    status = F.when(age <= max_age_days, PASS).otherwise(ERROR)
    return sources.select(
        "table_name",
        "currency",
        "latest_day",
        age.alias("age_days"),
        status.alias("status"),
    )


def late_arriving_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales that arrived after the end of their order month, with each month's last arrival date.

    A line can be loaded once both it and its shipped header have arrived. `days_to_settle` is how
    long a month must stay open to incremental loads before its totals are final.
    """
    raw = load_raw_tables(spark, data_dir)
    lines = build_sales_lines(raw["sales_order_header"], raw["sales_order_detail"])
    arrival_date = F.to_date(F.greatest("modified_date", "order_modified_date"))
    is_late = arrival_date > F.last_day("order_date")
    monthly_sales = lines.groupBy(month_start("order_date").alias("month_start")).agg(
        F.count("*").alias("line_count"),
        sum_amounts("line_total").alias("revenue"),
        F.count_if(is_late).alias("late_lines"),
        sum_amounts(F.when(is_late, F.col("line_total"))).alias("late_revenue"),
        F.max(arrival_date).alias("settled_on"),
    )
    days_after_month_end = F.datediff("settled_on", F.last_day("month_start"))
    return monthly_sales.withColumn(
        "days_to_settle", F.greatest(days_after_month_end, F.lit(0))
    )
