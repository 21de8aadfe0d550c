"""Approximate aggregations that use fixed-size sketches to avoid shuffling or sorting every sales line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.money import AMOUNT
from starloom.models.sales_data import SalesData

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers per category by month, by year and overall (0.8% standard error by default).

    Distinct counts are not additive, but HyperLogLog sketches are mergeable, so sketches are built
    once per month and merged for the longer periods.
    """
    sales = SalesData(spark, data_dir)
    by_month = sales.with_category(sales.lines).groupBy(
        "category_name", month_start("order_date").alias("month")
    )
    sketches = by_month.agg(
        F.hll_sketch_agg("customer_id", precision_bits).alias("buyers")
    )
    year, month = F.year("month"), F.month("month")
    periods = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    by_period = sketches.withColumn("period", F.explode(periods)).groupBy(
        "category_name", "period"
    )
    merged_sketch = F.hll_union_agg("buyers")
    # A sketch's estimate depends on insertion order. A self-union drops that state, making the result deterministic.
    return by_period.agg(
        F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
            "approx_customers"
        )
    )


def approx_line_amount_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate line amount quantiles per category and channel. Results are observed values, not interpolated."""
    sales = SalesData(spark, data_dir)
    groups = sales.with_category(sales.lines).groupBy(
        "category_name", "online_order_flag"
    )
    quantiles = F.percentile_approx(
        F.col("line_total").cast(AMOUNT),
        list(QUANTILES.values()),
        round(1 / rank_error),
    )
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return groups.agg(F.count("*").alias("line_count"), *quantile_columns)


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent products in each territory, with estimated line counts.

    Products with at least `min_share` of the lines are included, and those below half of it are excluded:
    the threshold is the midpoint, and a frequent-items sketch with m counters has an error below 3.5 / m of the lines.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(16 / min_share)
    by_territory = SalesData(spark, data_dir).lines.groupBy("territory_id")
    estimates = by_territory.agg(
        F.expr(f"approx_top_k(product_id, {top_k}, {max_items_tracked})").alias("top"),
        F.count("*").alias("territory_lines"),
    )
    products = estimates.select(
        "territory_id",
        F.inline("top").alias("product_id", "approx_lines"),
        "territory_lines",
    )
    return products.filter(
        F.col("approx_lines") >= 0.75 * min_share * F.col("territory_lines")
    )
