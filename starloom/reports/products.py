"""Product reports: sales, profitability and ratings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_start, quarter_label
from starloom.functions.money import (
    TOTAL,
    null_to_zero,
    safe_divide,
    divide_if_positive,
    sum_amounts,
)
from starloom.functions.product import ACTIVE, lifecycle, margin_percent
from starloom.functions.text import parse_id, parse_iso_date
from starloom.models.calendar import CLOSING_DAY
from starloom.models.products import summarize_ratings, with_product_hierarchy
from starloom.models.sales import line_measures, build_sales_lines
from starloom.models.sales_data import SalesData
from starloom.operators.ranking import top_n_per_group, latest_per_key, running_totals
from starloom.operators.series import forward_fill, get_date_bounds
from starloom.operators.shape import union_tables
from starloom.scratch import materialize
from starloom.sources.catalog import load_raw_tables

# Exclusive upper bounds for classes A and B on the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def _aggregate_product_sales(sales: SalesData, *extra_measures: Column) -> DataFrame:
    return sales.lines.groupBy("product_id").agg(*line_measures(), *extra_measures)


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean ratings and review counts per product, including products missing from the catalogue."""
    return summarize_ratings(load_raw_tables(spark, data_dir)["product_rating"])


def product_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union sales and reviews into an event feed, keeping duplicates and dropping reviews with no valid date or ID."""
    sales = SalesData(spark, data_dir)
    sale_events = sales.lines.selectExpr(
        "product_id",
        "'sale' AS activity",
        "order_date AS activity_date",
        "coalesce(order_qty, 0) AS units",
    )
    review_events = sales.raw["product_rating"].select(
        parse_id("productid").alias("product_id"),
        F.lit("review").alias("activity"),
        parse_iso_date("review_date").alias("activity_date"),
    )
    return union_tables([sale_events, review_events.dropna()])


def product_price_as_of_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest selling price as of every month end since its first sale.

    Reads the raw lines because staging truncates timestamps to dates and replaces null prices with 0.
    """
    raw = load_raw_tables(spark, data_dir)
    sales_lines = build_sales_lines(
        raw["sales_order_header"], raw["sales_order_detail"]
    )
    lines_with_month = sales_lines.withColumn("month", month_start("order_date"))
    last_sales = latest_per_key(
        lines_with_month,
        ["product_id", "month"],
        ["ordered_at", "sales_order_detail_id"],
    )
    prices = materialize(
        last_sales.selectExpr(
            "product_id", "month", "order_date AS sold_on", "unit_price"
        )
    )
    filled_prices = forward_fill(
        prices, ["product_id"], "month", get_date_bounds(prices, "month"), step="month"
    )
    return filled_prices.select(
        "product_id", F.last_day("month").alias("month_end"), "sold_on", "unit_price"
    )


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catalogue product's realised margin after discounts with its list margin."""
    sales = SalesData(spark, data_dir)
    product_sales = _aggregate_product_sales(
        sales, sum_amounts(F.expr("order_qty * unit_price")).alias("undiscounted")
    )
    units = null_to_zero("units")
    revenue = null_to_zero("revenue")
    gross_profit = (revenue - units * null_to_zero("standard_cost")).cast(TOTAL)
    products = sales.raw["product"].join(product_sales, "product_id", "left")
    return products.select(
        "product_id",
        units.alias("units"),
        revenue.alias("revenue"),
        (null_to_zero("undiscounted") - revenue).cast(TOTAL).alias("discount_given"),
        gross_profit.alias("gross_profit"),
        divide_if_positive(gross_profit * 100, revenue).alias("realised_margin_pct"),
        margin_percent("list_price", "standard_cost")
        .cast("double")
        .alias("list_margin_pct"),
    )


def top_products_by_category(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top `n` products by revenue per category and quarter, breaking ties by the lowest product ID."""
    sales = SalesData(spark, data_dir)
    by_quarter = sales.lines.groupBy(
        "product_id", F.trunc("order_date", "quarter").alias("quarter")
    )
    totals = sales.with_category(
        by_quarter.agg(sum_amounts("line_total").alias("revenue"))
    )
    top_n = top_n_per_group(
        totals,
        ["quarter", "category_name"],
        [F.desc("revenue"), "product_id"],
        n,
        "product_rank",
    )
    label = quarter_label("quarter").alias("quarter_label")
    return top_n.select(
        label, "category_name", "product_rank", "product_id", "product_name", "revenue"
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    totals = (
        _aggregate_product_sales(SalesData(spark, data_dir))
        .filter("revenue > 0")
        .select("product_id", "revenue")
    )
    measures = {"revenue": F.col("revenue"), "products": F.lit(1)}
    class_cases = (
        F.when(100 * F.col("revenue_before") < percent * F.col("revenue_total"), name)
        for name, percent in ABC_THRESHOLDS.items()
    )
    return running_totals(
        totals, [], [F.desc("revenue"), "product_id"], measures
    ).select(
        "product_id",
        "revenue",
        F.expr("products_before + 1").alias("product_rank"),
        safe_divide(F.expr("revenue_before + revenue"), "revenue_total").alias(
            "cumulative_share"
        ),
        F.coalesce(*class_cases, F.lit("C")).alias("abc_class"),
    )


def sales_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and integer rating band to show whether higher-rated products sell more."""
    sales = SalesData(spark, data_dir)
    raw = sales.raw
    with_ratings = raw["product"].join(
        summarize_ratings(raw["product_rating"]), "product_id", "left"
    )
    with_sales = with_ratings.join(
        _aggregate_product_sales(sales), "product_id", "left"
    )
    products = with_product_hierarchy(
        with_sales, raw["product_subcategory"], raw["product_category"]
    )
    bands = products.groupBy(
        "category_name", F.floor("avg_rating_product").cast("int").alias("rating_band")
    ).agg(
        F.count("*").alias("product_count"),
        F.count("line_count").alias("sold_products"),
        null_to_zero(F.sum("units")).alias("units"),
        sum_amounts("revenue").alias("revenue"),
    )
    return bands.withColumn(
        "revenue_per_product", safe_divide("revenue", "product_count")
    )


def dormant_active_products(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CLOSING_DAY,
    max_idle_days: int = 180,
) -> DataFrame:
    """Return active products that, on `as_of`, had never sold or had not sold for more than `max_idle_days`."""
    sales = SalesData(spark, data_dir)
    lines = sales.lines.filter(F.col("order_date") <= as_of)
    last_sales = lines.groupBy("product_id").agg(
        F.max("order_date").alias("last_sold_on")
    )
    is_active = lifecycle("sell_end_date", "discontinued_date") == ACTIVE
    active_products = sales.raw["product"].filter(is_active & (F.col("list_price") > 0))
    with_idle_days = active_products.join(last_sales, "product_id", "left").select(
        "product_id",
        F.col("name").alias("product_name"),
        "list_price",
        "last_sold_on",
        F.datediff(F.lit(as_of), "last_sold_on").alias("idle_days"),
    )
    return with_idle_days.filter(
        F.isnull("idle_days") | (F.col("idle_days") > max_idle_days)
    )
