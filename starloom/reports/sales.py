"""Sales reports: revenue by date, territory and product dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.concurrency import run_together
from starloom.functions.dates import half_year, iso_year, month_start
from starloom.functions.money import (
    TOTAL,
    from_fixed_point,
    null_to_zero,
    safe_divide,
    divide_if_positive,
    to_fixed_point,
    sum_amounts,
)
from starloom.functions.product import PRICE_TIERS, price_tier
from starloom.functions.text import NOT_AVAILABLE, null_to_not_available
from starloom.models.graph import load_models
from starloom.models.sales import convert_to_pln, line_measures, order_measures
from starloom.models.sales_data import SalesData
from starloom.models.territories import with_territory
from starloom.operators.series import fill_gaps, get_date_bounds
from starloom.operators.shape import union_tables
from starloom.operators.skew import lookup
from starloom.scratch import materialize
from starloom.warehouse import Warehouse

SALES_CUBE_TABLE = "reports.sales_cube"
WIDE_EXPORT_TABLE = "reports.sales_wide_export"

WIDE_EXPORT_COLUMNS = (
    "sales_fact_key",
    "full_date",
    "quarter_label",
    "product_key",
    "product_name",
    "category_name",
    "discrete_price",
    "salesperson_key",
    "full_name",
    "territory_key",
    "territory_name",
    "country_name",
    "order_qty",
    "line_total",
    "line_total_pln",
)


def _rollup_level(*level_names: str) -> Column:
    """Return a `grain` column naming each row's rollup level. Pass `level_names` from finest to coarsest."""
    return F.lit(list(level_names))[F.bit_count(F.grouping_id())].alias("grain")


def _subtotal_measures() -> list[Column]:
    counts = (
        F.sum(name).alias(name) for name in ("line_count", "order_count", "units")
    )
    return [*counts, sum_amounts("revenue").alias("revenue")]


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales in USD and PLN to quarter, half-year and year subtotals and a grand total.

    Each order belongs to one month, so all measures, including order counts, are additive across months.
    """
    sales = SalesData(spark, data_dir)
    converted_lines = convert_to_pln(sales.lines, "order_date", sales.daily_rates)
    # Group by a struct: the plain ID would reuse the join's partitioning and stop it from splitting a skewed order.
    order_key = F.struct(
        "sales_order_id", month_start("order_date").alias("start")
    ).alias("order")
    orders = converted_lines.groupBy(order_key).agg(
        *line_measures(), sum_amounts("line_total_pln").alias("pln")
    )
    order_month = F.col("order.start").alias("start")
    monthly_totals = orders.groupBy(order_month).agg(
        *order_measures(), sum_amounts("pln").alias("revenue_pln")
    )

    periods = {
        "year": F.year,
        "half_year": half_year,
        "quarter": F.quarter,
        "month": F.month,
    }
    with_periods = monthly_totals.withColumns(
        {name: date_part("start") for name, date_part in periods.items()}
    )
    rollup = with_periods.rollup(*periods).agg(
        _rollup_level("month", "quarter", "half_year", "year", "total"),
        *_subtotal_measures(),
        sum_amounts("revenue_pln").alias("revenue_pln"),
    )
    return rollup.select(
        "grain",
        *periods,
        "line_count",
        "order_count",
        "units",
        "revenue",
        "revenue_pln",
    )


def sales_territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly revenue, order counts and customer counts by territory, country and territory group."""
    sales = SalesData(spark, data_dir)
    year = F.year("order_date").alias("year")
    customer_totals = sales.orders.groupBy(year, "territory_id", "customer_id").agg(
        *order_measures()
    )
    enriched = with_territory(customer_totals, sales.models["stg_territory"])
    keys = ["year", "territory_group", "country_name", "territory_id"]
    rollup = enriched.groupingSets([keys, keys[:3], keys[:2]], *keys).agg(
        _rollup_level("territory", "country", "group"),
        F.sum("order_count").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        sum_amounts("revenue").alias("revenue"),
    )
    year_revenue = F.sum(F.when(F.col("grain") == "group", F.col("revenue"))).over(
        Window.partitionBy("year")
    )
    share = safe_divide("revenue", year_revenue).alias("share_of_year")
    return rollup.select(
        "year", "grain", *keys[1:], "order_count", "customer_count", "revenue", share
    )


def sales_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a sales cube over year, category, territory group and channel. A null dimension means all values.

    An order has one year, territory and channel, so order counts are additive across those dimensions,
    but it can span categories. Lines are therefore pre-aggregated per order with and without category,
    and the cube is built from a small summary of those totals instead of expanding each line sixteen times.
    """
    sales = SalesData(spark, data_dir)
    lines = sales.with_category(sales.lines).withColumn("year", F.year("order_date"))
    order_keys = ["sales_order_id", "year", "territory_id", "online_order_flag"]
    order_category_keys = [*order_keys, "category_name"]
    order_totals = lines.groupingSets(
        [order_category_keys, order_keys], *order_category_keys
    ).agg(*line_measures())
    summary = order_totals.groupBy(
        "year", "category_name", "territory_id", "online_order_flag"
    ).agg(*order_measures())
    enriched = summary.join(sales.raw["sales_territory"], "territory_id", "left")

    dimensions = ["year", "category_name", "territory_group", "online_order_flag"]
    cube = enriched.withColumn(
        "territory_group", null_to_not_available("group_name")
    ).cube(*dimensions)
    cells = cube.agg(
        *_subtotal_measures(), F.grouping("category_name").alias("across_categories")
    )
    cells = cells.filter("across_categories = 0").drop("across_categories")
    return (warehouse or Warehouse.of_session(spark)).replace(SALES_CUBE_TABLE, cells)


def sales_growth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth."""
    sales = SalesData(spark, data_dir)
    by_month = sales.with_category(sales.lines).groupBy(
        "category_name", month_start("order_date").alias("month_start")
    )
    totals = materialize(by_month.agg(sum_amounts("line_total").alias("revenue")))
    series = fill_gaps(
        totals,
        ["category_name"],
        "month_start",
        get_date_bounds(totals, "month_start"),
        step="month",
    )
    window = Window.partitionBy("category_name").orderBy("month_start")
    prior_month = F.lag("revenue", 1).over(window)
    prior_year = F.lag("revenue", 12).over(window)
    return series.withColumns(
        {
            "previous_month_revenue": prior_month,
            "previous_year_revenue": prior_year,
            "month_growth": divide_if_positive(
                F.col("revenue") - prior_month, prior_month
            ),
            "year_growth": divide_if_positive(
                F.col("revenue") - prior_year, prior_year
            ),
        }
    )


def revenue_bridge_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-over-year revenue change per category and quarter into assortment, volume and price effects.

    A product with units sold in only one of the two quarters is new or lost. For the others, the change
    in units at the prior-year average price is the volume effect, and the remainder is the price effect.
    The four effects sum exactly to the revenue change. Both quarters must fall within the sales date range.
    A partial final quarter is compared with the same days of the prior year, up to `compared_until`.
    """
    sales = SalesData(spark, data_dir)
    daily_sales = materialize(
        sales.lines.groupBy("product_id", "order_date")
        .agg(*line_measures())
        .drop("line_count")
    )
    prior_year = daily_sales.selectExpr(
        "product_id",
        "add_months(order_date, 12) AS order_date",
        "units AS earlier_units",
        "revenue AS earlier_revenue",
    )
    bounds = get_date_bounds(daily_sales, "order_date")
    in_range = F.col("order_date").between(
        F.add_months(F.trunc(bounds["first"], "quarter"), 12), bounds["last"]
    )
    quantities = (
        null_to_zero(F.sum(name)).alias(name) for name in ("units", "earlier_units")
    )
    amounts = (sum_amounts(name).alias(name) for name in ("revenue", "earlier_revenue"))
    quarter = F.trunc("order_date", "quarter").alias("quarter_start")
    totals = (
        union_tables([daily_sales, prior_year])
        .filter(in_range)
        .groupBy("product_id", quarter)
        .agg(*quantities, *amounts)
    )

    has_sales = F.col("units") > 0
    has_prior_sales = F.col("earlier_units") > 0
    delta = F.expr("revenue - earlier_revenue")
    numerator = to_fixed_point("earlier_revenue", "decimal(28,0)") * F.expr(
        "units - earlier_units"
    )
    volume_effect = F.when(
        has_sales & has_prior_sales,
        from_fixed_point(F.call_function("div", numerator, F.col("earlier_units"))),
    )
    by_category = sales.with_category(totals).groupBy("category_name", "quarter_start")
    return by_category.agg(
        sum_amounts("earlier_revenue").alias("previous_year_revenue"),
        sum_amounts(F.when(has_sales & ~has_prior_sales, delta)).alias("new_products"),
        sum_amounts(F.when(~has_sales & has_prior_sales, delta)).alias("lost_products"),
        sum_amounts(volume_effect).alias("volume_effect"),
        sum_amounts(
            F.when(has_sales == has_prior_sales, delta - null_to_zero(volume_effect))
        ).alias("price_effect"),
        sum_amounts("revenue").alias("revenue"),
    ).withColumn(
        "compared_until",
        F.least(F.last_day(F.add_months("quarter_start", 2)), bounds["last"]),
    )


def daily_sales_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per territory, with rolling 7-day, rolling 28-day and year-to-date totals."""
    by_day = SalesData(spark, data_dir).orders.groupBy(
        "territory_id", F.col("order_date").alias("date_day")
    )
    daily_sales = materialize(by_day.agg(sum_amounts("revenue").alias("revenue")))
    window = Window.partitionBy("territory_id").orderBy("date_day")
    frames = {
        "revenue_7d": window.rowsBetween(-6, 0),
        "revenue_28d": window.rowsBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("territory_id", F.year("date_day")).orderBy(
            "date_day"
        ),
    }
    series = fill_gaps(
        daily_sales,
        ["territory_id"],
        "date_day",
        get_date_bounds(daily_sales, "date_day"),
    )
    return series.withColumns(
        {
            name: F.sum("revenue").over(frame).cast(TOTAL)
            for name, frame in frames.items()
        }
    )


def weekly_sales_by_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per ISO week, pivoted into one column per product price tier."""
    sales = SalesData(spark, data_dir)
    lines = sales.with_product(sales.lines, price_tier("list_price").alias("tier"))
    suffixes = {tier: tier.lower().replace(" ", "_") for tier in PRICE_TIERS} | {
        NOT_AVAILABLE: "na"
    }
    by_week = lines.groupBy(F.trunc("order_date", "week").alias("week_start"))
    return by_week.agg(
        iso_year("week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        *(
            sum_amounts(
                F.when(null_to_not_available("tier") == tier, F.col("line_total"))
            ).alias(f"revenue_{suffix}")
            for tier, suffix in suffixes.items()
        ),
    )


def sales_wide_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the sales fact and its four dimensions as a denormalized table. Unmatched keys yield null attributes."""
    models = load_models(
        spark,
        data_dir,
        reused=[("fact_sales", column) for column in WIDE_EXPORT_COLUMNS],
    )
    dimensions = [
        models["dim_date"].select(
            F.col("date_key").alias("order_date_key"), "full_date", "quarter_label"
        ),
        models["dim_product"].select(
            "product_key", "product_name", "category_name", "discrete_price"
        ),
        models["dim_salesperson"].select("salesperson_key", "full_name"),
        models["dim_territory"].select(
            "territory_key", "territory_name", "country_name"
        ),
    ]
    wide = fact = models["fact_sales"]
    # Most lines share the salesperson key for online orders, so the joins must be able to split a skewed key.
    for dimension in run_together(spark, materialize, dimensions):
        wide = lookup(wide, dimension, dimension.columns[0], like=fact)
    return (warehouse or Warehouse.of_session(spark)).replace(
        WIDE_EXPORT_TABLE, wide.select(*WIDE_EXPORT_COLUMNS)
    )
