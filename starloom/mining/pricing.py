"""Price outlier detection and discount response analysis.

Order lines are deduplicated. They are read from the raw tables because staging replaces null values with 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import null_to_zero
from starloom.models.sales import build_sales_lines
from starloom.models.sales_data import SalesData
from starloom.operators.skew import lookup
from starloom.operators.trimming import find_sigma_outliers
from starloom.scratch import materialize
from starloom.sources.catalog import load_raw_tables


def unit_price_outliers(
    spark: SparkSession, data_dir: str, sigmas: int = 3
) -> DataFrame:
    """Return order lines whose price is an outlier for their product and channel, and so is likely mistyped."""
    raw = load_raw_tables(spark, data_dir)
    group_keys = ["product_id", "online_order_flag"]
    details = raw["sales_order_detail"].filter(F.isnotnull("unit_price"))
    sales_lines = build_sales_lines(
        raw["sales_order_header"], details, keep_copies=False
    )
    lines = materialize(
        sales_lines.select("sales_order_detail_id", *group_keys, "unit_price")
    )
    outliers = materialize(find_sigma_outliers(lines, group_keys, "unit_price", sigmas))
    return lookup(lines, outliers, [*group_keys, "unit_price"], "inner").select(
        *lines.columns, "removed_in_round"
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress quantity on discount (OLS) per category and channel. The fit is null if the discount is constant."""
    sales = SalesData(spark, data_dir)
    details = sales.raw["sales_order_detail"].filter(F.isnotnull("order_qty"))
    lines = sales.with_category(
        build_sales_lines(sales.raw["sales_order_header"], details, keep_copies=False)
    )
    quantity = F.col("order_qty")
    discount = null_to_zero("unit_price_discount").cast("double")

    def has_variance(column: Column) -> Column:
        # Compare min and max, as the floating-point variance of equal values may not be exactly 0.
        return F.min(column) < F.max(column)

    slope = F.when(
        has_variance(discount),
        F.when(has_variance(quantity), F.regr_slope(quantity, discount)).otherwise(0.0),
    )
    return lines.groupBy("category_name", "online_order_flag").agg(
        F.count("*").alias("line_count"),
        (F.avg(quantity) - slope * F.avg(discount)).alias("intercept"),
        slope.alias("slope"),
        F.when(
            has_variance(discount) & has_variance(quantity),
            F.regr_r2(quantity, discount),
        ).alias("r_squared"),
    )
