"""Product models: review ratings, the category hierarchy, the staging table and the dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import product as attribute
from starloom.functions.dates import day_or_today
from starloom.functions.money import MONEY, null_to_zero
from starloom.functions.text import (
    blank_to_null,
    decode,
    null_to_not_available,
    parse_id,
    parse_score,
)
from starloom.operators.shape import conform_to_schema

RATING_COLUMNS = ("rating_product", "rating_overall")

RATING_SUMMARY_COLUMNS = {
    "product_id": "bigint",
    "avg_rating_product": "decimal(5,2)",
    "avg_rating_overall": "decimal(5,2)",
    "review_count": "bigint",
}

STG_PRODUCT_COLUMNS = {
    "product_id": "bigint",
    "product_name": "string",
    "product_number": "string",
    "make_flag": "boolean",
    "finished_goods_flag": "boolean",
    "color": "string",
    "standard_cost": MONEY,
    "list_price": MONEY,
    "size": "string",
    "size_unit": "string",
    "weight_kg": "decimal(10,4)",
    "weight_unit": "string",
    "product_line": "string",
    "class": "string",
    "style": "string",
    "subcategory_name": "string",
    "category_name": "string",
    "sell_start_date": "date",
    "sell_end_date": "date",
    "discontinued_date": "date",
    "profit": "decimal(19,2)",
    "margin": "decimal(24,2)",
    "active": "string",
    "sold_for": "int",
    "discrete_price": "string",
    "avg_rating_product": "decimal(5,2)",
    "avg_rating_overall": "decimal(5,2)",
    "review_count": "bigint",
}

DIM_PRODUCT_COLUMNS = {
    "product_key": "bigint",
    "product_id": "bigint",
    "product_number": "string",
    "product_name": "string",
    "category_name": "string",
    "subcategory_name": "string",
    "product_line": "string",
    "class": "string",
    "style": "string",
    "color": "string",
    "size": "string",
    "size_unit": "string",
    "weight_kg": "decimal(10,4)",
    "weight_unit": "string",
    "list_price": "decimal(10,2)",
    "standard_cost": "decimal(10,2)",
    "profit": "decimal(10,2)",
    "margin_pct": "decimal(7,2)",
    "discrete_price": "string",
    "active": "string",
    "sell_start_date": "date",
    "sell_end_date": "date",
    "sold_for_months": "int",
    "avg_rating_product": "decimal(5,2)",
    "avg_rating_overall": "decimal(5,2)",
    "review_count": "int",
}


def aggregate_rating_totals(reviews: DataFrame) -> DataFrame:
    """Return the review count and the sum and count of each parseable rating, per product.

    Unlike averages, these totals are additive across batches of reviews.
    """
    parsed = reviews.select(
        parse_id("productid").alias("product_id"),
        *(parse_score(c).alias(c) for c in RATING_COLUMNS),
    )
    by_product = parsed.filter(F.isnotnull("product_id")).groupBy("product_id")
    return by_product.agg(
        F.count("*").alias("review_count"),
        *(F.sum(column).alias(f"{column}_sum") for column in RATING_COLUMNS),
        *(F.count(column).alias(f"{column}_count") for column in RATING_COLUMNS),
    )


def with_average_ratings(totals: DataFrame) -> DataFrame:
    """Add average ratings to the output of `aggregate_rating_totals`; null where no rating could be parsed."""
    return totals.withColumns(
        {
            f"avg_{column}": F.try_divide(f"{column}_sum", f"{column}_count").cast(
                "decimal(5,2)"
            )
            for column in RATING_COLUMNS
        }
    )


def summarize_ratings(reviews: DataFrame) -> DataFrame:
    """Return average ratings and the review count per product, from reviews with string columns."""
    return conform_to_schema(
        with_average_ratings(aggregate_rating_totals(reviews)), RATING_SUMMARY_COLUMNS
    )


def with_product_hierarchy(
    df: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Replace `product_subcategory_id` with the subcategory and category names, defaulting to 'N/A'."""
    return (
        df.join(
            subcategories.withColumnRenamed("name", "subcategory_name"),
            "product_subcategory_id",
            "left",
        )
        .join(
            categories.withColumnRenamed("name", "category_name"),
            "product_category_id",
            "left",
        )
        .withColumns(
            {
                name: null_to_not_available(name)
                for name in ("subcategory_name", "category_name")
            }
        )
        .drop("product_subcategory_id", "product_category_id")
    )


def clean_products(
    products: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
    reviews: DataFrame,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one row per product, with defaults, metric units, labels, hierarchy, pricing and ratings.

    For products without a sell end date, months on sale are counted up to `as_of` (today by default).
    `strict` fails on a non-numeric size in inches.
    """
    enriched = products.withColumns(
        {
            "product_name": F.col("name"),
            "color": null_to_not_available(blank_to_null("color")),
            "size": attribute.metric_size("size", "size_unit_measure_code", strict),
            "size_unit": attribute.metric_size_unit("size_unit_measure_code"),
            "weight_kg": attribute.metric_weight("weight", "weight_unit_measure_code"),
            "weight_unit": attribute.metric_weight_unit("weight_unit_measure_code"),
            **{
                column: decode(column, labels)
                for column, labels in attribute.CODE_LABELS.items()
            },
            "profit": F.round(attribute.unit_profit("list_price", "standard_cost"), 2),
            "margin": attribute.margin_percent("list_price", "standard_cost"),
            "discrete_price": attribute.price_tier("list_price"),
            "active": attribute.lifecycle("sell_end_date", "discontinued_date"),
            "sold_for": attribute.months_on_offer(
                "list_price", "sell_start_date", "sell_end_date", day_or_today(as_of)
            ),
        }
    )
    with_ratings = enriched.join(summarize_ratings(reviews), "product_id", "left")
    zero_fill_columns = (
        "list_price",
        "standard_cost",
        "avg_rating_product",
        "avg_rating_overall",
        "review_count",
    )
    filled = with_ratings.withColumns(
        {name: null_to_zero(name) for name in zero_fill_columns}
    )
    return conform_to_schema(
        with_product_hierarchy(filled, subcategories, categories), STG_PRODUCT_COLUMNS
    )


def product_dimension(stg_product: DataFrame) -> DataFrame:
    """Rename and cast staged products to the dimension schema, using `product_id` as `product_key`."""
    renamed = stg_product.withColumnsRenamed(
        {"margin": "margin_pct", "sold_for": "sold_for_months"}
    )
    return conform_to_schema(
        renamed.withColumn("product_key", F.col("product_id")), DIM_PRODUCT_COLUMNS
    )
