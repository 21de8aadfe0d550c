"""Audits of the raw tables for data quality issues that cleaning would hide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.product import CODE_LABELS
from starloom.functions.text import blank_to_null, normalize_code
from starloom.models.sales import ORDER_STATUSES
from starloom.operators.profile import column_profile
from starloom.quality.checks import (
    accepted_values,
    find_failing_values,
    relationships,
    unique,
)
from starloom.sources.catalog import load_raw_tables

RATE_KEY = "currency,rate_date"

RAW_UNIQUENESS_CHECKS = (
    *unique("sales_order_detail", "sales_order_detail_id"),
    *unique("sales_order_header", "sales_order_number"),
    *unique("product", "product_number", "name"),
    *unique("currency_rate_data", RATE_KEY),
)

# The codes that the cleaning step recognizes.
PRODUCT_CODES = {
    **CODE_LABELS,
    "size_unit_measure_code": ("CM", "IN"),
    "weight_unit_measure_code": ("KG", "LB"),
}
FLAG_VALUES = (0, 1)

RAW_ACCEPTED_VALUES_CHECKS = (
    *(
        check
        for column, codes in PRODUCT_CODES.items()
        for check in accepted_values("product", column, codes)
    ),
    *accepted_values("product", "make_flag", FLAG_VALUES),
    *accepted_values("product", "finished_goods_flag", FLAG_VALUES),
    *accepted_values("sales_order_header", "status", ORDER_STATUSES),
    *accepted_values("sales_order_header", "online_order_flag", FLAG_VALUES),
)

RAW_RELATIONSHIP_CHECKS = (
    *relationships("sales_order_detail", "sales_order_id", "sales_order_header"),
    *relationships("sales_order_detail", "product_id", "product"),
    *relationships(
        "sales_order_header", "sales_person_id", "sales_person", "business_entity_id"
    ),
    *relationships("sales_order_header", "territory_id", "sales_territory"),
    *relationships("sales_person", "territory_id", "sales_territory"),
    *relationships("sales_person", "business_entity_id", "person"),
    *relationships("product", "product_subcategory_id", "product_subcategory"),
    *relationships("product_subcategory", "product_category_id", "product_category"),
)

PROFILED_TABLES = (
    "sales_order_header",
    "sales_order_detail",
    "product",
    "product_rating",
    "sales_person",
    "person",
)


def quality_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in keys that should be unique."""
    raw = load_raw_tables(spark, data_dir)
    tables = {check.model: raw[check.model] for check in RAW_UNIQUENESS_CHECKS}
    rate_key = F.concat_ws(",", "currency", F.col("rate_date").cast("string"))
    tables["currency_rate_data"] = raw["currency_rate_data"].select(
        rate_key.alias(RATE_KEY)
    )
    return find_failing_values(spark, tables, RAW_UNIQUENESS_CHECKS).selectExpr(
        "model AS table_name",
        "column_name AS key_name",
        "value AS key_value",
        "row_count AS occurrences",
    )


def quality_unexpected_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that cleaning would silently relabel or filter out, ignoring case and surrounding spaces."""
    raw = load_raw_tables(spark, data_dir)
    products = raw["product"].withColumns(
        {column: blank_to_null(normalize_code(column)) for column in PRODUCT_CODES}
    )
    tables = {"product": products, "sales_order_header": raw["sales_order_header"]}
    return find_failing_values(spark, tables, RAW_ACCEPTED_VALUES_CHECKS).selectExpr(
        "model AS table_name", "column_name", "value AS code", "row_count"
    )


def quality_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent row, along with the number of rows affected."""
    return find_failing_values(
        spark, load_raw_tables(spark, data_dir), RAW_RELATIONSHIP_CHECKS
    ).selectExpr(
        "model AS child_table",
        "column_name AS child_column",
        "bigint(value) AS missing_id",
        "parent_model AS parent_table",
        "row_count",
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and skew of every column in the large raw tables."""
    raw = load_raw_tables(spark, data_dir)
    return column_profile({name: raw[name] for name in PROFILED_TABLES})
