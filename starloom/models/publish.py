"""Jobs that publish one model directly from the raw tables, without persisting intermediate models.

Each job overwrites its table in `warehouse` (the session's by default) and returns the written data.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.models.graph import (
    CLOSING_DAY_OPTIONS,
    ModelOptions,
    derive_models,
    get_model_definitions,
)
from starloom.sources.catalog import load_raw_tables
from starloom.warehouse import Warehouse


def publish_model(
    name: str,
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    options: ModelOptions = CLOSING_DAY_OPTIONS,
) -> DataFrame:
    """Derive the named model from the raw tables in `data_dir` and overwrite its table."""
    model = get_model_definitions(options)[name]
    df = derive_models(load_raw_tables(spark, data_dir), options)[name]
    return model.store(warehouse or Warehouse.of_session(spark), df)


def stg_product(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish products with defaults, metric units, labels, hierarchy, pricing, lifecycle and ratings."""
    return publish_model("stg_product", spark, data_dir, **settings)


def stg_salesperson(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish salespeople with a standardized full name."""
    return publish_model("stg_salesperson", spark, data_dir, **settings)


def stg_territory(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish territories with their country name."""
    return publish_model("stg_territory", spark, data_dir, **settings)


def stg_sales_order(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish shipped order lines with their header columns and a recomputed total."""
    return publish_model("stg_sales_order", spark, data_dir, **settings)


def stg_date(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the date spine covering the sales date range."""
    return publish_model("stg_date", spark, data_dir, **settings)


def stg_exchange_rate(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the effective exchange rate and its change direction for each day in the sales date range."""
    return publish_model("stg_exchange_rate", spark, data_dir, **settings)


def dim_product(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the product dimension."""
    return publish_model("dim_product", spark, data_dir, **settings)


def dim_salesperson(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the salesperson dimension, with each person's home territory."""
    return publish_model("dim_salesperson", spark, data_dir, **settings)


def dim_territory(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the territory dimension."""
    return publish_model("dim_territory", spark, data_dir, **settings)


def dim_date(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the date dimension."""
    return publish_model("dim_date", spark, data_dir, **settings)


def fact_sales(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the sales fact table: one row per shipped order line, in USD and in PLN at the order date's rate."""
    return publish_model("fact_sales", spark, data_dir, **settings)
