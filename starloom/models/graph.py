"""Model definitions and their dependency graph."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import date_from_key
from starloom.models.calendar import CLOSING_DAY, date_dimension, sales_days
from starloom.models.products import clean_products, product_dimension
from starloom.models.rates import (
    SALES_CURRENCY,
    Pricing,
    daily_rates,
    rates_on_sales_days,
)
from starloom.models.sales import (
    ORDER_MONTH,
    clean_sales,
    sales_fact,
    build_sales_orders,
)
from starloom.models.salespeople import clean_salespeople, salesperson_dimension
from starloom.models.territories import clean_territories, territory_dimension
from starloom.scratch import materialize
from starloom.sources.catalog import LazyTables, Tables, load_raw_tables
from starloom.warehouse import Warehouse

STAGING = "staging"
MAIN = "main"
FACT_TABLE = f"{MAIN}.fact_sales"

Columns = Collection[tuple[str, str]]
# The order date column of each model at sales line grain.
_ORDER_DATE_COLUMNS = {"stg_sales_order": "order_date", "fact_sales": "order_date_key"}


@dataclass(frozen=True)
class ModelOptions:
    """Options for a warehouse build.

    as_of: the cutoff date for months on sale when a product has no end date; today if None.
    currency: the currency that sales are priced in.
    strict: fail on a product size that cannot be converted.
    ignore_case: ignore case and trailing spaces when matching the currency and the person type.
    partition_fact: partition the fact table by order month. This costs an extra shuffle, but enables partition
        pruning for restatements and for queries that filter on `table_partition` (the month as YYYYMM).
    """

    as_of: date | None = None
    currency: str = SALES_CURRENCY
    strict: bool = False
    ignore_case: bool = False
    partition_fact: bool = False

    @property
    def pricing(self) -> Pricing:
        return Pricing(self.currency, self.ignore_case)


CLOSING_DAY_OPTIONS = ModelOptions(as_of=CLOSING_DAY)


@dataclass(frozen=True)
class Model:
    """A table that `transform` derives from `inputs`, which name raw tables or other models."""

    namespace: str
    name: str
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    partition_by: str | None = None
    stored_with: Mapping | None = None

    @property
    def table(self) -> str:
        return f"{self.namespace}.{self.name}"

    def derive(self, tables: Tables) -> DataFrame:
        return self.transform(*(tables[name] for name in self.inputs))

    def store(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Overwrite the model's table and return the written data."""
        return warehouse.replace(self.table, df, self.partition_by, self.stored_with)


def get_model_definitions(options: ModelOptions = ModelOptions()) -> dict[str, Model]:
    """Return the eleven models keyed by name, in dependency order."""
    product_transform = partial(
        clean_products, as_of=options.as_of, strict=options.strict
    )
    salesperson_transform = partial(clean_salespeople, ignore_case=options.ignore_case)
    rate_transform = partial(rates_on_sales_days, pricing=options.pricing)
    fact_inputs = ("stg_sales_order", "stg_exchange_rate")
    fact_partition_by = ORDER_MONTH if options.partition_fact else None
    product_inputs = (
        "product",
        "product_subcategory",
        "product_category",
        "product_rating",
    )
    models = (
        Model(STAGING, "stg_product", product_transform, product_inputs),
        Model(
            STAGING,
            "stg_salesperson",
            salesperson_transform,
            ("sales_person", "person"),
        ),
        Model(
            STAGING,
            "stg_territory",
            clean_territories,
            ("sales_territory", "country_region"),
        ),
        Model(
            STAGING,
            "stg_sales_order",
            clean_sales,
            ("sales_order_header", "sales_order_detail"),
        ),
        Model(STAGING, "stg_date", sales_days, ("stg_sales_order",)),
        Model(
            STAGING,
            "stg_exchange_rate",
            rate_transform,
            ("stg_date", "currency_rate_data"),
        ),
        Model(MAIN, "dim_product", product_dimension, ("stg_product",)),
        Model(
            MAIN,
            "dim_salesperson",
            salesperson_dimension,
            ("stg_salesperson", "stg_territory"),
        ),
        Model(MAIN, "dim_territory", territory_dimension, ("stg_territory",)),
        Model(MAIN, "dim_date", date_dimension, ("stg_date",)),
        Model(
            MAIN,
            "fact_sales",
            sales_fact,
            fact_inputs,
            fact_partition_by,
            options.pricing.progress,
        ),
    )
    return {model.name: model for model in models}


def derive_models(
    raw: Tables, options: ModelOptions = ModelOptions(), reused: Columns = ()
) -> Tables:
    """Return the raw tables and all models, lazily derived from them.

    A job that reads the sales more than once lists the `reused` columns as (model, column) pairs. Lines and
    headers are then joined once, those columns are materialized, and the date spine is built from that result.
    """
    models = get_model_definitions(options)
    reused_columns = {
        name: {column for model, column in reused if model == name}
        for name in _ORDER_DATE_COLUMNS
    }

    def build_plan(name: str) -> DataFrame:
        if name == "stg_date":
            if reused_columns["fact_sales"]:
                return sales_days(
                    tables["fact_sales"].select(
                        date_from_key("order_date_key").alias("order_date")
                    )
                )
            if reused_columns["stg_sales_order"]:
                return sales_days(tables["stg_sales_order"])
            # Orders cover the same date range as their lines, with fewer rows to join.
            return sales_days(
                build_sales_orders(raw["sales_order_header"], raw["sales_order_detail"])
            )
        if name == "fact_sales":
            # Bypass the staged rates: limiting them to the sales date range would scan the sales a second time.
            return sales_fact(
                build_plan("stg_sales_order"),
                daily_rates(raw["currency_rate_data"], options.pricing),
            )
        return models[name].derive(tables) if name in models else raw[name]

    def derive(name: str) -> DataFrame:
        df = build_plan(name)
        if not reused_columns.get(name):
            return df
        return materialize(
            df.drop(
                *(set(df.columns) - reused_columns[name] - {_ORDER_DATE_COLUMNS[name]})
            )
        )

    tables = LazyTables(derive)
    return tables


def read_stored_models(warehouse: Warehouse) -> Tables:
    """Lazily read the model tables written by the last build."""
    models = get_model_definitions()
    return LazyTables(lambda name: warehouse.read(models[name].table))


def is_built(warehouse: Warehouse) -> bool:
    """Return whether every model's table exists."""
    return all(
        warehouse.table(model.table).exists()
        for model in get_model_definitions().values()
    )


def get_last_build_pricing(warehouse: Warehouse) -> Pricing:
    """Return the pricing settings of the last build, or the defaults if nothing has been built."""
    return Pricing.of(warehouse.table(FACT_TABLE))


def load_models(
    spark: SparkSession,
    data_dir: str,
    options: ModelOptions = CLOSING_DAY_OPTIONS,
    reused: Columns = (),
) -> Tables:
    """Read the stored models if `data_dir` is a built warehouse; otherwise run `derive_models` on its raw tables."""
    warehouse = Warehouse(spark, data_dir)
    if is_built(warehouse):
        return read_stored_models(warehouse)
    return derive_models(load_raw_tables(spark, data_dir), options, reused)
