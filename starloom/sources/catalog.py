"""Schemas and loaders for the raw tables."""

import re
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starloom.functions.money import MONEY, PUBLISHED_RATE
from starloom.operators.shape import conform_to_schema
from starloom.warehouse import MissingTableError, Warehouse, to_ddl

Tables = Mapping[str, DataFrame]

EXTRACT_NAMESPACE = "extract"
FRACTION = "decimal(10,4)"

RAW_COLUMNS = {
    "product": {
        "product_id": "bigint",
        "name": "string",
        "product_number": "string",
        "make_flag": "int",
        "finished_goods_flag": "int",
        "color": "string",
        "standard_cost": MONEY,
        "list_price": MONEY,
        "size": "string",
        "size_unit_measure_code": "string",
        "weight": "decimal(8,2)",
        "weight_unit_measure_code": "string",
        "product_line": "string",
        "class": "string",
        "style": "string",
        "product_subcategory_id": "bigint",
        "sell_start_date": "timestamp_ntz",
        "sell_end_date": "timestamp_ntz",
        "discontinued_date": "timestamp_ntz",
    },
    "product_subcategory": {
        "product_subcategory_id": "bigint",
        "name": "string",
        "product_category_id": "bigint",
    },
    "product_category": {"product_category_id": "bigint", "name": "string"},
    "sales_person": {
        "business_entity_id": "bigint",
        "territory_id": "bigint",
        "sales_quota": MONEY,
        "bonus": MONEY,
        "commission_pct": FRACTION,
        "sales_ytd": MONEY,
        "sales_last_year": MONEY,
    },
    "person": {
        "business_entity_id": "bigint",
        "person_type": "string",
        "title": "string",
        "first_name": "string",
        "middle_name": "string",
        "last_name": "string",
        "suffix": "string",
    },
    "sales_territory": {
        "territory_id": "bigint",
        "name": "string",
        "country_region_code": "string",
        "group_name": "string",
        "sales_ytd": MONEY,
        "sales_last_year": MONEY,
    },
    "country_region": {"country_region_code": "string", "name": "string"},
    "sales_order_header": {
        "sales_order_id": "bigint",
        "sales_order_number": "string",
        "order_date": "timestamp_ntz",
        "due_date": "timestamp_ntz",
        "ship_date": "timestamp_ntz",
        "status": "int",
        "online_order_flag": "int",
        "customer_id": "bigint",
        "sales_person_id": "bigint",
        "territory_id": "bigint",
        "sub_total": MONEY,
        "tax_amt": MONEY,
        "freight": MONEY,
        "total_due": MONEY,
        "modified_date": "timestamp_ntz",
    },
    "sales_order_detail": {
        "sales_order_detail_id": "bigint",
        "sales_order_id": "bigint",
        "product_id": "bigint",
        "order_qty": "int",
        "unit_price": MONEY,
        "unit_price_discount": FRACTION,
        "modified_date": "timestamp_ntz",
    },
    "product_rating": {
        "productid": "string",
        "rating_product": "string",
        "rating_overall": "string",
        "review_date": "string",
        "review_text": "string",
    },
    "currency_rate_data": {
        "rate_date": "date",
        "currency": "string",
        "rate": PUBLISHED_RATE,
    },
    "rate_response": {
        "response_id": "bigint",
        "currency": "string",
        "start_date": "date",
        "end_date": "date",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
}

# Two tables may also have a later full extract with the same schema.
LATER_EXTRACTS = {
    "product": "product_later",
    "sales_order_header": "sales_order_header_later",
}
RAW_COLUMNS |= {
    later_name: RAW_COLUMNS[name] for name, later_name in LATER_EXTRACTS.items()
}

# Maps source column names that are reserved words to their declared names.
RESERVED_COLUMN_RENAMES = {"group": "group_name", "date": "rate_date"}

# Maps each declared type to the types that can be widened to it without loss.
NARROWER_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint", "boolean"},
    "timestamp_ntz": {"date"},
}


class CatalogError(ValueError):
    """Raised when a raw table does not match its declared schema."""


class LazyTables(dict):
    """Mapping of table names to DataFrames, each loaded on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        super().__init__()
        self._open_table = open_table

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._open_table(name))


def _is_compatible_type(actual: str, expected: str) -> bool:
    if (actual, expected) == (MONEY, FRACTION):
        # Databases often store fractions in their money type. A value that overflows fails the job that reads it.
        return True
    if actual.startswith("decimal") and expected.startswith("decimal"):
        precision, scale, expected_precision, expected_scale = map(
            int, re.findall(r"\d+", actual + expected)
        )
        return (
            scale <= expected_scale
            and precision - scale <= expected_precision - expected_scale
        )
    return actual == expected or actual in NARROWER_TYPES.get(expected, ())


def validate_schema(name: str, df: DataFrame) -> None:
    """Raise `CatalogError` if a declared column is missing or has an incompatible type. Extra columns are allowed."""
    actual_types = {
        RESERVED_COLUMN_RENAMES.get(column, column): dtype
        for column, dtype in df.dtypes
    }
    errors = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in RAW_COLUMNS[name].items()
        if not _is_compatible_type(actual_types.get(column, ""), expected_type)
    ]
    if errors:
        raise CatalogError(f"raw table {name}: {'; '.join(errors)}")


def load_raw_tables(
    spark: SparkSession, data_dir: str, verify_files: bool = False
) -> Tables:
    """Lazily load raw tables from a warehouse's extract namespace or a directory of `<table>.parquet` files.

    Plain Parquet is read with the declared schema, which saves a Spark job per table;
    `verify_files` infers the schema from the files instead and validates it.
    """
    warehouse = Warehouse(spark, data_dir)

    def open_table(name: str) -> DataFrame:
        extract = warehouse.table(f"{EXTRACT_NAMESPACE}.{name}")
        path = f"{warehouse.root}/{name}.parquet"
        if extract.exists():
            return _conform_raw_table(name, extract.read())
        try:
            if verify_files:
                return _conform_raw_table(name, spark.read.parquet(path))
            return spark.read.schema(to_ddl(RAW_COLUMNS[name])).parquet(path)
        except AnalysisException as error:
            raise MissingTableError(
                f"raw table {name} is neither at {extract.location} nor at {path}"
            ) from error

    return LazyTables(open_table)


def get_later_snapshot(raw_tables: Tables) -> Tables:
    """Return the raw tables, substituting the later extract for each table that has one."""
    return LazyTables(lambda name: raw_tables[LATER_EXTRACTS.get(name, name)])


def _conform_raw_table(name: str, df: DataFrame) -> DataFrame:
    validate_schema(name, df)
    return conform_to_schema(
        df.withColumnsRenamed(RESERVED_COLUMN_RENAMES), RAW_COLUMNS[name]
    )
