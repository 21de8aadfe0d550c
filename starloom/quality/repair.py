"""Remediation for fact rows that fail checks: quarantine them, or add inferred dimension members for their keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import call_together, run_together
from starloom.functions.text import NOT_AVAILABLE
from starloom.models.graph import load_models
from starloom.models.sales import FACT_SALES_COLUMNS, with_dimension_keys
from starloom.operators.shape import conform_to_schema, union_tables
from starloom.operators.skew import lookup
from starloom.scratch import materialize
from starloom.sources.catalog import Tables
from starloom.warehouse import Table, Warehouse

QUARANTINE_TABLE = "audit.fact_sales_quarantine"
PASSING_TABLE = "main.fact_sales_passing"


class VerificationError(RuntimeError):
    """Raised when the output tables fail post-write verification."""


def failing_keys(
    fact: DataFrame, dim_product: DataFrame, dim_territory: DataFrame
) -> DataFrame:
    """Return the fact keys that fail a check, with all their `reasons` in alphabetical order."""
    flagged = fact
    dimensions = [
        dim_product.select("product_key"),
        dim_territory.select("territory_key"),
    ]
    for dimension_keys in run_together(fact.sparkSession, materialize, dimensions):
        (key,) = dimension_keys.columns
        flagged = lookup(
            flagged,
            dimension_keys.withColumn(f"has_{key}", F.lit(True)),
            key,
            like=fact,
        )
    violations = {
        "duplicate_key": F.count("*") > 1,
        "missing_rate": F.bool_or(F.isnull("usd_pln_rate")),
        "missing_territory": F.bool_or(F.isnull("territory_key")),
        "unknown_product": F.bool_or(F.isnull("has_product_key")),
        "unknown_territory": F.bool_or(
            F.isnotnull("territory_key") & F.isnull("has_territory_key")
        ),
    }
    keys = flagged.groupBy("sales_fact_key").agg(
        *(condition.alias(reason) for reason, condition in violations.items())
    )
    reasons = F.concat_ws(
        ",", *(F.when(F.col(reason), reason) for reason in violations)
    )
    return keys.filter(F.greatest(*violations)).select(
        "sales_fact_key", reasons.alias("reasons")
    )


def quarantine_fact(models: Tables, warehouse: Warehouse) -> DataFrame:
    """Split the fact table into passing and quarantine tables, and return the quarantined rows."""
    fact = models["fact_sales"]
    invalid_keys = materialize(
        failing_keys(fact, models["dim_product"], models["dim_territory"])
    )
    flagged = lookup(fact, invalid_keys, "sales_fact_key")
    failing, passing, expected_count = call_together(
        warehouse.spark,
        lambda: warehouse.replace(
            QUARANTINE_TABLE, flagged.filter(F.isnotnull("reasons"))
        ),
        lambda: warehouse.replace(
            PASSING_TABLE, flagged.filter(F.isnull("reasons")).drop("reasons")
        ),
        fact.count,
    )
    if (written_count := union_tables([failing, passing]).count()) != expected_count:
        raise VerificationError(
            f"the fact has {expected_count} rows, but its two parts hold {written_count}"
        )
    return failing


def fact_sales_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the fact rows that fail a check, and return their keys with the failure reasons."""
    models = load_models(
        spark,
        data_dir,
        reused=[("fact_sales", column) for column in FACT_SALES_COLUMNS],
    )
    failing = quarantine_fact(models, warehouse or Warehouse.of_session(spark))
    return failing.groupBy("sales_fact_key", "sales_order_id", "reasons").agg(
        F.count("*").alias("row_count")
    )


@dataclass(frozen=True)
class Dimension:
    model: str
    key: str
    source_id: str

    @property
    def completed_table(self) -> str:
        return f"main.{self.model}_completed"


DIMENSIONS = (
    Dimension("dim_product", "product_key", "product_id"),
    Dimension("dim_salesperson", "salesperson_key", "salesperson_id"),
    Dimension("dim_territory", "territory_key", "territory_id"),
)


def summarize_key_usage(stg_sales_order: DataFrame) -> DataFrame:
    """Return the sales line count and first order date for each referenced dimension key."""
    keys = [F.col(dimension.key).alias(dimension.model) for dimension in DIMENSIONS]
    referenced_keys = with_dimension_keys(stg_sales_order).unpivot(
        "order_date", keys, "dimension", "member_key"
    )
    return (
        referenced_keys.filter(F.isnotnull("member_key"))
        .groupBy("dimension", "member_key")
        .agg(
            F.count("*").alias("line_count"),
            F.min("order_date").alias("first_order_day"),
        )
    )


def _find_missing_members(
    table: Table, dimension: Dimension, usage: DataFrame
) -> DataFrame:
    members = table.read().select(F.col(dimension.key).alias("member_key"))
    return usage.filter(F.col("dimension") == dimension.model).join(
        members, "member_key", "left_anti"
    )


def add_inferred_members(
    table: Table, dimension: Dimension, usage: DataFrame
) -> DataFrame:
    """Append an inferred member for each key in `usage` missing from the dimension table, and return those keys.

    Apart from its key and source ID, an inferred member has 'N/A' in string columns and null elsewhere.
    """
    missing = _find_missing_members(table, dimension, usage)
    schema = table.columns()
    values = {
        name: F.lit(NOT_AVAILABLE if dtype == "string" else None)
        for name, dtype in schema.items()
    }
    values |= {
        dimension.key: F.col("member_key"),
        dimension.source_id: F.col("member_key"),
    }
    table.append(conform_to_schema(missing.withColumns(values), schema))
    if not _find_missing_members(table, dimension, usage).isEmpty():
        raise VerificationError(f"{table.name} still lacks keys that the fact uses")
    return missing.select(usage.columns)


def dimension_inferred_members(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write copies of the dimensions with inferred members for missing fact keys, so inner joins drop no sales."""
    warehouse = warehouse or Warehouse.of_session(spark)
    models = load_models(spark, data_dir)
    usage = materialize(summarize_key_usage(models["stg_sales_order"]))

    def write_completed_dimension(dimension: Dimension) -> DataFrame:
        table = warehouse.table(dimension.completed_table)
        table.replace(models[dimension.model])
        return add_inferred_members(table, dimension, usage)

    return union_tables(run_together(spark, write_completed_dimension, DIMENSIONS))
