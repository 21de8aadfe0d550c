"""Salesperson staging and dimension models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName
from starloom.functions.money import MONEY, null_to_zero
from starloom.functions.text import equals_code, full_name
from starloom.models.territories import with_territory
from starloom.operators.shape import conform_to_schema

# The person type code for salespeople, and the default key for orders without one, such as web orders.
SALESPERSON_TYPE = "SP"
NO_SALESPERSON = -1

SALESPERSON_METRIC_COLUMNS = (
    "sales_quota",
    "bonus",
    "commission_pct",
    "sales_ytd",
    "sales_last_year",
)

STG_SALESPERSON_COLUMNS = {
    "salesperson_id": "bigint",
    "territory_id": "bigint",
    "full_name": "string",
    "first_name": "string",
    "middle_name": "string",
    "last_name": "string",
    "sales_quota": MONEY,
    "bonus": MONEY,
    "commission_pct": "decimal(10,4)",
    "sales_ytd": MONEY,
    "sales_last_year": MONEY,
}

DIM_SALESPERSON_COLUMNS = {
    "salesperson_key": "bigint",
    "salesperson_id": "bigint",
    "full_name": "string",
    "first_name": "string",
    "middle_name": "string",
    "last_name": "string",
    "territory_id": "bigint",
    "territory_name": "string",
    "country_name": "string",
    "territory_group": "string",
    "sales_quota": "decimal(18,2)",
    "bonus": "decimal(10,2)",
    "commission_pct": "decimal(5,4)",
    "sales_ytd": "decimal(18,2)",
    "sales_last_year": "decimal(18,2)",
}


def salesperson_key(sales_person_id: ColumnOrName) -> Column:
    return F.coalesce(sales_person_id, F.lit(NO_SALESPERSON))


def clean_salespeople(
    salespeople: DataFrame, people: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Return one row per salesperson. Names are null if no person record of type 'SP' matches."""
    names = people.filter(
        equals_code("person_type", SALESPERSON_TYPE, ignore_case)
    ).select(
        "business_entity_id",
        full_name("title", "first_name", "middle_name", "last_name", "suffix").alias(
            "full_name"
        ),
        F.trim("first_name").alias("first_name"),
        F.coalesce(F.trim("middle_name"), F.lit("")).alias("middle_name"),
        F.trim("last_name").alias("last_name"),
    )
    joined = salespeople.withColumns(
        {name: null_to_zero(name) for name in SALESPERSON_METRIC_COLUMNS}
    ).join(names, "business_entity_id", "left")
    return conform_to_schema(
        joined.withColumnRenamed("business_entity_id", "salesperson_id"),
        STG_SALESPERSON_COLUMNS,
    )


def salesperson_dimension(
    stg_salesperson: DataFrame, stg_territory: DataFrame
) -> DataFrame:
    """Build the salesperson dimension with denormalized territory attributes, using the source ID as the key."""
    keyed = stg_salesperson.withColumn("salesperson_key", F.col("salesperson_id"))
    return conform_to_schema(
        with_territory(keyed, stg_territory), DIM_SALESPERSON_COLUMNS
    )
