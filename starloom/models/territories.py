"""Sales territory staging and dimension models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import MONEY, null_to_zero
from starloom.functions.text import NOT_AVAILABLE
from starloom.operators.shape import conform_to_schema

TERRITORY_LABELS = ["territory_name", "country_name", "territory_group"]

DIM_TERRITORY_COLUMNS = {
    "territory_key": "bigint",
    "territory_id": "bigint",
    "territory_name": "string",
    "country_region_code": "string",
    "country_name": "string",
    "territory_group": "string",
    "sales_ytd": "decimal(18,2)",
    "sales_last_year": "decimal(18,2)",
}


def clean_territories(territories: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per territory with its country name, falling back to the country code if unknown."""
    joined = territories.join(
        countries.withColumnRenamed("name", "country"), "country_region_code", "left"
    )
    return joined.select(
        "territory_id",
        F.trim("name").alias("territory_name"),
        "country_region_code",
        F.coalesce(F.trim("country"), "country_region_code").alias("country_name"),
        F.col("group_name").alias("territory_group"),
        *(
            null_to_zero(metric).cast(MONEY).alias(metric)
            for metric in ("sales_ytd", "sales_last_year")
        ),
    )


def territory_dimension(stg_territory: DataFrame) -> DataFrame:
    """Conform staged territories to the dimension schema, using the source ID as the key."""
    return conform_to_schema(
        stg_territory.withColumn("territory_key", F.col("territory_id")),
        DIM_TERRITORY_COLUMNS,
    )


def with_territory(df: DataFrame, stg_territory: DataFrame) -> DataFrame:
    """Left join the territory name, country and group on `territory_id`. Null or unmatched IDs get 'N/A'."""
    labels = stg_territory.select("territory_id", *TERRITORY_LABELS)
    return df.join(labels, "territory_id", "left").fillna(
        NOT_AVAILABLE, TERRITORY_LABELS
    )
