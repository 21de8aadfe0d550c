"""Upsert newly fetched exchange rates into the rate history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.rates import deduplicate_rates
from starloom.operators.merge import upsert
from starloom.operators.ranking import latest_per_key
from starloom.sources.catalog import load_raw_tables
from starloom.sources.rate_feed import fetched_rates
from starloom.warehouse import Table, Warehouse

RATE_HISTORY_TABLE = "staging.rate_history"
MERGE_KEYS = ["currency", "rate_date"]


def upsert_rates(table: Table, responses_df: DataFrame) -> DataFrame:
    """Upsert the most recently fetched rate for each currency and date. Rows are never deleted.

    Returns the merged history, with each row's previous rate as `stored_rate` and its `merge_action`.
    """
    existing_df = table.read().select(
        *MERGE_KEYS, F.col("rate").alias("stored_rate"), F.lit(True).alias("was_stored")
    )
    valid_rates_df = fetched_rates(responses_df).filter(F.isnotnull("rate"))
    upsert(
        table,
        latest_per_key(
            valid_rates_df, MERGE_KEYS, ["fetched_at", "response_id", "rate"]
        ).select(*MERGE_KEYS, "rate"),
        MERGE_KEYS,
    )
    merge_action = F.when(F.isnull("was_stored"), "inserted").when(
        F.equal_null("rate", "stored_rate"), "kept"
    )
    merged_df = table.read().join(existing_df, MERGE_KEYS, "left")
    return merged_df.select(
        *MERGE_KEYS,
        "rate",
        "stored_rate",
        merge_action.otherwise("updated").alias("merge_action")
    )


def rate_history_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the landed responses into the rate history, seeding it from the raw rates if it does not exist."""
    table = (warehouse or Warehouse.of_session(spark)).table(RATE_HISTORY_TABLE)
    raw = load_raw_tables(spark, data_dir)
    if not table.exists():
        table.replace(
            deduplicate_rates(raw["currency_rate_data"]), partition_by="year(rate_date)"
        )
    return upsert_rates(table, raw["rate_response"])
