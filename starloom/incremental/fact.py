"""Incremental merges and rate restatements for the sales fact table, partitioned by order month."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_from_key
from starloom.functions.money import AMOUNT
from starloom.incremental.loads import BACKFILL_UNTIL, OVERLAP, plan_next_load
from starloom.models.graph import get_last_build_pricing
from starloom.models.rates import Pricing, daily_rates
from starloom.models.sales import (
    FACT_SALES_COLUMNS,
    ORDER_MONTH,
    clean_sales,
    convert_to_pln,
    sales_fact,
)
from starloom.operators.diff import compute_row_changes
from starloom.operators.merge import delete_and_insert
from starloom.operators.shape import conform_to_schema
from starloom.operators.sieve import split_by_candidate_keys
from starloom.scratch import materialize
from starloom.sources.catalog import Tables, load_raw_tables
from starloom.warehouse import Table, Warehouse

INCREMENTAL_FACT_TABLE = "main.fact_sales_incremental"

_LINE_KEY = "sales_order_detail_id"


def merge_sales_fact(
    table: Table,
    raw: Tables,
    until: datetime | None = None,
    overlap: timedelta = OVERLAP,
    pricing: Pricing | None = None,
) -> None:
    """Deduplicate and merge order lines that are new or whose header changed since the last run.

    Existing rows for those lines and orders are compared with the recomputed rows across partitions,
    so an order that was cancelled or moved to another month leaves no stale rows. Unchanged rows
    keep their `loaded_in_run`.
    """
    key = "sales_fact_key"
    pricing = Pricing.of(table, pricing)
    load = plan_next_load(table, raw, until, overlap)
    if load is None:
        return
    changes = load.changes(raw)
    progress = load.progress | pricing.progress
    run_number = F.lit(load.run)
    daily_rates_df = daily_rates(raw["currency_rate_data"], pricing)

    def build_fact_rows(details_df: DataFrame) -> DataFrame:
        return sales_fact(
            clean_sales(changes.headers, details_df, keep_copies=False), daily_rates_df
        )

    if load.is_first:
        table.replace(
            build_fact_rows(changes.details).withColumn("loaded_in_run", run_number),
            ORDER_MONTH,
            progress,
        )
        return

    existing_df = materialize(
        changes.affected(table.read(), key).select(*FACT_SALES_COLUMNS)
    )
    # Most lines in a load are inserts, so they can skip the comparison with existing rows.
    candidate_df, new_df = map(
        build_fact_rows,
        split_by_candidate_keys(
            changes.details, existing_df.withColumnRenamed(key, _LINE_KEY), _LINE_KEY
        ),
    )
    diff_df = materialize(compute_row_changes(existing_df, candidate_df, key))
    if load.advances or not (diff_df.isEmpty() and new_df.isEmpty()):
        deletes_df, inserts_df = (
            diff_df.filter(F.isnotnull(side)).select(f"{side}.*")
            for side in ("old_row", "new_row")
        )
        delete_and_insert(
            table,
            deletes_df,
            inserts_df.unionByName(new_df).withColumn("loaded_in_run", run_number),
            key,
            progress,
        )


def fact_sales_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    backfill_until: datetime = BACKFILL_UNTIL,
) -> DataFrame:
    """Update the incremental fact table and return each line's amounts and the run that loaded it."""
    warehouse = warehouse or Warehouse.of_session(spark)
    table = warehouse.table(INCREMENTAL_FACT_TABLE)
    raw = load_raw_tables(spark, data_dir)
    if not table.exists():
        merge_sales_fact(
            table, raw, backfill_until, pricing=get_last_build_pricing(warehouse)
        )
    merge_sales_fact(table, raw)
    return table.read().select(
        "sales_fact_key",
        "order_date_key",
        "line_total",
        "line_total_pln",
        "loaded_in_run",
    )


def _apply_current_rates(fact_df: DataFrame, daily_rates_df: DataFrame) -> DataFrame:
    column_renames = {
        "usd_pln_rate": "old_rate",
        "rate_change_direction": "old_direction",
        "line_total_pln": "old_line_total_pln",
    }
    return convert_to_pln(
        fact_df.withColumnsRenamed(column_renames),
        date_from_key("order_date_key"),
        daily_rates_df,
    )


def _is_distinct_from(old_column: str, new_column: str) -> Column:
    return ~F.equal_null(old_column, new_column)


def restate_rates(table: Table, rates_df: DataFrame) -> DataFrame:
    """Restate the rate, direction and PLN amount in a fact table, and return the lines whose rate changed.

    Uses the rates for the currency the table was written with. Only month partitions that contain
    an outdated rate or direction are rewritten.
    """
    daily_rates_df = materialize(daily_rates(rates_df, Pricing.of(table)))
    existing_rates_df = (
        table.read()
        .select("order_date_key", "usd_pln_rate", "rate_change_direction")
        .distinct()
    )
    comparison_df = _apply_current_rates(
        existing_rates_df.withColumn("line_total", F.lit(0)), daily_rates_df
    )
    rate_changed = _is_distinct_from("old_rate", "usd_pln_rate")
    stale_partitions = table.partitions_of(
        comparison_df.filter(
            rate_changed | _is_distinct_from("old_direction", "rate_change_direction")
        )
    )
    restated_df = _apply_current_rates(table.read(stale_partitions), daily_rates_df)
    if stale_partitions:
        table.replace_partitions(
            conform_to_schema(restated_df, table.columns()), stale_partitions
        )
    return restated_df.filter(rate_changed).select(
        "sales_fact_key",
        "order_date_key",
        "old_rate",
        F.col("usd_pln_rate").alias("new_rate"),
        "old_line_total_pln",
        F.col("line_total_pln").cast(AMOUNT).alias("new_line_total_pln"),
    )
