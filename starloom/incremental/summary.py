"""An incrementally maintained summary of sales by product and month.

A companion journal table records each order line's contribution. When a line or its order changes,
the delta is appended to the journal and then merged into the summary. Orders that are updated,
cancelled or moved to another month are never double-counted, and no month needs a full recompute.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.money import TOTAL, null_to_zero
from starloom.incremental.loads import (
    BACKFILL_UNTIL,
    OVERLAP,
    IncrementalLoad,
    get_last_run_number,
    plan_next_load,
)
from starloom.models.sales import build_sales_lines
from starloom.operators.diff import INSERTED, KEPT, UPDATED
from starloom.operators.merge import merge_aggregates
from starloom.operators.shape import conform_to_schema, union_tables
from starloom.scratch import materialize
from starloom.sources.catalog import Tables, load_raw_tables
from starloom.warehouse import Table, Warehouse, id_range_partition_expr

MONTHLY_SALES_TABLE = "reports.monthly_product_sales"
KEYS = {"product_id": "bigint", "month_start": "date"}
MEASURES = {"line_count": "bigint", "units": "bigint", "revenue": TOTAL}
RUNS = {"first_run": "int", "last_run": "int"}
MONTH = "year(month_start) * 100 + month(month_start)"

_ENTRY_KEYS = {"sales_order_id": "bigint", "sales_order_detail_id": "bigint", **KEYS}


def upsert_monthly_sales(
    table: Table,
    raw: Tables,
    until: datetime | None = None,
    overlap: timedelta = OVERLAP,
) -> None:
    """Update the summary with lines that are new or whose header changed since the last run, in any order month."""
    journal = table.companion("journal")
    journal.create_if_missing(
        _ENTRY_KEYS | MEASURES | {"run": "int"},
        id_range_partition_expr("sales_order_id"),
    )
    table.create_if_missing(KEYS | MEASURES | RUNS, MONTH)
    if load := plan_next_load(journal, raw, until, overlap):
        deltas_df = _compute_journal_deltas(journal, load, raw)
        if load.advances or not deltas_df.isEmpty():
            journal.append(
                conform_to_schema(
                    deltas_df.withColumn("run", F.lit(load.run)), journal.columns()
                ),
                load.progress,
            )
    # This also recovers a run that was interrupted after writing the journal.
    if get_last_run_number(table) < get_last_run_number(journal):
        pending_df = (
            journal.read()
            .filter(F.col("run") > get_last_run_number(table))
            .withColumns(dict.fromkeys(RUNS, F.col("run")))
        )
        increments_df = pending_df.select(*KEYS, *MEASURES, *RUNS)
        merge_aggregates(
            table,
            increments_df,
            _aggregate_nonempty_totals,
            journal.progress(),
            cache=False,
        )


def monthly_product_sales_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    backfill_until: datetime = BACKFILL_UNTIL,
) -> DataFrame:
    """Update the summary and return each row with its `merge_action` from the latest load after the backfill.

    A call that finds no new data does not record a run, so it returns the same result again.
    """
    table = (warehouse or Warehouse.of_session(spark)).table(MONTHLY_SALES_TABLE)
    raw = load_raw_tables(spark, data_dir)
    if not get_last_run_number(table):
        upsert_monthly_sales(table, raw, backfill_until)
    upsert_monthly_sales(table, raw)
    latest_run = max(get_last_run_number(table), 2)
    merge_action = (
        F.when(F.col("first_run") == latest_run, INSERTED)
        .when(F.col("last_run") == latest_run, UPDATED)
        .otherwise(KEPT)
    )
    return table.read().select(*KEYS, *MEASURES, merge_action.alias("merge_action"))


def _compute_journal_deltas(
    journal: Table, load: IncrementalLoad, raw: Tables
) -> DataFrame:
    """Return the current contribution of each line in the load, minus what the journal already records for it."""
    changes = load.changes(raw)
    measure_exprs = {
        "line_count": F.lit(1),
        "units": null_to_zero("order_qty"),
        "revenue": F.col("line_total"),
    }
    lines_df = build_sales_lines(changes.headers, changes.details)
    contributions_df = lines_df.withColumns(
        {"month_start": month_start("order_date"), **measure_exprs}
    ).select(*_ENTRY_KEYS, *MEASURES)
    if load.is_first:
        return contributions_df
    existing_df = changes.affected(journal.read(), "sales_order_detail_id")
    combined_df = union_tables(
        [
            contributions_df,
            existing_df.withColumns({name: -F.col(name) for name in MEASURES}),
        ]
    )
    deltas_df = combined_df.groupBy(*_ENTRY_KEYS).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return materialize(
        deltas_df.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
    )


def _aggregate_nonempty_totals(rows: DataFrame) -> DataFrame:
    return _totals(rows).filter("line_count > 0")


def _totals(rows: DataFrame) -> DataFrame:
    run_bounds = F.min("first_run").alias("first_run"), F.max("last_run").alias(
        "last_run"
    )
    return rows.groupBy(*KEYS).agg(
        *(F.sum(name).alias(name) for name in MEASURES), *run_bounds
    )
