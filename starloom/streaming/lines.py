"""Streaming jobs that deduplicate order lines, join them to their headers or load them into the sales fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.money import AMOUNT
from starloom.models.rates import Pricing, daily_rates
from starloom.models.sales import (
    CANCELLED,
    FACT_SALES_COLUMNS,
    ORDER_MONTH,
    REJECTED,
    SHIPPED,
    clean_sales,
    is_shipped,
    with_line_total,
    sales_fact,
)
from starloom.operators.merge import cached, insert_missing, prune_by_key_ranges
from starloom.operators.shape import conform_to_schema, union_tables
from starloom.operators.skew import lookup
from starloom.scratch import materialize
from starloom.sources.catalog import RAW_COLUMNS
from starloom.streaming.runtime import MicroBatch, compact_if_needed, start_stream
from starloom.warehouse import Table, id_range_partition_expr

LINE_COLUMNS = RAW_COLUMNS["sales_order_detail"]
CLOSED_ORDER_COLUMNS = {
    "sales_order_id": "bigint",
    "customer_id": "bigint",
    "order_day": "date",
    "status": "int",
    "closed_at": "timestamp_ntz",
}
MATCHED_LINE_COLUMNS = {
    "sales_order_detail_id": "bigint",
    "sales_order_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "order_day": "date",
    "line_total": AMOUNT,
    "complete_at": "timestamp_ntz",
}


def land_distinct_lines(
    lines: DataFrame, target: Table, every: str | None = None
) -> StreamingQuery:
    """Append order lines deduplicated by line ID, regardless of how late a duplicate arrives."""
    key = "sales_order_detail_id"
    target.create_if_missing(LINE_COLUMNS, id_range_partition_expr(key))

    def process_batch(batch: MicroBatch) -> None:
        insert_missing(target, batch.rows, key, batch.progress)

    return start_stream(lines, target, process_batch, every)


def append_sales_fact(
    lines: DataFrame,
    headers: DataFrame,
    rates: DataFrame,
    target: Table,
    every: str | None = None,
    pricing: Pricing | None = None,
) -> StreamingQuery:
    """Append incoming lines to a sales fact table at each order date's exchange rate. Headers and rates are static."""
    target.create_if_missing(FACT_SALES_COLUMNS, ORDER_MONTH)
    pricing = Pricing.of(target, pricing)
    rates_by_day = materialize(daily_rates(rates, pricing))

    def process_batch(batch: MicroBatch) -> None:
        sales = clean_sales(
            prune_by_key_ranges(headers, batch.rows, "sales_order_id"), batch.rows
        )
        target.append(
            target.gathered(sales_fact(sales, rates_by_day)),
            batch.progress | pricing.progress,
        )

    return start_stream(lines, target, process_batch, every)


def match_lines_with_orders(
    lines: DataFrame, headers: DataFrame, target: Table, every: str | None = None
) -> StreamingQuery:
    """Append each line once both it and its shipped header have arrived, regardless of arrival order or delay.

    A stream-stream join without a watermark would keep every line in state indefinitely. Instead, two
    companion tables store the closed orders and the pending lines whose order has not closed yet.
    An order closes when it is first shipped, rejected or cancelled. Batches only append to these
    tables: a line that is no longer pending can never match again and is removed at the next compaction.
    """
    join_key = "sales_order_id"
    closed_orders = target.companion("closed_orders")
    pending_lines = target.companion("waiting_lines")
    closed_orders.create_if_missing(
        CLOSED_ORDER_COLUMNS | {"closed_in_batch": "bigint"},
        id_range_partition_expr(join_key),
    )
    pending_lines.create_if_missing(LINE_COLUMNS, id_range_partition_expr(join_key))
    target.create_if_missing(
        MATCHED_LINE_COLUMNS, "year(order_day) * 100 + month(order_day)"
    )

    closed_headers = headers.filter(F.col("status").isin(SHIPPED, REJECTED, CANCELLED))
    closed_headers = closed_headers.withColumnsRenamed(
        {"order_date": "order_day", "modified_date": "closed_at"}
    )
    events = union_tables(
        [lines, conform_to_schema(closed_headers, CLOSED_ORDER_COLUMNS)]
    )

    def read_pruned(table: Table, keys_df: DataFrame) -> DataFrame:
        return prune_by_key_ranges(
            table.read(table.partitions_of(keys_df)), keys_df, join_key
        )

    def filter_pending(stored_lines: DataFrame) -> DataFrame:
        return lookup(
            stored_lines,
            read_pruned(closed_orders, stored_lines),
            join_key,
            "left_anti",
        )

    def process_batch(batch: MicroBatch) -> None:
        # Every scan of a batch reads all its columns, so cache the order IDs for steps that need nothing else.
        with cached(
            batch.rows.select(join_key, F.isnull("status").alias("is_line"))
        ) as order_ids:
            match_batch(batch, order_ids)

    def match_batch(batch: MicroBatch, order_ids: DataFrame) -> None:
        line_keys = order_ids.filter("is_line")
        header_keys = order_ids.filter("NOT is_line")
        new_lines = batch.rows.filter(F.isnull("status")).select(*LINE_COLUMNS)
        new_headers = batch.rows.filter(F.isnotnull("status")).select(
            *CLOSED_ORDER_COLUMNS
        )
        if batch.is_new_to(closed_orders):
            headers_with_batch_id = new_headers.withColumn(
                "closed_in_batch", F.lit(batch.number).cast("bigint")
            )
            insert_missing(
                closed_orders, headers_with_batch_id, join_key, batch.progress
            )
            compact_if_needed(closed_orders)
        orders = read_pruned(closed_orders, order_ids)
        if batch.is_new_to(target):
            newly_closed = orders.filter(F.col("closed_in_batch") == batch.number)
            resolved = lookup(
                read_pruned(pending_lines, header_keys), newly_closed, join_key, "inner"
            )
            matched = union_tables(
                [lookup(new_lines, orders, join_key, "inner", like=line_keys), resolved]
            ).filter(is_shipped())
            completed = with_line_total(matched).withColumn(
                "complete_at", F.greatest("modified_date", "closed_at")
            )
            target.append(
                target.gathered(conform_to_schema(completed, MATCHED_LINE_COLUMNS)),
                batch.progress,
            )
            compact_if_needed(target)
        # Write this table last, because its progress marks the whole batch as committed.
        pending_lines.append(
            lookup(new_lines, orders, join_key, "left_anti", like=line_keys),
            batch.progress,
        )

    return start_stream(
        events, pending_lines, process_batch, every, fold=filter_pending
    )
