"""Streaming jobs that maintain summary tables: daily sales, ratings, exchange rates and order line quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.money import PUBLISHED_RATE, sum_amounts
from starloom.models.products import RATING_SUMMARY_COLUMNS, summarize_ratings
from starloom.models.rates import compute_rate_changes
from starloom.models.sales import get_shipped_orders
from starloom.operators.merge import merge_aggregates, prune_by_key_ranges, upsert
from starloom.operators.ranking import latest_per_key
from starloom.operators.shape import union_tables
from starloom.operators.skew import lookup
from starloom.streaming.runtime import MicroBatch, start_stream
from starloom.warehouse import Table, id_range_partition_expr

CURRENT_RATE_COLUMNS = {
    "currency": "string",
    "rate_date": "date",
    "rate": PUBLISHED_RATE,
    "previous_date": "date",
    "previous_rate": PUBLISHED_RATE,
    "rate_change_direction": "string",
}
# Maps each quality check to the column that is null when a line fails it.
LINE_QUALITY_CHECKS = {
    "null_qty": "order_qty",
    "null_price": "unit_price",
    "null_discount": "unit_price_discount",
    "unknown_order": "has_order",
    "unknown_product": "has_product",
}


def track_daily_territory_sales(
    headers: DataFrame,
    target: Table,
    every: str | None = None,
    state_partitions: int = 4,
) -> StreamingQuery:
    """Maintain shipped order counts and amounts per day and territory, including late-arriving headers.

    The state is one row per day and territory regardless of order volume, so Spark's streaming
    aggregation can retain it indefinitely in a few partitions.
    """
    grouped = get_shipped_orders(headers).groupBy(
        F.col("order_date").alias("order_day"), "territory_id"
    )
    totals = grouped.agg(
        F.count("*").alias("order_count"),
        F.count_if("online_order_flag").alias("online_orders"),
        *(sum_amounts(column).alias(column) for column in ("sub_total", "total_due")),
    )
    target.create_if_missing(dict(totals.dtypes), "year(order_day)")

    def process_batch(batch: MicroBatch) -> None:
        upsert(target, batch.rows, ["order_day", "territory_id"], batch.progress)

    return start_stream(totals, target, process_batch, every, state_partitions)


def track_ratings(
    reviews: DataFrame, target: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain each product's average ratings and review count. Read the table through `current_ratings`.

    Spark's state store holds the exact sums for the averages, one row per product. Reviews are spread
    across the whole product catalog, so each batch appends a new version of every changed product
    instead of rewriting partitions. Superseded versions are removed at the next compaction.
    """
    target.create_if_missing(
        RATING_SUMMARY_COLUMNS, id_range_partition_expr("product_id", width=1 << 20)
    )

    def process_batch(batch: MicroBatch) -> None:
        target.append(target.gathered(batch.rows), batch.progress)

    return start_stream(
        summarize_ratings(reviews), target, process_batch, every, fold=current_ratings
    )


def current_ratings(versions: DataFrame) -> DataFrame:
    """Return each product's latest version (the one with the highest review count) from a `track_ratings` table."""
    return latest_per_key(versions, ["product_id"], ["review_count"])


def track_current_rates(
    rates: DataFrame, target: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain each currency's latest rate and change direction, based on rate date rather than arrival order.

    Only the two latest dates affect the result, so the target table holds all the required state.
    """
    target.create_if_missing(CURRENT_RATE_COLUMNS)

    def process_batch(batch: MicroBatch) -> None:
        existing = target.read().join(
            batch.rows.select("currency").distinct(), "currency"
        )
        latest = existing.select("currency", "rate_date", "rate")
        previous = existing.selectExpr(
            "currency", "previous_date AS rate_date", "previous_rate AS rate"
        )
        history = compute_rate_changes(
            union_tables([latest, previous.dropna(subset="rate_date"), batch.rows])
        )
        current = history.filter(F.isnull("valid_until")).select(*CURRENT_RATE_COLUMNS)
        upsert(target, current, ["currency"], batch.progress)

    return start_stream(rates, target, process_batch, every)


def monitor_line_quality(
    lines: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    target: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Count incoming lines with null measures or an unknown order or product, grouped by modification date."""
    count_columns = ["line_count", *LINE_QUALITY_CHECKS, "failing_lines"]
    target.create_if_missing(
        {"modified_day": "date", **dict.fromkeys(count_columns, "bigint")}
    )
    failure_conditions = {
        check: F.isnull(column) for check, column in LINE_QUALITY_CHECKS.items()
    }
    failure_conditions["failing_lines"] = F.greatest(*failure_conditions.values())
    known_orders = headers.selectExpr("sales_order_id", "true AS has_order")
    known_products = products.selectExpr("product_id", "true AS has_product")

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("modified_day").agg(
            *(F.sum(column).alias(column) for column in count_columns)
        )

    def process_batch(batch: MicroBatch) -> None:
        orders = prune_by_key_ranges(known_orders, batch.rows, "sales_order_id")
        joined = lookup(
            lookup(batch.rows, orders, "sales_order_id"),
            known_products,
            "product_id",
            like=batch.rows,
        )
        by_day = joined.groupBy(F.to_date("modified_date").alias("modified_day"))
        fail_counts = (
            F.count_if(condition).alias(check)
            for check, condition in failure_conditions.items()
        )
        merge_aggregates(
            target,
            by_day.agg(F.count("*").alias("line_count"), *fail_counts),
            sum_counts,
            batch.progress,
        )

    return start_stream(lines, target, process_batch, every)
