"""Order reports: totals, charge allocation, salesperson performance, shipping lead times and backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.money import (
    AMOUNT,
    TOTAL,
    apply_rate,
    safe_divide,
    divide_if_positive,
    sum_amounts,
)
from starloom.models.sales import (
    APPROVED,
    BACKORDERED,
    IN_PROCESS,
    ORDER_AMOUNTS,
    clean_orders,
    is_shipped,
    order_measures,
    with_line_total,
    build_sales_lines,
    get_shipped_orders,
)
from starloom.models.sales_data import SalesData
from starloom.models.salespeople import salesperson_key
from starloom.operators.allocation import allocate
from starloom.operators.ranking import with_row_index, rank_descending, window_totals
from starloom.operators.series import fill_gaps, get_date_bounds
from starloom.operators.skew import lookup, find_oversized_groups, spread
from starloom.scratch import materialize
from starloom.sources.catalog import load_raw_tables

# Maps each line-level output column to the header amount it is allocated from.
CHARGES = {"allocated_tax": "tax_amt", "allocated_freight": "freight"}


def order_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all order headers consecutively from 0 in key order, for use as a dense surrogate key."""
    order_ids = load_raw_tables(spark, data_dir)["sales_order_header"].select(
        "sales_order_id"
    )
    return with_row_index(order_ids, ["sales_order_id"], "sequence_number")


def order_totals_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum header amounts by month and channel (online or assisted), counting each order once."""
    orders = SalesData(spark, data_dir).orders
    totals = orders.groupBy(
        month_start("order_date").alias("month_start"), "online_order_flag"
    ).agg(
        F.count("*").alias("order_count"),
        F.sum("line_count").alias("line_count"),
        *(sum_amounts(amount).alias(amount) for amount in ORDER_AMOUNTS),
    )
    return totals.withColumn("avg_order_value", safe_divide("total_due", "order_count"))


def order_charge_allocation(
    spark: SparkSession, data_dir: str, lines_per_task: int = 50_000
) -> DataFrame:
    """Allocate each order's tax and freight pro rata by line amount, making both additive at line grain.

    Lines are deduplicated. An order with more than `lines_per_task` lines is split across tasks.
    """
    raw = load_raw_tables(spark, data_dir)
    headers = raw["sales_order_header"]
    details = raw["sales_order_detail"]
    large_ids = find_oversized_groups(details, ["sales_order_id"], lines_per_task)
    if large_ids is None:
        return _allocate_small_order_charges(headers, details)
    small_charges = _allocate_small_order_charges(
        headers, lookup(details, large_ids, "sales_order_id", "left_anti")
    )
    large_headers = materialize(headers.join(large_ids, "sales_order_id", "left_semi"))
    large_lines = build_sales_lines(
        large_headers,
        lookup(details, large_ids, "sales_order_id", "left_semi"),
        keep_copies=False,
    )
    return small_charges.unionByName(
        _allocate_charges(_select_charge_columns(large_lines), small_groups=False)
    )


def _select_charge_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "sales_order_detail_id",
        "sales_order_id",
        F.col("line_total").cast(AMOUNT),
        *CHARGES.values(),
    )


def _allocate_charges(lines: DataFrame, small_groups: bool) -> DataFrame:
    weight = F.greatest("line_total", F.lit(0))
    return allocate(
        lines, "sales_order_id", "sales_order_detail_id", weight, CHARGES, small_groups
    )


def _allocate_small_order_charges(headers: DataFrame, details: DataFrame) -> DataFrame:
    # Partition by order once so the join, deduplication and running totals share one shuffle.
    row_count = details.count() + headers.count()
    details, orders = (
        spread(df, ["sales_order_id"], row_count)
        for df in (details, get_shipped_orders(headers))
    )
    lines = with_line_total(details.join(orders, "sales_order_id"))
    return _allocate_charges(
        _select_charge_columns(lines).distinct(), small_groups=True
    )


def salesperson_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salesperson's yearly revenue, quota attainment, commission and rank in their home territory."""
    sales = SalesData(spark, data_dir)
    year = F.year("order_date").alias("year")
    salesperson = salesperson_key("sales_person_id").alias("salesperson_key")
    yearly_sales = sales.orders.groupBy(year, salesperson).agg(*order_measures())
    salespeople = sales.raw["sales_person"].withColumnRenamed(
        "business_entity_id", "salesperson_key"
    )
    performance = yearly_sales.join(salespeople, "salesperson_key", "left").select(
        "year",
        "salesperson_key",
        "territory_id",
        "order_count",
        "revenue",
        divide_if_positive("revenue", "sales_quota").alias("quota_attainment"),
        apply_rate("revenue", "commission_pct", "decimal(28,2)").alias("commission"),
    )
    ranked = rank_descending(
        materialize(performance), ["year", "territory_id"], "revenue", "territory_rank"
    )
    return ranked.withColumn("territory_rank", F.col("territory_rank").cast("int"))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order-to-ship lead times and late shipments per territory and month.

    Lead times are whole days, so exact percentiles are computed from a small frequency table.
    """
    orders = get_shipped_orders(
        load_raw_tables(spark, data_dir)["sales_order_header"]
    ).filter(F.isnotnull("ship_date"))
    keys = ["territory_id", "month_start"]
    lead_time = F.datediff("ship_date", "order_date")
    with_lead_time = orders.withColumns(
        {"month_start": month_start("order_date"), "days": lead_time}
    )
    frequencies = with_lead_time.groupBy(*keys, "days").agg(
        F.count("*").alias("orders"),
        F.count_if(F.expr("ship_date > due_date")).alias("late"),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.expr(f"100 * (orders_before + orders) >= {percent} * orders_total"),
                F.col("days"),
            )
        )

    groups = window_totals(
        frequencies, keys, ["days"], {"orders": F.col("orders")}
    ).groupBy(*keys)
    return groups.agg(
        F.sum("orders").alias("order_count"),
        F.sum("late").alias("late_orders"),
        F.expr("sum(days * orders) / sum(orders)").alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily snapshot of open orders (placed but not yet shipped) per territory.

    An order emits a +1 event when it enters the backlog and a -1 event when it ships. The snapshot is
    the running sum of these deltas, so the cost does not depend on how long orders stay open.
    """
    orders = clean_orders(load_raw_tables(spark, data_dir)["sales_order_header"])
    ships_later = is_shipped() & (F.col("ship_date") > F.col("order_date"))
    open_delta = F.when(
        F.col("status").isin(IN_PROCESS, APPROVED, BACKORDERED) | ships_later, 1
    ).otherwise(0)
    order_event = F.struct(
        F.col("order_date").alias("date_day"), open_delta.alias("change")
    )
    ship_event = F.struct(
        F.when(ships_later, F.col("ship_date")).alias("date_day"),
        F.lit(-1).alias("change"),
    )
    events = orders.select(
        "territory_id", "total_due", F.inline(F.array(order_event, ship_event))
    ).dropna(subset="date_day")
    daily_deltas = materialize(
        events.groupBy("territory_id", "date_day").agg(
            F.sum("change").alias("orders"),
            sum_amounts(F.expr("change * total_due")).alias("value"),
            F.expr("max(change) >= 0").alias("is_order_day"),
        )
    )
    bounds = get_date_bounds(daily_deltas.filter("is_order_day"), "date_day")
    deltas_in_range = daily_deltas.filter(F.col("date_day") <= bounds["last"]).drop(
        "is_order_day"
    )
    window = Window.partitionBy("territory_id").orderBy("date_day")
    return fill_gaps(deltas_in_range, ["territory_id"], "date_day", bounds).select(
        "territory_id",
        "date_day",
        F.sum("orders").over(window).alias("open_orders"),
        F.sum("value").over(window).cast(TOTAL).alias("open_value"),
    )
