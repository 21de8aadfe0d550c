"""Registry of the jobs that the CLI can run by name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from starloom.incremental import corrections
from starloom.mining import (
    anomalies,
    baskets,
    forecast,
    pricing,
    recommendations,
    segments,
    shipping_risk,
)
from starloom.plans import extract, refresh
from starloom.quality import raw, reconciliation, repair, suites, timeliness
from starloom.reports import currency, customers, estimates, orders, products, sales
from starloom.streaming import lines, summaries

# Each report takes a SparkSession and the location of the raw tables.
REPORTS = {
    report.__name__: report
    for report in (
        sales.sales_calendar_rollup,
        sales.sales_territory_rollup,
        sales.sales_cube,
        sales.sales_growth_by_category,
        sales.revenue_bridge_by_category,
        sales.daily_sales_running_totals,
        sales.weekly_sales_by_price_tier,
        sales.sales_wide_export,
        currency.rate_direction_by_currency,
        currency.daily_rates_by_currency,
        currency.revenue_in_reporting_currencies,
        currency.sales_by_rate_direction,
        currency.constant_currency_revenue,
        orders.order_sequence_numbers,
        orders.order_totals_by_channel,
        orders.order_charge_allocation,
        orders.salesperson_performance,
        orders.shipping_lead_times,
        orders.daily_order_backlog,
        products.rating_summary,
        products.product_activity_feed,
        products.product_price_as_of_month_end,
        products.product_profitability,
        products.top_products_by_category,
        products.product_abc_classes,
        products.sales_by_rating_band,
        products.dormant_active_products,
        customers.latest_order_per_customer,
        customers.customer_territory_history,
        customers.customer_rfm_scores,
        customers.customer_cohort_retention,
        estimates.approx_distinct_customers,
        estimates.approx_line_amount_quantiles,
        estimates.approx_frequent_products,
        baskets.products_bought_together,
        baskets.frequent_product_sets,
        baskets.product_affinity_groups,
        pricing.unit_price_outliers,
        pricing.discount_response,
        segments.customer_segments,
        recommendations.product_recommendations,
        shipping_risk.late_shipment_risk,
        forecast.daily_orders_forecast,
        anomalies.sales_anomaly_alerts,
        suites.quality_failing_values,
        raw.quality_duplicate_keys,
        raw.quality_unexpected_codes,
        raw.quality_orphan_keys,
        raw.raw_column_profile,
        reconciliation.order_total_reconciliation,
        reconciliation.source_to_fact_reconciliation,
        reconciliation.stale_rate_periods,
        reconciliation.sales_outside_sell_window,
        timeliness.source_freshness,
        timeliness.late_arriving_sales,
        repair.fact_sales_quarantine,
        repair.dimension_inferred_members,
        extract.rate_feed_failures,
        extract.rate_windows_to_fetch,
        refresh.fact_sales_refresh_preview,
        corrections.extract_change_log,
        corrections.revenue_revisions_by_month,
    )
}


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job and the raw tables it reads as streaming and static inputs."""

    start: Callable[..., StreamingQuery]
    streamed: tuple[str, ...]
    static: tuple[str, ...] = ()
    converts_currency: bool = False


_LINES = "sales_order_detail"
_ORDERS = "sales_order_header"
_RATES = "currency_rate_data"

# Keyed by the name of each job's target table in the `live` namespace.
STREAMING_JOBS = {
    "order_lines": StreamingJob(lines.land_distinct_lines, (_LINES,)),
    "matched_lines": StreamingJob(lines.match_lines_with_orders, (_LINES, _ORDERS)),
    "fact_sales": StreamingJob(
        lines.append_sales_fact, (_LINES,), (_ORDERS, _RATES), converts_currency=True
    ),
    "daily_territory_sales": StreamingJob(
        summaries.track_daily_territory_sales, (_ORDERS,)
    ),
    "rating_summary": StreamingJob(summaries.track_ratings, ("product_rating",)),
    "current_rates": StreamingJob(summaries.track_current_rates, (_RATES,)),
    "line_quality": StreamingJob(
        summaries.monitor_line_quality, (_LINES,), (_ORDERS, "product")
    ),
}
