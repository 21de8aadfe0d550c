from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from fractions import Fraction

import pytest

from starloom.models.sql import DISTINCT_SALES_LINES
from starloom.reports import (
    currency,
    customers,
    estimates,
    orders,
    products,
    sales,
    sql,
)
from tests.samples import make_order_line, order, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_by_key,
    get_physical_plan,
    run_sql,
)

REFERENCE_SQL = {
    sales.sales_calendar_rollup: sql.SALES_CALENDAR_ROLLUP,
    sales.sales_territory_rollup: sql.SALES_TERRITORY_ROLLUP,
    sales.sales_cube: sql.SALES_CUBE,
    sales.sales_growth_by_category: sql.SALES_GROWTH_BY_CATEGORY,
    sales.revenue_bridge_by_category: sql.REVENUE_BRIDGE_BY_CATEGORY,
    sales.daily_sales_running_totals: sql.DAILY_SALES_RUNNING_TOTALS,
    sales.weekly_sales_by_price_tier: sql.WEEKLY_SALES_BY_PRICE_TIER,
    sales.sales_wide_export: sql.SALES_WIDE_EXPORT,
    currency.rate_direction_by_currency: sql.RATE_DIRECTION_BY_CURRENCY,
    currency.daily_rates_by_currency: sql.DAILY_RATES_BY_CURRENCY,
    currency.revenue_in_reporting_currencies: sql.REVENUE_IN_REPORTING_CURRENCIES,
    currency.sales_by_rate_direction: sql.SALES_BY_RATE_DIRECTION,
    currency.constant_currency_revenue: sql.CONSTANT_CURRENCY_REVENUE,
    orders.order_sequence_numbers: sql.ORDER_SEQUENCE_NUMBERS,
    orders.order_totals_by_channel: sql.ORDER_TOTALS_BY_CHANNEL,
    orders.salesperson_performance: sql.SALESPERSON_PERFORMANCE,
    orders.shipping_lead_times: sql.SHIPPING_LEAD_TIMES,
    orders.daily_order_backlog: sql.DAILY_ORDER_BACKLOG,
    products.rating_summary: sql.RATING_SUMMARY,
    products.product_activity_feed: sql.PRODUCT_ACTIVITY_FEED,
    products.product_price_as_of_month_end: sql.PRODUCT_PRICE_AS_OF_MONTH_END,
    products.product_profitability: sql.PRODUCT_PROFITABILITY,
    products.top_products_by_category: sql.TOP_PRODUCTS_BY_CATEGORY,
    products.product_abc_classes: sql.PRODUCT_ABC_CLASSES,
    products.sales_by_rating_band: sql.SALES_BY_RATING_BAND,
    products.dormant_active_products: sql.DORMANT_ACTIVE_PRODUCTS,
    customers.latest_order_per_customer: sql.LATEST_ORDER_PER_CUSTOMER,
    customers.customer_territory_history: sql.CUSTOMER_TERRITORY_HISTORY,
    customers.customer_rfm_scores: sql.CUSTOMER_RFM_SCORES,
    customers.customer_cohort_retention: sql.CUSTOMER_COHORT_RETENTION,
}


@pytest.mark.parametrize("report", REFERENCE_SQL, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, data_dir, report):
    result = report(spark, data_dir)
    plan = get_physical_plan(result)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python")
    )
    assert_matches_sql(result, data_dir, REFERENCE_SQL[report])


@pytest.mark.parametrize(
    ("report", "table"),
    [
        (sales.sales_cube, sales.SALES_CUBE_TABLE),
        (sales.sales_wide_export, sales.WIDE_EXPORT_TABLE),
    ],
)
def test_report_overwrites_existing_table(
    spark, warehouse, awkward_dir, clean_dir, report, table
):
    report(spark, awkward_dir, warehouse)
    report(spark, clean_dir, warehouse)
    assert_matches_sql(warehouse.read(table), clean_dir, REFERENCE_SQL[report])


def test_revenue_bridge_separates_assortment_volume_and_price_effects(spark, tmp_path):
    prior_lines = [
        make_order_line(1, 1, quantity=2, price=10),
        make_order_line(2, 1, product_id=2, price=7),
    ]
    current_lines = [
        make_order_line(3, 2, quantity=5, price=12),
        make_order_line(4, 2, product_id=3, price=4),
    ]
    headers = [order(1, "2012-03-31"), order(2, "2013-03-31")]
    input_dir = write_tables(
        tmp_path,
        sales_order_header=headers,
        sales_order_detail=prior_lines + current_lines,
    )
    bridge_df = sales.revenue_bridge_by_category(spark, input_dir).drop(
        "category_name", "quarter_start"
    )
    assert_rows_equal(bridge_df, [(27, 4, -7, 30, 10, 64, date(2013, 3, 31))])


def test_revenue_bridge_compares_partial_quarter_to_same_prior_year_period(
    spark, tmp_path
):
    headers = [order(1, "2012-01-20"), order(2, "2012-01-21"), order(3, "2013-01-20")]
    lines = [
        make_order_line(1, 1),
        make_order_line(2, 2, product_id=2, price=500),
        make_order_line(3, 3, price=11),
    ]
    input_dir = write_tables(
        tmp_path, sales_order_header=headers, sales_order_detail=lines
    )
    bridge_df = sales.revenue_bridge_by_category(spark, input_dir).drop(
        "category_name", "quarter_start"
    )
    assert_rows_equal(bridge_df, [(10, 0, 0, 0, 1, 11, date(2013, 1, 20))])


def test_charge_allocations_are_proportional_and_sum_to_order_charges(spark, data_dir):
    allocations = collect_by_key(
        orders.order_charge_allocation(spark, data_dir), "sales_order_detail_id"
    )
    columns = "sales_order_id, ifnull(tax_amt, 0), ifnull(freight, 0), sales_order_detail_id, amount"
    amounts_by_order = defaultdict(dict)
    for *header, line_id, amount in run_sql(
        data_dir, f"SELECT {columns} FROM ({DISTINCT_SALES_LINES})"
    ).fetchall():
        amounts_by_order[tuple(header)][line_id] = amount
    assert len(allocations) == sum(map(len, amounts_by_order.values()))

    for (order_id, tax, freight), amounts in amounts_by_order.items():
        assert all(
            allocations[line_id][1:3] == (order_id, amount)
            for line_id, amount in amounts.items()
        )
        weights = {
            line_id: Fraction(max(amount, 0)) for line_id, amount in amounts.items()
        }
        weights = weights if any(weights.values()) else dict.fromkeys(weights, 1)
        total_weight = sum(weights.values())
        for charge, column in ((tax, "allocated_tax"), (freight, "allocated_freight")):
            assert sum(allocations[line_id][column] for line_id in weights) == charge
            for line_id, weight in weights.items():
                assert abs(
                    Fraction(allocations[line_id][column])
                    - Fraction(charge) * weight / total_weight
                ) < Fraction(1, 10_000)


def test_splitting_large_orders_across_tasks_preserves_allocations(spark, data_dir):
    split_df = orders.order_charge_allocation(spark, data_dir, lines_per_task=2)
    assert_rows_equal(
        split_df, orders.order_charge_allocation(spark, data_dir).collect()
    )


def test_approx_distinct_customers_is_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in run_sql(data_dir, sql.EXACT_DISTINCT_CUSTOMERS).fetchall()
    }
    approx = {
        row[:2]: row[2]
        for row in estimates.approx_distinct_customers(spark, data_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[key] - n) <= max(0.04 * n, 1) for key, n in exact.items())


def test_approx_distinct_customers_ignores_duplicates_and_row_order(spark, tmp_path):
    headers = [
        order(n, f"2013-{1 + n % 12:02d}-01", customer_id=n) for n in range(30_000)
    ]
    lines = [make_order_line(n, n) for n in range(30_000)]
    unique_dir = write_tables(
        tmp_path / "once", sales_order_header=headers, sales_order_detail=lines
    )
    duplicated_dir = write_tables(
        tmp_path / "twice",
        sales_order_header=headers[::-1],
        sales_order_detail=lines[::-1] * 2,
    )
    expected = estimates.approx_distinct_customers(spark, unique_dir).collect()
    assert_rows_equal(
        estimates.approx_distinct_customers(spark, duplicated_dir), expected
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = {
        tuple(key): amounts
        for *key, amounts in run_sql(data_dir, sql.SORTED_LINE_AMOUNTS).fetchall()
    }
    actual = estimates.approx_line_amount_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(amounts)) for key, amounts in groups.items()
    )
    for row in actual:
        for name, quantile in estimates.QUANTILES.items():
            lower_rank = bisect_left(groups[row[:2]], row[name])
            upper_rank = bisect_right(groups[row[:2]], row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * row.line_count
                and upper_rank >= (quantile - 0.005) * row.line_count
            )


@pytest.mark.parametrize("min_share", [0.002, 0.05])
def test_approx_frequent_products_includes_all_frequent_and_excludes_rare(
    spark, data_dir, min_share
):
    actual = {
        row[:2]: row
        for row in estimates.approx_frequent_products(
            spark, data_dir, min_share
        ).collect()
    }
    for territory, product, lines, territory_lines in run_sql(
        data_dir, sql.EXACT_PRODUCT_FREQUENCIES
    ).fetchall():
        tolerance = min_share / 2 * territory_lines
        if row := actual.pop((territory, product), None):
            assert (
                lines >= tolerance
                and abs(row.approx_lines - lines) <= tolerance
                and row.territory_lines == territory_lines
            )
        else:
            assert lines < 2 * tolerance
    assert not actual
