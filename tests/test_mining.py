import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from starloom.mining import (
    anomalies,
    baskets,
    forecast,
    pricing,
    recommendations,
    segments,
    shipping_risk,
    sql,
)
from starloom.models.sales_data import SalesData
from starloom.models.sql import SALES_LINES
from tests.samples import make_df, make_order_line, order, write_tables
from tests.support import assert_matches_sql, assert_rows_equal, run_sql

REFERENCE_SQL = {
    baskets.products_bought_together: sql.PRODUCTS_BOUGHT_TOGETHER,
    baskets.frequent_product_sets: sql.FREQUENT_PRODUCT_SETS,
    baskets.product_affinity_groups: sql.PRODUCT_AFFINITY_GROUPS,
    pricing.unit_price_outliers: sql.UNIT_PRICE_OUTLIERS,
    pricing.discount_response: sql.DISCOUNT_RESPONSE,
}
FEATURES = ["recency_z", "frequency_z", "spend_z"]
ALERT_INPUT_SCHEMA = "order_date date, territory_id bigint, category_name string, line_total decimal(28,4)"


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])


def test_slope_is_zero_for_constant_quantity_and_null_for_constant_discount(
    spark, tmp_path
):
    orders = [order(1, "2013-01-01"), order(2, "2013-01-01", online_order_flag=0)]
    lines = [make_order_line(n, 1, quantity=3, discount=n / 10) for n in range(5)]
    lines += [make_order_line(n, 2, quantity=n, discount="0.1") for n in range(5, 40)]
    input_dir = write_tables(
        tmp_path, sales_order_header=orders, sales_order_detail=lines
    )
    regression_df = pricing.discount_response(spark, input_dir)
    assert_rows_equal(
        regression_df,
        [("N/A", True, 5, 3.0, 0.0, None), ("N/A", False, 35, None, None, None)],
    )


def test_segments_are_compact_clusters_of_standardized_features(spark, data_dir):
    rfm_sql = f"""SELECT max(max(order_day)) OVER () - max(order_day), count(DISTINCT sales_order_id),
                        greatest(sum(amount), 0)::DOUBLE
                 FROM ({SALES_LINES}) GROUP BY customer_id ORDER BY customer_id"""
    log_rfm = np.log1p(run_sql(data_dir, rfm_sql).fetchall())
    segments_pdf = (
        segments.customer_segments(spark, data_dir).orderBy("customer_id").toPandas()
    )
    assert len(segments_pdf) == len(log_rfm)
    if segments_pdf.empty:
        return
    features = segments_pdf[FEATURES].to_numpy()
    assert features == pytest.approx(
        (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    )
    assert set(segments_pdf.segment) == set(range(5))
    centroids = segments_pdf.groupby("segment")[FEATURES].mean().to_numpy()
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.4 * (features**2).sum()
    )


def test_standardized_features_are_zero_for_single_customer(spark, clean_dir):
    assert_rows_equal(
        segments.customer_segments(spark, clean_dir), [(1, 0.0, 0.0, 0.0, 0)]
    )


def test_recommendations_fill_top_k_with_unpurchased_products_and_beat_bestsellers(
    spark, data_dir
):
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    purchases_sql = (
        f"SELECT customer_id, product_id, year(order_day) >= 2014 FROM ({SALES_LINES})"
    )
    for customer, product, is_holdout in run_sql(data_dir, purchases_sql).fetchall():
        if is_holdout:
            holdout_purchases.add((customer, product))
        else:
            train_purchases[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs_by_customer = defaultdict(list)
    for row in sorted(
        recommendations.product_recommendations(spark, data_dir).collect()
    ):
        recs_by_customer[row.customer_id].append(row)
    assert recs_by_customer.keys() <= train_purchases.keys()
    hits = bestseller_hits = 0
    for customer, purchased in train_purchases.items():
        rows, candidates = recs_by_customer[customer], [
            product for product in bestsellers if product not in purchased
        ]
        assert [row.recommendation_rank for row in rows] == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert len({row.product_id for row in rows} & set(candidates)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(
            row.bought_later == ((customer, row.product_id) in holdout_purchases)
            for row in rows
        )
        hits += sum(row.bought_later for row in rows)
        bestseller_hits += sum(
            (customer, product) in holdout_purchases for product in candidates[:10]
        )
    assert len(train_purchases) < 1_000 or hits > 1.5 * bestseller_hits


def test_recommends_remaining_products_when_customer_purchased_nearly_all(spark):
    purchases = [(1, product, product) for product in range(2_500)] + [
        (2, 9_000, 2_500),
        (2, 9_000, 2_501),
    ]
    schema = "customer_id bigint, sales_order_id bigint, product_id bigint"
    recs_df = recommendations.recommend(make_df(spark, schema, purchases))
    expected = [(1, 2_500), (1, 2_501), *((2, product) for product in range(10))]
    assert_rows_equal(recs_df.select("customer_id", "product_id"), expected)


def test_late_orders_have_higher_risk_scores(spark, data_dir):
    scored_df = shipping_risk.late_shipment_risk(spark, data_dir)
    expected_sql = """SELECT sales_order_id, ship_date::DATE > due_date::DATE AS is_late FROM sales_order_header
                  WHERE status = 5 AND ship_date IS NOT NULL AND year(order_date) >= 2014"""
    assert_matches_sql(scored_df.drop("late_probability"), data_dir, expected_sql)
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.late_probability.between(0, 1).all()
    if len(scored_pdf) >= 1_000:
        late_ranks = scored_pdf.late_probability.rank()[scored_pdf.is_late]
        late_count = scored_pdf.is_late.sum()
        roc_auc = (late_ranks.mean() - (late_count + 1) / 2) / (
            len(scored_pdf) - late_count
        )
        assert roc_auc >= 0.7


@pytest.mark.parametrize("delays", [[], [0], [3], [0, 3]])
def test_scored_order_ship_date_does_not_leak_into_risk_score(spark, tmp_path, delays):
    history = [
        order(n, "2013-01-01", ship_date=date(2013, 1, 1 + delay))
        for n, delay in enumerate(delays)
    ]
    risk_scores = set()
    for ship_date in ("2014-02-01", "2014-03-01"):
        holdout_order = order(
            9,
            "2014-02-01",
            territory_id=None,
            ship_date=ship_date,
            modified_date=ship_date,
        )
        input_dir = write_tables(
            tmp_path / ship_date, sales_order_header=[*history, holdout_order]
        )
        risk_scores.add(
            shipping_risk.late_shipment_risk(spark, input_dir).first().late_probability
        )
    assert len(risk_scores) == 1 and 0 <= risk_scores.pop() <= 1


def test_forecast_covers_every_territory_and_holdout_day(spark, data_dir):
    expected_sql = """
    WITH placed AS (SELECT territory_id, order_date::DATE AS day, max(order_date::DATE) OVER () - 27 AS start
                    FROM sales_order_header WHERE territory_id IS NOT NULL),
    grid AS (SELECT territory_id, count(*) FILTER (day >= start - 28) / 28 AS baseline_orders,
                    start + unnest(range(28))::INT AS day
             FROM placed WHERE day < start GROUP BY territory_id, start)
    SELECT territory_id, day AS date_day, count(start) AS actual_orders, baseline_orders
    FROM grid LEFT JOIN placed USING (territory_id, day) GROUP BY ALL"""
    forecast_df = forecast.daily_orders_forecast(spark, data_dir)
    assert_matches_sql(forecast_df.drop("forecast_orders"), data_dir, expected_sql)
    assert all(0 <= row.forecast_orders < float("inf") for row in forecast_df.collect())


@pytest.mark.parametrize(("scale", "error_limit"), [("sf0.01", 1.0), ("sf0.1", 0.8)])
def test_forecast_beats_baseline_on_holdout_days(spark, generated, scale, error_limit):
    forecast_pdf = forecast.daily_orders_forecast(
        spark, str(generated / scale)
    ).toPandas()
    squared_errors = (
        forecast_pdf[["forecast_orders", "baseline_orders"]].sub(
            forecast_pdf.actual_orders, axis=0
        )
        ** 2
    ).sum()
    assert (
        squared_errors.forecast_orders <= error_limit * squared_errors.baseline_orders
    )


def test_holdout_orders_do_not_leak_into_forecast(spark, tmp_path):
    history = [
        order(n, day) for n, day in enumerate(pd.date_range("2012-01-01", "2013-06-30"))
    ]
    spike_orders = [
        order(10_000 + n, "2013-06-20", territory_id=1 + n % 2) for n in range(500)
    ]
    control_df, spike_df = (
        forecast.daily_orders_forecast(
            spark, write_tables(tmp_path / name, sales_order_header=orders)
        )
        for name, orders in (("calm", history), ("busy", history + spike_orders))
    )
    assert_rows_equal(
        spike_df.drop("actual_orders"), control_df.drop("actual_orders").collect()
    )
    assert [row.forecast_orders for row in control_df.collect()] == pytest.approx(
        [1] * 28
    )


def test_flags_injected_anomalies_but_not_weekend_seasonality(spark):
    outage_day = date(2013, 4, 10)
    drop_day = date(2013, 8, 1)
    spike_day = date(2013, 11, 16)
    rng, lines = random.Random(1), []
    for day in (date(2013, 1, 1) + timedelta(days=n) for n in range(330)):
        for territory in (1, None):
            baseline_count = 8 if day.weekday() >= 5 else 30
            line_count = (
                0
                if day == outage_day
                else {(drop_day, 1): 3, (spike_day, None): 40}.get(
                    (day, territory), baseline_count
                )
            )
            lines += [
                (day, territory, "Camping", rng.randint(80, 120))
                for _ in range(line_count)
            ]
    alerts = anomalies.detect_revenue_anomalies(
        make_df(spark, ALERT_INPUT_SCHEMA, lines)
    ).collect()
    assert {row.date_day for row in alerts} == {outage_day, drop_day, spike_day}
    assert {row.grain for row in alerts if row.alert == "no_sales"} == set(
        anomalies.GRAINS
    )
    finest_grain_alerts = {
        (row.date_day, row.territory_id, row.alert)
        for row in alerts
        if row.grain == "territory_category"
    }
    assert finest_grain_alerts == {
        (outage_day, 1, "no_sales"),
        (outage_day, None, "no_sales"),
        (drop_day, 1, "drop"),
        (spike_day, None, "spike"),
    }


def test_alert_rate_is_low(spark, data_dir):
    territory_day_count = len(
        run_sql(
            data_dir, f"SELECT DISTINCT order_day, territory_id FROM ({SALES_LINES})"
        ).fetchall()
    )
    alerts_df = anomalies.sales_anomaly_alerts(spark, data_dir).where(
        "grain = 'territory' AND alert != 'not_judged'"
    )
    assert alerts_df.count() <= 0.03 * territory_day_count


def test_flags_every_day_of_long_repeated_and_trailing_outages(spark, generated):
    outages = [
        ("2013-03-04", "2013-03-24"),
        ("2013-04-23", "2013-04-23"),
        ("2014-06-24", "2014-06-30"),
    ]
    outage_days = {day.date() for outage in outages for day in pd.date_range(*outage)}
    sales = SalesData(spark, str(generated / "sf0.1"))
    lines_df = sales.with_category(
        sales.lines.where(~sales.lines.order_date.isin(outage_days))
    )
    alerts_df = anomalies.detect_revenue_anomalies(
        lines_df, as_of=date(2014, 7, 1)
    ).where("grain = 'total' AND alert = 'no_sales'")
    assert_rows_equal(alerts_df.select("date_day"), zip(outage_days))


def test_stalled_ingestion_triggers_no_sales_alerts_at_every_grain(spark, tmp_path):
    orders = [
        order(n, day) for n, day in enumerate(pd.date_range("2014-05-01", "2014-06-28"))
    ]
    lines = [make_order_line(n, n // 30) for n in range(30 * len(orders))]
    input_dir = write_tables(
        tmp_path, sales_order_header=orders, sales_order_detail=lines
    )
    expected = [
        (date(2014, 6, day), grain, "no_sales")
        for day in (29, 30)
        for grain in anomalies.GRAINS
    ]
    assert_rows_equal(
        anomalies.sales_anomaly_alerts(spark, input_dir).select(
            "date_day", "grain", "alert"
        ),
        expected,
    )


def test_sparse_series_use_pooled_baseline_or_are_marked_not_judged(spark):
    days = [day.date() for day in pd.date_range("2013-01-01", periods=70)]
    lines = [
        (day, n % 35, "Camping", 90_000 if n == 40 else 90 + n % 20)
        for n, day in enumerate(days)
    ]
    alerts_df = anomalies.detect_revenue_anomalies(
        make_df(spark, ALERT_INPUT_SCHEMA, [*lines, (days[9], 1, "Rare", 5)])
    )
    finest_grain_df = alerts_df.where("grain = 'territory_category'").select(
        "date_day", "territory_id", "category_name", "alert"
    )
    assert_rows_equal(
        finest_grain_df,
        [(days[40], 5, "Camping", "spike"), (days[9], 1, "Rare", "not_judged")],
    )
