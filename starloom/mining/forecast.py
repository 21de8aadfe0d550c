"""Four-week forecast of daily orders per territory.

A single territory has too few daily orders to show a pattern, so the weekday and seasonal effects are
estimated from all territories combined:

    forecast = recent daily level * weekday factor * seasonal factor * the territory's share

The seasonal factor is the change in level over the same weeks in earlier years, including trend.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import null_to_zero
from starloom.operators.series import fill_gaps, get_date_bounds
from starloom.scratch import materialize
from starloom.sources.catalog import load_raw_tables

HORIZON_DAYS = 28
YEAR_DAYS = 52 * 7
SHARE_HALF_LIFE_DAYS = 120
# Smoothing prior: shrinks each factor towards 1, as if this many extra orders had shown no effect.
PRIOR_ORDERS = 100


def _orders_if(condition: Column) -> Column:
    return F.when(condition, F.col("orders"))


def _actual_to_expected_ratio(
    is_sample_day: Column, is_reference_day: Column
) -> Column:
    """Build an aggregate for the smoothed ratio of sample-day orders to those expected from the reference-day mean."""
    expected = F.count_if(is_sample_day) * F.avg(_orders_if(is_reference_day))
    return F.coalesce(
        (F.sum(_orders_if(is_sample_day)) + PRIOR_ORDERS) / (expected + PRIOR_ORDERS),
        F.lit(1.0),
    )


def _forecast_total_orders(history: DataFrame, start: date) -> DataFrame:
    """Forecast the `expected` orders across all territories for each `date_day` in the horizon."""
    totals = history.groupBy("date_day").agg(F.sum("orders").alias("orders"))
    bounds = get_date_bounds(history, "date_day").withField(
        "last", F.lit(start - timedelta(days=1))
    )
    days = fill_gaps(totals, [], "date_day", bounds).withColumn(
        "known_days", F.datediff(F.lit(start), bounds["first"])
    )
    days = days.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1)))
    )

    days_ahead = F.col("ahead")
    age = F.datediff(F.lit(start), "date_day")
    target_date = F.date_add(F.lit(start), days_ahead)
    years_back = F.round(age / YEAR_DAYS)
    offset = years_back * YEAR_DAYS - age
    is_comparable = (years_back >= 1) & (
        years_back * YEAR_DAYS + HORIZON_DAYS <= F.col("known_days")
    )
    in_target_window = (offset - days_ahead).between(
        -HORIZON_DAYS // 2, HORIZON_DAYS // 2 - 1
    )

    level = F.avg(_orders_if(age <= HORIZON_DAYS))
    weekday_factor = _actual_to_expected_ratio(
        (age <= YEAR_DAYS) & (F.weekday("date_day") == F.weekday(target_date)),
        age <= YEAR_DAYS,
    )
    seasonal_factor = _actual_to_expected_ratio(
        is_comparable & in_target_window,
        is_comparable & offset.between(-HORIZON_DAYS, -1),
    )
    return days.groupBy(target_date.alias("date_day")).agg(
        (level * weekday_factor * seasonal_factor).alias("expected")
    )


def forecast_orders(history: DataFrame, start: date) -> DataFrame:
    """Return `forecast_orders` and a flat `baseline_orders` per territory for the 28 days from `start`.

    `history` contains `territory_id`, `date_day` and `orders` for the days before `start`.
    """
    age = F.datediff(F.lit(start), "date_day")
    # The lower bound prevents underflow, so shares stay defined even if every order is centuries old.
    weight = F.sum(
        F.col("orders")
        * F.greatest(F.pow(0.5, age / SHARE_HALF_LIFE_DAYS), F.lit(1e-100))
    )
    baseline = null_to_zero(F.sum(_orders_if(age <= HORIZON_DAYS))) / HORIZON_DAYS
    territories = history.groupBy("territory_id").agg(
        baseline.alias("baseline_orders"), weight.alias("weight")
    )
    horizon = F.explode(
        F.sequence(F.lit(start), F.lit(start + timedelta(days=HORIZON_DAYS - 1)))
    )
    days = territories.withColumn("date_day", horizon).join(
        F.broadcast(_forecast_total_orders(history, start)), "date_day"
    )
    forecast = F.col("expected") * F.col("weight") / history.agg(weight).scalar()
    return days.select(
        "territory_id", "date_day", "baseline_orders", forecast.alias("forecast_orders")
    )


def daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast by holding out the last 28 days of orders, and return it with the actuals."""
    headers = load_raw_tables(spark, data_dir)["sales_order_header"].filter(
        F.isnotnull("territory_id")
    )
    by_territory_day = headers.groupBy(
        "territory_id", F.to_date("order_date").alias("date_day")
    )
    daily_orders = materialize(by_territory_day.agg(F.count("*").alias("orders")))
    last_day = daily_orders.agg(F.max("date_day")).first()[0] or date.today()
    start = last_day - timedelta(days=HORIZON_DAYS - 1)
    forecast = forecast_orders(daily_orders.filter(F.col("date_day") < start), start)
    return forecast.join(daily_orders, ["territory_id", "date_day"], "left").select(
        "territory_id",
        "date_day",
        null_to_zero("orders").alias("actual_orders"),
        "baseline_orders",
        "forecast_orders",
    )
