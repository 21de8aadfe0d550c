"""Anomaly detection on daily revenue, to catch failed loads and unusual events.

Revenue is adjusted for day-of-week seasonality and cube-root transformed, which brings its right-skewed
distribution closer to normal. Each series is then compared with the rolling median of its last 91 days
with sales. The baseline excludes days without sales and is robust to outliers, so an outage is flagged
for its full duration and does not mask later anomalies. Series with too little history share a pooled
baseline with the other sparse series in their category. Subtotals are also monitored, because they
reveal missing data sooner than low-volume series can.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import null_to_zero, sum_amounts
from starloom.models.calendar import CLOSING_DAY
from starloom.models.sales_data import SalesData
from starloom.operators.series import get_date_bounds
from starloom.scratch import materialize

SERIES = ["grain", "territory_id", "category_name"]
GRAINS = ["territory_category", "territory", "category", "total"]
NOT_EVALUATED = "not_judged"
BASELINE_DAYS = 91
MIN_BASELINE_DAYS = 28
# Floor on the deviation, as a fraction of the baseline level, so that a constant series still has some tolerance.
MIN_RELATIVE_DEVIATION = 0.02

# Median absolute deviation (MAD) and 90th percentile of the standard normal distribution.
_MEDIAN_DISTANCE, _NINTH_DECILE = 0.6745, 1.2816


def _aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate daily `revenue` and `line_count` at each of the four grains."""
    keys = ["date_day", "territory_id", "category_name"]
    grouped = lines.withColumnRenamed("order_date", "date_day").groupBy(*keys)
    daily = grouped.agg(
        F.count("*").alias("line_count"), sum_amounts("line_total").alias("revenue")
    )
    rollups = daily.groupingSets([keys, keys[:2], keys[::2], keys[:1]], *keys)
    grain = F.lit(GRAINS)[F.grouping_id().cast("int")].alias("grain")
    return materialize(
        rollups.agg(
            grain,
            F.sum("line_count").alias("line_count"),
            sum_amounts("revenue").alias("revenue"),
        )
    )


def _weekday_factor(daily_sales: DataFrame) -> Column:
    """Return the company-wide seasonality factor for a row's weekday, where 1 is an average day."""
    weekday_counts = (
        F.when(F.weekday("date_day") == weekday, F.col("line_count"))
        for weekday in range(7)
    )
    factors = (
        7 * (null_to_zero(F.sum(count)) + 1) / (F.sum("line_count") + 7)
        for count in weekday_counts
    )
    return F.get(
        daily_sales.filter("grain = 'total'").agg(F.array(*factors)).scalar(),
        F.weekday("date_day"),
    )


def _quantile(values: Column, probability: float) -> Column:
    return F.get(F.sort_array(values), (F.size(values) * probability).cast("int"))


def _compute_baseline(df: DataFrame, output_col: str) -> DataFrame:
    """Replace the `days` array with a struct of baseline statistics, or null if there are too few days."""
    levels = F.col("days.level")
    median = F.col("middle")
    scaled_mad = (
        _quantile(F.transform(levels, lambda level: F.abs(level - median)), 0.5)
        / _MEDIAN_DISTANCE
    )
    baseline = F.struct(
        median.alias("level"),
        F.greatest(scaled_mad, F.abs(median) * MIN_RELATIVE_DEVIATION).alias(
            "deviation"
        ),
        ((_quantile(levels, 0.9) - median) / _NINTH_DECILE).alias("upward_deviation"),
        _quantile(F.col("days.lines"), 0.5).alias("lines"),
    )
    with_median = df.withColumn("middle", _quantile(levels, 0.5))
    return with_median.withColumn(
        output_col, F.when(F.size("days") >= MIN_BASELINE_DAYS, baseline)
    ).drop("days", "middle")


def _with_baselines(daily_sales: DataFrame) -> DataFrame:
    """Add each sales day's baseline (`usual`), recent fraction of days with sales (`selling`) and `next_sale` date."""
    factor = _weekday_factor(daily_sales)
    days = daily_sales.withColumns(
        {
            "level": F.cbrt(F.col("revenue") / factor),
            "lines": F.col("line_count") / factor,
        }
    )
    series_window = Window.partitionBy(*SERIES).orderBy("date_day")
    unbounded = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trailing = series_window.rowsBetween(-BASELINE_DAYS, 0)
    observations = F.collect_list(F.struct("level", "lines"))
    days = days.withColumns(
        {
            "number": F.row_number().over(series_window),
            "is_sparse": F.count("*").over(unbounded) < MIN_BASELINE_DAYS,
            "next_sale": F.lead("date_day").over(series_window),
            "selling": (F.count("*").over(trailing) - 1)
            / (F.datediff("date_day", F.min("date_day").over(trailing)) + 2),
        }
    )
    # Days with too little history use the series' whole initial period as their baseline.
    initial_days = F.collect_list(
        F.when(F.col("number") <= BASELINE_DAYS, F.struct("level", "lines"))
    ).over(unbounded)
    preceding_days = observations.over(series_window.rowsBetween(-BASELINE_DAYS, -1))
    baseline_days = F.when(
        F.col("number") > MIN_BASELINE_DAYS, preceding_days
    ).otherwise(initial_days)
    dense = _compute_baseline(
        days.filter("NOT is_sparse").withColumn("days", baseline_days), "usual"
    )

    pooled_window = Window.partitionBy("grain", "category_name").orderBy(
        "date_day", "territory_id"
    )
    pooled_days = observations.over(
        pooled_window.rowsBetween(-BASELINE_DAYS, BASELINE_DAYS)
    )
    return dense.unionByName(
        _compute_baseline(
            days.filter("is_sparse").withColumn("days", pooled_days), "usual"
        )
    )


def detect_revenue_anomalies(
    lines: DataFrame, threshold: float = 4.0, as_of: date | None = None
) -> DataFrame:
    """Return the days on which a series is more than `threshold` deviations from its baseline.

    `lines` must have `order_date`, `territory_id`, `category_name` and `line_total`. A series is monitored from
    its first sale to the day before `as_of`, or to the latest sale in any series if that is later. The `alert` is
    'no_sales', 'drop' or 'spike'; a day with sales but no baseline is reported as 'not_judged'.
    Columns that are rolled up at a row's `grain` are null.
    """
    daily_sales = _aggregate_daily_sales(lines)
    last_day = F.greatest(
        get_date_bounds(daily_sales, "date_day")["last"],
        F.lit(as_of and as_of - timedelta(days=1)),
    )
    # Forward-fill each sales day's baseline over the following days without sales.
    intervals = _with_baselines(daily_sales).withColumn(
        "end", F.coalesce(F.date_sub("next_sale", 1), last_day)
    )
    days = intervals.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.datediff("end", "date_day"))).alias(
            "idle_days"
        ),
    )
    has_no_sales = F.col("idle_days") > 0
    zero_filled = {
        name: F.when(has_no_sales, 0).otherwise(F.col(name))
        for name in ("line_count", "revenue", "level")
    }
    days = days.withColumns(
        {"date_day": F.date_add("date_day", "idle_days"), **zero_filled}
    )
    days = days.withColumn("weekday_factor", _weekday_factor(daily_sales))

    residual = F.col("level") - F.col("usual.level")
    z_score = F.try_divide(
        residual,
        F.greatest(
            "usual.deviation", F.when(residual > 0, F.col("usual.upward_deviation"))
        ),
    )
    # A single day without sales is anomalous only if many lines were expected. Low-volume series need a long gap.
    volume_score = F.least(-z_score, F.sqrt(F.expr("usual.lines * weekday_factor")))
    gap_score = F.when(
        F.col("number") >= MIN_BASELINE_DAYS,
        F.sqrt(F.expr("-2 * idle_days * log1p(-selling)")),
    )
    scored = days.withColumn(
        "score",
        F.when(has_no_sales, -F.greatest(volume_score, gap_score)).otherwise(z_score),
    )

    score = F.col("score")
    alert_type = (
        F.when(has_no_sales, "no_sales").when(score < 0, "drop").otherwise("spike")
    )
    alert = F.when(F.abs(score) > threshold, alert_type).when(
        score.isNull() & ~has_no_sales, NOT_EVALUATED
    )
    typical = (F.pow("usual.level", 3) * F.col("weekday_factor")).alias(
        "typical_revenue"
    )
    return scored.select(
        "date_day",
        *SERIES,
        "line_count",
        "revenue",
        typical,
        "score",
        alert.alias("alert")
    ).filter(F.isnotnull("alert"))


def sales_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 4.0,
    as_of: date = CLOSING_DAY,
) -> DataFrame:
    """Return daily revenue alerts for each territory and category, and their subtotals, up to `as_of`."""
    sales = SalesData(spark, data_dir)
    return detect_revenue_anomalies(sales.with_category(sales.lines), threshold, as_of)
