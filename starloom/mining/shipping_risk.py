"""Predict, at order time, the probability that an order will ship after its due date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import null_to_zero
from starloom.models.calendar import OPEN_YEAR_START
from starloom.models.sales import get_shipped_orders, aggregate_order_totals
from starloom.scratch import materialize
from starloom.sources.catalog import load_raw_tables


def _build_features() -> dict[str, Column]:
    """Build the categorical features available at order time. Line counts and amounts are bucketed on a log scale."""
    return {
        "territory": F.coalesce(F.col("territory_id").cast("string"), F.lit("none")),
        "channel": F.col("online_order_flag"),
        "month": F.month("order_date"),
        "weekday": F.weekday("order_date"),
        "days_allowed": F.datediff("due_date", "order_date"),
        "lines_band": F.floor(F.log2(null_to_zero("line_count") + 1)),
        "amount_band": F.floor(F.log(F.greatest("sub_total", F.lit(1)))),
    }


def score_late_risk(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `late_probability` to `orders`, using logistic regression trained on `history` with label `is_late`.

    The history is pre-aggregated by feature combination, so it is scanned once and the fit
    iterates over a small weighted table. Categories unseen in training have zero weight.
    """
    features = _build_features()
    training_data = materialize(
        history.withColumns(features)
        .groupBy(*features, F.expr("int(is_late) AS label"))
        .count()
    )
    if training_data.isEmpty():
        return orders.withColumn("late_probability", F.lit(0.5))
    feature_names = list(features)
    encoder = FeatureHasher(
        numFeatures=1 << 14,
        inputCols=feature_names,
        categoricalCols=feature_names,
        outputCol="features",
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.005, maxIter=30, tol=1e-4
    )
    scored = estimator.fit(encoder.transform(training_data)).transform(
        encoder.transform(orders.withColumns(features))
    )
    return scored.select(
        *orders.columns, vector_to_array("probability")[1].alias("late_probability")
    )


def late_shipment_risk(
    spark: SparkSession, data_dir: str, test_from: date = OPEN_YEAR_START
) -> DataFrame:
    """Train on shipped orders placed before `test_from` and return the predicted risk and actual outcome of the rest."""
    raw = load_raw_tables(spark, data_dir)
    shipped = get_shipped_orders(raw["sales_order_header"]).filter(
        F.isnotnull("ship_date")
    )
    shipped_with_totals = shipped.join(
        aggregate_order_totals(raw["sales_order_detail"]), "sales_order_id", "left"
    )
    orders = shipped_with_totals.withColumn("is_late", F.expr("ship_date > due_date"))
    is_test = F.col("order_date") >= test_from
    scored = score_late_risk(orders.filter(~is_test), orders.filter(is_test))
    return scored.select("sales_order_id", "is_late", "late_probability")
