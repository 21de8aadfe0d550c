"""Customer segmentation using k-means on RFM features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.sales_data import SalesData
from starloom.reports.customers import aggregate_customer_totals
from starloom.scratch import materialize


def standardize_rfm_features(totals: DataFrame) -> DataFrame:
    """Return z-scores of log-scaled recency, frequency and spend from the output of `aggregate_customer_totals`."""
    last_order_day = totals.agg(F.max("last_order_day")).first()[0]
    features = {
        "recency_z": F.log1p(F.datediff(F.lit(last_order_day), "last_order_day")),
        "frequency_z": F.log1p("order_count"),
        "spend_z": F.log1p(F.greatest("revenue", F.lit(0))),
    }
    stat_exprs = (
        F.struct(F.avg(value), F.stddev_pop(value), F.min(value) < F.max(value))
        for value in features.values()
    )

    def standardize(
        value: Column, mean: float, stddev: float, has_variance: bool
    ) -> Column:
        return (value - mean) / stddev if has_variance else F.lit(0.0)

    feature_stats = zip(features.items(), totals.agg(*stat_exprs).first())
    return totals.select(
        "customer_id",
        *(
            standardize(value, *stats).alias(name)
            for (name, value), stats in feature_stats
        )
    )


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each customer with a sale to one of `segments` k-means clusters by recency, frequency and spend."""
    customers = standardize_rfm_features(
        materialize(aggregate_customer_totals(SalesData(spark, data_dir).orders))
    )
    feature_names = customers.drop("customer_id").columns
    # k-means needs at least two distinct points.
    if customers.filter(F.greatest(*feature_names) > 0).isEmpty():
        return customers.withColumn("segment", F.lit(0))
    feature_vectors = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(customers)
    model = KMeans(
        k=segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")
