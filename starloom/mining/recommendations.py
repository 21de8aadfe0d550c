"""Product recommendations based on association rules, with a popularity fallback."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import call_together
from starloom.mining.baskets import get_basket_items, count_product_pairs
from starloom.models.calendar import OPEN_YEAR_START
from starloom.models.sales_data import SalesData
from starloom.operators.ranking import with_row_index, top_n_per_group
from starloom.operators.shape import union_tables
from starloom.operators.skew import hot_keys, lookup, spread
from starloom.scratch import materialize

# Added to a product's basket count when computing confidence, to down-weight rules from rare products.
SHRINKAGE_BASKETS = 10
PLACES_PER_ROW = 1_000

CUSTOMER_AND_PRODUCT = ["customer_id", "product_id"]


def association_rules(
    purchases: DataFrame, min_orders: int, min_confidence: float
) -> DataFrame:
    """Return the rules `product_id` -> `partner` that meet the minimum order count and `confidence`."""

    def build_rule_sql(antecedent: str, consequent: str) -> str:
        confidence = f"pair_orders / (orders_{antecedent} + {SHRINKAGE_BASKETS})"
        return f"struct(product_{antecedent} AS product_id, product_{consequent} AS partner, {confidence} AS confidence)"

    pairs = count_product_pairs(get_basket_items(purchases), min_orders)
    rules = pairs.selectExpr(
        f"inline(array({build_rule_sql('a', 'b')}, {build_rule_sql('b', 'a')}))"
    )
    return rules.filter(F.col("confidence") >= min_confidence)


def popular_candidates(customer_products: DataFrame, n: int) -> DataFrame:
    """Return enough bestsellers per customer to include `n` products they have not purchased.

    A customer who purchased m products needs the top m + n, so the output scales with purchases rather
    than customers times products. Scores are negative, so they rank below rule-based scores.
    """
    buyer_counts = customer_products.groupBy("product_id").agg(
        F.count("*").alias("buyers")
    )
    bestsellers = with_row_index(
        buyer_counts, [F.desc("buyers"), "product_id"], "place"
    ).drop("buyers")
    max_ranks = customer_products.groupBy("customer_id").agg(
        (F.count("*") + n - 1).alias("last_place")
    )
    # Explode in chunks to avoid one huge array of ranks for a customer who purchased most of the catalogue.
    chunk_starts = F.explode(F.sequence(F.lit(0), "last_place", F.lit(PLACES_PER_ROW)))
    chunk_ranks = F.sequence(
        "start", F.least(F.col("start") + PLACES_PER_ROW - 1, "last_place")
    )
    ranks = (
        max_ranks.withColumn("start", chunk_starts)
        .hint("rebalance")
        .withColumn("place", F.explode(chunk_ranks))
    )
    # Every customer joins to the top ranks, so each of those is a hot key.
    candidates = lookup(ranks, materialize(bestsellers), "place", "inner")
    return candidates.selectExpr(*CUSTOMER_AND_PRODUCT, "1 / (place + 2) - 1 AS score")


def recommend(
    purchases: DataFrame, n: int = 10, min_orders: int = 3, min_confidence: float = 0.05
) -> DataFrame:
    """Return the top `n` products for each customer, excluding those already purchased.

    `purchases` contains distinct rows of `customer_id`, `sales_order_id` and `product_id`. A product's score
    sums the confidence of every rule that leads to it from a purchased product, weighted by the customer's
    order count for that antecedent. Products with no matching rule rank last, by number of buyers.
    """

    def build_counts_and_fallback() -> tuple[DataFrame, DataFrame]:
        order_counts = materialize(
            purchases.groupBy(*CUSTOMER_AND_PRODUCT).agg(F.count("*").alias("orders"))
        )
        return order_counts, popular_candidates(order_counts, n)

    (customer_products, fallback_candidates), rules = call_together(
        purchases.sparkSession,
        build_counts_and_fallback,
        lambda: materialize(association_rules(purchases, min_orders, min_confidence)),
    )
    rule_candidates = lookup(
        customer_products, rules, "product_id", "inner"
    ).selectExpr("customer_id", "partner AS product_id", "orders * confidence AS vote")
    # Partition by customer so each task emits only the top candidates. Salt hot customers by product to avoid skew.
    salt = F.when(
        F.col("customer_id").isin(hot_keys(customer_products, "customer_id")),
        F.col("product_id"),
    )
    candidates = union_tables(
        [rule_candidates, fallback_candidates, customer_products]
    ).withColumn("part", salt)
    scored = (
        spread(
            candidates,
            ["customer_id", "part"],
            _estimate_candidate_count(customer_products, rules, n),
        )
        .groupBy(*CUSTOMER_AND_PRODUCT, "part")
        .agg(
            F.coalesce(F.sum("vote"), F.max("score")).alias("score"),
            F.sum("orders").alias("orders"),
        )
    )
    unpurchased = scored.filter(F.isnull("orders")).drop("orders", "part")
    return top_n_per_group(
        unpurchased,
        ["customer_id"],
        [F.desc("score"), "product_id"],
        n,
        "recommendation_rank",
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, test_from: date = OPEN_YEAR_START, n: int = 10
) -> DataFrame:
    """Build recommendations from orders before `test_from` and flag those purchased on or after that date."""
    bought_later = (F.col("order_date") >= test_from).alias("bought_later")
    purchases = materialize(
        SalesData(spark, data_dir).purchases.select(
            *CUSTOMER_AND_PRODUCT, "sales_order_id", bought_later
        )
    )
    test_purchases = purchases.filter("bought_later").drop("sales_order_id").distinct()
    recommendations = recommend(purchases.filter("NOT bought_later"), n)
    evaluated = recommendations.join(
        test_purchases, CUSTOMER_AND_PRODUCT, "left"
    ).fillna(False, "bought_later")
    return evaluated.select(
        "customer_id", "recommendation_rank", "product_id", "score", "bought_later"
    )


def _estimate_candidate_count(
    customer_products: DataFrame, rules: DataFrame, n: int
) -> int:
    """Estimate the total number of rule-based, bestseller and purchased rows to score, without generating them."""
    buyer_counts = customer_products.groupBy("product_id").agg(
        F.count("*").alias("buyers")
    )
    rule_counts = rules.groupBy("product_id").agg(F.count("*").alias("partners"))
    rule_estimate = buyer_counts.join(rule_counts, "product_id").selectExpr(
        "sum(buyers * partners) AS candidates"
    )
    non_rule_estimate = customer_products.selectExpr(
        f"2 * count(*) + {n} * approx_count_distinct(customer_id) AS candidates"
    )
    return sum(
        count or 0
        for (count,) in union_tables([rule_estimate, non_rule_estimate]).collect()
    )
