"""Market basket analysis. A basket is the set of distinct products in one shipped order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import safe_divide
from starloom.models.sales_data import SalesData
from starloom.operators.components import connected_components
from starloom.operators.itemsets import (
    find_frequent_items,
    find_frequent_pairs,
    find_frequent_itemsets,
    filter_basket_items,
)
from starloom.operators.skew import count_rows_per_group, lookup
from starloom.scratch import materialize


def get_basket_items(purchases: DataFrame) -> DataFrame:
    """Select the order and product IDs of already deduplicated purchases as `basket` and `item`."""
    return purchases.selectExpr("sales_order_id AS basket", "product_id AS item")


def _load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(get_basket_items(SalesData(spark, data_dir).purchases))


def count_product_pairs(basket_items: DataFrame, min_orders: int) -> DataFrame:
    """Return product pairs found in at least `min_orders` baskets, with pair and per-product basket counts."""
    frequent_items = materialize(find_frequent_items(basket_items, min_orders))
    frequent_pairs = find_frequent_pairs(
        filter_basket_items(basket_items, frequent_items), min_orders
    ).frequent
    pairs = materialized_pairs = materialize(
        frequent_pairs.toDF("product_a", "product_b", "pair_orders")
    )
    pair_count = materialized_pairs.count()
    for side in ("a", "b"):
        order_counts = frequent_items.toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup(
            pairs,
            order_counts,
            f"product_{side}",
            "inner",
            like=materialized_pairs,
            row_count=pair_count,
        )
    return pairs.select("product_a", "product_b", "pair_orders", "orders_a", "orders_b")


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Return frequently co-purchased product pairs with confidence and lift, for cross-selling."""
    basket_items = _load_basket_items(spark, data_dir)
    basket_count = (
        count_rows_per_group(basket_items, ["basket"]).agg(F.count("*")).scalar()
    )
    return count_product_pairs(basket_items, min_orders).withColumns(
        {
            "confidence_a_to_b": safe_divide("pair_orders", "orders_a"),
            "confidence_b_to_a": safe_divide("pair_orders", "orders_b"),
            "lift": safe_divide("pair_orders", "orders_a")
            * safe_divide(basket_count, "orders_b"),
        }
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 20, max_size: int = 4
) -> DataFrame:
    """Return itemsets of 2 to `max_size` products found in at least `min_orders` baskets, as bundle candidates."""
    itemsets = find_frequent_itemsets(
        _load_basket_items(spark, data_dir), min_orders, max_size
    )
    product_columns = (
        F.get("items", i).alias(f"product_{i + 1}") for i in range(max_size)
    )
    return itemsets.select(
        *product_columns,
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
    )


def product_affinity_groups(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 5,
    min_overlap_percent: int = 10,
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products have an edge if they share at least `min_orders` baskets and their Jaccard similarity is at least
    `min_overlap_percent`. A group's ID is its smallest product ID; an isolated product forms its own group.
    """
    basket_items = _load_basket_items(spark, data_dir)
    overlap_filter = f"100 * pair_orders >= {min_overlap_percent} * (orders_a + orders_b - pair_orders)"
    edges = (
        count_product_pairs(basket_items, min_orders)
        .filter(overlap_filter)
        .selectExpr("product_a AS a", "product_b AS b")
    )
    nodes = count_rows_per_group(basket_items, ["item"]).selectExpr("item AS node")
    return nodes.join(
        connected_components(materialize(edges)), "node", "left"
    ).selectExpr(
        "node AS product_id",
        "coalesce(component, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
