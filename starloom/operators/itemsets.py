"""Exact frequent itemset mining for baskets of any size.

Pair generation is quadratic in basket size, so three steps limit its cost:

* Callers pass only items that are individually frequent.
* A frequent pair occurs in at least `min_baskets` baskets, so it is still generated if each item
  is withheld from its `min_baskets - 1` largest baskets (prefix filtering, Chaudhuri et al., 2006).
  This removes very large baskets from pair generation. They are checked afterwards, only for the
  few candidate pairs whose support they could raise to the threshold.
* The remaining items of a large basket are split into blocks of about `block_size` items. Each
  pair of blocks is joined in its own tile, so no join key covers more than two blocks.

Larger itemsets are mined the same way: an itemset of size k + 1 is a frequent pair among the
baskets that share a prefix of k - 1 items (Zaki, 2000).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ranking import top_n_per_group
from starloom.operators.shape import union_tables
from starloom.operators.skew import (
    count_rows_per_group,
    hot_keys,
    lookup,
    find_oversized_groups,
    spread,
)
from starloom.scratch import materialize

BLOCK_SIZE = 128
_HOT_PAIR_PARTS = 256


@dataclass(frozen=True)
class FrequentPairs:
    """Frequent pairs (`item_a` < `item_b`) with their support count in `baskets`, and a superset of their occurrences.

    `occurrence_count` estimates the row count of `occurrences` without evaluating it.
    """

    frequent: DataFrame
    occurrences: DataFrame
    occurrence_count: int


def find_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find items whose support count (`baskets`) is at least `min_baskets`, given distinct (`basket`, `item`) rows."""
    return count_rows_per_group(basket_items, ["item"], "baskets").filter(
        F.col("baskets") >= min_baskets
    )


def filter_basket_items(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    """Keep rows whose `item` is in `items`, materialized because `find_frequent_pairs` reads them repeatedly."""
    return materialize(
        lookup(basket_items, items, "item", "left_semi", row_count=basket_items.count())
    )


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    prefix: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> FrequentPairs:
    """Find item pairs that occur in at least `min_baskets` baskets, given distinct (`basket`, `item`) rows.

    If `prefix` columns are given, each combination of their values is mined independently.
    """
    basket_keys = [*prefix, "basket"]
    item_keys = [*prefix, "item"]
    pair_keys = [*prefix, "item_a", "item_b"]
    large_baskets = find_oversized_groups(basket_items, basket_keys, block_size)
    if large_baskets is None:
        counts, occurrences, occurrence_count = _find_candidate_pairs(
            _assign_single_tile(basket_items).withColumn("slack", F.lit(0)),
            prefix,
            min_baskets,
        )
        return FrequentPairs(counts.drop("slack"), occurrences, occurrence_count)

    row_count = basket_items.count()
    large_basket_items = materialize(
        lookup(basket_items, large_baskets, basket_keys, "inner", row_count=row_count)
    )
    small_basket_items = lookup(
        basket_items, large_baskets, basket_keys, "left_anti", row_count=row_count
    )
    largest_per_item = top_n_per_group(
        large_basket_items,
        item_keys,
        [F.desc("group_size"), "basket"],
        min_baskets - 1,
        "rank",
    )
    withheld = materialize(
        largest_per_item.groupBy(*item_keys).agg(
            F.collect_list("basket").alias("withheld_from")
        )
    )
    small_tiles = _assign_single_tile(
        _drop_withheld_items(small_basket_items, withheld, item_keys, like=basket_items)
    )
    large_tiles = _replicate_to_tiles(
        _drop_withheld_items(
            large_basket_items, withheld, item_keys, like=large_basket_items
        ),
        basket_keys,
        block_size,
    )
    counts, occurrences, occurrence_count = _find_candidate_pairs(
        union_tables([small_tiles, large_tiles]), prefix, min_baskets
    )

    candidates = materialize(counts)
    withheld_occurrences = _find_withheld_occurrences(
        candidates.filter("slack > 0"), withheld, large_basket_items, prefix
    )
    partial_counts = spread(
        union_tables([candidates, _counted(withheld_occurrences, pair_keys, 1)]),
        pair_keys,
        candidates.count(),
    )
    totals = partial_counts.groupBy(*pair_keys).agg(F.sum("baskets").alias("baskets"))
    return FrequentPairs(
        totals.filter(F.col("baskets") >= min_baskets),
        occurrences.unionByName(withheld_occurrences),
        occurrence_count,
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find itemsets of size 2 to `max_size`, as sorted `items` arrays, with support (`baskets`) of at least `min_baskets`."""
    basket_items = filter_basket_items(
        basket_items, materialize(find_frequent_items(basket_items, min_baskets))
    )
    prefix, itemsets = [], []
    for size in range(2, max_size + 1):
        pairs = find_frequent_pairs(basket_items, min_baskets, prefix, block_size)
        frequent = materialize(pairs.frequent)
        itemset_cols = [*prefix, "item_a", "item_b"]
        itemsets.append(
            frequent.select(F.array(*itemset_cols).alias("items"), "baskets")
        )
        if size == max_size or frequent.isEmpty():
            break
        prefix = [*prefix, f"stem_{size - 1}"]
        frequent_occurrences = lookup(
            pairs.occurrences,
            frequent,
            itemset_cols,
            "left_semi",
            row_count=pairs.occurrence_count,
        )
        basket_items = materialize(
            frequent_occurrences.withColumnsRenamed(
                {"item_a": prefix[-1], "item_b": "item"}
            )
        )
    return union_tables(itemsets)


def _counted(rows: DataFrame, keys: Sequence[str], min_baskets: int) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def _drop_withheld_items(
    basket_items: DataFrame,
    withheld: DataFrame,
    item_keys: Sequence[str],
    like: DataFrame,
) -> DataFrame:
    """Drop withheld rows and add `slack`, the number of baskets each item was withheld from."""
    joined = lookup(
        basket_items, withheld, item_keys, like=like, row_count=like.count()
    )
    joined = joined.withColumn("withheld_from", F.coalesce("withheld_from", F.array()))
    return joined.filter("NOT array_contains(withheld_from, basket)").withColumn(
        "slack", F.size("withheld_from")
    )


def _assign_single_tile(basket_items: DataFrame) -> DataFrame:
    return basket_items.withColumns({"tile": F.lit(0), "side": F.lit(0)})


def _replicate_to_tiles(
    basket_items: DataFrame, basket_keys: Sequence[str], block_size: int
) -> DataFrame:
    """Hash each basket's items into blocks and replicate each row to every `tile` (block pair) containing its block.

    Two different blocks get `side` 1 and -1 in their tile; a block paired with itself gets side 0.
    """
    block_counts = materialize(
        basket_items.groupBy(*basket_keys).agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
    )
    with_block_counts = lookup(basket_items, block_counts, basket_keys, "inner").hint(
        "rebalance"
    )
    with_block_ids = with_block_counts.withColumn(
        "own", F.pmod(F.xxhash64("item"), "blocks")
    )
    replicated = with_block_ids.withColumn(
        "other", F.expr("explode(sequence(0, blocks - 1))")
    )
    return replicated.withColumns(
        {
            "tile": F.expr("least(own, other) * blocks + greatest(own, other)"),
            "side": F.expr("int(sign(own - other))"),
        }
    )


def _find_candidate_pairs(
    tiled: DataFrame, prefix: Sequence[str], min_baskets: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return pairs with `baskets + slack >= min_baskets`, all generated occurrences, and an estimated occurrence count.

    Most pairs occur once, so map-side aggregation would fill task memory for little benefit.
    Tile sizes give an up-front estimate of the pair count, which sets the number of shuffle partitions.
    """
    basket_keys = [*prefix, "basket"]
    pair_keys = [*prefix, "item_a", "item_b"]
    tiled = materialize(tiled.select(*basket_keys, "tile", "item", "side", "slack"))
    tile_sizes = count_rows_per_group(tiled, [*basket_keys, "tile"], "n")
    row_count, pair_count = (
        total or 0
        for total in tile_sizes.selectExpr("sum(n)", "sum(n * (n - 1) div 2)").first()
    )
    occurrences = _generate_tile_pairs(
        spread(tiled, [*basket_keys, "tile"], row_count), basket_keys
    )

    # A pair can only be a hot key if both items are hot. Salt those pairs and sum their partial counts afterwards.
    hot_items = hot_keys(tiled, "item")
    salt = F.when(
        F.col("item_a").isin(hot_items) & F.col("item_b").isin(hot_items),
        F.pmod(F.xxhash64("basket"), _HOT_PAIR_PARTS),
    )
    # Without hot items the salt is constant, and partitioning by it would make Spark add a second shuffle.
    salted_groups = spread(
        occurrences.withColumn("part", salt),
        [*pair_keys, "part"] if hot_items else pair_keys,
        pair_count,
    ).groupBy(*pair_keys, "part")
    max_slack = F.max("slack").alias("slack")
    is_candidate = F.expr("baskets + slack") >= min_baskets
    counts = salted_groups.agg(F.count("*").alias("baskets"), max_slack).filter(
        is_candidate | F.isnotnull("part")
    )
    counts = (
        counts.groupBy(*pair_keys)
        .agg(F.sum("baskets").alias("baskets"), max_slack)
        .filter(is_candidate)
    )
    return counts, occurrences.drop("slack"), pair_count


def _generate_tile_pairs(tiled: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    tile_keys = [*basket_keys, "tile"]

    def select_with_suffix(suffix: str) -> DataFrame:
        return tiled.select(
            *tile_keys,
            *(
                F.col(name).alias(f"{name}_{suffix}")
                for name in ("item", "side", "slack")
            ),
        )

    # A sort-merge join lets both sides of the self-join reuse the same shuffle.
    pairs = (
        select_with_suffix("a")
        .join(select_with_suffix("b").hint("merge"), tile_keys)
        .filter("item_a < item_b AND side_a + side_b = 0")
    )
    return pairs.select(
        *basket_keys, "item_a", "item_b", F.least("slack_a", "slack_b").alias("slack")
    )


def _find_withheld_occurrences(
    pairs: DataFrame,
    withheld: DataFrame,
    large_basket_items: DataFrame,
    prefix: Sequence[str],
) -> DataFrame:
    """Find occurrences of `pairs` that were skipped because either item was withheld from the basket."""
    both_directions = F.expr(
        "inline(array(struct(item_a AS item, item_b AS other), struct(item_b AS item, item_a AS other)))"
    )
    lookups = pairs.select(*prefix, "item_a", "item_b", both_directions).join(
        withheld, [*prefix, "item"]
    )
    lookups = lookups.selectExpr(
        *prefix, "item_a", "item_b", "other AS item", "explode(withheld_from) AS basket"
    )
    return (
        lookups.join(large_basket_items, [*prefix, "basket", "item"], "left_semi")
        .drop("item")
        .distinct()
    )
