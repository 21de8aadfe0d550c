"""Data skew handling: detecting hot keys and oversized groups, and salting skewed joins."""

from collections.abc import Callable, Sequence
from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.scratch import materialize

# A key is hot if it reaches both this fraction of a table (so there are at most 100) and this row count.
HOT_SHARE = 0.01
HOT_ROWS = 100_000
PROBED_SHARE = 0.001
# Target number of rows for one task to sort or hold in a hash table.
ROWS_PER_TASK = 500_000

_REMEMBERED_PROBES = 256
_probe_cache: WeakKeyDictionary[SparkSession, dict[tuple[int, int], list]] = (
    WeakKeyDictionary()
)


def spread(rows: DataFrame, by: Sequence[str], row_count: int) -> DataFrame:
    """Repartition on `by` into enough partitions for `row_count` rows. Grouping on `by` then needs no further shuffle.

    By default, Spark sizes partitions by compressed bytes and never exceeds its shuffle partition count.
    A sort or hash table needs many times those bytes, so memory per task would grow with the input.
    """
    num_partitions = ceil(row_count / ROWS_PER_TASK)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*by)
    return rows.repartition(num_partitions, *by)


def apply_with_skew_handling(
    rows: DataFrame, by: Sequence[str], step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition materialized rows with `spread` and apply `step`, which must process each `by` group independently.

    Hot groups are processed separately and without repartitioning, so that Spark
    can still partially aggregate them before its shuffle.
    """
    row_count = rows.count()
    if row_count <= ROWS_PER_TASK:
        return step(rows)
    key_hash = F.xxhash64(*by)
    hot_hashes = hot_keys(rows.select(key_hash.alias("key")), "key")
    if not hot_hashes:
        return step(spread(rows, by, row_count))
    is_hot = key_hash.isin(hot_hashes)
    return step(spread(rows.filter(~is_hot), by, row_count)).unionByName(
        step(rows.filter(is_hot))
    )


def count_rows_per_group(
    rows: DataFrame, by: Sequence[str], name: str = "group_size"
) -> DataFrame:
    """Return the keys and row count of each group. The number of groups per task stays bounded as the input grows."""
    return apply_with_skew_handling(
        rows, by, lambda df: df.groupBy(*by).agg(F.count("*").alias(name))
    )


def find_oversized_groups(
    rows: DataFrame, by: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys and `group_size` of groups with more than `max_rows` rows, or None if there are none."""
    oversized = materialize(
        count_rows_per_group(rows, by).filter(F.col("group_size") > max_rows)
    )
    return None if oversized.isEmpty() else oversized


def hot_keys(rows: DataFrame, key: str) -> list:
    """Estimate a column's hot values from a sample. They only affect partitioning, never query results.

    Estimates are cached per session, and the same input is resampled only if its files have changed in size.
    """
    sample = rows.select(key).sample(fraction=PROBED_SHARE, seed=0)
    cache = _probe_cache.setdefault(rows.sparkSession, {})
    cache_key = (sample.semanticHash(), _estimate_size_bytes(rows))
    if (hot_values := cache.get(cache_key)) is None:
        # Bound the cache, since every streaming micro-batch adds a new entry.
        if len(cache) >= _REMEMBERED_PROBES:
            cache.clear()
        hot_values = cache[cache_key] = _frequent_values(sample, key)
    return hot_values


def _frequent_values(sample: DataFrame, key: str) -> list:
    top_counts = (
        sample.rollup(key)
        .count()
        .orderBy(F.desc("count"))
        .take(1 + round(1 / HOT_SHARE))
    )
    # The rollup's grand total, whose key is null, is always the largest count.
    sample_size = top_counts[0]["count"] if top_counts else 0
    threshold = max(HOT_SHARE * sample_size, HOT_ROWS * PROBED_SHARE)
    return [
        value for value, count in top_counts if value is not None and count >= threshold
    ]


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the size that `explain("cost")` shows lies within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(table) <= threshold


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where `rows` may be arbitrarily skewed but `table` has few rows per key.

    `table` is broadcast if it is small enough. Otherwise a quick sampling job finds hot keys to salt:
    their rows are salted by partition ID, and the matching rows of `table` are replicated for every salt.
    If `rows` is expensive to compute, pass a materialized DataFrame with similar keys as `like` to sample instead.
    If `row_count` is given, a shuffle join uses `spread` to get enough partitions for that many rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    hot_hashes = hot_keys(
        (rows if like is None else like).select(key_hash.alias("key")), "key"
    )
    num_partitions = ceil(row_count / ROWS_PER_TASK)

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        # The left side adopts the right's partitioning. Spark would push a semi join below a repartition of the left.
        return left.join(
            spread(right, join_keys, row_count) if num_partitions > 1 else right,
            join_keys,
            how,
        )

    if not hot_hashes:
        return join(rows, table, keys)
    num_salts = max(
        num_partitions, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salts_per_key = F.when(key_hash.isin(hot_hashes), num_salts).otherwise(1)
    # The partition ID separates even identical rows and, unlike a random salt, is stable across task retries.
    salted = rows.withColumn("_salt", F.spark_partition_id() % salts_per_key)
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return join(salted, replicated, [*keys, "_salt"]).drop("_salt")
