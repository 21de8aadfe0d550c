"""Key-based merges into a stored table. Only the affected partitions are read and written.

The table's partition must be derived from the key, so that a key never moves between partitions, and
the `changes` of an upsert must be unique by key. Key comparison is null-safe.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ranking import top_n_per_group
from starloom.operators.shape import conform_to_schema
from starloom.operators.sieve import split_by_candidate_keys
from starloom.operators.skew import fits_broadcast, hot_keys, lookup, spread
from starloom.warehouse import Table

# A much longer predicate makes the scan's generated code too large for the JVM to compile, and many times slower per row.
MAX_KEY_RANGES = 12
_MAX_BUCKETS = 4096


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Lineage is preserved, so partitions on a lost executor can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `other_df`, using a null-safe anti join."""
    other_keys = other_df.select(*(F.col(key).alias(f"_taken_{key}") for key in keys))
    return rows.join(
        other_keys,
        [F.col(key).eqNullSafe(F.col(f"_taken_{key}")) for key in keys],
        "left_anti",
    )


def compute_key_ranges(batch: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return up to `MAX_KEY_RANGES` ranges that cover every value of an integer column, split at its widest gaps."""
    for shift in range(10, 64, 6):
        buckets = (
            batch.filter(F.isnotnull(key))
            .groupBy(F.shiftright(key, shift))
            .agg(F.min(key), F.max(key))
        )
        bounds = sorted(
            (min_key, max_key) for _, min_key, max_key in buckets.take(_MAX_BUCKETS + 1)
        )
        if len(bounds) <= _MAX_BUCKETS:
            break
    split_points = nlargest(
        MAX_KEY_RANGES - 1,
        range(1, len(bounds)),
        key=lambda i: bounds[i][0] - bounds[i - 1][1],
    )
    return [
        (bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise(sorted({0, *split_points, len(bounds)}))
    ]


def prune_by_key_ranges(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table to the rows whose join key may be in the batch.

    IDs increase over time, so stored files are clustered by key. The scan therefore skips files outside
    the batch's key ranges, and an isolated old key adds one more range. If the batch's keys are small
    enough to broadcast, a semi join also drops the remaining unmatched rows.
    """
    pruned = rows.filter(
        " OR ".join(
            f"`{key}` BETWEEN {a} AND {b}" for a, b in compute_key_ranges(batch, key)
        )
        or "false"
    )
    keys = batch.select(key)
    return (
        pruned.join(F.broadcast(keys), key, "left_semi").select(rows.columns)
        if fits_broadcast(keys)
        else pruned
    )


def filter_by_batch_keys(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose key is in the batch. Few unmatched rows are shuffled at any batch size."""
    pruned = prune_by_key_ranges(rows, batch, key)
    keys = batch.select(key)
    if fits_broadcast(keys):
        return pruned
    candidates, _ = split_by_candidate_keys(pruned, keys, key)
    return lookup(candidates, keys, key, "left_semi").select(rows.columns)


def insert_missing(
    table: Table, rows: DataFrame, key: str, progress: Mapping | None = None
) -> None:
    """Append one row for each new key. Keys must be non-null, and rows that share a key must be exact duplicates."""
    with cached(rows.select(key)) as keys:
        existing = prune_by_key_ranges(table.read(table.partitions_of(keys)), keys, key)
        # Deduplicating before the shuffle would hold a whole file in memory, so only do it for hot keys.
        if hot_values := hot_keys(keys, key):
            is_hot = F.col(key).isin(hot_values).eqNullSafe(True)
            rows = rows.filter(~is_hot).unionByName(
                rows.filter(is_hot).dropDuplicates([key])
            )
        # Deduplication and the join share a single sort.
        deduplicated = top_n_per_group(
            spread(rows, [key], keys.count() + existing.count()),
            [key],
            [key],
            1,
            "_copy",
        )
        table.append(
            deduplicated.drop("_copy").join(existing, key, "left_anti"), progress
        )


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    progress: Mapping | None = None,
) -> None:
    """Insert rows with new keys and replace rows with existing keys."""
    with cached(changes):
        partitions = table.partitions_of(changes)
        unchanged = _anti_join(table.read(partitions), changes, keys)
        table.replace_partitions(
            table.gathered(unchanged.unionByName(changes)), partitions, progress
        )


def delete_and_insert(
    table: Table,
    deletes: DataFrame,
    inserts: DataFrame,
    key: str,
    progress: Mapping | None = None,
) -> None:
    """Delete the existing rows in `deletes` by key and add `inserts`. Here a key may move between partitions.

    Only partitions with deletes are rewritten, and few of their rows are shuffled; the others just get a new file.
    """
    partitions = table.partitions_of(deletes)
    existing = table.read(partitions)
    delete_keys = deletes.select(key).distinct()
    if fits_broadcast(delete_keys):
        retained = lookup(existing, delete_keys, key, "left_anti")
    else:
        candidates, unmatched = split_by_candidate_keys(existing, deletes, key)
        retained = unmatched.unionByName(
            table.gathered(lookup(candidates, delete_keys, key, "left_anti"))
        )
    table.replace_partitions(
        retained.unionByName(table.gathered(inserts)), partitions, progress
    )


def merge_aggregates(
    table: Table,
    changes: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    progress: Mapping | None = None,
    cache: bool = True,
) -> None:
    """Merge incremental changes into stored aggregates.

    `combine` receives the union of the affected partitions' existing rows and the changes, and returns
    one row per key. This is not idempotent: reapplying changes double-counts them, so record what has been
    applied in `progress`. The changes are read twice; `cache` is unnecessary if they are already materialized.
    """
    with cached(changes) if cache else nullcontext():
        partitions = table.partitions_of(changes)
        unioned = table.read(partitions).unionByName(changes, allowMissingColumns=True)
        table.replace_partitions(
            table.gathered(conform_to_schema(combine(unioned), table.columns())),
            partitions,
            progress,
        )
