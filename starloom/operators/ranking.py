"""Ranks and running totals that never shuffle a whole table or group into one task.

A plain window sorts each group in a single task. Here the rows are instead range-partitioned into
slices of similar size, each slice is processed independently, and the totals of the preceding
slices are added as offsets. The slices are materialized so that they are stable across task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName
from starloom.functions.money import null_to_zero
from starloom.scratch import materialize

# `monotonically_increasing_id` stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to 1,000 Spark applies the limit in every task before the shuffle, so a hot
    group shuffles at most `n` rows per task.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def latest_per_key(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per group, keeping the entire row with the highest `order_by` values."""
    return top_n_per_group(
        rows, by, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def _range_partition(
    rows: DataFrame, order_by: Sequence[ColumnOrName], slices: int | None
) -> DataFrame:
    partitioned = (
        rows.repartitionByRange(slices, *order_by)
        if slices
        else rows.repartitionByRange(*order_by)
    )
    return partitioned.withColumn("_slice", F.spark_partition_id())


def with_row_index(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    index_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add a global zero-based row index in the given order, using a single shuffle."""
    ordered = _range_partition(rows, order_by, slices).sortWithinPartitions(*order_by)
    indexed = materialize(
        ordered.withColumn(
            "_position", F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )
    # One row per slice, so the sizes of the window and the broadcast are bounded by the number of tasks.
    offset = null_to_zero(
        F.sum("count").over(
            Window.orderBy("_slice").rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
    )
    offsets = (
        indexed.groupBy("_slice").count().select("_slice", offset.alias("_offset"))
    )
    return indexed.join(F.broadcast(offsets), "_slice").select(
        *rows.columns, F.expr("_offset + _position").alias(index_col)
    )


def window_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add the same columns as `running_totals` using a plain window. Use only for groups known to be small."""
    window = Window.partitionBy(*by).orderBy(*order_by)
    frames = {
        "before": _PRECEDING_ROWS_FRAME,
        "total": (Window.unboundedPreceding, Window.unboundedFollowing),
    }
    return rows.withColumns(
        {
            f"{name}_{suffix}": null_to_zero(
                F.sum(value).over(window.rowsBetween(*frame))
            )
            for name, value in sums.items()
            for suffix, frame in frames.items()
        }
    )


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    slices: int | None = None,
) -> DataFrame:
    """For each sum, add `<name>_before` over the group's preceding rows and `<name>_total` over the whole group.

    `order_by` must have no ties. Groups may be of any size; if `by` is empty, the whole table is one group.
    """
    group_key = F.struct(*by) if by else F.lit(0)
    partitioned = materialize(
        _range_partition(rows, [*by, *order_by], slices).withColumn("_group", group_key)
    )
    subtotals = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    subtotal_cols = {f"_{name}": F.col(name) for name in sums}
    offsets = window_totals(
        subtotals, ["_group"], ["_slice"], {**subtotal_cols, "_slices": F.lit(1)}
    )
    # Only the first and last group of a slice can cross its boundaries, so this is at most two rows per slice.
    boundary_offsets = offsets.filter("_slices_total > 1").drop(*sums)
    local_totals = window_totals(partitioned, ["_group", "_slice"], order_by, sums)
    return local_totals.join(
        F.broadcast(boundary_offsets), ["_group", "_slice"], "left"
    ).select(
        *rows.columns,
        *(
            (F.col(f"{name}_before") + null_to_zero(f"_{name}_before")).alias(
                f"{name}_before"
            )
            for name in sums
        ),
        *(
            F.coalesce(f"_{name}_total", f"{name}_total").alias(f"{name}_total")
            for name in sums
        ),
    )


def rank_descending(
    rows: DataFrame, by: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank rows within their group, highest value first. Ties share a rank; a null key or value gets a null rank."""
    keys = [*by, value_col]
    frequencies = rows.dropna(subset=keys).groupBy(*keys).count()
    cumulative_counts = running_totals(
        frequencies, by, [F.desc(value_col)], {"rows": F.col("count")}
    )
    ranks = cumulative_counts.select(*keys, (F.col("rows_before") + 1).alias(rank_col))
    return rows.join(ranks, keys, "left").select(*rows.columns, rank_col)


def with_quantile_scores(
    rows: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Score each measure from 1 to `levels` by the exact fraction of rows with a strictly lower value.

    Equal values get equal scores. Only the threshold for each score is computed; the rows are
    then compared with those thresholds, without being sorted or joined.
    """
    values = rows.withColumns(measures).unpivot([], list(measures), "measure", "value")
    frequencies = values.groupBy("measure", "value").count()
    ranked = running_totals(
        frequencies, ["measure"], ["value"], {"rows": F.col("count")}
    )
    score = F.expr(f"1 + {levels} * rows_before div rows_total")
    thresholds = ranked.groupBy("measure", score.cast("int").alias("score")).agg(
        F.min("value").alias("lowest")
    )
    threshold_array = thresholds.agg(
        F.collect_list(F.struct("measure", "score", "lowest"))
    ).scalar()

    def compute_score(name: str) -> Column:
        thresholds_met = F.filter(
            "_steps", lambda x: (x["measure"] == name) & (x["lowest"] <= measures[name])
        )
        return F.array_max(thresholds_met["score"])

    scored = rows.withColumn("_steps", threshold_array).withColumns(
        {name: compute_score(name) for name in measures}
    )
    return scored.drop("_steps")
