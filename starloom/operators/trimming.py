"""Iterative outlier removal (sigma clipping), so that an extreme outlier cannot mask a smaller one.

Equal values in a group are aggregated into one entry: the value in integer `units` of 0.0001, and its `count`.
The outlier test can need 80 digits of precision, so it uses Python's arbitrary-precision
integers, with the same rule for groups of every size.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import count
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.executors import distribute_library
from starloom.functions.money import from_fixed_point, to_fixed_point
from starloom.operators.shape import union_tables
from starloom.operators.skew import lookup, find_oversized_groups
from starloom.scratch import materialize

_UNITS_TYPE = "decimal(20,0)"
_ARROW_UNITS_TYPE = pa.decimal128(20)
# Each number is split into high and low digits so that sums of squares do not overflow a decimal.
_SPLIT_BASE = 10**10


def find_sigma_outliers(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    sigmas: int = 3,
    values_per_row: int = 10_000,
) -> DataFrame:
    """Return each group's outliers, with the 1-based round that removed them as `removed_in_round`.

    Each round removes every value more than `sigmas` sample standard deviations from the mean of the
    remaining values. Rounds repeat until nothing is removed. `value_col` has up to four decimal places.

    Equal values are counted first, which makes most groups small enough to collect and process in one row.
    A group with more than `values_per_row` distinct values stays distributed, at the cost of one job per round.
    """
    if sigmas < 1:
        raise ValueError(
            "sigmas must be at least 1, or a pass could remove a whole group"
        )
    distribute_library(rows.sparkSession)
    value_counts = rows.groupBy(*by, value_col).count()
    entries = materialize(
        value_counts.select(
            *by, to_fixed_point(value_col, _UNITS_TYPE).alias("units"), "count"
        )
    )
    oversized = find_oversized_groups(entries, by, values_per_row)
    if oversized is None:
        outliers = _trim_within_rows(entries, by, sigmas)
    else:
        small_group_outliers = _trim_within_rows(
            lookup(entries, oversized, by, "left_anti"), by, sigmas
        )
        outliers = union_tables(
            [
                small_group_outliers,
                *_trim_distributed(
                    lookup(entries, oversized, by, "left_semi"), by, sigmas
                ),
            ]
        )
    return outliers.select(
        *by, from_fixed_point("units").alias(value_col), "removed_in_round"
    )


def _compute_inlier_bounds(
    n: int, total: int, sum_squares: int, sigmas: int
) -> tuple[int, int]:
    """Return the lowest and highest integer within `sigmas` sample standard deviations of the mean of `n` values."""
    scaled_margin = isqrt(sigmas**2 * n * (n * sum_squares - total**2) // max(n - 1, 1))
    return -((scaled_margin - total) // n), (total + scaled_margin) // n


def _trim_outliers(sorted_entries: list[dict], sigmas: int) -> list[tuple[int, int]]:
    """Return one group's outliers as (units, round). They lie at the ends of the ascending input, so no rescan is needed."""
    remaining = deque((int(entry["units"]), entry["count"]) for entry in sorted_entries)
    n, total, sum_squares = (
        sum(units**power * frequency for units, frequency in remaining)
        for power in range(3)
    )
    outliers = []
    for round_number in count(1):
        lower_bound, upper_bound = _compute_inlier_bounds(n, total, sum_squares, sigmas)
        if lower_bound <= remaining[0][0] and remaining[-1][0] <= upper_bound:
            return outliers
        while remaining[0][0] < lower_bound or remaining[-1][0] > upper_bound:
            units, frequency = (
                remaining.popleft()
                if remaining[0][0] < lower_bound
                else remaining.pop()
            )
            n = n - frequency
            total = total - units * frequency
            sum_squares = sum_squares - units**2 * frequency
            outliers.append((units, round_number))


def _trim_within_rows(entries: DataFrame, by: Sequence[str], sigmas: int) -> DataFrame:
    @F.arrow_udf(f"array<struct<units: {_UNITS_TYPE}, removed_in_round: int>>")
    def find_outliers(groups: pa.Array) -> pa.Array:
        outlier_type = pa.struct(
            {"units": _ARROW_UNITS_TYPE, "removed_in_round": pa.int32()}
        )
        return pa.array(
            [_trim_outliers(group.as_py(), sigmas) for group in groups],
            pa.list_(outlier_type),
        )

    sorted_entries = F.sort_array(F.collect_list(F.struct("units", "count"))).alias(
        "entries"
    )
    groups = entries.groupBy(*by).agg(sorted_entries, F.sum("count").alias("n"))
    # In a group of n values, none can be more than sqrt(n - 1) standard deviations from the mean.
    groups = groups.filter((F.col("n") > sigmas**2 + 1) & (F.size("entries") > 1))
    return groups.select(*by, F.inline(find_outliers("entries")))


def _trim_distributed(
    entries: DataFrame, by: Sequence[str], sigmas: int
) -> Iterator[DataFrame]:
    @F.arrow_udf("array<decimal(38,0)>")
    def compute_bounds(groups: pa.Array) -> pa.Array:
        bounds = [
            _compute_inlier_bounds(
                n,
                total,
                (high_squares * _SPLIT_BASE + 2 * cross_terms) * _SPLIT_BASE
                + low_squares,
                sigmas,
            )
            for n, total, high_squares, cross_terms, low_squares in (
                map(int, sums) for sums in groups.to_pylist()
            )
        ]
        return pa.array(bounds, pa.list_(pa.decimal128(38)))

    high, low = (
        F.expr(f"cast(units {operator} {_SPLIT_BASE} AS decimal(10,0))")
        for operator in ("div", "%")
    )
    terms = F.lit(1), F.col("units"), high * high, high * low, low * low
    sums = F.array(*(F.sum(term * F.col("count")) for term in terms))
    for round_number in count(1):
        group_bounds = (
            entries.groupBy(*by)
            .agg(sums.alias("sums"))
            .select(*by, compute_bounds("sums").alias("kept"))
        )
        with_bounds = lookup(entries, materialize(group_bounds), by)
        flagged = materialize(
            with_bounds.withColumn("kept", F.expr("units BETWEEN kept[0] AND kept[1]"))
        )
        outliers = flagged.filter("NOT kept")
        if outliers.isEmpty():
            return
        yield outliers.select(
            *by, "units", F.lit(round_number).alias("removed_in_round")
        )
        entries = flagged.filter("kept").drop("kept")
