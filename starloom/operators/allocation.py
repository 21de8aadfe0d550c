"""Pro rata allocation of group-level amounts to rows, with shares that sum exactly to the total."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import from_fixed_point, to_fixed_point
from starloom.operators.ranking import running_totals, window_totals


def allocate(
    df: DataFrame,
    group_col: str,
    order_col: str,
    weight: Column,
    amounts: Mapping[str, str],
    small_groups: bool = False,
) -> DataFrame:
    """Replace group-level amounts, repeated on every row, with each row's pro rata share.

    `amounts` maps output columns to source columns. Weights must be non-negative and may sum to at
    most 9e14 per group; if all are 0, the amount is split equally. Each share is the difference
    between consecutive truncated cumulative shares, ordered by `order_col`, so its rounding error
    is below 0.0001 and there is no remainder.

    Each group is distributed across tasks unless the caller guarantees `small_groups`.
    """
    measures = {"weight": to_fixed_point(weight), "rows": F.lit(1)}
    with_totals = (window_totals if small_groups else running_totals)(
        df, [group_col], [order_col], measures
    )

    def choose_basis(weighted: Column, equal: Column) -> Column:
        return F.when(F.col("weight_total") > 0, weighted).otherwise(equal)

    with_basis = with_totals.withColumns(
        {
            "_own": choose_basis(measures["weight"], measures["rows"]),
            "_before": choose_basis(F.col("weight_before"), F.col("rows_before")),
            "_total": choose_basis(F.col("weight_total"), F.col("rows_total")),
            **{amount: to_fixed_point(amount) for amount in amounts.values()},
        }
    )
    shares = {
        name: from_fixed_point(
            _prorate(amount, "(_before + _own)") - _prorate(amount, "_before")
        )
        for name, amount in amounts.items()
    }
    return (
        with_basis.withColumns(shares)
        .select(*df.columns, *shares)
        .drop(*amounts.values())
    )


def _prorate(amount: str, weight: str) -> Column:
    """Compute `amount * weight / _total`, truncated. Decimals are slow, so use them only if a long would overflow."""
    fits_long = f"abs(double({amount}) * {weight}) < 9e18"
    return F.expr(
        f"if({fits_long}, {amount} * {weight} div _total, cast({amount} AS decimal(19,0)) * {weight} div _total)"
    )
