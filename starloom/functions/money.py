"""Exact decimal arithmetic for monetary values. Casting to a smaller scale rounds half away from zero.

Spark reduces a product's scale when its precision would exceed 38 digits, and the resulting double
rounding can be off by one in the last place. Operands are cast to narrower types to avoid this.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, as_column

MONEY = "decimal(19,4)"
AMOUNT = "decimal(18,4)"
TOTAL = "decimal(28,4)"
RATE = "decimal(10,4)"
PUBLISHED_RATE = "decimal(12,6)"

# Smallest increment that money columns can represent.
FIXED_POINT_UNIT = Decimal("0.0001")

# Direction of change relative to the previously published rate.
INCREASE, DECREASE, STABLE, UNKNOWN = RATE_DIRECTIONS = (
    "INCREASE",
    "DECREASE",
    "STABLE",
    "UNKNOWN",
)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, using a tinyint literal to preserve the input type."""
    return F.coalesce(value, F.expr("tinyint(0)"))


def to_fixed_point(amount: ColumnOrName, result_type: str = "bigint") -> Column:
    """Convert an amount to integer units of 0.0001 for exact arithmetic."""
    return (as_column(amount) * int(1 / FIXED_POINT_UNIT)).cast(result_type)


def from_fixed_point(units: ColumnOrName) -> Column:
    return (as_column(units) * FIXED_POINT_UNIT).cast(MONEY)


def line_amount(
    quantity: ColumnOrName, price: ColumnOrName, discount: ColumnOrName
) -> Column:
    """Return `quantity * price * (1 - discount)` to four decimal places, treating nulls as 0."""
    quantity = as_column(quantity)
    price = as_column(price)
    discount = as_column(discount)
    discounted = (price * (quantity * (1 - discount)).cast(AMOUNT)).cast(TOTAL)
    # Most lines have no discount, so skip the extra multiplication and rounding for them.
    return null_to_zero(
        F.when(discount != 0, discounted).otherwise((price * quantity).cast(TOTAL))
    )


def apply_rate(
    amount: ColumnOrName, rate: ColumnOrName, result_type: str = TOTAL
) -> Column:
    """Multiply an amount by an exchange or commission rate with four decimal places. A null rate returns 0."""
    return null_to_zero(
        (as_column(amount).cast("decimal(27,4)") * as_column(rate)).cast(result_type)
    )


def sum_amounts(amount: ColumnOrName) -> Column:
    """Return the aggregate sum of amounts, or 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return F.when(as_column(denominator) > 0, safe_divide(numerator, denominator))


def rate_direction(rate: ColumnOrName, previous_rate: ColumnOrName) -> Column:
    """Classify a rate change as INCREASE, DECREASE or STABLE, or UNKNOWN if either rate is null."""
    delta = as_column(rate) - as_column(previous_rate)
    return (
        F.when(delta.isNull(), UNKNOWN)
        .when(delta > 0, INCREASE)
        .when(delta < 0, DECREASE)
        .otherwise(STABLE)
    )
