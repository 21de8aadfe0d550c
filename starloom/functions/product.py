"""Product attributes: metric units, display labels, pricing and lifecycle."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, as_column
from starloom.functions.dates import month_diff
from starloom.functions.money import null_to_zero
from starloom.functions.text import NOT_AVAILABLE, normalize_code

# Unit conversion factors.
CM_PER_INCH = Decimal("2.54")
KG_PER_POUND = Decimal("0.453592")

# Labels for the product catalogue's single-letter codes, keyed by column.
CODE_LABELS = {
    "product_line": {"R": "Road", "M": "Mountain", "T": "Touring", "S": "Standard"},
    "class": {"L": "Low", "M": "Medium", "H": "High"},
    "style": {"W": "Women", "M": "Men", "U": "Universal"},
}

# Price tiers in ascending order, with exclusive upper bounds on list price for all but the last.
PRICE_TIERS = ("LOW", "MEDIUM", "HIGH", "VERY HIGH")
PRICE_TIER_LIMITS = (100, 300, 500)

ACTIVE, INACTIVE = LIFECYCLE_STATES = ("ACTIVE", "INACTIVE")


def metric_size(size: ColumnOrName, unit: ColumnOrName, strict: bool = False) -> Column:
    """Return the size as a string, converting inches to centimetres (e.g. '50' to '127').

    A non-numeric size in inches returns null, or fails the job if `strict` is set.
    """
    trimmed_size = F.trim(size)
    centimetres = F.round(trimmed_size.try_cast("decimal(34,14)") * CM_PER_INCH, 2)
    converted = F.regexp_replace(centimetres.cast("string"), r"\.?0+$", "")
    if strict:
        converted = F.coalesce(
            converted,
            F.raise_error(F.concat(F.lit("inch size is not a number: "), trimmed_size)),
        )
    normalized_size = F.when(normalize_code(unit) == "IN", converted).otherwise(
        trimmed_size
    )
    return F.when(trimmed_size != "", normalized_size).otherwise(NOT_AVAILABLE)


def metric_size_unit(unit: ColumnOrName) -> Column:
    code = normalize_code(unit)
    return F.when(code == "IN", "CM").when(code != "", code).otherwise(NOT_AVAILABLE)


def metric_weight(weight: ColumnOrName, unit: ColumnOrName) -> Column:
    """Convert pounds to kilograms. Weights in other units are not converted."""
    factor = F.when(normalize_code(unit) == "LB", KG_PER_POUND).otherwise(1)
    return F.round(null_to_zero(weight) * factor, 4)


def metric_weight_unit(unit: ColumnOrName) -> Column:
    """Return 'KG' for any non-blank unit. The raw code report lists the units that this mislabels."""
    return F.when(F.trim(unit) != "", "KG").otherwise(NOT_AVAILABLE)


def unit_profit(price: ColumnOrName, cost: ColumnOrName) -> Column:
    """Return price minus cost without rounding, treating nulls as 0."""
    return null_to_zero(price) - null_to_zero(cost)


def margin_percent(price: ColumnOrName, cost: ColumnOrName) -> Column:
    """Return profit as an unrounded percentage of price, or 0 if the price is not positive."""
    return null_to_zero(
        F.when(
            as_column(price) > 0, F.try_divide(unit_profit(price, cost) * 100, price)
        )
    )


def price_tier(price: ColumnOrName) -> Column:
    """Return the tier for a list price, or 'N/A' if the price is 0 or null (not for sale)."""
    tier = F.when(null_to_zero(price) == 0, NOT_AVAILABLE)
    for label, upper_bound in zip(PRICE_TIERS, PRICE_TIER_LIMITS):
        tier = tier.when(as_column(price) < upper_bound, label)
    return tier.otherwise(PRICE_TIERS[-1])


def lifecycle(sell_end_date: ColumnOrName, discontinued_date: ColumnOrName) -> Column:
    """Return INACTIVE if either date is set, otherwise ACTIVE."""
    return F.nvl2(
        F.coalesce(sell_end_date, discontinued_date), F.lit(INACTIVE), F.lit(ACTIVE)
    )


def months_on_offer(
    price: ColumnOrName, start: ColumnOrName, end: ColumnOrName, as_of: Column
) -> Column:
    """Count month boundaries from `start` to `end` (`as_of` if null). Return 0 if the product is not for sale."""
    return F.when(
        null_to_zero(price) != 0, month_diff(start, F.coalesce(end, as_of))
    ).otherwise(0)
