"""Exchange rates in PLN: published rates and forward-filled daily rates."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName
from starloom.functions.money import RATE, rate_direction
from starloom.functions.text import equals_code
from starloom.operators.series import forward_fill, as_of_join
from starloom.warehouse import Table

SALES_CURRENCY = "USD"


@dataclass(frozen=True)
class Pricing:
    """The currency that sales are priced in, and whether its code is matched case-insensitively.

    These settings are stored with every sales fact table, so appends and restatements use the same rates.
    """

    currency: str = SALES_CURRENCY
    ignore_case: bool = False

    @classmethod
    def of(cls, fact: Table, requested: "Pricing | None" = None) -> "Pricing":
        """What `fact` was written with, or for a new one what is `wanted`. To want another is an error."""
        if "pricing" not in (progress := fact.progress()):
            return requested or cls()
        stored = cls(**progress["pricing"])
        if requested not in (None, stored):
            raise ValueError(
                f"{fact.name} was written with {stored}, so it cannot take rows with {requested}"
            )
        return stored

    @property
    def progress(self) -> dict:
        return {"pricing": asdict(self)}


def deduplicate_rates(rates: DataFrame) -> DataFrame:
    """Deduplicate rates by currency and date, keeping the highest rate."""
    return rates.groupBy("currency", "rate_date").agg(F.max("rate").alias("rate"))


def compute_rate_changes(rates: DataFrame) -> DataFrame:
    """Return each published rate with the previous date and rate, change direction and last effective date."""
    window = Window.partitionBy("currency").orderBy("rate_date")
    window_columns = {
        "previous_date": F.lag("rate_date").over(window),
        "previous_rate": F.lag("rate").over(window),
        "valid_until": F.date_sub(F.lead("rate_date").over(window), 1),
    }
    rate_history = deduplicate_rates(rates).withColumns(window_columns)
    return rate_history.withColumn(
        "rate_change_direction", rate_direction("rate", "previous_rate")
    )


def get_sales_currency_rates(rates: DataFrame, pricing: Pricing) -> DataFrame:
    """Filter rates to the sales currency, normalizing its code if needed so they form a single series."""
    filtered = rates.filter(
        equals_code("currency", pricing.currency, pricing.ignore_case)
    )
    return (
        filtered.withColumn("currency", F.upper(F.rtrim("currency")))
        if pricing.ignore_case
        else filtered
    )


def daily_rates(rates: DataFrame, pricing: Pricing) -> DataFrame:
    """Forward-fill the sales currency's rate and change direction daily, from its first to its last publication.

    The direction is computed before rounding, so it still reflects changes beyond the fourth decimal place.
    """
    published = compute_rate_changes(get_sales_currency_rates(rates, pricing)).select(
        "currency",
        F.col("rate_date").alias("date_day"),
        F.col("rate").cast(RATE).alias("usd_pln_rate"),
        "rate_change_direction",
    )
    return forward_fill(published, ["currency"], "date_day").drop("currency")


def with_exchange_rate(
    df: DataFrame, date_column: ColumnOrName, rates_by_day: DataFrame
) -> DataFrame:
    """As-of join the output of `daily_rates` on `date_column`. Rows before the first publication get nulls."""
    return as_of_join(df, date_column, rates_by_day, "date_day")


def rates_on_sales_days(
    stg_date: DataFrame, rates: DataFrame, pricing: Pricing
) -> DataFrame:
    """Return the rate and change direction for each day in the sales date range, including weekends and holidays."""
    return with_exchange_rate(stg_date, "date_day", daily_rates(rates, pricing))
