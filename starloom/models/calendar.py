"""The sales date spine and the date dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import dates
from starloom.operators.series import date_spine

# Accounting close date. Jobs use it as the default `as_of`, so reruns are reproducible.
CLOSING_DAY = date(2014, 7, 1)
# Snapshot date of the later extracts.
LATER_EXTRACT_DAY = date(2014, 11, 1)
# Years before this date are closed. Predictive models are trained on them and tested on the rest.
OPEN_YEAR_START = date(CLOSING_DAY.year, 1, 1)


def sales_days(stg_sales_order: DataFrame) -> DataFrame:
    """Build a date spine from the first to the last shipped sale, including days without orders."""
    return date_spine(stg_sales_order, "order_date")


def date_dimension(stg_date: DataFrame) -> DataFrame:
    """Build the date dimension. Weeks are ISO weeks, but `year` is the calendar year."""
    day = F.col("date_day")
    attributes = {
        "date_key": dates.date_key(day),
        "full_date": day,
        "year": F.year(day),
        "half_year": dates.half_year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "month_name": dates.month_name(day),
        "month_short": dates.month_abbreviation(day),
        "day_of_month": F.dayofmonth(day),
        "day_name": dates.day_name(day),
        "day_of_week": dates.iso_weekday(day),
        "day_of_year": F.dayofyear(day),
        "week_of_year": F.weekofyear(day),
        "quarter_label": dates.quarter_label(day),
        "is_weekend": dates.is_weekend(day),
    }
    return stg_date.withColumns(attributes).select(*attributes)
