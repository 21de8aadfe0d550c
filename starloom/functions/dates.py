"""Calendar attributes of a date, independent of the session locale and time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, as_column

# English names, in calendar order.
MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def day_or_today(day: date | None) -> Column:
    return F.current_date() if day is None else F.lit(day)


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a YYYYMMDD integer key to a date."""
    key = as_column(key)
    return F.make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def half_year(day: ColumnOrName) -> Column:
    return F.ceil(F.quarter(day) / 2).cast("int")


def quarter_label(day: ColumnOrName) -> Column:
    """Return a quarter label such as 'Q1 2012'."""
    return F.concat(F.lit("Q"), F.quarter(day), F.lit(" "), F.year(day))


def month_start(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def month_name(day: ColumnOrName) -> Column:
    return F.element_at(F.lit(MONTH_NAMES), F.month(day))


def month_abbreviation(day: ColumnOrName) -> Column:
    return F.substring(month_name(day), 1, 3)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday number (Monday = 1, Sunday = 7)."""
    return F.weekday(day) + 1


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def day_name(day: ColumnOrName) -> Column:
    return F.element_at(F.lit(DAY_NAMES), iso_weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    return F.weekday(day) >= 5


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of month boundaries from `start` to `end`, e.g. 1 for 31 January to 1 February."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
