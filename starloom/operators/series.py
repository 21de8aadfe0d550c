"""Time series operators: date spines, gap filling, as-of joins and SCD Type 2 history.

Inputs have at most one row per series and day. The date range therefore bounds the size of every
window here, regardless of how many source rows a hot key had before aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, as_column
from starloom.functions.money import null_to_zero
from starloom.operators.shape import union_tables


def _explode_date_range(
    start_date: ColumnOrName, end_date: ColumnOrName, step: str
) -> Column:
    return F.explode(F.sequence(start_date, end_date, F.expr(f"INTERVAL 1 {step}")))


def _aggregate_date_bounds(rows: DataFrame, date_col: str) -> DataFrame:
    return rows.agg(
        F.struct(F.min(date_col).alias("first"), F.max(date_col).alias("last")).alias(
            "span"
        )
    )


def get_date_bounds(rows: DataFrame, date_col: str) -> Column:
    """Return a table's `first` and `last` date as a scalar subquery. Both are null if the table is empty."""
    return _aggregate_date_bounds(rows, date_col).scalar()


def date_spine(rows: DataFrame, date_col: str) -> DataFrame:
    """Return one `date_day` row for every day from a table's first date to its last."""
    return _aggregate_date_bounds(rows, date_col).select(
        _explode_date_range("span.first", "span.last", "day").alias("date_day")
    )


def fill_gaps(
    totals: DataFrame,
    by: Sequence[str],
    date_col: str,
    date_bounds: Column,
    step: str = "day",
) -> DataFrame:
    """Give each series a row for every day or month within `date_bounds`, filling the measures of new rows with 0."""
    spine = totals.select(*by).distinct().withColumn("_span", date_bounds)
    spine = spine.select(
        *by, _explode_date_range("_span.first", "_span.last", step).alias(date_col)
    )
    measures = [
        (name, dtype) for name, dtype in totals.dtypes if name not in (*by, date_col)
    ]
    return (
        union_tables([totals, spine])
        .groupBy(*by, date_col)
        .agg(
            *(
                null_to_zero(F.sum(name)).cast(dtype).alias(name)
                for name, dtype in measures
            )
        )
    )


def forward_fill(
    observations: DataFrame,
    by: Sequence[str],
    date_col: str,
    date_bounds: Column | None = None,
    step: str = "day",
    pad_start: bool = False,
) -> DataFrame:
    """Forward-fill each observation for every day or month until the next one in its series.

    Entire rows are carried forward, so a null in the latest observation stays null. With `date_bounds`, only
    dates in that range are returned: earlier observations fill into it, and the last one fills to its
    end. `pad_start` adds null rows from the start of the range to a series' first observation.
    """
    if pad_start:
        observations = union_tables([observations, observations.select(*by).distinct()])
    day_before_next = F.date_sub(
        F.lead(date_col).over(Window.partitionBy(*by).orderBy(date_col)), 1
    )
    if date_bounds is None:
        periods = observations.withColumns(
            {"_from": F.col(date_col), "_to": F.coalesce(day_before_next, date_col)}
        )
    else:
        periods = observations.withColumn("_span", date_bounds).filter(
            F.isnotnull("_span.last")
        )
        periods = periods.withColumns(
            {
                "_from": F.greatest(date_col, "_span.first"),
                "_to": F.least(day_before_next, "_span.last"),
            }
        )
    filled = periods.filter("_from <= _to").withColumn(
        date_col, _explode_date_range("_from", "_to", step)
    )
    return filled.select(observations.columns)


def as_of_join(
    rows: DataFrame, as_of_date: ColumnOrName, daily_series: DataFrame, date_col: str
) -> DataFrame:
    """Join each row to the values of a gap-free daily series as of the row's date.

    Dates after the end of the series get its last values, and dates before its start get nulls.
    The series has one row per calendar day, or 36,525 per century regardless of the size of `rows`,
    so it is broadcast to avoid shuffling `rows`.
    """
    as_of_date = as_column(as_of_date)
    max_date = daily_series.agg(F.max(date_col)).scalar()
    keyed = rows.withColumn(
        "_as_of", F.when(as_of_date.isNotNull(), F.least(as_of_date, max_date))
    )
    return keyed.join(
        F.broadcast(daily_series.withColumnRenamed(date_col, "_as_of")),
        "_as_of",
        "left",
    ).drop("_as_of")


def build_scd2_history(
    observations: DataFrame,
    by: Sequence[str],
    date_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period in which a series' `tracked_cols` are unchanged.

    Each row has a `version`, starting at 1, and is valid from `valid_from` to `valid_until` inclusive.
    The current version has a null `valid_until`.
    """
    window = Window.partitionBy(*by).orderBy(date_col)
    state = F.struct(*tracked_cols)
    changes = observations.withColumn(
        "_repeats", state.eqNullSafe(F.lag(state).over(window))
    ).filter("NOT _repeats")
    return changes.select(
        *by,
        F.row_number().over(window).alias("version"),
        *tracked_cols,
        F.col(date_col).alias("valid_from"),
        F.date_sub(F.lead(date_col).over(window), 1).alias("valid_until"),
    )
