"""Fetch exchange rates from the API for dates not yet covered by a stored response."""

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.shape import conform_to_schema
from starloom.sources.catalog import RAW_COLUMNS
from starloom.sources.rate_feed import parse_responses

# The API's maximum date range per request, and the status recorded when no response is received.
MAX_WINDOW_DAYS = 365
NO_RESPONSE_STATUS = 0


def _explode_window_days(windows: DataFrame) -> DataFrame:
    days = F.explode(F.sequence("start_date", "end_date"))
    return windows.where("start_date <= end_date").select(
        F.upper("currency").alias("currency"), days.alias("day")
    )


def find_windows_to_fetch(
    periods: DataFrame, responses: DataFrame, window_days: int = MAX_WINDOW_DAYS
) -> DataFrame:
    """Return the request windows for dates in `periods` that `responses` do not cover yet.

    Both the periods and the result have `currency`, `start_date` and `end_date` columns. Each gap of
    consecutive missing days is split into inclusive windows of at most `window_days`. A response
    covers only the days before it was fetched, since later rates may not have been published yet.
    """
    covered_until = F.least("end_date", F.date_sub(F.to_date("fetched_at"), 1)).alias(
        "end_date"
    )
    covered = (
        parse_responses(responses)
        .where(F.isnull("failure"))
        .select("currency", "start_date", covered_until)
    )
    missing_days = _explode_window_days(periods).subtract(
        _explode_window_days(covered.distinct())
    )
    currency_window = Window.partitionBy("currency").orderBy("day")
    gaps = missing_days.withColumn(
        "run", F.date_sub("day", F.row_number().over(currency_window))
    )
    day_offset = F.datediff(
        "day", F.min("day").over(Window.partitionBy("currency", "run"))
    )
    windows = gaps.withColumn("window", F.floor(day_offset / window_days)).groupBy(
        "currency", "run", "window"
    )
    return windows.agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date")
    ).drop("run", "window")


def http_get(url: str, timeout_seconds: float = 30) -> tuple[int, str | None]:
    """Return the status and body of a GET request. Failures are returned, not raised, to be stored and retried."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None
    except OSError:
        return NO_RESPONSE_STATUS, None


def fetch_responses(
    windows: DataFrame,
    url_template: str,
    connections: int = 4,
    get: Callable[[str], tuple[int, str | None]] = http_get,
) -> DataFrame:
    """Fetch each window on the executors and return rows for the `rate_response` table.

    `url_template` takes `{currency}`, `{start_date}` and `{end_date}` placeholders. The requests are
    sent every time the result is evaluated, so materialize it before use.
    """

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [
                get(url_template.format(**window))
                for window in batch.to_dict("records")
            ]
            yield batch.join(pd.DataFrame(results, columns=["http_status", "body"]))

    requests = windows.select("currency", "start_date", "end_date").repartition(
        connections
    )
    responses = requests.mapInPandas(
        fetch_batches, f"{requests.schema.toDDL()}, http_status int, body string"
    )
    timestamped = responses.withColumn("fetched_at", F.localtimestamp())
    return conform_to_schema(
        timestamped.withColumn("response_id", _response_id()),
        RAW_COLUMNS["rate_response"],
    )


def _response_id() -> Column:
    return F.xxhash64("currency", "start_date", "end_date", "fetched_at")
