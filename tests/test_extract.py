import csv
import io
import urllib.error
from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.plans import sql
from starloom.sources import rate_requests
from starloom.sources.catalog import load_raw_tables
from tests.samples import (
    EDGE_CASE_TABLES,
    CLEAN_TABLES,
    make_df,
    make_raw_df,
    make_response,
)
from tests.support import assert_rows_equal

PERIODS_SCHEMA = "currency string, start_date date, end_date date"


def test_money_typed_discount_is_accepted_unless_it_overflows(
    spark, warehouse, clean_dir
):
    def round_trip(discount: str):
        as_money = F.lit(discount).cast("decimal(19,4)")
        order_lines = load_raw_tables(spark, clean_dir)[
            "sales_order_detail"
        ].withColumn("unit_price_discount", as_money)
        warehouse.replace("extract.sales_order_detail", order_lines)
        return (
            load_raw_tables(spark, warehouse.root)["sales_order_detail"]
            .first()
            .unit_price_discount
        )

    assert round_trip("0.25") == 0.25
    with pytest.raises(PySparkException, match="unit_price_discount does not fit"):
        round_trip("1000000")


def test_fetch_windows_include_period_end_date(spark):
    periods = make_df(
        spark,
        PERIODS_SCHEMA,
        [("usd", "2011-01-01", "2012-01-01"), ("EUR", "2012-12-30", "2014-01-02")],
    )
    responses = [
        make_response(1, None, "eur", http_status=404),
        make_response(2, "{", start_date="2011-01-01"),
    ]
    windows = rate_requests.find_windows_to_fetch(
        periods, make_raw_df(spark, "rate_response", responses)
    )
    expected = [
        ("USD", date(2011, 1, 1), date(2011, 12, 31)),
        ("USD", date(2012, 1, 1), date(2012, 1, 1)),
        ("EUR", date(2012, 12, 30), date(2012, 12, 31)),
        ("EUR", date(2014, 1, 1), date(2014, 1, 2)),
    ]
    assert_rows_equal(windows, expected)


def test_response_covers_only_dates_before_fetch_date(spark):
    periods = make_df(spark, PERIODS_SCHEMA, [("USD", "2013-01-01", "2013-12-31")])
    responses = make_raw_df(
        spark,
        "rate_response",
        [make_response(1, '{"rates": []}', fetched_at="2013-01-03 08:00")],
    )
    assert_rows_equal(
        rate_requests.find_windows_to_fetch(periods, responses),
        [("USD", date(2013, 1, 3), date(2013, 12, 31))],
    )


def test_http_get_returns_status_for_http_errors_and_timeouts(monkeypatch):
    url = "http://rates.invalid/"
    response = io.BytesIO(b"{}")
    response.status = 200
    outcomes = [
        response,
        urllib.error.HTTPError(url, 404, "none", None, None),
        TimeoutError(),
    ]
    monkeypatch.setattr("urllib.request.urlopen", Mock(side_effect=outcomes))
    assert [rate_requests.http_get(url) for _ in outcomes] == [
        (200, "{}"),
        (404, None),
        (0, None),
    ]
