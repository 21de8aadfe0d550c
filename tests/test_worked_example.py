"""Test reports and audits on three days of synthetic sales against hand-calculated expected values.

Thursday 31 January has one salesperson-assisted order of 380 USD, at 3 PLN per USD. Saturday 2 February has two
online orders, at 2.50 PLN per USD: one of 100 USD from an unknown territory, and one of 20 USD with a duplicate line.
"""

from datetime import date
from decimal import Decimal

import pytest

from starloom.quality import raw, timeliness
from starloom.reports import currency, orders, sales
from tests.samples import (
    CLEAN_TABLES,
    make_order_line,
    order,
    make_product,
    rate,
    make_raw_records,
    write_tables,
)
from tests.support import assert_rows_equal

JAN = date(2013, 1, 1)
FEB = date(2013, 2, 1)
FEB_END = date(2013, 2, 28)
THU = date(2013, 1, 31)
FRI = date(2013, 2, 1)
SAT = date(2013, 2, 2)
PUBLISHED = date(2013, 1, 25)
LOW_RATE = Decimal("2.5")

TABLES = CLEAN_TABLES | {
    "product": [
        make_product(1, product_subcategory_id=1),
        make_product(
            2,
            product_subcategory_id=1,
            list_price=350,
            standard_cost=100,
            sell_end_date=THU,
        ),
        make_product(3, product_line="X", product_number="P-1"),
    ],
    "product_rating": make_raw_records(
        "product_rating", ("1", "4", "4.5", "2013-03-01"), ("01", "5", None, "soon")
    ),
    "sales_order_header": [
        order(
            1,
            THU,
            online_order_flag=0,
            sales_person_id=7,
            ship_date=SAT,
            sub_total=380,
            tax_amt=25,
            total_due=405,
        ),
        order(2, SAT, territory_id=2, ship_date=SAT, sub_total=40, total_due=50),
        order(3, SAT, customer_id=2, sub_total=20, total_due=20),
        order(4, FRI, customer_id=2, status=1, total_due=7),
    ],
    "sales_order_detail": [
        make_order_line(1, 1, quantity=2, price=50, discount="0.2"),
        make_order_line(2, 1, product_id=2, price=300),
        make_order_line(3, 2, product_id=2, price=100, modified="2013-03-05"),
        make_order_line(4, 3, product_id=9),
        make_order_line(4, 3, product_id=9),
        make_order_line(5, 4),
        make_order_line(6, 8),
    ],
    "currency_rate_data": [
        rate("2012-01-01", 2),
        rate(PUBLISHED, 3),
        rate(SAT, LOW_RATE),
        rate(FRI, 5, "EUR"),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


def test_source_freshness_reports_actual_latest_date_and_defaults_to_today(
    spark, example_dir
):
    expected = [
        ("sales_order_header", None, SAT, 7, "PASS"),
        ("sales_order_detail", None, date(2013, 3, 5), -24, "PASS"),
        ("product_rating", None, date(2013, 3, 1), -20, "PASS"),
        ("currency_rate_data", "USD", SAT, 7, "PASS"),
        ("currency_rate_data", "EUR", FRI, 8, "ERROR"),
    ]
    assert_rows_equal(
        timeliness.source_freshness(spark, example_dir, date(2013, 2, 9)), expected
    )
    assert_rows_equal(
        timeliness.source_freshness(spark, example_dir).select("status"),
        [("ERROR",)] * 5,
    )
