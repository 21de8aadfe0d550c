"""Small raw tables for tests. All names, reviews and rates are synthetic, and many are intentionally invalid."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from starloom.sources.catalog import RAW_COLUMNS

ARROW_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "double": (pa.float64(), float),
    "boolean": (pa.bool_(), bool),
    "string": (pa.string(), str),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
}


def _make_arrow_array(dtype: str, values) -> pa.Array:
    if dtype.startswith("decimal"):
        arrow_type, convert = pa.decimal128(
            *map(int, dtype[8:-1].split(","))
        ), lambda value: Decimal(str(value))
    else:
        arrow_type, convert = ARROW_TYPES[dtype]
    return pa.array(
        [None if value is None else convert(value) for value in values], arrow_type
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema. Columns missing from a row are null."""
    columns = RAW_COLUMNS[name]
    assert all(row.keys() <= columns.keys() for row in rows)
    return pa.table(
        {
            column: _make_arrow_array(dtype, (row.get(column) for row in rows))
            for column, dtype in columns.items()
        }
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string such as 'id bigint, day date'."""
    columns, rows = [column.split() for column in schema.split(", ")], list(rows)
    arrays = {
        name: _make_arrow_array(dtype, (row[i] for row in rows))
        for i, (name, dtype) in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(arrays), schema)


def make_raw_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in RAW_COLUMNS[name].items()
    )
    return spark.createDataFrame(make_arrow_table(name, rows), schema)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every raw table to a directory as Parquet. Tables not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _camel_case(name: str) -> str:
    return name.title().replace("_Id", "ID").replace("_Ytd", "YTD").replace("_", "")


def make_raw_records(name: str, *rows: tuple) -> list[dict]:
    return [dict(zip(RAW_COLUMNS[name], row)) for row in rows]


def make_product(product_id: int, **overrides) -> dict:
    defaults = {
        "name": f"Item {product_id}",
        "product_number": f"P-{product_id}",
        "sell_start_date": "2011-01-01",
    }
    pricing = {
        "make_flag": 1,
        "finished_goods_flag": 1,
        "list_price": 50,
        "standard_cost": 20,
    }
    return {"product_id": product_id, **defaults, **pricing, **overrides}


def order(order_id: int, placed_at, **overrides) -> dict:
    dates = {"order_date": placed_at, "due_date": placed_at, "modified_date": placed_at}
    defaults = {
        "status": 5,
        "online_order_flag": 1,
        "customer_id": 1,
        "territory_id": 1,
    }
    return {
        "sales_order_id": order_id,
        "sales_order_number": f"SO-{order_id}",
        **dates,
        **defaults,
        **overrides,
    }


def make_order_line(
    line_id: int,
    order_id: int,
    product_id=1,
    quantity=1,
    price=10,
    discount=0,
    modified="2013-01-01",
) -> dict:
    return make_raw_records(
        "sales_order_detail",
        (line_id, order_id, product_id, quantity, price, discount, modified),
    )[0]


def rate(rate_date, value, currency: str = "USD") -> dict:
    return {"rate_date": rate_date, "currency": currency, "rate": value}


def make_rates_body(*rates: tuple) -> str:
    return json.dumps(
        {
            "rates": [
                {"effectiveDate": effective_date, "mid": mid}
                for effective_date, mid in rates
            ]
        }
    )


def make_response(
    response_id: int, body: str | None, currency: str = "USD", **overrides
) -> dict:
    defaults = {
        "start_date": "2013-01-01",
        "end_date": "2013-12-31",
        "fetched_at": "2014-07-02",
        "http_status": 200,
    }
    return {
        "response_id": response_id,
        "currency": currency,
        "body": body,
        **defaults,
        **overrides,
    }


CLEAN_TABLES = {
    "product": [
        make_product(1, product_subcategory_id=1),
        make_product(2, product_subcategory_id=1, list_price=350),
    ],
    "product_subcategory": make_raw_records("product_subcategory", (1, "Tents", 1)),
    "product_category": make_raw_records("product_category", (1, "Camping")),
    "product_rating": make_raw_records(
        "product_rating", ("1", "4", "4.5", "2013-03-01", "Fine")
    ),
    "sales_person": make_raw_records("sales_person", (7, 1, 1000, 10, "0.02", 1, 2)),
    "person": make_raw_records("person", (7, "SP", None, "Ada", None, "Quill")),
    "sales_territory": make_raw_records(
        "sales_territory", (1, "North", "AA", "Upland", 1, 2)
    ),
    "country_region": make_raw_records("country_region", ("AA", "Aland")),
    "sales_order_header": [
        order(1, "2013-03-01", sales_person_id=7),
        order(2, "2013-03-04"),
    ],
    "sales_order_detail": [
        make_order_line(1, 1),
        make_order_line(2, 1, product_id=2, quantity=2),
        make_order_line(3, 2),
    ],
    "currency_rate_data": [rate("2013-02-28", 3), rate("2013-03-04", 4)],
    "rate_response": [
        make_response(1, make_rates_body(("2013-02-28", 2), ("2013-03-04", 5)), "usd")
    ],
}

BIG_ID = 9_000_000_000

EDGE_CASE_TABLES = {
    "product": [
        make_product(
            1,
            name=" Padded ",
            color=" Red ",
            size="50",
            size_unit_measure_code="in ",
            product_subcategory_id=1,
        ),
        make_product(
            2,
            color="",
            size=" ",
            size_unit_measure_code="IN",
            list_price="99.9975",
            product_subcategory_id=2,
        ),
        make_product(
            3,
            color="\tÉcru",
            size="M",
            size_unit_measure_code="IN",
            list_price=100,
            product_subcategory_id=3,
        ),
        make_product(
            4,
            size="12.75",
            size_unit_measure_code="IN",
            list_price=300,
            product_subcategory_id=4,
            make_flag=2,
        ),
        make_product(
            5,
            size=" 44 ",
            size_unit_measure_code="mm",
            list_price=500,
            product_subcategory_id=99,
        ),
        make_product(
            6,
            weight="2.5",
            weight_unit_measure_code=" lb",
            list_price=0,
            sell_start_date=None,
        ),
        make_product(
            7,
            weight=300,
            weight_unit_measure_code="G",
            list_price=None,
            standard_cost=None,
            name="Item 8",
        ),
        make_product(
            8,
            weight_unit_measure_code="LB",
            list_price=-1,
            product_line="r ",
            style="u",
            **{"class": "m"},
        ),
        make_product(
            9,
            weight=4,
            weight_unit_measure_code=" ",
            product_line="X",
            style="",
            sell_start_date=None,
        ),
        make_product(
            10,
            sell_start_date="2012-01-31",
            sell_end_date="2012-02-01",
            product_number="P-9",
        ),
        make_product(
            11,
            sell_start_date="2013-12-30 18:00",
            discontinued_date="2014-01-04",
            product_subcategory_id=1,
        ),
        make_product(
            12,
            sell_start_date="2014-03-01",
            sell_end_date="2013-01-15",
            list_price=200,
            standard_cost="200.01",
        ),
        make_product(
            BIG_ID,
            size="0",
            size_unit_measure_code="IN",
            list_price="299.9999",
            product_subcategory_id=2,
        ),
    ],
    "product_subcategory": make_raw_records(
        "product_subcategory",
        (1, " Tents", 1),
        (2, "Ropes", 2),
        (3, "Loose", None),
        (4, "Lost", 77),
    ),
    "product_category": make_raw_records(
        "product_category", (1, "Camping"), (2, "Climbing "), (3, "Unused")
    ),
    "product_rating": make_raw_records(
        "product_rating",
        ("7", "4", "4.5", "2013-01-05", 'Said "fine", twice'),
        ("07", " 5 ", "4,5", "05.01.2013", "left\\right\\"),
        (" 7", "NaN", "", "2013-02-30", "two\r\nlines\n"),
        ("7\n", "1", "1.0", "2013-01-05", " padded "),
        ("1", "1.005", "-1.005", "2013-01-05 ", "ünïcode \U0001f3d5"),
        ("2", None, "n/a", "2013-1-5", ""),
        ("3", "-1", "10", "2012-02-29", "#first"),
        ("3", "-1", "10", "2012-02-29", "#first"),
        ("3", "1", "100", None, "\r"),
        ("404", "3", "3.0000001", "2014-01-01", "unknown product"),
        ("1234567890123456789", "3", "3", "2014-01-01", "too many digits"),
        ("#1", "3", "3", "2014-01-01", "x" * 30_000),
        ("", "3", "3", "2014-01-01", None),
        (None, None, None, None, None),
    ),
    "sales_person": make_raw_records(
        "sales_person",
        (1, 1, "1000.005", "10.125", "0.0150", 5, 6),
        (2, 1, 0, None, None, None, None),
        (3, None, None, 1, "0.02", 1, 1),
        (4, 99, -5, 1, "0.02", 1, 1),
        (5, 2, 10, 1, "0.02", 1, 1),
        (6, 1, 10, 1, "0.02", 1, 1),
        (7, 1, 10, 1, "0.02", 1, 1),
    ),
    "person": make_raw_records(
        "person",
        (1, "SP", "Dr. ", " Zoë", " J ", "O'Quill ", " Jr."),
        (2, "SP", " ", "Ann  Marie", "", "Reed", None),
        (3, "SP", None, "Lone", None, None, None),
        (4, "sp", None, "Lower", None, "Case", None),
        (6, "SP", "Mx.", "", None, "Blank", None),
        (7, "SP", None, "Tail", None, " ", "II"),
        (8, "SP", None, "Not", None, "Selling", None),
    ),
    "sales_territory": make_raw_records(
        "sales_territory",
        (1, " North ", "AA", "Upland", "1.005", None),
        (2, "South\t", "aa", "Upland", None, "-2.005"),
        (3, "East", "BB", "Lowland", 1, 1),
        (4, "Idle", "AA", "Lowland", 1, 1),
    ),
    "country_region": make_raw_records(
        "country_region", ("AA", " Aland "), ("BB", "  "), ("CC", "Unused")
    ),
    "sales_order_header": [
        order(
            1,
            "2012-02-27 09:30",
            ship_date="2012-03-02",
            sub_total=30,
            tax_amt=1,
            freight=2,
            total_due=33,
        ),
        order(
            2,
            "2012-02-29",
            online_order_flag=0,
            sales_person_id=1,
            ship_date="2012-02-27",
            tax_amt="-0.0001",
        ),
        order(
            3,
            "2013-02-28",
            online_order_flag=-1,
            territory_id=None,
            customer_id=2,
            freight=10,
            total_due=10,
        ),
        order(
            4,
            "2013-12-30 23:59",
            territory_id=99,
            sales_person_id=404,
            ship_date="2013-12-30",
            customer_id=2,
        ),
        order(
            5,
            "2013-12-30 23:59",
            territory_id=2,
            sales_person_id=3,
            customer_id=2,
            modified_date="2014-01-01",
        ),
        order(
            6,
            "2014-01-04",
            online_order_flag=0,
            sales_person_id=6,
            customer_id=3,
            ship_date="2014-09-01",
        ),
        order(
            7,
            "2014-01-05",
            online_order_flag=0,
            sales_person_id=7,
            customer_id=4,
            territory_id=3,
        ),
        order(
            8,
            "2014-04-03",
            sales_person_id=2,
            customer_id=5,
            sub_total="0.01",
            total_due="0.0201",
        ),
        order(
            9,
            "2011-12-01",
            customer_id=6,
            ship_date="2011-12-09",
            due_date="2011-12-09 08:00",
            sub_total=5,
        ),
        order(10, "2011-11-20", status=1, total_due=7, territory_id=None),
        order(11, "2014-07-20", status=8, territory_id=4, sales_order_number="SO-10"),
        order(12, "2013-06-01", status=6),
        order(BIG_ID, "2014-07-03", customer_id=BIG_ID, tax_amt=100, freight="0.0002"),
    ],
    "sales_order_detail": [
        make_order_line(1, 1),
        make_order_line(1, 1),
        make_order_line(2, 1, product_id=2, price="0.1235", discount="0.0004"),
        make_order_line(3, 2, product_id=10, quantity=None),
        make_order_line(4, 2, product_id=3, price=None),
        make_order_line(5, 3, product_id=404, discount=None),
        make_order_line(6, 3, quantity=-3, price="0.0005", discount="0.5"),
        make_order_line(7, 3, product_id=12, quantity=2_000_000, price="99999.995"),
        make_order_line(8, 4, product_id=11, modified="2014-02-01"),
        make_order_line(9, 5, product_id=11, price=None),
        make_order_line(10, 4, product_id=4),
        make_order_line(11, 5, product_id=4, quantity=3, discount="0.1"),
        make_order_line(12, 6, product_id=11),
        make_order_line(13, 7, product_id=11),
        make_order_line(14, 8, product_id=5, quantity=0),
        make_order_line(15, 10),
        make_order_line(16, 12, quantity=None),
        make_order_line(17, 404, product_id=404, modified="2013-05-05 12:00"),
        *(
            make_order_line(BIG_ID + offset, BIG_ID, product_id=BIG_ID)
            for offset in range(3)
        ),
    ],
    "currency_rate_data": [
        rate("2012-02-28", "3.00005"),
        rate("2013-02-27", "3.00006"),
        rate("2013-12-27", "2.9"),
        rate("2013-12-27", "3.00006"),
        rate("2013-12-27", None),
        rate("2014-01-03", "2.5"),
        rate("2014-01-05", None),
        rate("2014-04-02", "2.75"),
        rate("2012-01-01", "9", "usd"),
        rate("2010-01-01", "4.123456", "EUR"),
        rate("2010-01-01", "4.123456", "EUR"),
        rate("2014-01-01", 0, "EUR"),
        rate("2015-01-01", 5, "GBP"),
    ],
    "rate_response": [
        make_response(
            1,
            make_rates_body(
                ("2013-12-27", 3.1),
                ("2014-01-03", 2.5),
                ("2014-01-05", 2.6),
                ("2014-01-06", None),
            ),
        ),
        make_response(
            2, make_rates_body(("2013-12-27", 3.2), ("2013-12-27", 3.3)), "usd"
        ),
        make_response(3, make_rates_body(("2013-12-27", 9.9)), fetched_at="2014-07-01"),
        make_response(
            4,
            make_rates_body(
                ("2013-02-30", 1), ("2013-3-1", 1), (None, 1), ("2013-03-01", "n/a")
            ),
            " eur",
        ),
        make_response(
            5,
            '{\n "note": 1,\n "rates": [{"effectiveDate": "2013-03-04", "mid": 1.2345675}, 5, null]\n}',
            "chf",
        ),
        make_response(
            6, '{"rates": [{"effectiveDate": "2013-03-05", "mid": 1.5}, {"effec'
        ),
        make_response(
            7, '{"rates": [{"effectiveDate": "2013-03-06", "mid": 1.5}]} and more'
        ),
        make_response(8, '{"rates": []}'),
        make_response(9, '{"rates": "none"}'),
        make_response(10, "no rates", http_status=404),
        make_response(11, None, http_status=503),
        make_response(12, make_rates_body(("2013-03-07", 1.5)), http_status=500),
    ],
}

_LATER_ORDERS = {
    1: {"order_date": "2013-03-01"},
    2: {"tax_amt": None, "sales_person_id": None},
    3: {"online_order_flag": 1, "tax_amt": 0, "customer_id": 9},
    4: {"status": 6},
    6: {"order_date": "2014-01-05"},
    7: {"sales_order_number": "so-7"},
    9: {"territory_id": None},
    10: {"status": 5},
}
EDGE_CASE_TABLES["sales_order_header_later"] = [
    *(
        row | _LATER_ORDERS.get(row["sales_order_id"], {})
        for row in EDGE_CASE_TABLES["sales_order_header"][:-1]
    ),
    order(404, "2014-10-01"),
]
EDGE_CASE_TABLES["product_later"] = [
    make_product(1, name="Padded", color=""),
    *EDGE_CASE_TABLES["product"][2:],
    make_product(404),
]
