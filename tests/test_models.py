from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starloom.models import publish, sql
from starloom.models.graph import (
    CLOSING_DAY_OPTIONS,
    ModelOptions,
    derive_models,
    get_model_definitions,
)
from starloom.sources.catalog import load_raw_tables
from tests.samples import make_order_line, order, make_product, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_by_key,
    get_physical_plan,
)

REFERENCE_SQL = {
    publish.stg_product: sql.STG_PRODUCT,
    publish.stg_salesperson: sql.STG_SALESPERSON,
    publish.stg_territory: sql.STG_TERRITORY,
    publish.stg_sales_order: sql.STG_SALES_ORDER,
    publish.stg_date: sql.STG_DATE,
    publish.stg_exchange_rate: sql.STG_EXCHANGE_RATE,
    publish.dim_product: sql.DIM_PRODUCT,
    publish.dim_salesperson: sql.DIM_SALESPERSON,
    publish.dim_territory: sql.DIM_TERRITORY,
    publish.dim_date: sql.DIM_DATE,
    publish.fact_sales: sql.FACT_SALES,
}


@pytest.fixture
def model(spark, awkward_dir):
    return lambda name, options=CLOSING_DAY_OPTIONS: derive_models(
        load_raw_tables(spark, awkward_dir), options
    )[name]


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_model_matches_reference_sql_and_is_materialized(
    spark, data_dir, warehouse, job
):
    assert_matches_sql(
        job(spark, data_dir, warehouse=warehouse), data_dir, REFERENCE_SQL[job]
    )
    assert [table.name for table in warehouse.tables()] == [
        get_model_definitions()[job.__name__].table
    ]


def test_converts_sizes_and_weights_to_metric(model):
    products = collect_by_key(model("stg_product"), "product_id")
    sizes = [
        (products[key]["size"], products[key].size_unit) for key in (1, 2, 3, 4, 5, 6)
    ]
    assert sizes == [
        ("127", "CM"),
        ("N/A", "CM"),
        (None, "CM"),
        ("32.39", "CM"),
        ("44", "MM"),
        ("N/A", "N/A"),
    ]
    weights = [
        (products[key].weight_kg, products[key].weight_unit) for key in (6, 7, 8, 9)
    ]
    assert weights == [(Decimal("1.134"), "KG"), (300, "KG"), (0, "KG"), (4, "N/A")]


def test_tiers_and_margins_use_unrounded_price(model):
    products = collect_by_key(model("dim_product"), "product_key")
    tiers = [products[key].discrete_price for key in (2, 3, 4, 5, 6, 7, 8)]
    assert tiers == ["LOW", "MEDIUM", "HIGH", "VERY HIGH", "N/A", "N/A", "LOW"]
    assert products[2].list_price == 100
    assert [products[key].margin_pct for key in (1, 8, 12)] == [60, 0, Decimal("-0.01")]


def test_sold_for_counts_month_boundaries(model):
    products = collect_by_key(
        model("stg_product", ModelOptions(as_of=date(2011, 3, 1))), "product_id"
    )
    assert [products[key].sold_for for key in (1, 6, 9, 10, 12)] == [2, 0, None, 1, -14]


def test_sold_for_defaults_missing_end_date_to_current_date(spark, model):
    today = spark.sql("SELECT current_date()").first()[0]
    products = collect_by_key(model("stg_product", ModelOptions()), "product_id")
    assert products[1].sold_for == (today.year - 2011) * 12 + today.month - 1


def test_ratings_are_aggregated_by_normalized_product_id(model):
    product = collect_by_key(model("stg_product"), "product_id")[7]
    assert (
        product.avg_rating_product,
        product.avg_rating_overall,
        product.review_count,
    ) == (4.5, 4.5, 3)


def test_strict_mode_fails_only_on_non_numeric_inch_size(spark, model, tmp_path):
    strict_options = ModelOptions(strict=True)
    with pytest.raises(PySparkException, match="inch size is not a number: M"):
        model("stg_product", strict_options).collect()
    valid_input_dir = write_tables(
        tmp_path,
        product=[
            make_product(1, size="M"),
            make_product(2, size=" ", size_unit_measure_code="IN"),
        ],
    )
    assert_rows_equal(
        publish.stg_product(spark, valid_input_dir, options=strict_options).select(
            "size"
        ),
        [("M",), ("N/A",)],
    )


def test_builds_salesperson_full_names(model):
    names = {
        key: row.full_name
        for key, row in collect_by_key(
            model("stg_salesperson"), "salesperson_id"
        ).items()
    }
    expected = [
        "Dr. Zoë J O'Quill Jr.",
        "Ann  Marie Reed",
        None,
        None,
        None,
        "Mx.  Blank",
        "Tail  II",
    ]
    assert names == dict(enumerate(expected, start=1))


def test_codes_can_be_matched_case_insensitively(model):
    ignore_case_options = ModelOptions(ignore_case=True)
    assert (
        collect_by_key(model("stg_salesperson", ignore_case_options), "salesperson_id")[
            4
        ].full_name
        == "Lower Case"
    )
    rates_by_date = collect_by_key(
        model("stg_exchange_rate", ignore_case_options), "date_day"
    )
    assert rates_by_date[date(2012, 2, 27)].usd_pln_rate == 9
    assert rates_by_date[date(2012, 2, 28)].rate_change_direction == "DECREASE"


def test_rates_are_forward_filled_including_nulls(model):
    rates_by_date = collect_by_key(model("stg_exchange_rate"), "date_day")
    expected = {
        date(2012, 2, 27): (None, None),
        date(2012, 3, 1): (Decimal("3.0001"), "UNKNOWN"),
        date(2013, 2, 28): (Decimal("3.0001"), "INCREASE"),
        date(2013, 12, 29): (Decimal("3.0001"), "STABLE"),
        date(2014, 1, 4): (Decimal("2.5"), "DECREASE"),
        date(2014, 2, 1): (None, "UNKNOWN"),
        date(2014, 7, 3): (Decimal("2.75"), "UNKNOWN"),
    }
    assert {day: rates_by_date[day][1:] for day in expected} == expected


def test_currency_is_configurable(model):
    rates_by_date = collect_by_key(
        model("stg_exchange_rate", ModelOptions(currency="EUR")), "date_day"
    )
    assert rates_by_date[date(2012, 2, 27)].usd_pln_rate == Decimal("4.1235")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_fails_job(spark, tmp_path, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    tables = {
        "sales_order_header": [order(1, "2013-01-01")],
        "sales_order_detail": [make_order_line(1, 1, price=10**8)],
    }
    with pytest.raises(
        PySparkException, match=r"unit_price does not fit decimal\(10,2\)"
    ):
        publish.fact_sales(session, write_tables(tmp_path, **tables))


def test_dim_date_ignores_session_time_zone(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    orders = [order(1, "2011-12-29 23:30"), order(2, "2012-01-01 00:30")]
    input_dir = write_tables(
        tmp_path,
        sales_order_header=orders,
        sales_order_detail=[make_order_line(1, 1), make_order_line(2, 2)],
    )
    assert_matches_sql(publish.dim_date(session, input_dir), input_dir, sql.DIM_DATE)


def test_fact_sales_scans_order_lines_once_and_pushes_down_filter(model):
    plan = get_physical_plan(model("fact_sales"))
    assert plan.count("FileScan parquet [sales_order_detail_id") == 1
    assert "EqualTo(status,5)" in plan
    assert "NestedLoop" not in plan
