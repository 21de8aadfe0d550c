import logging

import pytest

from starloom.models.graph import load_models
from starloom.quality import checks, raw, repair, sql
from starloom.sources.catalog import load_raw_tables
from tests.samples import make_df
from tests.support import assert_rows_equal, collect_by_key, get_physical_plan


@pytest.fixture
def tables(spark):
    child_rows = [(1,), (1,), (1,), (2,), (3,), (3,), (None,), (None,)]
    return {
        "child": make_df(spark, "id int", child_rows),
        "parent": make_df(spark, "key bigint", [(2,), (2,), (4,), (None,)]),
    }


def test_counts_failures_per_check_type(spark, tables):
    check_suite = [
        *checks.key("child", "id"),
        *checks.accepted_values("child", "id", [2, 3]),
        *checks.relationships("child", "id", "parent", "key"),
    ]
    results_df = checks.run_checks(spark, tables, check_suite).select(
        "check_name", "failures"
    )
    assert_rows_equal(
        results_df,
        [("unique", 2), ("not_null", 2), ("accepted_values", 1), ("relationships", 5)],
    )


def test_string_foreign_keys_can_reference_numeric_keys(spark, tables):
    tables["child"] = make_df(spark, "id string", [("2",), ("x",), (None,)])
    failures_df = checks.find_failing_values(
        spark, tables, checks.relationships("child", "id", "parent", "key")
    )
    assert_rows_equal(failures_df.select("value", "row_count"), [("x", 1)])


def test_error_in_one_check_does_not_affect_other_checks(spark, tables):
    tables["child"] = (
        tables["child"]
        .repartition(1)
        .selectExpr("id", "if(id = 2, raise_error('stop'), id) AS broken")
    )
    check_suite = [
        *checks.key("child", "id"),
        *checks.unique("child", "broken"),
        *checks.unique("parent", "key"),
    ]
    results_df = checks.run_checks(spark, tables, check_suite).select(
        "column_name", "failures"
    )
    assert_rows_equal(results_df, [("id", 2), ("id", 2), ("broken", None), ("key", 1)])


@pytest.mark.parametrize(
    ("kind", "values", "parent_kind", "parents", "orphans"),
    [
        ("decimal(5,2)", ["1", "1.5", "3"], "bigint", [1, 2, 10**15], ["1.50", "3.00"]),
        ("bigint", [1, 2, 3], "decimal(5,2)", ["1", "2.4"], ["2", "3"]),
        ("double", [1, 2.5], "int", [1, 2], ["2.5"]),
        ("int", [7, 8], "string", ["07", "x"], ["8"]),
        (
            "date",
            ["2013-01-01", "2013-01-02"],
            "timestamp_ntz",
            ["2013-01-01", "2013-01-02 09:00"],
            ["2013-01-02"],
        ),
    ],
)
def test_keys_of_different_types_are_compared_by_value(
    spark, kind, values, parent_kind, parents, orphans
):
    child_df = make_df(spark, f"id {kind}", zip(values))
    parent_df = make_df(spark, f"id {parent_kind}", zip(parents))
    tables = {"child": child_df, "parent": parent_df}
    failures_df = checks.find_failing_values(
        spark, tables, checks.relationships("child", "id", "parent")
    )
    assert_rows_equal(failures_df.select("value"), zip(orphans))


def test_accepted_values_type_can_differ_from_column_type(spark):
    tables = {
        "codes": make_df(
            spark,
            "text string, number int",
            [("1", 1), ("x", 2), ("3", 3), (None, None)],
        )
    }
    check_suite = checks.accepted_values("codes", "text", [1, 2])
    check_suite += checks.accepted_values("codes", "number", ["1", "2", "x"])
    failures_df = checks.find_failing_values(spark, tables, check_suite).select(
        "column_name", "value"
    )
    assert_rows_equal(failures_df, [("text", "x"), ("text", "3"), ("number", "3")])


def test_rejects_unknown_check_type():
    with pytest.raises(ValueError, match="unknown check"):
        checks.Check("child", "id", "positive")


PRIMARY_KEYS = {
    "stg_product": "product_id",
    "stg_salesperson": "salesperson_id",
    "stg_territory": "territory_id",
    "stg_sales_order": "sales_order_detail_id",
    "stg_date": "date_day",
    "stg_exchange_rate": "date_day",
    "dim_product": "product_key product_id",
    "dim_salesperson": "salesperson_key salesperson_id",
    "dim_territory": "territory_key territory_id",
    "dim_date": "date_key full_date",
    "fact_sales": "sales_fact_key",
}
EXTRA_NOT_NULL_COLUMNS = {
    "stg_product": """product_name list_price standard_cost profit margin active sold_for discrete_price color
                      weight_unit size_unit""",
    "stg_salesperson": "full_name commission_pct",
    "stg_territory": "territory_name country_name territory_group",
    "stg_sales_order": "sales_order_id order_date product_id order_qty line_total",
    "stg_exchange_rate": "usd_pln_rate rate_change_direction",
    "dim_product": "product_name list_price profit margin_pct active discrete_price sold_for_months",
    "dim_salesperson": "full_name territory_name country_name territory_group commission_pct",
    "dim_territory": "territory_name country_name territory_group",
    "dim_date": "year half_year quarter month month_name day_of_month is_weekend",
    "fact_sales": """order_date_key product_key territory_key order_qty unit_price line_total line_total_pln
                     usd_pln_rate rate_change_direction""",
}
ACCEPTED_VALUES = {
    ("stg_product", "active"): {"ACTIVE", "INACTIVE"},
    ("stg_product", "discrete_price"): {"LOW", "MEDIUM", "HIGH", "VERY HIGH", "N/A"},
    ("stg_exchange_rate", "rate_change_direction"): {
        "INCREASE",
        "DECREASE",
        "STABLE",
        "UNKNOWN",
    },
    ("dim_product", "active"): {"ACTIVE", "INACTIVE"},
    ("dim_product", "discrete_price"): {"LOW", "MEDIUM", "HIGH", "VERY HIGH", "N/A"},
    ("dim_date", "half_year"): {1, 2},
    ("fact_sales", "rate_change_direction"): {
        "INCREASE",
        "DECREASE",
        "STABLE",
        "UNKNOWN",
    },
}
FOREIGN_KEYS = {
    ("fact_sales", "order_date_key"): ("dim_date", "date_key"),
    ("fact_sales", "product_key"): ("dim_product", "product_key"),
    ("fact_sales", "territory_key"): ("dim_territory", "territory_key"),
}


def test_checks_scan_each_table_once(spark, awkward_dir):
    plan = get_physical_plan(
        checks.find_failing_values(
            spark, load_raw_tables(spark, awkward_dir), raw.RAW_RELATIONSHIP_CHECKS
        )
    )
    table_names = {check.model for check in raw.RAW_RELATIONSHIP_CHECKS} | {
        check.parent_model for check in raw.RAW_RELATIONSHIP_CHECKS
    }
    assert plan.count("FileScan") == len(table_names)


def test_adding_inferred_members_is_idempotent_and_preserves_existing_rows(
    spark, awkward_dir, warehouse
):
    repair.dimension_inferred_members(spark, awkward_dir, warehouse)
    models = load_models(spark, awkward_dir)
    key_usage = repair.summarize_key_usage(models["stg_sales_order"])
    for dimension in repair.DIMENSIONS:
        table = warehouse.table(dimension.completed_table)
        completed_rows = table.read().collect()
        assert set(models[dimension.model].collect()) < set(completed_rows)
        assert repair.add_inferred_members(table, dimension, key_usage).isEmpty()
        assert_rows_equal(table.read(), completed_rows)
    placeholder_row = collect_by_key(
        warehouse.read("main.dim_salesperson_completed"), "salesperson_key"
    )[-1]
    assert (
        placeholder_row.salesperson_id,
        placeholder_row.full_name,
        placeholder_row.bonus,
    ) == (-1, "N/A", None)
