from datetime import date, datetime
from unittest.mock import Mock

import pytest

from starloom.incremental import fact, rates, snapshots, sql, summary
from starloom.models.sql import FACT_SALES
from starloom.sources.catalog import load_raw_tables
from starloom.warehouse import Table
from tests.samples import make_df, make_order_line, order, make_product, write_tables
from tests.support import assert_matches_sql, assert_rows_equal

REFERENCE_SQL = {
    fact.fact_sales_incremental_merge: sql.MERGED_FACT,
    summary.monthly_product_sales_upsert: sql.MONTHLY_PRODUCT_SALES,
    rates.rate_history_upsert: sql.MERGED_RATE_HISTORY,
    snapshots.dim_product_snapshot: sql.PRODUCT_VERSIONS,
}
WRITERS = {
    fact.INCREMENTAL_FACT_TABLE: fact.fact_sales_incremental_merge,
    summary.MONTHLY_SALES_TABLE: summary.monthly_product_sales_upsert,
    f"{summary.MONTHLY_SALES_TABLE}_journal": summary.monthly_product_sales_upsert,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_merged_table_matches_full_rebuild(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])


@pytest.mark.parametrize("stopped_table", WRITERS)
def test_interrupted_run_resumes_and_rerun_is_idempotent(
    spark, warehouse, awkward_dir, monkeypatch, stopped_table
):
    original_publish = Table._publish
    job = WRITERS[stopped_table]

    def interrupt_second_run(table, version):
        if version.progress.get("run") == 2 and table.name == stopped_table:
            raise InterruptedError
        original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", interrupt_second_run)
        job(spark, awkward_dir, warehouse)
    table = warehouse.tables()[0]
    watermarks = {
        "sales_order_header": "2013-12-30T23:59:00.000001",
        "sales_order_detail": "2013-05-05T12:00:00.000001",
    }
    assert (table.progress()["run"], table.progress()["loaded_until"]) == (
        1,
        watermarks,
    )

    assert_matches_sql(
        job(spark, awkward_dir, warehouse), awkward_dir, REFERENCE_SQL[job]
    )
    folders = table.folders()
    assert_matches_sql(
        job(spark, awkward_dir, warehouse), awkward_dir, REFERENCE_SQL[job]
    )
    assert table.folders() == folders


def test_merge_replaces_changed_orders_and_skips_unaffected_partitions(
    spark, warehouse, tmp_path
):
    table = warehouse.table("main.fact")
    modified_fields = {"modified_date": "2013-09-01"}
    orders = [order(n, f"2013-0{n}-15") for n in (1, 2, 3, 4)]
    lines = [make_order_line(n, n) for n in (1, 2, 3, 4)]

    def run_merge(batch_name: str) -> None:
        input_dir = write_tables(
            tmp_path / batch_name, sales_order_header=orders, sales_order_detail=lines
        )
        fact.merge_sales_fact(table, load_raw_tables(spark, input_dir))

    run_merge("before")
    january_folders = table.folders(["201301"])
    orders[1:3] = [
        order(2, "2013-02-15", status=6, **modified_fields),
        order(3, "2013-05-20", **modified_fields),
    ]
    lines[3] = make_order_line(4, 4, quantity=7, modified="2013-09-02")
    run_merge("after")
    stored_df = table.read().select(
        "sales_fact_key", "order_date_key", "order_qty", "loaded_in_run"
    )
    assert_rows_equal(
        stored_df, [(1, 20130115, 1, 1), (3, 20130520, 1, 2), (4, 20130415, 7, 2)]
    )
    assert table.folders(["201301"]) == january_folders


def test_late_arriving_line_is_appended_without_rewriting_partition(
    spark, warehouse, tmp_path
):
    lines = [make_order_line(1, 1), make_order_line(2, 1, modified="2014-03-01")]
    input_dir = write_tables(
        tmp_path, sales_order_header=[order(1, "2013-01-01")], sales_order_detail=lines
    )
    table = warehouse.table("main.fact")
    raw_tables = load_raw_tables(spark, input_dir)
    fact.merge_sales_fact(table, raw_tables, datetime(2014, 1, 1))
    (january_folder,) = table.folders()
    fact.merge_sales_fact(table, raw_tables)
    assert january_folder in table.folders()
    assert_rows_equal(
        table.read().select("sales_fact_key", "loaded_in_run"), [(1, 1), (2, 2)]
    )


def test_multiple_incremental_loads_match_full_rebuild(spark, warehouse, awkward_dir):
    table = warehouse.table("reports.monthly")
    raw_tables = load_raw_tables(spark, awkward_dir)
    for cutoff in (
        datetime(2000, 1, 1),
        datetime(2013, 1, 1),
        datetime(2013, 6, 1),
        datetime(2014, 1, 5),
        None,
    ):
        summary.upsert_monthly_sales(table, raw_tables, cutoff)
    rebuild_sql = f"SELECT * EXCLUDE (merge_action) FROM ({sql.MONTHLY_PRODUCT_SALES})"
    assert_matches_sql(table.read().drop(*summary.RUNS), awkward_dir, rebuild_sql)


def test_orders_modified_after_shipping_are_not_double_counted(
    spark, warehouse, tmp_path
):
    modified_fields = {"modified_date": "2014-09-01"}
    orders = [order(n, f"2013-0{n}-15") for n in (1, 2, 3, 4, 6)]
    lines = [make_order_line(n, n) for n in (1, 2, 3, 4, 4, 6)]

    def run_upsert(batch_name: str):
        input_dir = write_tables(
            tmp_path / batch_name, sales_order_header=orders, sales_order_detail=lines
        )
        merged_df = summary.monthly_product_sales_upsert(spark, input_dir, warehouse)
        return merged_df.selectExpr(
            "month(month_start)", "line_count", "revenue", "merge_action"
        )

    assert_rows_equal(run_upsert("before").select("merge_action"), [("kept",)] * 5)
    table = warehouse.table(summary.MONTHLY_SALES_TABLE)
    unchanged_folders = table.folders(["201301", "201304"])
    orders[1:4] = [
        order(2, "2013-02-15", status=6, **modified_fields),
        order(3, "2013-05-20", **modified_fields),
        orders[3] | modified_fields,
    ]
    lines[-1] = make_order_line(6, 6, quantity=3, modified="2014-09-01")
    expected = [
        (1, 1, 10, "kept"),
        (4, 2, 20, "kept"),
        (5, 1, 10, "inserted"),
        (6, 1, 30, "updated"),
    ]
    assert_rows_equal(run_upsert("after"), expected)
    assert table.folders(["201301", "201304"]) == unchanged_folders


def test_loads_late_arriving_lines_older_than_latest_header_or_line(
    spark, warehouse, tmp_path
):
    fact_table = warehouse.table("main.fact")
    monthly_table = warehouse.table("reports.monthly")
    lines = [
        make_order_line(1, 1),
        make_order_line(2, 1, modified="2013-02-01 12:00"),
        make_order_line(3, 1, modified="2013-02-01"),
    ]
    for line_count in (1, 2, 3):
        tables = {
            "sales_order_header": [order(1, "2013-03-01")],
            "sales_order_detail": lines[:line_count],
        }
        raw_tables = load_raw_tables(
            spark, write_tables(tmp_path / str(line_count), **tables)
        )
        fact.merge_sales_fact(fact_table, raw_tables)
        summary.upsert_monthly_sales(monthly_table, raw_tables)
    assert_rows_equal(
        fact_table.read().select("sales_fact_key", "loaded_in_run"),
        [(1, 1), (2, 2), (3, 3)],
    )
    assert_rows_equal(monthly_table.read().select("line_count", "revenue"), [(3, 30)])


def test_snapshots_add_version_per_change_without_rewriting_closed_versions(
    spark, warehouse
):
    history_table = warehouse.table("history.prices")

    def take_snapshot(day: int, *rows: tuple) -> None:
        snapshots.take_snapshot(
            history_table,
            make_df(spark, "id bigint, price int", rows),
            "id",
            date(2013, 1, day),
        )

    take_snapshot(1, (1, 10), (2, None), (3, 30), (4, None))
    take_snapshot(5, (1, 11), (2, None), (4, 40))
    (closed_versions_folder,) = history_table.folders(["2013"])
    take_snapshot(5, (1, 11), (2, None), (4, 40))
    take_snapshot(2, (1, 99))
    take_snapshot(9, (1, 10), (2, None), (3, 30), (4, 40))
    expected_versions = {
        1: [(10, 1, 4), (11, 5, 8), (10, 9, None)],
        2: [(None, 1, None)],
        3: [(30, 1, 4), (30, 9, None)],
        4: [(None, 1, 4), (40, 5, None)],
    }
    stored_df = history_table.read().selectExpr(
        "id", "price", "day(valid_from)", "day(valid_until)"
    )
    assert_rows_equal(
        stored_df,
        [
            (key, *version)
            for key, versions in expected_versions.items()
            for version in versions
        ],
    )
    assert closed_versions_folder in history_table.folders()

    take_snapshot(12)
    assert history_table.read().filter("valid_until IS NULL").isEmpty()


def test_updated_catalog_opens_and_closes_product_versions(spark, warehouse, tmp_path):
    updated_products = [
        make_product(1, color="Red"),
        make_product(2, list_price=100),
        make_product(4, sell_end_date="2014-10-01"),
    ]
    input_dir = write_tables(
        tmp_path / "raw",
        product=[make_product(1), make_product(2), make_product(3)],
        product_later=updated_products,
    )
    july = date(2014, 7, 1)
    october = date(2014, 10, 31)
    november = date(2014, 11, 1)
    expected = [
        (1, "LOW", "ACTIVE", july, None),
        (2, "LOW", "ACTIVE", july, october),
        (2, "MEDIUM", "ACTIVE", november, None),
        (3, "LOW", "ACTIVE", july, october),
        (4, "LOW", "INACTIVE", november, None),
    ]
    for _ in range(2):
        history_df = snapshots.dim_product_snapshot(spark, input_dir, warehouse)
        assert_rows_equal(
            history_df.select(
                "product_key", "discrete_price", "active", *snapshots.VALIDITY_COLUMNS
            ),
            expected,
        )


def test_rate_restatement_matches_rebuild_from_full_feed(spark, warehouse, awkward_dir):
    table = warehouse.table("main.fact")
    raw_tables = load_raw_tables(spark, awkward_dir)
    all_rates_df = raw_tables["currency_rate_data"]
    raw_tables["currency_rate_data"] = all_rates_df.filter("rate_date < '2013-06-01'")
    fact.merge_sales_fact(table, raw_tables)
    unchanged_folders = table.folders(["201202", "201302"])

    restated_df = fact.restate_rates(table, all_rates_df).selectExpr(
        "order_date_key", "double(old_rate)", "double(new_rate)"
    )
    expected_changes = [
        (20140104, 3.0001, 2.5),
        (20140105, 3.0001, None),
        (20140403, 3.0001, 2.75),
        (20140703, 3.0001, 2.75),
    ]
    assert_rows_equal(restated_df.distinct(), expected_changes)
    assert_matches_sql(
        table.read().drop("loaded_in_run"),
        awkward_dir,
        f"SELECT DISTINCT * FROM ({FACT_SALES})",
    )
    assert table.folders(["201202", "201302"]) == unchanged_folders

    folders = table.folders()
    assert fact.restate_rates(table, all_rates_df).isEmpty()
    assert table.folders() == folders


def test_rate_history_upsert_is_idempotent(spark, warehouse, awkward_dir):
    first_run_rows = rates.rate_history_upsert(spark, awkward_dir, warehouse).collect()
    rerun_df = rates.rate_history_upsert(spark, awkward_dir, warehouse)
    assert {row.merge_action for row in first_run_rows} == {
        "inserted",
        "updated",
        "kept",
    }
    assert_rows_equal(
        rerun_df, [(*row[:3], row.rate, "kept") for row in first_run_rows]
    )


def test_upsert_aggregates_increments_only_once(
    spark, warehouse, tmp_path, monkeypatch
):
    totals_spy = Mock(wraps=summary._totals)
    table = warehouse.table("reports.monthly")
    monkeypatch.setattr(summary, "_totals", totals_spy)
    tables = {
        "sales_order_header": [order(1, "2013-03-01")],
        "sales_order_detail": [make_order_line(1, 1), make_order_line(2, 1)],
    }
    summary.upsert_monthly_sales(
        table, load_raw_tables(spark, write_tables(tmp_path, **tables))
    )
    assert_rows_equal(table.read().select("line_count", "revenue"), [(2, 20)])
    assert totals_spy.call_count == 1
