"""Tests for applying a later full extract: change log, fact corrections, revenue revisions and catalog publishing."""

import re
import shutil
from datetime import date
from pathlib import Path

import duckdb
import pytest

from starloom.incremental import corrections, sql
from starloom.models.sql import FACT_SALES
from starloom.operators.diff import apply_changes
from starloom.plans.catalog import (
    DIMENSION_KEYS,
    publish_star_schema,
    compute_published_totals,
)
from starloom.plans.sql import LATER_SNAPSHOT_CTES, TOTALS_AFTER_EACH_BUILD
from starloom.sources.catalog import LATER_EXTRACTS, load_raw_tables
from starloom.warehouse import Table
from tests.samples import (
    CLEAN_TABLES,
    make_order_line,
    order,
    make_product,
    rate,
    write_tables,
)
from tests.support import assert_matches_sql, assert_rows_equal

REFERENCE_SQL = {
    corrections.extract_change_log: sql.EXTRACT_CHANGES,
    corrections.fact_sales_order_corrections: sql.CORRECTED_LINES,
    corrections.revenue_revisions_by_month: sql.REVENUE_REVISIONS,
    publish_star_schema: TOTALS_AFTER_EACH_BUILD,
}


@pytest.fixture(scope="module")
def changed_dir(tmp_path_factory):
    """Write extracts where order n has one line of n USD (duplicated for order 2). USD/PLN is 2, then 3 from March."""
    earlier_orders = [
        order(1, "2013-01-10"),
        *(order(n, "2013-02-10") for n in (2, 3, 4)),
        order(5, "2013-02-10", status=1),
    ]
    later_orders = [
        order(1, "2013-01-10 09:00"),
        order(2, "2013-03-10"),
        earlier_orders[2] | {"status": 6},
        order(5, "2013-02-10"),
    ]
    tables = {
        "sales_order_header": earlier_orders,
        "sales_order_header_later": [*later_orders, order(6, "2013-04-01")],
        "sales_order_detail": [
            make_order_line(n, n, price=n) for n in (1, 2, 2, 3, 4, 5)
        ],
        "currency_rate_data": [rate("2013-01-01", 2), rate("2013-03-01", 3)],
        "product": [make_product(1), make_product(2), make_product(3)],
        "product_later": [
            make_product(2, name="item 2", color="", weight=0),
            make_product(3),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("changed"), **CLEAN_TABLES | tables)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job])


def test_change_log_reproduces_later_extract_and_is_idempotent(
    spark, warehouse, changed_dir
):
    expected = [
        ("product", 1, "deleted", None),
        ("product", 2, "updated", "name,color,weight"),
        ("sales_order_header", 1, "updated", "order_date,due_date,modified_date"),
        ("sales_order_header", 2, "updated", "order_date,due_date,modified_date"),
        ("sales_order_header", 3, "updated", "status"),
        ("sales_order_header", 4, "deleted", None),
        ("sales_order_header", 5, "updated", "status"),
        ("sales_order_header", 6, "inserted", None),
    ]
    for _ in range(2):
        assert_rows_equal(
            corrections.extract_change_log(spark, changed_dir, warehouse), expected
        )
    raw_tables = load_raw_tables(spark, changed_dir)
    for name, later_name in LATER_EXTRACTS.items():
        change_log = warehouse.read(f"history.{name}_changes")
        assert_rows_equal(
            apply_changes(raw_tables[name], change_log, raw_tables[name].columns[0]),
            raw_tables[later_name].collect(),
        )


@pytest.mark.parametrize(
    "stopped_table", ["fact_sales_corrected", "fact_sales_corrected_last_correction"]
)
def test_interrupted_and_retried_corrections_match_full_rebuild(
    spark, warehouse, changed_dir, monkeypatch, stopped_table
):
    original_publish = Table._publish
    fact_table = warehouse.table(corrections.CORRECTED_FACT_TABLE)

    def publish_or_interrupt(table, version):
        if table.name == f"main.{stopped_table}" and version.progress.get("run"):
            raise InterruptedError
        original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", publish_or_interrupt)
        corrections.fact_sales_order_corrections(spark, changed_dir, warehouse)
    january_dirs = fact_table.folders(["201301"])

    expected = [(1, "kept", 1, 2), (2, "updated", 2, 6), (5, "inserted", 1, 10)]
    expected += [(3, "deleted", 0, 6), (4, "deleted", 0, 8)]
    for _ in range(2):
        order_lines = corrections.fact_sales_order_corrections(
            spark, changed_dir, warehouse
        )
        assert_rows_equal(
            order_lines.select(
                "sales_fact_key", "merge_action", "row_count", "line_total_pln"
            ),
            expected,
        )
    assert_matches_sql(
        fact_table.read(), changed_dir, f"{LATER_SNAPSHOT_CTES} {FACT_SALES}"
    )
    assert fact_table.folders(["201301"]) == january_dirs


def test_revenue_revisions_match_hand_computed_values(spark, changed_dir):
    expected = [
        (date(2013, 1, 1), 2, 0, 0, 0, 0, 0, 2),
        (date(2013, 2, 1), 22, 10, 14, 0, 8, 0, 10),
        (date(2013, 3, 1), 0, 0, 0, 8, 0, 4, 12),
    ]
    assert_rows_equal(
        corrections.revenue_revisions_by_month(spark, changed_dir), expected
    )


def test_published_views_read_latest_build_after_earlier_builds_are_deleted(
    spark, warehouse, changed_dir
):
    totals = publish_star_schema(spark, changed_dir, warehouse)
    expected = [
        (1, "main.fact_sales", 5, 5, 12, 24),
        (1, "main.dim_product", 3, 5, 12, 24),
        (2, "main.fact_sales", 4, 4, 10, 24),
        (2, "main.dim_product", 2, 0, 0, 0),
    ]
    assert_rows_equal(
        totals.filter("table_name IN ('main.fact_sales', 'main.dim_product')"), expected
    )
    for table in warehouse.tables():
        (superseded_dir,) = table.superseded_folders()
        shutil.rmtree(superseded_dir)
    assert_rows_equal(
        compute_published_totals(spark.newSession()),
        totals.filter("build_number = 2").drop("build_number").collect(),
    )

    (readme_sql,) = re.findall(
        r"```sql\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    duckdb_result = duckdb.connect().sql(
        readme_sql.replace("/data/warehouse", warehouse.root)
    )
    assert_rows_equal(spark.table("main.fact_sales"), duckdb_result.fetchall())


def test_published_totals_aggregate_fact_table_only_once(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    key_exprs = (
        f"nullif(id, 0) AS {fact_key}" for _, fact_key in DIMENSION_KEYS.values()
    )
    fact_df = spark.range(10).selectExpr(
        *key_exprs, "1.0 AS line_total", "2.0 AS line_total_pln"
    )
    # Each dimension contains the keys null, 1 and 2, each appearing twice.
    dimension_df = spark.range(6).selectExpr("nullif(id div 2, 0)")
    tables = {name: dimension_df.toDF(key) for name, (key, _) in DIMENSION_KEYS.items()}
    monkeypatch.setattr(
        spark,
        "table",
        (
            tables | {"main.fact_sales": fact_df.mapInArrow(count_rows, fact_df.schema)}
        ).get,
    )
    expected = [
        ("main.fact_sales", 10, 10, 10, 20),
        *((name, 6, 2, 2, 4) for name in tables),
    ]
    assert_rows_equal(compute_published_totals(spark), expected)
    assert rows_read.value <= 2 * 10
