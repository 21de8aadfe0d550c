import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import starloom
from starloom import cli
from starloom.jobs import REPORTS
from starloom.sources.catalog import load_raw_tables
from starloom.warehouse import Warehouse
from tests.samples import (
    CLEAN_TABLES,
    make_arrow_table,
    order,
    make_product,
    rate,
    make_rates_body,
    make_raw_df,
    write_tables,
)
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark, warehouse):
    session = spark.newSession()
    return lambda *args: cli.run(
        session, cli.parse_args([*map(str, args), "--warehouse", warehouse.root])
    )


def test_failed_check_is_printed_and_sets_exit_status(run, awkward_dir, capsys):
    assert (
        run(
            "build",
            "--raw",
            awkward_dir,
            "--select",
            "stg_salesperson",
            "stg_territory",
        )
        == 0
    )
    assert run("check", "--select", "stg_territory") == 0
    assert run("check", "--select", "stg_salesperson") == 1
    assert "full_name" in capsys.readouterr().out


def test_failed_job_is_logged_and_sets_exit_status(run, awkward_dir, caplog):
    assert run("build") == 1
    assert "raw table country_region is neither at" in caplog.text
    assert run("extract-rates", "--raw", awkward_dir, "--strict") == 1
    assert "10 failures in the rate feed" in caplog.text


def test_snapshot_preserves_price_history_across_builds(run, warehouse, tmp_path):
    for as_of, price in (("2013-01-01", 50), ("2013-02-01", 150)):
        raw_dir = write_tables(
            tmp_path / as_of,
            **CLEAN_TABLES | {"product": [make_product(1, list_price=price)]},
        )
        assert run("build", "--raw", raw_dir) == 0
        assert run("snapshot", "--as-of", as_of) == 0
    tiers = warehouse.read("history.dim_product").selectExpr(
        "discrete_price", "string(valid_until)"
    )
    assert_rows_equal(tiers, [("LOW", "2013-01-31"), ("MEDIUM", None)])
    assert (
        warehouse.read("history.dim_salesperson").count()
        == warehouse.read("history.dim_territory").count()
        == 1
    )


def test_fetch_rates_stores_raw_response(run, warehouse, tmp_path):
    # Stub the rate service with a local file containing a synthetic rate.
    body = make_rates_body(("2013-01-02", 3.5))
    (tmp_path / "USD-2013-01-01.json").write_text(body)
    url = f"file://{tmp_path}/{{currency}}-{{start_date}}.json"
    assert (
        run("fetch-rates", "--url", url, "--start", "2013-01-01", "--end", "2013-01-31")
        == 0
    )
    assert_rows_equal(
        warehouse.read("extract.rate_response").select("currency", "body"),
        [("USD", body)],
    )


def test_report_accepts_parameters_as_options_and_saves_result(
    run, warehouse, clean_dir
):
    assert (
        run(
            "report",
            "top_products_by_category",
            "--n",
            1,
            "--raw",
            clean_dir,
            "--save-as",
            "reports.best",
        )
        == 0
    )
    assert_rows_equal(
        warehouse.read("reports.best").select("product_rank", "product_id"), [(1, 1)]
    )


@pytest.mark.parametrize(
    "words", [[], ["report"], *(["report", name] for name in REPORTS)], ids=" ".join
)
def test_help_does_not_require_spark_session(words, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*words, "--help"])
    assert " ".join(["usage: starloom", *words]) in capsys.readouterr().out


def test_merged_and_streamed_fact_tables_match(
    run, warehouse, clean_dir, tmp_path, capsys
):
    inbox = tmp_path / "inbox" / "sales_order_detail"
    inbox.mkdir(parents=True)
    for i, row in enumerate(CLEAN_TABLES["sales_order_detail"]):
        pq.write_table(
            make_arrow_table("sales_order_detail", [row]), inbox / f"{i}.parquet"
        )
    assert (
        run(
            "stream",
            "fact_sales",
            "--inbox",
            inbox.parent,
            "--files-per-batch",
            2,
            "--raw",
            clean_dir,
        )
        == 0
    )
    assert run("merge", "fact", "--raw", clean_dir) == 0
    assert run("restate", "--raw", clean_dir) == 0

    capsys.readouterr()
    run("compact", "live.fact_sales")
    assert (
        capsys.readouterr().out.split()
        == warehouse.table("live.fact_sales").superseded_folders()
        != []
    )
    run("tables")
    run(
        "diff",
        "live.fact_sales",
        "main.fact_sales_incremental",
        "--key",
        "sales_fact_key",
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert "|live.fact_sales|19|3|" in output
    assert "|line_total_pln|3|0|0|0|" in output


def test_registered_views_are_visible_to_other_sessions(spark, run, warehouse):
    warehouse.replace("reports.numbers", spark.range(2))
    assert run("register") == 0
    assert_rows_equal(spark.table("reports.numbers"), [(0,), (1,)])
    warehouse.replace("reports.numbers", spark.range(1))
    Warehouse(spark, f"{warehouse.root}-other").replace(
        "reports.numbers", spark.range(5)
    )
    assert_rows_equal(spark.table("reports.numbers"), [(0,)])


def test_build_currency_applies_to_subsequent_jobs(spark, run, warehouse, tmp_path):
    tables = CLEAN_TABLES | {
        "currency_rate_data": [rate("2013-01-01", 3), rate("2013-01-01", 5, "gbp")]
    }
    raw_tables = load_raw_tables(spark, write_tables(tmp_path / "raw", **tables))
    for name in tables:
        warehouse.replace(f"extract.{name}", raw_tables[name])
    raw_tables["sales_order_detail"].write.parquet(
        str(tmp_path / "inbox" / "sales_order_detail")
    )
    assert run("build", "--currency", "GBP", "--ignore-case") == 0
    initial_dirs = warehouse.table("main.fact_sales").folders()
    assert run("restate", "--table", "main.fact_sales") == 0
    assert warehouse.table("main.fact_sales").folders() == initial_dirs

    updated_orders = [order(1, "2013-05-01"), order(2, "2013-03-04")]
    warehouse.replace(
        "extract.sales_order_header",
        make_raw_df(spark, "sales_order_header", updated_orders),
    )
    assert (
        run("correct")
        == run("merge", "fact")
        == run("stream", "fact_sales", "--inbox", tmp_path / "inbox")
        == 0
    )
    for name in ("main.fact_sales", "main.fact_sales_incremental", "live.fact_sales"):
        actual = warehouse.read(name).select("order_date_key", "line_total_pln")
        assert_rows_equal(actual, [(20130501, 50), (20130501, 100), (20130304, 50)])
    assert run("report", "sales_calendar_rollup", "--save-as", "reports.rollup") == 0
    assert_rows_equal(
        warehouse.read("reports.rollup")
        .filter("grain = 'total'")
        .select("revenue_pln"),
        [(200,)],
    )
    with pytest.raises(ValueError, match="was written with"):
        run("merge", "fact", "--currency", "USD")


def test_run_cleans_up_only_its_own_checkpoints(clean_dir, tmp_path):
    checkpoint_dir = tmp_path / "shared"
    checkpoint_dir.mkdir()
    (checkpoint_dir / "of-another-job").touch()
    args = [
        "report",
        "order_sequence_numbers",
        "--raw",
        clean_dir,
        "--warehouse",
        tmp_path / "warehouse",
    ]
    command = [
        sys.executable,
        "-m",
        "starloom",
        *args,
        "--conf",
        f"spark.checkpoint.dir={checkpoint_dir}",
    ]
    root = Path(starloom.__file__).parents[1]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=300, check=True
    )
    assert "sequence_number" in result.stdout
    assert len(list(checkpoint_dir.glob("starloom-*"))) == 1
    assert [path.name for path in checkpoint_dir.rglob("*") if path.is_file()] == [
        "of-another-job"
    ]
