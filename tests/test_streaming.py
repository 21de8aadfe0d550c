"""Test that each stream's final output matches a batch job over the full input, even after failures and restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starloom.models.graph import derive_models
from starloom.models.products import summarize_ratings
from starloom.models.rates import Pricing, compute_rate_changes
from starloom.models.sales import build_sales_lines, get_shipped_orders
from starloom.sources.catalog import load_raw_tables
from starloom.streaming import lines, runtime, summaries
from starloom.streaming.runtime import read_stream
from starloom.warehouse import Table
from tests.samples import EDGE_CASE_TABLES, make_arrow_table, make_order_line, order
from tests.support import assert_rows_equal

DETAIL = "sales_order_detail"
HEADER = "sales_order_header"
RATES = "currency_rate_data"


def matched_lines(raw):
    return build_sales_lines(raw[HEADER], raw[DETAIL]).selectExpr(
        *(
            "sales_order_detail_id",
            "sales_order_id",
            "customer_id",
            "product_id",
            "line_total",
        ),
        *(
            "order_date AS order_day",
            "greatest(modified_date, order_modified_date) AS complete_at",
        ),
    )


def daily_sales(raw):
    grouped = get_shipped_orders(raw[HEADER]).groupBy(
        F.col("order_date").alias("order_day"), "territory_id"
    )
    count_exprs = [
        "count(*) AS order_count",
        "sum(int(online_order_flag)) AS online_orders",
    ]
    return grouped.agg(
        *map(
            F.expr,
            [
                *count_exprs,
                "sum(sub_total) AS sub_total",
                "sum(total_due) AS total_due",
            ],
        )
    )


def line_faults(raw):
    joined_df = raw[DETAIL].join(
        raw[HEADER].drop("modified_date"), "sales_order_id", "left"
    )
    grouped = joined_df.join(raw["product"], "product_id", "left").groupBy(
        F.to_date("modified_date").alias("modified_day")
    )
    check_columns = dict(
        zip(
            summaries.LINE_QUALITY_CHECKS,
            ["order_qty", "unit_price", "unit_price_discount", "status", "name"],
        )
    )
    check_columns["failing_lines"] = ", ".join(check_columns.values())
    failure_counts = (
        F.expr(f"count(*) - count({columns}) AS {name}")
        for name, columns in check_columns.items()
    )
    return grouped.agg(F.count("*").alias("line_count"), *failure_counts)


@dataclass
class Case:
    start: Callable
    streamed: list[str]
    static: list[str]
    expected: Callable
    current: Callable = lambda df: df


CASES = [
    Case(lines.land_distinct_lines, [DETAIL], [], lambda raw: raw[DETAIL].distinct()),
    Case(
        lines.append_sales_fact,
        [DETAIL],
        [HEADER, RATES],
        lambda raw: derive_models(raw)["fact_sales"],
    ),
    Case(lines.match_lines_with_orders, [DETAIL, HEADER], [], matched_lines),
    Case(summaries.track_daily_territory_sales, [HEADER], [], daily_sales),
    Case(
        summaries.track_ratings,
        ["product_rating"],
        [],
        lambda raw: summarize_ratings(raw["product_rating"]),
        summaries.current_ratings,
    ),
    Case(
        summaries.track_current_rates,
        [RATES],
        [],
        lambda raw: compute_rate_changes(raw[RATES])
        .filter("valid_until IS NULL")
        .drop("valid_until"),
    ),
    Case(summaries.monitor_line_quality, [DETAIL], [HEADER, "product"], line_faults),
]
parametrize_streams = pytest.mark.parametrize(
    "case", CASES, ids=lambda case: case.start.__name__
)


def write_input_batch(base_dir: Path, table_name: str, rows: list[dict]) -> None:
    source_dir = base_dir / table_name
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )


@pytest.fixture
def target(warehouse):
    return warehouse.table("live.target")


@pytest.fixture
def drain(spark, awkward_dir, tmp_path, target):
    def run_stream(case: Case) -> None:
        streams = [
            read_stream(spark, str(tmp_path / name), name, files_per_batch=1)
            for name in case.streamed
        ]
        static_dfs = [load_raw_tables(spark, awkward_dir)[name] for name in case.static]
        case.start(*streams, *static_dfs, target).awaitTermination()

    return run_stream


@parametrize_streams
@pytest.mark.parametrize("stop_after_write", [False, True])
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, target, drain, monkeypatch, case, stop_after_write
):
    def write_chunk(chunk_index: int) -> None:
        for offset, name in enumerate(case.streamed, start=stop_after_write):
            write_input_batch(
                tmp_path, name, EDGE_CASE_TABLES[name][(offset - chunk_index) % 3 :: 3]
            )

    original_publish = Table._publish

    def fail_on_second_batch(table, version):
        should_fail = table.name == target.name and version.progress.get("batch") == 1
        if stop_after_write or not should_fail:
            original_publish(table, version)
        if should_fail:
            raise InterruptedError

    write_chunk(0)
    write_chunk(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Table, "_publish", fail_on_second_batch)
        drain(case)
    write_chunk(2)
    drain(case)

    expected = case.expected(load_raw_tables(spark, awkward_dir))
    assert_rows_equal(
        case.current(target.read()).select(expected.columns), expected.collect()
    )
    assert target.progress() in ({"batch": 2}, {"batch": 2} | Pricing().progress)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@parametrize_streams
def test_empty_stream_creates_empty_table(tmp_path, target, drain, case):
    for name in case.streamed:
        write_input_batch(tmp_path, name, [])
    drain(case)
    assert target.read().isEmpty()


def test_line_stays_pending_only_until_order_is_closed(
    tmp_path, target, drain, monkeypatch
):
    case = Case(lines.match_lines_with_orders, [DETAIL, HEADER], [], matched_lines)
    write_input_batch(tmp_path, DETAIL, [make_order_line(n, n) for n in (1, 2, 3)])
    write_input_batch(tmp_path, HEADER, [order(1, "2013-01-01", status=1)])
    drain(case)
    assert target.read().isEmpty()
    pending_table = target.companion("waiting_lines")
    initial_folders = pending_table.folders()
    write_input_batch(
        tmp_path,
        HEADER,
        [
            order(1, "2013-01-01", modified_date="2020-01-01"),
            order(2, "2013-01-01", status=6),
        ],
    )
    drain(case)
    assert_rows_equal(
        target.read().selectExpr("sales_order_detail_id", "year(complete_at)"),
        [(1, 2020)],
    )
    assert pending_table.folders() == initial_folders

    monkeypatch.setattr(runtime, "MAX_FOLDERS", 1)
    write_input_batch(
        tmp_path, HEADER, [order(1, "2013-01-01", modified_date="2021-01-01")]
    )
    write_input_batch(tmp_path, DETAIL, [make_order_line(4, 4)])
    drain(case)
    assert target.read().count() == 1
    assert_rows_equal(
        pending_table.read().select("sales_order_detail_id"), [(3,), (4,)]
    )


@pytest.mark.parametrize(
    "case", [CASES[0], CASES[2]], ids=lambda case: case.start.__name__
)
def test_batch_with_single_old_key_skips_intermediate_partitions(
    tmp_path, warehouse, target, drain, case
):
    ids = [n << 26 for n in range(1, 9)]
    write_input_batch(
        tmp_path, HEADER, [order(order_id, "2013-01-01") for order_id in ids]
    )
    write_input_batch(
        tmp_path,
        DETAIL,
        [
            make_order_line(line_id, line_id)
            for start in ids
            for line_id in (start, start + 1)
        ],
    )
    drain(case)
    initial_folders = {table.name: table.folders() for table in warehouse.tables()}
    # Corrupt the files in the intermediate partitions so that reading any of them would fail the batch.
    intermediate_folders = [
        f"{table.location}/{folder}"
        for table in warehouse.tables()
        for folder in table.folders(set("234567"))
    ]
    original_contents = {
        file: file.read_bytes()
        for folder in intermediate_folders
        for file in Path(folder).glob("*.parquet")
    }
    assert len(original_contents) >= 6
    for file in original_contents:
        file.write_bytes(b"spoiled")

    write_input_batch(
        tmp_path,
        DETAIL,
        [make_order_line(ids[0] + 2, ids[0]), make_order_line(ids[-1] + 2, ids[-1])],
    )
    drain(case)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert all(
        set(initial_folders[table.name]) <= set(table.folders())
        for table in warehouse.tables()
    )
    assert target.read().filter("sales_order_detail_id % 4 = 2").count() == 2


def test_ratings_batch_writes_only_affected_products_and_bounds_folder_count(
    tmp_path, target, drain, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_FOLDERS", 3)
    case = Case(summaries.track_ratings, ["product_rating"], [], summarize_ratings)
    write_input_batch(
        tmp_path,
        "product_rating",
        [{"productid": product_id} for product_id in (1, 2, 3, 1 << 20)],
    )
    write_input_batch(tmp_path, "product_rating", [{"productid": 1}])
    drain(case)
    unaffected_folders = target.folders(["1"])
    assert target.read().count() == 5 and target.superseded_folders() == []
    for _ in range(6):
        write_input_batch(tmp_path, "product_rating", [{"productid": 1}])
    drain(case)
    assert (
        len(target.folders(["0"])) <= 3
        and target.read().count() <= 6
        and target.folders(["1"]) == unaffected_folders
    )
    counts = summaries.current_ratings(target.read()).select(
        "product_id", "review_count"
    )
    assert_rows_equal(counts, [(1, 8), (2, 1), (3, 1), (1 << 20, 1)])


def test_stream_with_trigger_interval_stays_active(spark, tmp_path, target):
    write_input_batch(tmp_path, DETAIL, [make_order_line(1, 1)])
    query = lines.land_distinct_lines(
        read_stream(spark, str(tmp_path / DETAIL), DETAIL), target, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and target.read().count() == 1
    finally:
        query.stop()


def test_line_matching_limits_scans_per_batch(spark, tmp_path, target):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    write_input_batch(tmp_path, DETAIL, [make_order_line(1, 1)])
    write_input_batch(tmp_path, HEADER, [order(1, "2013-01-01")])
    details, headers = (
        read_stream(spark, str(tmp_path / name), name) for name in (DETAIL, HEADER)
    )
    lines.match_lines_with_orders(
        details.mapInArrow(count_rows, details.schema), headers, target
    ).awaitTermination()
    assert target.read().count() == 1
    assert 1 <= rows_read.value <= 7
