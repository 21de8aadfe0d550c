"""Test large-scale query plans on small tables by scaling Spark's thresholds down to match."""

import re
from contextlib import contextmanager
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from starloom.incremental import corrections, fact
from starloom.incremental import sql as merge_sql
from starloom.mining import baskets, recommendations
from starloom.mining import sql as mining_sql
from starloom.models import publish
from starloom.models.sales_data import SalesData
from starloom.models.sql import FACT_SALES
from starloom.operators import components, itemsets, merge, sieve, skew
from starloom.operators.merge import prune_by_key_ranges
from starloom.quality import reconciliation, repair
from starloom.quality import sql as quality_sql
from starloom.reports import customers, orders, products, sales, sql
from starloom.scratch import materialize
from starloom.sources.catalog import LazyTables, load_raw_tables
from starloom.warehouse import Warehouse
from tests.samples import CLEAN_TABLES, make_order_line, order, write_tables
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan

LINE_COUNT = 30_000
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.minPartitionNum": "6",
    # Match a session that the library has not configured.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def cluster_like(spark):
    session = spark.newSession()
    for name, value in SKEW_JOIN_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write synthetic sales data in which one order and one product each account for a third of the lines."""
    input_dir = write_tables(tmp_path_factory.mktemp("skewed"), **CLEAN_TABLES)
    timestamp_expr = "TIMESTAMP_NTZ '2013-03-01' + make_dt_interval(int(id % 90))"
    headers = spark.range(LINE_COUNT // 10).selectExpr(
        "id AS sales_order_id",
        "string(id) AS sales_order_number",
        "5 AS status",
        "1 AS online_order_flag",
        *(
            f"id % 7 AS {name}"
            for name in ("customer_id", "sales_person_id", "territory_id")
        ),
        *(
            f"{timestamp_expr} AS {name}"
            for name in ("order_date", "due_date", "ship_date", "modified_date")
        ),
        *(
            f"12.5 AS {name}"
            for name in ("sub_total", "tax_amt", "freight", "total_due")
        ),
    )
    details = spark.range(LINE_COUNT, numPartitions=6).selectExpr(
        "id AS sales_order_detail_id",
        "if(id % 3 = 0, 1, id div 10) AS sales_order_id",
        "if(id % 3 = 1, 1, id % 997) AS product_id",
        "int(id % 5) AS order_qty",
        "cast(abs(hash(id)) / 10000 AS decimal(19,4)) AS unit_price",
        "0.05 AS unit_price_discount",
        f"{timestamp_expr} AS modified_date",
    )
    landing = Warehouse(spark, input_dir)
    landing.replace("extract.sales_order_header", headers)
    landing.replace("extract.sales_order_detail", details)
    return input_dir


def get_skew_join_keys(df) -> set[str]:
    """Execute the query and return the keys of the joins that Spark optimized for skew."""
    df.collect()
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_physical_plan(df)))


def test_hot_keys_require_both_high_row_count_and_large_share(spark):
    def find_hot_keys(row_count: int, key_expr: str) -> list:
        return skew.hot_keys(
            spark.range(row_count).selectExpr(f"{key_expr} AS key"), "key"
        )

    skewed_key = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END"
    assert find_hot_keys(900_000, skewed_key) == [-1]
    assert (
        find_hot_keys(90_000, skewed_key)
        == find_hot_keys(0, skewed_key)
        == find_hot_keys(40_000_000, "id % 200")
        == []
    )


def test_hot_keys_are_cached_until_table_changes(cluster_like, tmp_path, monkeypatch):
    path = str(tmp_path / "lines")
    probe_spy = Mock(wraps=skew._frequent_values)
    monkeypatch.setattr(skew, "_frequent_values", probe_spy)

    def find_hot_keys(key: str) -> list:
        return sorted(skew.hot_keys(cluster_like.read.parquet(path), key))

    cluster_like.range(300_000).selectExpr("1 AS a", "2 AS b").write.parquet(path)
    assert (
        find_hot_keys("a"),
        find_hot_keys("b"),
        find_hot_keys("a"),
        probe_spy.call_count,
    ) == ([1], [2], [1], 2)
    cluster_like.range(300_000).selectExpr("3 AS a", "2 AS b").write.parquet(
        path, mode="append"
    )
    assert (find_hot_keys("a"), probe_spy.call_count) == ([1, 3], 3)


@pytest.fixture
def repeats_are_hot(monkeypatch):
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_ROWS", 2)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(cluster_like, repeats_are_hot, how):
    skewed_key = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = cluster_like.range(600, numPartitions=6).selectExpr(
        skewed_key, "id % 2 = 0 AS flag", "id % 5 AS value"
    )
    # The lookup table has a narrower key type, duplicate keys, a null key and no match for one of the hot keys.
    lookup_df = cluster_like.range(100).selectExpr(
        "nullif(int(id div 2), 0) AS key", "true AS flag", "id AS label"
    )
    salted_df = skew.lookup(df, lookup_df, ["key", "flag"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_rows_equal(salted_df, df.join(lookup_df, ["key", "flag"], how).collect())


def test_lookup_respects_broadcast_threshold(spark, cluster_like):
    def get_lookup_plan(session, lookup_row_count: int) -> str:
        return get_physical_plan(
            skew.lookup(session.range(100), session.range(lookup_row_count), "id")
        )

    assert "BroadcastHashJoin" in get_lookup_plan(spark, 1_000)
    assert "Broadcast" not in get_lookup_plan(spark, 10**18) + get_lookup_plan(
        cluster_like, 1_000
    )


def test_lookup_distributes_duplicate_rows_without_aqe(cluster_like):
    cluster_like.conf.set("spark.sql.adaptive.enabled", "false")
    cluster_like.conf.set("spark.sql.shuffle.partitions", "16")
    df = cluster_like.range(900_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 1, id) AS id"
    )
    joined_df = skew.lookup(df, cluster_like.range(900_000), "id", "inner")
    sizes = [
        size
        for _, size in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 900_000
    assert max(sizes) < 900_000 / 7


@pytest.fixture
def largest_tasks(cluster_like, repeats_are_hot, monkeypatch):
    """Disable AQE and record (total rows, max rows per task) for each materialized intermediate result."""
    cluster_like.conf.set("spark.sql.adaptive.enabled", "false")
    cluster_like.conf.set("spark.sql.files.minPartitionNum", "8")
    sizes = []

    def materialize_and_record_sizes(df):
        materialized_df = materialize(df)
        rows_per_task = [
            size
            for _, size in materialized_df.groupBy(F.input_file_name())
            .count()
            .collect()
        ]
        sizes.append((sum(rows_per_task), max(rows_per_task, default=0)))
        return materialized_df

    for module in (components, itemsets):
        monkeypatch.setattr(module, "materialize", materialize_and_record_sizes)
    return sizes


def test_pair_in_every_basket_is_distributed_across_tasks(cluster_like, largest_tasks):
    basket_items = cluster_like.range(6_000, numPartitions=8).selectExpr(
        "id div 2 AS basket", "id % 2 AS item"
    )
    assert_rows_equal(
        itemsets.find_frequent_itemsets(basket_items, 5, 3), [([0, 1], 3_000)]
    )
    assert (
        max(
            max_task_rows / total_rows
            for total_rows, max_task_rows in largest_tasks
            if total_rows >= 3_000
        )
        < 0.6
    )


def test_star_component_is_distributed_across_tasks(cluster_like, largest_tasks):
    nodes = cluster_like.range(3_000, numPartitions=8)
    # All leaves merge into this hub in one iteration; the separate chain forces a second iteration.
    hub = nodes.agg(F.min_by("id", F.xxhash64(F.lit(0), "id"))).first()[0]
    chain = cluster_like.range(-20, -1).selectExpr("id AS a", "id + 1 AS b")
    result = components.connected_components(
        nodes.selectExpr("id AS a", f"bigint({hub}) AS b").union(chain)
    )
    assert_rows_equal(
        result.groupBy("component", "size").count(), [(0, 3_000, 3_000), (-20, 20, 20)]
    )
    assert (
        max(
            max_task_rows / total_rows
            for total_rows, max_task_rows in largest_tasks
            if total_rows >= 3_000
        )
        < 0.6
    )


@pytest.mark.parametrize(
    "job",
    [
        repair.fact_sales_quarantine,
        sales.sales_calendar_rollup,
        sales.sales_wide_export,
    ],
)
def test_order_lines_are_scanned_only_for_skew_detection_and_join(
    cluster_like, clean_dir, monkeypatch, job
):
    rows_read = cluster_like.sparkContext.accumulator(0)
    load_table = LazyTables.__missing__
    details = load_raw_tables(cluster_like, clean_dir)["sales_order_detail"]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def load_instrumented_table(tables, name):
        instrumented_df = details.mapInArrow(count_rows, details.schema)
        return (
            instrumented_df
            if name == "sales_order_detail"
            else load_table(tables, name)
        )

    monkeypatch.setattr(LazyTables, "__missing__", load_instrumented_table)
    job(cluster_like, clean_dir).collect()
    assert 1 <= rows_read.value / len(CLEAN_TABLES["sales_order_detail"]) <= 2


def test_single_old_key_in_batch_does_not_trigger_full_scan(cluster_like):
    history_df = materialize(cluster_like.range(1_000_000, numPartitions=10))
    batch_df = cluster_like.range(999_900, 1_000_000).union(cluster_like.range(7, 8))
    pruned_df = prune_by_key_ranges(history_df, batch_df, "id")
    assert_rows_equal(pruned_df, batch_df.collect())
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 200_000


HOT_KEY_REFERENCE_SQL = {
    publish.fact_sales: FACT_SALES,
    sales.sales_cube: sql.SALES_CUBE,
    sales.sales_wide_export: sql.SALES_WIDE_EXPORT,
    reconciliation.source_to_fact_reconciliation: quality_sql.SOURCE_TO_FACT_RECONCILIATION,
    repair.fact_sales_quarantine: quality_sql.QUARANTINED_KEYS,
}


@pytest.mark.parametrize("job", HOT_KEY_REFERENCE_SQL, ids=lambda job: job.__name__)
def test_salting_preserves_results(cluster_like, awkward_dir, repeats_are_hot, job):
    assert "_salt" in get_physical_plan(SalesData(cluster_like, awkward_dir).lines)
    assert_matches_sql(
        job(cluster_like, awkward_dir), awkward_dir, HOT_KEY_REFERENCE_SQL[job]
    )


def test_fact_sales_uses_skew_join_for_hot_order(cluster_like, skewed_dir):
    assert get_skew_join_keys(
        SalesData(cluster_like, skewed_dir).models["fact_sales"]
    ) == {"sales_order_id"}


@pytest.mark.parametrize(
    ("report", "hot_keys"),
    [
        (sales.sales_calendar_rollup, {"sales_order_id"}),
        (sales.weekly_sales_by_price_tier, {"sales_order_id", "product_id"}),
        (products.product_profitability, {"sales_order_id"}),
    ],
)
def test_reports_use_skew_joins_for_hot_keys(
    cluster_like, skewed_dir, report, hot_keys
):
    assert get_skew_join_keys(report(cluster_like, skewed_dir)) == hot_keys


def test_skewed_partition_is_written_by_multiple_tasks(cluster_like, tmp_path):
    df = cluster_like.range(LINE_COUNT, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 200) AS month"
    )
    table = Warehouse(cluster_like, str(tmp_path)).table("main.months")
    table.replace(df, partition_by="month")
    assert len(table.read(["0"]).inputFiles()) == 6
    assert table.read().count() == LINE_COUNT


def test_order_totals_are_partially_aggregated_before_shuffle(cluster_like, skewed_dir):
    totals = SalesData(cluster_like, skewed_dir).orders
    assert re.search(
        r"Exchange hashpartitioning\(sales_order_id.*\n.*partial_sum",
        get_physical_plan(totals),
    )
    assert get_skew_join_keys(totals) == set()


def test_report_prunes_unused_columns(spark, awkward_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(orders.order_totals_by_channel(spark, awkward_dir)),
    )
    columns = {re.sub(r"#\w+", "", scan) for scan in scans}
    assert columns == {
        "sales_order_id",
        "sales_order_id,order_date,status,online_order_flag,sub_total,tax_amt,freight,total_due",
    }


STAGED_SALES_REFERENCE_SQL = {
    sales.sales_calendar_rollup: sql.SALES_CALENDAR_ROLLUP,
    sales.sales_territory_rollup: sql.SALES_TERRITORY_ROLLUP,
    sales.sales_cube: sql.SALES_CUBE,
    sales.sales_wide_export: sql.SALES_WIDE_EXPORT,
    orders.order_totals_by_channel: sql.ORDER_TOTALS_BY_CHANNEL,
    orders.salesperson_performance: sql.SALESPERSON_PERFORMANCE,
    products.product_profitability: sql.PRODUCT_PROFITABILITY,
    customers.customer_cohort_retention: sql.CUSTOMER_COHORT_RETENTION,
    baskets.products_bought_together: mining_sql.PRODUCTS_BOUGHT_TOGETHER,
}


@pytest.fixture
def dealt_to_many_tasks(spark, monkeypatch, request):
    """Lower ROWS_PER_TASK so `row_count` rows need far more tasks than cores, and assert a stage reaches that count."""
    sc = spark.sparkContext
    min_tasks = 5 * max(8, sc.defaultParallelism)
    tracker = sc.statusTracker()

    @contextmanager
    def assert_parallelism(row_count: int):
        monkeypatch.setattr(skew, "ROWS_PER_TASK", row_count / min_tasks, raising=False)
        sc.setLocalProperty("spark.jobGroup.id", request.node.name)
        try:
            yield
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        assert max(stage.numTasks for stage in stages if stage) >= min_tasks

    return assert_parallelism


def test_scoring_parallelism_scales_with_candidate_count(spark, dealt_to_many_tasks):
    purchases = spark.range(400).selectExpr(
        "id AS customer_id", "id AS sales_order_id", "id % 20 AS product_id"
    )
    expected = [
        (customer, item)
        for customer in range(400)
        for item in [n for n in range(20) if n != customer % 20][:10]
    ]
    with dealt_to_many_tasks(row_count=4_000):
        assert_rows_equal(
            recommendations.recommend(purchases).select("customer_id", "product_id"),
            expected,
        )


def test_customer_skew_does_not_change_recommendations(spark, repeats_are_hot):
    purchases = spark.range(30).selectExpr(
        "greatest(id, 9) AS customer_id", "id AS sales_order_id", "id AS product_id"
    )
    result = (
        recommendations.recommend(purchases)
        .filter("customer_id = 9")
        .select("recommendation_rank", "product_id")
    )
    assert_rows_equal(result, enumerate(range(10, 20), 1))


def test_pruning_by_sparse_keys_stays_within_jit_method_size_limit(
    cluster_like, capsys
):
    history_df = materialize(cluster_like.range(500_000))
    batch_df = cluster_like.range(0, 500_000, 500)
    pruned_df = prune_by_key_ranges(history_df, batch_df, "id")
    pruned_df.explain("codegen")
    # The JVM only JIT-compiles methods of up to 8,000 bytes, and downstream operators share the scan's method.
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000 / 2
    )
    assert batch_df.subtract(pruned_df).isEmpty()


@pytest.mark.parametrize(
    ("max_words", "most_in_doubt"), [(sieve.MAX_WORDS, 1_500), (1, 10_001)]
)
def test_candidate_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, max_words, most_in_doubt
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(-5_000, 5_001).selectExpr("nullif(id, 1) AS id")
    keys_df = spark.range(-5_000, 5_000, 10).selectExpr("int(id) AS id")
    candidates_df, unmatched_df = sieve.split_by_candidate_keys(df, keys_df, "id")
    assert_rows_equal(candidates_df.union(unmatched_df), df.collect())
    assert (
        unmatched_df.join(keys_df, "id").isEmpty()
        and candidates_df.count() <= most_in_doubt
    )


def test_incremental_merge_without_broadcast_matches_reference_sql(
    cluster_like, awkward_dir
):
    assert_matches_sql(
        fact.fact_sales_incremental_merge(cluster_like, awkward_dir),
        awkward_dir,
        merge_sql.MERGED_FACT,
    )


def test_corrections_do_not_join_or_aggregate_unaffected_rows(
    cluster_like, tmp_path, monkeypatch
):
    headers = [order(n, "2013-01-10") for n in range(300)]
    tables = {
        "sales_order_header": headers,
        "sales_order_header_later": [order(1, "2013-02-10"), *headers[2:]],
        "sales_order_detail": [make_order_line(n, n) for n in (1, 7, *range(300))],
    }
    input_dir = write_tables(tmp_path, **CLEAN_TABLES | tables)
    lookup_spy = Mock(wraps=merge.lookup)
    count_spy = Mock(wraps=corrections._counted)
    monkeypatch.setattr(merge, "lookup", lookup_spy)
    monkeypatch.setattr(corrections, "_counted", count_spy)
    corrected_df = corrections.fact_sales_order_corrections(cluster_like, input_dir)
    assert_matches_sql(corrected_df, input_dir, merge_sql.CORRECTED_LINES)
    assert (
        max(
            call.args[0].count()
            for call in lookup_spy.call_args_list + count_spy.call_args_list
        )
        < 30
    )


def test_charge_allocation_parallelism_scales_with_line_count(
    cluster_like, tmp_path, dealt_to_many_tasks
):
    headers = [order(n, "2013-01-10", tax_amt=4, freight=2) for n in range(200)]
    details = [make_order_line(n, n // 2) for n in (0, *range(400))]
    input_dir = write_tables(
        tmp_path, sales_order_header=headers, sales_order_detail=details
    )
    with dealt_to_many_tasks(row_count=len(headers) + len(details)):
        charges = orders.order_charge_allocation(cluster_like, input_dir).drop(
            "line_total"
        )
        assert_rows_equal(charges, [(n, n // 2, 2, 1) for n in range(400)])


@pytest.fixture(scope="module")
def bundle_dir(tmp_path_factory):
    """Write 20 orders of the same five products, giving 200 pair occurrences."""
    headers = [order(n, "2013-01-10") for n in range(20)]
    details = [make_order_line(n, n // 5) | {"product_id": n % 5} for n in range(100)]
    return write_tables(
        tmp_path_factory.mktemp("bundle"),
        sales_order_header=headers,
        sales_order_detail=details,
    )


def test_affinity_group_parallelism_scales_with_edge_count(
    spark, bundle_dir, dealt_to_many_tasks
):
    with dealt_to_many_tasks(row_count=200):
        assert_rows_equal(
            baskets.product_affinity_groups(spark, bundle_dir),
            [(n, 0, 5) for n in range(5)],
        )


def test_partial_counts_of_hot_pairs_sum_to_correct_totals(
    spark, bundle_dir, repeats_are_hot, dealt_to_many_tasks
):
    with dealt_to_many_tasks(row_count=200):
        pairs = baskets.products_bought_together(spark, bundle_dir)
        assert_matches_sql(pairs, bundle_dir, mining_sql.PRODUCTS_BOUGHT_TOGETHER)


def test_itemset_counting_parallelism_scales_with_input_size(
    spark, bundle_dir, dealt_to_many_tasks
):
    with dealt_to_many_tasks(row_count=200):
        itemsets_df = baskets.frequent_product_sets(spark, bundle_dir)
        assert_matches_sql(itemsets_df, bundle_dir, mining_sql.FREQUENT_PRODUCT_SETS)


def test_deduplication_parallelism_scales_with_batch_size(
    cluster_like, tmp_path, repeats_are_hot, dealt_to_many_tasks
):
    table = Warehouse(cluster_like, str(tmp_path)).table("live.lines")
    table.replace(cluster_like.range(100).selectExpr("id", "-id AS amount"))
    keys_df = cluster_like.range(3_000).selectExpr("if(id < 2000, id div 2, 500) AS id")
    with dealt_to_many_tasks(row_count=3_000):
        merge.insert_missing(table, keys_df.selectExpr("id", "-id AS amount"), "id")
    assert_rows_equal(table.read(), [(n, -n) for n in range(1_000)])


def test_purchases_parallelism_scales_with_line_count(
    cluster_like, skewed_dir, repeats_are_hot, dealt_to_many_tasks
):
    expected = (
        SalesData(cluster_like, skewed_dir)
        .lines.groupBy("sales_order_id", "product_id")
        .count()
        .collect()
    )
    with dealt_to_many_tasks(row_count=LINE_COUNT):
        purchases = SalesData(cluster_like, skewed_dir).purchases
        assert_rows_equal(
            purchases.select("sales_order_id", "product_id", "line_count"), expected
        )


def test_group_sizing_parallelism_scales_with_input_size(
    cluster_like, repeats_are_hot, dealt_to_many_tasks
):
    df = cluster_like.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id div 6 END AS key"
    )
    with dealt_to_many_tasks(row_count=3_000):
        sizes = skew.find_oversized_groups(df, ["key"], 1)
        assert_rows_equal(
            sizes, [(-1, 1_000), (None, 1_000), *((key, 2) for key in range(500))]
        )


def test_pair_counting_bounds_task_size_without_broadcast(
    cluster_like, largest_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    basket_items = cluster_like.range(6_000, numPartitions=30)
    basket_items = basket_items.selectExpr(
        "id div 2 AS basket", "if(id % 2 = 0, -1, id div 10) AS item"
    )
    assert_rows_equal(
        baskets.count_product_pairs(basket_items, 5),
        [(-1, item, 5, 3_000, 5) for item in range(600)],
    )
    assert max(max_task_rows for _, max_task_rows in largest_tasks) <= 600


def test_itemset_expansion_bounds_task_size_without_broadcast(
    cluster_like, largest_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    basket_items = cluster_like.range(6_000, numPartitions=30).selectExpr(
        "id div 3 AS basket", "id % 1200 AS item"
    )
    offset_sets = ([0, 1], [0, 2], [1, 2], [0, 1, 2])
    expected = [
        ([first + offset for offset in offsets], 5)
        for first in range(0, 1_200, 3)
        for offsets in offset_sets
    ]
    assert_rows_equal(itemsets.find_frequent_itemsets(basket_items, 5, 3), expected)
    assert max(max_task_rows for _, max_task_rows in largest_tasks) <= 400


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_parallelism_scales_with_row_count(cluster_like, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    df = cluster_like.range(600)
    lookup_df = cluster_like.range(0, 900, 3)
    joined_df = skew.lookup(df, lookup_df, "id", how, row_count=600)
    assert re.findall(
        r"hashpartitioning\(id#\w+, (\d+)\)", get_physical_plan(joined_df)
    ) == ["30", "30"]
    assert_rows_equal(joined_df, df.join(lookup_df, "id", how).collect())


def test_pairs_without_hot_items_are_counted_without_extra_shuffle(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    basket_items = cluster_like.range(600).selectExpr(
        "id div 2 AS basket", "id % 120 AS item"
    )
    pairs = itemsets.find_frequent_pairs(basket_items, 5).frequent
    assert re.findall(
        r"hashpartitioning\(item_a#.*, (\d+)\)", get_physical_plan(pairs)
    ) == ["15"]
    assert_rows_equal(pairs, [(item, item + 1, 5) for item in range(0, 120, 2)])
