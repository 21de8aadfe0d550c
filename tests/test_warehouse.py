from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.files import Folder
from starloom.operators.merge import merge_aggregates, insert_missing, upsert
from starloom.scratch import materialize, get_scratch_dir
from starloom.warehouse import WAREHOUSE_SETTING, MissingTableError, Warehouse
from tests.samples import make_df
from tests.support import assert_rows_equal

INITIAL_ROWS = [(1, 10), (2, 20), (11, 30), (-11, 40), (None, 50)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "id bigint, amount bigint", values)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("main.amounts")
    table.replace(rows(*INITIAL_ROWS), partition_by="id div 10", progress={"batch": 1})
    return table


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table("main.absent").exists()
    with pytest.raises(MissingTableError):
        warehouse.read("main.absent")


@pytest.mark.parametrize("name", ["amounts", "main.", "../main.amounts", "main.a/b"])
def test_rejects_malformed_table_names_and_path_traversal(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_replace_preserves_earlier_snapshots(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 1").select("amount"))
    assert_rows_equal(table.read(), [(10,)])
    assert_rows_equal(snapshot_df, INITIAL_ROWS)
    assert table.progress() == {}
    (superseded_folder,) = table.superseded_folders()
    assert all(superseded_folder in file for file in snapshot_df.inputFiles())


def test_read_returns_latest_version_from_another_writer(warehouse, table, rows):
    for amount in (1, 2):
        warehouse.replace(table.name, rows((1, amount)))
    assert_rows_equal(table.read(), [(1, 2)])


def test_failed_write_leaves_rows_and_progress_unchanged(table):
    failing_df = table.read().withColumn(
        "amount",
        F.when(F.col("id") == 11, F.raise_error("stop")).otherwise(F.col("id")),
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df, progress={"batch": 2})
    assert_rows_equal(table.read(), INITIAL_ROWS)
    assert table.progress() == {"batch": 1}


def test_append_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="main.amounts holds"):
        table.append(table.read().drop("amount"))


def test_publish_does_not_overwrite_existing_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("1.json", b"first")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", b"second")
    assert folder.read_text("1.json") == "first"


def test_upsert_rewrites_only_affected_partitions(table, rows):
    unaffected_folders, (rewritten_folder,) = table.folders(["1", "-1"]), table.folders(
        ["0"]
    )
    upsert(table, rows((2, 21), (None, 51), (25, 60)), ["id"], {"batch": 2})
    assert_rows_equal(
        table.read(), [(1, 10), (2, 21), (11, 30), (-11, 40), (None, 51), (25, 60)]
    )
    assert table.folders(["1", "-1"]) == unaffected_folders
    assert table.superseded_folders() == [f"{table.location}/{rewritten_folder}"]
    assert table.progress() == {"batch": 2}


def test_insert_skips_existing_keys_and_compaction_preserves_rows(table, rows):
    insert_missing(table, rows((2, 21), (3, 30)), "id")
    insert_missing(table, rows(), "id")
    assert len(table.folders(["0"])) == 2
    table.compact()
    assert len(table.folders(["0"])) == 1
    assert_rows_equal(table.read(), [*INITIAL_ROWS, (3, 30)])
    assert table.progress() == {"batch": 1}


def test_merge_aggregates_adds_increments_to_existing_totals(table, rows):
    merge_aggregates(
        table,
        rows((1, 5), (30, 1)),
        lambda df: df.groupBy("id").agg(F.sum("amount").alias("amount")),
    )
    assert_rows_equal(table.read(), [(1, 15), *INITIAL_ROWS[1:], (30, 1)])


def test_tables_can_be_queried_with_sql(spark, warehouse, table, rows):
    warehouse.replace("extract.plain", rows((1, 2)))
    warehouse.table("staging.nothing").create_if_missing({"group": "string"})
    warehouse.register_views()
    partitions = [0, 0, 1, -1, 0]
    assert_rows_equal(
        spark.sql("SELECT * FROM main.amounts"),
        [(*row, part) for row, part in zip(INITIAL_ROWS, partitions)],
    )
    assert_rows_equal(spark.sql("SELECT * FROM extract.plain"), [(1, 2)])
    assert_rows_equal(spark.sql("SELECT `group` FROM staging.nothing"), [])


def test_warehouse_root_uses_session_config_or_defaults_to_scratch_dir(spark, tmp_path):
    assert Warehouse.of_session(spark).root.startswith(get_scratch_dir(spark))
    session = spark.newSession()
    session.conf.set(WAREHOUSE_SETTING, str(tmp_path))
    assert Warehouse.of_session(session).root == str(tmp_path)


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows(*INITIAL_ROWS))
    assert_rows_equal(materialized_df, INITIAL_ROWS)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_except_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session)
    session.sparkContext.master = "local[2]"
    get_scratch_dir(session)
    assert (
        Path(*session.sparkContext.setCheckpointDir.call_args.args).parent == tmp_path
    )


@pytest.mark.parametrize("partition_by", [None, "id % 2"])
def test_dictionary_encoding_applies_to_strings_but_not_ids_or_amounts(
    spark, warehouse, partition_by
):
    sales = spark.range(2_000, numPartitions=1).selectExpr(
        "id % 4 AS id", "id % 3 * 1.5 AS amount", "'web' AS channel"
    )
    assert_rows_equal(
        warehouse.replace("main.sales", sales, partition_by), sales.collect()
    )
    row_group = pq.read_metadata(
        next(Path(warehouse.root).rglob("*.parquet"))
    ).row_group(0)
    assert ["DICTIONARY" in str(row_group.column(i).encodings) for i in range(3)] == [
        False,
        False,
        True,
    ]
