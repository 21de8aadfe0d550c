"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.files import Folder

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Only local sessions fall back to a temp directory."""
    context = spark.sparkContext
    scratch_dir = (
        spark.conf.get(SCRATCH_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if scratch_dir:
        return scratch_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this Spark application's scratch subdirectory."""
    app_id = spark.conf.get("spark.app.id")
    return f"{get_scratch_dir(spark).rstrip('/')}/starloom-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the scratch directory and read them back.

    This avoids recomputing a reused result and truncates its lineage. It also improves join planning
    for aggregates: with accurate size statistics, Spark broadcasts the result only if it is small,
    and otherwise shuffles both sides, which lets adaptive query execution split skewed partitions.

    The files are removed when the Spark application ends.
    """
    path = new_scratch_path(rows.sparkSession, "scratch")
    rows.write.parquet(path, mode="errorifexists")
    Folder(rows.sparkSession, path).remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so later joins and aggregations on that key do not shuffle them."""
    spark = rows.sparkSession
    table_name = f"starloom_scratch_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "scratch")
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Bucketing requires a catalog table. The plan retains the bucket spec, so the table can be dropped right away.
    rows.write.bucketBy(num_buckets, key).saveAsTable(table_name, "parquet", path=path)
    Folder(spark, path).remove_at_exit()
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
