"""Read raw data as a stream and apply each micro-batch to a table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.catalog import RAW_COLUMNS
from starloom.warehouse import Table, to_ddl

# A partition is compacted into a single folder once appends push its folder count above this threshold.
MAX_FOLDERS = 32

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_stream(
    spark: SparkSession, folder: str, raw_table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` using the declared schema of `raw_table`."""
    reader = spark.readStream.schema(to_ddl(RAW_COLUMNS[raw_table]))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. Every write for the batch must record its `progress`."""

    rows: DataFrame
    number: int

    @property
    def progress(self) -> dict:
        return {"batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        return table.progress().get("batch", -1) < self.number


def compact_if_needed(
    table: Table, fold: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    table.compact(MAX_FOLDERS, fold)


def start_stream(
    stream: DataFrame,
    target: Table,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    state_partitions: int | None = None,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` for each micro-batch not yet committed to `target`.

    Spark can replay the last batch after a restart; the batch ID committed with the table's data
    shows whether it was already applied. The checkpoint is stored in the table's directory, since
    neither is usable without the other. The query stops once it has caught up, unless `every` sets a
    trigger interval such as '1 minute'. `state_partitions` sets the number of state store partitions
    for a streaming aggregation. Partitions of `target` that exceed `MAX_FOLDERS` are compacted,
    applying the `fold` transform if provided.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if (batch := MicroBatch(batch_df, batch_id)).is_new_to(target):
            process_batch(batch)
            compact_if_needed(target, fold)
        else:
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("overwrite").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    # There is no per-query shuffle partitions option, but a query copies the session config when it starts.
    conf = stream.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, state_partitions or original_partitions)
    try:
        return writer.start(checkpointLocation=f"{target.location}/_checkpoint")
    finally:
        conf.set(_SHUFFLE_PARTITIONS, original_partitions)
