"""Namespaced Parquet tables with atomic, crash-safe writes.

Overwriting a Parquet directory deletes it before the new data exists. To avoid that, every write
goes to a new directory and is committed by a small version file listing the table's directories.
A table is therefore always in either its old or its new state, and can be overwritten by a query
that reads from it. Nothing is ever deleted; `Table.superseded_folders` lists the directories a
retention job may remove. Each table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.files import Folder
from starloom.scratch import new_scratch_path

log = logging.getLogger(__name__)

WAREHOUSE_SETTING = "spark.starloom.warehouse"
# Partition for rows with a null partition key, and for all rows of an unpartitioned table.
DEFAULT_PARTITION = "0"
PARTITION_COLUMN = "table_partition"
_VERSIONS = "_versions"


class MissingTableError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class _Version:
    number: int
    columns: dict[str, str]
    partition_by: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string. Column names are quoted to allow reserved words."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def id_range_partition_expr(
    column: str, width: int = 1 << 26, num_partitions: int = 1024
) -> str:
    """Return a SQL expression that buckets contiguous ID ranges into a bounded number of partitions."""
    return f"pmod({column} div {width}, {num_partitions})"


def _version_file(version_number: int) -> str:
    return f"{_VERSIONS}/{version_number:010d}.json"


def _partition_key(partition_expr: str) -> Column:
    return F.expr(f"coalesce(cast({partition_expr} as bigint), {DEFAULT_PARTITION})")


def _rebalance_by_partition(df: DataFrame, partition_by: str) -> DataFrame:
    keyed_df = df.withColumn(PARTITION_COLUMN, _partition_key(partition_by))
    return keyed_df.hint("rebalance", PARTITION_COLUMN).drop(PARTITION_COLUMN)


def _get_write_options(df: DataFrame) -> dict[str, str]:
    """Disable Parquet dictionary encoding for IDs, amounts and timestamps, whose cardinality is too high to benefit."""
    high_cardinality_columns = (
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("bigint", "decimal", "timestamp"))
    )
    return {
        f"parquet.enable.dictionary#{name}": "false"
        for name in high_cardinality_columns
    }


class Table:
    """A versioned Parquet table, optionally partitioned by an integer SQL expression over its columns.

    Writers can attach `progress` metadata, such as a source's high-water mark. It is committed
    atomically with the data, so the two are always consistent.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location
        self._folder = Folder(spark, location)
        self._last_seen: _Version | None = None

    def companion(self, suffix: str) -> "Table":
        """Return an auxiliary table alongside this one for storing job state."""
        return Table(self.spark, f"{self.name}_{suffix}", f"{self.location}_{suffix}")

    def exists(self) -> bool:
        return self._latest() is not None

    def progress(self) -> dict:
        """Return the committed progress metadata, or an empty dict for a new table."""
        version = self._latest()
        return dict(version.progress) if version else {}

    def columns(self) -> dict[str, str]:
        return dict(self._current().columns)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current version's Parquet directories, relative to the table location."""
        return [
            folder
            for partition, folders in self._current().folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but include a partitioned table's `table_partition` column for partition pruning."""
        paths = [f"{self.location}/{folder}" for folder in self.folders(partitions)]
        columns = self.columns() | (
            {PARTITION_COLUMN: "bigint"} if self._current().partition_by else {}
        )
        return (
            self.spark.read.schema(to_ddl(columns))
            .options(**self._read_options())
            .parquet(*paths)
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        return self.scan(partitions).drop(PARTITION_COLUMN)

    def register(self) -> None:
        """Register `scan` as a catalog view under the table's name. Later writes refresh the view atomically."""
        folders = self.folders()
        if folders:
            path_glob = (
                folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
            )
            options = ", ".join(
                f"{name!r} = {value!r}" for name, value in self._read_options().items()
            )
            query = (
                f"SELECT * FROM parquet.`{self.location}/{path_glob}` WITH ({options})"
            )
        else:
            null_columns = (
                f"CAST(NULL AS {dtype}) AS `{column}`"
                for column, dtype in self.scan().dtypes
            )
            query = f"SELECT {', '.join(null_columns)} WHERE FALSE"
        namespace, name = self.name.split(".")
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` COMMENT {self.location!r} AS {query}"
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition keys of `df`. The result is bounded by the number of months or ID ranges."""
        partition_expr = self._current().partition_by
        if partition_expr is None:
            return set() if df.isEmpty() else {DEFAULT_PARTITION}
        return {
            str(key)
            for (key,) in df.select(_partition_key(partition_expr)).distinct().collect()
        }

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` before a write to avoid one small file per task in every partition.

        A small partition is written as one file, while a large one is still split across tasks.
        """
        partition_expr = self._current().partition_by
        return (
            _rebalance_by_partition(df, partition_expr)
            if partition_expr
            else df.hint("rebalance")
        )

    def create_if_missing(
        self, columns: Mapping[str, str], partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_Version(1, dict(columns), partition_by))

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        progress: Mapping | None = None,
    ) -> None:
        """Overwrite the table with `df`, replacing its schema, partitioning and progress metadata."""
        previous = self._latest()
        version_number = previous.number + 1 if previous else 1
        written_folders = self._write(
            _rebalance_by_partition(df, partition_by) if partition_by else df,
            partition_by,
        )
        folders = {partition: [folder] for partition, folder in written_folders.items()}
        self._publish(
            _Version(
                version_number,
                dict(df.dtypes),
                partition_by,
                folders,
                dict(progress or {}),
            )
        )

    def append(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Append `df` without rewriting existing files."""
        self.replace_partitions(df, (), progress)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        progress: Mapping | None = None,
    ) -> None:
        """Drop `partitions` and append `df` in one commit. Existing files in other partitions are unchanged."""
        previous = self._current()
        if dict(df.dtypes) != previous.columns:
            raise ValueError(
                f"{self.name} holds ({to_ddl(previous.columns)}), not ({to_ddl(dict(df.dtypes))})"
            )
        folders = {
            key: list(paths)
            for key, paths in previous.folders.items()
            if key not in partitions
        }
        for partition, folder in self._write(
            df.select(*previous.columns), previous.partition_by
        ).items():
            folders.setdefault(partition, []).append(folder)
        progress = {**previous.progress, **(progress or {})}
        self._publish(
            _Version(
                previous.number + 1,
                previous.columns,
                previous.partition_by,
                folders,
                progress,
            )
        )

    def compact(
        self,
        max_folders: int = 1,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact partitions that span more than `max_folders` directories. `transform` may drop obsolete rows."""
        fragmented_partitions = {
            key
            for key, folders in self._current().folders.items()
            if len(folders) > max_folders
        }
        if fragmented_partitions:
            df = self.read(fragmented_partitions)
            self.replace_partitions(
                self.gathered(transform(df) if transform else df), fragmented_partitions
            )

    def superseded_folders(self) -> list[str]:
        """List directories from old versions and interrupted writes that the current version does not reference."""
        active_folders = set(self.folders())
        active_write_dirs = {folder.split("/")[0] for folder in active_folders}
        superseded = []
        for write_dir in self._folder.names("rows-*"):
            if write_dir in active_write_dirs:
                superseded += [
                    folder
                    for folder in self._partition_folders(write_dir).values()
                    if folder not in active_folders
                ]
            else:
                superseded.append(write_dir)
        return [f"{self.location}/{folder}" for folder in superseded]

    def _read_options(self) -> dict[str, str]:
        # Partitions are nested under per-write directories, which Spark would otherwise treat as separate tables.
        return {"basePath": self.location, "ignoreInvalidPartitionPaths": "true"}

    def _is_registered(self) -> bool:
        catalog = self.spark.catalog
        return (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).description == self.location
        )

    def _write(self, df: DataFrame, partition_by: str | None) -> dict[str, str]:
        write_dir = f"rows-{uuid.uuid4().hex}"
        options = _get_write_options(df)
        if partition_by is None:
            df.write.options(**options).parquet(f"{self.location}/{write_dir}")
            return {DEFAULT_PARTITION: write_dir}
        keyed_df = df.withColumn(PARTITION_COLUMN, _partition_key(partition_by))
        keyed_df.write.options(**options).partitionBy(PARTITION_COLUMN).parquet(
            f"{self.location}/{write_dir}"
        )
        return self._partition_folders(write_dir)

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        names = self._folder.names(f"{write_dir}/{PARTITION_COLUMN}=*")
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{write_dir}/{name}"
            for name in names
        }

    def _latest(self) -> _Version | None:
        # Streaming adds a version per micro-batch, so only re-list version files after another job has committed.
        if self._last_seen is None or self._folder.has(
            _version_file(self._last_seen.number + 1)
        ):
            name = self._folder.last_name(f"{_VERSIONS}/[0-9]*.json")
            self._last_seen = (
                _Version(**json.loads(self._folder.read_text(f"{_VERSIONS}/{name}")))
                if name
                else None
            )
        return self._last_seen

    def _current(self) -> _Version:
        version = self._latest()
        if version is None:
            raise MissingTableError(
                f"table {self.name} does not exist at {self.location}"
            )
        return version

    def _publish(self, version: _Version) -> None:
        self._folder.publish(
            _version_file(version.number), json.dumps(asdict(version)).encode()
        )
        self._last_seen = version
        if self._is_registered():
            self.register()
        log.info("%s is now at version %d", self.name, version.number)


class Warehouse:
    """A collection of tables under one root directory, with qualified names such as `staging.stg_product`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Warehouse":
        """Return the warehouse at `spark.starloom.warehouse`, or a new one in the shared scratch directory if unset."""
        root = spark.conf.get(WAREHOUSE_SETTING, None) or new_scratch_path(
            spark, "warehouse"
        )
        log.info("writing to the warehouse at %s", root)
        return cls(spark, root)

    def table(self, name: str) -> Table:
        namespace, _, table_name = name.partition(".")
        if not (namespace.isidentifier() and table_name.isidentifier()):
            raise ValueError(f"expected a name like 'main.fact_sales', not {name!r}")
        return Table(self.spark, name, f"{self.root}/{namespace}/{table_name}")

    def tables(self) -> list[Table]:
        """List all existing tables, ordered by name."""
        root = Folder(self.spark, self.root)
        candidates = [
            self.table(f"{namespace}.{name}")
            for namespace in filter(str.isidentifier, root.names("*"))
            for name in filter(str.isidentifier, root.names(f"{namespace}/*"))
        ]
        return [table for table in candidates if table.exists()]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        progress: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written data."""
        table = self.table(name)
        table.replace(df, partition_by, progress)
        return table.read()

    def register_views(self) -> None:
        """Register every table as a Spark catalog view for SQL and reporting tools."""
        for table in self.tables():
            table.register()
