"""SCD Type 2 history tables. Each build overwrites a dimension; its history table retains the earlier versions."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.calendar import CLOSING_DAY, LATER_EXTRACT_DAY
from starloom.models.graph import ModelOptions, derive_models
from starloom.sources.catalog import get_later_snapshot, load_raw_tables
from starloom.warehouse import DEFAULT_PARTITION, Table, Warehouse

log = logging.getLogger(__name__)

HISTORY_SCHEMA = "history"

# Each dimension's key, followed by the columns whose changes create a new version. Metrics that change
# with every build, such as review counts and months on offer, are excluded.
TRACKED_COLUMNS = {
    "dim_product": (
        "product_key",
        "product_name",
        "category_name",
        "subcategory_name",
        "list_price",
        "standard_cost",
        "discrete_price",
        "active",
    ),
    "dim_salesperson": (
        "salesperson_key",
        "full_name",
        "territory_id",
        "sales_quota",
        "commission_pct",
    ),
    "dim_territory": (
        "territory_key",
        "territory_name",
        "country_name",
        "territory_group",
    ),
}
VALIDITY_COLUMNS = {"valid_from": "date", "valid_until": "date"}


def compute_scd2_versions(
    current_df: DataFrame, snapshot_df: DataFrame, key: str, snapshot_date: date
) -> DataFrame:
    """Return the SCD Type 2 versions after applying `snapshot_df`, which must be unique on `key`, to `current_df`.

    Versions of changed or deleted keys are closed the day before `snapshot_date`; changed or new keys get a new version.
    """
    row_struct = F.struct(*snapshot_df.columns)
    existing_df = current_df.select(key, row_struct.alias("old"), "valid_from")
    incoming_df = snapshot_df.select(key, row_struct.alias("new"))
    has_changed = ~F.equal_null("old", "new")

    def build_version(
        values: Column, valid_from: Column, valid_until: Column
    ) -> Column:
        return F.struct(
            values.alias("state"),
            valid_from.alias("valid_from"),
            valid_until.alias("valid_until"),
        )

    old_version = build_version(
        F.col("old"),
        F.col("valid_from"),
        F.when(has_changed, snapshot_date - timedelta(days=1)),
    )
    new_version = build_version(
        F.when(has_changed, F.col("new")), F.lit(snapshot_date), F.lit(None)
    )
    versions_df = existing_df.join(incoming_df, key, "full").select(
        F.inline(F.array(old_version, new_version))
    )
    return versions_df.filter(F.isnotnull("state")).select("state.*", *VALIDITY_COLUMNS)


def take_snapshot(
    history_table: Table, snapshot_df: DataFrame, key: str, snapshot_date: date
) -> None:
    """Record `snapshot_df` as of `snapshot_date`, unless a snapshot was already taken on or after that date.

    The table is partitioned by the year of `valid_until`, so only current versions are read and rewritten.
    """
    history_table.create_if_missing(
        dict(snapshot_df.dtypes) | VALIDITY_COLUMNS, "year(valid_until)"
    )
    last_snapshot_date = history_table.progress().get("taken_on")
    if last_snapshot_date and date.fromisoformat(last_snapshot_date) >= snapshot_date:
        log.warning(
            "%s already reaches to %s, so the state on %s is not recorded",
            history_table.name,
            last_snapshot_date,
            snapshot_date,
        )
        return
    current_partitions = [DEFAULT_PARTITION]
    versions_df = compute_scd2_versions(
        history_table.read(current_partitions), snapshot_df, key, snapshot_date
    )
    history_table.replace_partitions(
        versions_df, current_partitions, {"taken_on": snapshot_date.isoformat()}
    )


def snapshot_dimension(
    warehouse: Warehouse, name: str, dimension_df: DataFrame, snapshot_date: date
) -> DataFrame:
    """Snapshot a dimension into `history.<name>` as of `snapshot_date` and return all its versions."""
    history_table = warehouse.table(f"{HISTORY_SCHEMA}.{name}")
    columns = TRACKED_COLUMNS[name]
    take_snapshot(
        history_table, dimension_df.select(*columns), columns[0], snapshot_date
    )
    return history_table.read()


def dim_product_snapshot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot the initial and later product catalogue extracts and return all product versions."""
    warehouse = warehouse or Warehouse.of_session(spark)
    raw = load_raw_tables(spark, data_dir)
    for snapshot_date, source_tables in {
        CLOSING_DAY: raw,
        LATER_EXTRACT_DAY: get_later_snapshot(raw),
    }.items():
        dimension_df = derive_models(source_tables, ModelOptions(as_of=snapshot_date))[
            "dim_product"
        ]
        history_df = snapshot_dimension(
            warehouse, "dim_product", dimension_df, snapshot_date
        )
    return history_df
