"""Key-based comparison of two table snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


def join_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Full outer join two snapshots on `key`, packing their common columns into `old_row` and `new_row` structs.

    The struct is null for a missing row. Keys must be unique and non-null in each snapshot.
    """
    row_struct = F.struct(*(f"`{name}`" for name in old.columns if name in new.columns))
    return old.select(key, row_struct.alias("old_row")).join(
        new.select(key, row_struct.alias("new_row")), key, "full"
    )


def compare_tables(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Summarize column changes between two tables. Rows that share a key must be identical and are deduplicated."""
    old, new = (df.filter(F.isnotnull(key)).dropDuplicates([key]) for df in (old, new))
    return summarize_column_changes(join_snapshots(old, new, key), key)


def summarize_column_changes(joined: DataFrame, key: str) -> DataFrame:
    """Return one row of change counts per column of `old_row` and `new_row`.

    For keys present in both snapshots, `filled` counts null to non-null changes, `emptied` counts
    non-null to null changes, and `changed` counts differing non-null values. For the key column,
    `filled` and `emptied` count inserted and deleted rows.
    """

    def count_changes(name: str) -> Column:
        before = F.col("old_row")[name]
        after = F.col("new_row")[name]
        should_compare = F.lit(True) if name == key else _is_matched()
        outcomes = {
            "unchanged": before.eqNullSafe(after),
            "changed": before != after,
            "filled": before.isNull() & after.isNotNull(),
            "emptied": before.isNotNull() & after.isNull(),
        }
        counts = (
            F.count_if(should_compare & condition).alias(outcome)
            for outcome, condition in outcomes.items()
        )
        return F.struct(F.lit(name).alias("column_name"), *counts)

    return joined.agg(
        F.array(*map(count_changes, _row_columns(joined))).alias("columns")
    ).select(F.inline("columns"))


def compute_row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return changed `join_snapshots` rows with their `change_type` and, for updates, comma-separated `changed_columns`.

    Values are compared with exact, null-safe equality.
    """
    changes = join_snapshots(old, new, key).filter(~F.equal_null("old_row", "new_row"))
    changed_names = (
        F.when(~F.col("old_row")[name].eqNullSafe(F.col("new_row")[name]), name)
        for name in _row_columns(changes)
    )
    change_type = (
        F.when(_is_matched(), UPDATED)
        .when(F.isnull("old_row"), INSERTED)
        .otherwise(DELETED)
    )
    changed_columns = F.when(_is_matched(), F.concat_ws(",", *changed_names))
    return changes.withColumns(
        {"change_type": change_type, "changed_columns": changed_columns}
    )


def symmetric_difference(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct rows found only in `old` and those found only in `new`, using a single shuffle."""
    combined = old.withColumn("_side", F.lit(1)).unionByName(
        new.withColumn("_side", F.lit(2))
    )
    unmatched = materialize(
        combined.groupBy(old.columns)
        .agg(F.bit_or("_side").alias("_side"))
        .filter("_side != 3")
    )
    return unmatched.filter("_side = 1").drop("_side"), unmatched.filter(
        "_side = 2"
    ).drop("_side")


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the upserts and deletes from `compute_row_changes` to `old` and return the new snapshot."""
    unchanged = old.join(changes, key, "left_anti").select(old.columns)
    return unchanged.unionByName(
        changes.filter(F.isnotnull("new_row")).select("new_row.*")
    )


def _is_matched() -> Column:
    return F.isnotnull("old_row") & F.isnotnull("new_row")


def _row_columns(joined: DataFrame) -> list[str]:
    return joined.schema["old_row"].dataType.names
