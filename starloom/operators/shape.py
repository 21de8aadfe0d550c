"""Helpers for conforming DataFrames to their declared schemas."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint")
_SAFE_CASTS = {("timestamp_ntz", "date"), ("int", "boolean"), ("int", "bigint")}


def conform_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types.

    A value that cannot be cast fails the job with an error naming the column, whether or not
    the session runs in ANSI mode.
    """
    source_types = dict(rows.dtypes)
    return rows.selectExpr(
        *(
            f"{_cast(name, source_types.get(name), dtype)} AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def _cast(name: str, source_type: str | None, target_type: str) -> str:
    if source_type == target_type or (source_type, target_type) in _SAFE_CASTS:
        return f"cast(`{name}` AS {target_type})"
    error_expr = f"raise_error(concat('{name} does not fit {target_type}: ', cast(`{name}` AS string)))"
    return f"coalesce(try_cast(`{name}` AS {target_type}), if(`{name}` IS NULL, NULL, {error_expr}))"


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def create_config_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a job's configuration records, such as its list of checks."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>"))
    )
