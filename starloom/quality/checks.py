"""Declarative data quality checks.

Each table is scanned once, regardless of the number of checks. Each row emits one record for
every check it could fail, the records of all checks are counted per value in a single shuffle,
and the counts determine the failures. Partial aggregation keeps hot keys cheap, and parent keys
are emitted as flagged records, so no join is needed. The exception is the integer keys of
large tables, which are scanned separately and counted in packed form.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.profile import table_sizes
from starloom.operators.shape import INTEGER_TYPES, create_config_df, union_tables
from starloom.quality import integer_keys
from starloom.sources.catalog import Tables

log = logging.getLogger(__name__)

NOT_NULL, UNIQUE, ACCEPTED_VALUES, RELATIONSHIPS = KINDS = (
    "not_null",
    "unique",
    "accepted_values",
    "relationships",
)
PASS, ERROR = "PASS", "ERROR"

# Checks on integers store their values in `number`, which is much faster; all others use `text`.
_CHECK_VALUE_SCHEMA = "check_id int, number bigint, text string, is_parent boolean"
_LABEL_SCHEMA = "model string, column_name string, check_name string"


@dataclass(frozen=True)
class Check:
    """A validation rule for a single column. All checks except `not_null` ignore nulls."""

    model: str
    column: str
    kind: str
    accepted: Collection = ()
    parent_model: str | None = None
    parent_column: str | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(
                f"unknown check {self.kind!r}; the kinds are {', '.join(KINDS)}"
            )

    @property
    def inputs(self) -> list[tuple[str, str]]:
        """The (model, column) pairs that the check reads."""
        parents = (
            [(self.parent_model, self.parent_column)]
            if self.kind == RELATIONSHIPS
            else []
        )
        return [(self.model, self.column), *parents]


def not_null(model: str, *columns: str) -> list[Check]:
    """Build not-null checks. Each row with a null counts as one failure."""
    return [Check(model, column, NOT_NULL) for column in columns]


def unique(model: str, *columns: str) -> list[Check]:
    """Build uniqueness checks. Each duplicated value counts as one failure."""
    return [Check(model, column, UNIQUE) for column in columns]


def key(model: str, *columns: str) -> list[Check]:
    """Build a uniqueness check and a not-null check for each column."""
    return unique(model, *columns) + not_null(model, *columns)


def accepted_values(model: str, column: str, values: Collection) -> list[Check]:
    """Build an accepted-values check. Each distinct value not in `values` counts as one failure."""
    return [Check(model, column, ACCEPTED_VALUES, accepted=tuple(values))]


def relationships(
    model: str, column: str, parent_model: str, parent_column: str | None = None
) -> list[Check]:
    """Build a foreign key check. Each orphan row counts as one failure. `parent_column` defaults to `column`."""
    return [
        Check(
            model,
            column,
            RELATIONSHIPS,
            parent_model=parent_model,
            parent_column=parent_column or column,
        )
    ]


def _is_runnable(tables: Tables, check: Check) -> bool:
    try:
        if all(column in tables[model].columns for model, column in check.inputs):
            return True
    except LookupError:
        pass
    log.error("cannot run %s: a table or column is missing", check)
    return False


def _is_accepted(df: DataFrame, check: Check) -> Column:
    """Test the column against the accepted values. If only one side is a string, cast it to the other's type."""
    value, literals = F.col(check.column), [
        F.lit(accepted) for accepted in check.accepted
    ]
    dtype = dict(df.dtypes)[check.column]
    all_strings = all(isinstance(accepted, str) for accepted in check.accepted)
    if all_strings and dtype != "string":
        literals = [lit.try_cast(dtype) for lit in literals]
    elif dtype == "string" and not all_strings:
        dtypes = [literal_dtype for _, literal_dtype in df.select(*literals).dtypes]
        return F.array_contains(
            F.array(
                *(value.try_cast(t).eqNullSafe(lit) for lit, t in zip(literals, dtypes))
            ),
            True,
        )
    return F.coalesce(value.isin(*literals), F.lit(False))


def _build_check_value(
    check_id: int, value: Column, dtype: str, is_parent: bool = False
) -> Column:
    number, text = (
        (value, F.lit(None)) if dtype in INTEGER_TYPES else (F.lit(None), value)
    )
    return F.struct(F.lit(check_id), number, text, F.lit(is_parent)).cast(
        f"struct<{_CHECK_VALUE_SCHEMA}>"
    )


def _align_key_types(tables: Tables, check: Check) -> tuple[Column, Column]:
    """Align the child and parent keys on the child's type, or on the parent's if the child is a string.

    Child strings that cannot be cast are left unchanged. Parent keys that would lose precision never match.
    """
    child = F.col(check.column)
    parent = F.col(check.parent_column)
    child_type, parent_type = (
        dict(tables[model].dtypes)[column] for model, column in check.inputs
    )
    if child_type == "string":
        child = F.coalesce(child.try_cast(parent_type).cast("string"), child)
    elif parent_type == "string":
        parent = parent.try_cast(child_type)
    elif parent_type != child_type:
        parent = F.when(
            parent.try_cast(child_type).try_cast(parent_type) == parent,
            parent.try_cast(child_type),
        )
    return child, parent


def _get_check_keys(
    tables: Tables, check_id: int, check: Check
) -> list[tuple[str, integer_keys.Key]]:
    """Return the (model, key) pairs that a uniqueness or relationship check compares."""
    if check.kind == UNIQUE:
        return [(check.model, integer_keys.Key(check_id, F.col(check.column)))]
    child, parent = _align_key_types(tables, check)
    return [
        (check.model, integer_keys.Key(check_id, child)),
        (check.parent_model, integer_keys.Key(check_id, parent, is_parent=True)),
    ]


def _explode_check_values(
    df: DataFrame, keys: Sequence[Column], violations: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Explode non-null `keys` and `violations` into rows. Violations are rare, so only failing rows build them."""
    check_values = F.array(*keys)
    if violations:
        has_violation = F.greatest(
            F.lit(False), *(condition for condition, _ in violations)
        )
        with_violations = F.array(
            *keys, *(F.when(*violation) for violation in violations)
        )
        if keys:
            check_values = F.when(has_violation, with_violations).otherwise(
                check_values
            )
        else:
            df = df.filter(has_violation)
            check_values = with_violations
    return (
        df.select(F.explode(check_values).alias("piece"))
        .filter(F.isnotnull("piece"))
        .select("piece.*")
    )


def _scan_check_values(
    spark: SparkSession, tables: Tables, checks: Mapping[int, Check]
) -> DataFrame:
    keys = defaultdict(list)
    violations = defaultdict(list)
    for check_id, check in checks.items():
        df = tables[check.model]
        value = F.col(check.column)
        dtype = dict(df.dtypes)[check.column]
        check_value = _build_check_value(check_id, value, dtype)
        if check.kind == NOT_NULL:
            violations[check.model].append((value.isNull(), check_value))
        elif check.kind == ACCEPTED_VALUES:
            violations[check.model].append(
                (value.isNotNull() & ~_is_accepted(df, check), check_value)
            )
        else:
            for model, check_key in _get_check_keys(tables, check_id, check):
                key_value = _build_check_value(
                    check_id, check_key.value, dtype, check_key.is_parent
                )
                keys[model].append(F.when(check_key.value.isNotNull(), key_value))
    scans = [
        _explode_check_values(tables[model], keys[model], violations[model])
        for model in keys | violations
    ]
    return (
        union_tables(scans)
        if scans
        else create_config_df(spark, [], _CHECK_VALUE_SCHEMA)
    )


def _is_check_kind(checks: Mapping[int, Check], *kinds: str) -> Column:
    return F.col("check_id").isin(
        [check_id for check_id, check in checks.items() if check.kind in kinds]
    )


def _find_large_integer_key_checks(
    tables: Tables, checks: Mapping[int, Check]
) -> dict[int, int]:
    """Map the ID of each integer key check that exceeds one shard to the row count of its largest table."""
    check_models = {
        check_id: {model for model, _ in check.inputs}
        for check_id, check in checks.items()
        if check.kind in (UNIQUE, RELATIONSHIPS)
        and dict(tables[check.model].dtypes)[check.column] in INTEGER_TYPES
    }
    if not check_models:
        return {}
    sizes = table_sizes(
        [
            (model, tables[model])
            for model in sorted(set().union(*check_models.values()))
        ],
        ["model"],
    )
    row_counts = dict(sizes.select("model", "row_count").collect())
    max_row_counts = {
        check_id: max(row_counts[model] for model in models)
        for check_id, models in check_models.items()
    }
    return {
        check_id: count
        for check_id, count in max_row_counts.items()
        if count > integer_keys.KEYS_PER_SHARD
    }


def _find_failing_integer_keys(
    tables: Tables, checks: Mapping[int, Check], row_counts: Mapping[int, int]
) -> DataFrame:
    keys = defaultdict(list)
    for check_id in row_counts:
        for model, check_key in _get_check_keys(tables, check_id, checks[check_id]):
            keys[model].append(check_key)
    sources = [(tables[model], model_keys) for model, model_keys in keys.items()]
    unique_check_ids = {
        check_id for check_id in row_counts if checks[check_id].kind == UNIQUE
    }
    return integer_keys.failing_keys(
        sources, unique_check_ids, max(row_counts.values())
    )


def _find_failing_values(
    spark: SparkSession, tables: Tables, checks: Mapping[int, Check]
) -> DataFrame:
    large_check_sizes = _find_large_integer_key_checks(tables, checks)
    other_checks = {
        check_id: check
        for check_id, check in checks.items()
        if check_id not in large_check_sizes
    }
    grouped = _scan_check_values(spark, tables, other_checks).groupBy(
        "check_id", "number", "text"
    )
    value_counts = grouped.agg(
        F.count("*").alias("row_count"), F.bool_or("is_parent").alias("has_parent")
    )
    is_valid = F.col("has_parent") | (
        _is_check_kind(checks, UNIQUE) & (F.col("row_count") == 1)
    )
    failing = value_counts.filter(~is_valid)
    if large_check_sizes:
        failing = union_tables(
            [failing, _find_failing_integer_keys(tables, checks, large_check_sizes)]
        )
    return failing.withColumn(
        "value", F.coalesce("text", F.col("number").cast("string"))
    )


def _count_failures(
    spark: SparkSession, tables: Tables, checks: Mapping[int, Check]
) -> dict[int, int]:
    """Count failures per check in one batch. On error, bisect the batch to isolate and skip the checks that raise."""
    weight = F.when(_is_check_kind(checks, UNIQUE, ACCEPTED_VALUES), 1).otherwise(
        F.col("row_count")
    )
    try:
        failure_counts = (
            _find_failing_values(spark, tables, checks)
            .groupBy("check_id")
            .agg(F.sum(weight))
            .collect()
        )
    except (PySparkException, Py4JJavaError) as error:
        if len(checks) <= 1:
            log.error("cannot run %s: %s", list(checks.values()), error)
            return {}
        first, second = (
            dict(half) for half in batched(checks.items(), (len(checks) + 1) // 2)
        )
        return _count_failures(spark, tables, first) | _count_failures(
            spark, tables, second
        )
    return dict.fromkeys(checks, 0) | dict(failure_counts)


def _get_runnable_checks(tables: Tables, checks: Sequence[Check]) -> dict[int, Check]:
    return {
        check_id: check
        for check_id, check in enumerate(checks)
        if _is_runnable(tables, check)
    }


def _get_check_labels(check: Check) -> dict:
    return {"model": check.model, "column_name": check.column, "check_name": check.kind}


def find_failing_values(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check and failing value, with the value as a string and its row count."""
    records = [
        dict(_get_check_labels(check), parent_model=check.parent_model, check_id=i)
        for i, check in enumerate(checks)
    ]
    labels = create_config_df(
        spark, records, f"{_LABEL_SCHEMA}, parent_model string, check_id int"
    )
    failures = _find_failing_values(
        spark, tables, _get_runnable_checks(tables, checks)
    ).join(labels, "check_id")
    return failures.select(
        "model", "column_name", "check_name", "parent_model", "value", "row_count"
    )


def run_checks(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Run the checks eagerly and return one row per check with its `failures` and `status`.

    A check that raises an error or references a missing table or column gets the ERROR status and
    null failures. The remaining checks still run.
    """
    failures = _count_failures(spark, tables, _get_runnable_checks(tables, checks))
    records = [
        {
            **_get_check_labels(check),
            "failures": failures.get(i),
            "status": PASS if failures.get(i) == 0 else ERROR,
        }
        for i, check in enumerate(checks)
    ]
    return create_config_df(
        spark, records, f"{_LABEL_SCHEMA}, failures bigint, status string"
    )
