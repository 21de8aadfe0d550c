"""Publishing the star schema and querying it by table name in the Spark catalog, as downstream tools do."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_together
from starloom.functions.money import null_to_zero, sum_amounts
from starloom.models.calendar import LATER_EXTRACT_DAY
from starloom.models.graph import CLOSING_DAY_OPTIONS, FACT_TABLE, get_model_definitions
from starloom.operators.shape import union_tables
from starloom.operators.skew import lookup
from starloom.plans.build import build_models
from starloom.scratch import materialize
from starloom.sources.catalog import get_later_snapshot, load_raw_tables
from starloom.warehouse import Warehouse

# Each dimension's primary key and the corresponding foreign key in the fact table.
DIMENSION_KEYS = {
    "main.dim_product": ("product_key", "product_key"),
    "main.dim_salesperson": ("salesperson_key", "salesperson_key"),
    "main.dim_territory": ("territory_key", "territory_key"),
    "main.dim_date": ("date_key", "order_date_key"),
}


def compute_published_totals(spark: SparkSession) -> DataFrame:
    """Return each published table's `row_count`, and the count and revenue of the fact rows that join to it."""
    fact = spark.table(FACT_TABLE)
    measures = F.count("*").alias("fact_rows"), *(
        sum_amounts(name).alias(name) for name in ("line_total", "line_total_pln")
    )

    def summarize_table(name: str, matched_totals: DataFrame) -> DataFrame:
        return matched_totals.agg(
            F.lit(name).alias("table_name"),
            spark.table(name).agg(F.count("*")).scalar().alias("row_count"),
            null_to_zero(F.sum("fact_rows")).alias("fact_rows"),
            sum_amounts("line_total").alias("revenue"),
            sum_amounts("line_total_pln").alias("revenue_pln"),
        )

    def load_dim_keys(name: str) -> DataFrame:
        primary_key, foreign_key = DIMENSION_KEYS[name]
        return materialize(
            spark.table(name)
            .selectExpr(f"{primary_key} AS {foreign_key}", f"true AS {flags[name]}")
            .distinct()
        )

    # Aggregate the amounts once, grouped by the combination of dimensions that each fact row matches.
    flagged = fact
    flags = {
        name: f"has_{foreign_key}" for name, (_, foreign_key) in DIMENSION_KEYS.items()
    }
    for (_, foreign_key), dim_keys in zip(
        DIMENSION_KEYS.values(), run_together(spark, load_dim_keys, DIMENSION_KEYS)
    ):
        flagged = lookup(flagged, dim_keys, foreign_key, like=fact)
    totals = materialize(flagged.groupBy(*flags.values()).agg(*measures))
    return union_tables(
        [
            summarize_table(FACT_TABLE, totals),
            *(
                summarize_table(name, totals.filter(flag))
                for name, flag in flags.items()
            ),
        ]
    )


def publish_star_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build from the first extract, then the later one, and return the `compute_published_totals` result for each build."""
    warehouse = warehouse or Warehouse.of_session(spark)
    raw = load_raw_tables(spark, data_dir, verify_files=True)
    builds = [
        (raw, CLOSING_DAY_OPTIONS),
        (
            get_later_snapshot(raw),
            replace(CLOSING_DAY_OPTIONS, as_of=LATER_EXTRACT_DAY),
        ),
    ]
    build_totals = []
    for build_number, (tables, options) in enumerate(builds, 1):
        build_models(warehouse, tables, get_model_definitions(options))
        build_totals.append(
            materialize(
                compute_published_totals(spark).select(
                    F.lit(build_number).alias("build_number"), "*"
                )
            )
        )
    return union_tables(build_totals)
