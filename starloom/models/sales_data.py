"""Sales data access for reports, backed by a built warehouse or by raw tables."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.graph import get_last_build_pricing, is_built, load_models
from starloom.models.products import with_product_hierarchy
from starloom.models.rates import daily_rates
from starloom.models.sales import ORDER_COLUMNS, line_measures, build_sales_orders
from starloom.operators.skew import apply_with_skew_handling, lookup
from starloom.sources.catalog import load_raw_tables
from starloom.warehouse import Warehouse


class SalesData:
    """The `raw` tables and `models` of a data directory, plus the sales views shared by reports.

    Joining lines to their headers is the largest shuffle. A built warehouse has already materialized
    that join, so sales are read from the staging table. With raw tables, each query plan repeats it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw = load_raw_tables(spark, data_dir)
        self.models = load_models(spark, data_dir)
        self.pricing = get_last_build_pricing(Warehouse(spark, data_dir))
        self._is_built = is_built(Warehouse(spark, data_dir))

    @property
    def lines(self) -> DataFrame:
        """One row per shipped order line, with its `line_total` and order header columns."""
        return self.models["stg_sales_order"]

    @cached_property
    def orders(self) -> DataFrame:
        """One row per shipped order that has lines, with its `line_count`, `units` and `revenue`."""
        return self._totals(self._stored_lines)

    @cached_property
    def purchases(self) -> DataFrame:
        """Like `orders`, but with one row per order and `product_id`.

        There are nearly as many groups as lines, so map-side aggregation would only waste task memory.
        """
        return apply_with_skew_handling(
            self._stored_lines,
            ["sales_order_id"],
            lambda lines: self._totals(lines, "product_id"),
        )

    @cached_property
    def daily_rates(self) -> DataFrame:
        """The daily exchange rate from the sales currency to PLN, with its change direction."""
        return daily_rates(self.raw["currency_rate_data"], self.pricing)

    def with_product(self, df: DataFrame, *columns: Column) -> DataFrame:
        """Left join `columns` from the raw product table on `product_id`. Unmatched rows get nulls."""
        return lookup(
            df,
            self.raw["product"].select("product_id", *columns),
            "product_id",
            like=self._stored_lines,
        )

    def with_category(self, df: DataFrame) -> DataFrame:
        """Add the `product_name` and hierarchy of each row's `product_id`. An unknown product is in 'N/A'."""
        enriched = self.with_product(
            df, F.col("name").alias("product_name"), F.col("product_subcategory_id")
        )
        return with_product_hierarchy(
            enriched, self.raw["product_subcategory"], self.raw["product_category"]
        )

    @property
    def _stored_lines(self) -> DataFrame:
        return self.lines if self._is_built else self.raw["sales_order_detail"]

    def _totals(self, lines: DataFrame, *group_cols: str) -> DataFrame:
        if not self._is_built:
            return build_sales_orders(
                self.raw["sales_order_header"], lines, *group_cols
            )
        header_cols = (F.any_value(name).alias(name) for name in ORDER_COLUMNS)
        return lines.groupBy("sales_order_id", *group_cols).agg(
            *line_measures(), *header_cols
        )
