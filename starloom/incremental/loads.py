"""Watermark-based change detection for incremental loads of orders and order lines.

Rows are selected by `modified_date`. Headers and lines are extracted at different times, so each
table has its own high-water mark. Each run also rereads a lookback window (`overlap`) before the
watermarks to catch rows that the source committed out of order. Reprocessing is idempotent, because
a run only applies differences from the stored state.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.models.calendar import OPEN_YEAR_START
from starloom.operators.merge import prune_by_key_ranges, filter_by_batch_keys
from starloom.operators.shape import union_tables
from starloom.operators.skew import lookup
from starloom.scratch import materialize
from starloom.sources.catalog import Tables
from starloom.warehouse import Table

# A new table backfills the closed years up to this cutoff in one run, then loads the open year in the next.
BACKFILL_UNTIL = datetime.combine(OPEN_YEAR_START, time.min)
OVERLAP = timedelta(days=1)

_HEADERS, _LINES = _SOURCES = ("sales_order_header", "sales_order_detail")
_ORDER_KEY = "sales_order_id"


def _modified_before(cutoff: datetime | None) -> Column:
    return (
        F.col("modified_date") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        if cutoff
        else F.lit(False)
    )


@dataclass(frozen=True)
class ChangeSet:
    """The source rows to process in one run.

    order_ids: ids of orders with a new or modified header, regardless of status.
    headers: a superset of the headers for `details`.
    details: order lines that are new or whose header changed.
    """

    order_ids: DataFrame
    headers: DataFrame
    details: DataFrame

    def affected(self, existing_df: DataFrame, line_key: str) -> DataFrame:
        """Return the existing rows for the changed orders or lines. `line_key` names their line id column."""
        line_ids_df = materialize(
            self.details.select(
                F.col("sales_order_detail_id").alias(line_key)
            ).distinct()
        )
        order_matches_df = filter_by_batch_keys(existing_df, self.order_ids, _ORDER_KEY)
        line_matches_df = materialize(
            filter_by_batch_keys(existing_df, line_ids_df, line_key)
        )
        return union_tables(
            [
                order_matches_df,
                lookup(line_matches_df, self.order_ids, _ORDER_KEY, "left_anti"),
            ]
        )


@dataclass(frozen=True)
class IncrementalLoad:
    """A numbered run that reads each source between its `since` (inclusive) and `until` (exclusive) watermarks.

    A source has no watermark until it has produced a row.
    """

    run: int
    since: Mapping[str, datetime]
    until: Mapping[str, datetime]
    overlap: timedelta

    @property
    def progress(self) -> dict:
        """The checkpoint to store with the loaded rows so that the next run can resume from it."""
        return {
            "run": self.run,
            "loaded_until": {
                source: watermark.isoformat()
                for source, watermark in self.until.items()
            },
        }

    @property
    def is_first(self) -> bool:
        return self.run == 1

    @property
    def advances(self) -> bool:
        """Whether the run must be recorded even if it changes no rows."""
        return self.is_first or self.until != self.since

    def changes(self, raw: Tables) -> ChangeSet:
        """Return the change set for this run.

        After the first run, changes are materialized before they are joined. This gives Spark accurate
        size statistics, so it can join them to the large tables without shuffling those tables.
        """
        headers_df, details_df = (
            raw[source].filter(_modified_before(self.until.get(source)))
            for source in _SOURCES
        )
        if self.is_first:
            return ChangeSet(headers_df.select(_ORDER_KEY), headers_df, details_df)
        lookback_starts = {
            source: watermark - self.overlap for source, watermark in self.since.items()
        }
        order_ids_df = materialize(
            headers_df.filter(~_modified_before(lookback_starts.get(_HEADERS))).select(
                _ORDER_KEY
            )
        )
        is_before_lookback = _modified_before(lookback_starts.get(_LINES))
        lines_df = materialize(
            details_df.filter(~is_before_lookback).unionByName(
                filter_by_batch_keys(
                    details_df.filter(is_before_lookback), order_ids_df, _ORDER_KEY
                )
            )
        )
        return ChangeSet(
            order_ids_df,
            prune_by_key_ranges(headers_df, lines_df, _ORDER_KEY),
            lines_df,
        )


def get_last_run_number(table: Table) -> int:
    return table.progress().get("run", 0)


def plan_next_load(
    table: Table,
    raw: Tables,
    until: datetime | None = None,
    overlap: timedelta = OVERLAP,
) -> IncrementalLoad | None:
    """Plan the next load of `table` up to `until` (default: all changes). Return None if a watermark is past `until`."""
    since = {
        source: datetime.fromisoformat(watermark)
        for source, watermark in table.progress().get("loaded_until", {}).items()
    }
    if until and any(watermark > until for watermark in since.values()):
        return None

    def get_max_modified_date(source: str) -> DataFrame:
        new_df = raw[source].filter(~_modified_before(since.get(source)))
        in_range_df = new_df.filter(_modified_before(until)) if until else new_df
        return in_range_df.agg(
            F.lit(source).alias("source"), F.max("modified_date").alias("latest")
        )

    max_modified_dates = union_tables(map(get_max_modified_date, _SOURCES)).collect()
    watermarks = {
        source: latest + timedelta(microseconds=1)
        for source, latest in max_modified_dates
        if latest
    }
    return IncrementalLoad(
        get_last_run_number(table) + 1, since, since | watermarks, overlap
    )
