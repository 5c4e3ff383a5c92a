"""Load landed pages into the ten daily tables and update the load log.

There are no cross-table transactions, so crash safety depends on write order. Each table replaces
its slices atomically, and a slice is logged only after all ten tables are written. A slice left
partially written by an interrupted load therefore stays pending, and the next load replaces it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, when

from viewledger import schemas
from viewledger.functions.text import sum_or_zero
from viewledger.operators import daily_tables
from viewledger.operators.load_log import LIVE, calendar_start, in_calendar
from viewledger.operators.paging import Pages
from viewledger.operators.referrer_reports import views_as_number
from viewledger.operators.skew import lookup, disable_broadcast
from viewledger.plans.staging import Snapshots, stage_slices
from viewledger.plans.status import log_states, get_slices_to_load
from viewledger.schemas import SLICE_KEY, TableSpec
from viewledger.session import run_together
from viewledger.sources.numbered import NumberedRows
from viewledger.sources.scratch import Scratch
from viewledger.sources.store import WriteStats, Store

_log = logging.getLogger(__name__)

ProgressCallback = Callable[[TableSpec, WriteStats], None]


@dataclass(frozen=True)
class DailyTable:
    """A daily table's spec, builder function and view count column."""

    spec: TableSpec
    build: Callable[[Pages], DataFrame]
    views: str = "views"


def _make_referrer_table(scope: str) -> DailyTable:
    return DailyTable(
        schemas.REFERRER_TABLES[scope],
        lambda pages: daily_tables.extract_referrers(pages, [scope]).drop("scope"),
    )


PHOTO_TABLES = (
    DailyTable(schemas.STATS_PHOTOS, daily_tables.photo_stats),
    _make_referrer_table("Photo"),
)
DAILY_TABLES = (
    *PHOTO_TABLES,
    DailyTable(schemas.STATS_TOTALS, daily_tables.daily_totals, "total"),
    DailyTable(schemas.STATS_TOTALS_ALLTIME, daily_tables.alltime_totals, "total"),
    DailyTable(schemas.STATS_STREAMS, daily_tables.photostream_stats),
    _make_referrer_table("Photostream"),
    DailyTable(schemas.STATS_SETS, daily_tables.set_stats),
    _make_referrer_table("Photoset"),
    DailyTable(schemas.STATS_COLLECTIONS, daily_tables.collection_stats),
    _make_referrer_table("Collection"),
)


def log_progress(spec: TableSpec, change: WriteStats) -> None:
    _log.info(
        "%s: %d deleted, %d written",
        spec.name,
        change.rows_deleted,
        change.rows_written,
    )


def replace_daily_tables(
    store: Store,
    snapshots: Snapshots,
    progress: ProgressCallback = log_progress,
    at_once: int = 10,
) -> None:
    """Replace the staged slices, including empty ones, in all ten tables, `at_once` at a time."""

    def replace_slices(table: DailyTable) -> None:
        stats = store[table.spec].replace(
            keys, table.build(snapshots.pages), within=partitions
        )
        progress(table.spec, stats)

    keys = snapshots.slices.select(*SLICE_KEY)
    partitions = store[schemas.STATS_PHOTOS].partitions_of(keys)
    run_together(
        store.spark, [partial(replace_slices, table) for table in DAILY_TABLES], at_once
    )


def load_pending(
    responses: DataFrame,
    store: Store,
    today: date,
    progress: ProgressCallback = log_progress,
    at_once: int = 10,
    today_is_live: bool = False,
) -> DataFrame:
    """Load every pending slice of the store's accounts that has a complete run in `responses`.

    Returns the loaded slices with their logged `stats_state`. The state is derived from the fetch
    time, except that `today_is_live` forces slices dated `today` to be logged as live.
    """
    pending = get_slices_to_load(store, today)
    with Scratch(store.spark) as scratch:
        recent = NumberedRows(responses.where(in_calendar("statdate", today)), scratch)
        to_load = recent.pick(
            lookup(recent.rows, disable_broadcast(pending), SLICE_KEY, "left_semi")
        )
        snapshots = stage_slices(to_load, store, scratch)
        replace_daily_tables(store, snapshots, progress, at_once)
        force_live = lit(today_is_live) & (col("statdate") == today)
        state = when(force_live, LIVE).otherwise(col("stats_state"))
        last_seq = log_states(store, snapshots.slices.withColumn("stats_state", state))
    log = store[schemas.STATS_STATUS].read(since=calendar_start(today))
    new_entries = log.where(col("seq") > last_seq)
    return new_entries.select(
        "userid", col("stats_date").alias("statdate"), "stats_state"
    )


def load_and_report(responses: DataFrame, store: Store, today: date) -> DataFrame:
    """Run the load and report rows deleted, rows written and views per loaded slice and table."""
    reads = [
        partial(store[table.spec].read, calendar_start(today)) for table in DAILY_TABLES
    ]
    before = run_together(store.spark, reads)
    slices = Scratch(store.spark).save(load_pending(responses, store, today))
    after = run_together(store.spark, reads)

    dfs = []
    for table, old, new in zip(DAILY_TABLES, before, after):
        name = lit(table.spec.name)
        dfs.append(old.select(*SLICE_KEY, name, lit(False), lit(None)))
        dfs.append(
            new.select(*SLICE_KEY, name, lit(True), views_as_number(new, table.views))
        )
    counts = (
        reduce(DataFrame.union, dfs)
        .toDF(*SLICE_KEY, "table_name", "is_new", "views")
        .where(in_calendar("statdate", today))
        .transform(lookup, slices.select(*SLICE_KEY), SLICE_KEY, "inner")
        .groupBy(*SLICE_KEY, "table_name")
        .agg(
            count_if(~col("is_new")).alias("rows_deleted"),
            count_if("is_new").alias("rows_written"),
            sum_or_zero("views").alias("views"),
        )
    )
    table_names = explode(lit([table.spec.name for table in DAILY_TABLES]))
    return (
        slices.withColumn("table_name", table_names)
        .join(counts, [*SLICE_KEY, "table_name"], "left")
        .select(*counts.columns, "stats_state")
        .fillna(0)
    )
