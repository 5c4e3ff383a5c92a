"""Streaming version of the daily load, run on newly landed pages.

A run's pages can span micro-batches and arrive out of order, so pages are validated once and stored
by day and bucket. A batch only identifies which slices to recompute from all their stored pages,
and a slice is written only if its snapshot has changed.

A slice that was frozen before the stream first saw it is counted but never loaded. A slice loaded
by the stream stays open to streaming updates, since a newer complete run may arrive late. A late
page can also reveal that a loaded run was incomplete. The rows overwritten by a slice's first load
are therefore backed up and restored in that case, as if all pages had arrived in a single batch.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from viewledger.operators.load_log import (
    LOG_SLICE_KEY,
    get_current_status,
    get_pending_slices,
)
from viewledger.operators.skew import lookup
from viewledger.operators.snapshots import find_candidate_slices
from viewledger.operators.validation import validate_for_storage, is_failure
from viewledger.plans.daily_load import DAILY_TABLES, replace_daily_tables
from viewledger.plans.staging import Snapshots, stage_slices
from viewledger.plans.status import require_accounts_table, log_states
from viewledger.schemas import (
    VALIDATED_PAGE_SCHEMA,
    LONG,
    REFERRER_TABLES,
    SLICE_KEY,
    STATS_PHOTOS,
    STATS_STATUS,
    TEXT,
    TableSpec,
    daily_table_spec,
)
from viewledger.session import run_together
from viewledger.sources.landing import follow_folder
from viewledger.sources.scratch import Scratch
from viewledger.sources.store import Store
from viewledger.streaming.runner import for_each_batch

_FACTS = tuple(table.spec for table in DAILY_TABLES)

STREAMED_PAGES = TableSpec("streamed_pages", VALIDATED_PAGE_SCHEMA, day="statdate")
# `pages_hash` is a fingerprint of the set of pages in the slice's snapshot.
STREAMED_SLICES = daily_table_spec(
    "streamed_slices",
    landed=LONG,
    outcome=TEXT,
    run_id=LONG,
    stats_state=TEXT,
    pages_hash=LONG,
)
# Each backed-up row is a struct in the column named after its source table. Each slice also has a
# marker row in which all structs are null.
DISPLACED_ROWS = daily_table_spec(
    "streamed_displaced", **{spec.name: spec.schema for spec in (STATS_STATUS, *_FACTS)}
)
TABLES = (STREAMED_PAGES, STREAMED_SLICES, DISPLACED_ROWS)


def follow_load(
    store: Store,
    landing: str,
    checkpoint: str,
    clock: Callable[[], date],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming load of the landing folder. `clock` returns today's date for each batch."""
    daily_pages = follow_folder(store.spark, landing).where(col("statdate").isNotNull())
    return for_each_batch(
        validate_for_storage(daily_pages),
        lambda batch, scratch: load_batch(store, batch, clock(), scratch),
        checkpoint,
        every,
    )


def load_batch(store: Store, batch: DataFrame, today: date, scratch: Scratch) -> None:
    """Update the slices affected by a micro-batch of validated pages.

    Each step derives its remaining work from the store, so a retry after an interruption at any
    point completes the batch, and replaying a completed batch writes no fact or log rows.
    """
    pages_table = store[STREAMED_PAGES]
    outcomes_table = store[STREAMED_SLICES]
    batch_slices = scratch.save(batch.select(*SLICE_KEY).distinct())
    log = store[STATS_STATUS].matching(batch_slices.toDF(*LOG_SLICE_KEY))
    partitions = pages_table.partitions_of(batch_slices)
    backup_rows = store[DISPLACED_ROWS].matching(batch_slices, within=partitions)
    backed_up = scratch.save(backup_rows.select(*SLICE_KEY).distinct())

    def find_open_slices() -> DataFrame:
        accounts = require_accounts_table(store).matching(
            batch_slices.select("userid").distinct()
        )
        pending = get_pending_slices(accounts, log, today)
        return scratch.save(
            batch_slices.join(pending.union(backed_up), SLICE_KEY, "left_semi")
        )

    open_slices, _ = run_together(
        store.spark, [find_open_slices, partial(pages_table.append, batch)]
    )
    snapshots = _stage_slices(store, open_slices, scratch)
    pages_hash = bit_xor(xxhash64("response_id")).alias("pages_hash")
    hashes = snapshots.pages.groupBy(*SLICE_KEY).agg(pages_hash)
    loaded = scratch.save(snapshots.slices.join(hashes, SLICE_KEY))
    previous_outcomes = outcomes_table.matching(batch_slices, within=partitions)
    changed = scratch.save(loaded.join(previous_outcomes, hashes.columns, "left_anti"))

    if not (invalidated := backed_up.join(loaded, SLICE_KEY, "left_anti")).isEmpty():
        _roll_back_slices(store, invalidated, scratch)
    if not (
        new := changed.select(*SLICE_KEY).join(backed_up, SLICE_KEY, "left_anti")
    ).isEmpty():
        _back_up_slices(store, scratch.save(new))
    if not changed.isEmpty():
        changed_pages = lookup(
            snapshots.pages, changed.select(*SLICE_KEY), SLICE_KEY, "left_semi"
        )
        replace_daily_tables(store, Snapshots(changed_pages, changed))
    landed = pages_table.matching(batch_slices, within=partitions)
    outcomes_table.replace(
        batch_slices,
        _get_slice_outcomes(landed, open_slices, loaded),
        within=partitions,
    )

    logged = get_current_status(log).withColumnRenamed("stats_date", "statdate")
    if not (
        unlogged := loaded.join(logged, [*SLICE_KEY, "stats_state"], "left_anti")
    ).isEmpty():
        log_states(store, unlogged)


def _stage_slices(store: Store, slices: DataFrame, scratch: Scratch) -> Snapshots:
    """Stage snapshots, rereading only the failed pages of slices still missing initial calls."""
    pages_table = store[STREAMED_PAGES]
    landed = pages_table.matching(slices)
    candidates = pages_table.matching(
        scratch.save(find_candidate_slices(landed))
    ).where(~is_failure())
    return stage_slices(candidates.union(landed.where(is_failure())), store, scratch)


def _back_up_slices(store: Store, slices: DataFrame) -> None:
    """Back up the log and fact rows of slices before the stream first loads them."""

    def read_rows(spec: TableSpec) -> DataFrame:
        df = store[spec].matching(slices.toDF("userid", spec.day))
        return df.select("userid", spec.day, struct("*")).toDF(*SLICE_KEY, spec.name)

    dfs = run_together(
        store.spark, [partial(read_rows, spec) for spec in (STATS_STATUS, *_FACTS)]
    )
    backup_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs, slices
    )
    store[DISPLACED_ROWS].append(backup_rows)


def _roll_back_slices(store: Store, slices: DataFrame, scratch: Scratch) -> None:
    """Restore slices from backup, starting with the log so no day is final without its facts."""
    backup_rows = scratch.save(store[DISPLACED_ROWS].matching(slices))

    def restore_table(spec: TableSpec) -> None:
        df = backup_rows.dropna(subset=spec.name).select(f"{spec.name}.*")
        store[spec].replace(slices.toDF("userid", spec.day), df)

    restore_table(STATS_STATUS)
    run_together(store.spark, [partial(restore_table, spec) for spec in _FACTS])
    store[DISPLACED_ROWS].delete(slices)


def _get_slice_outcomes(
    landed: DataFrame, open_slices: DataFrame, loaded: DataFrame
) -> DataFrame:
    outcome = (
        when(col("run_id").isNotNull(), "loaded")
        .when(col("is_open"), "waiting")
        .otherwise("ignored")
    )
    return (
        landed.groupBy(*SLICE_KEY)
        .agg(count_distinct("response_id").alias("landed"))
        .join(open_slices.withColumn("is_open", lit(True)), SLICE_KEY, "left")
        .join(loaded, SLICE_KEY, "left")
        .select(
            *SLICE_KEY,
            "landed",
            outcome.alias("outcome"),
            "run_id",
            "stats_state",
            "pages_hash",
        )
    )


def build_stream_report(store: Store) -> DataFrame:
    """Return the outcome of every slice the stream has seen, with totals for loaded slices."""
    photo_totals = (
        store[STATS_PHOTOS]
        .read()
        .groupBy(*SLICE_KEY)
        .agg(count("*").alias("photo_rows"), F.sum("views").alias("photo_views"))
    )
    referrer_dfs = (
        store[spec].read().select(*SLICE_KEY) for spec in REFERRER_TABLES.values()
    )
    referrer_counts = (
        reduce(DataFrame.union, referrer_dfs)
        .groupBy(*SLICE_KEY)
        .agg(count("*").alias("referrer_rows"))
    )
    metric_cols = (
        when(col("outcome") == "loaded", coalesce(name, lit(0))).alias(name)
        for name in ("photo_rows", "photo_views", "referrer_rows")
    )
    return (
        store[STREAMED_SLICES]
        .read()
        .join(photo_totals, SLICE_KEY, "left")
        .join(referrer_counts, SLICE_KEY, "left")
        .select(*SLICE_KEY, "landed", "outcome", "run_id", *metric_cols, "stats_state")
    )
