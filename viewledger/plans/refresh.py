"""Rewind accounts to their latest live date and reload photo facts from that date.

Log rows are deleted before facts and written after them, so an interruption never leaves a logged
day without its facts. Deleting log rows also loses each account's rewind start date, so those dates
are checkpointed first and cleared last. A job that finds a checkpoint resumes that rewind instead
of going further back. A checkpoint is valid only while the account's log is unchanged since the
rewind. Once another load has logged the account, its start date is recomputed.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from viewledger.operators.audits import summarize_slices
from viewledger.operators.load_log import expand_date_ranges, get_last_live_dates
from viewledger.operators.skew import lookup
from viewledger.plans.daily_load import PHOTO_TABLES
from viewledger.plans.staging import stage_slices
from viewledger.plans.status import log_states
from viewledger.schemas import (
    DATE,
    LONG,
    SLICE_KEY,
    STATS_PHOTOS,
    STATS_PHOTOS_DOMAINS,
    STATS_STATUS,
    TEXT,
    TableSpec,
    columns,
)
from viewledger.session import run_together
from viewledger.sources.scratch import Scratch
from viewledger.sources.store import Store

# `kept_seq` is the highest `seq` among the account's log rows that the rewind retains.
OPEN_REWINDS = TableSpec(
    "open_rewinds", columns(userid=TEXT, from_date=DATE, kept_seq=LONG)
)
REWOUND_TABLES = (STATS_PHOTOS, STATS_PHOTOS_DOMAINS, STATS_STATUS)


def rewind(store: Store, from_dates: DataFrame) -> None:
    """Delete each `userid`'s log rows, photo facts and referrers from its `from_date` onward."""
    store[STATS_STATUS].delete(from_dates, since="from_date")
    deletes = [
        partial(store[t.spec].delete, from_dates, since="from_date")
        for t in PHOTO_TABLES
    ]
    run_together(store.spark, deletes)


def rewind_to_live(store: Store) -> DataFrame:
    """Rewind each account to its latest live date; report deleted and remaining rows per table."""
    before = [store[spec].read() for spec in REWOUND_TABLES]
    from_dates = _begin_rewind(store, date.max)
    rewind(store, from_dates)
    store[OPEN_REWINDS].delete(from_dates)

    dfs = [
        df.select(lit(spec.name), "userid", spec.day, lit(is_remaining))
        for spec, old in zip(REWOUND_TABLES, before)
        for df, is_remaining in ((old, False), (store[spec].read(), True))
    ]
    counts = (
        reduce(DataFrame.union, dfs)
        .toDF("table_name", "userid", "day", "is_left")
        .groupBy("table_name", "userid")
        .agg(
            (count_if(~col("is_left")) - count_if("is_left")).alias("rows_deleted"),
            count_if("is_left").alias("rows_left"),
            F.max(when(col("is_left"), col("day"))).alias("last_date"),
        )
    )
    return counts.join(from_dates, "userid", "left").select(
        "table_name", "userid", "from_date", "rows_deleted", "rows_left", "last_date"
    )


def refresh_from_live(responses: DataFrame, store: Store, today: date) -> DataFrame:
    """Rewind accounts whose latest live date is not in the future, then reload through `today`.

    Returns a summary of the stored data for each of those days. Days with no complete run stay empty.
    """
    from_dates = _begin_rewind(store, today)
    slices = expand_date_ranges(from_dates, today).toDF(*SLICE_KEY)
    min_date = from_dates.agg(F.min("from_date")).first()[0]
    recent = responses.where(col("statdate").between(lit(min_date), today))
    with Scratch(store.spark) as scratch:
        to_load = lookup(recent, scratch.save(slices), SLICE_KEY, "left_semi")
        stage = partial(stage_slices, to_load, store, scratch)
        snapshots, _ = run_together(
            store.spark, [stage, partial(rewind, store, from_dates)]
        )
        appends = [
            partial(store[t.spec].append, t.build(snapshots.pages))
            for t in PHOTO_TABLES
        ]
        run_together(store.spark, appends)
        log_states(store, snapshots.slices)
    store[OPEN_REWINDS].delete(from_dates)

    tables = (store[spec].read(since=min_date or today) for spec in REWOUND_TABLES)
    return slices.join(
        summarize_slices(*tables).drop("status_rows"), SLICE_KEY, "left"
    ).fillna(0)


def _begin_rewind(store: Store, max_date: date) -> DataFrame:
    """Checkpoint each account's `from_date`, reusing the date of any unfinished rewind."""
    rewinds = store[OPEN_REWINDS]
    log = store[STATS_STATUS].read()
    last_seqs = log.groupBy("userid").agg(F.max("seq").alias("last_seq"))
    checkpoints = rewinds.read().join(last_seqs, "userid", "left")
    unfinished = checkpoints.where("last_seq <=> kept_seq").drop("last_seq")

    in_range = col("from_date") <= max_date
    new_dates = (
        get_last_live_dates(log).where(in_range).join(unfinished, "userid", "left_anti")
    )
    kept_seq = F.max(when(col("stats_date") < col("from_date"), col("seq"))).alias(
        "kept_seq"
    )
    new_rewinds = (
        lookup(log, new_dates, ["userid"], "inner")
        .groupBy("userid", "from_date")
        .agg(kept_seq)
    )
    rewinds.overwrite(unfinished.unionByName(new_rewinds))
    return rewinds.read().where(in_range).drop("kept_seq")
