"""Streaming queries that monitor the crawler and the loader."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from viewledger.functions.dates import utc_date
from viewledger.operators.load_log import (
    LOOKBACK_DAYS,
    get_current_status,
    sync_progress,
)
from viewledger.operators.validation import validate_pages, is_supported_format
from viewledger.schemas import (
    DATE,
    INT,
    LONG,
    STATS_STATUS,
    TEXT,
    TIME,
    TableSpec,
    columns,
)
from viewledger.sources.landing import follow_folder
from viewledger.sources.scratch import Scratch
from viewledger.sources.store import Store
from viewledger.streaming.runner import start_summary_stream, for_each_batch

_WINDOW_KEY_TYPES = dict(fetch_date=DATE, window_start=TIME, method=TEXT)
FETCH_ATTEMPTS = TableSpec(
    "fetch_attempts",
    columns(**_WINDOW_KEY_TYPES, response_id=LONG, verdict=TEXT),
    day="fetch_date",
)
FETCH_HEALTH = TableSpec(
    "fetch_health",
    columns(**_WINDOW_KEY_TYPES, attempts=LONG, http_failures=LONG, body_failures=LONG),
    day="fetch_date",
)
LATEST_STATES = TableSpec("sync_progress_states", STATS_STATUS.schema)
PROGRESS_DATE = TableSpec("sync_progress_date", columns(as_of=DATE))
SYNC_PROGRESS = TableSpec(
    "sync_progress",
    columns(
        userid=TEXT,
        frozen_days=INT,
        live_days=INT,
        unsynced_days=INT,
        first_pending=DATE,
        as_of=DATE,
    ),
)
TABLES = (FETCH_ATTEMPTS, FETCH_HEALTH, LATEST_STATES, PROGRESS_DATE, SYNC_PROGRESS)


def fetch_attempts(responses: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Return the time window, method and verdict of each fetch attempt (batch or streaming)."""
    attempts = validate_pages(responses.where(is_supported_format())).select(
        F.window("fetched_at", window)["start"].alias("window_start"),
        "method",
        "response_id",
        "verdict",
    )
    return attempts.withColumn("fetch_date", utc_date("window_start"))


def fetch_health(attempts: DataFrame) -> DataFrame:
    """Count distinct attempts and failures per time window and method."""
    grouped_attempts = attempts.distinct().groupBy(*_WINDOW_KEY_TYPES)
    return grouped_attempts.agg(
        count("*").alias("attempts"),
        count_if(col("verdict") == "http").alias("http_failures"),
        count_if(col("verdict").isin("malformed", "service")).alias("body_failures"),
    )


def follow_fetch_health(
    store: Store, landing: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the `fetch_health` table as pages arrive."""
    stream = fetch_attempts(follow_folder(store.spark, landing))
    tables = store[FETCH_ATTEMPTS], store[FETCH_HEALTH]
    return start_summary_stream(
        stream, *tables, list(_WINDOW_KEY_TYPES), fetch_health, checkpoint, every
    )


def follow_sync_progress(
    store: Store,
    log_folder: str,
    checkpoint: str,
    clock: Callable[[], date],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains one row per account in `sync_progress` as log rows arrive.

    Only the latest state of each recent slice is retained, and a batch reads and rewrites only the
    buckets of its accounts. The first batch on a new date also refreshes all other accounts. A
    row with a null `seq` fails the stream, since it means the folder is not a load log.
    """
    states_table = store[LATEST_STATES]
    progress_table = store[SYNC_PROGRESS]
    date_table = store[PROGRESS_DATE]

    def process_batch(batch: DataFrame, scratch: Scratch) -> None:
        if not batch.where(col("seq").isNull()).isEmpty():
            raise ValueError(
                f"{log_folder} holds rows without a seq, so it is not a load log"
            )
        today = clock()
        is_new_date = date_table.read().where(col("as_of") == today).isEmpty()
        affected_rows = (
            batch.unionByName(progress_table.read(), True) if is_new_date else batch
        )
        accounts = scratch.save(affected_rows.select("userid").distinct())
        load_log = states_table.matching(accounts).unionByName(batch)
        recent_log = load_log.where(
            col("stats_date") >= today - timedelta(LOOKBACK_DAYS)
        )
        latest_states = scratch.save(get_current_status(recent_log).drop("log_rows"))
        states_table.replace(accounts, latest_states)
        progress_rows = sync_progress(accounts, latest_states, today).withColumn(
            "as_of", lit(today)
        )
        progress_table.replace(accounts, progress_rows)
        if is_new_date:
            date_table.overwrite(store.spark.range(1).select(lit(today).alias("as_of")))

    stream = follow_folder(store.spark, log_folder, STATS_STATUS.schema)
    return for_each_batch(stream, process_batch, checkpoint, every)
