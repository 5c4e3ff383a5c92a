"""Queries that replay a table as a stream, with restarts, and return the result table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewledger.queries import shared_sql as sql
from viewledger.queries.common import TODAY, scratch_store
from viewledger.queries.daily_tables import PHOTO_STATS_SQL
from viewledger.queries.loads import DAILY_STORE_TABLES
from viewledger.schemas import PHOTO_FAVES, RESPONSES, STATS_STATUS
from viewledger.sources.store import Buckets
from viewledger.sources.tables import read_table
from viewledger.streaming import live, load, monitors
from viewledger.streaming.runner import replay

_DAILY_BUCKETS = Buckets(daily=4)


def stream_load(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run the daily load as a stream and report the outcome of every landed slice."""
    store = scratch_store(spark, data_dir, *DAILY_STORE_TABLES, buckets=_DAILY_BUCKETS)
    start_stream = partial(load.follow_load, store, clock=lambda: today)
    replay(read_table(spark, data_dir, RESPONSES), start_stream)
    return load.build_stream_report(store)


STREAM_LOAD_SQL = f"""
WITH RECURSIVE {sql.SNAPSHOTS_CTES}, {sql.PENDING_CTES},
loaded AS (
    SELECT userid, statdate, run_id, coalesce(p.n, 0) AS photo_rows,
           coalesce(p.views, 0) AS photo_views, {sql.total_or_zero("r.n")} AS referrer_rows,
           stats_state
    FROM snapshots SEMI JOIN pending USING (userid, statdate)
    LEFT JOIN snapshot_photos p USING (userid, statdate)
    LEFT JOIN snapshot_referrers r USING (userid, statdate)
    GROUP BY ALL
)
SELECT userid, statdate, landed,
       CASE WHEN pending.stats_state IS NULL THEN 'ignored' WHEN run_id IS NULL THEN 'waiting'
            ELSE 'loaded' END AS outcome,
       run_id, photo_rows, photo_views, referrer_rows, loaded.stats_state
FROM (SELECT userid, statdate, count(DISTINCT response_id) AS landed FROM responses
      WHERE statdate IS NOT NULL GROUP BY ALL)
LEFT JOIN pending USING (userid, statdate) LEFT JOIN loaded USING (userid, statdate)"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch attempts and failures per API method in ten-minute windows."""
    store = scratch_store(spark, data_dir)
    replay(
        read_table(spark, data_dir, RESPONSES),
        partial(monitors.follow_fetch_health, store),
    )
    return store[monitors.FETCH_HEALTH].read().drop("fetch_date")


def stream_sync_progress(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Stream the load log to maintain each account's frozen, live and unsynced day counts."""
    store = scratch_store(spark, data_dir)
    start_stream = partial(monitors.follow_sync_progress, store, clock=lambda: today)
    replay(read_table(spark, data_dir, STATS_STATUS), start_stream)
    return store[monitors.SYNC_PROGRESS].read().drop("as_of")


STREAM_SYNC_PROGRESS_SQL = f"""
WITH {sql.STATES_CTE}
SELECT userid, CAST(count(*) FILTER (stats_state = 'frozen') AS INT) AS frozen_days,
       CAST(count(*) FILTER (stats_state = 'live') AS INT) AS live_days,
       CAST(count(*) FILTER (stats_state IS NULL) AS INT) AS unsynced_days,
       min(statdate) FILTER (stats_state IS DISTINCT FROM 'frozen') AS first_pending
FROM (SELECT userid, {sql.CALENDAR_DAYS} AS statdate FROM (SELECT DISTINCT userid FROM states))
LEFT JOIN states USING (userid, statdate) GROUP BY userid"""


def stream_live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's latest view total and its growth since the first poll."""
    store = scratch_store(spark, data_dir, buckets=_DAILY_BUCKETS)
    replay(
        read_table(spark, data_dir, RESPONSES), partial(live.follow_live_totals, store)
    )
    return store[live.LIVE_TOTALS].read()


STREAM_LIVE_TOTALS_SQL = f"""
WITH {sql.PAGES_CTES},
polled AS (
    SELECT userid, statdate, count(*) AS polls, max(run_id) AS last_run,
           list({sql.count("payload", "total.views")} ORDER BY run_id) AS totals
    FROM kept WHERE {sql.IS_TOTALS_CALL} AND page = 1 GROUP BY userid, statdate
)
SELECT userid, statdate, polls, last_run AS run_id, totals[-1] AS total,
       totals[-1] - totals[1] AS growth
FROM polled"""


def stream_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most viewed photos per day, with newer polls replacing older ones."""
    store = scratch_store(spark, data_dir, buckets=_DAILY_BUCKETS)
    replay(
        read_table(spark, data_dir, RESPONSES), partial(live.follow_leaderboard, store)
    )
    return (
        store[live.LEADERBOARD]
        .read()
        .select("statdate", "place", "userid", "id", "views")
    )


STREAM_LIVE_LEADERBOARD_SQL = f"""
WITH photos AS (
    SELECT statdate, userid, id, max(views) AS views FROM ({PHOTO_STATS_SQL})
    WHERE id IS NOT NULL AND views IS NOT NULL GROUP BY ALL
)
SELECT statdate, CAST(row_number() OVER best AS INT) AS place, userid, id, views FROM photos
WINDOW best AS (PARTITION BY statdate ORDER BY views DESC, id, userid)
QUALIFY place <= 100"""


def stream_new_faves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated favorites that are not already in the stored catalog."""
    store = scratch_store(spark, data_dir, PHOTO_FAVES)
    replay(
        read_table(spark, data_dir, RESPONSES), partial(live.follow_new_faves, store)
    )
    return store[live.NEW_FAVES].read()


STREAM_NEW_FAVES_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, params.photo_id AS photo_id, {sql.field("r", "nsid")} AS nsid
FROM good, {sql.entries("payload", "person")}
WHERE method = 'photos.getFavorites' AND params.photo_id IS NOT NULL AND nsid IS NOT NULL
EXCEPT SELECT userid, photo_id, nsid FROM photo_faves"""
