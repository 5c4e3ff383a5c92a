"""Queries on the load log and the date spine that drives loading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import load_log
from viewledger.plans import status
from viewledger.queries import shared_sql as sql
from viewledger.queries.common import TODAY, scratch_store
from viewledger.schemas import ACCOUNTS, STATS_PHOTOS, STATS_STATUS
from viewledger.sources.tables import read_table, read_tables


def date_spine(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return one row per account and date in the service's 29-day retention window."""
    return load_log.build_date_spine(read_table(spark, data_dir, ACCOUNTS), today)


DATE_SPINE_SQL = f"SELECT userid, {sql.CALENDAR_DAYS} AS stats_date FROM accounts"


def sync_calendar(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    days_back: int = load_log.LOOKBACK_DAYS,
) -> DataFrame:
    """Return each account's recent dates with their logged states, defaulting to unsynced."""
    accounts_df, status_df = read_tables(spark, data_dir, ACCOUNTS, STATS_STATUS)
    return load_log.sync_calendar(accounts_df, status_df, today, days_back)


SYNC_CALENDAR_SQL = f"""
SELECT userid, stats_date, coalesce(stats_state, 'unsynced') AS stats_state
FROM ({DATE_SPINE_SQL}) LEFT JOIN stats_status USING (userid, stats_date)
ORDER BY userid, stats_date, seq"""


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each slice (account and date) in the load log."""
    return load_log.get_current_status(read_table(spark, data_dir, STATS_STATUS))


CURRENT_STATUS_SQL = f"""
WITH {sql.STATES_CTE}
SELECT userid, statdate AS stats_date, stats_state, seq, log_rows FROM states"""


def dates_to_load(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the slices from the last 29 days that still need loading."""
    return load_log.get_dates_to_load(
        *read_tables(spark, data_dir, ACCOUNTS, STATS_STATUS), today
    )


DATES_TO_LOAD_SQL = f"""
WITH {sql.PENDING_CTES}
SELECT userid, statdate AS stats_date, stats_state FROM pending"""


def status_marks(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each account's latest date per logged state, plus a row for today."""
    return load_log.get_latest_dates_by_state(
        *read_tables(spark, data_dir, ACCOUNTS, STATS_STATUS), today
    )


STATUS_MARKS_SQL = """
SELECT userid, stats_state, max(stats_date) AS stats_date FROM stats_status GROUP BY ALL
UNION SELECT userid, 'today', DATE '2020-02-16' FROM accounts
UNION SELECT userid, 'today', DATE '2020-02-16' FROM stats_status"""


def last_frozen(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return today's date and the account's latest frozen date for every load log row."""
    return load_log.last_frozen(read_table(spark, data_dir, STATS_STATUS), today)


LAST_FROZEN_SQL = """
SELECT seq, userid, DATE '2020-02-16' AS today,
       max(stats_date) FILTER (stats_state = 'frozen') OVER (PARTITION BY userid) AS last_frozen
FROM stats_status"""


def refresh_dates(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the dates from each account's latest live date through today."""
    return load_log.get_refresh_dates(read_table(spark, data_dir, STATS_STATUS), today)


REFRESH_DATES_SQL = """
SELECT userid, from_date + CAST(unnest(range(DATE '2020-02-17' - from_date)) AS INT) AS stats_date
FROM (SELECT userid, max(stats_date) AS from_date FROM stats_status
      WHERE stats_state = 'live' GROUP BY ALL)"""


def mark_loaded(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Mark every slice in the photo facts as loaded and return the appended log rows."""
    store = scratch_store(spark, data_dir, STATS_STATUS)
    return status.mark_loaded(store, read_table(spark, data_dir, STATS_PHOTOS), today)


def bootstrap_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the load log from the stored photo facts and return it."""
    store = scratch_store(spark, data_dir)
    status.bootstrap_status(store, read_table(spark, data_dir, STATS_PHOTOS))
    return store[STATS_STATUS].read()
