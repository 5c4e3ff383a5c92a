"""The append-only load log and the calendar of dates that still need loading.

A slice is logged as 'live' if it was loaded before its day ended, and 'frozen' once it is final.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, when

from viewledger.functions.dates import explode_date_range
from viewledger.operators.skew import lookup, disable_broadcast, with_unique_ids

LIVE = "live"
FROZEN = "frozen"
UNSYNCED = "unsynced"
# The API retains daily statistics for today and this many preceding days.
LOOKBACK_DAYS = 28

LOG_SLICE_KEY = ["userid", "stats_date"]


def derive_load_state(day: Column, as_of: Column) -> Column:
    """Return 'live' if `day` equals the fetch date `as_of`, otherwise 'frozen'."""
    return when(day == as_of, LIVE).otherwise(FROZEN)


def calendar_start(today: date, days_back: int = LOOKBACK_DAYS) -> date:
    return today - timedelta(days_back)


def in_calendar(date_col: str, today: date, days_back: int = LOOKBACK_DAYS) -> Column:
    return col(date_col).between(calendar_start(today, days_back), today)


def build_date_spine(
    accounts: DataFrame, today: date, days_back: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one row per account and date, from `days_back` days ago through today."""
    dates = explode_date_range(lit(calendar_start(today, days_back)), lit(today))
    return accounts.select("userid", dates.alias("stats_date"))


def get_current_status(log: DataFrame) -> DataFrame:
    """Return the latest state and log row count of each logged slice."""
    return log.groupBy(*LOG_SLICE_KEY).agg(
        max_by("stats_state", "seq").alias("stats_state"),
        F.max("seq").alias("seq"),
        count("*").alias("log_rows"),
    )


def sync_calendar(
    accounts: DataFrame, log: DataFrame, today: date, days_back: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each account's recent log entries in order, with an 'unsynced' row per missing date.

    Logged and missing dates are computed separately because an outer join could not split the
    skewed partition of a slice with many log entries.
    """
    recent_log = log.where(in_calendar("stats_date", today, days_back))
    logged = recent_log.join(accounts, "userid", "left_semi")
    missing = (
        build_date_spine(accounts, today, days_back)
        .join(recent_log.select(*LOG_SLICE_KEY).distinct(), LOG_SLICE_KEY, "left_anti")
        .withColumn("stats_state", lit(UNSYNCED))
    )
    calendar = logged.unionByName(missing, allowMissingColumns=True)
    return calendar.orderBy(*LOG_SLICE_KEY, "seq").select(*LOG_SLICE_KEY, "stats_state")


def get_dates_to_load(
    accounts: DataFrame, log: DataFrame, today: date, days_back: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each account's dates in the lookback window whose latest state is not 'frozen'."""
    return _get_recent_states(accounts, log, today, days_back).where(
        col("stats_state") != FROZEN
    )


def get_pending_slices(accounts: DataFrame, log: DataFrame, today: date) -> DataFrame:
    """Return the dates to load as (`userid`, `statdate`), the key used by pages and fact tables."""
    pending = get_dates_to_load(accounts, log, today)
    return pending.select("userid", col("stats_date").alias("statdate"))


def get_latest_dates_by_state(
    accounts: DataFrame, log: DataFrame, today: date
) -> DataFrame:
    """Return each account's latest date per logged state, plus a 'today' row."""
    latest = log.groupBy("userid", "stats_state").agg(
        F.max("stats_date").alias("stats_date")
    )
    all_accounts = accounts.select("userid").union(latest.select("userid"))
    return latest.union(
        all_accounts.select("userid", lit("today"), lit(today))
    ).distinct()


def last_frozen(log: DataFrame, today: date) -> DataFrame:
    """Return today's date and the account's latest frozen date for every log row."""
    joined = lookup(log, _get_latest_date(log, FROZEN, "last_frozen"), ["userid"])
    return joined.select("seq", "userid", lit(today).alias("today"), "last_frozen")


def get_last_live_dates(log: DataFrame) -> DataFrame:
    """Return each account's latest date ever logged as live, as the `from_date` for a reload."""
    return _get_latest_date(log, LIVE, "from_date")


def expand_date_ranges(from_dates: DataFrame, today: date) -> DataFrame:
    """Return one row per date from each account's `from_date` through today."""
    dates = explode_date_range(col("from_date"), lit(today))
    return from_dates.select("userid", dates.alias("stats_date"))


def get_refresh_dates(log: DataFrame, today: date) -> DataFrame:
    """Return one row per date from each account's latest live date through today."""
    return expand_date_ranges(get_last_live_dates(log), today)


def build_log_entries(slices: DataFrame, after_seq: int) -> DataFrame:
    """Build new log rows from distinct (`userid`, `statdate`) slices and their `stats_state`."""
    entries = slices.select(
        "userid", col("statdate").alias("stats_date"), "stats_state"
    )
    numbered = with_unique_ids(entries, "seq", LOG_SLICE_KEY, after_seq)
    return numbered.select("seq", *LOG_SLICE_KEY, "stats_state")


def sync_progress(
    accounts: DataFrame, log: DataFrame, today: date, days_back: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count each account's recent days by latest state and find its earliest pending date."""
    state = col("stats_state")
    day_counts = (
        count_if(state == s).cast("int").alias(f"{s}_days")
        for s in (FROZEN, LIVE, UNSYNCED)
    )
    first_pending = F.min(when(state != FROZEN, col("stats_date"))).alias(
        "first_pending"
    )
    calendar = _get_recent_states(accounts, log, today, days_back)
    return calendar.groupBy("userid").agg(*day_counts, first_pending)


def _get_recent_states(
    accounts: DataFrame, log: DataFrame, today: date, days_back: int
) -> DataFrame:
    states = disable_broadcast(
        get_current_status(log.where(in_calendar("stats_date", today, days_back)))
    )
    calendar = build_date_spine(accounts, today, days_back).join(
        states, LOG_SLICE_KEY, "left"
    )
    return calendar.select(*LOG_SLICE_KEY, "stats_state").fillna(
        UNSYNCED, "stats_state"
    )


def _get_latest_date(log: DataFrame, state: str, output_col: str) -> DataFrame:
    entries = log.where(col("stats_state") == state)
    return entries.groupBy("userid").agg(F.max("stats_date").alias(output_col))
