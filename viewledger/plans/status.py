"""Read and write a store's load log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewledger.operators.load_log import (
    FROZEN,
    calendar_start,
    build_log_entries,
    get_pending_slices,
    derive_load_state,
)
from viewledger.schemas import ACCOUNTS, SLICE_KEY, STATS_STATUS
from viewledger.sources.store import Store, Table


def require_accounts_table(store: Store) -> Table:
    """Return the accounts table, raising if it is missing so a job cannot silently do nothing."""
    if not store[ACCOUNTS].exists():
        raise FileNotFoundError(f"the store {store.path} has no table of accounts")
    return store[ACCOUNTS]


def get_slices_to_load(store: Store, today: date) -> DataFrame:
    """Return the pending (`userid`, `statdate`) slices for the store's accounts."""
    log = store[STATS_STATUS].read(since=calendar_start(today))
    return get_pending_slices(require_accounts_table(store).read(), log, today)


def log_states(store: Store, slices: DataFrame) -> int:
    """Log the `stats_state` of distinct slices. Returns the `seq` high-water mark before the write."""
    log = store[STATS_STATUS]
    last_seq = log.last_serial()
    log.append(build_log_entries(slices, last_seq))
    return last_seq


def mark_loaded(store: Store, facts: DataFrame, today: date) -> DataFrame:
    """Log each slice in `facts` as live if dated `today`, otherwise frozen. Returns the new rows."""
    state = derive_load_state(col("statdate"), as_of=lit(today))
    last_seq = log_states(
        store, facts.select(*SLICE_KEY).distinct().withColumn("stats_state", state)
    )
    return store[STATS_STATUS].read().where(col("seq") > last_seq)


def bootstrap_status(store: Store, facts: DataFrame) -> None:
    """Create the load log, backfilled from existing facts. Fails if the log already exists."""
    slices = facts.select(*SLICE_KEY).distinct().withColumn("stats_state", lit(FROZEN))
    store[STATS_STATUS].create(build_log_entries(slices, after_seq=0))
