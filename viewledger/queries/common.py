"""Shared defaults and setup helpers for queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from viewledger.operators.paging import CurrentPages
from viewledger.schemas import RESPONSES, TableSpec
from viewledger.sources.scratch import Scratch
from viewledger.sources.service import Fetcher, create_recorded_fetcher
from viewledger.sources.store import Buckets, Store
from viewledger.sources.tables import import_tables, read_table

# Default value for the `today` parameter of queries.
TODAY = date(2020, 2, 16)


def read_current_pages(spark: SparkSession, data_dir: str) -> CurrentPages:
    return CurrentPages(read_table(spark, data_dir, RESPONSES))


def make_replay_fetcher(scratch: Scratch, data_dir: str) -> Fetcher:
    """Create a fetcher that replays the successful pages from each call's latest run."""
    return create_recorded_fetcher(
        read_table(scratch.spark, data_dir, RESPONSES), scratch, kept_only=True
    )


def scratch_store(
    spark: SparkSession, data_dir: str, *specs: TableSpec, buckets: Buckets = Buckets()
) -> Store:
    """Create a scratch store initialized with copies of the given tables."""
    store = Store.create(spark, Scratch(spark).new_path(), buckets)
    import_tables(store, data_dir, specs)
    return store
