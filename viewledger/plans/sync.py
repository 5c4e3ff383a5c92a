"""End-to-end jobs: crawl pending data from the service, then load the landed pages into tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from viewledger.operators.calls import (
    build_catalog_calls,
    build_seed_calls,
    page_size_params,
)
from viewledger.plans.catalog_load import load_catalog
from viewledger.plans.crawl import Crawler, new_run_id
from viewledger.plans.daily_load import load_pending
from viewledger.plans.status import require_accounts_table, get_slices_to_load
from viewledger.sources.scratch import Scratch
from viewledger.sources.service import Fetcher
from viewledger.sources.store import Store


def sync_days(
    fetcher: Fetcher,
    landing: str,
    store: Store,
    today: date,
    run_id: int | None = None,
    calls_per_landing: int | None = None,
) -> DataFrame:
    """Crawl all pending slices and load those that this run fully fetched. The rest stay pending.

    The fetcher handles rate limiting. Pass the `run_id` of an interrupted job to resume it. Returns
    the loaded slices with their logged `stats_state`.
    """
    with Scratch(store.spark) as scratch:
        run_id = new_run_id() if run_id is None else run_id
        crawler = Crawler(
            fetcher, landing, run_id, scratch, page_size_params(), calls_per_landing
        )
        crawler.crawl(build_seed_calls(scratch.save(get_slices_to_load(store, today))))
        return load_pending(crawler.landed(), store, today, today_is_live=True)


def sync_catalog(
    fetcher: Fetcher,
    landing: str,
    store: Store,
    run_id: int | None = None,
    calls_per_landing: int | None = None,
) -> DataFrame:
    """Crawl every account's photos, tags and favourites, and replace those fully fetched.

    The fetcher handles rate limiting. Pass the `run_id` of an interrupted job to resume it. Returns
    the crawl progress for each account.
    """
    with Scratch(store.spark) as scratch:
        run_id = new_run_id() if run_id is None else run_id
        crawler = Crawler(
            fetcher, landing, run_id, scratch, page_size_params(), calls_per_landing
        )
        progress = crawler.crawl(
            build_catalog_calls(require_accounts_table(store).read())
        )
        load_catalog(crawler.landed(), store)
        return Scratch(store.spark).save(progress.drop("statdate"))
