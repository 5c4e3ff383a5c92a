"""Load the photo catalogue from full crawls, or incrementally from recent updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewledger.operators import calls, catalog_tables, walks
from viewledger.operators.catalog import merge_updates
from viewledger.operators.paging import CurrentPages
from viewledger.plans.staging import stage_pages
from viewledger.schemas import (
    LONG,
    PHOTO_KEY,
    PHOTO_DETAILS,
    PHOTO_FAVES,
    PHOTO_TAGS,
    TEXT,
    TableSpec,
    columns,
)
from viewledger.session import run_together
from viewledger.sources.scratch import Scratch
from viewledger.sources.store import Store

_TABLE_BUILDERS = {
    PHOTO_DETAILS: catalog_tables.dated_photo_details,
    PHOTO_TAGS: catalog_tables.photo_tags,
    PHOTO_FAVES: catalog_tables.photo_faves,
}
CATALOG_TABLES = tuple(_TABLE_BUILDERS)
REJECTED_UPDATES = TableSpec(
    "rejected_updates",
    columns(userid=TEXT, id=TEXT, title=TEXT, ispublic=LONG, lastupdate=LONG),
)


def load_catalog(responses: DataFrame, store: Store) -> DataFrame:
    """Replace details, tags and favourites of fully crawled accounts, and return those accounts.

    Accounts with an incomplete crawl keep their existing rows. The load is idempotent, so an
    interrupted load can be completed by rerunning it.
    """
    methods = calls.USER_PHOTOS, calls.PHOTO_INFO, calls.PHOTO_FAVORITES
    catalog_responses = responses.where(
        calls.is_method(*methods) & col("statdate").isNull()
    )
    with Scratch(store.spark) as scratch:
        pages = stage_pages(catalog_responses, store, scratch)
        first_pages = pages.where(calls.CATALOG.matches() & (col("page") == 1))
        crawled_accounts = Scratch(store.spark).save(first_pages.select("userid"))

        def load_table(spec: TableSpec) -> None:
            store[spec].replace(
                crawled_accounts,
                _TABLE_BUILDERS[spec](pages).select(*spec.schema.names),
            )

        run_together(
            store.spark, [partial(load_table, spec) for spec in CATALOG_TABLES]
        )
    return crawled_accounts


def merge_recent_updates(responses: DataFrame, store: Store) -> DataFrame:
    """Upsert recently updated photos; return the merged catalogue with each photo's `action`.

    Stored rows for other photos are unchanged. Updates with a null `id` or `lastupdate` are
    quarantined in the `rejected_updates` table.
    """
    details_table = store[PHOTO_DETAILS]
    existing = details_table.read()
    incoming = Scratch(store.spark).save(
        walks.extract_recent_updates(CurrentPages(responses)).distinct()
    )
    is_valid = col("id").isNotNull() & col("lastupdate").isNotNull()
    store[REJECTED_UPDATES].append_new(incoming.where(~is_valid), incoming.columns)

    updates = incoming.where(is_valid)
    merged = merge_updates(
        details_table.matching(updates.select(*PHOTO_KEY).distinct()), updates
    )
    with Scratch(store.spark) as scratch:
        changed = scratch.save(merged.where(col("action") != "kept").drop("action"))
        details_table.replace(changed.select(*PHOTO_KEY), changed)
    return merge_updates(existing, updates)
