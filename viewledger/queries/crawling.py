"""Queries that plan and execute API calls. By default, responses are replayed from landed pages.

Responses land in a scratch directory unless `landing` is set. Rerunning a query with the same
`landing` and `run_id` resumes it without refetching successful pages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewledger.operators.calls import (
    build_catalog_calls,
    build_seed_calls,
    page_size_params,
    format_params,
)
from viewledger.operators.load_log import get_pending_slices
from viewledger.operators.paging import kept_pages
from viewledger.operators.skew import lookup
from viewledger.operators.snapshots import get_required_fetches
from viewledger.operators.validation import JSON
from viewledger.plans.crawl import Crawler, enqueue_calls
from viewledger.queries import shared_sql as sql
from viewledger.queries.common import TODAY, make_replay_fetcher, scratch_store
from viewledger.schemas import (
    ACCOUNTS,
    CALL_KEY,
    REQUESTS,
    RESPONSES,
    SLICE_KEY,
    STATS_STATUS,
)
from viewledger.sources.scratch import Scratch
from viewledger.sources.service import Fetcher, create_recorded_fetcher
from viewledger.sources.tables import read_table, read_tables


def plan_opening_requests(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Enqueue the ten seed calls for every pending slice."""
    store = scratch_store(spark, data_dir)
    enqueue_calls(store, _get_pending_calls(spark, data_dir, today))
    return (
        store[REQUESTS]
        .read()
        .select(*SLICE_KEY, "method", format_params().alias("params"))
    )


PLAN_OPENING_REQUESTS_SQL = f"""
WITH {sql.PENDING_CTES}
SELECT userid, statdate, 'stats.get' || unnest(
           ['PopularPhotos', 'TotalViews', 'PhotostreamStats', 'PhotoDomains',
            'PhotostreamDomains', 'PhotosetDomains', 'CollectionDomains']) AS method,
       'date=' || statdate AS params
FROM pending
UNION ALL SELECT userid, statdate, 'stats.getTotalViews', '' FROM pending
UNION ALL SELECT userid, statdate, 'photosets.getList', 'user_id=' || userid FROM pending
UNION ALL
SELECT userid, statdate, 'collections.getTree', 'collection_id=0&user_id=' || userid FROM pending"""


def plan_dependent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the follow-up calls that each run requires and enqueue those still pending."""
    scratch = Scratch(spark)
    responses = read_table(spark, data_dir, RESPONSES).where(col("format") == JSON)
    pages = scratch.save(kept_pages(responses))
    follow_ups = scratch.save(get_required_fetches(pages).where("NOT opening"))
    pending_calls = follow_ups.where("NOT done").drop("run_id").distinct()
    enqueue_calls(scratch_store(spark, data_dir), pending_calls)
    return follow_ups.select(
        "run_id", *SLICE_KEY, "method", format_params().alias("params"), "done"
    )


PLAN_DEPENDENT_REQUESTS_SQL = f"""
WITH RECURSIVE {sql.SNAPSHOTS_CTES}
SELECT DISTINCT run_id, userid, statdate, method,
       concat_ws('&', 'collection_id=' || params.collection_id, 'date=' || params.date,
                 'domain=' || params.domain, 'photo_id=' || params.photo_id,
                 'photoset_id=' || params.photoset_id) AS params,
       page IS NOT NULL AS done
FROM lead_pages"""


def fetch_pages(
    spark: SparkSession,
    data_dir: str,
    fetcher: Fetcher | None = None,
    landing: str = "",
    run_id: int = 1,
) -> DataFrame:
    """Fetch and land every page of each queued call."""
    requests, responses = read_tables(spark, data_dir, REQUESTS, RESPONSES)
    recorded = lookup(
        responses, requests.select(*CALL_KEY).distinct(), CALL_KEY, "left_semi"
    )
    scratch = Scratch(spark)
    fetcher = fetcher or create_recorded_fetcher(recorded, scratch)
    return Crawler(fetcher, landing or scratch.new_path(), run_id, scratch).fetch_pages(
        requests
    )


def crawl_live_service(
    spark: SparkSession,
    data_dir: str,
    fetcher: Fetcher | None = None,
    today: date = TODAY,
    landing: str = "",
    run_id: int = 1,
) -> DataFrame:
    """Run the seed calls and then the follow-ups for all pending slices; return progress per slice.

    The run is interrupted once, after the seed calls, and resumes using only the landing directory.
    """
    scratch = Scratch(spark)
    fetcher = fetcher or make_replay_fetcher(scratch, data_dir)
    landing = landing or scratch.new_path()
    seed_calls = scratch.save(_get_pending_calls(spark, data_dir, today))
    with Scratch(spark) as first_attempt_scratch:
        Crawler(
            fetcher, landing, run_id, first_attempt_scratch, page_size_params()
        ).walk(seed_calls)
    return Crawler(fetcher, landing, run_id, scratch, page_size_params()).crawl(
        seed_calls
    )


def crawl_catalog(
    spark: SparkSession,
    data_dir: str,
    fetcher: Fetcher | None = None,
    landing: str = "",
    run_id: int = 1,
) -> DataFrame:
    """Crawl every account's photos, photo metadata and favourites; return progress per account."""
    scratch = Scratch(spark)
    fetcher = fetcher or make_replay_fetcher(scratch, data_dir)
    crawler = Crawler(
        fetcher, landing or scratch.new_path(), run_id, scratch, page_size_params()
    )
    return crawler.crawl(
        build_catalog_calls(read_table(spark, data_dir, ACCOUNTS))
    ).drop("statdate")


def _get_pending_calls(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    accounts, log = read_tables(spark, data_dir, ACCOUNTS, STATS_STATUS)
    return build_seed_calls(get_pending_slices(accounts, log, today))
