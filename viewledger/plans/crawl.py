"""Fetch paginated API calls and write the responses to the landing directory."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, pmod, when, xxhash64

from viewledger.operators.calls import is_opening, request_params_map
from viewledger.operators.paging import is_complete, kept_pages, has_next_page
from viewledger.operators.skew import lookup, disable_broadcast, with_unique_ids
from viewledger.operators.snapshots import get_required_fetches, compute_run_progress
from viewledger.operators.validation import validate_pages, is_success
from viewledger.schemas import CALL_KEY, REQUESTS, SLICE_KEY
from viewledger.sources.files import SharedPath
from viewledger.sources.landing import land_pages, read_responses
from viewledger.sources.scratch import Scratch
from viewledger.sources.service import Fetcher
from viewledger.sources.store import Store

_PAGE_KEY = [*CALL_KEY, "page"]
_OUTCOME_COLUMNS = ["response_id", "http_status", "page_count"]


def new_run_id() -> int:
    """Return the current epoch time in microseconds, so that later runs get higher ids."""
    return time.time_ns() // 1000


def enqueue_calls(store: Store, calls: DataFrame) -> int:
    """Enqueue the given distinct calls, skipping any already queued; return the number added."""
    queue = store[REQUESTS]
    last_id = queue.last_serial()
    new_calls = lookup(
        calls.select(*CALL_KEY),
        queue.read().select(*CALL_KEY).distinct(),
        CALL_KEY,
        "left_anti",
    )
    return queue.append(
        with_unique_ids(new_calls, "request_id", CALL_KEY, last_id)
    ).rows_written


def drain_queue(store: Store, crawler: Crawler) -> DataFrame:
    """Fetch the queued calls and return per-page outcomes. Only incomplete calls stay queued."""
    requests = store[REQUESTS].read()
    outcomes = crawler.scratch.save(crawler.fetch_pages(requests))
    completed_ids = outcomes.where(col("page") >= col("page_count")).select(
        "request_id"
    )
    store[REQUESTS].delete(requests.join(completed_ids, "request_id").select(*CALL_KEY))
    return outcomes


@dataclass(frozen=True)
class Crawler:
    """A single polling run. Restarting with the same `run_id` resumes it.

    A resumed run continues each call after its last valid page in the landing directory. Responses
    are landed in batches of about `calls_per_landing` calls, or in a single batch if it is None,
    so an interruption loses at most one batch. `arguments` maps each method to extra request
    parameters, such as a page size.
    """

    fetcher: Fetcher
    landing: str
    run_id: int
    scratch: Scratch
    arguments: Mapping[str, Mapping[str, object]] = field(default_factory=dict)
    calls_per_landing: int | None = None

    def fetch_pages(self, requests: DataFrame) -> DataFrame:
        """Deduplicate the requests, paginate through each call and return per-page outcomes."""
        calls = requests.groupBy(*CALL_KEY).agg(F.min("request_id").alias("request_id"))
        is_valid = col("page_count").isNotNull().alias("good")
        return lookup(self.walk(calls), disable_broadcast(calls), CALL_KEY).select(
            "request_id", "page", "response_id", "http_status", is_valid, "page_count"
        )

    def crawl(self, seed_calls: DataFrame) -> DataFrame:
        """Fetch distinct seed calls and then their follow-ups; return progress per slice."""
        prior_outcomes = self._good_answers()
        self._walk(seed_calls, prior_outcomes)
        seed_pages = self.scratch.save(kept_pages(self.landed().where(is_opening())))
        required_fetches = self.scratch.save(
            get_required_fetches(seed_pages).drop("run_id")
        )
        follow_ups = (
            self._walk(required_fetches.where("NOT opening"), prior_outcomes)
            .groupBy(*CALL_KEY)
            .agg(lit(False).alias("opening"), is_complete().alias("done"))
        )
        fetches = (
            required_fetches.where("opening")
            .unionByName(follow_ups)
            .unionByName(seed_calls.select(*SLICE_KEY), allowMissingColumns=True)
        )
        return compute_run_progress(self._in_run(fetches))

    def walk(self, calls: DataFrame) -> DataFrame:
        """Paginate through distinct calls and return the outcome of every attempted page."""
        return self._walk(calls, self._good_answers())

    def landed(self) -> DataFrame:
        """Read this run's responses from the landing directory."""
        responses = read_responses(self.scratch.spark, self.landing)
        return responses.where(col("run_id") == self.run_id)

    def _in_run(self, df: DataFrame) -> DataFrame:
        return df.withColumn("run_id", lit(self.run_id).cast("long"))

    def _walk(self, calls: DataFrame, prior_outcomes: DataFrame | None) -> DataFrame:
        """Fetch the remaining pages, in one pass unless the fetcher stops paginating too early."""
        calls = calls.select(*CALL_KEY)
        pending = calls.withColumn("page", lit(1))
        outcomes = []
        if prior_outcomes is not None:
            outcomes.append(
                lookup(prior_outcomes, disable_broadcast(calls), CALL_KEY, "left_semi")
            )
            not_started = lookup(
                pending, disable_broadcast(prior_outcomes), _PAGE_KEY, "left_anti"
            )
            pending = not_started.union(_get_next_pages(outcomes[0]))
        while True:
            outcomes.append(self._fetch_and_land(pending))
            if (pending := _get_next_pages(outcomes[-1])).isEmpty():
                return reduce(DataFrame.unionByName, outcomes)

    def _good_answers(self) -> DataFrame | None:
        """Return this run's latest successful outcome per page, or None if nothing has landed."""
        if (
            not SharedPath(self.scratch.spark, self.landing).exists()
            or self.landed().isEmpty()
        ):
            return None
        valid_pages = validate_pages(self.landed()).where(is_success())
        latest_exprs = (
            max_by(name, "response_id").alias(name) for name in _OUTCOME_COLUMNS
        )
        return self.scratch.save(valid_pages.groupBy(*_PAGE_KEY).agg(*latest_exprs))

    def _fetch_and_land(self, requests: DataFrame) -> DataFrame:
        """Fetch and land responses, materializing them so recomputation never repeats a call."""
        staging_dir = self.scratch.new_path()
        for batch_id, batch in enumerate(self._portions(requests)):
            responses = self.fetcher(
                batch.withColumn("arguments", self._all_arguments())
            )
            saved = self.scratch.save(responses, f"{staging_dir}/portion={batch_id}")
            land_pages(
                self._in_run(saved.where("response_id IS NOT NULL")), self.landing
            )
        responses = self.scratch.spark.read.schema(saved.schema).parquet(staging_dir)
        return self.scratch.save(
            validate_pages(responses).select(*_PAGE_KEY, *_OUTCOME_COLUMNS)
        )

    def _all_arguments(self) -> Column:
        method_params = (
            when(col("method") == method, request_params_map(extra_params))
            for method, extra_params in self.arguments.items()
        )
        return coalesce(*method_params, request_params_map({}))

    def _portions(self, requests: DataFrame) -> list[DataFrame]:
        if self.calls_per_landing is None:
            return [requests]
        num_batches = max(1, math.ceil(requests.count() / self.calls_per_landing))
        batched = requests.withColumn(
            "portion", pmod(xxhash64(*CALL_KEY), lit(num_batches))
        )
        # Sort before writing to enable data skipping when reading a single batch.
        saved = self.scratch.save(batched.orderBy("portion"))
        return [
            saved.where(col("portion") == batch_id).drop("portion")
            for batch_id in range(num_batches)
        ]


def _get_next_pages(outcomes: DataFrame) -> DataFrame:
    """Return the next page to fetch for each call whose last fetched page reports more pages."""
    last_page_exprs = (
        max_by(name, "page").alias(name) for name in ("page", "page_count")
    )
    # First pages with no next page cannot affect the result, so drop them before the shuffle.
    last_pages = (
        outcomes.where((col("page") > 1) | has_next_page())
        .groupBy(*CALL_KEY)
        .agg(*last_page_exprs)
    )
    return last_pages.where(has_next_page()).select(
        *CALL_KEY, (col("page") + 1).alias("page")
    )
