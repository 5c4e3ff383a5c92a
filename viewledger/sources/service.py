"""Fetchers that retrieve responses from the statistics API.

A fetcher takes a DataFrame of paginated requests: distinct calls, each with a starting `page` and an
`arguments` map that contains no nulls. Pagination continues only while a page is successful and
reports more pages. The fetcher returns the call key, `page` and `RESPONSE_SCHEMA` columns for every
page requested. The response columns are all null for a page that got no response.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import datetime, timezone
from itertools import batched, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.functions.xml_bodies import parse_tree
from viewledger.operators.paging import has_next_page
from viewledger.operators.skew import lookup, disable_broadcast
from viewledger.operators.validation import JSON, XML, validate_pages, is_success
from viewledger.schemas import CALL_KEY, CALL_TYPES, INT, LONG, TEXT, TIME, columns
from viewledger.sources.numbered import ROW_ID_COLUMN, NumberedRows
from viewledger.sources.scratch import Scratch

RESPONSE_SCHEMA = columns(response_id=LONG, http_status=INT, body=TEXT, fetched_at=TIME)

Fetcher = Callable[[DataFrame], DataFrame]
# Takes the account, method, format, page and arguments; returns the HTTP status and body.
Client = Callable[[str, str, str, int, dict[str, str]], tuple[int, str]]

_FETCHED_PAGE_SCHEMA = StructType([*columns(**CALL_TYPES, page=INT), *RESPONSE_SCHEMA])
_MAX_CONNECTIONS = 1 << 10
_PAGES_PER_BATCH = 1000


def create_live_fetcher(
    connect: Callable[[], Client], connections: int = 8, calls_per_second: float = 1.0
) -> Fetcher:
    """Create a fetcher that calls the API on the executors with authenticated clients from `connect`.

    Each connection paginates its calls sequentially, and `calls_per_second` limits the combined rate.
    A call that raises is recorded like a timeout, with a null status and body. Other calls continue.
    """
    if not 1 <= connections <= _MAX_CONNECTIONS:
        raise ValueError(f"connections must be from 1 to {_MAX_CONNECTIONS}")
    interval = connections / calls_per_second
    arrow_schema = to_arrow_schema(_FETCHED_PAGE_SCHEMA)

    def parse_page_count(body_format: str, body: str) -> int:
        """Return the page count, or 0 unless the body is clearly a successful response.

        If this ends pagination too early, the crawler resumes it.
        """
        payloads = []
        if body_format == XML and (root := parse_tree(body)) is not None:
            payloads = list(root) if root.get("stat") == "ok" else []
        elif body_format == JSON:
            with suppress(ValueError, RecursionError):
                fields = json.loads(body, parse_constant=int)
                if isinstance(fields, dict) and fields.get("stat") != "fail":
                    payloads = [
                        value for value in fields.values() if isinstance(value, dict)
                    ]
        page_count = str(payloads[0].get("pages")) if payloads else ""
        return int(page_count) if re.fullmatch(" *[0-9]{1,18} *", page_count) else 0

    def fetch_pages(requests: Iterator[dict]) -> Iterator[dict]:
        connection_id = TaskContext.get().partitionId()
        client, micros = None, 0
        # Stagger the connections to avoid a burst of calls at the start of each interval.
        next_call_at = time.monotonic() + connection_id / calls_per_second
        for row in requests:
            client = client or connect()
            call = (row["userid"], row["method"], row["format"])
            for page in count(row["page"]):
                time.sleep(max(0.0, next_call_at - time.monotonic()))
                next_call_at = time.monotonic() + interval
                # The timestamp and connection ID form a unique, increasing response ID.
                micros = max(micros + 1, time.time_ns() // 1000)
                requested_at = datetime.now(timezone.utc)
                try:
                    status, body = client(*call, page, dict(row["arguments"]))
                except Exception:
                    status, body = None, None
                response = (
                    micros * _MAX_CONNECTIONS + connection_id,
                    status,
                    body,
                    requested_at,
                )
                yield row | {"page": page} | dict(zip(RESPONSE_SCHEMA.names, response))
                if status != 200 or parse_page_count(row["format"], body or "") <= page:
                    break

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetched_pages = fetch_pages(
            row for batch in batches for row in batch.to_pylist()
        )
        for pages in batched(fetched_pages, _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(pages, arrow_schema)

    return lambda df: df.repartition(connections, *CALL_KEY).mapInArrow(
        fetch_partition, _FETCHED_PAGE_SCHEMA
    )


def create_recorded_fetcher(
    responses: DataFrame, scratch: Scratch, kept_only: bool = False
) -> Fetcher:
    """Create a fetcher that replays landed pages, for dry runs that must not call the API.

    Each page uses its last attempt in the call's latest run, or its last successful attempt if
    `kept_only` is set. Pagination boundaries are precomputed, so a fetch is one join on page
    metadata regardless of the page count. Response bodies stay out of that join.
    """
    is_usable = (is_success() if kept_only else lit(True)).alias("usable")
    response_columns = [*CALL_KEY, "page", "response_id", "http_status", "body"]
    validated = validate_pages(responses).select(
        *response_columns, "run_id", "page_count", is_usable
    )
    attempts = NumberedRows(validated, scratch)
    page_index = scratch.save(_get_reachable_pages(attempts.rows))

    def fetch(requests: DataFrame) -> DataFrame:
        start_pages = requests.select(*CALL_KEY, col("page").alias("first"))
        is_reachable = col("first").between(col("reached_from"), col("page"))
        joined = lookup(
            start_pages, disable_broadcast(page_index), CALL_KEY, "left", is_reachable
        )
        gap = when(isnull(ROW_ID_COLUMN), col("first")).otherwise(col("gap"))
        page_refs = scratch.save(
            joined.select(
                ROW_ID_COLUMN, when(gap.isNotNull(), _build_page_key(gap)).alias("gap")
            )
        )
        missing_pages = page_refs.dropna(subset="gap").select("gap.*")
        recorded_pages = attempts.pick(page_refs).select(*response_columns)
        pages = recorded_pages.unionByName(missing_pages, allowMissingColumns=True)
        return pages.withColumn("fetched_at", current_timestamp()).select(
            *_FETCHED_PAGE_SCHEMA.names
        )

    return fetch


def _build_page_key(page_number: Column) -> Column:
    return struct(*CALL_KEY, page_number.alias("page"))


def _get_reachable_pages(attempts: DataFrame) -> DataFrame:
    """Return the `ROW_ID_COLUMN` of the response to replay for each page of a call's latest run.

    A page is reachable from any start page between `reached_from` and itself. `gap` is the next
    page, if pagination continues to it and it has no response. Attempts are deduplicated first, so
    each window partition holds only one metadata row per page.
    """
    page = col("page")
    call_window = Window.partitionBy(*CALL_KEY)
    ordered_window = call_window.orderBy("page")
    last_attempt = F.max(
        struct("run_id", "usable", "response_id", "page_count", ROW_ID_COLUMN)
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_page = when(has_next_page(), page + 1)
    follows_previous = lag(next_page).over(ordered_window).eqNullSafe(page)
    return (
        attempts.groupBy(*CALL_KEY, "page")
        .agg(last_attempt.alias("attempt"))
        .select(*CALL_KEY, "page", "attempt.*")
        .withColumn("last_run", F.max("run_id").over(unbounded_window))
        .where("usable AND run_id <=> last_run")
        .withColumns(
            {
                "is_led_to": follows_previous,
                "following": lead(page).over(ordered_window),
            }
        )
        .select(
            *CALL_KEY,
            "page",
            ROW_ID_COLUMN,
            F.max(when(~col("is_led_to"), page))
            .over(ordered_window)
            .alias("reached_from"),
            when(~next_page.eqNullSafe(col("following")), next_page).alias("gap"),
        )
    )
