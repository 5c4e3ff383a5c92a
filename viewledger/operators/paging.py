"""Deduplicate landed pages and select the latest complete fetch of each API call.

A *fetch* is a call within one polling run. Its latest successful attempt at a page is the *kept
page*. A fetch is *complete* if its kept pages are exactly 1 to N and each reports a page count of
N. A call's *current pages* are those of its latest complete fetch.

Response bodies are shuffled once, by page, so a call with many pages is spread across the cluster.
Completeness is checked by aggregating page metadata. The selected fetches are then exploded into
page numbers and joined back to the bodies without shuffling the bodies again.

The DataFrames returned here are named `pages` throughout the library. They have the call's columns,
`run_id`, `page`, `response_id`, `page_count`, `fetched_at`, `payload_name` and `payload`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from viewledger.operators.skew import lookup, shared, explode_range
from viewledger.operators.validation import (
    validate_pages,
    is_supported_format,
    is_failure,
    is_success,
)
from viewledger.schemas import CALL_KEY

_FETCH_KEY = ["run_id", "call"]
_PAGE_KEY = [*_FETCH_KEY, "page"]
_CONTENT_COLUMNS = [
    "response_id",
    "page_count",
    "fetched_at",
    "payload_name",
    "payload",
]


def kept_pages(responses: DataFrame) -> DataFrame:
    """Return the latest successful attempt per page of every fetch, complete or not."""
    return _flatten_page_structs(
        _get_latest_attempts(
            validate_pages(responses).where(is_success()), _CONTENT_COLUMNS
        )
    )


def deduplicate_and_label_pages(
    responses: DataFrame, label_col: str = "response_id"
) -> DataFrame:
    """Return `label_col` for each kept page and each distinct failed attempt, in a single pass."""
    attempts = validate_pages(responses).where(is_success() | is_failure())
    failed_id = when(is_failure(), col("response_id"))
    grouped = attempts.groupBy("run_id", *CALL_KEY, "page", failed_id)
    return grouped.agg(max_by(label_col, "response_id").alias(label_col)).select(
        label_col
    )


def find_complete_fetches(pages: DataFrame) -> DataFrame:
    """Return the run id and call key of each complete fetch in the given kept pages."""
    fetches = pages.groupBy("run_id", *CALL_KEY).agg(is_complete().alias("complete"))
    return fetches.where("complete").drop("complete")


def current_pages(responses: DataFrame) -> DataFrame:
    """Return the kept pages of each call's latest complete fetch."""
    return select_current_pages(
        validate_pages(responses).where(is_success()), _CONTENT_COLUMNS
    )


def select_current_pages(
    successful_attempts: DataFrame, content_cols: list[str]
) -> DataFrame:
    """Select the current pages with their `content_cols`, which must include `page_count`."""
    # The join below implies this filter. Applying it here lets both sides share a single parse.
    deduped = _get_latest_attempts(
        successful_attempts.where("run_id IS NOT NULL AND page IS NOT NULL"),
        content_cols,
    )
    latest_fetches = (
        deduped.select(*_PAGE_KEY, "content.page_count")
        .groupBy(*_FETCH_KEY)
        .agg(is_complete().alias("complete"), F.max("page").alias("last_page"))
        .where("complete")
        .groupBy("call")
        .agg(
            F.max("run_id").alias("run_id"),
            max_by("last_page", "run_id").alias("last_page"),
        )
    )
    page_keys = explode_range(latest_fetches, "page", lit(1), col("last_page"))
    # The deduplicated pages are already partitioned and sorted for a sort-merge join.
    return shared(
        _flatten_page_structs(deduped.join(page_keys.hint("merge"), _PAGE_KEY))
    )


@dataclass(frozen=True)
class CurrentPages:
    """Lazy view of a landing table's current pages, computed only for the requested calls."""

    responses: DataFrame

    def where(self, predicate: Column) -> DataFrame:
        """Return the current pages of the calls matching `predicate`.

        The predicate is pushed down to the scan, so other calls' bodies are not parsed or shuffled.
        """
        return current_pages(self.responses.where(predicate))


# Table builders accept either preselected pages or a landing table's current pages.
Pages = DataFrame | CurrentPages


def has_next_page() -> Column:
    """Check whether pagination continues: the page succeeded and reports further pages."""
    return col("page_count") > col("page")


def is_complete() -> Column:
    """Return an aggregate expression that checks whether a fetch is complete.

    Pages without a successful attempt have a null `page_count`.
    """
    page = "if(page_count IS NULL, NULL, page)"
    return expr(
        f"""count(page_count) > 0 AND min({page}) = 1 AND max({page}) = count(page_count)
            AND min(page_count) = count(page_count) AND max(page_count) = count(page_count)"""
    )


def audit_paging(responses: DataFrame) -> DataFrame:
    """Report failed attempts, missing pages and page count changes, with one row per fetch."""
    attempts = (
        validate_pages(responses.where(is_supported_format()))
        .select("response_id", "run_id", _call_struct(), "page", "page_count")
        .distinct()
    )
    successful_id = when(col("page_count").isNotNull(), col("response_id"))
    pages = attempts.groupBy(*_PAGE_KEY).agg(
        F.min("response_id").alias("first_response_id"),
        count("*").alias("attempts"),
        count_if(col("page_count").isNull()).alias("failed"),
        max_by("page_count", successful_id).alias("page_count"),
    )
    pages = shared(pages)
    fetches = pages.groupBy(*_FETCH_KEY).agg(
        F.min("first_response_id").alias("first_response_id"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed").alias("failed"),
        count("page_count").alias("kept_pages"),
        F.max("page_count").alias("page_count"),
        count_if(col("page").between(1, col("page_count"))).alias("within_own_count"),
        (~F.min("page_count").eqNullSafe(F.max("page_count"))).alias("count_changed"),
        is_complete().alias("complete"),
    )
    fetches = shared(fetches)
    # A page number can exceed its own page count yet be within a higher count reported by another page.
    overflow_pages = pages.where(col("page") > col("page_count")).select(*_PAGE_KEY)
    changed_fetches = fetches.where("count_changed").select(*_FETCH_KEY, "page_count")
    in_range_counts = (
        lookup(
            overflow_pages,
            changed_fetches,
            _FETCH_KEY,
            "left_semi",
            where=col("page") <= col("page_count"),
        )
        .groupBy(*_FETCH_KEY)
        .agg(count("*").alias("within_other_count"))
    )
    present_count = col("within_own_count") + coalesce("within_other_count", lit(0))
    return fetches.join(in_range_counts, _FETCH_KEY, "left").select(
        "first_response_id",
        "run_id",
        "call.userid",
        "call.method",
        "attempts",
        "failed",
        "kept_pages",
        "page_count",
        (col("page_count") - present_count).alias("missing_pages"),
        "count_changed",
        "complete",
    )


def _call_struct() -> Column:
    """Pack the call key into a struct for null-safe grouping and joins."""
    return struct(*CALL_KEY).alias("call")


def _get_latest_attempts(
    attempts: DataFrame, content_cols: list[str], *extra_keys: Column
) -> DataFrame:
    """Return the latest attempt per page and `extra_keys`, combining duplicates before the shuffle."""
    latest = max_by(struct(*content_cols), "response_id").alias("content")
    return (
        attempts.withColumn("call", _call_struct())
        .groupBy(*_PAGE_KEY, *extra_keys)
        .agg(latest)
    )


def _flatten_page_structs(pages: DataFrame) -> DataFrame:
    return pages.select("call.*", "run_id", "page", "content.*")
