"""Build the daily statistics tables from pages, for any number of accounts and days at once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    isnull,
    regexp_extract,
    when,
)

from viewledger.functions.json_bodies import decode
from viewledger.functions.text import after_first_dash, as_number, sum_or_zero
from viewledger.functions.trees import collection_nodes
from viewledger.operators import calls
from viewledger.operators.decoding import cast_numeric_columns, explode_page_records
from viewledger.operators.paging import Pages
from viewledger.schemas import PHOTO_COUNTERS, SLICE_KEY, TOTAL_COUNTERS


def photo_stats(pages: Pages) -> DataFrame:
    """Return one row per photo record in each slice, with its daily and all-time counters."""
    stats_schema = ", ".join(f"{name} string" for name in PHOTO_COUNTERS)
    photos = explode_page_records(
        pages.where(calls.DAY_PHOTOS.matches()),
        "photo",
        f"id string, title string, stats struct<{stats_schema}>",
    )
    return photos.select(
        *SLICE_KEY,
        "id",
        "title",
        *cast_numeric_columns(*PHOTO_COUNTERS, within="stats"),
    )


def daily_totals(pages: Pages) -> DataFrame:
    """Return each slice's views by scope. `total` is the reported value and is never recomputed."""
    return _extract_totals(pages, calls.DAY_TOTALS).drop("fetched_at")


def alltime_totals(pages: Pages) -> DataFrame:
    """Return each account's all-time views by scope as of `fetched_at`, tagged with the day being loaded."""
    return _extract_totals(pages, calls.ALLTIME_TOTALS)


def photostream_stats(pages: Pages) -> DataFrame:
    """Return the photostream views for each slice."""
    parsed = _parse_payloads(
        pages.where(calls.DAY_PHOTOSTREAM.matches()), "views string"
    )
    return parsed.select(*SLICE_KEY, *cast_numeric_columns("views", within="answer"))


def extract_set_catalog(pages: Pages) -> DataFrame:
    """Return the sets (albums) listed for each account and day."""
    sets = explode_page_records(
        pages.where(calls.DAY_SETS.matches()),
        "photoset",
        """id string, title struct<_content string>, description struct<_content string>,
           photos string, videos string""",
    )
    return sets.select(
        *SLICE_KEY,
        "id",
        col("title._content").alias("title"),
        col("description._content").alias("description"),
        *cast_numeric_columns("photos", "videos"),
    )


def set_stats(pages: Pages) -> DataFrame:
    """Return views and comments per listed set, or nulls if its stats response is missing."""
    pages = pages.where(calls.DAY_SETS.matches() | calls.is_method(calls.SET_STATS))
    counters = _extract_counters(
        pages, calls.SET_STATS, "photoset_id", ["views", "comments"]
    )
    sets = extract_set_catalog(pages).withColumn("photoset_id", col("id"))
    joined = sets.join(counters, [*SLICE_KEY, "photoset_id"], "left")
    return joined.select(*SLICE_KEY, "id", "title", "views", "comments")


def extract_collection_tree(pages: Pages) -> DataFrame:
    """Flatten the tree to one row per collection, with its parent, depth and child count."""
    return _flatten_collections(pages).select(
        *SLICE_KEY, "id", "title", "parent_id", "depth", "children"
    )


def collection_stats(pages: Pages) -> DataFrame:
    """Return views per collection, or null if its stats call failed or was never made."""
    return _join_collection_views(pages).select(*SLICE_KEY, "id", "title", "views")


def collection_rollup(pages: Pages) -> DataFrame:
    """Compute the size, views and height of each collection's subtree.

    Ids are not unique, so a collection is keyed by its page and its entry position in a
    depth-first traversal of that page's tree. Subtree totals are the difference between the
    running totals at exit and entry, which needs only two rows per collection at any depth.
    """
    events = _join_collection_views(pages).withColumn(
        "step", explode(array("opens", "closes"))
    )
    is_exit = col("step") == col("closes")
    running_window = Window.partitionBy("response_id").orderBy("step")
    metrics = {
        "subtree_views": col("views"),
        "unknown_views": isnull("views").cast("long"),
    }
    running_totals = {
        name: F.sum(when(is_exit, value)).over(running_window)
        for name, value in metrics.items()
    }
    deltas = (
        sum_or_zero(when(is_exit, 1).otherwise(-1) * col(n)).alias(n) for n in metrics
    )
    subtree_size = expr("(closes - opens + 1) DIV 2").alias("subtree_size")
    group_cols = ["response_id", "opens", *SLICE_KEY, "id", subtree_size, "height"]
    subtrees = events.withColumns(running_totals).groupBy(*group_cols)
    return subtrees.agg(*deltas).select(
        *SLICE_KEY, "id", "subtree_size", *metrics, "height"
    )


def extract_referrers(
    pages: Pages, scopes: Iterable[str] = tuple(calls.REFERRERS)
) -> DataFrame:
    """Return one row per referrer URL for an account's photos, photostream, sets or collections."""
    methods = [calls.REFERRERS[scope] for scope in scopes]
    scope = regexp_extract("method", r"get(\w+)Referrers", 1).alias("scope")
    account_pages = pages.where(
        calls.is_method(*methods) & col("params.photo_id").isNull()
    )
    return _extract_referrer_urls(account_pages, [scope, *SLICE_KEY])


def extract_photo_referrers(pages: Pages) -> DataFrame:
    """Return one row per referrer URL for each photo and day, with its search term if present."""
    is_photo_level = (
        calls.is_method(calls.REFERRERS["Photo"]) & col("params.photo_id").isNotNull()
    )
    return _extract_referrer_urls(
        pages.where(is_photo_level), [*SLICE_KEY, "params.photo_id"]
    )


def extract_account_domains(pages: Pages) -> DataFrame:
    """Return the daily referrer domains across all of each account's photos."""
    return _extract_domains(pages.where(calls.DAY_DOMAINS["Photo"].matches())).drop(
        "photo_id"
    )


def extract_photo_domains(pages: Pages) -> DataFrame:
    """Return the daily referrer domains for each individual photo."""
    is_photo_level = (
        calls.is_method(calls.DOMAINS["Photo"]) & col("params.photo_id").isNotNull()
    )
    return _extract_domains(pages.where(is_photo_level))


def _extract_referrer_urls(
    pages: DataFrame, context_cols: Sequence[Column | str]
) -> DataFrame:
    schema = "url string, searchterm string, views string"
    referrers = explode_page_records(
        pages, "referrer", schema, [*context_cols, "params.domain"]
    )
    return referrers.withColumn("views", as_number("views"))


def _extract_domains(pages: DataFrame) -> DataFrame:
    domains = explode_page_records(
        pages, "domain", "name string, views string", [*SLICE_KEY, "params.photo_id"]
    )
    return domains.select(
        *SLICE_KEY,
        "photo_id",
        col("name").alias("domain"),
        *cast_numeric_columns("views"),
    )


def _parse_payloads(pages: DataFrame, schema: str) -> DataFrame:
    """Parse the payloads of non-paginated calls into the `answer` column."""
    return pages.where(col("page") == 1).withColumn("answer", decode("payload", schema))


def _extract_totals(pages: Pages, seed_call: calls.SeedCall) -> DataFrame:
    schema = ", ".join(f"{name} struct<views string>" for name in TOTAL_COUNTERS)
    view_cols = (
        as_number(f"answer.{name}.views").alias(name) for name in TOTAL_COUNTERS
    )
    return _parse_payloads(pages.where(seed_call.matches()), schema).select(
        *SLICE_KEY, *view_cols, "fetched_at"
    )


def _extract_counters(
    pages: Pages, method: str, id_param: str, counter_names: Sequence[str]
) -> DataFrame:
    """Extract counters from follow-up calls whose only parameters are the date and `id_param`."""
    expected_params = calls.dated_params(**{id_param: f"params.{id_param}"})
    follow_up_pages = pages.where(
        calls.is_method(method) & (col("params") == expected_params)
    )
    parsed = _parse_payloads(
        follow_up_pages, ", ".join(f"{name} string" for name in counter_names)
    )
    return parsed.select(
        *SLICE_KEY,
        f"params.{id_param}",
        *cast_numeric_columns(*counter_names, within="answer"),
    )


def _flatten_collections(pages: Pages) -> DataFrame:
    tree_pages = pages.where(calls.DAY_COLLECTIONS.matches())
    return tree_pages.select(
        *SLICE_KEY, "response_id", inline(collection_nodes("payload"))
    )


def _join_collection_views(pages: Pages) -> DataFrame:
    pages = pages.where(
        calls.DAY_COLLECTIONS.matches() | calls.is_method(calls.COLLECTION_STATS)
    )
    counters = _extract_counters(
        pages, calls.COLLECTION_STATS, "collection_id", ["views"]
    )
    nodes = _flatten_collections(pages).withColumn(
        "collection_id", after_first_dash("id")
    )
    return nodes.join(counters, [*SLICE_KEY, "collection_id"], "left")
