"""Select which polling run to load for each slice.

Seed (`opening`) calls list domains, sets, collections and photos, each of which needs a
*follow-up* call. A run is *complete* (`whole`) for a slice when it has fully fetched every seed
call and every follow-up. The pages of the latest complete run form the slice's *snapshot*: counts
that were read together and are never mixed with those of another run.

A catalogue crawl follows the same rules and is treated as a slice with a null `statdate`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    transform,
    when,
)

from viewledger.functions.dates import utc_date
from viewledger.functions.json_bodies import records
from viewledger.functions.reuse import built_once
from viewledger.functions.text import after_first_dash
from viewledger.functions.trees import collection_nodes
from viewledger.operators import calls
from viewledger.operators.load_log import derive_load_state
from viewledger.operators.paging import find_complete_fetches, is_complete
from viewledger.operators.skew import lookup, disable_broadcast, shared
from viewledger.operators.validation import is_success
from viewledger.schemas import CALL_KEY, SLICE_KEY

RUN_KEY = [*SLICE_KEY, "run_id"]
_FETCH_KEY = ["run_id", *CALL_KEY]

# Maps each listing method to the methods to call for every entry it returns.
_FOLLOW_UP_METHODS = {
    **{calls.DOMAINS[scope]: [method] for scope, method in calls.REFERRERS.items()},
    calls.SET_LIST: [calls.SET_STATS],
    calls.COLLECTION_TREE: [calls.COLLECTION_STATS],
    calls.USER_PHOTOS: [calls.PHOTO_FAVORITES, calls.PHOTO_INFO],
}


def derive_follow_up_calls(valid_pages: DataFrame) -> DataFrame:
    """Derive each run's follow-up calls from its complete seed fetches, keeping duplicates."""
    listings = valid_pages.where(
        col("method").isin(*_FOLLOW_UP_METHODS) & calls.is_opening()
    )
    entries = listings.select(
        *_FETCH_KEY, explode(_extract_listing_entries()).alias("entry")
    )
    complete_fetches = disable_broadcast(find_complete_fetches(listings))
    return (
        lookup(
            entries.dropna(subset="entry"), complete_fetches, _FETCH_KEY, "left_semi"
        )
        .withColumn("method", explode(_follow_up_methods()))
        .withColumn("params", _follow_up_params())
        .select(*_FETCH_KEY)
    )


def get_required_fetches(valid_pages: DataFrame, *max_cols: str) -> DataFrame:
    """Return complete seed fetches and their follow-ups, with `opening` and `done` flags.

    Each column in `max_cols` is aggregated to its maximum over the fetch's pages.
    """
    follow_ups = derive_follow_up_calls(valid_pages).withColumn("needed", lit(True))
    max_exprs = (F.max(name).alias(name) for name in max_cols)
    return (
        valid_pages.select(*_FETCH_KEY, "page", "page_count", *max_cols)
        .unionByName(follow_ups, allowMissingColumns=True)
        .groupBy(*_FETCH_KEY)
        .agg(is_complete().alias("done"), bool_or("needed").alias("needed"), *max_exprs)
        .withColumn("opening", col("needed").isNull())
        .where(col("needed") | (col("done") & calls.is_opening()))
        .drop("needed")
    )


def compute_run_progress(fetches: DataFrame) -> DataFrame:
    """Aggregate required fetches into progress per slice and run; `whole` flags complete runs.

    The service has no statistics for some collections, so those calls never block completion.
    A placeholder row with only the slice and run keys ensures that the run appears in the output.
    """
    is_required = ~col("opening") & (col("method") != calls.COLLECTION_STATS)
    runs = fetches.groupBy(*RUN_KEY).agg(
        count_if("opening").cast("int").alias("opening_complete"),
        count_if(is_required).alias("followups_needed"),
        count_if(is_required & ~col("done")).alias("followups_missing"),
    )
    num_seeds = when(col("statdate").isNull(), 1).otherwise(len(calls.DAILY_SEED_CALLS))
    is_run_complete = (col("opening_complete") == num_seeds) & (
        col("followups_missing") == 0
    )
    return runs.withColumn("whole", is_run_complete)


def select_snapshot_runs(responses: DataFrame, valid_pages: DataFrame) -> DataFrame:
    """Return progress per slice and run in `responses`; `chosen` flags the latest complete run."""
    fetches = get_required_fetches(valid_pages).unionByName(
        responses.select(*RUN_KEY), allowMissingColumns=True
    )
    runs = shared(compute_run_progress(fetches))
    latest_runs = runs.groupBy(*SLICE_KEY).agg(
        _latest_complete_run_id().alias("newest")
    )
    is_chosen = col("run_id").eqNullSafe(col("newest"))
    return (
        lookup(runs, latest_runs, SLICE_KEY)
        .withColumn("chosen", is_chosen)
        .drop("newest")
    )


def find_candidate_slices(validated: DataFrame) -> DataFrame:
    """Find daily slices where a run has enough valid first pages of seed calls to be complete."""
    first_pages = validated.where(
        is_success() & (col("page") == 1) & calls.is_opening()
    )
    runs = first_pages.groupBy(*RUN_KEY).count()
    return (
        runs.where(col("count") >= len(calls.DAILY_SEED_CALLS))
        .select(*SLICE_KEY)
        .distinct()
    )


def snapshot_pages(valid_pages: DataFrame, id_col: str) -> DataFrame:
    """Return the `id_col` of the pages in each slice's snapshot. `id_col` must be non-null.

    Single-page fetches keep their id through the aggregation, so only multi-page fetches are
    joined back to their pages.
    """
    single_page_id = when(col("page_count") == 1, col(id_col))
    fetches = shared(
        get_required_fetches(valid_pages.withColumn(id_col, single_page_id), id_col)
    )
    latest_runs = (
        compute_run_progress(fetches)
        .groupBy(*SLICE_KEY)
        .agg(_latest_complete_run_id().alias("run_id"))
    )
    completed = fetches.where("done")
    multi_page_keys = disable_broadcast(
        completed.where(isnull(id_col)).select(*_FETCH_KEY)
    )
    multi_page_rows = lookup(
        valid_pages.where("page_count > 1"), multi_page_keys, _FETCH_KEY, "left_semi"
    )
    pages = (
        completed.dropna(subset=id_col)
        .select(*RUN_KEY, id_col)
        .union(multi_page_rows.select(*RUN_KEY, id_col))
    )
    return lookup(pages, disable_broadcast(latest_runs), RUN_KEY, "left_semi").select(
        id_col
    )


def get_snapshot_slices(snapshot: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the daily slices of a snapshot, each with its `run_id` and the `stats_state` to log.

    The state is based on when the run started fetching the slice, not on the load time.
    Otherwise a partial day fetched before midnight and loaded after it would be treated as final.
    """
    slices = snapshot.where(calls.DAY_TOTALS.matches() & (col("page") == 1)).select(
        *RUN_KEY
    )
    start_dates = responses.groupBy(*RUN_KEY).agg(
        utc_date(F.min("fetched_at")).alias("begun")
    )
    state = derive_load_state(col("statdate"), as_of=col("begun"))
    return slices.join(start_dates, RUN_KEY).select(
        *RUN_KEY, state.alias("stats_state")
    )


@built_once
def _extract_listing_entries() -> Column:
    """Extract the names or ids from a listing page, formatted as follow-up call parameters."""
    method = col("method")
    collections = collection_nodes(
        when(method == calls.COLLECTION_TREE, col("payload"))
    )
    short_ids = transform(collections, lambda node: after_first_dash(node["id"]))
    return (
        when(
            method == calls.SET_LIST, records("payload", "photoset", "id string")["id"]
        )
        .when(method == calls.COLLECTION_TREE, short_ids)
        .when(
            method == calls.USER_PHOTOS, records("payload", "photo", "id string")["id"]
        )
        .otherwise(records("payload", "domain", "name string")["name"])
    )


@built_once
def _follow_up_methods() -> Column:
    method_map = create_map(
        *(lit(part) for pair in _FOLLOW_UP_METHODS.items() for part in pair)
    )
    return method_map[col("method")]


@built_once
def _follow_up_params() -> Column:
    method = col("method")
    return (
        when(method == calls.SET_STATS, calls.dated_params(photoset_id="entry"))
        .when(
            method == calls.COLLECTION_STATS, calls.dated_params(collection_id="entry")
        )
        .when(
            method.isin(*calls.REFERRERS.values()), calls.dated_params(domain="entry")
        )
        .otherwise(calls.params(photo_id="entry"))
    )


def _latest_complete_run_id() -> Column:
    return F.max(when(col("whole"), col("run_id")))
