"""API method names and the seed calls that start a daily load or a catalogue crawl."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    expr,
    inline,
    lit,
    map_concat,
    map_filter,
    struct,
)

from viewledger.functions.reuse import built_once
from viewledger.operators.validation import JSON
from viewledger.schemas import PARAM_NAMES, REFERRER_TABLES

# API method names.
POPULAR_PHOTOS = "stats.getPopularPhotos"
TOTAL_VIEWS = "stats.getTotalViews"
PHOTOSTREAM_STATS = "stats.getPhotostreamStats"
SET_STATS = "stats.getPhotosetStats"
COLLECTION_STATS = "stats.getCollectionStats"
DOMAINS = {scope: f"stats.get{scope}Domains" for scope in REFERRER_TABLES}
REFERRERS = {scope: f"stats.get{scope}Referrers" for scope in REFERRER_TABLES}
SET_LIST = "photosets.getList"
SET_PHOTOS = "photosets.getPhotos"
COLLECTION_TREE = "collections.getTree"
USER_PHOTOS = "people.getPhotos"
PHOTO_FAVORITES = "photos.getFavorites"
PHOTO_INFO = "photos.getInfo"
RECENT_UPDATES = "photos.recentlyUpdated"
CONTACT_LIST = "contacts.getList"

# SQL expression for each seed call parameter, in terms of the row's account and date.
# Collection '0' selects the whole tree.
_SEED_PARAM_EXPRS = {
    "date": "CAST(statdate AS STRING)",
    "user_id": "userid",
    "collection_id": "'0'",
}


def params(**exprs: str) -> Column:
    """Build the `params` struct from SQL expressions. Omitted parameters are null and not sent."""
    fields = (
        f"'{name}', {exprs.get(name, 'CAST(NULL AS STRING)')}" for name in PARAM_NAMES
    )
    return expr(f"named_struct({', '.join(fields)})")


def dated_params(**exprs: str) -> Column:
    """Build the `params` struct with `date` set to the row's `statdate`."""
    return params(date=_SEED_PARAM_EXPRS["date"], **exprs)


def is_method(*methods: str, body_format: str = JSON) -> Column:
    return col("method").isin(*methods) & (col("format") == body_format)


@dataclass(frozen=True)
class SeedCall:
    """An API call that requires only the account and, if `daily`, the date."""

    method: str
    sends: tuple[str, ...] = ()
    daily: bool = True

    def params(self) -> Column:
        return params(**{name: _SEED_PARAM_EXPRS[name] for name in self.sends})

    def matches(self) -> Column:
        """Return a predicate for rows that match this call exactly, with no extra parameters."""
        date_condition = expr(
            "statdate IS NOT NULL" if self.daily else "statdate IS NULL"
        )
        return (
            is_method(self.method) & date_condition & (col("params") == self.params())
        )


DAY_PHOTOS = SeedCall(POPULAR_PHOTOS, ("date",))
DAY_TOTALS = SeedCall(TOTAL_VIEWS, ("date",))
ALLTIME_TOTALS = SeedCall(TOTAL_VIEWS)
DAY_PHOTOSTREAM = SeedCall(PHOTOSTREAM_STATS, ("date",))
DAY_SETS = SeedCall(SET_LIST, ("user_id",))
DAY_COLLECTIONS = SeedCall(COLLECTION_TREE, ("collection_id", "user_id"))
DAY_DOMAINS = {scope: SeedCall(method, ("date",)) for scope, method in DOMAINS.items()}
CATALOG = SeedCall(USER_PHOTOS, ("user_id",), daily=False)

DAILY_SEED_CALLS = (
    DAY_PHOTOS,
    DAY_TOTALS,
    ALLTIME_TOTALS,
    DAY_PHOTOSTREAM,
    DAY_SETS,
    DAY_COLLECTIONS,
    *DAY_DOMAINS.values(),
)


@built_once
def is_opening() -> Column:
    """Return a predicate matching a slice's ten seed calls or an account's catalogue call."""
    return reduce(
        or_, (seed_call.matches() for seed_call in (*DAILY_SEED_CALLS, CATALOG))
    )


def build_seed_calls(slices: DataFrame) -> DataFrame:
    """Build the ten seed calls that start the load of each (`userid`, `statdate`)."""
    return _build_calls(slices, DAILY_SEED_CALLS)


def build_catalog_calls(accounts: DataFrame) -> DataFrame:
    """Build the seed call that starts the catalogue crawl of each `userid`."""
    return _build_calls(
        accounts.withColumn("statdate", lit(None).cast("date")), (CATALOG,)
    )


def _build_calls(slices: DataFrame, seed_calls: tuple[SeedCall, ...]) -> DataFrame:
    call_structs = (
        struct(
            lit(seed_call.method).alias("method"), seed_call.params().alias("params")
        )
        for seed_call in seed_calls
    )
    calls = slices.select("userid", "statdate", inline(array(*call_structs)))
    return calls.select(
        "userid", "method", "statdate", lit(JSON).alias("format"), "params"
    )


def page_size_params(
    page_size: int = 100, faves_page_size: int = 50
) -> dict[str, dict[str, int]]:
    """Return the `per_page` parameter for each paginated method."""
    list_methods = (
        POPULAR_PHOTOS,
        SET_LIST,
        SET_PHOTOS,
        USER_PHOTOS,
        RECENT_UPDATES,
        CONTACT_LIST,
    )
    sizes = dict.fromkeys(
        [*list_methods, *DOMAINS.values(), *REFERRERS.values()], page_size
    )
    return {
        method: {"per_page": n}
        for method, n in (sizes | {PHOTO_FAVORITES: faves_page_size}).items()
    }


def request_params_map(extra_params: Mapping[str, object]) -> Column:
    """Merge a row's call parameters and `extra_params` into a map, dropping null values."""
    base_map = expr(
        f"map({', '.join(f"'{name}', params.{name}" for name in PARAM_NAMES)})"
    )
    extra_maps = (
        create_map(lit(name), lit(v).cast("string")) for name, v in extra_params.items()
    )
    return map_filter(
        map_concat(base_map, *extra_maps), lambda _, value: value.isNotNull()
    )


def format_params() -> Column:
    """Format a row's call parameters for display, e.g. 'date=2020-02-16&domain=a.example'."""
    pairs = ", ".join(f"'{name}=' || params.{name}" for name in sorted(PARAM_NAMES))
    return expr(f"concat_ws('&', {pairs})")
