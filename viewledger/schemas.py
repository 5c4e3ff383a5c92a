"""Explicit schemas for all tables. Nothing is inferred, so IDs keep their leading zeros."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()

# A slice is one account on one day: the unit that loads replace.
SLICE_KEY = ["userid", "statdate"]
# A call is one logical API request, regardless of page and polling run.
CALL_KEY = ["userid", "method", "statdate", "format", "params"]
# A photo is identified by its owner and ID.
PHOTO_KEY = ["userid", "id"]

PARAM_NAMES = [
    "date",
    "domain",
    "photo_id",
    "photoset_id",
    "collection_id",
    "user_id",
    "min_date",
]
PHOTO_COUNTERS = [
    "views",
    "favorites",
    "comments",
    "total_views",
    "total_favorites",
    "total_comments",
]
TOTAL_COUNTERS = ["total", "photos", "photostream", "sets", "galleries", "collections"]


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and optional date partition column.

    `serial` optionally names an increasing sequence column whose high-water mark the store tracks.
    """

    name: str
    schema: StructType
    day: str | None = None
    serial: str | None = None


def daily_table_spec(name: str, **types: DataType) -> TableSpec:
    """Build a table spec that includes the slice key and is partitioned by `statdate`."""
    return TableSpec(name, columns(userid=TEXT, statdate=DATE, **types), day="statdate")


PARAMS_SCHEMA = columns(**dict.fromkeys(PARAM_NAMES, TEXT))
CALL_TYPES = dict(
    userid=TEXT, method=TEXT, statdate=DATE, format=TEXT, params=PARAMS_SCHEMA
)
_RESPONSE_TYPES = dict(
    response_id=LONG,
    **CALL_TYPES,
    run_id=LONG,
    page=INT,
    http_status=INT,
    body=TEXT,
    fetched_at=TIME,
)
_VERDICT_TYPES = dict(verdict=TEXT, code=LONG, message=TEXT)
_TOTALS_TYPES = dict.fromkeys(TOTAL_COUNTERS, LONG)
_REFERRER_TYPES = dict(domain=TEXT, url=TEXT, searchterm=TEXT)

ACCOUNTS = TableSpec("accounts", columns(userid=TEXT, username=TEXT))
SHORT_LINKS = TableSpec(
    "short_links", columns(link_id=LONG, short_id=TEXT, seen_at=TIME)
)
REQUESTS = TableSpec(
    "requests", columns(request_id=LONG, **CALL_TYPES), serial="request_id"
)
RESPONSES = TableSpec("responses", columns(**_RESPONSE_TYPES))
PAGE_ERRORS = TableSpec("page_errors", columns(**_RESPONSE_TYPES, **_VERDICT_TYPES))
VALIDATED_PAGE_SCHEMA = columns(
    **_RESPONSE_TYPES,
    **_VERDICT_TYPES,
    payload=TEXT,
    payload_name=TEXT,
    page_count=LONG,
)

STATS_STATUS = TableSpec(
    "stats_status",
    columns(seq=LONG, userid=TEXT, stats_date=DATE, stats_state=TEXT),
    day="stats_date",
    serial="seq",
)

STATS_PHOTOS = daily_table_spec(
    "stats_photos", id=TEXT, title=TEXT, **dict.fromkeys(PHOTO_COUNTERS, LONG)
)
STATS_TOTALS = daily_table_spec("stats_totals", **_TOTALS_TYPES)
STATS_TOTALS_ALLTIME = daily_table_spec(
    "stats_totals_alltime", **_TOTALS_TYPES, fetched_at=TIME
)
STATS_STREAMS = daily_table_spec("stats_streams", views=LONG)
STATS_SETS = daily_table_spec(
    "stats_sets", id=TEXT, title=TEXT, views=LONG, comments=LONG
)
STATS_COLLECTIONS = daily_table_spec(
    "stats_collections", id=TEXT, title=TEXT, views=LONG
)
# Photo referrer views have always been stored as strings, and existing rows must stay unchanged.
STATS_PHOTOS_DOMAINS = daily_table_spec(
    "stats_photos_domains", **_REFERRER_TYPES, views=TEXT
)
STATS_STREAM_DOMAINS = daily_table_spec(
    "stats_stream_domains", **_REFERRER_TYPES, views=LONG
)
STATS_SETS_DOMAINS = daily_table_spec(
    "stats_sets_domains", **_REFERRER_TYPES, views=LONG
)
STATS_COLLECTIONS_DOMAINS = daily_table_spec(
    "stats_collections_domains", **_REFERRER_TYPES, views=LONG
)

REFERRER_TABLES = {
    "Photo": STATS_PHOTOS_DOMAINS,
    "Photostream": STATS_STREAM_DOMAINS,
    "Photoset": STATS_SETS_DOMAINS,
    "Collection": STATS_COLLECTIONS_DOMAINS,
}

BASIC_DETAIL_TYPES = dict(
    userid=TEXT,
    id=TEXT,
    title=TEXT,
    ispublic=LONG,
    posted=TEXT,
    taken=TEXT,
    lastupdate=TEXT,
)
# In the catalogue tables, `record` holds the full raw JSON from the API. If an export lacks this
# or any other column, the column is read as null.
PHOTO_DETAILS = TableSpec(
    "photo_details",
    columns(
        **BASIC_DETAIL_TYPES,
        **dict(
            owner=TEXT,
            secret=TEXT,
            server=TEXT,
            farm=LONG,
            isfriend=LONG,
            isfamily=LONG,
        ),
        extra=TEXT,
        record=TEXT,
    ),
)
_PHOTO_KEY_TYPES = dict(userid=TEXT, photo_id=TEXT)
PHOTO_TAGS = TableSpec(
    "photo_tags",
    columns(**_PHOTO_KEY_TYPES, raw=TEXT, author=TEXT, machine_tag=LONG, record=TEXT),
)
PHOTO_FAVES = TableSpec(
    "photo_faves",
    columns(
        **_PHOTO_KEY_TYPES,
        nsid=TEXT,
        username=TEXT,
        favedate=TEXT,
        total=LONG,
        record=TEXT,
    ),
)

STORED_TABLES = (
    ACCOUNTS,
    REQUESTS,
    PAGE_ERRORS,
    STATS_STATUS,
    STATS_PHOTOS,
    STATS_TOTALS,
    STATS_TOTALS_ALLTIME,
    STATS_STREAMS,
    STATS_SETS,
    STATS_COLLECTIONS,
    *REFERRER_TABLES.values(),
    PHOTO_DETAILS,
    PHOTO_TAGS,
    PHOTO_FAVES,
    SHORT_LINKS,
)
