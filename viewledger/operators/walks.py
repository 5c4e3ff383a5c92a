"""Parse paginated XML listings: contacts, sets, set photos, user photos and recent updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    when,
)

from viewledger.functions import xml_bodies
from viewledger.functions.text import as_number
from viewledger.operators import calls
from viewledger.operators.paging import Pages
from viewledger.operators.skew import with_exclusive_running_total
from viewledger.operators.validation import XML
from viewledger.schemas import CALL_KEY


def parse_contact_pages(pages: Pages) -> DataFrame:
    """Parse contact list pages into `records`. A page with no records means an empty list."""
    schema = "_nsid string, _username string, _friend string, _family string"
    return _with_records(pages, calls.CONTACT_LIST, "contacts", "contact", schema)


def parse_set_photo_pages(pages: Pages) -> DataFrame:
    """Parse each page of a set's photos into `records`."""
    schema = "_id string, _title string, _isprimary string"
    return _with_records(pages, calls.SET_PHOTOS, "photoset", "photo", schema)


def contacts(pages: Pages) -> DataFrame:
    """Extract the contacts of each account."""
    return (
        parse_contact_pages(pages)
        .select("userid", inline("records"))
        .select(
            "userid",
            col("_nsid").alias("nsid"),
            col("_username").alias("username"),
            as_number("_friend").alias("friend"),
            as_number("_family").alias("family"),
        )
    )


def photosets(pages: Pages) -> DataFrame:
    """Extract the photosets of each account."""
    set_records = xml_bodies.extract_xml_records(
        "payload", "photoset", ["id", "primary", "photos"], ["title", "description"]
    )
    listing_pages = pages.where(calls.is_method(calls.SET_LIST, body_format=XML))
    return listing_pages.select("userid", inline(set_records)).select(
        "userid",
        col("_id").alias("id"),
        col("_primary").alias("primary_id"),
        as_number("_photos").alias("photos"),
        "title",
        "description",
    )


def extract_set_photos(pages: Pages) -> DataFrame:
    """Extract the photos of each set, numbered in set order across pages."""
    record_count = coalesce(array_size("records"), lit(0))
    return (
        with_exclusive_running_total(
            parse_set_photo_pages(pages), "earlier", CALL_KEY, "page", record_count
        )
        .select("userid", "params.photoset_id", "earlier", posexplode("records"))
        .select(
            "userid",
            "photoset_id",
            (col("earlier") + col("pos") + 1).alias("record_no"),
            col("col._id").alias("id"),
            col("col._title").alias("title"),
            as_number("col._isprimary").alias("isprimary"),
        )
    )


def extract_user_photos(pages: Pages) -> DataFrame:
    """Extract each user's photostream. A `user_id` of 'me' or null means the calling account."""
    schema = "_id string, _title string, _ispublic string"
    requested_user = col("params.user_id")
    resolved_user = when(requested_user != "me", requested_user).otherwise(
        col("userid")
    )
    return (
        _with_records(pages, calls.USER_PHOTOS, "photos", "photo", schema)
        .select("userid", resolved_user.alias("walked_user"), inline("records"))
        .select(
            "userid",
            "walked_user",
            col("_id").alias("id"),
            col("_title").alias("title"),
            as_number("_ispublic").alias("ispublic"),
        )
    )


def extract_recent_updates(pages: Pages) -> DataFrame:
    """Extract the photos that the service reports as recently updated."""
    schema = "_id string, _title string, _ispublic string, _lastupdate string"
    return (
        _with_records(pages, calls.RECENT_UPDATES, "photos", "photo", schema)
        .select("userid", inline("records"))
        .select(
            "userid",
            col("_id").alias("id"),
            col("_title").alias("title"),
            as_number("_ispublic").alias("ispublic"),
            as_number("_lastupdate").alias("lastupdate"),
        )
    )


def _with_records(
    pages: Pages, method: str, payload_tag: str, row_tag: str, schema: str
) -> DataFrame:
    listing_pages = pages.where(calls.is_method(method, body_format=XML))
    return listing_pages.withColumn(
        "records", xml_bodies.records("payload", payload_tag, row_tag, schema)
    )
