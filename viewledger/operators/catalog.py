"""Search, short link, change detection and upsert operators for the stored photo catalogue.

Repeated crawls produce duplicate photos, so each operator first deduplicates its inputs by key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    inline,
    lit,
    size,
    struct,
    when,
)

from viewledger.functions import base58
from viewledger.functions.json_bodies import records
from viewledger.functions.text import as_number, normalize_term, equals_text
from viewledger.operators import calls
from viewledger.operators.paging import Pages
from viewledger.operators.skew import lookup
from viewledger.schemas import PHOTO_KEY


def get_latest_details(
    details: DataFrame, fields: Sequence[str] = ("title",)
) -> DataFrame:
    """Return the latest row per photo by numeric `lastupdate`, with `fields` as tie-breakers."""
    version = struct(as_number("lastupdate").alias("lastupdate"), *fields)
    return (
        details.groupBy(*PHOTO_KEY)
        .agg(F.max(version).alias("latest"))
        .select(*PHOTO_KEY, "latest.*")
    )


def filter_updated_since(details: DataFrame, epoch_second: int) -> DataFrame:
    """Return the photos updated strictly after `epoch_second`."""
    updated = details.where(as_number("lastupdate") > epoch_second)
    return get_latest_details(updated).select(*PHOTO_KEY, "title", "lastupdate")


def search_photos(
    details: DataFrame,
    photo_tags: DataFrame,
    tags: Sequence[str],
    tag_mode: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return photos taken in an inclusive date range that match 'any' or 'all' of the tags."""
    search_tags = list(
        dict.fromkeys(tag.strip(" ").encode().lower().decode() for tag in tags)
    )
    if not search_tags or tag_mode not in ("any", "all"):
        raise ValueError("give at least one tag, and the mode 'any' or 'all'")
    matched_tag = coalesce(*(when(equals_text("raw", tag), tag) for tag in search_tags))
    tag_matches = (
        photo_tags.where(matched_tag.isNotNull())
        .groupBy(col("photo_id").alias("id"))
        .agg(size(collect_set(matched_tag)).alias("matched_tags"))
        .where(col("matched_tags") >= (len(search_tags) if tag_mode == "all" else 1))
    )
    taken = col("taken")
    # These timestamps sort lexicographically, so the range filter can be pushed down to the scan.
    in_range = (taken >= start_date.isoformat()) & (
        taken < (end_date + timedelta(1)).isoformat()
    )
    is_well_formed = taken.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    is_valid = when(is_well_formed, taken.try_cast("timestamp_ntz")).isNotNull()
    date_matches = (
        details.where(in_range & is_valid)
        .groupBy("id")
        .agg(F.max(taken).alias("taken"))
    )
    return tag_matches.join(date_matches, "id")


def add_short_links(
    photos: DataFrame, url_prefix: str, id_column: str = "id"
) -> DataFrame:
    """Add `short_id` and `short_url`; both are null for an id that is not a 64-bit number."""
    return (
        photos.withColumn("short_id", base58.parse_numeric_id(col(id_column)))
        .withColumn("short_id", base58.to_short_id(col("short_id")))
        .withColumn("short_url", concat(lit(url_prefix), "short_id"))
    )


def resolve_short_links(links: DataFrame, details: DataFrame) -> DataFrame:
    """Resolve each link to its photo and owner, with `outcome` 'found', 'unknown' or 'invalid'."""
    decoded = links.withColumn(
        "photo_id", base58.from_short_id(col("short_id")).cast("string")
    )
    owners = details.groupBy(col("id").alias("photo_id")).agg(
        F.min("userid").alias("userid")
    )
    outcome = (
        when(col("photo_id").isNull(), "invalid")
        .when(col("userid").isNull(), "unknown")
        .otherwise("found")
    )
    return lookup(decoded, owners, ["photo_id"]).select(
        "link_id", "short_id", "photo_id", "userid", outcome.alias("outcome")
    )


def catalog_changes(pages: Pages, details: DataFrame) -> DataFrame:
    """Diff crawled accounts against stored details for 'added', 'removed' or 'retitled' photos."""
    catalog_pages = pages.where(calls.CATALOG.matches())
    crawled_photos = (
        catalog_pages.select(
            "userid", inline(records("payload", "photo", "id string, title string"))
        )
        .where(col("id").isNotNull())
        .groupBy(*PHOTO_KEY)
        .agg(struct(F.max("title").alias("title")).alias("new"))
    )
    in_scope_details = lookup(
        details, catalog_pages.select("userid").distinct(), ["userid"], "left_semi"
    )
    stored_photos = get_latest_details(in_scope_details).select(
        *PHOTO_KEY, struct("title").alias("old")
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("retitled")
    )
    return (
        crawled_photos.join(stored_photos, PHOTO_KEY, "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(
            *PHOTO_KEY,
            change_type.alias("kind"),
            col("old.title").alias("old_title"),
            col("new.title").alias("new_title"),
        )
    )


def merge_updates(details: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the upserted catalogue, with each row's `action`: 'inserted', 'updated' or 'kept'.

    An update is applied only if it is newer. Columns absent from updates keep their stored values.
    """
    update_cols = ["lastupdate", "title", "ispublic"]
    preserved_cols = details.drop(*PHOTO_KEY, *update_cols).columns
    existing = get_latest_details(
        details, ["title", "ispublic", *preserved_cols]
    ).select(*PHOTO_KEY, struct(*update_cols).alias("stored"), *preserved_cols)
    incoming = updates.groupBy(*PHOTO_KEY).agg(
        F.max(struct(*update_cols)).alias("offered")
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(
            col("offered.lastupdate") > coalesce("stored.lastupdate", lit(-1)),
            "updated",
        )
        .otherwise("kept")
    )
    latest = when(action == "kept", col("stored")).otherwise(col("offered"))
    merged = existing.join(incoming, PHOTO_KEY, "full").withColumns(
        {"action": action, "winner": latest}
    )
    return merged.select(
        *PHOTO_KEY,
        "winner.title",
        "winner.ispublic",
        *preserved_cols,
        "winner.lastupdate",
        "action",
    )


def build_photo_scorecard(
    details: DataFrame, photo_tags: DataFrame, faves: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return each photo's tag and fan counts, summed daily views and latest cumulative views."""
    key_cols = ["userid", col("photo_id").alias("id")]
    tag_counts = photo_tags.groupBy(*key_cols).agg(
        count_distinct(normalize_term("raw")).alias("tags")
    )
    fan_counts = faves.groupBy(*key_cols).agg(count_distinct("nsid").alias("fans"))
    snapshot = struct(col("statdate").alias("last_date"), "total_views")
    traffic = stats.groupBy(*PHOTO_KEY).agg(
        F.sum("views").alias("views"),
        F.max(when(col("total_views").isNotNull(), snapshot)).alias("reading"),
    )
    return (
        get_latest_details(details)
        .join(tag_counts, PHOTO_KEY, "left")
        .join(fan_counts, PHOTO_KEY, "left")
        .join(traffic, PHOTO_KEY, "left")
        .select(*PHOTO_KEY, "title", "tags", "fans", "views", "reading.*")
        .fillna(0, ["tags", "fans", "views"])
    )
