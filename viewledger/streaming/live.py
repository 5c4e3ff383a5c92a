"""Streaming queries that report traffic and favourites as pages arrive, before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    max_by,
    min_by,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from viewledger.functions.json_bodies import decode, records
from viewledger.functions.text import as_number
from viewledger.operators import calls
from viewledger.operators.decoding import explode_page_records
from viewledger.operators.paging import select_current_pages
from viewledger.operators.skew import top_n_per_group
from viewledger.operators.validation import validate_pages, is_success
from viewledger.schemas import (
    CALL_TYPES,
    INT,
    LONG,
    PHOTO_FAVES,
    SLICE_KEY,
    TEXT,
    TableSpec,
    columns,
    daily_table_spec,
)
from viewledger.sources.landing import follow_folder
from viewledger.sources.scratch import Scratch
from viewledger.sources.store import Store
from viewledger.streaming.runner import (
    start_summary_stream,
    for_each_batch,
    update_summary,
)

READINGS = daily_table_spec("total_readings", run_id=LONG, response_id=LONG, total=LONG)
LIVE_TOTALS = daily_table_spec(
    "live_totals", polls=LONG, run_id=LONG, total=LONG, growth=LONG
)
LEADERBOARD = daily_table_spec("live_leaderboard", place=INT, id=TEXT, views=LONG)
CONTENDERS = daily_table_spec("live_leaderboard_contenders", id=TEXT, views=LONG)
PHOTO_PAGES = TableSpec(
    "live_leaderboard_readings",
    columns(
        **CALL_TYPES,
        **dict(run_id=LONG, page=INT, response_id=LONG, page_count=LONG),
        photos=ArrayType(columns(id=TEXT, views=LONG)),
    ),
    day="statdate",
)
NEW_FAVES = TableSpec("new_faves", columns(userid=TEXT, photo_id=TEXT, nsid=TEXT))
TABLES = (READINGS, LIVE_TOTALS, LEADERBOARD, CONTENDERS, PHOTO_PAGES, NEW_FAVES)


def total_readings(responses: DataFrame) -> DataFrame:
    """Extract the slice's view total from each successful response (batch or streaming)."""
    first_pages = responses.where(calls.DAY_TOTALS.matches() & (col("page") == 1))
    payload = decode("payload", "total struct<views string>")
    total = as_number(payload["total"]["views"]).alias("total")
    return (
        validate_pages(first_pages)
        .where(is_success())
        .select(*SLICE_KEY, "run_id", "response_id", total)
    )


def live_totals(readings: DataFrame) -> DataFrame:
    """Return each slice's latest total and growth since the first poll, ordering polls by run ID."""
    polls = readings.groupBy(*SLICE_KEY, "run_id").agg(
        max_by("total", "response_id").alias("total")
    )
    latest_total = max_by("total", "run_id")
    return polls.groupBy(*SLICE_KEY).agg(
        count("*").alias("polls"),
        F.max("run_id").alias("run_id"),
        latest_total.alias("total"),
        (latest_total - min_by("total", "run_id")).alias("growth"),
    )


def follow_live_totals(
    store: Store, landing: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains one row per slice in the `live_totals` table."""
    stream = total_readings(follow_folder(store.spark, landing))
    tables = store[READINGS], store[LIVE_TOTALS]
    return start_summary_stream(
        stream, *tables, SLICE_KEY, live_totals, checkpoint, every
    )


def extract_photo_readings(responses: DataFrame) -> DataFrame:
    """Extract page metadata, photo IDs and view counts from each successful popular-photos page."""
    pages = validate_pages(responses.where(calls.DAY_PHOTOS.matches())).where(
        is_success()
    )
    photos = transform(
        records("payload", "photo", "id string, stats struct<views string>"),
        lambda p: struct(
            p["id"].alias("id"), as_number(p["stats"]["views"]).alias("views")
        ),
    )
    return pages.withColumn("photos", photos).select(*PHOTO_PAGES.schema.names)


def follow_leaderboard(
    store: Store,
    landing: str,
    checkpoint: str,
    every: str | None = None,
    size: int = 100,
) -> StreamingQuery:
    """Start a stream that maintains each day's most viewed photos in the `live_leaderboard` table.

    A fetch may span batches and a newer poll may lower a count, so readings are persisted and each
    batch only identifies the slices to recompute. The top `size` photos are stored per slice,
    since no others can qualify for the daily leaderboard.
    """
    pages_table = store[PHOTO_PAGES]
    contenders_table = store[CONTENDERS]
    order_by = [desc("views"), "id", "userid"]

    def get_top_photos_per_slice(readings: DataFrame) -> DataFrame:
        photos = (
            select_current_pages(readings, ["page_count", "photos"])
            .select(*SLICE_KEY, inline("photos"))
            .where("id IS NOT NULL AND views IS NOT NULL")
            .groupBy(*SLICE_KEY, "id")
            .agg(F.max("views").alias("views"))
        )
        return top_n_per_group(photos, SLICE_KEY, order_by, size).drop("place")

    def get_top_photos_per_day(photos: DataFrame) -> DataFrame:
        return top_n_per_group(photos, ["statdate"], order_by, size)

    def process_batch(batch: DataFrame, _: Scratch) -> None:
        pages_table.append(batch)
        update_summary(
            contenders_table,
            pages_table,
            batch.select(*SLICE_KEY),
            get_top_photos_per_slice,
        )
        update_summary(
            store[LEADERBOARD],
            contenders_table,
            batch.select("statdate"),
            get_top_photos_per_day,
        )

    stream = extract_photo_readings(follow_folder(store.spark, landing))
    return for_each_batch(stream, process_batch, checkpoint, every)


def extract_faves(responses: DataFrame) -> DataFrame:
    """Extract favourites from every successful page, even if its fetch is incomplete."""
    is_faves_request = (
        calls.is_method(calls.PHOTO_FAVORITES) & col("params.photo_id").isNotNull()
    )
    pages = validate_pages(responses.where(is_faves_request)).where(is_success())
    faves = explode_page_records(
        pages, "person", "nsid string", ["userid", "params.photo_id"]
    )
    return faves.where(col("nsid").isNotNull())


def follow_new_faves(
    store: Store, landing: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends favourites missing from the stored catalogue to `new_faves`.

    Rows are also deduplicated against `new_faves`, so each is appended exactly once.
    """

    def process_batch(batch: DataFrame, _: Scratch) -> None:
        batch_faves = batch.distinct()
        join_keys = batch.columns
        existing_faves = (
            store[PHOTO_FAVES].matching(batch_faves).select(*join_keys).distinct()
        )
        store[NEW_FAVES].append_new(
            batch_faves.join(existing_faves, join_keys, "left_anti"), join_keys
        )

    stream = extract_faves(follow_folder(store.spark, landing))
    return for_each_batch(stream, process_batch, checkpoint, every)
