"""Queries that run an end-to-end load from landed response pages into a store."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewledger.operators.audits import summarize_catalog, summarize_slices
from viewledger.operators.skew import lookup
from viewledger.plans import catalog_load, refresh
from viewledger.plans.daily_load import load_and_report, load_pending
from viewledger.queries import shared_sql as sql
from viewledger.queries.common import TODAY, scratch_store
from viewledger.queries.load_log import REFRESH_DATES_SQL
from viewledger.schemas import (
    ACCOUNTS,
    PHOTO_DETAILS,
    RESPONSES,
    STATS_PHOTOS,
    STATS_PHOTOS_DOMAINS,
    STATS_STATUS,
    STATS_TOTALS,
)
from viewledger.sources.tables import read_table

DAILY_STORE_TABLES = (
    ACCOUNTS,
    STATS_STATUS,
    STATS_PHOTOS,
    STATS_PHOTOS_DOMAINS,
    STATS_TOTALS,
)


def daily_load(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Load pending slices into the ten daily tables and return metrics per slice and table."""
    store = scratch_store(spark, data_dir, *DAILY_STORE_TABLES)
    return load_and_report(read_table(spark, data_dir, RESPONSES), store, today)


_LOADED_CTES = f"""
WITH RECURSIVE {sql.SNAPSHOTS_CTES}, {sql.PENDING_CTES},
loaded AS (SELECT * FROM snapshots SEMI JOIN pending USING (userid, statdate))"""

DAILY_LOAD_SQL = f"""{_LOADED_CTES},
answers AS (
    SELECT userid, statdate, params.photoset_id AS set_id, params.collection_id AS short_id,
           {sql.count("payload", "views")} AS views
    FROM snapshot_pages WHERE page = 1 AND NOT opening
),
changes(userid, statdate, table_name, deleted, written, views) AS (
    SELECT userid, statdate, 'stats_' || unnest(
        ['photos', 'totals', 'totals_alltime', 'streams', 'sets', 'collections',
         'photos_domains', 'stream_domains', 'sets_domains', 'collections_domains']), 0, 0, 0
    FROM loaded
    UNION ALL SELECT userid, statdate, 'stats_photos', 1, 0, 0 FROM stats_photos
    UNION ALL SELECT userid, statdate, 'stats_photos_domains', 1, 0, 0 FROM stats_photos_domains
    UNION ALL SELECT userid, statdate, 'stats_totals', 1, 0, 0 FROM stats_totals
    UNION ALL SELECT userid, statdate, 'stats_photos', 0, n, views FROM snapshot_photos
    UNION ALL
    SELECT userid, statdate,
           'stats_' || CASE method[10:-10] WHEN 'Photo' THEN 'photos' WHEN 'Photoset' THEN 'sets'
               WHEN 'Photostream' THEN 'stream' ELSE 'collections' END || '_domains', 0, n, views
    FROM snapshot_referrers
    UNION ALL
    SELECT userid, statdate, if(params.date IS NULL, 'stats_totals_alltime', 'stats_totals'), 0, 1,
           {sql.count("payload", "total.views")}
    FROM snapshot_pages WHERE method = 'stats.getTotalViews' AND page = 1
    UNION ALL
    SELECT userid, statdate, 'stats_streams', 0, 1, {sql.count("payload", "views")}
    FROM snapshot_pages WHERE {sql.IS_STREAM_CALL} AND page = 1
    UNION ALL
    SELECT userid, statdate, 'stats_sets', 0, 1, views
    FROM (SELECT userid, statdate, {sql.field("r", "id")} AS set_id
          FROM snapshot_pages, {sql.entries("payload", "photoset")} WHERE {sql.IS_SETS_CALL})
    LEFT JOIN answers USING (userid, statdate, set_id)
    UNION ALL
    SELECT userid, statdate, 'stats_collections', 0, 1, views
    FROM (SELECT userid, statdate, {sql.SHORT_ID} AS short_id
          FROM nodes SEMI JOIN loaded USING (userid, statdate, run_id))
    LEFT JOIN answers USING (userid, statdate, short_id)
)
SELECT userid, statdate, table_name, {sql.total("deleted")} AS rows_deleted,
       {sql.total("written")} AS rows_written, {sql.total("views")} AS views, stats_state
FROM changes JOIN loaded USING (userid, statdate) GROUP BY ALL"""


class _SimulatedFailure(Exception):
    """Raised to abort a load deliberately when testing recovery."""


def daily_load_restart(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Test recovery by failing the daily load mid-write, rerunning it and summarizing the store."""

    def inject_failure(*_: object) -> None:
        raise _SimulatedFailure

    responses_df = read_table(spark, data_dir, RESPONSES)
    store = scratch_store(spark, data_dir, *DAILY_STORE_TABLES)
    with suppress(_SimulatedFailure):
        load_pending(responses_df, store, today, progress=inject_failure, at_once=1)
    load_pending(responses_df, store, today)
    stored_dfs = (
        store[spec].read()
        for spec in (STATS_PHOTOS, STATS_PHOTOS_DOMAINS, STATS_STATUS)
    )
    return summarize_slices(*stored_dfs).drop("referrer_views")


DAILY_LOAD_RESTART_SQL = f"""{_LOADED_CTES},
stored(userid, statdate, photo_rows, views, referrer_rows, status_rows) AS (
    SELECT userid, statdate, 1, views, 0, 0
    FROM stats_photos ANTI JOIN loaded USING (userid, statdate)
    UNION ALL SELECT userid, statdate, 0, 0, 1, 0
    FROM stats_photos_domains ANTI JOIN loaded USING (userid, statdate)
    UNION ALL SELECT userid, statdate, n, views, 0, 0
    FROM snapshot_photos SEMI JOIN loaded USING (userid, statdate)
    UNION ALL SELECT userid, statdate, 0, 0, n, 0
    FROM snapshot_referrers SEMI JOIN loaded USING (userid, statdate)
    WHERE method = 'stats.getPhotoReferrers'
    UNION ALL SELECT userid, statdate, 0, 0, 0, log_rows FROM states
    UNION ALL SELECT userid, statdate, 0, 0, 0, 1 FROM loaded
)
SELECT userid, statdate, {sql.total("photo_rows")} AS photo_rows,
       {sql.total_or_zero("views")} AS photo_views, {sql.total("referrer_rows")} AS referrer_rows,
       {sql.total("status_rows")} AS status_rows,
       coalesce(loaded.stats_state, states.stats_state) AS stats_state
FROM stored LEFT JOIN loaded USING (userid, statdate) LEFT JOIN states USING (userid, statdate)
GROUP BY ALL"""


def refresh_from_live(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Roll back each account to its latest live date, then reload photo facts and referrers."""
    store = scratch_store(spark, data_dir, *refresh.REWOUND_TABLES)
    return refresh.refresh_from_live(
        read_table(spark, data_dir, RESPONSES), store, today
    )


REFRESH_FROM_LIVE_SQL = f"""
WITH RECURSIVE {sql.SNAPSHOTS_CTES},
days(userid, statdate) AS ({REFRESH_DATES_SQL})
SELECT userid, statdate, coalesce(p.n, 0) AS photo_rows, coalesce(p.views, 0) AS photo_views,
       coalesce(r.n, 0) AS referrer_rows, coalesce(r.views, 0) AS referrer_views, stats_state
FROM days
LEFT JOIN snapshots USING (userid, statdate)
LEFT JOIN snapshot_photos p USING (userid, statdate)
LEFT JOIN (SELECT * FROM snapshot_referrers WHERE method = 'stats.getPhotoReferrers') r
    USING (userid, statdate)"""


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each fully crawled account in the catalog and return row counts per photo."""
    store = scratch_store(spark, data_dir, *catalog_load.CATALOG_TABLES)
    crawled_df = catalog_load.load_catalog(
        read_table(spark, data_dir, RESPONSES), store
    )
    summary_df = summarize_catalog(
        *(store[spec].read() for spec in catalog_load.CATALOG_TABLES)
    )
    return lookup(
        summary_df, crawled_df.withColumn("reloaded", lit(True)), ["userid"]
    ).fillna(False)


LOAD_CATALOG_SQL = f"""
WITH RECURSIVE {sql.SNAPSHOTS_CTES},
crawled AS (SELECT userid, true AS reloaded FROM chosen WHERE statdate IS NULL),
stored(userid, photo_id, title, kind) AS (
    SELECT userid, id, title, 'detail' FROM photo_details ANTI JOIN crawled USING (userid)
    UNION ALL SELECT userid, photo_id, NULL, 'tag'
    FROM photo_tags ANTI JOIN crawled USING (userid)
    UNION ALL SELECT userid, photo_id, NULL, 'fave'
    FROM photo_faves ANTI JOIN crawled USING (userid)
    UNION ALL SELECT userid, {sql.field("r", "id")}, {sql.field("r", "title")}, 'detail'
    FROM snapshot_pages, {sql.entries("payload", "photo")}
    WHERE {sql.IS_CATALOG_CALL} AND {sql.field("r", "id")} IS NOT NULL
    UNION ALL SELECT userid, params.photo_id, NULL, 'tag'
    FROM snapshot_pages, {sql.entries("payload", "tags.tag")} WHERE method = 'photos.getInfo'
    UNION ALL SELECT userid, params.photo_id, NULL, 'fave'
    FROM snapshot_pages, {sql.entries("payload", "person")} WHERE method = 'photos.getFavorites'
)
SELECT userid, photo_id, max(title) AS title, count(*) FILTER (kind = 'detail') AS detail_rows,
       count(*) FILTER (kind = 'tag') AS tag_rows, count(*) FILTER (kind = 'fave') AS fave_rows,
       coalesce(reloaded, false) AS reloaded
FROM stored LEFT JOIN crawled USING (userid) GROUP BY ALL"""


def merge_recent_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recently updated photos into the catalog and return the merge action for each."""
    store = scratch_store(spark, data_dir, PHOTO_DETAILS)
    merged_df = catalog_load.merge_recent_updates(
        read_table(spark, data_dir, RESPONSES), store
    )
    return merged_df.select("userid", "id", "title", "ispublic", "lastupdate", "action")
