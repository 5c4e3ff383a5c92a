"""Queries that build daily statistics from the current pages, regardless of load status."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewledger.operators import calls, daily_tables
from viewledger.operators.referrer_reports import views_as_number
from viewledger.operators.validation import get_failed_pages
from viewledger.plans.errors import record_errors
from viewledger.plans.referrer_load import build_referrer_tables, write_referrer_report
from viewledger.queries import shared_sql as sql
from viewledger.queries.common import read_current_pages, scratch_store
from viewledger.schemas import REFERRER_TABLES, RESPONSES
from viewledger.sources.scratch import Scratch
from viewledger.sources.tables import read_table


def photo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily photo facts."""
    return daily_tables.photo_stats(read_current_pages(spark, data_dir))


PHOTO_STATS_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, statdate, {sql.PHOTO_FIELDS}
FROM current_pages, {sql.entries("payload", "photo")} WHERE {sql.IS_PHOTOS_CALL}"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily views by scope."""
    return daily_tables.daily_totals(read_current_pages(spark, data_dir))


DAILY_TOTALS_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, statdate, {sql.TOTAL_FIELDS}
FROM current_pages WHERE {sql.IS_TOTALS_CALL} AND page = 1"""


def alltime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's all-time views by scope, with the date being loaded as `statdate`."""
    return daily_tables.alltime_totals(read_current_pages(spark, data_dir))


ALLTIME_TOTALS_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, statdate, {sql.TOTAL_FIELDS}, fetched_at
FROM current_pages WHERE {sql.IS_ALLTIME_CALL} AND page = 1"""


def photostream_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily photostream views."""
    return daily_tables.photostream_stats(read_current_pages(spark, data_dir))


PHOTOSTREAM_STATS_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, statdate, {sql.count("payload", "views")} AS views
FROM current_pages WHERE {sql.IS_STREAM_CALL} AND page = 1"""


def set_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's sets per day."""
    return daily_tables.extract_set_catalog(read_current_pages(spark, data_dir))


SET_CATALOG_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, statdate, {sql.field("r", "id")} AS id, {sql.field("r", "title._content")} AS title,
       {sql.field("r", "description._content")} AS description,
       {sql.count("r", "photos")} AS photos, {sql.count("r", "videos")} AS videos
FROM current_pages, {sql.entries("payload", "photoset")} WHERE {sql.IS_SETS_CALL}"""


def set_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views and comments per set."""
    return daily_tables.set_stats(read_current_pages(spark, data_dir))


_IS_SET_LOOKUP = sql.is_call(
    "stats.getPhotosetStats", date="statdate", photoset_id="params.photoset_id"
)
SET_STATS_SQL = f"""
WITH {sql.PAGES_CTES},
answers AS (
    SELECT userid, statdate, params.photoset_id AS id, payload
    FROM current_pages WHERE page = 1 AND {_IS_SET_LOOKUP}
)
SELECT userid, statdate, id, title,
       {sql.count("payload", "views")} AS views, {sql.count("payload", "comments")} AS comments
FROM ({SET_CATALOG_SQL}) LEFT JOIN answers USING (userid, statdate, id)"""


def collection_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested collections into parent-child rows."""
    return daily_tables.extract_collection_tree(read_current_pages(spark, data_dir))


COLLECTION_TREE_SQL = f"""
WITH RECURSIVE {sql.PAGES_CTES}, {sql.collection_nodes_cte("current_pages")}
SELECT userid, statdate, {sql.field("r", "id")} AS id, {sql.field("r", "title")} AS title,
       parent_id, depth, CAST(coalesce(json_array_length(r, '$.collection'), 0) AS INT) AS children
FROM nodes"""


def collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views per collection. Failed lookups go to the error table and leave views null."""
    pages = read_current_pages(spark, data_dir)
    stats_responses = pages.responses.where(calls.is_method(calls.COLLECTION_STATS))
    record_errors(scratch_store(spark, data_dir), get_failed_pages(stats_responses))
    return daily_tables.collection_stats(pages)


_IS_COLLECTION_LOOKUP = sql.is_call(
    "stats.getCollectionStats", date="statdate", collection_id="params.collection_id"
)
_COLLECTION_VIEWS = f"""
WITH RECURSIVE {sql.PAGES_CTES}, {sql.collection_nodes_cte("current_pages")},
answers AS (
    SELECT userid, statdate, params.collection_id AS short_id,
           {sql.count("payload", "views")} AS views
    FROM current_pages WHERE page = 1 AND {_IS_COLLECTION_LOOKUP}
)"""

COLLECTION_STATS_SQL = f"""{_COLLECTION_VIEWS}
SELECT userid, statdate, {sql.field("r", "id")} AS id, {sql.field("r", "title")} AS title, views
FROM (SELECT *, {sql.SHORT_ID} AS short_id FROM nodes)
LEFT JOIN answers USING (userid, statdate, short_id)"""


def collection_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily views through each collection hierarchy."""
    return daily_tables.collection_rollup(read_current_pages(spark, data_dir))


COLLECTION_ROLLUP_SQL = f"""{_COLLECTION_VIEWS},
below AS (
    SELECT userid, statdate, row_number() OVER () AS top, {sql.field("r", "id")} AS id,
           r, 0 AS level
    FROM nodes
    UNION ALL
    SELECT userid, statdate, top, id, unnest(json_extract(r, '$.collection[*]')), level + 1
    FROM below
)
SELECT userid, statdate, id, count(*) AS subtree_size,
       {sql.total_or_zero("views")} AS subtree_views,
       count(*) - count(views) AS unknown_views, max(level) AS height
FROM (SELECT *, {sql.SHORT_ID} AS short_id FROM below)
LEFT JOIN answers USING (userid, statdate, short_id)
GROUP BY userid, statdate, id, top"""


def referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four referrer tables and return their union with a `scope` column."""
    store = scratch_store(spark, data_dir)
    build_referrer_tables(read_table(spark, data_dir, RESPONSES), store)
    tables = (
        store[spec].read().select(lit(scope).alias("scope"), "*")
        for scope, spec in REFERRER_TABLES.items()
    )
    return reduce(
        DataFrame.union, (df.withColumn("views", views_as_number(df)) for df in tables)
    )


REFERRERS_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT method[10:-10] AS scope, userid, statdate, params.domain AS domain,
       {sql.field("r", "url")} AS url, {sql.field("r", "searchterm")} AS searchterm,
       {sql.count("r", "views")} AS views
FROM current_pages, {sql.entries("payload", "referrer")}
WHERE regexp_full_match(method, 'stats[.]get({"|".join(sql.SCOPES)})Referrers')
  AND params.photo_id IS NULL"""


def pages_to_referrer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the per-scope traffic source report from raw referrer pages."""
    return write_referrer_report(
        read_table(spark, data_dir, RESPONSES), Scratch(spark).new_path()
    )


PAGES_TO_REFERRER_REPORT_SQL = f"""
SELECT scope, {sql.CATEGORY_EXPR} AS cat, count(*) AS row_count, {sql.total("views")} AS views
FROM ({REFERRERS_SQL}) GROUP BY ALL"""


def photo_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referring domains per photo and day."""
    return daily_tables.extract_photo_domains(read_current_pages(spark, data_dir))


PHOTO_DOMAINS_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, statdate, params.photo_id AS photo_id, {sql.field("r", "name")} AS domain,
       {sql.count("r", "views")} AS views
FROM current_pages, {sql.entries("payload", "domain")}
WHERE method = 'stats.getPhotoDomains' AND params.photo_id IS NOT NULL"""


def photo_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referring URLs and search terms per photo and day."""
    return daily_tables.extract_photo_referrers(read_current_pages(spark, data_dir))


PHOTO_REFERRERS_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, statdate, params.photo_id AS photo_id, params.domain AS domain,
       {sql.field("r", "url")} AS url, {sql.field("r", "searchterm")} AS searchterm,
       {sql.count("r", "views")} AS views
FROM current_pages, {sql.entries("payload", "referrer")}
WHERE method = 'stats.getPhotoReferrers' AND params.photo_id IS NOT NULL"""
