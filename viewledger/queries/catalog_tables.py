"""Queries that extract photos, tags, favourites, sets and contacts from the current pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import catalog_tables, walks
from viewledger.queries import shared_sql as sql
from viewledger.queries.common import read_current_pages


def build_photo_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's photos with every field that the service sends."""
    return catalog_tables.photo_details(read_current_pages(spark, data_dir)).drop(
        "record"
    )


BUILD_PHOTO_DETAILS_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, {sql.field("r", "id")} AS id, {sql.field("r", "owner")} AS owner,
       {sql.field("r", "secret")} AS secret, {sql.field("r", "server")} AS server,
       {sql.count("r", "farm")} AS farm, {sql.field("r", "title")} AS title,
       {sql.count("r", "ispublic")} AS ispublic, {sql.count("r", "isfriend")} AS isfriend,
       {sql.count("r", "isfamily")} AS isfamily,
       coalesce(array_to_string([
           k || '=' || json_extract_string(r, k) FOR k IN list_sort(json_keys(r))
           IF json_type(r, k) IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND k NOT IN ('id', 'owner',
              'secret', 'server', 'farm', 'title', 'ispublic', 'isfriend', 'isfamily')
       ], '&'), '') AS extra
FROM current_pages, {sql.entries("payload", "photo")} WHERE {sql.IS_CATALOG_CALL}"""


def build_photo_faves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who favourited each photo."""
    return catalog_tables.photo_faves(read_current_pages(spark, data_dir)).drop(
        "record"
    )


BUILD_PHOTO_FAVES_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, params.photo_id AS photo_id, {sql.field("r", "nsid")} AS nsid,
       {sql.field("r", "username")} AS username, {sql.count("r", "favedate")} AS favedate,
       {sql.count("payload", "total")} AS total
FROM current_pages, {sql.entries("payload", "person")} WHERE method = 'photos.getFavorites'"""


def build_photo_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags of each crawled photo."""
    return catalog_tables.photo_tags(read_current_pages(spark, data_dir)).drop("record")


BUILD_PHOTO_TAGS_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, params.photo_id AS photo_id, {sql.field("r", "raw")} AS raw,
       {sql.field("r", "author")} AS author, {sql.count("r", "machine_tag")} AS machine_tag
FROM current_pages, {sql.entries("payload", "tags.tag")} WHERE method = 'photos.getInfo'"""


def photo_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each photo's posted, taken and last-update dates into three rows."""
    return catalog_tables.extract_photo_dates(read_current_pages(spark, data_dir))


PHOTO_DATES_SQL = f"""
WITH {sql.PAGES_CTES},
kinds AS (
    SELECT userid, payload, unnest(['lastupdate', 'posted', 'taken']) AS kind
    FROM current_pages WHERE method = 'photos.getInfo'
)
SELECT userid, {sql.field("payload", "id")} AS id, kind,
       json_extract_string(payload, '$.dates.' || kind) AS dates
FROM kinds"""


def photo_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs of each photo."""
    return catalog_tables.photo_urls(read_current_pages(spark, data_dir))


PHOTO_URLS_SQL = f"""
WITH {sql.PAGES_CTES}
SELECT userid, params.photo_id AS photo_id, {sql.field("r", "type")} AS url_type,
       {sql.field("r", "_content")} AS url
FROM current_pages, {sql.entries("payload", "urls.url")} WHERE method = 'photos.getInfo'"""


def walk_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each account's contacts from all XML pages."""
    return walks.contacts(read_current_pages(spark, data_dir))


def walk_photosets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each account's sets from all XML pages."""
    return walks.photosets(read_current_pages(spark, data_dir))


def walk_set_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each set's photos, in set order, from all XML pages."""
    return walks.extract_set_photos(read_current_pages(spark, data_dir))


def walk_user_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the photos in each user's photostream from all XML pages."""
    return walks.extract_user_photos(read_current_pages(spark, data_dir))
