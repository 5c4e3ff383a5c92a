"""Queries on the stored catalog: search, short links, change detection, tags and community."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewledger.functions.base58 import ALPHABET
from viewledger.operators import catalog, community, sketches, tags, walks
from viewledger.queries import shared_sql as sql
from viewledger.queries.common import read_current_pages
from viewledger.schemas import (
    ACCOUNTS,
    PHOTO_DETAILS,
    PHOTO_FAVES,
    PHOTO_TAGS,
    SHORT_LINKS,
    STATS_PHOTOS,
)
from viewledger.sources.scratch import Scratch
from viewledger.sources.tables import read_table, read_tables

_LATEST_DETAILS_CTE = f"""
latest AS (
    SELECT userid, id, title, {sql.number("lastupdate")} AS updated FROM photo_details
    QUALIFY 1 = row_number()
        OVER (PARTITION BY userid, id ORDER BY updated DESC NULLS LAST, title DESC NULLS LAST)
)"""
_NORMALIZED_TAGS_CTE = f"""
carried AS (
    SELECT DISTINCT photo_id, {sql.term("raw")} AS tag FROM photo_tags WHERE tag IS NOT NULL
)"""


def add_short_links(
    spark: SparkSession, data_dir: str, url_prefix: str = "http://fv.example/p/"
) -> DataFrame:
    """Return the base-58 short ID and short URL of every catalog photo."""
    photos = read_table(spark, data_dir, PHOTO_DETAILS).select("id").distinct()
    return catalog.add_short_links(photos, url_prefix)


ADD_SHORT_LINKS_SQL = f"""
WITH RECURSIVE steps(id, rest, short_id) AS (
    SELECT DISTINCT id, TRY_CAST(id AS BIGINT), '' FROM photo_details
    WHERE regexp_full_match(id, '[0-9]+')
    UNION ALL
    SELECT id, rest // 58, substr('{ALPHABET}', rest % 58 + 1, 1) || short_id
    FROM steps WHERE rest > 0 OR short_id = ''
)
SELECT id, short_id, 'http://fv.example/p/' || short_id AS short_url
FROM (SELECT DISTINCT id FROM photo_details)
LEFT JOIN (SELECT * FROM steps WHERE rest = 0 AND short_id <> '') USING (id)"""


def resolve_short_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode short links found on the web and look them up in the catalog."""
    return catalog.resolve_short_links(
        *read_tables(spark, data_dir, SHORT_LINKS, PHOTO_DETAILS)
    )


RESOLVE_SHORT_LINKS_SQL = f"""
WITH RECURSIVE steps(link_id, rest, value) AS (
    SELECT link_id, short_id, CAST(0 AS BIGINT) FROM short_links
    WHERE regexp_full_match(short_id, '[{ALPHABET}]+')
    UNION ALL
    SELECT link_id, rest[2:],
           TRY_CAST(CAST(value AS HUGEINT) * 58 + strpos('{ALPHABET}', rest[1]) - 1 AS BIGINT)
    FROM steps WHERE rest <> ''
)
SELECT link_id, short_id, photo_id, userid,
       CASE WHEN photo_id IS NULL THEN 'invalid' WHEN userid IS NULL THEN 'unknown'
            ELSE 'found' END AS outcome
FROM short_links
LEFT JOIN (SELECT link_id, CAST(value AS VARCHAR) AS photo_id FROM steps WHERE rest = '')
    USING (link_id)
LEFT JOIN (SELECT id AS photo_id, min(userid) AS userid FROM photo_details GROUP BY ALL)
    USING (photo_id)"""


def updated_since(
    spark: SparkSession, data_dir: str, epoch_second: int = 1581840000
) -> DataFrame:
    """Return catalog photos updated after the given Unix timestamp."""
    return catalog.filter_updated_since(
        read_table(spark, data_dir, PHOTO_DETAILS), epoch_second
    )


UPDATED_SINCE_SQL = f"""
WITH {_LATEST_DETAILS_CTE}
SELECT userid, id, title, updated AS lastupdate FROM latest WHERE updated > 1581840000"""


def search_photos(
    spark: SparkSession,
    data_dir: str,
    search_tags: Sequence[str] = ("drone", "island"),
    start_date: date = date(2019, 1, 1),
    end_date: date = date(2019, 12, 31),
) -> DataFrame:
    """Search photos taken in a date range by tag, in both match-any and match-all modes."""
    details, photo_tags = read_tables(spark, data_dir, PHOTO_DETAILS, PHOTO_TAGS)

    def search(mode: str) -> DataFrame:
        matches = catalog.search_photos(
            details, photo_tags, search_tags, mode, start_date, end_date
        )
        return matches.select(lit(mode).alias("tag_mode"), "*")

    return search("any").union(search("all"))


SEARCH_PHOTOS_SQL = """
WITH found AS (
    SELECT id, CAST(count(DISTINCT lower(trim(raw, ' '))) AS INT) AS matched_tags,
           max(taken) AS taken
    FROM photo_details JOIN photo_tags ON photo_id = id
    WHERE lower(trim(raw, ' ')) IN ('drone', 'island') AND taken LIKE '2019-%'
      AND taken = strftime(try_strptime(taken, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
    GROUP BY id
)
SELECT 'any' AS tag_mode, * FROM found
UNION ALL SELECT 'all', * FROM found WHERE matched_tags = 2"""


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the photos that a new crawl adds, removes or retitles."""
    details = read_table(spark, data_dir, PHOTO_DETAILS)
    return catalog.catalog_changes(read_current_pages(spark, data_dir), details)


CATALOG_CHANGES_SQL = f"""
WITH {sql.PAGES_CTES}, {_LATEST_DETAILS_CTE},
crawl AS (SELECT * FROM current_pages WHERE {sql.IS_CATALOG_CALL}),
listed AS (
    SELECT userid, {sql.field("r", "id")} AS id, max({sql.field("r", "title")}) AS title
    FROM crawl, {sql.entries("payload", "photo")} WHERE id IS NOT NULL GROUP BY ALL
)
SELECT userid, id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
            WHEN o.title IS DISTINCT FROM n.title THEN 'retitled' END AS kind,
       o.title AS old_title, n.title AS new_title
FROM listed n FULL JOIN (SELECT * FROM latest SEMI JOIN crawl USING (userid)) o USING (userid, id)
WHERE kind IS NOT NULL"""


def photo_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalog photo with its tag, fan and view counts."""
    specs = PHOTO_DETAILS, PHOTO_TAGS, PHOTO_FAVES, STATS_PHOTOS
    return catalog.build_photo_scorecard(*read_tables(spark, data_dir, *specs))


PHOTO_SCORECARD_SQL = f"""
WITH {_LATEST_DETAILS_CTE},
readings AS (
    SELECT userid, id, statdate, total_views FROM stats_photos WHERE total_views IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, id ORDER BY statdate DESC, total_views DESC) = 1
)
SELECT userid, id, title,
       (SELECT count(DISTINCT {sql.term("raw")}) FROM photo_tags t
        WHERE t.userid = d.userid AND t.photo_id = d.id) AS tags,
       (SELECT count(DISTINCT nsid) FROM photo_faves f
        WHERE f.userid = d.userid AND f.photo_id = d.id) AS fans,
       (SELECT {sql.total_or_zero("s.views")} FROM stats_photos s
        WHERE s.userid = d.userid AND s.id = d.id) AS views,
       statdate AS last_date, total_views
FROM latest d LEFT JOIN readings USING (userid, id)"""


def tag_performance(
    spark: SparkSession, data_dir: str, word: str = "drone"
) -> DataFrame:
    """Return views and favourites for photos whose tags contain `word`."""
    return tags.tag_performance(
        *read_tables(spark, data_dir, PHOTO_TAGS, STATS_PHOTOS), word
    )


TAG_PERFORMANCE_SQL = f"""
WITH matches AS (
    SELECT photo_id, count(*) AS matching_tags FROM photo_tags
    WHERE contains(lower(raw), 'drone') GROUP BY ALL
)
SELECT photo_id, matching_tags,
       {sql.total("s.views * matching_tags")} AS views,
       {sql.total("s.favorites * matching_tags")} AS favorites,
       {sql.total("s.views")} AS views_once, {sql.total("s.favorites")} AS favorites_once
FROM matches LEFT JOIN stats_photos s ON s.id = photo_id GROUP BY photo_id, matching_tags
ORDER BY favorites DESC NULLS LAST, photo_id"""


def tag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate photo views and favourites by tag."""
    return tags.build_tag_leaderboard(
        *read_tables(spark, data_dir, PHOTO_TAGS, STATS_PHOTOS)
    )


TAG_LEADERBOARD_SQL = f"""
WITH {_NORMALIZED_TAGS_CTE},
sums AS (
    SELECT tag, count(DISTINCT photo_id) AS photos, {sql.total_or_zero("views")} AS views,
           {sql.total_or_zero("favorites")} AS favorites
    FROM carried LEFT JOIN stats_photos ON id = photo_id GROUP BY ALL
)
SELECT *, views / photos AS views_per_photo FROM sums"""


def related_tags(spark: SparkSession, data_dir: str, min_photos: int = 3) -> DataFrame:
    """Return tag pairs that co-occur on at least `min_photos` photos."""
    normalized_tags = tags.normalize_tags(read_table(spark, data_dir, PHOTO_TAGS))
    return tags.related_tags(normalized_tags, Scratch(spark), min_photos)


RELATED_TAGS_SQL = f"""
WITH {_NORMALIZED_TAGS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS uses FROM carried)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS photos,
       count(*) / (a.uses + b.uses - count(*)) AS jaccard
FROM counted a JOIN counted b ON a.photo_id = b.photo_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses HAVING count(*) >= 3"""


def top_fans(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each account's top fans and whether they are already contacts."""
    faves = read_table(spark, data_dir, PHOTO_FAVES)
    return community.top_fans(faves, read_current_pages(spark, data_dir), limit)


def fan_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score users by favourites received, giving more weight to those from high-scoring fans."""
    faves = read_table(spark, data_dir, PHOTO_FAVES)
    return community.fan_influence(faves, Scratch(spark), iterations)


def contact_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into circles, the connected components of the mutual-contact graph."""
    contacts = walks.contacts(read_current_pages(spark, data_dir))
    accounts = read_table(spark, data_dir, ACCOUNTS)
    return community.find_contact_circles(accounts, contacts, Scratch(spark))


def approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users favourite each account's photos, by month and overall."""
    return sketches.estimate_audience(read_table(spark, data_dir, PHOTO_FAVES))
