"""Reports and audits on the stored photo facts and account totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators import audits, photo_reports, sketches
from viewledger.queries import shared_sql as sql
from viewledger.queries.common import TODAY, read_current_pages
from viewledger.schemas import (
    STATS_PHOTOS,
    STATS_PHOTOS_DOMAINS,
    STATS_STATUS,
    STATS_TOTALS,
)
from viewledger.sources.tables import read_table, read_tables

_MONTH_START = TODAY.replace(day=1)


def preview_stats(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """Return the first `limit` rows of the photo facts."""
    return photo_reports.preview_stats(read_table(spark, data_dir, STATS_PHOTOS), limit)


PREVIEW_STATS_SQL = f"""
SELECT {sql.PHOTO_COLUMNS} FROM stats_photos
ORDER BY statdate, id, userid, title NULLS FIRST, views NULLS FIRST, favorites NULLS FIRST,
         comments NULLS FIRST, total_views NULLS FIRST, total_favorites NULLS FIRST,
         total_comments NULLS FIRST
LIMIT 1000"""


def daily_leaderboard(
    spark: SparkSession, data_dir: str, stat_date: date = date(2020, 2, 5)
) -> DataFrame:
    """Rank all photos by their views on `stat_date`."""
    return photo_reports.daily_leaderboard(
        read_table(spark, data_dir, STATS_PHOTOS), stat_date
    )


DAILY_LEADERBOARD_SQL = f"""
SELECT id, {sql.total("favorites")} AS favorites, {sql.total("views")} AS views,
       {sql.total("comments")} AS comments
FROM stats_photos WHERE statdate = DATE '2020-02-05' GROUP BY ALL
ORDER BY views DESC NULLS LAST, id"""


def first_stat_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest date in the stored photo facts."""
    return photo_reports.get_first_stat_date(read_table(spark, data_dir, STATS_PHOTOS))


FIRST_STAT_DATE_SQL = "SELECT min(statdate) AS first_date FROM stats_photos"


def photo_history(
    spark: SparkSession, data_dir: str, photo_id: str = "70000000000"
) -> DataFrame:
    """Return one photo's daily rows, ordered by date."""
    return photo_reports.get_photo_history(
        read_table(spark, data_dir, STATS_PHOTOS), photo_id
    )


PHOTO_HISTORY_SQL = (
    f"SELECT {sql.PHOTO_COLUMNS} FROM stats_photos WHERE id = '70000000000'"
)


def favorited_rows(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2020, 2, 13),
    end_date: date = TODAY,
) -> DataFrame:
    """Return daily photo rows with nonzero favorites in an inclusive date range."""
    return photo_reports.filter_favorited_rows(
        read_table(spark, data_dir, STATS_PHOTOS), start_date, end_date
    )


FAVORITED_ROWS_SQL = f"""
SELECT {sql.PHOTO_COLUMNS} FROM stats_photos
WHERE favorites <> 0 AND statdate BETWEEN DATE '2020-02-13' AND DATE '2020-02-16'"""


def avg_daily_favorites(
    spark: SparkSession,
    data_dir: str,
    start_date: date = _MONTH_START,
    end_date: date = TODAY,
) -> DataFrame:
    """Compute each account's average daily favorites, excluding days with no favorites."""
    stats_df = read_table(spark, data_dir, STATS_PHOTOS)
    return photo_reports.compute_daily_average(
        stats_df, "favorites", start_date, end_date
    )


def avg_daily_views(
    spark: SparkSession,
    data_dir: str,
    start_date: date = _MONTH_START,
    end_date: date = TODAY,
) -> DataFrame:
    """Compute each account's average daily views, excluding days with no views."""
    stats_df = read_table(spark, data_dir, STATS_PHOTOS)
    return photo_reports.compute_daily_average(stats_df, "views", start_date, end_date)


def _active_rows_sql(metric: str) -> str:
    return f"""stats_photos
    WHERE {metric} <> 0 AND statdate BETWEEN DATE '2020-02-01' AND DATE '2020-02-16'"""


def _daily_average_sql(metric: str) -> str:
    return f"""
WITH days AS (
    SELECT userid, statdate, sum({metric}) AS n FROM {_active_rows_sql(metric)} GROUP BY ALL
)
SELECT userid, count(n) AS active_days, CAST(round(avg(n)) AS BIGINT) AS avg_{metric}
FROM (SELECT DISTINCT userid FROM stats_photos) LEFT JOIN days USING (userid) GROUP BY ALL"""


AVG_DAILY_FAVORITES_SQL = _daily_average_sql("favorites")
AVG_DAILY_VIEWS_SQL = _daily_average_sql("views")


def daily_series(
    spark: SparkSession,
    data_dir: str,
    start_date: date = _MONTH_START,
    end_date: date = TODAY,
) -> DataFrame:
    """Compute daily view and favorite totals over an inclusive date range."""
    stats_df = read_table(spark, data_dir, STATS_PHOTOS)
    return photo_reports.daily_series(
        stats_df, ["views", "favorites"], start_date, end_date
    )


DAILY_SERIES_SQL = f"""
WITH active(metric, statdate, n) AS (
    SELECT 'views', statdate, views FROM {_active_rows_sql("views")}
    UNION ALL SELECT 'favorites', statdate, favorites FROM {_active_rows_sql("favorites")}
)
SELECT metric, statdate, {sql.total("n")} AS total FROM active GROUP BY ALL
ORDER BY metric, statdate"""


def top_photos_per_account(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the most viewed photos per account and week."""
    return photo_reports.get_top_photos_per_account(
        read_table(spark, data_dir, STATS_PHOTOS), limit
    )


TOP_PHOTOS_PER_ACCOUNT_SQL = f"""
WITH weekly AS (
    SELECT userid, CAST(date_trunc('week', statdate) AS DATE) AS week_start, id,
           {sql.total_or_zero("views")} AS views, {sql.total_or_zero("favorites")} AS favorites
    FROM stats_photos GROUP BY ALL
)
SELECT userid, week_start, CAST(row_number() OVER best AS INT) AS place, id, views, favorites
FROM weekly WHERE views > 0
WINDOW best AS (PARTITION BY userid, week_start ORDER BY views DESC, favorites DESC, id)
QUALIFY place <= 5"""


def rolling_account_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-free daily series of each account's views with a seven-day moving average."""
    return photo_reports.compute_rolling_account_views(
        read_table(spark, data_dir, STATS_TOTALS)
    )


ROLLING_ACCOUNT_VIEWS_SQL = """
WITH days AS (SELECT userid, statdate, max(total) AS total FROM stats_totals GROUP BY ALL),
spans AS (SELECT userid, min(statdate) AS low, max(statdate) AS high FROM days GROUP BY ALL)
SELECT userid, statdate, total, CAST(count(total) OVER week AS INT) AS known_days,
       avg(total) OVER week AS avg_7d
FROM (SELECT userid, low + CAST(unnest(range(high - low + 1)) AS INT) AS statdate FROM spans)
LEFT JOIN days USING (userid, statdate)
WINDOW week AS (PARTITION BY userid ORDER BY statdate ROWS 6 PRECEDING)"""


def view_spikes(spark: SparkSession, data_dir: str, min_views: int = 10) -> DataFrame:
    """Find days when a photo's views exceeded its total for the previous seven days."""
    return photo_reports.detect_view_spikes(
        read_table(spark, data_dir, STATS_PHOTOS), min_views
    )


VIEW_SPIKES_SQL = """
WITH days AS (SELECT userid, id, statdate, max(views) AS views FROM stats_photos GROUP BY ALL)
SELECT *, CAST(coalesce(sum(views) OVER week_before, 0) AS BIGINT) AS previous_week FROM days
WINDOW week_before AS (PARTITION BY userid, id ORDER BY statdate
                       RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY views >= 10 AND views > previous_week
    AND statdate - min(statdate) OVER (PARTITION BY userid) >= 7"""


def set_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored photo views and favorites per photoset and identify its top photo."""
    stats_df = read_table(spark, data_dir, STATS_PHOTOS)
    return photo_reports.compute_set_performance(
        read_current_pages(spark, data_dir), stats_df
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of views per photo for each day."""
    return sketches.estimate_view_quantiles(read_table(spark, data_dir, STATS_PHOTOS))


def reconcile_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load log, totals, photo facts and referrers for every slice."""
    specs = STATS_STATUS, STATS_TOTALS, STATS_PHOTOS, STATS_PHOTOS_DOMAINS
    return audits.reconcile_slices(*read_tables(spark, data_dir, *specs))


RECONCILE_SLICES_SQL = f"""
WITH {sql.STATES_CTE},
figures AS (
    SELECT userid, statdate, max(stats_state) AS stats_state, max(photos) AS reported_views,
           {sql.total_or_zero("views")} AS photo_views,
           {sql.total_or_zero("referred")} AS referrer_views
    FROM (SELECT userid, statdate, stats_state FROM states
          UNION ALL BY NAME SELECT userid, statdate, photos FROM stats_totals
          UNION ALL BY NAME SELECT userid, statdate, views FROM stats_photos
          UNION ALL BY NAME
          SELECT userid, statdate, {sql.number("views")} AS referred FROM stats_photos_domains)
    GROUP BY ALL
)
SELECT *, CASE WHEN stats_state IS NULL THEN 'unlogged' WHEN reported_views IS NULL THEN 'no_totals'
               WHEN photo_views < reported_views THEN 'short'
               WHEN photo_views > reported_views THEN 'excess' ELSE 'ok' END AS verdict
FROM figures"""


def audit_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily photo rows where the change in cumulative views differs from the daily views."""
    return audits.audit_running_totals(read_table(spark, data_dir, STATS_PHOTOS))


AUDIT_RUNNING_TOTALS_SQL = """
WITH readings AS (
    SELECT * FROM stats_photos WHERE views IS NOT NULL AND total_views IS NOT NULL
    QUALIFY 1 = row_number()
        OVER (PARTITION BY userid, id, statdate ORDER BY total_views DESC, views DESC)
),
steps AS (
    SELECT userid, id, statdate, lag(statdate) OVER days AS previous_date, views,
           total_views - lag(total_views) OVER days AS growth
    FROM readings WINDOW days AS (PARTITION BY userid, id ORDER BY statdate)
)
SELECT *, growth - views AS unexplained,
       CASE WHEN growth < 0 THEN 'decrease' WHEN growth > views THEN 'missed'
            ELSE 'overcounted' END AS kind
FROM steps WHERE growth <> views"""
