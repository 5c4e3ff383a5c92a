"""Reports on the stored photo referrers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewledger.functions.traffic import DEFAULT_RULES, Rules
from viewledger.operators import referrer_reports, sketches
from viewledger.operators.daily_tables import extract_account_domains
from viewledger.queries import shared_sql as sql
from viewledger.queries.common import read_current_pages, scratch_store
from viewledger.schemas import STATS_PHOTOS_DOMAINS
from viewledger.sources.tables import read_table

_VIEWS_EXPR = sql.number("views")


def referrer_categories(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify referrer URLs by traffic source and return row counts and views per category."""
    return referrer_reports.referrer_categories(_read_referrers(spark, data_dir), rules)


REFERRER_CATEGORIES_SQL = f"""
SELECT {sql.CATEGORY_EXPR} AS cat, count(*) AS row_count, {sql.total(_VIEWS_EXPR)} AS views
FROM stats_photos_domains GROUP BY ALL"""


def referrer_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates that have referrer rows."""
    return referrer_reports.get_referrer_dates(_read_referrers(spark, data_dir))


REFERRER_DATES_SQL = "SELECT DISTINCT statdate FROM stats_photos_domains"


def referrer_search(
    spark: SparkSession, data_dir: str, substring: str = "and"
) -> DataFrame:
    """Return the referrer rows whose URL contains `substring`."""
    return referrer_reports.search_referrers(
        _read_referrers(spark, data_dir), substring
    )


REFERRER_SEARCH_SQL = """
SELECT userid, statdate, domain, url, searchterm, views
FROM stats_photos_domains WHERE contains(lower(url), 'and')"""


def domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrer rows per domain."""
    return referrer_reports.domain_counts(_read_referrers(spark, data_dir))


DOMAIN_COUNTS_SQL = """
SELECT domain, count(*) AS row_count FROM stats_photos_domains GROUP BY ALL
ORDER BY row_count, domain"""


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate referral traffic and distinct account counts by search term."""
    return referrer_reports.aggregate_search_terms(_read_referrers(spark, data_dir))


SEARCH_TERMS_SQL = f"""
SELECT {sql.term("searchterm")} AS term, count(*) AS row_count,
       {sql.total_or_zero(_VIEWS_EXPR)} AS views, count(DISTINCT userid) AS accounts,
       min(statdate) AS first_date, max(statdate) AS last_date
FROM stats_photos_domains WHERE term IS NOT NULL GROUP BY ALL"""


def weekly_traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly views, share and week-over-week change per account and traffic source."""
    return referrer_reports.compute_weekly_traffic_mix(_read_referrers(spark, data_dir))


WEEKLY_TRAFFIC_MIX_SQL = f"""
WITH weekly AS (
    SELECT userid, CAST(date_trunc('week', statdate) AS DATE) AS week_start, {sql.CATEGORY_EXPR} AS cat,
           {sql.total_or_zero(_VIEWS_EXPR)} AS views
    FROM stats_photos_domains GROUP BY ALL
)
SELECT w.*, w.views / nullif(sum(w.views) OVER (PARTITION BY w.userid, w.week_start), 0) AS share,
       w.views - p.views AS views_change
FROM weekly w
LEFT JOIN weekly p ON p.userid = w.userid AND p.cat = w.cat AND p.week_start = w.week_start - 7"""


def new_referrer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains in newly landed pages that are not among an account's stored photo referrers."""
    landed_domains_df = extract_account_domains(read_current_pages(spark, data_dir))
    return referrer_reports.find_new_referrer_domains(
        landed_domains_df, _read_referrers(spark, data_dir)
    )


NEW_REFERRER_DOMAINS_SQL = f"""
WITH {sql.PAGES_CTES},
landed AS (
    SELECT userid, lower({sql.field("r", "name")}) AS domain, min(statdate) AS first_date,
           {sql.total_or_zero(sql.count("r", "views"))} AS views
    FROM current_pages, {sql.entries("payload", "domain")}
    WHERE {sql.is_daily_call("stats.getPhotoDomains", date="statdate")} GROUP BY ALL
)
SELECT * FROM landed
ANTI JOIN (SELECT userid, lower(domain) AS domain FROM stats_photos_domains) USING (userid, domain)
WHERE domain IS NOT NULL"""


def approx_referrer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per slice and use them to estimate distinct URLs over trailing weeks."""
    sketch_table = scratch_store(spark, data_dir)[sketches.URL_SKETCHES]
    sketch_table.create(sketches.build_url_sketches(_read_referrers(spark, data_dir)))
    return sketches.estimate_referrer_reach(sketch_table.read())


def approx_heavy_referrers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter URLs that each account for at least `min_share` of all referred views."""
    return sketches.find_heavy_hitter_referrers(
        _read_referrers(spark, data_dir), min_share
    )


APPROX_HEAVY_REFERRERS_SQL = f"""
WITH urls AS (
    SELECT url, {sql.total_or_zero(_VIEWS_EXPR)} AS views
    FROM stats_photos_domains WHERE url IS NOT NULL GROUP BY ALL
)
SELECT * FROM urls QUALIFY views > 0 AND views >= 0.005 * sum(views) OVER ()"""


def _read_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATS_PHOTOS_DOMAINS)
