"""Queries that crawl and then load. By default, they replay landed pages instead of calling the API."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from viewledger import schemas
from viewledger.functions.text import sum_or_zero
from viewledger.operators.load_log import get_current_status
from viewledger.operators.referrer_reports import views_as_number
from viewledger.operators.skew import disable_broadcast
from viewledger.plans import sync
from viewledger.plans.catalog_load import CATALOG_TABLES
from viewledger.plans.daily_load import DAILY_TABLES
from viewledger.plans.status import get_slices_to_load
from viewledger.queries import shared_sql as sql
from viewledger.queries.common import TODAY, make_replay_fetcher, scratch_store
from viewledger.queries.loads import DAILY_LOAD_SQL, DAILY_STORE_TABLES
from viewledger.schemas import SLICE_KEY
from viewledger.sources.scratch import Scratch
from viewledger.sources.service import Fetcher

# Output metrics for each daily table: the sum of views, optionally followed by the row count.
_METRICS_BY_TABLE = {
    schemas.STATS_PHOTOS: ["photo_views", "photo_rows"],
    **dict.fromkeys(
        schemas.REFERRER_TABLES.values(), ["referrer_views", "referrer_rows"]
    ),
    schemas.STATS_STREAMS: ["stream_views"],
    schemas.STATS_SETS: ["set_views"],
    schemas.STATS_COLLECTIONS: ["collection_views"],
    schemas.STATS_TOTALS: ["day_total"],
    schemas.STATS_TOTALS_ALLTIME: ["alltime_total"],
}


def daily_sync(
    spark: SparkSession,
    data_dir: str,
    fetcher: Fetcher | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Poll and load all pending slices, then return metrics on the stored data for each slice."""
    scratch = Scratch(spark)
    store = scratch_store(spark, data_dir, *DAILY_STORE_TABLES)
    pending = get_slices_to_load(store, today)
    fetcher = fetcher or make_replay_fetcher(scratch, data_dir)
    loaded = sync.sync_days(fetcher, scratch.new_path(), store, today)

    dfs = [pending, loaded.select(*SLICE_KEY, lit(True).alias("loaded"))]
    for table in DAILY_TABLES:
        stored = store[table.spec].read()
        metrics = zip(
            [views_as_number(stored, table.views), lit(1)],
            _METRICS_BY_TABLE[table.spec],
        )
        dfs.append(
            stored.select(*SLICE_KEY, *(expr.alias(name) for expr, name in metrics))
        )
    metric_names = [
        "photo_rows",
        "referrer_rows",
        *dict.fromkeys(n[0] for n in _METRICS_BY_TABLE.values()),
    ]
    slices = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy(*SLICE_KEY)
        .agg(
            (count("loaded") > 0).alias("loaded"),
            *(sum_or_zero(n).alias(n) for n in metric_names),
        )
    )
    statuses = disable_broadcast(get_current_status(store[schemas.STATS_STATUS].read()))
    joined = slices.join(
        statuses.withColumnRenamed("stats_date", "statdate"), SLICE_KEY, "left"
    )
    return joined.select(*SLICE_KEY, "loaded", "stats_state", *metric_names)


def _sum_for_tables_sql(column: str, table_pattern: str) -> str:
    return sql.total_or_zero(
        f"if(table_name LIKE 'stats_{table_pattern}', {column}, 0)"
    )


DAILY_SYNC_SQL = f"""
WITH {sql.PENDING_CTES},
written AS ({sql.with_replayed_responses(DAILY_LOAD_SQL)}),
given(userid, statdate, table_name, n, views) AS (
    SELECT userid, statdate, 'stats_photos', 1, views FROM stats_photos
    UNION ALL SELECT userid, statdate, 'stats_totals', 1, total FROM stats_totals
    UNION ALL SELECT userid, statdate, 'stats_photos_domains', 1, {sql.number("views")}
    FROM stats_photos_domains
    UNION ALL SELECT userid, statdate, '', 0, 0 FROM pending
),
stored AS (
    SELECT *, false AS loaded FROM given ANTI JOIN written USING (userid, statdate)
    UNION ALL SELECT userid, statdate, table_name, rows_written, views, true FROM written
)
SELECT userid, statdate, loaded,
       if(loaded, if(statdate = DATE '2020-02-16', 'live', 'frozen'), stats_state) AS stats_state,
       {_sum_for_tables_sql("n", "photos")} AS photo_rows, {_sum_for_tables_sql("n", "%domains")} AS referrer_rows,
       {_sum_for_tables_sql("views", "photos")} AS photo_views,
       {_sum_for_tables_sql("views", "%domains")} AS referrer_views,
       {_sum_for_tables_sql("views", "streams")} AS stream_views, {_sum_for_tables_sql("views", "sets")} AS set_views,
       {_sum_for_tables_sql("views", "collections")} AS collection_views,
       {_sum_for_tables_sql("views", "totals")} AS day_total,
       {_sum_for_tables_sql("views", "totals_alltime")} AS alltime_total
FROM stored LEFT JOIN states USING (userid, statdate) GROUP BY ALL"""


def catalog_sync(
    spark: SparkSession, data_dir: str, fetcher: Fetcher | None = None
) -> DataFrame:
    """Crawl and load every account's catalogue, then return metrics on each account's stored data."""
    scratch = Scratch(spark)
    store = scratch_store(spark, data_dir, schemas.ACCOUNTS, *CATALOG_TABLES)
    fetcher = fetcher or make_replay_fetcher(scratch, data_dir)
    accounts = sync.sync_catalog(fetcher, scratch.new_path(), store).selectExpr(
        "userid",
        "opening_complete = 1 AS listed",
        "followups_needed",
        "followups_missing",
        "whole",
    )
    details, tags, faves = (
        store[spec].read().groupBy("userid") for spec in CATALOG_TABLES
    )
    counts = [
        details.agg(
            count("*").alias("detail_rows"),
            count_distinct("secret").alias("secrets"),
            count_if(col("extra") != "").alias("extra_rows"),
        ),
        tags.agg(
            count("*").alias("tag_rows"),
            count_if(col("machine_tag") == 1).alias("machine_tags"),
        ),
        faves.agg(count("*").alias("fave_rows")),
    ]
    metric_names = [
        "detail_rows",
        "tag_rows",
        "fave_rows",
        "secrets",
        "machine_tags",
        "extra_rows",
    ]
    joined = reduce(lambda acc, df: acc.join(df, "userid", "left"), counts, accounts)
    return joined.select(*accounts.columns, *metric_names).fillna(0)


CATALOG_SYNC_SQL = sql.with_replayed_responses(f"""
WITH RECURSIVE {sql.SNAPSHOTS_CTES},
crawled AS (SELECT userid, true AS whole FROM chosen WHERE statdate IS NULL),
stored(userid, kind, secret, marked) AS (
    SELECT userid, 'detail', NULL, false FROM photo_details ANTI JOIN crawled USING (userid)
    UNION ALL SELECT userid, 'tag', NULL, false FROM photo_tags ANTI JOIN crawled USING (userid)
    UNION ALL SELECT userid, 'fave', NULL, false FROM photo_faves ANTI JOIN crawled USING (userid)
    UNION ALL SELECT userid, 'detail', {sql.field("r", "secret")}, [] <> list_filter(
        json_keys(r),
        lambda k: json_type(r, k) IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND k NOT IN (
            'id', 'owner', 'secret', 'server', 'farm', 'title', 'ispublic', 'isfriend', 'isfamily'))
    FROM snapshot_pages, {sql.entries("payload", "photo")}
    WHERE {sql.IS_CATALOG_CALL} AND {sql.field("r", "id")} IS NOT NULL
    UNION ALL SELECT userid, 'tag', NULL, {sql.count("r", "machine_tag")} = 1
    FROM snapshot_pages, {sql.entries("payload", "tags.tag")} WHERE method = 'photos.getInfo'
    UNION ALL SELECT userid, 'fave', NULL, false
    FROM snapshot_pages, {sql.entries("payload", "person")} WHERE method = 'photos.getFavorites'
)
SELECT userid, opening_complete IS NOT NULL AS listed,
       coalesce(followups_needed, 0) AS followups_needed,
       coalesce(followups_missing, 0) AS followups_missing, coalesce(whole, false) AS whole,
       count(*) FILTER (kind = 'detail') AS detail_rows, count(*) FILTER (kind = 'tag') AS tag_rows,
       count(*) FILTER (kind = 'fave') AS fave_rows, count(DISTINCT secret) AS secrets,
       count(*) FILTER (kind = 'tag' AND marked) AS machine_tags,
       count(*) FILTER (kind = 'detail' AND marked) AS extra_rows
FROM accounts LEFT JOIN (FROM progress WHERE statdate IS NULL) USING (userid)
LEFT JOIN crawled USING (userid) LEFT JOIN stored USING (userid) GROUP BY ALL""")
