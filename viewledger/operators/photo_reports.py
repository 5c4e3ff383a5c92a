"""Reports on the daily photo facts and account totals.

Reports cover all input rows. Filter by `userid` first to report on a single account.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    desc_nulls_last,
    explode_outer,
    lead,
    lit,
    min_by,
    nullifzero,
    spark_partition_id,
    struct,
    try_divide,
    unix_date,
    when,
)

from viewledger.functions.dates import explode_date_range, week_start
from viewledger.functions.text import sum_or_zero
from viewledger.operators.paging import Pages
from viewledger.operators.skew import lookup, top_n_per_group
from viewledger.operators.walks import parse_set_photo_pages
from viewledger.schemas import PHOTO_KEY, PHOTO_COUNTERS, SLICE_KEY


def preview_stats(stats: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the first `limit` fact rows in a deterministic order."""
    return stats.orderBy("statdate", "id", "userid", "title", *PHOTO_COUNTERS).limit(
        limit
    )


def daily_leaderboard(stats: DataFrame, day: date) -> DataFrame:
    """Return each photo's favourites, views and comments on `day`, most viewed first."""
    sums = (F.sum(name).alias(name) for name in ("favorites", "views", "comments"))
    photo_totals = stats.where(col("statdate") == day).groupBy("id").agg(*sums)
    return photo_totals.orderBy(desc_nulls_last("views"), "id")


def get_first_stat_date(stats: DataFrame) -> DataFrame:
    return stats.agg(F.min("statdate").alias("first_date"))


def get_photo_history(stats: DataFrame, photo_id: str) -> DataFrame:
    """Return a photo's rows in date order."""
    # The second sort key lets Spark split a skewed date across partitions.
    return stats.where(col("id") == photo_id).orderBy("statdate", spark_partition_id())


def filter_favorited_rows(
    stats: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the daily photo rows with non-zero favourites in an inclusive date range."""
    return stats.where(_is_active_in_range("favorites", start_date, end_date))


def compute_daily_average(
    stats: DataFrame, metric: str, start_date: date, end_date: date
) -> DataFrame:
    """Compute each account's mean daily `metric` over days with activity, rounded to an integer."""
    active_rows = stats.where(_is_active_in_range(metric, start_date, end_date))
    daily_totals = active_rows.groupBy("userid", "statdate").agg(
        F.sum(metric).alias("total")
    )
    all_accounts = daily_totals.unionByName(
        stats.select("userid"), allowMissingColumns=True
    )
    # Decimal division represents .5 exactly, so rounding stays correct for large counts.
    mean = try_divide(F.sum("total").cast("decimal(19,0)"), count("total"))
    return all_accounts.groupBy("userid").agg(
        count("total").alias("active_days"),
        F.round(mean).cast("long").alias(f"avg_{metric}"),
    )


def daily_series(
    stats: DataFrame, metrics: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Return daily totals ordered by metric and date, omitting days without activity."""
    sums = (F.sum(nullifzero(metric)).alias(metric) for metric in metrics)
    daily_totals = (
        stats.where(col("statdate").between(start_date, end_date))
        .groupBy("statdate")
        .agg(*sums)
    )
    series = daily_totals.unpivot("statdate", list(metrics), "metric", "total").dropna(
        subset="total"
    )
    return series.select("metric", "statdate", "total").orderBy("metric", "statdate")


def get_top_photos_per_account(stats: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most viewed photos per account and week."""
    weekly = stats.groupBy(
        "userid", week_start("statdate").alias("week_start"), "id"
    ).agg(
        sum_or_zero("views").alias("views"), sum_or_zero("favorites").alias("favorites")
    )
    sort_cols = [desc("views"), desc("favorites"), "id"]
    top_photos = top_n_per_group(
        weekly.where("views > 0"), ["userid", "week_start"], sort_cols, limit
    )
    return top_photos.select(
        "userid", "week_start", "place", "id", "views", "favorites"
    )


def detect_view_spikes(stats: DataFrame, min_views: int = 10) -> DataFrame:
    """Find days when a photo's views reach `min_views` and exceed its previous seven-day total.

    An account's first seven days are excluded because they lack a full week of history.
    """
    daily_views = stats.groupBy(*PHOTO_KEY, "statdate").agg(
        F.max("views").alias("views")
    )
    trailing_window = (
        Window.partitionBy(*PHOTO_KEY)
        .orderBy(unix_date("statdate"))
        .rangeBetween(-7, -1)
    )
    previous_week_views = coalesce(F.sum("views").over(trailing_window), lit(0))
    spikes = daily_views.withColumn("previous_week", previous_week_views).where(
        (col("views") >= min_views) & (col("views") > col("previous_week"))
    )
    first_dates = stats.groupBy("userid").agg(F.min("statdate").alias("first_date"))
    has_history = datediff("statdate", "first_date") >= 7
    return lookup(spikes, first_dates, ["userid"], "left_semi", where=has_history)


def compute_rolling_account_views(totals: DataFrame) -> DataFrame:
    """Build a gap-free daily series per account with a seven-day rolling mean that ignores nulls."""
    account_window = Window.partitionBy("userid").orderBy("statdate")
    daily_totals = totals.groupBy(*SLICE_KEY).agg(F.max("total").alias("total"))
    # Explode each row over the missing dates that follow it to avoid a calendar join.
    range_end = coalesce(
        date_sub(lead("statdate").over(account_window), 1), col("statdate")
    )
    filled = (
        daily_totals.withColumn("until", range_end)
        .withColumn("day", explode_date_range(col("statdate"), col("until")))
        .select(
            "userid",
            col("day").alias("statdate"),
            when(col("day") == col("statdate"), col("total")).alias("total"),
        )
    )
    rolling_window = account_window.rowsBetween(-6, 0)
    return filled.withColumns(
        {
            "known_days": count("total").over(rolling_window).cast("int"),
            "avg_7d": avg("total").over(rolling_window),
        }
    )


def compute_set_performance(pages: Pages, stats: DataFrame) -> DataFrame:
    """Sum the stored views and favourites of each set's photos and find its most viewed photo."""
    set_photos = (
        parse_set_photo_pages(pages)
        .select(
            "userid", "params.photoset_id", explode_outer("records._id").alias("id")
        )
        .where(col("photoset_id").isNotNull())
        .distinct()
    )
    photo_totals = stats.groupBy(*PHOTO_KEY).agg(
        F.sum("views").alias("views"), F.sum("favorites").alias("favorites")
    )
    sort_key = struct(-coalesce("views", lit(0)), "id")
    return (
        lookup(set_photos, photo_totals, PHOTO_KEY)
        .groupBy("userid", "photoset_id")
        .agg(
            count("id").alias("photos"),
            sum_or_zero("views").alias("views"),
            sum_or_zero("favorites").alias("favorites"),
            min_by("id", when(col("id").isNotNull(), sort_key)).alias("top_photo"),
        )
    )


def _is_active_in_range(metric: str, start_date: date, end_date: date) -> Column:
    return col("statdate").between(start_date, end_date) & (col(metric) != 0)
