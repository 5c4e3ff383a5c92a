"""Reconciliation and consistency checks across the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, struct, when

from viewledger.operators.load_log import get_current_status
from viewledger.operators.referrer_reports import views_as_number
from viewledger.schemas import PHOTO_KEY, SLICE_KEY


def reconcile_slices(
    load_log: DataFrame, totals: DataFrame, stats: DataFrame, referrers: DataFrame
) -> DataFrame:
    """Check that each slice is logged and that its photo views sum to the reported total.

    Each table is first aggregated to one row per slice, so the joins need no further shuffle and
    duplicates in one table cannot fan out and inflate another's sums.
    """
    statuses = get_current_status(load_log).select(
        "userid", col("stats_date").alias("statdate"), "stats_state"
    )
    view_counts = (
        totals.select(*SLICE_KEY, col("photos").alias("reported_views"))
        .unionByName(stats.select(*SLICE_KEY, col("views").alias("photo_views")), True)
        .unionByName(
            referrers.select(
                *SLICE_KEY, views_as_number(referrers).alias("referrer_views")
            ),
            True,
        )
        .groupBy(*SLICE_KEY)
        .agg(
            F.max("reported_views").alias("reported_views"),
            F.sum("photo_views").alias("photo_views"),
            F.sum("referrer_views").alias("referrer_views"),
        )
    )
    verdict = (
        when(col("stats_state").isNull(), "unlogged")
        .when(col("reported_views").isNull(), "no_totals")
        .when(col("photo_views") < col("reported_views"), "short")
        .when(col("photo_views") > col("reported_views"), "excess")
        .otherwise("ok")
    )
    slices = statuses.join(view_counts, SLICE_KEY, "full").fillna(
        0, ["photo_views", "referrer_views"]
    )
    return slices.withColumn("verdict", verdict)


def audit_running_totals(stats: DataFrame) -> DataFrame:
    """Return the photo-days where the change in cumulative views differs from the daily views.

    'missed' suggests days that were never loaded; 'decrease' and 'overcounted' suggest recounts.
    """
    daily_stats = (
        stats.where("views IS NOT NULL AND total_views IS NOT NULL")
        .groupBy(*PHOTO_KEY, "statdate")
        .agg(F.max(struct("total_views", "views")).alias("reading"))
        .select(*PHOTO_KEY, "statdate", "reading.*")
    )
    photo_window = Window.partitionBy(*PHOTO_KEY).orderBy("statdate")
    deltas = daily_stats.select(
        *PHOTO_KEY,
        "statdate",
        lag("statdate").over(photo_window).alias("previous_date"),
        "views",
        (col("total_views") - lag("total_views").over(photo_window)).alias("growth"),
    )
    discrepancy = col("growth") - col("views")
    kind = (
        when(col("growth") < 0, "decrease")
        .when(discrepancy > 0, "missed")
        .otherwise("overcounted")
    )
    return deltas.where(discrepancy != 0).withColumns(
        {"unexplained": discrepancy, "kind": kind}
    )


def summarize_slices(
    stats: DataFrame, referrers: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Return row counts, views and latest status for each slice in the stats, referrers or log."""

    def aggregate_by_slice(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*SLICE_KEY).agg(
            count("*").alias(f"{prefix}_rows"),
            F.sum(views_as_number(df)).alias(f"{prefix}_views"),
        )

    statuses = get_current_status(load_log).select(
        "userid", "stats_date", "log_rows", "stats_state"
    )
    return (
        aggregate_by_slice(stats, "photo")
        .join(aggregate_by_slice(referrers, "referrer"), SLICE_KEY, "full")
        .join(
            statuses.toDF(*SLICE_KEY, "status_rows", "stats_state"), SLICE_KEY, "full"
        )
        .fillna(0)
    )


def summarize_catalog(
    details: DataFrame, photo_tags: DataFrame, faves: DataFrame
) -> DataFrame:
    """Return each photo's maximum title and its row count in each of the three catalogue tables."""
    combined = (
        details.selectExpr("userid", "id AS photo_id", "title", "'detail' AS of")
        .union(photo_tags.select("userid", "photo_id", lit(None), lit("tag")))
        .union(faves.select("userid", "photo_id", lit(None), lit("fave")))
    )
    counts = (
        count_if(col("of") == source).alias(f"{source}_rows")
        for source in ("detail", "tag", "fave")
    )
    return combined.groupBy("userid", "photo_id").agg(
        F.max("title").alias("title"), *counts
    )
